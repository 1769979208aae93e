"""Allow and block rules for URLs by host and path."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwatch.llm.storage import stored

#: Leading hex digits of the digest on which URLs and rules are joined.
SHORT = 8


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for NULL or without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)://([^?#]*)", 1)
    host = F.translate(F.regexp_extract(rest, "(?s)^[^/]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, "(?s)/.*$", 0)


def leading_folders(path: Column, most: int) -> Column:
    """The path up to its first, second ... slash, at most ``most`` of them."""
    parts = F.split(path, "/")
    slashes = F.least(F.size(parts) - 1, F.lit(most))
    prefix = lambda k: F.concat(F.array_join(F.slice(parts, F.lit(1), k), "/"), F.lit("/"))
    return F.when(slashes > 0, F.transform(F.sequence(F.lit(1), slashes), prefix)).otherwise(F.array().cast("array<string>"))


def parent_domains(host: Column, most: int) -> Column:
    """The host and its parent domains, those of at most ``most`` labels."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most))),
                       lambda k: F.array_join(F.slice(labels, F.size(labels) - k + 1, k), "."))


def apply_url_rules(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, the ``rule`` that decides and its ``verdict`` to pages.

    ``rules`` has ``rule``, a domain and a path that ends in a slash, like
    ``example.net/en/``, and ``verdict``. A rule covers its domain with all
    subdomains and every path below its own. The longest rule wins; of two as
    long, the one with the longer domain, and "block" before "allow". A URL no rule
    covers, such as a NULL or malformed one, gets a NULL rule and ``default``.

    Each distinct host and leading folder is expanded once into the rules that
    could cover it, no deeper than the rules go. Those meet the rules on a
    short hash and are confirmed by the full digest.
    """
    rules = rules.select("rule", F.col("verdict").alias("rule_verdict"), F.sha2("rule", 256).alias("rule_digest"))
    domain = F.substring_index("rule", "/", 1)
    depth = rules.agg(F.max(F.size(F.split("rule", "/")) - 1).alias("folders"), F.max(F.size(F.split(domain, r"\."))).alias("labels"),
                      F.count_if(~F.coalesce(F.endswith("rule", F.lit("/")), F.lit(False))).alias("open")).first()
    if depth["open"]:
        raise ValueError("every rule must end in a slash")
    folders, labels = depth["folders"] or 0, depth["labels"] or 1

    host, path = url_parts(F.col("url"))
    pages = pages.withColumns({"host": host, "path": path})
    head = F.coalesce(F.try_element_at(leading_folders(F.col("path"), folders), F.lit(-1)), F.lit("")) if folders else F.lit("")
    pages = pages.withColumn("_head", head)
    places = (pages.select("host", "_head").distinct()
              .select("host", "_head", F.explode(parent_domains(F.col("host"), labels)).alias("domain"))
              .select("host", "_head", "domain", F.explode(leading_folders(F.col("_head"), folders)).alias("folder"))
              .withColumn("digest", F.sha2(F.concat("domain", "folder"), 256)))
    covers = places.join(rules, F.substring("digest", 1, SHORT) == F.substring("rule_digest", 1, SHORT)).where("digest = rule_digest")
    best = F.max_by(F.struct("rule", "rule_verdict"), F.struct(F.length("rule"), F.length("domain"), F.col("rule_verdict") == "block"))
    decided = stored(covers.groupBy("host", "_head").agg(best.alias("best"))
                     .select(F.col("host").alias("_host"), F.col("_head").alias("_folder"), "best.*"))
    return (pages.drop("rule", "verdict").join(decided, (F.col("host") == F.col("_host")) & (F.col("_head") == F.col("_folder")), "left")
            .withColumn("verdict", F.coalesce("rule_verdict", F.lit(default)))
            .drop("_host", "_folder", "_head", "rule_verdict"))
