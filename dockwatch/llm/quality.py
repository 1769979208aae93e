"""Quality rules for documents, with a verdict on each source they come from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwatch.llm.storage import stored
from dockwatch.llm.words import let, spaced_words

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MAX_SYMBOL_SHARE = 0.1
MAX_REPEATED_LINE_SHARE = 0.3
#: A source is refused when its shrunken share of failing documents exceeds this.
MAX_SOURCE_FAILURE_RATE = 0.6


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of five words found at least twice in the text.

    Windows are compared by 64-bit hash within one text. Only texts with a
    repeated window are sorted to find the places.
    """
    def covered(places: Column) -> Column:
        widths = F.transform(places, lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get(places, k + 1) - at, F.lit(WINDOW))))
        return F.aggregate(widths, F.lit(0), lambda total, width: total + width)

    def repeated(hashes: Column) -> Column:
        def places(ordered: Column) -> Column:
            twin = lambda k, step: F.get(ordered, k + step)["hash"]
            found = F.filter(ordered, lambda x, k: F.coalesce(x["hash"] == twin(k, -1), F.lit(False)) | F.coalesce(x["hash"] == twin(k, 1), F.lit(False)))
            return F.sort_array(F.transform(found, lambda x: x["at"]))

        ordered = F.sort_array(F.transform(hashes, lambda h, k: F.struct(h.alias("hash"), k.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            let(let(ordered, places), covered))

    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW),
                           lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)]))

    return F.when(F.size(words) <= WINDOW, F.lit(0)).otherwise(let(let(words, windows), repeated))


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with the measures that the rules use; a NULL text has no words."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return (docs.withColumn("_words", spaced_words(F.col("text"))).withColumn("_lines", lines)
            .withColumns({
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
                "n_lines": F.size("_lines").cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": repeated_words(F.col("_words")).cast("long")})
            .drop("_words", "_lines"))


def source_verdicts(judged: DataFrame, max_rate: float = MAX_SOURCE_FAILURE_RATE) -> DataFrame:
    """Failure rate of each source, shrunk towards the corpus, and whether it is refused.

    The prior is a beta distribution fitted by moments to the rates of all
    sources, so that a source with few documents is judged mostly by the
    corpus. With no spread between sources the prior weighs as much as the
    average source.
    """
    sources = stored(judged.groupBy("source").agg(
        F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("failures")))
    rate = F.col("failures") / F.col("n")
    seen = sources.agg(F.sum("n").alias("n"), F.sum("failures").alias("failures"), F.avg("n").alias("per_source"),
                       F.avg(rate).alias("mean"), F.var_samp(rate).alias("spread")).first()
    mean = (seen.failures / seen.n) if seen.n else 0.0
    strength = seen.per_source or 1.0
    if seen.spread and 0 < seen.mean < 1:
        strength = max(1.0, seen.mean * (1 - seen.mean) / seen.spread - 1)
    shrunk = (F.col("failures") + strength * mean) / (F.col("n") + strength)
    return sources.select("source", shrunk.alias("source_rate"), (shrunk > max_rate).alias("source_refused"))


def judge_documents(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """Add measures, rule results and ``kept`` to documents with ``text`` and ``source``.

    A document fails ``base_failed`` when it has under 10 words or when over
    20 % of its words lie in repeated five-word windows. Failures of any rule,
    including those on symbols and repeated lines, count against its source;
    a source failing too often loses all its documents. NULL sources count as
    one source, repeated rows are judged each, and an empty table gives an
    empty result. Other columns stay; one named like an added column is replaced.
    """
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    failed = (F.col("base_failed") | (F.col("n_symbols") > MAX_SYMBOL_SHARE * F.col("word_chars"))
              | (F.col("n_dup_lines") > MAX_REPEATED_LINE_SHARE * F.col("n_lines")))
    judged = measured(docs).withColumn("base_failed", base).withColumn("failed", failed)
    judged = stored(judged if keep_text else judged.drop("text"))
    verdicts = source_verdicts(judged).withColumnRenamed("source", "_source")
    clean = judged.drop("source_rate", "source_refused", "kept")
    return (clean.join(verdicts, clean["source"].eqNullSafe(verdicts["_source"]), "left").drop("_source")
            .withColumn("kept", ~F.col("base_failed") & ~F.coalesce("source_refused", F.lit(False))))
