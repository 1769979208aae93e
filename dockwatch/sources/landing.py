"""Landing of raw fetches into the raw table (``nom, date, doc_id, data``).

A fetch is the set of chunks sharing feed name, load date and fetch time.
Per feed and load date only the latest fetch counts. A failed fetch (a status
other than 200, a NULL or blank body in any chunk) is stored as one ``'[]'``
row, so it yields no records downstream. Chunks of a good fetch whose body is
not a JSON array are left out and reported by :func:`quarantine_chunks`.

What to land is decided on small rows: one per chunk without its body, then one
per fetch. The bodies are picked where they are read and never shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwatch.functions import is_json_array, payload_content
from dockwatch.schemas import COMMUNE_FEED

FETCH_KEY = ["feed_name", "load_date", "fetched_at"]
EMPTY_ARRAY = "[]"
#: Fetches, of about 100 bytes each, that are sent to all tasks at once.
FETCHES_AT_ONCE = 200_000


def with_content(chunks: DataFrame, *more: Column | str) -> DataFrame:
    """The chunks' keys and what their bodies hold, without the bodies; and ``more`` columns."""
    return chunks.select("doc_id", *FETCH_KEY, payload_content(F.col("http_status"), F.col("body")).alias("content"), *more)


def fetch_summary(contents: DataFrame) -> DataFrame:
    """One row per fetch: chunk counts, failure flag and whether a later fetch supersedes it.

    ``contents`` comes from :func:`with_content`.
    """
    per_fetch = contents.groupBy(*FETCH_KEY).agg(
        F.count(F.lit(1)).alias("chunks"),
        F.count_if(F.col("content") == "array").alias("arrays"),
        F.bool_or(F.col("content") == "failed").alias("failed"))
    latest = per_fetch.groupBy("feed_name", "load_date").agg(F.max("fetched_at").alias("latest_at"))
    return per_fetch.join(latest, ["feed_name", "load_date"]).withColumn("superseded", F.col("fetched_at") < F.col("latest_at")).drop("latest_at")


def array_chunks_of(chunks: DataFrame, fetches: DataFrame) -> DataFrame:
    """The chunks of the given fetches that hold a JSON array, bodies included.

    ``fetches`` has the columns of :func:`fetch_summary`. It is stored first and sent to
    the tasks that read the chunks. More fetches than ``FETCHES_AT_ONCE`` are taken in several passes.
    """
    fetches = fetches.select(*FETCH_KEY, (F.col("arrays") == F.col("chunks")).alias("only_arrays")).checkpoint()
    passes = max(-(-fetches.count() // FETCHES_AT_ONCE), 1)
    own_pass = F.pmod(F.xxhash64(*FETCH_KEY), F.lit(passes))
    found = [chunks.where(own_pass == turn).join(F.broadcast(fetches.where(own_pass == turn)), FETCH_KEY) if passes > 1
             else chunks.join(F.broadcast(fetches), FETCH_KEY) for turn in range(passes)]
    # Bodies are parsed only in fetches that hold other chunks too.
    whole = F.when(F.col("only_arrays"), F.lit(True)).otherwise(is_json_array(F.col("body")))
    return reduce(DataFrame.unionByName, found).where(whole).select(*chunks.columns)


def raw_rows(chunks: DataFrame, fetches: DataFrame) -> DataFrame:
    """Raw rows of the given fetches: their array chunks, or one empty array for a failed fetch."""
    day = [F.col("feed_name").alias("nom"), F.col("load_date").alias("date")]
    good = array_chunks_of(chunks, fetches.where(~F.col("failed"))).select(*day, "doc_id", F.col("body").alias("data"))
    return good.unionByName(empty_rows(fetches.where("failed").select(*day)))


def empty_rows(feed_days: DataFrame) -> DataFrame:
    return feed_days.select("nom", "date", F.lit(None).cast("bigint").alias("doc_id"), F.lit(EMPTY_ARRAY).alias("data"))


def land_latest_fetches(chunks: DataFrame) -> DataFrame:
    """Raw rows of the latest fetch of every feed and load date in ``chunks``."""
    return raw_rows(chunks, fetch_summary(with_content(chunks)).where(~F.col("superseded")).checkpoint())


def unfetched_feed_days(fetched: DataFrame, networks: DataFrame) -> DataFrame:
    """``nom, date`` of configured feeds without a fetch on a date on which another one has some.

    ``fetched`` has ``feed_name, load_date`` of the fetches of configured feeds.
    """
    days = fetched.select(F.col("feed_name").alias("nom"), F.col("load_date").alias("date")).distinct()
    # Every configured feed on every date between the first and last fetch date,
    # kept only for dates that really have a fetch: the full feed-by-day grid.
    first, last = days.select(F.min("date")).scalar(), days.select(F.max("date")).scalar()
    grid = networks.select(F.col("feed_name").alias("nom")).distinct().select("nom", F.explode(F.sequence(first, last)).alias("date"))
    return grid.join(days.select("date").distinct(), "date", "left_semi").join(days, ["nom", "date"], "left_anti").select("nom", "date")


def land_station_feeds(feed_documents: DataFrame, networks: DataFrame) -> DataFrame:
    """Raw rows for every configured station feed and load date.

    Files of feeds not listed in ``networks`` are ignored. For each load date
    that has a fetch of some configured feed, a configured feed without any
    fetch that day also gets one ``'[]'`` row, so a missing payload counts as
    an empty one.
    """
    chunks = feed_documents.join(networks.select("feed_name").distinct(), "feed_name", "left_semi")
    return land_latest_fetches(chunks).unionByName(empty_rows(unfetched_feed_days(chunks, networks)))


def land_commune_feed(commune_documents: DataFrame) -> DataFrame:
    """Raw rows of the latest commune-list fetch of every load date."""
    return land_latest_fetches(commune_documents.withColumn("feed_name", F.lit(COMMUNE_FEED)))


def refused(contents: DataFrame) -> DataFrame:
    """Those chunks that claim success but hold no JSON array, with ``source`` and the reason."""
    return (contents.where(F.col("content").isin("invalid_json", "not_array"))
            .select("source", "doc_id", "feed_name", "load_date", F.col("content").alias("reason")))


def quarantine_chunks(chunks: DataFrame, source: str) -> DataFrame:
    """Chunks that claim success but whose body is not a JSON array.

    ``reason`` is ``invalid_json`` when the trimmed body is not exactly one
    well-formed JSON value and ``not_array`` when it is an object or scalar.
    Failed fetches (other statuses, NULL or blank bodies) are not violations.
    """
    if "feed_name" not in chunks.columns:
        chunks = chunks.withColumn("feed_name", F.lit(COMMUNE_FEED))
    return refused(with_content(chunks, F.lit(source).alias("source")))
