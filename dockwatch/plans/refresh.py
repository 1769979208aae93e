"""The daily job and its variants.

One *run* for a day ``D``:

1. merges the staged communes of ``D`` into the commune history,
2. fills missing commune codes of the staged stations of ``D`` from the
   newest commune snapshot and merges them into the station history,
3. merges the staged readings of ``D`` into the reading history,
4. upserts ``dim_city`` and ``dim_station`` from the newest history
   snapshots, then the fact from the newest readings.

A history merge happens only when ``D`` is on or after that history's
newest stored day (its high-water mark, read from the stored table), so late
old days change raw data but not history. Every write is preceded by key,
NOT NULL and reference checks; a failed check raises before anything is
written. All tables of a job become current together once it has finished, so a refused or
stopped one leaves them as they were. Runs are idempotent: rerunning a day
rewrites the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwatch.operators.intraday import fetched_readings
from dockwatch.operators.quality import assert_writable
from dockwatch.plans.catchup import catch_up
from dockwatch.plans.warehouse import (
    FETCHED_READINGS,
    LANDING_INDEX,
    LANDING_RUNS,
    QUARANTINE,
    RAW,
    Warehouse,
    part_name,
)
from dockwatch.schemas import COMMUNE_FEED, columns
from dockwatch.schemas import LANDING_INDEX as LANDING_INDEX_SCHEMA
from dockwatch.sources import FeedInputs
from dockwatch.sources.landing import (
    FETCH_KEY,
    empty_rows,
    fetch_summary,
    raw_rows,
    refused,
    unfetched_feed_days,
    with_content,
)

HISTORY_TABLES = ("consolidate_city", "consolidate_station", "consolidate_station_statement")
STAR_TABLES = ("dim_city", "dim_station", "fact_station_statement")


def prepare(wh: Warehouse, inputs: FeedInputs, *, seed: bool = True) -> None:
    """Create missing tables; a new history starts from the stored history rows.

    With ``seed=False`` new histories start empty.
    """
    stored = {"consolidate_city": inputs.commune_days,
              "consolidate_station": inputs.station_days,
              "consolidate_station_statement": inputs.reading_days}
    with wh.change():
        for table in (RAW, QUARANTINE, LANDING_INDEX, LANDING_RUNS, *STAR_TABLES):
            wh.create(table)
        for table in HISTORY_TABLES:
            wh.create(table, stored[table] if seed else None)


def input_chunks(inputs: FeedInputs) -> dict[str, DataFrame]:
    """All fetched chunks by the table that holds them, the commune list under its feed name."""
    return {"feed_documents": inputs.feed_documents,
            "commune_documents": inputs.commune_documents.withColumn("feed_name", F.lit(COMMUNE_FEED))}


def input_files(chunks: DataFrame) -> dict[int, str] | None:
    """Path of every file read for ``chunks`` by a number that changes with the file or with how it is read.

    Needs no column of the file. None for rows that come from no file.
    """
    if not chunks.inputFiles():
        return None
    try:
        found = chunks.select(F.col("_metadata.file_path").alias("path"), file_number(chunks).alias("file")).distinct().collect()
    except AnalysisException:  # rows of several scans
        return None
    return {row["file"]: row["path"] for row in found}


def file_number(chunks: DataFrame) -> Column:
    return F.xxhash64(F.lit(chunks.semanticHash()), *[F.col(f"_metadata.{name}") for name in ("file_path", "file_size", "file_modification_time")])


def index_chunks(wh: Warehouse, inputs: FeedInputs) -> None:
    """Bring the index of all chunks up to date, reading the bodies of new and changed files only."""
    for source, chunks in input_chunks(inputs).items():
        known = wh.read(LANDING_INDEX).where(F.col("source") == source)
        before = {row["file"] for row in known.select("file").distinct().collect()}
        files = input_files(chunks)
        if files is not None and files.keys() == before:
            continue
        new = chunks.withColumn("file", F.lit(None).cast("bigint"))
        if files is not None:
            paths = [path for number, path in files.items() if number not in before]
            # A scan of all files needs no list of them.
            new = chunks if not before else chunks.where(F.col("_metadata.file_path").isin(paths))
            new = new.withColumn("file", file_number(chunks))
        read = with_content(new, "file", F.xxhash64("doc_id", "fetched_at", "http_status", "body").alias("fingerprint"),
                            F.json_array_length("body").cast("long").alias("records"))
        read = read.select(F.lit(source).alias("source"), "*").select(*columns(LANDING_INDEX_SCHEMA)).checkpoint()
        gone = F.coalesce(~F.col("file").isin(list(files or ())), F.lit(True))
        days = [row[0] for row in read.union(known.where(gone)).select("load_date").distinct().collect()]
        kept = wh.read(LANDING_INDEX, days).where((F.col("source") != source) | ~gone)
        wh.replace_parts(LANDING_INDEX, kept.union(read), emptied=map(part_name, days))


def feed_day_fetches(wh: Warehouse, networks: DataFrame) -> DataFrame:
    """The fetch that counts for every feed-day that the raw table should hold, one row each.

    ``fetched_at`` is NULL for a configured feed that has no fetch on a date on
    which others have some. ``fingerprint`` changes with any chunk of the fetch.
    """
    index = wh.read(LANDING_INDEX)
    stations = index.where("source = 'feed_documents'").join(networks.select("feed_name").distinct(), "feed_name", "left_semi")
    chunks = stations.unionByName(index.where("source = 'commune_documents'"))
    prints = chunks.groupBy(*FETCH_KEY).agg(F.bit_xor("fingerprint").alias("fingerprint"), F.sum("records").alias("records"))
    latest = fetch_summary(chunks).where(~F.col("superseded")).join(prints, FETCH_KEY)
    missing = unfetched_feed_days(stations, networks).select(F.col("nom").alias("feed_name"), F.col("date").alias("load_date"))
    return latest.unionByName(missing, allowMissingColumns=True).fillna({"fingerprint": 0, "arrays": 0}).drop("superseded")


def land(wh: Warehouse, inputs: FeedInputs, day: dt.date | None = None, feed_name: str | None = None) -> None:
    """Write the raw rows of every feed-day whose latest fetch is new or changed.

    ``day`` and ``feed_name`` limit the landing to one load date and to one feed.

    All other feed-days keep their files. Refused chunks go to the quarantine table, and
    the run is noted with each feed-day that it landed.
    """
    with wh.change():
        index_chunks(wh, inputs)
        feed_day = ["nom", "date"]
        fetches = feed_day_fetches(wh, inputs.networks).withColumns({"nom": F.col("feed_name"), "date": F.col("load_date")})
        log = wh.read(LANDING_RUNS)
        wanted = F.lit(True)
        if day is not None:
            wanted &= F.col("date") == F.lit(day)
        if feed_name is not None:
            wanted &= F.col("nom") == feed_name
        fetches, log = fetches.where(wanted).checkpoint(), log.where(wanted)
        changed = fetches.join(log, [*feed_day, "fingerprint"], "left_anti").checkpoint()
        gone = log.join(fetches, feed_day, "left_anti").select(*feed_day).collect()
        landed = changed.select(*feed_day, "failed", "arrays").collect()
        if not landed and not gone:
            return

        both = input_chunks(inputs)
        communes = F.col("nom") == COMMUNE_FEED
        rows = (raw_rows(both["feed_documents"], changed.where(~communes & F.col("failed").isNotNull()))
                .unionByName(raw_rows(both["commune_documents"], changed.where(communes)))
                .unionByName(empty_rows(changed.where("failed is null"))))
        keys = wh.read(LANDING_INDEX).where("content = 'array'").join(changed, FETCH_KEY, "left_semi")
        assert_writable(keys, RAW, [*FETCH_KEY, "doc_id"], ["feed_name", "load_date"])
        filled = {part_name(row["date"], row["nom"]) for row in landed if row["failed"] is not False or row["arrays"]}
        left = {part_name(row["date"], row["nom"]) for row in [*landed, *gone]}
        wh.replace_parts(RAW, rows, filled, left - filled)

        days = {row["date"] for row in [*landed, *gone]}
        chunks = wh.read(LANDING_INDEX, days).join(inputs.networks.select("feed_name").union(
            wh.spark.createDataFrame([(COMMUNE_FEED,)], "feed_name string")).distinct(), "feed_name", "left_semi")
        wh.replace_parts(QUARANTINE, refused(chunks), emptied=map(part_name, days))
        _log_run(wh, fetches.where(F.col("date").isin(list(days))), changed, days, wh.read(LANDING_RUNS, days).where(~wanted))


def _log_run(wh: Warehouse, fetches: DataFrame, changed: DataFrame, days: set[dt.date], others: DataFrame) -> None:
    """Note the feed-days that this landing run added or changed, and the chunks they now hold, beside the ``others`` of those days."""
    before = wh.read(LANDING_RUNS)
    run = before.agg(F.coalesce(F.max("last_run"), F.lit(0)) + 1).first()[0]
    known = (fetches.join(changed.select("nom", "date", F.lit(1).alias("landed")), ["nom", "date"], "left")
             .join(wh.read(LANDING_RUNS, days).drop("chunks", "fingerprint"), ["nom", "date"], "left"))
    chunks = F.when(F.col("failed"), 0).otherwise(F.col("arrays")).cast("long")
    wh.replace_parts(LANDING_RUNS, known.select(
        "nom", "date", chunks.alias("chunks"), F.when(F.col("landed") == 1, F.lit(run)).otherwise(F.col("last_run")).alias("last_run"),
        (F.coalesce("runs", F.lit(0)) + F.coalesce("landed", F.lit(0))).alias("runs"), "fingerprint").unionByName(others), emptied=map(part_name, days))


def landing_report(wh: Warehouse) -> DataFrame:
    """Per feed-day its raw chunks, the newest run that landed it, and whether an earlier run had too.

    A feed without a usable fetch on a date counts 0 chunks.
    """
    return wh.read(LANDING_RUNS).select("date", "nom", "chunks", "last_run", (F.col("runs") > 1).alias("landed_again"))


def keep_fetched_readings(wh: Warehouse, inputs: FeedInputs) -> None:
    """Store the readings of every good fetch, unreadable records set aside with a reason."""
    with wh.change():
        wh.reset(FETCHED_READINGS)
        wh.replace_parts(FETCHED_READINGS, fetched_readings(inputs.feed_documents, inputs.networks).checkpoint())


def newest_fetch_day(inputs: FeedInputs) -> dt.date | None:
    """Greatest load date with a fetch of a configured feed or of the commune list.

    Found without parsing any payload; it is the newest landed day unless
    every fetch of that day was refused.
    """
    feeds = inputs.networks.select("feed_name")
    station_days = inputs.feed_documents.join(feeds, "feed_name", "left_semi").select("load_date")
    commune_days = inputs.commune_documents.select("load_date")
    return station_days.unionByName(commune_days).agg(F.max("load_date")).first()[0]


def landed_days(wh: Warehouse) -> list[dt.date]:
    """Load dates present in the raw table, oldest first."""
    return wh.days(RAW)


def refresh_day(wh: Warehouse, inputs: FeedInputs, day: dt.date) -> None:
    """One complete run for ``day``: land its fetches, merge histories, upsert the star."""
    prepare(wh, inputs)
    land(wh, inputs, day)
    catch_up(wh, inputs.networks, [day])


def incremental_refresh(wh: Warehouse, inputs: FeedInputs) -> DataFrame:
    """Land every fetch, then run every landed day in ascending order; return the fact.

    All landed days are applied in one pass with the result of running them
    one by one. Safe to stop and restart: the tables of the merge become current together, and
    rerunning changes nothing.
    """
    prepare(wh, inputs)
    land(wh, inputs)
    catch_up(wh, inputs.networks, landed_days(wh))
    return wh.read("fact_station_statement")


def full_refresh(wh: Warehouse, inputs: FeedInputs) -> DataFrame:
    """Rebuild every history, dimension and fact table from the newest landed day only.

    Stored history is dropped: the histories become that day's staged rows,
    the dimensions their attributes, and the fact that day's readings of
    stations staged the same day. ``undo_full_refresh`` brings everything back
    as it was. Returns the rebuilt fact.
    """
    with wh.change():
        wh.keep_replaced()
        prepare(wh, inputs, seed=False)
        newest = newest_fetch_day(inputs)
        if newest is not None:
            land(wh, inputs, newest)
            if wh.read(RAW, [newest]).isEmpty():
                # Every fetch of that day was refused: the newest landed day is older.
                land(wh, inputs)
                newest = max(landed_days(wh), default=None)
        for table in HISTORY_TABLES + STAR_TABLES:
            wh.reset(table)
        if newest is not None:
            catch_up(wh, inputs.networks, [newest])
    return wh.read("fact_station_statement")


def undo_full_refresh(wh: Warehouse) -> None:
    """Return all tables, the raw one and the landing logs included, to their rows before the last full refresh.

    The next daily job goes on as if the rebuild had never happened.
    """
    wh.restore_replaced()


def backfill_from_raw(wh: Warehouse, inputs: FeedInputs) -> DataFrame:
    """Rebuild the commune, station and reading histories from every landed day, oldest first.

    The histories start empty, so each day's history is that day's staged
    rows, stations resolved against the newest commune day landed by then.
    Returns the station history.
    """
    with wh.change():
        prepare(wh, inputs, seed=False)
        land(wh, inputs)
        for table in HISTORY_TABLES:
            wh.reset(table)
        catch_up(wh, inputs.networks, landed_days(wh), star=False)
    return wh.read("consolidate_station")
