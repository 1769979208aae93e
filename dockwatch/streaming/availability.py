"""Current bikes and free docks of every station, kept from a stream of fetch chunks.

The current reading of a station is the newest one of the newest fetch that holds it. Chunks
may arrive in any order. A micro-batch compares its readings with the stored
current ones, so earlier readings are read only when a fetch turns out to have
failed after it had set the current reading of some station.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockwatch import schemas
from dockwatch.functions import payload_content
from dockwatch.operators.intraday import readings_of, unreadable_readings
from dockwatch.plans.warehouse import CURRENT, FAILED_FETCHES, FETCHED_READINGS, Warehouse
from dockwatch.sources.landing import FETCH_KEY, with_content
from dockwatch.streaming.feeds import days_of, start_chunk_stream

#: More than any count; a missing count ranks as the most.
MISSING = 2 ** 31


def current_readings(readings: DataFrame) -> DataFrame:
    """Of each station the reading of the latest load date, fetch and reading time; then that with fewest bikes and docks."""
    fewest = lambda count: (-F.coalesce(F.col(count).cast("long"), F.lit(MISSING))).alias(f"fewest_{count}")
    columns: list[Column | str] = ["load_date", "fetched_at", "last_statement_date", fewest("bicycle_available"),
                                   fewest("bicycle_docks_available"), "feed_name", "bicycle_available", "bicycle_docks_available"]
    newest = readings.groupBy("station_id").agg(F.max(F.struct(*columns)).alias("newest"))
    return newest.select("station_id", "newest.*").select(*schemas.columns(schemas.CURRENT_AVAILABILITY))


def earlier_readings(wh: Warehouse, stations: DataFrame) -> DataFrame:
    """Current readings of ``stations`` (``station_id``) from all stored readings of fetches that did not fail.

    Days are searched newest first, twice as many each time, until every station has one.
    """
    found = wh.spark.createDataFrame([], schemas.CURRENT_AVAILABILITY)
    days, span = wh.days(FETCHED_READINGS)[::-1], 1
    while days and not stations.isEmpty():
        searched, days, span = days[:span], days[span:], 2 * span
        stored = wh.read(FETCHED_READINGS, searched).where("reason is null").join(stations, "station_id", "left_semi")
        newest = current_readings(stored.join(wh.read(FAILED_FETCHES, searched), FETCH_KEY, "left_anti")).checkpoint()
        found, stations = found.unionByName(newest), stations.join(newest, "station_id", "left_anti").checkpoint()
    return found


def update_current_availability(wh: Warehouse, networks: DataFrame, batch: DataFrame) -> None:
    """Bring the current readings up to date with a micro-batch of chunks.

    A batch that is replayed after a stop stores nothing twice and gives the same readings.
    """
    networks = networks.dropDuplicates(["feed_name"])
    chunks = batch.join(networks, "feed_name", "left_semi")
    contents = with_content(chunks).checkpoint()
    days = days_of(contents)
    arrays = chunks.where(payload_content(F.col("http_status"), F.col("body")) == "array")
    readings = readings_of(arrays, networks).checkpoint()
    wh.append(FETCHED_READINGS, readings.join(wh.read(FETCHED_READINGS, days).select("doc_id"), "doc_id", "left_anti").checkpoint())
    failed = contents.where("content = 'failed'").select(*FETCH_KEY).distinct()
    wh.append(FAILED_FETCHES, failed.join(wh.read(FAILED_FETCHES, days), FETCH_KEY, "left_anti").checkpoint())

    current = wh.read(CURRENT)
    withdrawn = current.join(failed, FETCH_KEY, "left_semi").select("station_id").checkpoint()
    kept = current.join(withdrawn, "station_id", "left_anti")
    arrived = readings.where("reason is null").join(wh.read(FAILED_FETCHES, days), FETCH_KEY, "left_anti")
    columns = schemas.columns(schemas.CURRENT_AVAILABILITY)
    wh.publish(CURRENT, current_readings(kept.unionByName(arrived.select(*columns)).unionByName(earlier_readings(wh, withdrawn))))


def records_set_aside(wh: Warehouse) -> DataFrame:
    """Records of fetches that did not fail which give no reading, with ``doc_id`` and the reason."""
    return unreadable_readings(wh.read(FETCHED_READINGS).join(wh.read(FAILED_FETCHES), FETCH_KEY, "left_anti"))


def start_current_availability(spark: SparkSession, source: str, wh: Warehouse, networks: DataFrame,
                               *, max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start keeping ``wh``'s current readings from chunk files matching ``source`` (a folder or glob)."""
    for table in (FETCHED_READINGS, FAILED_FETCHES, CURRENT):
        wh.create(table)
    return start_chunk_stream(spark, source, wh, "availability", lambda df: update_current_availability(wh, networks, df),
                              max_files=max_files, available_now=available_now)
