"""Named queries: each takes a Spark session and the folder of input tables.

Queries over the maintained warehouse first bring it up to date with
:func:`dockwatch.plans.refresh.incremental_refresh` (once per input folder
and Spark application; the job is idempotent anyway), then read its tables.
Warehouses live below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch import schemas
from dockwatch.operators import analytics, nearest, quality
from dockwatch.operators import lookup as lookups
from dockwatch.operators.merge import high_water_mark, latest_snapshot
from dockwatch.operators.staging import stg_city as stage_cities
from dockwatch.operators.staging import stg_station as stage_stations
from dockwatch.operators.staging import stg_station_statement as stage_readings
from dockwatch.plans import feeds, refresh
from dockwatch.plans.warehouse import CURRENT, FETCHED_READINGS, QUARANTINE, RAW, Warehouse
from dockwatch.session import warehouse_root
from dockwatch.streaming import start_current_availability
from dockwatch.sources import FeedInputs, land_commune_feed, land_station_feeds, quarantine_chunks, read_inputs

_lock = threading.Lock()
_built: set[str] = set()


def _build(spark: SparkSession, data_dir: str, purpose: str, job) -> Warehouse:
    """Run ``job`` once per warehouse folder; later calls reuse the stored tables."""
    root = warehouse_root(spark, data_dir, purpose)
    with _lock:
        wh = Warehouse(spark, root)
        if root not in _built:
            job(wh, read_inputs(spark, data_dir))
            _built.add(root)
        return wh


def current_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """The warehouse after the daily job has run over every landed fetch, star included."""
    return _build(spark, data_dir, "incremental", refresh.incremental_refresh)


def history_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """The same warehouse; if its star is refused, one that keeps the histories only."""
    try:
        return current_warehouse(spark, data_dir)
    except quality.DataQualityError:
        def job(wh: Warehouse, inputs: FeedInputs) -> None:
            refresh.prepare(wh, inputs)
            refresh.land(wh, inputs)
            refresh.catch_up(wh, inputs.networks, refresh.landed_days(wh), star=False)
        return _build(spark, data_dir, "histories", job)


def unchecked_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """The same tables when the daily job's write gates pass; built without them otherwise.

    Quality reports use it to show the faults a rejected load would have written.
    """
    try:
        return current_warehouse(spark, data_dir)
    except quality.DataQualityError:
        def job(wh: Warehouse, inputs: FeedInputs) -> None:
            refresh.prepare(wh, inputs)
            refresh.land(wh, inputs)
            refresh.catch_up(wh, inputs.networks, refresh.landed_days(wh), strict=False)
        return _build(spark, data_dir, "unchecked", job)


def _inputs(spark: SparkSession, data_dir: str) -> FeedInputs:
    return read_inputs(spark, data_dir)


# Landing and staging ------------------------------------------------------

def _landed(spark: SparkSession, data_dir: str) -> Warehouse:
    def job(wh: Warehouse, inputs: FeedInputs) -> None:
        refresh.prepare(wh, inputs)
        refresh.land(wh, inputs)
    return _build(spark, data_dir, "landing", job)


def land_station_feeds_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw table rows of the station feeds after landing every fetch."""
    return _landed(spark, data_dir).read(RAW).where(F.col("nom") != schemas.COMMUNE_FEED)


def land_commune_feed_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw table rows of the commune list after landing every fetch."""
    return _landed(spark, data_dir).read(RAW).where(F.col("nom") == schemas.COMMUNE_FEED)


def quarantined_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunks refused at landing, as stored in the quarantine table."""
    return _landed(spark, data_dir).read(QUARANTINE)


def stg_city(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = _inputs(spark, data_dir)
    return stage_cities(land_commune_feed(inputs.commune_documents))


def stg_station(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = _inputs(spark, data_dir)
    return stage_stations(land_station_feeds(inputs.feed_documents, inputs.networks), inputs.networks)


def stg_station_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = _inputs(spark, data_dir)
    return stage_readings(land_station_feeds(inputs.feed_documents, inputs.networks), inputs.networks)


def check_json_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = _inputs(spark, data_dir)
    return (quarantine_chunks(inputs.feed_documents, "feed_documents")
            .unionByName(quarantine_chunks(inputs.commune_documents, "commune_documents")))


# Readings of every fetch -------------------------------------------------------

def _fetched_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir, "readings", refresh.keep_fetched_readings).read(FETCHED_READINGS)


# Stored history, as given ----------------------------------------------------

def latest_station_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_snapshot(_inputs(spark, data_dir).station_days)


def history_high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = _inputs(spark, data_dir)
    return analytics.history_high_water_marks({
        "station_days": inputs.station_days,
        "reading_days": inputs.reading_days,
        "commune_days": inputs.commune_days,
    })


def orphan_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = _inputs(spark, data_dir)
    return analytics.orphan_readings(inputs.reading_days, inputs.station_days)


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = _inputs(spark, data_dir)
    rules = [("station_days", inputs.station_days, ["id", "created_date"], ["id", "code", "created_date"]),
             ("reading_days", inputs.reading_days, ["station_id", "created_date"],
              ["station_id", "created_date"]),
             ("commune_days", inputs.commune_days, ["id", "created_date"], ["id", "created_date"])]
    frames = [quality.primary_key_summary(df, name, keys, req) for name, df, keys, req in rules]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


# Maintained histories and star --------------------------------------------------

def consolidate_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_warehouse(spark, data_dir).read("consolidate_city")


def consolidate_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_warehouse(spark, data_dir).read("consolidate_station")


def consolidate_station_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_warehouse(spark, data_dir).read("consolidate_station_statement")


def dim_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_warehouse(spark, data_dir).read("dim_city")


def dim_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_warehouse(spark, data_dir).read("dim_station")


def fact_station_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_warehouse(spark, data_dir).read("fact_station_statement")


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job over every landed fetch and return the fact."""
    return fact_station_statement(spark, data_dir)


def refresh_one_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """One run on the stored warehouse for its newest stored day; that day's station history."""
    def job(wh: Warehouse, inputs: FeedInputs) -> None:
        run_date = high_water_mark(inputs.station_days, "created_date")
        refresh.refresh_day(wh, inputs, run_date)
    wh = _build(spark, data_dir, "one-day", job)
    run_date = high_water_mark(_inputs(spark, data_dir).station_days, "created_date")
    return wh.read("consolidate_station").where(F.col("created_date") == F.lit(run_date))


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _build(spark, data_dir, "full", refresh.full_refresh)
    return wh.read("fact_station_statement")


def backfill_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _build(spark, data_dir, "backfill", refresh.backfill_from_raw)
    return wh.read("consolidate_station")


def city_code_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = history_warehouse(spark, data_dir)
    return lookups.city_code_lookup(wh.read("consolidate_city"), _inputs(spark, data_dir).networks)


def lookup_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = history_warehouse(spark, data_dir)
    return lookups.lookup_name_conflicts(wh.read("consolidate_city"), _inputs(spark, data_dir).networks)


def unresolved_city_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station rows of the days the job merges (from the stored mark on) with an unknown commune."""
    wh = unchecked_warehouse(spark, data_dir)
    since = high_water_mark(_inputs(spark, data_dir).station_days, "created_date")
    return analytics.unresolved_city_codes(wh.read("consolidate_station"), wh.read("dim_city"), since)


# Analytics -----------------------------------------------------------------------

def available_emplacement_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = current_warehouse(spark, data_dir)
    return analytics.available_emplacement_by_city(wh.read("dim_city"), wh.read("fact_station_statement"))


def mean_bicycle_available_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = current_warehouse(spark, data_dir)
    return analytics.mean_bicycle_available_by_station(wh.read("dim_station"),
                                                       wh.read("fact_station_statement"))


def total_capacity_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = current_warehouse(spark, data_dir)
    return analytics.total_capacity_by_city(wh.read("dim_station"), wh.read("fact_station_statement"),
                                            wh.read("dim_city"))


def map_station(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = current_warehouse(spark, data_dir)
    return analytics.map_station(wh.read("dim_station"), wh.read("fact_station_statement"))


def nearest_station_with_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every station without bikes the nearest one that has some."""
    return nearest.nearest_station_with_bikes(map_station(spark, data_dir))


def docks_per_inhabitant_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Docks of every commune beside its population."""
    wh = current_warehouse(spark, data_dir)
    return analytics.docks_per_inhabitant_by_city(wh.read("dim_station"), wh.read("fact_station_statement"), wh.read("dim_city"))


def retire_vanished_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring a warehouse of its own up to date and take vanished stations out of it; the stations removed."""
    inputs = _inputs(spark, data_dir)
    wh = Warehouse(spark, warehouse_root(spark, data_dir, f"retired-{uuid.uuid4().hex}"))
    refresh.incremental_refresh(wh, inputs)
    return feeds.retire_vanished_stations(wh, inputs.networks)


def stale_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = current_warehouse(spark, data_dir)
    return analytics.stale_stations(wh.read("dim_station"), wh.read("fact_station_statement"))


def multi_day_mean_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = current_warehouse(spark, data_dir)
    return analytics.multi_day_mean_bikes(wh.read("consolidate_station_statement"), wh.read("dim_station"))


def daily_free_docks_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = history_warehouse(spark, data_dir)
    return analytics.daily_free_docks_by_city(wh.read("consolidate_station_statement"),
                                              wh.read("consolidate_station"))


def station_churn_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.station_churn_by_day(history_warehouse(spark, data_dir).read("consolidate_station"))


def station_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dated versions of every station's attributes over the maintained history."""
    return analytics.station_versions(history_warehouse(spark, data_dir).read("consolidate_station"))


def conflicting_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations with differing rows on one day, which the versions leave out."""
    return analytics.conflicting_station_days(history_warehouse(spark, data_dir).read("consolidate_station"))


def daily_capacity_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.daily_capacity_by_city(history_warehouse(spark, data_dir).read("consolidate_station"))


def register_views(spark: SparkSession, wh: Warehouse) -> list[str]:
    """Publish the four analytics results as temporary views over the current star.

    They are registered again whenever this session publishes a new fact, so
    reading a view by name always shows the current tables.
    """
    Warehouse.followers[wh.root] = lambda current: register_views(spark, current)
    dim_c, dim_s, fact = wh.read("dim_city"), wh.read("dim_station"), wh.read("fact_station_statement")
    frames = {
        "available_emplacement_by_city": analytics.available_emplacement_by_city(dim_c, fact),
        "mean_bicycle_available_by_station": analytics.mean_bicycle_available_by_station(dim_s, fact),
        "total_capacity_by_city": analytics.total_capacity_by_city(dim_s, fact, dim_c),
        "map_station": analytics.map_station(dim_s, fact),
    }
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return list(frames)


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the four views and count the rows each returns when read by name."""
    names = register_views(spark, current_warehouse(spark, data_dir))
    counts = [spark.table(name).select(F.lit(name).alias("view_name"),
                                        F.count(F.lit(1)).alias("rows")) for name in names]
    out = counts[0]
    for frame in counts[1:]:
        out = out.unionByName(frame)
    return out


# Quality over the star as the daily job produces it ------------------------------------

def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = _inputs(spark, data_dir)
    wh = unchecked_warehouse(spark, data_dir)
    rules = [("station_days", inputs.station_days, ["id", "code", "created_date"]),
             ("commune_days", inputs.commune_days, ["id", "created_date"]),
             ("reading_days", inputs.reading_days, ["station_id", "created_date"]),
             ("dim_station", wh.read("dim_station"), ["id"]),
             ("dim_city", wh.read("dim_city"), ["id"]),
             ("fact_station_statement", wh.read("fact_station_statement"),
              ["station_id", "city_id", "created_date"])]
    frames = [quality.count_nulls(df, name, cols) for name, df, cols in rules]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = unchecked_warehouse(spark, data_dir)
    return (quality.find_repeated_values(wh.read("dim_station"), "dim_station", "id")
            .unionByName(quality.find_repeated_values(wh.read("dim_city"), "dim_city", "id")))


def check_unique_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = _inputs(spark, data_dir)
    wh = unchecked_warehouse(spark, data_dir)
    return (quality.find_repeated_tuples(inputs.station_days, "station_days", ["id", "created_date"])
            .unionByName(quality.find_repeated_tuples(inputs.commune_days, "commune_days",
                                                      ["id", "created_date"]))
            .unionByName(quality.find_repeated_tuples(wh.read("fact_station_statement"),
                                                      "fact_station_statement",
                                                      ["station_id", "city_id", "created_date"])))


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = unchecked_warehouse(spark, data_dir)
    return quality.find_missing_references(wh.read("fact_station_statement"), wh.read("dim_station"),
                                           wh.read("dim_city"))


# Streaming -----------------------------------------------------------------------------

def _feed_stream_source(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/feed_documents*.parquet"


def streaming_current_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep every station's current reading from the chunk stream; the readings once all files are in."""
    def job(wh: Warehouse, inputs: FeedInputs) -> None:
        start_current_availability(spark, _feed_stream_source(data_dir), wh, inputs.networks).awaitTermination()
    return _build(spark, data_dir, "stream-availability", job).read(CURRENT).drop("feed_name")
