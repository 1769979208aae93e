"""Applying a sequence of daily runs in one pass.

Running days ``D1 < D2 < ... < Dn`` one after the other (see
:mod:`dockwatch.plans.refresh`) has a closed form, which this module
computes with one scan, one shuffle and one write per table instead of ``n``:

* A history takes day ``D`` exactly when ``D`` is on or after its mark at
  the start (the mark only moves to days already taken, and days ascend).
  Its new partitions are the old rows of each taken day that no staged row
  replaces, plus the staged rows.
* After run ``D`` the newest day of a history is the greatest of its
  starting mark and the taken days up to ``D`` that staged any row. The
  commune lookup of ``D``'s stations reads the commune snapshot of that day.
* A dimension upserted from the newest snapshot after every run ends with,
  for each id, its row in the latest snapshot day that holds it; the fact
  likewise ends with each station's reading of the latest newest-reading
  day that paired it with a station row.

Only per-day bookkeeping (a handful of dates) is computed on the driver;
every row goes through Spark joins and aggregations. Repeated keys within a
day, NULL required values and dangling references raise before the table
concerned is written.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockwatch import schemas
from dockwatch.operators.lookup import fill_city_codes, lookup_rows
from dockwatch.operators.merge import high_water_mark, merge_by_key
from dockwatch.operators.quality import DataQualityError, checked_days, writable_fault
from dockwatch.operators.quality import assert_references as _assert_references
from dockwatch.operators.quality import assert_writable as _assert_writable
from dockwatch.operators.staging import STG_READING_COLUMNS, STG_STATION_COLUMNS, station_records, stg_city
from dockwatch.plans.warehouse import RAW, Warehouse, part_name

#: Commune codes, of about 20 bytes each, up to which all tasks get the whole table of them.
CODES_SENT = 500_000
CITY, STATION, READING = "consolidate_city", "consolidate_station", "consolidate_station_statement"


def newest_after_runs(days: list[dt.date], mark: dt.date, staged_days: set[dt.date]) -> dict[dt.date, dt.date]:
    """Newest day of a history after each run, given the days that staged rows."""
    newest, after = mark, {}
    for day in days:
        if day >= mark and day in staged_days:
            newest = max(newest, day)
        after[day] = newest
    return after


def _in(column: str, days) -> F.Column:
    return F.col(column).isin(sorted(days)) if days else F.lit(False)


def _day_table(spark: SparkSession, rows: list[tuple], names: list[str]) -> DataFrame:
    """A small per-day table (one row per run day) built from driver-side dates."""
    schema = T.StructType([T.StructField(n, T.BooleanType() if n == "early" else T.DateType())
                           for n in names])
    return spark.createDataFrame(rows, schema)


def _latest_per_key(rows: DataFrame, key: str, order: str) -> DataFrame:
    """For each key, its rows with the greatest ``order``.

    A key holds at most one row per snapshot day, so each window partition is
    bounded by the number of days; repeats within a day (only possible when
    the write gates are off) are all kept.
    """
    newest = F.max(order).over(Window.partitionBy(key))
    return rows.withColumn("_newest", newest).where(F.col(order) == F.col("_newest")).drop("_newest")


def _write_history(wh: Warehouse, table: str, old: DataFrame, staged: DataFrame,
                   staged_days: set[dt.date]) -> None:
    keys = schemas.KEYS[table][0]
    replaced = old.where(_in("created_date", staged_days))
    wh.replace_parts(table, merge_by_key(replaced, staged, keys), filled=map(part_name, staged_days))


@dataclass(frozen=True)
class RunMarks:
    """Per run day, the newest day of each history after that run."""
    days: list[dt.date]
    city: dict[dt.date, dt.date]
    station: dict[dt.date, dt.date]
    reading: dict[dt.date, dt.date]
    # Faults of stored snapshots that runs before their day would merge into a dimension.
    snapshot_faults: tuple[str, ...] = ()


def catch_up(wh: Warehouse, networks: DataFrame, days: list[dt.date], *, star: bool = True,
             strict: bool = True) -> None:
    """Apply the runs of ``days`` (landed in the raw table) to histories and star.

    ``star=False`` maintains the histories only. ``strict=False`` writes
    without the key, NOT NULL and reference gates, for inspecting what a
    rejected load would have produced. All tables become current together.
    """
    with wh.change():
        marks = apply_histories(wh, networks, days, strict=strict)
        if star and marks is not None:
            apply_star(wh, marks, strict=strict)


def apply_histories(wh: Warehouse, networks: DataFrame, days: list[dt.date], *,
                    strict: bool = True) -> RunMarks | None:
    """Merge the runs of ``days`` into the three histories; None when there is no day.

    Tables read here keep their rows while the histories are written.
    """
    days = sorted(set(days))
    if not days:
        return None
    spark = wh.spark
    city0, station0, reading0 = wh.read(CITY), wh.read(STATION), wh.read(READING)
    mc, ms, mr = (high_water_mark(table, "created_date") for table in (city0, station0, reading0))
    raw = wh.read(RAW, days)
    city_taken = [d for d in days if d >= mc]
    station_taken = [d for d in days if d >= ms]
    reading_taken = [d for d in days if d >= mr]

    def snapshot_fault(history: DataFrame, mark: dt.date, dimension: str) -> str | None:
        """Fault of the stored rows of the newest day, which runs before that day would merge."""
        return writable_fault(history.where(F.col("created_date") == F.lit(mark)).select("id", "created_date"), dimension,
                              ["id", "created_date"], ["id"])

    # Communes.
    staged_city = stg_city(raw.where(_in("date", city_taken))).persist(StorageLevel.MEMORY_AND_DISK)
    city_days = checked_days(staged_city, CITY, *schemas.KEYS[CITY], "created_date", strict)
    nc = newest_after_runs(days, mc, city_days)
    # Runs before the mark day see its stored snapshot, which the commune merge may rewrite.
    early_city = {nc[d] for d in days if nc[d] > d and nc[d] in city_days}
    faults = []
    if early_city and strict:
        faults.append(snapshot_fault(city0, mc, "dim_city"))
    early_lookup_days = {nc[d] for d in station_taken if nc[d] > d and nc[d] in city_days}
    early_lookup = None
    if early_lookup_days:
        early_lookup = lookup_rows(city0.where(_in("created_date", early_lookup_days)), networks).withColumn("early", F.lit(True))
    _write_history(wh, CITY, city0, staged_city, city_days)
    staged_city.unpersist()

    # Stations and readings, parsed once.
    records = station_records(raw.where(_in("date", set(station_taken) | set(reading_taken))), networks)
    records = records.persist(StorageLevel.MEMORY_AND_DISK)
    city1 = wh.read(CITY)
    day_map = _day_table(spark, [(d, nc[d], nc[d] > d and nc[d] in city_days) for d in station_taken],
                         ["created_date", "lookup_date", "early"])
    lookup = (lookup_rows(city1.where(_in("created_date", {nc[d] for d in station_taken})), networks)
              .withColumnRenamed("created_date", "lookup_date").withColumn("early", F.lit(False)))
    if early_lookup is not None:
        lookup = lookup.unionByName(early_lookup.withColumnRenamed("created_date", "lookup_date"))
    stations = (records.where(_in("created_date", station_taken)).select(*STG_STATION_COLUMNS)
                .join(day_map, "created_date", "inner"))
    stations = (fill_city_codes(stations, lookup, ["lookup_date", "early"])
                .select(*schemas.columns(schemas.STATION_HISTORY))
                .persist(StorageLevel.MEMORY_AND_DISK))
    station_days = checked_days(stations, STATION, *schemas.KEYS[STATION], "created_date", strict)
    ns = newest_after_runs(days, ms, station_days)
    early_station = {ns[d] for d in days if ns[d] > d and ns[d] in station_days}
    if early_station and strict:
        faults.append(snapshot_fault(station0, ms, "dim_station"))
    _write_history(wh, STATION, station0, stations, station_days)
    stations.unpersist()

    readings = (records.where(_in("created_date", reading_taken)).select(*STG_READING_COLUMNS)
                .withColumnRenamed("id", "station_id").persist(StorageLevel.MEMORY_AND_DISK))
    reading_days = checked_days(readings, READING, *schemas.KEYS[READING], "created_date", strict)
    nr = newest_after_runs(days, mr, reading_days)
    _write_history(wh, READING, reading0, readings, reading_days)
    readings.unpersist()
    records.unpersist()

    return RunMarks(days, nc, ns, nr, tuple(f for f in faults if f))


def _upsert_dimension(wh: Warehouse, table: str, history: DataFrame, snapshot_days: set[dt.date],
                      columns: list[str], strict: bool) -> None:
    snaps = history.where(_in("created_date", snapshot_days)).select(*columns, "created_date")
    snaps = snaps.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if strict:
            _assert_writable(snaps, table, ["id", "created_date"], ["id"])
        updates = _latest_per_key(snaps, "id", "created_date").drop("created_date")
        wh.publish(table, merge_by_key(wh.read(table), updates, ["id"]))
    finally:
        snaps.unpersist()


def apply_star(wh: Warehouse, marks: RunMarks, *, strict: bool = True) -> None:
    """Upsert dimensions and fact as the runs recorded in ``marks`` do, one after another."""
    days, nc, ns, nr = marks.days, marks.city, marks.station, marks.reading
    if strict and marks.snapshot_faults:
        raise DataQualityError("; ".join(marks.snapshot_faults))
    city_snapshots = set(nc.values())
    dim_city0 = wh.read("dim_city")
    city_hist = wh.read(CITY)
    # The day each commune id becomes known to dim_city: before the runs, or its first snapshot.
    first_known = (dim_city0.select("id", F.lit(dt.date(1900, 1, 1)).alias("known_from"))
                   .unionByName(city_hist.where(_in("created_date", city_snapshots))
                                .select("id", F.col("created_date").alias("known_from")))
                   .groupBy("id").agg(F.min("known_from").alias("known_from")))
    _upsert_dimension(wh, "dim_city", city_hist, city_snapshots, schemas.columns(schemas.DIM_CITY),
                      strict)
    _upsert_dimension(wh, "dim_station", wh.read(STATION), set(ns.values()),
                      schemas.columns(schemas.DIM_STATION), strict)

    # Each newest-reading day, with the commune snapshot merged by the first run that
    # loads it: a commune unknown then stops that run. Without gates the last run counts.
    runs = {nr[day]: day for day in (reversed(days) if strict else days)}
    r_map = _day_table(wh.spark, [(r, nc[d]) for r, d in runs.items()], ["created_date", "known_by"])
    reading_days = set(runs)
    readings = wh.read(READING).where(_in("created_date", reading_days))
    stations = (wh.read(STATION).where(_in("created_date", reading_days))
                .select(F.col("id").alias("station_id"), "created_date", "city_code"))
    paired = readings.join(stations, ["station_id", "created_date"], "inner").join(r_map, "created_date")
    # Commune codes are resolved once each. Their table is small enough to be sent to the readings.
    codes = (stations.select("city_code").distinct().join(first_known, F.col("city_code") == F.col("id"))
             .select("city_code", "known_from").checkpoint())
    if codes.count() <= CODES_SENT:
        codes = F.broadcast(codes)
    candidates = paired.join(codes, "city_code", "left").select(
        "station_id",
        F.when(F.col("known_from") <= F.col("known_by"), F.col("city_code")).alias("city_id"),
        "bicycle_docks_available", "bicycle_available", "last_statement_date", "created_date",
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        latest = _latest_per_key(candidates, "station_id", "created_date")
        if strict:
            _assert_writable(candidates, "fact_station_statement", ["station_id", "created_date"],
                             schemas.KEYS["fact_station_statement"][1])
            _assert_references(latest, wh.read("dim_station"), wh.read("dim_city"))
        wh.publish("fact_station_statement",
                   merge_by_key(wh.read("fact_station_statement"), latest, ["station_id"]))
    finally:
        candidates.unpersist()
