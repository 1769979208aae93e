"""Analytics over the star schema and the histories.

Aggregations run before joins, so the shuffle carries one row per group
rather than one row per reading; partial (map-side) aggregation keeps a hot
city or station from overloading one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Cities shown by the free-dock view (compared lower-cased, untrimmed).
FREE_DOCK_CITIES = ("paris", "nantes", "strasbourg", "toulouse")


def available_emplacement_by_city(dim_city: DataFrame, fact: DataFrame,
                                  cities: tuple[str, ...] = FREE_DOCK_CITIES) -> DataFrame:
    """Free docks per city id of the current fact, for the named cities only."""
    per_city = fact.groupBy("city_id").agg(
        F.sum("bicycle_docks_available").alias("sum_bicycle_docks_available"))
    named = dim_city.where(F.lower(F.col("name")).isin(*cities)).select("id", "name")
    return (named.join(per_city, named["id"] == per_city["city_id"], "inner")
            .select("name", F.col("sum_bicycle_docks_available").cast("bigint")))


def mean_bicycle_available_by_station(dim_station: DataFrame, fact: DataFrame) -> DataFrame:
    """Mean available bikes per station of the fact (named ``avg_dock_available``)."""
    per_station = fact.groupBy("station_id").agg(
        F.avg("bicycle_available").alias("avg_dock_available"))
    return (dim_station.join(per_station, dim_station["id"] == per_station["station_id"], "inner")
            .select("name", "code", "address", F.col("avg_dock_available").cast("double")))


def total_capacity_by_city(dim_station: DataFrame, fact: DataFrame, dim_city: DataFrame) -> DataFrame:
    """Capacity of stations with a current reading, per commune name (namesakes merged)."""
    stations = dim_station.select(F.col("id").alias("station_id"), "capacity")
    cities = dim_city.select(F.col("id").alias("city_id"), F.col("name").alias("city_name"))
    # Summed per commune first, so that a commune with many stations joins as one row.
    per_city = (fact.select("station_id", "city_id").join(stations, "station_id", "inner")
                .groupBy("city_id").agg(F.sum("capacity").alias("capacity")))
    return (per_city.join(cities, "city_id", "inner")
            .groupBy("city_name")
            .agg(F.sum("capacity").cast("bigint").alias("total_capacity")))


def map_station(dim_station: DataFrame, fact: DataFrame) -> DataFrame:
    """Geolocated stations with their current availability."""
    readings = fact.select("station_id", "bicycle_docks_available", "bicycle_available",
                           "last_statement_date")
    located = dim_station.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return (located.join(readings, located["id"] == readings["station_id"], "inner")
            .select("id", "code", "name", "address", "latitude", "longitude", "status", "capacity",
                    "bicycle_docks_available", "bicycle_available", "last_statement_date"))


def stale_stations(dim_station: DataFrame, fact: DataFrame) -> DataFrame:
    """Fact rows older than the newest reading day, with how many days they lag."""
    newest = fact.select(F.max("created_date")).scalar()
    behind = fact.where(F.col("created_date") < newest).select(
        "station_id", F.col("created_date").alias("last_seen_date"),
        F.datediff(newest, F.col("created_date")).alias("days_behind"))
    names = dim_station.select(F.col("id").alias("station_id"), "name")
    return (behind.join(names, "station_id", "left")
            .select("station_id", "name", "last_seen_date", F.col("days_behind").cast("int")))


def multi_day_mean_bikes(reading_history: DataFrame, dim_station: DataFrame) -> DataFrame:
    """Mean available bikes per station over the whole reading history."""
    per_station = reading_history.groupBy("station_id").agg(
        F.avg("bicycle_available").alias("avg_bicycle_available"),
        F.count("bicycle_available").alias("readings"))
    stations = dim_station.select(F.col("id").alias("station_id"), "name", "code", "address")
    return (stations.join(per_station, "station_id", "inner")
            .select("station_id", "name", "code", "address",
                    F.col("avg_bicycle_available").cast("double"), F.col("readings").cast("bigint")))


def daily_free_docks_by_city(reading_history: DataFrame, station_history: DataFrame) -> DataFrame:
    """Free docks per commune code and day over the whole history.

    Each reading pairs with every station row of the same id and day; repeated
    station rows therefore repeat the reading, and unpaired readings drop.
    """
    stations = station_history.select(F.col("id").alias("station_id"), "created_date", "city_code")
    return (reading_history.select("station_id", "created_date", "bicycle_docks_available")
            .join(stations, ["station_id", "created_date"], "inner")
            .groupBy("created_date", "city_code")
            .agg(F.sum("bicycle_docks_available").cast("bigint").alias("sum_bicycle_docks_available"),
                 F.count(F.lit(1)).alias("readings")))


def daily_capacity_by_city(station_history: DataFrame) -> DataFrame:
    """Total capacity and station rows per commune code and day."""
    return (station_history.groupBy("created_date", "city_code")
            .agg(F.sum("capacity").cast("bigint").alias("total_capacity"),
                 F.count(F.lit(1)).alias("station_rows")))


def orphan_readings(reading_history: DataFrame, station_history: DataFrame) -> DataFrame:
    """Readings without a station row for the same station and day."""
    stations = station_history.select(F.col("id").alias("station_id"), "created_date")
    return (reading_history.join(stations, ["station_id", "created_date"], "left_anti")
            .select(*reading_history.columns))


def unresolved_city_codes(station_history: DataFrame, dim_city: DataFrame, since) -> DataFrame:
    """Station rows from ``since`` on whose commune code is NULL or unknown to ``dim_city``."""
    recent = station_history.where(F.col("created_date") >= F.lit(since))
    known = dim_city.select(F.col("id").alias("city_code"))
    return (recent.join(known, "city_code", "left_anti")
            .select("id", "created_date", "city_name", "city_code"))


def history_high_water_marks(histories: dict[str, DataFrame]) -> DataFrame:
    """Newest day, rows on it and effective merge mark of each history table."""
    frames = []
    for name, df in histories.items():
        per_day = df.groupBy("created_date").agg(F.count(F.lit(1)).alias("n"))
        frames.append(per_day.agg(
            F.max("created_date").alias("newest_date"),
            F.coalesce(F.max_by("n", "created_date"), F.lit(0)).cast("bigint").alias("rows_at_newest"),
        ).select(F.lit(name).alias("table_name"), "newest_date", "rows_at_newest",
                 F.coalesce(F.col("newest_date"), F.lit("1900-01-01").cast("date")).alias("effective_mark")))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


VERSIONED = ("code", "name", "city_name", "city_code", "address", "longitude", "latitude", "status", "capacity")


def _station_days(station_history: DataFrame) -> DataFrame:
    """Per station and day, how many differing rows there are, and the attributes of one."""
    return (station_history.where(F.col("id").isNotNull())
            .select("id", "created_date", F.struct(*VERSIONED).alias("seen")).distinct()
            .groupBy("id", "created_date").agg(F.count(F.lit(1)).alias("differing_rows"), F.first("seen").alias("seen")))


def conflicting_station_days(station_history: DataFrame) -> DataFrame:
    """Stations with several differing rows on a day, which versions leave out."""
    return _station_days(station_history).where("differing_rows > 1").select("id", "created_date", "differing_rows")


def station_versions(station_history: DataFrame) -> DataFrame:
    """Dated versions of every station's attributes, without gaps or overlaps.

    A version starts when any attribute differs from the station's day before
    in the history, NULL being equal to NULL, and lasts until the next one
    starts. Days without the station end nothing. Days with conflicting rows
    are left out.
    """
    by_day = Window.partitionBy("id").orderBy("created_date")
    changed = ~F.lag("seen").over(by_day).eqNullSafe(F.col("seen"))
    days = _station_days(station_history).where("differing_rows = 1").withColumn("changed", changed.cast("int"))
    versions = (days.withColumn("version", F.sum("changed").over(by_day).cast("int"))
                .groupBy("id", "version")
                .agg(F.min("created_date").alias("valid_from"), F.count(F.lit(1)).alias("days_seen"), F.first("seen").alias("seen")))
    following = F.lead("valid_from").over(Window.partitionBy("id").orderBy("version"))
    return versions.select("id", "version", "valid_from", F.date_sub(following, 1).alias("valid_to"), "days_seen", "seen.*")


def station_churn_by_day(station_history: DataFrame) -> DataFrame:
    """Per feed (station id prefix) and history day: stations present, appeared and vanished.

    A station appears on a day when it is present then but not on the
    previous day of the history, and vanishes when it was present on the
    previous day but not on that day. The first day has no previous day, so
    nothing appears or vanishes on it. Repeated rows count once.
    """
    # One row per history day, so this window holds only the day list.
    in_order = Window.orderBy("created_date")
    days = station_history.select("created_date").distinct().select(
        "created_date", F.lag("created_date").over(in_order).alias("previous_day"), F.lead("created_date").over(in_order).alias("next_day"))
    # All days of a station meet in one task, where each is compared with those before and after it.
    own_days = Window.partitionBy("id").orderBy("created_date")
    apart = lambda seen, day: (F.col(day).isNotNull() & ~seen.over(own_days).eqNullSafe(F.col(day))).cast("int")
    present = (station_history.where(F.col("id").isNotNull()).select("id", "created_date").repartition("id").distinct()
               .join(F.broadcast(days), "created_date", "left")
               .select("created_date", "next_day", F.substring_index("id", "-", 1).alias("id_prefix"),
                       apart(F.lag("created_date"), "previous_day").alias("appeared"), apart(F.lead("created_date"), "next_day").alias("leaves")))
    counts = present.groupBy("created_date", "next_day", "id_prefix").agg(
        F.count(F.lit(1)).alias("stations"), F.sum("appeared").alias("appeared"), F.sum("leaves").alias("leaves"))
    none = F.lit(0).cast("bigint")
    vanished = counts.where("leaves > 0").select(F.col("next_day").alias("created_date"), "id_prefix", none.alias("stations"), none.alias("appeared"),
                                                 F.col("leaves").alias("vanished"))
    return (counts.select("created_date", "id_prefix", "stations", "appeared", none.alias("vanished")).unionByName(vanished)
            .groupBy("created_date", "id_prefix").agg(*[F.sum(name).alias(name) for name in ("stations", "appeared", "vanished")]))


def docks_per_inhabitant_by_city(stations: DataFrame, fact: DataFrame, cities: DataFrame) -> DataFrame:
    """Every commune's stations with a current reading, their capacity, and docks per 1000 inhabitants.

    A commune without stations has 0 docks; one whose stations have no known capacity has NULL.
    """
    docks = (fact.select(F.col("station_id").alias("id"), "city_id").join(stations.select("id", "capacity"), "id", "left")
             .groupBy(F.col("city_id").alias("id")).agg(F.count(F.lit(1)).alias("stations"), F.sum("capacity").alias("total_capacity")))
    joined = cities.select("id", "name", "nb_inhabitants").join(docks, "id", "left")
    capacity = F.when(F.col("stations").isNull(), F.lit(0)).otherwise(F.col("total_capacity")).cast("bigint")
    return (joined.withColumns({"total_capacity": capacity, "stations": F.coalesce("stations", F.lit(0)).cast("bigint")})
            .withColumn("docks_per_1000", F.when(F.col("nb_inhabitants") > 0, 1000.0 * F.col("total_capacity") / F.col("nb_inhabitants")))
            .select("id", "name", "nb_inhabitants", "stations", "total_capacity", "docks_per_1000"))
