"""Changes of single feeds in a running warehouse: a new feed, and stations that a feed dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwatch import schemas
from dockwatch.operators.lookup import city_code_lookup, fill_city_codes
from dockwatch.operators.merge import merge_by_key
from dockwatch.operators.quality import assert_references, assert_writable
from dockwatch.operators.staging import STG_READING_COLUMNS, STG_STATION_COLUMNS, station_records
from dockwatch.plans.refresh import feed_day_fetches, land
from dockwatch.plans.warehouse import RAW, Warehouse, part_name
from dockwatch.sources import FeedInputs

CITY, STATION, READING, FACT = "consolidate_city", "consolidate_station", "consolidate_station_statement", "fact_station_statement"


def onboard_feed(wh: Warehouse, inputs: FeedInputs, feed_name: str) -> None:
    """Load every landed day of one configured feed, however old, into all tables.

    For a feed that was configured after its first fetches had arrived. Rows of other feeds
    stay as they are, and loading the feed again changes nothing. Missing
    commune codes come from the newest communes.
    """
    with wh.change():
        land(wh, inputs, feed_name=feed_name)
        records = station_records(wh.read(RAW).where(F.col("nom") == feed_name), inputs.networks).checkpoint()
        stations = fill_city_codes(records.select(*STG_STATION_COLUMNS), city_code_lookup(wh.read(CITY), inputs.networks)).checkpoint()
        readings = records.select(*STG_READING_COLUMNS).withColumnRenamed("id", "station_id")
        for table, rows in ((STATION, stations), (READING, readings)):
            assert_writable(rows, table, *schemas.KEYS[table])
            days = [row[0] for row in rows.select("created_date").distinct().collect()]
            wh.replace_parts(table, merge_by_key(wh.read(table, days), rows, schemas.KEYS[table][0]), filled=map(part_name, days))

        # The newest history row of each station, and its newest reading of a day on which it was listed.
        own = stations.select("id").distinct()
        history = wh.read(STATION).join(own, "id", "left_semi")
        newest = lambda rows, key: rows.groupBy(key).agg(F.max_by(F.struct(*[c for c in rows.columns if c != key]), "created_date").alias("row")).select(key, "row.*")
        dimension = newest(history, "id").select(*schemas.columns(schemas.DIM_STATION))
        wh.publish("dim_station", merge_by_key(wh.read("dim_station"), dimension, ["id"]))
        listed = history.select(F.col("id").alias("station_id"), "created_date", "city_code")
        cities = wh.read("dim_city").select(F.col("id").alias("city_code"), F.col("id").alias("city_id"))
        fact = (newest(wh.read(READING).join(listed, ["station_id", "created_date"]), "station_id")
                .join(cities, "city_code", "left").select(*schemas.columns(schemas.FACT)).checkpoint())
        assert_writable(fact, FACT, *schemas.KEYS[FACT])
        assert_references(fact, wh.read("dim_station"), wh.read("dim_city"))
        wh.publish(FACT, merge_by_key(wh.read(FACT), fact, ["station_id"]))


def last_whole_days(wh: Warehouse, networks: DataFrame) -> DataFrame:
    """``feed_name, id_prefix, last_whole_day``: each feed's newest day with an undamaged fetch that lists stations."""
    whole = feed_day_fetches(wh, networks).where("not failed and arrays = chunks and records > 0")
    newest = whole.groupBy("feed_name").agg(F.max("load_date").alias("last_whole_day"))
    return newest.join(networks.select("feed_name", "id_prefix"), "feed_name")


def retire_vanished_stations(wh: Warehouse, networks: DataFrame) -> DataFrame:
    """Take stations that their feed no longer lists out of the station dimension and the fact.

    A station has vanished if its feed's last whole fetch does not list it and the history has no
    later row of it. The histories keep it, and it returns with its next report. A failed or damaged fetch retires nobody.
    Returns the removed stations with the day they were last seen.
    """
    with wh.change():
        last = last_whole_days(wh, networks).checkpoint()
        days = [row[0] for row in last.select("last_whole_day").distinct().collect()]
        fetches = last.select(F.col("feed_name").alias("nom"), F.col("last_whole_day").alias("date"))
        listed = station_records(wh.read(RAW, days).join(F.broadcast(fetches), ["nom", "date"], "left_semi"), networks).select("id")
        seen = wh.read(STATION).groupBy("id").agg(F.max("created_date").alias("last_seen_date"))
        stations = wh.read("dim_station")
        vanished = (stations.select("id", "name", "capacity", F.substring_index("id", "-", 1).alias("id_prefix"))
                    .join(last, "id_prefix").join(listed, "id", "left_anti").join(seen, "id", "left")
                    .where(F.coalesce(F.col("last_seen_date") <= F.col("last_whole_day"), F.lit(True)))
                    .select("id", "name", "capacity", "last_seen_date", "last_whole_day").checkpoint())
        if not vanished.isEmpty():
            fact = wh.read(FACT)
            wh.publish("dim_station", stations.join(vanished, "id", "left_anti"))
            wh.publish(FACT, fact.join(vanished.select(F.col("id").alias("station_id")), "station_id", "left_anti"))
    return vanished
