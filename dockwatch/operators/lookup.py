"""Commune-code lookup for stations whose feed carries no commune code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwatch.operators.merge import latest_snapshot


def lookup_names(networks: DataFrame) -> DataFrame:
    """Distinct city names of the feeds whose stations are resolved by name."""
    return (networks.where(F.col("lookup_city"))
            .select("city_name").where(F.col("city_name").isNotNull()).distinct())


def city_code_lookup(city_history: DataFrame, networks: DataFrame) -> DataFrame:
    """``city_name, insee_code`` for communes of the newest snapshot named like a lookup feed.

    Names compare exactly (case, white space and Unicode form as stored). A
    name shared by two communes gives two rows; an unknown name gives none.
    The result holds at most the namesakes of the configured feed names.
    """
    snapshot = latest_snapshot(city_history)
    return (snapshot.select(F.col("name").alias("city_name"), F.col("id").alias("insee_code"))
            .join(lookup_names(networks), "city_name", "left_semi"))


def lookup_rows(city_rows: DataFrame, networks: DataFrame) -> DataFrame:
    """``created_date, city_name, insee_code`` of commune rows named like a lookup feed."""
    return (city_rows.select("created_date", F.col("name").alias("city_name"),
                             F.col("id").alias("insee_code"))
            .join(lookup_names(networks), "city_name", "left_semi"))


def fill_city_codes(stations: DataFrame, lookup: DataFrame, on: list[str] | None = None) -> DataFrame:
    """Keep a station's own commune code, else take the code of its city name.

    Only stations without a code are joined, on their city name and any extra ``on``
    columns. A name matching several communes repeats such a station,
    which the key check before the merge rejects.
    """
    found = stations.where("city_code is null").drop("city_code").join(lookup, ["city_name", *(on or [])], "left")
    found = found.withColumnRenamed("insee_code", "city_code").select(*stations.columns)
    return stations.where("city_code is not null").unionByName(found)


def lookup_name_conflicts(city_history: DataFrame, networks: DataFrame) -> DataFrame:
    """Lookup names that match no commune or several communes of the newest snapshot."""
    matches = city_code_lookup(city_history, networks).groupBy("city_name").agg(
        F.count(F.lit(1)).alias("matches"))
    return (lookup_names(networks).join(matches, "city_name", "left")
            .select("city_name", F.coalesce(F.col("matches"), F.lit(0)).cast("bigint").alias("matches"))
            .where(F.col("matches") != 1))
