"""Normalisation of landed raw rows into typed staged rows.

Feed dialects are described as data: for each output column, the JSON path
of the value in a station record of that dialect. Every landed row is parsed
once, its array exploded into one row per record (``'[]'`` gives none,
repeated records are kept), and each output column picks its dialect's path.
Adding a feed with a known layout is one more row in ``networks``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwatch.functions import (
    epoch_to_wall_clock,
    json_text,
    quoted_numbers,
    station_key,
    strict_double,
    strict_int,
    text_to_wall_clock,
)
from dockwatch.schemas import COMMUNE_FEED

# JSON paths of each output field per feed dialect; None means the dialect
# has no such field. city_name of the gbfs dialect comes from networks.
DIALECT_PATHS: dict[str, dict[str, str | None]] = {
    "opendata": {
        "code": "$.stationcode",
        "name": "$.name",
        "city_name": "$.nom_arrondissement_communes",
        "city_code": "$.code_insee_commune",
        "address": None,
        "longitude": "$.coordonnees_geo.lon",
        "latitude": "$.coordonnees_geo.lat",
        "status": "$.is_installed",
        "capacity": "$.capacity",
        "bicycle_docks_available": "$.numdocksavailable",
        "bicycle_available": "$.numbikesavailable",
        "reported": "$.duedate",
    },
    "jcdecaux": {
        "code": "$.number",
        "name": "$.name",
        "city_name": "$.contract_name",
        "city_code": None,
        "address": "$.address",
        "longitude": "$.position.lon",
        "latitude": "$.position.lat",
        "status": "$.status",
        "capacity": "$.bike_stands",
        "bicycle_docks_available": "$.available_bike_stands",
        "bicycle_available": "$.available_bikes",
        "reported": "$.last_update",
    },
    "gbfs": {
        "code": "$.id",
        "name": "$.na",
        "city_name": None,
        "city_code": None,
        "address": None,
        "longitude": "$.lon",
        "latitude": "$.lat",
        "status": "$.is_installed",
        "capacity": "$.to",
        "bicycle_docks_available": "$.num_docks_available",
        "bicycle_available": "$.av",
        "reported": "$.last_reported",
    },
}

# The dialect whose reading time is epoch seconds rather than ISO text.
EPOCH_DIALECTS = ("gbfs",)

# Keys of a commune record.
COMMUNE_PATHS = {"id": "$.code", "name": "$.nom", "nb_inhabitants": "$.population"}


def explode_records(raw: DataFrame) -> DataFrame:
    """One row per element of each raw row's JSON array, with ``record`` as a variant whose numbers are text."""
    return raw.select(
        "*",
        F.explode(F.variant_get(F.parse_json(quoted_numbers(F.col("data"))), "$", "array<variant>")).alias("record"),
    ).drop("data")


def text_by_dialect(field: str) -> Column:
    """Text of ``field`` taken from the record path of the row's dialect."""
    expr = None
    for dialect, paths in DIALECT_PATHS.items():
        path = paths[field]
        value = json_text(F.col("record"), path) if path else F.lit(None).cast("string")
        expr = (F.when(F.col("dialect") == dialect, value) if expr is None
                else expr.when(F.col("dialect") == dialect, value))
    return expr


def station_records(raw: DataFrame, networks: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed station records of every landed row of a configured feed.

    Holds the attribute columns of ``stg_station`` and the reading columns of
    ``stg_station_statement`` side by side, so both come from one parse.
    Columns are typed lazily: selecting a subset only types that subset.
    ``keep`` names extra columns of ``raw`` carried through unchanged.
    """
    feeds = networks.select(
        F.col("feed_name").alias("nom"), "dialect", "id_prefix",
        F.col("city_name").alias("network_city_name"))
    # Each text is taken from its record once, in a step of its own, however often typing uses it.
    records = explode_records(raw.join(feeds, "nom", "inner")).select(
        "nom", "date", *keep, "dialect", "id_prefix", "network_city_name",
        *[text_by_dialect(field).alias(f"{field}_text") for field in DIALECT_PATHS["opendata"]])
    text = {field: F.col(f"{field}_text") for field in DIALECT_PATHS["opendata"]}
    dialect = F.col("dialect")
    city_name = (F.when(dialect == "opendata", F.lower(text["city_name"]))
                 .when(dialect == "gbfs", F.col("network_city_name"))
                 .otherwise(text["city_name"]))
    reported = F.when(dialect.isin(*EPOCH_DIALECTS),
                      epoch_to_wall_clock(text["reported"], "reading time")
                      ).otherwise(text_to_wall_clock(text["reported"], "reading time"))
    code = (F.when(dialect.isin(*DIALECT_PATHS), text["code"])
            .otherwise(F.raise_error(F.concat(F.lit("unknown feed dialect: "), dialect))))
    return records.select(
        "nom", *keep,
        station_key(F.col("id_prefix"), code).alias("id"),
        code.alias("code"),
        text["name"].alias("name"),
        city_name.alias("city_name"),
        text["city_code"].alias("city_code"),
        text["address"].alias("address"),
        strict_double(text["longitude"], "longitude").alias("longitude"),
        strict_double(text["latitude"], "latitude").alias("latitude"),
        text["status"].alias("status"),
        F.col("date").alias("created_date"),
        strict_int(text["capacity"], "capacity").alias("capacity"),
        strict_int(text["bicycle_docks_available"], "bicycle_docks_available")
        .alias("bicycle_docks_available"),
        strict_int(text["bicycle_available"], "bicycle_available").alias("bicycle_available"),
        reported.alias("last_statement_date"),
    )


STG_STATION_COLUMNS = ["id", "code", "name", "city_name", "city_code", "address",
                       "longitude", "latitude", "status", "created_date", "capacity"]
STG_READING_COLUMNS = ["id", "bicycle_docks_available", "bicycle_available",
                       "last_statement_date", "created_date"]


def stg_station(raw: DataFrame, networks: DataFrame) -> DataFrame:
    """Station attributes, one row per landed station record of a configured feed."""
    return station_records(raw, networks).select(*STG_STATION_COLUMNS)


def stg_station_statement(raw: DataFrame, networks: DataFrame) -> DataFrame:
    """Availability readings, one row per landed station record of a configured feed."""
    return station_records(raw, networks).select(*STG_READING_COLUMNS)


def stg_city(raw: DataFrame) -> DataFrame:
    """Typed commune records: code, lower-cased name, population and load date."""
    records = explode_records(raw.where(F.col("nom") == COMMUNE_FEED))
    record = F.col("record")
    return records.select(
        strict_int(json_text(record, COMMUNE_PATHS["nb_inhabitants"]), "nb_inhabitants")
        .alias("nb_inhabitants"),
        json_text(record, COMMUNE_PATHS["id"]).alias("id"),
        F.lower(json_text(record, COMMUNE_PATHS["name"])).alias("name"),
        F.col("date").alias("created_date"),
    )
