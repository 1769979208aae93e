"""Schemas and keys of every stored table, in declared column order."""

from __future__ import annotations

from pyspark.sql import types as T

RAW = T.StructType([
    T.StructField("nom", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("doc_id", T.LongType()),
    T.StructField("data", T.StringType()),
])

QUARANTINE = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("doc_id", T.LongType()),
    T.StructField("feed_name", T.StringType()),
    T.StructField("load_date", T.DateType()),
    T.StructField("reason", T.StringType()),
])

CHUNKS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("feed_name", T.StringType()),
    T.StructField("load_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("chunk_no", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

FETCHES = T.StructType([
    T.StructField("feed_name", T.StringType()),
    T.StructField("load_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("useful", T.BooleanType()),
    T.StructField("merged", T.BooleanType()),
])

FIRST_FETCHES = T.StructType([
    T.StructField("load_date", T.DateType()),
    T.StructField("first_at", T.TimestampType()),
])

LANDING_INDEX = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("file", T.LongType()),
    T.StructField("doc_id", T.LongType()),
    T.StructField("feed_name", T.StringType()),
    T.StructField("load_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("content", T.StringType()),
    T.StructField("fingerprint", T.LongType()),
    T.StructField("records", T.LongType()),
])

LANDING_RUNS = T.StructType([
    T.StructField("nom", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("chunks", T.LongType()),
    T.StructField("last_run", T.IntegerType()),
    T.StructField("runs", T.IntegerType()),
    T.StructField("fingerprint", T.LongType()),
])

FETCHED_READINGS = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("last_statement_date", T.TimestampNTZType()),
    T.StructField("bicycle_docks_available", T.IntegerType()),
    T.StructField("bicycle_available", T.IntegerType()),
    T.StructField("feed_name", T.StringType()),
    T.StructField("load_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("doc_id", T.LongType()),
    T.StructField("reason", T.StringType()),
])

FAILED_FETCHES = T.StructType([
    T.StructField("feed_name", T.StringType()),
    T.StructField("load_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
])

CURRENT_AVAILABILITY = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("bicycle_available", T.IntegerType()),
    T.StructField("bicycle_docks_available", T.IntegerType()),
    T.StructField("last_statement_date", T.TimestampNTZType()),
    T.StructField("load_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("feed_name", T.StringType()),
])

CITY_HISTORY = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("nb_inhabitants", T.IntegerType()),
    T.StructField("created_date", T.DateType()),
])

STATION_HISTORY = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("city_code", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("created_date", T.DateType()),
    T.StructField("capacity", T.IntegerType()),
])

READING_HISTORY = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("bicycle_docks_available", T.IntegerType()),
    T.StructField("bicycle_available", T.IntegerType()),
    T.StructField("last_statement_date", T.TimestampNTZType()),
    T.StructField("created_date", T.DateType()),
])

DIM_CITY = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("nb_inhabitants", T.IntegerType()),
])

DIM_STATION = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("capacity", T.IntegerType()),
])

FACT = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("city_id", T.StringType()),
    T.StructField("bicycle_docks_available", T.IntegerType()),
    T.StructField("bicycle_available", T.IntegerType()),
    T.StructField("last_statement_date", T.TimestampNTZType()),
    T.StructField("created_date", T.DateType()),
])


def columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]


# Primary keys and NOT NULL columns of the stored tables.
KEYS = {
    "staging_raw": (["nom", "date", "doc_id"], ["nom", "date", "data"]),
    "consolidate_city": (["id", "created_date"], ["id", "created_date"]),
    "consolidate_station": (["id", "created_date"], ["id", "code", "created_date"]),
    "consolidate_station_statement": (["station_id", "created_date"], ["station_id", "created_date"]),
    "dim_city": (["id"], ["id"]),
    "dim_station": (["id"], ["id"]),
    "fact_station_statement": (["station_id"], ["station_id", "city_id", "created_date"]),
}

COMMUNE_FEED = "commune_data.json"

# The earliest high-water mark, used when a history is empty.
EMPTY_MARK = "1900-01-01"
