"""Builders of small input tables for tests (all rows are made up)."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from dockwatch.sources import FeedInputs

NETWORK_SCHEMA = ("network_id bigint, feed_name string, dialect string, id_prefix string, "
                  "city_name string, lookup_city boolean")
DOC_SCHEMA = ("doc_id bigint, feed_name string, load_date date, fetched_at timestamp, "
              "http_status int, chunk_no int, body string")
COMMUNE_DOC_SCHEMA = ("doc_id bigint, load_date date, fetched_at timestamp, http_status int, "
                      "chunk_no int, body string")
STATION_SCHEMA = ("id string, code string, name string, city_name string, city_code string, "
                  "address string, longitude double, latitude double, status string, "
                  "created_date date, capacity int")
READING_SCHEMA = ("station_id string, bicycle_docks_available int, bicycle_available int, "
                  "last_statement_date timestamp_ntz, created_date date")
COMMUNE_SCHEMA = "id string, name string, nb_inhabitants int, created_date date"

PARIS = "paris_realtime_bicycle_data.json"
NANTES = "nantes_realtime_bicycle_data.json"
STRAS = "strasbourg_realtime_bicycle_data.json"


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def networks(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([
        (1, PARIS, "opendata", "1", None, False),
        (2, NANTES, "jcdecaux", "2", "nantes", True),
        (4, STRAS, "gbfs", "4", "strasbourg", True),
    ], NETWORK_SCHEMA)


def paris_record(code, docks=3, bikes=4, capacity=7, city="Paris", insee="75056"):
    return {"stationcode": code, "name": f"Gare {code}", "is_installed": "OUI", "capacity": capacity,
            "numdocksavailable": docks, "numbikesavailable": bikes,
            "duedate": "2024-03-01T10:00:00+01:00",
            "coordonnees_geo": {"lon": 2.35, "lat": 48.85},
            "nom_arrondissement_communes": city, "code_insee_commune": insee}


def nantes_record(number, docks=5, bikes=6, stands=11):
    return {"number": number, "contract_name": "nantes", "name": f"Place {number}",
            "address": f"{number} rue Haute", "position": {"lat": 47.21, "lon": -1.55},
            "bike_stands": stands, "available_bike_stands": docks, "available_bikes": bikes,
            "status": "OPEN", "last_update": "2024-03-01T09:30:00+00:00"}


def stras_record(code, docks=2, bikes=1, to=3, reported=1709287200):
    return {"id": code, "na": f"Pont {code}", "lon": 7.75, "lat": 48.58, "is_installed": True,
            "to": to, "num_docks_available": docks, "av": bikes, "last_reported": reported}


def body(*records) -> str:
    return json.dumps(list(records), ensure_ascii=False)


def communes(*rows) -> str:
    return json.dumps([{"code": c, "nom": n, "population": p} for c, n, p in rows], ensure_ascii=False)


def inputs(spark, feed_docs, commune_docs, station_days=(), reading_days=(), commune_days=()) -> FeedInputs:
    return FeedInputs(
        networks=networks(spark),
        feed_documents=spark.createDataFrame(list(feed_docs), DOC_SCHEMA),
        commune_documents=spark.createDataFrame(list(commune_docs), COMMUNE_DOC_SCHEMA),
        station_days=spark.createDataFrame(list(station_days), STATION_SCHEMA),
        reading_days=spark.createDataFrame(list(reading_days), READING_SCHEMA),
        commune_days=spark.createDataFrame(list(commune_days), COMMUNE_SCHEMA),
    )


def rows(df: DataFrame) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)
