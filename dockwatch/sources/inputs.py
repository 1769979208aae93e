"""The tables the warehouse is fed from.

``feed_documents`` and ``commune_documents`` hold landed fetch chunks;
``networks`` describes each station feed; ``station_days``, ``reading_days``
and ``commune_days`` hold the daily histories stored before the landing window.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = (
    "networks",
    "feed_documents",
    "commune_documents",
    "station_days",
    "reading_days",
    "commune_days",
)


@dataclass(frozen=True)
class FeedInputs:
    networks: DataFrame
    feed_documents: DataFrame
    commune_documents: DataFrame
    station_days: DataFrame
    reading_days: DataFrame
    commune_days: DataFrame


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_inputs(spark: SparkSession, data_dir: str) -> FeedInputs:
    """Lazily read every input table from ``data_dir`` (one parquet per table)."""
    return FeedInputs(**{name: read_table(spark, data_dir, name) for name in INPUT_TABLES})
