"""Intermediate tables that several later steps read."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from dockwatch.session import shared_dir


def stored(df: DataFrame, *partitions: str) -> DataFrame:
    """Write ``df`` once below ``spark.checkpoint.dir`` and return a reader of it.

    Later steps read the files instead of repeating the work, a lost executor
    loses nothing, and Spark knows the true size, so that it broadcasts the
    table in a join only if it is small. ``partitions`` names columns by which
    the files are divided; they come last.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    df.write.partitionBy(*partitions).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
