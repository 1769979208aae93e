"""Data-quality checks.

Each ``find_*``/``check_*`` function returns a DataFrame of findings that is
empty (or all-zero) on clean data. :func:`assert_writable` is the gate every
warehouse write goes through: it raises :class:`DataQualityError` before the
write when keys repeat, required columns hold NULLs or references dangle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DataQualityError(ValueError):
    """A candidate table breaks a key, NOT NULL or foreign-key rule."""


def _as_text(col: Column, dtype: str) -> Column:
    if dtype == "date":
        return F.date_format(col, "yyyy-MM-dd")
    return col.cast("string")


def count_nulls(df: DataFrame, table_name: str, cols: list[str]) -> DataFrame:
    """One row per column: ``table_name, column_name, null_rows`` (one scan)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    pairs = ", ".join(f"'{c}', `{c}`" for c in cols)
    return counts.select(
        F.lit(table_name).alias("table_name"),
        F.expr(f"stack({len(cols)}, {pairs}) as (column_name, null_rows)"),
    )


def find_repeated_values(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """Non-NULL values of ``column`` held by more than one row."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
                    F.col(column).cast("string").alias("value"), "occurrences"))


def find_repeated_tuples(df: DataFrame, table_name: str, cols: list[str]) -> DataFrame:
    """Key tuples without NULL parts held by more than one row.

    Tuples are compared part by part, so distinct tuples whose joined text
    coincides stay distinct. ``key_values`` lists the parts as text.
    """
    types = dict(df.dtypes)
    no_null = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    return (df.where(no_null)
            .groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(table_name).alias("table_name"),
                    F.array(*[_as_text(F.col(c), types[c]) for c in cols]).alias("key_values"),
                    "occurrences"))


def primary_key_summary(df: DataFrame, table_name: str, keys: list[str],
                        required: list[str], collect_days: str | None = None) -> DataFrame:
    """One row: repeated key tuples, rows beyond the first, rows with NULL required values.

    Computed with one grouping on the key; the map-side partial aggregation
    keeps a hot key from landing whole in one task. ``collect_days`` names a
    date key column whose distinct values are returned as ``days``.
    """
    key_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in keys])
    req_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])
    per_key = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(req_null).alias("null_rows"),
    ).withColumn("key_has_null", key_null)
    repeated = (F.col("n") > 1) & ~F.col("key_has_null")
    extra = [F.collect_set(collect_days).alias("days")] if collect_days else []
    return per_key.agg(
        F.count_if(repeated).alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(repeated, F.col("n") - 1)), F.lit(0)).cast("bigint").alias("excess_rows"),
        F.coalesce(F.sum("null_rows"), F.lit(0)).cast("bigint").alias("null_required_rows"),
        *extra,
    ).select(
        F.lit(table_name).alias("table_name"),
        "duplicate_keys", "excess_rows", "null_required_rows",
        ((F.col("duplicate_keys") == 0) & (F.col("excess_rows") == 0)
         & (F.col("null_required_rows") == 0)).alias("passes"),
        *(["days"] if collect_days else []),
    )


def find_missing_references(fact: DataFrame, dim_station: DataFrame, dim_city: DataFrame) -> DataFrame:
    """Fact rows whose station or (non-NULL) city is absent from its dimension."""
    no_station = (fact.join(dim_station.select(F.col("id").alias("station_id")), "station_id", "left_anti")
                  .select("station_id", "city_id", F.lit("station").alias("missing")))
    no_city = (fact.where(F.col("city_id").isNotNull())
               .join(dim_city.select(F.col("id").alias("city_id")), "city_id", "left_anti")
               .select("station_id", "city_id", F.lit("city").alias("missing")))
    return no_station.unionByName(no_city)


def checked_days(df: DataFrame, table_name: str, keys: list[str], required: list[str],
                 day: str, strict: bool = True) -> set:
    """Distinct values of the ``day`` key column, from the same pass as the key check.

    Raises :class:`DataQualityError` when ``strict`` and the check fails.
    """
    summary = primary_key_summary(df, table_name, keys, required, collect_days=day).first()
    if strict and not summary["passes"]:
        raise DataQualityError(
            f"{table_name}: {summary['duplicate_keys']} repeated keys ({summary['excess_rows']} extra rows) "
            f"on {keys}, {summary['null_required_rows']} rows with NULL in {required}")
    return set(summary["days"] or [])


def writable_fault(df: DataFrame, table_name: str, keys: list[str], required: list[str]) -> str | None:
    """Why ``df`` may not be written (repeated keys, NULL required values), or None."""
    row = primary_key_summary(df, table_name, keys, required).first()
    if row["passes"]:
        return None
    return (f"{table_name}: {row['duplicate_keys']} repeated keys ({row['excess_rows']} extra rows) "
            f"on {keys}, {row['null_required_rows']} rows with NULL in {required}")


def assert_writable(df: DataFrame, table_name: str, keys: list[str], required: list[str]) -> None:
    """Raise :class:`DataQualityError` unless keys are unique and required columns filled."""
    fault = writable_fault(df, table_name, keys, required)
    if fault:
        raise DataQualityError(fault)


def assert_references(fact: DataFrame, dim_station: DataFrame, dim_city: DataFrame) -> None:
    """Raise :class:`DataQualityError` when a fact row references a missing dimension row."""
    dangling = find_missing_references(fact, dim_station, dim_city).limit(5).collect()
    if dangling:
        sample = ", ".join(f"{r['missing']} of {r['station_id']}" for r in dangling)
        raise DataQualityError(f"fact_station_statement: dangling references ({sample})")
