"""Incremental maintenance primitives: keyed upsert, high-water mark, latest snapshot."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwatch.schemas import EMPTY_MARK


def merge_by_key(target: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Upsert: rows of ``updates`` replace every target row with the same key, whole.

    New keys are added and nothing is deleted. Target rows whose key is not
    in ``updates`` stay as they are, repeats included.
    """
    kept = target.join(updates.select(*keys), keys, "left_anti")
    return kept.unionByName(updates.select(*target.columns))


def newest_date(df: DataFrame, column: str) -> dt.date | None:
    """Greatest value of a date column, or None when the table is empty."""
    return df.agg(F.max(column)).first()[0]


def high_water_mark(df: DataFrame, column: str) -> dt.date:
    """Newest stored date, or 1900-01-01 for an empty table.

    Landed days on or after the mark are merged; earlier days are ignored.
    """
    newest = newest_date(df, column)
    return newest if newest is not None else dt.date.fromisoformat(EMPTY_MARK)


def newest_date_column(df: DataFrame, column: str) -> Column:
    """The table-wide newest date as a scalar-subquery column (not per key)."""
    return df.select(F.max(column)).scalar()


def latest_snapshot(df: DataFrame, column: str = "created_date") -> DataFrame:
    """Rows at the table-wide newest date; on a partitioned table this prunes to one partition."""
    return df.where(F.col(column) == newest_date_column(df, column))
