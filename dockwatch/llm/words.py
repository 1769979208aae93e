"""Word columns shared by the operators, built from SQL functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body).getItem(0)


def spaced_words(text: Column) -> Column:
    """Words between ASCII white space; none for a NULL or blank text."""
    trimmed = F.trim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.array_remove(F.split(trimmed, r"[\x20\x09-\x0D]+"), "")


def plain_words(text: Column) -> Column:
    """Lower-case words of digits, a-z and non-ASCII characters; none for NULL."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")
