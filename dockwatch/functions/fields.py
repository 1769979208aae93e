"""Typed field extraction from JSON records.

Every field is first read as text (a JSON string without quotes, a number or
boolean as written, NULL for a missing key or JSON null) and then typed.
Typing is strict: text that is present but malformed raises an error instead
of silently becoming NULL, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TEXT = r"^-?[0-9]+$"
# From the end of the last match: whatever is no number, strings as a whole, then a number.
_NEXT_NUMBER = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'
# Seconds from 1970 that a timestamp of microseconds can hold.
_MAX_SECONDS = (2**63 - 1) // 10**6


def quoted_numbers(json: Column) -> Column:
    """Well-formed JSON with each number as a string, so that parsing keeps it as written (``1.10``, ``1e2``)."""
    return F.regexp_replace(json, _NEXT_NUMBER, '$1"$2"')


def json_text(record: Column, path: str) -> Column:
    """Text of the value at ``path`` (``$.key`` or ``$.outer.inner``) of a variant."""
    return F.try_variant_get(record, path, "string")


def is_integer_text(text: Column) -> Column:
    """True when ``text`` is an optional minus sign and digits fitting 32 bits."""
    return text.rlike(_INTEGER_TEXT) & text.try_cast("int").isNotNull()


def _fail(field: str, text: Column) -> Column:
    return F.raise_error(F.concat(F.lit(f"malformed value for {field}: '"), text, F.lit("'")))


def _or_fail(parsed: Column, text: Column, field: str, dtype: str) -> Column:
    """``parsed``, evaluated once; text that gave no value raises."""
    return F.coalesce(parsed, F.when(text.isNotNull(), _fail(field, text).cast(dtype)))


def strict_int(text: Column, field: str) -> Column:
    """32-bit integer from integer text; NULL stays NULL; anything else raises."""
    return _or_fail(F.when(text.rlike(_INTEGER_TEXT), text.try_cast("int")), text, field, "int")


def strict_double(text: Column, field: str) -> Column:
    """Double from numeric text; NULL stays NULL; anything else raises."""
    return _or_fail(text.try_cast("double"), text, field, "double")


def try_text_to_wall_clock(text: Column) -> Column:
    """Wall clock written in an ISO timestamp text, any UTC offset dropped; NULL if malformed."""
    return text.try_cast("timestamp_ntz")


def try_epoch_to_wall_clock(text: Column) -> Column:
    """UTC wall clock of epoch seconds; NULL if malformed or beyond what a timestamp holds."""
    seconds = text.try_cast("bigint")
    return F.when(text.rlike(_INTEGER_TEXT) & seconds.between(-_MAX_SECONDS, _MAX_SECONDS),
                  F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")))


def text_to_wall_clock(text: Column, field: str) -> Column:
    """Wall clock written in an ISO timestamp text, any UTC offset dropped."""
    return _or_fail(try_text_to_wall_clock(text), text, field, "timestamp_ntz")


def epoch_to_wall_clock(text: Column, field: str) -> Column:
    """UTC wall clock of epoch seconds, independent of the session time zone.

    Seconds are read as 64-bit values, so readings at or beyond 2**31
    (January 2038) convert correctly.
    """
    return _or_fail(try_epoch_to_wall_clock(text), text, field, "timestamp_ntz")


def station_key(prefix: Column, code: Column) -> Column:
    """Global station id ``<prefix>-<code>``; NULL when the code is NULL."""
    return F.concat(prefix, F.lit("-"), code)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
