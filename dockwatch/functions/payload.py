"""Classification of landed payload bodies.

Spark's JSON parser stops at the end of the first complete value and ignores
what follows, so ``[1] junk`` would parse. A body is exactly one well-formed
JSON value when, put before its own hash in an array, it parses and the hash is the
second element: no body can hold its own hash. So each is parsed only once. A record that
repeats a key is not well-formed here, so its chunk is refused whole: which of the
values the feed meant can't be told.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(body: Column) -> Column:
    """True for NULL bodies and bodies made only of white space."""
    return body.isNull() | ~body.rlike(r"\S")


def is_exact_json(body: Column) -> Column:
    """True when the body, trimmed of outer white space, is exactly one JSON value."""
    own_hash = F.xxhash64(body)
    both = F.try_parse_json(F.concat(F.lit("["), body, F.lit(","), own_hash.cast("string"), F.lit("]")))
    return F.coalesce(F.try_variant_get(both, "$[1]", "bigint") == own_hash, F.lit(False))


def is_json_array(body: Column) -> Column:
    """True when the body is exactly one JSON value and that value is an array."""
    return is_exact_json(body) & F.coalesce(F.ltrim(body, F.lit(" \t\r\n")).startswith("["), F.lit(False))


def payload_reason(body: Column) -> Column:
    """NULL for a JSON array, else 'invalid_json' or 'not_array'."""
    return (F.when(~is_exact_json(body), F.lit("invalid_json"))
            .when(~F.ltrim(body, F.lit(" \t\r\n")).startswith("["), F.lit("not_array")))


def payload_content(http_status: Column, body: Column) -> Column:
    """What a fetched chunk holds: 'array', 'failed' (no answer or an empty one), 'invalid_json' or 'not_array'."""
    failed = F.coalesce((http_status != 200) | is_blank(body), F.lit(True))
    return F.when(failed, F.lit("failed")).otherwise(F.coalesce(payload_reason(body), F.lit("array")))
