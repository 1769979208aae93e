"""Column expressions shared by the landing, staging and quality code."""

from dockwatch.functions.fields import (
    epoch_to_wall_clock,
    is_integer_text,
    json_text,
    quoted_numbers,
    station_key,
    strict_double,
    strict_int,
    text_to_wall_clock,
    try_epoch_to_wall_clock,
    try_text_to_wall_clock,
    utc_date,
)
from dockwatch.functions.payload import is_blank, is_exact_json, is_json_array, payload_content, payload_reason

__all__ = [
    "epoch_to_wall_clock",
    "is_blank",
    "is_exact_json",
    "is_integer_text",
    "is_json_array",
    "json_text",
    "payload_content",
    "payload_reason",
    "quoted_numbers",
    "station_key",
    "strict_double",
    "strict_int",
    "text_to_wall_clock",
    "try_epoch_to_wall_clock",
    "try_text_to_wall_clock",
    "utc_date",
]
