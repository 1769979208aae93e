import pytest
from pyspark.sql import functions as F

from dockwatch.functions import (
    epoch_to_wall_clock,
    is_exact_json,
    is_integer_text,
    payload_reason,
    strict_double,
    strict_int,
    text_to_wall_clock,
)
from helpers import ts

# Made-up payload bodies for the test, several deliberately broken.
BODIES = [
    ("[1,2]", None),
    ("  [1,2]\n", None),
    ("[]", None),
    ("[1,2] xyz", "invalid_json"),
    ("[1,2]]", "invalid_json"),
    ("[1,2]}", "invalid_json"),
    ("[1], 2", "invalid_json"),
    ('[1], "k": 2', "invalid_json"),
    ("[1] [2]", "invalid_json"),
    ('[{"a": 1', "invalid_json"),
    ("<html><body>502</body></html>", "invalid_json"),
    ('{"error": "quota"}', "not_array"),
    ('"text"', "not_array"),
    ("12", "not_array"),
    ("null", "not_array"),
    ("true", "not_array"),
]


def test_payload_reason_is_strict_about_one_json_value(spark):
    df = spark.createDataFrame(BODIES, "body string, expected string")
    got = df.select("expected", payload_reason(F.col("body")).alias("got")).collect()
    assert [(r.expected, r.got) for r in got] == [(e, e) for _, e in BODIES]


def test_each_body_is_parsed_once(spark):
    checked = spark.createDataFrame(BODIES, "body string, expected string").select(is_exact_json(F.col("body")).alias("exact"))
    assert checked._jdf.queryExecution().analyzed().toString().count("parse_json(concat(") == 1




@pytest.mark.parametrize("text,ok", [("7", True), ("-12", True), ("2147483647", True),
                                      ("2147483648", False), ("12.5", False), ("", False),
                                      (" 7", False), ("+7", False), ("1e3", False)])
def test_is_integer_text(spark, text, ok):
    row = spark.range(1).select(is_integer_text(F.lit(text)).alias("ok")).first()
    assert row.ok is ok


def test_strict_int_keeps_null_and_parses_text(spark):
    df = spark.createDataFrame([("7",), (None,), ("-3",)], "t string")
    assert [r[0] for r in df.select(strict_int(F.col("t"), "capacity")).collect()] == [7, None, -3]


@pytest.mark.parametrize("bad", ["12.5", "", "abc"])
def test_strict_int_raises_on_malformed_text(spark, bad):
    df = spark.createDataFrame([(bad,)], "t string")
    with pytest.raises(Exception, match="malformed value for capacity"):
        df.select(strict_int(F.col("t"), "capacity")).collect()


def test_strict_double_raises_on_malformed_text(spark):
    df = spark.createDataFrame([("4x",)], "t string")
    with pytest.raises(Exception, match="malformed value for latitude"):
        df.select(strict_double(F.col("t"), "latitude")).collect()


def test_wall_clocks_ignore_offsets_and_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        df = spark.createDataFrame([("2024-03-01T10:00:00+01:00", "2147483648"),
                                    ("2024-02-28T14:35:39+00:00", "1709130000")], "t string, e string")
        got = df.select(text_to_wall_clock(F.col("t"), "t").alias("t"),
                        epoch_to_wall_clock(F.col("e"), "e").alias("e")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got[0].t == ts("2024-03-01 10:00:00")
    assert got[0].e == ts("2038-01-19 03:14:08")
    assert got[1].t == ts("2024-02-28 14:35:39")
    assert got[1].e == ts("2024-02-28 14:20:00")
