"""Quality checks and fetch reports on small made-up rows, and against brute force."""

import duckdb
import pandas as pd
import pytest

from dockwatch.operators import quality
from dockwatch.plans import queries, sql
from helpers import  body, rows


def test_tuples_compare_part_by_part(spark):
    df = spark.createDataFrame([("a-b", "c"), ("a", "b-c"), ("a", "b-c"), (None, "x"), (None, "x")],
                               "p string, q string")
    got = quality.find_repeated_tuples(df, "t", ["p", "q"]).collect()
    assert [(r.key_values, r.occurrences) for r in got] == [(["a", "b-c"], 2)]


def test_primary_key_summary_counts_faults(spark):
    df = spark.createDataFrame([("1", "x"), ("1", "x"), ("1", "y"), ("2", None), (None, "z")],
                               "id string, code string")
    row = quality.primary_key_summary(df, "t", ["id"], ["id", "code"]).first()
    assert (row.duplicate_keys, row.excess_rows, row.null_required_rows, row.passes) == (1, 2, 2, False)


def test_count_nulls_gives_a_row_per_rule(spark):
    df = spark.createDataFrame([("1", ""), (None, None)], "id string, code string")
    got = rows(quality.count_nulls(df, "t", ["id", "code"]))
    assert got == [("t", "code", 1), ("t", "id", 1)]


def test_missing_references(spark):
    fact = spark.createDataFrame([("s1", "c1"), ("s2", None), ("s3", "c9")], "station_id string, city_id string")
    stations = spark.createDataFrame([("s1",), ("s2",)], "id string")
    cities = spark.createDataFrame([("c1",)], "id string")
    got = rows(quality.find_missing_references(fact, stations, cities))
    assert got == [("s3", "c9", "city"), ("s3", "c9", "station")]


def _late_by_brute_force(inp):
    docs = inp.feed_documents.toPandas()
    names = set(inp.networks.toPandas().feed_name)
    docs = docs[docs.feed_name.isin(names)]
    mark0 = inp.station_days.toPandas().created_date.max()
    fetches = []
    for key, g in docs.groupby(["feed_name", "load_date", "fetched_at"]):
        failed = ((g.http_status != 200) | g.body.isna() | (g.body.fillna("").str.strip() == "")).any()
        arrays = g.body.fillna("").str.strip().str.startswith("[") & g.body.fillna("").str.strip().str.endswith("]")
        fetches.append((*key, (not failed) and arrays.any()))
    out = []
    for feed, day, at, _ in fetches:
        seen = [dd for _, dd, a2, useful in fetches if useful and a2 < at]
        mark = max([mark0] + seen) if not pd.isna(mark0) else max(seen, default=None)
        if mark is not None and day < mark:
            out.append((feed, day, at, mark))
    return sorted(out, key=repr)


ORACLE = {
    "orphan_readings": (queries.orphan_readings, sql.ORPHAN_READINGS),
    "latest_station_snapshot": (queries.latest_station_snapshot, sql.LATEST_STATION_SNAPSHOT),
    "history_high_water_marks": (queries.history_high_water_marks, sql.HISTORY_HIGH_WATER_MARKS),
    "check_primary_key": (queries.check_primary_key, sql.PRIMARY_KEY_SUMMARY),
    "land_station_feeds": (queries.land_station_feeds_query, sql.LAND_STATION_FEEDS),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE))
def test_queries_match_reference_sql(spark, data_root, scale, name):
    query, statement = ORACLE[name]
    folder = f"{data_root}/{scale}"
    con = duckdb.connect()
    for table in ("networks", "feed_documents", "station_days", "reading_days", "commune_days"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    expected = con.execute(statement).fetchdf()
    got = query(spark, folder).toPandas()
    assert list(got.columns) == list(expected.columns)
    def text(v):
        if v is None or (not isinstance(v, (list, tuple)) and pd.isna(v)):
            return None
        stamp = pd.Timestamp(v) if hasattr(v, "year") else None
        if stamp is not None:
            return str(stamp.date()) if stamp == stamp.normalize() else str(stamp)
        if isinstance(v, float) and v.is_integer():
            return str(int(v))
        return str(v)

    def norm(frame):
        return sorted((tuple(text(v) for v in row) for row in frame.itertuples(index=False)), key=repr)
    assert norm(got) == norm(expected)
