"""Physical plans: no Python evaluation, pruned scans and partition filters."""

import datetime as dt
import re

from pyspark.sql import functions as F

from dockwatch.operators.staging import stg_station
from dockwatch.plans.warehouse import Warehouse
from dockwatch.sources import land_latest_fetches, land_station_feeds, read_inputs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_runs_without_python_udfs(spark, data_root):
    inp = read_inputs(spark, f"{data_root}/sf0.001")
    plan = _plan(stg_station(land_station_feeds(inp.feed_documents, inp.networks), inp.networks))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_day_reads_prune_to_one_partition(spark, data_root, scratch):
    inp = read_inputs(spark, f"{data_root}/sf0.001")
    wh = Warehouse(spark, scratch)
    wh.create("consolidate_station", inp.station_days)
    day = wh.read("consolidate_station").where(F.col("created_date") == F.lit(dt.date(2024, 2, 28)))
    length = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = _plan(day.select("id", "city_code"))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", length)
    assert re.search(r"PartitionFilters: \[[^]]*created_date#\d+ = 2024-02-28", plan)
    assert "ReadSchema: struct<id:string,city_code:string>" in plan


def test_landing_never_shuffles_bodies(spark, data_root):
    """However large the tables are, bodies stay in the tasks that read them."""
    inp = read_inputs(spark, f"{data_root}/sf0.001")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(land_latest_fetches(inp.feed_documents))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len([line for line in plan.splitlines() if "FileScan" in line]) == 1
    assert "BroadcastHashJoin [feed_name" in plan and "Exchange hashpartitioning" not in plan
