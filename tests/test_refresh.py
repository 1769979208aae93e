"""Daily job: golden two-day scenario, batch equals day-by-day replay, reruns and rejected writes."""

import os

import pytest
from pyspark.sql import functions as F

from dockwatch.operators.quality import DataQualityError
from dockwatch.plans.catchup import catch_up
from dockwatch.plans.refresh import (
    backfill_from_raw,
    full_refresh,
    incremental_refresh,
    land,
    landed_days,
    prepare,
    refresh_day,
    undo_full_refresh,
)
from dockwatch.plans import refresh
from dockwatch.plans.warehouse import Warehouse
from dockwatch.sources import read_inputs
from helpers import (
    NANTES,
    PARIS,
    STRAS,
    body,
    communes,
    d,
    inputs,
    nantes_record,
    paris_record,
    rows,
    stras_record,
    ts,
)

TABLES = ["consolidate_city", "consolidate_station", "consolidate_station_statement",
          "dim_city", "dim_station", "fact_station_statement"]

COMMUNES = (("75056", "Paris", 2100000), ("44109", "Nantes", 320000), ("67482", "Strasbourg", 290000))


def _scenario(spark):
    docs = [
        # Day 1: every feed answers.
        (1, PARIS, d("2024-03-01"), ts("2024-03-01 10:00:00"), 200, 0,
         body(paris_record("01", docks=3), paris_record("02", docks=5, city="Vanves", insee="92075"))),
        (2, NANTES, d("2024-03-01"), ts("2024-03-01 10:00:00"), 200, 0, body(nantes_record(7, docks=4))),
        (3, STRAS, d("2024-03-01"), ts("2024-03-01 10:00:00"), 200, 0, body(stras_record("A1", docks=2))),
        # Day 2: Strasbourg fails, Paris loses station 02, Nantes is fetched twice.
        (4, PARIS, d("2024-03-02"), ts("2024-03-02 10:00:00"), 200, 0, body(paris_record("01", docks=9))),
        (5, NANTES, d("2024-03-02"), ts("2024-03-02 08:00:00"), 200, 0, body(nantes_record(7, docks=1))),
        (6, NANTES, d("2024-03-02"), ts("2024-03-02 11:00:00"), 200, 0, body(nantes_record(7, docks=6))),
        (7, STRAS, d("2024-03-02"), ts("2024-03-02 10:00:00"), 502, 0, None),
        # A late landing for a day older than the stored history: raw only.
        (8, PARIS, d("2024-02-27"), ts("2024-03-02 12:00:00"), 200, 0, body(paris_record("01", docks=0))),
    ]
    commune_docs = [
        (1, d("2024-03-01"), ts("2024-03-01 06:00:00"), 200, 0, communes(*COMMUNES, ("92075", "Vanves", 1))),
        (2, d("2024-03-02"), ts("2024-03-02 06:00:00"), 500, 0, None),
    ]
    stored_stations = [("1-01", "01", "Old", "paris", "75056", None, 2.3, 48.8, "OUI", d("2024-02-28"), 7),
                       ("1-99", "99", "Gone", "paris", "75056", None, 2.3, 48.8, "OUI", d("2024-02-28"), 4)]
    stored_readings = [("1-01", 1, 1, ts("2024-02-28 09:00:00"), d("2024-02-28")),
                       ("1-99", 8, 0, ts("2024-02-28 09:00:00"), d("2024-02-28"))]
    stored_communes = [(c, n.lower(), p, d("2024-02-28")) for c, n, p in COMMUNES]
    return inputs(spark, docs, commune_docs, stored_stations, stored_readings, stored_communes)


def _snapshot(wh):
    return {t: rows(wh.read(t)) for t in TABLES}


@pytest.fixture(scope="module")
def built(spark):
    import tempfile
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="dockwatch-built-"))
    incremental_refresh(wh, _scenario(spark))
    return wh


def test_golden_two_days(built):
    wh = built
    fact = rows(wh.read("fact_station_statement"))
    assert fact == sorted([
        ("1-01", "75056", 9, 4, ts("2024-03-01 10:00:00"), d("2024-03-02")),
        ("1-02", "92075", 5, 4, ts("2024-03-01 10:00:00"), d("2024-03-01")),
        ("2-7", "44109", 6, 6, ts("2024-03-01 09:30:00"), d("2024-03-02")),
        ("4-A1", "67482", 2, 1, ts("2024-03-01 10:00:00"), d("2024-03-01")),
        ("1-99", "75056", 8, 0, ts("2024-02-28 09:00:00"), d("2024-02-28")),
    ], key=repr)
    stations = wh.read("consolidate_station")
    assert stations.where(F.col("created_date") == d("2024-02-27")).count() == 0
    assert rows(stations.where("id = '2-7'").select("created_date", "city_code")) == [
        (d("2024-03-01"), "44109"), (d("2024-03-02"), "44109")]
    assert rows(wh.read("dim_station").select("id")) == [("1-01",), ("1-02",), ("1-99",), ("2-7",), ("4-A1",)]


def test_batch_equals_day_by_day_replay(spark, scratch, built):
    inp = _scenario(spark)
    batch = built
    replay = Warehouse(spark, scratch + "/replay")
    prepare(replay, inp)
    land(replay, inp)
    for day in landed_days(replay):
        catch_up(replay, inp.networks, [day])
    assert _snapshot(batch) == _snapshot(replay)


def test_rerun_and_restart_change_nothing(spark, scratch, built):
    inp = _scenario(spark)
    first = _snapshot(built)
    incremental_refresh(built, inp)
    assert _snapshot(built) == first
    # A stop after the job's first two runs, then a restart from the stored tables.
    resumed = Warehouse(spark, scratch)
    prepare(resumed, inp)
    land(resumed, inp)
    catch_up(resumed, inp.networks, landed_days(resumed)[:2])
    incremental_refresh(resumed, inp)
    assert _snapshot(resumed) == first


def test_rejected_write_leaves_target_unchanged(spark, scratch):
    inp = _scenario(spark)
    wh = Warehouse(spark, scratch)
    refresh_day(wh, inp, d("2024-03-01"))
    before = _snapshot(wh)
    # Made-up bad day: one load repeats a station id.
    bad_docs = inp.feed_documents.unionByName(spark.createDataFrame(
        [(20, PARIS, d("2024-03-03"), ts("2024-03-03 10:00:00"), 200, 0,
          body(paris_record("01"), paris_record("01")))], inp.feed_documents.schema))
    bad = inp.__class__(**{**inp.__dict__, "feed_documents": bad_docs})
    with pytest.raises(DataQualityError, match="consolidate_station"):
        refresh_day(wh, bad, d("2024-03-03"))
    after = _snapshot(wh)
    assert after["consolidate_station"] == before["consolidate_station"]
    assert after["fact_station_statement"] == before["fact_station_statement"]


def test_unknown_commune_stops_the_fact_load(spark, scratch):
    inp = _scenario(spark)
    docs = spark.createDataFrame(
        [(30, NANTES, d("2024-03-01"), ts("2024-03-01 10:00:00"), 200, 0, body(nantes_record(7)))],
        inp.feed_documents.schema)
    # Made-up commune list without Nantes, so station 2-7 cannot be resolved.
    no_nantes = spark.createDataFrame(
        [(1, d("2024-03-01"), ts("2024-03-01 06:00:00"), 200, 0, communes(("75056", "Paris", 1)))],
        inp.commune_documents.schema)
    bad = inp.__class__(**{**inp.__dict__, "feed_documents": docs, "commune_documents": no_nantes})
    wh = Warehouse(spark, scratch)
    with pytest.raises(DataQualityError, match="fact_station_statement"):
        incremental_refresh(wh, bad)
    assert wh.read("fact_station_statement").count() == 0


def test_full_refresh_rebuilds_from_newest_day(spark, scratch):
    wh = Warehouse(spark, scratch)
    inp = _scenario(spark)
    # The newest landed day has no commune rows (failed fetch), so Nantes cannot resolve.
    with pytest.raises(DataQualityError, match="fact_station_statement"):
        full_refresh(wh, inp)


def test_backfill_uses_newest_commune_day_so_far(spark, scratch):
    wh = Warehouse(spark, scratch)
    history = backfill_from_raw(wh, _scenario(spark))
    got = rows(history.select("id", "created_date", "city_code"))
    assert got == sorted([
        ("1-01", d("2024-02-27"), "75056"),
        ("1-01", d("2024-03-01"), "75056"), ("1-02", d("2024-03-01"), "92075"),
        ("2-7", d("2024-03-01"), "44109"), ("4-A1", d("2024-03-01"), "67482"),
        ("1-01", d("2024-03-02"), "75056"), ("2-7", d("2024-03-02"), "44109"),
    ], key=repr)


def test_one_day_run_twice_equals_once(spark, scratch):
    inp = _scenario(spark)
    once = Warehouse(spark, scratch + "/once")
    refresh_day(once, inp, d("2024-03-01"))
    twice = Warehouse(spark, scratch + "/twice")
    refresh_day(twice, inp, d("2024-03-01"))
    refresh_day(twice, inp, d("2024-03-01"))
    assert _snapshot(once) == _snapshot(twice)


def test_full_refresh_drops_stored_history(spark, scratch):
    inp = _scenario(spark)
    # Keep only day 1 in the made-up inputs, so the newest day has communes and resolves.
    day_one = inp.__class__(**{**inp.__dict__,
                               "feed_documents": inp.feed_documents.where("load_date = date'2024-03-01'"),
                               "commune_documents": inp.commune_documents.where("load_date = date'2024-03-01'")})
    wh = Warehouse(spark, scratch)
    incremental_refresh(wh, day_one)
    fact = rows(full_refresh(wh, day_one))
    assert [r[0] for r in fact] == ["1-01", "1-02", "2-7", "4-A1"]
    assert wh.read("consolidate_station").where("created_date < date'2024-03-01'").count() == 0
    assert rows(wh.read("dim_station").select("id")) == [("1-01",), ("1-02",), ("2-7",), ("4-A1",)]


def test_rerun_lands_only_changed_days(spark, scratch, built):
    inp = _scenario(spark)
    before = {r[0]: r[1] for r in built.read("staging_raw")
              .select("date", F.input_file_name().alias("f")).groupBy("date")
              .agg(F.sort_array(F.collect_set("f"))).collect()}
    # A made-up extra fetch for day 2 supersedes the earlier Paris fetch of that day.
    extra = spark.createDataFrame(
        [(40, PARIS, d("2024-03-02"), ts("2024-03-02 18:00:00"), 200, 0, body(paris_record("01", docks=11)))],
        inp.feed_documents.schema)
    grown = inp.__class__(**{**inp.__dict__, "feed_documents": inp.feed_documents.unionByName(extra)})
    incremental_refresh(built, grown)
    after = {r[0]: r[1] for r in built.read("staging_raw")
             .select("date", F.input_file_name().alias("f")).groupBy("date")
             .agg(F.sort_array(F.collect_set("f"))).collect()}
    assert after[d("2024-03-01")] == before[d("2024-03-01")]
    assert after[d("2024-03-02")] != before[d("2024-03-02")]
    fresh = Warehouse(spark, scratch)
    incremental_refresh(fresh, grown)
    assert _snapshot(built) == _snapshot(fresh)
    assert ("1-01", 11) in rows(built.read("fact_station_statement").select("station_id", "bicycle_docks_available"))


def test_refused_rebuild_keeps_every_table(spark, scratch):
    inp = _scenario(spark)
    wh = Warehouse(spark, scratch)
    incremental_refresh(wh, inp)
    before = _snapshot(wh)
    # The newest day has no communes, so its stations can't be resolved.
    with pytest.raises(DataQualityError, match="fact_station_statement"):
        full_refresh(wh, inp)
    assert _snapshot(wh) == before == _snapshot(Warehouse(spark, scratch))
    # Made-up chunk that repeats a station.
    double = spark.createDataFrame([(50, PARIS, d("2024-03-04"), ts("2024-03-04 10:00:00"), 200, 0, body(paris_record("01"), paris_record("01")))],
                                   inp.feed_documents.schema)
    with pytest.raises(DataQualityError, match="consolidate_station"):
        backfill_from_raw(wh, inp.__class__(**{**inp.__dict__, "feed_documents": inp.feed_documents.unionByName(double)}))
    assert _snapshot(wh) == before


def stopping_after(monkeypatch, stop_after: int) -> None:
    """Make the job stop before its next write, the catalogue's included."""
    writes = []

    def stopping(name):
        real = getattr(Warehouse, name)

        def write(self, *args):
            if len(writes) == stop_after:
                raise KeyboardInterrupt
            writes.append(name)
            return real(self, *args)
        return write

    for name in ("_write", "_store_catalogue"):
        monkeypatch.setattr(Warehouse, name, stopping(name))


@pytest.mark.parametrize("stop_after", [0, 3, 6])
def test_stopped_merge_leaves_every_table_and_is_made_up_for(spark, scratch, built_once, monkeypatch, stop_after):
    inp, expected = built_once
    wh = Warehouse(spark, scratch)
    prepare(wh, inp)
    land(wh, inp)
    before = _snapshot(wh)
    with monkeypatch.context() as patched:
        stopping_after(patched, stop_after)
        with pytest.raises(KeyboardInterrupt):
            catch_up(wh, inp.networks, landed_days(wh))
    assert _snapshot(wh) == before
    resumed = Warehouse(spark, scratch)
    assert _snapshot(resumed) == before
    incremental_refresh(resumed, inp)
    assert _snapshot(resumed) == expected


@pytest.fixture(scope="module")
def built_once(spark, tmp_path_factory):
    inp = _scenario(spark)
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("once")))
    incremental_refresh(wh, inp)
    return inp, _snapshot(wh)


def test_corrected_body_and_added_feed_are_landed(spark, scratch):
    inp = _scenario(spark)
    wh = Warehouse(spark, scratch)
    few = inp.__class__(**{**inp.__dict__, "networks": inp.networks.where("network_id <> 4")})
    prepare(wh, few)
    land(wh, few)
    corrected = inp.feed_documents.withColumn("body", F.when(F.col("doc_id") == 4, F.lit(body(paris_record("01"), paris_record("05")))).otherwise(F.col("body")))
    land(wh, inp.__class__(**{**inp.__dict__, "feed_documents": corrected}))
    raw = wh.read("staging_raw")
    assert raw.where("doc_id = 4").select(F.json_array_length("data")).first()[0] == 2
    assert raw.where(F.col("nom") == STRAS).count() == 3


def _day_one(inp):
    """Only the first day, whose communes are known, so that it can be rebuilt."""
    return inp.__class__(**{**inp.__dict__, "feed_documents": inp.feed_documents.where("load_date = date'2024-03-01'"),
                            "commune_documents": inp.commune_documents.where("load_date = date'2024-03-01'")})


def _everything(wh):
    return {t: rows(wh.read(t)) for t in [*TABLES, "staging_raw", "landing_index", "landing_runs", "raw_quarantine"]}


@pytest.mark.parametrize("job, last_write", [(full_refresh, 7), (backfill_from_raw, 4)])
def test_stopped_rebuild_leaves_all_tables_old_or_new(spark, scratch, monkeypatch, job, last_write):
    inp = _day_one(_scenario(spark))
    wh = Warehouse(spark, scratch)
    incremental_refresh(wh, inp)
    old = _everything(wh)
    extra = spark.createDataFrame([(60, PARIS, d("2024-03-01"), ts("2024-03-01 19:00:00"), 200, 0, body(paris_record("03")))], inp.feed_documents.schema)
    grown = inp.__class__(**{**inp.__dict__, "feed_documents": inp.feed_documents.unionByName(extra)})
    for stop_after in range(0, 20, 5):
        with monkeypatch.context() as patched:
            stopping_after(patched, stop_after)
            try:
                job(wh, grown)
                break
            except KeyboardInterrupt:
                pass
        assert _everything(wh) == old == _everything(Warehouse(spark, scratch))
    assert stop_after > last_write
    assert _everything(wh) == _everything(Warehouse(spark, scratch)) != old


def test_undone_rebuild_restores_everything(spark, scratch):
    inp = _day_one(_scenario(spark))
    wh = Warehouse(spark, scratch)
    incremental_refresh(wh, inp)
    old = _everything(wh)
    for _ in range(2):  # the second time slots are used anew
        full_refresh(wh, inp)
        assert wh.read("consolidate_station").where("created_date < date'2024-03-01'").isEmpty()
        undo_full_refresh(wh)
        assert _everything(wh) == old == _everything(Warehouse(spark, scratch))


def test_parts_never_have_more_than_four_slots(spark, scratch):
    wh = Warehouse(spark, scratch)
    for size in range(12):
        wh.create("dim_city")
        if size % 5 == 0:
            with wh.change():
                wh.keep_replaced()
                wh.reset("dim_city")
        wh.publish("dim_city", spark.range(size).selectExpr("string(id) as id", "'x' as name", "1 as nb_inhabitants"))
        assert wh.read("dim_city").count() == size
    assert len([name for name in os.listdir(f"{scratch}/dim_city") if name.startswith("slot=")]) <= 4


def test_emptied_days_lose_their_rows(spark, scratch):
    wh = Warehouse(spark, scratch)
    days = [d(f"2024-03-0{number}") for number in (1, 2, 3)]
    wh.create("consolidate_city", spark.createDataFrame([(str(day), "x", 1, day) for day in days], "id string, name string, nb_inhabitants int, created_date date"))
    wh.replace_parts("consolidate_city", wh.read("consolidate_city", days[:1]), emptied=map(str, days))
    assert rows(wh.read("consolidate_city").select("created_date")) == [(days[0],)]


def test_second_run_reads_no_body_and_keeps_its_files(spark, scratch, data_root, monkeypatch):
    inp = read_inputs(spark, f"{data_root}/sf0.001")
    wh = Warehouse(spark, scratch)
    prepare(wh, inp)
    land(wh, inp)
    def refuse(*_):
        raise AssertionError("a body was read")
    with monkeypatch.context() as patched:
        patched.setattr(refresh, "with_content", refuse)
        patched.setattr(refresh, "raw_rows", refuse)
        land(wh, inp)
    # A made-up correction of one chunk: only its feed-day is landed again.
    first = inp.feed_documents.join(inp.networks, "feed_name").where("http_status = 200 and body like '[%]'").orderBy("load_date", "doc_id").first()
    corrected = inp.feed_documents.withColumn("body", F.when(F.col("doc_id") == first.doc_id, "[]").otherwise(F.col("body")))
    files = lambda: {(r[0], r[1]): r[2] for r in wh.read("staging_raw").groupBy("date", "nom", F.col("_metadata.file_path")).count().groupBy("date", "nom")
                     .agg(F.sort_array(F.collect_set("file_path"))).collect()}
    before = files()
    land(wh, inp.__class__(**{**inp.__dict__, "feed_documents": corrected}))
    changed = {day for day, paths in files().items() if before.get(day) != paths}
    assert changed <= {(first.load_date, first.feed_name)}
