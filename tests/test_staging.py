import pytest

from dockwatch.operators.staging import stg_city, stg_station, stg_station_statement
from helpers import (
    NANTES,
    PARIS,
    STRAS,
    body,
    communes,
    d,
    nantes_record,
    networks,
    paris_record,
    rows,
    stras_record,
    ts,
)

RAW = "nom string, date date, doc_id bigint, data string"


def _raw(spark, *entries):
    return spark.createDataFrame(list(entries), RAW)


def test_every_dialect_normalises_to_one_schema(spark):
    raw = _raw(spark,
               (PARIS, d("2024-03-01"), 1, body(paris_record("01", city="PARIS"))),
               (NANTES, d("2024-03-01"), 2, body(nantes_record(7))),
               (STRAS, d("2024-03-01"), 3, body(stras_record("A1"))),
               (STRAS, d("2024-03-01"), None, "[]"))
    got = rows(stg_station(raw, networks(spark)))
    assert got == sorted([
        ("1-01", "01", "Gare 01", "paris", "75056", None, 2.35, 48.85, "OUI", d("2024-03-01"), 7),
        ("2-7", "7", "Place 7", "nantes", None, "7 rue Haute", -1.55, 47.21, "OPEN", d("2024-03-01"), 11),
        ("4-A1", "A1", "Pont A1", "strasbourg", None, None, 7.75, 48.58, "true", d("2024-03-01"), 3),
    ], key=repr)
    readings = rows(stg_station_statement(raw, networks(spark)))
    assert readings == sorted([
        ("1-01", 3, 4, ts("2024-03-01 10:00:00"), d("2024-03-01")),
        ("2-7", 5, 6, ts("2024-03-01 09:30:00"), d("2024-03-01")),
        ("4-A1", 2, 1, ts("2024-03-01 10:00:00"), d("2024-03-01")),
    ], key=repr)


def test_each_field_is_taken_from_its_record_once(spark):
    raw = _raw(spark, (NANTES, d("2024-03-01"), 2, body(nantes_record(7))))
    plan = stg_station_statement(raw, networks(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert [plan.count(path) for path in ("$.number,", "$.available_bikes,", "$.last_update,")] == [1, 1, 1]


def test_repeated_records_and_text_numbers_are_kept(spark):
    record = paris_record("02", docks="7", capacity="12")
    raw = _raw(spark, (PARIS, d("2024-03-01"), 1, body(record, record, {"stationcode": None})))
    got = stg_station(raw, networks(spark)).select("id", "capacity").collect()
    assert sorted((r.id or "", r.capacity or 0) for r in got) == [("", 0), ("1-02", 12), ("1-02", 12)]


def test_unknown_feed_rows_are_ignored(spark):
    raw = _raw(spark, ("other.json", d("2024-03-01"), 1, body(paris_record("01"))))
    assert stg_station(raw, networks(spark)).count() == 0


def test_malformed_capacity_fails_the_job(spark):
    raw = _raw(spark, (PARIS, d("2024-03-01"), 1, body(paris_record("03", capacity="12.5"))))
    with pytest.raises(Exception, match="malformed value for capacity"):
        stg_station(raw, networks(spark)).collect()


def test_numbers_are_read_as_written(spark):
    # Made-up record with numbers in unusual forms, and number-like text inside a string.
    record = ('[{"stationcode": 1.10, "name": "a \\"7\\" 8.50, [9]", "capacity": 7, "is_installed": true,'
              ' "coordonnees_geo": {"lon":2.350,"lat":-4e1}}]')
    row = stg_station(_raw(spark, (PARIS, d("2024-03-01"), 1, record)), networks(spark)).first()
    assert (row.id, row.name, row.capacity, row.status, row.longitude, row.latitude) == (
        "1-1.10", 'a "7" 8.50, [9]', 7, "true", 2.35, -40.0)


@pytest.mark.parametrize("written", ["12.0", "1e2"])
def test_capacity_must_be_written_as_an_integer(spark, written):
    raw = _raw(spark, (PARIS, d("2024-03-01"), 1, f'[{{"stationcode": "1", "capacity": {written}}}]'))
    with pytest.raises(Exception, match=f"malformed value for capacity: '{written}'"):
        stg_station(raw, networks(spark)).collect()


def test_long_texts_with_many_escapes(spark):
    name = '\\"1 ' * 20000
    raw = _raw(spark, (PARIS, d("2024-03-01"), 1, f'[{{"stationcode": "1", "name": "{name}", "capacity": 3}}]'))
    row = stg_station(raw, networks(spark)).first()
    assert (len(row.name), row.capacity) == (60000, 3)


def test_communes_are_lowered_and_typed(spark):
    raw = _raw(spark, ("commune_data.json", d("2024-03-01"), 1,
                       communes(("01001", "L'Abergement-Clémenciat", 779), ("2A004", "AJACCIO", "70000"),
                                ("44109", " Nantes", None))),
               (PARIS, d("2024-03-01"), 2, body(paris_record("01"))))
    got = rows(stg_city(raw))
    assert got == sorted([(779, "01001", "l'abergement-clémenciat", d("2024-03-01")),
                          (70000, "2A004", "ajaccio", d("2024-03-01")),
                          (None, "44109", " nantes", d("2024-03-01"))], key=repr)


def test_commune_population_must_be_an_integer(spark):
    raw = _raw(spark, ("commune_data.json", d("2024-03-01"), 1, communes(("01001", "A", "12.5"))))
    with pytest.raises(Exception, match="malformed value for nb_inhabitants"):
        stg_city(raw).collect()
