"""Analytics over small made-up histories, against brute force."""

import random

import pytest

from dockwatch.operators import analytics
from dockwatch.operators.analytics import station_churn_by_day
from dockwatch.operators.lookup import lookup_name_conflicts
from dockwatch.operators.quality import find_repeated_values
from dockwatch.plans.queries import register_views
from dockwatch.plans.warehouse import Warehouse
from helpers import COMMUNE_SCHEMA, READING_SCHEMA, STATION_SCHEMA, d, networks, rows, ts


def _brute_force(history):
    days = sorted({r[9] for r in history})
    present = {day: {r[0] for r in history if r[9] == day and r[0] is not None} for day in days}
    out = {}
    for i, day in enumerate(days):
        prev = present[days[i - 1]] if i else None
        feeds = {i_.split("-")[0] for i_ in present[day]} | ({p.split("-")[0] for p in prev} if prev else set())
        for feed in feeds:
            now = {s for s in present[day] if s.split("-")[0] == feed}
            before = {s for s in prev if s.split("-")[0] == feed} if prev is not None else None
            appeared = len(now - before) if before is not None else 0
            vanished = len(before - now) if before is not None else 0
            out[(day, feed)] = (day, feed, len(now), appeared, vanished)
    return sorted(out.values(), key=repr)


def test_station_churn_matches_brute_force(spark):
    rng = random.Random(7)
    days = [d("2024-03-01"), d("2024-03-02"), d("2024-03-04"), d("2024-03-05")]
    history = []
    for day in days:
        for feed in ("1", "2"):
            for code in range(6):
                if rng.random() < 0.6:
                    row = (f"{feed}-{code}", str(code), None, None, None, None, None, None, None, day, 1)
                    history.append(row)
                    if rng.random() < 0.2:
                        history.append(row)  # a repeated row counts once
    history.append((None, "x", None, None, None, None, None, None, None, days[0], 1))
    got = rows(station_churn_by_day(spark.createDataFrame(history, STATION_SCHEMA)))
    assert got == _brute_force(history)


@pytest.fixture(scope="module")
def star(spark):
    """A made-up star: namesake communes, NULL counts, a station without coordinates, one that vanished."""
    cities = spark.createDataFrame([("75056", "Paris"), ("44109", "nantes"), ("1", "lyon"), ("2", "lyon")], "id string, name string")
    stations = spark.createDataFrame([
        ("1-1", "1", "A", "a st", 2.3, 48.8, "OUI", 10), ("1-2", "2", "B", None, None, 48.8, "OUI", 20), ("2-1", "1", "C", None, 1.0, 2.0, "OPEN", None),
        ("3-1", "1", "D", None, 1.0, 2.0, "OPEN", 5), ("3-2", "2", "E", None, 1.0, 2.0, "OPEN", 7), ("9-9", "9", "no reading", None, 1.0, 2.0, "OPEN", 99),
    ], "id string, code string, name string, address string, longitude double, latitude double, status string, capacity int")
    at, new, old = ts("2024-03-02 10:00:00"), d("2024-03-02"), d("2024-02-28")
    fact = spark.createDataFrame([
        ("1-1", "75056", 3, 4, at, new), ("1-2", "75056", None, None, at, old), ("2-1", "44109", None, 6, at, new), ("3-1", "1", 1, 1, at, new), ("3-2", "2", 2, 2, at, new),
    ], "station_id string, city_id string, bicycle_docks_available int, bicycle_available int, last_statement_date timestamp_ntz, created_date date")
    return cities, stations, fact


def test_views_over_the_star(star):
    cities, stations, fact = star
    assert rows(analytics.available_emplacement_by_city(cities, fact)) == [("Paris", 3), ("nantes", None)]
    assert rows(analytics.mean_bicycle_available_by_station(stations, fact)) == [
        ("A", "1", "a st", 4.0), ("B", "2", None, None), ("C", "1", None, 6.0), ("D", "1", None, 1.0), ("E", "2", None, 2.0)]
    assert rows(analytics.total_capacity_by_city(stations, fact, cities)) == [("Paris", 30), ("lyon", 12), ("nantes", None)]
    assert [r[0] for r in rows(analytics.map_station(stations, fact))] == ["1-1", "2-1", "3-1", "3-2"]
    assert rows(analytics.stale_stations(stations, fact)) == [("1-2", "B", d("2024-02-28"), 3)]


def test_history_reports(spark, star):
    at, one, two = ts("2024-03-02 10:00:00"), d("2024-03-01"), d("2024-03-02")
    readings = spark.createDataFrame([("1-1", 2, 4, at, one), ("1-1", 4, 5, at, two), ("1-2", None, None, at, two), ("x", 9, 9, at, two)], READING_SCHEMA)
    history = spark.createDataFrame([(i, None, None, None, "75056", None, None, None, None, day, size)
                                     for i, day, size in (("1-1", one, 10), ("1-1", two, 10), ("1-2", two, None), ("1-2", two, 20))], STATION_SCHEMA)
    assert rows(analytics.multi_day_mean_bikes(readings, star[1])) == [("1-1", "A", "1", "a st", 4.5, 2), ("1-2", "B", "2", None, None, 0)]
    assert rows(analytics.daily_free_docks_by_city(readings, history)) == [(one, "75056", 2, 1), (two, "75056", 4, 3)]
    assert rows(analytics.daily_capacity_by_city(history)) == [(one, "75056", 10, 1), (two, "75056", 30, 3)]
    communes = spark.createDataFrame([("1", "a", 1, one), ("1", "b", 1, one), (None, "c", 1, one), (None, "d", 1, one), ("2", "e", 1, one)], COMMUNE_SCHEMA)
    assert rows(find_repeated_values(communes, "communes", "id")) == [("communes", "id", "1", 2)]


def test_views_follow_a_newly_published_fact(spark, star, scratch):
    wh = Warehouse(spark, scratch)
    cities, stations, fact = star
    for table, rows_ in (("dim_city", cities.selectExpr("*", "1 as nb_inhabitants")), ("dim_station", stations), ("fact_station_statement", fact.limit(0))):
        wh.create(table)
        missing = [c for c in wh.read(table).columns if c not in rows_.columns]
        wh.publish(table, rows_.selectExpr("*", *[f"null as {c}" for c in missing]))
    names = register_views(spark, wh)
    assert [spark.table(name).count() for name in names] == [0, 0, 0, 0]
    wh.publish("fact_station_statement", fact)
    assert [spark.table(name).count() for name in names] == [2, 5, 3, 4]


def test_versions_start_at_changes_only(spark):
    def day(number, name, capacity=5, station="1-a"):
        return (station, "a", name, None, None, None, None, 1.0, "OPEN", d(f"2024-03-{number:02}"), capacity)
    history = spark.createDataFrame([
        day(1, None), day(1, None), day(2, None), day(4, "x"), day(5, "y"), day(5, "z"), day(6, "x"), day(7, "x", 6), day(9, None),
        day(3, "other", station="1-b")], STATION_SCHEMA)
    got = [(r.id, r.version, r.valid_from.day, r.valid_to and r.valid_to.day, r.days_seen, r.name, r.capacity)
           for r in analytics.station_versions(history).orderBy("id", "version").collect()]
    assert got == [("1-a", 1, 1, 3, 2, None, 5), ("1-a", 2, 4, 6, 2, "x", 5), ("1-a", 3, 7, 8, 1, "x", 6), ("1-a", 4, 9, None, 1, None, 5),
                   ("1-b", 1, 3, None, 1, "other", 5)]
    assert rows(analytics.conflicting_station_days(history)) == [("1-a", d("2024-03-05"), 2)]


def test_unresolved_codes_and_name_conflicts(spark):
    day, old = d("2024-03-02"), d("2024-03-01")
    history = spark.createDataFrame([(i, "c", None, "town", code, None, None, None, None, on, 1) for i, code, on in (
        ("1-a", "75056", day), ("1-b", None, day), ("1-c", "99999", day), ("1-d", None, old))], STATION_SCHEMA)
    cities = spark.createDataFrame([("75056", "Paris")], "id string, name string")
    assert rows(analytics.unresolved_city_codes(history, cities, day)) == [("1-b", day, "town", None), ("1-c", day, "town", "99999")]
    communes = spark.createDataFrame([("1", "nantes", 1, day), ("2", "nantes", 1, day), ("3", "strasbourg", 1, old)], COMMUNE_SCHEMA)
    assert rows(lookup_name_conflicts(communes, networks(spark))) == [("nantes", 2), ("strasbourg", 0)]


def test_docks_per_inhabitant(spark):
    cities = spark.createDataFrame([("1", "a", 2000), ("2", "a", 0), ("3", "b", None), ("4", "c", 10)], "id string, name string, nb_inhabitants int")
    stations = spark.createDataFrame([("x", 30), ("y", 10), ("z", None), ("w", 5)], "id string, capacity int")
    fact = spark.createDataFrame([("x", "1"), ("y", "1"), ("z", "4"), ("w", "2")], "station_id string, city_id string")
    assert rows(analytics.docks_per_inhabitant_by_city(stations, fact, cities)) == [
        ("1", "a", 2000, 2, 40, 20.0), ("2", "a", 0, 1, 5, None), ("3", "b", None, 0, 0, None), ("4", "c", 10, 1, None, None)]
