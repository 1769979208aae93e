"""Nearest stocked stations against a comparison of all pairs; all stations are made up."""

import math
import random

from dockwatch.operators.nearest import EARTH_RADIUS_M, nearest_station_with_bikes
from helpers import rows

SCHEMA = "id string, latitude double, longitude double, bicycle_available int"


def metres(a, b):
    north, other = math.radians(a[1]), math.radians(b[1])
    share = (math.sin((other - north) / 2) ** 2
             + math.cos(north) * math.cos(other) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2)
    return 2 * EARTH_RADIUS_M * math.asin(min(1.0, math.sqrt(share)))


def by_all_pairs(stations):
    placed = [s for s in stations if s[1] is not None and -90 <= s[1] <= 90 and s[2] is not None and -180 <= s[2] <= 180]
    answer = {}
    for one in placed:
        if one[3] == 0:
            near = [(metres(one, other), other) for other in placed if other[3]]
            least = min(distance for distance, _ in near)
            chosen = min(other[0] for distance, other in near if distance <= least + 0.001)
            answer[one[0]] = (chosen, least)
    return answer


def test_nearest_equals_that_of_all_pairs(spark):
    draw = random.Random(4)
    stations = []
    for latitude, longitude, spread in [(48.85, 2.35, 0.05), (47.2, -1.55, 0.03), (-17.0, 179.99, 0.05), (89.9, 10.0, 0.1), (10.0, 80.0, 8.0)]:
        for _ in range(90):
            place = min(90.0, latitude + draw.gauss(0, spread)), (longitude + draw.gauss(0, spread) + 180) % 360 - 180
            stations.append((f"s{len(stations)}", *place, draw.choice([0, 0, 3, None])))
    # A town whose stations are all empty, far from the others; stations at one place; ends of the map.
    stations += [(f"t{k}", -40.0 + k / 1000, -70.0, 0) for k in range(40)]
    stations += [("a1", 48.0, 2.0, 5), ("a0", 48.0, 2.0, 9), ("e1", 48.0, 2.0, 0), ("e2", 48.0, 2.0, 0)]
    stations += [("w", 0.0, -180.0, 0), ("e", 0.0, 180.0, 2), ("n", 90.0, 0.0, 0), ("s", -90.0, 0.0, 1)]
    stations += [("x1", 91.0, 0.0, 0), ("x2", 0.0, 181.0, 4), ("x3", None, 0.0, 0), ("x4", float("nan"), 0.0, 0)]
    got = {r.station_id: r for r in nearest_station_with_bikes(spark.createDataFrame(stations, SCHEMA)).collect()}
    expected = by_all_pairs(stations)
    bikes = {station[0]: station[3] for station in stations}
    assert got.keys() == expected.keys()
    for station, (nearest, distance) in expected.items():
        assert (got[station].nearest_station_id, got[station].bicycle_available) == (nearest, bikes[nearest])
        assert abs(got[station].distance_m - distance) < 1e-3
    assert (got["e1"].nearest_station_id, got["e1"].distance_m) == ("a0", 0.0)


def test_no_station_has_bikes(spark):
    assert rows(nearest_station_with_bikes(spark.createDataFrame([("1", 48.0, 2.0, 0)], SCHEMA))) == []
