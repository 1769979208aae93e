"""The nearest station with bikes for every station without any.

Comparing each empty station with all stocked ones would pair whole cities.
Instead the globe lies in a cube that is cut into ever smaller cells. At each
size, a cell with empty stations keeps only those cells with stocked
stations that can still hold the nearest one, and only these are cut further.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6371008.8
#: Halvings of the cube down to the smallest cells, about 12 m wide, and those of one step.
HALVINGS = 20
STEP = 2
#: Distances closer than this count as equal.
SAME_DISTANCE_M = 0.001
#: Widths of a cell by which a distance may exceed the best one; covers equal distances and rounding at every size.
SLACK = 0.01
AXES = ("x", "y", "z")


def smallest_cell(latitude: Column, longitude: Column) -> Column:
    """Smallest cell of a place, as its number along each axis of the cube."""
    north, east = F.radians(latitude), F.radians(longitude)
    places = (F.cos(north) * F.cos(east), F.cos(north) * F.sin(east), F.sin(north))
    number = lambda place: F.least(F.floor((place + 1) * 2.0 ** (HALVINGS - 1)), F.lit(2 ** HALVINGS - 1)).cast("int")
    return F.struct(*[number(place).alias(axis) for axis, place in zip(AXES, places, strict=True)])


def cell_around(cell: Column, halvings: int) -> Column:
    """The cell after ``halvings`` cuts that holds a smallest cell."""
    return F.struct(*[F.shiftright(cell[axis], HALVINGS - halvings).alias(axis) for axis in AXES])


def distance_m(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Great-circle distance in metres."""
    half_sine = lambda a, b: F.pow(F.sin((F.radians(b) - F.radians(a)) / 2), F.lit(2.0))
    share = (half_sine(latitude, other_latitude)
             + F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude)) * half_sine(longitude, other_longitude))
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(share, F.lit(1.0))))


def near_cells(empty: DataFrame, stocked: DataFrame) -> DataFrame:
    """(empty_cell, stocked_cell): for each smallest cell of ``empty`` those that can hold the nearest of ``stocked``."""
    sides = {"empty": empty.select("cell").distinct().checkpoint(), "stocked": stocked.select("cell").distinct().checkpoint()}
    apart = [F.abs(F.col("empty_cell")[axis] - F.col("stocked_cell")[axis]) for axis in AXES]
    length = lambda parts: F.sqrt(reduce(add, [part * part for part in parts]).cast("double"))
    least, most = length([F.greatest(gap - 1, F.lit(0)).cast("long") for gap in apart]), length([(gap + 1).cast("long") for gap in apart])
    best = F.min("most").over(Window.partitionBy("empty_cell"))

    whole = cell_around(F.struct(*[F.lit(0).alias(axis) for axis in AXES]), 0)
    pairs = empty.sparkSession.range(1).select(whole.alias("empty_cell"), whole.alias("stocked_cell"))
    for halvings in range(STEP, HALVINGS + 1, STEP):
        for side, cells in sides.items():
            parts = cells.select(cell_around(F.col("cell"), halvings - STEP).alias(f"{side}_cell"),
                                 cell_around(F.col("cell"), halvings).alias("part")).distinct()
            pairs = pairs.join(parts, f"{side}_cell").drop(f"{side}_cell").withColumnRenamed("part", f"{side}_cell")
        pairs = (pairs.withColumns({"least": least, "most": most}).withColumn("best", best)
                 .where(F.col("least") <= F.col("best") + SLACK).select("empty_cell", "stocked_cell").checkpoint())
    return pairs


def nearest_station_with_bikes(stations: DataFrame) -> DataFrame:
    """Nearest stocked station, its bikes and its distance for every station without bikes.

    ``stations`` has the columns of ``map_station``. Of stations equally near,
    within a millimetre, the first id counts. Stations with impossible
    coordinates are left out. Stations at one place are compared once.
    """
    placed = stations.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)).select(
        "id", "bicycle_available", "latitude", "longitude", smallest_cell(F.col("latitude"), F.col("longitude")).alias("cell"))
    empty = placed.where("bicycle_available = 0").select("id", "latitude", "longitude", "cell")
    places = empty.select("latitude", "longitude", "cell").distinct()
    stocked = placed.where("bicycle_available > 0").groupBy("latitude", "longitude", "cell").agg(
        F.min(F.struct("id", "bicycle_available")).alias("station"))

    others = stocked.select(F.col("latitude").alias("other_latitude"), F.col("longitude").alias("other_longitude"),
                            F.col("cell").alias("stocked_cell"), "station")
    distance = distance_m(*[F.col(name) for name in ("latitude", "longitude", "other_latitude", "other_longitude")])
    nearest = F.min("distance").over(Window.partitionBy("latitude", "longitude"))
    answers = (places.withColumnRenamed("cell", "empty_cell").join(near_cells(places, stocked), "empty_cell").join(others, "stocked_cell")
               .withColumn("distance", distance).withColumn("nearest", nearest)
               .where(F.col("distance") <= F.col("nearest") + SAME_DISTANCE_M)
               .groupBy("latitude", "longitude").agg(F.min("station").alias("station"), F.min("distance").alias("distance_m")))
    return empty.join(answers, ["latitude", "longitude"]).select(
        F.col("id").alias("station_id"), F.col("station.id").alias("nearest_station_id"), F.col("station.bicycle_available"), "distance_m")
