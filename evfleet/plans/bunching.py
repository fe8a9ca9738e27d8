"""Buses that run bunched: pairs that pass the same place within two minutes of each other.

Fixes are put into cells of space and time. Space cells are cubes around points on the globe,
so neither the date line nor the poles are a border. One fix of a pair stands in its own
cell, the other in every cell that its surroundings touch, and the two meet in exactly one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evfleet.functions.geo import EARTH_RADIUS_KM, cosine_law_km
from evfleet.functions.timeparts import MICROS_PER_DAY, MICROS_PER_SECOND, utc_date
from evfleet.sources.tables import read_table

MEETING_KM = 0.3
MEETING_MICROS = 120 * MICROS_PER_SECOND
#: Cells are so many times as wide as the distance that is looked across.
CELL_WIDTHS = 4


def _cells(value: Column, reach: float) -> tuple[Column, Column]:
    """The value's own cell, and all cells within ``reach`` of it."""
    cell = lambda v: F.floor(v / F.lit(float(reach * CELL_WIDTHS)))
    return cell(value), F.sequence(cell(value - reach), cell(value + reach))


def bus_bunching(positions: DataFrame) -> DataFrame:
    """bus_a, bus_b, date, meetings, first_time, last_time for each pair of buses and UTC day of the earlier fix."""
    fixes = positions.where("bus_id IS NOT NULL AND lat IS NOT NULL AND long IS NOT NULL") \
        .where(F.floor(F.unix_micros("timestamp") / MICROS_PER_DAY) != 0).dropDuplicates(["seq"]) \
        .select(F.trim("bus_id").alias("bus"), "timestamp", "lat", "long")
    lat, long = F.radians("lat"), F.radians("long")
    # Distances are rounded to 0.1 m before they are compared, so look a little farther.
    reach, r = MEETING_KM + 0.001, EARTH_RADIUS_KM
    axes = [(r * F.cos(lat) * F.cos(long), reach), (r * F.cos(lat) * F.sin(long), reach), (r * F.sin(lat), reach),
            (F.unix_micros("timestamp").cast("double"), MEETING_MICROS)]
    names = ["x", "y", "z", "t"]
    own = fixes.select(F.struct("*").alias("a"), *[_cells(*axis)[0].alias(n) for n, axis in zip(names, axes)])
    near = fixes.select(F.struct("*").alias("b"), *[_cells(*axis)[1].alias(n) for n, axis in zip(names, axes)])
    for n in names:
        near = near.withColumn(n, F.explode(n))
    apart = F.abs(F.unix_micros("a.timestamp") - F.unix_micros("b.timestamp"))
    km = cosine_law_km(F.col("a.lat"), F.col("a.long"), F.col("b.lat"), F.col("b.long"))
    met = own.join(near, names).where((F.col("a.bus") < F.col("b.bus")) & (apart <= MEETING_MICROS) & (km <= MEETING_KM))
    first, last = F.least("a.timestamp", "b.timestamp"), F.greatest("a.timestamp", "b.timestamp")
    return met.groupBy(F.col("a.bus").alias("bus_a"), F.col("b.bus").alias("bus_b"), utc_date(first).alias("date")).agg(
        F.count(F.lit(1)).alias("meetings"), F.min(first).alias("first_time"), F.max(last).alias("last_time"))


def bus_bunching_query(spark: SparkSession, root: str) -> DataFrame:
    return bus_bunching(read_table(spark, root, "bus_positions"))


# ---- reference SQL (DuckDB) ----

BUS_BUNCHING_SQL = """
WITH fixes AS (
  SELECT DISTINCT seq, trim(bus_id) AS bus, "timestamp" AS t, lat, long FROM bus_positions
  WHERE bus_id IS NOT NULL AND lat IS NOT NULL AND long IS NOT NULL AND CAST(timezone('UTC', "timestamp") AS DATE) <> DATE '1970-01-01'
), pairs AS (
  SELECT a.bus AS bus_a, b.bus AS bus_b, least(a.t, b.t) AS first_t, greatest(a.t, b.t) AS last_t,
         CASE WHEN a.lat = b.lat AND a.long = b.long THEN 0.0 ELSE round(6371.0 * acos(least(greatest(
           sin(radians(a.lat)) * sin(radians(b.lat)) + cos(radians(a.lat)) * cos(radians(b.lat)) * cos(radians(b.long - a.long)),
           -1.0), 1.0)), 4) END AS km
  FROM fixes a JOIN fixes b ON a.t >= b.t - INTERVAL 120 SECOND AND a.t <= b.t + INTERVAL 120 SECOND AND a.bus < b.bus)
SELECT bus_a, bus_b, CAST(timezone('UTC', first_t) AS DATE) AS date, count(*) AS meetings, min(first_t) AS first_time,
       max(last_t) AS last_time
FROM pairs WHERE km <= 0.3 GROUP BY ALL
"""
