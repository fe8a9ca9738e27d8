"""Trips: each bus-day cut into trips wherever the bus reports nothing for
longer than a gap, with start, end, fix count and distance per trip.

Legs come from the mileage job's pairing; a leg that spans a gap starts a new
trip and is not counted in either trip. Trip numbers are a running count of
trip starts, computed slice by slice so a hot bus-day is never sorted whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evfleet.functions.geo import cosine_law_km
from evfleet.functions.timeparts import truncate_micros, utc_date
from evfleet.operators.sequence import running_count, with_previous
from evfleet.plans.mileage import LEG_SLICE_MICROS, LEG_SUM_TYPE
from evfleet.sources.tables import read_table

TRIP_GAP_SECONDS = 600


def trip_segments(positions: DataFrame, gap_seconds: int = TRIP_GAP_SECONDS) -> DataFrame:
    """bus_id, date, trip_no, start_time, end_time, fixes, km (NULL when no leg counts)."""
    fixes = positions.where(F.col("bus_id").isNotNull()).select(
        "seq", "bus_id", utc_date("timestamp").alias("date"), "timestamp", "lat", "long")
    slice_of = truncate_micros("timestamp", LEG_SLICE_MICROS)
    paired = with_previous(fixes, ["bus_id", "date"], ["timestamp", "seq"], ["lat", "long", "timestamp"], slice_of)
    gap = F.unix_micros("timestamp") - F.unix_micros(F.col("prev.timestamp"))
    starts = F.col("prev").isNull() | (gap > F.lit(gap_seconds * 1_000_000))
    leg = cosine_law_km(F.col("prev.lat"), F.col("prev.long"), F.col("lat"), F.col("long"))
    marked = paired.select("seq", "bus_id", "date", "timestamp", starts.alias("_start"),
                           F.when(starts, F.lit(None).cast("double")).otherwise(leg).alias("_leg"))
    numbered = running_count(marked, ["bus_id", "date"], ["timestamp", "seq"], F.col("_start"),
                             truncate_micros("timestamp", LEG_SLICE_MICROS), "trip_no")
    return numbered.groupBy("bus_id", "date", "trip_no").agg(
        F.min("timestamp").alias("start_time"), F.max("timestamp").alias("end_time"),
        F.count(F.lit(1)).alias("fixes"),
        F.sum(F.col("_leg").cast(LEG_SUM_TYPE)).cast("double").alias("km"),
    )


def trip_segments_query(spark: SparkSession, root: str) -> DataFrame:
    return trip_segments(read_table(spark, root, "bus_positions"))


TRIP_SEGMENTS_SQL = f"""
WITH fixes AS (
  SELECT seq, bus_id, CAST(timezone('UTC', "timestamp") AS DATE) AS date, "timestamp", lat, long
  FROM bus_positions WHERE bus_id IS NOT NULL
), paired AS (
  SELECT *, lag(lat) OVER w AS plat, lag(long) OVER w AS plong, lag("timestamp") OVER w AS pts,
         row_number() OVER w AS rn
  FROM fixes WINDOW w AS (PARTITION BY bus_id, date ORDER BY "timestamp", seq)
), marked AS (
  SELECT *, (rn = 1 OR epoch_us("timestamp") - epoch_us(pts) > {TRIP_GAP_SECONDS} * 1000000) AS s,
    CASE WHEN rn = 1 OR epoch_us("timestamp") - epoch_us(pts) > {TRIP_GAP_SECONDS} * 1000000 THEN NULL
         WHEN plat IS NULL OR plong IS NULL OR lat IS NULL OR long IS NULL THEN NULL
         WHEN plat = lat AND plong = long THEN 0.0
         ELSE round(6371.0 * acos(least(greatest(
              sin(radians(plat)) * sin(radians(lat)) +
              cos(radians(plat)) * cos(radians(lat)) * cos(radians(plong) - radians(long)), -1.0), 1.0)), 4)
    END AS leg
  FROM paired
), numbered AS (
  SELECT *, sum(CASE WHEN s THEN 1 ELSE 0 END) OVER (PARTITION BY bus_id, date ORDER BY "timestamp", seq, s DESC
                                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS trip_no
  FROM marked
)
SELECT bus_id, date, trip_no::BIGINT AS trip_no, min("timestamp") AS start_time, max("timestamp") AS end_time,
       count(*) AS fixes, CAST(sum(CAST(leg AS DECIMAL(18,4))) AS DOUBLE) AS km
FROM numbered GROUP BY bus_id, date, trip_no
"""
