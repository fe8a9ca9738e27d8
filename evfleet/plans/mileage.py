"""Mileage: trip legs, daily and per-bus distance, and their keyed tables.

A leg joins each GPS fix to the previous fix of the same bus on the same UTC
day, ordered by event time then source sequence. Legs are rounded to 0.1 m
before summing; sums run in exact decimal and are cast to double last, so the
result does not depend on partitioning or summation order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evfleet.functions.geo import cosine_law_km
from evfleet.functions.timeparts import truncate_micros, utc_date
from evfleet.operators.keyed_table import KeyedTable
from evfleet.operators.sequence import with_previous
from evfleet.session import run_folder
from evfleet.sources.tables import read_table

# Slices bound the rows any one task sees for a bus-day.
LEG_SLICE_MICROS = 15 * 60 * 1_000_000
LEG_SUM_TYPE = "decimal(18,4)"

DAILY_COLUMNS = ["bus_id", "date", "day_km"]
TOTAL_COLUMNS = ["bus_id", "total_km"]


def trip_legs(positions: DataFrame) -> DataFrame:
    """One row per fix with a known bus: seq, bus_id, date, timestamp, lat, long, leg_km."""
    fixes = (
        positions.where(F.col("bus_id").isNotNull())
        .select("seq", "bus_id", utc_date("timestamp").alias("date"), "timestamp", "lat", "long")
    )
    paired = with_previous(
        fixes,
        group_cols=["bus_id", "date"],
        order_cols=["timestamp", "seq"],
        carry_cols=["lat", "long"],
        slice_expr=truncate_micros("timestamp", LEG_SLICE_MICROS),
    )
    leg = cosine_law_km(F.col("prev.lat"), F.col("prev.long"), F.col("lat"), F.col("long"))
    return paired.select(
        "seq", "bus_id", "date", "timestamp", "lat", "long",
        F.when(F.col("prev").isNull(), F.lit(None).cast("double")).otherwise(leg).alias("leg_km"),
    )


def daily_mileage(legs: DataFrame) -> DataFrame:
    """bus_id, date, day_km: the sum of the day's legs, NULL when none counts."""
    return (
        legs.groupBy("bus_id", "date")
        .agg(F.sum(F.col("leg_km").cast(LEG_SUM_TYPE)).cast("double").alias("day_km"))
    )


def total_mileage(daily: DataFrame) -> DataFrame:
    """bus_id, total_km: the sum of a bus's days, NULL days ignored."""
    return (
        daily.groupBy("bus_id")
        .agg(F.sum(F.col("day_km").cast(LEG_SUM_TYPE)).cast("double").alias("total_km"))
    )


def mileage_tables(spark: SparkSession, folder: str) -> tuple[KeyedTable, KeyedTable]:
    """The keyed tables total_mileage_day (bus_id, date) and total_mileage_bus (bus_id)."""
    day = KeyedTable(spark, f"{folder}/total_mileage_day", ["bus_id", "date"], ["date"], DAILY_COLUMNS)
    bus = KeyedTable(spark, f"{folder}/total_mileage_bus", ["bus_id"], ["bus_id"], TOTAL_COLUMNS)
    return day, bus


def run_mileage_batch(spark: SparkSession, positions: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Nightly job: upsert daily rows, then per-bus totals computed from the stored daily table.

    Totals are read back from the written daily table rather than recomputed
    from the positions, which cuts the lineage and scans the archive once.
    """
    day_table, bus_table = mileage_tables(spark, folder)
    day_table.upsert(daily_mileage(trip_legs(positions)))
    daily = day_table.read()
    bus_table.upsert(total_mileage(daily))
    return daily, bus_table.read()


def mileage_batch(spark: SparkSession, root: str) -> DataFrame:
    """Daily mileage as stored in total_mileage_day, ordered by bus_id, date."""
    folder = run_folder(spark, "mileage_batch")
    daily, _ = run_mileage_batch(spark, read_table(spark, root, "bus_positions"), folder)
    return daily.orderBy("bus_id", "date")


def total_mileage_all(spark: SparkSession, root: str) -> DataFrame:
    return total_mileage(daily_mileage(trip_legs(read_table(spark, root, "bus_positions"))))


def daily_mileage_by_bus(spark: SparkSession, root: str, bus_id: str = "EV-000000") -> DataFrame:
    """One bus's daily history, newest day first.

    The bus filter sits below the window, on its partition column, so the scan
    reads only that bus's row groups.
    """
    positions = read_table(spark, root, "bus_positions").where(F.col("bus_id") == F.lit(bus_id))
    return daily_mileage(trip_legs(positions)).orderBy(F.col("date").desc())


def total_mileage_by_bus(spark: SparkSession, root: str, bus_id: str = "EV-000000") -> DataFrame:
    positions = read_table(spark, root, "bus_positions").where(F.col("bus_id") == F.lit(bus_id))
    return total_mileage(daily_mileage(trip_legs(positions)))


def trip_legs_query(spark: SparkSession, root: str) -> DataFrame:
    return trip_legs(read_table(spark, root, "bus_positions"))


# Reference SQL (DuckDB) for the legs, stated with a plain lag window.
TRIP_LEGS_SQL = """
WITH fixes AS (
  SELECT seq, bus_id, CAST(timezone('UTC', "timestamp") AS DATE) AS date, "timestamp", lat, long
  FROM bus_positions WHERE bus_id IS NOT NULL
), paired AS (
  SELECT *,
    lag(lat) OVER w AS plat, lag(long) OVER w AS plong,
    row_number() OVER w AS rn
  FROM fixes WINDOW w AS (PARTITION BY bus_id, date ORDER BY "timestamp", seq)
)
SELECT seq, bus_id, date, "timestamp", lat, long,
  CASE WHEN rn = 1 THEN NULL
       WHEN plat IS NULL OR plong IS NULL OR lat IS NULL OR long IS NULL THEN NULL
       WHEN plat = lat AND plong = long THEN 0.0
       ELSE round(6371.0 * acos(least(greatest(
            sin(radians(plat)) * sin(radians(lat)) +
            cos(radians(plat)) * cos(radians(lat)) * cos(radians(plong) - radians(long)),
            -1.0), 1.0)), 4)
  END AS leg_km
FROM paired
"""

DAILY_MILEAGE_SQL = f"""
SELECT bus_id, date, CAST(sum(CAST(leg_km AS DECIMAL(18,4))) AS DOUBLE) AS day_km
FROM ({TRIP_LEGS_SQL}) legs
GROUP BY bus_id, date
ORDER BY bus_id, date
"""

TOTAL_MILEAGE_SQL = f"""
SELECT bus_id, CAST(sum(CAST(day_km AS DECIMAL(18,4))) AS DOUBLE) AS total_km
FROM ({DAILY_MILEAGE_SQL}) daily
GROUP BY bus_id
"""

DAILY_MILEAGE_ONE_BUS_SQL = f"""
SELECT * FROM ({DAILY_MILEAGE_SQL}) d WHERE bus_id = 'EV-000000' ORDER BY date DESC
"""

TOTAL_MILEAGE_ONE_BUS_SQL = f"""
SELECT * FROM ({TOTAL_MILEAGE_SQL}) t WHERE bus_id = 'EV-000000'
"""
