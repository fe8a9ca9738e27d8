"""Seat layouts from the vehicle registry, what seat readings say against them, and passenger-kilometres."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evfleet.functions.timeparts import truncate_micros, utc_date
from evfleet.operators.sequence import with_last_known
from evfleet.plans.mileage import LEG_SLICE_MICROS, LEG_SUM_TYPE, TRIP_LEGS_SQL, trip_legs
from evfleet.sources.tables import read_table


def seat_layouts(seat_plans: DataFrame) -> DataFrame:
    """bus_id, capacity, seat_numbers (ascending) by each bus's last registry entry."""
    entry = F.struct("plan_no", "seat_numbers")
    numbers = F.array_sort(F.array_distinct(F.array_compact(F.coalesce("entry.seat_numbers", F.array().cast("array<int>")))))
    return (
        seat_plans.groupBy("bus_id").agg(F.max(entry).alias("entry"))
        .select("bus_id", numbers.alias("seat_numbers"))
        .select("bus_id", F.size("seat_numbers").alias("capacity"), "seat_numbers")
    )


def _valid_seats(layouts: DataFrame) -> DataFrame:
    return layouts.select("bus_id", "capacity", F.col("seat_numbers").alias("valid"))


def out_of_range_seat_reports(seat_readings: DataFrame, layouts: DataFrame) -> DataFrame:
    """Readings that list seats their bus does not have; buses without known seats are not judged."""
    invalid = F.array_sort(F.array_except(F.array_compact("seat_number"), "valid"))
    return (
        seat_readings.join(_valid_seats(layouts).where("capacity > 0"), "bus_id")
        .select("seq", "bus_id", "timestamp", invalid.alias("invalid_seats"))
        .where(F.size("invalid_seats") > 0).dropDuplicates(["seq"])
    )


def seat_occupancy_ratio(seat_readings: DataFrame, layouts: DataFrame) -> DataFrame:
    """Per bus and UTC day: the mean share of the bus's seats that a reading reports taken."""
    taken = F.coalesce(F.size(F.array_intersect("seat_number", "valid")), F.lit(0))
    share = F.when(F.col("capacity") > 0, F.when(F.col("seat_number").isNull(), 0.0).otherwise(taken / F.col("capacity")))
    return (
        seat_readings.join(_valid_seats(layouts), "bus_id", "left")
        .select("bus_id", utc_date("timestamp").alias("date"), "capacity", share.alias("share"))
        .groupBy("bus_id", "date").agg(F.max("capacity").alias("capacity"), F.avg("share").alias("occupancy"))
    )


# ---- registered queries ----

def passenger_km(legs: DataFrame, seat_readings: DataFrame, layouts: DataFrame) -> DataFrame:
    """bus_id, date, km, passenger_km, mean_passengers over the legs for which the day has an earlier seat reading.

    Passengers are the taken seats that the bus has; buses without known seats are left out.
    """
    taken = F.size(F.array_intersect(F.coalesce("seat_number", F.array().cast("array<int>")), F.col("valid")))
    counts = seat_readings.join(_valid_seats(layouts).where("capacity > 0"), "bus_id").select(
        "bus_id", utc_date("timestamp").alias("date"), "timestamp", F.lit(0).alias("turn"), "seq",
        F.lit(None).cast("double").alias("leg_km"), taken.alias("passengers"))
    driven = legs.where("leg_km IS NOT NULL").select(
        "bus_id", "date", "timestamp", F.lit(1).alias("turn"), "seq", "leg_km", F.lit(None).cast("int").alias("passengers"))
    known = with_last_known(counts.unionByName(driven), ["bus_id", "date"], ["timestamp", "turn", "seq"], "passengers",
                            truncate_micros("timestamp", LEG_SLICE_MICROS), "aboard")
    km = F.col("leg_km").cast(LEG_SUM_TYPE)
    return known.where("turn = 1 AND aboard IS NOT NULL").groupBy("bus_id", "date").agg(
        F.sum(km).cast("double").alias("km"), F.sum(km * F.col("aboard")).cast("double").alias("passenger_km")).where("km > 0").select(
        "bus_id", "date", "km", "passenger_km", (F.col("passenger_km") / F.col("km")).alias("mean_passengers"))


def passenger_km_query(spark: SparkSession, root: str) -> DataFrame:
    return passenger_km(trip_legs(read_table(spark, root, "bus_positions")), read_table(spark, root, "seat_readings"),
                        seat_layouts_query(spark, root))


def seat_layouts_query(spark: SparkSession, root: str) -> DataFrame:
    return seat_layouts(read_table(spark, root, "seat_plans"))


def out_of_range_seat_reports_query(spark: SparkSession, root: str) -> DataFrame:
    return out_of_range_seat_reports(read_table(spark, root, "seat_readings"), seat_layouts_query(spark, root))


def seat_occupancy_ratio_query(spark: SparkSession, root: str) -> DataFrame:
    return seat_occupancy_ratio(read_table(spark, root, "seat_readings"), seat_layouts_query(spark, root))


# ---- reference SQL (DuckDB) ----

SEAT_LAYOUTS_SQL = """
SELECT bus_id, len(s)::INT AS capacity, s AS seat_numbers FROM (
  SELECT bus_id, list_sort(list_distinct(coalesce(seat_numbers, []::INT[]))) AS s FROM (
    SELECT *, row_number() OVER (PARTITION BY bus_id ORDER BY plan_no DESC, seat_numbers DESC NULLS LAST) AS rn
    FROM seat_plans) WHERE rn = 1)
"""

OUT_OF_RANGE_SEAT_REPORTS_SQL = f"""
WITH layouts AS ({SEAT_LAYOUTS_SQL}), single AS (
  SELECT DISTINCT r.seq, r.bus_id, r."timestamp", unnest(r.seat_number) AS seat, l.seat_numbers
  FROM seat_readings r JOIN layouts l ON r.bus_id = l.bus_id AND l.capacity > 0)
SELECT seq, bus_id, "timestamp", list(seat ORDER BY seat) AS invalid_seats
FROM single WHERE seat IS NOT NULL AND NOT list_contains(seat_numbers, seat) GROUP BY ALL
"""

SEAT_OCCUPANCY_RATIO_SQL = f"""
WITH layouts AS ({SEAT_LAYOUTS_SQL})
SELECT r.bus_id, CAST(timezone('UTC', r."timestamp") AS DATE) AS date, max(l.capacity) AS capacity,
       avg(CASE WHEN l.capacity > 0 THEN
             coalesce(len(list_intersect(list_distinct(r.seat_number), l.seat_numbers)), 0) / l.capacity END) AS occupancy
FROM seat_readings r LEFT JOIN layouts l ON r.bus_id = l.bus_id GROUP BY ALL
"""

PASSENGER_KM_SQL = f"""
WITH legs AS ({TRIP_LEGS_SQL}), layouts AS ({SEAT_LAYOUTS_SQL}), counts AS (
  SELECT r.bus_id, CAST(timezone('UTC', r."timestamp") AS DATE) AS date, r."timestamp",
         arg_max(len(list_intersect(coalesce(r.seat_number, []::INT[]), l.seat_numbers)), r.seq) AS passengers
  FROM seat_readings r JOIN layouts l ON r.bus_id = l.bus_id AND l.capacity > 0 GROUP BY ALL
), aboard AS (
  SELECT l.bus_id, l.date, l.leg_km, c.passengers FROM (SELECT * FROM legs WHERE leg_km IS NOT NULL) l
  ASOF JOIN counts c ON l.bus_id = c.bus_id AND l.date = c.date AND l."timestamp" >= c."timestamp")
SELECT bus_id, date, sum(leg_km) AS km, sum(leg_km * passengers) AS passenger_km,
       sum(leg_km * passengers) / sum(leg_km) AS mean_passengers
FROM aboard GROUP BY bus_id, date HAVING sum(leg_km) > 0
"""
