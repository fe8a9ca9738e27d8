"""Reports that bring several reading archives together: charging sessions,
positions of fatigue verdicts, and one line per bus and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evfleet.functions.timeparts import MICROS_PER_HOUR, truncate_micros, utc_date
from evfleet.operators import decode
from evfleet.operators.dictionary import Dictionary
from evfleet.operators.sequence import running_count, with_last_known
from evfleet.plans.can import SIGNAL_VALUES_SQL, base_dictionary
from evfleet.plans.fleet import DAILY_CROWDEDNESS_SQL, daily_crowdedness, fill_fatigue_status
from evfleet.plans.mileage import DAILY_MILEAGE_SQL, daily_mileage, trip_legs
from evfleet.sources.tables import read_table

PACK_MESSAGE = "PACK"
MEASURES = ["day_km", "charge_gained", "crowdedness", "avg_fatigue"]


def decoded_battery(frames: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Each bus's battery readings, replays once: seq, bus_id, timestamp, current, voltage and charge."""
    # Decoded straight from the scan, frames keep all cores busy; replays decode alike and are dropped afterwards.
    readings = decode.signals_wide(frames.where(F.col("bus_id").isNotNull()), dictionary, PACK_MESSAGE, ["current", "voltage", "charge"])
    return readings.dropDuplicates(["seq"])


def battery_readings(frames: DataFrame, dictionary: Dictionary) -> DataFrame:
    """The readings of ``decoded_battery`` with ``series``.

    Readings without current into the battery are counted along each bus's history; those
    with it between two of them share a count and form one series.
    """
    return running_count(decoded_battery(frames, dictionary), ["bus_id"], ["timestamp", "seq"], ~(F.coalesce("current", F.lit(0.0)) > 0),
                         truncate_micros("timestamp", MICROS_PER_HOUR), "series")


def charge_sessions(readings: DataFrame) -> DataFrame:
    """Unbroken series of battery readings with current flowing in that raised the charge."""
    order, reading = F.struct("timestamp", "seq"), F.struct("timestamp", "seq", "charge")
    return (
        readings.where("current > 0").groupBy("bus_id", "series")
        .agg(F.min_by(reading, order).alias("first"), F.max_by(reading, order).alias("last"))
        .where("last.charge > first.charge")
        .select("bus_id", F.col("first.seq").alias("first_seq"), F.col("first.timestamp").alias("start_time"),
                F.col("last.timestamp").alias("end_time"), F.col("first.charge").alias("start_charge"),
                F.col("last.charge").alias("end_charge"),
                (F.col("last.charge") - F.col("first.charge")).alias("charge_gained"), "series")
    )


def fatigue_positions(fatigue: DataFrame, positions: DataFrame) -> DataFrame:
    """Every verdict other than zero with the bus's newest complete position up to then."""
    place = F.struct(F.col("timestamp").alias("position_time"), "lat", "long")
    fixes = positions.where("bus_id IS NOT NULL AND lat IS NOT NULL AND long IS NOT NULL").select(
        "seq", "bus_id", "timestamp", F.lit(None).cast("int").alias("status"), F.lit(0).alias("turn"), place.alias("place"))
    verdicts = fatigue.where("bus_id IS NOT NULL AND status <> 0").dropDuplicates(["seq"]).select(
        "seq", "bus_id", "timestamp", "status", F.lit(1).alias("turn"),
        F.lit(None).cast(fixes.schema["place"].dataType).alias("place"))
    located = with_last_known(fixes.unionByName(verdicts), ["bus_id"], ["timestamp", "turn", "seq"], "place",
                              truncate_micros("timestamp", MICROS_PER_HOUR), "seen")
    return located.where("turn = 1").select("seq", "bus_id", "timestamp", "status", "seen.position_time", "seen.lat",
                                            "seen.long")


def bus_day_report(daily_km: DataFrame, sessions: DataFrame, seat_readings: DataFrame, fatigue: DataFrame) -> DataFrame:
    """bus_id, date and each measure of that day, NULL where it has no entry.

    The measures are stacked and folded in one aggregation, so none filters or multiplies another.
    """
    charged = sessions.groupBy("bus_id", utc_date("end_time").alias("date")).agg(F.sum("charge_gained").alias("charge_gained"))
    tired = fill_fatigue_status(fatigue).groupBy("bus_id", utc_date("timestamp").alias("date")).agg(
        F.avg("status").alias("avg_fatigue"))
    stacked = daily_km
    for measure in (charged, daily_crowdedness(seat_readings), tired):
        stacked = stacked.unionByName(measure, allowMissingColumns=True)
    return stacked.where("bus_id IS NOT NULL").groupBy("bus_id", "date").agg(*[F.max(m).alias(m) for m in MEASURES])


# ---- registered queries ----

def charge_sessions_query(spark: SparkSession, root: str) -> DataFrame:
    readings = battery_readings(read_table(spark, root, "pack_frames"), base_dictionary(spark, root))
    return charge_sessions(readings).drop("series")


def fatigue_positions_query(spark: SparkSession, root: str) -> DataFrame:
    return fatigue_positions(read_table(spark, root, "fatigue_readings"), read_table(spark, root, "bus_positions"))


def bus_day_report_query(spark: SparkSession, root: str) -> DataFrame:
    return bus_day_report(daily_mileage(trip_legs(read_table(spark, root, "bus_positions"))),
                          charge_sessions_query(spark, root), read_table(spark, root, "seat_readings"),
                          read_table(spark, root, "fatigue_readings"))


# ---- reference SQL (DuckDB) ----

CHARGE_SESSIONS_SQL = f"""
WITH can_frames AS (SELECT * FROM pack_frames), decoded AS ({SIGNAL_VALUES_SQL}), readings AS (
  SELECT bus_id, seq, "timestamp", max(value) FILTER (signal_name = 'current') AS current,
         max(value) FILTER (signal_name = 'charge') AS charge
  FROM decoded WHERE message_name = '{PACK_MESSAGE}' AND bus_id IS NOT NULL GROUP BY ALL
), counted AS (
  SELECT *, sum(CASE WHEN current > 0 THEN 0 ELSE 1 END) OVER (PARTITION BY bus_id ORDER BY "timestamp", seq) AS series
  FROM readings
), runs AS (
  SELECT bus_id, first(seq ORDER BY "timestamp", seq) AS first_seq, min("timestamp") AS start_time,
         max("timestamp") AS end_time, first(charge ORDER BY "timestamp", seq) AS start_charge,
         last(charge ORDER BY "timestamp", seq) AS end_charge
  FROM counted WHERE current > 0 GROUP BY bus_id, series)
SELECT *, end_charge - start_charge AS charge_gained FROM runs WHERE end_charge > start_charge
"""

FATIGUE_POSITIONS_SQL = """
WITH fixes AS (
  SELECT bus_id, "timestamp" AS position_time, arg_max(lat, seq) AS lat, arg_max(long, seq) AS long
  FROM bus_positions WHERE lat IS NOT NULL AND long IS NOT NULL GROUP BY ALL
), verdicts AS (
  SELECT DISTINCT seq, bus_id, "timestamp", status FROM fatigue_readings WHERE bus_id IS NOT NULL AND status <> 0)
SELECT v.seq, v.bus_id, v."timestamp", v.status, f.position_time, f.lat, f.long
FROM verdicts v ASOF LEFT JOIN fixes f ON v.bus_id = f.bus_id AND v."timestamp" >= f.position_time
"""

BUS_DAY_REPORT_SQL = f"""
WITH km AS ({DAILY_MILEAGE_SQL}), sessions AS ({CHARGE_SESSIONS_SQL}), crowds AS ({DAILY_CROWDEDNESS_SQL}), stacked AS (
  SELECT bus_id, date, day_km, NULL::DOUBLE AS charge_gained, NULL::DOUBLE AS crowdedness, NULL::DOUBLE AS avg_fatigue FROM km
  UNION ALL SELECT bus_id, CAST(timezone('UTC', end_time) AS DATE), NULL, sum(charge_gained), NULL, NULL FROM sessions GROUP BY 1, 2
  UNION ALL SELECT bus_id, date, NULL, NULL, crowdedness, NULL FROM crowds
  UNION ALL SELECT bus_id, CAST(timezone('UTC', "timestamp") AS DATE), NULL, NULL, NULL, avg(coalesce(status, 0))
    FROM fatigue_readings GROUP BY 1, 2)
SELECT bus_id, date, max(day_km) AS day_km, max(charge_gained) AS charge_gained, max(crowdedness) AS crowdedness,
       max(avg_fatigue) AS avg_fatigue
FROM stacked WHERE bus_id IS NOT NULL GROUP BY bus_id, date
"""
