"""What the batteries give and take: electricity per kilometre, and the load of charging buses on the grid.

A battery reading holds until the bus's next one. Such a span counts if it is at most
``LONGEST_SPAN_MICROS`` long; it belongs to charging if its reading is part of a charging session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evfleet.functions.timeparts import MICROS_PER_HOUR, MICROS_PER_MINUTE, truncate_micros, utc_date
from evfleet.operators.sequence import with_last_known, with_previous
from evfleet.plans.can import SIGNAL_VALUES_SQL, base_dictionary
from evfleet.plans.days import PACK_MESSAGE, battery_readings, charge_sessions
from evfleet.plans.mileage import LEG_SUM_TYPE, TRIP_LEGS_SQL, trip_legs
from evfleet.session import run_folder
from evfleet.sources.tables import read_table

LONGEST_SPAN_MICROS = 30 * MICROS_PER_MINUTE
LOAD_MICROS = 15 * MICROS_PER_MINUTE


def battery_spans(readings: DataFrame) -> DataFrame:
    """bus_id, seq, start, end, power in kW (positive into the battery), charging, counted."""
    held = ["seq", "timestamp", "series", "current", "voltage"]
    paired = with_previous(readings.select("bus_id", *held), ["bus_id"], ["timestamp", "seq"], held,
                           truncate_micros("timestamp", MICROS_PER_HOUR)).where("prev IS NOT NULL")
    spans = paired.select(
        "bus_id", "prev.seq", F.col("prev.timestamp").alias("start"), F.col("timestamp").alias("end"), "prev.series",
        (F.col("prev.voltage") * F.col("prev.current") / 1000).alias("power"), (F.col("prev.current") > 0).alias("flows"))
    sessions = charge_sessions(readings).select("bus_id", "series", F.lit(True).alias("session"))
    length = F.unix_micros("end") - F.unix_micros("start")
    return spans.join(sessions, ["bus_id", "series"], "left").select(
        "bus_id", "seq", "start", "end", "power",
        (F.coalesce("session", F.lit(False)) & F.coalesce("flows", F.lit(False))).alias("charging"),
        (length <= LONGEST_SPAN_MICROS).alias("counted"))


def energy_per_km(spans: DataFrame, legs: DataFrame) -> DataFrame:
    """bus_id, date, energy_kwh, km, kwh_per_km over the spans outside charging, by the day on which they start."""
    hours = (F.unix_micros("end") - F.unix_micros("start")) / MICROS_PER_HOUR
    used = spans.where("counted AND NOT charging").groupBy("bus_id", utc_date("start").alias("date")).agg(
        F.sum(-F.col("power") * hours).alias("energy_kwh"))
    # A leg belongs to the span that began last before it.
    began = spans.select("bus_id", F.col("start").alias("timestamp"), F.lit(1).alias("turn"), "seq", F.lit(None).cast("double").alias("leg_km"),
                         F.struct("start", "end", (F.col("counted") & ~F.col("charging")).alias("driving")).alias("span"))
    driven = legs.where("leg_km IS NOT NULL").select(
        "bus_id", "timestamp", F.lit(0).alias("turn"), "seq", "leg_km", F.lit(None).cast(began.schema["span"].dataType).alias("span"))
    placed = with_last_known(began.unionByName(driven), ["bus_id"], ["timestamp", "turn", "seq"], "span",
                             truncate_micros("timestamp", MICROS_PER_HOUR), "during")
    km = placed.where("turn = 0 AND during.driving AND timestamp <= during.end").groupBy(
        "bus_id", utc_date("during.start").alias("date")).agg(F.sum(F.col("leg_km").cast(LEG_SUM_TYPE)).cast("double").alias("km"))
    return used.join(km, ["bus_id", "date"], "left").select(
        "bus_id", "date", "energy_kwh", F.coalesce("km", F.lit(0.0)).alias("km"), F.try_divide("energy_kwh", "km").alias("kwh_per_km"))


def charging_load(spans: DataFrame) -> DataFrame:
    """quarter_start, buses, load_kw: energy charged in each quarter hour, spans across a border shared out by time."""
    start, end = F.unix_micros("start"), F.unix_micros("end")
    number = F.sequence(F.floor(start / LOAD_MICROS), F.floor((end - 1) / LOAD_MICROS))
    shared = spans.where("counted AND charging AND end > start").select("bus_id", "power", "start", "end", F.explode(number).alias("quarter"))
    micros = F.least(end, (F.col("quarter") + 1) * LOAD_MICROS) - F.greatest(start, F.col("quarter") * LOAD_MICROS)
    return shared.groupBy("quarter").agg(
        F.countDistinct("bus_id").alias("buses"), (F.sum(F.col("power") * micros) / LOAD_MICROS).alias("load_kw")).select(
        F.timestamp_micros(F.col("quarter") * LOAD_MICROS).alias("quarter_start"), "buses", "load_kw")


# ---- registered queries ----

def _stored_spans(spark: SparkSession, root: str) -> DataFrame:
    """Spans of the battery log, whose frames are decoded once, into a table of readings."""
    path = f"{run_folder(spark, 'battery_readings')}/readings"
    battery_readings(read_table(spark, root, "pack_frames"), base_dictionary(spark, root)).write.parquet(path)
    return battery_spans(spark.read.parquet(path))


def energy_per_km_query(spark: SparkSession, root: str) -> DataFrame:
    return energy_per_km(_stored_spans(spark, root), trip_legs(read_table(spark, root, "bus_positions")))


def charging_load_query(spark: SparkSession, root: str) -> DataFrame:
    return charging_load(_stored_spans(spark, root))


# ---- reference SQL (DuckDB) ----

_SPANS_SQL = f"""
can_frames AS (SELECT * FROM pack_frames), decoded AS ({SIGNAL_VALUES_SQL}), readings AS (
  SELECT bus_id, seq, "timestamp", max(value) FILTER (signal_name = 'current') AS current,
         max(value) FILTER (signal_name = 'voltage') AS voltage, max(value) FILTER (signal_name = 'charge') AS charge
  FROM decoded WHERE message_name = '{PACK_MESSAGE}' AND bus_id IS NOT NULL GROUP BY ALL
), counted AS (
  SELECT *, sum(CASE WHEN current > 0 THEN 0 ELSE 1 END) OVER w AS series, lead("timestamp") OVER w AS stop
  FROM readings WINDOW w AS (PARTITION BY bus_id ORDER BY "timestamp", seq)
), judged AS (
  SELECT *, last_value(charge) OVER s > first_value(charge) OVER s AS rises FROM counted
  WINDOW s AS (PARTITION BY bus_id, series, current > 0 ORDER BY "timestamp", seq ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
), spans AS (
  SELECT bus_id, "timestamp" AS start, stop, voltage * current / 1000 AS power, current > 0 AND rises AS charging
  FROM judged WHERE stop - "timestamp" <= INTERVAL 30 MINUTE)"""

ENERGY_PER_KM_SQL = f"""
WITH {_SPANS_SQL}, driving AS (SELECT *, CAST(timezone('UTC', start) AS DATE) AS date FROM spans WHERE NOT charging),
legs AS ({TRIP_LEGS_SQL}), km AS (
  SELECT d.bus_id, d.date, sum(l.leg_km) AS km FROM driving d JOIN legs l
  ON l.bus_id = d.bus_id AND l."timestamp" > d.start AND l."timestamp" <= d.stop GROUP BY ALL
), energy AS (SELECT bus_id, date, -sum(power * epoch(stop - start) / 3600) AS energy_kwh FROM driving GROUP BY ALL)
SELECT bus_id, date, energy_kwh, coalesce(km, 0) AS km, energy_kwh / nullif(km, 0) AS kwh_per_km
FROM energy LEFT JOIN km USING (bus_id, date)
"""

CHARGING_LOAD_SQL = f"""
WITH {_SPANS_SQL}, shared AS (
  SELECT *, unnest(generate_series(time_bucket(INTERVAL 15 MINUTE, start), stop, INTERVAL 15 MINUTE)) AS quarter_start
  FROM spans WHERE charging AND stop > start
), parts AS (
  SELECT *, epoch(least(stop, quarter_start + INTERVAL 15 MINUTE) - greatest(start, quarter_start)) AS seconds FROM shared)
SELECT quarter_start, count(DISTINCT bus_id) AS buses, sum(power * seconds) / 900 AS load_kw
FROM parts WHERE seconds > 0 GROUP BY quarter_start
"""
