"""Battery levels two hours ahead, from how the fleet's batteries changed in like situations before.

Buses drive and charge by a daily rhythm. A situation is the quarter hour of the day, whether
current flows into the battery, and its level in steps of ``BAND`` percent. The forecast adds
to the present level the median change that followed in that situation. With fewer than
``LEAST_EXAMPLES`` examples the level is left out of it, then the current; with none left,
the battery is expected to keep its level.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evfleet.functions.timeparts import MICROS_PER_HOUR, MICROS_PER_MINUTE, utc_date
from evfleet.operators.sequence import with_last_known
from evfleet.plans.can import base_dictionary
from evfleet.plans.days import decoded_battery
from evfleet.session import run_folder
from evfleet.sources.tables import read_table

AHEAD_MICROS = 2 * MICROS_PER_HOUR
#: How much later than that the reading to compare with may come.
TOLERANCE_MICROS = 30 * MICROS_PER_MINUTE
QUARTER_MICROS = 15 * MICROS_PER_MINUTE
BAND = 10
LEAST_EXAMPLES = 3
SITUATION = ["quarter", "flows_in", "band"]
#: Readings before this moment are learnt from, those since then get forecasts.
FORECAST_FROM = datetime(2026, 3, 23, tzinfo=timezone.utc)


def with_later_charge(readings: DataFrame) -> DataFrame:
    """Add ``later``: time and charge of the bus's first reading at least two hours on, NULL if none comes in time.

    Going back in time, it is the last reading known when that moment is reached, so a bus's
    history is cut into hours and never gathered in one task.
    """
    charge = F.struct("timestamp", "charge")
    known = readings.select("bus_id", (-F.unix_micros("timestamp")).alias("back"), F.lit(0).alias("turn"), (-F.col("seq")).alias("nth"),
                            charge.alias("known"), F.lit(None).cast(readings.select(F.struct("*")).schema[0].dataType).alias("reading"))
    asked = readings.select("bus_id", (-F.unix_micros("timestamp") - AHEAD_MICROS).alias("back"), F.lit(1).alias("turn"),
                            (-F.col("seq")).alias("nth"), F.lit(None).cast(known.schema["known"].dataType).alias("known"),
                            F.struct(*readings.columns).alias("reading"))
    met = with_last_known(known.unionByName(asked), ["bus_id"], ["back", "turn", "nth"], "known",
                          F.floor(F.col("back") / MICROS_PER_HOUR), "later").where("turn = 1")
    in_time = F.unix_micros("later.timestamp") + F.col("back") <= TOLERANCE_MICROS
    return met.select("reading.*", F.when(in_time, F.col("later")).alias("later"))


def _situation(readings: DataFrame) -> DataFrame:
    """Readings with the columns of ``SITUATION``."""
    of_day = F.pmod(F.unix_micros("timestamp"), F.lit(24 * MICROS_PER_HOUR))
    return readings.select("*", F.floor(of_day / QUARTER_MICROS).cast("int").alias("quarter"),
                           (F.coalesce("current", F.lit(0.0)) > 0).alias("flows_in"),
                           F.floor(F.least(F.greatest("charge", F.lit(0)), F.lit(100)) / BAND).cast("int").alias("band"))


def typical_changes(readings: DataFrame, until: datetime) -> DataFrame:
    """``known`` leading columns of ``SITUATION``, these columns, and the median ``change`` over two hours.

    Only readings before ``until`` count, on both ends. There are some 4,000 situations at most.
    """
    seen = _situation(readings.where((F.col("timestamp") < F.lit(until)) & (F.col("later.timestamp") < F.lit(until))))
    ahead = F.col("later.charge") - F.col("charge")
    return seen.rollup(*SITUATION).agg((len(SITUATION) - F.bit_count(F.grouping_id())).alias("known"), F.percentile_approx(ahead, 0.5).alias("change"),
                                       F.count(ahead).alias("examples")).where(
        F.col("examples") >= LEAST_EXAMPLES).select("known", *SITUATION, "change")


def charge_forecast(readings: DataFrame, changes: DataFrame) -> DataFrame:
    """seq, bus_id, timestamp, charge, forecast and actual, the level found two hours later."""
    found = _situation(readings)
    for n in range(len(SITUATION), 0, -1):
        of_level = changes.where(F.col("known") == n).select(*SITUATION[:n], F.col("change").alias(f"change_{n}"))
        found = found.join(F.broadcast(of_level), SITUATION[:n], "left")
    change = F.coalesce(*[F.col(f"change_{n}") for n in range(len(SITUATION), 0, -1)], F.lit(0.0))
    forecast = F.least(F.greatest(F.col("charge") + change, F.lit(0.0)), F.lit(100.0))
    return found.select("seq", "bus_id", "timestamp", "charge", forecast.alias("forecast"), F.col("later.charge").alias("actual"))


def charge_forecast_query(spark: SparkSession, root: str, since: datetime = FORECAST_FROM) -> DataFrame:
    """Forecasts for the readings of ``pack_frames`` since ``since``, learnt from those before."""
    folder = run_folder(spark, "charge_forecast")
    # Frames of a bus whose clock is unset bear the first day of 1970.
    set_clock = decoded_battery(read_table(spark, root, "pack_frames"), base_dictionary(spark, root)).where(
        (utc_date("timestamp") != F.lit("1970-01-01").cast("date")) & F.col("charge").isNotNull())
    set_clock.select("seq", "bus_id", "timestamp", "current", "charge").write.parquet(f"{folder}/readings")
    with_later_charge(spark.read.parquet(f"{folder}/readings")).write.parquet(f"{folder}/paired")
    paired = spark.read.parquet(f"{folder}/paired")
    typical_changes(paired, since).write.parquet(f"{folder}/changes")
    return charge_forecast(paired.where(F.col("timestamp") >= F.lit(since)), spark.read.parquet(f"{folder}/changes"))
