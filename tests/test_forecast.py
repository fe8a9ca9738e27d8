"""Battery forecasts: what they are compared with, how far off they are, and what they may not know."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from evfleet.plans import forecast
from evfleet.plans.can import base_dictionary
from evfleet.plans.days import decoded_battery
from tests.compare import duck

START = datetime(2026, 3, 1, 12, tzinfo=timezone.utc)
SCHEMA = "seq long, bus_id string, timestamp timestamp, current double, charge double"


def made_up(spark, minutes):
    """Invented readings (minutes after START, charge) of one bus, numbered in the order given."""
    rows = [(i, "A", START + timedelta(minutes=m), -5.0, float(c)) for i, (m, c) in enumerate(minutes)]
    return spark.createDataFrame(rows, SCHEMA)


def test_later_charge_is_the_first_reading_in_time(spark):
    rows = [(0, 90), (10, 89), (120, 80), (120, 79), (161, 70), (290, 60), (600, 50)]
    got = {r.seq: r.later and r.later.charge for r in forecast.with_later_charge(made_up(spark, rows)).collect()}
    # Exactly two hours count, equal times go by seq, and what comes after 2.5 hours is too late.
    assert got == {0: 80.0, 1: None, 2: None, 3: None, 4: 60.0, 5: None, 6: None}


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_forecasts_beat_expecting_no_change(spark, request, which):
    root = request.getfixturevalue(which)
    rows = forecast.charge_forecast_query(spark, root).collect()
    assert len({r.seq for r in rows}) == len(rows) > 0 and all(0 <= r.forecast <= 100 for r in rows)
    known = [r for r in rows if r.actual is not None]
    error = sum(abs(r.forecast - r.actual) for r in known)
    assert error <= sum(abs(r.charge - r.actual) for r in known) / 2
    frames = duck(root, ["pack_frames"]).execute(
        "SELECT DISTINCT seq FROM pack_frames WHERE \"timestamp\" >= TIMESTAMPTZ '2026-03-23 00:00+00'").fetchall()
    assert {r.seq for r in rows} <= {seq for seq, in frames}


def test_without_examples_the_level_stays(spark, sf):
    rows = forecast.charge_forecast_query(spark, sf, datetime(2000, 1, 1, tzinfo=timezone.utc)).collect()
    assert rows and all(r.forecast == r.charge for r in rows)


def test_later_readings_do_not_change_forecasts(spark):
    days = [(d * 1440 + m, 80 - m / 30) for d in range(6) for m in range(0, 600, 30)]
    until = START + timedelta(days=4)

    def made(rows):
        paired = forecast.with_later_charge(made_up(spark, rows))
        changes = forecast.typical_changes(paired, until)
        return {r.seq: r.forecast for r in forecast.charge_forecast(paired.where(paired.timestamp >= until), changes).collect()}

    whole, cut = made(days), made(days[:-15])
    assert len(cut) == 25 and cut == {seq: whole[seq] for seq in cut}
    assert whole[80] == pytest.approx(76.0)


def test_frames_of_one_file_are_decoded_on_all_cores(spark, sf):
    # Made-up frames: three readings, each sent twice.
    frames = spark.range(0, 6, 1, 1).select(
        (F.col("id") % 3).alias("seq"), F.lit("A").alias("bus_id"), F.lit(START).alias("timestamp"), F.lit(419373301).cast("long").alias("can_id"),
        F.lit(8).alias("dlc"), F.unhex(F.lit("182EFA57ACFFFFFF")).alias("data"))
    readings = decoded_battery(frames, base_dictionary(spark, sf))
    assert "Repartition" in readings._jdf.queryExecution().analyzed().toString()
    assert sorted(r.seq for r in readings.collect()) == [0, 1, 2]
