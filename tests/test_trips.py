import datetime as dt

import pytest

from evfleet.plans import can, trips
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_trip_segments(spark, request, which):
    root = request.getfixturevalue(which)
    assert_matches_sql(trips.trip_segments_query(spark, root), root, ["bus_positions"], trips.TRIP_SEGMENTS_SQL)


def test_trip_vector(spark):
    t = lambda m: dt.datetime(2026, 3, 2, 8, 0) + dt.timedelta(minutes=m)
    rows = [(1, "p", "A", 0.0, 0.0, t(0)), (2, "p", "A", 0.0, 1.0, t(5)),       # trip 1: one leg
            (3, "p", "A", 0.0, 2.0, t(40)), (4, "p", "A", 0.0, 2.0, t(45)),     # gap: trip 2
            (5, "p", "A", 0.0, 3.0, t(130))]                                    # gap: trip 3, one fix
    df = spark.createDataFrame(rows, "seq long, topic string, bus_id string, lat double, long double, timestamp timestamp")
    got = [(r.trip_no, r.fixes, r.km) for r in trips.trip_segments(df).orderBy("trip_no").collect()]
    assert got == [(1, 2, 111.1949), (2, 2, 0.0), (3, 1, None)]


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_signal_changes(spark, request, which):
    root = request.getfixturevalue(which)
    assert_matches_sql(can.signal_changes_query(spark, root), root, ["can_frames", "can_messages", "can_signals"],
                       can.SIGNAL_CHANGES_SQL)


def test_replayed_fix_stays_in_its_trip(spark):
    t = lambda m: dt.datetime(2026, 3, 2, 13, 47) + dt.timedelta(minutes=m)
    # A replayed fix (same seq, identical row) right after a reporting gap.
    rows = [(1, "p", "A", 1.0, 1.0, t(0)), (2, "p", "A", 1.0, 1.1, t(13)), (2, "p", "A", 1.0, 1.1, t(13)),
            (3, "p", "A", 1.0, 1.2, t(15))]
    df = spark.createDataFrame(rows, "seq long, topic string, bus_id string, lat double, long double, timestamp timestamp")
    for _ in range(3):
        got = [(r.trip_no, r.fixes) for r in trips.trip_segments(df.repartition(3)).orderBy("trip_no").collect()]
        assert got == [(1, 1), (2, 3)]


def test_trips_read_their_positions_once(spark, sf):
    df = trips.trip_segments_query(spark, sf)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final.count("FileScan parquet") == 1
