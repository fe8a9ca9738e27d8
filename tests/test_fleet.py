import pytest

from evfleet.plans import fleet as f
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_fatigue(spark, request, which):
    root = request.getfixturevalue(which)
    assert_matches_sql(f.fatigue_per_minute_query(spark, root), root, ["fatigue_readings"], f.FATIGUE_PER_MINUTE_SQL, ordered=True)
    assert_matches_sql(f.fatigue_calendar_parts_query(spark, root), root, ["fatigue_readings"], f.FATIGUE_CALENDAR_PARTS_SQL)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_crowdedness(spark, request, which):
    root = request.getfixturevalue(which)
    assert_matches_sql(f.daily_crowdedness_query(spark, root), root, ["seat_readings"], f.DAILY_CROWDEDNESS_SQL, ordered=True)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_latest_and_snapshot(spark, request, which):
    root = request.getfixturevalue(which)
    assert_matches_sql(f.latest_position_per_bus_query(spark, root), root, ["bus_positions"], f.LATEST_POSITION_SQL)
    assert_matches_sql(f.bus_status_snapshot_query(spark, root), root,
                       ["bus_positions", "fatigue_readings", "seat_readings"], f.BUS_STATUS_SNAPSHOT_SQL)


def test_active_buses_within_bounds(spark, sf):
    from tests.compare import duck
    got = {r.hour_start: r.active_buses for r in f.active_buses_per_hour_query(spark, sf).collect()}
    con = duck(sf, ["bus_positions", "fatigue_readings", "seat_readings", "can_frames"])
    exact = dict(con.execute("""
        SELECT date_trunc('hour', timezone('UTC', "timestamp")) h, count(DISTINCT bus_id) FROM (
          SELECT bus_id, "timestamp" FROM bus_positions UNION ALL SELECT bus_id, "timestamp" FROM fatigue_readings
          UNION ALL SELECT bus_id, "timestamp" FROM seat_readings UNION ALL SELECT bus_id, "timestamp" FROM can_frames)
        WHERE bus_id IS NOT NULL GROUP BY 1""").fetchall())
    assert set(got) == set(exact)
    for h, n in exact.items():
        assert abs(got[h] - n) <= (1 if n < 20 else 0.05 * n)


def test_crowdedness_vector(spark):
    import datetime as dt
    ts = dt.datetime(2026, 3, 2, 9, 0)
    df = spark.createDataFrame([("A", [2, 10, 2, 1], ts), ("A", [], ts), ("A", None, ts), ("A", [5, 6], ts)],
                               "bus_id string, seat_number array<int>, timestamp timestamp")
    assert [r.total_seat for r in f.seat_counts(df).collect()] == [4, 0, 0, 2]
    assert f.daily_crowdedness(df).first().crowdedness == 1.5


def test_fatigue_vector(spark):
    import datetime as dt
    ts = dt.datetime(2026, 3, 2, 9, 0)
    df = spark.createDataFrame([("A", 1, ts), ("A", None, ts), ("A", 0, ts), ("A", 1, ts)],
                               "bus_id string, status int, timestamp timestamp")
    row = f.fatigue_per_minute(df).first()
    assert (row.avg_status, row.samples) == (0.5, 4)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_fatigue_alerts(spark, request, which):
    root = request.getfixturevalue(which)
    assert_matches_sql(f.fatigue_alerts_query(spark, root), root, ["fatigue_readings"], f.FATIGUE_ALERTS_SQL)


def test_fatigue_alert_vector(spark):
    import datetime as dt
    t = lambda h: dt.datetime(2026, 3, 2, 5, 0) + dt.timedelta(minutes=25 * h)
    rows = [(1, "A", 0, t(0)), (2, "A", 2, t(1)), (3, "A", 3, t(2)), (4, "A", None, t(3)),
            (5, "A", 1, t(4)), (5, "A", 1, t(4)), (6, "A", -1, t(5))]
    df = spark.createDataFrame(rows, "seq long, bus_id string, status int, timestamp timestamp")
    got = [(r.episode_no, r.readings, r.peak_status) for r in f.fatigue_alerts(df).orderBy("episode_no").collect()]
    assert got == [(1, 2, 3), (2, 2, 1)]


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_seat_usage(spark, request, which):
    root = request.getfixturevalue(which)
    assert_matches_sql(f.seat_usage_query(spark, root), root, ["seat_readings"], f.SEAT_USAGE_SQL)
