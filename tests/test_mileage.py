import pytest
from pyspark.sql import Row

from evfleet.plans import mileage as m
from tests.compare import assert_matches_sql

T = ["bus_positions"]


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_trip_legs_matches_reference(spark, request, which):
    root = request.getfixturevalue(which)
    assert_matches_sql(m.trip_legs_query(spark, root), root, T, m.TRIP_LEGS_SQL)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_daily_and_total(spark, request, which):
    root = request.getfixturevalue(which)
    assert_matches_sql(m.mileage_batch(spark, root), root, T, m.DAILY_MILEAGE_SQL, ordered=True)
    assert_matches_sql(m.total_mileage_all(spark, root), root, T, m.TOTAL_MILEAGE_SQL)


def test_one_bus(spark, sf):
    assert_matches_sql(m.daily_mileage_by_bus(spark, sf), sf, T, m.DAILY_MILEAGE_ONE_BUS_SQL, ordered=True)
    assert_matches_sql(m.total_mileage_by_bus(spark, sf), sf, T, m.TOTAL_MILEAGE_ONE_BUS_SQL)


def _positions(spark, rows):
    return spark.createDataFrame(
        [Row(seq=i, topic="bus_location", bus_id=b, lat=la, long=lo, timestamp=ts) for i, (b, la, lo, ts) in enumerate(rows)],
        "seq long, topic string, bus_id string, lat double, long double, timestamp timestamp")


def test_known_vectors(spark):
    import datetime as dt
    t = lambda s: dt.datetime(2026, 3, 2, 8, 0, s)
    trip = [("A", -6.25, 106.75, t(0)), ("A", -6.26, 106.75, t(1)), ("A", -6.26, 106.75, t(2)), ("A", -6.26, 106.77, t(3))]
    # A far-away bus interleaved with the trip must not change it.
    other = [("B", 40.0, -3.0, t(0)), ("B", 41.0, -3.0, t(2))]
    legs = m.trip_legs(_positions(spark, trip + other)).where("bus_id = 'A'").orderBy("timestamp")
    assert [r.leg_km for r in legs.collect()] == [None, 1.1119, 0.0, 2.2106]
    daily = m.daily_mileage(m.trip_legs(_positions(spark, trip + other))).where("bus_id = 'A'").first()
    assert daily.day_km == 3.3225


def test_edge_distances(spark):
    import datetime as dt
    t = lambda s: dt.datetime(2026, 3, 2, 8, 0, s)
    rows = [("E", 0.0, 0.0, t(0)), ("E", 0.0, 1.0, t(1)),
            ("W", 0.0, 179.5, t(0)), ("W", 0.0, -179.5, t(1)),
            ("J", 10.0, 20.0, t(0)), ("J", 10.00000001, 20.00000001, t(1)),
            ("S", 1.0, 1.0, t(0))]
    legs = {(r.bus_id, r.seq): r.leg_km for r in m.trip_legs(_positions(spark, rows)).collect()}
    assert legs[("E", 1)] == 111.1949
    assert legs[("W", 3)] == 111.1949
    assert legs[("J", 5)] is not None and legs[("J", 5)] == legs[("J", 5)]  # never NaN
    day = {r.bus_id: r.day_km for r in m.daily_mileage(m.trip_legs(_positions(spark, rows))).collect()}
    assert day["S"] is None


def test_slices_do_not_change_legs(spark):
    """A bus-day spread over many slices pairs each slice's first fix with the previous slice."""
    import datetime as dt
    rows = [("A", 1.0 + i * 1e-3, 2.0, dt.datetime(2026, 3, 2, 5, 0) + dt.timedelta(minutes=37 * i)) for i in range(25)]
    legs = m.trip_legs(_positions(spark, rows)).orderBy("timestamp").collect()
    assert legs[0].leg_km is None
    assert all(r.leg_km is not None and r.leg_km > 0 for r in legs[1:])
