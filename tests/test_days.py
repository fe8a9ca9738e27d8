import pytest

from evfleet.plans import bunching, days, energy, seats
from tests.compare import assert_matches_sql

CAN = ["pack_frames", "can_messages", "can_signals"]
JOBS = {
    "bus_bunching": (bunching.bus_bunching_query, bunching.BUS_BUNCHING_SQL, ["bus_positions"]),
    "energy_per_km": (energy.energy_per_km_query, energy.ENERGY_PER_KM_SQL, [*CAN, "bus_positions"]),
    "charging_load": (energy.charging_load_query, energy.CHARGING_LOAD_SQL, CAN),
    "passenger_km": (seats.passenger_km_query, seats.PASSENGER_KM_SQL, ["bus_positions", "seat_readings", "seat_plans"]),
    "seat_layouts": (seats.seat_layouts_query, seats.SEAT_LAYOUTS_SQL, ["seat_plans"]),
    "out_of_range_seat_reports": (seats.out_of_range_seat_reports_query, seats.OUT_OF_RANGE_SEAT_REPORTS_SQL,
                                  ["seat_readings", "seat_plans"]),
    "seat_occupancy_ratio": (seats.seat_occupancy_ratio_query, seats.SEAT_OCCUPANCY_RATIO_SQL,
                             ["seat_readings", "seat_plans"]),
    "charge_sessions": (days.charge_sessions_query, days.CHARGE_SESSIONS_SQL, CAN),
    "fatigue_positions": (days.fatigue_positions_query, days.FATIGUE_POSITIONS_SQL, ["fatigue_readings", "bus_positions"]),
    "bus_day_report": (days.bus_day_report_query, days.BUS_DAY_REPORT_SQL,
                       [*CAN, "bus_positions", "seat_readings", "fatigue_readings"]),
}


@pytest.mark.parametrize("which", ["sf", "odd"])
@pytest.mark.parametrize("job", JOBS)
def test_matches_reference_sql(spark, request, job, which):
    root = request.getfixturevalue(which)
    query, sql, tables = JOBS[job]
    result = query(spark, root)
    assert_matches_sql(result, root, tables, sql)
    assert which == "odd" or not result.isEmpty()
