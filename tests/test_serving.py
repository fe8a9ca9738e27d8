import json

import pytest

from evfleet.plans import serving as s
from tests.compare import assert_matches_sql, duck

POS, FAT, SEAT = ["bus_positions"], ["fatigue_readings"], ["seat_readings"]


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_tables(spark, request, which):
    root = request.getfixturevalue(which)
    assert_matches_sql(s.locations_all(spark, root), root, POS, s.LOCATIONS_ALL_SQL)
    assert_matches_sql(s.fatigue_all(spark, root), root, FAT, s.FATIGUE_ALL_SQL)
    assert_matches_sql(s.seats_all(spark, root), root, SEAT, s.SEATS_ALL_SQL)


def test_reads(spark, sf):
    assert_matches_sql(s.locations_by_bus(spark, sf), sf, POS, s.LOCATIONS_BY_BUS_SQL, ordered=True)
    assert_matches_sql(s.locations_by_topic(spark, sf), sf, POS, s.LOCATIONS_BY_TOPIC_SQL)
    assert_matches_sql(s.recent_locations_fleet(spark, sf), sf, POS, s.RECENT_LOCATIONS_FLEET_SQL)
    assert_matches_sql(s.fatigue_recent(spark, sf), sf, FAT, s.FATIGUE_RECENT_SQL, ordered=True)
    assert_matches_sql(s.fatigue_by_topic(spark, sf), sf, FAT, s.FATIGUE_BY_TOPIC_SQL, ordered=True)
    assert_matches_sql(s.seats_recent(spark, sf), sf, SEAT, s.SEATS_RECENT_SQL, ordered=True)
    assert_matches_sql(s.seats_by_topic(spark, sf), sf, SEAT, s.SEATS_BY_TOPIC_SQL, ordered=True)


def test_newest_first_within_bus(spark, sf):
    rows = s.locations_all(spark, sf).collect()
    for a, b in zip(rows, rows[1:]):
        if a.bus_id == b.bus_id:
            assert a.timestamp > b.timestamp


def test_json_records(spark, sf):
    got = [json.loads(r.record) for r in s.serving_json_records(spark, sf).collect()]
    con = duck(sf, POS)
    exp = con.execute(f"SELECT topic, bus_id, lat, long, strftime(timezone('UTC', \"timestamp\"), '%Y-%m-%dT%H:%M:%S.%gZ') FROM ({s.LOCATION_TABLE_SQL})").fetchall()
    key = lambda d: (d["bus_id"], d["timestamp"])
    got = sorted(got, key=key)
    exp = sorted([dict(zip(["topic", "bus_id", "lat", "long", "timestamp"], r)) for r in exp], key=key)
    assert got == exp
    assert all(set(d) == {"topic", "bus_id", "lat", "long", "timestamp"} for d in got)


def test_seat_set_vector(spark):
    import datetime as dt
    df = spark.createDataFrame([("seat_detection", "A", [2, 10, 2, 1], dt.datetime(2026, 3, 2), 1),
                                ("seat_detection", "A", None, dt.datetime(2026, 3, 3), 2)],
                               "topic string, bus_id string, seat_number array<int>, timestamp timestamp, seq long")
    got = [r.seat_number for r in s.seat_rows(df).orderBy("seq").collect()]
    assert got == [["1", "10", "2"], []]


def test_upsert_is_idempotent(spark, sf, tmp_path):
    from evfleet.sources.tables import read_table
    table = s.location_table(spark, str(tmp_path / "bus_location"))
    rows = s.location_rows(read_table(spark, sf, "bus_positions"))
    table.upsert(rows)
    first = table.read().count()
    table.upsert(rows)
    assert table.read().count() == first


def test_compaction_keeps_content_and_later_upserts_win(spark, sf, tmp_path):
    from pyspark.sql import functions as F
    from evfleet.sources.tables import read_table
    from tests.compare import assert_same_rows, rows_of
    table = s.location_table(spark, str(tmp_path / "bus_location"))
    rows = s.location_rows(read_table(spark, sf, "bus_positions"))
    table.upsert(rows.where(F.col("seq") % 2 == 0), batch_id=1)
    table.upsert(rows.where(F.col("seq") % 2 == 1), batch_id=2)
    before = rows_of(table.read())
    table.compact()
    assert_same_rows(rows_of(table.read()), before)
    # A later upsert of a key with a higher seq replaces the compacted row.
    one = table.read().limit(1).collect()[0]
    newer = spark.createDataFrame([(one.topic, one.bus_id, 1.0, 2.0, one.timestamp, one.seq + 10**9)], table.read().schema)
    table.upsert(newer, batch_id=3)
    got = table.read().where((F.col("bus_id") == one.bus_id) & (F.col("timestamp") == one.timestamp)).first()
    assert (got.lat, got.long) == (1.0, 2.0)
    assert table.read().count() == len(before)


def test_compacted_table_keeps_each_bus_together(spark, sf, tmp_path):
    import pyarrow.parquet as pq
    from evfleet.sources.tables import read_table
    table = s.location_table(spark, str(tmp_path / "bus_location"))
    table.upsert(s.location_rows(read_table(spark, sf, "bus_positions")), batch_id=1)
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        compacted = table.compact()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    groups = []
    for file in (tmp_path / "bus_location" / f"upsert_batch={compacted}").glob("*.parquet"):
        meta = pq.ParquetFile(file).metadata
        column = next(i for i in range(meta.num_columns) if meta.schema.column(i).name == "bus_id")
        groups += [meta.row_group(g).column(column).statistics for g in range(meta.num_row_groups)]
    groups.sort(key=lambda g: (g.min, g.max))
    assert len(groups) > 2 and all(a.max <= b.min for a, b in zip(groups, groups[1:]))


def test_oldest_first_reads(spark, sf):
    from evfleet.sources.tables import read_table
    table = s.stored(s.fatigue_rows(read_table(spark, sf, "fatigue_readings")))
    bus = table.where("bus_id = 'EV-000000'")
    oldest = [r.timestamp for r in s.newest_n(bus, s.FATIGUE_COLUMNS, newest=False).collect()]
    everything = sorted(r.timestamp for r in bus.collect())
    assert oldest == everything[:10]
    firsts = s.recent_per_bus(s.stored(s.location_rows(read_table(spark, sf, "bus_positions"))), 1, newest=False)
    assert firsts.count() == read_table(spark, sf, "bus_positions").where("bus_id IS NOT NULL").select("bus_id").distinct().count()


def test_reads_skip_batches_covered_by_compaction(spark, tmp_path):
    import datetime as dt
    table = s.fatigue_table(spark, str(tmp_path / "driver_fatigue"))
    schema = "topic string, bus_id string, status int, timestamp timestamp, seq long"
    ts = dt.datetime(2026, 3, 2, 6, 0)
    for i in range(3):
        table.upsert(spark.createDataFrame([("driver_fatigue_detection", "A", i, ts, i)], schema), batch_id=i)
    assert len(table._live_batches()) == 3
    compacted = table.compact()
    assert table._live_batches() == [compacted]
    table.upsert(spark.createDataFrame([("driver_fatigue_detection", "A", 9, ts, 9)], schema), batch_id=3)
    assert table._live_batches() == [compacted, "b000000000000003"]
    assert [r.status for r in table.read().collect()] == [9]


def test_additive_table_sums_and_keeps_null_keys(spark, tmp_path):
    from evfleet.operators.keyed_table import AdditiveTable
    table = AdditiveTable(spark, str(tmp_path / "sums"), ["k"], ["n"])
    df = lambda rows: spark.createDataFrame(rows, "k string, n long")
    table.upsert(df([("a", 1), (None, 2), ("a", 3)]), batch_id=0)
    table.upsert(df([("a", 10), (None, 5)]), batch_id=1)
    table.upsert(df([("a", 10), (None, 5)]), batch_id=1)  # a replayed batch replaces itself
    assert {r.k: r.n for r in table.read().collect()} == {"a": 14, None: 7}
    table.compact()
    assert {r.k: r.n for r in table.read().collect()} == {"a": 14, None: 7}
