"""Stream-fed jobs: final content equals the batch definition, whatever the
micro-batch boundaries, and a restart from the checkpoint neither loses nor
repeats rows."""

import pyarrow.parquet as pq

from evfleet.plans import can, mileage
from evfleet.sources.tables import stream_table
from evfleet.streaming import jobs
from evfleet.streaming.runner import run_to_end
from tests.compare import assert_matches_sql


def _split_table(src: str, dst, name: str, parts: int, first: int):
    """Copy a table into ``parts`` files (in row order) under dst/<name>.parquet/; write the first ``first``."""
    table = pq.read_table(src)
    folder = dst / f"{name}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    step = (table.num_rows + parts - 1) // parts
    chunks = [table.slice(i * step, step) for i in range(parts)]

    def write(i):
        pq.write_table(chunks[i], str(folder / f"part-{i:03d}.parquet"))

    for i in range(first):
        write(i)
    return [lambda i=i: write(i) for i in range(first, parts)]


def test_seat_totals_and_archive(spark, sf):
    assert_matches_sql(jobs.seat_totals(spark, sf), sf, ["seat_readings"], jobs.SEAT_TOTALS_SQL)
    assert_matches_sql(jobs.archive_seats_by_time(spark, sf), sf, ["seat_readings"], jobs.ARCHIVE_SEATS_BY_TIME_SQL)


def test_fatigue_windows_equal_per_minute(spark, sf):
    assert_matches_sql(jobs.fatigue_windows(spark, sf), sf, ["fatigue_readings"], jobs.FATIGUE_WINDOWS_SQL)


def test_republish_matches_signal_json(spark, sf):
    out = {r.seq: (r.out_topic, r.header_keys, r.sender, r.value) for r in jobs.republish_can_signals(spark, sf).collect()}
    ref = {r.seq: (r.bus_id, r.value) for r in can.signal_json_query(spark, sf).collect()}
    assert set(out) == set(ref)
    for seq, (topic, keys, sender, value) in out.items():
        assert topic == "canbus_data" and keys == ["MqttTopic", "MqttSenderClientId"]
        assert (sender, value) == ref[seq]


def test_mileage_incremental_across_batches_and_restart(spark, sf, tmp_path):
    data = tmp_path / "data"
    later = _split_table(f"{sf}/bus_positions.parquet", data, "bus_positions", parts=4, first=2)
    folder = str(tmp_path / "job")
    run_to_end(jobs.start_mileage_incremental(spark, stream_table(spark, str(data), "bus_positions", 1), folder, compact_every=2))
    for write in later:
        write()
    # Restart from the same checkpoint: only the new files are read.
    run_to_end(jobs.start_mileage_incremental(spark, stream_table(spark, str(data), "bus_positions", 1), folder))
    run_to_end(jobs.start_mileage_incremental(spark, stream_table(spark, str(data), "bus_positions", 1), folder))
    day_table, bus_table = mileage.mileage_tables(spark, folder)
    assert_matches_sql(day_table.read(), sf, ["bus_positions"], mileage.DAILY_MILEAGE_SQL)
    assert_matches_sql(bus_table.read(), sf, ["bus_positions"], mileage.TOTAL_MILEAGE_SQL)


def test_mileage_batch_replayed_after_a_lost_commit(spark, sf, tmp_path):
    data, folder = tmp_path / "data", tmp_path / "job"
    later = _split_table(f"{sf}/bus_positions.parquet", data, "bus_positions", parts=3, first=2)
    start = lambda: jobs.start_mileage_incremental(spark, stream_table(spark, str(data), "bus_positions", 1), str(folder), compact_every=1)
    run_to_end(start())
    # Without its commit the second batch runs again over the tables it has already changed.
    for name in ("1", ".1.crc"):
        (folder / "_checkpoint" / "commits" / name).unlink()
    later[0]()
    run_to_end(start())
    day_table, bus_table = mileage.mileage_tables(spark, str(folder))
    assert_matches_sql(day_table.read(), sf, ["bus_positions"], mileage.DAILY_MILEAGE_SQL)
    assert_matches_sql(bus_table.read(), sf, ["bus_positions"], mileage.TOTAL_MILEAGE_SQL)


def test_seat_totals_restart(spark, sf, tmp_path):
    data = tmp_path / "data"
    later = _split_table(f"{sf}/seat_readings.parquet", data, "seat_readings", parts=3, first=1)
    folder = str(tmp_path / "job")
    run_to_end(jobs.start_seat_totals(spark, stream_table(spark, str(data), "seat_readings", 1), folder))
    for write in later:
        write()
    run_to_end(jobs.start_seat_totals(spark, stream_table(spark, str(data), "seat_readings", 1), folder))
    rows = jobs.read_batches(spark, f"{folder}/rows", jobs.SEAT_TOTAL_SCHEMA, jobs.SEAT_TOTAL_COLUMNS)
    assert_matches_sql(rows, sf, ["seat_readings"], jobs.SEAT_TOTALS_SQL)


def test_preview_to_memory_and_archive_grain(spark, sf, tmp_path):
    from evfleet.streaming.runner import preview_stream
    q = preview_stream(stream_table(spark, sf, "fatigue_readings"), sink="memory", name="fatigue_preview",
                       checkpoint=str(tmp_path / "ck"))
    run_to_end(q)
    assert spark.table("fatigue_preview").count() == spark.read.parquet(f"{sf}/fatigue_readings.parquet").count()
    folder = str(tmp_path / "hourly")
    run_to_end(jobs.start_archive_by_time(stream_table(spark, sf, "fatigue_readings"), folder, "hour"))
    back = spark.read.parquet(f"{folder}/archive")
    assert {"year", "month", "day", "hour"} <= set(back.columns)
    assert back.count() == spark.read.parquet(f"{sf}/fatigue_readings.parquet").count()


def test_fatigue_windows_with_compaction_and_restart(spark, sf, tmp_path):
    data = tmp_path / "data"
    later = _split_table(f"{sf}/fatigue_readings.parquet", data, "fatigue_readings", parts=5, first=3)
    folder = str(tmp_path / "job")
    src = lambda: stream_table(spark, str(data), "fatigue_readings", 1)
    run_to_end(jobs.start_fatigue_windows(spark, src(), folder, compact_every=2))
    for write in later:
        write()
    run_to_end(jobs.start_fatigue_windows(spark, src(), folder, compact_every=2))
    assert_matches_sql(jobs.read_fatigue_windows(spark, folder), sf, ["fatigue_readings"], jobs.FATIGUE_WINDOWS_SQL)
