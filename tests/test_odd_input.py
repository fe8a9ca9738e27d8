"""Values at and beyond the edges of what the jobs expect; all rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from evfleet.functions.hexutil import HEX_DIGITS
from evfleet.functions.j1939 import hex8
from evfleet.functions.timeparts import epoch_millis_to_time
from evfleet.operators.envelopes import envelope_fields
from evfleet.operators.keyed_table import AdditiveTable
from evfleet.operators.partitioning import spread
from evfleet.operators.reassembly import OUTPUT_COLUMNS
from evfleet.plans.serving import as_json_records
from evfleet.sources.captures import CAPTURE_TEXT_COLUMNS, write_capture_csv
from evfleet.streaming import reassembly
from evfleet.operators.dictionary import fold_dictionary
from evfleet.sources.tables import read_table, stream_table
from evfleet.streaming.runner import run_to_end


def test_times_out_of_range_are_null(spark):
    rows = spark.createDataFrame([(0,), (2**63 - 1,), (-2**63,)], "ms long").select(epoch_millis_to_time("ms").isNull())
    assert [r[0] for r in rows.collect()] == [False, True, True]


def test_long_ids_keep_all_digits(spark):
    ids = spark.createDataFrame([(0xAB,), (0x123456789A,)], "id long").select(hex8(F.col("id")))
    assert [r[0] for r in ids.collect()] == ["000000AB", "123456789A"]
    texts = spark.createDataFrame([("0" * 9 + "12345678",), ("12345678123456789",)], "t string")
    assert [r[0] for r in texts.select(F.col("t").rlike(HEX_DIGITS)).collect()] == [True, False]


def test_json_times_are_utc_in_a_zone_with_summer_time(spark):
    time = dt.datetime(2026, 3, 29, 2, 30, tzinfo=dt.timezone.utc)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        rows = spark.createDataFrame([(time,), (None,)], "t timestamp")
        assert [r[0] for r in as_json_records(rows, ["t"]).collect()] == ['{"t":"2026-03-29T02:30:00.000Z"}', '{"t":null}']
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_capture_csv_keeps_outer_blanks(spark, tmp_path):
    row = ["1", "2", "t", "Rx", "18F", "8", " 01 02 ", "  a. "]
    write_capture_csv(spark.createDataFrame([row], ", ".join(f"{c} string" for c in CAPTURE_TEXT_COLUMNS)), str(tmp_path / "out"))
    assert [list(r) for r in spark.read.option("header", True).csv(str(tmp_path / "out")).collect()] == [row]


def test_a_topic_that_is_not_text_is_unknown(spark):
    header = [("topic", bytearray(b"\xff\xfe"))]
    rows = spark.createDataFrame([(0, 1, "t", header, bytearray(b"x"))],
                                 "partition int, offset long, topic string, headers array<struct<key:string,value:binary>>, value binary")
    assert envelope_fields(rows).toPandas().pre_reason.tolist() == ["unknown_topic"]


def test_an_unfinished_compaction_counts_nothing_twice(spark, tmp_path):
    table = AdditiveTable(spark, str(tmp_path / "sums"), ["k"], ["n"])
    table.upsert(spark.createDataFrame([("a", 10)], "k string, n long"), batch_id=1)
    spark.createDataFrame([("a", 10)], "k string, n long").write.parquet(f"{tmp_path}/sums/batch_id=b000000000000001c0123abcd")
    assert [tuple(r) for r in table.read().collect()] == [("a", 10)]


def test_spreading_runs_no_shuffle(spark):
    counted = spark.range(100).groupBy((F.col("id") % 3).alias("k")).count()
    assert spread(counted) is counted


def test_late_fragments_give_the_same_messages_in_any_split(spark, odd, tmp_path):
    frames, messages = read_table(spark, odd, "can_frames"), read_table(spark, odd, "can_messages")
    dictionary = fold_dictionary(messages, read_table(spark, odd, "can_signals"))
    found = []
    for parts in (1, 3):
        root = str(tmp_path / str(parts))
        for part in range(parts):
            frames.where(F.pmod(F.xxhash64("seq", "bus_id"), F.lit(parts)) == part).coalesce(1).write.mode("append").parquet(
                f"{root}/can_frames.parquet")
        run_to_end(reassembly.start_reassembly(
            spark, stream_table(spark, root, "can_frames", 1), messages, dictionary, f"{root}/out"))
        rows = reassembly.read_messages(spark, f"{root}/out").select(*[c for c in OUTPUT_COLUMNS if c != "data"], F.hex("data"))
        found.append(sorted(map(str, rows.collect())))
    assert found[0] and found[0] == found[1]
