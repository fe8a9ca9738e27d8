"""Capture files on disk: line numbers across splits, and messages found by exact or fallback key."""

import datetime as dt
import json

import pytest

from evfleet.operators.dictionary import fold_dictionary
from evfleet.plans import messages as m
from evfleet.sources.captures import numbered_lines, read_capture_files

HEADER = '"Bus","No","Time (abs)","State","ID (hex)","DLC","Data (hex)","ASCII"'


@pytest.fixture
def small_splits(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_lines_keep_their_numbers_over_splits(spark, tmp_path, small_splits):
    texts = {"a/log.csv": [HEADER, "", "same", "same", *[f"line {i}" * (i % 5) for i in range(400)], "", "same"],
             "b/log.csv": ["same"] * 300, "b/one.csv": ["only"], "b/none.csv": []}
    for name, lines in texts.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes("".join(line + ("\r\n" if name == "b/log.csv" else "\n") for line in lines).encode())
    read = numbered_lines(spark, [str(tmp_path / "a"), str(tmp_path / "b")], str(tmp_path / "work"))
    stored = spark.read.parquet(str(tmp_path / "work"))
    assert stored.select("file", "split").distinct().count() > 10
    expected = sorted((name.split("/")[1], n, line) for name, lines in texts.items() for n, line in enumerate(lines, 1))
    assert sorted(tuple(r) for r in read.collect()) == expected


def test_fields_are_read_back(spark, tmp_path):
    (tmp_path / "log.csv").write_text(HEADER + '\n\n"1","7","12:00:00.001","Rx","0CF00136","8","AE, DF"," ""x"", \\ "\n1,8,,,,,,\n')
    rows = read_capture_files(spark, str(tmp_path / "log.csv"), str(tmp_path / "work")).orderBy("line_no").collect()
    assert [(r["line_no"], r["no"], r["data_hex"], r["ascii"]) for r in rows] == [
        (2, None, None, None), (3, "7", "AE, DF", ' "x", \\ '), (4, "8", None, None)]


def _dictionary(spark):
    # A dictionary made up for the test: two short messages that wildcard PS, one exact, one long.
    messages = spark.createDataFrame([(0x18F0FEFE, "ANY", 2), (0x18F012FE, "EXACT", 4), (0x18EFFEFE, "LONG", 16)],
                                     "frame_id long, message_name string, length int")
    signals = spark.createDataFrame(
        [(f, "level", 0, 8, True, False, 1.0, 0.0, None, None, "", False, None, None) for f in (0x18F0FEFE, 0x18F012FE, 0x18EFFEFE)],
        "frame_id long, signal_name string, start_bit int, width int, little_endian boolean, signed boolean, scale double, "
        "offset double, minimum double, maximum double, unit string, is_selector boolean, selector_value int, labels map<bigint,string>")
    return messages, fold_dictionary(messages, signals)


def test_capture_files_decode_with_fallback(spark, tmp_path):
    messages, dictionary = _dictionary(spark)
    frames = [("18F01205", "05 00 00 00"), ("18F01205", "06 00"), ("", ""), ("18F03305", "07 00"), ("18F03305", "07 00"),
              ("18EF2105", "09 00 00 00 00 00 00 00"), ("0CAA0105", "01 02"), ("18EF2105", "00 00 00 00 00 00 00 00")]
    lines = [HEADER, *[f'"1","{n}","12:00:00.{n:03d}","Rx","{i}","8","{d}",""' if i else "" for n, (i, d) in enumerate(frames)]]
    (tmp_path / "run_2026-03-05.csv").write_text("\n".join(lines) + "\n")
    read = lambda name, **how: m.decode_capture_files(
        spark, str(tmp_path / "run_2026-03-05.csv"), messages, dictionary, str(tmp_path / name), **how).orderBy("line_no").collect()
    got = [(r["line_no"], r["message_name"], r["matched_by"], json.loads(r["value"])["level"]) for r in read("with", fallback=True)]
    # The second frame is too short for its exact match and is not tried as ANY.
    assert got == [(2, "EXACT", "exact", 5.0), (5, "ANY", "fallback", 7.0), (6, "ANY", "fallback", 7.0), (9, "LONG", "fallback", 9.0)]
    plain, = read("without")
    assert (plain["file_name"], plain["line_no"], plain["can_id"], plain["timestamp"]) == (
        "run_2026-03-05.csv", 2, 0x18F01205, dt.datetime(2026, 3, 5, 12))
