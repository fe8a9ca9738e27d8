"""The signal archive follows its dictionary, and a correction touches changed messages only."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from evfleet.operators.dictionary import fold_dictionary
from evfleet.plans.can import SIGNAL_ARCHIVE_SQL, base_dictionary
from evfleet.plans.dictionary import layered_dictionary
from evfleet.sources.tables import read_table, stream_table
from evfleet.streaming import signal_archive
from evfleet.streaming.runner import run_to_end
from tests.compare import assert_matches_sql

BASE = ["can_frames", "can_messages", "can_signals"]


def files(folder):
    return {os.path.join(at, name) for at, _, names in os.walk(f"{folder}/archive") for name in names if name.endswith(".parquet")}


def test_archive(spark, sf):
    assert_matches_sql(signal_archive.signal_archive_stream(spark, sf), sf, BASE, SIGNAL_ARCHIVE_SQL)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_correction_equals_decoding_anew(spark, request, which):
    root = request.getfixturevalue(which)
    assert_matches_sql(signal_archive.signal_archive_redecode(spark, root), root, [*BASE, "dbc_lines"],
                       signal_archive.SIGNAL_ARCHIVE_REDECODE_SQL)


def test_correction_and_stream_take_turns(spark, sf, tmp_path):
    data, folder = tmp_path / "data" / "can_frames.parquet", str(tmp_path / "job")
    data.mkdir(parents=True)
    frames = pq.read_table(f"{sf}/can_frames.parquet")
    half = frames.num_rows // 2
    pq.write_table(frames.slice(0, half), data / "a.parquet")
    old = base_dictionary(spark, sf)
    _, new = layered_dictionary(spark, sf)
    start = lambda dictionary: signal_archive.start_signal_archive(
        stream_table(spark, str(tmp_path / "data"), "can_frames", 1), dictionary, folder)
    run_to_end(start(old))
    before = files(folder)
    archived = read_table(spark, str(tmp_path / "data"), "can_frames")
    assert signal_archive.correct_signal_archive(archived, old, folder) == 0 and files(folder) == before

    changed = signal_archive.correct_signal_archive(archived, new, folder)
    after = files(folder)
    assert changed > 0 and before < after
    names = lambda paths: {p.split("message_name=")[1].split("/")[0] for p in paths}
    assert names(before) - names(after - before), "messages that did not change are not written again"
    assert signal_archive.correct_signal_archive(archived, new, folder) == 0 and files(folder) == after

    pq.write_table(frames.slice(half), data / "b.parquet")
    run_to_end(start(new))
    assert_matches_sql(signal_archive.read_signal_archive(spark, folder), sf, [*BASE, "dbc_lines"],
                       signal_archive.SIGNAL_ARCHIVE_REDECODE_SQL)
    # And back to the first dictionary, after a correction that stopped before its last step.
    whole = read_table(spark, sf, "can_frames")
    signal_archive._write(whole.limit(50), old, folder, 2, signal_archive.CORRECTION_BATCH)
    assert_matches_sql(signal_archive.read_signal_archive(spark, folder), sf, [*BASE, "dbc_lines"],
                       signal_archive.SIGNAL_ARCHIVE_REDECODE_SQL)
    assert signal_archive.correct_signal_archive(whole, old, folder) == changed
    assert_matches_sql(signal_archive.read_signal_archive(spark, folder), sf, BASE, SIGNAL_ARCHIVE_SQL)


def test_messages_taken_from_the_dictionary_lose_their_values(spark, sf, tmp_path):
    folder = str(tmp_path / "job")
    run_to_end(signal_archive.start_signal_archive(stream_table(spark, sf, "can_frames"), base_dictionary(spark, sf), folder))
    messages, signals = read_table(spark, sf, "can_messages"), read_table(spark, sf, "can_signals")
    fewer = fold_dictionary(messages.where("message_name <> 'MOTION'"), signals)
    assert signal_archive.correct_signal_archive(read_table(spark, sf, "can_frames"), fewer, folder) == 1
    left = signal_archive.read_signal_archive(spark, folder)
    assert left.where(F.col("message_name") == "MOTION").isEmpty() and not left.isEmpty()
