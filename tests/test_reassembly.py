import datetime as dt
import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from evfleet.operators.reassembly import label, summarize
from evfleet.plans import messages as m
from evfleet.sources.tables import read_table, stream_table
from evfleet.streaming import reassembly as sr
from evfleet.streaming.runner import run_to_end
from tests.compare import assert_matches_sql

CAN = ["can_frames", "can_messages"]


def direct(sizes, length):
    """Messages as (first index, last index) by folding the whole sequence at once."""
    out, buf, first = [], 0, None
    for i, b in enumerate(sizes):
        if b >= length:
            out.append((i, i))
            continue
        if first is None:
            first = i
        buf += b
        if buf >= length:
            out.append((first, i))
            buf, first = 0, None
    return out


def sliced(sizes, length, cuts):
    """The same messages from per-slice summaries composed in order, then per-slice labels."""
    bounds = [0, *sorted(set(cuts)), len(sizes)]
    slices = [sizes[a:b] for a, b in zip(bounds, bounds[1:])]
    starts, state = [], 0
    for sl in slices:
        starts.append(state)
        end, _ = summarize(sl, length)
        state = end[state]
    members = {}
    pending = []
    for j, (sl, start) in enumerate(zip(slices, starts)):
        ords, _ = label(sl, length, start)
        offset = bounds[j]
        for i, o in enumerate(ords):
            if o is None:
                members[(j, "solo", i)] = [offset + i]
            elif o == -1:
                pending.append(offset + i)
            else:
                key = (j, o)
                if o == 0 and pending:
                    members.setdefault(key, []).extend(pending)
                    pending = []
                members.setdefault(key, []).append(offset + i)
    return sorted((min(v), max(v)) for v in members.values())


@settings(max_examples=200, deadline=None)
@given(st.integers(9, 24).flatmap(lambda L: st.tuples(
    st.just(L), st.lists(st.integers(0, 8), max_size=60), st.lists(st.integers(0, 60), max_size=6))))
def test_sliced_fold_equals_direct_fold(case):
    length, sizes, cuts = case
    cuts = [c for c in cuts if c <= len(sizes)]
    assert sliced(sizes, length, cuts) == sorted(direct(sizes, length))


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_batch_reassembly_matches_sequential_fold(spark, request, which):
    root = request.getfixturevalue(which)
    assert_matches_sql(m.reassemble_messages(spark, root), root, CAN, m.REASSEMBLE_MESSAGES_SQL)


def _cells(spark):
    return spark.createDataFrame([(0x18FF40FE, "CELLS", 16)], "frame_id long, message_name string, length int")


def _frames(spark, rows):
    return spark.createDataFrame(rows, "seq long, topic string, bus_id string, timestamp timestamp, can_id long, "
                                       "dlc int, data binary")


def test_message_straddling_slices(spark):
    t0 = dt.datetime(2026, 3, 2, 5, 59, 59)
    h1, h2 = bytes.fromhex("E40C0000000000A0"), bytes.fromhex("050000000000F80C")
    rows = [(1, "c", "A", t0, 0x18FF4005, 8, h1), (2, "c", "A", t0 + dt.timedelta(seconds=2), 0x18FF4005, 8, h2),
            (3, "c", "A", t0 + dt.timedelta(hours=3), 0x18FF4005, 8, h1),
            (4, "c", "A", t0 + dt.timedelta(hours=7), 0x18FF4005, 8, h2)]
    got = m.reassemble_archive(_frames(spark, rows), _cells(spark)).orderBy("last_seq").collect()
    assert [(r.first_seq, r.last_seq, r.fragments, r.data.hex().upper()) for r in got] == \
        [(1, 2, 2, "E40C0000000000A0050000000000F80C"), (3, 4, 2, "E40C0000000000A0050000000000F80C")]


def test_interleaved_buses_across_batches_and_restart(spark, tmp_path):
    t0 = dt.datetime(2026, 3, 2, 6, 0)
    h1, h2 = bytes.fromhex("E40C0000000000A0"), bytes.fromhex("050000000000F80C")
    rows = [(1, "c", "A", t0, 0x18FF4005, 8, h1), (2, "c", "B", t0, 0x18FF4005, 8, h1),
            (3, "c", "A", t0, 0x18FF4005, 8, h2), (3, "c", "A", t0, 0x18FF4005, 8, h2),  # a replay
            (4, "c", "B", t0, 0x18FF4005, 8, h2)]
    data = tmp_path / "data" / "can_frames.parquet"
    data.mkdir(parents=True)
    for i, chunk in enumerate([rows[:2], rows[2:4], rows[4:]]):
        table = pa.Table.from_pandas(_frames(spark, chunk).toPandas(), preserve_index=False)
        pq.write_table(table, str(data / f"part-{i}.parquet"), coerce_timestamps="us")
    folder = str(tmp_path / "job")
    msgs = _cells(spark)
    from evfleet.operators.dictionary import fold_dictionary
    sig = spark.createDataFrame([(0x18FF40FE, "cell_first", 0, 16, True, False, 0.001, 0.0, None, None, "V", False, None, None)],
                                "frame_id long, signal_name string, start_bit int, width int, little_endian boolean, "
                                "signed boolean, scale double, offset double, minimum double, maximum double, unit string, "
                                "is_selector boolean, selector_value int, labels map<bigint,string>")
    d = fold_dictionary(msgs, sig)
    src = lambda: stream_table(spark, str(tmp_path / "data"), "can_frames", 1)
    run_to_end(sr.start_reassembly(spark, src(), msgs, d, folder))
    run_to_end(sr.start_reassembly(spark, src(), msgs, d, folder))
    got = sorted((r.bus_id, r.first_seq, r.last_seq, r.data.hex().upper()) for r in sr.read_messages(spark, folder).collect())
    assert got == [("A", 1, 3, "E40C0000000000A0050000000000F80C"), ("B", 2, 4, "E40C0000000000A0050000000000F80C")]


def test_stream_matches_sequential_fold(spark, sf, tmp_path):
    table = pq.read_table(f"{sf}/can_frames.parquet")
    data = tmp_path / "data" / "can_frames.parquet"
    data.mkdir(parents=True)
    step = (table.num_rows + 3) // 4
    for i in range(4):
        pq.write_table(table.slice(i * step, step), str(data / f"part-{i}.parquet"))
    folder = str(tmp_path / "job")
    msgs = read_table(spark, sf, "can_messages")
    from evfleet.operators.dictionary import fold_dictionary
    d = fold_dictionary(msgs, read_table(spark, sf, "can_signals"))
    run_to_end(sr.start_reassembly(spark, stream_table(spark, str(tmp_path / "data"), "can_frames", 1), msgs, d, folder))
    assert_matches_sql(sr.read_messages(spark, folder), sf, CAN, m.REASSEMBLE_STREAM_SQL)


def test_capture_decode_export(spark, sf, tmp_path):
    from evfleet.operators.dictionary import fold_dictionary
    msgs = read_table(spark, sf, "can_messages")
    d = fold_dictionary(msgs, read_table(spark, sf, "can_signals"))
    decoded = m.decode_captures(read_table(spark, sf, "capture_rows"), msgs, d)
    kept, count = m.export_decoded(decoded, str(tmp_path / "jsonl"))
    rows = kept.collect()
    assert count == len(rows) > 0
    assert len({(r.file_name, r.line_no) for r in rows}) == len(rows)
    lines = [json.loads(line) for p in (tmp_path / "jsonl").glob("part-*") for line in p.read_text().splitlines()]
    assert len(lines) == count and all("MessageName" in o for o in lines)
