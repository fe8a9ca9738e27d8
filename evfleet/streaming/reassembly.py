"""Streaming reassembly of long CAN messages.

The buffer of each (bus_id, can_id) lives in ``applyInPandasWithState``
state, checkpointed with the query, so fragments of one message may arrive in
different micro-batches and survive a restart. State per key is bounded: less
than one message of bytes, plus the last sequence number folded. Fragments are
folded in sequence order and archived as they come. One that arrives behind a
later one cannot be folded any more; reads find such keys in the archive and
fold them anew, so the messages do not depend on how the stream was cut into
micro-batches. Replays are recognised by a sequence number that is there already. Completed messages go to a batch-keyed archive and
are decoded into the keyed sensor table.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from evfleet.functions.j1939 import hex8
from evfleet.operators import decode
from evfleet.operators.dictionary import Dictionary, fold_dictionary
from evfleet.operators.keyed_table import KeyedTable
from evfleet.operators.reassembly import OUTPUT_COLUMNS, long_messages, reassemble
from evfleet.plans.can import SENSOR_COLUMNS, SENSOR_KEY
from evfleet.session import run_folder
from evfleet.sources.tables import read_table, stream_table
from evfleet.streaming.runner import read_batches, run_to_end, start_batches, write_batch

OUTPUT_SCHEMA = ("bus_id string, can_id bigint, message_name string, timestamp timestamp, first_seq bigint, "
                 "last_seq bigint, fragments int, data binary")
#: Completed messages have no ``length``; archived fragments have one, and their seq in ``last_seq``.
FOLD_SCHEMA = f"{OUTPUT_SCHEMA}, length int, late boolean"
FOLD_COLUMNS = [*OUTPUT_COLUMNS, "length", "late"]
SLICE_SEQS = 100_000
STATE_SCHEMA = "buf binary, first_seq bigint, first_n int, seen bigint"


def _fold(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    if state.hasTimedOut:
        state.remove()
        return
    buf, first, n, seen = state.get if state.exists else (b"", None, 0, None)
    buf = bytes(buf or b"")
    rows = pd.concat(list(batches), ignore_index=True).sort_values("seq", kind="mergesort")
    out = []
    for r in rows.itertuples(index=False):
        data, length = bytes(r.data), int(r.length)
        late = seen is not None and r.seq <= seen
        out.append((r.bus_id, r.can_id, r.message_name, r.timestamp, r.seq, r.seq, 1, data, length, late))
        if late:
            continue
        seen = int(r.seq)
        if len(data) >= length:
            out.append((r.bus_id, r.can_id, r.message_name, r.timestamp, r.seq, r.seq, 1, data[:length], None, None))
            continue
        if n == 0:
            first = int(r.seq)
        buf, n = buf + data, n + 1
        if len(buf) >= length:
            out.append((r.bus_id, r.can_id, r.message_name, r.timestamp, first, r.seq, n, buf[:length], None, None))
            buf, first, n = b"", None, 0
    state.update((buf, first, n, seen))
    if out:
        yield pd.DataFrame(out, columns=FOLD_COLUMNS).astype({"length": "Int32", "late": "boolean"})


def reassembled_stream(frames: DataFrame, messages: DataFrame, timeout: str | None = None) -> DataFrame:
    """Completed messages and archived fragments from a frame stream; optional processing-time timeout drops stale buffers."""
    usable = frames.where(F.col("bus_id").isNotNull() & F.col("can_id").isNotNull() & F.col("data").isNotNull())
    fragments = long_messages(usable, messages, messages.count()).select("bus_id", "can_id", "message_name", "length", "timestamp",
                                                       "seq", "data")
    mode = GroupStateTimeout.ProcessingTimeTimeout if timeout else GroupStateTimeout.NoTimeout
    return fragments.groupBy("bus_id", "can_id").applyInPandasWithState(
        _fold, FOLD_SCHEMA, STATE_SCHEMA, "append", mode)


def start_reassembly(spark: SparkSession, frames: DataFrame, messages: DataFrame, dictionary: Dictionary,
                     folder: str, processing_time: str | None = None):
    sensor = KeyedTable(spark, f"{folder}/sensor_data_bus", SENSOR_KEY, ["seq"], [*SENSOR_COLUMNS, "seq"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        folded = batch.persist()
        done = folded.where("length IS NULL").select(*OUTPUT_COLUMNS)
        try:
            write_batch(folded.where("length IS NOT NULL"), f"{folder}/fragments", batch_id)
            write_batch(done, f"{folder}/messages", batch_id)
            decoded = decode.with_signal_json(
                done.select("bus_id", "can_id", "timestamp", "data", F.col("last_seq").alias("seq")), dictionary)
            sensor.upsert(decoded.select(
                "bus_id", "timestamp", hex8(F.col("can_id")).alias("can_id"), F.lit(None).cast("int").alias("dlc"),
                F.upper(F.hex("data")).alias("data"), "message_name", "value", "decode_status", "seq"), batch_id=batch_id)
        finally:
            folded.unpersist()

    return start_batches(reassembled_stream(frames, messages), handle, f"{folder}/_checkpoint",
                         processing_time=processing_time)


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    """All completed messages; keys with late fragments are folded again from the archive."""
    key = ["bus_id", "can_id"]
    done = read_batches(spark, f"{folder}/messages", OUTPUT_SCHEMA, OUTPUT_COLUMNS)
    fragments = read_batches(spark, f"{folder}/fragments", FOLD_SCHEMA, FOLD_COLUMNS)
    # A replay's sequence number was folded before; that of a late fragment never was.
    missed = fragments.groupBy(*key, "last_seq").agg(F.min("late").alias("late")).where("late").select(*key).distinct()
    again = (fragments.join(missed, key, "left_semi").withColumn("seq", F.col("last_seq"))
             .select(*key, "message_name", "length", "timestamp", "seq", "data").dropDuplicates([*key, "seq"]))
    rebuilt = reassemble(again, order=[F.lit(None), F.lit(None), F.col("seq")], slice_expr=F.floor(F.col("seq") / SLICE_SEQS),
                         ident=F.struct(F.col("seq").alias("first"), F.lit(None).cast("string").alias("name")))
    return done.join(missed, key, "left_anti").select(*OUTPUT_COLUMNS).union(rebuilt.select(
        *key, "message_name", "timestamp", F.col("_first.first").alias("first_seq"),
        F.col("_last.first").alias("last_seq"), F.col("fragments").cast("int"), "data").select(*OUTPUT_COLUMNS))


def reassemble_stream(spark: SparkSession, root: str) -> DataFrame:
    folder = run_folder(spark, "reassemble_stream")
    messages = read_table(spark, root, "can_messages")
    dictionary = fold_dictionary(messages, read_table(spark, root, "can_signals"))
    run_to_end(start_reassembly(spark, stream_table(spark, root, "can_frames"), messages, dictionary, folder))
    return read_messages(spark, folder)
