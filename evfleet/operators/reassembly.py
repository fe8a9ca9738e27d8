"""Rebuilding CAN messages longer than one frame from consecutive fragments.

Rule, per key (bus, id) in a given fragment order: a frame that already holds
the message length is a message by itself; shorter frames append to the key's
buffer, and when the buffer reaches the length one message is emitted with
its first ``length`` bytes, the surplus discarded and the buffer emptied.

Batch plan (no key is ever gathered whole into one task):

1. Each key's fragments are cut into slices of a column monotone in the
   order (e.g. an hour of event time). Rows are hash-partitioned by (key,
   slice) and sorted within partitions, and one ``mapInPandas`` pass per
   partition summarises every slice it holds: for each possible starting
   buffer length ``s < length``, the end length and whether a message
   completed.
2. Per key, the summaries are followed in order, one row per slice, which gives
   each slice its true starting length; a window then finds the next slice in
   which its trailing bytes complete a message. Both steps are linear in slices.
3. Each slice is folded again from its true start, labelling every fragment
   with the message it belongs to (completion slice, ordinal).
4. Fragments are grouped per message (a message has at most ``length``
   non-empty fragments) and concatenated in order.

The streaming form keeps the buffer per key in ``applyInPandasWithState``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evfleet.functions.j1939 import lookup_key
from evfleet.operators.dictionary import guarded_broadcast

OUTPUT_COLUMNS = ["bus_id", "can_id", "message_name", "timestamp", "first_seq", "last_seq", "fragments", "data"]


def long_messages(frames: DataFrame, messages: DataFrame, rows: int | None = None, key: Column | None = None) -> DataFrame:
    """Frames of messages longer than 8 bytes, with message_name and length.

    With ``rows`` (the dictionary's measured size) the message side is broadcast
    under the limit; without it Catalyst chooses by its size estimate. ``key``
    names each frame's message; by default it is the lookup key of ``can_id``.
    """
    side = messages.where(F.col("length") > 8).select(F.col("frame_id").alias("_key"), "message_name", "length")
    side = guarded_broadcast(side, rows) if rows is not None else side
    return frames.withColumn("_key", lookup_key("can_id") if key is None else key).join(side, "_key").drop("_key")


# ---- fold primitives (plain Python / numpy, shared by batch and stream) ----

def summarize(sizes: Sequence[int], length: int) -> tuple[list[int], list[bool]]:
    """End buffer length and "a message completed" for every start length 0..length-1."""
    state = np.arange(length, dtype=np.int64)
    emitted = np.zeros(length, dtype=bool)
    for b in sizes:
        if b >= length:
            continue
        state = state + b
        hit = state >= length
        emitted |= hit
        state[hit] = 0
    return state.tolist(), emitted.tolist()


def label(sizes: Sequence[int], length: int, start: int) -> tuple[list[int | None], int]:
    """Message ordinal within the slice for each fragment (None: standalone frame
    or trailing bytes still incomplete at the slice end, marked -1)."""
    out: list[int | None] = []
    state, k = start, 0
    for b in sizes:
        if b >= length:
            out.append(None)
            continue
        state += b
        out.append(k)
        if state >= length:
            state, k = 0, k + 1
    # Fragments after the last completion have ordinal k but did not complete here.
    return [(-1 if (o is not None and o == k) else o) for o in out], state


# ---- batch plan ----

_SUMMARY_SCHEMA = "k1 string, k2 bigint, _slice bigint, _end array<int>, _emit array<boolean>"
_LABEL_SCHEMA = ("k1 string, k2 bigint, _msg_slice bigint, _msg_k int, _slice bigint, _pos bigint, "
                 "_id struct<first:bigint,name:string>, data binary, timestamp timestamp, "
                 "message_name string, length int")
GROUP = ["k1", "k2", "_slice"]


def _slice_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of a partition sorted by (key, slice, order), regrouped into whole slices.

    A slice may straddle two Arrow batches; its head is held back until the
    next batch completes it. Slices are bounded, so what is held is bounded.
    """
    carry = None
    for pdf in batches:
        if carry is not None:
            pdf = pd.concat([carry, pdf], ignore_index=True)
        if pdf.empty:
            continue
        last = tuple(pdf[c].iloc[-1] for c in GROUP)
        tail = (pdf["k1"] == last[0]) & (pdf["k2"] == last[1]) & (pdf["_slice"] == last[2])
        carry = pdf[tail]
        done = pdf[~tail]
        if not done.empty:
            yield done.reset_index(drop=True)
    if carry is not None and not carry.empty:
        yield carry.reset_index(drop=True)


def _runs(pdf: pd.DataFrame):
    """(start, stop) row ranges of consecutive equal (key, slice) in a sorted frame."""
    keys = pdf[GROUP]
    change = (keys != keys.shift()).any(axis=1).to_numpy()
    starts = np.flatnonzero(change)
    stops = np.append(starts[1:], len(pdf))
    return zip(starts.tolist(), stops.tolist())


def _summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in _slice_runs(batches):
        sizes, lengths = pdf["_size"].to_numpy(), pdf["length"].to_numpy()
        rows = []
        for a, b in _runs(pdf):
            end, emit = summarize(sizes[a:b].tolist(), int(lengths[a]))
            rows.append((pdf["k1"].iat[a], int(pdf["k2"].iat[a]), int(pdf["_slice"].iat[a]), end, emit))
        yield pd.DataFrame(rows, columns=["k1", "k2", "_slice", "_end", "_emit"])


def _labels(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in _slice_runs(batches):
        sizes, lengths = pdf["_size"].to_numpy(), pdf["length"].to_numpy()
        msg_slice, msg_k, pos = [], [], []
        for a, b in _runs(pdf):
            ordinals, _ = label(sizes[a:b].tolist(), int(lengths[a]), int(pdf["start"].iat[a]))
            here, later = int(pdf["_slice"].iat[a]), pdf["completes_in"].iat[a]
            for i, o in enumerate(ordinals):
                if o == -1:
                    msg_slice.append(None if pd.isna(later) else int(later))
                    msg_k.append(0)
                else:
                    msg_slice.append(here)
                    msg_k.append(o)
                pos.append(i)
        out = pd.DataFrame({
            "k1": pdf["k1"], "k2": pdf["k2"], "_msg_slice": msg_slice, "_msg_k": msg_k,
            "_slice": pdf["_slice"], "_pos": pos, "_id": pdf["_id"], "data": pdf["data"],
            "timestamp": pdf["timestamp"], "message_name": pdf["message_name"], "length": pdf["length"]})
        yield out[out["_msg_slice"].notna()]


def _in_slice_order(df: DataFrame) -> DataFrame:
    """Each (key, slice) in one partition, rows in fold order; hot keys spread by slice."""
    return df.repartition(*GROUP).sortWithinPartitions(
        *GROUP, F.col("o1").asc_nulls_last(), F.col("o2").asc_nulls_last(), F.col("o3").asc_nulls_last())


def _starts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Carry the buffer length through each key's slices, which come in order."""
    key, length = None, 0
    for pdf in batches:
        starts, emits = [], []
        for k1, k2, ends, emitted in zip(pdf["k1"], pdf["k2"], pdf["_end"], pdf["_emit"]):
            if (k1, k2) != key:
                key, length = (k1, k2), 0
            starts.append(length)
            emits.append(bool(emitted[length]))
            length = int(ends[length])
        yield pdf[GROUP].assign(start=starts, emits=emits)


def _compose(summaries: DataFrame) -> DataFrame:
    """Per key, follow its slices in order: (slice, true start, slice where its tail completes).

    A key has one small row per slice here, so its slices stream through one task.
    """
    ordered = summaries.repartition("k1", "k2").sortWithinPartitions(*GROUP)
    started = ordered.mapInPandas(_starts, "k1 string, k2 bigint, _slice bigint, start int, emits boolean")
    later = Window.partitionBy("k1", "k2").orderBy(F.col("_slice").desc()).rowsBetween(Window.unboundedPreceding, -1)
    completing = F.last(F.when(F.col("emits"), F.col("_slice")), ignorenulls=True)
    return started.withColumn("completes_in", completing.over(later)).drop("emits")


def reassemble(frames: DataFrame, order: Sequence[Column], slice_expr: Column, ident: Column,
               key: Sequence[str] = ("bus_id", "can_id")) -> DataFrame:
    """Messages from fragments already joined to their message (``long_messages``).

    ``order`` gives up to three sort columns (timestamp, text, long; NULLs sort
    last), ``slice_expr`` a long non-decreasing in that order (NULL sorts
    last), and ``ident`` a struct(first bigint, name string) identifying each
    fragment (its seq, or its line number and file). Output: key columns,
    message_name, timestamp of the last fragment, ``_first`` and ``_last``
    fragment ids, fragment count, data.
    """
    k1, k2 = key
    order = list(order) + [F.lit(None)] * (3 - len(order))
    base = frames.select(
        F.col(k1).cast("string").alias("k1"), F.col(k2).cast("bigint").alias("k2"), "message_name", "length",
        "timestamp", "data", F.octet_length("data").alias("_size"),
        order[0].cast("timestamp").alias("o1"), order[1].cast("string").alias("o2"), order[2].cast("bigint").alias("o3"),
        F.coalesce(slice_expr.cast("bigint"), F.lit(2 ** 62)).alias("_slice"), ident.alias("_id"),
    )
    standalone = base.where(F.col("_size") >= F.col("length")).select(
        "k1", "k2", "message_name", "timestamp", F.col("_id").alias("_first"), F.col("_id").alias("_last"),
        F.lit(1).alias("fragments"), F.expr("substring(data, 1, length)").alias("data"))
    short = base.where(F.col("_size") < F.col("length"))

    summaries = _in_slice_order(short.select("k1", "k2", "_slice", "length", "_size", "o1", "o2", "o3")) \
        .mapInPandas(_summaries, _SUMMARY_SCHEMA)
    starts = _compose(summaries)
    labelled = _in_slice_order(short.join(starts, GROUP)).mapInPandas(_labels, _LABEL_SCHEMA)

    parts = F.sort_array(F.collect_list(F.struct(
        F.struct("_slice", "_pos").alias("rank"), "_id", "data", "timestamp"))).alias("parts")
    assembled = labelled.groupBy("k1", "k2", "_msg_slice", "_msg_k").agg(
        parts, F.first("message_name").alias("message_name"), F.first("length").alias("length"))
    joined = F.aggregate("parts", F.lit(b"").cast("binary"), lambda acc, p: F.concat(acc, p["data"]))
    messages = assembled.select(
        "k1", "k2", "message_name", F.element_at("parts", -1)["timestamp"].alias("timestamp"),
        F.element_at("parts", 1)["_id"].alias("_first"), F.element_at("parts", -1)["_id"].alias("_last"),
        F.size("parts").alias("fragments"), joined.alias("_all"), "length",
    ).select("k1", "k2", "message_name", "timestamp", "_first", "_last", "fragments",
             F.expr("substring(_all, 1, length)").alias("data"))
    return messages.unionByName(standalone).withColumnRenamed("k1", k1).withColumnRenamed("k2", k2)
