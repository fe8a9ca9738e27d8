"""The signal dictionary as broadcastable dimension tables.

``message_signals`` folds the dictionary into one row per message holding an
array of its signals (with the layout of the message's multiplex selector
attached to each), so decoding a frame is one broadcast-hash lookup and no
join ever multiplies the fact rows before they are filtered.

Broadcasts are guarded: the dictionary's row count is measured on the driver
(a tiny aggregate over a dimension table) and a side over the limit falls
back to a shuffled join instead of being broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evfleet.functions.bits import signal_layout, words_needed

# Largest dimension that is broadcast; above it joins shuffle.
MAX_BROADCAST_ROWS = 2_000_000

SIGNAL_FIELDS = [
    "signal_name", "start_bit", "width", "little_endian", "signed", "scale", "offset",
    "minimum", "maximum", "unit", "is_selector", "selector_value", "labels",
]


@dataclass
class Dictionary:
    """Messages folded with their signals, plus facts the decoder plans with."""
    messages: DataFrame       # frame_id, message_name, length, signals array<struct>
    max_length: int
    rows: int

    @property
    def n_words(self) -> int:
        return words_needed(self.max_length)

    def side(self) -> DataFrame:
        return guarded_broadcast(self.messages, self.rows)


def guarded_broadcast(df: DataFrame, rows: int, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    return F.broadcast(df) if rows <= limit else df


def distinct_signals(signals: DataFrame) -> DataFrame:
    """A signal listed twice counts once."""
    return signals.dropDuplicates(["frame_id", "signal_name"])


def fold_dictionary(messages: DataFrame, signals: DataFrame) -> Dictionary:
    """One row per message: its signals (each with its extraction layout) and,
    for multiplexed messages, the selector's layout, so the selector is
    extracted once per frame rather than once per signal."""
    stats = messages.agg(F.count(F.lit(1)).alias("n"), F.max("length").alias("m")).first()
    max_length, rows = int(stats["m"] or 8), int(stats["n"])
    n_words = words_needed(max_length)
    sig = distinct_signals(signals).select(
        "frame_id", *SIGNAL_FIELDS,
        signal_layout(F.col("start_bit"), F.col("width"), F.col("little_endian"), n_words).alias("layout"))
    selector = (
        sig.where(F.col("is_selector"))
        .groupBy("frame_id")
        .agg(F.min_by(F.struct(F.col("layout").alias("sel_layout"), F.col("signed").alias("sel_signed")),
                      F.col("start_bit")).alias("sel"))
        .select("frame_id", "sel.sel_layout", "sel.sel_signed")
    )
    per_message = sig.groupBy("frame_id").agg(
        F.collect_list(F.struct(*[F.col(c) for c in SIGNAL_FIELDS], F.col("layout"))).alias("signals"))
    folded = (
        messages.select("frame_id", "message_name", "length")
        .join(per_message, "frame_id", "left")
        .join(selector, "frame_id", "left")
        .select("frame_id", "message_name", "length",
                F.coalesce(F.col("signals"), F.array().cast(per_message.schema["signals"].dataType)).alias("signals"),
                "sel_layout", "sel_signed")
    )
    return Dictionary(folded, max_length, rows)
