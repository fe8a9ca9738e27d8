"""Dictionary lookups stated as joins: names, fallback names, known frames,
seen and unseen messages, coverage counts and unknown-id profiles.

Fact-side work is reduced before it meets the dictionary wherever the answer
is about messages: distinct lookup keys are aggregated map-side first, so a
coverage question over billions of frames shuffles one row per key per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evfleet.functions.j1939 import fallback_key, lookup_key
from evfleet.operators.dictionary import guarded_broadcast

MESSAGE_COLUMNS = ["frame_id", "message_name", "length"]


def _messages_side(messages: DataFrame, rows: int | None) -> DataFrame:
    side = messages.select(*MESSAGE_COLUMNS)
    return guarded_broadcast(side, rows) if rows is not None else side


def message_names(frames: DataFrame, messages: DataFrame, rows: int | None = None) -> DataFrame:
    """seq, can_id, lookup_key, message_name (NULL when unknown or can_id NULL)."""
    keyed = frames.select("seq", "can_id", lookup_key("can_id").alias("lookup_key"))
    side = _messages_side(messages, rows).select(F.col("frame_id").alias("lookup_key"), "message_name")
    return keyed.join(side, "lookup_key", "left").select("seq", "can_id", "lookup_key", "message_name")


def match_messages(frames: DataFrame, messages: DataFrame, rows: int | None = None, fallback: bool = True) -> DataFrame:
    """Frames with ``message_key``, ``message_name`` and ``matched_by``, all NULL for unknown ids.

    The exact key comes first; only on a miss, and with ``fallback``, the key with PS wildcarded.
    """
    side = _messages_side(messages, rows)
    exact = side.select(F.col("frame_id").alias("_k1"), F.col("message_name").alias("_exact"))
    found = frames.withColumn("_k1", lookup_key("can_id")).join(exact, "_k1", "left")
    known = F.col("_exact").isNotNull()
    if not fallback:
        return found.withColumns({"message_key": F.when(known, F.col("_k1")), "message_name": F.col("_exact"),
                                  "matched_by": F.when(known, F.lit("exact"))}).drop("_k1", "_exact")
    loose = side.select(F.col("frame_id").alias("_k2"), F.col("message_name").alias("_loose"))
    found = found.withColumn("_k2", fallback_key("can_id")).join(loose, "_k2", "left")
    guessed = F.col("_loose").isNotNull()
    return found.withColumns({
        "message_key": F.when(known, F.col("_k1")).when(guessed, F.col("_k2")),
        "message_name": F.coalesce("_exact", "_loose"),
        "matched_by": F.when(known, F.lit("exact")).when(guessed, F.lit("fallback"))}).drop("_k1", "_exact", "_k2", "_loose")


def message_names_fallback(frames: DataFrame, messages: DataFrame, rows: int | None = None) -> DataFrame:
    """Exact key first; only on a miss the key with PS wildcarded. matched_by says which."""
    return match_messages(frames.select("seq", "can_id"), messages, rows).drop("message_key")


def known_frames(frames: DataFrame, messages: DataFrame, key_col=None, rows: int | None = None) -> DataFrame:
    """Rows whose lookup key is a dictionary message; NULL ids never match."""
    key = key_col if key_col is not None else lookup_key("can_id")
    side = _messages_side(messages, rows).select(F.col("frame_id").alias("_key"))
    return frames.withColumn("_key", key).join(side, "_key", "left_semi").drop("_key")


def observed_keys(frames: DataFrame) -> DataFrame:
    """Distinct lookup keys of frames with an id."""
    return frames.where(F.col("can_id").isNotNull()).select(lookup_key("can_id").alias("lookup_key")).distinct()


def seen_messages(messages: DataFrame, frames: DataFrame) -> DataFrame:
    keys = observed_keys(frames).withColumnRenamed("lookup_key", "frame_id")
    return messages.select(*MESSAGE_COLUMNS).join(keys, "frame_id", "left_semi")


def unseen_messages(messages: DataFrame, frames: DataFrame) -> DataFrame:
    keys = observed_keys(frames).withColumnRenamed("lookup_key", "frame_id")
    return messages.select(*MESSAGE_COLUMNS).join(keys, "frame_id", "left_anti")


def dictionary_coverage(messages: DataFrame, frames: DataFrame) -> DataFrame:
    """messages_seen, messages_defined, distinct_keys in one row, from one outer join."""
    keys = observed_keys(frames).select(F.col("lookup_key").alias("_k"), F.lit(True).alias("_observed"))
    defined = messages.select(F.col("frame_id").alias("_k"), F.lit(True).alias("_defined"))
    both = keys.join(defined, "_k", "full_outer")
    return both.agg(
        F.count(F.when(F.col("_observed") & F.col("_defined"), 1)).alias("messages_seen"),
        F.count(F.col("_defined")).alias("messages_defined"),
        F.count(F.col("_observed")).alias("distinct_keys"),
    )


def unknown_frame_ids(frames: DataFrame, messages: DataFrame, rows: int | None = None) -> DataFrame:
    """Per lookup key unknown to the dictionary: volume, ids, buses, first and last seen."""
    keyed = frames.where(F.col("can_id").isNotNull()).withColumn("lookup_key", lookup_key("can_id"))
    side = _messages_side(messages, rows).select(F.col("frame_id").alias("lookup_key"))
    unknown = keyed.join(side, "lookup_key", "left_anti")
    return unknown.groupBy("lookup_key").agg(
        F.count(F.lit(1)).alias("frames"),
        F.countDistinct("can_id").alias("can_ids"),
        F.countDistinct("bus_id").alias("buses"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
