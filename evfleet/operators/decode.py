"""Decoding CAN frames into named physical signals.

A frame decodes when its lookup key names a dictionary message and its
payload holds at least the message length (surplus bytes ignored, ``dlc``
unused). Frames meet the folded dictionary through one broadcast hash join;
signal values are shifts and masks over per-frame payload words
(``evfleet.functions.bits``). Output forms:

* long   – one row per decoded signal (raw, value, label, unit)
* map    – one ``map<string,double>`` per frame
* json   – one JSON object per frame, labels in place of enumerated values,
           plus ``MessageName``, with a ``decode_status`` reason
* wide   – one column per signal of one message
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evfleet.functions.bits import extract_bits, payload_words, physical_value, raw_value
from evfleet.functions.j1939 import lookup_key
from evfleet.operators.dictionary import Dictionary
from evfleet.operators.partitioning import spread

STATUS_OK = "ok"
STATUS_NULL = "null_input"
STATUS_UNKNOWN = "unknown_id"
STATUS_SHORT = "short_payload"


def attach_messages(frames: DataFrame, dictionary: Dictionary, key: Column | None = None) -> DataFrame:
    """Frames with message_name, length, signals (NULL when unknown) and payload words.

    ``key`` names each frame's message; by default it is the lookup key of ``can_id``.
    """
    keyed = spread(frames).withColumn("_key", lookup_key("can_id") if key is None else key)
    side = dictionary.side().withColumnRenamed("frame_id", "_key")
    joined = keyed.join(side, "_key", "left").withColumn("_w", payload_words(F.col("data"), dictionary.n_words))
    selector = raw_value(extract_bits(F.col("_w"), F.col("sel_layout")), F.col("sel_layout")["sign_shift"],
                         F.col("sel_signed"))
    return joined.withColumn("_sel_raw", F.when(F.col("sel_layout").isNotNull(), selector)) \
        .drop("sel_layout", "sel_signed")


def decode_status() -> Column:
    return (
        F.when(F.col("can_id").isNull() | F.col("data").isNull(), F.lit(STATUS_NULL))
        .when(F.col("message_name").isNull(), F.lit(STATUS_UNKNOWN))
        .when(F.octet_length("data") < F.col("length"), F.lit(STATUS_SHORT))
        .otherwise(F.lit(STATUS_OK))
    )


def _signal_raw(s) -> Column:
    return raw_value(extract_bits(F.col("_w"), s["layout"]), s["layout"]["sign_shift"], s["signed"])


def _present(s) -> Column:
    """A multiplexed signal is present only when its message's selector holds its value."""
    return s["selector_value"].isNull() | (F.col("_sel_raw") == s["selector_value"].cast("decimal(20,0)"))


def _label(labels: Column, raw: Column) -> Column:
    return F.try_element_at(labels, raw.try_cast("bigint"))


def signal_values(frames: DataFrame, dictionary: Dictionary) -> DataFrame:
    """One row per decoded signal: seq, bus_id, timestamp, can_id, message_name,
    signal_name, raw decimal(20,0), value, label, unit (plus minimum, maximum).

    ``raw`` and the selector value are projected once as columns, so the
    bit arithmetic is generated once per signal row however often it is used.
    """
    attached = attach_messages(frames, dictionary).where(decode_status() == F.lit(STATUS_OK))
    exploded = attached.select("seq", "bus_id", "timestamp", "can_id", "message_name", "_w", "_sel_raw",
                               F.inline("signals"))
    s = {c: F.col(c) for c in exploded.columns}
    with_raw = exploded.select(
        "seq", "bus_id", "timestamp", "can_id", "message_name", "signal_name", "scale", "offset",
        "labels", "unit", "minimum", "maximum", "selector_value", "_sel_raw",
        _signal_raw(s).alias("raw"),
    )
    present = F.col("selector_value").isNull() | (F.col("_sel_raw") == F.col("selector_value").cast("decimal(20,0)"))
    return (
        with_raw.where(present)
        .select("seq", "bus_id", "timestamp", "can_id", "message_name", "signal_name", "raw",
                physical_value(F.col("raw"), F.col("scale"), F.col("offset")).alias("value"),
                _label(F.col("labels"), F.col("raw")).alias("label"),
                "unit", "minimum", "maximum")
    )


LONG_COLUMNS = ["seq", "bus_id", "timestamp", "can_id", "message_name", "signal_name", "raw", "value", "label", "unit"]


def _decoded_signals() -> Column:
    """Present signals of the frame's message, each as struct(s, raw) with raw computed once."""
    present = F.filter(F.col("signals"), lambda s: _present(s))
    return F.transform(present, lambda s: F.struct(s.alias("s"), _signal_raw(s).alias("raw")))


def signal_map_column() -> Column:
    entries = F.transform(_decoded_signals(), lambda d: F.struct(
        d["s"]["signal_name"].alias("key"),
        physical_value(d["raw"], d["s"]["scale"], d["s"]["offset"]).alias("value")))
    return F.map_from_entries(entries)


def signal_json_column() -> Column:
    def member(d):
        label = _label(d["s"]["labels"], d["raw"])
        number = physical_value(d["raw"], d["s"]["scale"], d["s"]["offset"])
        return F.struct(d["s"]["signal_name"].alias("key"),
                        F.when(label.isNotNull(), label.cast("variant")).otherwise(number.cast("variant")).alias("value"))

    members = F.concat(F.transform(_decoded_signals(), member),
                       F.array(F.struct(F.lit("MessageName").alias("key"),
                                        F.col("message_name").cast("variant").alias("value"))))
    return F.to_json(F.map_from_entries(members))


def signal_map(frames: DataFrame, dictionary: Dictionary) -> DataFrame:
    """One row per frame: seq, bus_id, timestamp, can_id, message_name, signals map (NULL unless decoded)."""
    attached = attach_messages(frames, dictionary)
    ok = decode_status() == F.lit(STATUS_OK)
    return attached.select(
        "seq", "bus_id", "timestamp", "can_id",
        F.when(ok, F.col("message_name")).alias("message_name"),
        F.when(ok, signal_map_column()).alias("signals"),
    )


def with_signal_json(frames: DataFrame, dictionary: Dictionary, key: Column | None = None) -> DataFrame:
    """Frames (all columns kept) with message_name, value (JSON text or NULL) and decode_status."""
    attached = attach_messages(frames, dictionary, key)
    status = decode_status()
    return (
        attached.withColumn("decode_status", status)
        .withColumn("value", F.when(F.col("decode_status") == F.lit(STATUS_OK), signal_json_column()))
        .drop("_key", "_w", "_sel_raw", "signals", "length")
    )


def signal_json(frames: DataFrame, dictionary: Dictionary) -> DataFrame:
    return with_signal_json(frames, dictionary).select("seq", "bus_id", "timestamp", "can_id", "value", "decode_status")


def signals_wide(frames: DataFrame, dictionary: Dictionary, message_name: str, names: list[str]) -> DataFrame:
    """Frames that decode as ``message_name``, one double column per signal name."""
    decoded = signal_map(frames, dictionary).where(F.col("message_name") == F.lit(message_name))
    return decoded.select("seq", "bus_id", "timestamp",
                          *[F.try_element_at("signals", F.lit(n)).alias(n) for n in names])
