"""Long CAN messages: batch reassembly over the frame archive, and the
offline capture decoder (normalise, keep known frames, rebuild long messages,
decode to JSON, export with a count)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from evfleet.functions.timeparts import MICROS_PER_HOUR
from evfleet.operators import decode
from evfleet.functions.j1939 import lookup_key
from evfleet.operators.dictionary import Dictionary, fold_dictionary, guarded_broadcast
from evfleet.operators.lookup import match_messages
from evfleet.operators.reassembly import OUTPUT_COLUMNS, long_messages, reassemble
from evfleet.plans.captures import normalize_capture
from evfleet.plans.dictionary import layered_dictionary
from evfleet.session import run_folder
from evfleet.sources.captures import read_capture_files
from evfleet.sources.tables import read_table

log = logging.getLogger(__name__)

# Slices of event time bound the fragments one task folds for a key.
SLICE_MICROS = MICROS_PER_HOUR


def _hour_slice(ts: str = "timestamp"):
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(SLICE_MICROS))


def reassemble_archive(frames: DataFrame, messages: DataFrame) -> DataFrame:
    """Messages over 8 bytes rebuilt per (bus_id, can_id) in (timestamp, seq) order."""
    usable = frames.where(F.col("bus_id").isNotNull() & F.col("can_id").isNotNull() & F.col("data").isNotNull())
    # Keep only fragments of long messages (a broadcast semi-join) before the replay shuffle.
    fragments = long_messages(usable, messages, messages.count()).dropDuplicates(["seq"])
    rebuilt = reassemble(fragments, order=[F.col("timestamp"), F.lit(None), F.col("seq")],
                         slice_expr=_hour_slice(), ident=F.struct(F.col("seq").alias("first"), F.lit(None).cast("string").alias("name")))
    return rebuilt.select("bus_id", "can_id", "message_name", "timestamp",
                          F.col("_first.first").alias("first_seq"), F.col("_last.first").alias("last_seq"),
                          F.col("fragments").cast("int"), "data").select(*OUTPUT_COLUMNS)


def decode_captures(rows: DataFrame, messages: DataFrame, dictionary: Dictionary, fallback: bool = False) -> DataFrame:
    """Decoded capture messages: file_name, line_no (last line), can_id, timestamp, message_name, matched_by, value.

    With ``fallback``, ids that the dictionary does not know are looked up again with their PS byte wildcarded.
    """
    key = F.col("message_key")
    named = lambda frames: match_messages(frames, messages, dictionary.rows, fallback)
    lines = normalize_capture(rows).where(F.col("can_id").isNotNull() & F.col("data").isNotNull())
    known = named(lines).where(key.isNotNull()).drop("message_name", "matched_by")
    ident = F.struct(F.col("line_no").alias("first"), F.col("file_name").alias("name"))
    fragments = long_messages(known, messages, rows=dictionary.rows, key=key)
    columns = ["file_name", "line_no", "can_id", "timestamp", "data"]
    rebuilt = reassemble(fragments, order=[F.col("timestamp"), F.col("file_name"), F.col("line_no")],
                         slice_expr=_hour_slice(), ident=ident) \
        .select(F.col("_last.name").alias("file_name"), F.col("_last.first").alias("line_no"), "can_id", "timestamp", "data")
    short_messages = guarded_broadcast(messages.where(F.col("length") <= 8).select(F.col("frame_id").alias("_k")),
                                       dictionary.rows)
    single = known.join(short_messages, key == F.col("_k"), "left_semi").select(*columns)
    found = named(rebuilt.unionByName(single)).drop("message_name")
    decoded = decode.with_signal_json(found, dictionary, key)
    return decoded.where(F.col("decode_status") == F.lit(decode.STATUS_OK)).select(
        "file_name", "line_no", "can_id", "timestamp", "message_name", "matched_by", "value")


def decode_capture_files(spark: SparkSession, paths: list[str] | str, messages: DataFrame, dictionary: Dictionary,
                         folder: str, fallback: bool = False) -> DataFrame:
    """Logger CSV files on disk as decoded messages, exported as JSON Lines to the new folder ``folder/decoded_jsonl``."""
    lines = read_capture_files(spark, paths, f"{folder}/lines")
    kept, count = export_decoded(decode_captures(lines, messages, dictionary, fallback), f"{folder}/decoded_jsonl")
    log.info("%d messages decoded from capture files", count)
    return kept


def decode_archive(frames: DataFrame, messages: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Every message of the frame archive that decodes: long ones rebuilt, others frame by frame.

    ``messages`` carries a ``source``, the dictionary layer that defines each; ``seq``
    and ``timestamp`` are those of a message's last frame.
    """
    columns = ["seq", "bus_id", "timestamp", "can_id", "data"]
    rebuilt = reassemble_archive(frames, messages).withColumn("seq", F.col("last_seq")).select(*columns)
    known = guarded_broadcast(messages.select(F.col("frame_id").alias("_k"), "source", "length"), dictionary.rows)
    single = (
        frames.where("can_id IS NOT NULL AND data IS NOT NULL")
        .join(known.where("length <= 8"), lookup_key("can_id") == F.col("_k"), "left_semi")
        .select(*columns).dropDuplicates(["seq"])
    )
    decoded = decode.with_signal_json(rebuilt.unionByName(single), dictionary)
    return (
        decoded.where(F.col("decode_status") == F.lit(decode.STATUS_OK))
        .join(known.drop("length"), lookup_key("can_id") == F.col("_k"))
        .select("seq", "bus_id", "timestamp", "can_id", "message_name", "source", "value")
    )


def export_decoded(decoded: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Write decoded messages as JSON Lines (one object per message); return them and their count.

    The messages are decoded once, into a table beside ``path``, from which all else is read.
    """
    seen, table = Observation("decoded_messages"), f"{path.rstrip('/')}_table"
    decoded.observe(seen, F.count(F.lit(1)).alias("messages")).write.mode("errorifexists").parquet(table)
    kept = decoded.sparkSession.read.schema(decoded.schema).parquet(table)
    kept.select("value").write.mode("errorifexists").text(path)
    return kept, int(seen.get["messages"])


# ---- registered queries ----

def reassemble_messages(spark: SparkSession, root: str) -> DataFrame:
    return reassemble_archive(read_table(spark, root, "can_frames"), read_table(spark, root, "can_messages"))


def fleet_can_decode(spark: SparkSession, root: str) -> DataFrame:
    """The frame archive decoded with the add-on dictionary files layered over the base."""
    messages, dictionary = layered_dictionary(spark, root)
    return decode_archive(read_table(spark, root, "can_frames"), messages, dictionary)


def capture_decode_export(spark: SparkSession, root: str) -> DataFrame:
    messages = read_table(spark, root, "can_messages")
    dictionary = fold_dictionary(messages, read_table(spark, root, "can_signals"))
    decoded = decode_captures(read_table(spark, root, "capture_rows"), messages, dictionary)
    kept, count = export_decoded(decoded, f"{run_folder(spark, 'capture_decode_export')}/decoded_jsonl")
    log.info("%d capture messages decoded", count)
    return kept.select("file_name", "line_no", "can_id", "timestamp", "value")


# ---- reference SQL (DuckDB): the fold applied row by row with a recursive query ----

def reassembly_sql(fragments: str, key: str, order: str, ident: str) -> str:
    """Messages from ``fragments`` (needs data, message_name, length, timestamp and the key, order, ident columns)."""
    return f"""
WITH RECURSIVE o AS (
  SELECT *, hex(data) AS hx, octet_length(data) AS sz,
         row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS rn
  FROM ({fragments}) x
), r AS (
  SELECT {key}, 0::BIGINT AS rn, ''::VARCHAR AS buf, NULL::BIGINT AS bfirst, 0 AS bn,
         NULL::VARCHAR AS e_hex, NULL::BIGINT AS e_first, NULL::INT AS e_n, NULL::BIGINT AS e_last,
         NULL::VARCHAR AS e_name, NULL::TIMESTAMPTZ AS e_ts, NULL::VARCHAR AS e_msg
  FROM o GROUP BY {key}
  UNION ALL
  SELECT o.*  EXCLUDE (hx, sz, rn, data, message_name, length, "timestamp", {ident}) ,
    o.rn,
    CASE WHEN o.sz >= o.length THEN r.buf
         WHEN length(r.buf || o.hx) >= 2 * o.length THEN '' ELSE r.buf || o.hx END,
    CASE WHEN o.sz >= o.length THEN r.bfirst
         WHEN length(r.buf || o.hx) >= 2 * o.length THEN NULL
         WHEN r.bn = 0 THEN o.{ident} ELSE r.bfirst END,
    CASE WHEN o.sz >= o.length THEN r.bn
         WHEN length(r.buf || o.hx) >= 2 * o.length THEN 0 ELSE r.bn + 1 END,
    CASE WHEN o.sz >= o.length THEN substr(o.hx, 1, 2 * o.length)
         WHEN length(r.buf || o.hx) >= 2 * o.length THEN substr(r.buf || o.hx, 1, 2 * o.length) END,
    CASE WHEN o.sz >= o.length THEN o.{ident}
         WHEN length(r.buf || o.hx) >= 2 * o.length THEN (CASE WHEN r.bn = 0 THEN o.{ident} ELSE r.bfirst END) END,
    CASE WHEN o.sz >= o.length THEN 1
         WHEN length(r.buf || o.hx) >= 2 * o.length THEN r.bn + 1 END,
    o.{ident}, NULL, o."timestamp", o.message_name
  FROM r JOIN o USING ({key}) WHERE o.rn = r.rn + 1
)
SELECT {key}, e_msg AS message_name, e_ts AS "timestamp", e_first AS first_seq, e_last AS last_seq,
       e_n AS fragments, unhex(e_hex) AS data
FROM r WHERE e_hex IS NOT NULL
"""


REASSEMBLE_MESSAGES_SQL = reassembly_sql(
    fragments="""
      SELECT f.bus_id, f.can_id, f.seq, f.data, f."timestamp", m.message_name, m.length
      FROM (SELECT DISTINCT ON (seq) * FROM can_frames
            WHERE bus_id IS NOT NULL AND can_id IS NOT NULL AND data IS NOT NULL) f
      JOIN can_messages m ON m.frame_id = ((f.can_id & 536870656) | 254) AND m.length > 8""",
    key="bus_id, can_id", order='"timestamp", seq', ident="seq",
)

REASSEMBLE_STREAM_SQL = reassembly_sql(
    fragments="""
      SELECT f.bus_id, f.can_id, f.seq, f.data, f."timestamp", m.message_name, m.length
      FROM (SELECT DISTINCT ON (seq) * FROM can_frames
            WHERE bus_id IS NOT NULL AND can_id IS NOT NULL AND data IS NOT NULL) f
      JOIN can_messages m ON m.frame_id = ((f.can_id & 536870656) | 254) AND m.length > 8""",
    key="bus_id, can_id", order="seq", ident="seq",
)
