"""CAN traffic: identifier fields, dictionary lookups, decoded signals in
long, map, JSON and wide form, per-signal statistics, and the keyed sensor
table with its read queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evfleet.functions.j1939 import hex8, id_fields
from evfleet.functions.timeparts import MICROS_PER_HOUR, truncate_micros, utc_date
from evfleet.operators import decode, lookup
from evfleet.operators.dictionary import Dictionary, fold_dictionary
from evfleet.operators.keyed_table import KeyedTable
from evfleet.operators.latest import latest_by_key
from evfleet.operators.sequence import with_previous
from evfleet.session import run_folder
from evfleet.sources.tables import read_table

SENSOR_COLUMNS = ["bus_id", "timestamp", "can_id", "dlc", "data", "message_name", "value", "decode_status"]
SENSOR_KEY = ["bus_id", "timestamp", "can_id"]
# Selectable keys: one row per frame id and time (default), one per time, one per message and time.
SENSOR_KEYS = {"frame": SENSOR_KEY, "time": ["bus_id", "timestamp"], "message": ["bus_id", "message_name", "timestamp"]}
RECENT_ROWS = 10
QUANTILE_ACCURACY = 10_000
CHANGE_SLICE_MICROS = MICROS_PER_HOUR


def base_dictionary(spark: SparkSession, root: str) -> Dictionary:
    return fold_dictionary(read_table(spark, root, "can_messages"), read_table(spark, root, "can_signals"))


def messages_of(spark: SparkSession, root: str) -> tuple[DataFrame, int]:
    """The message table and its measured row count (for the broadcast guard)."""
    messages = read_table(spark, root, "can_messages")
    return messages, messages.count()


def frames_of(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "can_frames")


def j1939_fields(frames: DataFrame) -> DataFrame:
    return frames.where(F.col("can_id").isNotNull()).select("seq", "can_id", *id_fields("can_id"))


def signal_names(values: DataFrame) -> DataFrame:
    return values.select("signal_name").distinct()


def signal_daily_summary(frames: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Per bus, UTC day and signal: samples, min, max, mean of the physical value.

    Replays are removed on the frames (by seq) before decoding, which is the
    cheaper side of the join to shuffle.
    """
    once = frames.where(F.col("bus_id").isNotNull()).dropDuplicates(["seq"])
    values = decode.signal_values(once, dictionary)
    return (
        values.withColumn("date", utc_date("timestamp"))
        .groupBy("bus_id", "date", "message_name", "signal_name")
        .agg(F.count(F.lit(1)).alias("samples"), F.min("value").alias("min_value"),
             F.max("value").alias("max_value"), F.avg("value").alias("avg_value"))
    )


def out_of_range_signals(frames: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Decoded values (rounded to 6 places) outside their signal's declared range."""
    values = decode.signal_values(frames, dictionary)
    v = F.round("value", 6)
    flagged = (F.col("minimum").isNotNull() & (v < F.col("minimum"))) | \
              (F.col("maximum").isNotNull() & (v > F.col("maximum")))
    return values.where(flagged).select("seq", "bus_id", "timestamp", "message_name", "signal_name",
                                        "value", "minimum", "maximum")


def signal_quantiles(frames: DataFrame, dictionary: Dictionary, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact sample counts and approximate median and 95th percentile per signal.

    ``percentile_approx`` merges bounded-size summaries map-side, so a signal
    with billions of samples never gathers them in one task.
    """
    values = decode.signal_values(frames, dictionary)
    q = F.percentile_approx("value", [0.5, 0.95], accuracy)
    return (
        values.groupBy("message_name", "signal_name")
        .agg(F.count(F.lit(1)).alias("samples"), q.alias("_q"))
        .select("message_name", "signal_name", "samples",
                F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
    )


def signal_changes(frames: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Readings where a signal's value differs from the previous reading of the
    same bus, message and signal (time, then seq order); the first reading counts
    as a change from NULL. Replayed frames are read once.

    Pairing uses time slices of the signal's history, so a bus that reports a
    signal at a high rate never has its whole history sorted in one task.
    """
    once = frames.where(F.col("bus_id").isNotNull()).dropDuplicates(["seq"])
    values = decode.signal_values(once, dictionary).select(
        "bus_id", "message_name", "signal_name", "timestamp", "seq", "value")
    paired = with_previous(values, ["bus_id", "message_name", "signal_name"], ["timestamp", "seq"], ["value"],
                           truncate_micros("timestamp", CHANGE_SLICE_MICROS))
    prev = F.col("prev.value")
    changed = F.col("prev").isNull() | ~prev.eqNullSafe(F.col("value"))
    return paired.where(changed).select("bus_id", "message_name", "signal_name", "timestamp", "seq",
                                        prev.alias("previous_value"), "value")


def sensor_rows(frames: DataFrame, dictionary: Dictionary, key: str = "frame", newest: int | None = None) -> DataFrame:
    """Rows of the sensor table: one per key (see ``SENSOR_KEYS``), highest seq wins.

    With the default key, frames are reduced to their key winners before
    decoding, so each stored row is decoded once; the message key needs the
    message name first, so there frames are decoded and then reduced. With
    ``newest``, only that many of the newest rows are decoded and returned.
    """
    keyed = frames.where(F.col("bus_id").isNotNull() & F.col("can_id").isNotNull()) \
        .select("bus_id", "timestamp", "can_id", "seq", "dlc", "data")
    columns = ["bus_id", "timestamp", hex8(F.col("can_id")).alias("can_id"), "dlc",
               F.upper(F.hex("data")).alias("data"), "message_name", "value", "decode_status", "seq"]
    if key == "message":
        decoded = decode.with_signal_json(keyed, dictionary).select(*columns)
        rows = latest_by_key(decoded, SENSOR_KEYS[key], ["seq"])
        return newest_sensor_rows(rows, newest) if newest else rows
    winners = latest_by_key(keyed, ["bus_id", "timestamp", "can_id"] if key == "frame" else SENSOR_KEYS[key], ["seq"])
    if newest:
        winners = winners.orderBy(F.col("timestamp").desc(), hex8(F.col("can_id"))).limit(newest)
    return decode.with_signal_json(winners, dictionary).select(*columns)


def sensor_table(spark: SparkSession, path: str, key: str = "frame") -> KeyedTable:
    return KeyedTable(spark, path, SENSOR_KEYS[key], ["seq"], [*SENSOR_COLUMNS, "seq"])


def newest_sensor_rows(table: DataFrame, n: int | None = None) -> DataFrame:
    ordered = table.orderBy(F.col("timestamp").desc(), F.col("can_id").asc())
    return ordered.limit(n) if n else ordered


# ---- registered queries ----

def j1939_fields_query(spark: SparkSession, root: str) -> DataFrame:
    return j1939_fields(frames_of(spark, root))


def signal_values_query(spark: SparkSession, root: str) -> DataFrame:
    values = decode.signal_values(frames_of(spark, root), base_dictionary(spark, root))
    return values.select(*decode.LONG_COLUMNS)


def signal_map_query(spark: SparkSession, root: str) -> DataFrame:
    return decode.signal_map(frames_of(spark, root), base_dictionary(spark, root))


def signal_json_query(spark: SparkSession, root: str) -> DataFrame:
    return decode.signal_json(frames_of(spark, root), base_dictionary(spark, root))


def signals_wide_query(spark: SparkSession, root: str, message_name: str = "MOTION") -> DataFrame:
    """One column per signal of ``message_name``; names come from the dictionary."""
    signals = read_table(spark, root, "can_signals")
    messages = read_table(spark, root, "can_messages")
    names = [r.signal_name for r in (
        signals.join(messages.where(F.col("message_name") == F.lit(message_name)), "frame_id", "left_semi")
        .groupBy("signal_name").agg(F.min("start_bit").alias("s")).orderBy("s", "signal_name").collect())]
    return decode.signals_wide(frames_of(spark, root), base_dictionary(spark, root), message_name, names)


def message_names_query(spark: SparkSession, root: str) -> DataFrame:
    messages, rows = messages_of(spark, root)
    return lookup.message_names(frames_of(spark, root), messages, rows=rows)


def message_names_fallback_query(spark: SparkSession, root: str) -> DataFrame:
    messages, rows = messages_of(spark, root)
    return lookup.message_names_fallback(frames_of(spark, root), messages, rows=rows)


def known_frames_query(spark: SparkSession, root: str) -> DataFrame:
    messages, rows = messages_of(spark, root)
    return lookup.known_frames(frames_of(spark, root), messages, rows=rows)


def seen_messages_query(spark: SparkSession, root: str) -> DataFrame:
    return lookup.seen_messages(read_table(spark, root, "can_messages"), frames_of(spark, root))


def unseen_messages_query(spark: SparkSession, root: str) -> DataFrame:
    return lookup.unseen_messages(read_table(spark, root, "can_messages"), frames_of(spark, root))


def dictionary_coverage_query(spark: SparkSession, root: str) -> DataFrame:
    return lookup.dictionary_coverage(read_table(spark, root, "can_messages"), frames_of(spark, root))


def unknown_frame_ids_query(spark: SparkSession, root: str) -> DataFrame:
    messages, rows = messages_of(spark, root)
    return lookup.unknown_frame_ids(frames_of(spark, root), messages, rows=rows)


def signal_names_query(spark: SparkSession, root: str) -> DataFrame:
    return signal_names(decode.signal_values(frames_of(spark, root), base_dictionary(spark, root)))


def signal_daily_summary_query(spark: SparkSession, root: str) -> DataFrame:
    return signal_daily_summary(frames_of(spark, root), base_dictionary(spark, root))


def out_of_range_signals_query(spark: SparkSession, root: str) -> DataFrame:
    return out_of_range_signals(frames_of(spark, root), base_dictionary(spark, root))


def signal_quantiles_approx_query(spark: SparkSession, root: str) -> DataFrame:
    return signal_quantiles(frames_of(spark, root), base_dictionary(spark, root))


def signal_changes_query(spark: SparkSession, root: str) -> DataFrame:
    return signal_changes(frames_of(spark, root), base_dictionary(spark, root))


def can_sensor_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Upsert every frame into sensor_data_bus and return the stored table."""
    table = sensor_table(spark, f"{run_folder(spark, 'serving')}/sensor_data_bus")
    table.upsert(sensor_rows(frames_of(spark, root), base_dictionary(spark, root)))
    return table.read().select(*SENSOR_COLUMNS)


def sensors_all(spark: SparkSession, root: str) -> DataFrame:
    rows = sensor_rows(frames_of(spark, root), base_dictionary(spark, root)).select(*SENSOR_COLUMNS)
    return rows.orderBy("bus_id", F.col("timestamp").desc(), F.col("can_id").asc())


def sensors_recent(spark: SparkSession, root: str, bus_id: str = "EV-000000") -> DataFrame:
    frames = frames_of(spark, root).where(F.col("bus_id") == F.lit(bus_id))
    rows = sensor_rows(frames, base_dictionary(spark, root), newest=RECENT_ROWS).select(*SENSOR_COLUMNS)
    return newest_sensor_rows(rows)


def sensors_by_message(spark: SparkSession, root: str, bus_id: str = "EV-000000",
                       message_name: str = "MOTION") -> DataFrame:
    frames = frames_of(spark, root).where(F.col("bus_id") == F.lit(bus_id))
    rows = sensor_rows(frames, base_dictionary(spark, root)).where(F.col("message_name") == F.lit(message_name))
    return newest_sensor_rows(rows, RECENT_ROWS).select(
        "bus_id", "message_name", "value", "timestamp", "can_id", "dlc", "data")


# ---- reference SQL (DuckDB) ----
# Signals are decoded here bit by bit (one row per bit, weighted sum), a method
# independent of the word shifts the Spark plan uses.

KEY_SQL = "((can_id & 536870656) | 254)"

J1939_FIELDS_SQL = f"""
SELECT seq, can_id,
  ((can_id >> 26) & 7)::INT AS priority, ((can_id >> 25) & 1)::INT AS reserved,
  ((can_id >> 24) & 1)::INT AS data_page, ((can_id >> 16) & 255)::INT AS pf,
  ((can_id >> 8) & 255)::INT AS ps, (can_id & 255)::INT AS source_address,
  ((can_id >> 8) & 262143)::INT AS pgn,
  upper(lpad(to_hex(((can_id >> 8) & 65535)::BIGINT), 4, '0')) AS pgn_hex,
  {KEY_SQL} AS lookup_key
FROM can_frames WHERE can_id IS NOT NULL
"""

def signal_values_sql(frames: str = "can_frames") -> str:
    """Decoded signal rows of ``frames`` (a table name or parenthesised query)."""
    return f"""
WITH sig AS (
  SELECT * EXCLUDE (dup) FROM (
    SELECT *, row_number() OVER (PARTITION BY frame_id, signal_name ORDER BY start_bit) AS dup FROM can_signals)
  WHERE dup = 1
), fr AS (
  SELECT row_number() OVER () AS fid, seq, bus_id, "timestamp", can_id, data, {KEY_SQL} AS k
  FROM {frames} cf WHERE can_id IS NOT NULL AND data IS NOT NULL
), dec AS (
  SELECT fr.*, m.message_name FROM fr JOIN can_messages m ON fr.k = m.frame_id
  WHERE octet_length(fr.data) >= m.length
), fs AS (
  SELECT d.fid, d.seq, d.bus_id, d."timestamp", d.can_id, d.data, d.message_name,
         s.signal_name, s.start_bit, s.width, s.little_endian, s.signed, s.scale, s."offset",
         s.unit, s.labels, s.is_selector, s.selector_value
  FROM dec d JOIN sig s ON s.frame_id = d.k
), bit_rows AS (
  SELECT fs.*, unnest(range(width)) AS i FROM fs
), placed AS (
  SELECT *,
    CASE WHEN little_endian THEN start_bit + i ELSE (start_bit // 8) * 8 + 7 - (start_bit % 8) + i END AS pos,
    CASE WHEN little_endian THEN i ELSE width - 1 - i END AS weight
  FROM bit_rows
), bits AS (
  SELECT *,
    CASE WHEN pos // 8 < octet_length(data)
         THEN (('0x' || substr(hex(data), 2 * (pos // 8) + 1, 2))::INTEGER
               >> (CASE WHEN little_endian THEN pos % 8 ELSE 7 - pos % 8 END)) & 1
         ELSE 0 END AS b
  FROM placed
), unsigned_raw AS (
  SELECT fid, seq, bus_id, "timestamp", can_id, message_name, signal_name, width, signed, scale, "offset",
         unit, labels, is_selector, selector_value,
         sum(b::HUGEINT << weight) AS u
  FROM bits
  GROUP BY ALL
), vals AS (
  SELECT *, CASE WHEN signed AND u >= (1::HUGEINT << (width - 1)) THEN u - (1::HUGEINT << width) ELSE u END AS raw
  FROM unsigned_raw
), sel AS (
  SELECT fid, raw AS sel_raw FROM vals WHERE is_selector
)
SELECT v.seq, v.bus_id, v."timestamp", v.can_id, v.message_name, v.signal_name,
       CAST(v.raw AS DECIMAL(20,0)) AS raw,
       CAST(v.raw AS DOUBLE) * v.scale + v."offset" AS value,
       CASE WHEN v.raw BETWEEN -9223372036854775808 AND 9223372036854775807
            THEN map_extract_value(v.labels, CAST(v.raw AS BIGINT)) END AS label,
       v.unit
FROM vals v LEFT JOIN sel ON v.fid = sel.fid
WHERE v.selector_value IS NULL OR sel.sel_raw = v.selector_value
"""


SIGNAL_VALUES_SQL = signal_values_sql()

SIGNALS_WIDE_SQL = f"""
SELECT seq, bus_id, "timestamp",
  max(value) FILTER (WHERE signal_name = 'speed') AS speed,
  max(value) FILTER (WHERE signal_name = 'odometer') AS odometer,
  max(value) FILTER (WHERE signal_name = 'cabin_temp') AS cabin_temp,
  max(value) FILTER (WHERE signal_name = 'direction') AS direction
FROM (SELECT *, row_number() OVER () AS r FROM can_frames) f
JOIN can_messages m ON {KEY_SQL.replace('can_id', 'f.can_id')} = m.frame_id AND m.message_name = 'MOTION'
  AND f.data IS NOT NULL AND octet_length(f.data) >= m.length
LEFT JOIN (SELECT seq AS vseq, can_id AS vcan, "timestamp" AS vts, signal_name, value FROM ({SIGNAL_VALUES_SQL}) sv
           WHERE message_name = 'MOTION') v
  ON v.vseq = f.seq AND v.vcan = f.can_id AND v.vts = f."timestamp"
GROUP BY f.r, seq, bus_id, "timestamp"
"""

SIGNAL_NAMES_SQL = f"SELECT DISTINCT signal_name FROM ({SIGNAL_VALUES_SQL}) v"

_FRAMES_ONCE = "(SELECT DISTINCT ON (seq) * FROM can_frames WHERE bus_id IS NOT NULL)"

SIGNAL_DAILY_SUMMARY_SQL = f"""
SELECT bus_id, CAST(timezone('UTC', "timestamp") AS DATE) AS date, message_name, signal_name,
       count(*) AS samples, min(value) AS min_value, max(value) AS max_value, avg(value) AS avg_value
FROM ({signal_values_sql(_FRAMES_ONCE)}) v
GROUP BY ALL
"""

OUT_OF_RANGE_SIGNALS_SQL = f"""
WITH sig AS (SELECT DISTINCT ON (frame_id, signal_name) frame_id, signal_name, minimum, maximum FROM can_signals)
SELECT v.seq, v.bus_id, v."timestamp", v.message_name, v.signal_name, v.value, sig.minimum, sig.maximum
FROM ({SIGNAL_VALUES_SQL}) v
JOIN can_messages m ON m.message_name = v.message_name
JOIN sig ON sig.frame_id = m.frame_id AND sig.signal_name = v.signal_name
WHERE (sig.minimum IS NOT NULL AND round(v.value, 6) < sig.minimum)
   OR (sig.maximum IS NOT NULL AND round(v.value, 6) > sig.maximum)
"""

MESSAGE_NAMES_SQL = f"""
SELECT f.seq, f.can_id, {KEY_SQL.replace('can_id', 'f.can_id')} AS lookup_key, m.message_name
FROM can_frames f LEFT JOIN can_messages m ON m.frame_id = {KEY_SQL.replace('can_id', 'f.can_id')}
"""

MESSAGE_NAMES_FALLBACK_SQL = f"""
SELECT f.seq, f.can_id, coalesce(e.message_name, l.message_name) AS message_name,
  CASE WHEN e.message_name IS NOT NULL THEN 'exact' WHEN l.message_name IS NOT NULL THEN 'fallback' END AS matched_by
FROM can_frames f
LEFT JOIN can_messages e ON e.frame_id = {KEY_SQL.replace('can_id', 'f.can_id')}
LEFT JOIN can_messages l ON l.frame_id = ((f.can_id & 536805376) | 65278)
"""

KNOWN_FRAMES_SQL = f"""
SELECT * FROM can_frames WHERE {KEY_SQL} IN (SELECT frame_id FROM can_messages)
"""

SEEN_MESSAGES_SQL = f"""
SELECT frame_id, message_name, length FROM can_messages
WHERE frame_id IN (SELECT {KEY_SQL} FROM can_frames WHERE can_id IS NOT NULL)
"""

UNSEEN_MESSAGES_SQL = f"""
SELECT frame_id, message_name, length FROM can_messages
WHERE frame_id NOT IN (SELECT {KEY_SQL} FROM can_frames WHERE can_id IS NOT NULL)
"""

DICTIONARY_COVERAGE_SQL = f"""
SELECT (SELECT count(*) FROM ({SEEN_MESSAGES_SQL})) AS messages_seen,
       (SELECT count(*) FROM can_messages) AS messages_defined,
       (SELECT count(DISTINCT {KEY_SQL}) FROM can_frames WHERE can_id IS NOT NULL) AS distinct_keys
"""

UNKNOWN_FRAME_IDS_SQL = f"""
SELECT {KEY_SQL} AS lookup_key, count(*) AS frames, count(DISTINCT can_id) AS can_ids,
       count(DISTINCT bus_id) AS buses, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM can_frames
WHERE can_id IS NOT NULL AND {KEY_SQL} NOT IN (SELECT frame_id FROM can_messages)
GROUP BY 1
"""

SIGNAL_ARCHIVE_SQL = f"""
SELECT seq, bus_id, "timestamp", CAST(timezone('UTC', "timestamp") AS DATE) AS date, can_id, message_name,
       signal_name, raw, value, label, unit
FROM ({SIGNAL_VALUES_SQL}) v
"""

SIGNAL_CHANGES_SQL = f"""
SELECT bus_id, message_name, signal_name, "timestamp", seq, pv AS previous_value, value FROM (
  SELECT *, lag(value) OVER w AS pv, row_number() OVER w AS rn
  FROM ({signal_values_sql(_FRAMES_ONCE)}) v
  WINDOW w AS (PARTITION BY bus_id, message_name, signal_name ORDER BY "timestamp", seq))
WHERE rn = 1 OR pv IS DISTINCT FROM value
"""
