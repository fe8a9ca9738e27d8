"""Dictionary jobs: parse add-on DBC files and layer them over the base
dictionary, a later layer replacing a whole message definition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evfleet.operators.dictionary import Dictionary, distinct_signals, fold_dictionary
from evfleet.sources.dictionary import dbc_messages, dbc_signals
from evfleet.sources.tables import read_table

MERGED_COLUMNS = ["frame_id", "message_name", "length", "signal_name", "start_bit", "width",
                  "little_endian", "signed", "scale", "offset", "source"]
FULL_SIGNAL_FIELDS = ["signal_name", "start_bit", "width", "little_endian", "signed", "scale", "offset",
                      "minimum", "maximum", "unit", "is_selector", "selector_value", "labels"]
BASE_SOURCE = "base"


def merge_dictionaries(messages: DataFrame, signals: DataFrame, dbc_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(messages, signals) of the layered dictionary, each with a ``source`` column.

    Layers rank as (0, '') for the base and (1, file_name) for each file, so the
    greatest rank is the latest layer; a message comes whole from the greatest
    layer that defines it.
    """
    base_rank = F.struct(F.lit(0).alias("tier"), F.lit("").alias("file"))
    file_rank = F.struct(F.lit(1).alias("tier"), F.col("file_name").alias("file"))
    layer_msgs = (
        messages.select("frame_id", "message_name", "length", base_rank.alias("layer"))
        .unionByName(dbc_messages(dbc_lines).select("frame_id", "message_name", "length", file_rank.alias("layer")))
    )
    winners = layer_msgs.groupBy("frame_id").agg(F.max_by(F.struct("message_name", "length", "layer"), "layer").alias("w")) \
        .select("frame_id", "w.message_name", "w.length", "w.layer")
    layer_sigs = (
        distinct_signals(signals).select("frame_id", *FULL_SIGNAL_FIELDS, base_rank.alias("layer"))
        .unionByName(dbc_signals(dbc_lines).select("frame_id", *FULL_SIGNAL_FIELDS, file_rank.alias("layer")))
        .dropDuplicates(["frame_id", "layer", "signal_name"])
    )
    source = F.when(F.col("layer.tier") == 0, F.lit(BASE_SOURCE)).otherwise(F.col("layer.file"))
    merged_signals = layer_sigs.join(winners.select("frame_id", "layer", "message_name", "length"),
                                     ["frame_id", "layer"]).withColumn("source", source)
    return winners.withColumn("source", source).drop("layer"), merged_signals.drop("layer")


def layered_dictionary(spark: SparkSession, root: str) -> tuple[DataFrame, Dictionary]:
    """The layered dictionary's messages with their ``source``, and all of it folded for decoding."""
    msgs, sigs = merge_dictionaries(read_table(spark, root, "can_messages"), read_table(spark, root, "can_signals"),
                                    read_table(spark, root, "dbc_lines"))
    return msgs, fold_dictionary(msgs, sigs.select("frame_id", *FULL_SIGNAL_FIELDS))


def read_signal_dictionary_query(spark: SparkSession, root: str) -> DataFrame:
    return dbc_signals(read_table(spark, root, "dbc_lines"))


def merge_dictionaries_query(spark: SparkSession, root: str) -> DataFrame:
    _, sigs = merge_dictionaries(read_table(spark, root, "can_messages"), read_table(spark, root, "can_signals"),
                                 read_table(spark, root, "dbc_lines"))
    return sigs.select(*MERGED_COLUMNS)


# ---- reference SQL (DuckDB) ----
# Lines are tied to their message with an as-of style lookup: the BO_ line
# with the greatest line number below the signal line in the same file.

_CLEAN = "(SELECT file_name, line_no, trim(regexp_replace(line, '\\r+$', '')) AS t FROM dbc_lines)"
_BO = "'^BO_\\s+(\\d+)\\s+([A-Za-z_][A-Za-z0-9_]*)\\s*:\\s*(\\d+)'"
_SG = ("'^SG_\\s+([A-Za-z_][A-Za-z0-9_]*)\\s*(M|m\\d+)?\\s*:\\s*(\\d+)\\|(\\d+)@([01])([+-])\\s*"
       "\\(\\s*([^,\\s]+)\\s*,\\s*([^)\\s]+)\\s*\\)\\s*\\[\\s*([^|\\s]*)\\s*\\|\\s*([^\\]\\s]*)\\s*\\]\\s*\"([^\"]*)\"'")
_VAL = "'^VAL_\\s+(\\d+)\\s+([A-Za-z_][A-Za-z0-9_]*)\\s+(.*);\\s*$'"

DBC_SIGNALS_SQL = f"""
WITH c AS {_CLEAN},
bo AS (SELECT file_name, line_no,
         CAST(regexp_extract(t, {_BO}, 1) AS BIGINT) & 536870911 AS frame_id,
         regexp_extract(t, {_BO}, 2) AS message_name,
         CAST(regexp_extract(t, {_BO}, 3) AS INT) AS length
       FROM c WHERE regexp_matches(t, {_BO})),
sg AS (SELECT file_name, line_no, regexp_extract(t, {_SG},
         ['name','mux','start','width','order','sign','scale','offset','mn','mx','unit']) AS g
       FROM c WHERE regexp_matches(t, {_SG})),
owned AS (SELECT sg.*, (SELECT max(bo.line_no) FROM bo WHERE bo.file_name = sg.file_name AND bo.line_no < sg.line_no) AS bo_line
          FROM sg),
val AS (SELECT file_name, CAST(regexp_extract(t, {_VAL}, 1) AS BIGINT) & 536870911 AS frame_id,
          regexp_extract(t, {_VAL}, 2) AS signal_name,
          map_from_entries(list_transform(
             regexp_extract_all(regexp_extract(t, {_VAL}, 3), '(-?\\d+)\\s+"([^"]*)"'),
             lambda p: struct_pack(k := CAST(regexp_extract(p, '^(-?\\d+)', 1) AS BIGINT),
                                   v := regexp_extract(p, '"([^"]*)"', 1)))) AS labels
        FROM c WHERE regexp_matches(t, {_VAL}))
SELECT o.file_name, bo.frame_id, bo.message_name, bo.length, o.g.name AS signal_name,
  CAST(o.g.start AS INT) AS start_bit, CAST(o.g.width AS INT) AS width,
  o.g.order = '1' AS little_endian, o.g.sign = '-' AS signed,
  TRY_CAST(o.g.scale AS DOUBLE) AS scale, TRY_CAST(o.g.offset AS DOUBLE) AS "offset",
  TRY_CAST(o.g.mn AS DOUBLE) AS minimum, TRY_CAST(o.g.mx AS DOUBLE) AS maximum, o.g.unit AS unit,
  o.g.mux = 'M' AS is_selector,
  CASE WHEN o.g.mux LIKE 'm%' THEN TRY_CAST(substr(o.g.mux, 2) AS INT) END AS selector_value,
  val.labels
FROM owned o JOIN bo ON bo.file_name = o.file_name AND bo.line_no = o.bo_line
LEFT JOIN val ON val.file_name = o.file_name AND val.frame_id = bo.frame_id AND val.signal_name = o.g.name
"""

MERGE_DICTIONARIES_SQL = f"""
WITH files AS (
  SELECT * FROM ({DBC_SIGNALS_SQL})
), file_msgs AS (
  SELECT file_name, CAST(regexp_extract(t, {_BO}, 1) AS BIGINT) & 536870911 AS frame_id,
         regexp_extract(t, {_BO}, 2) AS message_name, CAST(regexp_extract(t, {_BO}, 3) AS INT) AS length
  FROM {_CLEAN} WHERE regexp_matches(t, {_BO})
), layers AS (
  SELECT frame_id, message_name, length, 0 AS tier, '' AS file FROM can_messages
  UNION ALL SELECT frame_id, message_name, length, 1, file_name FROM file_msgs
), top AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY frame_id ORDER BY tier DESC, file DESC) AS r FROM layers)
  WHERE r = 1
), sigs AS (
  SELECT DISTINCT ON (frame_id, signal_name) frame_id, signal_name, start_bit, width, little_endian, signed,
         scale, "offset", 0 AS tier, '' AS file FROM can_signals
  UNION ALL
  SELECT DISTINCT ON (file_name, frame_id, signal_name) frame_id, signal_name, start_bit, width, little_endian, signed,
         scale, "offset", 1, file_name FROM files
)
SELECT s.frame_id, t.message_name, t.length, s.signal_name, s.start_bit, s.width, s.little_endian, s.signed,
       s.scale, s."offset", CASE WHEN t.tier = 0 THEN 'base' ELSE t.file END AS source
FROM sigs s JOIN top t ON t.frame_id = s.frame_id AND t.tier = s.tier AND t.file = s.file
"""

# The layered dictionary as tables of the base dictionary's names, for use in a WITH list.
LAYERED_TABLES_SQL = f"""
files AS (
  SELECT * FROM ({DBC_SIGNALS_SQL})
), can_messages AS (
  SELECT frame_id, unnest(arg_max(struct_pack(message_name, length, layer), layer)) FROM (
    SELECT frame_id, message_name, length, '' AS layer FROM main.can_messages
    UNION ALL SELECT CAST(regexp_extract(t, {_BO}, 1) AS BIGINT) & 536870911, regexp_extract(t, {_BO}, 2),
                     CAST(regexp_extract(t, {_BO}, 3) AS INT), file_name
    FROM {_CLEAN} WHERE regexp_matches(t, {_BO}))
  GROUP BY frame_id
), can_signals AS (
  SELECT s.* EXCLUDE (layer) FROM (
    SELECT {', '.join(f'"{c}"' for c in ['frame_id', *FULL_SIGNAL_FIELDS])}, '' AS layer FROM main.can_signals
    UNION ALL SELECT {', '.join(f'"{c}"' for c in ['frame_id', *FULL_SIGNAL_FIELDS])}, file_name FROM files) s
  JOIN can_messages m ON m.frame_id = s.frame_id AND m.layer = s.layer
)"""
