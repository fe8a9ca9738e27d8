"""Signal dictionaries in DBC text, parsed with DataFrame expressions.

Input is a line table ``file_name, line_no, line`` (see ``read_dbc_files``
for loading raw ``.dbc`` files). ``BO_`` lines open a message; each ``SG_``
line belongs to the latest message above it in the same file; ``VAL_`` lines
give value labels. Other lines (comments, attributes, the preamble's bare
keywords) define nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evfleet.functions.j1939 import dbc_frame_id

BO_PATTERN = r"^BO_\s+(\d+)\s+([A-Za-z_][A-Za-z0-9_]*)\s*:\s*(\d+)\s*(\S*)"
SG_PATTERN = (r"^SG_\s+([A-Za-z_][A-Za-z0-9_]*)\s*(M|m\d+)?\s*:\s*(\d+)\|(\d+)@([01])([+-])\s*"
              r"\(\s*([^,\s]+)\s*,\s*([^)\s]+)\s*\)\s*\[\s*([^|\s]*)\s*\|\s*([^\]\s]*)\s*\]\s*\"([^\"]*)\"")
VAL_PATTERN = r"^VAL_\s+(\d+)\s+([A-Za-z_][A-Za-z0-9_]*)\s+(.*);\s*$"
LABEL_PAIR = r"(-?\d+)\s+\"([^\"]*)\""

SIGNAL_COLUMNS = [
    "file_name", "frame_id", "message_name", "length", "signal_name", "start_bit", "width",
    "little_endian", "signed", "scale", "offset", "minimum", "maximum", "unit",
    "is_selector", "selector_value", "labels",
]


def read_dbc_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Raw ``.dbc`` files as ``file_name, line_no, line``.

    Dictionary files are small; each is read whole (``wholetext``) so its line
    numbers are exact, then split into lines on the executors.
    """
    files = spark.read.text(paths, wholetext=True).select(
        F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file_name"), F.col("value"))
    return files.select("file_name", F.posexplode(F.split("value", "\n")).alias("pos", "line")).select(
        "file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def _clean(lines: DataFrame) -> DataFrame:
    text = F.trim(F.regexp_replace(F.col("line"), r"\r+$", ""))
    return lines.select("file_name", "line_no", text.alias("text"))


def _num(text, pattern: str, group: int, dtype: str):
    return F.regexp_extract(text, pattern, group).try_cast(dtype)


def dbc_messages(lines: DataFrame) -> DataFrame:
    """file_name, line_no, frame_id, message_name, length for every BO_ line."""
    t = F.col("text")
    return _clean(lines).where(t.rlike(BO_PATTERN)).select(
        "file_name", "line_no",
        dbc_frame_id(_num(t, BO_PATTERN, 1, "bigint")).alias("frame_id"),
        F.regexp_extract(t, BO_PATTERN, 2).alias("message_name"),
        _num(t, BO_PATTERN, 3, "int").alias("length"),
    )


def dbc_labels(lines: DataFrame) -> DataFrame:
    """file_name, frame_id, signal_name, labels map<bigint,string> from VAL_ lines."""
    t = F.col("text")
    rest = F.regexp_extract(t, VAL_PATTERN, 3)
    keys = F.transform(F.regexp_extract_all(rest, F.lit(LABEL_PAIR), 1), lambda k: k.cast("bigint"))
    texts = F.regexp_extract_all(rest, F.lit(LABEL_PAIR), 2)
    return _clean(lines).where(t.rlike(VAL_PATTERN)).select(
        "file_name",
        dbc_frame_id(_num(t, VAL_PATTERN, 1, "bigint")).alias("frame_id"),
        F.regexp_extract(t, VAL_PATTERN, 2).alias("signal_name"),
        F.map_from_arrays(keys, texts).alias("labels"),
    )


def dbc_signals(lines: DataFrame) -> DataFrame:
    """One row per SG_ line, tied to the latest BO_ line above it in its file."""
    cleaned = _clean(lines)
    t = F.col("text")
    is_bo = t.rlike(BO_PATTERN)
    marked = cleaned.where(is_bo | t.rlike(SG_PATTERN)).select(
        "file_name", "line_no", "text",
        F.when(is_bo, F.struct(
            dbc_frame_id(_num(t, BO_PATTERN, 1, "bigint")).alias("frame_id"),
            F.regexp_extract(t, BO_PATTERN, 2).alias("message_name"),
            _num(t, BO_PATTERN, 3, "int").alias("length"))).alias("bo"),
    )
    # Records of one dictionary file: the file is a bounded dimension, read in line order.
    in_file = Window.partitionBy("file_name").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    owned = marked.withColumn("msg", F.last("bo", ignorenulls=True).over(in_file)).where(F.col("bo").isNull())
    mux = F.regexp_extract(t, SG_PATTERN, 2)
    signals = owned.where(F.col("msg").isNotNull()).select(
        "file_name",
        F.col("msg.frame_id").alias("frame_id"),
        F.col("msg.message_name").alias("message_name"),
        F.col("msg.length").alias("length"),
        F.regexp_extract(t, SG_PATTERN, 1).alias("signal_name"),
        _num(t, SG_PATTERN, 3, "int").alias("start_bit"),
        _num(t, SG_PATTERN, 4, "int").alias("width"),
        (F.regexp_extract(t, SG_PATTERN, 5) == F.lit("1")).alias("little_endian"),
        (F.regexp_extract(t, SG_PATTERN, 6) == F.lit("-")).alias("signed"),
        _num(t, SG_PATTERN, 7, "double").alias("scale"),
        _num(t, SG_PATTERN, 8, "double").alias("offset"),
        _num(t, SG_PATTERN, 9, "double").alias("minimum"),
        _num(t, SG_PATTERN, 10, "double").alias("maximum"),
        F.regexp_extract(t, SG_PATTERN, 11).alias("unit"),
        (mux == F.lit("M")).alias("is_selector"),
        F.when(mux.startswith("m"), F.substring(mux, 2, 10).try_cast("int")).alias("selector_value"),
    )
    labels = dbc_labels(lines)
    return signals.join(labels, ["file_name", "frame_id", "signal_name"], "left").select(*SIGNAL_COLUMNS)
