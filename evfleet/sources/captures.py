"""CAN logger captures: CSV files of eight text columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CAPTURE_TEXT_COLUMNS = ["bus", "no", "time_abs", "state", "id_hex", "dlc", "data_hex", "ascii"]
CAPTURE_HEADERS = ["Bus", "No", "Time (abs)", "State", "ID (hex)", "DLC", "Data (hex)", "ASCII"]


def read_capture_files(spark: SparkSession, paths: list[str] | str, work: str) -> DataFrame:
    """Capture CSVs read together, as ``file_name, line_no`` and the text columns.

    The header is line 1 and left out; blank lines count and come as rows of NULLs. A file may be
    split over many tasks. ``work`` is a new folder for the numbered lines, see ``numbered_lines``.
    """
    lines = numbered_lines(spark, paths, work).where(F.col("line_no") > 1)
    fields = F.from_csv("value", ", ".join(f"{c} string" for c in CAPTURE_TEXT_COLUMNS), {"quote": '"', "escape": '"'})
    return lines.select("file_name", "line_no", fields.alias("fields")).select("file_name", "line_no", "fields.*")


def numbered_lines(spark: SparkSession, paths: list[str] | str, work: str) -> DataFrame:
    """``file_name, line_no, value`` of text files, numbered from 1 within each file.

    Each task numbers the lines of its splits as it reads them; the line counts of a file's
    earlier splits, one row for each split, then tell where a split starts. The lines are stored
    in ``work`` in between, so both steps see the same splits.
    """
    read = spark.read.text(paths).select(
        "value", F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("place"))
    read.write.mode("errorifexists").parquet(work)
    stored = spark.read.schema(read.schema).parquet(work)
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = stored.groupBy("file", "split").agg(F.count("place").alias("lines"), F.min("place").alias("first")).select(
        "file", "split", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return stored.join(splits, ["file", "split"]).select(
        "file_name", (F.col("place") + F.col("shift")).alias("line_no"), "value")


def write_capture_csv(lines: DataFrame, path: str) -> None:
    """Lines in the logger's eight-column layout, header included, every field quoted.

    ``path`` must not exist yet; nothing already there is replaced.
    """
    out = lines.select(*[F.col(c).alias(h) for c, h in zip(CAPTURE_TEXT_COLUMNS, CAPTURE_HEADERS)])
    out.write.mode("errorifexists").option("header", True).option("quoteAll", True).option("escape", '"') \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
