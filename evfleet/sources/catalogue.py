"""The parameter-group catalogue as a ``;``-separated text file (``PGN;Comment``).

Row order matters (the first exact entry and the last group entry win), and
a split CSV scan does not expose it, so the file is read whole (it is a small
dimension) and numbered with ``posexplode``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_pgn_catalogue_file(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """row_no (file order from 0, header excluded), pgn, comment."""
    text = spark.read.text(path, wholetext=True)
    lines = text.select(F.posexplode(F.split(F.regexp_replace("value", r"\r", ""), "\n")).alias("pos", "line"))
    lines = lines.where(F.trim("line") != F.lit(""))
    if header:
        lines = lines.where(F.col("pos") > 0)
    parts = F.split(F.col("line"), ";", 2)
    numbered = lines.select(F.col("pos"), F.trim(parts[0]).alias("pgn"), F.trim(F.element_at(parts, 2)).alias("comment"))
    # Re-number densely so row_no counts catalogue entries only.
    return numbered.select(
        (F.row_number().over(Window.orderBy("pos")) - 1).cast("int").alias("row_no"), "pgn", "comment")
