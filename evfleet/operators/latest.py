"""Last-write-wins per key, and top-n per group.

Both aggregate partially before the shuffle: ``max_by`` keeps one candidate
per key per map task, and the top-n window gets a map-side group limit
(``WindowGroupLimit``), so a hot key sends at most n rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` (last write wins).

    Rows with equal keys and equal order values must be identical (replays);
    NULL keys form their own group. Output keeps the input's column order.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    winner = F.max_by(F.struct(*[F.col(c) for c in rest]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*keys).agg(winner.alias("_row")).select(*keys, "_row.*").select(*df.columns)


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank_name: str | None = None) -> DataFrame:
    """The first ``n`` rows of each group in ``order``; optional 1-based rank column."""
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n)
    if rank_name:
        return ranked.withColumnRenamed("_rank", rank_name)
    return ranked.drop("_rank")
