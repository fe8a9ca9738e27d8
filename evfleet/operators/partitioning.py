"""Parallelism guard for CPU-heavy map-only work.

A scan of a few small files can yield fewer partitions than the cluster has
cores, and a map-only plan (payload decoding) then runs on one core. When the
input has fewer partitions than the session's default parallelism, rows are
spread round-robin first; a large input already split into many partitions is
left untouched, so at scale this adds no shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

_SHUFFLES = re.compile(r"\b(Join|Aggregate|Window|Sort|Distinct|Deduplicate|Repartition\w*)\b")


def spread(df: DataFrame) -> DataFrame:
    """``df`` over at least as many partitions as there are cores, where it comes straight from a scan.

    A shuffled input is left as it is: counting its partitions would run the shuffle.
    """
    if df.isStreaming or _SHUFFLES.search(df._jdf.queryExecution().analyzed().toString()):
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= target else df.repartition(target)
