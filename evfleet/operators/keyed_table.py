"""Keyed serving tables on Parquet, merge-on-read.

An upsert appends its rows as one batch folder (``upsert_batch=<id>``); a read
merges all batches with last-write-wins per key. Each upsert therefore costs
O(batch), not O(table), like the log-structured store it stands in for.
``compact`` folds the live batches into one, sorted by key, so reads stay proportional
to the table, not to its history, and reads of one key skip the rest. Batch ids sort in write order (``t<millis>…`` by default, ``b<n>`` for
numbered micro-batches); on equal ``order`` values the later batch wins.
Writing a batch id that already exists overwrites that folder, so a replayed
micro-batch is idempotent, and rewriting the same rows changes nothing on
read because equal keys collapse to one row.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evfleet.operators.latest import latest_by_key

BATCH_COLUMN = "upsert_batch"
COMPACTIONS = "_compactions"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def _children(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


class KeyedTable:
    """A table with a primary key; the row with the greatest ``order`` wins."""

    store_null_keys = False

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[str],
                 columns: Sequence[str], partition_by: Sequence[str] = ()):
        """``partition_by`` names key columns whose values get folders of their own, so reads of few values skip the rest."""
        self.partition_by = list(partition_by)
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.order = list(order)
        self.columns = list(columns)

    def upsert(self, df: DataFrame, batch_id: str | int | None = None) -> str:
        """Append ``df`` as one batch (rows with a NULL key are dropped unless the table
        stores them). Returns the batch id."""
        # A fresh id never replaces anything; a numbered micro-batch replaces only
        # its own earlier attempt, which keeps replays after a restart idempotent.
        mode = "overwrite"
        if batch_id is None:
            batch_id = f"t{int(time.time() * 1000):015d}{uuid.uuid4().hex[:8]}"
            mode = "errorifexists"
        elif isinstance(batch_id, int):
            batch_id = f"b{batch_id:015d}"
        rows = df.select(*self.columns)
        if not self.store_null_keys:
            for k in self.keys:
                rows = rows.where(F.col(k).isNotNull())
        # Within one batch the key is already reduced, so reads merge fewer rows.
        self._write(self._reduce(rows), str(batch_id), mode)
        return str(batch_id)

    def _write(self, rows: DataFrame, batch: str, mode: str, by_key: bool = False) -> None:
        """Write one batch; ``by_key`` sorts it over all files, with a Bloom filter on the first key in each.

        A read of one key's rows then skips nearly all row groups.
        """
        inner = [k for k in self.keys if k not in self.partition_by]
        if by_key:
            order = [*self.partition_by, *inner]
            rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
        elif self.partition_by:
            rows = rows.hint("rebalance", *self.partition_by)
        writer = rows.write.mode(mode).partitionBy(*self.partition_by)
        if by_key:
            writer = writer.option(f"parquet.bloom.filter.enabled#{inner[0]}", "true")
        writer.parquet(f"{self.path}/{BATCH_COLUMN}={batch}")

    def _reduce(self, rows: DataFrame) -> DataFrame:
        """One row per key among ``rows`` (a batch, or all live batches tagged with their id)."""
        order = [*self.order, BATCH_COLUMN] if BATCH_COLUMN in rows.columns else self.order
        return latest_by_key(rows, self.keys, order)

    def _live_batches(self, before: int | None = None) -> list[str]:
        """Batch ids a read must merge: from the latest completed compaction onward."""
        prefix = f"{BATCH_COLUMN}="
        batches = sorted(n[len(prefix):] for n in _children(self.spark, self.path) if n.startswith(prefix))
        marks = sorted(_children(self.spark, f"{self.path}/{COMPACTIONS}"))
        # A merged batch without its marker is unfinished, and repeats rows of the batches it covers.
        batches = [b for b in batches if b in marks or not re.search(r"c[0-9a-f]{8}$", b)]
        if marks:
            batches = [b for b in batches if b >= marks[-1]]
        return [b for b in batches if before is None or b < f"b{before:015d}"]

    def read(self, before: int | None = None, default: DataFrame | None = None) -> DataFrame:
        """Current content, one row per key; with ``before``, that before this numbered micro-batch.

        Where nothing is stored yet, the result is empty and has the columns of ``default``.
        """
        batches = self._live_batches(before)
        if not batches:
            if default is None:
                raise FileNotFoundError(self.path)
            return default.select(*self.columns).limit(0)
        paths = [f"{self.path}/{BATCH_COLUMN}={b}" for b in batches]
        stored = self.spark.read.option("basePath", self.path).parquet(*paths) \
            .select(*self.columns, F.col(BATCH_COLUMN).cast("string"))
        # Equal order values are settled by the later batch: a rerun replaces.
        return self._reduce(stored).select(*self.columns)

    def compact(self, before: int | None = None) -> str:
        """Fold all live batches, or those before a numbered one, into one; later reads skip the batches it covers.

        The merged rows are written as batch ``<newest>c<token>``, which sorts
        after every covered batch and before any later one; a marker under
        ``_compactions/`` is written only once that batch is complete, so an
        interrupted compaction leaves at most rows that merge away. Covered
        batches are left in place (nothing is deleted). Returns the new id.
        """
        batches = self._live_batches(before)
        merged = self.read(before)
        compacted = f"{batches[-1]}c{uuid.uuid4().hex[:8]}"
        self._write(merged, compacted, "errorifexists", by_key=True)
        fs, marker = _fs(self.spark, f"{self.path}/{COMPACTIONS}/{compacted}")
        fs.create(marker, False).close()
        return compacted


class AdditiveTable(KeyedTable):
    """A table of partial sums per key: batches add up on read.

    Suited to aggregates kept current from a stream (counts, sums) where late
    rows must still count: each micro-batch appends its partial sums, a read
    sums them per key, and ``compact`` folds them like a keyed table's batches.
    A NULL key is a group of its own.
    """

    store_null_keys = True

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str]):
        super().__init__(spark, path, keys, [], [*keys, *values])
        self.values = list(values)

    def _reduce(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*[F.sum(v).alias(v) for v in self.values])
