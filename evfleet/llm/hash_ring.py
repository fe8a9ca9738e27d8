"""Shards by consistent hashing with virtual nodes and bounded loads.

Every shard has ``VIRTUAL_NODES`` places on a ring, and a document belongs to
the first place clockwise of its id's hash. No shard takes more than its share
of the rows (plus ``slack``): documents that find their shard full go on
clockwise to the next one with room. With no slack the row counts of any two
shards differ by one at most; with some, a new shard moves few documents.

The ring is cut into ``CELLS`` cells. Spark sorts the documents along the ring and
counts them by cell; only these counts reach the driver, which deals out ranges
of rows, and the ranges come back as a small broadcast table. Repeated ids stay
neighbours on the ring but may be split between shards. NULL ids have a place
like any other; NULL texts have no bytes.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evfleet.llm.folds import read_table
from evfleet.llm.work import WorkTables

SHARDS = 40
VIRTUAL_NODES = 100
CELL_BITS = 14
CELLS = 1 << CELL_BITS
#: Bytes that a row takes beside its text.
ROW_BYTES = 16


def ring(shards: int, nodes: int = VIRTUAL_NODES) -> list[tuple[int, int]]:
    """(cell, shard) of all virtual nodes in ring order."""
    place = lambda s, v: int.from_bytes(hashlib.blake2b(f"{s}/{v}".encode(), digest_size=8).digest()) % CELLS
    return sorted((place(s, v), s) for s in range(shards) for v in range(nodes))


def deal(counts: dict[int, int], shards: int, slack: float = 0.0) -> dict[int, list[tuple[int, int, int]]]:
    """For each cell, (shard, rows, first slot) in the order in which the cell's rows are dealt out."""
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    if slack:
        room = [int(r * (1 + slack)) + 1 for r in room]
    nodes, used = ring(shards), [0] * shards
    starts = [cell for cell, _ in nodes]
    dealt: dict[int, list[tuple[int, int, int]]] = {}

    def give(cell: int, shard: int, rows: int) -> None:
        if rows:
            dealt.setdefault(cell, []).append((shard, rows, used[shard]))
            used[shard] += rows

    over = {}
    for cell in sorted(counts):
        at = bisect_left(starts, cell) % len(nodes)
        home = nodes[at][1]
        rows = min(counts[cell], room[home] - used[home])
        give(cell, home, rows)
        if counts[cell] > rows:
            over[cell] = (at, counts[cell] - rows)
    for cell, (at, rows) in over.items():
        while rows:
            at = (at + 1) % len(nodes)
            shard = nodes[at][1]
            some = min(rows, room[shard] - used[shard])
            give(cell, shard, some)
            rows -= some
    return dealt


def place(documents: DataFrame, shards: int = SHARDS, slack: float = 0.0) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row; slots count from 0 in each shard."""
    spark = documents.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    keys = ["position", "size", "text_crc32", "arrival"]
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64("doc_id").alias("position"),
        F.monotonically_increasing_id().alias("arrival"))
    # The id's upper bits number the sorted partitions, its lower 33 bits the rows in each.
    number = F.monotonically_increasing_id()
    placed = WorkTables(spark, "hash_ring").keep(
        rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
        .select("doc_id", "size", "text_crc32", number.alias("number"),
                (F.shiftrightunsigned("position", 64 - CELL_BITS)).cast("int").alias("cell"))
        .select("doc_id", "size", "text_crc32", "cell", F.shiftright("number", 33).cast("int").alias("part"),
                F.col("number").bitwiseAND(2**33 - 1).alias("place")))
    runs = sorted(placed.groupBy("cell", "part").agg(F.count("place").alias("n"), F.min("place").alias("first")).collect())
    counts: dict[int, int] = {}
    for run in runs:
        counts[run["cell"]] = counts.get(run["cell"], 0) + run["n"]
    ranges, queues = [], deal(counts, shards, slack)
    for cell, part, n, first in runs:
        while n:
            shard, rows, slot = queues[cell][0]
            some = min(n, rows)
            ranges.append((cell, part, first, first + some, shard, slot - first))
            n, first = n - some, first + some
            queues[cell][0] = (shard, rows - some, slot + some)
            if some == rows:
                queues[cell].pop(0)
    table = spark.createDataFrame(ranges, "cell int, part int, low long, high long, shard int, shift long")
    return (placed.join(F.broadcast(table), ["cell", "part"])
            .where((F.col("place") >= F.col("low")) & (F.col("place") < F.col("high")))
            .select("doc_id", "size", "text_crc32", "shard", (F.col("place") + F.col("shift")).alias("slot")))


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` in 40 shards whose row counts are equal, or one apart."""
    return place(read_table(spark, root, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
