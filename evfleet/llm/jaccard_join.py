"""Near-duplicate documents: an exact Jaccard join of word shingles in metric space.

Two documents link when their sets of ``SHINGLE_WORDS``-word shingles have a
Jaccard similarity of 75 % or more, that is a distance of 1/4 or less.
The join divides the metric space around pivots and works region by region:

1. *Regions.* Unrelated documents all lie at distance 1 from each other, where
   pivots cannot tell them apart, so regions form around what documents share.
   In one global order of all shingles, two linked documents have m shingles in
   common among the first ``size - ceil(0.75 * size) + m`` of either. Documents
   that share fewer than m with any others leave. All that hold one shingle go
   to the region of one pivot, the least of them. A document in r regions stays
   in those where it has m / r of its shingles or more: two linked ones have as
   many in common in one region at least, so every link lies inside a region.
   The order puts shingles that many documents have last, by a table of
   frequencies over the corpus.
2. *Stars.* Every member's exact distance to its pivot is computed. Members
   within 1/4 link to it; others may link to a few landmarks of the region.
3. *Boundaries.* A member still open is compared with all others whose distance
   to the pivot differs from its own by 1/4 at most, since by the triangle
   inequality it cannot link to any other. Small regions do so at once. In large
   ones both sides are cut into blocks, so a task holds a bounded number of sets,
   and stops when its sets are connected.

Regions get their members as texts, which are about half as long as their sets.

Links found this way need not be all pairs, but connect the same documents.
Documents with equal sets count as one throughout, so exact copies cost
nothing beyond the first. Documents without words, or without an id, link with
nothing. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evfleet.llm.components import components
from evfleet.llm.folds import read_table
from evfleet.llm.text_arrays import mix, shingles, words_of
from evfleet.llm.work import WorkTables, freed_shuffles

SHINGLE_WORDS = 5
RADIUS = 0.25
#: The frequency table has 2**LOAD_BITS cells, dealt out in parts of 2**PART_BITS.
LOAD_BITS, PART_BITS = 20, 14
#: A document compares its first shingles with others' on this share of its set beyond the least number.
MORE_SHARE = 0.04
#: Ids of documents in regions are marked in a bitmap of 2**MARK_BITS bits (4 MB), in blocks of 2**15.
MARK_BITS = 25
#: Members of a region that one task compares with their pivot, and with each other; landmarks of a region.
STAR_MEMBERS, BLOCK_MEMBERS, LANDMARKS = 2000, 250, 8
#: Shingles are joined in this many parts, one after another, which bounds the disk that their shuffles hold at once.
PARTS = 8


def _sets(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Each text's place in the column and its sorted distinct shingle hashes."""
    for words in words_of(column):
        codes, bounds = shingles(words, SHINGLE_WORDS)
        for i in range(words.texts):
            yield words.first + i, np.unique(codes[bounds[i]:bounds[i + 1]])


def _set_id(found: np.ndarray) -> int:
    """A number for the whole set, signed as Spark's bigint."""
    total = np.array([found.sum(dtype=np.uint64) ^ np.uint64(len(found))])
    return int(mix(total + np.bitwise_xor.reduce(found) if len(found) else total).view(np.int64)[0])


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and id of every document's set; at the end, how often each cell's shingles occurred."""
    names = ["doc_id", "copy", "n_shingles", "node", "part", "loads"]
    loads = np.zeros(1 << LOAD_BITS, np.uint32)
    for batch in batches:
        sizes, nodes, seen = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64), []
        for i, found in _sets(batch["text"]):
            sizes[i], nodes[i] = len(found), _set_id(found)
            seen.append(found >> np.uint64(64 - LOAD_BITS))
            if len(seen) == 1000 or i == batch.num_rows - 1:
                loads += np.bincount(np.concatenate(seen).astype(np.int64), minlength=len(loads)).astype(np.uint32)
                seen = []
        none = pa.nulls(batch.num_rows)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["copy"], pa.array(sizes), pa.array(nodes), none.cast(pa.int32()), none.cast(pa.binary())], names)
    parts = loads.reshape(-1, 1 << PART_BITS)
    if loads.any():
        none = pa.nulls(len(parts), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [none, none, none, none, pa.array(range(len(parts)), pa.int32()), pa.array([x.tobytes() for x in parts])], names)


def _add_loads(part: str):
    def add(key: tuple, groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << PART_BITS, np.uint64)
        for batch in groups:
            for loads in batch["loads"]:
                one = np.frombuffer(loads.as_py(), np.uint32 if part == "few" else np.uint64)
                total += one
        yield pa.RecordBatch.from_arrays(
            [pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()])], ["part", "loads"])

    return add


def _frequencies(signed: DataFrame) -> np.ndarray:
    """Occurrences over all documents in each of the table's cells, on a logarithmic scale from 0 to 255."""
    parts = signed.where("part IS NOT NULL").select("part", "loads", (F.xxhash64("loads") % 64).alias("some"))
    few = parts.groupBy("part", "some").applyInArrow(_add_loads("few"), "part int, loads binary")
    rows = few.groupBy("part").applyInArrow(_add_loads("all"), "part int, loads binary").collect()
    loads = np.zeros((1 << (LOAD_BITS - PART_BITS), 1 << PART_BITS))
    for row in rows:
        loads[row["part"]] = np.frombuffer(row["loads"], np.uint64)
    return np.minimum(255, 8 * np.log2(1 + loads.ravel())).astype(np.uint8)


def _first_shingles(scale) -> object:
    """Rows (shingle, node) for the first shingles of each set, once per set in a task."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = scale.value
        for batch in batches:
            rows, seen = [], set()
            for _, found in _sets(batch["text"]):
                node = _set_id(found)
                if not len(found) or node in seen:
                    continue
                seen.add(node)
                rank = order[(found >> np.uint64(64 - LOAD_BITS)).astype(np.int64)].astype(np.uint64)
                rank = rank << np.uint64(56) | mix(found) >> np.uint64(8)
                k = len(found) - -(-3 * len(found) // 4) + max(1, int(MORE_SHARE * len(found)))
                rows.append((node, found[np.argpartition(rank, k - 1)[:k]]))
                if len(rows) == 2000:
                    yield _pairs(rows)
                    rows = []
            yield _pairs(rows)

    return emit


def _pairs(rows: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
    keys = np.concatenate([np.zeros(0, np.uint64), *[x for _, x in rows]])
    nodes = np.repeat(np.array([n for n, _ in rows], np.int64), [len(x) for _, x in rows])
    return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(nodes)], ["shingle", "node"])


def _common(one: np.ndarray, other: np.ndarray) -> int:
    """Elements that two sorted arrays without repeats share."""
    both = np.concatenate([one, other])
    both.sort(kind="stable")
    return int((both[1:] == both[:-1]).sum())


def _linked(size: int, other: int, common: int) -> bool:
    return 100 * common >= 75 * (size + other - common)


def _star_rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.float64(), pa.int64()))],
        ["pivot", "node", "distance", "link"])


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distance of each member to its region's pivot, and the set that it links to: the pivot or a landmark.

    A share of a region comes with the pivot (rank 0) and the landmarks (rank 1) ahead of other members.
    Of regions that come whole, the rows are all links that connect their members, and no others.
    """
    pivot, center, landmarks, members = 0, np.zeros(0, np.uint64), [], []

    def among_members() -> list[tuple]:
        seekers = [m[:3] for m in members if not m[3]] if len(members) > 1 else []
        return [(pivot, a, None, b) for a, b in connect(seekers, members)]

    for batch in batches:
        out = []
        columns = [batch[c].to_pylist() for c in ("pivot", "node", "rank", "own", "whole")]
        for i, found in _sets(batch["text"]):
            p, node, rank, own, whole = (c[i] for c in columns)
            if rank == 0:
                out += among_members()
                pivot, center, landmarks, members = p, found, [], []
                continue
            common = _common(center, found)
            distance = 1 - common / (len(center) + len(found) - common)
            link = p if _linked(len(center), len(found), common) else next(
                (n for n, x in landmarks if _linked(len(x), len(found), _common(x, found))), None)
            if rank == 1 and link is not None:
                landmarks.append((node, found))
            if whole:
                members.append((node, distance, found, link is not None))
            if own and not (whole and link is None):
                out.append((p, node, distance, link))
        yield _star_rows(out)
    yield _star_rows(among_members())


def connect(seekers: list[tuple[int, float, np.ndarray]],
            members: list[tuple[int, float, np.ndarray, bool]]) -> list[tuple[int, int]]:
    """Links that connect each seeker to all members it reaches, as pairs of nodes.

    Both come with their distance to one pivot, which rules out most pairs by
    the triangle inequality, and with their sorted sets. Members marked true are
    connected already; sets that are connected are not compared again.
    """
    found: list[tuple[int, int]] = []
    if not members:
        return found
    nodes = np.array([m[0] for m in members])
    distances, sizes = np.array([m[1] for m in members]), np.array([len(m[2]) for m in members])
    group = {m[0]: -1 if m[3] else k for k, m in enumerate(members)}
    group |= {s[0]: len(members) + k for k, s in enumerate(seekers) if s[0] not in group}
    labels = np.array([group[n] for n in nodes.tolist()])
    for node, distance, center in seekers:
        own = group[node]
        near = np.flatnonzero((labels != own) & (np.abs(distances - distance) <= RADIUS + 1e-9)
                              & (4 * sizes >= 3 * len(center)) & (4 * len(center) >= 3 * sizes))
        if not len(near):
            continue
        flat = np.concatenate([members[k][2] for k in near])
        starts = np.cumsum([0, *sizes[near]])
        at = np.minimum(np.searchsorted(center, flat), len(center) - 1)
        sums = np.concatenate([[0], np.cumsum(center[at] == flat)])
        common = sums[starts[1:]] - sums[starts[:-1]]
        for k in near[100 * common >= 75 * (len(center) + sizes[near] - common)]:
            if labels[k] != own:
                found.append((node, int(nodes[k])))
                old = labels[k]
                labels[labels == old] = own
                group = {n: own if g == old else g for n, g in group.items()}
    return found


def _join_block(key: tuple, groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seekers, members = [], []
    for batch in groups:
        columns = [batch[c].to_pylist() for c in ("node", "distance", "open", "seeks")]
        for i, found in _sets(batch["text"]):
            node, distance, is_open, seeks = (c[i] for c in columns)
            if seeks:
                seekers.append((node, distance, found))
            else:
                members.append((node, distance, found, not is_open))
    found = connect(seekers, members)
    yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in found], pa.int64()) for k in (0, 1)], ["a", "b"])


def _shared_shingles(rows: DataFrame) -> DataFrame:
    """``shingle, pivot``: the shingles that several sets have, and the least of these."""
    return (rows.groupBy("shingle").agg(F.min("node").alias("pivot"), F.max("node").alias("last"))
            .where("pivot <> last").drop("last"))


def _held_by_several(rows: DataFrame) -> DataFrame:
    return rows.join(_shared_shingles(rows), "shingle").select("shingle", "node")


def _least_common() -> Column:
    """How many of its first shingles a set of ``n_shingles`` shares with any that it links to, at least.

    The smaller of two linked sets has at least 3/4 of the larger one's size.
    """
    return F.greatest(F.lit(1), F.floor(0.75 * MORE_SHARE * F.col("n_shingles") - 1))


def _with_enough(rows: DataFrame, sizes: DataFrame) -> DataFrame:
    """The rows of sets that have as many shared shingles left as a link needs."""
    enough = rows.groupBy("node").agg(F.count("shingle").alias("held")).join(sizes, "node").where(F.col("held") >= _least_common())
    return rows.join(enough.select("node"), "node")


def _region_members(shared: DataFrame, sizes: DataFrame) -> DataFrame:
    """``pivot, node``: the members of each region but its pivot, from the shared ``shingle, node``.

    What two linked sets share is spread over the regions of either, so one region has its part or more.
    """
    held = shared.join(_shared_shingles(shared), "shingle").groupBy("node", "pivot").agg(F.count("shingle").alias("held"))
    regions = F.count("pivot").over(Window.partitionBy("node"))
    return (held.withColumn("regions", regions).join(sizes, "node")
            .where((F.col("held") * F.col("regions") >= _least_common()) & (F.col("node") != F.col("pivot")))
            .select("pivot", "node"))


def _marked(documents: DataFrame, chosen: DataFrame) -> DataFrame:
    """The documents whose id is in ``chosen``, and few others, without a shuffle of their texts."""
    mark = F.xxhash64("doc_id").bitwiseAND((1 << MARK_BITS) - 1)
    block, bit = F.shiftright(mark, 15).alias("block"), mark.bitwiseAND((1 << 15) - 1).alias("bit")
    maps = chosen.select(block, bit).repartition("block").groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits"))
    byte = F.conv(F.hex(F.substr("bits", (F.shiftright("bit", 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (documents.select("*", block, bit).join(F.broadcast(maps), "block")
            .where(F.getbit(byte, F.col("bit").bitwiseAND(7).cast("int")) == 1).drop("block", "bit", "bits"))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``documents``.

    ``component_id`` is the least id that a document reaches by links, its own
    included. Rows that repeat an id are taken as documents of their own.
    """
    return _groups(documents).drop("copy")


def _groups(documents: DataFrame) -> DataFrame:
    """The near duplicates with ``copy``, the hash of the row's text, which tells rows of one id apart."""
    spark = documents.sparkSession
    tables = WorkTables(spark, "near_duplicates")
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"))
    documents = documents.withColumn("copy", F.xxhash64("text"))
    signed = tables.keep(documents.mapInArrow(
        _sign, "doc_id long, copy long, n_shingles long, node long, part int, loads binary"))
    rows = signed.where("part IS NULL").select("doc_id", "copy", "n_shingles", "node")
    ids = rows.where("n_shingles > 0 AND doc_id IS NOT NULL")
    with freed_shuffles(spark):
        scale = spark.sparkContext.broadcast(_frequencies(signed))

    # Regions: all sets that have a shingle among their first ones, around the least of them.
    firsts = tables.keep(documents.where("doc_id IS NOT NULL").mapInArrow(
        _first_shingles(scale), "shingle long, node long"))
    sizes = ids.select("node", "n_shingles").distinct()
    parts = [firsts.where(F.pmod(F.xxhash64("shingle"), F.lit(PARTS)) == n) for n in range(PARTS)]
    shared = tables.keep(*map(_held_by_several, parts))
    tables.drop(firsts)
    for narrowed in (lambda rows: _held_by_several(_with_enough(rows, sizes)), lambda rows: _with_enough(rows, sizes)):
        before, shared = shared, tables.keep(narrowed(shared))
        tables.drop(before)
    members = tables.keep(_region_members(shared, sizes))
    tables.drop(shared)
    own = members.groupBy("pivot").agg(F.count("node").alias("size"))
    involved = members.select("node").union(own.select("pivot")).distinct()
    chosen = tables.keep(ids.join(involved, "node").groupBy("node").agg(F.min(F.struct("doc_id", "copy")).alias("row"))
                         .select("node", "row.*"))
    texts = tables.keep(_marked(documents, chosen).join(chosen, ["doc_id", "copy"])
                        .dropDuplicates(["doc_id", "copy"]).select("node", "text"))

    # Stars: a region's pivot and landmarks go ahead of each share of its members.
    shares = F.ceil(F.col("size") / STAR_MEMBERS).cast("int").alias("shares")
    whole = (F.col("size") <= BLOCK_MEMBERS).alias("whole")
    placed = members.join(own, "pivot").select(
        "pivot", "node", whole, shares, F.pmod(F.xxhash64("node"), shares).cast("int").alias("home"),
        F.when(F.pmod(F.xxhash64("pivot", "node"), F.ceil(F.col("size") / LANDMARKS)) == 0, 1).otherwise(2).alias("rank")
    ).union(own.select("pivot", "pivot", whole, shares, F.lit(0), F.lit(0)))
    everywhere = F.sequence(F.lit(0), F.col("shares") - 1)
    stars = tables.keep(
        placed.join(texts, "node")
        .withColumn("share", F.explode(F.when(F.col("rank") < 2, everywhere).otherwise(F.array("home"))))
        .select("pivot", "node", "share", "rank", (F.col("home") == F.col("share")).alias("own"), "whole", "text")
        .repartition("pivot", "share").sortWithinPartitions("pivot", "share", "rank", "node")
        .mapInArrow(_measure, "pivot long, node long, distance double, link long"))

    # Boundaries: open members of large regions seek among all whose distance allows a link.
    is_open = F.col("link").isNull()
    reach = (stars.groupBy("pivot").agg(
        F.min(F.when(is_open, F.col("distance"))).alias("low"), F.max(F.when(is_open, F.col("distance"))).alias("high"),
        F.ceil(F.count("node") / BLOCK_MEMBERS).cast("int").alias("blocks"),
        F.ceil(F.sum(is_open.cast("int")) / BLOCK_MEMBERS).cast("int").alias("open_blocks")).where("open_blocks > 0"))
    left = stars.join(reach, "pivot").where(
        F.col("distance").between(F.col("low") - RADIUS - 1e-9, F.col("high") + RADIUS + 1e-9)
    ).withColumn("open", is_open)
    block = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ("pivot", "node", "distance", "open")
    pairs = left.select(*columns, F.lit(False).alias("seeks"), block("blocks").alias("i"), every("open_blocks").alias("j")).union(
        left.where("open").select(*columns, F.lit(True), every("blocks"), block("open_blocks")))
    near = tables.keep(pairs.join(texts, "node").groupBy("pivot", "i", "j").applyInArrow(_join_block, "a long, b long"))
    tables.drop(texts)
    edges = stars.where("link IS NOT NULL").select(F.col("link").alias("a"), F.col("node").alias("b")).union(near)

    # Components of sets, named by the least id in them. Ids that repeat connect nothing.
    least = tables.keep(ids.groupBy("node").agg(F.min("doc_id").alias("least")))
    found = components(edges, tables).select(F.col("a").alias("node"), F.col("b").alias("top"))
    found = tables.keep(found.union(found.select(F.col("top").alias("node"), "top").distinct()))
    names = found.join(least, "node").groupBy("top").agg(F.min("least").alias("name"))
    labels = least.join(found.join(names, "top").select("node", "name"), "node", "left").select(
        "node", F.coalesce("name", "least").alias("label"))
    return rows.join(labels, "node", "left").select(
        "doc_id", "copy", "n_shingles",
        F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("label")).otherwise(F.col("doc_id"))
        .alias("component_id"))


def one_of_each(documents: DataFrame) -> DataFrame:
    """The documents without near duplicates: of each group, the one with the least id stays.

    All columns stay as they are. Rows that repeat both id and text are reduced to one.
    """
    groups = WorkTables(documents.sparkSession, "one_of_each").keep(_groups(documents))
    dropped = groups.where("doc_id <> component_id").select("doc_id", "copy").distinct()
    same = (documents["doc_id"] == dropped["doc_id"]) & (F.xxhash64(documents["text"].cast("string")) == dropped["copy"])
    left = documents.join(dropped, same, "left_anti")
    repeats = groups.groupBy("doc_id").count().where("count > 1")
    return left if repeats.isEmpty() else left.dropDuplicates(["doc_id", "text"])


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document in ``documents``."""
    return near_duplicates(read_table(spark, root, "documents"))
