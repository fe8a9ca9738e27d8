"""A training mixture that takes each source up to its target number of words, dealt out to shards.

1. ``targets`` shares the wanted words among the sources by weight. No source is
   repeated more than ``MOST_REPEATS`` times; what it cannot take goes to the others.
2. A source's documents stand in a hashed order and are taken from its start, as often
   round as the target asks. Short documents after the last whole one fill up the rest.
3. The order is cut into equal blocks, ``SHARD_BLOCKS`` for each shard. ``deal_blocks``
   halves the shards again and again, and at each step draws how many blocks of every
   source go left: a multivariate hypergeometric draw, as if all blocks had been shuffled.
   Shards thus get equal numbers of blocks, and every block goes to one shard.
4. ``write_shards`` writes each shard in a hashed order of its own.

Words are runs of anything but blanks. Documents without words, with a NULL text
among them, are measured but never drawn. NULL is a source like any other, and so
is an empty name. Equal rows are drawn one by one. Long texts count whole; one that
is longer than a block belongs to the block in which it starts. An empty table gives
an empty mixture. Other columns are ignored, whatever their names.
Draws are hashes, so reruns agree. The plan has one row per source; everything else
stays spread over cells of each source. Built from DataFrame functions only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evfleet.llm.folds import read_table
from evfleet.llm.work import WorkTables

SHARDS = 40
SHARD_BLOCKS = 256
MOST_REPEATS = 2
#: A source's hashed order is summed up in this many parts, so no task holds a whole source.
CELLS = 1024
#: Documents that start within so many words behind a source's last whole document may fill its rest.
FILL_WORDS = 65_536
#: Draws look this many standard deviations to either side, beyond the precision of a double.
DEVIATIONS = 12

_WORD = r"[^\x20\x09-\x0D]+"


def _let(value: Column, use) -> Column:
    """Compute ``value`` once and use it several times."""
    return F.transform(F.array(value), use)[0]


def _row_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", F.col("text").cast("string"))


def measure(documents: DataFrame, seed: int = 0) -> DataFrame:
    """``doc_id, source, size, hash`` of every document."""
    words = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(_WORD)), F.lit(0))
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                            words.cast("long").alias("size"), _row_hash(seed).alias("hash"))


def cyclic_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """``sizes`` with a ``weight``: the given ones in turn, by source name, NULL last."""
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    given = F.array(*[F.lit(float(w)) for w in weights])
    return sizes.withColumn("weight", F.get(given, F.pmod(number, F.lit(len(weights)))))


def targets(sizes: DataFrame, share: float = 1.0, most_repeats: float = MOST_REPEATS) -> DataFrame:
    """``source, source_size, weight`` with the ``target`` of each source.

    All targets together are ``share`` times all sizes, or less where every source is at its limit.
    """
    limit = F.col("source_size") * F.lit(float(most_repeats))
    # Sources reach their limits in this order. The words left for each further one, by weight,
    # rise until the first that stays below its limit and fall after it.
    order = Window.orderBy(F.try_divide(limit, "weight").asc_nulls_last(), F.col("source").asc_nulls_last())
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(whole) * F.lit(float(share)) - F.coalesce(
        F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = F.try_divide(left, F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    return (sizes.withColumn("level", level).withColumn("level", F.max("level").over(whole))
            .withColumn("target", F.least(limit, F.col("weight") * F.coalesce("level", F.lit(0.0)))).drop("level"))


def _drawn(marked: Column, rest: Column, picks: Column, chance: Column) -> Column:
    """How many of ``marked`` among ``rest`` blocks are among ``picks`` drawn ones: a hypergeometric quantile."""
    part = marked / rest
    spread = F.sqrt(picks * part * (1 - part) * (rest - picks) / F.greatest(rest - 1, F.lit(1)))
    low = F.greatest(F.lit(0), picks + marked - rest, F.floor(picks * part - DEVIATIONS * (spread + 1))).cast("long")
    high = F.least(picks, marked, F.ceil(picks * part + DEVIATIONS * (spread + 1))).cast("long")

    def quantile(low: Column, high: Column) -> Column:
        # Each number's odds follow from those of the one before; the first has odds 1.
        step = lambda odds, k: odds * (marked - k) * (picks - k) / ((k + 1) * (rest - marked - picks + k + 1))
        start = F.struct(F.lit(1.0).alias("odds"), F.lit(0.0).alias("sum"), F.lit(0).cast("long").alias("below"))

        def walk(least: Column) -> Column:
            return F.aggregate(F.sequence(low, high), start, lambda at, k: F.struct(
                F.when(k < high, step(at["odds"], k)).otherwise(0.0).alias("odds"), (at["sum"] + at["odds"]).alias("sum"),
                (at["below"] + F.when(at["sum"] + at["odds"] < least, 1).otherwise(0)).alias("below")))

        return F.least(low + _let(chance * walk(F.lit(0.0))["sum"], lambda least: walk(least)["below"]), high)

    return F.when((picks == 0) | (marked == 0), F.lit(0)).when(picks == rest, marked).otherwise(
        _let(F.struct(low.alias("low"), high.alias("high")), lambda x: quantile(x["low"], x["high"]))).cast("long")


def deal_blocks(quotas: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``source, ends``: for each source with ``blocks``, where each shard's run of its blocks ends."""
    sources = quotas.agg(F.array_sort(F.collect_list(F.struct(F.col("source").isNull().alias("none"), "source", "blocks")))
                         .alias("sources"))
    nodes = sources.select("sources", F.lit(0).alias("first"), F.lit(shards).alias("n"),
                           F.transform("sources", lambda s: s["blocks"]).alias("blocks"),
                           F.aggregate("sources", F.lit(0).cast("long"), lambda a, s: a + s["blocks"]).alias("total"))
    before = lambda shard: F.floor(F.col("total") * shard / shards)
    for _ in range((shards - 1).bit_length()):
        middle = F.col("first") + F.floor(F.col("n") / 2).cast("int")
        here = before(F.col("first") + F.col("n")) - before(F.col("first"))
        start = F.struct((before(middle) - before(F.col("first"))).alias("picks"), here.alias("rest"),
                         F.array().cast("array<bigint>").alias("left"))

        def draw(at: Column, blocks: Column) -> Column:
            name = F.xxhash64(F.lit(seed), "first", "n", F.size(at["left"]))
            chance = (F.shiftrightunsigned(name, 12) + F.lit(0.5)) / F.lit(float(2**52))
            return _let(_drawn(blocks, at["rest"], at["picks"], chance), lambda k: F.struct(
                (at["picks"] - k).alias("picks"), (at["rest"] - blocks).alias("rest"),
                F.array_append(at["left"], k).alias("left")))

        halves = _let(F.aggregate("blocks", start, draw)["left"], lambda left: F.array(
            F.struct(F.col("first").alias("first"), (middle - F.col("first")).alias("n"), left.alias("blocks")),
            F.struct(middle.alias("first"), (F.col("first") + F.col("n") - middle).alias("n"),
                     F.zip_with("blocks", left, lambda a, b: a - b).alias("blocks"))))
        # A node of one shard has an empty left half.
        nodes = nodes.select("sources", "total", F.inline(halves)).where("n > 0")
    dealt = nodes.select(F.col("first").alias("shard"), F.inline(F.arrays_zip("sources", "blocks"))).select(
        "shard", F.col("sources.source").alias("source"), "blocks")
    ends = dealt.withColumn("end", F.sum("blocks").over(Window.partitionBy("source").orderBy("shard")))
    return ends.groupBy("source").agg(F.array_sort(F.collect_list(F.struct("shard", "end"))).alias("ends")) \
        .withColumn("ends", F.transform("ends", lambda e: e["end"]))


def _in_order(measured: DataFrame) -> DataFrame:
    """Every document with ``start``, the words of its source that stand before it in the hashed order."""
    rows = measured.withColumn("cell", F.pmod("hash", F.lit(CELLS)))
    cells = rows.groupBy("source", "cell").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select(F.col("source").alias("_source"), F.col("cell").alias("_cell"),
                         F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("source", "cell").orderBy("hash", "doc_id", "size") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.withColumn("start", F.sum("size").over(inside) - F.col("size"))
            .join(cells, F.col("source").eqNullSafe(F.col("_source")) & (F.col("cell") == F.col("_cell")))
            .withColumn("start", F.col("start") + F.col("_before")).drop("cell", "_source", "_cell", "_before"))


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    plan = plan.withColumnRenamed("source", "_source")
    return rows.join(plan, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")


def mix(documents: DataFrame, weigh, share: float = 1.0, most_repeats: float = MOST_REPEATS, shards: int = SHARDS,
        seed: int = 0) -> DataFrame:
    """Every document with its draws: ``doc_id, source, size, hash, source_size, target, draws``.

    ``weigh`` adds a ``weight`` to a table of ``source, source_size``. ``draws`` is a list with
    one ``(shard, place)`` for each time that the mixture takes the document; ``place`` is
    random and orders the rows of a shard.
    """
    tables = WorkTables(documents.sparkSession, "source_mixture")
    rows = tables.keep(_in_order(tables.keep(measure(documents, seed))))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = tables.keep(targets(weigh(sizes), share, most_repeats).select(
        "source", "source_size", "target", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).alias("rounds"),
        F.greatest(F.lit(1), F.ceil(F.sum("target").over(Window.partitionBy()) / (shards * SHARD_BLOCKS))).alias("block")))
    rest = F.col("target") - F.col("rounds") * F.col("source_size")
    whole = (F.col("start") + F.col("size")) <= rest

    # Documents behind the last whole one that still fit, taken in turn.
    near = _with_plan(rows, plan).where(
        (F.col("size") > 0) & (rest > 0) & ~whole & (F.col("start") < rest + FILL_WORDS)).withColumn("rest", rest)
    ended = _with_plan(rows, plan).where(whole & (F.col("size") > 0)).groupBy("source").agg(
        F.max(F.col("start") + F.col("size")).alias("end"))
    nearby = near.groupBy("source").agg(F.array_sort(F.collect_list(F.struct("start", "size"))).alias("near"),
                                        F.first("rest").alias("rest"))
    fits = F.aggregate("near", F.struct((F.col("rest") - F.coalesce("end", F.lit(0))).alias("room"),
                                        F.array().cast("array<bigint>").alias("fill")),
                       lambda at, d: F.when(d["size"] <= at["room"], F.struct(
                           (at["room"] - d["size"]).alias("room"), F.array_append(at["fill"], d["start"]).alias("fill")))
                       .otherwise(at))["fill"]
    fill = _with_plan(nearby, ended).select("source", fits.alias("fill"))
    dealt = deal_blocks(plan.select("source", F.ceil(F.col("target") / F.col("block")).alias("blocks")), shards, seed)
    plan = tables.keep(_with_plan(_with_plan(plan, fill), dealt))

    drawn = whole | F.coalesce(F.array_contains("fill", F.col("start")), F.lit(False))
    rounds = F.col("rounds").cast("int") + drawn.cast("int")

    def draw(k: Column) -> Column:
        word = F.least(F.col("start") + k * F.col("source_size"), F.ceil("target") - 1)
        block = F.floor(word / F.col("block"))
        return F.struct(F.size(F.filter("ends", lambda end: end <= block)).alias("shard"),
                        F.xxhash64("hash", k).alias("place"))

    draws = F.when((F.col("size") > 0) & (rounds > 0), F.transform(F.sequence(F.lit(0), rounds - 1), draw))
    return _with_plan(rows, plan).select(
        "doc_id", "source", "size", "hash", "source_size", "target",
        F.coalesce(draws, F.array().cast("array<struct<shard:int,place:bigint>>")).alias("draws"))


def write_shards(documents: DataFrame, mixed: DataFrame, path: str, seed: int = 0) -> None:
    """Write the drawn documents to ``path/shard=<n>``, each shard in its random order.

    ``mixed`` comes from ``mix`` with the same ``seed``; ``path`` must not exist yet. A shard is
    written by many tasks, whose files follow each other in the shard's order.
    """
    draws = mixed.where(F.size("draws") > 0).groupBy("hash").agg(F.flatten(F.collect_list("draws")).alias("draws"))
    texts = documents.withColumn("_hash", _row_hash(seed)).dropDuplicates(["_hash"])
    rows = texts.join(draws.withColumnRenamed("hash", "_hash"), "_hash").select(*documents.columns, F.inline("draws"))
    (rows.repartitionByRange("shard", "place").sortWithinPartitions("shard", "place").drop("place")
     .write.mode("errorifexists").partitionBy("shard").parquet(path))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """``documents`` mixed to half as many words again, with sources weighing 3, 1, 2 in turn."""
    mixed = mix(read_table(spark, root, "documents"), lambda sizes: cyclic_weights(sizes, (3, 1, 2)), share=1.5)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("draws")).alias("taken"),
                        "source", F.transform("draws", lambda d: d["shard"]).alias("shards"))
