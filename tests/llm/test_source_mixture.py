"""Targets against resharing step by step, draws against exact quotas, and shards read back."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from evfleet.llm import source_mixture

SCHEMA = "doc_id long, text string, source string, size string, start int, target int"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(6)
    text = lambda n: " ".join("word" for _ in range(n))
    rows = [(i, text(min(9000, int(rng.lognormvariate(5, 1.2)))), rng.choice(["a", "a", "a", "b", "c", "", None])) for i in range(800)]
    rows += [(0, *rows[0][1:]), (None, text(70), "b"), (900, None, "a"), (901, " \n", "lone"), (902, text(50_000), "c"), (903, text(3), "tiny")]
    return spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA)


def reshared(sizes, weights, total, repeats):
    """Share ``total`` by weight; give what is above a source's limit to the rest until none is."""
    target, free = {}, set(sizes)
    while free:
        left = total - sum(target.values())
        share = {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
        above = {s for s in free if share[s] > repeats * sizes[s]}
        if not above:
            return target | share
        target |= {s: repeats * sizes[s] for s in above}
        free -= above
    return target


def test_targets_equal_resharing_step_by_step(spark):
    rng = random.Random(1)
    for n, share in [(1, 1.5), (2, 0.3), (7, 1.5), (12, 1.9), (12, 3.0)]:
        sizes = {f"s{k}": rng.choice([0, 10, 500, 4000]) for k in range(n - 1)} | {None: 100}
        frame = spark.createDataFrame([(s, v) for s, v in sizes.items()], "source string, source_size long")
        weighted = source_mixture.cyclic_weights(frame, (3, 1, 2))
        got = {r["source"]: r["target"] for r in source_mixture.targets(weighted, share).collect()}
        names = sorted(s for s in sizes if s is not None) + [None]
        weights = {s: (3, 1, 2)[k % 3] for k, s in enumerate(names)}
        assert got == pytest.approx(reshared(sizes, weights, share * sum(sizes.values()), 2))


def test_mixture(spark, docs):
    weigh = lambda sizes: source_mixture.cyclic_weights(sizes, (3, 1, 2))
    mixed = source_mixture.mix(docs, weigh, share=1.5, shards=7)
    rows = mixed.collect()
    measured = docs.select("doc_id", "source", F.size(F.expr("filter(split(coalesce(text, ''), '\\\\s+'), w -> w <> '')")))
    assert Counter((r["doc_id"], r["source"], r["size"]) for r in rows) == Counter(tuple(r) for r in measured.collect())
    taken, target = defaultdict(int), {}
    for r in rows:
        assert len(r["draws"]) <= 2 and (r["size"] or not r["draws"])
        taken[r["source"]] += r["size"] * len(r["draws"])
        target[r["source"]] = r["target"]
    for source, words in target.items():
        assert words - 60 < taken[source] <= words + 1e-6
    assert sorted(map(str, rows)) == sorted(map(str, source_mixture.mix(docs, weigh, share=1.5, shards=7).collect()))
    assert source_mixture.mix(docs.limit(0), weigh).count() == 0


def test_blocks_are_dealt_as_if_shuffled(spark):
    quotas = {"a": 5000, "b": 0, None: 37, "c": 963}
    frame = spark.createDataFrame([(s, n) for s, n in quotas.items()], "source string, blocks long")
    left = []
    for seed in range(15):
        ends = {r["source"]: r["ends"] for r in source_mixture.deal_blocks(frame, 6, seed).collect()}
        shards = np.array([np.diff([0, *ends[s]]) for s in quotas])
        assert (shards >= 0).all() and shards.sum(axis=1).tolist() == list(quotas.values())
        assert shards.sum(axis=0).tolist() == [1000] * 6
        left.append(shards[3])
    # A shard's blocks of c: 1000 draws out of 6000 blocks, of which 963 are c's.
    deviation = np.sqrt(1000 * 963 / 6000 * 5037 / 6000 * 5000 / 5999)
    assert abs(np.mean(left) - 963 / 6) < 1e-9 and 0.75 < np.std(left) / deviation < 1.25


def test_written_shards_hold_the_drawn_documents(spark, docs, tmp_path):
    mixed = source_mixture.mix(docs, lambda s: s.withColumn("weight", F.lit(1.0)), share=1.2, shards=3)
    source_mixture.write_shards(docs, mixed, str(tmp_path / "shards"))
    stored = spark.read.parquet(str(tmp_path / "shards"))
    assert set(stored.columns) == {*docs.columns, "shard"}
    expected = Counter((r["doc_id"], d["shard"]) for r in mixed.collect() for d in r["draws"])
    assert Counter((r["doc_id"], r["shard"]) for r in stored.select("doc_id", "shard").collect()) == expected
