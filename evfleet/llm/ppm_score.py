"""Language-model scores by prediction with partial matching over bytes.

The model is a trie of byte contexts, up to ``ORDER`` bytes long, counted over
every training text. A byte is predicted by the longest context that has seen
it; each shorter step costs an escape, estimated from the number of distinct
successors, and leaves out the successors that the longer context already had.
At the bottom all remaining byte values are equally likely. Every text ends
with a symbol of its own (0xFF, which UTF-8 never uses), so the probabilities
of all texts sum to one.

The trie holds every context and successor of the corpus, however rare, as a
table. All that a probability needs stands under the last two bytes of its
context, apart from the counts of single bytes and pairs, so the table is dealt
out by these two bytes and each task builds its own part of the trie. Texts are
lower-cased (A-Z) first. NULL texts are scored as empty ones.

Beside the model stands a word-frequency baseline with exact corpus counts.
Byte grams that make up ``1 / GRAM_SHARE`` of the corpus or more, and words that
make up ``1 / WORD_SHARE``, are looked up from broadcast tables of bounded size,
all others by a shuffle join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evfleet.llm.folds import fold, read_table
from evfleet.llm.text_arrays import Words, words_of
from evfleet.llm.work import WorkTables
from evfleet.session import run_folder

ORDER = 4
GRAM_SHARE = 1 << 22
WORD_SHARE = 1 << 21
HELD_OUT_FOLDS = 10
END = 0xFF
#: Stands for the end of a text among the word hashes.
END_WORD = np.uint64(0x00E0D0F0A07E87)
_MERGE_AT = 1 << 20


def grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte and text end with the ``ORDER`` bytes before it, as one number; and where each text begins."""
    texts = len(offsets) - 1
    padded = np.full(len(data) + ORDER * (texts + 1), END, np.uint64)
    lengths = np.diff(offsets)
    text = np.repeat(np.arange(texts), lengths)
    padded[np.arange(len(data)) + ORDER * (text + 1)] = data
    codes = np.zeros(len(padded) - ORDER, np.uint64)
    for back in range(ORDER + 1):
        codes |= padded[ORDER - back:len(padded) - back] << np.uint64(8 * back)
    begins = offsets[:-1] + np.arange(texts)
    at = np.arange(len(data) + texts) + (ORDER - 1) * np.repeat(np.arange(texts), lengths + 1)
    return codes[at], begins


class Tally:
    """Sums counts by key, merging as they come so that memory follows the distinct keys."""

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.held = 0

    def add(self, keys: np.ndarray) -> None:
        found, counts = np.unique(keys, return_counts=True)
        self.parts.append((found, counts))
        self.held += len(found)
        if self.held > 2 * _MERGE_AT:
            self.merge()

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        if not self.parts:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        keys = np.concatenate([k for k, _ in self.parts])
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
        counts = np.concatenate([c for _, c in self.parts])[order]
        merged = (keys[starts], np.add.reduceat(counts, starts) if len(starts) else counts)
        self.parts, self.held = [merged], len(merged[0])
        return merged

    def full(self) -> bool:
        return self.held > _MERGE_AT


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words (kind 0) and byte grams (kind 1) in the texts of a task."""
    tallies = (Tally(), Tally())

    def out(kind: int) -> pa.RecordBatch:
        keys, counts = tallies[kind].merge()
        tallies[kind].parts, tallies[kind].held = [], 0
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(keys), kind, np.int8)), pa.array(keys.view(np.int64)), pa.array(counts)],
            ["kind", "key", "n"])

    for batch in batches:
        for words in words_of(batch["text"]):
            tallies[0].add(np.concatenate([words.hashes, np.full(words.texts, END_WORD)]))
            tallies[1].add(grams(words.data, words.offsets)[0])
            for kind in (0, 1):
                if tallies[kind].full():
                    yield out(kind)
    for kind in (0, 1):
        yield out(kind)


@dataclass
class Level:
    """Contexts of one length, their successors, and what a longer context takes from a shorter one."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray
    excluded: np.ndarray


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the keys in a sorted table, and whether they are there."""
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


@dataclass
class ByteModel:
    levels: list[Level] = field(default_factory=list)

    @classmethod
    def build(cls, tables: list[tuple[np.ndarray, np.ndarray]]) -> ByteModel:
        """From (grams, counts) of each order, from 0 up; a gram's shorter forms are in the tables below."""
        levels: list[Level] = []
        for order, (keys, counts) in enumerate(tables):
            by = np.argsort(keys)
            keys, counts = keys[by], counts[by].astype(np.float64)
            contexts, starts = np.unique(keys >> np.uint64(8), return_index=True)
            total = lambda x: np.add.reduceat(x, starts) if len(starts) else np.zeros(0)
            excluded = np.zeros(len(contexts))
            if order:
                at, _ = _find(levels[-1].grams, keys & np.uint64((1 << 8 * order) - 1))
                excluded = total(levels[-1].counts[at]) if len(keys) else excluded
            levels.append(Level(keys, counts, contexts, total(counts), total(np.ones(len(keys))), excluded))
        return cls(levels)

    def log10(self, codes: np.ndarray) -> np.ndarray:
        """The log10 probability of each gram's last byte after the bytes before it."""
        result = np.zeros(len(codes))
        left = np.arange(len(codes))
        gone_mass, gone_kinds = np.zeros(len(codes)), np.zeros(len(codes))
        for order in range(len(self.levels) - 1, -1, -1):
            level, keys = self.levels[order], codes[left] & np.uint64((1 << 8 * (order + 1)) - 1)
            context, known = _find(level.contexts, keys >> np.uint64(8))
            gram, seen = _find(level.grams, keys)
            if len(level.contexts):
                kinds = np.where(known, level.kinds[context] - gone_kinds[left], 0)
                room = np.where(known, level.totals[context] - gone_mass[left], 0) + kinds
                share = np.where(seen, level.counts[gram] if len(level.grams) else 0, kinds)
                result[left] += np.log10(np.where(room > 0, share, 1) / np.where(room > 0, room, 1))
                gone_mass[left] = np.where(known, level.excluded[context], 0)
                gone_kinds[left] = np.where(known, level.kinds[context], 0)
            left = left[~seen]
        result[left] -= np.log10(np.maximum(1, 256 - gone_kinds[left]))
        return result


def _summed(codes: np.ndarray, counts: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Grams cut to ``order`` bytes of context, with their counts."""
    keys, which = np.unique(codes & np.uint64((1 << 8 * (order + 1)) - 1), return_inverse=True)
    return keys, np.bincount(which, counts, len(keys))


@dataclass
class Corpus:
    """What training gathered: tables of all byte grams and words, and what is frequent among them.

    ``pairs`` counts all pairs of bytes. ``common_grams`` come with their log10
    probability, ``common_words`` with their count; both are sorted.
    """

    grams: DataFrame
    pairs: tuple[np.ndarray, np.ndarray]
    common_grams: tuple[np.ndarray, np.ndarray]
    words: DataFrame
    common_words: tuple[np.ndarray, np.ndarray]
    tokens: int
    distinct: int

    def log10(self, asked: DataFrame) -> DataFrame:
        """``key, value``: the log10 probability of each gram in the column ``key`` of ``asked``."""
        return _log10(self.grams.select("key", "n", F.lit(False).alias("asked")).union(
            asked.select("key", F.lit(0), F.lit(True))), self.pairs)


def _log10(grams: DataFrame, pairs: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``key, value`` for the rows of ``key, n, asked`` that are asked for; the others only count."""
    shared = grams.sparkSession.sparkContext.broadcast(pairs)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [tuple(np.asarray(batch[c]) if c != "asked" else batch[c].to_numpy(zero_copy_only=False)
                      for c in ("key", "n", "asked")) for batch in batches]
        if not held:
            return
        codes, counts, asked = (np.concatenate(x) for x in zip(*held, strict=True))
        codes, seen = codes.astype(np.uint64), counts > 0
        model = ByteModel.build([_summed(*shared.value, order) for order in (0, 1)] + [
            _summed(codes[seen], counts[seen], order) for order in range(2, ORDER + 1)])
        wanted = codes[asked]
        for start in range(0, len(wanted), _MERGE_AT):
            part = wanted[start:start + _MERGE_AT]
            yield pa.RecordBatch.from_arrays([pa.array(part.view(np.int64)), pa.array(model.log10(part))], ["key", "value"])

    return (grams.repartition(F.shiftright("key", 8).bitwiseAND(0xFFFF))
            .mapInArrow(solve, "key long, value double"))


def _sorted(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The keys and values of a table by ascending key."""
    keys = np.asarray(table[0]).astype(np.int64).view(np.uint64)
    by = np.argsort(keys)
    return keys[by], np.asarray(table[1])[by]


def train(documents: DataFrame) -> Corpus:
    """Count every text of ``documents``; the counts are kept as a table in the shared work folder."""
    path = f"{run_folder(documents.sparkSession, 'ppm_counts')}/counts"
    (documents.select(F.col("text").cast("string").alias("text"))
     .mapInArrow(_count, "kind byte, key long, n long")
     .groupBy("kind", "key").agg(F.sum("n").alias("n"))
     .write.parquet(path))
    counts = documents.sparkSession.read.parquet(path)
    words, codes = counts.where("kind = 0").select("key", "n"), counts.where("kind = 1").select("key", "n")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    pairs = _sorted(codes.groupBy(F.col("key").bitwiseAND(0xFFFF).alias("key")).agg(F.sum("n").alias("n")).toArrow())
    common = F.col("n") * GRAM_SHARE >= int(pairs[1].sum())
    return Corpus(codes, pairs, _sorted(_log10(codes.select("key", "n", common.alias("asked")), pairs).toArrow()),
                  words, _sorted(words.where(F.col("n") * WORD_SHARE >= tokens).toArrow()), tokens, distinct)


def score(documents: DataFrame, corpus: Corpus) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` for every row of ``documents``.

    ``score`` is the model's log10 probability of the text, ``base_score`` that of
    its words and end by their smoothed corpus frequencies, ``n_known`` how many
    of them the corpus has. Repeated ids are scored row by row.
    """
    shared = documents.sparkSession.sparkContext.broadcast((corpus.common_grams, corpus.common_words))
    smoothed = float(np.log10(corpus.tokens + 0.1 * (corpus.distinct + 1)))
    names = ["row", "kind", "key", "times", "whole"]

    def rows_of(words: Words, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        (common, logs), (frequent, counts) = shared.value
        rows = np.asarray(batch["row"].slice(words.first, words.texts))
        sizes = np.diff(words.bounds)
        text = np.repeat(np.arange(words.texts), sizes)
        at, known = _find(frequent, words.hashes)
        end_at, ended = _find(frequent, np.array([END_WORD]))
        base = np.bincount(text[known], np.log10(counts[at[known]] + 0.1) if known.any() else None, words.texts)
        base = base + np.log10((counts[end_at[0]] if ended[0] else 0) + 0.1) - (sizes + 1) * smoothed
        codes, begins = grams(words.data, words.offsets)
        distinct, which = np.unique(codes, return_inverse=True)
        place, often = _find(common, distinct)
        values = np.zeros(len(distinct))
        values[often] = logs[place[often]]
        whole = pa.StructArray.from_arrays(
            [batch["doc_id"].slice(words.first, words.texts), pa.array(sizes + 1),
             pa.array(np.bincount(text[known], minlength=words.texts) + int(ended[0])), pa.array(base),
             pa.array(np.add.reduceat(values[which], begins))],
            ["doc_id", "n_tokens", "n_known", "base", "score"])

        def out(kind: int, row: np.ndarray, key: np.ndarray, times: np.ndarray, whole: pa.Array) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(row), pa.array(np.full(len(row), kind, np.int8)), pa.array(key.view(np.int64)),
                 pa.array(times.astype(np.int64)), whole], names)

        # Whole rows join with nothing; their keys only spread them.
        yield out(2, rows, rows.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15), np.ones(len(rows)), whole)
        owner = rows[text[~known]]
        yield out(0, owner, words.hashes[~known], np.ones(len(owner)), pa.nulls(len(owner), whole.type))
        rare = np.flatnonzero(~often[which])
        found, times = np.unique((np.searchsorted(begins, rare, "right") - 1) * len(distinct) + which[rare],
                                 return_counts=True)
        yield out(1, rows[found // len(distinct)], distinct[found % len(distinct)], times, pa.nulls(len(found), whole.type))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch["text"]):
                yield from rows_of(words, batch)

    parts = WorkTables(documents.sparkSession, "ppm_score").keep(
        documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"),
                         F.col("text").cast("string").alias("text"))
        .mapInArrow(read, "row long, kind byte, key long, times long, whole struct<doc_id:long,n_tokens:long,"
                          "n_known:long,base:double,score:double>"))
    rare = corpus.log10(parts.where("kind = 1").select("key").distinct())
    values = (corpus.words.select(F.lit(0).cast("byte").alias("kind"), "key", F.col("n").cast("double").alias("value"))
              .union(rare.select(F.lit(1).cast("byte"), "key", "value")))
    seen = F.coalesce(F.col("value"), F.lit(0.0))
    is_word = F.col("kind") == 0
    return (
        parts.join(values, ["kind", "key"], "left")
        .groupBy("row").agg(
            F.max("whole.doc_id").alias("doc_id"), F.max("whole.n_tokens").alias("n_tokens"),
            (F.max("whole.n_known") + F.sum((is_word & (seen > 0)).cast("long"))).alias("n_known"),
            (F.max("whole.base") + F.sum(F.when(is_word, F.log10(seen + 0.1)).otherwise(0.0))).alias("base_score"),
            (F.max("whole.score") + F.sum(F.when(F.col("kind") == 1, seen * F.col("times")).otherwise(0.0))).alias("score"))
        .drop("row")
    )


def language_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a model of the nine tenths of ``documents`` that are not held out."""
    documents = read_table(spark, root, "documents")
    corpus = train(documents.where(fold("doc_id", HELD_OUT_FOLDS) != 0))
    return score(documents, corpus).select(
        "doc_id", (fold("doc_id", HELD_OUT_FOLDS) == 0).alias("held_out"), "n_tokens", "n_known",
        F.lit(corpus.tokens).cast("long").alias("train_tokens"), "base_score", "score")
