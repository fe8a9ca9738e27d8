"""Benchmark passages in documents, found despite small edits.

A test item counts as leaked when some stretch of a document is within an edit
distance of ``ERROR_RATE`` of the item's length. With a budget of k edits the
item is cut into k + 1 pieces: k edits cannot touch all of them, so at least one
piece stands unchanged in the document. One automaton finds the exact pieces of
all items in a single pass over each text; only around such hits is the distance
computed, by Myers' bit-parallel method.

Both sides are lower-cased and their white space is reduced to single blanks.
Items shorter than ``LEAST_CHARS`` after that are not searched for: they would
stand in ordinary text by chance. NULL texts and an empty benchmark give no
leaks; repeated rows are reported as often as they occur. Items are searched in
blocks of bounded size, each in a pass of its own over the documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evfleet.llm.folds import read_table

ERROR_RATE = 0.05
LEAST_CHARS = 20
#: Characters of benchmark text that one automaton holds.
BLOCK_CHARS = 500_000


def normal(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def closest(pattern: str, text: str, anchored: bool = False) -> tuple[int, int]:
    """The least edit distance of ``pattern`` to a stretch of ``text``, and where the first such stretch ends.

    With ``anchored``, the stretch must begin where the text does.
    """
    masks: dict[str, int] = defaultdict(int)
    for i, c in enumerate(pattern):
        masks[c] |= 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    rising, falling, score = full, 0, len(pattern)
    best = (score, 0)
    for end, c in enumerate(text, 1):
        equal = masks.get(c, 0)
        vertical = equal | falling
        horizontal = (((equal & rising) + rising) ^ rising) | equal
        up = falling | (full & ~(horizontal | rising))
        down = rising & horizontal
        score += bool(up & top) - bool(down & top)
        up = up << 1 | anchored
        down <<= 1
        rising = (down | ~(vertical | up)) & full
        falling = up & vertical & full
        if score < best[0]:
            best = (score, end)
    return best


class Items:
    """Test items with the automaton of their pieces."""

    def __init__(self, items: list[tuple[int, str]], rate: float) -> None:
        self.items = items
        self.budgets = [int(len(text) * rate) for _, text in items]
        pieces: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for i, (_, text) in enumerate(items):
            n = self.budgets[i] + 1
            cuts = [len(text) * k // n for k in range(n + 1)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                pieces[text[a:b]].append((i, a))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def found(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """(item id, edits, start, end) of the closest stretch for every item that the text leaks."""
        begins: dict[int, set[int]] = defaultdict(set)
        for last, (length, places) in self.automaton.iter(text):
            for item, offset in places:
                begins[item].add(last + 1 - length - offset)
        for item, places in begins.items():
            (name, pattern), budget = self.items[item], self.budgets[item]
            best, reach = None, -1
            for begin in sorted(places):
                if text.startswith(pattern, max(begin, 0)) and begin >= 0:
                    best = (0, begin, begin + len(pattern))
                    break
            else:
                for begin in sorted(places):
                    lo, hi = max(0, begin - budget), begin + len(pattern) + budget
                    if hi <= reach:
                        continue
                    # Hits on nearly the same diagonal share one window.
                    hi = max([hi, *(p + len(pattern) + budget for p in places if begin <= p <= begin + budget)])
                    reach = hi
                    edits, end = closest(pattern, text[lo:hi])
                    if edits <= budget and (best is None or edits < best[0]):
                        _, back = closest(pattern[::-1], text[lo:lo + end][::-1], anchored=True)
                        best = (edits, lo + end - back, lo + end)
            if best:
                yield (name, *best)


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of about ``BLOCK_CHARS`` characters, one block on the driver at a time."""
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string").alias("text")).where(
        "item_id IS NOT NULL AND text IS NOT NULL").distinct()
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    count = -(-size // BLOCK_CHARS)
    for block in range(count):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == block).collect()
        if kept := sorted({(r["item_id"], t) for r in rows if len(t := normal(r["text"])) >= LEAST_CHARS}):
            yield kept


def _over_blocks(documents: DataFrame, benchmark: DataFrame, rate: float, make: Callable) -> list[Callable]:
    context = documents.sparkSession.sparkContext
    return [make(context.broadcast(items), rate) for items in _blocks(benchmark)]


def _report(shared, rate: float) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = Items(shared.value, rate)
        for batch in batches:
            rows = [(doc, *hit) for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True)
                    for hit in items.found(normal(text.as_py()))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], pa.int64()) for k in range(5)],
                ["doc_id", "item_id", "edits", "start", "end"])

    return search


def _drop(shared, rate: float) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = Items(shared.value, rate)
        for batch in batches:
            clean = [next(items.found(normal(text.as_py())), None) is None for text in batch["text"]]
            yield batch.filter(pa.array(clean, pa.bool_()))

    return search


def leaks(documents: DataFrame, benchmark: DataFrame, rate: float = ERROR_RATE) -> DataFrame:
    """``doc_id, item_id, edits, start, end``: each item that a document holds, at its closest place.

    Places count characters of the lower-cased text with single blanks.
    """
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, item_id long, edits long, start long, end long"
    found = [documents.mapInArrow(search, schema) for search in _over_blocks(documents, benchmark, rate, _report)]
    return reduce(DataFrame.union, found) if found else documents.sparkSession.createDataFrame([], schema)


def without_leaks(documents: DataFrame, benchmark: DataFrame, rate: float = ERROR_RATE) -> DataFrame:
    """The documents that hold no test item, with all of their columns."""
    for search in _over_blocks(documents, benchmark, rate, _drop):
        documents = documents.mapInArrow(search, documents.schema)
    return documents


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every item of ``benchmark`` in every document of ``documents``."""
    return leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
