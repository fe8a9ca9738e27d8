"""What each document filter removes, alone and behind others, for every order of the filters.

A document's failures are one bit mask. ``cells`` counts documents by mask, so after one
pass over the texts a part of the corpus is at most 2**n numbers. ``survivors`` then visits
all sets of filters in Gray-code order, which switches one filter at a time: each cell
counts its active failures, and only cells that turn to or from zero change what is left.
Any order's steps are differences between two of these states.

Texts count whole, however long; NULL counts as empty. Words are runs of anything but
blanks. A document repeats another if one with a smaller ``doc_id`` has the same text;
rows equal in both id and text don't repeat each other, and NULL ids count as larger than
all others. Repeated labels of a document count as good, or toxic, if any one says so. A
NULL part counts as the empty one. An empty table gives no rows. Other columns are
ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evfleet.llm.folds import read_table
from evfleet.llm.work import WorkTables

LEAST_WORDS = 100
LEAST_DISTINCT_PERCENT = 80
MOST_CAPITALS_PERCENT = 10
#: Stands for a NULL id in comparisons.
_LAST_ID = 2**63 - 1

MEASURES = ["documents", "good", "toxic"]
REPORT_SCHEMA = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
                 "unique_fails long, good_lost long, toxic_lost long, shapley long")


def text_failures() -> dict[str, Column]:
    """The filters on ``words`` and ``text`` by letter; true where a document fails."""
    text, n_words = F.col("text"), F.size("words")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": n_words < LEAST_WORDS,
        "B": 100 * F.size(F.array_distinct("words")) < LEAST_DISTINCT_PERCENT * n_words,
        "C": 100 * capitals > MOST_CAPITALS_PERCENT * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def cells(documents: DataFrame, labels: DataFrame, failures: Mapping[str, Column], part: str) -> DataFrame:
    """``part, mask, documents, good, toxic``: documents by what they fail.

    The last bit after those of ``failures`` marks texts that repeat an earlier document's.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    mask = F.lit(0)
    for bit, fails in enumerate(failures.values()):
        mask = mask + F.when(fails, 1 << bit).otherwise(0)
    rows = WorkTables(documents.sparkSession, "filter_audit").keep(
        documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST_ID)).alias("doc_id"), text.alias("text"),
                         F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"))
        .withColumn("words", F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != ""))
        .select("doc_id", "part", F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest"), mask.alias("mask")))
    # The first document of each text meets its own row again, so a common text makes no hot key.
    firsts = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    judged = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    repeats = F.when(F.col("first").isNull(), 1 << len(failures)).otherwise(0)
    return (rows.join(firsts, ["doc_id", "digest"], "left").join(judged, "doc_id", "left")
            .groupBy("part", (F.col("mask") + repeats).alias("mask"))
            .agg(F.count(F.lit(1)).alias("documents"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
                 F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))


def survivors(masks: Sequence[int], counts: np.ndarray, filters: int) -> np.ndarray:
    """What is left of the cells' ``counts`` (cells x measures) under each set of filters, a bit mask."""
    failing = [0] * len(masks)
    left, on = counts.sum(axis=0), 0
    states = np.zeros((1 << filters, counts.shape[1]), dtype=np.int64)
    states[0] = left
    for step in range(1, 1 << filters):
        switched = step & -step
        on ^= switched
        change = 1 if on & switched else -1
        for cell, mask in enumerate(masks):
            if mask & switched:
                before, failing[cell] = failing[cell], failing[cell] + change
                if not before or not failing[cell]:
                    left = left - change * counts[cell]
        states[on] = left
    return states


def report(table: DataFrame, letters: str) -> DataFrame:
    """For each part, every order of the filters and each of its steps: what it keeps, removes and loses.

    ``redundant`` documents fail a step's filter but were gone before; ``unique_fails`` fail it alone.
    ``shapley`` sums what the filter removes over all orders.
    """
    n = len(letters)

    def part_report(group: pd.DataFrame) -> pd.DataFrame:
        counts = group[MEASURES].to_numpy(np.int64)
        states = survivors(group["mask"].tolist(), counts, n)
        everyone, total = (1 << n) - 1, states[0][0]
        alone, unique, shapley = [], [], []
        for f in range(n):
            bit = 1 << f
            alone.append(total - states[bit][0])
            unique.append(states[everyone ^ bit][0] - states[everyone][0])
            shapley.append(sum(
                factorial(s.bit_count()) * factorial(n - 1 - s.bit_count()) * int(states[s][0] - states[s | bit][0])
                for s in range(1 << n) if not s & bit))
        rows = []
        for order in permutations(range(n)):
            on, name = 0, "".join(letters[f] for f in order)
            for step, f in enumerate(order, 1):
                removed, good, toxic = states[on] - states[on | 1 << f]
                on |= 1 << f
                rows.append((group["part"].iat[0], name, step, states[on][0], removed, alone[f] - removed, unique[f],
                             good, toxic, shapley[f]))
        return pd.DataFrame(rows, columns=[c.split()[0] for c in REPORT_SCHEMA.split(", ")])

    return table.groupBy("part").applyInPandas(part_report, REPORT_SCHEMA)


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Length, repetition, capitals, symbols and repeated texts as filters of ``documents``, by language."""
    failures = text_failures()
    table = cells(read_table(spark, root, "documents"), read_table(spark, root, "labels"), failures, "lang")
    return report(table, "".join(failures) + "E")
