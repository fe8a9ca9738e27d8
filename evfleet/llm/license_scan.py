"""License notices in documents, by an exact set-similarity join with notice templates.

A block of text carries a template when it contains at least ``CONTAINMENT`` of
the template's distinct words. Blocks are all lines and, since notices are often
wrapped, all runs of as many words as the template has, which cross line breaks.
The join keeps all words in
one global order, rarest in the corpus first, and uses three filters that lose
nothing: a block that reaches the threshold holds one of the template's first
``size - needed + 1`` words (prefix), holds at least ``needed`` template words
at all (length), and, when its first match is the i-th word of the template,
has at most the words from there on in common (position). What passes is
counted exactly.

Besides, the places where the words of a ``PHRASES`` entry follow each other
anywhere in the text are listed. Words are runs of ASCII letters and digits and
of all non-ASCII characters, with A-Z lower-cased; they are compared by 64-bit
hashes. NULL texts count as empty, repeated ids are scanned row by row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evfleet.llm.folds import read_table
from evfleet.llm.text_arrays import Words, words_of

CONTAINMENT = 0.9

#: Consecutive words that name a license, and its label.
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))

#: Common notices and the label of their license.
TEMPLATES = (
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related rights to this work"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("isc", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
)

#: Bytes inside a word: digits, a-z and everything beyond ASCII.
LETTERS = np.zeros(256, bool)
LETTERS[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def hashed(text: str) -> np.ndarray:
    return next(words_of(pa.array([text]), LETTERS)).hashes


@dataclass
class Template:
    label: str
    words: np.ndarray
    needed: int
    length: int

    @property
    def prefix(self) -> np.ndarray:
        """Words of which every block that reaches the threshold has one."""
        return self.words[:len(self.words) - self.needed + 1]


def ordered(templates: tuple[tuple[str, str], ...], counts: dict[int, int], containment: float) -> list[Template]:
    """Templates as distinct words, rarest in the corpus first."""
    found = []
    for label, text in templates:
        every = hashed(text).tolist()
        words = sorted(set(every), key=lambda w: (counts.get(w, 0), w))
        needed = max(1, int(np.ceil(containment * len(words) - 1e-9)))
        found.append(Template(label, np.array(words, np.uint64), needed, len(every)))
    return found


def corpus_counts(documents: DataFrame, templates: tuple[tuple[str, str], ...]) -> dict[int, int]:
    """How often each template word occurs in all documents."""
    known = np.unique(np.concatenate([hashed(text) for _, text in templates]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known), np.int64)
        for batch in batches:
            for words in words_of(batch["text"], LETTERS):
                at = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
                total += np.bincount(at[known[at] == words.hashes], minlength=len(known))
        yield pa.RecordBatch.from_arrays([pa.array(known.view(np.int64)), pa.array(total)], ["word", "n"])

    rows = (documents.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "word long, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).collect())
    return {r["word"] % 2**64: r["n"] for r in rows}


def _phrases(words: Words) -> Iterator[tuple[int, int, str]]:
    """(text, word number in the text, label) of every place of a phrase."""
    for phrase, label in PHRASES:
        parts = hashed(phrase)
        at = np.flatnonzero(words.hashes[:max(0, len(words.hashes) - len(parts) + 1)] == parts[0])
        for k, part in enumerate(parts[1:], 1):
            at = at[words.hashes[at + k] == part]
        text = np.searchsorted(words.bounds, at, "right") - 1
        inside = at + len(parts) <= words.bounds[text + 1]
        for i, t in zip(at[inside].tolist(), text[inside].tolist(), strict=True):
            yield t, i - int(words.bounds[t]), label


def _lines(words: Words, templates: list[Template], prefix: np.ndarray) -> Iterator[tuple[int, str, float]]:
    """(text, label, containment) of every line that reaches a template's threshold."""
    at = np.minimum(np.searchsorted(prefix, words.hashes), len(prefix) - 1)
    hits = np.flatnonzero(prefix[at] == words.hashes)
    if not len(hits):
        return
    breaks = np.flatnonzero(words.data == 0x0A)
    text = np.searchsorted(words.bounds, hits, "right") - 1
    line = np.searchsorted(breaks, words.starts[hits])
    for k in np.unique(np.stack([text, line], 1), axis=0, return_index=True)[1]:
        t, n = int(text[k]), int(line[k])
        lo = max(int(words.offsets[t]), int(breaks[n - 1]) if n else 0)
        hi = min(int(words.offsets[t + 1]), int(breaks[n]) if n < len(breaks) else len(words.data))
        block = set(words.hashes[slice(*np.searchsorted(words.starts, [lo, hi]))].tolist())
        for template in templates:
            size, needed = len(template.words), template.needed
            if len(block) < needed:
                continue
            first = next((i for i, w in enumerate(template.prefix.tolist()) if w in block), None)
            if first is None or size - first < needed:
                continue
            common = sum(w in block for w in template.words[first:].tolist())
            if common >= needed:
                yield t, template.label, common / size


def _runs(words: Words, templates: list[Template]) -> Iterator[tuple[int, str, float]]:
    """(text, label, containment) of runs of a template's length that reach its threshold."""
    for template in templates:
        wanted, length = set(template.words.tolist()), template.length
        hits = np.flatnonzero(np.isin(words.hashes, template.prefix))
        text = np.searchsorted(words.bounds, hits, "right") - 1
        for i, t in zip(hits.tolist(), text.tolist(), strict=True):
            around = words.hashes[max(int(words.bounds[t]), i - length + 1):min(int(words.bounds[t + 1]), i + length)].tolist()
            if len(wanted.intersection(around)) < template.needed:
                continue
            common = max(len(wanted.intersection(around[k:k + length])) for k in range(max(1, len(around) - length + 1)))
            if common >= template.needed:
                yield t, template.label, common / len(wanted)


def scan(documents: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES,
         containment: float = CONTAINMENT) -> DataFrame:
    """One row per document: its phrases' places, the labels found, and the best containment of a template.

    ``score`` is 0 where no block reaches a template; ``base_labels`` and
    ``labels`` are empty where nothing was found.
    """
    ready = ordered(templates, corpus_counts(documents, templates), containment)
    prefix = np.unique(np.concatenate([t.prefix for t in ready]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch["text"], LETTERS):
                n = words.texts
                places: list[list[int]] = [[] for _ in range(n)]
                base: list[set[str]] = [set() for _ in range(n)]
                more: list[set[str]] = [set() for _ in range(n)]
                best = np.zeros(n)
                for t, place, label in _phrases(words):
                    places[t].append(place)
                    base[t].add(label)
                for t, label, share in chain(_lines(words, ready, prefix), _runs(words, ready)):
                    more[t].add(label)
                    best[t] = max(best[t], share)
                join = lambda sets: pa.array([",".join(sorted(s)) for s in sets])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(words.first, n), pa.array(np.diff(words.bounds)),
                     pa.array([len(p) for p in places], pa.int64()),
                     pa.array([min(p, default=None) for p in places], pa.int64()),
                     pa.array([max(p, default=None) for p in places], pa.int64()),
                     join(base), join([a | b for a, b in zip(base, more, strict=True)]), pa.array(best)],
                    ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text")).mapInArrow(
        search, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
                "labels string, score double")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """The license notices of every document in ``documents``."""
    return scan(read_table(spark, root, "documents"))
