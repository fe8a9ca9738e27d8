"""Varied subword segmentations that decode to exactly the text they came from.

Texts are cut into pieces of a SentencePiece model of the merge type. The pairs
of neighbouring pieces that could merge wait in an agenda, best score first. Each
merge that comes up is skipped with a chance of ``DROPOUT``. Every occurrence of a
word draws anew, by a keyed hash of the seed, the document and the word's place in
it, so every run gives the same result. Without dropout the result is the model's
own segmentation.

Characters outside the vocabulary, and the model's own mark for a blank when a
text contains it, become byte pieces. NULL texts are taken as empty ones and have
no pieces. What a word becomes without a skipped merge is worked out once and kept in a
bounded table in each worker. All other occurrences of a batch merge side by side, each
with an agenda of its own: a row of a matrix, from which the best candidate is taken in turn.
"""

from __future__ import annotations

import heapq
import math
import os
import re
import zlib
from array import array
from collections.abc import Iterator, Sequence
from itertools import chain, count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evfleet.llm.folds import read_table
from evfleet.llm.text_arrays import mix

DROPOUT = 0.1
#: Words that a worker keeps, and the longest of them, in characters; longer words merge one at a time.
KEPT_WORDS = 1_000_000
KEPT_LENGTH = 32
#: Words that merge side by side.
ROWS = 20_000
MODEL = "piece_bpe_32k.model"

_BLANK = "▁"
_NONE = 2**31 - 1
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: Pieces join blanks with what follows them, but nothing with a blank or line break after it, nor a letter with [.,].
_UNIT = re.compile(rf" *[{_LETTERS}]+(?=[.,])| *[^ \n]+|\n| +")


class Pieces:
    """A vocabulary with its merge scores; ``skip`` is the share of merges to leave out."""

    def __init__(self, pieces: list[tuple[str, float]], first_byte: int, skip: float = DROPOUT, seed: int = 0) -> None:
        self.ids = {p: i for i, (p, _) in enumerate(pieces) if i >= first_byte + 256}
        self.merges = sorted((p for p in self.ids if len(p) > 1), key=lambda p: -pieces[self.ids[p]][1])
        self.ranks = {p: rank for rank, p in enumerate(self.merges)}
        self.first_byte, self.skip, self.seed = first_byte, skip, seed
        self.bytes = [p.replace(_BLANK, " ").encode() for p, _ in pieces]
        self.bytes[first_byte:first_byte + 256] = [bytes([b]) for b in range(256)]
        # Characters outside the vocabulary, and the mark for a blank, get numbers behind those of the pieces.
        self.codes = np.arange(0x110000, dtype=np.int32) + len(pieces)
        for piece, i in self.ids.items():
            if len(piece) == 1 and piece != _BLANK:
                self.codes[ord(piece)] = i
        self.codes[ord(" ")] = self.ids.get(_BLANK, self.codes[ord(" ")])
        self.merged = np.array([self.ids[m] for m in self.merges], np.int32)
        pairs = sorted((self.ids[m[:i]] << 32 | self.ids[m[i:]], rank) for rank, m in enumerate(self.merges)
                       for i in range(1, len(m)) if m[:i] in self.ids and m[i:] in self.ids)
        self.pairs = np.array([pair for pair, _ in pairs] + [2**63 - 1])
        self.pair_ranks = np.array([rank for _, rank in pairs] + [_NONE], np.int32)
        self._forget()

    def _forget(self) -> None:
        """Start the table of words anew: word ``n`` has ``pieces[ends[n]:ends[n + 1]]``, after ``drawn[n]`` merges."""
        self.kept: dict[str, int] = {}
        self.pieces, self.ends, self.drawn = array("i"), array("q", [0]), array("q")

    def segment(self, unit: str, skips: Iterator[int]) -> tuple[list[int], int]:
        """Merge the characters of ``unit`` by falling score, leaving out those merges, counted as they come up.

        Returns the piece ids and how many merges came up.
        """
        parts: list[str | None] = [_BLANK if c == " " else None if c == _BLANK else c for c in unit]
        size, ranks, merges = len(parts), self.ranks, self.merges
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        drawn, skipped = 0, next(skips, -1)
        # A candidate is its rank among all merges, then its place; the least comes first.
        agenda = [ranks[a + b] << 32 | i for i, (a, b) in enumerate(zip(parts, parts[1:])) if a and b and a + b in ranks]
        heapq.heapify(agenda)
        while agenda:
            candidate = heapq.heappop(agenda)
            left, merged = candidate & 0xFFFFFFFF, merges[candidate >> 32]
            right = after[left]
            if right >= size or not parts[left] or not parts[right] or parts[left] + parts[right] != merged:
                continue
            drawn += 1
            if drawn - 1 == skipped:
                skipped = next(skips, -1)
                continue
            parts[left], parts[right] = merged, ""
            after[left] = right = after[right]
            if right < size:
                before[right] = left
                if parts[right] and (rank := ranks.get(merged + parts[right])) is not None:
                    heapq.heappush(agenda, rank << 32 | left)
            left = before[left]
            if left >= 0 and parts[left] and (rank := ranks.get(parts[left] + merged)) is not None:
                heapq.heappush(agenda, rank << 32 | left)
        found, i = [], 0
        while i < size:
            if parts[i] in self.ids:
                found.append(self.ids[parts[i]])
            else:
                found += [self.first_byte + b for b in (parts[i] or _BLANK).encode()]
            i = after[i]
        return found, drawn

    def _gaps(self, key: int | np.ndarray, places: np.ndarray, turn: int | np.ndarray) -> np.ndarray:
        """How many merges the words at these places make before they skip one, for the ``turn``-th time."""
        drawn = mix(mix(places.astype(np.uint64) + np.asarray(key, np.uint64)) + np.asarray(turn, np.uint64))
        chance = ((drawn >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53
        return (np.log(chance) / (math.log1p(-self.skip) if self.skip < 1 else -math.inf)).astype(np.int64)

    def _skips(self, key: int, place: int) -> Iterator[int]:
        """The merges that the word at this place skips."""
        at = -1
        for turn in count():
            at += 1 + int(self._gaps(key, np.array([place]), turn)[0])
            yield at

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the merge of each two pieces, ``_NONE`` where they do not merge."""
        pair = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.pair_ranks[at], _NONE)

    def _merge(self, units: list[str], keys: np.ndarray | None = None, places: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
        """Merge short words side by side, as ``segment`` does one; with ``keys`` they skip the merges they draw.

        Returns the piece ids of all words, how many each has, and how many merges came up for it.
        """
        lengths = np.fromiter(map(len, units), np.int64, len(units))
        width, rows = int(lengths.max()), np.arange(len(units))
        parts, column = np.full((len(units), width + 1), _NONE, np.int32), np.arange(width)
        parts[:, :-1][column < lengths[:, None]] = self.codes[np.frombuffer("".join(units).encode("utf-32-le"), np.uint32)]
        result, drawn, ranks = parts.copy(), np.zeros(len(units), np.int64), self._ranks(parts[:, :-1], parts[:, 1:])
        turn = np.zeros(len(units), np.int64)
        skip = turn - 1 if keys is None else self._gaps(keys, places, turn)
        while len(rows):
            at = ranks.argmin(1)
            best = ranks[np.arange(len(rows)), at]
            live = best < _NONE
            if not live.all():
                result[rows[~live]] = parts[~live]
                rows, parts, ranks, at, best = rows[live], parts[live], ranks[live], at[live], best[live]
            skips = drawn[rows] == skip[rows]
            drawn[rows] += 1
            if skips.any():
                ranks[skips, at[skips]] = _NONE
                of = rows[skips]
                turn[of] += 1
                skip[of] += 1 + self._gaps(keys[of], places[of], turn[of])
            behind = column > np.where(skips, width, at)[:, None]
            parts[:, :-1] = np.where(behind, parts[:, 1:], parts[:, :-1])
            ranks[:, :-1] = np.where(behind[:, :-1], ranks[:, 1:], ranks[:, :-1])
            row = np.flatnonzero(~skips)
            at = at[row]
            parts[row, at] = self.merged[best[row]]
            ranks[row, at] = self._ranks(parts[row, at], parts[row, at + 1])
            row, at = row[at > 0], at[at > 0]
            ranks[row, at - 1] = self._ranks(parts[row, at - 1], parts[row, at])
        return *self._with_bytes(result), drawn

    def _with_bytes(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pieces in each row, with characters outside the vocabulary as their UTF-8 bytes, and their number."""
        there = parts < _NONE
        found = parts[there].astype(np.int64)
        letter = found - len(self.bytes)
        size = 1 + (letter >= 0x80) + (letter >= 0x800) + (letter >= 0x10000)
        row = np.repeat(np.nonzero(there)[0], size)
        if letter.max(initial=-1) >= 0:
            left = np.repeat(np.cumsum(size), size) - np.arange(size.sum()) - 1
            found, letter, size = np.repeat(found, size), np.repeat(letter, size), np.repeat(size, size)
            lead = np.array([0, 0, 0xC0, 0xE0, 0xF0])[size] | letter >> 6 * left
            byte = np.where(left == size - 1, lead, 0x80 | letter >> 6 * left & 0x3F)
            found = np.where(letter < 0, found, self.first_byte + byte)
        return found.astype(np.int32), np.bincount(row, minlength=len(parts))

    def _merge_by_length(self, units: list[str], *draws: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """``_merge`` for words of like length at a time, each result behind the places of its words."""
        order = np.argsort(np.fromiter(map(len, units), np.int64, len(units)), kind="stable")
        for part in np.array_split(order, max(8, len(order) // ROWS)):
            if len(part):
                yield part, *self._merge([units[i] for i in part.tolist()], *[d[part] for d in draws])

    def _kept_words(self, units: list[str]) -> np.ndarray:
        """The number of each word in the table, which new ones are added to; -1 for long words."""
        found = np.fromiter(map(self.kept.get, units, repeat(-1)), np.int64, len(units))
        missing = np.flatnonzero(found < 0).tolist()
        new = [u for u in dict.fromkeys(units[i] for i in missing) if len(u) <= KEPT_LENGTH]
        for part, ids, sizes, drawn in self._merge_by_length(new):
            self.kept.update(zip([new[i] for i in part.tolist()], range(len(self.drawn), len(self.drawn) + len(part)), strict=True))
            self.ends.frombytes((self.ends[-1] + np.cumsum(sizes)).tobytes())
            self.pieces.frombytes(ids.tobytes())
            self.drawn.frombytes(drawn.tobytes())
        for i in missing:
            found[i] = self.kept.get(units[i], -1)
        return found

    def encode_all(self, texts: Sequence[str], docs: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of the texts of these documents, one after another, and where each text's begin, with the end."""
        if len(self.kept) > KEPT_WORDS:
            self._forget()
        split = [_UNIT.findall(" " + text) if text else [] for text in texts]
        counts = np.array([len(units) for units in split], np.int64)
        units = list(chain.from_iterable(split))
        of_doc = mix(np.array([d % 2**64 for d in docs], np.uint64) + mix(np.array([self.seed % 2**64], np.uint64))) >> np.uint64(1)
        keys, places = np.repeat(of_doc, counts), np.arange(len(units)) - np.repeat(np.cumsum(counts) - counts, counts)
        found = self._kept_words(units)
        ends = np.array(self.ends, np.int64)
        starts, sizes = ends[found], ends[found + 1] - ends[found]

        # The pieces of words that skip a merge, and of long ones, stand behind those of the table.
        pools, end = [np.array(self.pieces, np.int32)], len(self.pieces)
        for i in np.flatnonzero(found < 0).tolist():
            skips = self._skips(int(keys[i]), int(places[i])) if self.skip else iter(())
            pools.append(np.array(self.segment(units[i], skips)[0], np.int32))
            starts[i], sizes[i], end = end, len(pools[-1]), end + len(pools[-1])
        if self.skip and units:
            drawn = np.append(np.array(self.drawn, np.int64), 0)[found]
            at = np.flatnonzero(self._gaps(keys, places, 0) < drawn)
            for part, ids, n, _ in self._merge_by_length([units[i] for i in at.tolist()], keys[at], places[at]):
                pools.append(ids)
                starts[at[part]], sizes[at[part]], end = end + np.cumsum(n) - n, n, end + len(ids)
        stops = np.concatenate([[0], np.cumsum(sizes)])
        ids = np.concatenate(pools)[np.repeat(starts - stops[:-1], sizes) + np.arange(stops[-1])]
        return ids, stops[np.concatenate([[0], np.cumsum(counts)])]

    def encode(self, text: str, doc: int = 0) -> np.ndarray:
        """Piece ids of the text of document ``doc``."""
        return self.encode_all([text], [doc])[0]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode()[1:]


def load(folder: str | None = None) -> tuple[list[tuple[str, float]], int]:
    """Pieces with scores, and the id of the first byte piece, of the model in ``folder`` (else $TOKENIZER_DIR)."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL))
    pieces = [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]
    return pieces, next(i for i in range(len(pieces)) if model.is_byte(i))


_READY: dict[tuple, Pieces] = {}


def _ready(model: tuple[list[tuple[str, float]], int], skip: float, seed: int) -> Pieces:
    """One vocabulary for all tasks of a Python worker, so that they share the words kept."""
    key = (len(model[0]), zlib.crc32(repr(model).encode()), skip, seed)
    if key not in _READY:
        _READY.clear()
        _READY[key] = Pieces(*model, skip, seed)
    return _READY[key]


def encode(documents: DataFrame, folder: str | None = None, skip: float = DROPOUT, seed: int = 0) -> DataFrame:
    """``doc_id, pieces, restored``: the ids of each text's pieces, and whether they decode to the text."""
    shared = documents.sparkSession.sparkContext.broadcast(load(folder))

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _ready(shared.value, skip, seed)
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                texts = [text or "" for text in part["text"].to_pylist()]
                ids, ends = pieces.encode_all(texts, [doc or 0 for doc in part["doc_id"].to_pylist()])
                same = [pieces.decode(ids[a:b]) == text for a, b, text in zip(ends, ends[1:], texts, strict=False)]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids)),
                     pa.array(same)], ["doc_id", "pieces", "restored"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text")).mapInArrow(
        segment, "doc_id long, pieces array<int>, restored boolean")


def segmentations(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every text of ``documents``; the pieces are returned by number and checksum."""
    joined = F.array_join("pieces", " ").cast("binary")
    return encode(read_table(spark, root, "documents")).select(
        "doc_id", F.size("pieces").alias("n_pieces"), F.crc32(joined).alias("pieces_crc32"), "restored")
