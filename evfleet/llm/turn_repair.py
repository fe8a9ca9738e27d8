"""The cheapest edits that give a conversation its proper order of roles.

A repaired conversation is empty, or an optional system turn and then pairs of a user and
an assistant turn. Blank turns and repeated ones must go; others can be kept, given to the
user or the assistant, or deleted, and empty turns of both can be put in anywhere.

``lightest`` finds the edits by Knuth's agenda. An item says that the first turns are
repaired and which role came last. Joined with the next turn, whose possible edits have
fixed weights, it gives further items. Each such step adds to the cost and appends a letter
to the list of edits, so (cost, edits) never falls, the agenda's least item is final, and
the search ends with the first item that covers all turns and closes a pair. Equal costs
are settled by the letters' order.

Spark brings each conversation's turns together in order, and they are repaired as they
stream by. Long conversations are repaired in blocks of ``BLOCK_TURNS``: all live items go
on to the next block, and a block is given out once they agree on its edits. A task thus
holds a few blocks and one short hash per turn, however long the conversation.

Turns stand by ``turn``, NULL first; equal numbers stand by role and text. A NULL role is
an unknown one, a NULL text is blank. NULL is a conversation id like any other. Texts count
whole. An empty table gives no rows. Other columns are ignored, whatever their names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_TURNS = 1000
BLANKS = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
#: (role before, role) that may follow each other; "" is the start.
STEPS = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}
CLOSED = ("", "a")
NAMES = {"u": "user", "a": "assistant"}
LEGAL_PAIRS = ("su", "ua", "au")

#: A turn that must go. Other turns are the initial of their role, or OTHER; capitals mark truncated texts.
GONE, OTHER = "-", "o"

REPAIR_SCHEMA = ("conv_id long, place long, role string, text string, repair struct<gaps:long,blank:long,duplicate:long,"
                 "truncated:long,illegal:long,cost:long,edits:string,sha256:string>")
_REPAIR_TYPE = pa.struct([(n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
                         + [("edits", pa.string()), ("sha256", pa.string())])


@lru_cache(maxsize=100_000)
def lightest(turns: str, starts: tuple[tuple[str, int], ...] = (("", 0),), whole: bool = True) -> list[tuple[str, int, int, str]]:
    """(last role, cost, number of its start, edits) of the lightest repairs of ``turns``.

    ``starts`` gives the last role and the cost of what stands before, in the order in
    which ties prefer them. With ``whole`` only the lightest repair that closes a
    conversation is returned, else the lightest one for each last role.
    """
    agenda = [(cost, chr(n), 0, role) for n, (role, cost) in enumerate(starts)]
    agenda.sort()
    final, found = set(), []
    while agenda:
        cost, edits, at, role = heappop(agenda)
        if (at, role) in final:
            continue
        final.add((at, role))
        if at == len(turns) and (role in CLOSED or not whole):
            found.append((role, cost, ord(edits[0]), edits[1:]))
            if whole:
                break
        for new in NAMES:
            if (role, new) in STEPS:
                heappush(agenda, (cost + INSERT_COST, edits + INSERT, at, new))
        if at == len(turns):
            continue
        heappush(agenda, (cost + DELETE_COST, edits + DELETE, at + 1, role))
        if turns[at] == GONE:
            continue
        own = turns[at].lower()
        kept = cost + (TRUNCATED_COST if turns[at] != own else 0)
        if (role, own) in STEPS:
            heappush(agenda, (kept, edits + KEEP, at + 1, own))
        for new in NAMES:
            if (role, new) in STEPS:
                heappush(agenda, (kept + REROLE_COST, edits + REROLE, at + 1, new))
    return found


class Conversation:
    """One conversation's turns, taken in order and given out repaired."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id, self.hash, self.places, self.edits, self.role = conv_id, hashlib.sha256(), 0, [], ""
        self.blank = self.duplicate = self.truncated = self.illegal = self.numbers = 0
        self.first = self.last = self.initial = None
        self.seen: set[bytes] = set()
        self.codes, self.turns = [], []
        #: (last role, cost, blocks not given out yet, each with its turns and edits)
        self.live: list[tuple[str, int, list[tuple[list, str]]]] = [("", 0, [])]

    def add(self, turn: int | None, role: str | None, text: str | None) -> Iterator[tuple[int, str, str]]:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.numbers = turn, self.numbers + 1
        role, text = " " if role is None else role, " " if text is None else text
        initial, stripped = role[:1], text.rstrip(BLANKS)
        if self.initial is not None and self.initial + initial not in LEGAL_PAIRS:
            self.illegal += 1
        self.initial = initial
        code = initial if initial in ("s", "u", "a") else OTHER
        mark = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        if not stripped:
            self.blank, code = self.blank + 1, GONE
        elif mark in self.seen:
            self.duplicate, code = self.duplicate + 1, GONE
        elif stripped[-1] not in ".!?":
            self.truncated, code = self.truncated + 1, code.upper()
        self.seen.add(mark)
        self.codes.append(code)
        self.turns.append((role, text))
        if len(self.codes) == BLOCK_TURNS:
            yield from self.repair(whole=False)

    def repair(self, whole: bool) -> Iterator[tuple[int, str, str]]:
        """Repair the turns taken since the last block; yield those whose edits are settled."""
        self.live.sort(key=lambda path: "".join(edits for _, edits in path[2]))
        ends = lightest("".join(self.codes), tuple((role, cost) for role, cost, _ in self.live), whole)
        self.live = [(role, cost, [*self.live[start][2], (self.turns, edits)]) for role, cost, start, edits in ends]
        self.codes, self.turns = [], []
        blocks = [path[2] for path in self.live]
        while blocks[0] and all(b[0][0] is blocks[0][0][0] and b[0][1] == blocks[0][0][1] for b in blocks):
            turns, edits = blocks[0][0]
            for path in blocks:
                del path[0]
            yield from self.edited(turns, edits)

    def edited(self, turns: list[tuple[str, str]], edits: str) -> Iterator[tuple[int, str, str]]:
        self.edits.append(edits)
        left = iter(turns)
        for edit in edits:
            role, text = ("", "") if edit == INSERT else next(left)
            if edit == DELETE:
                continue
            if edit != KEEP:
                role = NAMES["u" if (self.role, "u") in STEPS else "a"]
            self.role = role[0]
            self.hash.update(f"{chr(10) if self.places else ''}{role}:{text}".encode())
            yield self.places, role, text
            self.places += 1

    def summary(self) -> dict:
        gaps = 0 if self.last is None else self.last - self.first + 1 - self.numbers
        return {"gaps": gaps, "blank": self.blank, "duplicate": self.duplicate, "truncated": self.truncated,
                "illegal": self.illegal, "cost": self.live[0][1], "edits": "".join(self.edits), "sha256": self.hash.hexdigest()}


def _repair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, rows = None, []

    def put(turns: Iterator[tuple[int, str, str]]) -> None:
        rows.extend((current.conv_id, *turn, None) for turn in turns)

    def close() -> None:
        put(current.repair(whole=True))
        rows.append((current.conv_id, None, None, None, current.summary()))

    def batch() -> pa.RecordBatch:
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), _REPAIR_TYPE]
        columns = zip(*rows) if rows else [[]] * len(types)
        done = pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)],
                                          names=["conv_id", "place", "role", "text", "repair"])
        rows.clear()
        return done

    for found in batches:
        for conv_id, turn, role, text in zip(*(found.column(i).to_pylist() for i in range(4)), strict=True):
            if current is None or conv_id != current.conv_id:
                if current is not None:
                    close()
                current = Conversation(conv_id)
            put(current.add(turn, role, text))
        yield batch()
    if current is not None:
        close()
        yield batch()


def repair(turns: DataFrame) -> DataFrame:
    """The repaired turns, ``conv_id, place, role, text``, and one closing row for each conversation.

    Only the closing row has ``repair``: faults found, ``cost``, ``edits`` (one letter for each of
    keep, rerole, delete and insert) and the ``sha256`` of the repaired ``role:text`` lines.
    """
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"),
                        F.col("text").cast("string"))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(
        _repair_batches, REPAIR_SCHEMA)


def repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What was found and done in each ``conv_id`` of ``conversations``, also those without turns."""
    done = repair(turns).where("repair IS NOT NULL").select(F.col("conv_id").alias("_id"), "repair.*")
    ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return ids.join(done, F.col("conv_id").eqNullSafe(F.col("_id")), "left").select(
        "conv_id", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts],
        F.coalesce("edits", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
