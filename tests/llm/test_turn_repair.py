"""The cheapest repair against all possible ones, in one piece and in blocks."""

import hashlib
import random
import re
from itertools import product

import pytest

from evfleet.llm import turn_repair
from evfleet.llm.turn_repair import lightest

SCHEMA = "conv_id long, turn long, role string, text string, repair string"


def all_repairs(codes):
    """(cost, edits) of every way to repair ``codes`` with at most two turns put in at each place."""
    gaps = ["", "I", "II"]
    for inserts in product(gaps, repeat=len(codes) + 1):
        for edits in product("KRD", repeat=len(codes)):
            options, cost = [["u", "a"]] * len(inserts[0]), 3 * len(inserts[0])
            for code, edit, more in zip(codes, edits, inserts[1:]):
                cost += {"K": 0, "R": 3, "D": 4}[edit] + 3 * len(more)
                if edit != "D":
                    cost += 3 * code.isupper() + 1000 * (code == "-")
                    options.append([code.lower()] if edit == "K" else ["u", "a"])
                options += [["u", "a"]] * len(more)
            if cost < 1000 and any(re.fullmatch("(s?(ua)+)?", "".join(roles)) for roles in product(*options)):
                yield cost, inserts[0] + "".join(e + more for e, more in zip(edits, inserts[1:]))


@pytest.mark.parametrize("length", [0, 1, 2, 3])
def test_lightest_equals_brute_force(length):
    every = list(product("suaoSUA-", repeat=length))
    for codes in random.Random(7).sample(every, min(len(every), 64)):
        (_, cost, _, edits), = lightest("".join(codes))
        assert (cost, edits) == min(all_repairs(codes)), codes


def made_up(rng, n):
    """Turns invented for the test, with blank, repeated and unfinished ones."""
    return [(k, rng.choice(["user", "assistant", "assistant", "user", "system", "tool", None]),
             rng.choice(["Yes.", "No", f"Answer {k}.", f"What is {k}?", " \n", None, f"so {k}"])) for k in range(n)]


def repaired(rows, block, monkeypatch):
    monkeypatch.setattr(turn_repair, "BLOCK_TURNS", block)
    talk = turn_repair.Conversation(1)
    turns = [out for row in rows for out in talk.add(*row)]
    return turns + list(talk.repair(whole=True)), talk.summary()


def test_blocks_do_not_change_the_repair(monkeypatch):
    rng = random.Random(4)
    for _ in range(150):
        rows = made_up(rng, rng.randint(0, 30))
        whole = repaired(rows, 1000, monkeypatch)
        assert repaired(rows, 1, monkeypatch) == repaired(rows, 4, monkeypatch) == whole
        turns, summary = whole
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for _, role, _ in turns))
        assert summary["sha256"] == hashlib.sha256("\n".join(f"{r}:{t}" for _, r, t in turns).encode()).hexdigest()


def test_repair_of_a_table(spark):
    # Conversations made up for the test; id 5 has no turns left, and one id is NULL.
    rows = [(1, 0, "user", "Hello there."), (1, 1, "assistant", "Good day."), (1, 1, "assistant", "Good day."),
            (2, 4, "assistant", "It rains"), (2, None, "user", None), (2, 7, "user", "Does it?"),
            (None, 1, "system", "Be kind."), (3, 0, "user", "x" * 500_000 + "."), (3, 1, "assistant", "Long.")]
    frame = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    ids = spark.createDataFrame([(1,), (2,), (3,), (5,), (None,), (1,)], "conv_id long")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = {r["conv_id"]: tuple(r)[1:] for r in turn_repair.repairs(frame, ids).collect()}
    assert got == {
        1: (0, 0, 1, 0, 1, 4, "KKD", digest("user:Hello there.\nassistant:Good day.")),
        2: (2, 1, 0, 1, 0, 11, "DDKI", digest("user:Does it?\nassistant:")),
        3: (0, 0, 0, 0, 0, 0, "KK", digest(f"user:{'x' * 500_000}.\nassistant:Long.")),
        5: (0, 0, 0, 0, 0, 0, "", digest("")), None: (0, 0, 0, 0, 0, 4, "D", digest(""))}
    turns = turn_repair.repair(frame).where("conv_id = 2 AND repair IS NULL").orderBy("place")
    assert [tuple(r)[:4] for r in turns.collect()] == [(2, 0, "user", "Does it?"), (2, 1, "assistant", "")]
    assert turn_repair.repairs(frame.limit(0), ids.limit(0)).count() == 0
