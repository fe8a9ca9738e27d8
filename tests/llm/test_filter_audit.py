"""The filter report against filters applied one after another."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest

from evfleet.llm import filter_audit

SCHEMA = "doc_id long, text string, lang string, part string, mask int"


def failures(rows):
    """The letters that each row fails, by the rules in words."""
    for doc_id, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        earlier = any((t or "") == text and i is not None and (doc_id is None or i < doc_id) for i, t, _ in rows)
        yield "".join(letter for letter, fails in [
            ("A", len(words) < 100), ("B", 100 * len(set(words)) < 80 * len(words)),
            ("C", 100 * len(re.findall("[A-Z]", text)) > 10 * len(text)), ("D", re.search(r"[#$%&*|]", text)), ("E", earlier)] if fails)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    word = lambda: rng.choice(["River", "STONE", "tree", "a", "of", "x#"]) + str(rng.randint(0, rng.choice([3, 900])))
    made = [(i, " ".join(word() for _ in range(rng.choice([20, 99, 100, 150]))), rng.choice(["de", "en", None])) for i in range(60)]
    made += [(100 + i, made[i % 5][1], "en") for i in range(20)]
    return made + [(0, made[0][1], made[0][2]), (200, None, "de"), (201, "", ""), (202, " \n", "de"), (None, made[3][1], "en"),
                   (None, "alone", "en"), (None, "alone", "en"), (203, "word " * 50_000, "de")]


def test_report_equals_filters_in_turn(spark, rows):
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    labels = {i: (i % 2, i % 3 == 0) for i, _, _ in rows if i is not None and i % 4}
    table = spark.createDataFrame([(i, q, int(t)) for i, (q, t) in labels.items()] + [(1, 0, None), (None, 1, 1)],
                                  "doc_id long, quality int, toxic int")
    failed = list(failures(rows))
    expected, removed_in_all = {}, Counter()
    for part in {r[2] or "" for r in rows}:
        mine = [(f, *labels.get(i, (0, 0))) for f, (i, _, lang) in zip(failed, rows, strict=True) if (lang or "") == part]
        for order in permutations("ABCDE"):
            left = mine
            for step, letter in enumerate(order, 1):
                gone = [x for x in left if letter in x[0]]
                left = [x for x in left if letter not in x[0]]
                removed_in_all[part, letter] += len(gone)
                expected[part, "".join(order), step] = (
                    len(left), len(gone), sum(letter in x[0] for x in mine) - len(gone), sum(x[0] == letter for x in mine),
                    sum(x[1] for x in gone), sum(x[2] for x in gone))
    report = filter_audit.report(filter_audit.cells(frame, table, filter_audit.text_failures(), "lang"), "ABCDE").collect()
    assert len(report) == 3 * 120 * 5
    assert {tuple(r)[:3]: tuple(r)[3:9] for r in report} == expected
    assert all(r["shapley"] == removed_in_all[r["part"], r["filter_order"][r["step"] - 1]] for r in report)


def test_no_documents_give_no_report(spark):
    empty = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    cells = filter_audit.cells(empty, labels, filter_audit.text_failures(), "lang")
    assert filter_audit.report(cells, "ABCDE").count() == 0
