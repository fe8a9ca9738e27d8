"""The corpus operators on small invented rows: against brute force, round trips, and odd input."""

import glob
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from evfleet.llm import (
    decontaminate, hash_ring, jaccard_join, license_scan, line_templates, piece_dropout, ppm_score,
    quality_classifier, quality_rules, url_filter,
)
from evfleet.session import checkpoint_root

SCHEMA = "doc_id long, text string, row string, node long"


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice("the of and river stone walks slowly under bright cold morning light over hills "
                               "while birds sing near old trees beside quiet water".split()) + rng.choice(["", "s", "ed"])
                    for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Near copies, repeated rows and ids, NULLs, an empty and a long text, and columns with the operators' own names."""
    rng = random.Random(5)
    base = prose(rng, 120).split()
    rows = [(i, prose(rng, rng.randint(5, 200))) for i in range(40)]
    for k in range(12):
        words = list(base)
        for at in rng.sample(range(len(words)), k % 4):
            words[at] = "changed"
        rows.append((100 + k, " ".join(words)))
    rows += [(0, rows[0][1]), (0, "another text under an id that is taken"), (None, prose(rng, 30)), (60, None), (61, ""),
             (62, " \n\t "), (63, "one two"), (64, "One  two"), (65, prose(rng, 20000))]
    return spark.createDataFrame([(a, b, "x", 1) for a, b in rows], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def texts(frame):
    return [(r["doc_id"], r["text"]) for r in frame.collect()]


def test_near_duplicates_equal_brute_force(docs, empty):
    rows = [(i, t or "") for i, t in texts(docs) if i is not None]
    sets = []
    for _, text in rows:
        w = text.lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    label = [i for i, _ in rows]
    changed = True
    while changed:
        changed = False
        for a in range(len(rows)):
            for b in range(a):
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    expected = Counter((i, len(s), c) for (i, _), s, c in zip(rows, sets, label))
    got = Counter(tuple(r) for r in jaccard_join.near_duplicates(docs).where("doc_id IS NOT NULL").collect())
    assert got == expected
    assert jaccard_join.near_duplicates(empty).count() == 0
    kept = jaccard_join.one_of_each(docs)
    assert kept.columns == docs.columns
    assert len([i for i, _ in texts(kept) if i and 100 <= i < 112]) == len({c for (i, _), c in zip(rows, label) if 100 <= i < 112})


def test_near_duplicates_in_regions_of_many_blocks(spark, monkeypatch):
    """Chains of texts around shared passages, with regions cut into shares and blocks of a few members."""
    for name, value in (("STAR_MEMBERS", 9), ("BLOCK_MEMBERS", 4), ("LANDMARKS", 2)):
        monkeypatch.setattr(jaccard_join, name, value)
    rng = random.Random(11)
    word = lambda: f"w{rng.randrange(10**6)}"
    rows = []
    for family in range(3):
        words = [word() for _ in range(160)]
        for k in range(20):
            at, n = rng.randrange(125), rng.randint(8, 26)
            words[at:at + n] = [word() for _ in range(n)]
            rows.append((family * 100 + k * 7 % 20, " ".join(words)))
    sets = {i: {tuple(t.split()[k:k + 5]) for k in range(len(t.split()) - 4)} for i, t in rows}
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                label = {i: min(label[a], label[b]) if x in (label[a], label[b]) else x for i, x in label.items()}
    assert 3 < len(set(label.values())) < 40
    got = jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == label


def test_near_duplicates_keep_no_texts_or_shingles(spark, docs):
    """What is left in the work folder does not grow with the length of the texts."""
    files = lambda: set(glob.glob(f"{checkpoint_root(spark)}/near_duplicates/**/*.parquet", recursive=True))
    before = files()
    jaccard_join.near_duplicates(docs).count()
    left = {name for file in files() - before for name in pq.read_schema(file).names}
    assert "n_shingles" in left and not left & {"text", "found", "shingle"}


def test_sets_leave_regions_where_they_share_too_little(spark):
    """Sets of 400 shingles link with 11 in common or more; 2 and 3 share 12 with each other, and 1 with set 1."""
    shared = [(s, n) for s in range(12) for n in (2, 3)] + [(50, 1), (50, 2), (51, 1), (51, 3)]
    sizes = spark.createDataFrame([(n, 400) for n in (1, 2, 3)], "node long, n_shingles long")
    members = jaccard_join._region_members(spark.createDataFrame(shared, "shingle long, node long"), sizes)
    assert [tuple(r) for r in members.collect()] == [(2, 3)]


def test_near_duplicates_with_repeated_ids(spark):
    rng = random.Random(8)
    a, b, c = (prose(rng, 50) for _ in range(3))
    rows = [(3, a), (7, a), (7, b), (5, c), (7, c)]
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)
    assert sorted(texts(jaccard_join.one_of_each(frame))) == sorted([(3, a), (7, b), (5, c)])


def test_recurring_lines(spark, empty):
    shared = "The job number 17 has ended on the main host"
    rows = [(1, f"first line of one document here\n{shared}"), (2, f"{shared.replace('17', '250')}\nits own closing words are these"),
            (3, shared), (4, "short line\nshort line"), (5, None), (6, ""), (4, "short line\nshort line")]
    frame = spark.createDataFrame([(a, b, "x", 1) for a, b in rows], SCHEMA)
    got = line_templates.without_recurring_lines(frame)
    assert got.columns == frame.columns
    assert Counter(texts(got)) == Counter([rows[0], (2, "its own closing words are these"), rows[3], rows[4], rows[5], rows[6]])
    assert line_templates.without_recurring_lines(empty).count() == 0


def test_recurring_lines_with_other_spacing(spark):
    rows = [(1, "job  7   took  12 ms on the host"), (2, "job 15 took\t 3 ms on  the host\nand words of its own")]
    frame = spark.createDataFrame([(a, b, "x", 1) for a, b in rows], SCHEMA)
    assert sorted(texts(line_templates.without_recurring_lines(frame))) == [rows[0], (2, "and words of its own")]


def test_short_lines_recur_in_more_documents(spark):
    own = ["amber", "birch", "cedar", "daisy", "elder", "fern"]
    rows = [(i, f"{w} stands here\nAll rights reserved.\n}}\n42" + "\nSee also" * (i < 4)) for i, w in enumerate(own)]
    frame = spark.createDataFrame([(a, b, "x", 1) for a, b in rows], SCHEMA)
    assert sorted(texts(line_templates.without_recurring_lines(frame))) == [
        (i, t if i == 0 else t.replace("All rights reserved.\n", "")) for i, t in rows]


def test_leaks_within_the_edit_budget(spark, docs, empty):
    rng = random.Random(9)
    item = prose(rng, 40)
    near = item[:60] + "X" + item[61:120] + item[122:]
    far = "".join(c if k % 8 else "#" for k, c in enumerate(item))
    frame = spark.createDataFrame([(1, f"so {item.upper()}  end", "x", 1), (2, f"a b {near}", "x", 1), (3, far, "x", 1),
                                   (4, None, "x", 1)], SCHEMA)
    tests = spark.createDataFrame([(7, item), (8, None), (9, "tiny")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): (r["edits"], r["start"]) for r in decontaminate.leaks(frame, tests).collect()}
    assert found == {(1, 7): (0, 3), (2, 7): (3, 4)}
    assert sorted(i for i, _ in texts(decontaminate.without_leaks(frame, tests))) == [3, 4]
    assert decontaminate.leaks(frame, tests.limit(0)).count() == 0 == decontaminate.leaks(empty, tests).count()


def test_bit_parallel_distance_equals_the_table():
    rng = random.Random(3)
    for _ in range(200):
        pattern, text = ("".join(rng.choices("abc", k=rng.randint(1, n))) for n in (9, 20))
        row = [0] * (len(text) + 1)
        for i, p in enumerate(pattern, 1):
            last, row = row, [i]
            for j, t in enumerate(text, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (p != t)))
        assert decontaminate.closest(pattern, text)[0] == min(row)


def test_quality_rules_equal_brute_force(docs, spark, empty):
    trusted = spark.createDataFrame([(i,) for i in range(20)], "doc_id long")
    rows = texts(docs) + [(70, "a b c d e f " * 9 + "\nx #|\nx #|\n \n")]
    frame = spark.createDataFrame([(a, b, "x", 1) for a, b in rows], SCHEMA)
    expected = Counter()
    for i, text in rows:
        text = text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
        covered = {k + j for k in range(len(w) - 4) if runs[tuple(w[k:k + 5])] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\r\v\f")]
        expected[i, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)] += 1
    ratios = quality_rules.log_ratios(frame, trusted)
    got = quality_rules.judge(frame, ratios).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert Counter(tuple(r) for r in got.collect()) == expected
    assert quality_rules.judge(empty, quality_rules.log_ratios(empty, trusted)).count() == 0


def test_quality_ratio_counts_every_position(spark):
    # Made-up words: the second text differs from the first only in the middle, the last has long words.
    long_word = "é\U0001F600xy" * 30
    rows = [(1, "straight on of I"), (2, "strxight on of I"), (3, f"{long_word} {long_word[:65]}\tstraight"), (4, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    grams = {i: [[w[k:k + 3] for k in range(max(1, len(w) - 2))] for w in (text or "").split()] for i, text in rows}
    pieces = spark.createDataFrame([(g,) for g in {g for ws in grams.values() for w in ws for g in w}], "g string")
    cells = {r["g"]: r["cell"] for r in pieces.select("g", quality_rules.cell(F.col("g")).alias("cell")).collect()}
    every = Counter(cells[g] for ws in grams.values() for w in ws for g in w)
    good = Counter(cells[g] for i in (1, 3) for w in grams[i] for g in w)
    share = lambda counts, g: (counts[cells[g]] + 1) / (counts.total() + quality_rules.CELLS)
    mean = lambda values: sum(values) / len(values) if values else 0.0
    expected = {i: mean([mean([math.log(share(good, g) / share(every, g)) for g in w]) for w in ws]) for i, ws in grams.items()}
    ratios = quality_rules.log_ratios(frame, spark.createDataFrame([(1,), (3,)], "doc_id long"))
    got = {r["doc_id"]: r["ratio"] for r in quality_rules.judge(frame, ratios).collect()}
    assert got == pytest.approx(expected, abs=1e-5) and got[1] > got[2]


def test_license_notices(spark, empty):
    rows = [(1, "Released under the MIT License.\nmore"), (2, "licensed under the apache-license, version 2.0"), (3, None),
            (4, "mit\nlicense mit license"), (5, "the license of the work")]
    frame = spark.createDataFrame([(a, b, "x", 1) for a, b in rows], SCHEMA)
    got = {r["doc_id"]: (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["labels"], r["score"])
           for r in license_scan.scan(frame).collect()}
    assert got == {1: (6, 1, 3, 3, "mit", 1.0), 2: (8, 1, 3, 3, "apache", 1.0), 3: (0, 0, None, None, "", 0.0),
                   4: (4, 2, 0, 2, "mit", 0.0), 5: (5, 0, None, None, "", 0.0)}
    assert license_scan.scan(empty).count() == 0


def test_license_notices_across_line_breaks(spark):
    mit = ("# Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this\n# software and "
           "associated files")
    isc = "Permission to use, copy, modify, and distribute\nthis software for any purpose with or\nwithout fee is granted"
    apart = mit.replace("granted,", "granted " + "and so on " * 20).replace("charge,", "charge " + "and so on " * 20)
    frame = spark.createDataFrame([(1, mit, "x", 1), (2, isc, "x", 1), (3, apart, "x", 1)], SCHEMA)
    got = {r["doc_id"]: (r["labels"], r["score"]) for r in license_scan.scan(frame).collect()}
    assert got == {1: ("mit", 1.0), 2: ("isc", 1.0), 3: ("", 0.0)}


@pytest.mark.parametrize("slack", [0.0, 0.25])
def test_ring_balance(docs, empty, slack):
    rows = hash_ring.place(docs, shards=7, slack=slack).collect()
    by = Counter(r["shard"] for r in rows)
    assert len(rows) == docs.count() and max(by.values()) <= (len(rows) / 7) * (1 + slack) + 2
    assert {(r["shard"], r["slot"]) for r in rows} == {(s, k) for s, n in by.items() for k in range(n)}
    assert slack or max(by.values()) - min(by.values()) <= 1
    assert Counter((r["doc_id"], r["text_crc32"]) for r in rows) == Counter(
        (i, zlib.crc32((t or "").encode())) for i, t in texts(docs))
    assert hash_ring.place(empty).count() == 0


def test_new_shard_moves_few_keys():
    counts = {cell: 3 for cell in range(0, hash_ring.CELLS, 5)}
    home = lambda n: {c: d[0][0] for c, d in hash_ring.deal(dict(counts), n, 0.25).items()}
    before, after = home(10), home(11)
    assert sum(before[c] != after[c] for c in counts) < 0.3 * len(counts)


def test_url_verdicts(spark):
    urls = ["http://A.Example.NET/en/1?x", "https://b.net/en/", "http://example.com/de/x#t", "ftp://w.org/fr/", "http://notexample.com/de/",
            "no address", None, "http://b.net", "http://b.net?/q"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge(pages).collect()}
    assert got == {
        0: ("a.example.net", "/en/1", "example.net/en/", "allow"), 1: ("b.net", "/en/", "net/", "block"),
        2: ("example.com", "/de/x", "example.com/de/", "block"), 3: ("w.org", "/fr/", "org/fr/", "allow"),
        4: ("notexample.com", "/de/", None, "allow"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"),
        7: ("b.net", "", None, "allow"), 8: ("b.net", "", None, "allow")}


def test_language_scores(docs, empty):
    corpus = ppm_score.train(docs)
    counts = Counter(w for _, t in texts(docs) for w in [*(t or "").lower().split(), None])
    total = sum(counts.values())
    assert (corpus.tokens, corpus.distinct) == (total, len(counts))
    got = sorted((r["n_tokens"], r["base_score"]) for r in ppm_score.score(docs, corpus).collect())
    expected = sorted((len((t or "").split()) + 1, sum(
        np.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in [*(t or "").lower().split(), None]))
        for _, t in texts(docs))
    assert np.allclose(got, expected)
    # After any context, the probabilities of all bytes sum to one.
    contexts = [int.from_bytes(c) for c in (b"the ", b"zzzz", b"\xff\xff\xff\xff", b"e of")]
    asked = docs.sparkSession.createDataFrame([(c << 8 | b,) for c in contexts for b in range(256)], "key long")
    sums = Counter()
    for r in corpus.log10(asked).collect():
        sums[r["key"] >> 8] += 10 ** r["value"]
    assert set(sums) == set(contexts) and all(abs(x - 1) < 1e-9 for x in sums.values())
    assert ppm_score.score(empty, ppm_score.train(empty)).count() == 0


def test_language_scores_remember_rare_contexts(spark):
    """Grams that stand once in megabytes of text count like all others."""
    rows = [(1, "plain words " * 400_000), (2, "the Quixpf river"), (3, "near Quixpf"), (4, "near Zvybkw")]
    frame = spark.createDataFrame([(a, b, "x", 1) for a, b in rows], SCHEMA)
    corpus = ppm_score.train(frame.where("doc_id < 3"))
    coded = [ppm_score.grams(np.frombuffer(t.lower().encode(), np.uint8), np.array([0, len(t)]))[0] for _, t in rows]
    keys = np.concatenate(coded[:2])
    model = ppm_score.ByteModel.build([
        np.unique(keys & np.uint64((1 << 8 * (k + 1)) - 1), return_counts=True) for k in range(ppm_score.ORDER + 1)])
    got = {r["doc_id"]: r["score"] for r in ppm_score.score(frame, corpus).collect()}
    assert np.allclose([got[i] for i, _ in rows], [model.log10(c).sum() for c in coded])
    assert got[3] > got[4] + 5


def test_quality_classifier_on_unseen_documents(spark, empty):
    rng = random.Random(1)
    rows = [(i, prose(rng, 60) if i % 3 else prose(rng, 60).replace(" ", "%% ")) for i in range(300)]
    frame = spark.createDataFrame([(a, b, "x", 1) for a, b in [*rows, (None, None), (999, "")]], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)], "doc_id long, quality int")
    model = quality_classifier.train(frame, labels)
    scores = {r["doc_id"]: r["score"] for r in quality_classifier.score(frame, model).collect()}
    assert len(scores) == 302 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.3) == (i % 3 > 0) for i in range(200, 300)]) > 0.97
    assert quality_classifier.keep_good(frame, model).columns == frame.columns
    none = quality_classifier.train(frame, labels.limit(0))
    assert {r["score"] for r in quality_classifier.score(frame, none).collect()} == {0.5}
    assert quality_classifier.score(empty, model).count() == 0


def test_pieces_restore_the_text_and_vary(docs, empty):
    got = piece_dropout.encode(docs).collect()
    assert len(got) == docs.count() and all(r["restored"] for r in got)
    assert piece_dropout.encode(empty).count() == 0
    text = "  Two  blanks, a line\n \nand ▁ marks; 中文 é… e.g. unbelievable unbelievable"
    varied = [piece_dropout.Pieces(*piece_dropout.load(), 0.3, seed) for seed in range(5)]
    ids = [p.encode(text) for p in varied]
    assert {p.decode(i) for p, i in zip(varied, ids)} == {text} and len({i.tobytes() for i in ids}) > 1
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], piece_dropout.MODEL))
    plain = text.replace("▁", "_")
    assert piece_dropout.Pieces(*piece_dropout.load(), 0.0).encode(plain).tolist() == model.encode(plain)


def test_every_occurrence_of_a_word_draws_its_own_merges(monkeypatch):
    make = lambda: piece_dropout.Pieces(*piece_dropout.load(), 0.1)
    pieces, text = make(), "unbelievable " * 500
    assert len({pieces.encode("unbelievable", doc).tobytes() for doc in range(500)}) > 5
    ids = pieces.encode(text)
    words = " ".join(pieces.bytes[i].decode() + "|" for i in ids.tolist()).split("  ")
    assert pieces.decode(ids) == text and len(set(words)) > 5
    # Each merge is skipped with the chance asked for.
    gaps = pieces._gaps(7, np.arange(20_000), 0)
    assert all(abs((gaps >= n).mean() - 0.9 ** n) < 0.02 for n in range(1, 20))
    # Words too long to be kept are cut in the same way.
    monkeypatch.setattr(piece_dropout, "KEPT_LENGTH", 0)
    assert make().encode(text).tolist() == ids.tolist()


def test_merges_side_by_side_equal_a_plain_loop(docs):
    """The loop looks at all neighbours for each merge and asks for the same draws."""
    pieces = piece_dropout.Pieces(*piece_dropout.load(), 0.2)

    def plain(unit, skips):
        parts, held, skip, n = ["▁" if c == " " else "\0" if c == "▁" else c for c in unit], set(), next(skips), 0
        while True:
            spans = [(pieces.ranks.get(a + b), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            start = lambda i: sum(map(len, parts[:i]))
            open_ = [(r, i) for r, i in spans if r is not None and (start(i), r) not in held]
            if not open_:
                break
            rank, i = min(open_)
            if n == skip:
                held.add((start(i), rank))
                skip = next(skips)
            else:
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            n += 1
        return [x for p in parts for x in ([pieces.ids[p]] if p in pieces.ids else [
            pieces.first_byte + b for b in p.replace("\0", "▁").encode()])]

    rows = [(7, "unbelievable  underpinnings,\n\n日本語 ▁é \U0001F600 " + "ab" * 40), (8, ""), (2**63 - 1, " "), *texts(docs)[:20]]
    rows = [(doc or 0, text or "") for doc, text in rows]
    ids, ends = pieces.encode_all([text for _, text in rows], [doc for doc, _ in rows])
    for (doc, text), a, b in zip(rows, ends, ends[1:]):
        key = int(piece_dropout.mix(np.array([doc], np.uint64) + piece_dropout.mix(np.array([0], np.uint64)))[0]) >> 1
        units = piece_dropout._UNIT.findall(" " + text) if text else []
        assert ids[a:b].tolist() == [i for place, unit in enumerate(units) for i in plain(unit, pieces._skips(key, place))]
        assert pieces.decode(ids[a:b]) == text


def test_connect_reaches_what_brute_force_reaches():
    rng = np.random.default_rng(4)
    pool = np.arange(200)
    sets = [np.sort(rng.choice(pool[k % 3 * 60:k % 3 * 60 + 70], 60, replace=False)) for k in range(40)]
    jaccard = lambda a, b: len(np.intersect1d(a, b)) / len(np.union1d(a, b))
    rows = [(k, 1 - jaccard(sets[0], s), s) for k, s in enumerate(sets)]
    found = jaccard_join.connect(rows, [(*r, False) for r in rows])

    def groups(pairs):
        label = list(range(len(sets)))
        for a, b in pairs:
            label = [label[a] if x == label[b] else x for x in label]
        return {frozenset(k for k, x in enumerate(label) if x == y) for y in label}

    assert groups(found) == groups((a, b) for a in range(40) for b in range(a) if jaccard(sets[a], sets[b]) >= 0.75)
