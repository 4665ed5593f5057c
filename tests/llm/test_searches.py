"""Hard negatives, license notices and spelling variants against plain versions, on rows made up for these tests."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from bidsmith.llm import negatives, spelling
from bidsmith.llm.licenses import CONTAINMENT, NOTICES, find_licenses
from bidsmith.llm.negatives import hard_negatives
from bidsmith.llm.spelling import letter_runs, spelling_variants

VECTORS = "vec_id long, embedding array<double>, label string, id long"


@pytest.mark.parametrize("part_rows", [negatives.PART_ROWS, 100])
def test_hard_negatives_equal_a_full_search(spark, monkeypatch, part_rows):
    monkeypatch.setattr(negatives, "PART_ROWS", part_rows)
    monkeypatch.setattr(negatives, "PER_CENTROID", 60)
    rng = np.random.default_rng(4)
    x = np.rint(rng.normal(size=(700, 8)) * 20 + 5 * rng.normal(size=(7, 8))[np.arange(700) % 7])
    x[300:420] = x[50]  # a large group of copies: all ties
    label = rng.choice(["a", "b", "c"], 700)
    rows = [(i, v.tolist(), str(c), 1) for i, (v, c) in enumerate(zip(x, label))]
    odd = [(1000, None, "a", 1), (1050, [1.0] * 8, None, 1), (1100, [float("nan")] * 8, "a", 1), (1150, [None] * 8, "a", 1),
           (1200, [1.0], "a", 1), (None, [1.0] * 8, "a", 1), rows[50]]
    table = spark.createDataFrame(rows + odd, VECTORS)
    found = sorted(tuple(r) for r in hard_negatives(table, F.col("vec_id") % 50 == 0).collect())
    expected = []
    for a in range(0, 700, 50):
        scores = x @ x[a]
        best = np.argsort(-scores, kind="stable")
        for p in [i for i in best if label[i] == label[a] and i != a][:5]:
            near = [i for i in best if label[i] != label[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            expected += [(a, p, k, n, scores[p], scores[n]) for k, n in enumerate(near[:3], 1)]
    assert found == sorted(expected) and found


def test_hard_negatives_of_little(spark):
    assert hard_negatives(spark.createDataFrame([], VECTORS), F.lit(True)).count() == 0
    alone = spark.createDataFrame([(0, [1.0, 2.0], "a", 1)], VECTORS)
    assert hard_negatives(alone, F.lit(True)).count() == 0


def plain(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_licenses_equal_a_plain_scan(spark):
    texts = [n for _, n in NOTICES] + [n.upper() + " x " + m for (_, n), (_, m) in zip(NOTICES, NOTICES[3:])]
    texts += [None, "", " \n", "MIT-License mit license", "mit", "license", "the license of MIT; license", "x " * 30_000 + NOTICES[4][1],
              NOTICES[6][1].replace("the GNU", "a"), "released under license", "ünder CC BY 4.0", "licensed under CC"] + ["MIT license"] * 2
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    found = find_licenses(docs).collect()
    assert len(found) == len(texts)
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    for r in found:
        words = plain(texts[r.doc_id])
        places = sorted((k, label) for p, label in phrases.items() for k in range(len(words)) if tuple(words[k:k + len(p)]) == p)
        labels = set()
        for label, notice in NOTICES:
            sought = set(plain(notice))
            size = len(plain(notice))
            if any(len(sought & set(words[k:k + size])) / len(sought) >= CONTAINMENT for k in range(len(words))):
                labels.add(label)
        assert r.n_words == len(words)
        assert sorted((p.start, p.label) for p in r.phrases) == places
        assert {b.label for b in r.blocks} == labels
        assert all(CONTAINMENT <= b.score <= 1 and b.start + b.words <= len(words) for b in r.blocks)
    assert find_licenses(docs.limit(0)).count() == 0


@pytest.mark.parametrize("part_words", [spelling.PART_WORDS, 40])
def test_spelling_variants_equal_all_edits(spark, monkeypatch, part_words):
    monkeypatch.setattr(spelling, "PART_WORDS", part_words)
    rng = np.random.default_rng(8)
    letters = list("abcdeé")
    base = ["".join(rng.choice(letters, rng.integers(5, 9))) for _ in range(150)]
    words = set(base) | {w[:2] + str(rng.choice(letters)) + w[3:] for w in base} | {w[:3] + w[4:] for w in base} | {"ab" * 4000, "ab" * 4000 + "a"}
    counts = {w: int(rng.choice([1, 4, 5, 7, 30, 200])) for w in sorted(words)} | {"ab" * 4000: 6}
    rows = [(w, 1) for w, n in counts.items() for _ in range(n)] + [(None, 1), ("", 1)]
    found = spelling_variants(spark.createDataFrame(rows, "word string, n int")).collect()
    known = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    assert {r.word: r.n for r in found} == known
    form = {r.word: r.form for r in found}
    for r in found:
        w = r.word
        near = set()
        if len(w) < 100:
            for i in range(len(w) + 1):
                near |= {w[:i] + w[i + 1:]} | {w[:i] + c + rest for c in letters for rest in (w[i:], w[i + 1:])}
        near = sorted((near - {w}) & known.keys(), key=lambda v: (-known[v], v))
        best = near[0] if near and known[near[0]] >= 5 * r.n else None
        if len(w) < 100:
            assert (r.n_near, r.form, r.form_n) == (len(near), best, known.get(best))
        last = w
        while form[last]:
            last = form[last]
        assert r.root == last
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_letter_runs(spark):
    docs = spark.createDataFrame([(1, "Ab-cd É9xÿ"), (2, None), (3, ""), (4, "日本")], "doc_id long, text string")
    assert [tuple(r) for r in letter_runs(docs).collect()] == [(1, "ab"), (1, "cd"), (1, "É"), (1, "xÿ")]
