"""Text operators against plain Python versions, over rows made up for these tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from bidsmith.llm.decontaminate import benchmark_hits
from bidsmith.llm.language_id import identify_language
from bidsmith.llm.language_model import BACKOFF, ORDER, _distinct, score_documents
from bidsmith.llm.passages import COVERS, remove_repeated_passages
from bidsmith.llm.personal_data import replace_personal_data
from bidsmith.llm.simhash import fingerprint, near_duplicates

SCHEMA = "doc_id long, text string, hash long, block string"


@pytest.fixture(scope="module")
def texts():
    """Random words with shared passages, copies, odd spaces, nulls and repeated rows; made up."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["Ärger", "naïve", "X-Y", "the", "THE"]
    shared = [rng.choice(words) for _ in range(80)]
    rows = []
    for i in range(40):
        own = [rng.choice(words) for _ in range(rng.randrange(1, 120))]
        if i % 3 == 0:
            cut = rng.randrange(0, 25)
            own[len(own) // 2 : len(own) // 2] = shared[cut : cut + 55]
        rows.append((i, rng.choice([" ", "\n", " \t "]).join(own)))
    rows += [(40, rows[3][1]), (41, rows[3][1] + " end"), (42, None), (43, ""), (44, " \n "), (None, rows[3][1]), (7, rows[7][1]),
             (45, "long " * 20000)]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 1, "x") for i, t in texts], SCHEMA).repartition(3)


def by_text(rows):
    return sorted(rows, key=repr)


def split(text, lower=False):
    text = text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text) if lower else text)


def test_covers_meet_every_shift():
    for period, cover in COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("window", [5, 50])
def test_repeated_passages(docs, texts, window):
    lowest = {}
    for i, t in texts:
        w = split(t)
        for k in range(len(w) - window + 1):
            run = tuple(w[k : k + window])
            lowest[run] = min(lowest.get(run, math.inf), math.inf if i is None else i)
    expected = []
    for i, t in texts:
        w = split(t)
        keep = [True] * len(w)
        for k in range(len(w) - window + 1):
            if lowest[tuple(w[k : k + window])] < (math.inf if i is None else i):
                keep[k : k + window] = [False] * window
        expected.append((i, " ".join(x for x, y in zip(w, keep) if y), len(w), keep.count(False)))
    got = remove_repeated_passages(docs, window=window).collect()
    assert by_text(map(tuple, got)) == by_text(expected)


def test_benchmark_hits(spark, docs, texts):
    items = [(1, " ".join(split(texts[0][1])[3:30])), (2, "the"), (3, None), (4, "!!"), (None, "w1 w2"), (1, "w3")]
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    words = lambda t: re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for item, t in items:
        w = words(t)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add(item)
    expected = []
    for i, t in texts:
        w, hit, found = words(t), set(), set()
        for run, owners in windows.items():
            for k in range(len(w) - len(run) + 1):
                if tuple(w[k : k + len(run)]) == run:
                    hit |= set(range(k, k + len(run)))
                    found |= owners - {None}
        expected.append((i, len(w), len(hit), sorted(map(str, found))))
    got = benchmark_hits(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert by_text((r["id"], r.n_words, r.n_hit, r["items"]) for r in got.collect()) == by_text(expected)
    nothing = benchmark_hits(docs, spark.createDataFrame([], "item_id long, text string"))
    assert nothing.where("n_hit = 0 and size(items) = 0").count() == len(texts)


def test_near_duplicates(docs, texts):
    def plain(t):
        w = split(t, lower=True)
        hashes = [xxhash.xxh64_intdigest(" ".join(w[i : i + 3]).encode(), 42) for i in range(max(1, len(w) - 2))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [plain(t) for _, t in texts]
    assert prints == [fingerprint((t or "").encode()) for _, t in texts]
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 2:
                group = [group[j] if g == group[i] else g for g in group]
    lowest = {g: min((i for (i, _), h in zip(texts, group) if h == g and i is not None), default=None) for g in group}
    expected = [(i, p - (p >> 63 << 64), lowest[g]) for (i, _), p, g in zip(texts, prints, group)]
    assert by_text(map(tuple, near_duplicates(docs).collect())) == by_text(expected)


def test_language_model(docs, texts):
    got = score_documents(docs, F.col("doc_id") % 5 == 0).collect()
    counts = {}
    for i, t in texts:
        if i is None or i % 5:
            for w in [*split(t, lower=True), None]:
                counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    expected = []
    for i, t in texts:
        w = [*split(t, lower=True), None]
        base = sum(math.log10((counts.get(x, 0) + 1) / (total + len(counts) + 1)) for x in w)
        expected.append((i, i is not None and i % 5 == 0, len(w), sum(x in counts for x in w), total, round(base, 3)))
    assert by_text((*tuple(r)[:5], round(r.base_score, 3)) for r in got) == by_text(expected)
    assert all(r.score < 0 for r in got)


def test_language_model_keeps_rare_contexts(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choice(["Tea", "milk", "für", "sugar", "salt"]) for _ in range(30))) for i in range(20)]
    rows += [(20, "ab " * 400_000), (21, "rare milk"), (22, None), (None, "xyz")]
    got = score_documents(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 4 == 1).collect()
    arcs = [Counter() for _ in range(ORDER)]
    steps = {}
    for i, t in rows:
        data = b"\n" * (ORDER - 1) + " ".join((t or "").split()).encode().lower() + b"\n"
        steps[i] = Counter(data[k : k + ORDER] for k in range(len(data) - ORDER + 1))
        if i is None or i % 4 != 1:
            for run, n in steps[i].items():
                for length in range(ORDER):
                    arcs[length][run[ORDER - 1 - length :]] += n
    seen, kinds = Counter(), Counter()
    for level in arcs:
        for arc, n in level.items():
            seen[arc[:-1]] += n
            kinds[arc[:-1]] += 1

    def probability(arc):
        below = probability(arc[1:]) if len(arc) > 1 else 1 / 256
        context = arc[:-1]
        backoff = BACKOFF * kinds[context]
        return (arcs[len(context)][arc] + backoff * below) / (seen[context] + backoff) if seen[context] else below

    for r in got:
        assert r.score == pytest.approx(sum(n * math.log10(probability(run)) for run, n in steps[r.id].items()), rel=1e-5)


def test_language_model_reads_six_bytes_back(spark):
    rows = [(1, "kabcdex"), (1, "mabcdey")] * 5 + [(0, "kabcdey"), (0, "mabcdex")]
    got = score_documents(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") == 0)
    mean = {r.id: r.mean for r in got.groupBy("id").agg(F.avg("score").alias("mean")).collect()}
    assert mean[1] > mean[0] + 0.3


def test_personal_data(spark):
    # Made-up people and numbers.
    rows = ["Mail Bob.Lee42@mail8.example.com or bob.lee42@mail8.example.com", "at 198.51.100.7. Card 4000 1234 5678 9017, 4000123456789017",
            "Call +1 (988) 555-2485", "Mr. John Smith, Mrs Anna Smith", "nothing here", None, "", "a." * 5000 + "1" * 5000]
    found = replace_personal_data(spark.createDataFrame([(i, t, 9) for i, t in enumerate(rows)], "i int, text string, n_replaced int"), "k")
    new = {r.i: r.text for r in found.collect()}
    assert [new[i] for i in (4, 5, 6, 7)] == rows[4:]
    first, second = re.findall(r"\S+@\S+", new[0])
    assert first == second != "bob.lee42@mail8.example.com"
    spaced, plain = re.search(r"Card (.*), (\d+)", new[1]).groups()
    assert spaced.replace(" ", "") == plain and re.fullmatch(r"(\d{4} ){3}\d{4}", spaced) and plain != "4000123456789017"
    assert re.fullmatch(r"Call \+\d \(\d{3}\) \d{3}-\d{4}", new[2]) and "988" not in new[2]
    he, she = re.fullmatch(r"Mr\. (.*), Mrs (.*)", new[3]).groups()
    assert he.split()[1] == she.split()[1] and he.split()[0].endswith("n") and she.split()[0].endswith("na")


def test_secrets_in_any_spelling(spark):
    # Made-up credentials.
    token = "q7Zt0aXk29LmPw4sVb81"
    labels = ['token = "', 'TOKEN = "', 'token: "', 'api_key="', "API-Key: ", '"access_token": "', "client_secret=", "secretKey = '"]
    rows = [(label, token) for label in labels] + [(label, "hunter42x") for label in ("password=", "password: ", "DB_PASSWORD = '", "Pwd:")]
    rows += [("password=", f"**{c}***") for c in "abcdefghijklmnopqrstuvwxyz"] + [("password: ", "секретно")]
    plain = ["The token is old: see below", "password: ********", "Secret: none"]
    docs = spark.createDataFrame([(i, f"x {a}{b}' y") for i, (a, b) in enumerate(rows)] + [(100 + i, t) for i, t in enumerate(plain)], "i int, text string")
    new = {r.i: r.text for r in replace_personal_data(docs, "k").collect()}
    assert [new[100 + i] for i in range(len(plain))] == plain
    drawn = {}
    for i, (label, value) in enumerate(rows):
        assert new[i].startswith(f"x {label}") and new[i].endswith("' y") and value not in new[i]
        drawn.setdefault(value, set()).add(new[i][len(label) + 2 : -3])
    assert all(len(found) == 1 for found in drawn.values()) and len(set.union(*drawn.values())) == len(drawn)


def test_language_id(spark):
    # Made-up words of two invented languages.
    rng = random.Random(1)
    make = lambda parts: " ".join("".join(rng.choices(parts, k=3)) for _ in range(30))
    rows = [(i, make(["ka", "to", "mi"]) if i % 2 else make(["sch", "ung", "el"]), "ab"[i % 2]) for i in range(120)]
    rows += [(200, None, "a"), (201, "12 !", "a"), (202, "", None)]
    found = identify_language(spark.createDataFrame(rows, "doc_id int, text string, lang string"), F.col("doc_id") < 80).collect()
    assert all(r.lang_pred == (r.lang if r.doc_id < 200 else "und") for r in found)
    assert all(0 <= r.lang_score <= 1 for r in found)


def test_short_entities_get_distinct_surrogates(spark):
    """More short addresses and one-letter-apart names than their format has surrogates for; made up."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    rows = [(i, f"write to {a}@{b}.com now") for i, (a, b) in enumerate((a, b) for a in letters for b in letters)]
    found = replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()
    assert len({r.text for r in found}) == len(rows) == 676
    assert all(r.text.startswith("write to ") and r.text.endswith(".example now") for r in found)


def test_language_of_little(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, None)], "doc_id long, text string, lang string")
    assert {(r.lang_pred, r.lang_score) for r in identify_language(docs, F.lit(True)).collect()} == {("und", 0.0)}
    assert identify_language(docs.limit(0), F.lit(True)).count() == 0


def test_other_numbers_stay(spark):
    """Time stamps and order numbers are no cards, alone or beside one; made up."""
    rows = [(1, "at 1704067207179 ms"), (2, "order 4000 1234 5678 9010"), (3, "1704067207179 paid by 4000123456789017"), (4, "1704067207179")]
    found = replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()
    new = {r.doc_id: (r.text, r.n_replaced) for r in found}
    assert [new[i] for i in (1, 2, 4)] == [(text, 0) for i, text in rows if i != 3]
    assert new[3][0].startswith("1704067207179 paid by ") and not new[3][0].endswith("4000123456789017") and new[3][1] == 1


def test_personal_data_of_no_rows(spark):
    assert replace_personal_data(spark.createDataFrame([], "doc_id long, text string"), "key").count() == 0


def test_distinct_arcs_stand_in_order():
    assert _distinct(np.array([7, -2, 7, 1 << 60, -2])).tolist() == [-2, 7, 1 << 60]
    assert _distinct(np.zeros(0, np.int64)).tolist() == []
