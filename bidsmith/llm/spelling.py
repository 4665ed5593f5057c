"""Spelling variants: frequent words one letter apart, each led to its most usual form.

Words are arranged in a trie whose levels are not letters but counts: how many letters of
the first group a word has, then of the second, and so on.  One inserted, deleted or
replaced letter changes these counts by one letter too many, one too few, or one of each.
So a search walks down the trie with a budget of one surplus and one deficit, for many words
at once, and only words that reach the same leaf are compared letter by letter.

The trie is spread over the cluster by coarser counts.  As one edit shifts them by a few
known amounts, a word is sent only to the parts that can hold its neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidsmith.session import shared_dir

SHORTEST = 6
LEAST_COUNT = 5
# A form must be this many times as frequent as the word it replaces.
TIMES = 5
# Letters belong to the group of their code point modulo this number.
GROUPS = 16
# Nodes with up to this many words are leaves.
LEAF = 32
# Words of one part of the trie, about, and pairs compared at once.
PART_WORDS = 50_000
PAIRS = 500_000

_UPPER = "".join(map(chr, range(ord("A"), ord("Z") + 1)))


def letter_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id` and `word`: every run of Latin letters of every text, A-Z lower-cased; none for null."""
    text = F.translate(F.col(text_col).cast("string"), _UPPER, _UPPER.lower())
    runs = F.explode(F.split(text, "[^a-zÀ-ÿ]+"))
    return docs.select(F.col(id_col).alias("id"), runs.alias("word")).where("word <> ''")


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words laid end to end, and where each word begins."""
    ends = np.cumsum([0, *map(len, words)])
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32), ends


def letter_counts(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Letters of each group (columns) in each word (rows)."""
    n = len(ends) - 1
    row = np.repeat(np.arange(n), np.diff(ends))
    return np.bincount(row * GROUPS + codes % GROUPS, minlength=n * GROUPS).reshape(n, GROUPS)


def candidates(held: np.ndarray, asked: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (asked row, held row) whose counts differ by at most one surplus and one deficit.

    `held` must be sorted by its columns, first column first: a node of the trie is then a
    range of rows.  All words that can still pass a node go down together.
    """
    everyone = np.arange(len(asked))
    stack = [(0, 0, len(held), everyone, np.zeros(len(asked), int), np.zeros(len(asked), int))]
    while stack:
        depth, lo, hi, who, surplus, deficit = stack.pop()
        if not len(who) or lo == hi:
            continue
        if hi - lo <= LEAF or depth == GROUPS:
            for begin in range(0, len(who), 4096):
                some = who[begin:begin + 4096]
                apart = asked[some][:, None, depth:] - held[lo:hi][None, :, depth:]
                fits = (np.maximum(apart, 0).sum(2) + surplus[begin:begin + 4096, None] <= 1)
                fits &= (np.maximum(-apart, 0).sum(2) + deficit[begin:begin + 4096, None] <= 1)
                i, j = np.nonzero(fits)
                yield some[i], j + lo
            continue
        column = held[lo:hi, depth]
        bounds = [lo, *(np.flatnonzero(np.diff(column)) + lo + 1), hi]
        for a, b in zip(bounds, bounds[1:]):
            apart = asked[who, depth] - held[a, depth]
            more, less = surplus + np.maximum(apart, 0), deficit + np.maximum(-apart, 0)
            fits = (more <= 1) & (less <= 1)
            stack.append((depth + 1, a, b, who[fits], more[fits], less[fits]))


def one_edit_apart(a: tuple[np.ndarray, np.ndarray], i: np.ndarray, b: tuple[np.ndarray, np.ndarray],
                   j: np.ndarray) -> np.ndarray:
    """Whether words i of `a` and j of `b` (as from `_codes`) differ by exactly one edit."""
    (codes_a, ends_a), (codes_b, ends_b) = a, b
    len_a, len_b = np.diff(ends_a)[i], np.diff(ends_b)[j]
    shorter = np.minimum(len_a, len_b)
    found = np.zeros(len(i), bool)
    order = np.argsort(shorter, kind="stable")
    begin = 0
    while begin < len(order):
        # Long words are compared fewer at a time.
        size = max(1, PAIRS * 8 // max(1, int(shorter[order[min(begin + PAIRS, len(order)) - 1]])))
        at = order[begin:begin + min(size, PAIRS)]
        begin += len(at)
        step = np.arange(int(shorter[at].max()) + 1)
        inside = step < shorter[at, None]

        def agree(from_a: np.ndarray, from_b: np.ndarray) -> np.ndarray:
            """Letters that agree before the first that does not."""
            same = codes_a[np.clip(from_a, 0, len(codes_a) - 1)] == codes_b[np.clip(from_b, 0, len(codes_b) - 1)]
            return (~(same & inside)).argmax(1)

        head = agree(ends_a[i[at], None] + step, ends_b[j[at], None] + step)
        tail = agree(ends_a[i[at] + 1, None] - 1 - step, ends_b[j[at] + 1, None] - 1 - step)
        equal_size = len_a[at] == len_b[at]
        found[at] = np.where(equal_size, head + tail == shorter[at] - 1,
                             (abs(len_a[at] - len_b[at]) == 1) & (head + tail >= shorter[at]))
    return found


def _compare(held: pa.Table, asked: pa.Table) -> pa.Table:
    """Per asked word: how many held words are near, and the most frequent of them."""
    words = held.column("word").to_pylist()
    n = held.column("n").to_numpy()
    askers = asked.column("asker").to_pylist()
    count, best = np.zeros(len(askers), np.int64), np.full(len(askers), len(words))
    if words and askers:
        usual = sorted(range(len(words)), key=lambda k: (-n[k], words[k]))
        words, n = [words[k] for k in usual], n[usual]
        ours, theirs = _codes(words), _codes(askers)
        vectors = letter_counts(*ours)
        order = np.lexsort(vectors.T[::-1])
        waiting: list[tuple[np.ndarray, np.ndarray]] = []

        def settle() -> None:
            i, j = (np.concatenate(x) for x in zip(*waiting))
            waiting.clear()
            near = one_edit_apart(theirs, i, ours, j)
            np.add.at(count, i[near], 1)
            np.minimum.at(best, i[near], j[near])

        for i, j in candidates(vectors[order], letter_counts(*theirs)):
            waiting.append((i, order[j]))
            if sum(len(x) for x, _ in waiting) >= PAIRS:
                settle()
        if waiting:
            settle()
    met = np.flatnonzero(count)
    return pa.table({"word": pa.array([askers[k] for k in met], pa.string()), "n_near": count[met],
                     "near": pa.array([words[best[k]] for k in met], pa.string()),
                     "near_n": pa.array(n[best[met]] if len(met) else [], pa.int64())})


def near_words(words: DataFrame) -> DataFrame:
    """`word`, `n_near`, and `near` with `near_n`, the most frequent near word, for words that have any.

    `words` holds distinct words and their counts `n`; ties go to the first in code-point order.
    """
    total = words.count()
    # One more class of letters for every tenfold of words keeps the parts small.
    classes = 3 + max(0, int(log(max(total, 1) / 1e5, 10)))
    unit = [1000 ** k for k in range(classes)]
    of_letter = F.element_at(F.array(*[F.lit(u).cast("long") for u in unit]),
                             (F.ascii(F.col("x")) % GROUPS % classes + 1).cast("int"))
    # The key adds up one number per letter, so an edit changes it by a difference of two of them.
    letters = words.select("word", "n", F.explode(F.split("word", "")).alias("x")).where("x <> ''")
    keyed = letters.groupBy("word", "n").agg(F.sum(of_letter).alias("key")).checkpoint()
    steps = sorted({a - b for a in [0, *unit] for b in [0, *unit]})
    sizes = keyed.groupBy("key").agg(F.ceil(F.count("*") / F.lit(PART_WORDS)).cast("int").alias("parts"))
    held = keyed.join(sizes, "key").select("key", F.pmod(F.xxhash64("word"), "parts").cast("int").alias("part"), "word", "n")
    asked = keyed.select(F.explode(F.array(*[F.col("key") + F.lit(s) for s in steps])).alias("key"), "word")
    asked = asked.join(sizes, "key").select(
        "key", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "word")
    asked = asked.toDF("to_key", "to_part", "asker")
    found = held.groupBy("key", "part").cogroup(asked.groupBy("to_key", "to_part")).applyInArrow(
        _compare, "word string, n_near long, near string, near_n long")
    first = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word")))
    found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), first.alias("first"))
    return found.select("word", "n_near", F.col("first.word").alias("near"), (-F.col("first.less")).alias("near_n"))


def spelling_variants(occurrences: DataFrame, word_col: str = "word", shortest: int = SHORTEST,
                      least_count: int = LEAST_COUNT, times: int = TIMES) -> DataFrame:
    """`word`, `form`, `root`, `n`, `n_near` and `form_n` of every frequent word.

    `occurrences` has one row per use of a word; null words and other columns are ignored.
    A word's form is its most frequent near word, if that is `times` as frequent, else null.
    Its root is where its chain of forms ends, itself if it has none.  Without any words
    of `shortest` letters and `least_count` uses the result is empty.
    """
    shared_dir(occurrences.sparkSession)
    words = occurrences.select(F.col(word_col).alias("word")).where(F.length("word") >= shortest)
    words = words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count).checkpoint()
    near = words.join(near_words(words), "word", "left")
    has_form = F.col("near_n") >= times * F.col("n")
    forms = near.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                        F.when(has_form, F.col("near")).alias("form"),
                        F.when(has_form, F.col("near_n")).alias("form_n")).checkpoint()
    # Each form is `times` as frequent as the one before, which bounds the length of a chain;
    # every round doubles the steps taken.
    most = words.agg(F.max("n")).first()[0] or 1
    roots = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(ceil(log(max(2.0, log(max(most / least_count, 1)) / log(times) + 1), 2))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
