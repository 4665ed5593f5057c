"""Sampled segmentations of texts into the pieces of a SentencePiece vocabulary, and back.

All ways to cut a text into pieces form a lattice whose arcs are weighted by the
frequency rank of their pieces.  Distinct segmentations are drawn from it without
replacement by the Gumbel-top-k rule: every set of segmentations has a bound, the
largest of the perturbed log-probabilities in it.  A best-first (A*) search opens the
set with the highest bound, emits the segmentation that attains it, and splits the
rest of the set by the first arc that differs.

Texts are cut into words only where no piece of the vocabulary can stand, so the
lattice of a text is the chain of its words' lattices.  Tasks keep those of the words
they have met lately, with the probabilities that sums from the end of a word give its arcs.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from heapq import heappop, heappush
from itertools import count
from math import exp, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidsmith.llm.words import mix

SAMPLES = 2
# Exponent of the rank law that gives pieces their weights; higher values sample closer to the best.
SHARPNESS = 2.0
_KEPT_WORDS = 500_000
_WORDS_AT_ONCE = 10_000
# Stands behind each word; no character has this number.
_END = 0x1FFFFF
_LETTER = r"[^\W\d_]"


def word_pattern(pieces: list[str]) -> re.Pattern:
    """Cuts texts into words that no piece reaches across.

    Characters that stand in no longer piece are words of their own.  Other words end
    before a space, and before any other character that is no letter, if pieces do so too.
    """
    joined = {char for piece in pieces if len(piece) > 1 for char in piece}
    alone = re.escape("".join(chr(i) for i in range(128) if chr(i) not in joined and chr(i) != " "))
    lone, other = (f"[{alone}]|", alone) if alone else ("", "")
    for pattern in (f"{lone} *(?:(?!{_LETTER})[^ {other}])*{_LETTER}+| *[^ {other}]+| +", f"{lone} *[^ {other}]+| +"):
        if all(len(re.findall(pattern, piece)) == 1 for piece in pieces):
            return re.compile(pattern)
    return re.compile(r"(?s:.+)")


def _utf8_length(codes: np.ndarray) -> np.ndarray:
    return 1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000)


def _pick(weights: list[float], rng: np.random.Generator) -> int:
    """A place drawn in proportion to log-weights."""
    top = max(weights)
    reach = np.cumsum([exp(w - top) for w in weights])
    return min(int(np.searchsorted(reach, rng.random() * reach[-1], side="right")), len(weights) - 1)


@dataclass
class Cut:
    """One segmentation of a text: its pieces, where each word's pieces begin, and the words' log-probabilities."""

    pieces: np.ndarray
    begin: np.ndarray
    logs: np.ndarray

    def word(self, i: int) -> list[int]:
        return self.pieces[self.begin[i] : self.begin[i + 1]].tolist()

    def turned(self, i: int, pieces: list[int], log_prob: float, after: Cut) -> Cut:
        """This one up to word `i`, other pieces for that word, and the words of `after` behind it."""
        shift = self.begin[i] + len(pieces) - after.begin[i + 1]
        return Cut(np.concatenate([self.pieces[: self.begin[i]], pieces, after.pieces[after.begin[i + 1] :]]).astype(np.int32),
                   np.concatenate([self.begin[: i + 1], after.begin[i + 1 :] + shift]),
                   np.concatenate([self.logs[:i], [log_prob], after.logs[i + 1 :]]))


class Vocabulary:
    """Pieces with their log-weights, and the lattices of the words read so far.

    A character that is no piece is spelled in bytes.  Until the end it counts as one piece, -1 - character.
    """

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.vocab_size())
        self.text = [model.id_to_piece(i).replace("▁", " ") for i in ids]
        self.byte = {i: int(self.text[i][3:5], 16) for i in ids if model.is_byte(i)}
        self.of_byte = np.zeros(256, np.int32)
        self.of_byte[list(self.byte.values())] = list(self.byte)
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.byte_cost = SHARPNESS * log(len(plain) + 10)
        self.longest = max(len(self.text[i]) for i in plain)
        self.words = word_pattern([self.text[i] for i in plain])
        # The pieces as a tree of characters: `step` holds node << 21 | character in order, `node` where each leads.
        nodes, ends = {}, {}
        for rank, i in enumerate(plain):
            at = 0
            for char in self.text[i]:
                at = nodes.setdefault(at << 21 | ord(char), len(nodes) + 1)
            ends[at] = i, SHARPNESS * log(rank + 10)
        self.step = np.array(sorted(nodes), np.int64)
        self.node = np.array([nodes[s] for s in self.step.tolist()], np.int64)
        self.piece, self.cost = np.full(len(nodes) + 1, -1, np.int32), np.full(len(nodes) + 1, np.inf)
        for at, (i, cost) in ends.items():
            self.piece[at], self.cost[at] = i, cost
        self.root = np.zeros(_END + 1, np.int32)
        self.root[self.step[self.step <= _END]] = self.node[self.step <= _END]
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        # Per place its first arc; per arc its piece, the places it passes and its log-probability.
        self.first, self.arc, self.length, self.log_prob = array("q", [0]), array("i"), array("b"), array("f")

    def learn(self, texts: list[str]) -> list[np.ndarray]:
        """Where the lattices of each text's words begin; those of new words are prepared all at once."""
        if len(self.known) > _KEPT_WORDS:
            self.forget()
        found = [self.words.findall(" " + text) for text in texts]
        words = sorted(set().union(*found) - self.known.keys(), key=len, reverse=True)
        for i in range(0, len(words), _WORDS_AT_ONCE):
            self.prepare(words[i : i + _WORDS_AT_ONCE])
        return [np.fromiter(map(self.known.__getitem__, own), np.int64, len(own)) for own in found]

    def arcs(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per place and length, the piece that begins there and its cost."""
        piece, cost = np.zeros((len(codes), self.longest), np.int32), np.full((len(codes), self.longest), np.inf)
        at = np.flatnonzero(self.root[codes])
        node = self.root[codes[at]].astype(np.int64)
        piece[at, 0], cost[at, 0] = self.piece[node], self.cost[node]
        for k in range(1, self.longest):
            inside = at + k < len(codes)
            at, node = at[inside], node[inside]
            step = node << 21 | codes[at + k]
            found = np.minimum(np.searchsorted(self.step, step), len(self.step) - 1)
            fits = self.step[found] == step
            at, node = at[fits], self.node[found[fits]]
            piece[at, k], cost[at, k] = self.piece[node], self.cost[node]
        bare = np.flatnonzero(np.isinf(cost[:, 0]) & (codes != _END))
        piece[bare, 0], cost[bare, 0] = -1 - codes[bare], _utf8_length(codes[bare]) * self.byte_cost
        return piece, cost

    def prepare(self, words: list[str]) -> None:
        """Add the lattices of new words, longest first."""
        codes = np.frombuffer(" ".join([*words, ""]).encode("utf-32-le"), np.uint32).astype(np.int64)
        length = np.array([len(w) for w in words])
        end = np.cumsum(length + 1) - 1
        codes[end] = _END
        piece, cost = self.arcs(codes)
        # From the end of all words at once: the log-weight of all ways on from each place.
        total, logs = np.full(len(codes) + self.longest, -np.inf), np.zeros(cost.shape, np.float32)
        total[end] = 0.0
        total_on = np.lib.stride_tricks.sliding_window_view(total, self.longest)
        for back in range(1, int(length[0]) + 1):
            at = end[: np.searchsorted(-length, -back, side="right")] - back
            reach, row = min(back, self.longest), np.arange(len(at))
            ways = total_on[at + 1, :reach] - cost[at, :reach]
            top = ways.argmax(axis=1)
            best = ways[row, top]
            ways -= best[:, None]
            others = np.exp(ways)
            others[row, top] = 0
            # The likeliest arc's log-probability is exact even where the others weigh next to nothing.
            others = np.log1p(others.sum(axis=1))
            total[at] = best + others
            logs[at, :reach] = ways - others[:, None]
        # Long pieces are likelier, so they come first.
        place, short = np.nonzero(np.isfinite(cost[:, ::-1]))
        step = self.longest - 1 - short
        self.known.update(zip(words, (len(self.first) - 1 + end - length).tolist()))
        self.first.frombytes((self.first[-1] + np.cumsum(np.bincount(place, minlength=len(codes)))).astype(np.int64).tobytes())
        self.arc.frombytes(piece[place, step].tobytes())
        self.length.frombytes((step + 1).astype(np.int8).tobytes())
        self.log_prob.frombytes(logs[place, step].tobytes())

    def walk(self, place: np.ndarray, key: np.ndarray) -> Cut:
        """A way drawn through each of the lattices that begin at `place`; `key` seeds each draw."""
        first, arcs, length, log_prob = (
            np.frombuffer(x, t) for x, t in ((self.first, "i8"), (self.arc, "i4"), (self.length, "i1"), (self.log_prob, "f4")))
        word, logs, size, steps = np.arange(len(place)), np.zeros(len(place)), np.zeros(len(place), np.int64), []
        while len(word):
            key = mix(key + np.uint64(1))
            left, arc, last = (key >> np.uint64(11)) * 2.0**-53, first[place], first[place + 1] - 1
            open_ = np.arange(len(word))
            while len(open_):
                left[open_] -= np.exp(log_prob[arc[open_]])
                open_ = open_[(left[open_] >= 0) & (arc[open_] < last[open_])]
                arc[open_] += 1
            logs[word] += log_prob[arc]
            steps.append((word, arcs[arc]))
            size[word] += 1
            place = place + length[arc]
            going = first[place + 1] > first[place]
            word, place, key = word[going], place[going], key[going]
        begin = np.concatenate([[0], np.cumsum(size)])
        pieces = np.empty(begin[-1], np.int32)
        for k, (word, found) in enumerate(steps):
            pieces[begin[word] + k] = found
        return Cut(pieces, begin, logs)

    def ways_on(self, place: int) -> list[tuple[int, int, float]]:
        """The arcs of one place: piece, next place and log-probability."""
        return [(self.arc[a], place + self.length[a], self.log_prob[a]) for a in range(self.first[place], self.first[place + 1])]

    def apart(self, place: int, pieces: list[int], since: int = 0, barred: tuple[int, ...] = ()) -> list[tuple]:
        """The ways through a lattice that leave the way `pieces` at its step `since` or later, as disjoint sets.

        Each is its log-probability, the pieces up to a step, and those that may not follow.  `barred` may not
        follow at step `since` either.
        """
        sets, before = [], 0.0
        for k, piece in enumerate(pieces):
            arcs = self.ways_on(place)
            if k >= since:
                out = (*barred, piece) if k == since else (piece,)
                left = sum(exp(logp) for i, _, logp in arcs if i not in out)
                if left > 0:
                    sets.append((before + log(left), pieces[:k], out))
            place, logp = next((to, logp) for i, to, logp in arcs if i == piece)
            before += logp
        return sets

    def draw(self, place: int, pieces: list[int], barred: tuple[int, ...], rng: np.random.Generator) -> tuple[list[int], float]:
        """A way that begins with `pieces`, followed by none of `barred`, and its log-probability."""
        way, total = [], 0.0
        while arcs := self.ways_on(place):
            if len(way) < len(pieces):
                arcs = [arc for arc in arcs if arc[0] == pieces[len(way)]]
            elif len(way) == len(pieces):
                arcs = [arc for arc in arcs if arc[0] not in barred]
            piece, place, logp = arcs[_pick([arc[2] for arc in arcs], rng)]
            way.append(piece)
            total += logp
        return way, total

    def search(self, places: np.ndarray, fresh: list[Cut], seed: int) -> list[tuple[Cut, float, float]]:
        """Distinct segmentations of a text, with log-probability and inclusion probability: as many as there are `fresh` ones.

        The k-th set that is opened takes the words that it leaves open from the k-th fresh segmentation.
        """
        rng = np.random.default_rng(seed)
        # A set: its negated bound, a number that settles ties, the word where it leaves an earlier segmentation, how, and that one.
        heap, drawn, number = [(-rng.gumbel(), 0, 0, None, None)], [], count(1)
        while heap and len(drawn) < len(fresh):
            bound, _, at, leaves, old = heappop(heap)
            new, free, splits = fresh[len(drawn)], 0, []
            if old:
                place, before, free = int(places[at]), float(old.logs[:at].sum()), at + 1
                if leaves is None:
                    sets = self.apart(place, old.word(at))
                    leaves = sets.pop(_pick([s[0] for s in sets], rng))
                    splits = [(before + s[0], at, s, old) for s in sets]
                way, logp = self.draw(place, *leaves[1:], rng)
                new = old.turned(at, way, logp, new)
                splits += [(before + s[0], at, s, new) for s in self.apart(place, way, len(leaves[1]), leaves[2])]
            drawn.append((new, float(new.logs.sum())))
            # What is left of the set, split by the first arc that differs; the arcs of a later word stay together for now.
            rest = -np.expm1(new.logs[free:])
            later = np.flatnonzero(rest > 0)
            mass = np.concatenate([[s[0] for s in splits], (np.cumsum(new.logs) - new.logs)[free + later] + np.log(rest[later])])
            below, wanted = np.log(rng.standard_exponential(len(mass))) - mass, len(fresh) + 1 - len(drawn)
            for k in (np.argpartition(below, wanted)[:wanted] if len(mass) > wanted else np.arange(len(mass))).tolist():
                how = splits[k][1:] if k < len(splits) else (free + int(later[k - len(splits)]), None, new)
                # Negated, and never beyond the bound of the set it was split from.
                heappush(heap, (float(np.logaddexp(bound, below[k])), next(number), *how))
        limit = -heap[0][0] if heap else -np.inf
        return [(cut, logp, float(-np.expm1(-np.exp(min(logp - limit, 50.0))))) for cut, logp in drawn]

    def spelled(self, pieces: np.ndarray) -> np.ndarray:
        """Pieces with the bytes of characters that are none."""
        bare = pieces < 0
        if not bare.any():
            return pieces
        codes = -1 - pieces[bare]
        if codes.max() < 0x80:
            out = pieces.copy()
            out[bare] = self.of_byte[codes]
            return out
        times = np.ones(len(pieces), np.int64)
        times[bare] = _utf8_length(codes)
        out, bare = np.repeat(pieces, times), np.repeat(bare, times)
        out[bare] = self.of_byte[np.frombuffer("".join(map(chr, codes.tolist())).encode(), np.uint8)]
        return out

    def encode(self, texts: list[str], seeds: list[int], samples: int) -> Iterator[list[tuple[np.ndarray, float, float]]]:
        """For each text, up to `samples` distinct segmentations: piece ids, log-probability and inclusion probability."""
        places = self.learn(texts)
        sizes = [len(own) for own in places]
        begin = np.concatenate([[0], np.cumsum(sizes)])
        # The text's seed and the word's number in it are the key of a draw.
        key = np.repeat(np.array(seeds, np.uint64), sizes) + np.arange(begin[-1], dtype=np.uint64) - np.repeat(begin[:-1], sizes).astype(np.uint64)
        fresh = [self.walk(np.concatenate(places), mix(mix(key) + np.uint64(k))) for k in range(samples)]
        for text, own, seed, a, b in zip(texts, places, seeds, begin[:-1].tolist(), begin[1:].tolist()):
            if text:
                cuts = [Cut(c.pieces[c.begin[a] : c.begin[b]], c.begin[a : b + 1] - c.begin[a], c.logs[a:b]) for c in fresh]
                yield [(self.spelled(cut.pieces), logp, inclusion) for cut, logp, inclusion in self.search(own, cuts, seed)]
            else:
                yield [(np.zeros(0, np.int32), 0.0, 1.0)]

    def decode(self, ids: list[int]) -> str:
        parts = (bytes([self.byte[i]]) if i in self.byte else self.text[i].encode() for i in ids)
        return b"".join(parts).decode(errors="replace")[1:]


@lru_cache(maxsize=2)
def vocabulary(model_file: str) -> Vocabulary:
    return Vocabulary(model_file)


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_texts(docs: DataFrame, model_file: str | None = None, samples: int = SAMPLES,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id_col`, `sample` (from 1), `pieces`, `log_prob` and `inclusion` of distinct segmentations.

    `inclusion` is the probability that a segmentation is among those drawn, given the
    others' bound.  The id and text of a row seed its draws.  Texts with fewer ways to be
    cut give fewer rows; null and empty texts give one without pieces.
    """
    model_file = model_file or default_model()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(model_file)
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part, rows = batch.slice(i, 500), []
                keys, texts = part.column("id").to_pylist(), part.column("text").to_pylist()
                seeds = [xxhash.xxh64_intdigest(f"{key}|{text}") for key, text in zip(keys, texts)]
                for key, found in zip(keys, words.encode([text or "" for text in texts], seeds, samples)):
                    rows += [(key, k, *one) for k, one in enumerate(found, 1)]
                key, k, ids, logp, inclusion = zip(*rows)
                offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                yield pa.record_batch({
                    "id": pa.array(key, pa.int64()), "sample": pa.array(k, pa.int32()),
                    "pieces": pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids), pa.int32())),
                    "log_prob": pa.array(logp), "inclusion": pa.array(inclusion)})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "id long, sample int, pieces array<int>, log_prob double, inclusion double").withColumnRenamed("id", id_col)


def decode_pieces(encoded: DataFrame, model_file: str | None = None, pieces_col: str = "pieces") -> DataFrame:
    """All columns of `encoded`, with `text` restored from the pieces."""
    model_file = model_file or default_model()
    restore = F.udf(lambda ids: None if ids is None else vocabulary(model_file).decode(ids), "string", useArrow=True)
    return encoded.withColumn("text", restore(pieces_col))


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Two sampled segmentations of every document."""
    return encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"))
