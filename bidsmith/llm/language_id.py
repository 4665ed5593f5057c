"""Language of a text from a bidirectional gated recurrent network over bytes.

The network reads a word from both ends and labels each of its bytes; a document's
probabilities are the mean over all its bytes.  State does not pass from one word to
the next, so a word that occurs many times in a batch is read once.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from bidsmith.llm.words import hash_words, slices, split_words

UNKNOWN = "und"
# Bounds of the training sample: documents, and distinct words of each.
SAMPLE_DOCUMENTS = 3000
SAMPLE_WORDS = 100
HIDDEN = 16
# Longer words are read in pieces of this many bytes.
PIECE = 12


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _run(p: dict[str, np.ndarray], d: str, codes: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """States of one direction `d` over byte columns, with the gate values that training needs."""
    h, steps = np.zeros((codes.shape[0], HIDDEN), np.float32), []
    for t in range(codes.shape[1]):
        x, u = p[d + "x"][codes[:, t]], h @ p[d + "h"]
        gates = _sigmoid(x[:, : 2 * HIDDEN] + u[:, : 2 * HIDDEN])
        z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
        n = np.tanh(x[:, 2 * HIDDEN :] + r * u[:, 2 * HIDDEN :])
        steps.append((h, z, r, n, u[:, 2 * HIDDEN :]))
        h = n + z * (h - n)
    return [*steps, (h,)]


def _flip(lengths: np.ndarray, width: int) -> np.ndarray:
    """Column indices that reverse the first `lengths` entries of each row."""
    columns = np.arange(width)
    return np.where(columns < lengths[:, None], lengths[:, None] - 1 - columns, columns)


def _forward(p: dict[str, np.ndarray], codes: np.ndarray, lengths: np.ndarray):
    flip = _flip(lengths, codes.shape[1])
    ahead, back = _run(p, "f", codes), _run(p, "b", np.take_along_axis(codes, flip, 1))
    states = [np.stack([s[0] for s in run[1:]], axis=1) for run in (ahead, back)]
    states = np.concatenate([states[0], np.take_along_axis(states[1], flip[:, :, None], 1)], axis=2)
    logits = states @ p["out"] + p["bias"]
    odds = np.exp(logits - logits.max(axis=2, keepdims=True))
    return ahead, back, flip, states, odds / odds.sum(axis=2, keepdims=True)


def gradients(p: dict[str, np.ndarray], codes: np.ndarray, lengths: np.ndarray, label: np.ndarray):
    """Mean cross-entropy over all bytes, and its gradient by backpropagation through time."""
    ahead, back, flip, states, prob = _forward(p, codes, lengths)
    real = (np.arange(codes.shape[1]) < lengths[:, None]).astype(np.float32) / np.float32(lengths.sum())
    loss = -(np.log(np.take_along_axis(prob, label[:, None, None], 2)[:, :, 0] + 1e-9) * real).sum()
    error = prob.copy()
    error[np.arange(len(label)), :, label] -= 1
    error *= real[:, :, None]
    g = {k: np.zeros_like(v) for k, v in p.items()}
    g["out"] = np.einsum("nth,ntc->hc", states, error)
    g["bias"] = error.sum(axis=(0, 1))
    into = error @ p["out"].T
    backward = np.take_along_axis(into[:, :, HIDDEN:], flip[:, :, None], 1)
    for d, run, own, seq in (("f", ahead, into[:, :, :HIDDEN], codes),
                             ("b", back, backward, np.take_along_axis(codes, flip, 1))):
        dh, gates = np.zeros_like(run[0][0]), []
        for t in range(codes.shape[1] - 1, -1, -1):
            h, z, r, n, u = run[t]
            dh = dh + own[:, t]
            dn = dh * (1 - z) * (1 - n * n)
            dz, dr = dh * (h - n) * z * (1 - z), dn * u * r * (1 - r)
            gates.append(np.concatenate([dz, dr, dn], axis=1))
            du = np.concatenate([dz, dr, dn * r], axis=1)
            g[d + "h"] += h.T @ du
            dh = dh * z + du @ p[d + "h"].T
        read = seq[:, ::-1].T.ravel()
        order = np.argsort(read, kind="stable")
        kinds, begin = np.unique(read[order], return_index=True)
        g[d + "x"][kinds] = np.add.reduceat(np.concatenate(gates)[order], begin)
    return loss, g


def fit(words: list[bytes], label: np.ndarray, kinds: int, steps: int = 800, batch: int = 256) -> dict[str, np.ndarray]:
    """Train on single words with Adam; the same words give the same network."""
    rng = np.random.default_rng(7)
    shapes = {"fx": (256, 3 * HIDDEN), "fh": (HIDDEN, 3 * HIDDEN), "bx": (256, 3 * HIDDEN), "bh": (HIDDEN, 3 * HIDDEN),
              "out": (2 * HIDDEN, kinds), "bias": (kinds,)}
    p = {k: rng.normal(0, 0.2, s).astype(np.float32) for k, s in shapes.items()}
    first, second = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    lengths = np.array([min(len(w), PIECE) for w in words])
    codes = np.array([np.frombuffer(w[:PIECE].ljust(PIECE, b"\0"), np.uint8) for w in words])
    for step in range(1, steps + 1):
        pick = rng.integers(0, len(words), batch)
        _, g = gradients(p, codes[pick][:, : lengths[pick].max()], lengths[pick], label[pick])
        rate = 0.01 * min(1.0, 2 * (1 - step / (steps + 1)))
        for k in p:
            first[k] += 0.1 * (g[k] - first[k])
            second[k] += 0.01 * (g[k] ** 2 - second[k])
            p[k] -= rate * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return p


def byte_votes(p: dict[str, np.ndarray], texts: pa.ChunkedArray) -> np.ndarray:
    """Sum of the label probabilities over the bytes of all words, for each text."""
    words = split_words(texts, lower=True)
    _, example, word = np.unique(hash_words(words), return_index=True, return_inverse=True)
    start, length = words.starts[example], (words.ends - words.starts)[example]
    pieces = -(-length // PIECE)
    owner = np.repeat(np.arange(len(example)), pieces)
    skip = (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * PIECE
    start, length = start[owner] + skip, np.minimum(length[owner] - skip, PIECE)
    votes = np.zeros((len(example), p["bias"].size))
    order = np.argsort(length, kind="stable")
    for i in range(0, len(order), 2048):
        part = order[i : i + 2048]
        span = np.arange(length[part].max())
        real = span < length[part][:, None]
        codes = np.where(real, words.data[np.minimum(start[part][:, None] + span, len(words.data) - 1)], 0)
        np.add.at(votes, owner[part], (_forward(p, codes, length[part])[4] * real[:, :, None]).sum(axis=1))
    row = np.repeat(np.arange(len(texts)), words.counts())
    return np.stack([np.bincount(row, votes[word, k], len(texts)) for k in range(votes.shape[1])], axis=1)


def train(docs: DataFrame, text_col: str, lang_col: str) -> tuple[list[str], dict[str, np.ndarray]]:
    """Languages and network, from a bounded sample of labelled rows (picked by a hash of the row)."""
    rows = docs.where(F.col(lang_col).isNotNull())
    share = SAMPLE_DOCUMENTS / max(1, rows.count())
    picked = F.pmod(F.xxhash64(*(F.col(f"`{c}`") for c in docs.columns)), F.lit(1 << 30)) < share * (1 << 30)
    # The words of a text are picked by their hash, from all of it.
    plain = F.translate(text_col, ascii_uppercase, ascii_lowercase)
    words = F.transform(F.array_distinct(F.split(plain, r"\s+")), lambda w: F.struct(F.xxhash64(w).alias("hash"), w.alias("word")))
    words = F.slice(F.sort_array(words), 1, SAMPLE_WORDS)["word"]
    sample = rows.where(picked & F.col(text_col).isNotNull()).select(F.col(lang_col).alias("lang"), words.alias("words"))
    sample = sample.limit(SAMPLE_DOCUMENTS).collect()
    pairs = [(w.encode(), r.lang) for r in sample for w in r.words if w]
    if not pairs:
        return [], {}
    langs = sorted({lang for _, lang in pairs})
    return langs, fit([w for w, _ in pairs], np.array([langs.index(lang) for _, lang in pairs]), len(langs))


def identify_language(docs: DataFrame, learn_from: Column, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """All columns of `docs`, with `lang_pred` and `lang_score` (0 to 1) for every row.

    Only rows where `learn_from` is true and `lang_col` is not null are learnt from.
    Null texts and texts without any letter are `und`, with score 0, and so are all texts if
    there is nothing to learn from.  An empty table gives no rows.
    """
    langs, network = train(docs.where(learn_from), text_col, lang_col)
    if not langs:
        return docs.drop("lang_pred", "lang_score").withColumns({"lang_pred": F.lit(UNKNOWN), "lang_score": F.lit(0.0)})
    network = docs.sparkSession.sparkContext.broadcast(network)
    names = [c for c in docs.columns if c not in ("lang_pred", "lang_score")]
    place = names.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for part in slices(table.rename_columns([str(i) for i in range(table.num_columns)]), str(place), 2 << 20):
                votes = byte_votes(network.value, part.column(place))
                best = votes.argmax(axis=1)
                score = votes.max(axis=1) / np.maximum(votes.sum(axis=1), 1e-9)
                part = part.append_column("lang_pred", pa.array(np.array(langs, object)[best], pa.string()))
                part = part.append_column("lang_score", pa.array(np.clip(score, 0, 1)))
                yield from part.rename_columns([*names, "lang_pred", "lang_score"]).to_batches()

    rows = docs.select(*(F.col(f"`{c}`") for c in names))
    schema = StructType([*rows.schema, StructField("lang_pred", StringType()), StructField("lang_score", DoubleType())])
    letters = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    return rows.mapInArrow(run, schema).withColumns({
        "lang_pred": F.when(letters, F.col("lang_pred")).otherwise(UNKNOWN),
        "lang_score": F.when(letters, F.col("lang_score")).otherwise(0.0)})


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth, chosen by a checksum of the id, is never learnt from."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    found = identify_language(docs, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
