"""Page, address, vector and tokenizer operators on small made-up rows."""

import math
import os
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bidsmith.llm.main_text import extract_main_text, marginals, parse
from bidsmith.llm.nearest import nearest
from bidsmith.llm.pieces import SHARPNESS, decode_pieces, default_model, encode_texts, vocabulary
from bidsmith.llm.url_filter import judge_urls


def test_main_text(spark):
    page = ("<nav><ul><li><a>Home</a></li></ul></nav><div class='ad'>Buy</div><article><h1>A &amp; B</h1><p>One<br>two\n three"
            "<script>var t='</p>';</script><p><b>Bold</b>er.</p></article><footer>&copy; us</footer>")
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<" * 2000), (5, "u", "<div>" * 2000)]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1] == "A & B\nOne two three\nBolder." and found[2] == found[3] == ""


def test_marginals_are_exact():
    tree = parse("<div><p>a</p><p>b</p></div><ul></ul>")
    own, pair = [0.3, -1.0, 0.5, 0.2, 2.0], [0.4, -0.3, -0.8, 1.1]
    weight = np.zeros(5)
    total = 0.0
    for states in np.ndindex(*[2] * 5):
        w = np.exp(sum(o for o, s in zip(own, states) if s) + sum(pair[2 * states[e.parent] + states[i]] for i, e in enumerate(tree) if i))
        total += w
        weight += w * np.array(states)
    assert np.allclose(marginals(tree, own, pair)[0], weight / total)


def test_url_rules(spark):
    rows = [("x://www.Example.com/en/?a", "www.example.com/en/"), ("x://a.example.com/en/b", "example.com/en/"), ("x://notexample.com/en/", "com/"),
            ("x://com?b", None), ("x://a.net/fr/", "net/fr/"), ("x://a.net:80/fr/", None), ("none", None), (None, None)]
    for r in judge_urls(spark.createDataFrame(rows, "url string, expected string")).collect():
        assert r.rule == r.expected and r.verdict in ("allow", "block")


def test_nearest(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(600, 16))
    x[100:140] = x[5]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0]), (920, [None] * 16)]
    found = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=10).collect()
    hits = 0
    for q in range(0, 600, 20):
        mine = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, 11))
        assert np.allclose([r.score for r in mine], [x[q] @ x[r.vec_id] for r in mine])
        scores = x @ x[q]
        scores[q] = -np.inf
        hits += sum(r.score >= np.sort(scores)[-10] - 1e-9 for r in mine)
    assert hits >= 0.9 * 300
    assert nearest(spark.createDataFrame([], "vec_id long, embedding array<double>"), F.lit(True)).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer model")
def test_pieces(spark):
    texts = ["the cat sat", " two  spaces\n", "日本 ▁ mark", "", None, "x" * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decode_pieces(encode_texts(docs, samples=3)).collect()
    assert all(r.text == (texts[r.doc_id] or "") for r in found)
    assert len({(r.doc_id, tuple(r.pieces)) for r in found}) == len(found) > len(texts)


def test_text_after_empty_and_unclosed_elements(spark):
    article = "<article><h1>Title</h1><p>Before.</p>{}<p>After the break, more text.</p></article>"
    odd = ['<svg width="1"/>', '<iframe src="x"/>', "<button-group>", "<svg><title>x</title></svg>"]
    rows = [(i, "u", article.format(x)) for i, x in enumerate(odd)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(found) == 4 and all(r.text.endswith("After the break, more text.") for r in found)
    begin = time.perf_counter()
    for tag in ("<a ", "<script ", "<! ", "<a '"):
        parse(tag * 20_000)
    assert time.perf_counter() - begin < 4


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer model")
def test_pieces_against_all_segmentations():
    """Draws of one word follow the probabilities of an enumeration, and inclusion scores weigh them back to one."""
    words, text = vocabulary(default_model()), "international"
    pieces = [i for i, t in enumerate(words.text) if t and t in " " + text and i not in words.byte]
    rank = {i: k for k, i in enumerate(i for i in range(len(words.text)) if i > 2 and i not in words.byte)}

    def ways(left):
        if not left:
            yield (), 1.0
        for i in pieces:
            if left.startswith(words.text[i]):
                for way, weight in ways(left[len(words.text[i]) :]):
                    yield (i, *way), weight * (rank[i] + 10.0) ** -SHARPNESS

    weight = dict(ways(" " + text))
    prob = {way: w / sum(weight.values()) for way, w in weight.items()}
    n, first, total, often = 4000, Counter(), 0.0, Counter()
    for found in words.encode([text] * n, list(range(0, 1000 * n, 1000)), 5):
        drawn = [tuple(ids.tolist()) for ids, _, _ in found]
        assert len(set(drawn)) == 5
        assert all(logp == pytest.approx(math.log(prob[way]), abs=1e-4) for way, (_, logp, _) in zip(drawn, found))
        first[drawn[0]] += 1
        often.update(drawn[:2])
        total += sum(prob[way] / inclusion for way, (_, _, inclusion) in zip(drawn, found))
    assert total / n == pytest.approx(1, abs=0.02)
    for way, p in prob.items():
        second = sum(q * p / (1 - q) for other, q in prob.items() if other != way)
        assert first[way] / n == pytest.approx(p, abs=0.03) and often[way] / n == pytest.approx(p + second, abs=0.03)
    # A text with few ways gives them all, once.
    few = next(iter(words.encode(["ab"], [1], 50)))
    assert 2 <= len(few) < 50 and sum(math.exp(logp) for _, logp, _ in few) == pytest.approx(1, abs=1e-5)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer model")
def test_pieces_keep_long_and_space_runs():
    words = vocabulary(default_model())
    [found] = words.encode(["x" + " " * 17 + "y"], [3], 1)
    assert max(len(words.text[i]) for i in found[0][0]) > 12


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer model")
def test_pieces_of_no_rows(spark):
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0
