"""Main text of web pages, from a tree-structured graphical model over the elements of a page.

Every block element is main content or not.  Its tag, class and id words and text
speak for or against, and a parent and its child tend to agree.  Messages passed up
and down the element tree give each element's exact probability.  The weights are
learnt from the small labelled pages below.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import exp, log, log1p

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCKS = frozenset(
    "address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose content is never shown as text of the page.
HIDDEN = "script|style|noscript|template|textarea|select|button|svg|iframe|title|object"
# A start tag on the left ends an open element on the right.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

# Attributes end at the next tag at the latest, so a tag that never closes is not looked for to the end of the page.
_ATTRIBUTES = r"(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN})(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|>.*?(?:</\1\s*>|\Z))"
    rf"|<(/?)([a-z][a-z0-9:-]*)({_ATTRIBUTES})>|<[!?][^<>]*>",
    re.S | re.I)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)


@dataclass
class Element:
    tag: str
    parent: int
    names: str = ""
    labelled: bool = False
    texts: list[tuple[int, str]] = field(default_factory=list)
    linked: int = 0


def parse(page: str) -> list[Element]:
    """Block elements in page order, each with its own blocks of text and their places on the page."""
    elements, stack, pieces, at = [Element("body", -1)], [("body", 0)], [], 0
    links = 0

    def flush() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            elements[stack[-1][1]].texts.append((at, text))
        pieces.clear()

    def close(index: int) -> None:
        nonlocal links
        if any(tag in BLOCKS for tag, _ in stack[index:]):
            flush()
        links -= sum(tag == "a" for tag, _ in stack[index:])
        del stack[index:]

    for token in _TOKEN.finditer(page):
        between = page[at : token.start()]
        if between:
            pieces.append(between)
            elements[stack[-1][1]].linked += len(between) * (links > 0)
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            pieces.append(" ")
        elif token[2]:
            index = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if index:
                close(index)
            elif tag in BLOCKS:
                flush()
        elif tag in BLOCKS:
            ended = ENDS.get(tag, {"p"})
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] in ended:
                    close(i)
                    break
                if stack[i][0] in BLOCKS and stack[i][0] != "p":
                    break
            flush()
            if tag == "body" or tag in VOID:
                continue
            names = " ".join(m[2] for m in _NAMES.finditer(token[4])).lower()
            elements.append(Element(tag, stack[-1][1], names, " keep" in token[4]))
            stack.append((tag, len(elements) - 1))
        elif tag not in VOID and not token[4].endswith("/"):
            links += tag == "a"
            stack.append((tag, stack[-1][1]))
    pieces.append(page[at:])
    at = len(page)
    flush()
    return elements


def features(element: Element) -> dict[str, float]:
    """What speaks for or against an element: its tag, words of its names, and its own text."""
    found = {"bias": 1.0, "tag " + element.tag: 1.0}
    for word in set(re.findall(r"[a-z]{2,}", element.names)):
        found["name " + word] = 1.0
    size = sum(len(t) for _, t in element.texts)
    if size:
        found["text"] = log1p(size) / 5
        found["linked"] = min(1.0, element.linked / size)
    return found


def _add(a: float, b: float) -> float:
    """log(exp(a) + exp(b))"""
    return max(a, b) + log1p(exp(-abs(a - b)))


def marginals(elements: list[Element], own: list[float], pair: list[float]) -> tuple[list[float], list[list[float]]]:
    """Probability that each element is content, and of each joint state with its parent, by sum-product.

    `own` are log-odds of content; `pair` weighs the states (parent, child) 00, 01, 10, 11.
    """
    n = len(elements)
    up0, up1, to0, to1 = [0.0] * n, list(own), [0.0] * n, [0.0] * n
    for i in range(n - 1, 0, -1):  # children come after their parents
        to0[i], to1[i] = _add(pair[0] + up0[i], pair[1] + up1[i]), _add(pair[2] + up0[i], pair[3] + up1[i])
        up0[elements[i].parent] += to0[i]
        up1[elements[i].parent] += to1[i]
    all0, all1, joint = list(up0), list(up1), [[0.0] * 4 for _ in range(n)]
    for i in range(1, n):
        k = elements[i].parent
        rest0, rest1 = all0[k] - to0[i], all1[k] - to1[i]
        logs = [rest0 + pair[0] + up0[i], rest0 + pair[1] + up1[i], rest1 + pair[2] + up0[i], rest1 + pair[3] + up1[i]]
        top = max(logs)
        odds = [exp(x - top) for x in logs]
        total = sum(odds)
        joint[i] = [x / total for x in odds]
        all0[i] = up0[i] + _add(rest0 + pair[0], rest1 + pair[2])
        all1[i] = up1[i] + _add(rest0 + pair[1], rest1 + pair[3])
    return [exp(b - _add(a, b)) for a, b in zip(all0, all1)], joint


# Made-up pages; `keep` marks the elements of the main text, and ~ stands for a sentence.
LABELLED = (
    """<header class="site-header">Site name<nav class="menu"><ul><li><a>Home</a></li><li><a>News</a></li></ul></nav></header>
    <div class="ad">~</div><article keep><h1 keep>Title of it</h1><p keep>~~~</p><p keep>~</p><ul keep><li keep>~</li></ul></article>
    <section class="comments" id="comments"><h3>Comments</h3><div class="comment"><p>~~</p></div><div class="comment"><p>~</p></div></section>
    <footer>Copyright. ~</footer>""",
    """<div id="top-nav" class="navbar"><a>Home</a> <a>About</a></div><div class="cookie-notice banner"><p>~~</p></div>
    <main keep><div keep class="content post entry-content"><h1 keep>Title here</h1><p keep>~~</p><blockquote keep>~</blockquote>
    <p keep>~~~~</p><table keep><tr keep><td keep>one</td><td keep>~</td></tr></table><h2 keep>Part two</h2><p keep>~</p></div></main>
    <aside class="sidebar widget"><h3>Popular</h3><ul><li><a>~</a></li><li><a>~</a></li></ul><p>~</p></aside><div class="footer">~</div>""",
    """<nav><ul><li><a>One</a></li><li><a>Two</a></li></ul></nav><div keep class="article-body text"><header keep><h1 keep>Long title of a text</h1></header>
    <p keep>~~</p><div class="advert promo sponsored"><p>~</p></div><p keep>Short.</p><figure keep><figcaption keep>~</figcaption></figure><p keep>~~~~</p>
    <form class="newsletter subscribe"><p>~</p></form><div class="share social related"><a>~</a></div></div><div id="disqus_thread" class="replies responses"><p>~~~</p></div>
    <footer class="site-footer"><p>~</p><p>~</p></footer>""",
    """<form class="search"><p>~</p></form><div class="notice alert warning">~</div><div keep id="content"><h1 keep>A title</h1><p keep>~</p><p keep>~~</p>
    <ol keep><li keep>~</li><li keep>short</li></ol><pre keep>code 1 2</pre><h3 keep>More</h3><p keep>~~~</p></div><div class="sidebar"><div class="ads">~~</div><p>~</p></div>
    <ul class="comment-list"><li class="comment reader"><p>~~</p></li><li class="comment"><p>~</p></li></ul><div class="copyright legal">~</div>""",
    """<header><p>~</p></header><div class="banner ad">~~</div><article keep><header keep><h1 keep>Name</h1></header><section keep><h2 keep>First</h2><p keep>~~</p></section>
    <section keep><p keep>~</p><p keep>~~~</p></section><aside class="related"><p>~</p></aside><footer><p>~</p></footer></article><aside><p>~~</p></aside>
    <article class="comment"><p>~~</p></article><div class="popup modal subscribe"><p>~</p></div><nav class="breadcrumb pagination"><a>1</a> <a>2</a></nav>""",
)
SENTENCE = "Some words of a plain sentence that says one thing and then ends. "


def fit(pages: tuple[str, ...] = LABELLED, rounds: int = 120, rate: float = 0.15, decay: float = 0.002):
    """Weights and pair potentials that make the labels likely; the gradient needs exact marginals only."""
    # Many pages tell by tags or by names alone: variants lack the names of content, or all telling tags.
    unnamed = [re.sub(r"( keep)[^>]*>", r"\1>", p) for p in pages]
    untagged = [re.sub(r"<(/?)(?:nav|header|footer|aside|section|form|main|article)\b", r"<\1div", p) for p in (*pages, *unnamed)]
    wrapped = [f'<div class="wrapper"><div class="page">{p}</div></div>' for p in (*unnamed, *untagged)]
    trees = [parse(p.replace("~", SENTENCE * k)) for p in (*pages, *untagged, *wrapped) for k in (1, 4)]
    trees = [(t, [features(e) for e in t], [int(e.labelled) for e in t]) for t in trees]
    weights: dict[str, float] = {k: 0.0 for _, found, _ in trees for f in found for k in f}
    pair = [0.0] * 4
    for _ in range(rounds):
        for tree, found, label in trees:
            own = [sum(weights[k] * v for k, v in f.items()) for f in found]
            prob, joint = marginals(tree, own, pair)
            for i in range(len(tree)):
                for k, v in found[i].items():
                    weights[k] += rate * ((label[i] - prob[i]) * v - decay * weights[k])
                for s in range(4) if i else ():
                    pair[s] += rate / 10 * ((2 * label[tree[i].parent] + label[i] == s) - joint[i][s] - decay * pair[s])
    return weights, pair


def main_text(page: str, model: tuple[dict[str, float], list[float]]) -> str:
    """The blocks of all content elements in page order, one per line."""
    weights, pair = model
    elements = parse(page)
    own = [sum(weights.get(k, 0.0) * v for k, v in features(e).items()) for e in elements]
    prob, _ = marginals(elements, own, pair)
    return "\n".join(t for _, t in sorted(x for e, p in zip(elements, prob) if p > 0.5 for x in e.texts))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """`id_col`, `url_col` and `text` of every page; null and empty pages, and pages without content, give ''."""
    model = fit()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(p or "", model) for p in batch.column("html").to_pylist()]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["id", "url", "text"])

    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"),
                        F.col(html_col).cast("string").alias("html"))
    return rows.mapInArrow(run, "id long, url string, text string").toDF(id_col, url_col, "text")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page, with its length in code points."""
    found = extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
