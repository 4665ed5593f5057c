"""Which pages to keep, judged by their address: host and path rules, then a learnt classifier.

The classifier is a logistic regression on hashed character n-grams of host and
path.  It learns from the small table of labelled addresses below.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

# Rules of the crawl: verdict, then host and path prefix.
CRAWL_RULES = (
    (ALLOW, "com/"),
    (BLOCK, "example.com/en/"),
    (ALLOW, "www.example.com/en/"),
    (BLOCK, "net/es/"),
    (BLOCK, "net/fr/"),
)

# Made-up addresses, labelled by whether such pages carry prose worth training on.  Both
# labels share domains and path styles, so that only telling words can part them.
LABELLED = {
    ALLOW: """
        wiki.example.org/wiki/history_of_printing
        grammar.example.org/fr/1204
        garden.example.com/en/2021.html
        blog.travel.example.org/en/1204
        m.daily.example.com/en/29318
        region.example.net/de/48120
        www.museum.example.org/es/17
        python-guide.example.com/tutorial/lists.html
        docs.example.net/en/5512/
        library.example.com/de/3310
        www.university-press.example.org/en/740
        science.example.net/articles/how-birds-sleep
        blog.cooking.example.com/fr/8831
        stories.example.org/es/2031
        medicine.example.net/en/10442
        city-hall.example.org/de/6120.html
        m.reader.example.org/fr/871
        history.example.net/en/25930
        essays.example.com/de/171.html
        encyclopedia.example.org/en/river
        www.recipes.example.com/es/4410
        school.example.net/fr/9022/
        poems.example.com/en/3001
        news-room.example.net/es/777""",
    BLOCK: """
        casino.example.org/en/1204
        poker-casino.example.com/de/48120
        win-big.example.net/fr/8831
        lotto-win.example.com/en/2021.html
        bets.example.org/es/2031
        m.sport-bets.example.com/en/10442
        free-spins.example.net/en/25930
        free-movies.example.com/fr/871
        adult.example.org/de/3310
        blog.adult-video.example.net/es/17
        xxx.example.com/en/740
        porn-x.example.net/fr/1204
        pills.example.com/en/5512/
        www.diet-pills.example.org/de/171.html
        cheap-watches.example.net/en/3001
        cheap-loans.example.com/es/4410
        ads.example.org/fr/9022/
        banner-ads.example.com/en/29318
        track.example.net/de/6120.html
        m.click-track.example.org/en/river
        spam.example.com/es/777
        spam-mail.example.net/en/1204
        link-farm.example.org/fr/8831
        content-farm.example.com/en/2021.html""",
}

SIZES = (3, 4, 5)
BUCKETS = 1 << 14


def _buckets(address: str) -> np.ndarray:
    """Distinct buckets of the character n-grams of a host and path, with their ends marked."""
    data = f"^{address}$".encode()
    return np.unique([zlib.crc32(data[i : i + n]) % BUCKETS for n in SIZES for i in range(max(1, len(data) - n + 1))])


def fit(labelled: dict[str, str], steps: int = 1500, rate: float = 4.0, decay: float = 1e-4) -> np.ndarray:
    """Weights of the n-gram buckets (the last one is the bias) for the odds of `block`."""
    rows = [(_buckets(line.split("?")[0]), verdict == BLOCK) for verdict, lines in labelled.items() for line in lines.split()]
    x = np.zeros((len(rows), BUCKETS + 1))
    for i, (buckets, _) in enumerate(rows):
        x[i, buckets] = 1 / np.sqrt(len(buckets))
    x[:, -1] = 1
    y, w = np.array([blocked for _, blocked in rows], float), np.zeros(BUCKETS + 1)
    for _ in range(steps):
        w -= rate * (x.T @ (1 / (1 + np.exp(-x @ w)) - y) / len(y) + decay * w)
    return w


def blocked_probability(weights: np.ndarray, address: str) -> float:
    buckets = _buckets(address)
    return float(1 / (1 + np.exp(-(weights[buckets].sum() / np.sqrt(len(buckets)) + weights[-1]))))


def _rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """`rule` and `verdict` of the longest rule that fits; of equally long ones, the first given."""
    found = F.lit(None)
    for verdict, rule in sorted(reversed(rules), key=lambda r: len(r[1])):
        domain, slash, prefix = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + prefix)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def judge_urls(pages: DataFrame, url_col: str = "url", rules: Sequence[tuple[str, str]] = CRAWL_RULES) -> DataFrame:
    """All columns of `pages`, with `host`, `path`, `rule`, `verdict` and `blocked` (the classifier's probability).

    A null address, or one without `://`, has an empty host and path.  Columns of
    these names in the input are replaced.
    """
    weights = fit(LABELLED)

    @F.pandas_udf("double")
    def blocked(host: pd.Series, path: pd.Series) -> pd.Series:
        return (host + path).map(lambda address: blocked_probability(weights, address))

    upper = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    parts = r"://([^/?#]*)([^?#]*)"
    url = F.coalesce(F.col(url_col).cast("string"), F.lit(""))
    found = pages.withColumns({"host": F.translate(F.regexp_extract(url, parts, 1), upper, upper.lower()),
                               "path": F.regexp_extract(url, parts, 2)})
    found = found.withColumns({"rule": _rule(F.col("host"), F.col("path"), rules), "blocked": blocked("host", "path")})
    learnt = F.when(F.col("blocked") > 0.5, BLOCK).otherwise(ALLOW)
    return found.withColumns({"verdict": F.coalesce("rule.verdict", learnt), "rule": F.col("rule.rule")})


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "blocked")
