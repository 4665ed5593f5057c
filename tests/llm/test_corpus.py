"""Stages of the training corpus, over rows made up for these tests."""

import random

from corpus_pipeline import one_of_near_copies


def test_near_copies_keep_other_texts(spark):
    rng = random.Random(3)
    a, b, c, d, e, f = (" ".join(f"w{rng.randrange(5000)}" for _ in range(60)) for _ in range(6))
    # Two texts share an id, three have none; b, c and e stand there more than once.
    rows = [(1, a), (1, b), (2, b), (None, c), (None, c), (None, d), (None, e), (3, e), (4, f)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in one_of_near_copies(spark, docs, "").collect()]
    assert sorted(kept, key=repr) == sorted([(1, a), (1, b), (None, c), (None, d), (3, e), (4, f)], key=repr)
