"""Each query with a reference statement equals it, row for row, at sf0.01."""

import pytest

from compare import assert_same_rows, tables_dir

from bidsmith.plans import bid_queries
from bidsmith.plans.sql import available, reference_sql

MODULES = [bid_queries]


def _query(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    return None


@pytest.mark.parametrize("name", [n for n in available() if _query(n) is not None])
def test_matches_reference(spark, duck, name):
    got = _query(name)(spark, tables_dir()).toPandas()
    want = duck.execute(reference_sql(name)).df()
    assert_same_rows(got, want)
