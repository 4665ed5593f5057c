"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import math
import os

import numpy as np
import pandas as pd


def tables_dir(sf: str = "sf0.01") -> str:
    """Folder of the tables at one scale, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, np.generic):
        return _norm(v.item())
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dict) and set(v) == {"type", "size", "indices", "values"}:
        return ("vector", v["size"], tuple(v["indices"] or ()), tuple(v["values"] or ()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, pd.Timestamp):
        return v.date().isoformat() if v == v.normalize() and v.tz is None else v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if hasattr(v, "toArray") and hasattr(v, "size"):
        return ("vector", int(v.size), tuple(int(i) for i in getattr(v, "indices", range(v.size))),
                tuple(float(x) for x in getattr(v, "values", v.toArray())))
    return v


def _key(row):
    """Sort key: floats coarsened so that tiny summation differences sort alike."""
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, float(f"{v:.4g}")))
        elif v is None:
            out.append((0, 0))
        else:
            out.append((2, repr(v)))
    return out


def _close(a, b, rel):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def normalised_rows(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm(v) for v in rec) for rec in df.itertuples(index=False, name=None)]
    return sorted(rows, key=_key)


def assert_same_rows(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, rel: float = 1e-7) -> None:
    """Same columns, and the same multiset of rows (floats within `rel`)."""
    assert list(spark_pdf.columns) == list(duck_pdf.columns), (list(spark_pdf.columns), list(duck_pdf.columns))
    a, b = normalised_rows(spark_pdf), normalised_rows(duck_pdf)
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} from DuckDB"
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:2]}"
