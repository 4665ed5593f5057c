"""Reference SQL (DuckDB dialect) stating what several queries return.

Each `<name>.sql` computes the query of the same name over tables registered as
views under their own names.  A file may refer to another one as `{other}`;
`reference_sql` inlines it as a subquery.  The tests run these statements in
DuckDB and compare them with the Spark jobs.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_DIR = Path(__file__).parent
_REF = re.compile(r"\{([a-z_0-9]+)\}")


@cache
def reference_sql(name: str) -> str:
    """The SQL of `name` with every `{other}` reference inlined."""
    text = (_DIR / f"{name}.sql").read_text()
    return _REF.sub(lambda m: "(\n" + reference_sql(m.group(1)) + "\n)", text)


def available() -> list[str]:
    """Names of all reference statements, except the shared building block."""
    return sorted(p.stem for p in _DIR.glob("*.sql") if p.stem != "ad_request_rows")
