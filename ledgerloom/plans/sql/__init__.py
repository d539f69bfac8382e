"""Reference SQL (DuckDB dialect) for queries whose result SQL can state.

``star_prelude.sql`` defines the silver star over the raw tables as common
table expressions; each ``<query>.sql`` beside it is the statement that
follows.  The raw tables are expected as views under their own names.  The
tests run each statement in DuckDB and compare it with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
PRELUDE = (_HERE / "star_prelude.sql").read_text()

REFERENCE_QUERIES: tuple[str, ...] = tuple(sorted(
    p.stem for p in _HERE.glob("*.sql") if p.stem != "star_prelude"))


def reference_sql(name: str) -> str:
    """The full statement for one query: the star prelude, then its body."""
    return PRELUDE + "\n" + (_HERE / f"{name}.sql").read_text()
