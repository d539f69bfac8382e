"""Reference SQL for the gold tables, without the columns that depend on the run's clock.

Each statement follows the star prelude of the parent folder.  It returns every
column of its gold table except ``refreshed_at`` (the run's ``as_of``) and
``years_as_customer`` (measured up to ``as_of``), in the table's order.
"""

from __future__ import annotations

from pathlib import Path

from ledgerloom.plans.sql import PRELUDE

_HERE = Path(__file__).parent
GOLD_REFERENCE_QUERIES: tuple[str, ...] = tuple(sorted(p.stem for p in _HERE.glob("*.sql")))
CLOCK_COLUMNS = ("refreshed_at", "years_as_customer")


def gold_reference_sql(name: str) -> str:
    return PRELUDE + "\n" + (_HERE / f"{name}.sql").read_text()
