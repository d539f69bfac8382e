"""Run parameters shared by the silver and gold builds."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


def _now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


@dataclass(frozen=True)
class RunConfig:
    """Parameters of one refresh.

    ``as_of`` stamps every audit column and anchors tenure and customer age, so
    one run is internally consistent and a rerun with the same ``as_of`` is
    reproducible.  The calendar bounds the date dimension; orders outside it
    keep their ``year`` but get a null ``date_key``.  ``years`` names the
    per-year pivot columns of the gold tables.
    """

    as_of: dt.datetime = field(default_factory=_now_utc)
    calendar_start: dt.date = dt.date(2022, 1, 1)
    calendar_end: dt.date = dt.date(2025, 12, 31)
    years: tuple[int, ...] = (2022, 2023, 2024)

    def __post_init__(self) -> None:
        if self.calendar_start > self.calendar_end:
            raise ValueError("calendar_start must not be after calendar_end")
        if self.as_of.tzinfo is None:
            object.__setattr__(self, "as_of", self.as_of.replace(tzinfo=dt.timezone.utc))

    @property
    def as_of_date(self) -> dt.date:
        """The UTC calendar day of ``as_of``."""
        return self.as_of.astimezone(dt.timezone.utc).date()

    @property
    def year_pairs(self) -> list[tuple[int, int]]:
        """Adjacent pivot years, for growth columns."""
        ys = list(self.years)
        return list(zip(ys[:-1], ys[1:]))
