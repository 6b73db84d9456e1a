"""The explicit clock of every time-dependent operator.

Nothing in the library reads the wall clock.  Operators take an ``as_of``
instant (UTC) and derive the day boundaries they need from it, as Python
literals, so Catalyst folds them into the plan and pushes them into the
Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = "2025-12-31 23:59:59"

UTC = dt.timezone.utc


def _parse(value) -> dt.datetime:
    if isinstance(value, AsOf):
        return value.ts
    if isinstance(value, dt.datetime):
        ts = value
    elif isinstance(value, dt.date):
        ts = dt.datetime(value.year, value.month, value.day)
    else:
        ts = dt.datetime.fromisoformat(str(value).replace("Z", "+00:00"))
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=UTC)
    return ts.astimezone(UTC)


@dataclass(frozen=True)
class AsOf:
    """An as-of instant and the calendar day ``D`` that contains it."""

    ts: dt.datetime

    @staticmethod
    def of(value=None) -> "AsOf":
        return AsOf(_parse(DEFAULT_AS_OF if value is None else value))

    @property
    def day(self) -> dt.date:
        return self.ts.date()

    def days_before(self, n: float) -> dt.datetime:
        """The instant ``n`` days before ``as_of`` ("the last n days")."""
        return self.ts - dt.timedelta(days=n)

    def midnight(self, offset_days: int = 0) -> dt.datetime:
        """Midnight starting day ``D + offset_days`` ("since D-n")."""
        d = self.day + dt.timedelta(days=offset_days)
        return dt.datetime(d.year, d.month, d.day, tzinfo=UTC)

    def date(self, offset_days: int = 0) -> dt.date:
        return self.day + dt.timedelta(days=offset_days)

    # literals ---------------------------------------------------------
    @property
    def lit(self) -> Column:
        return F.lit(self.ts)

    @property
    def lit_day(self) -> Column:
        return F.lit(self.day)


def ts_lit(value: dt.datetime) -> Column:
    return F.lit(value)
