"""Calendar helpers for zone-less order timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(ts: Column | str) -> Column:
    """First day of the month of ``ts``, as a ``date``."""
    return F.trunc(F.to_date(ts), "month")


def day_start(ts: Column | str) -> Column:
    """Calendar date of ``ts``, time of day dropped."""
    return F.to_date(ts)


def calendar_day_diff(end: Column | str, start: Column | str) -> Column:
    """Calendar-day boundaries crossed from ``start`` to ``end``, as ``bigint``.

    Times of day are ignored, so 23:00 to 01:00 the next day is 1, while a
    whole-24-hour count would give 0.
    """
    return F.datediff(F.to_date(end), F.to_date(start)).cast("bigint")
