"""Decimal money arithmetic: exact sums and half-away-from-zero rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def money(col: Column | str, scale: int = 4) -> Column:
    """Cast to ``decimal(38, scale)``, the type of exact money totals."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(T.DecimalType(38, scale))


def round_half_up(col: Column | str, scale: int) -> Column:
    """Round a decimal to ``scale`` places, halves away from zero, as ``decimal(38, scale)``.

    Rounding is done on the decimal value itself, never on a double, so 1.005
    becomes 1.01 and the result does not depend on binary floating point.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, scale).cast(T.DecimalType(38, scale))
