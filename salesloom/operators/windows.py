"""Window steps over already-aggregated rows (months x regions).

These windows are partitioned by low-cardinality report keys on inputs that are
one row per month and region, so each partition is bounded by the calendar,
not by the number of orders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_sum(
    df: DataFrame, value: str, by: Sequence[str], order: str, name: str = "cumulative_sum"
) -> DataFrame:
    """Running total of ``value`` per ``by`` in ``order``.

    The frame is ``RANGE UNBOUNDED PRECEDING .. CURRENT ROW``, so rows sharing
    the same ``order`` value share one total.
    """
    w = (
        Window.partitionBy(*by)
        .orderBy(order)
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumn(name, F.sum(value).over(w).cast(df.schema[value].dataType))


def rank_desc(df: DataFrame, value: str, by: Sequence[str], name: str) -> DataFrame:
    """``1 +`` the rows of the same ``by`` with a strictly larger ``value``: ties share, gaps follow."""
    w = Window.partitionBy(*by).orderBy(F.col(value).desc())
    return df.withColumn(name, F.rank().over(w).cast("bigint"))
