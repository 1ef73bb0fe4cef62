"""One current row per order out of the revision history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def current_orders(orders: DataFrame) -> DataFrame:
    """Keep, per ``order_id``, the row with the highest ``revision_number``.

    Exact repeats collapse to one row; between two different rows with the same
    highest revision the later ``modified_date`` wins.  The rule is stated as
    "keep the row that no later revision follows": a ``lead`` over each
    order's rows sorted by revision and modification time.  The plan is one
    shuffle on ``order_id`` and a sort inside each reducer; no map-side sort is
    spent on the few orders that have more than one row, and Catalyst still
    prunes every column the caller does not use.
    """
    oldest_first = Window.partitionBy("order_id").orderBy("revision_number", "modified_date")
    return (
        orders.withColumn("_later_row", F.lead(F.lit(1)).over(oldest_first))
        .filter(F.col("_later_row").isNull())
        .drop("_later_row")
    )
