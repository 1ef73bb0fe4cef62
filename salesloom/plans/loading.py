"""Loading raw order rows into a validated current-order table, and the shared profile table."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesloom.functions import month_start
from salesloom.plans.customer_reports import PROFILE_COLUMNS, customer_profile
from salesloom.session import work_dir
from salesloom.sources import schemas as S
from salesloom.sources.published import new_version_id, publish_table
from salesloom.sources.tables import SalesTables, read_table

log = logging.getLogger(__name__)

ORDER_COLUMNS = [f.name for f in S.SCHEMAS[S.ORDERS].fields]
REQUIRED = ["order_id", "revision_number", "order_date", "customer_id", "total_due"]


def reject_reason() -> Column:
    """Why an order row is unusable, or null when it is fine.

    A row is bad when a key, date, customer or amount is missing, or when
    ``total_due`` differs from ``sub_total + tax_amt + freight``.
    """
    reason = None
    for col in REQUIRED:
        cond = F.col(col).isNull()
        text = F.lit(f"{col} is null")
        reason = F.when(cond, text) if reason is None else reason.when(cond, text)
    parts = F.col("sub_total") + F.col("tax_amt") + F.col("freight")
    mismatch = ~F.col("total_due").eqNullSafe(parts)
    return reason.when(mismatch, F.lit("total_due differs from sub_total + tax_amt + freight"))


def split_valid(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows, bad rows with a ``reject_reason`` column)."""
    checked = orders.withColumn("reject_reason", reject_reason())
    good = checked.filter(F.col("reject_reason").isNull()).drop("reject_reason")
    bad = checked.filter(F.col("reject_reason").isNotNull())
    return good, bad


def current_with_counts(good: DataFrame) -> DataFrame:
    """The current row of each order, with its number of ``input_rows`` and of exact ``repeats`` among them.

    Within each order the rows are sorted by revision (highest first), then
    modification time (latest first), then every other column, so exact
    copies sit next to each other and the first row is the current one.
    """
    others = [c for c in ORDER_COLUMNS if c not in ("order_id", "revision_number", "modified_date")]
    whole_order = Window.partitionBy("order_id")
    ordered = whole_order.orderBy(F.col("revision_number").desc(), F.col("modified_date").desc(), *others)
    whole = F.struct(*ORDER_COLUMNS)
    return (
        good.withColumn("_place", F.row_number().over(ordered))
        .withColumn("_repeat", whole.eqNullSafe(F.lag(whole).over(ordered)))
        .withColumn("input_rows", F.count(F.lit(1)).over(whole_order))
        .withColumn("repeats", F.count(F.when(F.col("_repeat"), 1)).over(whole_order))
        .filter(F.col("_place") == 1)
        .select(*ORDER_COLUMNS, "input_rows", "repeats")
    )


def load_current_orders(
    spark: SparkSession, base_dir: str, root: str | None = None
) -> DataFrame:
    """Validate raw order rows and publish one current row per order.

    Reads ``sales_order_header`` with its declared schema (a stored schema that
    differs raises), writes bad rows with a reason to
    ``<root>/orders_quarantine/<run>``, publishes the current rows as table
    ``current_orders`` partitioned by ``order_month`` (with the number of input rows
    and repeats behind each), and appends the run's counts (read, repeated, superseded, quarantined, current) to
    ``<root>/order_load_runs``.  ``root`` defaults to the session's shared
    work folder.  Returns the published current rows with the fifteen input
    columns.
    """
    root = (root or work_dir(spark)).rstrip("/")
    run = new_version_id()
    raw = read_table(spark, base_dir, S.ORDERS, strict=True)
    good, bad = split_valid(raw)
    bad.withColumn("run_id", F.lit(run)).write.mode("errorifexists").parquet(
        f"{root}/orders_quarantine/{run}"
    )
    # Rebalancing by month keeps the files few and splits a large month over several tasks.
    by_month = current_with_counts(good).withColumn("order_month", month_start("order_date"))
    published = publish_table(
        by_month.hint("rebalance", "order_month"),
        "current_orders",
        root,
        partition_by=["order_month"],
    )
    quarantined = spark.read.parquet(f"{root}/orders_quarantine/{run}").count()
    rows, repeats = F.coalesce(F.sum("input_rows"), F.lit(0)), F.coalesce(F.sum("repeats"), F.lit(0))
    current = F.count(F.lit(1))
    counts = published.agg(
        F.lit(run).alias("run_id"),
        (rows + quarantined).alias("read"),
        repeats.alias("repeated"),
        (rows - repeats - current).alias("superseded"),
        F.lit(quarantined).cast("bigint").alias("quarantined"),
        current.alias("current"),
    )
    counts.write.mode("append").parquet(f"{root}/order_load_runs")
    log.info("order load %s: %s", run, counts.first().asDict())
    return published.select(*ORDER_COLUMNS)


def customer_profile_table(
    spark: SparkSession, base_dir: str, root: str | None = None, name: str = "customer_profile"
) -> DataFrame:
    """Build the shared customer profile and publish it as table ``name``.

    Every qualifying individual, no limit.  Rerunning on the same input
    publishes a new version with the same rows and switches the table to it.
    """
    root = root or work_dir(spark)
    profile = customer_profile(SalesTables(spark, base_dir)).select(*PROFILE_COLUMNS)
    return publish_table(profile, name, root)
