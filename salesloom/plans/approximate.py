"""Approximate reports for very large order volumes, each within a stated error."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.functions import month_start, round_half_up
from salesloom.operators.current_orders import current_orders
from salesloom.plans.monthly_reports import orders_by_territory
from salesloom.session import work_dir
from salesloom.sources.tables import SalesTables


def approx_monthly_region_customers(tables: SalesTables, lg_k: int = 14) -> DataFrame:
    """Monthly region sales with distinct customers and salespeople from HLL sketches.

    Order counts and revenue are exact.  Distinct counts use mergeable HLL
    sketches with ``2**lg_k`` buckets (relative standard error about
    ``1.04 / sqrt(2**lg_k)``, under 1% at the default), which are exact for
    small counts, where the sketch still stores every value.  Sketches, unlike
    exact distinct sets, stay a few kilobytes per group however many orders
    arrive, and could be kept per day and merged into months.
    """
    rows = orders_by_territory(current_orders(tables.orders), tables.territory)
    return rows.groupBy(
        month_start("order_date").alias("order_month"), "country_code", "region"
    ).agg(
        F.count("order_id").alias("number_of_orders"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).alias("number_customers"),
        F.hll_sketch_estimate(F.hll_sketch_agg("sales_person_id", lg_k)).alias(
            "number_sales_people"
        ),
        round_half_up(F.sum("total_due"), 2).alias("total_w_tax"),
    )


def approx_order_value_quantiles(tables: SalesTables, accuracy: int = 1000) -> DataFrame:
    """Median, 90th and 99th percentile of order value per country and year.

    ``percentile_approx`` keeps a mergeable quantile summary per group; its
    answers are values that occur in the group, with rank error at most
    ``orders / accuracy`` (0.1% by default).
    """
    rows = orders_by_territory(current_orders(tables.orders), tables.territory)
    quantiles = F.percentile_approx("total_due", [0.5, 0.9, 0.99], accuracy)
    return (
        rows.groupBy("country_code", F.year("order_date").alias("order_year"))
        .agg(F.count("order_id").alias("orders"), quantiles.alias("_q"))
        .select(
            "country_code",
            "order_year",
            "orders",
            F.col("_q")[0].cast("decimal(19,4)").alias("p50"),
            F.col("_q")[1].cast("decimal(19,4)").alias("p90"),
            F.col("_q")[2].cast("decimal(19,4)").alias("p99"),
        )
    )


def approx_heavy_hitter_customers(tables: SalesTables, share: float = 0.01) -> DataFrame:
    """Customers holding at least ``share`` of all current orders.

    Counting per customer aggregates before its shuffle, so a hot customer costs no more
    than any other and the counts, though estimates would do, are exact.  They are
    checkpointed, so the total and the customers come from one pass over the orders.
    """
    work_dir(tables.spark)
    counts = (
        current_orders(tables.orders)
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("estimated_orders"))
        .checkpoint()
    )
    total = counts.agg(F.sum("estimated_orders")).scalar()
    return (
        counts.filter(F.col("customer_id").isNotNull())
        .withColumn("share", F.col("estimated_orders") / total)
        .filter(F.col("share") >= share)
    )
