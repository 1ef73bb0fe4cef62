"""Forward-looking regional reports: revenue forecasts and long-run region shares."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesloom.functions import month_start
from salesloom.operators.current_orders import current_orders
from salesloom.plans.monthly_reports import monthly_region_sales, orders_by_territory
from salesloom.session import ship_with_tasks, work_dir
from salesloom.sources.tables import SalesTables

ship_with_tasks(__name__)


def monthly_region_history(tables: SalesTables) -> DataFrame:
    """Revenue per region and month, with months without orders filled in as 0.

    Each region's calendar runs from its first month with orders to the latest
    month of any region.  The calendar is generated per region, so it is
    bounded by months x regions, not by orders.
    """
    # The monthly aggregate (months x regions rows) is read three times;
    # checkpointing it keeps the order table to a single pass.
    work_dir(tables.spark)
    monthly = (
        monthly_region_sales(tables)
        .select("country_code", "region", "order_month", "total_w_tax")
        .checkpoint()
    )
    last = monthly.agg(F.max("order_month")).scalar()
    calendar = monthly.groupBy("country_code", "region").agg(
        F.explode(F.sequence(F.min("order_month"), last, F.expr("INTERVAL 1 MONTH"))).alias(
            "order_month"
        )
    )
    return calendar.join(monthly, ["country_code", "region", "order_month"], "left").select(
        "country_code",
        "region",
        "order_month",
        F.coalesce("total_w_tax", F.lit(0).cast("decimal(38,2)")).alias("revenue"),
    )


def monthly_revenue_forecast(tables: SalesTables, horizon: int = 3) -> DataFrame:
    """Next ``horizon`` months of revenue per region: recent level carried on at the yearly growth.

    The level is the region's mean month over its last six.  ``growth`` is the
    last 12 months' revenue of all regions over the 12 before (1 when there are
    no such 12 months); single regions are too uneven for a rate of their own.
    A last month whose final day has no orders yet is unfinished, and forecast
    as well.
    """
    reached = tables.orders.agg(F.max("order_date").cast("date")).scalar()
    finished = F.when(reached == F.last_day(reached), reached).otherwise(F.add_months(reached, -1))
    history = monthly_region_history(tables).filter(F.col("order_month") <= F.last_day(finished))
    last = F.trunc(finished, "month")
    age = F.months_between(last, F.col("order_month")).cast("int")
    prior = F.sum(F.when((age >= 12) & (age < 24), F.col("revenue"))).cast("double")
    whole = (F.max(age) >= 23) & (prior > 0)
    growth = history.agg(
        F.when(whole, F.sum(F.when(age < 12, F.col("revenue"))).cast("double") / prior).otherwise(F.lit(1.0))
    ).scalar()
    level = history.filter(age < 6).groupBy("country_code", "region").agg(
        F.avg(F.col("revenue").cast("double")).alias("level")
    )
    # The middle of the last six months lies two and a half months before the last one.
    months_ahead = F.col("horizon") + 2.5
    return (
        level.withColumn("growth", growth)
        .withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .select(
            "country_code",
            "region",
            F.add_months(last, F.col("horizon")).alias("forecast_month"),
            F.col("horizon").cast("int").alias("horizon"),
            F.round(F.col("level") * F.pow("growth", months_ahead / 12), 2).alias("forecast"),
            "growth",
        )
    )


def customer_month_regions(tables: SalesTables) -> DataFrame:
    """Each customer's orders and main territory per month: that of most orders, then of the lower id."""
    rows = orders_by_territory(current_orders(tables.orders), tables.territory)
    counts = rows.groupBy(
        "customer_id", month_start("order_date").alias("order_month"), "territory_id"
    ).agg(F.count(F.lit(1)).alias("orders"))
    return counts.groupBy("customer_id", "order_month").agg(
        F.max_by("territory_id", F.struct("orders", -F.col("territory_id"))).alias("territory_id"),
        F.sum("orders").alias("orders"),
    )


def long_run_shares(pdf: pd.DataFrame) -> pd.DataFrame:
    """Long-run share of orders per territory, from one small table of moves.

    ``pdf`` has ``moves`` between two territories and, in a row from a territory to
    itself, its customer-``months`` and their ``orders``.  Customers start as observed;
    half of them stay put in each step, so that a chain that alternates settles too,
    and squaring the matrix 64 times takes 2**64 steps.
    """
    states, ends = np.unique(pdf[["from_id", "to_id"]].to_numpy(), return_inverse=True)
    start, end = ends.reshape(-1, 2).T
    counts = np.zeros((len(states), len(states)))
    np.add.at(counts, (start, end), pdf["moves"])
    months = np.bincount(start, pdf["months"], len(states))
    orders = np.bincount(start, pdf["orders"], len(states))
    totals = counts.sum(axis=1, keepdims=True)
    stay = np.eye(len(states))
    matrix = (np.where(totals > 0, counts / np.where(totals > 0, totals, 1), stay) + stay) / 2
    for _ in range(64):
        matrix = matrix @ matrix
        matrix /= matrix.sum(axis=1, keepdims=True)
    share = months @ matrix * orders / months
    return pd.DataFrame({"territory_id": states, "long_run_share": share / share.sum()})


def region_sales_share_convergence(tables: SalesTables) -> DataFrame:
    """Long-run share of orders per region, from month-to-month moves of customers.

    For every customer, consecutive months with orders give one move from the
    month's main territory to the next one's (staying counts as a move to the
    same territory).  The moves form a Markov chain; where it leads customers,
    weighted by the orders that a customer places there in a month, is the
    long-run share.  Only counts per pair of territories reach the one task
    that solves it, and their number is bounded by the fixed territory table.
    ``observed_share`` is each territory's share of all orders so far.
    """
    work_dir(tables.spark)
    monthly = customer_month_regions(tables).checkpoint()
    next_month = Window.partitionBy("customer_id").orderBy("order_month")
    none = F.lit(0).cast("long")
    moves = (
        monthly.withColumn("to_id", F.lead("territory_id").over(next_month))
        .filter(F.col("to_id").isNotNull())
        .groupBy(F.col("territory_id").alias("from_id"), "to_id")
        .agg(F.count(F.lit(1)).alias("moves"), none.alias("months"), none.alias("orders"))
    )
    held = monthly.groupBy("territory_id").agg(F.count(F.lit(1)).alias("months"), F.sum("orders").alias("orders"))
    stays = held.select(
        F.col("territory_id").alias("from_id"), F.col("territory_id").alias("to_id"), none.alias("moves"), "months", "orders"
    )
    long_run = (
        moves.unionByName(stays)
        .withColumn("_chain", F.lit(0))
        .groupBy("_chain")
        .applyInPandas(long_run_shares, "territory_id int, long_run_share double")
    )
    total = monthly.agg(F.sum("orders")).scalar()
    names = tables.territory.select("territory_id", "country_code", F.col("name").alias("region"))
    return (
        names.join(held, "territory_id")
        .join(long_run, "territory_id")
        .select(
            "territory_id",
            "country_code",
            "region",
            (F.col("orders") / total).alias("observed_share"),
            "long_run_share",
        )
    )
