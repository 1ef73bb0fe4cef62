"""Invariants of the reports on the sample tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from salesloom import jobs
from salesloom.operators.current_orders import current_orders
from salesloom.plans import customer_reports as cr
from salesloom.plans import monthly_reports as mr
from salesloom.sources import schemas as S
from salesloom.sources.tables import SalesTables


def test_profile_has_one_row_per_customer_split_by_activity(spark, sf001):
    profile = cr.customer_profile(SalesTables(spark, sf001))
    n = profile.count()
    assert profile.select("customer_id").distinct().count() == n
    by_status = {r.activity_status: r["count"] for r in profile.groupBy("activity_status").count().collect()}
    assert set(by_status) <= {"ACTIVE", "INACTIVE"} and sum(by_status.values()) == n


def test_monthly_orders_add_up_to_orders_with_a_known_territory(spark, sf001):
    tables = SalesTables(spark, sf001)
    monthly = mr.monthly_region_sales(tables).agg(F.sum("number_of_orders")).first()[0]
    known = (
        current_orders(tables.orders)
        .join(tables.territory.select("territory_id"), "territory_id")
        .count()
    )
    assert monthly == known


def test_last_running_total_equals_sum_of_months(spark, sf001):
    df = jobs.monthly_cumulative_by_country_region(spark, sf001)
    per_region = df.groupBy("country_code", "region").agg(
        F.sum("total_w_tax").alias("total"), F.max_by("cumulative_sum", "order_month").alias("last")
    )
    assert per_region.filter(F.col("total") != F.col("last")).count() == 0


def test_tax_coverage_is_a_fraction(spark, sf001):
    rows = jobs.country_tax_profile(spark, sf001).collect()
    assert rows and all(0.0 <= r.perc_provinces_w_tax <= 1.0 for r in rows)
    assert all((r.mean_tax_rate is None) == (r.provinces_w_tax == 0) for r in rows)


def test_results_do_not_depend_on_input_partitioning(spark, sf001):
    tables = SalesTables(spark, sf001)
    shuffled = tables.with_frame(S.ORDERS, tables.orders.repartition(13, "customer_id"))
    for build in (mr.monthly_sales_with_tax, cr.customer_overview):
        a = sorted(map(tuple, build(tables).collect()))
        b = sorted(map(tuple, build(shuffled).collect()))
        assert a == b
