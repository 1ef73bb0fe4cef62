"""Runnable reports: one function per report, each taking ``(spark, base_dir)``.

``base_dir`` is a folder holding one Parquet file (or folder) per raw table,
named ``<table>.parquet``.  Each function reads only the tables its report needs
and returns a DataFrame; the caller decides whether to show, count or write it.
Functions that checkpoint, train a model or write tables do that work when called.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesloom.operators import current_orders as _cur
from salesloom.operators import customers as _cust
from salesloom.operators import geography as _geo
from salesloom.operators import tax as _tax
from salesloom.plans import approximate as _ap
from salesloom.plans import building_blocks as _bb
from salesloom.plans import audits as _au
from salesloom.plans import contacts as _ct
from salesloom.plans import behaviour as _bh
from salesloom.plans import customer_reports as _cr
from salesloom.plans import forecasting as _fc
from salesloom.plans import lifetime_value as _lv
from salesloom.plans import loading as _ld
from salesloom.plans import merging as _mg
from salesloom.plans import models as _md
from salesloom.plans import monthly_reports as _mr
from salesloom.plans import reconciliation as _rc
from salesloom.sources.tables import SalesTables
from salesloom.streaming import order_stream as _st


def _tables(spark: SparkSession, base_dir: str) -> SalesTables:
    return SalesTables(spark, base_dir)


# Reusable steps -------------------------------------------------------------


def customer_identity(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return _cust.customer_identity(t.individual, t.contact, t.account)


def latest_address(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return _cust.latest_address(t.individual, t.customer_address)


def address_geography(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return _geo.address_geography(t.address, t.province, t.territory)


def customer_order_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return _cust.customer_order_rollup(_cur.current_orders(t.orders), t.individual)


def customer_rollup_as_of(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    scope = _cr.INDIVIDUALS if as_of is None else as_of
    return _cr.dated_rollup(_tables(spark, base_dir), scope)


def recency_status(spark: SparkSession, base_dir: str, inactive_days: int = 365) -> DataFrame:
    rolled = _cr.dated_rollup(_tables(spark, base_dir))
    return _cust.recency_status(rolled, inactive_days).select(
        "customer_id", "date_last_order", "as_of_date", "days_diff", "activity_status"
    )


def split_street_address(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return _cust.split_street_address(t.address.select("address_id", "address_line1"))


def province_max_tax(spark: SparkSession, base_dir: str) -> DataFrame:
    return _tax.province_max_tax(_tables(spark, base_dir).tax_rate)


def country_tax_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return _tax.country_tax_profile(t.province, t.tax_rate)


def customer_region_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return _geo.customer_region_moves(t.customer_address, t.address, t.province, t.territory)


# Customer reports -----------------------------------------------------------


def customer_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    return _cr.customer_overview(_tables(spark, base_dir))


def customer_overview_by_country_code(spark: SparkSession, base_dir: str) -> DataFrame:
    return _cr.customer_overview(_tables(spark, base_dir), country_from="country_code")


def lapsed_top_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return _cr.lapsed_top_customers(_tables(spark, base_dir))


def lapsed_customers_all_orders_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return _cr.lapsed_top_customers(_tables(spark, base_dir), as_of=_cr.ALL_ORDERS)


def customer_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return _cr.customer_activity(_tables(spark, base_dir))


def customer_activity_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return _cr.customer_activity_as_of(_tables(spark, base_dir))


def active_customer_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    return _cr.active_customer_segment(_tables(spark, base_dir))


def active_north_america_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    return _cr.active_north_america_segment(_tables(spark, base_dir))


def customer_profiles_incomplete(spark: SparkSession, base_dir: str) -> DataFrame:
    return _cr.customer_profiles_incomplete(_tables(spark, base_dir))


def customer_salutation_normalized(spark: SparkSession, base_dir: str) -> DataFrame:
    return _cr.customer_salutation_normalized(_tables(spark, base_dir))


# Monthly reports ------------------------------------------------------------


def monthly_region_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return _mr.monthly_region_sales(_tables(spark, base_dir))


def monthly_cumulative_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return _mr.monthly_cumulative_sales(_tables(spark, base_dir))


def monthly_cumulative_by_country_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return _mr.monthly_cumulative_sales(
        _tables(spark, base_dir), cumulative_by=("country_code", "region")
    )


def monthly_ranked_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return _mr.monthly_ranked_sales(_tables(spark, base_dir))


def monthly_ranked_sales_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return _mr.monthly_ranked_sales(
        _tables(spark, base_dir), rank_by=("country_code", "region")
    )


def monthly_sales_with_tax(spark: SparkSession, base_dir: str) -> DataFrame:
    return _mr.monthly_sales_with_tax(_tables(spark, base_dir))


def country_sales_with_tax_drilldown(
    spark: SparkSession, base_dir: str, country: str = "FR"
) -> DataFrame:
    return _mr.monthly_sales_with_tax(_tables(spark, base_dir), country=country)


def monthly_sales_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return _mr.monthly_sales_rollup(_tables(spark, base_dir))


# Behaviour and sales extensions ---------------------------------------------


def customer_monthly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bh.customer_monthly_sales(_tables(spark, base_dir))


def monthly_sales_by_customer_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bh.monthly_sales_by_customer_type(_tables(spark, base_dir))


def order_status_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bh.order_status_monthly(_tables(spark, base_dir))


def sales_person_monthly_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bh.sales_person_monthly_ranking(_tables(spark, base_dir))


def monthly_sales_yoy(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bh.monthly_sales_yoy(_tables(spark, base_dir))


def new_vs_returning_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bh.new_vs_returning_customers(_tables(spark, base_dir))


def customer_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bh.customer_cohort_retention(_tables(spark, base_dir))


def top_customers_per_country(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return _bh.top_customers_per_country(_tables(spark, base_dir), k)


def customer_order_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bh.customer_order_gaps(_tables(spark, base_dir))


def rolling_weekly_active_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bh.rolling_weekly_active_customers(_tables(spark, base_dir))


def customer_spend_by_home_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bh.customer_spend_by_home_region(_tables(spark, base_dir))


def customer_spend_deciles(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bh.customer_spend_deciles(_tables(spark, base_dir))


def customer_rfm_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bh.customer_rfm_scores(_tables(spark, base_dir))


# Audits ---------------------------------------------------------------------


def customer_type_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return _au.customer_type_audit(_tables(spark, base_dir))


def reference_integrity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return _au.reference_integrity_report(_tables(spark, base_dir))


def order_revision_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return _au.order_revision_audit(_tables(spark, base_dir))


def monthly_sales_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    return _au.monthly_sales_restatement(_tables(spark, base_dir))


# Loading ---------------------------------------------------------------------


def load_current_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return _ld.load_current_orders(spark, base_dir)


def customer_profile_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return _ld.customer_profile_table(spark, base_dir)


# Streams ---------------------------------------------------------------------


def stream_monthly_region_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return _st.stream_monthly_region_sales(spark, base_dir)


def stream_customer_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return _st.stream_customer_rollup(spark, base_dir)


def stream_late_order_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _st.stream_late_order_alerts(spark, base_dir)


def stream_daily_order_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _st.stream_daily_order_counts(spark, base_dir)


# Approximate reports ----------------------------------------------------------


def approx_monthly_region_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return _ap.approx_monthly_region_customers(_tables(spark, base_dir))


def approx_order_value_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return _ap.approx_order_value_quantiles(_tables(spark, base_dir))


def approx_heavy_hitter_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return _ap.approx_heavy_hitter_customers(_tables(spark, base_dir))


# Contacts --------------------------------------------------------------------


def contact_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return _ct.contact_duplicate_groups(_tables(spark, base_dir))


# Models ------------------------------------------------------------------------


def churn_risk_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return _md.churn_risk_scores(_tables(spark, base_dir))


def customer_lifetime_value(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lv.customer_lifetime_value(_tables(spark, base_dir))


def next_order_value_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return _md.next_order_value_model(_tables(spark, base_dir))


def merge_order_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    return _mg.merge_order_updates(spark, base_dir)


def customer_kmeans_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return _md.customer_kmeans_segments(_tables(spark, base_dir))


def monthly_revenue_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return _fc.monthly_revenue_forecast(_tables(spark, base_dir))


def region_sales_share_convergence(spark: SparkSession, base_dir: str) -> DataFrame:
    return _fc.region_sales_share_convergence(_tables(spark, base_dir))


# Single-construct queries ------------------------------------------------------


def scan_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bb.scan_table(_tables(spark, base_dir))


def compose_cte(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bb.compose_cte(_tables(spark, base_dir))


def compose_derived_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bb.compose_derived_table(_tables(spark, base_dir))


def project_alias(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bb.project_alias(_tables(spark, base_dir))


def project_star(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bb.project_star(_tables(spark, base_dir))


def case_when(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bb.case_when(_tables(spark, base_dir))


def is_null(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bb.is_null(_tables(spark, base_dir))


def filter_compare(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bb.filter_compare(_tables(spark, base_dir))


def filter_boolean(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bb.filter_boolean(_tables(spark, base_dir))


def filter_like_prefix(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bb.filter_like_prefix(_tables(spark, base_dir))


def filter_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bb.filter_country(_tables(spark, base_dir))


def join_inner(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bb.join_inner(_tables(spark, base_dir))


def join_left(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bb.join_left(_tables(spark, base_dir))


def join_right(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bb.join_right(_tables(spark, base_dir))


def join_multiway(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bb.join_multiway(_tables(spark, base_dir))


def join_membership(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bb.join_membership(_tables(spark, base_dir))


def join_greatest_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bb.join_greatest_per_key(_tables(spark, base_dir))


def join_aggregates(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bb.join_aggregates(_tables(spark, base_dir))


def group_single_key(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bb.group_single_key(_tables(spark, base_dir))


def group_multi_key(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bb.group_multi_key(_tables(spark, base_dir))


def agg_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bb.agg_count(_tables(spark, base_dir))


def agg_count_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bb.agg_count_distinct(_tables(spark, base_dir))


def agg_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bb.agg_sum(_tables(spark, base_dir))


def agg_max(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bb.agg_max(_tables(spark, base_dir))


def agg_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bb.agg_avg(_tables(spark, base_dir))


def agg_coverage_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bb.agg_coverage_ratio(_tables(spark, base_dir))


def select_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bb.select_distinct(_tables(spark, base_dir))


def window_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bb.window_count(_tables(spark, base_dir))


def window_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bb.window_sum(_tables(spark, base_dir))


def window_max(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bb.window_max(_tables(spark, base_dir))


def window_global_max(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bb.window_global_max(_tables(spark, base_dir))


def window_running_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bb.window_running_sum(_tables(spark, base_dir))


def window_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bb.window_rank(_tables(spark, base_dir))


def topk_by_measure(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bb.topk_by_measure(_tables(spark, base_dir))


def topk_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bb.topk_by_key(_tables(spark, base_dir))


def sort_multi_key(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bb.sort_multi_key(_tables(spark, base_dir))


def sort_by_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bb.sort_by_rank(_tables(spark, base_dir))


def fn_concat(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bb.fn_concat(_tables(spark, base_dir))


def fn_strpos(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bb.fn_strpos(_tables(spark, base_dir))


def fn_left(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bb.fn_left(_tables(spark, base_dir))


def fn_substr(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bb.fn_substr(_tables(spark, base_dir))


def fn_day_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bb.fn_day_diff(_tables(spark, base_dir))


def fn_month_trunc(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bb.fn_month_trunc(_tables(spark, base_dir))


def fn_to_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bb.fn_to_date(_tables(spark, base_dir))


def fn_round(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bb.fn_round(_tables(spark, base_dir))


def fn_add_subtract(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bb.fn_add_subtract(_tables(spark, base_dir))


def fn_divide(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bb.fn_divide(_tables(spark, base_dir))


def customer_address_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bh.customer_address_history(_tables(spark, base_dir))


def monthly_credit_note_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bh.monthly_credit_note_share(_tables(spark, base_dir))


def salesperson_territory_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bh.salesperson_territory_coverage(_tables(spark, base_dir))


# Explaining the figures -----------------------------------------------------


def order_report_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rc.order_report_coverage(_tables(spark, base_dir))


def yearly_revenue_bridge(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rc.yearly_revenue_bridge(_tables(spark, base_dir))


def monthly_activity_movements(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rc.monthly_activity_movements(_tables(spark, base_dir))


def monthly_sales_completeness(spark: SparkSession, base_dir: str, as_of: str = "2024-07-01") -> DataFrame:
    return _rc.monthly_sales_completeness(_tables(spark, base_dir), as_of)


def order_book_at_month_ends(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rc.order_book_at_month_ends(_tables(spark, base_dir))


def province_tax_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rc.province_tax_reconciliation(_tables(spark, base_dir))


def customer_return_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bh.customer_return_survival(_tables(spark, base_dir))
