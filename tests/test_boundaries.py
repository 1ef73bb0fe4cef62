"""Reports on hand-made rows that sit exactly on their thresholds and edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from salesloom.operators.tax import country_tax_profile
from salesloom.plans import customer_reports as cr
from salesloom.plans import monthly_reports as mr
from salesloom.sources import schemas as S
from tests.fixtures import _order, boundary_tables

D = Decimal


def ids(df):
    return [r.customer_id for r in df.collect()]


def test_overview_order_salutations_and_collapsed_revisions(spark):
    rows = cr.customer_overview(boundary_tables(spark)).collect()
    assert [r.customer_id for r in rows] == [2, 5, 1, 3, 4]
    assert [r.addressing_title for r in rows] == ["Dear Two", "Dear Five", "Mr. One", "Ms.. Three", None]
    by_id = {r.customer_id: r for r in rows}
    assert by_id[1].city == "City 9" and by_id[1].address_line1 == "12 Elm Street"
    assert by_id[3].number_of_orders == 5
    assert by_id[5].total_amount == D("2600.000")
    assert by_id[4].full_name is None and by_id[4].first_name is None


def test_lapsed_uses_calendar_days_and_individual_as_of(spark):
    tables = boundary_tables(spark)
    assert ids(cr.lapsed_top_customers(tables)) == [2]
    assert ids(cr.lapsed_top_customers(tables, as_of=cr.ALL_ORDERS)) == [2, 3]


def test_activity_labels(spark):
    rows = cr.customer_activity(boundary_tables(spark)).collect()
    assert [r.customer_id for r in rows] == [5, 4, 3, 2, 1]
    assert [r.days_diff for r in rows] == [194, 199, 364, 365, 0]
    assert [r.activity_status for r in rows] == ["ACTIVE", "ACTIVE", "ACTIVE", "INACTIVE", "ACTIVE"]
    assert {r.as_of_date for r in rows} == {dt.datetime(2023, 12, 31, 1, 0)}


def test_segment_thresholds_and_street_split(spark):
    rows = cr.active_customer_segment(boundary_tables(spark)).collect()
    assert [r.customer_id for r in rows] == [4, 1]
    assert (rows[0].address_no, rows[0].address_str) == (None, "POBOX4")
    assert (rows[1].address_no, rows[1].address_str) == ("12", "Elm Street")
    assert rows[1].total_amount == D("2500.00")
    stated = cr.active_north_america_segment(boundary_tables(spark))
    assert sorted(ids(stated)) == [1, 3, 4, 5]


def test_spend_just_under_threshold_fails_although_it_displays_as_threshold(spark):
    orders = [_order(2001, 1, "2499.9960", dt.datetime(2023, 12, 31, 1, 0), 1)]
    rows = cr.active_customer_segment(boundary_tables(spark, orders=orders)).collect()
    assert rows == []
    shown = cr.customer_overview(boundary_tables(spark, orders=orders)).collect()
    assert shown[0].total_amount == D("2499.996")


def test_equal_totals_at_the_limit_keep_the_lower_id(spark):
    orders = [
        _order(3001, 3, "700", dt.datetime(2023, 5, 1), 1),
        _order(3002, 2, "700", dt.datetime(2023, 5, 2), 1),
    ]
    assert ids(cr.customer_overview(boundary_tables(spark, orders=orders), limit=1)) == [2]


def test_monthly_sales_with_tax(spark):
    rows = {
        (r.order_month, r.country_code, r.region): r
        for r in mr.monthly_sales_with_tax(boundary_tables(spark)).collect()
    }
    d = dt.date
    expected = [
        (d(2022, 12, 1), "US", "Northwest", 1, 1, 0, "3000", 1, "3000", 7.8, 0.67),
        (d(2023, 1, 1), "US", "Southwest", 5, 1, 0, "500", 3, "500", 7.8, 0.67),
        (d(2023, 6, 1), "CA", "Canada", 1, 1, 0, "2600", 1, "2600", 5.0, 1.0),
        (d(2023, 6, 1), "FR", "Southwest", 6, 1, 0, "60", 1, "560", None, 0.0),
        (d(2023, 6, 1), "US", "Northwest", 1, 1, 0, "500", 3, "3500", 7.8, 0.67),
        (d(2023, 12, 1), "US", "Northwest", 1, 1, 0, "2500", 2, "6000", 7.8, 0.67),
        (d(2024, 1, 1), "US", "Southwest", 1, 1, 1, "400", 5, "960", 7.8, 0.67),
    ]
    assert len(rows) == len(expected)
    for month, country, region, n, c, s, total, rank, cum, mean, share in expected:
        r = rows[(month, country, region)]
        assert (r.number_of_orders, r.number_customers, r.number_sales_people) == (n, c, s)
        assert (r.total_w_tax, r.country_sales_rank, r.cumulative_sum) == (D(total), rank, D(cum))
        assert (r.mean_tax_rate, r.perc_provinces_w_tax) == (mean, share)


def test_running_total_per_country_and_region(spark):
    rows = {
        (r.order_month, r.country_code): r.cumulative_sum
        for r in mr.monthly_cumulative_sales(
            boundary_tables(spark), cumulative_by=("country_code", "region")
        ).collect()
        if r.region == "Southwest"
    }
    assert rows[(dt.date(2023, 6, 1), "FR")] == D("60")
    assert rows[(dt.date(2024, 1, 1), "US")] == D("900")


def test_ranked_sales_sorted_by_rank(spark):
    ranks = [r.sales_rank for r in mr.monthly_ranked_sales(boundary_tables(spark)).collect()]
    assert ranks == sorted(ranks)


def test_ten_of_fifty_three_provinces_gives_point_one_nine(spark):
    provinces = spark.createDataFrame(
        [(p, f"C{p}", "US", False, f"P{p}", 1, dt.datetime(2020, 1, 1)) for p in range(53)],
        S.SCHEMAS[S.PROVINCE],
    )
    rates = spark.createDataFrame(
        [(p, p, 1, D("5.0"), "r", dt.datetime(2020, 1, 1)) for p in range(10)], S.SCHEMAS[S.TAX_RATE]
    )
    row = country_tax_profile(provinces, rates).first()
    assert (row.provinces, row.provinces_w_tax, row.perc_provinces_w_tax) == (53, 10, 0.19)


def test_no_orders_gives_empty_reports_with_full_schema(spark):
    tables = boundary_tables(spark, orders=[])
    for report in (cr.customer_overview(tables), mr.monthly_sales_with_tax(tables)):
        assert report.count() == 0 and len(report.columns) >= 7
    incomplete = cr.customer_profiles_incomplete(tables).collect()
    assert len(incomplete) == 7
    assert {r.activity_status for r in incomplete} == {"INACTIVE"}
    assert {r.total_amount for r in incomplete} == {D("0.000")}


def test_country_code_option_shows_the_address_country(spark):
    rows = cr.customer_overview(boundary_tables(spark), country_from="country_code").collect()
    assert {r.customer_id: r.country for r in rows} == {2: "US", 5: "CA", 1: "US", 3: "US", 4: "US"}


def test_rank_within_region_gives_each_region_a_best_month(spark):
    rows = mr.monthly_ranked_sales(boundary_tables(spark), rank_by=("country_code", "region")).collect()
    best = {(r.country_code, r.region) for r in rows if r.sales_rank == 1}
    assert best == {("US", "Northwest"), ("US", "Southwest"), ("CA", "Canada"), ("FR", "Southwest")}
    one_country = mr.monthly_ranked_sales(boundary_tables(spark), country="FR").collect()
    assert [(r.region, r.sales_rank) for r in one_country] == [("Southwest", 1)]


def test_incomplete_profiles_keep_every_individual(spark):
    rows = {r.customer_id: r for r in cr.customer_profiles_incomplete(boundary_tables(spark)).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 7]
    assert rows[6].city is None and rows[6].number_of_orders == 1
    assert rows[7].number_of_orders == 0 and rows[7].activity_status == "INACTIVE"
    assert rows[7].days_diff is None and rows[7].total_amount == D("0.000")
    assert rows[4].first_name is None and rows[4].city == "City 4"


def test_normalized_salutations(spark):
    rows = {r.customer_id: r for r in cr.customer_salutation_normalized(boundary_tables(spark)).collect()}
    assert rows[1].addressing_title == "Mr. One"
    assert (rows[3].title, rows[3].clean_title, rows[3].addressing_title) == ("Ms.", "Ms", "Ms. Three")
    assert rows[2].addressing_title == "Dear Two" and rows[4].addressing_title is None


def test_customer_reports_share_the_profile_options(spark):
    tables = boundary_tables(spark)
    a_year_less_a_day_on = dt.datetime(2024, 12, 29)
    assert ids(cr.active_customer_segment(tables)) == [4, 1]
    assert ids(cr.active_customer_segment(tables, as_of=a_year_less_a_day_on)) == [1]
    for report in (cr.customer_activity, cr.active_customer_segment):
        assert {r.country for r in report(tables, country_from="country_code").collect()} <= {"US", "CA"}
    for report in (cr.customer_activity, cr.lapsed_top_customers):
        titles = {r.customer_id: r.addressing_title for r in report(tables, as_of=dt.datetime(2026, 1, 1), normalize_title=True).collect()}
        assert titles[3] == "Ms. Three"
    assert 7 in ids(cr.customer_activity(tables, keep_incomplete=True))
