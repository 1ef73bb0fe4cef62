"""Every report that has an independent SQL statement matches it on the sample tables."""

from __future__ import annotations

import os

import pytest

from salesloom import jobs
from salesloom.plans import reference_sql, reference_sql_names
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duckdb_rows, frame_rows

# Statements checked against streaming jobs in test_streaming.py instead.
STREAM_ONLY = {"daily_order_counts", "late_order_alerts"}
BATCH_REPORTS = [n for n in reference_sql_names() if n not in STREAM_ONLY]

ORDERED = {
    "customer_overview",
    "customer_overview_by_country_code",
    "lapsed_top_customers",
    "lapsed_customers_all_orders_as_of",
    "customer_activity",
    "topk_by_measure",
    "topk_by_key",
    "sort_multi_key",
}


@pytest.mark.parametrize("name", BATCH_REPORTS)
def test_report_matches_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    cols, expected = duckdb_rows(sf001, reference_sql(name))
    assert df.columns == cols
    assert_same_rows(frame_rows(df), expected, ordered=name in ORDERED, label=name)


@pytest.mark.parametrize("name", BATCH_REPORTS)
def test_report_matches_sql_on_odd_rows(spark, name):
    """The same comparison on tables with nulls, repeated rows and repeated keys."""
    odd = os.path.join(data_root(), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row sample next to the scale folders")
    df = getattr(jobs, name)(spark, odd)
    cols, expected = duckdb_rows(odd, reference_sql(name))
    assert df.columns == cols
    assert_same_rows(frame_rows(df), expected, ordered=name in ORDERED, label=name)
