"""Plan shapes: the core reports stay JVM-side and never funnel rows through one task."""

from __future__ import annotations

import pytest

from salesloom import jobs

CORE = [
    "customer_overview",
    "lapsed_top_customers",
    "customer_activity",
    "active_customer_segment",
    "monthly_region_sales",
    "monthly_cumulative_sales",
    "monthly_ranked_sales",
    "monthly_sales_with_tax",
    "top_customers_per_country",
    "customer_order_gaps",
]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CORE)
def test_no_python_cartesian_or_global_window(spark, sf001, name):
    plan = physical_plan(getattr(jobs, name)(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan
    for line in plan.splitlines():
        if "Window [" in line:
            assert "windowspecdefinition(" in line
            spec = line.split("windowspecdefinition(", 1)[1]
            assert not spec.startswith(("specifiedwindowframe", "ASC", "DESC")), line


def test_order_scan_reads_only_needed_columns(spark, sf001):
    plan = physical_plan(jobs.monthly_region_sales(spark, sf001))
    scan = [line for line in plan.splitlines() if "sales_order_header" in line][0]
    assert "ship_date" not in scan and "sub_total" not in scan and "freight" not in scan


def test_dedupe_sorts_only_after_the_shuffle(spark, sf001):
    plan = physical_plan(jobs.monthly_region_sales(spark, sf001))
    assert "WindowGroupLimit" not in plan


@pytest.mark.parametrize("name", ["new_vs_returning_customers", "rolling_weekly_active_customers"])
def test_orders_are_read_and_shuffled_once(spark, sf0001, name):
    plan = physical_plan(getattr(jobs, name)(spark, sf0001))
    assert sum("FileScan" in line and "ship_date" not in line and "order_date" in line for line in plan.splitlines()) == 1
    assert plan.count("hashpartitioning(order_id") == 1


WRITES_OR_STREAMS = {
    "load_current_orders",
    "customer_profile_table",
    "merge_order_updates",
    "reference_integrity_report",
    "stream_monthly_region_sales",
    "stream_customer_rollup",
    "stream_late_order_alerts",
    "stream_daily_order_counts",
}
BATCH_JOBS = sorted(
    name
    for name, fn in vars(jobs).items()
    if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == jobs.__name__
    and name not in WRITES_OR_STREAMS
)


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_pairs_row_python_or_unreduced_single_task(spark, sf0001, name):
    lines = physical_plan(getattr(jobs, name)(spark, sf0001)).splitlines()
    text = "\n".join(lines)
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "BatchEvalPython" not in text
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "partial_" in lines[i + 1], f"{name}: rows reach one task unreduced"


def test_monthly_rollup_does_not_repeat_order_rows_for_each_level(spark, sf001):
    plan = jobs.monthly_sales_rollup(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    below = plan[plan.index("Expand") :]
    assert "Aggregate" in below[: below.index("Window")]
