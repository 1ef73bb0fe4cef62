"""Stream jobs end equal to the batch reports, also when stopped and resumed."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from salesloom.plans import reference_sql
from salesloom.sources import schemas as S
from salesloom.sources.tables import SalesTables
from salesloom.streaming import order_stream as st
from tests.oracle import assert_same_rows, duckdb_rows, frame_rows

CHUNKS = 4


@pytest.fixture(scope="module")
def arriving(spark, sf001):
    """A copy of the sample whose order table is a folder of files in arrival order.

    Returns (folder, write_chunk) where write_chunk(i) adds the i-th file.
    """
    folder = tempfile.mkdtemp(prefix="salesloom-stream-")
    tables = SalesTables(spark, sf001)
    for name in (S.TERRITORY, S.INDIVIDUAL):
        tables[name].write.parquet(f"{folder}/{name}.parquet")
    orders = tables.orders.withColumn(
        "_chunk", F.ntile(CHUNKS).over(Window.orderBy("modified_date", "order_id"))
    )

    def write_chunk(i: int) -> None:
        orders.filter(F.col("_chunk") == i + 1).drop("_chunk").coalesce(1).write.mode("append").parquet(
            f"{folder}/{S.ORDERS}.parquet"
        )

    return folder, write_chunk


def test_alert_stream_restart_gives_no_duplicates(spark, sf001):
    state = tempfile.mkdtemp(prefix="salesloom-alerts-")
    once = st.stream_late_order_alerts(spark, sf001, state_dir=state)
    n = once.count()
    again = st.stream_late_order_alerts(spark, sf001, state_dir=state)
    assert again.count() == n
    _, expected = duckdb_rows(sf001, reference_sql("late_order_alerts"))
    assert_same_rows(frame_rows(again), expected, label="stream_late_order_alerts")


def test_daily_stream_matches_batch(spark, sf001):
    daily = st.stream_daily_order_counts(spark, sf001)
    _, expected = duckdb_rows(sf001, reference_sql("daily_order_counts"))
    assert_same_rows(frame_rows(daily), expected, label="stream_daily_order_counts")


def test_a_late_row_renews_its_month_only(spark):
    source, state = (tempfile.mkdtemp(prefix="salesloom-months-") for _ in range(2))
    spark.createDataFrame(
        [(1, "North", "XX", "Made up")], "territory_id int, name string, country_code string, territory_group string"
    ).write.parquet(f"{source}/{S.TERRITORY}.parquet")

    def arrive(*orders) -> None:
        rows = spark.createDataFrame(orders, "order_id long, revision_number short, order_date string, total_due string")
        columns = {
            "customer_id": F.lit(7),
            "territory_id": F.lit(1),
            "modified_date": F.lit("2024-06-01"),
        }
        rows = rows.withColumns(columns)
        rows.select(
            [
                (F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in S.SCHEMAS[S.ORDERS].fields
            ]
        ).coalesce(1).write.mode("append").parquet(f"{source}/{S.ORDERS}.parquet")

    def report() -> dict:
        rows = st.stream_monthly_region_sales(spark, source, state_dir=state).collect()
        return {f"{r.order_month:%Y-%m}": (r.number_of_orders, int(r.total_w_tax)) for r in rows}

    def files() -> dict:
        found = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(f"{state}/result")
        by_month = {}
        for row in found.select("path", "month").collect():
            by_month.setdefault(str(row.month), set()).add(row.path)
        return by_month

    arrive((1, 1, "2024-01-05", "10"), (2, 1, "2024-02-05", "20"), (3, 1, "2024-03-05", "40"))
    assert report() == {"2024-01": (1, 10), "2024-02": (1, 20), "2024-03": (1, 40)}
    before = files()
    arrive((4, 1, "2024-01-09", "5"), (4, 1, "2024-01-09", "5"))
    assert report() == {"2024-01": (2, 15), "2024-02": (1, 20), "2024-03": (1, 40)}
    after = files()
    assert [month for month in before if before[month] != after[month]] == [min(before)]

    # A revision moves the only order of February to March, and one that is outdated changes nothing.
    arrive((2, 3, "2024-03-01", "21"))
    assert report() == {"2024-01": (2, 15), "2024-03": (2, 61)}
    arrive((2, 2, "2024-02-05", "99"))
    assert report() == {"2024-01": (2, 15), "2024-03": (2, 61)}


def test_files_that_arrive_together_renew_their_months_once(spark):
    source, state = (tempfile.mkdtemp(prefix="salesloom-together-") for _ in range(2))
    orders = spark.range(40).select("id", F.date_add(F.lit("2024-01-01"), (F.col("id") % 50).cast("int")).alias("day"))
    columns = {"order_id": "id", "order_date": "day", "revision_number": "1", "modified_date": "day", "total_due": "5"}
    orders.selectExpr(
        [f"cast({columns.get(f.name, 'null')} as {f.dataType.simpleString()}) as {f.name}" for f in S.SCHEMAS[S.ORDERS].fields]
    ).repartition(4).write.parquet(f"{source}/{S.ORDERS}.parquet")
    renewals = []

    def report(current):
        renewals.append(1)
        return current.groupBy(st.month_of("order_date").alias("month")).agg(F.count("order_id").alias("number_of_orders"))

    table = st._maintain(spark, source, "together", report, "number_of_orders bigint", state, None)
    assert sorted(row[0] for row in table.collect()) == [9, 31]
    assert len(renewals) == 1


def test_an_order_that_arrives_in_several_rows_is_stored_once(spark, sf001):
    state = tempfile.mkdtemp(prefix="salesloom-once-")
    orders = SalesTables(spark, sf001).orders
    st.stream_daily_order_counts(spark, sf001, state_dir=state)
    stored = spark.read.parquet(f"{state}/orders")
    assert stored.count() == orders.select("order_id").distinct().count() < orders.count()


def test_the_first_batch_is_not_searched_for_outdated_rows_twice(spark, sf001):
    state = tempfile.mkdtemp(prefix="salesloom-first-")
    plans = []

    def report(current):
        plans.append(current._jdf.queryExecution().optimizedPlan().toString())
        return current.groupBy(st.month_of("order_date").alias("month")).agg(F.count("order_id").alias("number_of_orders"))

    table = st._maintain(spark, sf001, "first", report, "number_of_orders bigint", state, None)
    expected = SalesTables(spark, sf001).orders.select("order_id").distinct().count()
    assert table.agg(F.sum("number_of_orders")).first()[0] == expected
    assert ["Window" in plan for plan in plans] == [False]


def test_repeats_in_later_batches_give_one_alert_without_stream_state(spark, sf001):
    source, state = (tempfile.mkdtemp(prefix="salesloom-alert-repeats-") for _ in range(2))
    for _ in range(2):
        SalesTables(spark, sf001).orders.coalesce(1).write.mode("append").parquet(f"{source}/{S.ORDERS}.parquet")
    alerts = st.stream_late_order_alerts(spark, source, state_dir=state, max_files_per_trigger=1)
    _, expected = duckdb_rows(sf001, reference_sql("late_order_alerts"))
    assert_same_rows(frame_rows(alerts), expected, label="stream_late_order_alerts")
    assert not os.path.exists(f"{state}/checkpoint/state")
