"""Batched upserts end equal to a one-shot load, across stops and repeats."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from salesloom.plans import reference_sql
from salesloom.plans.merging import last_commit, merge_order_updates, read_merged
from tests.oracle import assert_same_rows, duckdb_rows, frame_rows


def test_merge_resumes_and_matches_load(spark, sf001):
    state = tempfile.mkdtemp(prefix="salesloom-merge-")
    _, expected = duckdb_rows(sf001, reference_sql("load_current_orders"))
    partial = merge_order_updates(spark, sf001, state_dir=state, max_batches=300)
    stopped = last_commit(spark, state).last_modified_date
    assert 0 < partial.count() < len(expected)
    assert partial.agg(F.max("modified_date")).first()[0] <= stopped
    final = merge_order_updates(spark, sf001, state_dir=state)
    assert last_commit(spark, state).last_modified_date > stopped
    assert_same_rows(frame_rows(final), expected, label="merge_order_updates")
    again = merge_order_updates(spark, sf001, state_dir=state)
    assert_same_rows(frame_rows(again), expected, label="merge rerun")
    assert_same_rows(frame_rows(read_merged(spark, state)), expected, label="merged read")


def test_rows_of_merged_days_that_arrive_later_are_merged(spark, sf0001):
    orders = spark.read.parquet(f"{sf0001}/sales_order_header.parquet")
    one = orders.filter("total_due = sub_total + tax_amt + freight").limit(1)
    source = tempfile.mkdtemp(prefix="salesloom-source-")
    state = tempfile.mkdtemp(prefix="salesloom-merge-late-")

    def arrive(order_id: int, modified: str) -> None:
        stamped = one.withColumn("modified_date", F.lit(modified).cast("timestamp_ntz")).withColumn(
            "order_id", F.lit(order_id).cast("long")
        )
        stamped.write.mode("append").parquet(f"{source}/sales_order_header.parquet")

    def merged(**options) -> list[int]:
        return sorted(r.order_id for r in merge_order_updates(spark, source, state_dir=state, **options).collect())

    arrive(1, "2024-05-10 09:00:00")
    assert merged() == [1]
    arrive(2, "2024-05-10 15:00:00")
    arrive(3, "2024-05-10 08:00:00")
    arrive(4, "2024-02-01 08:00:00")
    arrive(5, "2024-03-01 08:00:00")
    assert merged(max_batches=1) == [1, 4]
    assert merged() == merged() == [1, 2, 3, 4, 5]
