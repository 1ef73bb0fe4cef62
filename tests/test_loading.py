"""Loading, publishing and quarantine steps of the jobs that write tables."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesloom.plans.audits import reference_integrity_report
from salesloom.plans.loading import customer_profile_table, load_current_orders
from salesloom.sources import schemas as S
from salesloom.sources.tables import SchemaMismatchError, read_table
from tests.fixtures import _order, boundary_tables


def _folder_with_orders(spark, rows, schema=None) -> str:
    folder = tempfile.mkdtemp(prefix="salesloom-load-")
    spark.createDataFrame(rows, schema or S.SCHEMAS[S.ORDERS]).coalesce(1).write.parquet(
        f"{folder}/{S.ORDERS}.parquet"
    )
    return folder


def test_load_quarantines_bad_rows_and_counts_the_run(spark):
    d = dt.datetime(2024, 3, 1)
    good = _order(1, 10, "50", d, 1)
    bad_total = list(_order(2, 10, "60", d, 1))
    bad_total[10] = Decimal("1")  # sub_total no longer adds up to total_due
    missing_customer = list(_order(3, 10, "70", d, 1))
    missing_customer[7] = None
    revised = _order(1, 10, "55", d, 1, revision=2, modified=d + dt.timedelta(days=5))
    rows = [good, good, tuple(bad_total), tuple(missing_customer), revised, _order(4, 11, "5", d, 2)]
    folder = _folder_with_orders(spark, rows)
    root = tempfile.mkdtemp(prefix="salesloom-root-")
    current = {r.order_id: r for r in load_current_orders(spark, folder, root=root).collect()}
    assert sorted(current) == [1, 4]
    assert current[1].revision_number == 2 and current[1].total_due == Decimal("55.0000")
    quarantined = spark.read.parquet(f"{root}/orders_quarantine/*").collect()
    assert sorted(r.order_id for r in quarantined) == [2, 3]
    assert {r.reject_reason for r in quarantined} == {
        "customer_id is null",
        "total_due differs from sub_total + tax_amt + freight",
    }
    run = spark.read.parquet(f"{root}/order_load_runs").first()
    assert (run.read, run.repeated, run.superseded, run.quarantined, run.current) == (6, 1, 1, 2, 2)


def test_strict_read_rejects_a_different_schema(spark):
    changed = S.SCHEMAS[S.ORDERS].fields[:-1]
    folder = tempfile.mkdtemp(prefix="salesloom-schema-")
    spark.createDataFrame([], S.SCHEMAS[S.ORDERS]).select([f.name for f in changed]).write.parquet(
        f"{folder}/{S.ORDERS}.parquet"
    )
    with pytest.raises(SchemaMismatchError):
        read_table(spark, folder, S.ORDERS, strict=True)


@pytest.mark.parametrize("change", ["lacks a column", "has another type"])
def test_strict_read_checks_every_file(spark, change):
    row = [_order(1, 10, "50", dt.datetime(2024, 3, 1), 1)]
    folder = _folder_with_orders(spark, row)
    assert read_table(spark, folder, S.ORDERS, strict=True).count() == 1
    other = spark.createDataFrame(row, S.SCHEMAS[S.ORDERS])
    if change == "lacks a column":
        other = other.drop("sales_person_id")
    else:
        other = other.withColumn("sales_person_id", F.col("sales_person_id").cast("string"))
    other.write.mode("append").parquet(f"{folder}/{S.ORDERS}.parquet")
    with pytest.raises(Exception, match="CANNOT_MERGE_SCHEMA|sales_person_id are missing"):
        read_table(spark, folder, S.ORDERS, strict=True)


def test_profile_table_rerun_switches_version_with_same_rows(spark, sf001):
    root = tempfile.mkdtemp(prefix="salesloom-profile-")
    first = sorted(customer_profile_table(spark, sf001, root=root, name="profile_rerun").collect())
    where_first = set(spark.table("profile_rerun").inputFiles())
    second = sorted(customer_profile_table(spark, sf001, root=root, name="profile_rerun").collect())
    where_second = set(spark.table("profile_rerun").inputFiles())
    assert first == second and len(first) > 0
    assert where_first and where_second and not (where_first & where_second)


def test_integrity_report_writes_orphans(spark):
    root = tempfile.mkdtemp(prefix="salesloom-integrity-")
    tables = boundary_tables(spark)
    orphan_order = _order(9001, 999, "5", dt.datetime(2023, 1, 1), 42)
    tables = tables.with_frame(
        S.ORDERS, tables.orders.unionByName(spark.createDataFrame([orphan_order], S.SCHEMAS[S.ORDERS]))
    )
    report = {r.link: r for r in reference_integrity_report(tables, quarantine_dir=root).collect()}
    by_customer = report["sales_order_header.customer_id -> customer_account.customer_id"]
    by_territory = report["sales_order_header.territory_id -> sales_territory.territory_id"]
    assert (by_customer.orphans, by_customer.orphan_keys) == (1, 1)
    assert (by_territory.orphans, by_territory.orphan_keys) == (1, 1)
    written = spark.read.parquet(f"{root}/*/{S.ORDERS}__customer_id").collect()
    assert [r.order_id for r in written] == [9001]


def test_reports_read_catalog_tables(spark, sf001):
    from salesloom.plans.monthly_reports import monthly_region_sales
    from salesloom.sources.tables import SalesTables

    spark.sql("CREATE DATABASE IF NOT EXISTS sales_raw")
    for name in (S.ORDERS, S.TERRITORY):
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS sales_raw.{name} USING parquet LOCATION '{sf001}/{name}.parquet'"
        )
    from_catalog = monthly_region_sales(SalesTables(spark, catalog="sales_raw"))
    from_files = monthly_region_sales(SalesTables(spark, sf001))
    assert sorted(map(tuple, from_catalog.collect())) == sorted(map(tuple, from_files.collect()))
