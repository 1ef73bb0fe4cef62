"""Data-quality audits of the raw tables: types, foreign keys, revisions, restatements."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesloom.functions import month_start, round_half_up
from salesloom.operators.customers import as_of_column
from salesloom.plans.monthly_reports import orders_by_territory
from salesloom.session import work_dir
from salesloom.sources import schemas as S
from salesloom.sources.tables import SalesTables

# (child table, child column, parent table, parent column) of every checked link.
FOREIGN_KEYS = [
    (S.INDIVIDUAL, "customer_id", S.ACCOUNT, "customer_id"),
    (S.CUSTOMER_ADDRESS, "customer_id", S.ACCOUNT, "customer_id"),
    (S.ORDERS, "customer_id", S.ACCOUNT, "customer_id"),
    (S.INDIVIDUAL, "contact_id", S.CONTACT, "contact_id"),
    (S.CUSTOMER_ADDRESS, "address_id", S.ADDRESS, "address_id"),
    (S.ADDRESS, "province_id", S.PROVINCE, "province_id"),
    (S.TAX_RATE, "province_id", S.PROVINCE, "province_id"),
    (S.PROVINCE, "territory_id", S.TERRITORY, "territory_id"),
    (S.ACCOUNT, "territory_id", S.TERRITORY, "territory_id"),
    (S.ORDERS, "territory_id", S.TERRITORY, "territory_id"),
]


def customer_type_audit(tables: SalesTables) -> DataFrame:
    """Accounts whose stored type is malformed or contradicts individual membership.

    Lists accounts typed other than exactly ``I`` or ``S``, ``I`` accounts that
    are not individuals, ``S`` accounts that are, and individuals with no
    account at all (null ``stored_type``).
    """
    members = tables.individual.select("customer_id", F.lit(True).alias("is_individual"))
    accounts = tables.account.select("customer_id", F.col("customer_type").alias("stored_type"))
    typed = accounts.join(members, "customer_id", "left").withColumn(
        "is_individual", F.coalesce("is_individual", F.lit(False))
    )
    stored = F.col("stored_type")
    wrong = (
        ~F.coalesce(stored.isin("I", "S"), F.lit(False))
        | ((stored == "I") & ~F.col("is_individual"))
        | ((stored == "S") & F.col("is_individual"))
    )
    missing = members.join(accounts, "customer_id", "left_anti").select(
        "customer_id", F.lit(None).cast("string").alias("stored_type"), "is_individual"
    )
    cleaned = F.upper(F.trim(stored))
    return (
        typed.filter(wrong)
        .select("customer_id", "stored_type", "is_individual")
        .unionByName(missing)
        .select(
            "customer_id",
            "stored_type",
            F.when(cleaned.isin("I", "S"), cleaned).alias("clean_type"),
            "is_individual",
        )
    )


def link_name(child: str, column: str, parent: str, parent_column: str) -> str:
    return f"{child}.{column} -> {parent}.{parent_column}"


def _link_counts(tables: SalesTables, child, column, parent, parent_column) -> DataFrame:
    """One-row summary of one link.

    The child is first reduced to one row per key value with its row count
    (partial aggregation collapses hot keys); only those distinct keys meet the
    parent's distinct keys, and one aggregate over the result gives every count.
    """
    keys = tables[child].groupBy(F.col(column).alias("key")).agg(F.count(F.lit(1)).alias("n"))
    parents = tables[parent].select(F.col(parent_column).alias("key")).distinct()
    matched = keys.join(parents.withColumn("_found", F.lit(True)), "key", "left")
    orphan = F.col("key").isNotNull() & F.col("_found").isNull()
    return matched.agg(
        F.lit(link_name(child, column, parent, parent_column)).alias("link"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("null_keys"),
        F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("bigint").alias("orphans"),
        F.count(F.when(orphan, F.lit(1))).cast("bigint").alias("orphan_keys"),
    )


def reference_integrity_report(tables: SalesTables, quarantine_dir: str | None = None) -> DataFrame:
    """Rows, null keys, orphan rows and orphan key values of every foreign key.

    The orphan rows of each link (child rows whose non-null key finds no
    parent) are written to ``<quarantine_dir>/<run id>/<child>__<column>``,
    by default under the session's shared work folder.  They are found by an
    anti join to the parent's keys alone, which Spark broadcasts where they are few.
    """
    root = quarantine_dir or f"{work_dir(tables.spark)}/integrity_quarantine"
    run = f"{root}/{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    summaries = []
    for child, column, parent, parent_column in FOREIGN_KEYS:
        summary = _link_counts(tables, child, column, parent, parent_column)
        parents = tables[parent].select(F.col(parent_column).alias(column))
        orphans = tables[child].filter(F.col(column).isNotNull()).join(parents, column, "left_anti").withColumn("link", F.lit(link_name(child, column, parent, parent_column)))
        orphans.write.mode("errorifexists").parquet(f"{run}/{child}__{column}")
        summaries.append(summary)
    report = summaries[0]
    for more in summaries[1:]:
        report = report.unionByName(more)
    return report


def order_revision_audit(tables: SalesTables) -> DataFrame:
    """Orders with more than one revision: first and last amounts, statuses and timing.

    Rows are first collapsed to one per (order, revision) with their repeat
    count, then to one per order.
    """
    per_revision = tables.orders.groupBy("order_id", "revision_number").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max("total_due").alias("total_due"),
        F.max("status").alias("status"),
        F.min("modified_date").alias("first_modified"),
        F.max("modified_date").alias("last_modified"),
    )
    per_order = per_revision.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("revisions"),
        F.sum("copies").cast("bigint").alias("rows"),
        F.min_by("total_due", "revision_number").alias("first_total_due"),
        F.max_by("total_due", "revision_number").alias("last_total_due"),
        F.min_by("status", "revision_number").alias("first_status"),
        F.max_by("status", "revision_number").alias("last_status"),
        F.min("first_modified").alias("first_modified"),
        F.max("last_modified").alias("last_modified"),
    )
    return per_order.filter(F.col("revisions") > 1).select(
        "order_id",
        "revisions",
        "rows",
        "first_total_due",
        "last_total_due",
        (F.col("last_total_due") - F.col("first_total_due")).alias("delta"),
        "first_status",
        "last_status",
        "first_modified",
        "last_modified",
    )


def monthly_sales_restatement(
    tables: SalesTables, cutoff: dt.datetime | str = dt.datetime(2024, 7, 1)
) -> DataFrame:
    """Monthly region figures that changed because rows arrived after ``cutoff``.

    'Before' counts the current orders among rows modified before the cutoff,
    'after' among all rows.  Both versions come out of one shuffle on
    ``order_id``: the two windows share that partitioning (the 'before' one is
    keyed by order and an early-arrival flag), and one aggregate computes both
    sides.
    """
    limit = as_of_column(cutoff, None)
    latest_first = [F.col("revision_number").desc(), F.col("modified_date").desc()]
    by_order = Window.partitionBy("order_id").orderBy(*latest_first)
    by_order_early = Window.partitionBy("order_id", "_early").orderBy(*latest_first)
    rows = (
        tables.orders.withColumn("_early", F.col("modified_date") < limit)
        .withColumn("_after", F.row_number().over(by_order) == 1)
        .withColumn("_before", F.col("_early") & (F.row_number().over(by_order_early) == 1))
        .filter(F.col("_after") | F.col("_before"))
    )
    sides = (
        orders_by_territory(rows, tables.territory)
        .groupBy(month_start("order_date").alias("order_month"), "country_code", "region")
        .agg(
            F.count(F.when(F.col("_before"), F.col("order_id"))).alias("orders_before"),
            F.sum(F.when(F.col("_before"), F.col("total_due"))).alias("sum_before"),
            F.count(F.when(F.col("_after"), F.col("order_id"))).alias("orders_after"),
            F.sum(F.when(F.col("_after"), F.col("total_due"))).alias("sum_after"),
        )
    )
    before_present = F.col("orders_before") > 0
    after_present = F.col("orders_after") > 0
    out = sides.select(
        "order_month",
        "country_code",
        "region",
        F.when(before_present, F.col("orders_before")).alias("orders_before"),
        F.when(before_present, round_half_up("sum_before", 2)).alias("total_before"),
        F.when(after_present, F.col("orders_after")).alias("orders_after"),
        F.when(after_present, round_half_up("sum_after", 2)).alias("total_after"),
    )
    same = F.col("orders_before").eqNullSafe(F.col("orders_after")) & F.col(
        "total_before"
    ).eqNullSafe(F.col("total_after"))
    return out.filter(~same)
