"""Upserting order rows that arrive in batches into a table with one row per order.

A row replaces the stored row of its order only when its revision is higher,
or equal with a later modification time; a lower revision arriving later, or
an exact repeat, changes nothing.  That rule is a maximum over
``(revision_number, modified_date)`` per ``order_id``, so rows may be merged
together or again without changing the outcome.

Each run writes the merged table to a new folder and then appends one row to
``<root>/commits``.  A run that stops earlier leaves no commit, and the next one
starts from the last commit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from salesloom.operators.current_orders import current_orders
from salesloom.plans.loading import ORDER_COLUMNS, split_valid
from salesloom.session import work_dir
from salesloom.sources import schemas as S
from salesloom.sources.published import new_version_id
from salesloom.sources.tables import read_table, table_path

EPOCH = dt.datetime(1970, 1, 1)


def _timestamp(value: dt.datetime) -> Column:
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def batch_index(length: dt.timedelta) -> Column:
    """Number of the ``length``-long batch, counted from 1970-01-01, that holds ``modified_date``."""
    micros = F.timestamp_diff("MICROSECOND", _timestamp(EPOCH), F.col("modified_date"))
    return F.floor(micros / int(length.total_seconds() * 1_000_000)).cast("bigint")


def last_commit(spark: SparkSession, root: str) -> Row | None:
    """The latest run's ``last_modified_date``, and where its ``orders`` and the list of its input ``files`` are."""
    try:
        commits = spark.read.parquet(f"{root}/commits")
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
    return commits.orderBy(F.desc("run")).first()


def read_merged(spark: SparkSession, root: str) -> DataFrame:
    """The merged table as of the last commit."""
    commit = last_commit(spark, root)
    if commit is None:
        return spark.createDataFrame([], S.SCHEMAS[S.ORDERS])
    return spark.read.schema(S.SCHEMAS[S.ORDERS]).parquet(commit.orders)


def _not_yet_merged(spark: SparkSession, base_dir: str, files: DataFrame, commit: Row | None) -> DataFrame:
    """Rows modified after the last commit, and all rows of files that it had not seen."""
    orders = read_table(spark, base_dir, S.ORDERS, strict=True)
    if commit is None:
        return orders
    if commit.last_modified_date is not None:
        modified = F.col("modified_date")
        orders = orders.filter(modified.isNull() | (modified > _timestamp(commit.last_modified_date)))
    unseen = files.join(spark.read.parquet(commit.files), files.columns, "left_anti")
    paths = [row.path for row in unseen.select("path").collect()]
    if paths:
        orders = orders.unionByName(spark.read.schema(S.SCHEMAS[S.ORDERS]).parquet(*paths))
    return orders


def merge_order_updates(
    spark: SparkSession,
    base_dir: str,
    state_dir: str | None = None,
    batch_length: dt.timedelta = dt.timedelta(days=1),
    max_batches: int | None = None,
) -> DataFrame:
    """Merge the order rows of ``base_dir`` into the table kept in ``state_dir`` and return it.

    Rows are taken in order of ``modified_date``, in batches of ``batch_length``;
    ``max_batches`` ends the run after that many, and the next run goes on from
    there.  Files that arrive later are read whole, so rows of days that were merged
    before are not missed.  Invalid rows (see
    :func:`salesloom.plans.loading.reject_reason`) are left out.
    """
    root = (state_dir or f"{work_dir(spark)}/order_merge/{new_version_id()}").rstrip("/")
    run = new_version_id()
    commit = last_commit(spark, root)
    files = (
        spark.read.format("binaryFile")
        .load(table_path(base_dir, S.ORDERS))
        .select("path", "modificationTime", "length")
    )
    seen = f"{root}/files/{run}"
    files.write.parquet(seen)
    updates, _ = split_valid(_not_yet_merged(spark, base_dir, spark.read.parquet(seen), commit))
    if max_batches is not None:
        batch = batch_index(batch_length)
        taken = updates.select(batch.alias("batch")).distinct().orderBy("batch").limit(max_batches)
        last = taken.agg(F.max("batch")).first()[0]
        if last is not None:
            updates = updates.filter(F.coalesce(batch <= last, F.lit(True)))

    reached = updates.agg(F.max("modified_date")).first()[0]
    if commit is not None and commit.last_modified_date is not None and (max_batches is None or reached is None):
        reached = max(reached or commit.last_modified_date, commit.last_modified_date)
    orders = f"{root}/orders/{run}"
    merged = read_merged(spark, root).unionByName(updates.select(*ORDER_COLUMNS))
    current_orders(merged).select(*ORDER_COLUMNS).write.parquet(orders)
    spark.createDataFrame(
        [(run, reached, orders, seen)], "run string, last_modified_date timestamp_ntz, orders string, files string"
    ).coalesce(1).write.mode("append").parquet(f"{root}/commits")
    return read_merged(spark, root)
