"""Keeping order reports current while order rows arrive as a stream.

Order rows may arrive years after their order date, and a later revision of
an order replaces the earlier one's contribution.  No watermark applies, so no
row is ever dropped as late.

* Each micro-batch adds the latest row of each of its orders to a table of order rows partitioned by month.
* It then recomputes the report of the touched months from that table and overwrites just
  these partitions of the result table.

No state is kept per order, so a micro-batch may be of any size.  By default it takes all that
has arrived, and a run renews each touched month once, however many files there are.

Every write of a batch gives the same outcome when it is repeated, so a batch that is
retried after a failure neither loses nor repeats an order.  Other months' files stay
as they are.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesloom.functions import day_start, money
from salesloom.operators.current_orders import current_orders
from salesloom.plans.monthly_reports import monthly_region_sales_from, orders_by_territory
from salesloom.session import work_dir
from salesloom.sources import schemas as S
from salesloom.sources.tables import SalesTables, table_path

ORDER_SCHEMA = S.SCHEMAS[S.ORDERS]
#: What the reports need of an order.
KEPT_COLUMNS = [
    "order_id",
    "revision_number",
    "modified_date",
    "order_date",
    "customer_id",
    "sales_person_id",
    "territory_id",
    "total_due",
]
MONTH = "month"
KEPT_SCHEMA = T.StructType(
    [ORDER_SCHEMA[name] for name in KEPT_COLUMNS]
    + [T.StructField("moved", T.BooleanType()), T.StructField("batch", T.LongType()), T.StructField(MONTH, T.StringType())]
)


def order_stream(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``sales_order_header`` of ``base_dir`` read as a stream, oldest files first.

    A micro-batch takes ``max_files_per_trigger`` files, or by default all that have arrived.
    A table stored as one file is streamed from its folder, filtered to that file.
    """
    path = table_path(base_dir, S.ORDERS)
    reader = spark.readStream.schema(ORDER_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = spark.read.schema(ORDER_SCHEMA).parquet(path).inputFiles()
    name = path.rstrip("/").split("/")[-1]
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + name):
        return reader.option("pathGlobFilter", name).parquet(base_dir.rstrip("/"))
    return reader.parquet(path)


def month_of(day: str) -> Column:
    """The partition of a date: ``yyyy-MM``, or ``undated``."""
    return F.coalesce(F.date_format(day, "yyyy-MM"), F.lit("undated"))


class MonthlyRefresh:
    """``foreachBatch`` handler that recomputes the months a micro-batch touches.

    ``report`` turns current order rows into result rows with their ``month``.  The current
    row of an order that was dated in several months is written to each of them, so the
    latest row found in a month is the order's current one, and an order that has moved
    to another month is noticed in the one it left.  Each rewritten month also gets one row with
    nulls only, which replaces its old rows if no order is left; :meth:`table` leaves it out.
    """

    def __init__(self, spark: SparkSession, root: str, report: Callable[[DataFrame], DataFrame], schema: str):
        self.spark, self.orders, self.result = spark, f"{root}/orders", f"{root}/result"
        self.report, self.schema = report, schema

    def __call__(self, arrived: DataFrame, batch_id: int) -> None:
        rows = current_orders(arrived.select(*KEPT_COLUMNS)).withColumn(MONTH, month_of("order_date"))
        rows.hint("rebalance", MONTH).write.mode("overwrite").partitionBy(MONTH).parquet(
            f"{self.orders}/moved=false/batch={batch_id}"
        )
        orders = self._order_rows()
        first = orders.filter(F.col("batch") != batch_id).isEmpty()
        if not first:
            self._note_moves(batch_id)
            orders = self._order_rows()
        touched = orders.filter(F.col("batch") == batch_id).select(MONTH).distinct()
        months = [row[0] for row in touched.collect()]
        current = orders.filter(F.col(MONTH).isin(months)).select(KEPT_COLUMNS)
        if not first:  # a single batch has one row an order
            current = current_orders(current).filter(month_of("order_date").isin(months))
        rows = self.report(current)
        rows.unionByName(touched, allowMissingColumns=True).hint("rebalance", MONTH).write.mode(
            "overwrite"
        ).option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(self.result)

    def _order_rows(self) -> DataFrame:
        return self.spark.read.schema(KEPT_SCHEMA).parquet(self.orders)

    def _note_moves(self, batch_id: int) -> None:
        """Write the current rows of the batch's orders that were dated in several months to all of these."""
        orders = self._order_rows()
        arrived = orders.filter((F.col("batch") == batch_id) & ~F.col("moved"))
        earlier = orders.filter(F.col("batch") < batch_id)
        rows = arrived.unionByName(earlier.join(arrived.select("order_id"), "order_id", "left_semi"))
        number = F.coalesce(F.replace(MONTH, F.lit("-"), F.lit("")).try_cast("int"), F.lit(0))
        spread = rows.groupBy("order_id").agg(F.min(number).alias("first"), F.max(number).alias("last"))
        moved = rows.join(spread.filter("first < last"), "order_id", "left_semi").groupBy("order_id").agg(
            F.max_by(F.struct(*KEPT_COLUMNS), F.struct("revision_number", "modified_date")).alias("row"),
            F.collect_set(MONTH).alias("months"),
        )
        moved.select("row.*", F.explode("months").alias(MONTH)).hint("rebalance", MONTH).write.mode(
            "overwrite"
        ).partitionBy(MONTH).parquet(f"{self.orders}/moved=true/batch={batch_id}")

    def table(self) -> DataFrame:
        """The result table as of the last batch; empty before the first."""
        schema = f"{self.schema}, {MONTH} string"
        self.spark.createDataFrame([], schema).write.mode("ignore").partitionBy(MONTH).parquet(self.result)
        rows = self.spark.read.schema(schema).parquet(self.result)
        return rows.filter(F.col("number_of_orders").isNotNull()).drop(MONTH)


def run_to_end(stream_writer) -> None:
    """Process everything available now, then stop."""
    query = stream_writer.trigger(availableNow=True).start()
    query.awaitTermination()


def _state_root(spark: SparkSession, name: str, state_dir: str | None) -> str:
    return (state_dir or f"{work_dir(spark)}/streams/{name}/{uuid.uuid4().hex}").rstrip("/")


def _maintain(
    spark: SparkSession,
    base_dir: str,
    name: str,
    report: Callable[[DataFrame], DataFrame],
    schema: str,
    state_dir: str | None,
    max_files_per_trigger: int | None,
) -> DataFrame:
    """Run the stream to its end and return the table it keeps current."""
    root = _state_root(spark, name, state_dir)
    refresh = MonthlyRefresh(spark, root, report, schema)
    run_to_end(
        order_stream(spark, base_dir, max_files_per_trigger)
        .writeStream.foreachBatch(refresh)
        .option("checkpointLocation", f"{root}/checkpoint")
        .queryName(f"{name}_{uuid.uuid4().hex[:8]}")
    )
    return refresh.table()


MONTHLY_SCHEMA = (
    "order_month date, country_code string, region string, number_of_orders bigint, "
    "number_customers bigint, number_sales_people bigint, total_w_tax decimal(38,2)"
)
DAILY_SCHEMA = (
    "order_day date, country_code string, region string, number_of_orders bigint, "
    "total_due_sum decimal(38,4)"
)
ROLLUP_SCHEMA = (
    "customer_id bigint, number_of_orders bigint, total_amount decimal(38,4), "
    "date_last_order timestamp_ntz"
)
ALERT_SCHEMA = (
    "order_id bigint, revision_number smallint, customer_id bigint, order_date timestamp_ntz, "
    "modified_date timestamp_ntz, lag_days bigint"
)


def stream_monthly_region_sales(
    spark: SparkSession,
    base_dir: str,
    state_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Monthly region sales kept current from the order stream.

    ``state_dir`` holds the stream checkpoint and the maintained tables; pass the same
    folder again to resume after a stop.  By default a new folder under the session's
    shared work folder is used.
    """
    territory = SalesTables(spark, base_dir).territory

    def report(current: DataFrame) -> DataFrame:
        return monthly_region_sales_from(current, territory).withColumn(MONTH, month_of("order_month"))

    return _maintain(
        spark, base_dir, "monthly_region_sales", report, MONTHLY_SCHEMA, state_dir, max_files_per_trigger
    )


def stream_daily_order_counts(
    spark: SparkSession,
    base_dir: str,
    state_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Daily orders and exact revenue per region from the order stream, by order date."""
    territory = SalesTables(spark, base_dir).territory

    def report(current: DataFrame) -> DataFrame:
        return (
            orders_by_territory(current, territory)
            .groupBy(day_start("order_date").alias("order_day"), "country_code", "region")
            .agg(
                F.count("order_id").alias("number_of_orders"),
                money(F.sum("total_due")).alias("total_due_sum"),
            )
            .withColumn(MONTH, month_of("order_day"))
        )

    return _maintain(spark, base_dir, "daily_order_counts", report, DAILY_SCHEMA, state_dir, max_files_per_trigger)


def stream_customer_rollup(
    spark: SparkSession,
    base_dir: str,
    state_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per-individual order count, spend and last order date kept current from the stream.

    The maintained table has one row per individual and month, so a late order renews one
    month of it, not every order its customers ever placed.  Count, sum and
    maximum combine over the months when the rollup is read.
    """
    individuals = SalesTables(spark, base_dir).individual.select("customer_id").distinct()

    def report(current: DataFrame) -> DataFrame:
        return (
            current.groupBy("customer_id", month_of("order_date").alias(MONTH))
            .agg(
                F.count("order_id").alias("number_of_orders"),
                money(F.sum("total_due")).alias("total_amount"),
                F.max("order_date").alias("date_last_order"),
            )
            .join(individuals, "customer_id", "left_semi")
        )

    months = _maintain(
        spark, base_dir, "customer_rollup", report, ROLLUP_SCHEMA, state_dir, max_files_per_trigger
    )
    return months.groupBy("customer_id").agg(
        F.sum("number_of_orders").cast("bigint").alias("number_of_orders"),
        money(F.sum("total_amount")).alias("total_amount"),
        F.max("date_last_order").alias("date_last_order"),
    )


def late_order_alerts(orders: DataFrame, threshold_days: int = 30) -> DataFrame:
    """Rows modified more than ``threshold_days`` 24-hour periods after their order date.

    ``lag_days`` is the whole number of 24-hour periods between the two.
    Exact repeats give one alert.
    """
    lag_micros = F.timestamp_diff("MICROSECOND", F.col("order_date"), F.col("modified_date"))
    day = 86_400_000_000
    return (
        orders.filter(lag_micros > threshold_days * day)
        .select(
            "order_id",
            "revision_number",
            "customer_id",
            "order_date",
            "modified_date",
            F.floor(lag_micros / day).cast("bigint").alias("lag_days"),
        )
        .dropDuplicates(["order_id", "revision_number", "customer_id", "order_date", "modified_date"])
    )


def stream_late_order_alerts(
    spark: SparkSession,
    base_dir: str,
    threshold_days: int = 30,
    state_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append late-arrival alerts to a Parquet alert table; returns the whole table.

    Each micro-batch adds a partition with the alerts that no earlier one has given.  A
    batch that is retried overwrites its own partition, so a restart from the
    checkpoint neither loses nor repeats alerts.
    """
    root = _state_root(spark, "late_order_alerts", state_dir)
    path, schema = f"{root}/alerts", f"{ALERT_SCHEMA}, batch bigint"
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy("batch").parquet(path)

    def append(arrived: DataFrame, batch_id: int) -> None:
        given = spark.read.schema(schema).parquet(path).filter(F.col("batch") < batch_id).drop("batch")
        alerts = late_order_alerts(arrived, threshold_days)
        same = [alerts[name].eqNullSafe(given[name]) for name in alerts.columns]
        # A merge join keeps the alerts given so far on the executors.
        alerts.join(given.hint("merge"), same, "left_anti").write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    run_to_end(
        order_stream(spark, base_dir, max_files_per_trigger)
        .writeStream.foreachBatch(append)
        .option("checkpointLocation", f"{root}/checkpoint")
    )
    return spark.read.schema(schema).parquet(path).drop("batch")
