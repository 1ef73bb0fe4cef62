"""Single-operator queries over the raw tables, one per construct the reports rely on.

Each function isolates one relational construct (a scan, a projection, a
predicate, a join kind, an aggregate, a window, a sort or a scalar function)
on the real tables, so its exact semantics (null handling, frames, ties,
rounding) are pinned by a test of its own.  The reports compose the same
steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesloom.functions import calendar_day_diff, full_name, month_start, round_half_up, split_first_space
from salesloom.operators.current_orders import current_orders
from salesloom.operators.tax import province_max_tax
from salesloom.session import work_dir
from salesloom.sources.tables import SalesTables


# Scans and composition -------------------------------------------------------


def scan_table(t: SalesTables) -> DataFrame:
    """A raw table read with its declared schema, under an alias."""
    return t.territory.alias("territory").select("territory.*")


def compose_cte(t: SalesTables) -> DataFrame:
    """Two named intermediate relations combined: orders per territory, then with names."""
    per_territory = current_orders(t.orders).groupBy("territory_id").agg(
        F.count("order_id").alias("number_of_orders")
    )
    named = t.territory.select("territory_id", F.col("name").alias("region"), "country_code")
    return per_territory.join(named, "territory_id")


def compose_derived_table(t: SalesTables) -> DataFrame:
    """An uncorrelated derived table (highest tax rate per province) used as a join input."""
    top = province_max_tax(t.tax_rate).select("province_id", "tax_rate")
    return t.province.select("province_id", "name").join(top, "province_id")


# Projections and predicates ----------------------------------------------------


def project_alias(t: SalesTables) -> DataFrame:
    """Columns selected and renamed."""
    return t.territory.select(
        F.col("territory_id").alias("id"), F.col("name").alias("region"), F.col("country_code").alias("country")
    )


def project_star(t: SalesTables) -> DataFrame:
    """Every column of a relation plus a computed one."""
    return t.address.select("*", F.length("address_line1").alias("line1_length"))


def case_when(t: SalesTables) -> DataFrame:
    """Two-branch conditional: an unknown condition takes the else branch."""
    return t.contact.select(
        "contact_id",
        F.when(F.col("email_promotion") > 0, F.lit("opted in")).otherwise(F.lit("not opted in")).alias("promotion"),
    )


def is_null(t: SalesTables) -> DataFrame:
    """Null test: an empty string is not null."""
    return t.address.select("address_id", F.col("address_line2").isNull().alias("line2_missing"))


def filter_compare(t: SalesTables, min_total: int = 2500) -> DataFrame:
    """Threshold filter on an aggregated value."""
    totals = current_orders(t.orders).groupBy("customer_id").agg(
        F.sum("total_due").cast("decimal(38,4)").alias("total_due_sum")
    )
    return totals.filter(F.col("total_due_sum") >= min_total)


def filter_boolean(t: SalesTables) -> DataFrame:
    """``NOT a AND b AND (c OR d)`` with the negation covering the whole comparison."""
    current = current_orders(t.orders)
    return current.filter(
        ~(F.col("status") >= 5)
        & F.col("online_order_flag")
        & ((F.col("total_due") >= 1000) | (F.col("revision_number") > 1))
    ).select("order_id", "status", "online_order_flag", "total_due", "revision_number")


def filter_like_prefix(t: SalesTables, prefix: str = "North") -> DataFrame:
    """Case-sensitive prefix match on stored text."""
    return t.territory.filter(F.col("name").startswith(prefix)).select("territory_id", "name")


def filter_country(t: SalesTables, country: str = "FR") -> DataFrame:
    """Drill-down to one country code, compared exactly."""
    return t.province.filter(F.col("country_code") == country).select("province_id", "name", "country_code")


# Joins -------------------------------------------------------------------------


def join_inner(t: SalesTables) -> DataFrame:
    """Fact rows joined to a dimension; null and unmatched keys drop out."""
    return current_orders(t.orders).select("order_id", "territory_id").join(
        t.territory.select("territory_id", "country_code"), "territory_id"
    )


def join_left(t: SalesTables) -> DataFrame:
    """Optional enrichment that keeps unmatched left rows with nulls."""
    return t.individual.select("customer_id", "contact_id").join(
        t.contact.select("contact_id", "last_name"), "contact_id", "left"
    )


def join_right(t: SalesTables) -> DataFrame:
    """Keeps every province, with a null rate where it has none (written as a left join)."""
    top = province_max_tax(t.tax_rate).select("province_id", "tax_rate")
    return t.province.select("province_id", "country_code").join(top, "province_id", "left")


def join_multiway(t: SalesTables) -> DataFrame:
    """A chain of inner joins: customer link, address, province, territory."""
    return (
        t.customer_address.select("customer_id", "address_id")
        .join(t.address.select("address_id", "province_id"), "address_id")
        .join(t.province.select("province_id", "territory_id"), "province_id")
        .join(t.territory.select("territory_id", "country_code"), "territory_id")
        .select("customer_id", "address_id", "province_id", "territory_id", "country_code")
    )


def join_membership(t: SalesTables) -> DataFrame:
    """Orders kept only when their customer is an individual (a semi join)."""
    return (
        current_orders(t.orders)
        .select("order_id", "customer_id")
        .join(t.individual.select("customer_id"), "customer_id", "left_semi")
        .select("order_id", "customer_id")
    )


def join_greatest_per_key(t: SalesTables) -> DataFrame:
    """Each customer's highest address id, then the address row it points to."""
    highest = t.customer_address.groupBy("customer_id").agg(F.max("address_id").alias("address_id"))
    return highest.join(t.address.select("address_id", "city"), "address_id").select(
        "customer_id", "address_id", "city"
    )


def join_aggregates(t: SalesTables) -> DataFrame:
    """A country-level aggregate attached to province rows on a string key."""
    per_country = t.province.groupBy("country_code").agg(F.count(F.lit(1)).alias("provinces"))
    return t.province.select("province_id", "country_code").join(per_country, "country_code")


# Aggregations -------------------------------------------------------------------


def group_single_key(t: SalesTables) -> DataFrame:
    """Grouping on one column."""
    return t.customer_address.groupBy("customer_id").agg(F.count(F.lit(1)).alias("links"))


def group_multi_key(t: SalesTables) -> DataFrame:
    """Grouping on a computed month and two columns."""
    return (
        current_orders(t.orders)
        .groupBy(month_start("order_date").alias("order_month"), "status", "online_order_flag")
        .agg(F.count("order_id").alias("orders"))
    )


def agg_count(t: SalesTables) -> DataFrame:
    """``count(x)`` counts non-null values only."""
    return current_orders(t.orders).groupBy("territory_id").agg(
        F.count("sales_person_id").alias("with_sales_person"), F.count("order_id").alias("orders")
    )


def agg_count_distinct(t: SalesTables) -> DataFrame:
    """Exact distinct counts; an all-null group gives 0."""
    return current_orders(t.orders).groupBy("territory_id").agg(
        F.countDistinct("customer_id").alias("customers"),
        F.countDistinct("sales_person_id").alias("sales_people"),
    )


def agg_sum(t: SalesTables) -> DataFrame:
    """Exact decimal sums of money."""
    return current_orders(t.orders).groupBy("status").agg(F.sum("total_due").cast("decimal(38,4)").alias("total_due_sum"))


def agg_max(t: SalesTables) -> DataFrame:
    """Maximum of an id and of a timestamp."""
    return current_orders(t.orders).groupBy("territory_id").agg(
        F.max("order_id").alias("last_order_id"), F.max("order_date").alias("last_order_date")
    )


def agg_avg(t: SalesTables) -> DataFrame:
    """Mean that skips nulls, on decimals, rounded half away from zero."""
    return t.tax_rate.groupBy("tax_type").agg(round_half_up(F.avg("tax_rate"), 4).alias("mean_rate"))


def agg_coverage_ratio(t: SalesTables) -> DataFrame:
    """Share of rows matched by an outer join: ``count(a) / count(b)`` as a fraction."""
    top = province_max_tax(t.tax_rate).select("province_id", "tax_rate")
    joined = t.province.select("province_id", "country_code").join(top, "province_id", "left")
    return joined.groupBy("country_code").agg(
        (F.count("tax_rate") / F.count("province_id")).alias("coverage")
    )


def select_distinct(t: SalesTables) -> DataFrame:
    """Distinct rows."""
    return t.customer_address.select("customer_id", "address_id").distinct()


# Windows ------------------------------------------------------------------------


def _per_customer(t: SalesTables, aggregate, name: str) -> DataFrame:
    """A customer-level aggregate on every order row, as an aggregate joined back.

    Equal to ``aggregate OVER (PARTITION BY customer_id)``, but the aggregate is
    partially combined before its shuffle, and a customer holding a large share
    of all orders is split across tasks by adaptive skew-join handling instead
    of landing in one window partition.  Both sides read one narrow checkpoint.
    """
    work_dir(t.spark)
    current = current_orders(t.orders).select("order_id", "customer_id", "order_date", "total_due").checkpoint()
    per_customer = current.groupBy("customer_id").agg(aggregate.alias(name))
    return current.join(per_customer, "customer_id").select("order_id", "customer_id", name)


def window_count(t: SalesTables) -> DataFrame:
    """The customer's order count on each order."""
    return _per_customer(t, F.count("order_id"), "customer_orders")


def window_sum(t: SalesTables) -> DataFrame:
    """The customer's exact total on each order."""
    return _per_customer(t, F.sum("total_due").cast("decimal(38,4)"), "customer_total")


def window_max(t: SalesTables) -> DataFrame:
    """The customer's last order date on each order."""
    return _per_customer(t, F.max("order_date"), "customer_last_order")


def window_global_max(t: SalesTables) -> DataFrame:
    """The overall latest order date on each order, from a one-row scalar subquery.

    The two-column current rows are checkpointed so the rows and their maximum
    share one pass over the orders instead of an unpartitioned window.
    """
    work_dir(t.spark)
    current = current_orders(t.orders).select("order_id", "order_date").checkpoint()
    return current.withColumn("latest_order_date", current.agg(F.max("order_date")).scalar())


def _monthly_by_territory(t: SalesTables) -> DataFrame:
    return (
        current_orders(t.orders)
        .filter(F.col("territory_id").isNotNull())
        .groupBy("territory_id", month_start("order_date").alias("order_month"))
        .agg(round_half_up(F.sum("total_due"), 2).alias("total_w_tax"))
    )


def window_running_sum(t: SalesTables) -> DataFrame:
    """Running total per territory over months (range frame: equal months share a value)."""
    monthly = _monthly_by_territory(t)
    w = Window.partitionBy("territory_id").orderBy("order_month").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return monthly.withColumn("running_total", F.sum("total_w_tax").over(w).cast("decimal(38,2)"))


def window_rank(t: SalesTables) -> DataFrame:
    """Descending rank of months within each territory: ties share a rank and leave a gap."""
    monthly = _monthly_by_territory(t)
    w = Window.partitionBy("territory_id").orderBy(F.col("total_w_tax").desc())
    return monthly.withColumn("month_rank", F.rank().over(w).cast("bigint"))


# Sorts and limits ---------------------------------------------------------------


def _customer_totals(t: SalesTables) -> DataFrame:
    return current_orders(t.orders).groupBy("customer_id").agg(
        F.sum("total_due").cast("decimal(38,4)").alias("total_due_sum")
    )


def topk_by_measure(t: SalesTables, k: int = 200) -> DataFrame:
    """Top ``k`` customers by spend, ties by lower id (a per-task top-k and one merge)."""
    return _customer_totals(t).orderBy(F.col("total_due_sum").desc(), F.col("customer_id").asc()).limit(k)


def topk_by_key(t: SalesTables, k: int = 500) -> DataFrame:
    """The ``k`` highest customer ids."""
    return _customer_totals(t).orderBy(F.col("customer_id").desc()).limit(k)


def sort_multi_key(t: SalesTables) -> DataFrame:
    """Ascending sort on two text columns and a number, nulls first."""
    return t.address.select("address_id", "city", "postal_code", "province_id").orderBy(
        F.col("province_id").asc_nulls_first(), F.col("city").asc_nulls_first(), F.col("address_id").asc_nulls_first()
    )


def sort_by_rank(t: SalesTables) -> DataFrame:
    """Rows sorted by a window result."""
    return window_rank(t).orderBy("month_rank")


# Scalar functions ---------------------------------------------------------------


def fn_concat(t: SalesTables) -> DataFrame:
    """Concatenation where any null part gives null."""
    return t.contact.select("contact_id", full_name("first_name", "middle_name").alias("first_and_middle"))


def fn_strpos(t: SalesTables) -> DataFrame:
    """1-based character position of the first space; 0 when there is none."""
    return t.address.select("address_id", F.instr("address_line1", " ").cast("int").alias("space_at"))


def fn_left(t: SalesTables) -> DataFrame:
    """The text before the first space, null when there is no space."""
    return t.address.select("address_id", split_first_space("address_line1")[0].alias("before_space"))


def fn_substr(t: SalesTables) -> DataFrame:
    """The text after the first space, the whole line when there is no space."""
    return t.address.select("address_id", split_first_space("address_line1")[1].alias("after_space"))


def fn_day_diff(t: SalesTables) -> DataFrame:
    """Calendar days from order to modification, times of day ignored."""
    return t.orders.select(
        "order_id", "revision_number", calendar_day_diff("modified_date", "order_date").alias("days")
    ).distinct()


def fn_month_trunc(t: SalesTables) -> DataFrame:
    """Start of the month of each order date, as a timestamp."""
    return t.orders.select(
        "order_id", "revision_number", F.trunc("order_date", "month").cast("timestamp_ntz").alias("month_ts")
    ).distinct()


def fn_to_date(t: SalesTables) -> DataFrame:
    """Order date with the time of day dropped."""
    return t.orders.select("order_id", "revision_number", F.to_date("order_date").alias("order_day")).distinct()


def fn_round(t: SalesTables) -> DataFrame:
    """Decimal rounding to 1, 2 and 3 places, halves away from zero."""
    return t.orders.select(
        "order_id",
        "revision_number",
        round_half_up("total_due", 1).alias("r1"),
        round_half_up("total_due", 2).alias("r2"),
        round_half_up("total_due", 3).alias("r3"),
    ).distinct()


def fn_add_subtract(t: SalesTables) -> DataFrame:
    """Integer offsets of a character position."""
    pos = F.instr("address_line1", " ")
    return t.address.select("address_id", (pos - 1).alias("before"), (pos + 1).alias("after"))


def fn_divide(t: SalesTables) -> DataFrame:
    """True division of integer counts; a zero divisor gives null instead of failing."""
    per_country = t.province.groupBy("country_code").agg(
        F.count(F.when(F.col("is_only_state_province_flag"), 1)).alias("flagged"), F.count(F.lit(1)).alias("provinces")
    )
    return per_country.select("country_code", F.try_divide("flagged", "provinces").alias("flagged_share"))
