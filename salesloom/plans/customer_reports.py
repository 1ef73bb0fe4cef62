"""Customer reports: overview, lapsed top customers, activity and segments.

All of them read one shared profile: one row per individual with a current
order and a resolvable latest address, carrying identity, address, territory,
lifetime order figures, the business's 'today' and the recency label.

Plan shape: orders are reduced to customer grain (dedupe by order, then a
partially aggregated rollup) before they meet any other table, so the order
fact table is shuffled once on ``order_id`` and the rest of the plan works on
customer-sized inputs that are all joined on ``customer_id``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.functions import money, round_half_up
from salesloom.operators.current_orders import current_orders
from salesloom.operators.customers import (
    IDENTITY_COLUMNS,
    INACTIVE,
    as_of_column,
    customer_identity,
    customer_order_rollup,
    latest_address,
    order_rollup,
    recency_status,
    split_street_address,
)
from salesloom.operators.geography import address_geography
from salesloom.session import work_dir
from salesloom.sources.tables import SalesTables

INDIVIDUALS = "individuals"
ALL_ORDERS = "all_orders"
UNDATED = "undated"

PROFILE_COLUMNS = [
    *IDENTITY_COLUMNS,
    "city",
    "address_line1",
    "address_line2",
    "state",
    "territory_name",
    "country_code",
    "territory_group",
    "number_of_orders",
    "total_unrounded",
    "total_amount",
    "date_last_order",
    "as_of_date",
    "days_diff",
    "activity_status",
]

REPORT_COLUMNS = [*IDENTITY_COLUMNS, "city", "address_line1", "address_line2", "state", "country"]
OVERVIEW_COLUMNS = [*REPORT_COLUMNS, "number_of_orders", "total_amount", "date_last_order"]
LAPSED_COLUMNS = [*OVERVIEW_COLUMNS, "as_of_date", "days_diff"]
ACTIVITY_COLUMNS = [*LAPSED_COLUMNS, "activity_status"]
SEGMENT_COLUMNS = [
    *IDENTITY_COLUMNS,
    "city",
    "address_line1",
    "address_no",
    "address_str",
    "address_line2",
    "state",
    "country",
    "number_of_orders",
    "total_amount",
    "date_last_order",
    "as_of_date",
    "days_diff",
    "activity_status",
]


def dated_rollup(tables: SalesTables, as_of=INDIVIDUALS, orders_until=None) -> DataFrame:
    """Individuals' order rollup with the business's 'today' as ``as_of_date``.

    ``as_of`` is ``"individuals"`` (latest order date of any individual),
    ``"all_orders"`` (of any customer), a timestamp, or ``"undated"`` (null).
    ``orders_until`` counts only current orders dated on or before it.

    When 'today' comes from the data it is a global maximum over the rollup.
    Checkpointing the customer-grain rollup (small next to the order rows)
    lets the maximum and the rows both read it, instead of deduplicating the
    order fact table twice, and cuts the lineage back to the order scan.
    """
    current = current_orders(tables.orders)
    if orders_until is not None:
        current = current.filter(F.col("order_date") <= as_of_column(orders_until, None))
    if as_of in (INDIVIDUALS, ALL_ORDERS):
        work_dir(tables.spark)
        every_customer = order_rollup(current).checkpoint()
        rollup = every_customer.join(
            tables.individual.select("customer_id"), "customer_id", "left_semi"
        )
        scope = rollup if as_of == INDIVIDUALS else every_customer
        return rollup.withColumn("as_of_date", scope.agg(F.max("date_last_order")).scalar())
    rollup = customer_order_rollup(current, tables.individual)
    if as_of == UNDATED:
        return rollup.withColumn("as_of_date", F.lit(None).cast("timestamp_ntz"))
    return rollup.withColumn("as_of_date", as_of_column(as_of, None))


def customer_profile(
    tables: SalesTables,
    as_of=INDIVIDUALS,
    inactive_days: int = 365,
    keep_incomplete: bool = False,
    normalize_title: bool = False,
    orders_until: dt.datetime | None = None,
    pick: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """The shared customer profile behind every customer report.

    ``as_of`` picks 'today': ``"individuals"`` (latest order date of any
    individual, the default), ``"all_orders"`` (of any customer, stores
    included), a timestamp, or ``"undated"`` for reports that need no recency
    (null ``as_of_date`` and ``days_diff``).  It is fixed before any address
    join or filter.  ``orders_until`` counts only current orders dated on or before it.
    ``keep_incomplete`` keeps every individual, with null geography where the
    address does not resolve and zero orders (``INACTIVE``) where there are
    none.  ``total_unrounded`` is the exact spend, ``total_amount`` the spend
    rounded half away from zero to 3 places.

    ``pick`` may choose a few rows by their figures and address, such as the top
    200.  Names, e-mail and account are then looked up for these only.
    """
    rollup = dated_rollup(tables, as_of, orders_until)
    how = "left" if keep_incomplete else "inner"
    located = latest_address(tables.individual, tables.customer_address).join(
        address_geography(
            tables.address, tables.province, tables.territory, keep_unresolved=keep_incomplete
        ),
        "address_id",
        how,
    )
    if keep_incomplete:
        base = tables.individual.select("customer_id").join(located, "customer_id", "left").join(
            rollup.drop("as_of_date"), "customer_id", "left"
        )
        base = base.withColumns(
            {
                "number_of_orders": F.coalesce("number_of_orders", F.lit(0).cast("bigint")),
                "total_amount": F.coalesce("total_amount", money(F.lit(0))),
                "as_of_date": rollup.agg(F.max("as_of_date")).scalar(),
            }
        )
    else:
        base = rollup.join(located, "customer_id")

    profiled = recency_status(base.withColumnRenamed("total_amount", "total_unrounded"), inactive_days)
    if keep_incomplete:
        profiled = profiled.withColumn(
            "activity_status",
            F.when(F.col("date_last_order").isNull(), F.lit(INACTIVE)).otherwise(
                F.col("activity_status")
            ),
        )
    profiled = profiled.withColumn("total_amount", round_half_up("total_unrounded", 3))
    individual, contact, account = tables.individual, tables.contact, tables.account
    if pick is not None:
        work_dir(tables.spark)
        profiled = pick(profiled).checkpoint()
        individual = individual.join(profiled.select("customer_id"), "customer_id", "left_semi")
        contact = contact.join(individual.select("contact_id"), "contact_id", "left_semi")
        account = account.join(profiled.select("customer_id"), "customer_id", "left_semi")
    identity = customer_identity(individual, contact, account, normalize_title=normalize_title)
    return profiled.join(identity, "customer_id").select(*PROFILE_COLUMNS)


def _first(rows: DataFrame, limit: int, *order: Column) -> DataFrame:
    """The first ``limit`` rows; sort and limit stay adjacent, so Spark merges one short list per partition."""
    return rows.orderBy(*order).limit(limit)


def _country(country_from: str) -> Column:
    if country_from == "name":
        return F.col("territory_name").alias("country")
    if country_from == "country_code":
        return F.col("country_code").alias("country")
    raise ValueError("country_from is 'name' or 'country_code'")


def _report(profile: DataFrame, columns: list[str], country_from: str = "name") -> DataFrame:
    return profile.withColumn("country", _country(country_from)).select(*columns)


def customer_overview(
    tables: SalesTables, limit: int = 200, country_from: str = "name", **profile_options
) -> DataFrame:
    """Top ``limit`` individuals by lifetime spend (rounded to 3 places).

    Ties go to the lower ``customer_id``; rows come sorted that way.
    ``country_from="country_code"`` shows the real country code of the latest
    address instead of the territory name.
    """
    profile_options.setdefault("as_of", UNDATED)
    order = F.col("total_amount").desc(), F.col("customer_id").asc()
    profile = customer_profile(tables, pick=lambda rows: _first(rows, limit, *order), **profile_options)
    return _first(_report(profile, OVERVIEW_COLUMNS, country_from), limit, *order)


def lapsed_top_customers(
    tables: SalesTables,
    inactive_days: int = 365,
    limit: int = 200,
    as_of=INDIVIDUALS,
    country_from: str = "name",
    **profile_options,
) -> DataFrame:
    """Top ``limit`` by exact spend among customers lapsed at least ``inactive_days``.

    The filter precedes the limit, and both use the unrounded total; the shown
    ``total_amount`` is rounded to 3 places afterwards.
    """
    order = F.col("total_unrounded").desc(), F.col("customer_id").asc()

    def lapsed(rows: DataFrame) -> DataFrame:
        return _first(rows.filter(F.col("days_diff") >= inactive_days), limit, *order)

    profile = customer_profile(tables, as_of=as_of, inactive_days=inactive_days, pick=lapsed, **profile_options)
    return _report(_first(profile, limit, *order), LAPSED_COLUMNS, country_from)


def customer_activity(
    tables: SalesTables,
    inactive_days: int = 365,
    limit: int = 500,
    as_of=INDIVIDUALS,
    country_from: str = "name",
    **profile_options,
) -> DataFrame:
    """Activity label for each profiled individual; the ``limit`` highest ids, descending."""
    order = F.col("customer_id").desc()
    profile = customer_profile(
        tables,
        as_of=as_of,
        inactive_days=inactive_days,
        pick=lambda rows: _first(rows, limit, order),
        **profile_options,
    )
    return _first(_report(profile, ACTIVITY_COLUMNS, country_from), limit, order)


def north_named_territory() -> Column:
    """Rows whose territory name starts with ``North`` (case-sensitive, as stored)."""
    return F.col("territory_name").startswith("North")


def north_america_group() -> Column:
    """Rows whose territory lies in the ``North America`` territory group."""
    return F.col("territory_group") == "North America"


def active_customer_segment(
    tables: SalesTables,
    inactive_days: int = 365,
    territory_filter: Column | None = None,
    min_amount: float = 2500,
    min_orders: int = 6,
    country_from: str = "name",
    **profile_options,
) -> DataFrame:
    """Active individuals in the chosen territories with high spend or many orders.

    Keeps ``ACTIVE`` rows passing ``territory_filter`` (default: territory name
    starts with ``North``) whose exact spend is at least ``min_amount`` or
    whose order count is at least ``min_orders`` (default 6, i.e. more than
    five).  The street line is split at its first space, spend is rounded to 2
    places, and rows are sorted by country, state and last order date, nulls
    first.  Further options, such as ``as_of``, go to :func:`customer_profile`.
    """
    where = territory_filter if territory_filter is not None else north_named_territory()
    profile = customer_profile(tables, inactive_days=inactive_days, **profile_options)
    segment = profile.filter(
        (F.col("activity_status") == "ACTIVE")
        & where
        & ((F.col("total_unrounded") >= F.lit(Decimal(str(min_amount)))) | (F.col("number_of_orders") >= min_orders))
    )
    segment = split_street_address(segment).withColumn(
        "total_amount", round_half_up("total_unrounded", 2)
    )
    return (
        _report(segment, SEGMENT_COLUMNS, country_from)
        .orderBy(
            F.col("country").asc_nulls_first(),
            F.col("state").asc_nulls_first(),
            F.col("date_last_order").asc_nulls_first(),
        )
    )


def active_north_america_segment(tables: SalesTables, inactive_days: int = 365) -> DataFrame:
    """The active segment as the business states it: North America, five or more orders."""
    return active_customer_segment(
        tables, inactive_days=inactive_days, territory_filter=north_america_group(), min_orders=5
    )


def customer_activity_as_of(
    tables: SalesTables,
    as_of: dt.datetime | str = dt.datetime(2023, 12, 31, 23, 59, 59),
    inactive_days: int = 365,
) -> DataFrame:
    """Activity of every profiled individual as of a past date, from orders up to it."""
    profile = customer_profile(
        tables, as_of=as_of, inactive_days=inactive_days, orders_until=as_of
    )
    return profile.select(
        "customer_id",
        "number_of_orders",
        "total_amount",
        "date_last_order",
        "as_of_date",
        "days_diff",
        "activity_status",
    )


def customer_profiles_incomplete(tables: SalesTables, inactive_days: int = 365) -> DataFrame:
    """Profile of every individual, including those with no order or no resolvable address."""
    profile = customer_profile(tables, inactive_days=inactive_days, keep_incomplete=True)
    return _report(profile, ACTIVITY_COLUMNS)


def customer_salutation_normalized(tables: SalesTables) -> DataFrame:
    """Identity of each individual with titles cleaned before the salutation is built."""
    return customer_identity(
        tables.individual, tables.contact, tables.account, normalize_title=True
    )
