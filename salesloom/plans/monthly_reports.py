"""Monthly regional sales reports.

Orders are bucketed by the first day of their month and joined to the sales
territory booked on the order itself.  The order fact table is deduplicated on
``order_id`` and aggregated to month x country x region with map-side partial
aggregation; everything after that (running totals, ranks, tax profile) works
on that small aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesloom.functions import month_start, round_half_up
from salesloom.operators.current_orders import current_orders
from salesloom.operators.tax import country_tax_profile
from salesloom.operators.windows import rank_desc, running_sum
from salesloom.sources.tables import SalesTables

MONTHLY_COLUMNS = [
    "order_month",
    "country_code",
    "region",
    "number_of_orders",
    "number_customers",
    "number_sales_people",
    "total_w_tax",
]


def orders_by_territory(current: DataFrame, territory: DataFrame) -> DataFrame:
    """Current orders with the country code and name (``region``) of their own territory.

    Orders with a null or unknown ``territory_id`` are dropped.  The territory
    table is fixed-size reference data, so the planner broadcasts it.
    """
    regions = territory.select(
        "territory_id", "country_code", F.col("name").alias("region"), "territory_group"
    )
    return current.join(regions, "territory_id")


def monthly_region_sales_from(current: DataFrame, territory: DataFrame) -> DataFrame:
    """Monthly region sales from already-current order rows."""
    return (
        orders_by_territory(current, territory)
        .groupBy(month_start("order_date").alias("order_month"), "country_code", "region")
        .agg(
            F.count("order_id").alias("number_of_orders"),
            F.countDistinct("customer_id").alias("number_customers"),
            F.countDistinct("sales_person_id").alias("number_sales_people"),
            round_half_up(F.sum("total_due"), 2).alias("total_w_tax"),
        )
    )


def monthly_region_sales(tables: SalesTables) -> DataFrame:
    """Orders, distinct customers, distinct salespeople and revenue per month and region.

    All customer types and statuses count, credit notes too.  Same-named
    regions of different countries stay separate rows.  ``total_w_tax`` is the
    exact sum rounded half away from zero to 2 places.
    """
    return monthly_region_sales_from(current_orders(tables.orders), tables.territory)


def _with_windows(
    monthly: DataFrame,
    cumulative_by: Sequence[str],
    rank_by: Sequence[str] | None,
    rank_name: str,
) -> DataFrame:
    out = monthly
    if rank_by is not None:
        out = rank_desc(out, "total_w_tax", rank_by, rank_name)
    return running_sum(out, "total_w_tax", cumulative_by, "order_month")


def monthly_cumulative_sales(
    tables: SalesTables, cumulative_by: Sequence[str] = ("region",)
) -> DataFrame:
    """Monthly region sales plus a never-reset running total of the rounded months.

    By default the total runs per region *name*, so same-named regions of
    different countries share one total; ``cumulative_by=("country_code",
    "region")`` keeps them apart.
    """
    return _with_windows(monthly_region_sales(tables), cumulative_by, None, "")


def monthly_ranked_sales(
    tables: SalesTables,
    rank_by: Sequence[str] = ("country_code",),
    cumulative_by: Sequence[str] = ("region",),
    country: str | None = None,
) -> DataFrame:
    """Monthly region sales ranked by revenue within each country, sorted by rank.

    ``country`` keeps one country's rows before ranking.  ``rank_by=(
    "country_code", "region")`` ranks months within each region instead, so a
    region's best month ranks 1.
    """
    monthly = monthly_region_sales(tables)
    if country is not None:
        monthly = monthly.filter(F.col("country_code") == country)
    ranked = _with_windows(monthly, cumulative_by, rank_by, "sales_rank")
    return ranked.select(
        *MONTHLY_COLUMNS, "sales_rank", "cumulative_sum"
    ).orderBy("sales_rank")


def monthly_sales_with_tax(
    tables: SalesTables,
    rank_by: Sequence[str] = ("country_code",),
    cumulative_by: Sequence[str] = ("region",),
    country: str | None = None,
) -> DataFrame:
    """Ranked monthly sales with the country's mean top tax rate and share of taxed provinces.

    Months of a country that has no province are dropped by the join.
    """
    monthly = monthly_region_sales(tables)
    if country is not None:
        monthly = monthly.filter(F.col("country_code") == country)
    ranked = _with_windows(monthly, cumulative_by, rank_by, "country_sales_rank")
    tax = country_tax_profile(tables.province, tables.tax_rate).select(
        "country_code", "mean_tax_rate", "perc_provinces_w_tax"
    )
    return ranked.join(tax, "country_code").select(
        *MONTHLY_COLUMNS,
        "country_sales_rank",
        "cumulative_sum",
        "mean_tax_rate",
        "perc_provinces_w_tax",
    )


def monthly_sales_rollup(tables: SalesTables) -> DataFrame:
    """Monthly revenue and orders at four levels: region, country, territory group, month.

    ``level`` is 3 for (group, country, region), 2 for (group, country), 1 for
    the group and 0 for the whole month; coarser levels have null finer keys.
    Distinct customers are counted within each row's own scope: a customer's regions of a month
    are sorted, and each notes whether it is the first in its country, group and month.
    The levels then add up a table with one row per month and region, so the
    order rows are not repeated for each of them.
    """
    orders = current_orders(tables.orders).groupBy(
        month_start("order_date").alias("order_month"), "territory_id", "customer_id"
    )
    placed = orders_by_territory(
        orders.agg(F.count("order_id").alias("orders"), F.sum("total_due").alias("total")), tables.territory
    )
    scopes = ["territory_group", "country_code", "region"]
    by_customer = Window.partitionBy("order_month", "customer_id").orderBy(*scopes)
    before = F.lag(F.struct(*scopes)).over(by_customer)
    marked = placed.withColumn("before", before)
    firsts = [F.count_if(F.col("before").isNull() & F.col("customer_id").isNotNull()).alias("new_0")]
    same = F.col("before").isNotNull()
    for level, scope in enumerate(scopes, 1):
        same = same & F.col(f"before.{scope}").eqNullSafe(F.col(scope))
        firsts.append(F.count_if(~same & F.col("customer_id").isNotNull()).alias(f"new_{level}"))
    regions = marked.groupBy("order_month", *scopes).agg(
        F.sum("orders").alias("orders"), F.sum("total").alias("total"), *firsts
    )
    keys = [F.col(name) for name in ("order_month", *scopes)]
    rolled = regions.groupingSets([keys[:n] for n in (4, 3, 2, 1)], *keys).agg(
        F.sum("orders").alias("number_of_orders"),
        F.array(*(F.sum(f"new_{level}") for level in range(4))).alias("customers"),
        round_half_up(F.sum("total"), 2).alias("total_w_tax"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2).when(F.col("_gid") == 3, 1).otherwise(0)
    return rolled.withColumn("level", level.cast("int")).select(
        "order_month",
        "level",
        *scopes,
        "number_of_orders",
        F.get("customers", F.col("level")).alias("number_customers"),
        "total_w_tax",
    )
