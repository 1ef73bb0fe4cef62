"""Customer behaviour and sales extensions of the monthly and customer reports.

Every report here reduces the order fact table to a bounded grain before any
join or window: customer x month, customer x day, salesperson x month or
region x month.  A customer holding a large share of all orders therefore
shows up as at most one row per customer and calendar unit, never as one
oversized task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesloom.functions import calendar_day_diff, day_start, money, month_start, round_half_up
from salesloom.operators.current_orders import current_orders
from salesloom.operators.customers import ACTIVE, recency_status
from salesloom.operators.ranking import add_scores, score_bounds
from salesloom.plans.customer_reports import customer_profile, dated_rollup
from salesloom.plans.monthly_reports import monthly_region_sales, orders_by_territory
from salesloom.session import work_dir
from salesloom.sources.tables import SalesTables

CUSTOMER_TYPES = ("I", "S")
UNKNOWN_TYPE = "UNKNOWN"


def customer_monthly_sales(tables: SalesTables) -> DataFrame:
    """Orders, online orders and exact revenue per customer and month, every customer."""
    return (
        current_orders(tables.orders)
        .groupBy("customer_id", month_start("order_date").alias("order_month"))
        .agg(
            F.count("order_id").alias("number_of_orders"),
            F.count(F.when(F.col("online_order_flag"), F.lit(1))).alias("online_orders"),
            money(F.sum("total_due")).alias("total_due_sum"),
        )
    )


def clean_customer_type(col: str = "customer_type") -> F.Column:
    """Stored type trimmed and upper-cased; anything but ``I`` or ``S`` is ``UNKNOWN``."""
    cleaned = F.upper(F.trim(F.col(col)))
    return F.when(cleaned.isin(*CUSTOMER_TYPES), cleaned).otherwise(F.lit(UNKNOWN_TYPE))


def monthly_sales_by_customer_type(tables: SalesTables) -> DataFrame:
    """Monthly orders, customers and revenue split by cleaned account type.

    Orders are first reduced to customer x month, so the join to accounts
    carries at most one row per customer and month.
    """
    per_customer = customer_monthly_sales(tables)
    accounts = tables.account.select("customer_id", "customer_type")
    return (
        per_customer.join(accounts, "customer_id", "left")
        .withColumn("customer_type", clean_customer_type())
        .groupBy("order_month", "customer_type")
        .agg(
            F.sum("number_of_orders").cast("bigint").alias("number_of_orders"),
            F.count(F.lit(1)).alias("number_customers"),
            round_half_up(F.sum("total_due_sum"), 2).alias("total_w_tax"),
        )
    )


def order_status_monthly(tables: SalesTables) -> DataFrame:
    """Monthly orders by status and channel, with credit notes and late shipments counted."""
    return (
        current_orders(tables.orders)
        .groupBy(month_start("order_date").alias("order_month"), "status", "online_order_flag")
        .agg(
            F.count("order_id").alias("number_of_orders"),
            F.count(F.when(F.col("total_due") < 0, F.lit(1))).alias("credit_notes"),
            money(F.sum("total_due")).alias("total_due_sum"),
            F.count(F.when(F.col("ship_date") > F.col("due_date"), F.lit(1))).alias("shipped_late"),
        )
    )


def sales_person_monthly_ranking(tables: SalesTables) -> DataFrame:
    """Orders, customers and revenue per salesperson and month, ranked within the month."""
    monthly = (
        current_orders(tables.orders)
        .filter(F.col("sales_person_id").isNotNull())
        .groupBy(month_start("order_date").alias("order_month"), "sales_person_id")
        .agg(
            F.count("order_id").alias("number_of_orders"),
            F.countDistinct("customer_id").alias("number_customers"),
            round_half_up(F.sum("total_due"), 2).alias("total_w_tax"),
        )
    )
    by_month = Window.partitionBy("order_month").orderBy(F.col("total_w_tax").desc())
    return monthly.withColumn("month_rank", F.rank().over(by_month).cast("bigint"))


def monthly_sales_yoy(tables: SalesTables) -> DataFrame:
    """Each region-month's revenue beside the same month a year before, with the change."""
    monthly = monthly_region_sales(tables).select(
        "order_month", "country_code", "region", "total_w_tax"
    )
    prior = monthly.select(
        F.add_months("order_month", 12).alias("order_month"),
        "country_code",
        "region",
        F.col("total_w_tax").alias("prior_year_total"),
    )
    change = F.when(
        F.col("prior_year_total").isNotNull() & (F.col("prior_year_total") != 0),
        (F.col("total_w_tax") - F.col("prior_year_total")).cast("double")
        / F.col("prior_year_total").cast("double"),
    )
    return monthly.join(prior, ["order_month", "country_code", "region"], "left").select(
        "order_month",
        "country_code",
        "region",
        "total_w_tax",
        "prior_year_total",
        change.alias("yoy_change"),
    )


def new_vs_returning_customers(tables: SalesTables) -> DataFrame:
    """Per month and region: ordering customers, and how many ordered for the first time.

    A customer's first month is taken over all their current orders, whatever
    the territory on them.  It is a window over the distinct (customer, month,
    territory) rows, so the orders are read and deduplicated once.
    """
    seen = (
        current_orders(tables.orders)
        .select("customer_id", month_start("order_date").alias("order_month"), "territory_id")
        .distinct()
        .withColumn("first_month", F.min("order_month").over(Window.partitionBy("customer_id")))
    )
    regions = tables.territory.select("territory_id", "country_code", F.col("name").alias("region"))
    active = seen.join(regions, "territory_id").select(
        "order_month", "country_code", "region", "customer_id", "first_month"
    ).distinct()
    counted = (
        active.groupBy("order_month", "country_code", "region")
        .agg(
            F.count(F.lit(1)).alias("number_customers"),
            F.count(F.when(F.col("first_month") == F.col("order_month"), F.lit(1))).alias(
                "new_customers"
            ),
        )
    )
    return counted.withColumn(
        "returning_customers", F.col("number_customers") - F.col("new_customers")
    )


def customer_cohort_retention(tables: SalesTables) -> DataFrame:
    """Share of each first-order month's customers that order in each later month."""
    active = (
        current_orders(tables.orders)
        .select("customer_id", month_start("order_date").alias("order_month"))
        .distinct()
    )
    first = active.groupBy("customer_id").agg(F.min("order_month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = (
        active.join(first, "customer_id")
        .withColumn(
            "month_offset",
            F.months_between("order_month", "cohort_month").cast("int"),
        )
        .groupBy("cohort_month", "month_offset")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return offsets.join(sizes, "cohort_month").select(
        "cohort_month",
        "month_offset",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def top_customers_per_country(tables: SalesTables, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest spend booked to each country's regions.

    Ties go to the lower customer id.  The ``row_number() <= k`` filter lets
    Spark keep only ``k`` rows per country in each task before the shuffle.
    """
    per_customer = (
        orders_by_territory(current_orders(tables.orders), tables.territory)
        .groupBy("country_code", "customer_id")
        .agg(
            F.count("order_id").alias("number_of_orders"),
            money(F.sum("total_due")).alias("total_due_sum"),
        )
    )
    best_first = Window.partitionBy("country_code").orderBy(
        F.col("total_due_sum").desc(), F.col("customer_id").asc()
    )
    return (
        per_customer.withColumn("position", F.row_number().over(best_first))
        .filter(F.col("position") <= k)
        .select("country_code", "position", "customer_id", "number_of_orders", "total_due_sum")
    )


def customer_order_gaps(tables: SalesTables) -> DataFrame:
    """Mean and longest gap in calendar days between a customer's consecutive orders.

    The mean of consecutive gaps telescopes to (last day - first day) / (orders
    - 1), so only the longest gap needs order: it is found over the customer's
    distinct order days, at most one row per customer and calendar day.
    """
    current = current_orders(tables.orders)
    stats = (
        current.groupBy("customer_id")
        .agg(
            F.count("order_id").alias("orders"),
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
        )
        .filter(F.col("orders") >= 2)
    )
    days = current.select("customer_id", day_start("order_date").alias("order_day")).distinct()
    in_order = Window.partitionBy("customer_id").orderBy("order_day")
    longest = (
        days.withColumn("gap", F.datediff("order_day", F.lag("order_day").over(in_order)))
        .groupBy("customer_id")
        .agg(F.max("gap").alias("max_gap"))
    )
    return stats.join(longest, "customer_id").select(
        "customer_id",
        (F.col("orders") - 1).alias("gaps"),
        (calendar_day_diff("last_order", "first_order") / (F.col("orders") - 1)).alias(
            "mean_gap_days"
        ),
        F.coalesce(F.col("max_gap"), F.lit(0)).cast("bigint").alias("max_gap_days"),
        "first_order",
        "last_order",
    )


def rolling_weekly_active_customers(tables: SalesTables, days: int = 7) -> DataFrame:
    """Distinct ordering customers and orders per country over the trailing ``days`` days.

    One row per country and day with an order.  Each customer-day is spread to
    the ``days`` days whose window contains it, then counted; the input is
    first reduced to one row per country, day and customer.  Days that only
    earlier orders were spread to are dropped.
    """
    daily = (
        orders_by_territory(current_orders(tables.orders), tables.territory)
        .groupBy("country_code", day_start("order_date").alias("day"), "customer_id")
        .agg(F.count("order_id").alias("orders"))
    )
    spread = daily.select(
        "country_code",
        "customer_id",
        "orders",
        "day",
        F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("order_day"),
    )
    return (
        spread.groupBy("order_day", "country_code")
        .agg(
            F.countDistinct("customer_id").alias("active_customers"),
            F.sum("orders").cast("bigint").alias("orders_7d"),
            F.max("day").alias("last_day"),
        )
        .filter(F.col("last_day") == F.col("order_day"))
        .drop("last_day")
    )


def customer_spend_by_home_region(tables: SalesTables) -> DataFrame:
    """Individuals' spend and activity summed by the territory of their latest address."""
    return (
        customer_profile(tables)
        .groupBy("country_code", "territory_name")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count(F.when(F.col("activity_status") == ACTIVE, F.lit(1))).alias("active_customers"),
            F.sum("number_of_orders").cast("bigint").alias("number_of_orders"),
            round_half_up(F.sum("total_unrounded"), 2).alias("total_amount"),
        )
    )


def customer_spend_deciles(tables: SalesTables, levels: int = 10) -> DataFrame:
    """Spend deciles of individuals per country of their latest address.

    A customer's rank is 1 + the customers of the same country with a strictly
    smaller exact spend; decile = 1 + floor(10 (rank - 1) / n).  Ranks are exact
    and computed without a per-country window (see :mod:`salesloom.operators.ranking`).
    """
    profile = customer_profile(tables).select("customer_id", "country_code", "total_unrounded")
    bounds = score_bounds(profile, "total_unrounded", "country_code", levels)
    per_decile = (
        add_scores(profile, bounds, {"decile": (F.col("country_code"), F.col("total_unrounded"))})
        .groupBy("country_code", "decile")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.min("total_unrounded").alias("min_total"),
            F.max("total_unrounded").alias("max_total"),
            F.sum("total_unrounded").alias("_decile_total"),
        )
    )
    country_total = F.sum("_decile_total").over(Window.partitionBy("country_code"))
    share = F.when(
        country_total != 0,
        F.col("_decile_total").cast("double") / country_total.cast("double"),
    )
    return per_decile.select(
        "country_code",
        "decile",
        "customers",
        money("min_total").alias("min_total"),
        money("max_total").alias("max_total"),
        share.alias("revenue_share"),
    )


def customer_rfm_scores(tables: SalesTables, levels: int = 5) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 for every individual with an order.

    For each measure, rank = 1 + the customers strictly worse on it (longer
    since the last order, fewer orders, lower exact spend) and score = 1 +
    floor(5 (rank - 1) / n).  ``rfm_code`` joins the three digits.  The three
    measures are ranked in a single pass, with the measure as the group, and each
    customer's figures are then compared with the few score limits that result.
    """
    rows = recency_status(dated_rollup(tables)).select(
        "customer_id", "days_diff", "number_of_orders", "total_amount"
    )
    measures = {"r": -F.col("days_diff"), "f": F.col("number_of_orders"), "m": F.col("total_amount")}
    measures = {name: value.cast("decimal(38,4)") for name, value in measures.items()}
    stacked = rows.select(
        F.inline(F.array(*[F.struct(F.lit(name).alias("measure"), value.alias("key")) for name, value in measures.items()]))
    )
    bounds = score_bounds(stacked, "key", "measure", levels)
    scored = add_scores(
        rows, bounds, {f"{name}_score": (F.lit(name), value) for name, value in measures.items()}
    )
    return scored.withColumn("rfm_code", F.concat("r_score", "f_score", "m_score"))


def customer_address_history(tables: SalesTables) -> DataFrame:
    """Every address linked to a customer, with its territory and whether it is the latest.

    Repeated link rows count once.  ``is_latest`` marks the customer's highest
    address id (the address the customer reports use); ``territory_id`` and
    ``country_code`` are null when the address does not resolve.  The latest id
    comes from a partially aggregated maximum joined back, not a per-customer
    window.
    """
    from salesloom.operators.geography import address_geography

    links = tables.customer_address.select("customer_id", "address_id").distinct()
    latest = links.groupBy("customer_id").agg(F.max("address_id").alias("_latest"))
    geography = address_geography(
        tables.address, tables.province, tables.territory, keep_unresolved=True
    ).select("address_id", "city", "territory_id", "country_code")
    return (
        links.join(latest, "customer_id")
        .join(geography, "address_id", "left")
        .select(
            "customer_id",
            "address_id",
            "city",
            "territory_id",
            "country_code",
            (F.col("address_id") == F.col("_latest")).alias("is_latest"),
        )
    )


def monthly_credit_note_share(tables: SalesTables) -> DataFrame:
    """Per month and region: gross revenue, credit notes, and credit notes as a share of gross.

    Gross revenue sums the positive ``total_due`` of current orders; credit
    notes sum the negative ones (as a positive amount).  The share is null when
    a region-month has no positive revenue.
    """
    rows = orders_by_territory(current_orders(tables.orders), tables.territory)
    positive = F.when(F.col("total_due") > 0, F.col("total_due"))
    negative = F.when(F.col("total_due") < 0, -F.col("total_due"))
    out = rows.groupBy(month_start("order_date").alias("order_month"), "country_code", "region").agg(
        money(F.coalesce(F.sum(positive), F.lit(0))).alias("gross_revenue"),
        money(F.coalesce(F.sum(negative), F.lit(0))).alias("credit_notes"),
        F.count(negative).alias("credit_note_count"),
    )
    return out.withColumn(
        "credit_share",
        F.when(
            F.col("gross_revenue") > 0,
            F.col("credit_notes").cast("double") / F.col("gross_revenue").cast("double"),
        ),
    )


def salesperson_territory_coverage(tables: SalesTables) -> DataFrame:
    """Per salesperson and month: territories served and revenue booked outside the main one.

    Only orders with a salesperson and a known territory count.  The main
    territory has the highest exact revenue (ties to the lower id);
    ``outside_share`` is the revenue of the other territories over all revenue,
    null when the month's revenue is not positive.  Orders are first reduced to
    one row per month, salesperson and territory.
    """
    rows = orders_by_territory(current_orders(tables.orders), tables.territory).filter(
        F.col("sales_person_id").isNotNull()
    )
    per_territory = rows.groupBy(
        month_start("order_date").alias("order_month"), "sales_person_id", "territory_id"
    ).agg(F.count("order_id").alias("orders"), F.sum("total_due").alias("revenue"))
    per_person = per_territory.groupBy("order_month", "sales_person_id").agg(
        F.sum("orders").cast("bigint").alias("number_of_orders"),
        F.count(F.lit(1)).alias("territories"),
        F.max_by("territory_id", F.struct("revenue", -F.col("territory_id"))).alias(
            "main_territory_id"
        ),
        F.max("revenue").alias("_main_revenue"),
        F.sum("revenue").alias("_revenue"),
    )
    outside = F.when(
        F.col("_revenue") > 0,
        (F.col("_revenue") - F.col("_main_revenue")).cast("double") / F.col("_revenue").cast("double"),
    )
    return per_person.select(
        "order_month",
        "sales_person_id",
        "number_of_orders",
        "territories",
        "main_territory_id",
        round_half_up("_revenue", 2).alias("revenue"),
        outside.alias("outside_share"),
    )


def customer_return_survival(tables: SalesTables, within_days: int = 365) -> DataFrame:
    """How likely individuals are to order again, by whole days since their last order.

    Every day with an order starts a wait that ends with the customer's next such day.
    Customers who have not returned count as waiting until today, the latest order date,
    and then drop out, as a survival estimate asks for.  Waits are counted by length first.
    The running figures need these counts in one place: one for each day that the order
    history is long, however many customers there are.
    """
    work_dir(tables.spark)
    days = (
        current_orders(tables.orders)
        .select("customer_id", F.to_date("order_date").alias("day"))
        .distinct()
        .join(tables.individual.select("customer_id"), "customer_id", "left_semi")
        .checkpoint()
    )
    following = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    lengths = (
        days.withColumns({"next": following, "today": days.agg(F.max("day")).scalar()})
        .groupBy(F.datediff(F.coalesce("next", "today"), "day").alias("days_since_order"))
        .agg(F.count(F.lit(1)).alias("waits"), F.count("next").alias("returned"))
        .filter("days_since_order > 0")
    )
    longest = lengths.agg(F.max("days_since_order").alias("longest")).filter("longest is not null")
    every_day = longest.select(
        F.explode(F.sequence(F.lit(1), "longest")).alias("days_since_order"),
        F.lit(0).cast("bigint").alias("waits"),
        F.lit(0).cast("bigint").alias("returned"),
    )
    by_day = Window.orderBy("days_since_order")
    onwards = by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    later = F.lead("still_away", within_days).over(by_day)
    per_day = (
        lengths.unionByName(every_day)
        .groupBy("days_since_order")
        .agg(F.sum("waits").alias("waits"), F.sum("returned").alias("returned"))
        .agg(F.collect_list(F.struct("days_since_order", "waits", "returned")).alias("days"))
    )
    return (
        per_day.select(F.inline("days"))
        .withColumn("at_risk", F.sum("waits").over(onwards))
        .withColumn("still_away", F.product(1 - F.col("returned") / F.col("at_risk")).over(by_day))
        .select(
            "days_since_order",
            "at_risk",
            "returned",
            "still_away",
            F.when(F.col("still_away") > 0, 1 - later / F.col("still_away")).alias(f"return_within_{within_days}"),
        )
    )
