"""Reports that explain the sales figures: what they cover, how complete they are, and why they change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesloom.functions import money, month_start, round_half_up
from salesloom.operators.current_orders import current_orders
from salesloom.operators.customers import latest_address
from salesloom.operators.tax import province_max_tax
from salesloom.plans.monthly_reports import orders_by_territory
from salesloom.sources.tables import SalesTables


def _month_number(date: Column | str) -> Column:
    """Months since year 0, so that months can be counted."""
    return F.year(date) * 12 + F.month(date) - 1


def _month_of(number: Column | str) -> Column:
    number = F.col(number) if isinstance(number, str) else number
    return F.make_date(F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"), F.lit(1))


def order_report_coverage(tables: SalesTables) -> DataFrame:
    """Orders by whether the monthly and the customer reports count them, and if not, why.

    All rows together cover every order once.  Orders are first added up per customer,
    so a large customer meets its label as a few rows.
    """
    known = tables.territory.select("territory_id", F.lit(True).alias("known_territory"))
    monthly = F.when(F.col("territory_id").isNull(), "no territory").when(F.col("known_territory"), "counted")
    per_customer = (
        current_orders(tables.orders)
        .join(known, "territory_id", "left")
        .groupBy("customer_id", monthly.otherwise("unknown territory").alias("monthly_status"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_due").alias("total"))
    )
    status = (
        latest_address(tables.individual, tables.customer_address)
        .join(tables.address.select("address_id", "province_id", F.lit(True).alias("known_address")), "address_id", "left")
        .join(tables.province.select("province_id", "territory_id", F.lit(True).alias("known_province")), "province_id", "left")
        .join(known, "territory_id", "left")
        .select(
            "customer_id",
            F.when(F.col("address_id").isNull(), "no address")
            .when(F.col("known_address").isNull(), "unknown address")
            .when(F.col("known_province").isNull(), "unknown province")
            .when(F.col("known_territory").isNull(), "unknown territory")
            .otherwise("counted")
            .alias("status"),
        )
    )
    return (
        per_customer.join(status, "customer_id", "left")
        .groupBy("monthly_status", F.coalesce("status", F.lit("not an individual")).alias("customer_status"))
        .agg(
            F.sum("orders").alias("number_of_orders"),
            F.count("customer_id").alias("number_customers"),
            money(F.sum("total")).alias("total_due_sum"),
        )
    )


def yearly_revenue_bridge(tables: SalesTables) -> DataFrame:
    """Each region's revenue from one year to the next, by customers won, lost, buying more and buying less.

    Every customer-year counts once as this year's revenue and once as the next year's
    prior revenue, so both sides meet in one aggregation instead of a self join.
    """
    place = ["order_year", "country_code", "region"]
    yearly = (
        orders_by_territory(current_orders(tables.orders), tables.territory)
        .groupBy(F.year("order_date").alias("order_year"), "country_code", "region", "customer_id")
        .agg(F.sum("total_due").alias("total"))
    )
    years = yearly.agg(F.struct(F.min("order_year").alias("first"), F.max("order_year").alias("last"))).scalar()
    sides = F.array(
        F.struct(F.col("order_year").alias("year"), F.col("total").alias("now"), F.lit(None).cast("decimal(38,4)").alias("before")),
        F.struct((F.col("order_year") + 1).alias("year"), F.lit(None).cast("decimal(38,4)").alias("now"), F.col("total").alias("before")),
    )
    both = (
        yearly.withColumn("total", money("total"))
        .select("country_code", "region", "customer_id", F.inline(sides))
        .groupBy(F.col("year").alias("order_year"), "country_code", "region", "customer_id")
        .agg(F.max("now").alias("now"), F.max("before").alias("before"))
        .filter((F.col("order_year") > years["first"]) & (F.col("order_year") <= years["last"]))
    )
    change = F.col("now") - F.col("before")

    def total(amount: Column) -> Column:
        return money(F.coalesce(F.sum(amount), F.lit(0)))

    return both.groupBy(*place).agg(
        total(F.col("before")).alias("prior_total"),
        total(F.when(F.col("before").isNull(), F.col("now"))).alias("won"),
        total(F.when(F.col("now").isNull(), -F.col("before"))).alias("lost"),
        total(F.when(change > 0, change)).alias("more"),
        total(F.when(change < 0, change)).alias("less"),
        total(F.col("now")).alias("current_total"),
    )


def monthly_activity_movements(tables: SalesTables, inactive_days: int = 365) -> DataFrame:
    """Active individuals at the start and end of each month, and the new, reactivated and lapsed ones between.

    A customer's orders of one month keep them active up to some month's closing day, or
    until the next month with orders, where the next stretch begins.  Those stretches are laid out month by month and
    counted, without comparing customers with a calendar.
    """
    bought = (
        current_orders(tables.orders)
        .groupBy("customer_id", _month_number("order_date").alias("at"))
        .agg(F.to_date(F.max("order_date")).alias("latest"))
        .join(tables.individual.select("customer_id"), "customer_id", "left_semi")
    )
    ends = bought.agg(F.struct(F.min("at").alias("first"), F.max("latest").alias("today"))).scalar()
    last_month = _month_number(ends["today"])
    until = F.date_add("latest", inactive_days - 1)
    closed = _month_number(until) - F.when(until == F.last_day(until), 0).otherwise(1)
    by_month = Window.partitionBy("customer_id").orderBy("at")
    held = (
        bought.withColumn("active_to", F.when(until >= ends["today"], last_month).otherwise(closed))
        .withColumn("next", F.lead("at").over(by_month))
        .withColumn("before", F.lag("active_to").over(by_month))
        .withColumn("active_to", F.least("active_to", F.col("next") - 1))
        .withColumn("month", F.explode(F.sequence("at", F.col("active_to") + 1)))
    )
    begins, ended = F.col("month") == F.col("at"), F.col("month") > F.col("active_to")
    counts = held.groupBy("month").agg(
        F.count_if(~begins).alias("active_start"),
        F.count_if(begins & F.col("before").isNull()).alias("new_customers"),
        F.count_if(begins & (F.col("before") < F.col("at") - 1)).alias("reactivated_customers"),
        F.count_if(ended & (F.col("next").isNull() | (F.col("next") > F.col("month")))).alias("lapsed_customers"),
        F.count_if(~ended).alias("active_end"),
    )
    grid = bought.agg(F.min("at").alias("a"), F.max("at").alias("b")).select(F.explode(F.sequence("a", "b")).alias("month"))
    filled = grid.join(counts, "month", "left")
    kept = ["active_start", "new_customers", "reactivated_customers", "lapsed_customers"]
    return filled.select(
        _month_of("month").alias("month"), *(F.coalesce(c, F.lit(0)).alias(c) for c in [*kept, "active_end"])
    )


def monthly_sales_completeness(tables: SalesTables, as_of: str = "2024-07-01") -> DataFrame:
    """Each month's revenue as known at ``as_of`` (the first day of a month), and the final figure to expect.

    A row of an order counts from the month after it arrived until a higher revision
    arrives.  These changes are added up per order month and age.  How much earlier
    months grew from each age to the next tells how much the younger ones will.
    """
    cut = F.lit(as_of).cast("date")
    of_order = Window.partitionBy("order_id").orderBy("revision_number")
    known = (
        tables.orders.filter(F.col("modified_date") < F.lit(as_of).cast("timestamp_ntz"))
        .select("order_id", "revision_number", _month_number("modified_date").alias("came"),
                _month_number("order_date").alias("month"), money("total_due").alias("amount"))
        .withColumn("copy", F.lead("revision_number").over(of_order) == F.col("revision_number"))
        .withColumn("replaced", F.min("came").over(of_order.rangeBetween(1, Window.unboundedFollowing)))
        .filter(~F.coalesce("copy", F.lit(False)) & (F.col("replaced").isNull() | (F.col("replaced") > F.col("came"))))
    )
    changes = F.array(
        F.struct(F.col("came").alias("at"), F.col("amount").alias("change"), F.lit(1).alias("orders")),
        F.struct(F.col("replaced").alias("at"), (-F.col("amount")).alias("change"), F.lit(-1).alias("orders")),
    )
    age = _month_number(cut) - F.col("month") - 1
    ages = (
        known.select("month", F.inline(changes))
        .filter(F.col("at").isNotNull() & (age >= 0))
        .groupBy("month", "at")
        .agg(F.sum("change").alias("change"), F.sum("orders").alias("orders"))
        .withColumn("age_months", age)
        .withColumn("age", F.explode(F.sequence(F.greatest(F.col("at") - F.col("month"), F.lit(0)), "age_months")))
        .groupBy("month", "age_months", "age")
        .agg(money(F.sum("change")).alias("known"), F.sum("orders").alias("orders"))
    )
    now = ages.filter((F.col("age") == F.col("age_months")) & (F.col("orders") > 0))
    steps = F.array(
        F.struct((F.col("age") - 1).alias("step"), F.col("known").alias("later"), F.lit(0).cast("decimal(38,4)").alias("sooner")),
        F.struct(F.col("age").alias("step"), F.lit(0).cast("decimal(38,4)").alias("later"), F.col("known").alias("sooner")),
    )
    growth = (
        ages.join(now.select("month"), "month", "left_semi")
        .select("age_months", F.inline(steps))
        .filter((F.col("step") >= 0) & (F.col("step") < F.col("age_months")))
        .groupBy("step")
        .agg(F.sum("later").cast("double").alias("later"), F.sum("sooner").cast("double").alias("sooner"))
        .select("step", F.when(F.col("sooner") == 0, 1.0).otherwise(F.try_divide("later", "sooner")).alias("growth"))
    )
    still = (
        growth.select("growth", F.explode(F.sequence(F.lit(0), "step")).alias("age_months"))
        .groupBy("age_months")
        .agg(F.product("growth").alias("factor"))
    )
    total = F.col("known").cast("double")
    return (
        now.join(still, "age_months", "left")
        .withColumn("expected_total", total * F.coalesce("factor", F.lit(1.0)))
        .select(_month_of("month").alias("order_month"), F.col("age_months").cast("int").alias("age_months"),
                F.col("known").alias("known_total"), "expected_total",
                F.try_divide(total, F.col("expected_total")).alias("completeness"))
    )


def order_book_at_month_ends(tables: SalesTables) -> DataFrame:
    """Open orders, their value and how many are overdue, per region as known at each month's end.

    An order is open from the month of its date until it is shipped, as its latest revision
    known at the time says; revisions that arrive later leave earlier months alone.  Each revision
    so covers a stretch of months.  Equal stretches of a territory are added up before they
    are laid out month by month, so orders that stay open for years cost no more than others.
    """
    newest_first = Window.partitionBy("order_id").orderBy(F.desc("revision_number"), F.desc("modified_date"))
    revisions = tables.orders.select(
        "*",
        F.lag("revision_number").over(newest_first).alias("newer_revision"),
        F.min("modified_date").over(newest_first.rowsBetween(Window.unboundedPreceding, -1)).alias("replaced"),
    ).filter(~F.col("newer_revision").eqNullSafe(F.col("revision_number")))
    latest = _month_number(tables.orders.agg(F.max("order_date")).scalar())
    shipped = F.when(F.col("status") == 5, F.col("ship_date"))
    stretches = (
        revisions.filter("status = 1 or (status = 5 and ship_date is not null)")
        .select(
            "territory_id",
            "total_due",
            _month_number(F.greatest("order_date", "modified_date")).alias("first"),
            F.least(_month_number(F.least("replaced", shipped)) - 1, latest).alias("last"),
            _month_number("due_date").alias("due"),
        )
        .filter("first <= last")
        .groupBy("territory_id", "first", "last", "due")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_due").alias("total"))
    )
    regions = tables.territory.select("territory_id", "country_code", F.col("name").alias("region"))
    return (
        stretches.join(regions, "territory_id")
        .withColumn("month", F.explode(F.sequence("first", "last")))
        .groupBy(_month_of("month").alias("book_month"), "country_code", "region")
        .agg(
            F.sum("orders").alias("open_orders"),
            money(F.sum("total")).alias("open_amount"),
            F.sum(F.when(F.col("due") <= F.col("month"), F.col("orders")).otherwise(0)).alias("overdue_orders"),
        )
    )


def province_tax_reconciliation(tables: SalesTables) -> DataFrame:
    """Tax charged per province of the customers' latest address, beside what its highest rate would give.

    Orders are added up per customer before they meet an address.  Both tax figures are exact
    until they are rounded half away from zero to 2 places.
    """
    per_customer = (
        current_orders(tables.orders)
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("sub_total").alias("net"), F.sum("tax_amt").alias("tax"))
    )
    address = tables.customer_address.groupBy("customer_id").agg(F.max("address_id").alias("address_id"))
    province = tables.province.select("province_id", F.col("name").alias("state"), "country_code")
    totals = (
        per_customer.join(address, "customer_id")
        .join(tables.address.select("address_id", "province_id"), "address_id")
        .groupBy("province_id")
        .agg(F.sum("orders").alias("number_of_orders"), F.sum("net").alias("net"), F.sum("tax").alias("charged"))
        .join(province, "province_id")
        .join(province_max_tax(tables.tax_rate), "province_id", "left")
    )
    # These widths keep every digit of the product and of the difference.
    net, rate = F.col("net").cast("decimal(24,4)"), F.col("tax_rate").cast("decimal(10,4)")
    expected = (net * rate * F.lit("0.01").cast("decimal(2,2)")).cast("decimal(34,10)")
    return totals.select(
        "province_id",
        "state",
        "country_code",
        "number_of_orders",
        money("net").alias("net_total"),
        money("charged").alias("tax_charged"),
        rate.alias("tax_rate"),
        round_half_up(expected, 2).alias("tax_expected"),
        round_half_up(F.col("charged").cast("decimal(24,4)") - expected, 2).alias("tax_difference"),
    )
