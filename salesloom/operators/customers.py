"""Customer-grain steps: identity, latest address, order rollup, recency."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.functions import (
    addressing_title,
    calendar_day_diff,
    clean_title,
    full_name,
    money,
    split_first_space,
)

IDENTITY_COLUMNS = [
    "customer_id",
    "first_name",
    "last_name",
    "full_name",
    "addressing_title",
    "email",
    "phone",
    "account_number",
    "customer_type",
]

ACTIVE = "ACTIVE"
INACTIVE = "INACTIVE"


def customer_identity(
    individual: DataFrame,
    contact: DataFrame,
    account: DataFrame,
    normalize_title: bool = False,
) -> DataFrame:
    """Contact, account, full name and salutation for every individual.

    One row per ``individual.customer_id``, whatever its stored customer type.
    Contact (by ``contact_id``) and account (by ``customer_id``) are optional
    and leave nulls when missing.  With ``normalize_title`` the title is cleaned
    first, so a stored ``Mr.`` gives ``Mr. Name`` instead of ``Mr.. Name``, and
    ``title`` and ``clean_title`` are kept as extra columns.
    """
    people = contact.select("contact_id", "title", "first_name", "last_name", "email", "phone")
    accounts = account.select("customer_id", "account_number", "customer_type")
    joined = (
        individual.select("customer_id", "contact_id")
        .join(people, "contact_id", "left")
        .join(accounts, "customer_id", "left")
    )
    title: Column = F.col("title")
    extra: list[Column] = []
    if normalize_title:
        title = clean_title("title")
        extra = [F.col("title"), title.alias("clean_title")]
    out = joined.select(
        "customer_id",
        *extra,
        "first_name",
        "last_name",
        full_name("first_name", "last_name").alias("full_name"),
        addressing_title(title, "last_name").alias("addressing_title"),
        "email",
        "phone",
        "account_number",
        "customer_type",
    )
    return out


def latest_address(individual: DataFrame, customer_address: DataFrame) -> DataFrame:
    """Each individual's highest linked ``address_id`` (null when none is linked).

    "Latest" is by id, not by date.  The maximum is taken per customer before
    the join (partial aggregation), so repeated link rows cost nothing extra.
    """
    highest = customer_address.groupBy("customer_id").agg(F.max("address_id").alias("address_id"))
    return individual.select("customer_id").join(highest, "customer_id", "left")


def order_rollup(current: DataFrame) -> DataFrame:
    """Order count, exact spend and last order date per ``customer_id``.

    Aggregating with map-side partial aggregation first means a customer that
    holds a large share of all orders still reaches the shuffle as one partial
    row per input partition.
    """
    return current.groupBy("customer_id").agg(
        F.count("order_id").alias("number_of_orders"),
        money(F.sum("total_due")).alias("total_amount"),
        F.max("order_date").alias("date_last_order"),
    )


def customer_order_rollup(current: DataFrame, individual: DataFrame) -> DataFrame:
    """:func:`order_rollup` restricted to individuals (a semi join after aggregating)."""
    return order_rollup(current).join(individual.select("customer_id"), "customer_id", "left_semi")


def as_of_column(as_of, latest: Column) -> Column:
    """The business's 'today': ``latest`` when ``as_of`` is None, else the given time."""
    if as_of is None:
        return latest
    if isinstance(as_of, Column):
        return as_of.cast("timestamp_ntz")
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    if isinstance(as_of, dt.date) and not isinstance(as_of, dt.datetime):
        as_of = dt.datetime.combine(as_of, dt.time())
    # From text, so the wall-clock value does not pass through any time zone.
    return F.lit(as_of.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def recency_status(df: DataFrame, inactive_days: int = 365) -> DataFrame:
    """Add ``days_diff`` (calendar days from last order to as-of) and ``activity_status``.

    ``INACTIVE`` when ``days_diff >= inactive_days`` (exactly the threshold is
    inactive), else ``ACTIVE``.
    """
    days = calendar_day_diff("as_of_date", "date_last_order")
    return df.withColumn("days_diff", days).withColumn(
        "activity_status",
        F.when(F.col("days_diff") >= inactive_days, F.lit(INACTIVE)).otherwise(F.lit(ACTIVE)),
    )


def split_street_address(df: DataFrame, col: str = "address_line1") -> DataFrame:
    """Add ``address_no`` and ``address_str``: ``col`` split at its first space."""
    before, after = split_first_space(col)
    return df.withColumn("address_no", before).withColumn("address_str", after)
