"""Grouping person contacts that are probably the same person."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesloom.operators.components import connected_components
from salesloom.session import ship_with_tasks
from salesloom.sources.tables import SalesTables

MIN_PHONE_DIGITS = 7

ship_with_tasks(__name__)


@F.pandas_udf(T.StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode NFC form of each string (vectorised over an Arrow batch)."""
    return text.str.normalize("NFC")


def normal_email(col: str = "email") -> Column:
    """Trimmed, lower-cased e-mail; null when empty."""
    e = F.lower(F.trim(F.col(col)))
    return F.when(e != "", e)


def phone_digits(col: str = "phone") -> Column:
    """Digits of the phone number; null when fewer than seven."""
    d = F.regexp_replace(F.col(col), r"[^0-9]", "")
    return F.when(F.length(d) >= MIN_PHONE_DIGITS, d)


def normal_last_name(col: str = "last_name") -> Column:
    """Trimmed, lower-cased, NFC-normalised last name."""
    return nfc(F.lower(F.trim(F.col(col))))


def contact_link_keys(contact: DataFrame) -> DataFrame:
    """``(contact_id, key)``: one row per way a contact can link to others.

    A shared normalised e-mail links two contacts, and so do an equal phone
    (digits only) together with an equal normalised last name.
    """
    by_email = contact.select("contact_id", F.concat(F.lit("e|"), normal_email()).alias("key"))
    by_phone = contact.select(
        "contact_id",
        F.concat(F.lit("p|"), phone_digits(), F.lit("|"), normal_last_name()).alias("key"),
    )
    return by_email.unionByName(by_phone).filter(F.col("key").isNotNull())


def contact_duplicate_groups(tables: SalesTables) -> DataFrame:
    """Contacts in groups of two or more probable duplicates.

    Groups are the connected components of the links; ``group_id`` is the
    smallest contact id of the group and ``group_size`` its number of contacts.
    """
    components = connected_components(contact_link_keys(tables.contact), "contact_id", "key")
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (
        components.join(sizes, "component")
        .filter(F.col("group_size") >= 2)
        .select("contact_id", F.col("component").alias("group_id"), "group_size")
    )
