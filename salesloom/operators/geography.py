"""Resolving addresses through provinces to sales territories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GEOGRAPHY_COLUMNS = [
    "address_id",
    "address_line1",
    "address_line2",
    "city",
    "province_id",
    "state",
    "territory_id",
    "territory_name",
    "country_code",
    "territory_group",
]


def province_names(province: DataFrame) -> DataFrame:
    return province.select("province_id", F.col("name").alias("state"), "territory_id")


def territory_names(territory: DataFrame) -> DataFrame:
    return territory.select(
        "territory_id",
        F.col("name").alias("territory_name"),
        "country_code",
        "territory_group",
    )


def address_geography(
    address: DataFrame, province: DataFrame, territory: DataFrame, keep_unresolved: bool = False
) -> DataFrame:
    """Each address with its city, state (province name), territory, country and group.

    Addresses whose province or territory is unknown are dropped, unless
    ``keep_unresolved``, which keeps them with null geography columns.  The
    province and territory tables are reference data of fixed size, so the
    planner broadcasts them and the address side is never shuffled here.
    """
    how = "left" if keep_unresolved else "inner"
    return (
        address.select("address_id", "address_line1", "address_line2", "city", "province_id")
        .join(province_names(province), "province_id", how)
        .join(territory_names(territory), "territory_id", how)
        .select(*GEOGRAPHY_COLUMNS)
    )


def customer_region_moves(
    customer_address: DataFrame, address: DataFrame, province: DataFrame, territory: DataFrame
) -> DataFrame:
    """Customers whose resolvable addresses lie in two or more territories.

    ``first_territory_id`` belongs to the lowest resolved address id and
    ``latest_territory_id`` to the highest.  Repeated link rows count once.
    """
    resolved = address_geography(address, province, territory).select("address_id", "territory_id")
    links = customer_address.select("customer_id", "address_id").join(resolved, "address_id")
    return (
        links.groupBy("customer_id")
        .agg(
            F.countDistinct("territory_id").alias("regions"),
            F.min_by("territory_id", "address_id").alias("first_territory_id"),
            F.max_by("territory_id", "address_id").alias("latest_territory_id"),
        )
        .filter(F.col("regions") >= 2)
    )
