"""Declared schemas of the raw order-management tables.

Timestamps are wall-clock values without a zone (``timestamp_ntz``); money is
``decimal(19,4)`` and tax rates are percentages as ``decimal(10,4)``.
"""

from __future__ import annotations

from pyspark.sql import types as T

TERRITORY = "sales_territory"
PROVINCE = "state_province"
TAX_RATE = "sales_tax_rate"
ACCOUNT = "customer_account"
INDIVIDUAL = "individual_customer"
CONTACT = "person_contact"
CUSTOMER_ADDRESS = "customer_address"
ADDRESS = "postal_address"
ORDERS = "sales_order_header"

MONEY = T.DecimalType(19, 4)
RATE = T.DecimalType(10, 4)
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    TERRITORY: _struct(
        ("territory_id", T.IntegerType()),
        ("name", T.StringType()),
        ("country_code", T.StringType()),
        ("territory_group", T.StringType()),
        ("modified_date", TS),
    ),
    PROVINCE: _struct(
        ("province_id", T.IntegerType()),
        ("province_code", T.StringType()),
        ("country_code", T.StringType()),
        ("is_only_state_province_flag", T.BooleanType()),
        ("name", T.StringType()),
        ("territory_id", T.IntegerType()),
        ("modified_date", TS),
    ),
    TAX_RATE: _struct(
        ("tax_rate_id", T.IntegerType()),
        ("province_id", T.IntegerType()),
        ("tax_type", T.ByteType()),
        ("tax_rate", RATE),
        ("name", T.StringType()),
        ("modified_date", TS),
    ),
    ACCOUNT: _struct(
        ("customer_id", T.LongType()),
        ("account_number", T.StringType()),
        ("customer_type", T.StringType()),
        ("territory_id", T.IntegerType()),
        ("modified_date", TS),
    ),
    INDIVIDUAL: _struct(
        ("customer_id", T.LongType()),
        ("contact_id", T.LongType()),
        ("demographics", T.StringType()),
        ("modified_date", TS),
    ),
    CONTACT: _struct(
        ("contact_id", T.LongType()),
        ("name_style", T.BooleanType()),
        ("title", T.StringType()),
        ("first_name", T.StringType()),
        ("middle_name", T.StringType()),
        ("last_name", T.StringType()),
        ("suffix", T.StringType()),
        ("email", T.StringType()),
        ("email_promotion", T.IntegerType()),
        ("phone", T.StringType()),
        ("modified_date", TS),
    ),
    CUSTOMER_ADDRESS: _struct(
        ("customer_id", T.LongType()),
        ("address_id", T.LongType()),
        ("address_type", T.StringType()),
        ("modified_date", TS),
    ),
    ADDRESS: _struct(
        ("address_id", T.LongType()),
        ("address_line1", T.StringType()),
        ("address_line2", T.StringType()),
        ("city", T.StringType()),
        ("province_id", T.IntegerType()),
        ("postal_code", T.StringType()),
        ("modified_date", TS),
    ),
    ORDERS: _struct(
        ("order_id", T.LongType()),
        ("revision_number", T.ShortType()),
        ("order_date", TS),
        ("due_date", TS),
        ("ship_date", TS),
        ("status", T.ByteType()),
        ("online_order_flag", T.BooleanType()),
        ("customer_id", T.LongType()),
        ("sales_person_id", T.LongType()),
        ("territory_id", T.IntegerType()),
        ("sub_total", MONEY),
        ("tax_amt", MONEY),
        ("freight", MONEY),
        ("total_due", MONEY),
        ("modified_date", TS),
    ),
}


def schema_of(name: str) -> T.StructType:
    """Declared schema of a raw table, by its logical name."""
    try:
        return SCHEMAS[name]
    except KeyError:
        raise KeyError(f"unknown table {name!r}; known: {sorted(SCHEMAS)}") from None
