"""Small hand-made raw tables that sit on every boundary of the customer and monthly reports.

All names, addresses and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from salesloom.sources import schemas as S
from salesloom.sources.tables import SalesTables

TS = dt.datetime(2020, 1, 1)

TERRITORIES = [
    (1, "Northwest", "US", "North America"),
    (2, "Southwest", "US", "North America"),
    (3, "Canada", "CA", "North America"),
    (4, "Southwest", "FR", "Europe"),
]
PROVINCES = [(10, "US", 1), (11, "US", 2), (12, "US", 2), (13, "CA", 3), (14, "FR", 4)]
TAX_RATES = [(10, "6.0"), (10, "8.5"), (11, "7.0"), (13, "5.0")]

# customer: (title, first, last) or None for no contact row
PEOPLE = {
    1: ("Mr", "Al", "One"),
    2: (None, "Bo", "Two"),
    3: ("Ms.", "Cy", "Three"),
    4: None,
    5: (None, "Ed", "Five"),
    6: (None, "Fay", "Six"),
    7: (None, "Gus", "Seven"),
}
ADDRESSES = {  # address_id: (customer, line1, province)
    1: (1, "1 Old Rd", 13),
    9: (1, "12 Elm Street", 10),
    2: (2, "2 Oak St", 10),
    3: (3, "3 Ash St", 10),
    4: (4, "POBOX4", 10),
    5: (5, "5 Fir St", 13),
    7: (7, "7 Yew St", 10),
}


def _order(order_id, customer, amount, when, territory, revision=1, sales_person=None, modified=None):
    total = Decimal(amount)
    return (
        order_id,
        revision,
        when,
        when + dt.timedelta(days=10),
        None,
        1,
        sales_person is None,
        customer,
        sales_person,
        territory,
        total,
        Decimal("0"),
        Decimal("0"),
        total,
        modified or when + dt.timedelta(days=1),
    )


def boundary_orders():
    d = dt.datetime
    rows = [
        _order(1001, 1, "2500", d(2023, 12, 31, 1, 0), 1),
        _order(1002, 2, "3000", d(2022, 12, 31, 23, 0), 1),
    ]
    rows += [_order(1010 + i, 3, "100", d(2023, 1, 1), 2) for i in range(5)]
    rows.append(_order(1010, 3, "100", d(2023, 1, 1), 2))  # an exact repeat
    rows += [_order(1020 + i, 4, "10", d(2023, 6, 15), 4) for i in range(6)]
    rows.append(_order(1030, 5, "100", d(2023, 6, 20), 3))  # replaced by revision 2
    rows.append(_order(1030, 5, "2600", d(2023, 6, 20), 3, revision=2, modified=d(2023, 7, 1)))
    rows.append(_order(1040, 6, "500", d(2023, 6, 25), 1))
    rows.append(_order(1050, 8, "400", d(2024, 1, 15), 2, sales_person=77))
    return rows


def boundary_tables(spark: SparkSession, orders=None, tax_rates=None) -> SalesTables:
    frames = {
        S.TERRITORY: spark.createDataFrame(
            [(t, n, c, g, TS) for t, n, c, g in TERRITORIES], S.SCHEMAS[S.TERRITORY]
        ),
        S.PROVINCE: spark.createDataFrame(
            [(p, f"C{p}", c, False, f"P{p}", t, TS) for p, c, t in PROVINCES], S.SCHEMAS[S.PROVINCE]
        ),
        S.TAX_RATE: spark.createDataFrame(
            [
                (i, p, 1, Decimal(r), f"rate {i}", TS)
                for i, (p, r) in enumerate(tax_rates if tax_rates is not None else TAX_RATES)
            ],
            S.SCHEMAS[S.TAX_RATE],
        ),
        S.ACCOUNT: spark.createDataFrame(
            [(c, f"AW{c:08d}", "S" if c == 8 else "I", 1, TS) for c in range(1, 9)],
            S.SCHEMAS[S.ACCOUNT],
        ),
        S.INDIVIDUAL: spark.createDataFrame(
            [(c, 100 + c, None, TS) for c in range(1, 8)], S.SCHEMAS[S.INDIVIDUAL]
        ),
        S.CONTACT: spark.createDataFrame(
            [
                (100 + c, False, p[0], p[1], None, p[2], None, f"c{c}@example.com", 0, f"555-000{c}", TS)
                for c, p in PEOPLE.items()
                if p is not None
            ],
            S.SCHEMAS[S.CONTACT],
        ),
        S.CUSTOMER_ADDRESS: spark.createDataFrame(
            [(c, a, "Home", TS) for a, (c, _, _) in ADDRESSES.items()], S.SCHEMAS[S.CUSTOMER_ADDRESS]
        ),
        S.ADDRESS: spark.createDataFrame(
            [(a, line, None, f"City {a}", p, f"{a:05d}", TS) for a, (_, line, p) in ADDRESSES.items()],
            S.SCHEMAS[S.ADDRESS],
        ),
        S.ORDERS: spark.createDataFrame(
            boundary_orders() if orders is None else orders, S.SCHEMAS[S.ORDERS]
        ),
    }
    return SalesTables(spark, frames=frames)
