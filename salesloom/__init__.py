"""salesloom: customer and regional sales analytics as Spark DataFrame jobs.

The library turns the raw tables of an order-management database (accounts,
persons, addresses, provinces, territories, tax rates and order headers) into
customer profiles, activity segments and monthly regional sales reports.

Every step is a ``DataFrame -> DataFrame`` function built from Spark's own
operators, so Catalyst prunes columns, pushes filters into the Parquet scan and
picks join strategies, and the work spreads over however many executors the
session has.  ``salesloom.jobs`` holds one entry point per report, each taking
``(spark, base_dir)``.
"""

__version__ = "0.1.0"
