"""Column-level helpers built only from ``pyspark.sql.functions``.

They stay inside whole-stage code generation: no Python runs per row.
"""

from salesloom.functions.dates import calendar_day_diff, day_start, month_start
from salesloom.functions.money import money, round_half_up
from salesloom.functions.text import (
    addressing_title,
    clean_title,
    full_name,
    split_first_space,
)

__all__ = [
    "addressing_title",
    "calendar_day_diff",
    "clean_title",
    "day_start",
    "full_name",
    "money",
    "month_start",
    "round_half_up",
    "split_first_space",
]
