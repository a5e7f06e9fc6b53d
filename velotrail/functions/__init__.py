"""Column expressions shared by the batch and streaming jobs.

All of them are built from Spark's built-in functions, so they stay inside
whole-stage code generation; none needs a Python UDF.
"""

from velotrail.functions.numbers import (
    DECIMAL_LITERAL, SUM_PARTS, decimal_literal_value, is_decimal_literal, round_half_up, steady_sum, sum_parts, total_of_parts,
)
from velotrail.functions.text import BLANK_PATTERN, is_blank, text_or_empty, without_outer_whitespace
from velotrail.functions.timeparse import (
    START_TIME_PATTERN, day_index, start_day, start_time_value,
)

__all__ = [
    "BLANK_PATTERN", "DECIMAL_LITERAL", "START_TIME_PATTERN", "SUM_PARTS", "day_index", "decimal_literal_value",
    "is_blank", "is_decimal_literal", "round_half_up", "start_day", "start_time_value", "steady_sum", "sum_parts",
    "text_or_empty", "total_of_parts", "without_outer_whitespace",
]
