"""Column expressions shared by the jobs.

Every helper returns a ``pyspark.sql.Column`` built from built-in Spark
functions, so it runs inside whole-stage code generation with no Python
round trip.
"""

from clientele.functions.dates import (
    diff_calendar_months,
    diff_days,
    format_month_year,
    format_year_month,
    format_year_week,
    parse_compact_date,
    parse_dotted_date,
)
from clientele.functions.numbers import percentage, ratio, round_half_up_ratio, scale_micros
from clientele.functions.text import part_from_right, replace_literal, row_digest

__all__ = [
    "diff_calendar_months", "diff_days", "format_month_year", "format_year_month",
    "format_year_week", "parse_compact_date", "parse_dotted_date", "percentage", "ratio",
    "round_half_up_ratio", "scale_micros", "part_from_right", "replace_literal", "row_digest",
]
