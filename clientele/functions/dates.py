"""Date parsing and formatting for the text date layouts in the raw tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-digit years 69 to 99 belong to the 1900s, 00 to 68 to the 2000s.
FIRST_TWENTIETH_CENTURY_YEAR = 69


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_compact_date(c, strict: bool = True) -> Column:
    """Parse ``yyyyMMdd`` text, as in session dates and shard names.

    With ``strict`` a malformed value fails the query (as under ANSI SQL);
    otherwise it becomes NULL.
    """
    fmt = "yyyyMMdd"
    return F.to_date(_col(c), fmt) if strict else F.try_to_date(_col(c), fmt)


def parse_dotted_date(c) -> Column:
    """Parse ``day.month.yy`` text; day and month may have one or two digits.

    Spark reads two-digit years as 2000 to 2099, so years from 2069 on are
    moved back a century. NULL, other layouts and impossible days give NULL.
    """
    # On its own the parser also takes longer runs of digits.
    text = F.when(_col(c).rlike(r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{2}$"), _col(c))
    d = F.try_to_date(text, "d.M.yy")
    return (F.when(F.year(d) >= 2000 + FIRST_TWENTIETH_CENTURY_YEAR, F.add_months(d, -1200))
            .otherwise(d))


def format_year_month(d) -> Column:
    """``yyyyMM`` label of a date, such as ``201707``."""
    return F.date_format(_col(d), "yyyyMM")


def format_month_year(d) -> Column:
    """``MMyyyy`` label of a date, such as ``032020``."""
    return F.date_format(_col(d), "MMyyyy")


def format_year_week(d) -> Column:
    """Four-digit year and two-digit Monday-based week of the year.

    Days before the year's first Monday are week 00, so 2017-01-01 is
    ``201700`` and 2017-06-01 is ``201722``. This is not the ISO week.
    """
    d = _col(d)
    week = F.floor((F.dayofyear(d) + 6 - F.weekday(d)) / 7)
    return F.concat(F.date_format(d, "yyyy"), F.lpad(week.cast("string"), 2, "0"))


def diff_days(end, start) -> Column:
    """Whole days from ``start`` to ``end``."""
    return F.datediff(_col(end), _col(start))


def diff_calendar_months(end, start) -> Column:
    """Month boundaries crossed from ``start`` to ``end``: 31 March to 1 April is 1."""
    end, start = _col(end), _col(start)
    return (12 * (F.year(end) - F.year(start)) + F.month(end) - F.month(start)).cast("int")
