"""Address parts, and digests that tell rows apart."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A dotted name has at most this many parts; more makes every part NULL.
MAX_NAME_PARTS = 4


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def replace_literal(c, old: str, new: str) -> Column:
    """Replace every occurrence of ``old`` by ``new``."""
    return F.replace(_col(c), F.lit(old), F.lit(new))


def part_from_right(c, n: int, *, trim: bool = False, split_on_period: bool = True) -> Column:
    """The ``n``-th part of an address counted from the right, 1-based.

    Commas become periods and the text splits on periods, so a period
    inside a street name (``ST. JOHN``) also splits it. A part is NULL when
    it is missing or empty, or when there are more than four parts. Parts
    keep their spaces unless ``trim`` is set. ``split_on_period=False``
    splits on commas only.
    """
    text = _col(c)
    parts = (F.split(replace_literal(text, ",", "."), r"\.", -1) if split_on_period
             else F.split(text, ",", -1))
    part = F.try_element_at(parts, F.lit(-n))
    if trim:
        part = F.trim(part)
    return F.when(F.size(parts) <= MAX_NAME_PARTS, F.nullif(part, F.lit("")))


def row_digest(*columns: str) -> Column:
    """A 128-bit digest (hexadecimal) of the named columns, nested values included.

    Rows have equal digests when all values are equal, NULL to NULL. The
    values are written out with their names first: Spark's own row hashes
    skip NULLs, so they confuse rows that differ only in which field is NULL.
    """
    return F.md5(F.to_json(F.struct(*columns)))
