"""Cutting and masking spans of a text with column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def replace_spans(text: Column, spans: Column, filler: str = "") -> Column:
    """``text`` without the characters in ``spans``, each replaced by ``filler``.

    ``spans`` is an ordered array of non-overlapping structs that begin with
    ``start`` and ``end`` (code points from 0, end exclusive). A null or
    empty array leaves the text as it is.
    """
    ends = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["end"].cast("int")))
    starts = F.concat(F.transform(spans, lambda s: s["start"].cast("int")), F.array(F.char_length(text)))
    kept = F.zip_with(ends, starts, lambda end, start: F.substring(text, end + 1, start - end))
    return F.when(F.size(spans) > 0, F.array_join(kept, filler)) \
        .otherwise(text)
