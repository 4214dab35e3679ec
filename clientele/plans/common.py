"""Helpers shared by the job modules."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from clientele.sources import read_table

log = logging.getLogger("clientele")

# DuckDB expressions for the two text date layouts, matching the Spark parsers:
# one- or two-digit day and month with a two-digit year, and yyyyMMdd.
DOTTED_DATE_SQL = ("CASE WHEN regexp_full_match({0}, '[0-9]{{1,2}}[.][0-9]{{1,2}}[.][0-9]{{2}}') "
                   "THEN try_strptime({0}, '%d.%m.%y')::DATE END")
COMPACT_DATE_SQL = "strptime({0}, '%Y%m%d')::DATE"


def dotted_date_sql(column: str) -> str:
    return DOTTED_DATE_SQL.format(column)


def compact_date_sql(column: str) -> str:
    return COMPACT_DATE_SQL.format(column)


def load(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]
