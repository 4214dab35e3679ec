"""Readers for the raw tables and the shard filters of the session table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir``: ``name.parquet`` or ``name/``."""
    single = f"{data_dir.rstrip('/')}/{name}.parquet"
    if "://" in data_dir or os.path.exists(single):
        return single
    return f"{data_dir.rstrip('/')}/{name}"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: str | None = None) -> DataFrame:
    """Read one raw table with its declared schema.

    ``schema`` may narrow the read to the fields a job needs; Parquet then
    skips the other columns and nested fields entirely.
    """
    return spark.read.schema(schema or SCHEMAS[name]).parquet(table_path(data_dir, name))


def shard_prefix(prefix: str, column: str = "shard") -> Column:
    """Shards whose name starts with ``prefix``, such as every day of ``201707``.

    On a shard-partitioned table this prunes partitions; on a single file
    it becomes a pushed-down string filter.
    """
    return F.col(column).startswith(prefix)


def shard_range(first: str, last: str, column: str = "shard") -> Column:
    """Shards from ``first`` to ``last`` inclusive, compared as text."""
    return F.col(column).between(F.lit(first), F.lit(last))
