"""Tables that are replaced together under a place that their readers know.

Every run writes its tables into a version folder of its own. Readers find the
newest version in a catalogue, which gets its entry only after all tables are
written and checked. Until then, and if a run fails, they go on reading the
tables from before.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.sources import snapshots
from clientele.sources.sinks import write_table

CATALOGUE = "table_name STRING, location STRING, rows BIGINT"
Written = Mapping[str, DataFrame]


def publish_tables(spark: SparkSession, target: str, tables: Mapping[str, DataFrame | Callable[[Written], DataFrame]],
                   check: Callable[[Written], None] | None = None) -> DataFrame:
    """Write ``tables`` as the next version under ``target`` and return its catalogue.

    A table may be given as a function of those written before it, so that it
    reads their files instead of working them out again. ``check`` gets all
    written tables and raises to keep the version from being published.
    """
    version = f"{datetime.datetime.now(datetime.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    written, places = {}, {}
    for name, table in tables.items():
        rows = table(written) if callable(table) else table
        places[name] = write_table(rows, f"{target}/versions/{version}/{name}")
        written[name] = spark.read.schema(rows.schema).parquet(places[name])
    if check:
        check(written)
    entries = [(name, place, written[name].count()) for name, place in places.items()]
    spark.createDataFrame(entries, CATALOGUE).coalesce(1).write.parquet(snapshots.snapshot_path(f"{target}/catalogue", version))
    return published_tables(spark, target)


def published_tables(spark: SparkSession, target: str) -> DataFrame:
    """The newest complete version under ``target``: ``table_name``, ``location`` and ``rows`` of each table."""
    newest = snapshots.latest_before(spark, f"{target}/catalogue")
    return spark.read.schema(CATALOGUE).parquet(newest) if newest else spark.createDataFrame([], CATALOGUE)


def read_published(spark: SparkSession, target: str, name: str) -> DataFrame:
    """Table ``name`` of the newest complete version under ``target``."""
    found = published_tables(spark, target).where(F.col("table_name") == name).first()
    if found is None:
        raise ValueError(f"no table {name} is published under {target}")
    return spark.read.parquet(found["location"])


def check_keys(written: Written, keys: Mapping[str, list[str]], references: Mapping[tuple[str, str], list[str]]) -> None:
    """Raise if a table's key repeats, or if a (table, other) pair has rows whose columns are not in the other table.

    Keys repeat only if their short hashes do, so whole keys are counted only then.
    """
    for name, columns in keys.items():
        hashes, whole = (written[name].groupBy(*by).count().where("count > 1") for by in ([F.xxhash64(*columns)], columns))
        if not hashes.isEmpty() and not whole.isEmpty():
            raise ValueError(f"{name}: {', '.join(columns)} repeats")
    for (name, other), columns in references.items():
        if not written[name].select(*columns).join(written[other], columns, "left_anti").isEmpty():
            raise ValueError(f"{name}: some {', '.join(columns)} are not in {other}")
