"""Batch-by-batch table versions for upserts on plain Parquet.

Parquet files cannot be updated in place, so a merged table is kept as one
snapshot folder per applied batch, ``<table>/batch=<id>``, each holding
the whole table after that batch. A snapshot counts only once its
``_SUCCESS`` marker exists, so a stopped write is invisible and is simply
redone. Batch ids must sort in arrival order.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

PREFIX = "batch="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a completed Spark write left its ``_SUCCESS`` marker at ``path``."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p.suffix("/_SUCCESS")))


def committed_batches(spark: SparkSession, table_dir: str) -> list[str]:
    """Ids of the committed snapshots under ``table_dir``, in order."""
    fs, p = _fs(spark, table_dir)
    if not fs.exists(p):
        return []
    ids = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(PREFIX) \
                and is_committed(spark, f"{table_dir}/{name}"):
            ids.append(name[len(PREFIX):])
    return sorted(ids)


def refuse_late(spark: SparkSession, table_dir: str, batch_id: str) -> None:
    """Raise if a newer batch is committed: readers take the newest snapshot, so a late one would be lost."""
    newer = [b for b in committed_batches(spark, table_dir) if b > batch_id]
    if newer:
        raise ValueError(f"batch {batch_id} comes after batch {newer[-1]}; give it an id that sorts behind it")


def snapshot_path(table_dir: str, batch_id: str) -> str:
    return f"{table_dir}/{PREFIX}{batch_id}"


def latest_before(spark: SparkSession, table_dir: str, batch_id: str | None = None) -> str | None:
    """Path of the newest committed snapshot older than ``batch_id`` (or of all)."""
    ids = [b for b in committed_batches(spark, table_dir) if batch_id is None or b < batch_id]
    return snapshot_path(table_dir, ids[-1]) if ids else None


def partition_folders(spark: SparkSession, path: str, column: str) -> dict[str, str]:
    """``value -> folder`` of the ``column=value`` folders directly under ``path``."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return {}
    prefix = f"{column}="
    return {status.getPath().getName()[len(prefix):]: f"{path}/{status.getPath().getName()}"
            for status in fs.listStatus(p)
            if status.isDirectory() and status.getPath().getName().startswith(prefix)}
