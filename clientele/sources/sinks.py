"""Writers that never destroy their own input.

Parquet tables cannot be updated in place, so every cleaning or loading
job writes a new table. Overwriting a path that the plan still reads
would delete the input halfway through the job; ``write_table`` refuses it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _qualified(spark: SparkSession, path: str, encoded: bool = False) -> str:
    """The full address of ``path``: with scheme, from the root, without ``..``; ``encoded`` paths are URIs."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(path) if encoded else path)
    p = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p)
    return jvm.org.apache.hadoop.fs.Path(p.toUri().normalize()).toString().rstrip("/")


def refuse_overlap(df: DataFrame, target: str) -> None:
    """Raise if ``target`` contains, or lies inside, any folder or file ``df`` reads."""
    t = _qualified(df.sparkSession, target)
    files = df.inputFiles()
    # Only folders need the file system; a target that is itself an input file is compared by name.
    for folder, example in {f.rpartition("/")[0]: f for f in files}.items():
        src, file = (_qualified(df.sparkSession, x, encoded=True) for x in (folder, example))
        if f"{src}/".startswith(f"{t}/") or f"{t}/".startswith(f"{src}/") or t == file:
            raise ValueError(f"target {target} overlaps input {example}")


def write_table(df: DataFrame, target: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> str:
    """Write ``df`` as Parquet at ``target`` after checking it is not an input."""
    refuse_overlap(df, target)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def _clustered(df: DataFrame, column: str) -> DataFrame:
    """Shuffle rows so that each task holds few ``column`` values.

    A rebalance on ``column`` sends each value to one task, so a task
    writes one file per value it holds instead of every task writing a
    file into every folder; adaptive execution then splits a value that
    holds a large share of the rows into several tasks of the advisory
    size and merges small ones, with no sampling pass over the input.
    """
    return df.hint("rebalance", column)


def write_partitioned(df: DataFrame, target: str, column: str = "shard") -> str:
    """Write ``df`` as Parquet partitioned by ``column`` (see ``_clustered``)."""
    refuse_overlap(df, target)
    (_clustered(df, column)
       .write.mode("errorifexists").partitionBy(column).parquet(target))
    return target


def overwrite_partitions(df: DataFrame, target: str, column: str = "shard") -> str:
    """Replace exactly the ``column`` partitions present in ``df``.

    Dynamic partition overwrite stages the new files and swaps the touched
    partitions in at job commit, so other partitions keep their files and
    a rerun of the same data leaves the same table.
    """
    refuse_overlap(df, target)
    (_clustered(df, column)
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(column).parquet(target))
    return target
