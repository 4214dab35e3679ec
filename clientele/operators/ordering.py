"""Numbering rows within groups without sending a whole group to one task.

A plain ``row_number()`` window needs every row of a group in one task, so
a group that holds a large share of the table becomes one long task (and
one large sort). Here the rows are range-partitioned on the group key
followed by the sort key, which cuts a large group into several
contiguous slices held by different tasks. Each task numbers its slice,
the slice sizes (one small row per task and group) give each slice its
starting offset, and the offset is added back. The numbered slices are
checkpointed once so that every later step sees the same cut. Every step
is a shuffle, sort or join that Spark spreads over the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientele.runtime import shared_dir


def number_in_group(df: DataFrame, keys: list[str], order: list[str | Column],
                    name: str = "ordinal", slices: int | None = None) -> DataFrame:
    """Add ``name``: 1, 2, ... within each ``keys`` group in ``order``.

    ``order`` must be a total order within a group (end it with a unique
    column), and the key columns must be non-NULL. ``slices`` is the number
    of range partitions, by default the session's shuffle partitions.
    """
    shared_dir(df.sparkSession)
    slices = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The range bounds are sampled when the shuffle runs and the slice id is
    # the task's index, so a second run of the same plan may cut the slices
    # elsewhere. The numbered slices are therefore checkpointed once (a
    # reliable copy in the shared checkpoint folder); the offsets and the
    # final join both read that copy and always agree on a row's slice.
    local = (df.repartitionByRange(slices, *keys, *order)
             .withColumn("_slice", F.spark_partition_id())
             .withColumn("_local",
                         F.row_number().over(Window.partitionBy("_slice", *keys).orderBy(*order)))
             .checkpoint())
    sizes = local.groupBy("_slice", *keys).agg(F.max("_local").alias("_size"))
    earlier = (Window.partitionBy(*keys).orderBy("_slice")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_slice", *keys,
                           F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    return (local.join(offsets, ["_slice", *keys])
            .withColumn(name, (F.col("_local") + F.col("_offset")).cast("int"))
            .select(*df.columns, name))


def with_previous(df: DataFrame, keys: list[str], order: list[str | Column],
                  carried: list[str], prefix: str = "previous_",
                  slices: int | None = None) -> DataFrame:
    """Add the previous row's ``carried`` columns within each ``keys`` group.

    The first row of a group gets NULLs. Rows are numbered with
    ``number_in_group`` and each row is joined to the row numbered one
    less, so the join key is unique per row and a large group spreads over
    many tasks. Adds ``ordinal`` as well.
    """
    numbered = number_in_group(df, keys, order, "ordinal", slices)
    previous = numbered.select(*keys, (F.col("ordinal") + 1).alias("ordinal"),
                               *[F.col(c).alias(prefix + c) for c in carried])
    return numbered.join(previous, [*keys, "ordinal"], "left").select(
        *df.columns, "ordinal", *[prefix + c for c in carried])
