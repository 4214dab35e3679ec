"""Declared schemas, table readers and safe table writers."""

from clientele.sources.schemas import SCHEMAS
from clientele.sources.sinks import (
    overwrite_partitions,
    refuse_overlap,
    write_partitioned,
    write_table,
)
from clientele.sources.tables import read_table, shard_prefix, shard_range

__all__ = [
    "SCHEMAS", "read_table", "shard_prefix", "shard_range", "write_table",
    "write_partitioned", "overwrite_partitions", "refuse_overlap",
]
