"""Structured Streaming jobs over daily session shards.

Shards land as Parquet files in a folder partitioned by ``shard``; the
streams read them with the declared session schema and keep their
progress and state in a checkpoint folder, so a stopped job restarts where
it left off without counting a shard twice.
"""
