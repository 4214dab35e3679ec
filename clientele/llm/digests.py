"""SHA-256 over texts that are too many to gather in one place."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def ordered_sha256(parts: DataFrame, key: str, order: list[str], text: str, separator: str) -> DataFrame:
    """``key`` and ``sha256``: the lower-case digest of a key's texts in ``order``, joined by ``separator``.

    A digest can only be made from front to back, so one task reads a key's
    texts, but it holds one batch of them at a time. Keys and texts are not null.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, between = None, None, separator.encode("utf-8")
        for batch in batches:
            done = []
            for one, part in zip(batch[key].to_pylist(), batch[text].to_pylist()):
                if state is None or one != current:
                    if state is not None:
                        done.append((current, state.hexdigest()))
                    current, state = one, hashlib.sha256()
                else:
                    state.update(between)
                state.update(part.encode("utf-8"))
            yield made(done)
        if state is not None:
            yield made([(current, state.hexdigest())])

    kind = parts.schema[key].dataType.simpleString()
    arrow = {"bigint": pa.int64(), "binary": pa.binary(), "string": pa.string()}[kind]

    def made(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({key: pa.array([r[0] for r in rows], arrow), "sha256": pa.array([r[1] for r in rows], pa.string())})

    return (parts.select(key, *order, text).repartition(key).sortWithinPartitions(key, *order)
            .mapInArrow(digest, f"{key} {kind}, sha256 string"))
