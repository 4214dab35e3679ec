"""The tree of all beginnings that conversations share.

A conversation is a path of turn ids. Paths are sorted over the cluster and cut
into chunks; a task lays each chunk out as a padded matrix of turn ids, one row a
path. The columns in which a row differs from the one before, accumulated from
the left, mark where nodes start, and each depth's nodes are summed from start to
start. A node that may reach into the next chunk is given out in parts, which are
added up at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.llm.digests import ordered_sha256
from clientele.runtime import shared_dir

# A matrix has at most this many turns, or a single row.
CHUNK_TURNS = 1 << 19

PARTS = ("key binary, parent_key binary, place long, depth long, conv_id long, parent_conv_id long, n_convs long, "
         "n_children long, n_leaves long, saved_tokens long, ends string")
COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]


class Chunk(NamedTuple):
    """Paths with two numbers a turn in a row, the bytes of each turn's text, and where each path begins."""
    convs: np.ndarray
    turns: np.ndarray
    sizes: np.ndarray
    firsts: np.ndarray


def _keys(turns: np.ndarray, depth: int) -> list[bytes]:
    """Names of the nodes on a path, from the root down to ``depth``."""
    state, names = hashlib.blake2b(digest_size=16), []
    for i in range(depth + 1):
        names.append(state.digest())
        state.update(turns[i:i + 1].tobytes())
    return names


def chunk_nodes(chunk: Chunk, before: np.ndarray | None) -> tuple[dict[str, list], np.ndarray]:
    """Nodes of the trie over a chunk's paths, and the last path.

    ``before`` is the path that precedes the chunk, or None. A node on the last
    path, or on one shared with ``before``, has a ``key``: it is a part whose
    counts are to be added to those of other chunks, and its ``ends`` lists
    conversations. Other nodes are whole, and have the digest of that list.
    """
    lengths = np.diff(chunk.firsts)
    n, depth = len(lengths), int(lengths.max())
    inside = np.arange(depth) < lengths[:, None]
    matrix = np.zeros((n, depth, 2), dtype=np.uint64)
    matrix[inside] = chunk.turns
    held = np.zeros((n, depth + 1), dtype=np.int64)
    held[:, 1:][inside] = chunk.sizes
    order = np.lexsort((chunk.convs, *matrix.reshape(n, -1).T[::-1]))
    convs, lengths, inside, matrix, held = (a[order] for a in (chunk.convs, lengths, inside, matrix, held))
    held = np.cumsum(held, axis=1)

    previous = np.zeros((1, depth, 2), dtype=np.uint64)
    if before is not None:
        previous[0, :len(before)] = before[:depth]
    changed = (matrix != np.concatenate([previous, matrix[:-1]])).any(axis=2)
    if before is None:
        changed[:1] = True
    changed = np.logical_or.accumulate(changed, axis=1)
    lengths_before = np.concatenate([[0 if before is None else len(before)], lengths[:-1]])
    shared = np.minimum((~changed).sum(axis=1), np.minimum(lengths, lengths_before))
    # A path that does not go on from the one before ends a leaf there; what it shares with it is saved.
    leaf_ends, saved = (shared < lengths_before).astype(np.int64), held[np.arange(n), shared]
    begins = np.concatenate([np.full((n, 1), False), changed & inside, np.full((n, 1), False)], axis=1)
    begins[0, 0] = before is None

    last = matrix[-1, :lengths[-1]]
    last_keys, first_keys = _keys(last, lengths[-1]), _keys(matrix[0], shared[0] if before is not None else -1)
    rows: dict[str, list] = {name: [] for name in (*(c.split()[0] for c in PARTS.split(", ")),) if name != "place"}
    above_starts = above_convs = above_keys = None
    for d in range(depth + 1):
        starts = np.flatnonzero(changed[:, d - 1]) if d else np.zeros(0, dtype=np.int64)
        if not len(starts) or starts[0]:
            starts = np.concatenate([[0], starts])
        stops = np.append(starts[1:], n)
        least = np.minimum.reduceat(convs, starts)
        fresh = begins[starts, d]  # not begun in an earlier chunk
        others = stops - starts - fresh
        ended = np.add.reduceat((lengths == d).astype(np.int64), starts)
        keys = np.full(len(starts), None, dtype=object)
        if d < len(first_keys):
            keys[0] = first_keys[d]
        if d < len(last_keys):
            keys[-1] = last_keys[d]
        real = np.flatnonzero(lengths[starts] >= d)
        up = np.searchsorted(above_starts, starts[real], "right") - 1 if d else None
        ends = [",".join(map(str, convs[a:a + k].tolist())) for a, k in zip(starts[real].tolist(), ended[real].tolist())]
        rows["ends"] += [e if k else hashlib.sha256(e.encode()).hexdigest() for e, k in zip(ends, keys[real])]
        rows["key"] += keys[real].tolist()
        rows["parent_key"] += above_keys[up].tolist() if d else [None] * len(real)
        rows["parent_conv_id"] += above_convs[up].tolist() if d else [None] * len(real)
        rows["depth"] += [d] * len(real)
        rows["conv_id"] += least[real].tolist()
        rows["n_convs"] += (stops - starts)[real].tolist()
        rows["n_children"] += np.add.reduceat(begins[:, d + 1].astype(np.int64), starts)[real].tolist()
        leaves = np.add.reduceat(leaf_ends, starts) - fresh * leaf_ends[starts]
        rows["n_leaves"] += (leaves + np.equal(keys, None))[real].tolist()
        gained = np.add.reduceat(saved, starts) - fresh * saved[starts] - others * held[starts, max(0, d - 1)]
        rows["saved_tokens"] += gained[real].tolist()
        above_starts, above_convs, above_keys = starts, least, keys
    return rows, last


def _chunks(batch: pa.RecordBatch) -> Iterator[Chunk]:
    """Runs of rows whose padded matrix has at most CHUNK_TURNS turns, or single rows."""
    paths = batch["path"].to_pylist()
    turns = np.frombuffer(b"".join(paths), dtype=">u8").astype(np.uint64).reshape(-1, 2)
    firsts = np.concatenate([[0], np.cumsum([len(p) // 16 for p in paths])]).astype(np.int64)
    convs, sizes, low = batch["conv_id"].to_numpy(), batch["sizes"].flatten().to_numpy(), 0
    while low < batch.num_rows:
        widest = np.maximum.accumulate(np.diff(firsts[low:]))
        high = low + max(1, int(np.searchsorted(widest * np.arange(1, len(widest) + 1), CHUNK_TURNS, "right")))
        a, b = firsts[low], firsts[high]
        yield Chunk(convs[low:high], turns[a:b], sizes[a:b], firsts[low:high + 1] - a)
        low = high


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``path`` (16 bytes a turn) and ``sizes`` (bytes of each text) of every conversation."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    name = F.md5(F.concat_ws(":", F.char_length(role), role, text))
    turn = F.struct("turn", name.alias("name"), F.octet_length(text).cast("long").alias("size"))
    paths = (turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), turn.alias("turn"))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
             .select("conv_id", F.unhex(F.array_join("turns.name", "")).alias("path"), F.col("turns.size").alias("sizes")))
    if conversations is None:
        return paths
    known = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct()
    return known.join(paths, "conv_id", "full").select(
        "conv_id", F.coalesce("path", F.lit(b"")).alias("path"), F.coalesce("sizes", F.array().cast("array<long>")).alias("sizes"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of conversations, from the empty one down.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. Turns are ordered by ``turn``, null first, ties by a hash of
    role and text; a null role or text counts as empty. Rows without a
    ``conv_id`` are left out. ``conversations`` may name further ``conv_id``
    values, which have no turns. Without any conversation there are no nodes.

    Returns ``conv_id`` (the smallest that begins so), ``depth`` (turns),
    ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (nodes without children, at or below), ``saved_tokens`` (bytes
    of text at or below that need no second processing if shared beginnings are
    processed once) and ``ends_sha256``, the digest of the comma-joined ids of
    the conversations that end here.
    """
    spark = turns.sparkSession
    shared_dir(spark)
    # Ranges are cut from a sample, so every step must read the same written rows.
    paths = (conversation_paths(turns, conversations)
             .repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "path", "conv_id")
             .sortWithinPartitions("path", "conv_id").withColumn("range", F.spark_partition_id()).checkpoint())
    # One path for each range: what precedes the next range.
    edges = sorted((r["range"], bytes(r["path"])) for r in paths.groupBy("range").agg(F.max("path").alias("path")).collect())
    preceding = spark.sparkContext.broadcast({after[0]: edge[1] for edge, after in zip(edges, edges[1:])})

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, place = None, 0
        for batch in batches:
            if not place and batch.num_rows:
                place = batch["range"][0].as_py() << 32
                edge = preceding.value.get(batch["range"][0].as_py())
                before = None if edge is None else np.frombuffer(edge, dtype=">u8").astype(np.uint64).reshape(-1, 2)
            for chunk in _chunks(batch):
                place += 1
                rows, before = chunk_nodes(chunk, before)
                rows["place"] = [place] * len(rows["depth"])
                yield pa.RecordBatch.from_pydict({c.split()[0]: pa.array(rows[c.split()[0]], kinds[c.split()[1]]) for c in PARTS.split(", ")})

    kinds = {"binary": pa.binary(), "long": pa.int64(), "string": pa.string()}
    found = paths.mapInArrow(nodes, PARTS).checkpoint()
    parts = found.where("key IS NOT NULL")
    ends = ordered_sha256(parts.where("ends != ''"), "key", ["place"], "ends", ",")
    joined = (parts.groupBy("key").agg(F.first("parent_key").alias("parent_key"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
                                       *(F.sum(c).alias(c) for c in COUNTS))
              .withColumn("n_leaves", F.col("n_leaves") + 1).join(ends, "key", "left").checkpoint())
    columns = ["conv_id", "depth", "parent_conv_id", *COUNTS, "ends_sha256"]
    whole = found.where("key IS NULL").withColumnRenamed("ends", "ends_sha256")
    joined = joined.withColumns({"parent_conv_id": F.lit(None).cast("long"), "ends_sha256": F.coalesce("sha256", F.sha2(F.lit(""), 256))})
    nodes_found = whole.select("parent_key", *columns).union(joined.select("parent_key", *columns))
    parents = joined.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent"))
    return (nodes_found.join(parents, "parent_key", "left")
            .withColumn("parent_conv_id", F.coalesce("parent", "parent_conv_id")).select(*columns))
