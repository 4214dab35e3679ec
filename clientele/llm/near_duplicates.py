"""Groups of near-duplicate documents by MinHash samples and odd sketches.

Every text becomes the set of its distinct word shingles. MinHash samples of
the set are cut into bands; texts that share a band are candidates. The same
samples are folded into a parity bitmap (an odd sketch), whose XOR population
count estimates the similarity of two texts closely when it is high, and so
decides which candidates are compared on their full sets.

No pair of texts is written out. Each text goes to the most central member of
each of each of its bands' buckets, and a task links the texts around one centre. A
large neighbourhood is dealt over many tasks, each of which has the centre too.
What is linked to the centre is linked to each other; only the few texts that
are not meet the other tasks' texts in a second pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientele.llm.words import WHITE_SPACE, byte_table, mixed, slices, word_hashes
from clientele.operators.graphs import smallest_reachable
from clientele.runtime import shared_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 32
BAND_ROWS = 5
SKETCH_BITS = 512
# Six standard deviations of the sketch's estimate at a similarity of 0.8.
SKETCH_MARGIN = 0.24
PART_TEXTS = 1024
PART_SHINGLES = 2_000_000

WORD_TABLE = byte_table(WHITE_SPACE, lower=True)
_random = np.random.default_rng(7)
FACTORS = (_random.integers(1, 1 << 32, BANDS * BAND_ROWS, dtype=np.uint32) | 1)[:, None]
SHIFTS = _random.integers(0, 1 << 32, BANDS * BAND_ROWS, dtype=np.uint32)[:, None]


def row_key() -> Column:
    """Tells rows apart by ``doc_id`` and ``text``."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes.

    A text of fewer words is one shingle; a text without words has none.
    """
    hashes, firsts = word_hashes(texts, WORD_TABLE)
    sets = []
    for low, high in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        words = hashes[low:high]
        width = min(shingle_words, len(words))
        if not width:
            sets.append(words)
            continue
        shingles = words[:len(words) - width + 1]
        for i in range(1, width):
            shingles = mixed(shingles) + words[i:len(words) - width + 1 + i]
        sets.append(np.unique(mixed(shingles + np.uint64(width))))
    return sets


def _samples(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over the set."""
    values = mixed(shingles).astype(np.uint32)
    least = None
    for low in range(0, len(values), 4096):
        part = (values[low:low + 4096] * FACTORS + SHIFTS).min(axis=1)
        least = part if least is None else np.minimum(least, part)
    return least


def _sketches(samples: np.ndarray) -> np.ndarray:
    """Odd sketches: bit b is the parity of the samples that hash to b."""
    n, k = samples.shape
    places = mixed(samples.astype(np.uint64) + (np.arange(k, dtype=np.uint64) << np.uint64(32)))
    places = (places % np.uint64(SKETCH_BITS)).astype(np.int64) + np.arange(n)[:, None] * SKETCH_BITS
    counts = np.bincount(places.ravel(), minlength=n * SKETCH_BITS).reshape(n, SKETCH_BITS)
    return np.packbits((counts & 1).astype(np.uint8), axis=1)


def _signed(texts: pa.Array, shingle_words: int) -> dict[str, pa.Array]:
    sets = shingle_sets(texts, shingle_words)
    filled = np.array([len(s) > 0 for s in sets], dtype=bool)
    sizes = np.array([len(s) for s in sets], dtype=np.uint64)
    keys = mixed(np.array([mixed(s).sum(dtype=np.uint64) for s in sets], dtype=np.uint64) + sizes)
    samples = np.stack([_samples(s) for s in sets if len(s)]) if filled.any() else np.zeros((0, len(FACTORS)), np.uint32)
    rows = samples.reshape(len(samples), BANDS, BAND_ROWS).astype(np.uint64)
    bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
    for i in range(BAND_ROWS):
        bands = mixed(bands + np.uint64(1)) + rows[:, :, i]
    ends = np.concatenate([[0], np.cumsum(filled * BANDS)]).astype(np.int32)
    sketches, at = _sketches(samples), np.cumsum(filled) - 1
    return {
        "set_key": pa.array(keys.view(np.int64), mask=~filled),
        "n_shingles": pa.array(sizes.astype(np.int64)),
        "bands": pa.ListArray.from_arrays(pa.array(ends), pa.array(mixed(bands).ravel().view(np.int64))),
        "sketch": pa.array([sketches[at[i]].tobytes() if f else None for i, f in enumerate(filled.tolist())], pa.binary()),
    }


def signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, row_key, and the set's key, size, bands and odd sketch for every document."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": part["doc_id"], "row_key": part["row_key"]} | _signed(part["text"], shingle_words))

    return (docs.select(F.col("doc_id").cast("long"), row_key().alias("row_key"), "text")
            .mapInArrow(sign, "doc_id long, row_key long, set_key long, n_shingles long, "
                              "bands array<long>, sketch binary"))


def neighbourhoods(signed: DataFrame) -> DataFrame:
    """(centre, set_key): every set that shares a band with another, with its buckets' central sets.

    Central is the member whose own buckets are the largest: the original
    among its edited copies. Two sets that share a band share a centre.
    """
    members = signed.select("set_key", F.explode("bands").alias("band"))
    buckets = (members.groupBy("band")
               .agg(F.min("set_key").alias("low"), F.max("set_key").alias("high"), F.count("*").alias("size"))
               .where("low != high").select("band", "size"))
    shared = members.join(buckets, "band").distinct().checkpoint()
    scores = shared.groupBy("set_key").agg(F.sum("size").alias("score"))
    centres = (shared.join(scores, "set_key").groupBy("band")
               .agg(F.max(F.struct("score", "set_key")).getField("set_key").alias("centre")))
    return shared.join(centres, "band").select("centre", "set_key").distinct()


def _links(keys: list[int], sets: list[np.ndarray], sketches: np.ndarray, similarity: float,
           group: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all texts which a chain of similar pairs connects.

    ``group`` tells which texts are connected already, and is kept up to
    date. Only pairs of different groups are compared: first by odd sketch,
    then on the full sets.
    """
    sizes = np.array([len(s) for s in sets])
    shingles, ids = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    marked = np.zeros(len(shingles), dtype=bool)
    found = []
    # a sketch differs in this many bits when the similarity is below the estimate's lower bound
    samples = len(FACTORS)
    most = SKETCH_BITS / 2 * (1 - np.exp(-4 * samples * (1 - similarity + SKETCH_MARGIN) / SKETCH_BITS))
    for i in np.argsort(-sizes, kind="stable").tolist():
        apart = np.flatnonzero(group != group[i])
        ratio = np.minimum(sizes[apart], sizes[i]) / np.maximum(sizes[apart], sizes[i])
        apart = apart[ratio >= similarity - 1e-9]
        differing = np.bitwise_count(sketches[apart] ^ sketches[i]).sum(axis=1, dtype=np.int64)
        apart = apart[differing <= most]
        if not len(apart):
            continue
        own = ids[starts[i]:starts[i + 1]]
        marked[own] = True
        for low in range(0, len(apart), 256):
            part = apart[low:low + 256]
            both = np.array([np.count_nonzero(marked[ids[starts[j]:starts[j + 1]]]) for j in part.tolist()])
            union = sizes[part] + sizes[i] - both
            for j in part[100 * both >= round(100 * similarity) * union].tolist():
                if group[j] != group[i]:
                    group[group == group[j]] = group[i]
                    found.append((keys[i], keys[j]))
        marked[own] = False
    return found


def _parts() -> Column:
    """Over how many tasks a group of texts is dealt."""
    return F.greatest(F.ceil(F.count("*") / PART_TEXTS), F.ceil(F.sum("n_shingles") / PART_SHINGLES)).cast("int")


def similar_links(docs: DataFrame, signed: DataFrame, shingle_words: int, similarity: float) -> DataFrame:
    """(a, b): pairs of set keys that connect every group of similar sets, each confirmed on the full sets."""
    near = neighbourhoods(signed).checkpoint()
    # one text stands for all copies of its set
    chosen = (signed.join(near.select("set_key").distinct(), "set_key")
              .groupBy("set_key").agg(F.min(F.struct("row_key", "sketch")).alias("one"))
              .select("set_key", "one.*"))
    chosen = (chosen.join(docs.select(row_key().alias("row_key"), "text"), "row_key")
              .select("set_key", "sketch", "text"))
    sized = near.join(signed.groupBy("set_key").agg(F.first("n_shingles").alias("n_shingles")), "set_key")
    members = (sized.join(sized.groupBy("centre").agg(_parts().alias("parts")), "centre")
               .withColumn("part", F.pmod(F.xxhash64("set_key"), "parts").cast("int")))
    every_part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")

    def link(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        keys = table["set_key"].to_numpy()
        keys, kept = np.unique(keys, return_index=True)  # a repeated row comes twice
        table = table.take(pa.array(kept))
        sets = [s for chunk in table["text"].chunks for s in shingle_sets(chunk, shingle_words)]
        sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), dtype=np.uint64).reshape(len(keys), -1)
        group = np.where(table["joined"].to_numpy(), -1, np.arange(len(keys)))
        links = _links(keys.tolist(), sets, sketches, similarity, group)
        centre, parts = table["centre"][0].as_py(), table["parts"][0].as_py()
        if parts > 1 and table["other"][0].as_py() < 0:
            links += [(key, None) for key in keys[group != group[np.searchsorted(keys, centre)]].tolist()]
        return pa.table({"centre": pa.array([centre] * len(links), pa.int64()), "a": pa.array([x for x, _ in links], pa.int64()),
                         "b": pa.array([y for _, y in links], pa.int64())})

    def linked(dealt: DataFrame) -> DataFrame:
        """Links within each (centre, part, other); in the first pass also the texts apart from the centre, with a null."""
        return (dealt.join(chosen, "set_key").groupBy("centre", "part", "other")
                .applyInArrow(link, "centre long, a long, b long").checkpoint())

    centres = members.where("parts > 1 AND centre = set_key").select("centre", "parts", every_part, "set_key")
    first = linked(members.select("centre", "parts", "part", "set_key").union(centres)
                   .withColumns({"other": F.lit(-1), "joined": F.lit(False)}))
    apart = members.join(first.where("b IS NULL").select("centre", F.col("a").alias("set_key")), ["centre", "set_key"], "left_semi")
    apart = (apart.join(apart.groupBy("centre").agg(_parts().alias("others")), "centre")
             .withColumn("other", F.pmod(F.xxhash64("set_key"), "others").cast("int")))
    rest = members.join(apart.select("centre", "others").distinct(), "centre").join(
        apart.select("centre", "set_key", F.lit(False).alias("joined")), ["centre", "set_key"], "left")
    second = linked(rest.select("centre", "parts", "part", "set_key", F.explode(F.sequence(F.lit(0), F.col("others") - 1)).alias("other"),
                                F.coalesce("joined", F.lit(True)).alias("joined"))
                    .union(apart.select("centre", "parts", every_part, "set_key", "other", F.lit(False))))
    return first.where("b IS NOT NULL").union(second).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """Every document with the group of near duplicates it belongs to.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Words
    are runs without white space, A-Z lower-cased. Two documents are linked
    when their distinct shingles have a Jaccard similarity of at least
    ``similarity``; groups are what links connect. A link at exactly 0.8
    shares no band, and so is missed, with a probability of 3 in a million.

    Returns one row per row of ``docs``: ``doc_id``, ``row_key`` (a hash of
    id and text), ``n_shingles``,
    ``group_key`` (equal within a group; null without words) and
    ``component_id``, the smallest ``doc_id`` of the group. A null or empty
    text has no shingles and is its own group. Repeated rows share a group.
    A null ``doc_id`` is passed over in the minimum.
    """
    shared_dir(docs.sparkSession)
    signed = signatures(docs, shingle_words).checkpoint()
    links = similar_links(docs, signed.where("set_key IS NOT NULL"), shingle_words, similarity)
    labels = smallest_reachable(links).withColumnsRenamed({"node": "set_key", "label": "group"})
    grouped = (signed.select("doc_id", "row_key", "n_shingles", "set_key").join(labels, "set_key", "left")
               .select("doc_id", "row_key", "n_shingles", F.coalesce("group", "set_key").alias("group_key")))
    smallest = (grouped.where("group_key IS NOT NULL").groupBy("group_key")
                .agg(F.min("doc_id").alias("smallest"), F.count("*").alias("members")).where("members > 1"))
    return (grouped.join(smallest, "group_key", "left")
            .select("doc_id", "row_key", "n_shingles", "group_key", F.coalesce("smallest", "doc_id").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each group, that with the smallest ``doc_id``; of repeated rows one stays.

    Documents without words are kept.
    """
    groups = near_duplicates(docs, shingle_words, similarity)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).getField("row_key")
    kept = groups.groupBy(F.coalesce("group_key", "row_key")).agg(first.alias("_row_key")).select("_row_key")
    repeat = F.expr("row_number() OVER (PARTITION BY _row_key ORDER BY _row_key)")
    return (docs.withColumn("_row_key", row_key()).join(kept.distinct(), "_row_key")
            .withColumn("_repeat", repeat).where("_repeat = 1").select(*docs.columns))
