"""Groups of documents whose 64-bit fingerprints differ in at most two bits.

A fingerprint holds the majority of every bit over the hashes of a text's
shingles. It is cut into segments of two bits, and the counts of set bits of all
segments place it in a grid. The Manhattan distance of two such places never
exceeds the number of differing bits, so only fingerprints that are close in the
grid are compared bit by bit.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientele.llm.words import slices
from clientele.operators.graphs import smallest_reachable
from clientele.runtime import shared_dir

SHINGLE_WORDS = 3
SEED = 42
MOST_BITS = 2
# The 32 segments form five blocks. Two differing bits touch at most two of them.
BLOCKS = (range(0, 6), range(6, 12), range(12, 18), range(18, 25), range(25, 32))
LOW_BITS = 0x5555555555555555
# Cells with more fingerprints are linked through one-bit neighbours instead.
MOST_IN_CELL = 256


def _shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()  # of bytes, these know A-Z and ASCII white space only
    if not words:
        return np.zeros(0, dtype=np.uint64)
    text, width = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    hashed = (xxhash.xxh64_intdigest(text[a:b], SEED) for a, b in zip(starts, ends[width - 1:].tolist()))
    return np.fromiter(hashed, np.uint64, len(words) - width + 1)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Bit i is set if it is set in over half of the hashes of the text's shingles, repeats included."""
    hashes, counts = _shingle_hashes((text or "").encode("utf-8"), shingle_words), np.zeros(64, dtype=np.int64)
    for low in range(0, len(hashes), 1 << 16):
        part = hashes[low:low + (1 << 16)].astype(">u8").view(np.uint8)
        bits = np.unpackbits(part).reshape(-1, 64)
        whole = len(bits) // 255 * 255  # as many rows as a byte can count
        counts += bits[:whole].reshape(-1, 255, 64).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
        counts += bits[whole:].sum(axis=0, dtype=np.uint8)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (its 64 bits as a signed number) of every document."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = np.array([fingerprint(t, shingle_words) for t in part["text"].to_pylist()], dtype=np.uint64)
                yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "fingerprint": pa.array(found.view(np.int64))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, "doc_id long, fingerprint long")


def _signed(bits: int) -> Column:
    return F.lit(bits - (1 << 64) if bits >> 63 else bits).cast("long")


def bit_counts(bits: Column) -> Column:
    """Each segment's count of set bits, written in unary in the segment's place: 00, 01 or 11.

    So the Manhattan distance of two places is the number of bits in which they differ.
    """
    next_bit = F.shiftrightunsigned(bits, 1)
    return (bits.bitwiseOR(next_bit).bitwiseAND(_signed(LOW_BITS))
            .bitwiseOR(F.shiftleft(bits.bitwiseAND(next_bit).bitwiseAND(_signed(LOW_BITS)), 1)))


def _cells(place: Column) -> Column:
    """The place seen without any two of the blocks: close fingerprints agree in at least one of these."""
    views = []
    for number, left_out in enumerate(itertools.combinations(BLOCKS, MOST_BITS)):
        mask = sum(3 << 2 * segment for block in BLOCKS if block not in left_out for segment in block)
        views.append(F.struct(F.lit(number).alias("view"), place.bitwiseAND(_signed(mask)).alias("counts")))
    return F.array(*views)


def close_pairs(prints: DataFrame) -> DataFrame:
    """(a, b): pairs that connect all distinct ``fingerprint`` values which a chain of close ones connects.

    Pairs from a cell are compared by grid distance, then bit by bit. In a
    crowded cell, fingerprints meet at their one-bit neighbours: two that share
    one differ in at most two bits, and no value has more than 65 such
    neighbours, so the work grows in proportion however dense the cell is.
    """
    placed = (prints.select("fingerprint").distinct().withColumn("place", bit_counts(F.col("fingerprint")))
              .withColumn("cell", F.explode(_cells(F.col("place")))))
    sizes = placed.groupBy("cell").agg(F.count("*").alias("size")).where("size > 1")
    shared = placed.join(sizes, "cell").checkpoint()
    roomy = shared.where(F.col("size") <= MOST_IN_CELL)
    distance = lambda column: F.bit_count(F.col(f"one.{column}").bitwiseXOR(F.col(f"two.{column}")))
    close = (roomy.alias("one").join(roomy.alias("two"), (F.col("one.cell") == F.col("two.cell"))
                                     & (F.col("one.fingerprint") < F.col("two.fingerprint"))
                                     & (distance("place") <= MOST_BITS) & (distance("fingerprint") <= MOST_BITS))
             .select(F.col("one.fingerprint").alias("a"), F.col("two.fingerprint").alias("b")))
    own = F.col("fingerprint")
    neighbours = F.array(own, *(own.bitwiseXOR(_signed(1 << i)) for i in range(64)))
    met = (shared.where(F.col("size") > MOST_IN_CELL).select("fingerprint").distinct()
           .select("fingerprint", F.explode(neighbours).alias("neighbour"))
           .groupBy("neighbour").agg(F.collect_list("fingerprint").alias("around")).where(F.size("around") > 1)
           .select(F.col("around")[0].alias("a"), F.explode("around").alias("b")).where("a != b"))
    return close.union(met).distinct()


def fingerprint_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Every document with its fingerprint and the group that close fingerprints connect it to.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Words are
    runs without white space, A-Z lower-cased; a text of fewer words than a
    shingle is one shingle. A null text, or one without words, has fingerprint
    zero, which is linked like any other.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16
    hexadecimal digits) and ``component_id``, the smallest ``doc_id`` of the
    group. A null ``doc_id`` is passed over in the minimum.
    """
    shared_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle_words).checkpoint()
    labels = smallest_reachable(close_pairs(prints)).withColumnsRenamed({"node": "fingerprint", "label": "component"})
    copies = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    named = copies.join(labels, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = named.join(smallest, "component").select("fingerprint", "component_id")
    return (prints.join(known, "fingerprint")
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                    F.coalesce("component_id", "doc_id").alias("component_id")))
