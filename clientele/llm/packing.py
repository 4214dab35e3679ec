"""Packing of tokenized documents into training sequences by a grouping genetic algorithm.

A packing is a grouping of documents into sequences. Crossover takes whole
well-filled sequences of one parent into the other, drops the sequences that
hold the same documents, and best-fits the displaced documents again. Blocks of
documents evolve on several islands at once; after each round an island's best
packing migrates to the next island of its block.
"""

from __future__ import annotations

import json
import os
import random
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.llm.words import slices
from clientele.runtime import shared_dir

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
BLOCK_DOCUMENTS = 2048
ISLANDS = 2
ROUNDS = 2
POPULATION = 4
GENERATIONS = 12
WELL_FILLED = 0.995

# A contraction, letters, digits, other signs (each with the space before), or white space.
TOKEN_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _byte_of_sign() -> dict[str, int]:
    """The byte that each sign of a byte-level vocabulary stands for: printable ones for themselves, others from 256 up."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def load_encoding(vocabulary: str) -> tiktoken.Encoding:
    """The byte-level BPE in a tokenizer's JSON text, with its special tokens."""
    model, signs = json.loads(vocabulary), _byte_of_sign()
    split = model["pre_tokenizer"] or {}
    if split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True) or model.get("normalizer"):
        raise ValueError("the tokenizer must split texts by the byte-level pattern alone")
    special = {t["content"]: t["id"] for t in model.get("added_tokens", []) if t["special"]}
    ranks = {bytes(signs[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("documents", pat_str=TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def token_pieces(docs: DataFrame, tokenizer_path: str, most_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every document's tokens, closed by id 0, as pieces of at most ``most_tokens``: all are full but the first.

    ``tokenizer_path`` names a byte-level BPE in the JSON format of the
    tokenizers library; only the driver reads it. A special token of the file
    that stands in a text gets its own id. Returns ``doc_id``,
    ``piece``, ``start``, ``length`` and ``ids_crc32`` (of the ids as
    little-endian 32-bit numbers).
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(vocabulary.value)
        for batch in batches:
            for part in slices(batch):
                rows = []
                for doc, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                    ids = np.append(encoding.encode_to_numpy(text or "", allowed_special="all"), END_OF_DOCUMENT).astype("<u4")
                    ends = range((len(ids) - 1) % most_tokens + 1, len(ids) + 1, most_tokens)
                    for piece, end in enumerate(ends):
                        own = ids[max(0, end - most_tokens):end]
                        rows.append((doc, piece, end - len(own), len(own), zlib.crc32(own.tobytes())))
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


class Packing:
    """Sequences of one block: the documents in each and the room left; rooms are indexed for best fit."""

    def __init__(self, sizes: list[int], room: int):
        self.sizes, self.room = sizes, room
        self.members: list[list[int]] = []
        self.left: list[int] = []
        self.by_left: list[list[int]] = [[] for _ in range(room + 1)]
        self.open = 0  # bit i is set when some sequence has i tokens of room

    def add(self, members: list[int], left: int) -> None:
        self._file(len(self.members), left)
        self.members.append(members)
        self.left.append(left)

    def _file(self, sequence: int, left: int) -> None:
        self.by_left[left].append(sequence)
        self.open |= 1 << left

    def fit(self, documents: list[int]) -> None:
        """Puts documents, largest first, where the least room stays; opens a sequence when none has room."""
        for d in sorted(documents, key=self.sizes.__getitem__, reverse=True):
            size = self.sizes[d]
            fitting = self.open >> size
            if not fitting:
                self.add([d], self.room - size)
                continue
            left = size + (fitting & -fitting).bit_length() - 1
            sequence = self.by_left[left].pop()
            if not self.by_left[left]:
                self.open ^= 1 << left
            self.members[sequence].append(d)
            self.left[sequence] = left - size
            self._file(sequence, left - size)

    def score(self) -> tuple[int, float]:
        """Fewer sequences first; among equals, room gathered in few sequences."""
        return -len(self.members), sum(x * x for x in self.left)

    def labels(self) -> list[int]:
        found = [0] * len(self.sizes)
        for i, members in enumerate(self.members):
            for d in members:
                found[d] = i
        return found


def _packed(sizes: list[int], room: int, labels: list[int]) -> Packing:
    groups: dict[int, list[int]] = {}
    for d, label in enumerate(labels):
        groups.setdefault(label, []).append(d)
    packing = Packing(sizes, room)
    for members in groups.values():
        packing.add(members, room - sum(sizes[d] for d in members))
    return packing


def cross(one: Packing, other: Packing, chance: random.Random) -> Packing:
    """``one`` with about half of the well-filled sequences of ``other``; displaced documents are fitted again."""
    limit = (1 - WELL_FILLED) * other.room
    taken = [i for i, left in enumerate(other.left) if left <= limit and chance.random() < 0.5]
    child = Packing(one.sizes, one.room)
    placed: set[int] = set()
    for i in taken:
        child.add(list(other.members[i]), other.left[i])
        placed.update(other.members[i])
    displaced = []
    for members, left in zip(one.members, one.left):
        # a sequence that shares a document, or that wastes room, is dissolved
        if placed.isdisjoint(members) and (left <= limit or chance.random() < 0.3):
            child.add(list(members), left)
        else:
            displaced += [d for d in members if d not in placed]
    child.fit(displaced)
    return child


def evolve(sizes: list[int], room: int, migrants: list[list[int]], seed: int) -> list[int]:
    """The best grouping found: a sequence number for each document."""
    chance, least = random.Random(seed), -(-sum(sizes) // room)
    first = Packing(sizes, room)
    first.fit(list(range(len(sizes))))
    people = [first, *(_packed(sizes, room, m) for m in migrants)]
    while len(people) < POPULATION and len(people[0].members) > least:
        kept = [i for i, left in enumerate(first.left) if left == 0 and chance.random() < 0.5]
        varied = Packing(sizes, room)
        for i in kept:
            varied.add(list(first.members[i]), 0)
        inside = {d for i in kept for d in first.members[i]}
        rest = [d for d in range(len(sizes)) if d not in inside]
        chance.shuffle(rest)
        varied.fit(rest[:len(rest) // 2])
        varied.fit(rest[len(rest) // 2:])
        people.append(varied)
    people.sort(key=Packing.score, reverse=True)
    for _ in range(GENERATIONS):
        if len(people[0].members) <= least:
            break
        one, other = chance.sample(people, 2)
        people.append(cross(one, other, chance))
        people.sort(key=Packing.score, reverse=True)
        people.pop()
    return people[0].labels()


def _evolver(room: int, turn: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = [evolve(sizes, room, [m for m in migrants if m], hash((block, island, turn))) for block, island, sizes, migrants in zip(
                *(batch[c].to_pylist() for c in ("block", "island", "sizes", "migrants")))]
            yield pa.RecordBatch.from_arrays([batch["block"], batch["island"], batch["sizes"], pa.array(best, pa.list_(pa.int32()))],
                                             ["block", "island", "sizes", "best"])

    return run


def _pack_blocks(pieces: DataFrame, n_blocks: int, room: int, turn: int) -> DataFrame:
    """``pieces`` with ``sequence_id``, ``offset`` and the tokens ``used`` in the sequence; no sequence mixes blocks."""
    blocks = (pieces.groupBy(F.pmod(F.xxhash64("_row", F.lit(turn)), F.lit(n_blocks)).alias("block"))
              .agg(F.collect_list(F.struct(*pieces.columns)).alias("items")).checkpoint())
    islands = blocks.select("block", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
                            F.col("items.length").cast("array<int>").alias("sizes"))
    kind = "block long, island int, sizes array<int>, migrants array<array<int>>"
    state = islands.withColumn("migrants", F.lit(None).cast("array<array<int>>"))
    for round_ in range(ROUNDS):
        dealt = state.select("block", "island", "sizes", F.coalesce("migrants", F.array().cast("array<array<int>>")).alias("migrants"))
        best = (dealt.repartition(n_blocks * ISLANDS, "block", "island")
                .mapInArrow(_evolver(room, round_), kind.replace("migrants array<array<int>>", "best array<int>")).checkpoint())
        moved = best.select("block", F.pmod(F.col("island") + 1, F.lit(ISLANDS)).alias("island"), F.col("best").alias("migrant"))
        state = best.join(moved, ["block", "island"]).select("block", "island", "sizes", F.array("best", "migrant").alias("migrants"))
    chosen = best.groupBy("block").agg(F.min_by("best", F.array_max("best")).alias("best"))
    placed = (blocks.join(chosen, "block")
              .select("block", F.explode(F.arrays_zip("items", "best")).alias("one"))
              .select("one.items.*", (F.lit(turn) * (1 << 50) + F.col("block") * (1 << 20) + F.col("one.best")).alias("sequence_id")))
    before = F.expr("sum(length) OVER (PARTITION BY sequence_id ORDER BY doc_id, piece, start "
                    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)")
    return placed.withColumns({"offset": F.coalesce(before, F.lit(0)),
                               "used": F.expr("sum(length) OVER (PARTITION BY sequence_id)")}).checkpoint()


def pack(pieces: DataFrame, room: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: their place in sequences of at most ``room`` tokens.

    ``pieces`` has a ``length`` from 1 to ``room``; all other columns pass.
    Pieces are dealt at random into blocks of about 2,048, each packed on its
    own. What lies in sequences that are not well filled is dealt and packed
    again, until one block holds it all or a turn saves less than one
    sequence a block. Offsets are gapless. Full pieces are sequences by
    themselves. An empty table stays empty.
    """
    shared_dir(pieces.sparkSession)
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    numbered = pieces.select(*columns).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    done = numbered.where(F.col("length") >= room).select(
        *columns, (-F.col("_row") - 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    loose, first = F.col("used") < WELL_FILLED * room, F.col("offset") == 0
    waiting = numbered.where(F.col("length") < room)
    n_pieces, n_waiting, turn = waiting.count(), None, 0
    while True:
        n_blocks = max(1, -(-n_pieces // BLOCK_DOCUMENTS))
        packed = _pack_blocks(waiting.select(*columns, "_row"), n_blocks, room, turn)
        n_packed, n_loose, n_pieces = packed.agg(F.count_if(first), F.count_if(first & loose), F.count_if(loose)).first()
        saved = n_blocks if n_waiting is None else n_waiting - n_packed
        if saved <= 0:
            return done.unionByName(waiting.select(*done.columns))
        if n_blocks == 1 or n_loose < 2 or saved < n_blocks:
            return done.unionByName(packed.select(*done.columns))
        done = done.unionByName(packed.where(~loose).select(*done.columns))
        waiting, n_waiting, turn = packed.where(loose), n_loose, turn + 1


def default_tokenizer() -> str:
    """The byte-level BPE in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, room: int = SEQUENCE_TOKENS) -> DataFrame:
    """All documents in as few sequences of at most ``room`` tokens as the search finds.

    ``docs`` has ``doc_id`` and ``text``; others are ignored. A null or empty
    text is the closing id alone. Only documents longer than ``room`` are
    cut. Returns one row per piece: see ``token_pieces`` and ``pack``.
    """
    return pack(token_pieces(docs, tokenizer_path or default_tokenizer(), room), room)
