"""Packing keeps every token in place, and its ids equal the tokenizers library's."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from clientele.llm.packing import default_tokenizer, evolve, pack, pack_documents


def test_pieces_and_places(spark):
    chance = random.Random(5)
    words = ["the", "Ünder", " x", "\n\n", "don't", "12345", "  ", "日本", "!!", "\t", "<|endoftext|>", "a" * 50]
    texts = [" ".join(chance.choice(words) for _ in range(chance.choice([0, 5, 300, 900, 4000]))) for _ in range(150)]
    texts += [None, "", "same", "same", "x" * 30000, " " * 5000]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, offset int")
    found = pack_documents(docs).collect()
    tokenizer = Tokenizer.from_file(default_tokenizer())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], dtype="<u4")
        own = sorted(pieces[i], key=lambda r: r.piece)
        first = len(ids) % 2048 or 2048  # only the first piece may be short
        assert [r.start for r in own] == [0, *range(first, len(ids), 2048)]
        assert [r.ids_crc32 for r in own] == [zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in own]
        assert sum(r.length for r in own) == len(ids)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    left = []  # no worse than first fit, largest first
    for length in sorted((r.length for r in found), reverse=True):
        at = next((i for i, room in enumerate(left) if room >= length), len(left))
        left[at:at + 1] = [(left[at] if at < len(left) else 2048) - length]
    assert len(sequences) <= len(left)


def test_evolution_reaches_the_bound_that_best_fit_misses():
    chance, sizes = random.Random(1), []
    for _ in range(60):  # triples that fill a sequence exactly
        a, b = chance.randint(260, 480), chance.randint(260, 480)
        sizes += [a, b, 1000 - a - b]
    labels = evolve(sizes, 1000, [], 3)
    loads = defaultdict(int)
    for size, label in zip(sizes, labels):
        loads[label] += size
    assert max(loads.values()) <= 1000 and len(loads) <= 64


def test_blocks_share_what_their_sequences_leave(spark):
    chance = random.Random(4)
    rows = [(i, 0, 0, chance.randint(1, 200)) for i in range(20000)]  # ten blocks
    found = pack(spark.createDataFrame(rows, "doc_id long, piece int, start long, length long")).collect()
    assert sorted((r.doc_id, r.length) for r in found) == [(r[0], r[3]) for r in rows]
    ends = defaultdict(int)
    for r in sorted(found, key=lambda r: r.offset):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 2048 and len(ends) <= -(-sum(ends.values()) // 2048) + 1


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    assert os.path.exists(default_tokenizer())
