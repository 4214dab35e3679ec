"""Fingerprints and their groups against definitions worked out by hand."""

import random
import re
from collections import Counter

import xxhash

from clientele.llm import fingerprints as module
from clientele.llm.fingerprints import close_pairs, fingerprint, fingerprint_groups


def fingerprint_by_hand(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def groups_by_hand(prints):
    """The smallest member that each fingerprint reaches, by comparing all pairs."""
    group = {p: p for p in prints}
    for a in group:
        for b in group:
            if (a ^ b).bit_count() <= 2 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {p: low if g == high else g for p, g in group.items()}
    return group


def corpus():
    chance = random.Random(3)
    word = lambda: "".join(chance.choice("abCdeÉ\x1c") for _ in range(3))
    rows = []
    for size in (2, 3, 30, 300, 700):
        for _ in range(6):
            base = [word() for _ in range(size)]
            for _ in range(4):
                rows.append(chance.choice([" ", "\n", "\v \f"]).join(word() if chance.random() < 0.004 else w for w in base))
    rows += [None, "", " \t", "one", "ONE", "one two", "one two", "x " * 200_000]
    return [(900 - i, text) for i, text in enumerate(rows)] + [(None, "one"), (None, None)]


def test_groups_equal_all_pairs(spark):
    rows = corpus()
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, fingerprint string")
    prints = [fingerprint_by_hand(text) for _, text in rows]
    group, smallest = groups_by_hand(prints), {}
    assert len(set(group.values())) < len(group)
    for (doc, _), p in zip(rows, prints):
        if doc is not None:
            smallest[group[p]] = min(doc, smallest.get(group[p], doc))
    expected = Counter((doc, f"{p:016x}", smallest[group[p]]) for (doc, _), p in zip(rows, prints))
    assert Counter(map(tuple, fingerprint_groups(docs).collect())) == expected


def test_dense_cells_lose_no_link(spark, monkeypatch):
    chance, prints = random.Random(8), set()
    for _ in range(12):
        at = chance.getrandbits(64)
        for _ in range(60):  # walks in steps of one to three bits
            for _ in range(chance.choice([1, 2, 2, 3])):
                at ^= 1 << chance.randrange(64)
            prints.add(at)
    expected = groups_by_hand(prints)
    signed = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in prints] * 2, "fingerprint long")
    for most in (256, 3, 1):
        monkeypatch.setattr(module, "MOST_IN_CELL", most)
        group = {p: p for p in prints}
        for a, b in close_pairs(signed).collect():
            a, b = a % (1 << 64), b % (1 << 64)
            assert (a ^ b).bit_count() <= 2
            low, high = sorted((group[a], group[b]))
            group = {p: low if g == high else g for p, g in group.items()}
        assert group == expected


def test_long_text_and_empty_table(spark):
    text = " ".join(str(i % 977) for i in range(70_000))
    assert fingerprint(text) == fingerprint_by_hand(text)
    assert fingerprint_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []
