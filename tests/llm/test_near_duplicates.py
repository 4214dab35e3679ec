"""Groups of near duplicates against a comparison of all pairs of a small table."""

import random
import re
from collections import Counter

from clientele.llm import near_duplicates as module
from clientele.llm.near_duplicates import drop_near_duplicates, near_duplicates


def shingles(text, width):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def groups_by_hand(rows, width):
    sets, group = [shingles(t, width) for _, t in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and group[i] != group[j] and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {}
    for (doc, _), g in zip(rows, group):
        if doc is not None:
            smallest[g] = min(doc, smallest.get(g, doc))
    return [(doc, len(s), smallest.get(g)) for (doc, _), s, g in zip(rows, sets, group)]


def corpus():
    chance = random.Random(11)
    word = lambda: "".join(chance.choice("abcdeé") for _ in range(4))
    rows, n = [], 1000
    for size in (3, 12, 40, 150, 400):
        for _ in range(8):
            base = [word() for _ in range(size)]
            for _ in range(chance.choice([1, 2, 12])):  # edited copies, about the limit
                copy = [word() if chance.random() < chance.choice([0, 0.03, 0.06]) else w for w in base]
                rows.append((n, " ".join(copy) if chance.random() < 0.8 else "\n".join(copy).upper()))
                n -= 1
    return rows + [(5, None), (6, ""), (7, " \n"), (8, "one"), (9, "ONE"), (10, "one two"), (10, "one two"), (None, "one two"), (None, None),
                   (2000, "word " * 60000)]


def check(spark, rows, width):
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, group_key string")
    found = [(r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates(docs, width).collect()]
    assert Counter(found) == Counter(groups_by_hand(rows, width))


def test_equals_all_pairs(spark):
    check(spark, corpus(), 2)


def test_large_groups_are_dealt_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(module, "PART_TEXTS", 5)
    check(spark, corpus()[:120], 3)


def test_one_document_of_each_group_stays(spark):
    rows = corpus()
    left = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = {doc for doc, _, component in groups_by_hand(rows, 5) if doc == component and doc is not None}
    assert sorted(r.doc_id for r in left if r.doc_id is not None) == sorted(expected)
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
