"""Benchmark passages against a search of every window at every place."""

import random
import re

import pytest

from clientele.llm import benchmark_passages
from clientele.llm.benchmark_passages import find_benchmark_passages

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def by_hand(text, items, width):
    words = list(WORD.finditer(lower(text)))
    plain, hit, found = [w[0] for w in words], set(), set()
    for name, phrase in items:
        own = WORD.findall(lower(phrase))
        size = min(width, len(own))
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if size else set()
        for i in range(len(plain)):
            if tuple(plain[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(name))
    spans = []
    for i in sorted(hit):
        if i - 1 in hit:
            spans[-1][1] = words[i].end()
        else:
            spans.append([words[i].start(), words[i].end()])
    return len(plain), len(hit), sorted(found), [tuple(s) for s in spans]


@pytest.fixture(scope="module")
def rows():
    chance = random.Random(4)
    vocabulary = ["the", "of", "Éa", "ning", "x9", "ü", "THE", "ond", "ra", "zu"]
    some = lambda n: " ".join(chance.choice(vocabulary) + chance.choice(["", "", ",", ".\n"]) for _ in range(n))
    items = [(i, some(chance.choice([2, 5, 6, 9, 14]))) for i in range(12)] + [(99, None), (98, "..."), (97, "")]
    texts = [some(chance.choice([0, 1, 4, 30, 200])) for _ in range(60)]
    texts += [some(5) + " " + items[i][1].upper() + " " + some(9) for i in range(12)]
    texts += [None, "", "é", items[3][1], items[3][1], some(5000)]
    return items, texts


@pytest.mark.parametrize("block_bytes", [1 << 20, 40])
def test_equals_search_by_hand(spark, rows, monkeypatch, block_bytes):
    items, texts = rows
    monkeypatch.setattr(benchmark_passages, "BLOCK_BYTES", block_bytes)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, items string")
    phrases = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in find_benchmark_passages(docs, phrases, 6).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        r = found[i]
        assert (r.n_words, r.n_hit, r["items"], [tuple(s) for s in r.spans]) == by_hand(text, items, 6), i


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    phrases = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_passages(docs, phrases).collect() == []
    one = spark.createDataFrame([(1, "a b")], docs.schema)
    assert [(r.n_words, r.n_hit, r["items"]) for r in find_benchmark_passages(one, phrases).collect()] == [(2, 0, [])]
