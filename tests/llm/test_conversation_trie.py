"""The trie of conversations against one built node by node. All turns are made up for the tests."""

import hashlib
import random
from collections import Counter, defaultdict

from clientele.llm import conversation_trie as module
from clientele.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def trie_by_hand(paths):
    members = defaultdict(list)
    for conv, path in sorted(paths.items()):
        for d in range(len(path) + 1):
            members[path[:d]].append(conv)
    rows = []
    for node, convs in members.items():
        below = [m for m in members if m[:len(node)] == node]
        leaves = [m for m in below if not any(len(x) == len(m) + 1 and x[:len(m)] == m for x in below)]
        ends = ",".join(str(c) for c in convs if len(paths[c]) == len(node))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                     sum(len(m) == len(node) + 1 for m in below), len(leaves),
                     sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m), hashlib.sha256(ends.encode()).hexdigest()))
    return Counter(rows)


def check(spark, paths, extra=()):
    rows = [(c, None if i == 0 else i, role or None, text or None, "clash") for c, path in paths.items() for i, (role, text) in enumerate(path)]
    random.Random(1).shuffle(rows)
    known = spark.createDataFrame([(c,) for c in [*extra, *extra]], "conv_id long")
    found = conversation_trie(spark.createDataFrame([*rows, (None, 1, "user", "lost", "")], SCHEMA), known)
    assert Counter(map(tuple, found.collect())) == trie_by_hand(paths | {c: () for c in extra})


def conversations(chance, n):
    turn = lambda: (chance.choice(["user", "assistant", ""]), chance.choice(["", "a", "é", "long text", "b\n"]))
    paths = {}
    for c in chance.sample(range(10 * n), n):
        start = paths[chance.choice(list(paths))] if paths and chance.random() < 0.7 else ()
        paths[c] = start[:chance.randint(0, 9)] + tuple(turn() for _ in range(chance.choice([0, 0, 1, 2, 5])))
    paths = {c: p or (turn(),) for c, p in paths.items()}
    for c in range(10 * n, 11 * n):  # copies of one conversation
        paths[c] = (("user", "same"), ("assistant", "again"))
    return paths


def test_equals_trie_built_by_hand(spark, monkeypatch):
    paths = conversations(random.Random(6), 150)
    check(spark, paths, extra=[99991, 99992])
    monkeypatch.setattr(module, "CHUNK_TURNS", 20)  # most nodes reach over several chunks
    for seed in (7, 8):
        check(spark, conversations(random.Random(seed), 40))


def test_few_conversations(spark):
    check(spark, {5: tuple(("user", str(i)) for i in range(700)), 3: (("user", "0"),)})
    check(spark, {}, extra=[4, 2])
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).collect() == []
