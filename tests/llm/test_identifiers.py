"""Personal data against plain Python patterns. All addresses, numbers and keys are made up for the test."""

import random
import re

from clientele.llm.identifiers import find_identifiers, mask_identifiers

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def by_hand(text):
    found = [(m.start(), rank, m.end(), kind) for rank, (kind, p) in enumerate(PATTERNS.items())
             for m in re.finditer(p, text or "") if valid(kind, m[0])]
    return sorted(found)


def test_base_entities_equal_plain_patterns(spark):
    chance = random.Random(8)
    parts = ["a@b.c", "_x@d-e.fg", "4111 1111 1111 1111", "4111111111111111", "5500-0000-0000-0004", "10.0.0.255", "1.2.3.400",
             "+1 (499) 555-6503", "+49", ".", "..", "@", "é", "日本", "1", "23", " ", " ", " ", "-", "\n", "word", "😀", "%", "+"]
    texts = ["".join(chance.choice(parts) for _ in range(chance.choice([1, 4, 12, 60, 700]))) for _ in range(300)]
    texts += [None, "", "7" * 50000, "x" * 50000, "1.2 a@b.c " * 3000, "5 " * 20000 + "@" * 500]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    for r in find_identifiers(docs).collect():
        assert [tuple(s) for s in r.base] == by_hand(texts[r.doc_id]), texts[r.doc_id][:300]
        assert set(map(tuple, r.base)) <= set(map(tuple, r.spans))


def test_contexts_reveal_unseen_identifiers(spark):
    chance = random.Random(3)
    keys = ["".join(chance.choice("0123456789abcdef") for _ in range(40)) for _ in range(20)]
    texts = [f'été {i} of the token = "{k}" and more text' for i, k in enumerate(keys)]
    texts += ['so the token = "hunter2-blue" is old', "the number 1234567-b is no secret", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.spans] for r in find_identifiers(docs).collect()}
    assert found[20] == [("key", "hunter2-blue")] and found[3] == [("key", keys[3])]
    assert found[21] == [] and found[22] == []
    masked = {r.doc_id: r.text for r in mask_identifiers(docs).collect()}
    assert masked[20] == 'so the token = "[private]" is old' and masked[21] == texts[21] and masked[22] is None
    assert find_identifiers(docs.limit(0)).collect() == []


def test_a_single_key_needs_no_context(spark):
    key, holed = "9f86d081884c7d659a2feaa0c55ad015", "ab4111111111111111cdef0123456789abcdef"  # the second has a card number inside
    texts = [f"the only key {key} here", f"another one {holed} there", "a number 1234567-b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.spans] for r in find_identifiers(docs).collect()}
    assert found == {0: [("key", key)], 1: [("key", holed), ("card", "4111111111111111")], 2: []}
    assert {r.doc_id: r.text for r in mask_identifiers(docs).collect()} == {
        0: "the only key [private] here", 1: "another one [private] there", 2: texts[2]}


def test_very_many_entities_in_one_text(spark):
    text = " ".join(f"u{i}@a.example" for i in range(10_000))  # made-up addresses
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert len(find_identifiers(docs).first()["spans"]) == 10_000
    assert mask_identifiers(docs).first()["text"] == " ".join(["[private]"] * 10_000)
