"""Quality counts against plain Python, and rejection of documents made of boilerplate."""

import random
import re

from clientele.llm.line_frequency import judge_quality

WORD = re.compile("[^\x20\x09-\x0d]+")


def counts(text):
    text = text or ""
    words, seen, repeated = WORD.findall(text), {}, set()
    for i in range(len(words) - 4):
        seen.setdefault(tuple(words[i:i + 5]), []).append(i)
    for places in seen.values():
        if len(places) > 1:
            repeated |= {i + j for i in places for j in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_plain_python(spark):
    chance = random.Random(2)
    parts = ["the", "é", "a#b", "\n", "\n\n", " ", "\t", "of", "x|y", "\r\n", "ßen", " ", "\x1f"]
    texts = [" ".join(chance.choice(parts) for _ in range(chance.choice([0, 3, 12, 80, 900]))) for _ in range(80)]
    texts += [None, "", "\n\n", "one", "a b c d e a b c d e", "a a a a a a"]
    docs = spark.createDataFrame([(i, t, None, "clash") for i, t in enumerate(texts)],
                                 "doc_id long, text string, source string, host string")
    for r in judge_quality(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts(texts[r.doc_id]), texts[r.doc_id]
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)


def test_boilerplate_is_counted_by_host(spark):
    footer = "Read all our terms and notes before you copy page {} of this site"
    own = lambda i: " ".join(chr(97 + i % 26) * (1 + i // 26) + chr(97 + j) for j in range(12))
    rows = [(i, f"{own(i)}\n{footer.format(10 + i)}", "a") for i in range(30)]
    rows += [(100 + i, f"{footer.format(10 + i)}\nshort {i}", "a") for i in range(3)]  # only boilerplate
    rows += [(200, footer.format(10), "b")]  # the same line on another host
    rows += [(300 + i, "one text that was copied\nas it is to very many other places on this site", "a") for i in range(40)]
    kept = {r.doc_id: r.kept for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(kept[i] for i in range(30)) and all(kept[300 + i] for i in range(40)) and kept[200]
    assert not any(kept[100 + i] for i in range(3))
    assert judge_quality(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []


def test_lines_shared_together_are_each_counted(spark):
    words = lambda name, n: " ".join(f"{name}{chr(97 + j // 26)}{chr(97 + j % 26)}" for j in range(n))
    own = lambda i: words(chr(97 + i // 26) + chr(97 + i % 26), 15)
    rows = [(i, f"{words('notice', 60)}\n{words('licence', 55)}\n{own(i)}", "a") for i in range(40)]
    rows += [(100 + i, f"{words('copied', 60)}\n{words('text', 55)}\nSeen {i} times", "a") for i in range(40)]
    found = {r.doc_id: r for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(found[i].boilerplate_words == 115 and not found[i].kept for i in range(40))
    assert all(found[100 + i].boilerplate_words == 0 and found[100 + i].kept for i in range(40))


def test_only_short_lines_need_a_share_of_a_large_host(spark):
    words = lambda name, n: " ".join(f"{name}{chr(97 + j)}" for j in range(n))
    name = lambda i: "".join(chr(97 + i // 26 ** k % 26) for k in range(3))
    shared = lambda i: f"{words('passage', 20)}\nread more here\n" if i < 12 else ""
    rows = [(i, f"{shared(i)}{words(name(i), 12)}", "a") for i in range(13000)]
    found = {r.doc_id: r.boilerplate_words for r in judge_quality(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).where("doc_id < 20").collect()}
    assert found == {i: 20 if i < 12 else 0 for i in range(20)}
