"""Quality rules: faults within a text, and lines that many documents of one host repeat.

Lines are hashed without regard to case, digits and white space. For every
host the number of distinct documents with a line is counted; a line above the
limits is boilerplate. A document that has little left without such lines is
rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.llm.words import WHITE_SPACE, byte_table, find_words, mixed, slices, text_bytes
from clientele.runtime import shared_dir

LEAST_DOCUMENTS = 10
LEAST_SHARE = 0.001
FEW_WORDS = 4
LEAST_WORDS = 10
LEAST_LEFT = 0.3
REPEAT_WINDOW = 5
MOST_REPEATED = 0.2
SYMBOLS = b"#*$%&|<>"

EXACT_WORDS = byte_table(WHITE_SPACE, lower=False)
PLAIN_WORDS = byte_table(WHITE_SPACE, lower=True)
PLAIN_WORDS[list(b"0123456789")] = PLAIN_WORDS[ord("0")]
IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))

FEATURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "lines array<struct<line:long,words:int>>, body long")


def _sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The sum of each stretch between two edges."""
    sums = np.concatenate([[0], np.cumsum(values)])
    return sums[edges[1:]] - sums[edges[:-1]]


def _repeated(hashes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """How many words of each text lie in a window that the text has twice or more."""
    n = len(hashes)
    counts = np.zeros(len(firsts) - 1, dtype=np.int64)
    if n < REPEAT_WINDOW:
        return counts
    windows = hashes[:n - REPEAT_WINDOW + 1].copy()
    for i in range(1, REPEAT_WINDOW):
        windows = mixed(windows) + hashes[i:n - REPEAT_WINDOW + 1 + i]
    for text, (low, high) in enumerate(zip(firsts[:-1].tolist(), firsts[1:].tolist())):
        own = windows[low:max(low, high - REPEAT_WINDOW + 1)]
        if len(own) < 2:
            continue
        order = np.argsort(own)
        same = own[order[1:]] == own[order[:-1]]
        if same.any():
            inside = np.zeros(high - low + 1, dtype=np.int64)
            repeated = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
            inside[repeated] += 1
            inside[repeated + REPEAT_WINDOW] -= 1
            counts[text] = np.count_nonzero(np.cumsum(inside))
    return counts


def _lines(texts: pa.Array, raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and words of every line that has a word."""
    words = find_words(texts, PLAIN_WORDS)
    breaks = np.cumsum(raw == 10)[words.starts] if len(words.starts) else words.starts
    text = np.searchsorted(offsets, words.starts, "right") - 1
    new = np.ones(len(breaks), dtype=bool)
    new[1:] = (np.diff(breaks) > 0) | (np.diff(text) > 0)
    first = np.flatnonzero(new)
    sizes = np.diff(np.concatenate([first, [len(breaks)]]))
    place = np.arange(len(breaks)) - np.repeat(first, sizes)
    values = mixed(words.hashes + place.astype(np.uint64))
    return text[first], mixed(np.add.reduceat(values, first)) if len(first) else values, sizes


def _features(texts: pa.Array) -> dict[str, pa.Array]:
    raw, offsets = text_bytes(texts)
    words = find_words(texts, EXACT_WORDS)
    in_word = (EXACT_WORDS[raw] != 0) & ((raw & 0xC0) != 0x80)
    repeated_lines = []
    for text in texts.to_pylist():
        filled = [x for x in (text or "").split("\n") if x.strip(" \t\r\v\f")]
        repeated_lines.append(len(filled) - len(set(filled)))
    owner, line, sizes = _lines(texts, raw, offsets)
    edges = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
    # All lines in their order stand for a text, so that its copies count as one document.
    place = np.arange(len(line)) - edges[owner]
    body = np.zeros(len(texts), dtype=np.uint64)
    np.add.at(body, owner, mixed(line + place.astype(np.uint64)))
    items = pa.StructArray.from_arrays([pa.array(line.view(np.int64)), pa.array(sizes.astype(np.int32))], ["line", "words"])
    return {
        "n_words": pa.array(np.diff(words.firsts)), "word_chars": pa.array(_sums(in_word, offsets)),
        "n_symbols": pa.array(_sums(IS_SYMBOL[raw], offsets)), "n_dup_lines": pa.array(repeated_lines, pa.int64()),
        "n_repeat_words": pa.array(_repeated(words.hashes, words.firsts)),
        "lines": pa.ListArray.from_arrays(pa.array(edges), items), "body": pa.array(body.view(np.int64)),
    }


def judge_quality(docs: DataFrame, host: str = "source", least_documents: int = LEAST_DOCUMENTS,
                  least_share: float = LEAST_SHARE) -> DataFrame:
    """Every document's counts and verdict.

    ``docs`` has ``doc_id``, ``text`` and the ``host`` column; others are
    ignored. Words are runs without white space. Returns, per row:

    * ``n_words``, ``word_chars`` (code points in words), ``n_symbols``
      (characters of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that
      equal an earlier one), ``n_repeat_words`` (words inside 5-word windows
      that the text has twice or more);
    * ``base_failed``: under 10 words, or over 20% of them repeated;
    * ``boilerplate_words``: words in lines that at least
      ``least_documents`` documents of the host have. Lines of up to 4 words
      repeat by chance on a large host, so these must also be in at least
      ``least_share`` of its documents. Documents that differ in nothing but
      case, digits and white space count as one, so copies don't make a text
      boilerplate; those that differ in a word count each;
    * ``kept``: not ``base_failed``, and without boilerplate lines at least
      10 words and 30% of all words are left.

    A null or empty text has no words and fails. Documents without a host
    form a host of their own.
    """
    shared_dir(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "host": part["host"]} | _features(part["text"]))

    counted = (docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), "text")
               .mapInArrow(count, f"doc_id long, host string, {FEATURES}")
               .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    lines = counted.select("row", "host", "body", F.explode("lines").alias("item")).select("row", "host", "body", "item.*")
    documents = counted.groupBy("host").agg(F.count_distinct("body").alias("documents"))
    frequent = (lines.groupBy("host", "line", "words").agg(F.count_distinct("body").alias("found"))
                .where(F.col("found") >= least_documents).join(documents, "host")
                .where((F.col("words") > FEW_WORDS) | (F.col("found") >= least_share * F.col("documents"))).select("host", "line"))
    removed = lines.join(frequent, ["host", "line"]).groupBy("row").agg(F.sum("words").alias("boilerplate_words"))
    left = F.col("n_words") - F.col("boilerplate_words")
    return (counted.drop("lines", "body", "host").join(removed, "row", "left").drop("row")
            .withColumn("boilerplate_words", F.coalesce("boilerplate_words", F.lit(0)))
            .withColumn("base_failed", (F.col("n_words") < LEAST_WORDS)
                        | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")))
            .withColumn("kept", ~F.col("base_failed") & (left >= LEAST_WORDS) & (left >= LEAST_LEFT * F.col("n_words"))))
