"""Toxicity of texts: subword-bag embeddings averaged into a linear softmax.

A word's vector is the mean of the vectors of its character n-grams, a text's
is the mean of its words'. Vectors and the linear layer are trained together,
so a misspelling that was never seen shares most of its vector with the word
it stands for.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientele.llm.words import byte_table, find_words, ngrams, slices, text_bytes

SHORTEST, LONGEST = 3, 6
BUCKETS = 1 << 18
DIMENSIONS = 4
TRAINING_TEXTS = 4000
STEPS = 120
LEAST_DEVIATION = 4.0
DECAY = 0.01
SCALE = 50
# Padding in every text, so that one word does not decide a text of three.
NEUTRAL_WORDS = 5
THRESHOLD = 0.3

# Words are runs of digits, letters and characters beyond ASCII.
WORD_TABLE = byte_table(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]), lower=True)


def distinct_words(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct words of some texts, each word's number among them, and where a text's words begin."""
    hashes, spellings, numbers, sizes = [], [], [], [np.zeros(1, dtype=np.int64)]
    for part in slices(pa.RecordBatch.from_arrays([texts], ["text"])):
        words, (raw, _) = find_words(part["text"], WORD_TABLE), text_bytes(part["text"])
        distinct, first, own = np.unique(words.hashes, return_index=True, return_inverse=True)
        data = raw.tobytes()
        numbers.append(own + len(spellings))
        hashes.append(distinct)
        spellings += [data[a:b] for a, b in zip(words.starts[first].tolist(), words.stops[first].tolist())]
        sizes.append(np.diff(words.firsts))
    firsts = np.cumsum(np.concatenate(sizes))
    if len(hashes) < 2:  # the usual case: one slice has numbered them already
        return spellings, numbers[0] if numbers else firsts[:0], firsts
    _, first, merged = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
    return [spellings[i] for i in first.tolist()], merged[np.concatenate(numbers)], firsts


def _bags(rows: np.ndarray, columns: np.ndarray, shares: np.ndarray, n_rows: int):
    """The product of a sparse matrix with a dense one, as sums over runs of equal rows."""
    order = np.argsort(rows, kind="stable")
    rows, columns, shares = rows[order], columns[order], shares[order].astype(np.float32)[:, None]
    starts = np.flatnonzero(np.diff(np.concatenate([[-1], rows])))

    def times(dense: np.ndarray) -> np.ndarray:
        out = np.zeros((n_rows, dense.shape[1]), dtype=np.float32)
        if len(starts):
            out[rows[starts]] = np.add.reduceat(dense[columns] * shares, starts, axis=0)
        return out

    return times


def _telling(grams: Iterable[np.ndarray], truth: np.ndarray) -> np.ndarray:
    """Buckets whose share of texts differs between the labels by more than chance; the others' vectors stay 0."""
    found = np.zeros((2, BUCKETS), dtype=np.int64)
    for own, label in zip(grams, truth.tolist()):
        found[label, np.unique(own)] += 1
    n = np.bincount(truth, minlength=2)
    share = (found.sum(axis=0) + 0.5) / (n.sum() + 1)
    spread = np.sqrt(share * (1 - share) * (1 / n[0] + 1 / n[1])) + 1e-9
    return np.abs(found[1] / n[1] - found[0] / n[0]) > LEAST_DEVIATION * spread


class ToxicityModel:
    """``vectors`` of the n-gram buckets, and ``layer`` and ``bias`` of the softmax over (clean, toxic)."""

    def __init__(self, vectors: np.ndarray, layer: np.ndarray, bias: np.ndarray):
        self.vectors, self.layer, self.bias = vectors, layer, bias

    @classmethod
    def train(cls, texts: list[str | None], labels: list[int], seed: int = 0) -> ToxicityModel:
        """Full-batch Adam on cross-entropy; without both labels the model knows only their shares."""
        random, truth = np.random.default_rng(seed), np.array(labels, dtype=np.int64)
        share = (truth.sum() + 0.5) / (len(truth) + 1)
        bias = np.log(np.array([1 - share, share], dtype=np.float32))
        if len(set(labels)) < 2:
            return cls(np.zeros((BUCKETS, DIMENSIONS), np.float32), np.zeros((DIMENSIONS, 2), np.float32), bias)
        words, numbers, firsts = distinct_words(pa.array(texts, pa.string()))
        owner, gram = ngrams(words, SHORTEST, LONGEST, BUCKETS)
        order = np.argsort(owner, kind="stable").astype(np.int32)
        owner, gram, sizes = owner[order], gram[order], np.bincount(owner, minlength=len(words))
        del order
        grams = np.split(gram, np.cumsum(sizes)[:-1])
        row = np.repeat(np.arange(len(texts)), np.diff(firsts))
        pairs, counts = np.unique(row * len(words) + numbers, return_counts=True)
        row, word = pairs // len(words), pairs % len(words)
        # a few telling words among hundreds must move the mean
        part = counts * SCALE / (np.diff(firsts) + NEUTRAL_WORDS)[row]
        edges = np.searchsorted(row, np.arange(len(texts) + 1))
        telling = _telling((np.concatenate([gram[:0], *(grams[w] for w in word[a:b])])
                            for a, b in zip(edges[:-1], edges[1:])), truth)
        del grams
        kept = telling[gram]
        used, gram = np.unique(gram[kept], return_inverse=True)
        owner = owner[kept]
        weight = 1 / sizes[owner]
        kept = np.isin(word, owner)
        row, word, part = row[kept], word[kept], part[kept]
        to_words, to_texts = _bags(owner, gram, weight, len(words)), _bags(row, word, part, len(texts))
        from_texts, from_words = _bags(word, row, part, len(words)), _bags(gram, owner, weight, len(used))

        own = [random.normal(0, 0.01, (len(used), DIMENSIONS)).astype(np.float32),
               random.normal(0, 1, (DIMENSIONS, 2)).astype(np.float32), bias]
        means, squares = [np.zeros_like(p) for p in own], [np.zeros_like(p) for p in own]
        hot = np.eye(2, dtype=np.float32)[truth]
        for step in range(1, STEPS + 1):
            vectors, layer, bias = own
            bags = to_texts(to_words(vectors))
            scores = bags @ layer + bias
            odds = np.exp(scores - scores.max(axis=1, keepdims=True))
            error = (odds / odds.sum(axis=1, keepdims=True) - hot) / len(texts)
            slopes = [from_words(from_texts(error @ layer.T)), bags.T @ error, error.sum(axis=0)]
            for p, m, v, g in zip(own, means, squares, slopes):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p *= 1 - 0.03 * DECAY
                p -= 0.03 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
        full = np.zeros((BUCKETS, DIMENSIONS), dtype=np.float32)
        full[used] = own[0]
        return cls(full, own[1], own[2])

    def word_scores(self) -> np.ndarray:
        """Each bucket's part in the difference of the two softmax inputs."""
        return self.vectors @ (self.layer[:, 1] - self.layer[:, 0]) * SCALE


def text_scores(texts: pa.Array, buckets: np.ndarray, bias: float) -> np.ndarray:
    """The share for toxic of every text, from the buckets' parts in it."""
    words, numbers, firsts = distinct_words(texts)
    owner, gram = ngrams(words, SHORTEST, LONGEST, BUCKETS)
    values = np.bincount(owner, buckets[gram], len(words)) / np.maximum(1, np.bincount(owner, minlength=len(words)))
    sums = np.diff(np.concatenate([[0], np.cumsum(values[numbers])])[firsts])
    return 1 / (1 + np.exp(-np.clip(sums / (np.diff(firsts) + NEUTRAL_WORDS) + bias, -30, 30)))


def training_rows(docs: DataFrame, labels: DataFrame, usable: Column, most_texts: int = TRAINING_TEXTS) -> pd.DataFrame:
    """About ``most_texts`` labelled texts (``text``, ``toxic``), chosen by a hash of their ids.

    ``usable`` is a condition on ``doc_id``. Rows without a label or text are
    left out; a repeated id may come more than once.
    """
    known = labels.where(usable & F.col("toxic").isNotNull()).select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
    share = most_texts / max(1, known.count())
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)).dropDuplicates(["doc_id"])
    return (docs.select(F.col("doc_id").cast("long"), "text").where(F.col("text").isNotNull())
            .join(picked, "doc_id").select("doc_id", "text", "toxic").limit(2 * most_texts).toPandas()
            .sort_values(["doc_id", "text"]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, the model's share for toxic) and ``predicted`` (1 from 0.3 up).

    Every whole text is scored. A null or empty text gets the score of the
    bias alone. Existing columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.word_scores(), float(model.bias[1] - model.bias[0])))
    found = docs.withColumn("score", F.lit(None).cast("double"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets, bias = shared.value
        for batch in batches:
            for part in slices(batch):
                at = part.schema.get_field_index("score")
                yield part.set_column(at, part.schema.field(at), pa.array(text_scores(part["text"], buckets, bias)))

    return (found.mapInArrow(score, found.schema)
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
