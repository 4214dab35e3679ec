"""Main text of web pages by a recurrent labeller of their blocks.

A bidirectional LSTM reads a page's blocks in order. A block is a vector of its
hashed tag path and its hashed words, with its length and share of links. So
every block is judged by the whole page around it.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.llm.html_blocks import Block, page_blocks
from clientele.llm.page_layouts import layout
from clientele.llm.words import WHITE_SPACE, byte_table, slices, word_hashes

PATH_BUCKETS = 96
WORD_BUCKETS = 32
INPUTS = PATH_BUCKETS + WORD_BUCKETS + 3
HIDDEN = 16
TRAINING_PAGES = 2400
BATCH_PAGES = 40
EPOCHS = 6
WORD_TABLE = byte_table(WHITE_SPACE, lower=True)


@lru_cache(maxsize=100_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    """Hashed counts of the path's names, the innermost counted again on their own."""
    vector = np.zeros(PATH_BUCKETS, dtype=np.float32)
    for name in path:
        vector[crc32(name.encode()) % (PATH_BUCKETS * 2 // 3)] += 1
    for name in path[-2:]:
        vector[PATH_BUCKETS * 2 // 3 + crc32(name.encode()) % (PATH_BUCKETS // 3)] += 1
    return np.minimum(vector, 2)


def block_vectors(blocks: list[Block]) -> np.ndarray:
    """One row per block."""
    out = np.zeros((len(blocks), INPUTS), dtype=np.float32)
    if not blocks:
        return out
    out[:, :PATH_BUCKETS] = np.stack([_path_vector(b.path) for b in blocks])
    hashes, firsts = word_hashes(pa.array([b.text for b in blocks], pa.large_string()), WORD_TABLE)
    owner = np.repeat(np.arange(len(blocks)), np.diff(firsts))
    signs = np.where(hashes >> np.uint64(63), 1.0, -1.0)
    buckets = (hashes % np.uint64(WORD_BUCKETS)).astype(np.int64)
    counts = np.bincount(owner * WORD_BUCKETS + buckets, signs, len(blocks) * WORD_BUCKETS).reshape(len(blocks), WORD_BUCKETS)
    sizes = np.array([len(b.text) for b in blocks], dtype=np.float32)
    out[:, PATH_BUCKETS:-3] = counts / np.maximum(1, np.linalg.norm(counts, axis=1, keepdims=True))
    out[:, -3] = np.log1p(sizes) / 4
    out[:, -2] = np.minimum(1, np.array([b.linked for b in blocks]) / sizes)
    out[:, -1] = 1
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class Lstm:
    """One direction over a padded batch: time x pages x inputs."""

    def __init__(self, own: np.ndarray, back: np.ndarray):
        self.own, self.back = own, back

    def forward(self, inputs: np.ndarray, mask: np.ndarray, keep: bool = False) -> np.ndarray:
        steps, pages, _ = inputs.shape
        entering = inputs @ self.own
        state, cell = np.zeros((2, pages, HIDDEN), dtype=np.float32)
        out, self.trace = np.zeros((steps, pages, HIDDEN), dtype=np.float32), []
        for t in range(steps):
            gates = entering[t] + state @ self.back
            three, new = _sigmoid(gates[:, :3 * HIDDEN]), np.tanh(gates[:, 3 * HIDDEN:])
            enter, stay, show = three[:, :HIDDEN], three[:, HIDDEN:2 * HIDDEN], three[:, 2 * HIDDEN:]
            here = mask[t][:, None]
            next_cell = here * (stay * cell + enter * new) + (1 - here) * cell
            if keep:
                self.trace.append((state, cell, next_cell, enter, stay, show, new))
            state, cell = here * show * np.tanh(next_cell) + (1 - here) * state, next_cell
            out[t] = state
        return out

    def backward(self, inputs: np.ndarray, mask: np.ndarray, slope: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Slopes of the two weight matrices for slopes of the outputs."""
        gates = np.zeros((*inputs.shape[:2], 4 * HIDDEN), dtype=np.float32)
        back = np.zeros_like(self.back)
        later_state, later_cell = np.zeros((2, inputs.shape[1], HIDDEN), dtype=np.float32)
        for t in reversed(range(len(inputs))):
            state, cell, next_cell, enter, stay, show, new = self.trace[t]
            here, total, bent = mask[t][:, None], slope[t] + later_state, np.tanh(next_cell)
            inner = here * total * show * (1 - bent * bent) + later_cell
            gates[t] = here * np.concatenate([inner * new * enter * (1 - enter), inner * cell * stay * (1 - stay),
                                              total * bent * show * (1 - show), inner * enter * (1 - new * new)], axis=1)
            back += state.T @ gates[t]
            later_state = gates[t] @ self.back.T + (1 - here) * total
            later_cell = inner * (here * stay + 1 - here)
        return np.tensordot(inputs, gates, ([0, 1], [0, 1])), back


class BlockLabeller:
    """Two LSTMs, one in each direction, and a logistic output for every block."""

    def __init__(self, weights: list[np.ndarray]):
        self.weights = weights
        self.ahead, self.behind = Lstm(*weights[0:2]), Lstm(*weights[2:4])

    def _read(self, pages: list[np.ndarray], keep: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = np.zeros((max(map(len, pages)), len(pages), INPUTS), dtype=np.float32)
        mask = np.zeros(inputs.shape[:2], dtype=np.float32)
        for i, page in enumerate(pages):
            inputs[:len(page), i], mask[:len(page), i] = page, 1
        hidden = np.concatenate([self.ahead.forward(inputs, mask, keep), self.behind.forward(inputs[::-1], mask[::-1], keep)[::-1]], axis=2)
        return inputs, mask, hidden

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page whether each block belongs to the main text; pages of like length are read together."""
        found: list[np.ndarray] = [np.zeros(0, dtype=bool)] * len(pages)
        order = sorted((i for i, page in enumerate(pages) if len(page)), key=lambda i: len(pages[i]))
        low = 0
        while low < len(order):
            high = low + 1
            while high < len(order) and high - low < 256 and (high + 1 - low) * len(pages[order[high]]) <= 20_000:
                high += 1
            _, _, hidden = self._read([pages[i] for i in order[low:high]])
            scores = hidden @ self.weights[4]
            for k, i in enumerate(order[low:high]):
                found[i] = scores[:len(pages[i]), k, 0] + self.weights[5][0] > 0
            low = high
        return found

    @classmethod
    def train(cls, n_pages: int = TRAINING_PAGES, seed: int = 0) -> BlockLabeller:
        """Adam on cross-entropy over invented layouts."""
        chance, random_ = random.Random(seed), np.random.default_rng(seed)
        examples = []
        for _ in range(n_pages):
            page, main = layout(chance)
            blocks, left = page_blocks(page), set(main)
            head = [b.path[-1] == "<title>" for b in blocks]
            examples.append((block_vectors(blocks), np.array([b.text in left and not h for b, h in zip(blocks, head)], dtype=np.float32)))
        shapes = [(INPUTS, 4 * HIDDEN), (HIDDEN, 4 * HIDDEN)] * 2 + [(2 * HIDDEN, 1), (1,)]
        weights = [random_.normal(0, 0.5 / np.sqrt(s[0]), s).astype(np.float32) for s in shapes]
        means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        model, step = cls(weights), 0
        for epoch in range(EPOCHS):
            chance.shuffle(examples)
            examples.sort(key=lambda e: len(e[0]) // 12)
            batches = [examples[i:i + BATCH_PAGES] for i in range(0, len(examples), BATCH_PAGES)]
            chance.shuffle(batches)
            for batch in batches:
                step += 1
                inputs, mask, hidden = model._read([x for x, _ in batch], keep=True)
                truth = np.zeros_like(mask)
                for i, (_, y) in enumerate(batch):
                    truth[:len(y), i] = y
                error = ((_sigmoid((hidden @ weights[4])[:, :, 0] + weights[5]) - truth) * mask / mask.sum())[:, :, None]
                slope = error @ weights[4].T
                slopes = [*model.ahead.backward(inputs, mask, slope[:, :, :HIDDEN]),
                          *model.behind.backward(inputs[::-1], mask[::-1], slope[::-1, :, HIDDEN:]),
                          np.tensordot(hidden, error, ([0, 1], [0, 1])), error.sum(axis=(0, 1))]
                rate = 0.01 * (1 - epoch / (EPOCHS + 1))
                for w, m, v, g in zip(weights, means, squares, slopes):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
        return model


@lru_cache(maxsize=1)
def trained_labeller() -> BlockLabeller:
    return BlockLabeller.train()


def extract_main_text(pages: DataFrame, labeller: BlockLabeller | None = None) -> DataFrame:
    """``pages`` with ``text``: the main text of the page in ``html``, one block a line.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    reader comments are left out. Character references are decoded and
    white space inside a block becomes one space. The text is empty, never
    null, for a null or empty page or one without main text. An existing
    column ``text`` is replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast((labeller or trained_labeller()).weights)
    found = pages.withColumn("text", F.lit("").cast("string"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = BlockLabeller(shared.value)
        for batch in batches:
            for part in slices(batch, "html"):
                blocks = [page_blocks(page) for page in part["html"].to_pylist()]
                vectors = np.split(block_vectors([b for page in blocks for b in page]), np.cumsum([len(page) for page in blocks])[:-1])
                texts = ["\n".join(b.text for b, main in zip(page, labels) if main) for page, labels in zip(blocks, model.label(vectors))]
                at = part.schema.get_field_index("text")
                yield part.set_column(at, part.schema.field(at), pa.array(texts, pa.string()))

    return found.mapInArrow(extract, found.schema)
