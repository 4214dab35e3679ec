"""Passages of evaluation benchmarks in training documents, found by an FM-index.

Each task indexes the documents it reads, a few megabytes at a time: a
Burrows-Wheeler transform of their words, a wavelet tree for rank queries, and
sampled suffix positions. All benchmark windows are then searched backwards at
once, their occurrences are located, and overlapping ones merge into spans to
remove. No document is shuffled.

Before it is indexed, a text is reduced to the runs of words that some
benchmark item has too; no occurrence of a window lies outside such a run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.llm.words import byte_table, find_words, mixed, slices, text_bytes, word_hashes
from clientele.runtime import shared_dir

WINDOW_WORDS = 10
SAMPLE_EVERY = 8
BLOCK_BYTES = 16 << 20

# Words are runs of digits, letters and characters beyond ASCII.
WORD_TABLE = byte_table(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]), lower=True)

FOUND = (("n_words", "long"), ("spans", "array<struct<start:int,end:int>>"), ("n_hit", "long"), ("items", "array<string>"))


class WaveletTree:
    """Counts a symbol's occurrences before a place in a sequence, for many queries at once."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.levels = []
        for bit in reversed(range(max(1, int(n_symbols - 1).bit_length()))):
            ones = (symbols >> bit) & 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), len(symbols) - int(ones.sum())))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        first = np.zeros_like(place)
        for bit, ones, zeros in self.levels:
            right = ((symbol >> bit) & 1).astype(bool)
            first = np.where(right, zeros + ones[first], first - ones[first])
            place = np.where(right, zeros + ones[place], place - ones[place])
        return place - first


class FmIndex:
    """An index over runs of symbols; ``symbols`` are 1 and up, and 0 ends each run."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        n = len(symbols)
        ends = symbols == 0
        # every end is a symbol of its own while sorting, so no comparison goes beyond a run
        order = np.where(ends, np.cumsum(ends) - 1, symbols + int(ends.sum()))
        width = 1
        while True:
            after = np.zeros(n, dtype=np.int64)
            after[:n - width] = order[width:] + 1
            suffixes = np.lexsort((after, order))
            one, two = order[suffixes], after[suffixes]
            ranks = np.concatenate([[0], np.cumsum((one[1:] != one[:-1]) | (two[1:] != two[:-1]))])
            order = np.empty(n, dtype=np.int64)
            order[suffixes] = ranks
            if ranks[-1] == n - 1:
                break
            width *= 2
        self.before = symbols[suffixes - 1]
        self.tree = WaveletTree(self.before, n_symbols)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=n_symbols))])
        # a walk back from any place meets a sampled one before it leaves the run
        sampled = (suffixes % SAMPLE_EVERY == 0) | (self.before == 0)
        self.place = np.where(sampled, suffixes, -1)

    def search(self, windows: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows of suffixes that begin with each window; windows are aligned to the right."""
        low, high = np.zeros(len(windows), dtype=np.int64), np.full(len(windows), len(self.before))
        for back in range(1, windows.shape[1] + 1):
            symbol = windows[:, -back]
            active = (back <= lengths) & (low < high)
            low = np.where(active, self.smaller[symbol] + self.tree.rank(symbol, low), low)
            high = np.where(active, self.smaller[symbol] + self.tree.rank(symbol, high), high)
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The places of suffixes, by walking back to a sampled one."""
        places, steps = np.full(len(rows), -1), 0
        left = np.arange(len(rows))
        while len(left):
            found = self.place[rows]
            known = found >= 0
            places[left[known]] = found[known] + steps
            left, rows = left[~known], rows[~known]
            symbol = self.before[rows]
            rows = self.smaller[symbol] + self.tree.rank(symbol, rows)
            steps += 1
        return places


class Phrases:
    """The windows of a block of benchmark items."""

    def __init__(self, items: list[tuple[str | None, str | None]], window_words: int):
        texts = pa.RecordBatch.from_pydict({"text": pa.array([text for _, text in items], pa.string())})
        parts = [word_hashes(part["text"], WORD_TABLE) for part in slices(texts)]
        self.vocabulary, ids = np.unique(np.concatenate([np.zeros(0, np.uint64), *(hashes for hashes, _ in parts)]), return_inverse=True)
        counts = np.concatenate([np.zeros(0, np.int64), *(np.diff(firsts) for _, firsts in parts)])
        firsts, widths = np.cumsum(counts) - counts, np.minimum(window_words, counts)
        item = np.repeat(np.arange(len(items), dtype=np.int32), np.where(counts, counts - widths + 1, 0))
        before = np.concatenate([[0], np.cumsum(np.bincount(item, minlength=len(items)))])[:-1]
        starts, lengths = firsts[item] + np.arange(len(item)) - before[item], widths[item]
        # one column at a time: a window's words stand at the right, with zeros before them
        columns, keys = np.zeros((window_words, len(item)), dtype=np.int32), np.zeros(len(item), dtype=np.uint64)
        for back in range(1, window_words + 1):
            inside = lengths >= back
            columns[-back, inside] = ids[starts[inside] + lengths[inside] - back] + 1
            keys = mixed(keys + np.uint64(1)) + columns[-back].astype(np.uint64)
        _, first, window = np.unique(keys, return_index=True, return_inverse=True)
        self.windows, self.lengths = columns[:, first].T, lengths[first]
        self.names = [name for name, _ in items]
        # the items of window w are owners[owner_firsts[w]:owner_firsts[w + 1]]
        pairs = np.unique(window * len(items) + item)
        self.owners = (pairs % max(1, len(items))).astype(np.int32)
        self.owner_firsts = np.searchsorted(pairs, np.arange(len(first) + 1) * len(items))

    def find(self, texts: pa.Array, earlier: dict[str, list]) -> dict[str, list]:
        """For each text its words, spans to remove, words in them, and the items found.

        ``earlier`` has the ``spans`` and ``items`` that other blocks found.
        """
        words = find_words(texts, WORD_TABLE)
        hit = np.zeros(len(words.hashes) + 1, dtype=np.int64)
        items: list[set[int]] = [set() for _ in range(len(texts))]
        if len(self.windows) and len(words.hashes):
            for window, place in self._occurrences(words.hashes, words.firsts):
                np.add.at(hit, place, 1)
                np.add.at(hit, place + self.lengths[window], -1)
                docs = np.searchsorted(words.firsts, place, "right") - 1
                for doc, w in np.unique(np.stack([docs, window], axis=1), axis=0).tolist():
                    items[doc].update(self.owners[self.owner_firsts[w]:self.owner_firsts[w + 1]].tolist())
        inside = np.cumsum(hit[:-1]) > 0
        raw, offsets = text_bytes(texts)
        for doc, spans in enumerate(earlier["spans"]):
            if spans:
                low, high = words.firsts[doc], words.firsts[doc + 1]
                points = np.cumsum((raw[offsets[doc]:offsets[doc + 1]] & 0xC0) != 0x80) - 1
                starts = points[words.starts[low:high] - offsets[doc]]
                before = np.searchsorted([s["start"] for s in spans], starts, "right") - 1
                inside[low:high] |= (before >= 0) & (starts < np.array([s["end"] for s in spans])[before])
        sums = np.concatenate([[0], np.cumsum(inside)])
        n_hit = sums[words.firsts[1:]] - sums[words.firsts[:-1]]
        spans = [[] for _ in range(len(texts))]
        for doc in np.flatnonzero(n_hit).tolist():
            low, high = words.firsts[doc], words.firsts[doc + 1]
            edges = np.flatnonzero(np.diff(np.concatenate([[0], inside[low:high], [0]])))
            points = np.cumsum((raw[offsets[doc]:offsets[doc + 1]] & 0xC0) != 0x80)
            starts = points[words.starts[low + edges[::2]] - offsets[doc]] - 1
            stops = points[words.stops[low + edges[1::2] - 1] - 1 - offsets[doc]]
            spans[doc] = [{"start": a, "end": b} for a, b in zip(starts.tolist(), stops.tolist())]
        names = [sorted({self.names[i] for i in found if self.names[i] is not None}.union(others))
                 for found, others in zip(items, earlier["items"])]
        return {"n_words": np.diff(words.firsts).tolist(), "spans": spans, "n_hit": n_hit.tolist(), "items": names}

    def _occurrences(self, hashes: np.ndarray, firsts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        ids = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[ids] == hashes
        cut = np.zeros(len(hashes) + 1, dtype=bool)
        cut[firsts] = True
        opens = known.copy()
        opens[1:] &= ~known[:-1] | cut[1:-1]
        closes = known.copy()
        closes[:-1] &= ~known[1:] | cut[1:-1]
        starts, stops = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        long = stops - starts >= self.lengths.min()
        starts, sizes = starts[long], (stops - starts)[long]
        if not len(starts):
            return
        begins = np.cumsum(sizes + 1) - sizes - 1
        places = np.repeat(starts - begins, sizes + 1) + np.arange(int((sizes + 1).sum()))
        symbols = ids[np.minimum(places, len(ids) - 1)] + 1
        symbols[begins + sizes] = 0
        index = FmIndex(symbols, len(self.vocabulary) + 1)
        low, high = index.search(self.windows, self.lengths)
        counts = np.maximum(high - low, 0)
        window = np.repeat(np.arange(len(counts)), counts)
        rows = np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
        if len(rows):
            yield window, places[index.locate(rows)]


def _blocks(phrases: DataFrame) -> Iterator[list[tuple[str | None, str | None]]]:
    """The items in blocks of bounded size, one block at least."""
    block, size = [], 0
    for name, text in phrases.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        block.append((name, text))
        size += len(text or "")
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    yield block


def find_benchmark_passages(docs: DataFrame, phrases: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with the passages that benchmark items share with each text.

    ``phrases`` has ``item_id`` and ``text``; it is the stated query set and
    is searched in blocks of 16 MB, each of which goes over all documents. A
    window is ``window_words`` consecutive words of an item; a shorter item
    is one window. Case of A-Z is ignored.

    Adds ``n_words``, ``spans`` (``start`` and ``end`` in code points, in
    order and apart, of all words inside occurrences), ``n_hit`` (those
    words) and ``items`` (distinct ids of items found, sorted as strings).
    Input columns with these names are replaced. A null or empty text has no
    words and no spans; an item without words is never found; a null
    ``item_id`` counts for spans but is not listed.
    """
    found = docs.drop(*[c for c, _ in FOUND]).withColumns({c: F.lit(None).cast(kind) for c, kind in FOUND})
    schema = found.schema
    for i, block in enumerate(_blocks(phrases)):
        if i:  # one block at a time is in memory
            shared_dir(docs.sparkSession)
            found = found.checkpoint()
        searched = docs.sparkSession.sparkContext.broadcast(Phrases(block, window_words))
        found = found.mapInArrow(_searcher(searched), schema)
    return found


def _searcher(phrases: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                earlier = {c: [x or [] for x in part[c].to_pylist()] for c in ("spans", "items")}
                found = phrases.value.find(part["text"], earlier)
                for name, _ in FOUND:
                    at = part.schema.get_field_index(name)
                    part = part.set_column(at, part.schema.field(at), pa.array(found[name], part.schema.field(at).type))
                yield part

    return search
