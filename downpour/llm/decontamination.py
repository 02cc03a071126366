"""Benchmark passages in documents, also edited ones.

The CGK walk turns edit distance into Hamming distance: it reads a sequence of words and, after
each step, moves on or stays, as a random function of step and word tells. Two sequences with
few edits soon walk in step again, so their outputs agree at most steps. Sampling a few steps
gives a key under which such sequences meet.

Documents are walked from every ``STRIDE``-th word. As an item may start anywhere between, its
words are walked from every offset. Windows come in several sizes and an item uses those near
its own. Short items have few windows, so they are also cut into one piece more than they may
have edits: one piece always stands unedited, and is looked up at every word. Every meeting is confirmed by the exact edit distance, in words.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from downpour.llm.arrow import slices, utf8
from downpour.llm.storage import stored
from downpour.llm.words import mix, ngrams, word_hashes

# Edits allowed, as a share of an item's words.
EDIT_SHARE = 0.2
STRIDE = 4
# Independent walks; each gives every window size one more chance.
WALKS = 4
# Steps that make a key.
SAMPLED_STEPS = 5
# Words in the windows.
WINDOWS = (4, 8, 16, 32)
# Items with fewer words are also found by their unedited pieces.
PIECED_WORDS = 15
# Words of benchmark items that one scan of the documents looks for; more take more scans.
ITEM_WORDS_PER_SCAN = 2_000_000
_END = np.uint64(0)
# Cells of the edit tables that are filled at once.
_CELLS = 1 << 17


def _lowered(value: str | None) -> np.ndarray:
    return word_hashes((value or "").encode("utf-8", "surrogatepass").lower())


@functools.cache
def _plan(walk: int) -> tuple[np.ndarray, list[list[int]]]:
    """One walk's random factor per step, and the steps sampled for each window size."""
    steps = [int(1.5 * window) for window in WINDOWS]
    rng = np.random.default_rng(walk)
    factors = rng.integers(0, 1 << 63, steps[-1], np.uint64) * np.uint64(2) + np.uint64(1)
    return factors, [sorted(rng.choice(count, SAMPLED_STEPS, replace=False).tolist()) for count in steps]


def walk_keys(words: np.ndarray, starts: np.ndarray, walk: int) -> list[np.ndarray]:
    """The keys of all window sizes for a walk from each start; ``words`` ends with _END."""
    factors, samples = _plan(walk)
    places = starts.copy()
    sums = [np.full(len(starts), 64 * walk + number, np.uint64) for number in range(len(WINDOWS))]
    for step, factor in enumerate(factors):
        symbols = words[places]
        for number, sample in enumerate(samples):
            if step in sample:
                sums[number] = sums[number] * np.uint64(0xD1342543DE82EF95) + symbols
        places += ((symbols * factor) >> np.uint64(63)).astype(np.int64)
    return [mix(total) for total in sums]


def _joined(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All parts in one array, each followed by _END; where each starts; and its length."""
    lengths = np.array([len(part) for part in parts], np.int64)
    words = np.concatenate([np.append(part, _END) for part in parts]) if parts else np.zeros(0, np.uint64)
    return words, np.cumsum(lengths + 1) - lengths - 1, lengths


class ItemIndex:
    """Benchmark items, found by the keys of their walks."""

    def __init__(self, items: list[tuple[object, np.ndarray]], edit_share: float):
        self.ids = [name for name, _ in items]
        self.words, self.begins, self.lengths = _joined([words for _, words in items])
        self.allowed = (edit_share * self.lengths).astype(np.int64)
        owners = np.repeat(np.arange(len(items)), self.lengths + 1)
        places = np.arange(len(self.words))
        offsets, sizes = places - self.begins[owners], self.lengths[owners]
        keys, starts = [], []
        for walk in range(WALKS):
            for window, found in zip(WINDOWS, walk_keys(self.words, places, walk)):
                fits = (sizes <= 4 * window) & (window <= sizes - STRIDE + 1)
                if window == WINDOWS[-1]:
                    fits |= sizes > 4 * window
                inside = np.flatnonzero(fits & (offsets + window <= sizes))
                keys.append(found[inside])
                starts.append(inside)
        starts = np.concatenate(starts)
        order = np.argsort(np.concatenate(keys), kind="stable")
        self.keys = np.concatenate(keys)[order]
        self.numbers, self.offsets = owners[starts][order], offsets[starts][order]
        self.known = np.zeros(1 << 22, bool)
        self.known[self.keys >> np.uint64(42)] = True
        pieces: dict[int, list[tuple[int, int, int]]] = {}
        for number in np.flatnonzero((self.allowed > 0) & (self.lengths < PIECED_WORDS)).tolist():
            cuts = np.linspace(0, self.lengths[number], min(self.allowed[number] + 1, self.lengths[number]) + 1).astype(int).tolist()
            for low, high in zip(cuts, cuts[1:]):
                pieces.setdefault(high - low, []).append((int(ngrams(items[number][1][low:high], high - low)[0]), number, low))
        self.pieces = {size: (np.array([key for key, _, _ in sorted(found)], np.uint64), *np.array([rest for _, *rest in sorted(found)], np.int64).T) for size, found in pieces.items()}
        self.short = {}
        for number, (_, words) in enumerate(items):
            if 0 < len(words) < WINDOWS[0] + STRIDE - 1:
                self.short.setdefault(len(words), {}).setdefault(words.tobytes(), []).append(number)

    def candidates(self, words: np.ndarray, starts: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """Distinct (text of the start, item number, place in words where the item would start)."""
        # The items' total length is more than a place can lie before the first word.
        before, count = len(self.words), max(1, len(self.ids))
        span = len(words) + before
        found = [np.zeros(0, np.int64)]
        for walk in range(WALKS):
            for keys in walk_keys(words, starts, walk):
                likely = np.flatnonzero(self.known[keys >> np.uint64(42)])
                first = np.searchsorted(self.keys, keys[likely], "left")
                counts = np.searchsorted(self.keys, keys[likely], "right") - first
                rows = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                met = np.repeat(likely, counts)
                places = starts[met] - self.offsets[rows] + before
                found.append((texts[met] * span + places) * count + self.numbers[rows])
        for size, (keys, numbers, offsets) in self.pieces.items():
            grams = ngrams(words, size)
            first = np.searchsorted(keys, grams, "left")
            counts = np.searchsorted(keys, grams, "right") - first
            met = np.repeat(np.arange(len(grams)), counts)
            rows = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            owners = texts[np.searchsorted(starts, met, "right") - 1]
            found.append((owners * span + met - offsets[rows] + before) * count + numbers[rows])
        rest, numbers = np.divmod(np.unique(np.concatenate(found)), count)
        return np.column_stack([rest // span, numbers, rest % span - before])

    def edits(self, numbers: np.ndarray, words: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
        """The fewest word edits that turn each item into some part of words[low:high].

        A count above what the item allows comes out as one above it.
        """
        result = np.zeros(len(numbers), np.int64)
        sizes = np.ceil(np.log2(highs - lows + 1)).astype(np.int64)
        for size in np.unique(sizes).tolist():
            alike = np.flatnonzero(sizes == size)
            step = max(1, _CELLS >> size)
            for first in range(0, len(alike), step):
                rows = alike[first : first + step]
                result[rows] = self._edits(numbers[rows], words, lows[rows], highs[rows])
        return result

    def _edits(self, numbers: np.ndarray, words: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
        columns = np.arange((highs - lows).max() + 1, dtype=np.int32)
        places = lows[:, None] + columns[:-1]
        regions = np.where(places < highs[:, None], words[np.minimum(places, len(words) - 1)], _END)
        begins, lengths, allowed = self.begins[numbers], self.lengths[numbers], self.allowed[numbers]
        result = allowed + 1
        rows = np.arange(len(numbers))
        costs = np.zeros((len(rows), len(columns)), np.int32)
        for step in range(lengths.max()):
            apart = regions != self.words[begins[rows] + step][:, None]
            costs[:, 1:] = np.minimum(costs[:, 1:] + 1, costs[:, :-1] + apart)
            costs[:, 0] = step + 1
            costs -= columns
            np.minimum.accumulate(costs, axis=1, out=costs)
            costs += columns
            least = costs.min(axis=1)
            ended = lengths[rows] == step + 1
            result[rows[ended]] = least[ended]
            # Costs never fall from step to step.
            going = ~ended & (least <= allowed[rows])
            if not going.all():
                rows, regions, costs = rows[going], regions[going], costs[going]
            if not len(rows):
                break
        return result

    def exact(self, words: np.ndarray) -> Iterator[tuple[int, int]]:
        """The shortest items, where their words stand as they are."""
        for length, items in self.short.items():
            first = {key[:8] for key in items}
            for place in np.flatnonzero(np.isin(words[: len(words) - length + 1], np.frombuffer(b"".join(first), np.uint64))):
                for number in items.get(words[place : place + length].tobytes(), ()):
                    yield number, int(place)


def _scan(docs: DataFrame, items: list[tuple[object, np.ndarray]], edit_share: float, item_type: str) -> DataFrame:
    kind = docs.schema["id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(shared.value, edit_share)
        for batch in slices(batches, 128):
            words, begins, lengths = _joined([word_hashes(utf8(text).lower()) for text in batch.column("text")])
            starts = [np.arange(low, low + length, STRIDE) for low, length in zip(begins, lengths)]
            owners = np.repeat(np.arange(len(starts)), [len(each) for each in starts])
            at, numbers, places = index.candidates(words, np.concatenate(starts), owners).T
            allowed = index.allowed[numbers]
            lows = np.maximum(begins[at], places - 2 * allowed)
            highs = np.minimum(begins[at] + lengths[at], places + index.lengths[numbers] + 2 * allowed)
            counts = index.edits(numbers, words, lows, highs)
            near = counts <= allowed
            best: dict[tuple[int, int], tuple[int, int]] = {}
            places = np.maximum(places - begins[at], 0)
            for text, number, *here in np.column_stack([at, numbers, counts, places])[near].tolist():
                best[text, number] = min(best.get((text, number), tuple(here)), tuple(here))
            for number, place in index.exact(words):
                at = int(np.searchsorted(begins, place, "right")) - 1
                best.setdefault((at, number), (0, int(place - begins[at])))
            found = sorted(best)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array([at for at, _ in found], pa.int64())),
                    pa.array([index.ids[number] for _, number in found]).cast(item_arrow),
                    pa.array([best[key][0] for key in found], pa.int32()),
                    pa.array([best[key][1] for key in found], pa.int32()),
                ],
                ["id", "item_id", "edits", "start_word"],
            )

    item_arrow = pa.int64() if item_type == "bigint" else pa.string()
    return docs.mapInArrow(rows, f"id {kind}, item_id {item_type}, edits int, start_word int")


def benchmark_overlaps(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    edit_share: float = EDIT_SHARE,
) -> DataFrame:
    """Documents that hold a benchmark item: id, item_id, edits and about where it starts.

    A document holds an item when some part of it differs from the item in at most
    ``edit_share`` of the item's words; A-Z count as a-z. Documents without an item have no row.
    Items and documents that are null or have no words match nothing; repeated items are each
    reported. Other columns are neither read nor returned. The items are searched for in blocks
    of bounded size, each in one scan of the documents, which are never shuffled.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    items = items.select(F.col(item_id_column), F.col(item_text_column))
    item_type = "bigint" if items.dtypes[0][1] in ("bigint", "int") else "string"
    found, block, size = [], [], 0
    for number, text in items.toLocalIterator():
        block.append((number if item_type == "bigint" or number is None else str(number), _lowered(text)))
        size += len(block[-1][1])
        if size >= ITEM_WORDS_PER_SCAN:
            found.append(stored(_scan(docs, block, edit_share, item_type), "overlaps"))
            block, size = [], 0
    if block or not found:
        found.append(stored(_scan(docs, block, edit_share, item_type), "overlaps"))
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result.withColumnRenamed("id", id_column)
