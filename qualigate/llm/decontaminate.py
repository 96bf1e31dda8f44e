"""Find passages of benchmarks in documents, allowing for small edits.

An edit destroys at most q of the q-grams that an item shares with its copy.
Shared q-grams are counted by diagonal (position in the document less position
in the item), in bands that overlap by the edit budget. Only bands that reach
the count which the budget leaves are compared by alignment.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualigate.llm.text_bytes import joined_bytes, pieces

Q = 12
# Edits allowed for each byte of an item.
EDIT_RATE = 0.05
# Bytes of benchmark text that one pass over the documents looks for.
BLOCK_BYTES = 4_000_000
# Text searched at once.
PIECE_BYTES = 1_000_000
# Shared q-grams counted at once; each falls into about a dozen bands at most.
COUNTED = 200_000
# Most diagonals that one alignment covers.
MOST_DIAGONALS = 1 << 20
_TABLE_BITS = 23

# A-Z count as a-z and white space as a space.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[9:14] = 32


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the Q bytes that start at each position."""
    if len(data) < Q:
        return np.empty(0, np.uint64)
    n = len(data) - Q + 1
    p = 0x9E3779B97F4A7C15
    x = data.astype(np.uint64)
    two = x[:-1] * np.uint64(p) + x[1:]
    four = two[:-2] * np.uint64(p * p % 2**64) + two[2:]
    eight = four[:-4] * np.uint64(pow(p, 4, 2**64)) + four[4:]
    return eight[:n] * np.uint64(pow(p, 4, 2**64)) + four[8 : 8 + n]


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - _TABLE_BITS)


@dataclass
class ItemIndex:
    """The q-grams of some benchmark items, sorted by hash.

    Where an item repeats a q-gram within the width of a band, the places count
    as one run from `first` to `last`, so a rule of dashes takes one row."""

    ids: list
    items: list[bytes]
    budgets: np.ndarray
    sizes: np.ndarray
    width: int
    hashes: np.ndarray
    item_of: np.ndarray
    first: np.ndarray
    last: np.ndarray
    table: np.ndarray

    @classmethod
    def build(cls, rows: list[tuple]) -> ItemIndex:
        items = [_FOLD[np.frombuffer(" ".join(t.split()).encode(), np.uint8)] for _, t in rows]
        sizes = np.array([len(x) for x in items], np.int64)
        # At least one whole q-gram must survive the edits.
        budgets = np.maximum(0, np.minimum((sizes * EDIT_RATE).astype(np.int64), (sizes - Q) // Q))
        width = 2 * int(budgets.max(initial=0)) + 2
        grams = [gram_hashes(x) for x in items]
        hashes = np.concatenate([*grams, np.empty(0, np.uint64)])
        owner = np.repeat(np.arange(len(items)), [len(g) for g in grams])
        place = np.concatenate([*(np.arange(len(g)) for g in grams), np.empty(0, int)]).astype(np.int64)
        order = np.lexsort((place, owner, hashes))
        hashes, owner, place = hashes[order], owner[order], place[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]) | (np.diff(place) > width)
        table = np.zeros(1 << _TABLE_BITS, bool)
        table[_slot(hashes)] = True
        return cls([i for i, _ in rows], [x.tobytes() for x in items], budgets, sizes, width, hashes[new], owner[new], place[new], place[np.r_[new[1:], True][: len(new)]], table)


def align(item: bytes, region: bytes, budget: int) -> tuple[int, int, int] | None:
    """Edits, start and end of the part of `region` nearest to `item`, if at
    most `budget` edits lead to it.

    Row i of the table holds only the cells i to i + len(region) - len(item),
    the band of diagonals that `region` was cut for."""
    at = region.find(item)
    if at >= 0:
        return 0, at, at + len(item)
    text = np.frombuffer(region, np.uint8)
    # Each cell holds edits and, in the low half, the start of the alignment.
    best = np.arange(len(text) - len(item) + 1, dtype=np.int64)
    step = np.int64(1) << 32
    ramp = best * step
    for i, c in enumerate(item):
        new = best + (text[i : i + len(best)] != c) * step
        np.minimum(new[:-1], best[1:] + step, out=new[:-1])
        best = np.minimum.accumulate(new - ramp) + ramp
        if (best.min() >> 32) > budget:
            return None
    end = int(np.argmin(best))
    return int(best[end] >> 32), int(best[end] & (step - 1)), len(item) + end


def _before(index: ItemIndex) -> int:
    """Bands that may lie before the start of a document."""
    return int(index.sizes.max()) // index.width + 2


def _band_counts(at: np.ndarray, doc: np.ndarray, low: np.ndarray, high: np.ndarray, index: ItemIndex, shape: tuple) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bands with shared q-grams and their number, in slices of bounded size.

    A band is its document, item and number, as one index into `shape`; numbers
    start one item before the document. `at` counts from the start of the
    document, and a position counts once in each band."""
    n = high - low
    while len(at):
        some = max(1, int(np.searchsorted(np.cumsum(n), COUNTED)))
        run = np.repeat(low[:some] - np.cumsum(n[:some]) + n[:some], n[:some]) + np.arange(n[:some].sum())
        where, of, item = np.repeat(at[:some], n[:some]), np.repeat(doc[:some], n[:some]), index.item_of[run]
        # The bands that reach the diagonals of the run; each takes in the
        # first ones of the next band, up to the edit budget.
        start = (where - index.last[run] - index.budgets[item]) // index.width
        reach = (where - index.first[run]) // index.width - start + 1
        band = np.repeat(start - np.cumsum(reach) + reach, reach) + np.arange(reach.sum())
        yield np.unique(np.ravel_multi_index((np.repeat(of, reach), np.repeat(item, reach), band + _before(index)), shape), return_counts=True)
        at, doc, low, n = at[some:], doc[some:], low[some:], n[some:]


def _regions(data: np.ndarray, ends: np.ndarray, index: ItemIndex) -> Iterator[tuple[int, int, int, int]]:
    """Document, item, first diagonal and number of diagonals wherever a band
    holds enough q-grams; neighbouring bands come as one."""
    hashes = gram_hashes(data)
    at = np.flatnonzero(index.table[_slot(hashes)])
    low, high = (np.searchsorted(index.hashes, hashes[at], side) for side in ("left", "right"))
    doc = np.searchsorted(ends, at, "right") - 1
    real = (high > low) & (at + Q <= ends[doc + 1])
    at, low, high, doc = at[real], low[real], high[real], doc[real]
    if not len(at):
        return
    at -= ends[doc]
    shape = len(ends), len(index.items), int(at.max()) // index.width + _before(index) + 1
    found = list(_band_counts(at, doc, low, high, index, shape))
    bands, which = np.unique(np.concatenate([b for b, _ in found]), return_inverse=True)
    count = np.bincount(which, np.concatenate([n for _, n in found]))
    doc, item, band = np.unravel_index(bands, shape)
    enough = count >= (index.sizes - Q + 1 - Q * index.budgets)[item]
    doc, item, band = doc[enough], item[enough], band[enough] - _before(index)
    most = max(1, MOST_DIAGONALS // index.width)
    new = np.ones(len(doc) + 1, bool)
    new[1:-1] = (np.diff(doc) != 0) | (np.diff(item) != 0) | (np.diff(band) != 1) | (band[1:] % most == 0)
    starts = np.flatnonzero(new)
    for f, g in zip(starts, starts[1:]):
        yield int(doc[f]), int(item[f]), int(band[f]) * index.width, int(g - f) * index.width + int(index.budgets[item[f]])


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents: `doc_id`, `item_id`, `passage` (as
    it stands in the document, with single spaces) and `edits`, one row for
    each document row and item.

    Case of A-Z and the amount of white space make no difference. An item may
    differ in one of `1 / EDIT_RATE` bytes. Items of under `Q` bytes are too
    short to prove anything and are never found.

    The benchmark is read in blocks of bounded size, each with one pass over
    the documents; documents are never shuffled.

    - Missing or empty texts hold nothing and are found nowhere.
    - Repeated document rows give repeated results; repeated items are found
      under each `item_id`.
    - Empty tables give an empty result; other columns are ignored.
    """
    found = None
    for index in _indexes(benchmark):
        passages = docs.select("doc_id", "text").mapInArrow(_search(index), "doc_id long, item_id long, passage string, edits int")
        found = passages if found is None else found.unionAll(passages)
    return found


def _indexes(benchmark: DataFrame) -> Iterator[Broadcast[ItemIndex]]:
    """The benchmark in blocks of bounded size."""
    items = benchmark.where(F.length("text") >= Q).select("item_id", "text").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_BYTES
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield benchmark.sparkSession.sparkContext.broadcast(ItemIndex.build([tuple(r) for r in part.collect()]))


def _best_hits(texts: pa.Array, index: ItemIndex) -> tuple[np.ndarray, np.ndarray, dict]:
    """The bytes of `texts` with single spaces, their offsets, and the edits,
    start and end of the best copy for each row and item found in it."""
    data, ends = joined_bytes(pa.array([" ".join(t.split()) if t else "" for t in texts.to_pylist()], pa.large_string()))
    folded, best = _FOLD[data], {}
    for d, i, first, diagonals in _regions(folded, ends, index):
        if best.get((d, i), (1,))[0] == 0:
            continue
        # Beyond the ends of the document stands a byte that no text holds.
        size, length = int(ends[d + 1] - ends[d]), diagonals + int(index.sizes[i]) - 1
        a, b = max(0, first), min(size, first + length)
        region = np.full(length, 255, np.uint8)
        region[a - first : b - first] = folded[ends[d] + a : ends[d] + b]
        hit = align(index.items[i], region.tobytes(), int(index.budgets[i]))
        if hit:
            found = hit[0], max(0, first + hit[1]), min(size, first + hit[2])
            best[d, i] = min(best.get((d, i), (1 << 30,)), found)
    return data, ends, best


def _search(shared: Broadcast[ItemIndex]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, limit=PIECE_BYTES):
            index, ids = shared.value, batch.column("doc_id")
            data, ends, best = _best_hits(batch.column("text"), index)
            if best:
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.take(pa.array([d for d, _ in best])),
                        pa.array([index.ids[i] for _, i in best], pa.int64()),
                        pa.array([data[ends[d] + s : ends[d] + e].tobytes().decode("utf-8", "ignore") for (d, _), (_, s, e) in best.items()], pa.string()),
                        pa.array([e for e, _, _ in best.values()], pa.int32()),
                    ],
                    ["doc_id", "item_id", "passage", "edits"],
                )

    return run


def _without_hits(shared: Broadcast[ItemIndex]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, limit=PIECE_BYTES):
            clean = np.ones(batch.num_rows, bool)
            clean[[d for d, _ in _best_hits(batch.column("text"), shared.value)[2]]] = False
            yield batch.filter(pa.array(clean))

    return run


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs` whose text holds no benchmark item, with or without a
    `doc_id`."""
    for index in _indexes(benchmark):
        docs = docs.mapInArrow(_without_hits(index), docs.schema)
    return docs
