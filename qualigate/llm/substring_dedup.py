"""Remove long passages that an earlier document already holds.

Every string of `LENGTH` bytes has an anchor: the place in it with the lowest
hash of `ANCHOR` bytes. Equal strings have equal anchors, so it is enough to
index the suffixes at anchors, about one in twenty-two, each with the few bytes
around it that its strings cover.

Some anchors, such as the end of one common word and the start of the next,
stand in a fixed share of all text. Strings with such an anchor are dealt by a
second, longer one, `LONG_ANCHOR` bytes with the lowest hash, which equal
strings share as well. A sample of the documents shows which anchors are common;
it decides where strings meet, not which are found.

Suffixes are grouped by anchor and compared by hashes of their strings, not
sorted as a whole. Documents that fit one batch are matched in one scan. With
more batches the index is a family of levels: each new batch is matched with
itself and with all levels. Then it becomes a level, and levels of equal size merge, so a suffix is
rewritten only as often as the index doubles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualigate.llm.common import checkpointed
from qualigate.llm.shingles import mixed
from qualigate.llm.text_bytes import joined_bytes, pieces
from qualigate.sources.workspace import fresh_work_path

LENGTH = 50
ANCHOR = 8
LONG_ANCHOR = 32
# Text whose suffixes are sorted together, and text for each group of suffixes.
BATCH_BYTES = 2 << 40
GROUP_BYTES = 12_000_000
MIN_GROUPS = 64
# An anchor is common if its stretches would fill this share of a group. Up to
# so many are told apart, by a sample of so much text or a share of all text.
COMMON_SHARE = 1.0
COMMON_ANCHORS = 1_000_000
SAMPLE_BYTES = 4 << 30
SAMPLE_SHARE = 0.02
# Times that an anchor must be seen in the sample.
_SEEN = 8
# Parts of a group whose strings are compared at once.
_SLICES = 16
# Text handled at once; its hashes take some forty times the space.
_PIECE_BYTES = 3_000_000

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))
_CODEC = pa.Codec("zstd", compression_level=9)
_ROWS = "bucket int, payload binary"
_HEADER = np.dtype([("doc", "<u4"), ("start", "<u4"), ("left", "u1"), ("windows", "u1")])


def _hash_at(data: np.ndarray, at: np.ndarray | None = None) -> np.ndarray:
    """A hash of the `ANCHOR` bytes at each position."""
    n = len(data) - ANCHOR + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    eight = np.ndarray((n + ANCHOR - 8,), "<u8", np.ascontiguousarray(data), strides=(1,))
    one, two = (eight[:n], eight[ANCHOR - 8 :]) if at is None else (eight[at], eight[at + ANCHOR - 8])
    x = one * np.uint64(_BASE) + two
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


class _Ranges:
    """Hashes of any ranges of some bytes, from running sums."""

    def __init__(self, data: np.ndarray):
        powers = np.cumprod(np.full(len(data) + 1, _BASE, np.uint64))
        self.sums = np.r_[np.uint64(0), np.cumsum(_VALUES[data] * powers[:-1], dtype=np.uint64)]
        self.back = np.cumprod(np.full(len(data) + 1, _INVERSE, np.uint64))

    def __call__(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mixed((self.sums[stop] - self.sums[start]) * self.back[start])


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the ranges that begin at `starts`."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _lowest(hashes: np.ndarray, window: int) -> np.ndarray:
    """Place of the lowest hash in each `window` of them; the first of equals."""
    low = (hashes & np.uint64(0xFFFFFFFF << 32)) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span * 2 <= window:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    return np.minimum(low[: len(low) - window + span], low[window - span :])


def anchored(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First string, anchor and number of strings of each run of strings with
    one anchor, within each text."""
    size = np.diff(ends) - LENGTH + 1
    places = _spread(ends[:-1][size > 0], size[size > 0])
    if not len(places):
        return places, places, places
    return _runs(places, (_lowest(_hash_at(data), LENGTH - ANCHOR + 1)[places] & np.uint64(0xFFFFFFFF)).astype(np.int64))


def _runs(places: np.ndarray, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    new = np.flatnonzero(np.r_[True, (anchors[1:] != anchors[:-1]) | (places[1:] != places[:-1] + 1)])
    return places[new], anchors[new], np.diff(np.r_[new, len(places)])


def dealt(data: np.ndarray, ends: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """`anchored`, with strings at `common` anchors (sorted hashes) cut anew by
    their long anchors, and the hash that each run is dealt by."""
    first, anchor, windows = anchored(data, ends)
    key = _hash_at(data, anchor)
    if not len(common) or not len(first):
        return first, anchor, windows, key
    split = common[np.minimum(np.searchsorted(common, key), len(common) - 1)] == key
    if not split.any():
        return first, anchor, windows, key
    # The stretches of these strings, one after the other.
    size = windows[split] + LENGTH - 1
    source = _spread(first[split], size)
    text, at = data[source], np.cumsum(size) - size
    begin = _spread(at, windows[split])
    hashes = _Ranges(text)(np.arange(len(text) - LONG_ANCHOR + 1), np.arange(LONG_ANCHOR, len(text) + 1))
    low = (_lowest(hashes, LENGTH - LONG_ANCHOR + 1)[begin] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    start, long_, n = _runs(begin, low)
    parts = [(first[~split], source[start]), (anchor[~split], source[long_]), (windows[~split], n), (key[~split], hashes[long_])]
    first, anchor, windows, key = (np.concatenate(p) for p in parts)
    order = np.argsort(first, kind="stable")
    return first[order], anchor[order], windows[order], key[order]


def common_anchors(docs: DataFrame, total: int, groups: int) -> np.ndarray:
    """Hashes of the anchors whose stretches would crowd a group, in order."""
    share = min(SAMPLE_SHARE, SAMPLE_BYTES / max(total, 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, limit=_PIECE_BYTES):
            data, ends = joined_bytes(batch.column("text"))
            first, anchor, windows = anchored(data, ends)
            # Equal stretches enter a group once, so they count once.
            _, one = np.unique(_Ranges(data)(first, first + windows + LENGTH - 1), return_index=True)
            key, n = np.unique(_hash_at(data, anchor[one]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n)], ["key", "n"])

    drawn = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < max(1, round(share * 1_000_000))).select("text")
    counts = drawn.mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= _SEEN)
    # An anchor serves half as many strings as it has places in a string.
    stretches = total * share * 2 / (LENGTH - ANCHOR + 2)
    often = counts.where(F.col("n") >= COMMON_SHARE * stretches / groups).orderBy(F.desc("n"), "key").limit(COMMON_ANCHORS)
    return np.sort(np.array([r.key for r in often.select("key").collect()], np.int64).view(np.uint64))



def _bytes_apart(x: np.ndarray) -> bytes:
    """All first bytes of the numbers, then all second bytes: they pack better."""
    return x.view(np.uint8).reshape(len(x), x.itemsize).T.tobytes()


def _bytes_together(raw: bytes, kind: np.dtype, n: int, at: int) -> np.ndarray:
    return np.frombuffer(raw, np.uint8, n * kind.itemsize, at).reshape(kind.itemsize, n).T.copy().view(kind).ravel()


def _pack(ids: np.ndarray, hashes: np.ndarray, head: np.ndarray, text: bytes) -> bytes:
    """Suffixes, in the order of their documents, as one compressed block."""
    used, doc = np.unique(head["doc"], return_inverse=True)
    columns = [np.diff(doc, prepend=-1).astype(np.uint8), np.diff(ids[used], prepend=0), hashes[used].astype("<u4"), *(np.ascontiguousarray(head[c]) for c in _HEADER.names[1:])]
    raw = np.array([len(used), len(head)], "<i8").tobytes() + b"".join(map(_bytes_apart, columns)) + text
    return np.int64(len(raw)).tobytes() + _CODEC.compress(raw, asbytes=True)


def _unpack(block: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    raw = _CODEC.decompress(block[8:], int(np.frombuffer(block, "<i8", 1)[0]), asbytes=True)
    n_docs, n = map(int, np.frombuffer(raw, "<i8", 2))
    at, found = 16, []
    for kind, size in [("u1", n), ("<i8", n_docs), ("<u4", n_docs), *((_HEADER[c], n) for c in _HEADER.names[1:])]:
        found.append(_bytes_together(raw, np.dtype(kind), size, at))
        at += size * np.dtype(kind).itemsize
    head = np.empty(n, _HEADER)
    head["doc"] = np.cumsum(found[0], dtype=np.int64) - 1
    for name, values in zip(_HEADER.names[1:], found[3:]):
        head[name] = values
    return np.cumsum(found[1]), found[2].astype(np.int64), head, np.frombuffer(raw, np.uint8, -1, at)


def _span_rows(ids: np.ndarray, hashes: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Spans of each document as one value: its starts, then its stops."""
    order = np.lexsort((start, hashes, ids))
    ids, hashes, start, stop = ids[order], hashes[order], start[order].astype("<u4"), stop[order].astype("<u4")
    cut = np.flatnonzero(np.r_[True, (ids[1:] != ids[:-1]) | (hashes[1:] != hashes[:-1])]) if len(ids) else np.empty(0, int)
    return ids[cut], hashes[cut], [start[a:b].tobytes() + stop[a:b].tobytes() for a, b in zip(cut, np.r_[cut[1:], len(ids)])]


def _text_hash() -> Column:
    """Tells rows with one `doc_id` apart."""
    return F.xxhash64("text").bitwiseAND(F.lit(0xFFFFFFFF))


def suffixes(docs: DataFrame, groups: int, common: np.ndarray) -> DataFrame:
    """The anchored suffixes of `docs`, packed by `bucket`.

    Of equal stretches in one piece of the input only the one with the smallest
    `doc_id` enters a bucket. The others are known to repeat; they travel as
    finished spans under negative buckets. So the most common passage brings
    each bucket one suffix for each piece, not for each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, limit=_PIECE_BYTES):
            data, ends = joined_bytes(batch.column("text"))
            ids, hashes = (batch.column(c).to_numpy() for c in ("doc_id", "text_hash"))
            first, anchor, windows, key = dealt(data, ends, common)
            if not len(first):
                continue
            doc = np.searchsorted(ends, first, "right") - 1
            whole = _Ranges(data)(first, first + windows + LENGTH - 1)
            order = np.lexsort((ids[doc], whole))
            opens = np.r_[True, whole[order][1:] != whole[order][:-1]]
            least = np.empty(len(first), np.int64)
            least[order] = ids[doc[order]][np.flatnonzero(opens)[np.cumsum(opens) - 1]]
            known = ids[doc] > least
            bucket = ((key >> np.uint64(8)) % np.uint64(groups)).astype(np.int64)
            rows = []
            at = first - ends[doc]
            for i, h, spans in zip(*_span_rows(ids[doc[known]], hashes[doc[known]], at[known], (at + windows + LENGTH - 1)[known])):
                rows.append((-1 - int(i ^ h) % groups, np.array([i, h], "<i8").tobytes() + spans))
            head = np.empty(len(first), _HEADER)
            head["doc"], head["start"], head["left"], head["windows"] = doc, at, anchor - first, windows
            open_ = np.flatnonzero(~known)
            open_ = open_[np.argsort(bucket[open_], kind="stable")]
            cut = np.flatnonzero(np.r_[True, np.diff(bucket[open_]) != 0]) if len(open_) else []
            for a, b in zip(cut, np.r_[cut[1:], len(open_)].astype(int)):
                part = open_[a:b]
                text = data[_spread(first[part], windows[part] + LENGTH - 1)].tobytes()
                rows.append((int(bucket[part[0]]), _pack(ids, hashes, head[part], text)))
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary())], ["bucket", "payload"])

    return docs.select("doc_id", "text", _text_hash().alias("text_hash")).mapInArrow(run, _ROWS)


def _repeats(ids: np.ndarray, head: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffix, start and stop (within its stretch) of each run of strings that
    a smaller document also holds."""
    size = head["windows"].astype(np.int64) + LENGTH - 1
    at = np.cumsum(size) - size
    key = _hash_at(text, at + head["left"])
    parts = []
    for i in range(_SLICES):
        use = np.flatnonzero((key >> np.uint64(40)) % np.uint64(_SLICES) == i)
        if len(use):
            own, start, stop = _matches(ids[use], key[use], head["windows"][use].astype(np.int64), size[use], at[use], text)
            parts.append((use[own], start, stop))
    return tuple(np.concatenate(x) for x in zip(*parts))


def _matches(ids: np.ndarray, key: np.ndarray, windows: np.ndarray, size: np.ndarray, at: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """`_repeats` for suffixes with some of the anchors, whose stretches lie in
    `text` at the given places."""
    order = np.argsort(key, kind="stable")
    edge = np.flatnonzero(np.r_[True, key[order][1:] != key[order][:-1]])
    several = np.minimum.reduceat(ids[order], edge) < np.maximum.reduceat(ids[order], edge)
    use = order[np.repeat(several, np.diff(np.r_[edge, len(order)]))]
    if not len(use):
        return use, use, use
    # From here on only the stretches whose anchors several documents share.
    windows, size = windows[use], size[use]
    text, at = text[_spread(at[use], size)], np.cumsum(size) - size
    owner = np.repeat(np.arange(len(use)), windows)
    begin = _spread(at, windows)
    string = _Ranges(text)(begin, begin + LENGTH)
    order = np.argsort(string, kind="stable")
    edge = np.flatnonzero(np.r_[True, string[order][1:] != string[order][:-1]])
    least = np.empty(len(string), np.int64)
    holder = ids[use][owner]
    least[order] = np.repeat(np.minimum.reduceat(holder[order], edge), np.diff(np.r_[edge, len(order)]))
    hit = np.flatnonzero(holder > least)
    if not len(hit):
        return hit, hit, hit
    new = np.flatnonzero(np.r_[True, (np.diff(hit) != 1) | (np.diff(owner[hit]) != 0)])
    last = np.r_[new[1:], len(hit)] - 1
    own = owner[hit[new]]
    return use[own], begin[hit[new]] - at[own], begin[hit[last]] - at[own] + LENGTH


def _gathered(payloads: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Id and text hash, header and bytes of all suffixes of some blocks."""
    blocks = [_unpack(p) for p in payloads]
    ids, hashes = (np.concatenate([b[i][b[2]["doc"]] for b in blocks]) for i in (0, 1))
    return ids, hashes, np.concatenate([b[2] for b in blocks]), np.concatenate([b[3] for b in blocks])


def repeated_spans(levels: list[DataFrame], batch: DataFrame) -> DataFrame:
    """`doc_id`, `text_hash` and `spans` of the documents of `batch`, matched
    with themselves and with the documents of `levels`."""
    rows = batch.select("bucket", "payload", F.lit(True).alias("new"))
    for level in levels:
        rows = rows.unionAll(level.select("bucket", "payload", F.lit(False)))

    def run(key: tuple, group: pa.Table) -> pa.Table:
        payloads, new = group.column("payload").to_pylist(), group.column("new").to_pylist()
        if key[0].as_py() < 0:
            ids, hashes = np.array([np.frombuffer(p, "<i8", 2) for p in payloads]).T
            spans = [p[16:] for p in payloads]
        else:
            order = [p for p, n in zip(payloads, new) if n] + [p for p, n in zip(payloads, new) if not n]
            fresh = sum(len(_unpack(p)[2]) for p, n in zip(payloads, new) if n) if not all(new) else None
            ids, hashes, head, text = _gathered(order)
            own, start, stop = _repeats(ids, head, text)
            if fresh is not None:
                own, start, stop = (x[own < fresh] for x in (own, start, stop))
            base = head["start"][own].astype(np.int64)
            ids, hashes, spans = _span_rows(ids[own], hashes[own], base + start, base + stop)
        return pa.table({"doc_id": pa.array(ids, pa.int64()), "text_hash": pa.array(hashes, pa.int64()), "spans": pa.array(spans, pa.binary())})

    return rows.groupBy("bucket").applyInArrow(run, "doc_id long, text_hash long, spans binary")


class SuffixLevels:
    """The levels of the index, each with the number of batches it holds."""

    def __init__(self, spark):
        self.spark, self.levels = spark, []

    def _store(self, rows: DataFrame) -> DataFrame:
        path = fresh_work_path(self.spark, "suffixes")
        rows.where("bucket >= 0").write.parquet(path)
        return self.spark.read.schema(_ROWS).parquet(path)

    def add(self, batch: DataFrame) -> None:
        """Make `batch` a level; while the last two hold as much, merge them."""
        self.levels.append((1, self._store(batch)))
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (n, a), (_, b) = self.levels.pop(), self.levels.pop()
            self.levels.append((2 * n, self._store(a.unionAll(b).groupBy("bucket").applyInArrow(_merge, _ROWS))))

    def tables(self) -> list[DataFrame]:
        return [table for _, table in self.levels]


def _merge(key: tuple, group: pa.Table) -> pa.Table:
    """One block of all suffixes of a bucket; of equal stretches the one of the
    smallest document stays."""
    ids, hashes, head, text = _gathered(group.column("payload").to_pylist())
    size = head["windows"].astype(np.int64) + LENGTH - 1
    at = np.cumsum(size) - size
    whole = _Ranges(text)(at, at + size)
    order = np.lexsort((ids, whole))
    keep = np.sort(order[np.r_[True, whole[order][1:] != whole[order][:-1]]])
    head = head[keep]
    head["doc"] = np.arange(len(keep))
    block = _pack(ids[keep], hashes[keep], head, text[_spread(at[keep], size[keep])].tobytes())
    return pa.table({"bucket": pa.array([key[0].as_py()], pa.int32()), "payload": pa.array([block], pa.binary())})


def _without(text: bytes, spans: list[bytes]) -> tuple[bytes, int, int]:
    """`text` without its spans, the bytes removed and the number of runs."""
    starts, stops = np.concatenate([np.frombuffer(s, "<u4").reshape(2, -1) for s in spans], axis=1).astype(np.int64)
    order = np.argsort(starts, kind="stable")
    starts, stops = starts[order], np.maximum.accumulate(stops[order])
    new = np.r_[True, starts[1:] > stops[:-1]]
    first, last = starts[new], stops[np.r_[np.flatnonzero(new)[1:] - 1, len(stops) - 1]]
    cuts = [0, *np.column_stack([first, last]).ravel().tolist(), len(text)]
    return b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2])), int((last - first).sum()), len(first)


def remove_repeats(docs: DataFrame, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Documents without the bytes of every `LENGTH`-byte string that also
    starts in a document with a smaller `doc_id`.

    Returns `doc_id`, `n_bytes`, `n_removed`, `n_spans` (runs removed) and
    `kept`, the remaining bytes, which may cut a character in two. Strings are
    judged on the input, so the order of removal makes no difference.

    - A missing text is empty; texts under `LENGTH` bytes stay whole.
    - Rows with one `doc_id` are not compared with each other. Rows without a
      `doc_id` stay whole and remove nothing.
    - An empty table gives an empty result; other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    known = docs.where("doc_id IS NOT NULL")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = 1 + total // batch_bytes
    groups = max(MIN_GROUPS, total // n // GROUP_BYTES)
    common = common_anchors(known, total, groups)
    cuts = known.agg(F.percentile_approx("doc_id", [i / n for i in range(1, n)], 10_000)).first()[0] or [] if n > 1 else []
    index, found = SuffixLevels(docs.sparkSession), None
    for low, high in zip([None, *cuts], [*cuts, None]):
        part = known if low is None else known.where(F.col("doc_id") > low)
        part = part if high is None else part.where(F.col("doc_id") <= high)
        batch = suffixes(part, groups, common)
        if high is not None:
            batch = checkpointed(batch)
        spans = repeated_spans(index.tables(), batch)
        found = spans if found is None else found.unionAll(spans)
        if high is not None:
            index.add(batch)
    merged = found.groupBy("doc_id", "text_hash").agg(F.collect_list("spans").alias("spans"))
    rows = docs.withColumn("text_hash", _text_hash()).join(merged, ["doc_id", "text_hash"], "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            texts = [(t or "").encode() for t in batch.column("text").to_pylist()]
            done = [_without(t, s) if s else (t, 0, 0) for t, s in zip(texts, batch.column("spans").to_pylist())]
            numbers = [pa.array(x, pa.int64()) for x in ([len(t) for t in texts], [d[1] for d in done], [d[2] for d in done])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *numbers, pa.array([d[0] for d in done], pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return rows.select("doc_id", "text", "spans").mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
