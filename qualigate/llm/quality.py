"""Score the quality of documents with a small kernel model.

Each document becomes a row of statistics of its characters and words. Random
Fourier features approximate a Gaussian kernel over them, so the kernel model
is a ridge regression whose normal equations are sums over partitions. Isotonic
regression on rows kept apart turns its output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualigate.llm.common import checkpointed
from qualigate.llm.shingles import mixed
from qualigate.llm.text_bytes import joined_bytes, pieces

# Labelled rows used at most for training and calibration together.
TRAINING_ROWS = 100_000
FOLDS = 5
# Text judged at once; its word hashes take some fifty times the space.
PIECE_BYTES = 500_000
THRESHOLD = 0.3
_FOURIER, _WIDTH, _RIDGE, _SUMS = 256, 0.15, 1.0, 16

# Classes of bytes that are counted in each document.
_CLASSES = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r", "\n", ".", ",;:", "!?", "#$%&*", "|<>[]{}=_/\\", "'\"()-"]
_CLASS_OF = np.full(256, len(_CLASSES) + 1, np.uint8)
_CLASS_OF[128:] = len(_CLASSES)
for _i, _chars in enumerate(_CLASSES):
    _CLASS_OF[list(_chars.encode())] = _i
N_STATISTICS = len(_CLASSES) + 2 + 7
# A number for each byte of a word; white space counts nothing.
_LETTERS = mixed(np.arange(1, 257, dtype=np.uint64))
_LETTERS[[9, 10, 13, 32]] = 0


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of `N_STATISTICS` numbers per text; zeros for an empty one."""
    data, ends = joined_bytes(texts)
    kinds = _CLASS_OF[data]
    n_docs, n_kinds = len(ends) - 1, len(_CLASSES) + 2
    size = np.diff(ends)

    def per_doc(marks: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(marks), ends)).astype(float)

    counts = np.stack([per_doc(kinds == k) for k in range(n_kinds)], axis=1) if n_docs else np.empty((0, n_kinds))
    gap = (kinds == 3) | (kinds == 4)
    after_gap = np.r_[True, gap[:-1]] if len(gap) else gap
    after_gap[ends[:-1][size > 0]] = True
    opens = after_gap & ~gap
    words = per_doc(opens)
    capitals = per_doc(after_gap & (kinds == 1))
    part = np.sqrt(counts / np.maximum(size, 1)[:, None])
    more = [np.log1p(size), np.log1p(words), np.log1p(size / np.maximum(words, 1)), capitals / np.maximum(words, 1)]
    return np.column_stack([part, *more, _distinct_words(data, ends, np.flatnonzero(opens)), _entropy(data, ends), _line_spread(data, ends)])


def _distinct_words(data: np.ndarray, ends: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Distinct words of each text by all its words, which start at `at`."""
    if not len(at):
        return np.zeros(len(ends) - 1)
    letters = _LETTERS[data]
    place = np.arange(len(data)) - np.repeat(np.r_[0, at], np.diff(np.r_[0, at, len(data)]))
    doc = np.searchsorted(ends, at, "right") - 1
    # White space counts nothing, so a word has one sum wherever it stands.
    sums = np.add.reduceat(letters * (2 * place.astype(np.uint64) + np.uint64(1)), at)
    pairs = np.unique(mixed(sums) ^ mixed(doc.astype(np.uint64)), return_index=True)[1]
    return np.bincount(doc[pairs], minlength=len(ends) - 1) / np.maximum(1, np.bincount(doc, minlength=len(ends) - 1))


def _entropy(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Bits for each byte of each text."""
    counts = np.array([np.bincount(data[a:b], minlength=256) for a, b in zip(ends, ends[1:])]).reshape(-1, 256)
    share = counts / np.maximum(1, counts.sum(axis=1, keepdims=True))
    return -(share * np.log2(np.where(share > 0, share, 1))).sum(axis=1)


def _line_spread(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Standard deviation of the line lengths of each text by their mean."""
    stops = np.union1d(np.flatnonzero(data == 10) + 1, ends)
    length, doc = np.diff(stops).astype(float), np.searchsorted(ends, stops[:-1], "right") - 1
    n, total, squares = (np.bincount(doc, w, minlength=len(ends) - 1) for w in (None, length, length**2))
    mean = total / np.maximum(n, 1)
    return np.sqrt(np.maximum(0, squares / np.maximum(n, 1) - mean**2)) / np.maximum(mean, 1)


def document_statistics(docs: DataFrame) -> DataFrame:
    """`doc_id` and `stats` of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, limit=PIECE_BYTES):
            rows = statistics(batch.column("text")).astype(np.float32)
            lists = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * N_STATISTICS, rows.ravel())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "stats"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, stats array<float>")


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("stats").flatten().to_numpy(zero_copy_only=False).reshape(-1, N_STATISTICS).astype(float)


@dataclass
class QualityModel:
    """Scaling, Fourier features, ridge weights and the calibration steps."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(17)
        waves = rng.normal(0, _WIDTH, (N_STATISTICS, _FOURIER))
        shifts = rng.uniform(0, 2 * np.pi, _FOURIER)
        x = np.clip((stats - self.mean) / self.scale, -8, 8)
        return np.column_stack([np.ones(len(x)), x, np.sqrt(2 / _FOURIER) * np.cos(x @ waves + shifts)])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(stats), self.knots, self.levels), 0.0, 1.0)


def isotonic(x: np.ndarray, good: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Centres and shares of the blocks whose share of good rows never falls."""
    blocks: list[list[float]] = []
    for row in zip(x * n, good, n):
        blocks.append(list(row))
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    sums = np.array(blocks)
    return sums[:, 0] / sums[:, 2], sums[:, 1] / sums[:, 2]


def _partition_sums(rows: DataFrame, model: QualityModel | None) -> np.ndarray:
    """Z'Z summed over all rows, where Z holds the features (or, without a
    model, the plain statistics), a one and the label."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            x, y = _matrix(batch), batch.column("quality").to_numpy(zero_copy_only=False)
            z = np.column_stack([model.features(x) if model else x, np.ones(len(x)), y])
            total = total + z.T @ z
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    parts = [np.frombuffer(r.sums) for r in rows.select("stats", "quality").mapInArrow(run, "sums binary").collect()]
    size = int(len(parts[0]) ** 0.5) if parts else 0
    return sum(parts).reshape(size, size) if parts else np.empty((0, 0))


def train(labelled: DataFrame) -> QualityModel:
    """Fit a model to rows of `stats`, `quality` (0 or 1) and `calibrate`.

    The rows must be bounded; they are summed in a fixed number of tasks. With
    no rows, or only one class, every score is the share of good rows (0.5
    without rows)."""
    rows = checkpointed(labelled.repartition(_SUMS))
    sums = _partition_sums(rows, None)
    blank = QualityModel(np.zeros(N_STATISTICS), np.ones(N_STATISTICS), np.zeros(1 + N_STATISTICS + _FOURIER), np.zeros(1), np.array([0.5]))
    if not len(sums):
        return blank
    n, good = sums[-2, -2], sums[-2, -1]
    if good in (0, n):
        blank.levels = np.array([good / n])
        return blank
    mean = sums[-2, :-2] / n
    scale = np.sqrt(np.maximum(np.diag(sums)[:-2] / n - mean**2, 1e-6))
    model = QualityModel(mean, scale, blank.weights, blank.knots, blank.levels)
    fitted = _partition_sums(rows.where(~F.col("calibrate")), model)
    fitted = fitted if len(fitted) else _partition_sums(rows, model)
    a, b = fitted[:-2, :-2], fitted[:-2, -1]
    model.weights = np.linalg.solve(a + _RIDGE * np.eye(len(a)), b)

    def grouped(source: DataFrame) -> list:
        scored = apply_model(source, model, "raw", "quality")
        step = F.round("score", 3)
        return scored.groupBy(step.alias("x")).agg(F.sum("quality").alias("good"), F.count("*").alias("n")).orderBy("x").collect()

    steps = grouped(rows.where("calibrate")) or grouped(rows)
    model.knots, model.levels = isotonic(*(np.array([r[k] for r in steps], float) for k in ("x", "good", "n")))
    return model


def apply_model(stats: DataFrame, model: QualityModel, method: str, *keep: str) -> DataFrame:
    """The columns `keep` of `stats`, and `score`."""
    schema = ", ".join(f"{c} {dict(stats.dtypes)[c]}" for c in keep) + ", score double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = getattr(model, method)(_matrix(batch))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(scores, pa.float64())], [*keep, "score"])

    return stats.select(*keep, "stats").mapInArrow(run, schema)


def fold(doc_id: Column) -> Column:
    """Fold of a document, from 0 to 4; labels of fold 0 are never learnt."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(FOLDS)), F.lit(-1))


def training_labels(labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """`doc_id` and `quality` of at most about `training_rows` documents to learn
    from, chosen by a hash of their id. Missing labels are left out; if a
    document has several, the majority counts."""
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.round(F.avg("quality")).alias("quality"))
    usable = checkpointed(known.where(fold(F.col("doc_id")) != 0))
    part = min(1.0, training_rows / max(1, usable.count()))
    return usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < round(part * 1_000_000))


def quality_model(stats: DataFrame, chosen: DataFrame) -> QualityModel:
    """Train on the statistics of the documents in `chosen`."""
    one_each = stats.join(chosen, "doc_id").groupBy("doc_id").agg(F.first("stats").alias("stats"), F.first("quality").alias("quality"))
    return train(one_each.select("stats", "quality", (fold(F.col("doc_id")) == 1).alias("calibrate")))


def score_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """`doc_id`, `held_out` (its label is never learnt), `score` from 0 to 1
    and `predicted`, 1 from a score of `THRESHOLD`.

    Only the text decides on a score.

    - A missing text scores as an empty one.
    - Repeated rows get equal scores; a missing `doc_id` is never held out.
    - Without labels every score is 0.5. An empty table gives an empty result.
    """
    stats = checkpointed(document_statistics(docs))
    scored = apply_model(stats, quality_model(stats, training_labels(labels, training_rows)), "score", "doc_id")
    return scored.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of `docs` whose text scores at least `THRESHOLD`, with all columns.

    A missing text is judged as an empty one, repeated rows alike, and rows
    without a `doc_id` as all others. Without labels all rows stay; an empty
    table stays empty."""
    chosen = training_labels(labels)
    # Statistics of the other documents are needed only once, when they are judged.
    known = docs.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi")
    model = quality_model(document_statistics(known), chosen)
    columns = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, limit=PIECE_BYTES):
            yield batch.filter(pa.array(model.score(statistics(batch.column("text"))) >= THRESHOLD))

    return docs.mapInArrow(run, docs.schema).select(*columns)
