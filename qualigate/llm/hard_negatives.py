"""Mine hard negatives: rows of other labels that score just below a positive.

Anchors are tied into a spanning tree of short edges. Moving from an anchor to
its neighbour changes the score of a row by at most the length of the edge times
the norm of the row, so the scores at one anchor bound those at the next. Only
rows whose bounds reach into the wanted range are scored again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Anchors that one pass over the vectors serves. They are broadcast.
BLOCK_ANCHORS = 4096


@dataclass
class AnchorTree:
    """Anchors with a minimum spanning tree; row 0 is its root."""

    ids: np.ndarray
    labels: np.ndarray
    x: np.ndarray
    edges: np.ndarray
    children: list[list[int]]

    @classmethod
    def build(cls, ids: np.ndarray, labels: np.ndarray, x: np.ndarray) -> AnchorTree:
        n, squares = len(x), (x * x).sum(axis=1)
        gap, parent, rest, order = np.full(n, np.inf), np.zeros(n, int), np.arange(1, n), [0]
        while len(rest):
            new = squares[rest] + squares[order[-1]] - 2 * (x[rest] @ x[order[-1]])
            closer = rest[new < gap[rest]]
            parent[closer], gap[closer] = order[-1], new[new < gap[rest]]
            k = int(np.argmin(gap[rest]))
            order.append(int(rest[k]))
            rest = np.delete(rest, k)
        below, children = np.ones(n, int), [[] for _ in range(n)]
        for i in reversed(order[1:]):
            below[parent[i]] += below[i]
            children[parent[i]].append(i)
        for some in children:
            some.sort(key=lambda i: -below[i])
        # Rounding must not make an edge shorter than it is.
        edges = np.sqrt(((x - x[parent]) ** 2).sum(axis=1)) * (1 + 1e-9)
        return cls(ids, labels, x, edges, children)


class RangeSearch:
    """For each anchor and range of scores, the `k` best rows seen so far."""

    def __init__(self, tree: AnchorTree, low: np.ndarray, high: np.ndarray, k: int, same_label: bool):
        self.tree, self.low, self.high, self.k, self.same_label = tree, low, high, k, same_label
        self.scores = np.full((*low.shape, k), -np.inf)
        self.ids = np.zeros((*low.shape, k), np.int64)

    def add(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray) -> None:
        """Take more rows into account."""
        norms, tree = np.sqrt((x * x).sum(axis=1)) * (1 + 1e-9), self.tree
        stack = [(0, x @ tree.x[0], np.zeros(len(x)))]
        while stack:
            i, score, spread = stack.pop()
            if i:
                score, spread = score.copy(), spread + tree.edges[i] * norms
            # A row must beat the worst that is kept for some range.
            least = np.maximum(self.low[i], self.scores[i, :, -1]).min()
            wanted = (labels == tree.labels[i]) == self.same_label
            wanted &= (ids != tree.ids[i]) & ~(score + spread < least) & ~(score - spread > self.high[i].max())
            rows = np.flatnonzero(wanted)
            score[rows], spread[rows] = x[rows] @ tree.x[i], 0
            self._keep(i, ids[rows], score[rows])
            # The child with most below it goes last, so that few arrays wait.
            stack += [(c, score, spread) for c in tree.children[i]]

    def _keep(self, i: int, ids: np.ndarray, scores: np.ndarray) -> None:
        for w, (low, high) in enumerate(zip(self.low[i], self.high[i])):
            fits = (scores >= max(low, self.scores[i, w, -1])) & (scores <= high)
            if not fits.any():
                continue
            some, its = scores[fits], ids[fits]
            if len(some) > self.k:
                top = some >= np.partition(some, -self.k)[-self.k]
                some, its = some[top], its[top]
            some, its = np.r_[self.scores[i, w], some], np.r_[self.ids[i, w], its]
            best = np.lexsort((its, -some))[: self.k]
            self.scores[i, w], self.ids[i, w] = some[best], its[best]

    def table(self) -> pa.RecordBatch:
        anchor, window, place = np.nonzero(self.scores > -np.inf)
        found = [anchor, window, self.ids[anchor, window, place], self.scores[anchor, window, place].astype(np.int64)]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], ["anchor", "window", "vec_id", "score"])


def _rows(batch: pa.RecordBatch | pa.Table, scale: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    column = batch.column("vector")
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(batch.num_rows, -1)
    return batch.column("vec_id").to_numpy(), batch.column("label").to_numpy(), np.floor(scale * x)


def _best(vectors: DataFrame, tree: AnchorTree, low: np.ndarray, high: np.ndarray, k: int, same_label: bool, scale: int) -> DataFrame:
    """The `k` best rows of each anchor and range, over all `vectors`."""
    shared = vectors.sparkSession.sparkContext.broadcast((tree, low, high))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = RangeSearch(*shared.value, k, same_label)
        for batch in batches:
            if batch.num_rows:
                search.add(*_rows(batch, scale))
        yield search.table()

    found = vectors.mapInArrow(run, "anchor long, window long, vec_id long, score long")
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256
) -> DataFrame:
    """For each row of `anchors` and each of its `positives` best rows of the
    same label, the `negatives` best rows of other labels that score between
    `low` and `high` percent of that positive.

    Both tables have `vec_id`, `embedding` and `label`. Returns `anchor_id`,
    `positive_id`, `rank` (from 1), `negative_id`, `positive_score` and
    `negative_score`. Components are rounded down to multiples of 1 / `scale`
    and counted in those, so scores are whole numbers, exact up to 2^53 and
    equal on every machine. Equal scores go by `vec_id`.

    Anchors are taken in blocks of bounded size. Each block is sent to all
    vectors, which are never shuffled; only the best rows of each task travel.

    - Rows without an id, a label or a vector, or with a missing or non-finite
      component, take no part, nor do vectors whose length differs from the
      most common one.
    - Rows with the anchor's own id are not compared with it. Repeated rows
      are found each; a repeated anchor is answered once.
    - With fewer rows than asked for, all are returned. A positive with a score
      below zero has no negatives. Empty tables give an empty result, and other
      columns are ignored.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = lambda t: t.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector")
    )
    rows, asked, result = usable(vectors), usable(anchors).distinct(), None
    size = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows, asked = (t.where(F.size("vector") == (size["n"] if size else 0)) for t in (rows, asked))
    blocks = 1 + asked.count() // BLOCK_ANCHORS
    for block in range(blocks):
        some = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).orderBy("vec_id").toArrow()
        if not some.num_rows or not size["n"]:
            continue
        tree = AnchorTree.build(*_rows(some, scale))
        every = np.full((some.num_rows, 1), np.inf)
        # At most `positives` rows for each anchor of the block.
        found = _best(rows, tree, -every, every, positives, True, scale).collect()
        score = np.full((some.num_rows, positives), np.nan)
        for r in found:
            score[r["anchor"], r["rank"] - 1] = r["score"]
        # No score lies in the range of a missing positive.
        missing = np.isnan(score)
        mined = _best(rows, tree, np.where(missing, np.inf, low * score / 100), np.where(missing, -np.inf, high * score / 100), negatives, False, scale)
        pairs = vectors.sparkSession.createDataFrame(
            [(r["anchor"], r["rank"] - 1, int(tree.ids[r["anchor"]]), r["vec_id"], r["score"]) for r in found],
            "anchor long, window long, anchor_id long, positive_id long, positive_score long",
        )
        part = mined.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"}).join(pairs, ["anchor", "window"])
        result = part if result is None else result.unionByName(part)
    columns = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    if result is None:
        return vectors.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return result.select(*columns)
