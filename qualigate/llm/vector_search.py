"""Nearest vectors by cosine, found through multi-index hashing.

Learned rotations turn each vector into a binary code whose bits differ about
as often as the angle is wide. Codes are split into 16-bit substrings, each
with an index of its own. If two codes differ in at most r bits, at least one
of m substrings differs in at most r / m bits, so probing the near values of
each substring finds every code within r. Those vectors are then compared in
double precision.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Vectors for learning the rotations and the radius.
SAMPLE_ROWS = 10_000
CODE_BITS = 128
# Share of true neighbours in the sample that the radius must reach.
REACH = 0.99
INDEX_ROWS, QUERY_ROWS = 4096, 4096
_BITS_SET = np.array([bin(i).count("1") for i in range(1 << 16)], np.uint8)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


@dataclass
class BinaryCoder:
    """Rotations from vectors to codes, and the radius to search."""

    rotations: np.ndarray
    radius: int

    @classmethod
    def fit(cls, sample: np.ndarray, k: int) -> BinaryCoder:
        """Turn axes until the signs of the rotated vectors lie close to the
        vectors themselves, from several random starts."""
        x, rng, turns = _unit(sample), np.random.default_rng(7), []
        for _ in range(-(-CODE_BITS // x.shape[1])):
            turn = np.linalg.qr(rng.normal(size=(x.shape[1], x.shape[1])))[0]
            for _ in range(20):
                u, _, v = np.linalg.svd(x.T @ np.sign(x @ turn))
                turn = u @ v
            turns.append(turn)
        coder = cls(np.concatenate(turns, axis=1)[:, :CODE_BITS], CODE_BITS)
        some, codes = x[:500], coder.codes(sample)
        near = np.argsort(-(some @ x.T), axis=1)[:, 1 : k + 1]
        apart = _BITS_SET[codes[:500, None] ^ codes[near]].sum(axis=2)
        # Neighbours in all vectors are at least as near as those in a sample.
        coder.radius = int(np.quantile(apart, REACH)) if apart.size else CODE_BITS
        return coder

    def codes(self, x: np.ndarray) -> np.ndarray:
        """`CODE_BITS` / 16 substrings of each vector's code."""
        bits = (x @ self.rotations > 0).astype(np.uint8)
        bits = np.pad(bits, ((0, 0), (0, CODE_BITS - bits.shape[1])))
        return np.packbits(bits, axis=1).view(np.uint16)


class SubstringIndex:
    """Vectors of one shard, with the values of each substring."""

    def __init__(self, coder: BinaryCoder, ids: np.ndarray, x: np.ndarray):
        self.coder, self.ids, self.x = coder, ids, x
        self.norms, self.codes = np.sqrt((x * x).sum(axis=1)), coder.codes(x)
        self.values = [np.unique(c, return_inverse=True) for c in self.codes.T]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows whose code differs from `code` in at most `radius` bits."""
        probe = radius // len(code)
        seen = np.zeros(len(self.ids), bool)
        for (values, row_value), part in zip(self.values, code):
            seen |= (_BITS_SET[values ^ part] <= probe)[row_value]
        rows = np.flatnonzero(seen)
        return rows[_BITS_SET[self.codes[rows] ^ code].sum(axis=1) <= radius]

    def nearest(self, query_id: int, query: np.ndarray, code: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the `k` nearest rows, without the query's own.
        The radius grows until it holds `k` rows or all."""
        radius = self.coder.radius
        while True:
            rows = self.within(code, radius)
            rows = rows[self.ids[rows] != query_id]
            if len(rows) >= k or radius >= CODE_BITS:
                break
            radius = min(CODE_BITS, radius + 8)
        # Summed row by row, so equal vectors get equal scores.
        scores = (self.x[rows] * query).sum(axis=1) / (self.norms[rows] * np.sqrt((query * query).sum()))
        best = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows[best]], scores[best]


def _vectors(table: pa.Table) -> np.ndarray:
    flat = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(table.num_rows, -1)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """`vec_id` and `vector` of the rows that have a direction: no missing or
    non-finite component, and not all zero."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull())
    return rows.where(finite & F.exists(vector, lambda x: x != 0)).select("vec_id", F.col("embedding").alias("vector"))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The `k` nearest `vectors` of each row of `queries`: `query_id`, `rank`
    (from 1), `vec_id`, `score` (cosine). Equal scores go by `vec_id`.

    Both tables have `vec_id` and `embedding`. The index is cut into shards of
    bounded size and the queries into blocks; each task searches one shard for
    one block, and only its `k` best rows travel on.

    - Vectors that are missing, all zero, or hold missing or non-finite
      components take no part, nor do vectors whose length differs from the
      most common one.
    - A row never finds rows with its own id. Repeated rows of `vectors` are
      found each; a repeated query is answered once for each row.
    - With fewer than `k` candidates all are returned; an empty table gives an
      empty result. Other columns are ignored.
    """
    rows, asked = usable_vectors(vectors), usable_vectors(queries)
    sizes = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], schema)
    rows, asked = (t.where(F.size("vector") == sizes["n"]) for t in (rows, asked))
    part = min(1.0, SAMPLE_ROWS / sizes["count"])
    drawn = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < max(1, round(part * 1_000_000))).distinct()
    sample = np.array([r.vector for r in drawn.select("vector").limit(2 * SAMPLE_ROWS).collect()], float).reshape(-1, sizes["n"])
    coder = BinaryCoder.fit(sample if len(sample) else np.eye(sizes["n"]), k)

    shards, blocks = 1 + sizes["count"] // INDEX_ROWS, 1 + asked.count() // QUERY_ROWS
    row = F.monotonically_increasing_id()
    spread = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    index = rows.withColumn("shard", row % shards).withColumn("block", spread(blocks))
    wanted = asked.withColumn("row", row).withColumn("block", F.col("row") % blocks).withColumn("shard", spread(shards))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            shard, x = SubstringIndex(coder, left.column("vec_id").to_numpy(), _vectors(left)), _vectors(right)
            for i, line, query, code in zip(right.column("vec_id").to_pylist(), right.column("row").to_pylist(), x, coder.codes(x)):
                found += [(i, line, int(v), float(s)) for v, s in zip(*shard.nearest(i, query, code, k))]
        columns = list(zip(*found)) or [[], [], [], []]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.float64()]
        return pa.table({n: pa.array(c, t) for n, c, t in zip(["query_id", "row", "vec_id", "score"], columns, kinds)})

    pairs = index.groupBy("shard", "block").cogroup(wanted.groupBy("shard", "block"))
    best = pairs.applyInArrow(search, "query_id long, row long, vec_id long, score double")
    order = Window.partitionBy("query_id", "row").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
