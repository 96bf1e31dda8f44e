"""Vector search against all cosines."""

from __future__ import annotations

import numpy as np

from qualigate.llm.vector_search import BinaryCoder, SubstringIndex, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, label int, shard int, block string"


def table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], 0, 1, "clash") for i, v in rows], SCHEMA)


def exact(rows, asked, k=5):
    good = [(i, np.float32(v).astype(float)) for i, v in rows if i is not None and v is not None and None not in list(v) and np.isfinite(np.array(v, float)).all() and np.any(v)]
    cosine = lambda a, b: (a * b).sum() / np.sqrt((a * a).sum() * (b * b).sum())
    return {i: sorted((-round(cosine(v, w), 12), j) for j, w in good if j != i)[:k] for i, v in good if i in asked}


def test_recall_and_ties(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=32)) for i in range(2500)]
    rows += [(3000 + i, rows[10][1]) for i in range(900)]  # a hot group of equal vectors
    asked = set(range(0, 2500, 50)) | {10, 3000}
    df = table(spark, rows)
    got = {}
    for r in nearest_neighbours(df, df.where(df.vec_id.isin(list(asked)))).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((-round(r.score, 12), r.vec_id))
    want = exact(rows, asked)
    assert set(got) == asked and all(len(v) == 5 for v in got.values())
    assert sum(len(set(want[q]) & set(got[q])) for q in asked) >= 0.9 * 5 * len(asked)
    assert got[10] == want[10] and got[3000] == want[3000]


def test_every_code_within_the_radius_is_found():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(500, 16))
    index = SubstringIndex(BinaryCoder.fit(x, 5), np.arange(500), x)
    bits = np.unpackbits(index.codes.view(np.uint8), axis=1)
    for radius in (0, 7, 20, 40):
        assert set(index.within(index.codes[3], radius)) == set(np.flatnonzero((bits != bits[3]).sum(axis=1) <= radius))


def test_unusable_vectors_and_few_candidates(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1, 0]), (1, [2, 0]), (2, [0, 1]), (3, None), (4, [0, 0]), (5, [nan, 1]), (6, [inf, 1]), (7, [None, 1]), (8, [1, 2, 3]), (None, [1, 1])]
    df = table(spark, rows)
    got = [tuple(r) for r in nearest_neighbours(df, df).orderBy("query_id", "rank").collect()]
    assert got == [(0, 1, 1, 1.0), (0, 2, 2, 0.0), (1, 1, 0, 1.0), (1, 2, 2, 0.0), (2, 1, 0, 0.0), (2, 2, 1, 0.0)]
    assert nearest_neighbours(table(spark, []), df).collect() == []
    assert nearest_neighbours(df, table(spark, [])).collect() == []
