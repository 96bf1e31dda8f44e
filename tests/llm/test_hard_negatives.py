"""Hard negatives against all scores."""

from __future__ import annotations

import numpy as np

from qualigate.llm.hard_negatives import AnchorTree, RangeSearch, mine_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, anchor int, window string, rank int"


def table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], label, 1, "clash", 2) for i, v, label in rows], SCHEMA)


def exact(rows, asked, positives=5, negatives=10):
    rows = [(i, np.floor(256 * np.float32(v).astype(float)).astype(int), label) for i, v, label in rows]
    found = []
    for a, x, label in [r for r in rows if r[0] in asked]:
        scored = sorted((-int(x @ y), i, other) for i, y, other in rows if i != a)
        for s, p, _ in [r for r in scored if r[2] == label][:positives]:
            fits = [(n, i) for n, i, other in scored if other != label and 30 * -s <= 100 * -n <= 90 * -s][:negatives]
            found += [(a, p, rank, i, -s, -n) for rank, (n, i) in enumerate(fits, 1)]
    return sorted(found)


def test_equals_all_scores(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 8))
    rows = [(i, centres[i % 6] + rng.normal(size=8) * 0.3, int(rng.integers(4))) for i in range(700)]
    rows += [(1000 + i, rows[0][1], i % 2) for i in range(400)]  # a hot vector with ties
    df, asked = table(spark, rows).repartition(5), set(range(0, 700, 20)) | {1000}
    got = mine_negatives(df, df.where(df.vec_id.isin(list(asked))))
    assert sorted(map(tuple, got.collect())) == exact(rows, asked)


def test_bounds_spare_rows_far_from_the_range():
    rng = np.random.default_rng(5)
    centres = np.floor(rng.normal(size=(8, 16)) * 200)
    x = np.floor(np.repeat(centres, 300, axis=0) + rng.normal(size=(2400, 16)) * 4)
    ids = np.arange(len(x))
    tree = AnchorTree.build(ids[::50], ids[::50] % 2, x[::50])
    high = (tree.x**2).sum(axis=1, keepdims=True)
    search = RangeSearch(tree, 0.8 * high, 0.9 * high, 5, False)
    scored = []
    search._keep = lambda i, ids, scores: scored.append(len(ids))
    search.add(ids, ids % 2, x)
    assert sum(scored) < 0.5 * len(tree.ids) * len(x) / 2


def test_unusable_rows_and_empty_tables(spark):
    nan, inf = float("nan"), float("inf")
    good = [(0, [1, 0], 1), (1, [1, 0.1], 1), (2, [0.5, 0], 2), (3, [0, 0], 2), (4, [-1, 0], 1)]
    odd = [(5, None, 1), (6, [nan, 1], 2), (7, [inf, 1], 2), (8, [None, 1], 2), (9, [0.5, 0], None), (10, [1, 2, 3], 2), (None, [0.5, 0], 2)]
    df = table(spark, good + odd)
    assert sorted(map(tuple, mine_negatives(df, df).collect())) == exact(good, {0, 1, 2, 3, 4})
    assert mine_negatives(table(spark, []), df).collect() == []
    assert mine_negatives(df, table(spark, [])).collect() == []


def test_anchors_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr("qualigate.llm.hard_negatives.BLOCK_ANCHORS", 10)
    rng = np.random.default_rng(6)
    rows = [(i, rng.normal(size=4), i % 3) for i in range(60)]
    df = table(spark, rows)
    assert sorted(map(tuple, mine_negatives(df, df).collect())) == exact(rows, set(range(60)))
