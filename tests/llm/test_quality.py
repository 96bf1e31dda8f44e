"""Quality scores on held-out rows of a made-up corpus."""

from __future__ import annotations

import random
import re
import zlib

import numpy as np
import pyarrow as pa

from qualigate.llm.quality import N_STATISTICS, good_documents, isotonic, score_quality, statistics, train

LABELS = "doc_id long, quality int, toxic int, stats string"


def corpus(n):
    rng = random.Random(9)
    rows, labels = [], []
    for i in range(n):
        good = rng.random() < 0.7
        text = " ".join("".join(rng.choice("aeinrst") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(5, 80)))
        rows.append((i, text if good else rng.choice([text.upper() + "!!", text.replace(" ", "$$ "), text.replace(" ", " | ")])))
        labels.append((i, int(good), 0, "clash"))
    return rows, labels


def test_held_out_rows_are_ranked_right(spark, documents):
    rows, labels = corpus(1500)
    # Wrong labels in the held-out fold must not change any score.
    held = {i for i, _ in rows if zlib.crc32(str(i).encode()) % 5 == 0}
    flipped = [(i, 1 - q if i in held else q, t, s) for i, q, t, s in labels]
    got = {r.doc_id: r for r in score_quality(documents(rows), spark.createDataFrame(labels, LABELS)).collect()}
    again = {r.doc_id: r.score for r in score_quality(documents(rows), spark.createDataFrame(flipped, LABELS)).collect()}
    assert {i for i, r in got.items() if r.held_out} == held
    assert all(abs(again[i] - r.score) < 1e-6 and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for i, r in got.items())
    truth = {i: q for i, q, _, _ in labels}
    good, bad = ([got[i].score for i in held if truth[i] == q] for q in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.97
    kept = {r.doc_id for r in good_documents(documents(rows), spark.createDataFrame(labels, LABELS)).collect()}
    assert kept == {i for i, r in got.items() if r.predicted}


def test_statistics_equal_plain_counts():
    texts = ["one two one\nthree  one", "", None, "漢字 a\n\n\nb", "same " * 50, " lead\tand trail \n"]
    rows = statistics(pa.array(texts))
    for text, row in zip(texts, rows):
        data, words = (text or "").encode(), (text or "").split()
        share = np.array([data.count(b) for b in set(data)]) / max(1, len(data))
        lines = np.array([len(x) for x in re.findall(rb"[^\n]*\n|[^\n]+", data)] or [0.0])
        want = [len(set(words)) / max(1, len(words)), -(share * np.log2(share)).sum(), lines.std() / max(1, lines.mean())]
        assert np.allclose(row[-3:], want), text


def test_partition_sums_fit_as_one_direct_ridge_regression(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(400, N_STATISTICS)).astype(np.float32)
    y = (x[:, 0] + x[:, 1] ** 2 + rng.normal(size=400) > 1).astype(float)
    rows = [(x[i].tolist(), float(y[i]), i % 4 == 0) for i in range(400)]
    model = train(spark.createDataFrame(rows, "stats array<float>, quality double, calibrate boolean"))
    used = np.arange(400) % 4 != 0
    assert np.allclose(model.mean, x.mean(axis=0), atol=1e-5) and np.allclose(model.scale, x.std(axis=0), atol=1e-4)
    z = model.features(x[used].astype(float))
    # The same problem as least squares with one more row for each weight.
    direct = np.linalg.lstsq(np.r_[z, np.eye(z.shape[1])], np.r_[y[used], np.zeros(z.shape[1])], rcond=None)[0]
    assert np.allclose(model.weights, direct, atol=1e-6)


def test_isotonic_steps_never_fall():
    x, level = isotonic(np.arange(6.0), np.array([0, 3, 1, 4, 4, 10.0]), np.full(6, 10.0))
    assert (np.diff(level) >= 0).all() and (np.diff(x) > 0).all()


def test_odd_rows(spark, documents):
    rows, labels = corpus(300)
    rows += [(400, None), (401, ""), (None, "a b"), (0, rows[0][1]), (402, "word " * 100_000)]
    labels += [(400, None, None, None), (None, 1, 0, None), labels[0]]
    got = score_quality(documents(rows), spark.createDataFrame(labels, LABELS)).collect()
    assert len(got) == len(rows) and all(r.score is not None and r.held_out is not None for r in got)
    assert {r.score for r in score_quality(documents(rows), spark.createDataFrame([], LABELS)).collect()} == {0.5}
    assert score_quality(documents([]), spark.createDataFrame(labels, LABELS)).collect() == []
    assert good_documents(documents([]), spark.createDataFrame(labels, LABELS)).collect() == []
    assert good_documents(documents(rows), spark.createDataFrame([], LABELS)).count() == len(rows)
