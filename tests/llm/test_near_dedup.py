"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np

from qualigate.llm.components import connected_components
from qualigate.llm.near_dedup import estimate, find_near_duplicates, registers, without_near_duplicates


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}


def expected(rows):
    sets, group = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}
    for i in sets:
        for j in sets:
            if i < j and 100 * len(sets[i] & sets[j]) >= 75 * max(1, len(sets[i] | sets[j])):
                a, b = sorted((group[i], group[j]))
                group = {k: a if g == b else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def edited(rng, words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return words


def test_matches_comparison_of_all_pairs(documents):
    rng, rows = random.Random(6), []
    for _ in range(12):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([7, 60, 400]))]
        rows += [edited(rng, base, rng.randint(0, 1 + len(base) // 25)) for _ in range(rng.randint(1, 14))]
    rng.shuffle(rows)
    rows = [(i, rng.choice([" ", "\n", "\t "]).join(w)) for i, w in enumerate(rows)]
    rows += [(900, ""), (901, None), (902, "three short words"), (903, "Three SHORT words"), (904, "É a b c d e"), (905, "é a b c d e")]
    want = expected(rows)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in find_near_duplicates(documents(rows)).collect()}
    assert got == want
    assert {r.doc_id for r in without_near_duplicates(documents(rows)).collect()} == {i for i, w in want.items() if w[2]}


def test_repeated_rows_and_missing_ids(documents):
    rows = [(5, "a b c d e f"), (5, "a b c d e f"), (3, "a b c d e f"), (None, "a b c d e f"), (1, "x")]
    got = sorted((r.doc_id or 0, r.component_id, r.kept) for r in find_near_duplicates(documents(rows)).collect())
    assert got == [(0, None, True), (1, 1, True), (3, 3, True), (5, 3, False), (5, 3, False)]
    assert sorted(r.doc_id or 0 for r in without_near_duplicates(documents(rows)).collect()) == [0, 1, 3]
    assert find_near_duplicates(documents([])).collect() == []


def test_different_texts_under_one_id_all_stay(documents):
    rows = [(1, "a b c d e f"), (1, "u v w x y z"), (1, "u v w x y z"), (1, None), (2, "a b c d e f"), (3, "k l m n o p"), (3, "k l m n o p")]
    got = sorted(r.text or "" for r in without_near_duplicates(documents(rows)).collect())
    assert got == ["", "a b c d e f", "k l m n o p", "u v w x y z"]


def test_registers_merge_and_estimate():
    rng = np.random.default_rng(3)
    x = rng.integers(0, 2**64, 4000, np.uint64, endpoint=False)
    a, b = x[:3000], x[500:]
    assert (np.maximum(registers(a), registers(b)) == registers(x)).all()
    guess = estimate(registers(a)[None], registers(b)[None], np.array([3000.0]), np.array([3500.0]))[0]
    assert abs(guess - 2500 / 4000) < 0.15


def test_registers_tell_long_texts_apart():
    rng = np.random.default_rng(4)
    for n in (20_000, 1_000_000):
        x = rng.integers(0, 2**64, 2 * n, np.uint64, endpoint=False)
        a, b, near = (registers(s).astype(np.uint8) for s in (x[:n], x[n:], x[n // 10 : n + n // 10]))
        assert (a == b).mean() < 0.1
        sizes = np.full(1, float(n))
        assert estimate(a[None], b[None], sizes, sizes)[0] < 0.1
        assert abs(estimate(a[None], near[None], sizes, sizes)[0] - 9 / 11) < 0.15


def test_components_of_long_paths(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, 90), (90, 95), (7, 7), (200, 150), (200, 151)]
    rng = random.Random(1)
    name = {i: i for i in range(1, 201)} | dict(zip(range(2, 61), rng.sample(range(2, 61), 59)))
    got = {r.node: r.component for r in connected_components(spark.createDataFrame([(name[a], name[b]) for a, b in links], "a long, b long")).collect()}
    assert got == {i: 1 for i in range(2, 61)} | {100: 90, 95: 90, 200: 150, 151: 150}
