"""Source mixing against targets computed by repeated sharing."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from qualigate.llm.mixing import mix_sources, mixed_documents


def shared(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    """Targets found by sharing what full sources leave over, again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    w = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free, left = {}, set(names), share * sum(sizes.values())
    while free:
        unit = left / sum(w[s] for s in free)
        full = {s for s in free if unit * w[s] > most * sizes[s]}
        if not full:
            return target | {s: unit * w[s] for s in free}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        free -= full
    return target


def test_targets_are_met_within_a_document(documents):
    rng = random.Random(5)
    rows = [(i, "w " * rng.randint(0, 30), rng.choice(["a", "b", "b", "b", "é", "Z", None, ""])) for i in range(900)]
    got = mix_sources(documents(rows)).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        assert r.taken in (0, r["size"], 2 * r["size"])
    want = shared(sizes)
    assert len(got) == len(rows)
    for r in got:
        assert r.target == pytest.approx(want[r.source]) and r.source_size == sizes[r.source]
    for s in sizes:
        assert abs(taken[s] - want[s]) <= 15.5
    again = {(r.doc_id, r.taken) for r in mix_sources(documents(rows[::-1])).collect()}
    assert again == {(r.doc_id, r.taken) for r in got}


def test_documents_of_the_mix_repeat_as_decided(documents):
    rows = [(i, "w " * (i % 7), "ab"[i % 2]) for i in range(200)] + [(None, None, None), (1, "", "a"), (1, "", "a")]
    counts = defaultdict(int)
    for r in mixed_documents(documents(rows)).collect():
        counts[r.doc_id, r.source] += len(r.text.split())
    for r in mix_sources(documents(rows)).where("size > 0").collect():
        assert counts[r.doc_id, r.source] == r.taken


def test_empty_tables(documents):
    assert mix_sources(documents([])).collect() == []
    assert [r.taken for r in mix_sources(documents([(1, None, None)])).collect()] == [0]
