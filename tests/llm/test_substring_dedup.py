"""Removal of repeated strings against a table of all strings."""

from __future__ import annotations

import random

import numpy as np
import pytest

from qualigate.llm import substring_dedup
from qualigate.llm.substring_dedup import common_anchors, dealt, remove_repeats


def expected(rows, n=50):
    texts = [(i, (t or "").encode()) for i, t in rows]
    first = {}
    for i, b in texts:
        for p in range(len(b) - n + 1 if i is not None else 0):
            first[b[p : p + n]] = min(i, first.get(b[p : p + n], i))
    out = []
    for i, b in texts:
        gone = bytearray(len(b))
        for p in range(len(b) - n + 1 if i is not None else 0):
            if first[b[p : p + n]] < i:
                gone[p : p + n] = b"\1" * n
        runs = sum(1 for p, g in enumerate(gone) if g and not (p and gone[p - 1]))
        out.append((i if i is not None else -1, len(b), sum(gone), runs, bytes(x for x, g in zip(b, gone) if not g)))
    return sorted(out)


def result(df):
    return sorted((r.doc_id if r.doc_id is not None else -1, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in df.collect())


def corpus():
    rng = random.Random(8)
    fresh = lambda n: "".join(rng.choice("abcdé  ") for _ in range(n))
    shared = [fresh(n) for n in (44, 49, 50, 51, 60, 90, 200, 700)]
    rows = [(i, "".join(rng.choice([fresh(rng.randint(0, 90)), rng.choice(shared)[rng.randint(0, 5) :]]) for _ in range(rng.randint(0, 12)))) for i in range(150)]
    rows += [(200, "ab" * 100), (201, "ba" * 90), (202, "a" * 49), (203, "a" * 50), (204, "a" * 51), (205, None), (206, ""), rows[3], (3, rows[4][1]), (None, rows[4][1])]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("batch_bytes", [1 << 40, 12_000])
def test_matches_table_of_all_strings(documents, batch_bytes):
    rows = corpus()
    assert result(remove_repeats(documents(rows), batch_bytes)) == expected(rows)


def test_matches_when_every_anchor_is_common(documents, monkeypatch):
    for name, value in (("SAMPLE_SHARE", 1), ("COMMON_SHARE", 0), ("_SEEN", 1)):
        monkeypatch.setattr(substring_dedup, name, value)
    rows = corpus()
    assert result(remove_repeats(documents(rows))) == expected(rows)


def test_common_anchor_in_different_surroundings_is_spread(documents, monkeypatch):
    monkeypatch.setattr(substring_dedup, "SAMPLE_SHARE", 1)
    rng = random.Random(5)
    texts = ["".join("".join(rng.choices("abcdefghij", k=30)) + "e the th" for _ in range(100)) for _ in range(40)]
    docs, data = documents(list(enumerate(texts))), np.frombuffer("".join(texts).encode(), np.uint8)
    ends = np.cumsum([0, *map(len, texts)])
    common = common_anchors(docs, len(data), 64)
    assert 0 < len(common) < 50
    runs = {name: np.unique(dealt(data, ends, anchors)[3], return_counts=True)[1] for name, anchors in (("short", common[:0]), ("long", common))}
    assert runs["short"].max() > 10 * runs["short"].sum() / 64
    assert runs["long"].max() < 2 * runs["long"].sum() / 64


def test_empty_table(documents):
    assert remove_repeats(documents([])).collect() == []
