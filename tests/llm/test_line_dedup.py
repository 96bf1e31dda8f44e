"""Line removal against a plain count of documents per line."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from qualigate.llm.line_dedup import dedupe_lines

SPACES = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACES))


def expected(rows, min_chars=20, min_docs=3):
    holders = defaultdict(set)
    order = lambda i: -1 if i is None else i
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(order(i))
    out = Counter()
    for i, text in rows:
        lines = (text or "").split("\n")
        drop = lambda x: len(key(x)) >= min_chars and len(holders[key(x)]) >= min_docs and max(holders[key(x)]) != order(i)
        kept = [x for x in lines if not drop(x)]
        out[i, len(lines), len(lines) - len(kept), "\n".join(kept)] += 1
    return out


def test_matches_plain_count(documents):
    rng = random.Random(1)
    pool = [f"{c} shared line number {c} é" for c in "abcdefgh"] + ["short", "", "É capital letters differ", "é capital letters differ"]
    noise = lambda x: rng.choice(["", " ", "\t"]) + (x.upper() if x.isascii() and rng.random() < 0.3 else x) + rng.choice(["", "\r", "  "])
    rows = [(i, "\n".join(noise(rng.choice(pool)) for _ in range(rng.randint(1, 150)))) for i in range(40)]
    rows += [(3, "a shared line number a é"), (None, "a shared line number a é\nx"), (None, None), (7, ""), rows[0], rows[0]]
    got = Counter((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in dedupe_lines(documents(rows)).collect())
    assert got == expected(rows)


def test_hot_line_and_empty_table(documents):
    rows = [(i, f"this line is in every document\nown {i}") for i in range(500)]
    got = {r.doc_id: r.text for r in dedupe_lines(documents(rows)).collect()}
    assert got == {i: f"own {i}" for i in range(499)} | {499: rows[499][1]}
    assert dedupe_lines(documents([])).collect() == []
