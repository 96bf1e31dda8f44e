"""Passage search on documents with planted copies and edits."""

from __future__ import annotations

import random

from qualigate.llm.decontaminate import EDIT_RATE, align, clean_documents, find_passages


def words(rng, n):
    return " ".join("".join(rng.choice("abcdeinorst") for _ in range(rng.randint(2, 8))) for _ in range(n))


def benchmark(spark, items):
    return spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, doc_id int")


def edited(rng, text, edits):
    for _ in range(edits):
        at = rng.randrange(1, len(text) - 1)
        text = text[:at] + rng.choice(["", "X", "X" + text[at]]) + text[at + 1 :]
    return text


def test_finds_copies_within_the_edit_budget(spark, documents):
    rng = random.Random(4)
    items = [(i, words(rng, rng.randint(15, 60))) for i in range(20)]
    rows, want = [], set()
    for i in range(120):
        item, text = rng.choice(items)
        budget = int(len(text) * EDIT_RATE)
        if i % 3 == 0:  # a copy with as many edits as are allowed
            rows.append((i, words(rng, 40) + "\n" + edited(rng, text.upper() if i % 2 else text, rng.randint(0, budget)).replace(" ", "  ") + " " + words(rng, 30)))
            want.add((i, item))
        elif i % 3 == 1:  # half a copy is none
            rows.append((i, words(rng, 40) + " " + text[: len(text) // 2]))
        else:
            rows.append((i, words(rng, 300)))
    got = find_passages(documents(rows), benchmark(spark, items)).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want
    clean = clean_documents(documents(rows), benchmark(spark, items))
    assert {r.doc_id for r in clean.collect()} == {i for i, _ in rows} - {i for i, _ in want}


def test_alignment_counts_edits():
    assert align(b"kitten sits", b"..kitten sits..", 3) == (0, 2, 13)
    assert align(b"kitten sits", b"..kiten sats..", 3)[0] == 2
    assert align(b"kitten sits", b"something else", 3) is None


def least_edits(item, text):
    """Edits between `item` and the part of `text` nearest to it."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(row[j - 1] + (c != d), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_equals_the_edit_distance_to_every_part(spark, documents):
    rng = random.Random(8)
    letters = lambda n: "".join(rng.choice("ab ") for _ in range(n)).strip() + "x"
    items = [(i, t) for i, t in enumerate([words(rng, 12), letters(90), "-" * 70, "-=" * 40, "ab" * 30 + words(rng, 5)])]
    rows = []
    for n in range(60):
        text = rng.choice(items)[1]
        text = edited(rng, text, rng.randint(0, 2 + len(text) // 12))
        rows.append((n, rng.choice(["", words(rng, 8) + " ", "-" * 30, "ab" * 9]) + text + rng.choice(["", " " + words(rng, 8), "-" * 30])))
    clean = lambda t: " ".join(t.lower().split())
    want = {}
    for n, text in rows:
        for i, item in items:
            budget, edits = min(int(len(clean(item)) * EDIT_RATE), (len(clean(item)) - 12) // 12), least_edits(clean(item), clean(text))
            if edits <= budget:
                want[n, i] = edits
    got = {(r.doc_id, r.item_id): r.edits for r in find_passages(documents(rows), benchmark(spark, items)).collect()}
    assert got == want and len(want) > 20


def test_rules_of_dashes(spark, documents):
    tests = benchmark(spark, [(1, "-" * 300), (2, "-=" * 150), (3, "-" * 299 + "x")])
    rows = [(1, "-" * 1_000_000), (2, ("-" * 70 + "\n") * 5000), (3, "-=" * 200_000)]
    assert sorted((r.doc_id, r.item_id, r.edits) for r in find_passages(documents(rows), tests).collect()) == [(1, 1, 0), (1, 3, 1), (2, 1, 4), (2, 3, 5), (3, 2, 0)]


def test_odd_rows(spark, documents):
    item = "A benchmark question that stands in the corpus, word for word."
    rows = [(1, item), (1, item), (2, None), (3, ""), (None, item), (4, "x " * 200_000 + item)]
    tests = benchmark(spark, [(1, item), (2, None), (3, ""), (4, "short"), (5, item), (1, item)])
    got = sorted(((r.doc_id or -1, r.item_id) for r in find_passages(documents(rows), tests).collect()))
    assert got == [(-1, 1), (-1, 5), (1, 1), (1, 1), (1, 5), (1, 5), (4, 1), (4, 5)]
    assert find_passages(documents([]), tests).collect() == []
    assert find_passages(documents(rows), benchmark(spark, [])).collect() == []


def test_each_row_is_cleaned_by_its_own_text(spark, documents):
    item = "A benchmark question that stands in the corpus, word for word."
    docs = documents([(None, "see " + item), (None, "clean"), (1, item), (1, "clean too"), (2, None)])
    clean = clean_documents(docs, benchmark(spark, [(1, item)]))
    assert clean.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in clean.collect()) == [(0, "clean"), (1, "clean too"), (2, "")]
