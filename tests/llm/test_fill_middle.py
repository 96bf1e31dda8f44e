"""Fill-in-middle against plain string cuts."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from qualigate.llm.fill_middle import CharacterMap, fill_in_middle, restored_text

TEXTS = [None, "", "a", "\n", "\n\n", "one\ntwo\nthree", "ends\n", "é\n漢字\n😀 x\nÿ", "has <S> inside\nb", "same\ntext\n", "same\ntext\n", "long 漢 line é\n" * 20_000, "x" * 300_000]


def expected(doc_id, text, unit, share=100, suffix_first=50):
    text = text or ""
    parts = re.findall(r"[^\n]*\n|[^\n]+", text) if unit == "line" else list(text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(parts) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(parts[:a]), "".join(parts[a:b]), "".join(parts[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= share:
        return len(parts), "plain", None, None, text
    if h[3] % 100 < suffix_first:
        return len(parts), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(parts), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit, share", [("line", 100), ("char", 100), ("line", 40)])
def test_cuts_and_restores_every_text(documents, unit, share):
    rows = [(1000 * n + i, text) for n in range(3) for i, text in enumerate(TEXTS)] + [(None, "no\nid"), (5, "again\nfive")]
    cut = fill_in_middle(documents(rows), unit, share)
    got = [tuple(r) for r in cut.withColumn("text", restored_text(F.col("output"), F.col("form"))).collect()]
    assert sorted(map(repr, got)) == sorted(repr((i, *expected(i, text, unit, share), text or "")) for i, text in rows)


def test_empty_table(documents):
    assert fill_in_middle(documents([])).collect() == []


def test_positions_convert_both_ways():
    text = "aé漢😀" * 5 + "plain" + "ü"
    chars = CharacterMap(np.frombuffer(text.encode(), np.uint8))
    at = np.array([len(text[:i].encode()) for i in range(len(text) + 1)])
    assert chars.to_chars(at).tolist() == list(range(len(text) + 1))
    assert chars.to_bytes(np.arange(len(text) + 1)).tolist() == at.tolist()
