"""Rearrange texts so that a model learns to fill in a missing middle.

Each text is cut twice, and the part between the cuts moves to the end. Cuts
are found as byte positions but counted in code points. To convert between the
two, only characters of several bytes are recorded; all other spans are plain
arithmetic.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualigate.llm.text_bytes import joined_bytes, pieces

# Marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


class CharacterMap:
    """Converts byte positions of UTF-8 data to code points and back."""

    def __init__(self, data: np.ndarray):
        self.starts = np.flatnonzero(data >= 0xC0)
        first = data[self.starts]
        # Bytes beyond one for each character, up to and without each of them.
        self.excess = np.r_[0, np.cumsum(1 + (first >= 0xE0) + (first >= 0xF0))]

    def to_chars(self, at: np.ndarray) -> np.ndarray:
        return at - self.excess[np.searchsorted(self.starts, at)]

    def to_bytes(self, at: np.ndarray) -> np.ndarray:
        return at + self.excess[np.searchsorted(self.starts - self.excess[:-1], at)]


def _draws(ids: list, seed: int) -> np.ndarray:
    """Four 32-bit numbers for each id, the same on every run."""
    digests = b"".join(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest() for i in ids)
    return np.frombuffer(digests, ">u4").reshape(-1, 8)[:, :4].astype(np.int64)


def _cuts(data: np.ndarray, ends: np.ndarray, chars: CharacterMap, unit: str, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Units of each text, and the byte positions of its two cuts."""
    if unit == "char":
        first = chars.to_chars(ends)
        n = np.diff(first)
        return n, chars.to_bytes(first[:-1, None] + np.sort(draws[:, :2] % (n + 1)[:, None], axis=1))
    # A text's end also ends its last line.
    stops = np.union1d(np.flatnonzero(data == 10) + 1, ends[1:])
    stops = stops[stops > 0]
    first = np.searchsorted(stops, ends, "right")
    n = np.diff(first)
    k = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
    return n, np.where(k > 0, np.r_[stops, 0][first[:-1, None] + k - 1], ends[:-1, None])


def fill_in_middle(docs: DataFrame, unit: str = "line", share: int = 100, suffix_first: int = 50, seed: int = 7) -> DataFrame:
    """Every text with its middle moved to the end: `doc_id`, `n` (its units),
    `form`, `prefix_chars`, `middle_chars` (code points) and `output`.

    unit: "line" (a line with its line feed) or "char" (a code point), between
    which texts are cut. share: percentage of texts to rearrange.
    suffix_first: percentage of those that start with the suffix (form `spm`)
    and not the prefix (`psm`). Cuts and forms depend on `seed` and `doc_id`
    alone, so rows that share an id share their draws.

    - A missing or empty text gives an empty output of form `plain`, as does a
      text that already holds one of the marks (unchanged).
    - The counts are NULL for the form `plain`.
    - A missing id counts as an empty one; repeated rows all stay.
    - An empty table gives an empty result; other columns are ignored.
    """
    if unit not in ("line", "char"):
        raise ValueError(f"unknown unit: {unit}")
    p, s, m = (mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            texts = batch.column("text").fill_null("")
            data, ends = joined_bytes(texts)
            chars, draws = CharacterMap(data), _draws(batch.column("doc_id").to_pylist(), seed)
            n, cuts = _cuts(data, ends, chars, unit, draws)
            marked = np.any([pc.match_substring(texts, x).to_numpy(zero_copy_only=False) for x in (PREFIX, SUFFIX, MIDDLE)], axis=0)
            plain = marked | (np.diff(ends) == 0) | (draws[:, 2] % 100 >= share)
            forms = np.where(plain, "plain", np.where(draws[:, 3] % 100 < suffix_first, "spm", "psm"))
            sizes = np.diff(chars.to_chars(np.c_[ends[:-1], cuts]), axis=1)
            whole, outputs = memoryview(data.tobytes()), []
            for form, start, a, b, end in zip(forms, ends, *cuts.T, ends[1:]):
                parts = {
                    "plain": (whole[start:end],),
                    "psm": (p, whole[start:a], s, whole[b:end], m, whole[a:b]),
                    "spm": (s, whole[b:end], p, whole[start:a], m, whole[a:b]),
                }
                outputs.append(b"".join(parts[form]))
            columns = [
                batch.column("doc_id"),
                pa.array(n, pa.int64()),
                pa.array(forms.tolist(), pa.string()),
                *(pa.array(x, pa.int64(), mask=plain) for x in sizes.T),
                pa.array(outputs, pa.binary()).view(pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, SCHEMA)


def restored_text(output: Column, form: Column) -> Column:
    """The text from which `fill_in_middle` made `output`."""
    part = F.split(output, "|".join(re.escape(x) for x in (PREFIX, SUFFIX, MIDDLE)))
    one, two, three = (F.get(part, F.lit(i)) for i in (1, 2, 3))
    return F.when(form == "psm", F.concat(one, three, two)).when(form == "spm", F.concat(two, three, one)).otherwise(output)
