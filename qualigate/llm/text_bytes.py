"""Texts of an Arrow batch as one array of UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts handled at once; one longer text is a piece of its own.
PIECE_BYTES = 8_000_000


def joined_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of `texts` and the len(texts) + 1 offsets of its rows; a
    missing text is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return whole[ends[0] : ends[-1]], ends - ends[0]


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of `batches` in order, in slices of bounded text size."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, ends = joined_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + limit, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop
