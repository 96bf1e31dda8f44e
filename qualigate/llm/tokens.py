"""Write a corpus as token ids in Parquet files that can be read selectively.

Each row holds one document's ids as a list column. Files follow the order of
`doc_id`, in small row groups with page indexes, so a reader takes the tokens
of a few documents, or only their lengths, without the rest of the file.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qualigate.llm.text_bytes import pieces

END_ID = 1
# Ids below 2^16 take two bytes each in a dictionary page of this size.
FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.dictionary.page.size": str(1 << 20),
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
}
SCHEMA = "shard int, doc_id long, shard_start long, n_tokens int, tokens array<int>"

_CACHED_WORDS = 1_000_000
# Text encoded at once; the more, the fewer distinct words for its size.
_PIECE_BYTES = 14_000_000
# A control character between words that are encoded together.
_MARK = "\x02"
# Up to U+00FF every letter has one small letter.
_PLAIN = r"(?s)^[\x{00}-\x{ff}]*$"
_WITH_PUNCTUATION = r"(?s)^(?P<stem>.*[0-9a-z])(?P<tail>[!-/:-@\[-`{-~]+)$"


def _id_lists(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The ids between neighbouring `ends`, as binary values."""
    return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(4 * ends.astype(np.int64)), pa.py_buffer(ids.astype(np.int32))])


class WordEncoder:
    """Encodes texts through their distinct words.

    A tokenizer that ignores case and white space gives a text the ids of its
    words, one after the other, so each distinct word is encoded once, without
    its case and closing punctuation. Ids of words are kept for the next texts,
    up to a bound. Any other tokenizer encodes whole texts."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        whole, a, b, comma, mark = self.encode(["a B  \n\tb, a,,É", "a", "b", ",", _MARK])
        tail = self.encode([",,", "é"])
        self.by_word = whole == [*a, *b, *b, *comma, *a, *tail[0], *tail[1]] and len(mark) == 1
        self.mark = mark[0] if mark else -1
        self.words, self.ids = pa.array([], pa.string()), pa.array([], pa.large_binary())

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> pa.Array:
        """The ids of each word, many words in one call."""
        found = [pa.array([], pa.large_binary())]
        for i in range(0, len(words), 200):
            some = words[i : i + 200]
            ids = np.array(self.encode([f" {_MARK} ".join(some)])[0], np.int32)
            marks = np.flatnonzero(ids == self.mark)
            if len(marks) == len(some) - 1:
                found.append(_id_lists(ids[ids != self.mark], np.r_[0, marks - np.arange(len(marks)), len(ids) - len(marks)]))
            else:  # a word holds the mark itself
                found.append(self._encode_each(some))
        return pa.concat_arrays(found)

    def _encode_each(self, texts: list[str]) -> pa.Array:
        lists = self.encode(texts)
        return _id_lists(np.array([i for x in lists for i in x], np.int32), np.cumsum([0, *map(len, lists)]))

    def _known(self, words: pa.Array) -> pa.Array:
        """The ids of distinct words; new ones are kept while there is room."""
        at = pc.index_in(words, value_set=self.words)
        new = words.filter(at.is_null())
        ids = pa.concat_arrays([self.ids, self._encode_words(new.to_pylist())])
        place = at.fill_null(0).to_numpy().astype(np.int64)
        place[at.is_null().to_numpy(zero_copy_only=False)] = len(self.words) + np.arange(len(new))
        if len(self.words) < _CACHED_WORDS:
            self.words, self.ids = pa.concat_arrays([self.words, new]), ids
        return ids.take(pa.array(place))

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """The ids of `words`, each as its stem and its closing punctuation."""
        # "<|" may open a special token, whose case counts.
        plain = pc.and_not(pc.match_substring_regex(words, _PLAIN), pc.match_substring(words, "<|"))
        small = pc.if_else(plain, pc.utf8_lower(words), words)
        parts = pc.extract_regex(small, _WITH_PUNCTUATION)
        split = pc.and_(plain, parts.is_valid())
        stems = pc.if_else(split, pc.struct_field(parts, "stem"), small)
        tails = pc.if_else(split, pc.struct_field(parts, "tail"), "")
        both = pa.concat_arrays([stems, tails]).dictionary_encode()
        ids = self._known(both.dictionary).take(both.indices)
        return pc.binary_join_element_wise(ids[: len(words)], ids[len(words) :], pa.scalar(b"", pa.large_binary()))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of `texts`, the end id after each text, and the number of
        ids of each text."""
        texts = texts.fill_null("")
        if self.by_word:
            lists = pc.ascii_split_whitespace(texts)
            words = lists.flatten().dictionary_encode()
            table = self._ids_of(words.dictionary)
            of_word, per_text = words.indices.to_numpy(), pc.list_value_length(lists).to_numpy().astype(np.int64)
        else:
            table = self._encode_each(texts.to_pylist())
            of_word, per_text = np.arange(len(table)), np.ones(len(table), np.int64)
        # The end id is one more word, put after the words of each text.
        table = pa.concat_arrays([table, _id_lists(np.array([END_ID]), np.array([0, 1]))])
        order = np.insert(of_word, np.cumsum(per_text), len(table) - 1)
        _, offsets, data = table.take(pa.array(order)).buffers()
        upto = np.frombuffer(offsets, np.int64)[np.cumsum(per_text + 1)] // 4
        return np.frombuffer(data, np.int32)[: upto[-1]], np.diff(np.r_[0, upto])


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each worker process, so that tasks share its words."""
    return WordEncoder(path)


def write_tokens(docs: DataFrame, tokenizer: str, path: str) -> None:
    """Write the ids of all texts to `path`, in ascending order of `doc_id`.

    Rows: `shard` (files in order), `doc_id`, `shard_start` (ids before it in
    its shard), `n_tokens` and `tokens`. `tokenizer` is the path of a
    tokenizer file that every executor can read.

    - A missing or empty text has the end id alone.
    - Rows without a `doc_id` come first; repeated rows all stay.
    - Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, start = word_encoder(tokenizer), 0
        for batch in pieces(batches, limit=_PIECE_BYTES):
            ids, n = encoder(batch.column("text"))
            ends = np.r_[0, np.cumsum(n)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("shard"), batch.column("doc_id"), pa.array(start + ends[:-1]), pa.array(n.astype(np.int32)), pa.ListArray.from_arrays(ends.astype(np.int32), ids)],
                ["shard", "doc_id", "shard_start", "n_tokens", "tokens"],
            )
            start += int(ends[-1])

    # The second key lets many rows with one doc_id spread over partitions.
    order = [F.col("doc_id").asc_nulls_first(), F.col("_row")]
    rows = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("_row"))
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).select(F.spark_partition_id().alias("shard"), "doc_id", "text")
    ordered.mapInArrow(run, SCHEMA).write.options(**FILE_OPTIONS).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """`doc_id`, `start` (ids of all documents before it), `n_tokens` and
    `tokens` of the files at `path`.

    The starts of the shards come from the lengths alone; that small table has
    one row for each shard."""
    rows = spark.read.schema(SCHEMA).parquet(path)
    before = F.sum("_n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = rows.groupBy("shard").agg(F.sum("n_tokens").alias("_n")).select("shard", F.coalesce(before, F.lit(0)).alias("_before"))
    starts = F.broadcast(shards)
    return rows.join(starts, "shard").select("doc_id", (F.col("_before") + F.col("shard_start")).alias("start"), F.col("n_tokens").cast("long").alias("n_tokens"), "tokens")


def token_digests(tokens: DataFrame) -> DataFrame:
    """`doc_id`, `start`, `n_tokens` and `ids_crc32`, the CRC-32 of the ids as
    little-endian 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            data, ends = lists.values.to_numpy().astype("<u4", copy=False), lists.offsets.to_numpy()
            sums = [zlib.crc32(data[a:b].tobytes()) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
