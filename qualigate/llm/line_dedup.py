"""Drop lines that many documents repeat, such as menus and licence notes.

Lines travel as hashes. The hashes are range-partitioned and sorted by
document, so one pass over the sorted rows sees a line's first occurrence and
whether enough documents follow. The result for a document is a bitmap of
dropped lines; the text itself is read again only where the bitmap applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qualigate.llm.common import SPACES, ascii_lower

_SLICES = 64
_KEY = ["_h1", "_h2"]


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _row_id() -> Column:
    return F.xxhash64("doc_id", "text")


def _line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """`doc_id`, `_row`, `_pos` and the two hashes of each line's key, for keys
    of at least `min_chars` characters."""
    lines = docs.select("doc_id", _row_id().alias("_row"), F.posexplode(_lines(F.col("text"))).alias("_pos", "_line"))
    keys = lines.withColumn("_line", F.btrim("_line", F.lit(SPACES))).where(F.length("_line") >= min_chars)
    key = ascii_lower(F.col("_line"))
    return keys.select("doc_id", "_row", "_pos", F.xxhash64(key).alias("_h1"), F.xxhash64(F.lit(1), key).alias("_h2"))


def repeated_lines(hashes: DataFrame, min_docs: int) -> DataFrame:
    """Line hashes found in at least `min_docs` documents, with `_home`, the
    largest `doc_id` that holds the line.

    Each slice of the documents first gives up its `min_docs` largest ids of a
    line, so the most common line brings a bounded number of rows to its range
    partition."""
    found = hashes.select(*_KEY, "doc_id").distinct()
    latest = F.col("doc_id").desc_nulls_last()
    sliced = Window.partitionBy(*_KEY, "_slice").orderBy(latest)
    first = found.withColumn("_slice", F.pmod(F.xxhash64("doc_id"), F.lit(_SLICES))).withColumn("_rank", F.row_number().over(sliced)).where(F.col("_rank") <= min_docs)
    ranged = first.select(*_KEY, "doc_id").repartitionByRange(*_KEY)
    line = Window.partitionBy(*_KEY).orderBy(latest)
    streamed = ranged.withColumn("_rank", F.row_number().over(line)).withColumn("_home", F.first("doc_id").over(line))
    return streamed.where(F.col("_rank") == min_docs).select(*_KEY, "_home")


def drop_bitmaps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """One row for each document text that loses lines: `_row` (its hash),
    `doc_id`, `n_dropped` and `dropped`, an array of longs in which bit i % 64
    of element i / 64 stands for line i."""
    hashes = _line_hashes(docs, min_chars)
    repeated = repeated_lines(hashes, min_docs)
    dropped = hashes.join(repeated, _KEY).where(~F.col("doc_id").eqNullSafe(F.col("_home")))
    word = F.shiftright("_pos", 6).alias("_word")
    bits = dropped.groupBy("_row", "doc_id", word).agg(F.bit_or(F.expr("shiftleft(1L, _pos % 64)")).alias("_bits"))
    packed = bits.groupBy("_row", "doc_id").agg(
        F.map_from_entries(F.collect_list(F.struct("_word", "_bits"))).alias("_words"),
        F.max("_word").alias("_last"),
        F.sum(F.bit_count("_bits")).alias("n_dropped"),
    )
    dense = F.expr("transform(sequence(0, _last), i -> coalesce(_words[i], 0L))")
    return packed.select("_row", "doc_id", "n_dropped", dense.alias("dropped"))


def dedupe_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Documents without the lines that at least `min_docs` documents share.

    A line's key is the line without outer ASCII white space and with A-Z in
    lower case. Keys shorter than `min_chars` characters are never dropped; the
    document with the largest `doc_id` keeps its lines. Returns `doc_id`,
    `n_lines` (before), `n_dropped` and `text`.

    - A missing or empty text is one empty line.
    - Rows with one `doc_id` count as one document; each keeps its own row.
      Rows without a `doc_id` count as one document below all others.
    - An empty table gives an empty result; other columns are ignored.
    """
    maps = drop_bitmaps(docs, min_chars, min_docs).withColumnRenamed("doc_id", "_doc")
    rows = docs.select("doc_id", "text", _row_id().alias("_id"))
    same = (F.col("_id") == F.col("_row")) & F.col("doc_id").eqNullSafe(F.col("_doc"))
    lines = rows.join(maps, same, "left").withColumn("_lines", _lines(F.col("text")))
    kept = F.expr("filter(_lines, (x, i) -> shiftright(coalesce(get(dropped, shiftright(i, 6)), 0L), i % 64) & 1L = 0L)")
    text = F.when(F.col("dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(F.array_join(kept, "\n"))
    return lines.select("doc_id", F.size("_lines").cast("long").alias("n_lines"), F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"), text.alias("text"))
