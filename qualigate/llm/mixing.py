"""Mix the sources of a corpus to target weights.

Every document has a fixed hash. A source below its whole size is thinned by a
threshold on that hash, found on histograms of words by hash bucket: the first
one finds the bucket in which the budget runs out, and only that bucket is
looked at more finely. A source above its size is repeated. Nothing is sorted,
and the same documents always give the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qualigate.llm.common import SMALL_TABLE_ROWS, WORD_PATTERN, checkpointed

# Bits of the 60-bit document hash that each histogram resolves.
LEVEL_BITS = (12, 16, 32)


def n_words(text: Column) -> Column:
    """Number of words in `text`; 0 for a missing one."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def _document_hash() -> Column:
    return F.shiftrightunsigned(F.xxhash64("doc_id", "source", "text"), 4)


def _targets(rows: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """`source`, `source_size`, `target`: the shared total by weight, where no
    source gets over `most` times its size and the rest is shared again.

    A source is full when its limit for each unit of weight lies below the
    level that the others reach; sources are taken in the order of that limit.
    These windows run over one row for each source."""
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    weighted = sizes.withColumn("_w", weight).withColumn("_limit", F.col("source_size") * F.lit(float(most)))
    order = Window.orderBy(F.col("_limit") / F.col("_w"), F.col("source").asc_nulls_last())
    before, every = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(1))
    left = F.sum("source_size").over(every) * F.lit(float(share)) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    weight_left = F.sum("_w").over(every) - F.coalesce(F.sum("_w").over(before), F.lit(0.0))
    levels = weighted.withColumn("_level", left / weight_left)
    open_level = F.min(F.when(F.col("_level") <= F.col("_limit") / F.col("_w"), F.struct(F.col("_limit") / F.col("_w"), "_level"))).over(every)["_level"]
    target = F.least(F.col("_limit"), F.coalesce(open_level * F.col("_w"), F.col("_limit")))
    return levels.select("source", "source_size", target.alias("target"))


def _thresholds(rows: DataFrame, targets: DataFrame, small) -> DataFrame:
    """`targets` with `copies` of every document and `below`: documents whose
    hash lies below it are taken once more."""
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0)).cast("int")
    state = targets.withColumn("copies", copies)
    state = state.withColumn("_left", F.col("target") - F.col("copies") * F.col("source_size")).withColumn("_path", F.lit(0).cast("long"))
    bits_left = sum(LEVEL_BITS)
    for bits in LEVEL_BITS:
        above, bits_left = bits_left, bits_left - bits
        found = small(state.select(F.col("source").alias("_source"), "_path", "_left"))
        inside = (F.col("source").eqNullSafe(F.col("_source"))) & (F.shiftright("hash", above) == F.col("_path"))
        histogram = (
            rows.join(found, inside)
            .groupBy("source", F.shiftright("hash", bits_left).alias("_bucket"))
            .agg(F.sum("size").alias("_words"), F.first("_left").alias("_left"))
        )
        upto = F.sum("_words").over(Window.partitionBy("source").orderBy("_bucket"))
        edge = (
            histogram.withColumn("_upto", upto)
            .where("_upto > _left")
            .groupBy("source")
            .agg(F.min(F.struct("_bucket", "_upto", "_words", "_left")).alias("_edge"))
            .select(F.col("source").alias("_source"), "_edge")
        )
        state = state.join(small(edge), F.col("source").eqNullSafe(F.col("_source")), "left").select(
            "source", "source_size", "target", "copies",
            (F.col("_edge._left") - F.col("_edge._upto") + F.col("_edge._words")).alias("_left"),
            F.col("_edge._bucket").alias("_path"),
            F.col("_edge._words").alias("_words"),
        )
    # The document at the edge is taken if that comes nearer to the target.
    below = F.col("_path") + F.when(F.col("_words") < 2 * F.col("_left"), 1).otherwise(0)
    return state.select("source", "source_size", "target", "copies", F.coalesce(below, F.lit(0)).alias("below"))


def _with_copies(docs: DataFrame, weights: Sequence[float], share: float, most: float, keep_rows: bool) -> DataFrame:
    rows = checkpointed(docs.select("doc_id", "source", n_words(F.col("text")).alias("size"), _document_hash().alias("hash")))
    targets = checkpointed(_targets(rows, weights, share, most))
    few = targets.count() <= SMALL_TABLE_ROWS
    small = F.broadcast if few else (lambda df: df)
    plan = _thresholds(rows, targets, small)
    plan = checkpointed(plan).select(F.col("source").alias("_source"), "source_size", "target", "copies", "below")
    if keep_rows:
        rows = docs.withColumn("_hash", _document_hash())
    taken = F.col("copies") + (F.col("_hash" if keep_rows else "hash") < F.col("below")).cast("int")
    return rows.join(small(plan), F.col("source").eqNullSafe(F.col("_source"))).withColumn("_copies", taken)


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How often each document enters the mix.

    `weights` go to the sources in the order of their code points, the missing
    source last, and start again after the last weight. The mix holds `share`
    times all words; no source gets over `most` times its own. Returns
    `doc_id`, `source`, `size` (words), `source_size`, `target` and `taken`
    (words, with repeats).

    - A missing text has no words; a missing source is a source of its own.
    - Equal rows have one hash and are taken together.
    - An empty table gives an empty result; other columns are ignored.
    """
    mixed = _with_copies(docs, weights, share, most, keep_rows=False)
    return mixed.select("doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("_copies")).alias("taken"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The documents of the mix in their own columns, each as often as
    `mix_sources` takes it."""
    columns = ["doc_id", "text", "lang", "source", "n_chars"]
    mixed = _with_copies(docs.select(*columns), weights, share, most, keep_rows=True)
    return mixed.where("_copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*columns)
