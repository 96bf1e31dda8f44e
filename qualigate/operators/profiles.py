"""Profiles of record attributes that need no bindings: missing cells,
completeness, cardinality and length estimates, re-delivered lines, id
spellings and delivery delays.

Each profile is one aggregation over one scan: the cells are unpivoted to
(attribute, value) and grouped by attribute, with partial aggregation before
the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualigate.functions.expressions import quoted, trim_spaces


def per_attribute(result: DataFrame, attributes: Sequence[str], zero: Sequence[str] = ()) -> DataFrame:
    """One row per attribute, in the given order of names, even for one that
    has no (non-NULL) cell; the `zero` columns are 0 there."""
    names = result.sparkSession.createDataFrame([(a,) for a in attributes], "attribute string")
    # One row per attribute on both sides; the name list is as long as the
    # table is wide.
    joined = names.join(F.broadcast(result), "attribute", "left")
    return joined.select(
        *[F.coalesce(F.col(c), F.lit(0)).cast(result.schema[c].dataType).alias(c) if c in zero else F.col(c) for c in result.columns]
    )


def attribute_cells(records: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Long form (attribute, value) of the given columns, values as text.

    Profiles group this by attribute: one small aggregation buffer per
    attribute instead of one very wide row of buffers, which keeps generated
    code small."""
    return records.select(*[quoted(a).cast("string").alias(a) for a in attributes]).unpivot(
        [], list(attributes), "attribute", "_dq_value"
    )


def null_cells(records: DataFrame, attributes: Sequence[str], key: str = "rec_id") -> DataFrame:
    """One row per (record, attribute) whose value is SQL NULL."""
    names = F.array(*[F.when(quoted(a).isNull(), F.lit(a)) for a in attributes])
    return (
        records.select(quoted(key).alias(key), F.explode(names).alias("Attribute_Name"))
        .where(F.col("Attribute_Name").isNotNull())
    )


def attribute_completeness(records: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Per attribute: rows, NULLs, blank values and placeholder words
    (`null`, `n/a` in any case) that a not-null rule lets pass."""
    v = F.col("_dq_value")
    counts = attribute_cells(records, attributes).groupBy("attribute").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(v.isNull(), 1)).alias("nulls"),
        F.count(F.when(trim_spaces(v) == "", 1)).alias("blanks"),
        F.count(F.when(F.lower(trim_spaces(v)).isin("null", "n/a"), 1)).alias("placeholders"),
    )
    return per_attribute(counts, attributes, ("rows", "nulls", "blanks", "placeholders")).withColumn(
        "completeness",
        F.when(F.col("rows") > 0, (F.col("rows") - F.col("nulls")).cast("double") / F.col("rows")),
    )


def approx_distinct_values(records: DataFrame, attributes: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """Per attribute: HyperLogLog++ estimate of distinct non-NULL values
    (relative standard deviation `rsd`) and the exact non-NULL count.

    Cells are unpivoted and grouped by attribute, so each sketch is one
    aggregation buffer per group rather than one very wide row of sketches."""
    sketches = attribute_cells(records, attributes).groupBy("attribute").agg(
        F.approx_count_distinct("_dq_value", rsd).cast("double").alias("distinct_estimate"),
        F.count("_dq_value").alias("non_null"),
    )
    return per_attribute(sketches, attributes, ("distinct_estimate", "non_null"))


def approx_length_quantiles(
    records: DataFrame, attributes: Sequence[str], accuracy: int = 10_000
) -> DataFrame:
    """Per attribute: approximate p50, p95 and p99 of value lengths in code
    points (rank error at most 1/accuracy of the rows) and the exact maximum."""
    n = F.char_length("_dq_value")
    per = (
        attribute_cells(records, attributes)
        .where(F.col("_dq_value").isNotNull())
        .groupBy("attribute")
        .agg(F.percentile_approx(n, [0.5, 0.95, 0.99], accuracy).alias("_dq_q"), F.max(n).alias("_dq_max"))
    )
    lengths = per.select(
        "attribute",
        F.col("_dq_q")[0].cast("long").alias("p50"),
        F.col("_dq_q")[1].cast("long").alias("p95"),
        F.col("_dq_q")[2].cast("long").alias("p99"),
        F.col("_dq_max").cast("long").alias("max_length"),
    )
    return per_attribute(lengths, attributes)


def duplicate_lines(
    records: DataFrame,
    attributes: Sequence[str],
    line_keys: Sequence[str] = ("src_file", "src_line", "extract_ts"),
    key: str = "rec_id",
) -> DataFrame:
    """Groups of two or more records equal in the line keys and every
    attribute (NULL equals NULL): the re-delivered lines.

    One aggregation over the line keys and a SHA-256 of all attributes, so only
    keys, digests and record ids are shuffled. The digest covers the names and
    values of the attributes that are not NULL, which tells NULL from any text.
    """
    digest = F.sha2(F.to_json(F.struct(*[quoted(a).alias(a) for a in attributes]), {"ignoreNullFields": "true"}), 256)
    groups = (
        records.select(*[quoted(c) for c in line_keys], digest.alias("_dq_digest"), quoted(key).alias("_dq_key"))
        .groupBy(*[quoted(c) for c in line_keys], "_dq_digest")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("_dq_key").alias("first_rec_id"), F.sort_array(F.collect_list("_dq_key")).alias("rec_ids"))
    )
    return groups.where(F.col("copies") > 1).select(
        "first_rec_id", *[quoted(c) for c in line_keys if c != "extract_ts"], "copies", "rec_ids"
    )


def id_variants(records: DataFrame, id_column: str = "AppID") -> DataFrame:
    """Ids written in several ways that differ only by case or outer spaces.

    Distinct (normalised id, raw id) pairs are counted first, which
    pre-aggregates map-side; a hot id therefore never gathers its raw rows in
    one task."""
    norm = F.upper(trim_spaces(quoted(id_column)))
    pairs = records.where(quoted(id_column).isNotNull()).groupBy(
        norm.alias("norm_id"), quoted(id_column).alias("_dq_raw")
    ).agg(F.count(F.lit(1)).alias("_dq_n"))
    return (
        pairs.groupBy("norm_id")
        .agg(
            F.sort_array(F.collect_list("_dq_raw")).alias("variants"),
            F.sum("_dq_n").alias("lines"),
        )
        .where(F.size("variants") > 1)
    )


def delay_seconds(start: Column, end: Column) -> Column:
    """Whole seconds from `start` to `end`, rounded down."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.floor(micros / F.lit(1_000_000)).cast("long")
