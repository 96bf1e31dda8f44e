"""Scalar building blocks, all built-in Spark expressions (no Python UDFs)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> Column:
    """Column by exact name, safe for names with dots, spaces or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def sql_name(name: str) -> str:
    """A column name quoted for Spark SQL text."""
    return "`" + name.replace("`", "``") + "`"


def trim_spaces(col: Column | str) -> Column:
    """Remove leading and trailing spaces only; tabs and other blanks stay."""
    return F.trim(F.col(col) if isinstance(col, str) else col)


def priority_number(col: Column | str) -> Column:
    """Priority text read as a 64-bit integer after trimming spaces, else NULL.

    `x`, `1.5`, an overflowing number or NULL give NULL, so that text which is
    not a whole number sorts after every number.
    """
    t = trim_spaces(col)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("long"))


def attribute_token(name: str, value: Column) -> Column:
    """`<name>:<value>`, unescaped; NULL when the value is NULL."""
    return F.concat(F.lit(name + ":"), value.cast("string"))


def sorted_tokens(candidates: Sequence[Column]) -> Column:
    """Distinct non-NULL members of `candidates`, ascending by code point.

    `array_except` with a NULL-only array drops NULLs and repeats in one
    step; both it and `sort_array` run in generated code, unlike lambda
    based array functions."""
    if not candidates:
        return F.array().cast("array<string>")
    arr = F.array(*candidates)
    return F.sort_array(F.array_except(arr, F.array(F.lit(None).cast("string"))))


def render_list(arr: Column) -> Column:
    """Render a list as `[a, b]`; an empty or missing list gives NULL."""
    return F.when(
        F.size(arr) > 0, F.concat(F.lit("["), F.array_join(arr, ", "), F.lit("]"))
    )


def violation_json(attribute: Column, err_val: Column) -> Column:
    """Compact JSON object with `Attribute_Name` then `ErrVal`."""
    return F.to_json(F.struct(attribute.alias("Attribute_Name"), err_val.alias("ErrVal")))


def utc_time_of_text(col: Column | str) -> Column:
    """Instant of a `yyyy-MM-dd HH:mm:ss` text that is written in UTC; NULL
    for text in another form (a malformed stored row must not fail a job).

    The zone is stated in the pattern so the result does not depend on the
    session time zone.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))


def _balanced(items: list[Column], op) -> Column:
    while len(items) > 1:
        nxt = [op(items[i], items[i + 1]) for i in range(0, len(items) - 1, 2)]
        if len(items) % 2:
            nxt.append(items[-1])
        items = nxt
    return items[0]


def balanced_or(items: Sequence[Column]) -> Column:
    """OR of many predicates as a shallow tree, so that hundreds of checks stay
    within the expression depth that code generation handles well."""
    items = list(items)
    return _balanced(items, lambda a, b: a | b) if items else F.lit(False)


def balanced_sum(items: Sequence[Column]) -> Column:
    """Sum of many integer expressions as a shallow tree."""
    items = list(items)
    return _balanced(items, lambda a, b: a + b) if items else F.lit(0).cast("long")
