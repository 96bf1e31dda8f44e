"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualigate.sources.workspace import checkpoint_root

# ASCII white space: space, tab, line feed, vertical tab, form feed, return.
SPACES = " \t\n\x0b\x0c\r"
# A word is a longest run without ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# A table of one narrow row per source is broadcast up to this many rows.
SMALL_TABLE_ROWS = 100_000


def checkpointed(df: DataFrame) -> DataFrame:
    """`df` computed once and kept in the shared checkpoint folder, where it
    outlives lost executors."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def ascii_lower(col: Column) -> Column:
    """`col` with A-Z in lower case and every other character kept."""
    plain = F.length(col) == F.octet_length(col)
    return F.when(plain, F.lower(col)).otherwise(F.translate(col, UPPER, UPPER.lower()))
