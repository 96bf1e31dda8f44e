"""Connected components of a large table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualigate.llm.common import checkpointed


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Tie the neighbours of each node to the smallest id among them and the
    node: its larger neighbours, or the node with its smaller ones."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    near = down.unionAll(down.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else down
    least = near.groupBy("a").agg(F.min("b").alias("_low")).select("a", F.least("a", "_low").alias("_low"))
    tied = near.join(least, "a")
    if larger:
        moved = tied.where("b > a").select(F.col("b").alias("a"), F.col("_low").alias("b"))
    else:
        moved = tied.select(F.explode(F.array("a", "b")).alias("a"), F.col("_low").alias("b"))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `component`, the smallest id that links lead to, for every
    node of the links `a`, `b` that is not the smallest of its component.

    Alternates two ways of tying neighbours to their smallest, until each node
    hangs on one smallest node; the rounds grow with the logarithm of the
    longest path. Links of a node to itself and repeated links change nothing.
    """
    links, before = checkpointed(links.where("a <> b").select("a", "b").distinct()), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        links = checkpointed(_star(_star(links, larger=True), larger=False))
