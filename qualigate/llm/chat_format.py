"""Render logged conversations as training text, without their snapshots.

A chat service often logs a conversation again after each turn, so the log
holds many prefixes of the same conversation. Only the longest version is worth
training on. Each turn gets a hash of all turns up to it; a conversation whose
whole hash is a proper prefix hash of another one is a snapshot and goes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
_KEY = ["_n", "_a", "_b", "_c", "_d"]


def _prefix_sums(turn_hashes: list[Column], window) -> list[Column]:
    """Running sums of 32-bit halves of the turns' hashes.

    Each turn's hash covers its position, so a sum stands for a sequence; sums
    of halves stay far below the limit of a long."""
    halves = [h for x in turn_hashes for h in (x.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(x, 32))]
    return [F.sum(h).over(window) for h in halves]


def maximal_turns(turns: DataFrame) -> DataFrame:
    """The turns of all conversations that no longer conversation starts with.

    Takes `conv_id`, `turn`, `role`, `text`; returns `conv_id`, `position`
    (from 1), `role`, `text` and `n_copies`, the number of conversations with
    exactly these turns, of which the one with the smallest id stays.

    - Rows without a `conv_id` belong to no conversation and are left out.
    - Repeated rows count once. Different rows with one turn number all stay,
      ordered by role and text; a missing turn number comes first.
    - A missing role or text counts as an empty one.
    - Other columns are ignored.
    """
    clean = (
        turns.where(F.col("conv_id").isNotNull())
        .select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .distinct()
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = clean.select("conv_id", F.row_number().over(order).alias("position"), "role", "text")
    by_position = Window.partitionBy("conv_id").orderBy("position")
    hashes = [F.xxhash64(F.lit(seed), "position", "role", "text") for seed in (1, 2)]
    prefixes = numbered.select("conv_id", F.col("position").alias("_n"), *[s.alias(k) for s, k in zip(_prefix_sums(hashes, by_position), _KEY[1:])])
    last = F.max("_n").over(Window.partitionBy("conv_id"))
    prefixes = prefixes.withColumn("_last", last)

    whole = prefixes.where("_n = _last").groupBy(*_KEY).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    proper = prefixes.where("_n < _last").select(*_KEY).distinct()
    kept = whole.join(proper, _KEY, "left_anti").select("conv_id", "n_copies")
    return numbered.join(kept, "conv_id")


def render_chats(turns: DataFrame) -> DataFrame:
    """One training text per maximal conversation: `conv_id`, `n_turns`,
    `n_copies`, `text`.

    Every turn becomes `<|im_start|>role`, a line break, its text and
    `<|im_end|>`. Markers inside a turn's own text are broken up with a space,
    so a text cannot open a turn of its own. See `maximal_turns` for odd rows;
    an empty table gives an empty result.
    """
    safe = lambda c: F.replace(F.col(c), F.lit("<|im_"), F.lit("<| im_"))
    piece = F.concat(F.lit(OPEN), safe("role"), F.lit("\n"), safe("text"), F.lit(CLOSE))
    return (
        maximal_turns(turns)
        .groupBy("conv_id")
        .agg(
            F.count("*").alias("n_turns"),
            F.first("n_copies").alias("n_copies"),
            F.array_sort(F.collect_list(F.struct("position", piece.alias("piece")))).alias("pieces"),
        )
        .select("conv_id", "n_turns", "n_copies", F.array_join("pieces.piece", "").alias("text"))
    )
