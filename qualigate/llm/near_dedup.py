"""Find near-duplicate documents with SetSketch registers.

A register keeps the smallest of a document's hashes on a scale of powers.
Registers merge by their maximum, and they agree about as often as two sets of
shingles overlap. Their low bytes are stored: sets of similar size have registers
so close to each other that these tell which one is larger. Documents that agree on a whole band of registers
are compared: first by the likelihood of all their registers, then on their
full sets. Copies with equal sets count as one text throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qualigate.llm.common import checkpointed
from qualigate.llm.components import connected_components
from qualigate.llm.shingles import mixed, shingle_sets
from qualigate.llm.text_bytes import pieces
from qualigate.sources.workspace import temporary_work_path

WORDS = 5
SIMILARITY = 0.75
# 32 bands of 4 registers miss a pair of similarity 0.75 once in 190,000.
BANDS, ROWS = 32, 4
REGISTERS = BANDS * ROWS
# Registers hold powers of this base.
BASE = 1.05
# Pairs estimated this far below the wanted similarity are not compared in
# full; the estimate is off by less than 0.05 in two of three cases.
MARGIN = 0.2

# Texts of one block when a group of similar texts is compared in full, and
# the bytes that they have together, about.
FAMILY_BLOCK, BLOCK_BYTES = 256, 4_000_000
# Text whose shingles are taken at once; their hashes take some sixty times the
# space.
PIECE_BYTES = 1_000_000
# Ids that are sent to every task rather than joined by a shuffle.
BROADCAST_IDS = 1_000_000

_RNG = np.random.default_rng(2024)
_FACTORS = (_RNG.integers(0, 2**31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
_SHIFTS = _RNG.integers(0, 2**32, REGISTERS, dtype=np.uint32)[:, None]
_SALTS = mixed(np.arange(1, 1 + ROWS, dtype=np.uint64))


def registers(hashes: np.ndarray) -> np.ndarray:
    """The `REGISTERS` registers of a set of hashes."""
    low = np.full(REGISTERS, 2**32 - 1, np.uint32)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), 2048):
        np.minimum(low, (short[i : i + 2048] * _FACTORS + _SHIFTS).min(axis=1), out=low)
    rate = -np.log1p(-(low.astype(float) + 0.5) / 2**32)
    return np.clip(np.floor(1 - np.log(rate) / np.log(BASE)) + 60, 0, None).astype(np.uint16)


def estimate(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """The likeliest similarity of pairs of sets, from their registers or the low
    bytes of these (one row for each pair) and sizes."""
    grid = np.linspace(0, 1, 101)[None, :]
    apart = (a - b).astype(np.int8)
    above, below = (apart > 0).sum(axis=1)[:, None], (apart < 0).sum(axis=1)[:, None]
    share = (n_a / (n_a + n_b))[:, None]

    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / np.log(BASE)

    up, down = chance(share - (1 - share) * grid), chance(1 - share - share * grid)
    same = np.clip(1 - up - down, 1e-9, 1)
    fit = above * np.log(up) + below * np.log(down) + (a.shape[1] - above - below) * np.log(same)
    return grid[0][np.argmax(fit, axis=1)]


def sketch_documents(docs: DataFrame) -> DataFrame:
    """`doc_id`, `text_hash`, `n_shingles`, `set_a` and `set_b` (equal for
    equal sets) and `sketch` of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, limit=PIECE_BYTES):
            sets = shingle_sets(batch.column("text"), WORDS)
            sums = [np.array([s.sum(dtype=np.uint64) for s in x], np.uint64).view(np.int64) for x in (sets, [mixed(s + np.uint64(1)) for s in sets])]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_hash"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    *map(pa.array, sums),
                    pa.array([registers(s).astype(np.uint8).tobytes() if len(s) else None for s in sets], pa.binary()),
                ],
                ["doc_id", "text_hash", "n_shingles", "set_a", "set_b", "sketch"],
            )

    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    return rows.mapInArrow(run, "doc_id long, text_hash long, n_shingles long, set_a long, set_b long, sketch binary")


def band_keys(texts: DataFrame) -> DataFrame:
    """`band` (a hash of a band's number and registers) and `id`, `BANDS` rows
    for each row of `texts`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            sketches = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint8).reshape(-1, BANDS, ROWS)
            keys = mixed((sketches.astype(np.uint64) * _SALTS).sum(axis=2, dtype=np.uint64) + mixed(np.arange(BANDS, dtype=np.uint64)))
            ids = np.repeat(batch.column("id").to_numpy(), BANDS)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64).ravel()), pa.array(ids)], ["band", "id"])

    return texts.select("id", "sketch").mapInArrow(run, "band long, id long")


def _likely(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs `a`, `b` whose registers make a link likely, with the text
    hashes of both."""
    side = lambda s: texts.select(F.col("id").alias(s), F.col("text_hash").alias(f"text_{s}"), F.col("n_shingles").alias(f"n_{s}"), F.col("sketch").alias(f"sketch_{s}"))
    sized = pairs.join(side("a"), "a").join(side("b"), "b").where(F.least("n_a", "n_b") >= SIMILARITY * F.greatest("n_a", "n_b"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(f"sketch_{s}").to_pylist()), np.uint8).reshape(-1, REGISTERS) for s in "ab")
                likely = estimate(a, b, batch.column("n_a").to_numpy().astype(float), batch.column("n_b").to_numpy()) >= SIMILARITY - MARGIN
                yield batch.select(["a", "b", "text_a", "text_b"]).filter(pa.array(likely))

    return sized.mapInArrow(run, "a long, b long, text_a long, text_b long")


def _texts_in_bands(members: DataFrame, texts: DataFrame, docs: DataFrame) -> DataFrame:
    """`id`, `text_hash` and `text` of the texts that share a band."""
    wanted = members.select("id").distinct().join(texts.select("id", "text_hash"), "id")
    whole = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"), "text")
    return whole.join(wanted, ["id", "text_hash"]).dropDuplicates(["id", "text_hash"])


def confirmed(pairs: DataFrame, full: DataFrame) -> DataFrame:
    """The pairs `a`, `b` whose full sets reach the wanted similarity.

    `full` holds the texts. Each `a` meets its partners in groups of bounded
    size, so one text with very many partners spreads over tasks."""
    groups = pairs.groupBy("a", "text_a").agg(F.ceil(F.count("*") / FAMILY_BLOCK).alias("groups"))
    partners = pairs.join(groups, ["a", "text_a"]).select("a", F.pmod(F.xxhash64("b"), "groups").alias("group"), F.col("b").alias("id"), F.col("text_b").alias("text_hash"))
    firsts = groups.select("a", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)).alias("group"), F.col("a").alias("id"), F.col("text_a").alias("text_hash"))
    met = partners.unionAll(firsts).join(full, ["id", "text_hash"]).select("a", "group", "id", "text").repartition("a", "group").sortWithinPartitions("a", "group", F.col("id") != F.col("a"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        x = np.empty(0, np.uint64)
        for batch in pieces(batches, limit=PIECE_BYTES):
            keep = []
            for first, y in zip(pc.equal(batch.column("a"), batch.column("id")).to_pylist(), shingle_sets(batch.column("text"), WORDS)):
                if first:
                    x = y
                shared = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(not first and 100 * shared >= round(100 * SIMILARITY) * (len(x) + len(y) - shared))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("id")], ["a", "b"]).filter(pa.array(keep))

    return met.mapInArrow(run, "a long, b long")


def _families(members: DataFrame, components: DataFrame) -> DataFrame:
    """`family`, `id` and `part` (its component so far) of the texts in bands
    that hold several components; a band's largest component names the family."""
    named = members.join(components, members["id"] == components["node"], "left").select("band", "id", F.coalesce("component", "id").alias("part"))
    sizes = named.groupBy("band", "part").agg(F.count("*").alias("n"))
    mixed_bands = sizes.groupBy("band").agg(F.max(F.struct("n", "part")).alias("_most"), F.count("*").alias("_parts")).where("_parts > 1")
    return named.join(mixed_bands, "band").select(F.col("_most.part").alias("family"), "id", "part").distinct()


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Number of shared shingles of each pair of sets."""
    shingles, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(shingles, return_inverse=True, return_counts=True)
    common = count > 1
    column, owner = (np.cumsum(common) - 1)[column[common[column]]], owner[common[column]]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    for start in range(0, int(common.sum()), 8192):
        a, b = np.searchsorted(column, [start, start + 8192])
        table = np.zeros((len(sets), 8192), np.float32)
        table[owner[a:b], column[a:b] - start] = 1
        shared += table @ table.T
    return shared


def _links_in_families(families: DataFrame, full: DataFrame) -> DataFrame:
    """Links `a`, `b` between the components of each family.

    Texts outside the family's main component are compared with all its texts,
    those inside with the ones outside alone. They meet in blocks of bounded
    size: a task gets two blocks and returns at most one link for each pair of
    components."""
    sized = families.join(full.select("id", F.octet_length("text").alias("size")), "id").withColumn("outside", F.col("part") != F.col("family"))
    blocks = F.ceil(F.greatest(F.count("*") / FAMILY_BLOCK, F.sum("size") / BLOCK_BYTES))
    counts = sized.groupBy("family", "outside").agg(blocks.alias("n"))
    counts = counts.groupBy("family").agg(F.max(F.when(F.col("outside"), F.col("n"))).alias("_out"), F.max(F.when(~F.col("outside"), F.col("n"))).alias("_in"))
    # Blocks of the texts outside come first.
    spread = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    placed = sized.join(counts, "family").withColumn("own", F.when(F.col("outside"), spread("_out")).otherwise(F.col("_out") + spread("_in")))
    last = F.when(F.col("outside"), F.col("_out") + F.col("_in")).otherwise(F.col("_out")) - 1
    # Two blocks together are compared within each as well.
    paired = placed.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), last))).where(F.col("own") != F.col("with"))
    keyed = paired.select("family", F.least("own", "with").alias("low"), F.greatest("own", "with").alias("high"), "id", "part")

    def run(group: pa.Table) -> pa.Table:
        ids, first = np.unique(group.column("id").to_numpy(), return_index=True)
        group = group.take(pa.array(first))
        part = group.column("part").to_numpy()
        sets = [s for piece in pieces(iter(group.combine_chunks().to_batches()), limit=PIECE_BYTES) for s in shingle_sets(piece.column("text"), WORDS)]
        size = np.array([len(s) for s in sets])
        shared = _overlaps(sets)
        linked = 100 * shared >= round(100 * SIMILARITY) * (size[:, None] + size - shared)
        a, b = np.nonzero(linked & (part[:, None] < part))
        _, one = np.unique(np.column_stack([part[a], part[b]]), axis=0, return_index=True)
        return pa.table({"a": pa.array(ids[a[one]]), "b": pa.array(ids[b[one]])})

    return keyed.join(full.select("id", "text"), "id").groupBy("family", "low", "high").applyInArrow(run, "a long, b long")


def find_near_duplicates(docs: DataFrame) -> DataFrame:
    """`doc_id`, `n_shingles`, `component_id` and `kept` of every document.

    Two documents are linked if their sets of five-word shingles share at least
    three quarters of their union. `component_id` is the smallest `doc_id` that
    links lead to; that document is kept.

    - A document without words is linked with nothing and kept.
    - Repeated rows get the same result. Rows without a `doc_id` are kept with
      no component.
    - An empty table gives an empty result; other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    sketched = checkpointed(sketch_documents(docs))
    texts = sketched.where("doc_id IS NOT NULL AND n_shingles > 0").groupBy("n_shingles", "set_a", "set_b").agg(F.min(F.struct("doc_id", "text_hash", "sketch")).alias("_first"))
    texts = checkpointed(texts.select("n_shingles", "set_a", "set_b", F.col("_first.doc_id").alias("id"), "_first.text_hash", "_first.sketch"))
    bands = band_keys(texts)
    shared = bands.groupBy("band").agg(F.min("id").alias("first"), F.max("id").alias("_last")).where("first < _last").select("band", "first")
    members = checkpointed(bands.join(shared, "band"))
    # Each text is compared with the first one of its bands. That joins almost
    # every group; what could still join two groups is compared in full.
    pairs = members.where("first < id").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    with temporary_work_path(docs.sparkSession, "similar-texts") as path:
        # Only these texts are moved again, so the corpus is shuffled once.
        _texts_in_bands(members, texts, docs).write.parquet(path)
        full = docs.sparkSession.read.schema("id long, text_hash long, text string").parquet(path)
        components = connected_components(confirmed(checkpointed(_likely(pairs, texts)), full))
        more = _links_in_families(checkpointed(_families(members, components)), full)
        components = connected_components(components.select(F.col("node").alias("a"), F.col("component").alias("b")).unionAll(more))
    named = texts.join(components, texts["id"] == components["node"], "left")
    classes = named.select("n_shingles", "set_a", "set_b", F.coalesce("component", "id").alias("component_id"))
    result = sketched.drop("sketch").join(classes, ["n_shingles", "set_a", "set_b"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return result.select("doc_id", "n_shingles", component.alias("component_id")).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def _repeated(docs: DataFrame, key: str) -> DataFrame:
    return checkpointed(docs.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1").select(key))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that `find_near_duplicates` keeps, one for each
    `doc_id` and text; rows without a `doc_id` all stay.

    Different texts under one `doc_id` count as different documents."""
    # While the ids are few, the texts need not be shuffled to drop some.
    ids = lambda df, n: F.broadcast(df) if n <= BROADCAST_IDS else df
    keyed, repeated = docs.withColumn("_key", F.col("doc_id")), _repeated(docs, "doc_id")
    if n := repeated.count():
        text = F.xxhash64("text")
        shared = docs.join(ids(repeated, n), "doc_id", "left_semi").groupBy("doc_id").agg((F.min(text) != F.max(text)).alias("_shared"))
        shared = checkpointed(shared.where("_shared"))
        if n := shared.count():
            key = F.when(F.col("_shared"), F.xxhash64("doc_id", "text")).otherwise(F.col("doc_id"))
            keyed = docs.join(ids(shared, n), "doc_id", "left").withColumn("_key", key)
            repeated = _repeated(keyed, "_key")
    repeated = repeated.toDF("_key")
    found = find_near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"))
    gone = checkpointed(found.where(~F.col("kept")).select(F.col("doc_id").alias("_key")).distinct())
    repeated = checkpointed(repeated.join(gone, "_key", "left_anti"))
    n = gone.count() + repeated.count()
    single = keyed.join(ids(gone.unionAll(repeated), n), "_key", "left_anti").select(*docs.columns)
    copy = F.row_number().over(Window.partitionBy("_key").orderBy(F.xxhash64("text")))
    first = keyed.join(ids(repeated, n), "_key", "left_semi").withColumn("_copy", copy).where("_copy = 1")
    return single.unionAll(first.select(*docs.columns))
