"""The corpus operators applied to the tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualigate.llm.chat_format import render_chats
from qualigate.llm.decontaminate import find_passages
from qualigate.llm.fill_middle import fill_in_middle, restored_text
from qualigate.llm.hard_negatives import mine_negatives
from qualigate.llm.line_dedup import dedupe_lines
from qualigate.llm.mixing import mix_sources
from qualigate.llm.near_dedup import find_near_duplicates
from qualigate.llm.pseudonyms import pseudonymise
from qualigate.llm.quality import score_quality
from qualigate.llm.substring_dedup import remove_repeats
from qualigate.llm.tokens import read_tokens, token_digests, write_tokens
from qualigate.llm.url_filter import ALLOW, BLOCK, UrlRule, judge_urls
from qualigate.llm.vector_search import nearest_neighbours
from qualigate.sources.tables import read_table
from qualigate.sources.workspace import fresh_work_path

TOKENIZER_FILE = "word_bpe_49k.json"

# Hosts and paths with a set verdict.
URL_RULES = (
    UrlRule("org", "/", ALLOW),
    UrlRule("example.org", "/es/", BLOCK),
    UrlRule("example.org", "/en/1", BLOCK),
    UrlRule("com", "/fr/", ALLOW),
    UrlRule("com", "/de/", BLOCK),
)


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in `folder`, by default the one that the environment
    variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def chat_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training text of every logged conversation that no longer one extends."""
    return render_chats(read_table(spark, base_dir, "conversations"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth id, among all vectors."""
    vectors = read_table(spark, base_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found in documents, also with small edits."""
    return find_passages(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that each document adds to the weighted mix of all sources."""
    mixed = mix_sources(read_table(spark, base_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labelled ones."""
    return score_quality(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def stored_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place, number and digest of each document's token ids, read back from
    the files that this job writes to a new folder."""
    path = fresh_work_path(spark, "tokens")
    write_tokens(read_table(spark, base_dir, "documents"), tokenizer_path(), path)
    return token_digests(read_tokens(spark, path))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, and which one stays."""
    return find_near_duplicates(read_table(spark, base_dir, "documents"))


def repeated_line_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines dropped from each document, and a digest of what is left."""
    kept = dedupe_lines(read_table(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))


def repeated_passage_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes removed from each document as repeats of earlier ones, and a
    digest of what is left."""
    kept = remove_repeats(read_table(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def pseudonymised_texts(spark: SparkSession, base_dir: str, key: str = "change this key") -> DataFrame:
    """All documents with pseudonyms for personal data. Keep the key of a real
    release secret: it restores the values."""
    return pseudonymise(read_table(spark, base_dir, "documents"), key)


def middles_to_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each document is cut for filling in its middle, with digests of the
    rearranged text and of the text restored from it."""
    cut = fill_in_middle(read_table(spark, base_dir, "documents"))
    digests = F.sha2("output", 256).alias("output_sha256"), F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256")
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which pages may enter the corpus, judged by their addresses."""
    return judge_urls(read_table(spark, base_dir, "pages"), URL_RULES)


def hard_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of other labels that come close to the positives of every hundredth
    vector. A seventh of the labels are moved on by one: the table's own labels
    follow the vectors too closely to leave hard negatives."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, base_dir, "embeddings").withColumn("label", moved)
    return mine_negatives(vectors, vectors.where(F.col("vec_id") % 100 == 0))
