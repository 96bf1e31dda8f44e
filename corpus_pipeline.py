"""From raw documents to the token files of a training run.

Each stage takes the documents that the one before has kept. `run` writes them
to Parquet in between, so a lost executor costs no more than part of a stage.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from qualigate.llm.decontaminate import clean_documents
from qualigate.llm.jobs import tokenizer_path
from qualigate.llm.mixing import mixed_documents
from qualigate.llm.near_dedup import without_near_duplicates
from qualigate.llm.quality import good_documents
from qualigate.llm.tokens import read_tokens, write_tokens
from qualigate.sources.tables import read_table
from qualigate.sources.workspace import fresh_work_path, temporary_work_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return good_documents(docs, read_table(spark, sf_dir, "labels"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return clean_documents(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the weights of their sources ask for."""
    return mixed_documents(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, read from the files written for training."""
    path = fresh_work_path(spark, "training-tokens")
    write_tokens(docs, tokenizer_path(), path)
    return read_tokens(spark, path)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_to_weights),
    ("token output", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in `sf_dir`; returns the last one's result.

    What a stage has written is removed once the next one has read it."""
    docs = read_table(spark, sf_dir, "documents")
    with ExitStack() as before:
        for _, stage in STAGES[:-1]:
            with ExitStack() as own:
                path = own.enter_context(temporary_work_path(spark, "corpus"))
                stage(spark, docs, sf_dir).write.parquet(path)
                before.close()
                before.push(own.pop_all())
            docs = spark.read.parquet(path)
        path = fresh_work_path(spark, "corpus")
        STAGES[-1][1](spark, docs, sf_dir).write.parquet(path)
    return spark.read.parquet(path)
