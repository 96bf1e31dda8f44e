"""The whole pipeline against its stages run one by one."""

from __future__ import annotations

import glob
import os
import random
from collections import Counter

import corpus_pipeline
from qualigate.sources.workspace import work_path


def test_run_equals_its_stages(spark, documents, tmp_path):
    """All texts are made up for the test."""
    rng = random.Random(12)
    text = lambda n: " ".join("".join(rng.choice("aeinrst") for _ in range(rng.randint(2, 9))) for _ in range(n))
    leak = text(30)
    rows = [(i, text(60) if i % 5 else text(40).upper().replace(" ", "$$ "), "abc"[i % 3]) for i in range(300)]
    rows += [(300 + i, rows[1][1], "a") for i in range(20)] + [(400, text(40) + " " + leak, "b"), (401, None), (402, ""), (None, text(50))]
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i % 5 > 0), 0) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    folders = lambda: set(glob.glob(work_path(spark, "corpus-*").removeprefix("file://").removeprefix("file:")))
    before = folders()
    got = corpus_pipeline.run(spark, str(tmp_path))
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{n}")
        docs = spark.read.parquet(f"{tmp_path}/{n}")
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    tokens = lambda df: Counter((r.doc_id, r.n_tokens, tuple(r.tokens)) for r in df.collect())
    assert tokens(got) == tokens(docs)
    assert len(folders() - before) == 1 and all(map(os.path.isdir, folders()))
    good, unique, clean, _, _ = kept
    assert not good & {i for i in range(0, 300, 5)} and len(unique & {1, *range(300, 320)}) == 1
    assert 400 in unique and unique - clean == {400} and None in clean
