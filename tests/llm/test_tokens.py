"""Stored token ids against direct encoding."""

from __future__ import annotations

import glob
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from qualigate.llm.tokens import END_ID, WordEncoder, read_tokens, token_digests, write_tokens

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("word_bpe_49k.json", "byte_bpe_50k.json")]
ODD = ["", None, " ", "\n\n", "It's  THE\tend.", "ÉTÉ été é İstanbul ΣΑΣ", "a<|endoftext|>b <|ENDOFTEXT|>", "x\x02y \x02", "don't,, 'S '", "1234 ½ 漢字 かな", "!!! ..a.. #$%", "w" * 50_000]


def direct(path, texts):
    from tokenizers import Tokenizer

    return [e.ids + [END_ID] for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("path", FILES)
def test_encoder_equals_the_tokenizer(path):
    rng = random.Random(2)
    alphabet = "abcXYZ éÉßñ.,'’!?-0123 \n\t|<>́ſK"
    texts = ODD + ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 200))) for _ in range(400)]
    ids, n = WordEncoder(path)(pa.array(texts, pa.string()))
    got, at = [], 0
    for size in n:
        got.append(ids[at : at + size].tolist())
        at += size
    assert got == direct(path, texts)


def test_files_round_trip(spark, documents, scratch):
    rows = [(i * 7 % 100, t) for i, t in enumerate(ODD * 5)] + [(None, "no id")]
    path = os.path.join(scratch, "tokens")
    write_tokens(documents(rows), FILES[0], path)
    got = read_tokens(spark, path).orderBy("start").collect()
    ids = [r.doc_id for r in got]
    assert ids == sorted(ids, key=lambda i: (i is not None, i or 0))
    want = sorted((i if i is not None else -1, tuple(x)) for (i, _), x in zip(rows, direct(FILES[0], [t for _, t in rows])))
    assert sorted((r.doc_id if r.doc_id is not None else -1, tuple(r.tokens)) for r in got) == want
    start = 0
    for r in got:
        assert r.start == start and r.n_tokens == len(r.tokens)
        start += r.n_tokens
    assert token_digests(read_tokens(spark, path)).count() == len(rows)
    column = pq.ParquetFile(glob.glob(path + "/part-*")[0]).metadata.row_group(0).column(4)
    assert column.has_offset_index and column.compression == "ZSTD"


def test_empty_table(spark, documents, scratch):
    write_tokens(documents([]), FILES[0], scratch + "/none")
    assert read_tokens(spark, scratch + "/none").collect() == []
