"""Token counts against the libraries' own, and what the cache saves."""

from __future__ import annotations

import os
import random

import pytest

from fleetlake.llm import token_counts
from fleetlake.session import fresh_folder

# Made up for the test: case, white space, accents and special names that may or may not change a count.
TEXTS = [None, "", " ", "The River  STONE\n", "the river stone", "THE RIVER STONE", "a<|endoftext|>b", "a<|ENDOFTEXT|>b",
         "H̱ A", "ẖ a", "W̊", "x y z\x1cw\x0bv", "İstanbul ΟΔΟΣ straße", "I'M you'Re 123 4,5 !?#", "tab\tand\r\nline",
         "word " * 30_000, "z" * 50_000]


def _expected(name: str, texts: list[str]) -> list[int]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor
        return [len(x) for x in SentencePieceProcessor(model_file=path).encode(texts)]
    from tokenizers import Tokenizer
    return [len(x.ids) for x in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_counts_equal_the_library(spark, name):
    rng = random.Random(3)
    texts = TEXTS + ["".join(rng.choice("aBé 'S\n9<|.́Ä") for _ in range(rng.randint(1, 80))) for _ in range(300)]
    rows = [(i, text, 1, "clash") for i, text in enumerate(texts + texts[:8])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, content string").repartition(4)
    tokenizer = token_counts.TokenizerFile(os.path.join(os.environ["TOKENIZER_DIR"], name))
    got = {r.doc_id: r for r in token_counts.count_tokens(docs, tokenizer, fresh_folder(spark, "counts")).collect()}
    want = _expected(name, [row[1] or "" for row in rows])
    assert {i: r.n_tokens for i, r in got.items()} == dict(enumerate(want))
    assert all(got[i].n_bytes == len((text or "").encode()) for i, text, *_ in rows)


def test_only_unknown_contents_are_encoded(spark):
    tokenizer = token_counts.TokenizerFile(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    cache = fresh_folder(spark, "counts")

    def run(texts, used=tokenizer):
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        counts = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, used, cache).collect()}
        return counts, spark.read.parquet(cache).count()

    assert run(["one two", "ONE\n two", "three"]) == ({0: 2, 1: 2, 2: 1}, 2)
    assert run(["Three", "four", "one  two"]) == ({0: 1, 1: 1, 2: 2}, 3)
    assert run([]) == ({}, 3)

    other = token_counts.TokenizerFile(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    other.digest = "another version"
    assert run(["four"], other) == ({0: 1}, 4)


def test_rows_that_share_an_id(spark):
    docs = spark.createDataFrame([(1, "one"), (1, "one two three"), (1, "one")], "doc_id long, text string")
    tokenizer = token_counts.TokenizerFile(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    got = token_counts.count_tokens(docs, tokenizer, fresh_folder(spark, "counts"))
    assert sorted(r.n_tokens for r in got.collect()) == [1, 1, 3]
