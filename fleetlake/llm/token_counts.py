"""Token counts of whole texts, kept in a cache that later runs reuse.

The cache is a table of counts by two digests: one of a text's content and one
of the tokenizer's file and library version.  A run looks every document up in
it, encodes one document for each content that is missing, and appends those
counts.  A new vocabulary file or library version has a digest of its own, so
it never meets the counts of another.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import string
from collections.abc import Callable, Iterator
from functools import lru_cache
from importlib.metadata import version

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.llm.common import only_documents, read_table, stored
from fleetlake.session import fresh_folder
from fleetlake.streaming.common import read_if_present

CACHE = T.StructType([T.StructField("content", T.BinaryType()), T.StructField("n_tokens", T.LongType()),
                      T.StructField("tokenizer", T.StringType())])


class TokenizerFile:
    """A vocabulary file: ``.json`` is read by the tokenizers library,
    ``.model`` by sentencepiece."""

    def __init__(self, path: str) -> None:
        self.library = "sentencepiece" if path.endswith(".model") else "tokenizers"
        with open(path, "rb") as file:
            self.content = file.read()
        told = f"{self.library} {version(self.library)}\n".encode()
        self.digest = hashlib.sha256(told + self.content).hexdigest()

    def normal_form(self, text: Column) -> Column:
        """Content with as many tokens as ``text``, the same for texts that
        differ only in what the tokenizer ignores.  A null is an empty text.

        Where the vocabulary lower-cases and drops white space, A-Z become
        a-z and white space is shortened.  Texts stay as they are if they hold
        the name of a special token, which counts only as it is written, or a
        capital before an accent, which may not compose as its small letter does.
        """
        text = F.coalesce(text, F.lit(""))
        if self.library != "tokenizers" or not _ignores_case_and_space(self.content):
            return text
        special = [f"(?i:{re.escape(token['content'])})" for token in json.loads(self.content)["added_tokens"]]
        small = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
        return (F.when(text.rlike("|".join([r"[A-Z]\p{M}", *special])), text)
                .otherwise(F.trim(F.regexp_replace(small, r"[ \t\r\n]{2,}|[\t\r\n]", " "))))


def _ignores_case_and_space(vocabulary: bytes) -> bool:
    """Whether the vocabulary's own normalizer lower-cases, and white space
    only ends words."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(vocabulary)

    def ids(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    return ids(" A\n b ") == ids("a") + ids("b")


@lru_cache(maxsize=1)
def text_counter(library: str, vocabulary: bytes) -> Callable[[list[str]], list[int]]:
    """Function that counts the tokens of each text, without begin, end or
    added special tokens; this process's later tasks use it again."""
    if library == "sentencepiece":
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=vocabulary)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]

    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_buffer(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def count(texts: list[str]) -> list[int]:
        return [len(found) for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    return _word_by_word(count) if _ignores_case_and_space(vocabulary) else count


def _word_by_word(count: Callable[[list[str]], list[int]], remembered: int = 1_000_000) -> Callable[[list[str]], list[int]]:
    """The same counts for a vocabulary that drops white space: a text has the
    tokens of its words, so each distinct word is encoded once.  Up to
    ``remembered`` short words are kept, about 100 MB."""
    known: dict[str, int] = {}

    def total(texts: list[str]) -> list[int]:
        words = [text.replace("\n", " ").split(" ") for text in texts]
        new = list({word for text in words for word in text if word not in known})
        known.update(zip(new, count(new)))
        totals = [sum(map(known.__getitem__, text)) for text in words]
        for word in new:
            if len(word) > 40 or len(known) > remembered:
                del known[word]
        return totals

    return total


def count_tokens(docs: DataFrame, tokenizer: TokenizerFile, cache: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every row of ``docs``.

    ``cache`` is the folder of the lasting table of counts; it is created when
    absent, and counts that it lacks are appended.  Jobs that append at the
    same time at worst store a count twice, which changes no result.  A null
    text is empty and has no tokens; repeated rows are counted each.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text", F.unhex(F.sha2(tokenizer.normal_form(F.col("text")), 256)).alias("content"))
    keys = stored(texts.select("doc_id", "content", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes")),
                  "text-digests")

    def known() -> DataFrame:
        found = read_if_present(spark, cache, CACHE)
        if found is None:
            found = spark.createDataFrame([], CACHE)
        return (found.where(F.col("tokenizer") == tokenizer.digest)
                .groupBy("content").agg(F.min("n_tokens").alias("n_tokens")))

    missing = stored(keys.join(known(), "content", "left_anti").groupBy("content").agg(F.min("doc_id").alias("doc_id")),
                     "uncounted-texts")
    # An id may stand for several texts in a table with repeated ids.
    chosen = (only_documents(texts.withColumnRenamed("content", "own"), missing)
              .where(F.col("own") == F.col("content")).select("content", "text"))
    library, vocabulary = tokenizer.library, tokenizer.content

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = text_counter(library, vocabulary)
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                part = batch.slice(start, 64)
                totals = counter([text or "" for text in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column("content"), pa.array(totals, pa.int64())], ["content", "n_tokens"])

    (chosen.mapInArrow(count, "content binary, n_tokens long").withColumn("tokenizer", F.lit(tokenizer.digest))
     .write.mode("append").partitionBy("tokenizer").parquet(cache))
    return keys.join(known(), "content").select("doc_id", "n_bytes", "n_tokens")


def token_counts_of_documents(spark: SparkSession, folder: str, most: int = 2048) -> DataFrame:
    """Tokens of every document by the word-level vocabulary, and whether they
    are more than ``most``; the run starts with an empty cache of its own."""
    tokenizer = TokenizerFile(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    counts = count_tokens(read_table(spark, folder, "documents"), tokenizer, fresh_folder(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > most)
