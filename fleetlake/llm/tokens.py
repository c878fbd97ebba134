"""Token ids of whole texts, and token files with directly addressable codes.

A token file is a table written by Spark.  Each row holds some consecutive
documents: their ids, their token counts, and all their tokens as
:class:`DirectCodes`, in which any single token can be read without decoding
its neighbours.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from fleetlake.llm.common import ordered_blocks, read_table
from fleetlake.session import fresh_folder

END_OF_DOCUMENT = 2
TOKENS_PER_ROW = 1_000_000


def vocabulary(path: str | None = None) -> str:
    """Content of a byte-level BPE vocabulary file of the tokenizers library;
    by default ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def load_tokenizer(vocabulary_json: str) -> Tokenizer:
    """Tokenizer for use inside a task, which has one core to itself."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(vocabulary_json)


class TextEncoder:
    """Encodes whole texts, each distinct word only once.

    Byte-level BPE never joins a visible character with white space after it,
    so a text may be cut there and its parts encoded by themselves; the ids are
    those of the whole text.  The names of special tokens have no white space and
    so stay in one part.  Up to ``MEMORY`` short parts are remembered,
    about 100 MB; all others are encoded whenever they come.
    """

    MEMORY = 500_000
    CUT = re.compile("(?<=[!-~\u00c0-\u024f])(?=[ \n])")

    def __init__(self, tokenizer: Tokenizer) -> None:
        splitter = tokenizer.pre_tokenizer
        if tokenizer.normalizer or not isinstance(splitter, ByteLevel) or splitter.add_prefix_space or not splitter.use_regex:
            raise ValueError("the vocabulary must be byte-level BPE without a normalizer or an added first space")
        self._tokenizer = tokenizer
        self._known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of every text."""
        known = self._known
        parts = [self.CUT.split(text) for text in texts]
        new = list({part for text in parts for part in text if part not in known})
        encoded = self._tokenizer.encode_batch_fast(new, add_special_tokens=False)
        fresh = {part: np.array(found.ids, dtype="<u4").tobytes() for part, found in zip(new, encoded)}
        known.update(fresh)
        ids = [np.frombuffer(b"".join(map(known.__getitem__, text)), dtype="<u4") for text in parts]
        for part in fresh:
            if len(part) > 64 or len(known) > self.MEMORY:
                del known[part]
        return ids


@lru_cache(maxsize=1)
def text_encoder(vocabulary_json: str) -> TextEncoder:
    """The encoder of this process, which later tasks use again."""
    return TextEncoder(load_tokenizer(vocabulary_json))


def document_tokens(batch: pa.RecordBatch, encoder: TextEncoder) -> Iterator[tuple[int, np.ndarray]]:
    """Id and tokens, with the end mark, of every document of a batch; a null
    text is empty."""
    for start in range(0, batch.num_rows, 64):
        part = batch.slice(start, 64)
        texts = [text or "" for text in part.column("text").to_pylist()]
        for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(texts)):
            yield doc_id, np.append(ids, np.uint32(END_OF_DOCUMENT))


class DirectCodes:
    """A sequence of ids in levels of eight bits.

    Level 0 has the lowest byte of every id.  A set bit in its continuation
    bitmap says that the id goes on in the next level, at the position given
    by the number of set bits before it; a directory of those numbers, one for
    every 512 bits, makes that count quick.
    """

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> None:
        self._levels = levels

    @classmethod
    def encode(cls, ids: np.ndarray) -> DirectCodes:
        levels, rest = [], np.asarray(ids, dtype=np.uint32)
        while len(rest) or not levels:
            more = rest > 255
            padded = np.zeros(-(-len(rest) // 512) * 512, dtype=bool)
            padded[:len(rest)] = more
            ranks = np.concatenate(([0], np.cumsum(padded.reshape(-1, 512).sum(axis=1))))[:-1].astype("<u4")
            levels.append(((rest & 255).astype(np.uint8), np.packbits(more, bitorder="little"), ranks))
            rest = rest[more] >> 8
        return cls(levels)

    def __len__(self) -> int:
        return len(self._levels[0][0])

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < len(self):
            raise IndexError(i)
        value = 0
        for depth, (low, bits, ranks) in enumerate(self._levels):
            value |= int(low[i]) << (8 * depth)
            if not bits[i >> 3] >> (i & 7) & 1:
                break
            group = int.from_bytes(bits[i // 512 * 64:(i >> 3) + 1].tobytes(), "little")
            i = int(ranks[i // 512]) + (group & ((1 << (i % 512)) - 1)).bit_count()
        return value

    def decode(self) -> np.ndarray:
        """All ids."""
        ids = np.zeros(0, dtype="<u4")
        for low, bits, _ in reversed(self._levels):
            more = np.unpackbits(bits, count=len(low), bitorder="little").astype(bool)
            here = low.astype("<u4")
            here[more] |= ids << 8
            ids = here
        return ids

    def to_bytes(self) -> bytes:
        """Number of levels and their lengths, then bytes, bitmap and
        directory of each level; numbers are little-endian and unsigned."""
        head = np.array([len(self._levels), *(len(low) for low, _, _ in self._levels)], dtype="<u4")
        return b"".join([head.tobytes(), *(part.tobytes() for level in self._levels for part in level)])

    @classmethod
    def from_bytes(cls, data: bytes) -> DirectCodes:
        count = int.from_bytes(data[:4], "little")
        at, levels = 4 + 4 * count, []
        for length in np.frombuffer(data, "<u4", count, 4).tolist():
            parts = []
            for kind, size in ((np.uint8, length), (np.uint8, -(-length // 8)), ("<u4", -(-length // 512))):
                parts.append(np.frombuffer(data, kind, size, at))
                at += parts[-1].nbytes
            levels.append(tuple(parts))
        return cls(levels)


def write_token_files(docs: DataFrame, path: str, vocabulary_json: str, rows_per_block: int = 2000) -> None:
    """Write all documents' tokens to ``path`` in ascending ``doc_id`` order.

    Columns: ``block`` and ``row`` give the order, ``doc_ids`` and ``lengths``
    the documents, ``n_tokens`` their sum and ``codes`` the tokens.  A row ends
    with the document that takes it past a million tokens.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(vocabulary_json)
        held: list[tuple[int, np.ndarray]] = []
        block = row = size = 0

        def flushed() -> pa.RecordBatch:
            lengths = [len(ids) for _, ids in held]
            codes = DirectCodes.encode(np.concatenate([ids for _, ids in held])).to_bytes()
            return pa.RecordBatch.from_arrays(
                [pa.array([block], pa.int32()), pa.array([row], pa.int32()), pa.array([[d for d, _ in held]], pa.list_(pa.int64())),
                 pa.array([lengths], pa.list_(pa.int64())), pa.array([sum(lengths)], pa.int64()), pa.array([codes], pa.binary())],
                names=["block", "row", "doc_ids", "lengths", "n_tokens", "codes"])

        for batch in batches:
            for here, (doc_id, ids) in zip(batch.column("block").to_pylist(), document_tokens(batch, encoder)):
                if held and (here != block or size >= TOKENS_PER_ROW):
                    yield flushed()
                    row, size, held = (row + 1 if here == block else 0), 0, []
                block, size = here, size + len(ids)
                held.append((doc_id, ids))
        if held:
            yield flushed()

    blocks = ordered_blocks(docs.select("doc_id", "text"), "doc_id", rows_per_block)
    (blocks.repartition("block").sortWithinPartitions("block", "doc_id")
     .mapInArrow(encode, "block int, row int, doc_ids array<long>, lengths array<long>, n_tokens long, codes binary")
     .write.option("compression", "zstd").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a token file with ``start``, the tokens of all rows before."""
    rows = spark.read.parquet(path)
    sizes = rows.groupBy("block").agg(F.sum("n_tokens").alias("size"))
    # One row for each block, a few thousand at most.
    order = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = sizes.select("block", F.coalesce(F.sum("size").over(order), F.lit(0)).alias("before"))
    within = Window.partitionBy("block").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.select("block", "row", "n_tokens").join(F.broadcast(blocks), "block")
              .select("block", "row", (F.col("before") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0))).alias("start")))
    return rows.join(starts, ["block", "row"])


def token_at(files: DataFrame, position: int) -> int:
    """The token at a position of the whole collection, read from its code alone."""
    row = (files.where((F.col("start") <= position) & (F.col("start") + F.col("n_tokens") > position))
           .select("start", "codes").first())
    if row is None:
        raise IndexError(position)
    return DirectCodes.from_bytes(row.codes)[position - row.start]


def document_index(files: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the files."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                doc_ids, lengths, codes, start = (batch.column(c)[i].as_py() for c in ("doc_ids", "lengths", "codes", "start"))
                ids = DirectCodes.from_bytes(codes).decode()
                ends = np.cumsum(lengths)
                begins = ends - lengths
                checks = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(begins.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(begins + start, pa.int64()), pa.array(lengths, pa.int64()),
                     pa.array(checks, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.select("doc_ids", "lengths", "codes", "start").mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token files of all documents and list what they hold."""
    path = fresh_folder(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path, vocabulary())
    return document_index(read_token_files(spark, path))
