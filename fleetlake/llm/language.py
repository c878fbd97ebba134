"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1.  A three-letter sequence
is *bound* into one vector by rotating the letters' vectors according to
their place and multiplying them; a text is the *bundle* (sum) of its
sequences' vectors, and a language is the bundle of its texts.  A text gets
the language whose prototype has the largest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.common import bounded_sample, id_remainder, read_table

DIMENSIONS = 1024
UNDETERMINED = "und"
# Letters: a-z have a vector each, all others share 37 by code point; 0 is the
# gap between words.
_SYMBOLS = 64


class _Letters:
    """Vectors of the letters and the symbol of every code point, built once
    per process."""

    tables: tuple[np.ndarray, ...] | None = None

    @classmethod
    def get(cls) -> tuple[np.ndarray, ...]:
        if cls.tables is None:
            last = np.random.default_rng(7).choice(np.array([-1, 1], dtype=np.int8), (_SYMBOLS, DIMENSIONS))
            symbol = np.zeros(0x110000, dtype=np.int32)
            letters = np.array([c for c in range(0x110000) if chr(c).isalpha()])
            symbol[letters] = 27 + letters % (_SYMBOLS - 27)
            symbol[ord("a"):ord("z") + 1] = np.arange(1, 27)
            cls.tables = (symbol, np.roll(last, 2, axis=1), np.roll(last, 1, axis=1), last)
        return cls.tables


def text_vector(text: str | None) -> np.ndarray | None:
    """Unit-length profile of a text, or None if it holds no letter."""
    symbol, first, second, third = _Letters.get()
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    s = symbol[points]
    s = s[(s > 0) | (np.concatenate(([1], s[:-1])) > 0)]  # one gap between words
    if not s.any():
        return None
    s = np.concatenate(([0], s, [0]))
    grams, counts = np.unique(s[:-2] * 4096 + s[1:-1] * 64 + s[2:], return_counts=True)
    bundle = np.zeros(DIMENSIONS, dtype=np.float32)
    for i in range(0, len(grams), 4096):
        g = grams[i:i + 4096]
        bound = first[g >> 12] * second[(g >> 6) & 63] * third[g & 63]
        bundle += counts[i:i + 4096].astype(np.float32) @ bound.astype(np.float32)
    size = float(np.linalg.norm(bundle))
    return bundle / size if size else bundle


@dataclass
class LanguageModel:
    """Language names with one unit-length prototype each."""

    languages: list[str]
    prototypes: np.ndarray

    def likeness(self, text: str | None) -> np.ndarray | None:
        """Cosine with every prototype; None without letters or prototypes."""
        vector = text_vector(text)
        return None if vector is None or not self.languages else self.prototypes @ vector


def fit_languages(labelled: DataFrame, per_language: int = 3000) -> LanguageModel:
    """Learn one prototype per value of ``lang`` from ``doc_id, text, lang``.

    About ``per_language`` texts of each language are used (all, if fewer),
    chosen by a hash of the id.  Rows with a null ``lang`` or text, and texts
    without letters, teach nothing; an empty table gives an empty model.
    """
    sample = bounded_sample(labelled.where("lang IS NOT NULL AND text IS NOT NULL")
                            .select("doc_id", "text", "lang"), "lang", "doc_id", per_language)

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist()):
                vector = text_vector(text.as_py())
                if vector is not None:
                    sums[lang] = sums.get(lang, 0) + vector
        yield pa.RecordBatch.from_pydict({"lang": pa.array(list(sums), pa.string()),
                                          "bundle": pa.array([v.tolist() for v in sums.values()],
                                                             pa.list_(pa.float64()))})

    total: dict[str, np.ndarray] = {}
    for row in sample.repartition(8, "doc_id").mapInArrow(bundle, "lang string, bundle array<double>").collect():
        total[row.lang] = total.get(row.lang, 0) + np.array(row.bundle)
    names = sorted(total)
    vectors = np.array([total[n] / np.linalg.norm(total[n]) for n in names], dtype=np.float32)
    return LanguageModel(names, vectors)


def identify(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang``, ``score`` (share of the best language, 0 to 1),
    ``likeness`` (its cosine) and ``letters`` (whether the text has any).

    A null text, one without letters, and any text under an empty model get
    ``und`` with score 0.  Ties go to the first name in code point order.
    """
    @F.pandas_udf("lang string, score double, likeness double")
    def best(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for value in texts:
            cosines = model.likeness(value)
            if cosines is None:
                rows.append((UNDETERMINED, 0.0, 0.0))
                continue
            k = int(np.argmax(cosines))
            weights = np.exp((cosines - cosines[k]).astype(np.float64) * 20)
            rows.append((model.languages[k], float(1 / weights.sum()), float(cosines[k])))
        return pd.DataFrame(rows, columns=["lang", "score", "likeness"])

    return best(text)


def identify_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row, repeated ids included."""
    return (docs.select("doc_id", identify(F.col("text"), model).alias("found"))
            .select("doc_id", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))


def keep_identified(docs: DataFrame, model: LanguageModel, min_chars: int = 200,
                    min_likeness: float = 0.2) -> DataFrame:
    """The documents whose language can be told, with their own columns.

    Rejected are texts without letters, and texts of at least ``min_chars``
    characters that resemble no learned language.
    """
    found = identify(F.col("text"), model)
    return docs.where((found["lang"] != UNDETERMINED)
                      & ((F.char_length("text") < min_chars) | (found["likeness"] >= min_likeness)))


def language_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled
    ones; ``held_out`` marks those that the model never saw."""
    docs = read_table(spark, folder, "documents")
    held_out = id_remainder("doc_id", 3) == 1
    model = fit_languages(docs.where(~held_out))
    return identify_documents(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
