"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on toxic and one on ordinary
text.  A text is cut into windows, and each window is compressed with either
dictionary: toxic wording is shorter with the toxic one.  How much shorter
the windows get, on average and at most, becomes a probability through
thresholds calibrated on labelled texts that trained no dictionary.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.common import bounded_sample, id_remainder, read_table

WINDOW_BYTES = 128


def windows(text: str | None, size: int = WINDOW_BYTES) -> list[bytes]:
    """The lower-cased text in consecutive windows; an empty text has one, empty."""
    data = (text or "").lower().encode("utf-8", "surrogatepass")
    return [data[i:i + size] for i in range(0, len(data), size)] or [b""]


@dataclass
class ToxicityModel:
    """Both dictionaries, and the weights of the compression features."""

    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...] = (0.0, 0.0, 0.0, 0.0)

    def __getstate__(self) -> dict:
        return {k: getattr(self, k) for k in ("toxic", "ordinary", "weights")}

    @cached_property
    def _compressors(self) -> tuple[zstandard.ZstdCompressor, ...]:
        params = zstandard.ZstdCompressionParameters(
            compression_level=5, strategy=zstandard.STRATEGY_BTOPT, min_match=4, window_log=17, hash_log=16,
            chain_log=16, search_log=3, write_content_size=0, write_checksum=0, write_dict_id=0)
        out = []
        for content in (self.toxic, self.ordinary):
            words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(compression_params=params)
            out.append(zstandard.ZstdCompressor(dict_data=words, compression_params=params))
        return tuple(out)

    def features(self, text: str | None) -> np.ndarray:
        """Constant, mean and largest saving of the toxic dictionary over the
        windows, and the logarithm of the number of windows."""
        toxic, ordinary = (c.compress for c in self._compressors)
        saved = [len(ordinary(w)) - len(toxic(w)) for w in windows(text)]
        return np.array([1.0, sum(saved) / len(saved), max(saved), np.log(len(saved))])

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.features(text) @ np.array(self.weights), -30, 30))))


def _dictionary(samples: list[bytes], size: int, seed: int) -> bytes:
    """Trained dictionary of at most ``size`` bytes; too little text to train
    on is its own dictionary."""
    order = np.random.default_rng(seed).permutation(len(samples))[:400_000]
    chosen = [samples[i] for i in order if len(samples[i]) >= 8]
    try:
        return zstandard.train_dictionary(size, chosen, k=24, d=6).as_bytes()
    except zstandard.ZstdError:
        return b" ".join(chosen)[:size]


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - y) + penalty * w
        curvature = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w))
        w -= np.linalg.solve(curvature, gradient)
    return w


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 8000) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id, toxic``) and the texts of ``docs``.

    About ``per_label`` documents of each label are used (all, if fewer),
    chosen by a hash of the id: half of them train the dictionaries, half
    calibrate.  Null labels and null texts teach nothing; without both
    labels every text scores 0.5 or the share that the labels show.
    """
    chosen = bounded_sample(labels.where("toxic IS NOT NULL").select("doc_id", "toxic"), "toxic", "doc_id", per_label)
    # At most about 2 * per_label rows of two numbers: small enough to broadcast.
    rows = (docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "text", "toxic").toPandas().sort_values(["doc_id", "text"]))
    texts, toxic = rows["text"].tolist(), rows["toxic"].to_numpy(dtype=float)
    trains = np.arange(len(texts)) % 2 == 0
    small = [w for t, y, use in zip(texts, toxic, trains) if use and y for w in windows(t, 64)]
    plain = [w for t, y, use in zip(texts, toxic, trains) if use and not y for w in windows(t, 64)]
    # Both sides end in the same ordinary wording, so that they differ only in
    # the part that each label adds.
    common = _dictionary(plain[::2], 65536, 1)
    model = ToxicityModel(_dictionary(small, 8192, 2) + common, _dictionary(plain[1::2], 8192, 3) + common)
    calibrates = np.flatnonzero(~trains if (~trains).sum() else trains)
    if len(calibrates):
        x = np.array([model.features(texts[i]) for i in calibrates])
        model.weights = tuple(_logistic(x, toxic[calibrates]))
    return model


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Probability (0 to 1) that the text is toxic; null counts as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return score(text)


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels;
    ``held_out`` marks the documents whose labels the model never saw."""
    docs = read_table(spark, folder, "documents")
    held_out = id_remainder("doc_id", 5) == 0
    model = fit_toxicity(docs, read_table(spark, folder, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
