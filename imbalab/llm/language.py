"""Language identification with a string kernel.

Two texts are as similar as the sets of byte n-grams (one to three bytes, lower
case) that they share, each set scaled to length one.  Comparing with a few
landmark texts stands in for comparing with all training texts (Nyström's
method), and ridge regression on those similarities separates each language
from the rest.  The kernel is a product of presence vectors, so landmarks and
regression weights multiply into one matrix beforehand, and a batch of texts is
scored by one product with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Places of the presence vectors; n-grams are hashed to them.
PLACES_BITS = 14
LONGEST = 3
UNDETERMINED = "und"
_LETTER = regex.compile(r"\p{L}")


def presence(texts: list[str]) -> np.ndarray:
    """For each text the n-grams that it holds, as a row of zeros and ones."""
    found = np.zeros((len(texts), 1 << PLACES_BITS), np.float32)
    for row, text in zip(found, texts, strict=True):
        one = np.frombuffer(text.lower().encode(), np.uint8).astype(np.uint32)
        gram = one
        for n in range(1, LONGEST + 1):
            row[(gram * np.uint32(2654435761) + np.uint32(n * 0x9E3779B1 & 0xFFFFFFFF)) >> np.uint32(32 - PLACES_BITS)] = 1
            gram = gram[:-1] << np.uint32(8) | one[n:]
    return found


def _scaled(found: np.ndarray) -> np.ndarray:
    return found / np.sqrt(np.maximum(found.sum(axis=1, keepdims=True), 1))


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The language of each whole text and a score from 0 to 1; ``und`` and 0 for a text without letters."""
        margins = _scaled(presence(texts)) @ self.weights
        known = np.array([bool(_LETTER.search(t)) and bool(self.languages) for t in texts], bool)
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        best = margins.argmax(axis=1)
        scores = np.clip((margins.max(axis=1) + 1) / 2, 0, 1).astype(float)
        return [self.languages[b] if k else UNDETERMINED for b, k in zip(best, known, strict=True)], np.where(known, scores, 0.0)


def fit_landmarks(found: np.ndarray, labels: np.ndarray, landmarks: int = 256, ridge: float = 1e-2, seed: int = 0) -> LanguageModel:
    """Fit the model on presence vectors with the label of each."""
    languages = sorted(set(labels.tolist()))
    if not languages:
        return LanguageModel([], np.zeros((1 << PLACES_BITS, 0), np.float32))
    rows = _scaled(found)
    chosen = rows[np.random.default_rng(seed).permutation(len(rows))[:landmarks]]
    values, vectors = np.linalg.eigh((chosen @ chosen.T).astype(float))
    keep = values > 1e-6 * values.max()
    to_features = vectors[:, keep] / np.sqrt(values[keep])
    features = rows @ chosen.T @ to_features
    targets = np.where(labels[:, None] == np.array(languages)[None, :], 1.0, -1.0)
    weights = np.linalg.solve(features.T @ features + ridge * len(rows) / landmarks * np.eye(features.shape[1]), features.T @ targets)
    return LanguageModel(languages, (chosen.T @ (to_features @ weights)).astype(np.float32))


def fit_languages(docs: DataFrame, max_rows: int = 400) -> LanguageModel:
    """Learn the languages of ``docs`` (``doc_id``, ``text``, ``lang``) from at most ``max_rows`` texts of each.

    The texts are chosen by a hash of their id.  Only their presence vectors
    reach the driver, 2 KB each.  Rows without an id, text or language are left
    out.  Without any labelled text, every text is undetermined.
    """
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    labelled = docs.filter("lang is not null and doc_id is not null and text is not null")
    chosen = labelled.select("doc_id", "lang").withColumn("place", F.row_number().over(by_hash)).filter(F.col("place") <= max_rows).select("doc_id").distinct()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 100):
                some = batch.slice(i, 100)
                bits = np.packbits(presence(some.column("text").to_pylist()).astype(bool), axis=1)
                yield pa.RecordBatch.from_arrays([some.column("doc_id"), some.column("lang"), pa.array([b.tobytes() for b in bits], pa.binary())], ["doc_id", "lang", "bits"])

    key = docs.schema["doc_id"].dataType.simpleString()
    sample = labelled.select("doc_id", "lang", "text").join(F.broadcast(chosen), "doc_id").mapInArrow(describe, f"doc_id {key}, lang string, bits binary").toArrow()
    sample = sample.sort_by([("doc_id", "ascending"), ("lang", "ascending")])
    bits = np.frombuffer(b"".join(sample.column("bits").to_pylist()), np.uint8).reshape(sample.num_rows, (1 << PLACES_BITS) // 8)
    found = np.unpackbits(bits, axis=1).astype(np.float32)
    return fit_landmarks(found, np.array(sample.column("lang").to_pylist(), object))


def identify_languages(docs: DataFrame, model: LanguageModel, into: str = "language") -> DataFrame:
    """All columns of ``docs`` and a struct ``into`` with ``lang`` and ``score``; a column of that name is replaced.

    A null text, or one without letters, is ``und`` with score 0.  Repeated rows
    are predicted one by one.  An empty table gives no rows.  Only ``text`` is
    looked at.
    """

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            texts, langs, scores = texts.fillna("").tolist(), [], []
            for i in range(0, len(texts), 200):
                some = model.predict(texts[i : i + 200])
                langs += some[0]
                scores += some[1].tolist()
            yield pd.DataFrame({"lang": langs, "score": scores})

    # Spark copies a deterministic function into later filters on its result, and would predict every text twice.
    return docs.withColumn(into, predict.asNondeterministic()(F.col("text").cast("string")))


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose language can be determined, with the predicted language where ``lang`` is null.

    A model that has learned no language cannot tell; then every text with
    letters stays as it is.  The columns are those of ``docs``.
    """
    if not set(model.languages) - {UNDETERMINED}:

        @F.pandas_udf("boolean")
        def has_letters(texts: pd.Series) -> pd.Series:
            return texts.fillna("").map(lambda t: bool(_LETTER.search(t))).astype(bool)

        return docs.filter(has_letters(F.col("text").cast("string")))
    into = "_language"
    while into in docs.columns:
        into = f"_{into}"
    found = identify_languages(docs, model, into).filter(F.col(f"{into}.lang") != UNDETERMINED)
    if "lang" in docs.columns:
        found = found.withColumn("lang", F.coalesce("lang", F.col(f"{into}.lang")))
    return found.drop(into)
