"""A text quality classifier: a convolutional network over the bytes of the whole text.

The text is cut into strips of 256 bytes; two neighbouring strips are a chunk,
so chunks overlap by half.  Filters of a few bytes run over each strip, and a
chunk keeps the strongest response of every filter.  A small hidden layer rates
each chunk.  The highest and the mean rating over all chunks give the
probability of good quality.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STRIP = 256
#: Strips that a task filters at a time.
STRIPS_AT_ONCE = 512


def strips(text: bytes, width: int) -> np.ndarray:
    """The text as rows of ``STRIP`` bytes, each followed by the ``width - 1`` bytes after it; zeros fill the end."""
    rows = max(1, -(-len(text) // STRIP))
    padded = np.zeros(rows * STRIP + width - 1, np.uint8)
    padded[: len(text)] = np.frombuffer(text, np.uint8)
    return np.lib.stride_tricks.as_strided(padded, (rows, STRIP + width - 1), (STRIP, 1)).copy()


class ByteNetwork:
    """Weights of the network, and their training by gradient steps."""

    def __init__(self, filters: int = 24, width: int = 5, hidden: int = 12, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.width = width
        self.weights = {
            "filter": rng.normal(0, 0.3, (width, 256, filters)),
            "chunk": rng.normal(0, filters**-0.5, (filters, hidden)), "chunk_bias": np.zeros(hidden),
            "out": rng.normal(0, hidden**-0.5, 2 * hidden), "out_bias": np.zeros(1),
        }
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _responses(self, rows: np.ndarray) -> np.ndarray:
        filters = self.weights["filter"]
        total = filters[0][rows[:, :STRIP]]
        for w in range(1, self.width):
            total += filters[w][rows[:, w : w + STRIP]]
        return total

    def _rate(self, strongest: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """From the strips' strongest responses to the probability of each text; ``starts`` are the texts' first strips."""
        w = self.weights
        last = np.zeros(len(strongest), bool)
        last[np.append(starts[1:], len(strongest)) - 1] = True
        # The chunk of a text's last strip is that strip alone.
        following = np.where(last, np.arange(len(strongest)), np.arange(len(strongest)) + 1)
        chunk = np.maximum(strongest, strongest[following])
        level = np.tanh(chunk)
        rating = np.maximum(level @ w["chunk"] + w["chunk_bias"], 0)
        sizes = np.diff(np.append(starts, len(strongest)))
        pooled = np.hstack([np.maximum.reduceat(rating, starts), np.add.reduceat(rating, starts) / sizes[:, None]])
        score = 1 / (1 + np.exp(-np.clip(pooled @ w["out"] + w["out_bias"], -30, 30)))
        return {"following": following, "level": level, "rating": rating, "sizes": sizes, "pooled": pooled, "score": score}

    def score(self, texts: list[bytes]) -> np.ndarray:
        """The probability of good quality of each whole text."""
        rows = [strips(t, self.width) for t in texts]
        starts = np.concatenate([[0], np.cumsum([len(r) for r in rows])[:-1]])
        rows = np.concatenate(rows)
        strongest = np.concatenate([self._responses(rows[i : i + STRIPS_AT_ONCE]).max(axis=1) for i in range(0, len(rows), STRIPS_AT_ONCE)])
        return self._rate(strongest, starts)["score"].astype(float)

    def gradients(self, rows: list[np.ndarray], labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss over some texts, given as strips."""
        w = self.weights
        starts = np.concatenate([[0], np.cumsum([len(r) for r in rows])[:-1]])
        rows = np.concatenate(rows)
        where, strongest = [], []
        for i in range(0, len(rows), STRIPS_AT_ONCE):
            responses = self._responses(rows[i : i + STRIPS_AT_ONCE])
            where.append(responses.argmax(axis=1))
            strongest.append(np.take_along_axis(responses, where[-1][:, None], 1)[:, 0])
        where, strongest = np.concatenate(where), np.concatenate(strongest)
        f = self._rate(strongest, starts)
        error = ((f["score"] - labels) / len(labels)).astype(np.float32)
        to_pooled = error[:, None] * w["out"]
        hidden = len(w["chunk_bias"])
        text = np.repeat(np.arange(len(starts)), f["sizes"])
        # Neighbouring chunks often share their strongest responses and tie; they share the gradient.
        top = f["rating"] == f["pooled"][text, :hidden]
        top = top / np.add.reduceat(top, starts)[text]
        to_rating = top * to_pooled[text, :hidden] + to_pooled[text, hidden:] / f["sizes"][text, None]
        to_rating = to_rating * (f["rating"] > 0)
        to_chunk = (to_rating @ w["chunk"].T) * (1 - f["level"] ** 2)
        from_next = strongest[f["following"]] > strongest
        to_strip = np.where(from_next, 0, to_chunk)
        np.add.at(to_strip, f["following"], np.where(from_next, to_chunk, 0))
        to_filter, strip, unit = np.zeros_like(w["filter"]), np.arange(len(rows))[:, None], np.arange(where.shape[1])[None, :]
        for k in range(self.width):
            np.add.at(to_filter[k], (rows[strip, where + k], unit), to_strip)
        return {"filter": to_filter, "chunk": f["level"].T @ to_rating, "chunk_bias": to_rating.sum(0), "out": f["pooled"].T @ error, "out_bias": error.sum(keepdims=True)}

    def train(self, texts: list[bytes], labels: np.ndarray, steps: int = 600, batch: int = 32, rate: float = 0.01, seed: int = 1) -> None:
        """Gradient steps with running means of the gradients and their squares (Adam)."""
        rng, rows = np.random.default_rng(seed), [strips(t, self.width) for t in texts]
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            some = rng.integers(0, len(rows), batch)
            for k, g in self.gradients([rows[i] for i in some], labels[some]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g**2
                self.weights[k] -= rate * (1 - step / (steps + 1)) * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)


def _text_groups(batches: Iterator[pa.RecordBatch], most: int = 4_000_000) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """Ids and UTF-8 texts of a few rows at a time."""
    for batch in batches:
        start, size, texts = 0, 0, []
        for i, text in enumerate(batch.column(1)):
            texts.append((text.as_py() or "").encode())
            size += len(texts[-1])
            if size > most or i == batch.num_rows - 1:
                yield batch.column(0)[start : i + 1], texts
                start, size, texts = i + 1, 0, []


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 2_000) -> ByteNetwork:
    """Train on whole texts of ``docs`` (``doc_id``, ``text``) with a label 0 or 1 in ``labels`` (``doc_id``, ``quality``).

    At most ``max_rows`` labels are used, chosen by a hash of their id.  They
    and their texts are the only rows that reach the driver.  Labels that are
    null or have no document are left out.  Without any labelled text, every
    score is 0.5.
    """
    chosen = labels.filter("quality is not null and doc_id is not null").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "quality").toArrow()
    rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    network = ByteNetwork()
    if rows.num_rows:
        network.train([t.as_py().encode() for t in rows.column("text")], rows.column("quality").to_numpy().astype(np.float32))
    else:
        network.weights["out"][:] = 0
    return network


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for better quality) of every whole text.

    A null text counts as empty, and an empty text has a score like any other.
    Repeated rows and rows without an id are scored one by one.  An empty table
    gives no rows.  Other columns are not read.
    """
    source = docs.select("doc_id", F.col("text").cast("string").alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _text_groups(batches):
            yield pa.RecordBatch.from_arrays([ids, pa.array(network.score(texts))], ["doc_id", "score"])

    return source.mapInArrow(score, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, score double")
