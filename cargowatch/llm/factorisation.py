"""Classify text quality with a factorisation machine over hashed words, structure statistics and metadata.

Every feature has a weight and a short vector; two features that occur together add the product of their vectors.  The
sum over all pairs is half of the squared sum less the sum of squares, so a text is scored in one pass over its
features.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargowatch.llm.text import hashed_words, text_buffer
from cargowatch.llm.toxicity import labelled_sample

FIT_ROWS = 20_000  # labelled texts to learn from at most, chosen by a hash of their ids
WORD_FEATURES = 1 << 15
STATISTICS = 12
LEVELS = 16
FEATURES = WORD_FEATURES + STATISTICS * LEVELS
RANK = 8
EPOCHS = 6


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sums = np.append(0, np.cumsum(values, dtype=np.int64))
    return np.diff(sums[ends])


def _statistics(table: pa.RecordBatch, words) -> np.ndarray:
    """Ratios from 0 to 1 that describe how each text is built, and its stored length."""
    body, ends = text_buffer(table["text"])
    begin, body, ends = ends[0], body[ends[0] : ends[-1]], ends - ends[0]
    size, n = np.maximum(np.diff(ends), 1), np.maximum(words.counts, 1)
    among = lambda characters: _sums(np.isin(body, np.frombuffer(characters, np.uint8)), ends)
    keys = np.unique(words.hashes ^ (words.rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
    distinct = np.bincount(words.rows[keys], minlength=words.n_rows)
    again = np.bincount(words.rows[1:], (words.hashes[1:] == words.hashes[:-1]) & (words.rows[1:] == words.rows[:-1]), words.n_rows) if len(words.rows) else 0 * n
    lines = [t.split("\n") for t in (x.as_py() or "" for x in table["text"])]
    stored = table["n_chars"].fill_null(0).to_numpy(zero_copy_only=False) if "n_chars" in table.schema.names else np.diff(ends)
    long = lambda x: np.log2(np.maximum(x, 0) + 1.0) / 20
    return np.minimum(np.stack([
        among(b"#*$%&<>") / n, among(b"|") / n, among(b"!?") / n, among(b".,;:") / n, among(b"0123456789") / size, _sums((body >= 65) & (body <= 90), ends) / size,
        distinct / n, again / n, np.array([1 - len(set(x)) / len(x) for x in lines]), size / n / 20, long(words.counts), long(stored),
    ], axis=1), 1)


def _features(table: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers, values and rows.  A text's words weigh as much as one statistic together."""
    words = hashed_words(table["text"], lower=True)
    statistics = _statistics(table, words)
    level = np.minimum(np.ceil(np.sqrt(statistics) * (LEVELS - 1)), LEVELS - 1).astype(np.int64)
    numbers = WORD_FEATURES + np.arange(STATISTICS) * LEVELS + level
    return (
        np.append(words.hashes % np.uint64(WORD_FEATURES), numbers.ravel()).astype(np.int32),
        np.append(1 / np.maximum(words.counts, 1)[words.rows], np.full(numbers.size, 1.0)).astype(np.float32),
        np.append(words.rows, np.repeat(np.arange(words.n_rows), STATISTICS)),
    )


class FactorisationMachine:
    def __init__(self, parameters: np.ndarray | None = None):
        """Column 0 holds the features' weights, the others their vectors; the last row is the intercept's."""
        if parameters is None:
            parameters = np.random.default_rng(5).normal(0, 0.02, (FEATURES + 1, RANK + 1)).astype(np.float32)
            parameters[:, 0] = 0
        self.parameters = parameters

    def margins(self, numbers: np.ndarray, values: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of every row, and the sums of its features' vectors."""
        parts = self.parameters[numbers] * values[:, None]
        sums = np.stack([np.bincount(rows, parts[:, k], n) for k in range(RANK + 1)], axis=1)
        squares = np.bincount(rows, (parts[:, 1:] ** 2).sum(axis=1), n)
        return self.parameters[-1, 0] + sums[:, 0] + ((sums[:, 1:] ** 2).sum(axis=1) - squares) / 2, sums[:, 1:]

    def fit(self, texts: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = EPOCHS, batch: int = 64, rate: float = 0.1) -> None:
        """Logistic loss by adaptive gradient steps over (numbers, values, label)."""
        random, steps = np.random.default_rng(9), np.full(self.parameters.shape, 1e-3, np.float32)
        for _ in range(epochs):
            order = random.permutation(len(texts))
            for begin in range(0, len(texts), batch):
                chosen = [texts[k] for k in order[begin : begin + batch]]
                numbers, values = np.concatenate([t[0] for t in chosen]), np.concatenate([t[1] for t in chosen])
                rows = np.repeat(np.arange(len(chosen)), [len(t[0]) for t in chosen])
                margins, sums = self.margins(numbers, values, rows, len(chosen))
                error = 1 / (1 + np.exp(-margins)) - np.array([t[2] for t in chosen])
                held, at = np.unique(numbers, return_inverse=True)
                pull = (error[rows] * values)[:, None]
                slope = np.append(pull, pull * (sums[rows] - self.parameters[numbers, 1:] * values[:, None]), axis=1)
                slope = np.stack([np.bincount(at, slope[:, k], len(held)) for k in range(RANK + 1)], axis=1) / len(chosen) + 1e-5 * self.parameters[held]
                steps[held] += slope**2
                self.parameters[held] -= rate * slope / np.sqrt(steps[held])
                steps[-1, 0] += error.mean() ** 2
                self.parameters[-1, 0] -= rate * error.mean() / np.sqrt(steps[-1, 0])


def learn_quality(labelled: DataFrame) -> np.ndarray:
    """Parameters fitted to ``labelled`` (text, n_chars, quality), which must be bounded; one task does the fitting."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, values, rows = _features(batch)
            order = np.argsort(rows, kind="stable")
            cuts = np.cumsum(np.bincount(rows, minlength=batch.num_rows))[:-1]
            cut = lambda x: pa.array([p.tobytes() for p in np.split(x[order], cuts)], pa.binary())
            yield pa.record_batch({"numbers": cut(numbers), "values": cut(values), "quality": batch["quality"]})

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = [(np.frombuffer(a, np.int32), np.frombuffer(b, np.float32), c) for batch in batches for a, b, c in zip(*(batch[k].to_pylist() for k in range(3)))]
        if texts:
            machine = FactorisationMachine()
            machine.fit(sorted(texts, key=lambda t: (t[0].tobytes(), t[2])))
            yield pa.record_batch({"parameters": pa.array([machine.parameters.tobytes()], pa.binary())})

    found = labelled.mapInArrow(describe, "numbers binary, values binary, quality int").repartition(1).mapInArrow(fit, "parameters binary").first()
    return np.frombuffer(found[0], np.float32).reshape(-1, RANK + 1) if found else np.zeros((FEATURES + 1, RANK + 1), np.float32)


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, fit_rows: int = FIT_ROWS) -> DataFrame:
    """Chance that a text is labelled as good.

    ``labels`` (doc_id, quality) marks the texts to learn from; of more than ``fit_rows``, a hash of the id picks about
    that many (see :func:`labelled_sample`).  Without any, every score is 0.5.  Null and empty
    texts are described by their statistics alone.  Repeated rows are scored alike, and an empty table gives no rows.
    Columns of ``docs`` other than doc_id, text and n_chars (null counts as 0) are ignored.

    Returns doc_id, score (0 to 1) and predicted (1 from ``threshold`` on).
    """
    docs = docs.select("doc_id", "text", F.col("n_chars").cast("long").alias("n_chars"))
    parameters = learn_quality(labelled_sample(docs, labels, "quality", fit_rows).select("text", "n_chars", "quality"))
    shared = docs.sparkSession.sparkContext.broadcast(parameters)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = FactorisationMachine(shared.value)
        for whole in batches:
            for begin in range(0, whole.num_rows, 500):
                batch = whole.slice(begin, 500)
                margins, _ = machine.margins(*_features(batch), batch.num_rows)
                yield pa.record_batch({"doc_id": batch["doc_id"], "score": 1 / (1 + np.exp(-np.clip(margins, -500, 500)))})

    return docs.mapInArrow(score, "doc_id long, score double").withColumn("predicted", (F.col("score") >= threshold).cast("int"))
