"""Find toxic passages as maximum-scoring segments, and score texts by how unlikely such segments are by chance.

Words get scores from labelled texts: log-odds between toxic and other texts under a Dirichlet prior, lowered by their
standard error so that rare words need strong evidence.  A word counts by its best-known beginning, which covers its
inflected forms.  Everything else costs a little, so a scan in one pass over the hits of a text finds all
passages in which toxic words are dense.  The extreme-value law of such scores says how high the best passage of a
clean text of some length gets; what exceeds that, added up over the passages, decides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargowatch.llm.text import words_of
from cargowatch.session import materialize

FIT_ROWS = 40_000  # labelled texts to learn from at most, chosen by a hash of their ids
STEMS = (4, 5, 6, 7, 8)  # lengths of word beginnings
PRIOR_WORDS, LEAST_COUNT = 500.0, 0.5  # prior counts: spread by frequency, and of every word
LEAST_EVIDENCE = 3.5  # standard errors by which a word's log-odds must differ from 0
COST = 0.35  # of a word without toxic evidence
KEPT = 300_000
_TRIMMED = ".,;:!?\"'()[]{}*#$%&|<>-_"


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """The rows of ``docs`` that have a ``label`` (0 or 1), for about ``rows`` ids at most, chosen by a hash of the id.

    An id that is labelled more than once has its highest label; null ids and labels don't count.  One small row for
    each chosen id is sent to the documents, so no text moves, whatever the size of either table.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias(label))
    share = min(1.0, rows / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(10**12)) < int(share * 10**12))
    return docs.join(F.broadcast(chosen), "doc_id")


def toxic_words(labelled: DataFrame) -> tuple[dict[str, float], dict[float, float]]:
    """Scores of telling words and word beginnings, and how often each score occurs in clean texts.

    ``labelled`` has text and toxic (0 or 1).  A word counts once a text.
    """
    words = F.array_distinct(F.transform(words_of(F.lower("text")), lambda w: F.btrim(w, F.lit(_TRIMMED))))
    seen = labelled.select(F.explode(words).alias("word"), "toxic").where("word != ''").groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n"))
    stems = F.array_distinct(F.array("word", *(F.concat(F.substring("word", 1, k), F.lit("*")) for k in STEMS)))
    known = seen.select(F.explode(stems).alias("word"), "bad", "n").groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n")).where("n > 4")
    totals = seen.agg(F.sum("bad").alias("bad"), F.sum("n").alias("n")).first()
    bad, every = float(totals["bad"] or 0), float(totals["n"] or 1)
    prior = LEAST_COUNT + F.col("n") * PRIOR_WORDS / every
    odds = lambda n, whole: F.log((n + prior) / (whole + PRIOR_WORDS - n - prior))
    toxic, clean = F.col("bad"), F.col("n") - F.col("bad")
    error = F.sqrt(1 / (toxic + prior) + 1 / (clean + prior))
    scored = known.withColumn("odds", odds(toxic, bad) - odds(clean, every - bad)).withColumn("score", F.col("odds") - error)
    telling = scored.where((F.col("odds") > LEAST_EVIDENCE * error) & (F.col("score") > 1)).select("word", F.round("score", 1).alias("score"), "n", "bad")
    found, spread = {}, {}
    for row in telling.toLocalIterator():
        found[row["word"]] = row["score"]
        if not row["word"].endswith("*"):
            spread[row["score"]] = spread.get(row["score"], 0) + (row["n"] - row["bad"] + 0.5) / max(every - bad, 1)
    return found, spread


def decay(spread: dict[float, float], cost: float = COST) -> float:
    """The rate at which chance scores of the best passage of clean text fall off: sum of p(s) exp(rate * s) is 1."""
    rest = max(1 - sum(spread.values()), 1e-9)
    low, high = 1e-6, 5.0
    for _ in range(60):
        rate = (low + high) / 2
        whole = rest * math.exp(-cost * rate) + sum(p * math.exp(rate * s) for s, p in spread.items())
        low, high = (rate, high) if whole < 1 else (low, rate)
    return low


def top_segments(places: list[int], scores: list[float], cost: float = COST) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first word, last word, score) of a text with positive scores at ``places``.

    Words between cost ``cost`` each.  One pass: a new hit joins the latest earlier segment that starts from a lower
    total, if that makes both better.  Each segment knows the one before it with a lower start, so the search skips.
    """
    found: list[tuple[int, int, float, float, int]] = []  # first, last, total before, total after, lower start
    total, before = 0.0, -1
    for place, score in zip(places, scores):
        total -= cost * (place - before - 1)
        first, left, right = place, total, total + score
        while True:
            lower = len(found) - 1
            while lower >= 0 and found[lower][2] >= left:
                lower = found[lower][4]
            if lower < 0 or found[lower][3] >= right:
                break
            first, left = found[lower][0], found[lower][2]
            del found[lower:]
        found.append((first, place, left, right, lower))
        total, before = right, place
    return [(first, last, right - left) for first, last, left, right, _ in found]


class _Scores(dict):
    """Toxic evidence of words as they stand in a text, 0 for most."""

    def __init__(self, known: dict[str, float]):
        self.known = known

    def __missing__(self, word: str) -> float:
        if len(self) > KEPT:
            self.clear()
        bare = word.strip(_TRIMMED)
        found = max([self.known.get(bare, 0.0), *(self.known.get(f"{bare[:k]}*", 0.0) for k in STEMS)])
        self[word] = found
        return found


def find_passages(docs: DataFrame, known: dict[str, float], rate: float) -> DataFrame:
    """Significant passages of every text: (first word, last word, evidence), and their evidence in all.

    Other columns of ``docs`` stay, the text doesn't.

    Evidence is the logarithm of how unlikely a passage is in a clean text of that length.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)
    passage = pa.struct([("first", pa.int64()), ("last", pa.int64()), ("evidence", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = _Scores(shared.value).__getitem__
        for batch in batches:
            passages, evidence = [], []
            for text in batch["text"]:
                scores = np.fromiter(map(score, (text.as_py() or "").lower().split()), float)
                hits = np.flatnonzero(scores)
                chance = math.log(len(scores) + 1.0)
                rows = [(a, b, rate * s - chance) for a, b, s in top_segments(hits.tolist(), scores[hits].tolist())]
                rows = [{"first": a, "last": b, "evidence": e} for a, b, e in rows if e > 0]
                passages.append(rows)
                evidence.append(sum(r["evidence"] for r in rows))
            yield pa.record_batch({**{c: batch[c] for c in batch.schema.names if c != "text"}, "passages": pa.array(passages, pa.list_(passage)), "evidence": pa.array(evidence, pa.float64())})

    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields if f.name != "text"]
    return docs.mapInArrow(scan, ", ".join([*kept, "passages array<struct<first:bigint,last:bigint,evidence:double>>", "evidence double"]))


def calibrate(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of the chance of a toxic label, given the logarithm of 1 + evidence."""
    if not len(evidence):
        return -5.0, 0.0
    x = np.stack([np.ones(len(evidence)), np.log1p(evidence)], axis=1)
    weights = np.zeros(2)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-x @ weights))
        bend = x.T @ (x * (chance * (1 - chance))[:, None]) + 0.01 * np.eye(2)
        weights += np.linalg.solve(bend, x.T @ (toxic - chance) - 0.01 * weights)
    return float(weights[0]), float(max(weights[1], 0))


def learn_toxicity(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> tuple[dict[str, float], float, float, float]:
    """Word scores, their decay, and intercept and slope of the chance that evidence gives."""
    labelled = materialize(labelled_sample(docs.select("doc_id", "text"), labels, "toxic", fit_rows).select("text", "toxic"), "labelled-texts")
    known, spread = toxic_words(labelled)
    rate = decay(spread)
    fitted = find_passages(labelled, known, rate).select("evidence", "toxic").toPandas()
    return known, rate, *calibrate(fitted["evidence"].to_numpy(float), fitted["toxic"].to_numpy(float))


def score_toxicity(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """Chance that a text is labelled toxic, with its toxic passages.

    ``labels`` (doc_id, toxic) marks the texts to learn from; of more than ``fit_rows``, a hash of the id picks about
    that many (see :func:`labelled_sample`).  Null and empty texts have no passages and get the
    lowest score, and so do all texts if nothing is labelled.  Repeated rows are scored alike.  An empty table gives
    no rows.

    Returns document (all columns of ``docs``), score (0 to 1), predicted (1 from 0.5 on) and passages
    (see :func:`find_passages`).
    """
    known, rate, base, slope = learn_toxicity(docs, labels, fit_rows)
    found = find_passages(docs.select(F.struct("*").alias("document"), "text"), known, rate)
    score = 1 / (1 + F.exp(-(F.lit(base) + slope * F.log1p("evidence"))))
    return found.select("document", score.alias("score"), "passages").withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
