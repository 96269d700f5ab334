"""Score texts with an interpolated word-pair model that is learned from the whole corpus.

The chance of a word after another mixes three estimates: how often it followed that word, how often it occurs at
all, and one word among all known words and an unknown one.  How far the first is trusted depends on how often the
word before was seen (deleted interpolation over buckets of context frequency).  The weights come from
expectation-maximisation on documents held out from the counts.

Words and word pairs are counted exactly over all learning documents, so the model grows with the corpus and is
never gathered in one place: documents ask for the counts that they need (:mod:`cargowatch.llm.global_counts`).
The weights come from all learning documents as well, since copies and shared passages make word pairs the more
trustworthy the more of a corpus is seen.  Held-out tokens are added up by their estimates, in steps of
``1 / GRAIN`` octaves, so one small table stands for all of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargowatch.llm.global_counts import Counts, Keys, counted_only, in_cells, requests, with_global_counts
from cargowatch.llm.text import hashed_words, mixed
from cargowatch.session import shuffle_files_deleted

BUCKETS = 32  # of contexts, by the binary logarithm of their frequency
STEPS = 20
GRAIN = 4
SHORT = (False, True)  # words travel whole, word pairs as short keys
_END = np.uint64(0x1F0E3DAD99908345)  # ends every text, and stands before its first word


def _tokens(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words and ends of texts in order, the token before each, and its row."""
    words, n = hashed_words(table["text"], lower=True), table.num_rows
    tokens = np.full(len(words.hashes) + n, _END, np.uint64)
    tokens[np.arange(len(words.hashes)) + words.rows] = words.hashes
    return tokens, np.append(_END, tokens)[:-1], np.repeat(np.arange(n), words.counts + 1)


def _pairs(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return mixed(before * np.uint64(0x9E3779B97F4A7C15) ^ tokens)


def _keys(table: pa.Table) -> list[Keys]:
    tokens, before, rows = _tokens(table)
    learned = table["learn"].to_numpy()[rows].astype(np.int64)
    return [(tokens, learned), (_pairs(before, tokens), learned)]


def _estimates(tokens: np.ndarray, before: np.ndarray, counts: list[Counts]) -> tuple[np.ndarray, ...]:
    """Of every token: its count, its share after the one before, its share of all, and its context's bucket."""
    words, pairs = counts
    seen, context = words.of(tokens), words.of(before)
    follows = np.minimum(pairs.of(_pairs(before, tokens)) / np.maximum(context, 1), 1)
    return seen, follows, seen / max(words.total, 1), np.minimum(np.log2(context + 1.0), BUCKETS - 1).astype(np.int64)


def _tally(table: pa.Table, counts: list[Counts]) -> pa.Table:
    """A cell's held-out tokens, added up where both estimates and the bucket are nearly alike."""
    tokens, before, _ = _tokens(table)
    _, follows, share, bucket = _estimates(tokens, before, counts)
    level = [np.where(x > 0, 1 + np.floor(-GRAIN * np.log2(np.maximum(x, 1e-18))), 0).astype(np.int64) for x in (follows, share)]
    alike, at = np.unique((bucket << 32) | (level[0] << 16) | level[1], return_inverse=True)
    n = len(alike)
    return pa.table({
        "alike": alike, "mass": np.bincount(at, minlength=n).astype(float), "follows": np.bincount(at, follows, n),
        "share": np.bincount(at, share, n), "any_word": np.full(n, 1 / (counts[0].distinct_keys + 1)),
    })


def _likeliest(bucket: np.ndarray, mass: np.ndarray, follows: np.ndarray, share: np.ndarray, any_word: np.ndarray) -> tuple[np.ndarray, float]:
    """Trust in word pairs by bucket, and in word frequencies, that make the tokens likeliest."""
    trust, general, held = np.full(BUCKETS, 0.5), 0.5, np.bincount(bucket, mass, BUCKETS)
    for _ in range(STEPS):
        own = trust[bucket] * follows
        word = (1 - trust[bucket]) * general * share
        rest = (1 - trust[bucket]) * (1 - general) * any_word
        per_token = mass / (own + word + rest)
        trust = np.bincount(bucket, own * per_token, BUCKETS) / np.maximum(held, 1)
        word, rest = (word * per_token).sum(), (rest * per_token).sum()
        general = word / max(word + rest, 1e-9)
    for k in range(BUCKETS):
        trust[k] = min(trust[k] if held[k] else trust[k - 1] if k else 0, 0.999)
    return trust, min(max(general, 0.001), 0.999)


def learn_weights(docs: DataFrame) -> tuple[np.ndarray, float]:
    """Trust in word pairs by bucket of context frequency, and trust in word frequencies.

    Four fifths of ``docs`` (doc_id, text) are counted and the rest held out.  Buckets without held-out tokens take
    the weight of the next lower one.
    """
    held_out = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(5)) == 0
    held, counted = (docs.where(c).select("doc_id", "text", (~held_out).alias("learn")) for c in (held_out, ~held_out))
    held = in_cells(held, 1 / 5)
    asked = requests(held, _keys, SHORT).unionByName(counted_only(counted, _keys, SHORT))
    tally = with_global_counts(held, _keys, _tally, "alike long, mass double, follows double, share double, any_word double", SHORT, asked)
    found = tally.groupBy("alike").agg(*[F.sum(c).alias(c) for c in ("mass", "follows", "share")], F.max("any_word").alias("any_word")).orderBy("alike").toArrow()
    alike, mass, follows, share, any_word = (c.to_numpy() for c in found.columns)
    return _likeliest(alike >> 32, mass, follows / mass, share / mass, any_word)


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Log10 probability of every text, by the interpolated model and by smoothed word frequencies.

    ``learn`` marks the rows to learn from; a null counts as false.  Words are compared without regard to the case
    of A-Z.  Null and empty texts consist of their end alone.  Repeated rows are scored, and learned from, as often
    as they occur.  An empty table gives no rows.  Columns of ``docs`` other than doc_id, text and what ``learn``
    reads are ignored.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (word frequencies) and score (the model).
    """
    docs = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    with shuffle_files_deleted(docs.sparkSession):
        trust, general = learn_weights(docs.where("learn"))

    def finish(table: pa.Table, counts: list[Counts]) -> pa.Table:
        tokens, before, rows = _tokens(table)
        seen, follows, share, bucket = _estimates(tokens, before, counts)
        words, n = counts[0], table.num_rows
        chance = trust[bucket] * follows + (1 - trust[bucket]) * (general * share + (1 - general) / (words.distinct_keys + 1))
        n_tokens = np.bincount(rows, minlength=n)
        return pa.table({
            "doc_id": table["doc_id"], "held_out": pa.array(~table["learn"].to_numpy()), "n_tokens": n_tokens,
            "n_known": np.bincount(rows, seen > 0, n).astype(np.int64), "train_tokens": np.full(n, words.total, np.int64),
            "base_score": np.bincount(rows, np.log10(seen + 0.5), n) - n_tokens * np.log10(words.total + 0.5 * (words.distinct_keys + 1)),
            "score": np.bincount(rows, np.log10(chance), n),
        })

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return with_global_counts(in_cells(docs), _keys, finish, schema, SHORT)
