"""Corpus-wide counts where keys reach their owners over several steps."""

import collections

import numpy as np
import pyarrow as pa
import pytest

from cargowatch.llm import global_counts, language_model, repeats

ROWS = [(i, " ".join(str(k % (3 + i % 40)) for k in range(i % 25))) for i in range(300)]
SCHEMA = "doc_id long, text string"


def numbers(table):
    found = np.array([int(w) for t in table["text"].to_pylist() for w in t.split()], np.uint64)
    return found * np.uint64(0x9E3779B97F4A7C15)


def counts_of_numbers(spark, short):
    def keys_of(table):
        return [(numbers(table), None), (numbers(table)[:0], None)]

    def finish(table, counts):
        keys = np.unique(numbers(table))
        n = len(keys)
        own = counts[0]
        return pa.table({"key": keys.astype(np.int64), "n": own.of(keys).astype(np.int64), "distinct_keys": [own.distinct_keys] * n, "total": [own.total] * n})

    cells = global_counts.in_cells(spark.createDataFrame(ROWS, SCHEMA))
    schema = "key long, n long, distinct_keys long, total long"
    return {tuple(r) for r in global_counts.with_global_counts(cells, keys_of, finish, schema, (short, short)).collect()}


@pytest.mark.parametrize("short", [False, True])
@pytest.mark.parametrize("fan_out", [2, 3, 256])
def test_counts_equal_a_plain_count_over_any_number_of_steps(spark, monkeypatch, fan_out, short):
    monkeypatch.setattr(global_counts, "FAN_OUT", fan_out)
    plain = collections.Counter(w for _, t in ROWS for w in t.split())
    key = lambda w: int((np.array([int(w)], np.uint64) * np.uint64(0x9E3779B97F4A7C15)).astype(np.int64)[0])
    assert counts_of_numbers(spark, short) == {(key(w), n, len(plain), sum(plain.values())) for w, n in plain.items()}


def test_requests_grow_with_the_partitions(spark, monkeypatch):
    monkeypatch.setattr(global_counts, "FAN_OUT", 4)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in (8, 16, 64):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            cells = global_counts.in_cells(spark.createDataFrame(ROWS, SCHEMA))
            asked = global_counts.requests(cells, lambda table: [(numbers(table), None)], (False,))
            assert asked.count() <= 4 * 2 * partitions
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_operators_give_the_same_over_several_steps(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"{t} {' '.join(str(i % 7 + k) for k in range(40))}") for i, t in ROWS], SCHEMA)

    def results():
        scores = language_model.score_texts(docs, docs.doc_id % 5 != 1).collect()
        return sorted(map(tuple, repeats.remove_repeats(docs).collect())), {r.doc_id: (r.n_known, r.train_tokens, round(r.score, 6)) for r in scores}

    directly = results()
    monkeypatch.setattr(global_counts, "FAN_OUT", 3)
    assert results() == directly
