"""Vector codes and top-k search against plain loops over whole numbers, with odd rows."""

import hashlib
import math
import random

import pytest

from cargowatch.llm import vector_codes
from cargowatch.llm.top_scores import top_scores

SCHEMA = "vec_id long, embedding array<float>, label int, code string, rank int"


def made_up_vectors(n, repeated=False):
    """Made-up clustered vectors of 8 components with copies, ties and unusable rows."""
    dice = random.Random(n)
    centres = [[dice.gauss(0, 1) for _ in range(8)] for _ in range(5)]
    rows = [(i, [round(4 * x + dice.gauss(0, 0.4)) / 4 for x in dice.choice(centres)], dice.choice([0, 1, None]), None, None) for i in range(n)]
    rows = [(i, rows[7][1] if i % 3 == 0 else v, *rest) for i, v, *rest in rows]
    rows[11:14] = [(11, None, 0, None, None), (12, [math.nan] + [0.0] * 7, 0, None, None), (13, [None] + [0.0] * 7, 0, None, None)]
    return rows + [(n, [math.inf] * 8, 1, None, None), (n + 1, [], 1, None, None), (n + 2, [1.0] * 7, 1, None, None), (n + 3, [9000.0] * 8, 1, None, None)]


def whole(rows, scale):
    keep = lambda v: v is not None and len(v) == 8 and all(x is not None and math.isfinite(x) for x in v)
    return {r[0]: ([math.floor(scale * x) for x in r[1]], r[2]) for r in rows if keep(r[1])}


def squared(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


@pytest.mark.parametrize("n", [30, 600])
def test_codes(spark, n):
    rows = made_up_vectors(n)
    vectors = whole(rows, 1024)
    parts = [{i: v[2 * p : 2 * p + 2] for i, (v, _) in vectors.items()} for p in range(4)]
    books = [[own[i] for i in sorted(own)[:16]] for own in parts]
    place = lambda own, book: {i: min(range(len(book)), key=lambda e: (squared(v, book[e]), e)) for i, v in own.items()}
    for _ in range(4):
        for own, book in zip(parts, books):
            at = place(own, book)
            for e in set(at.values()):
                members = [own[i] for i in own if at[i] == e]
                book[e] = [sum(x) // len(members) for x in zip(*members)]
    final = [place(own, book) for own, book in zip(parts, books)]
    errors = {i: sum(squared(own[i], book[at[i]]) for own, book, at in zip(parts, books, final)) for i in vectors}
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    labelled = {label: sum(errors[i] for i in vectors if vectors[i][1] == label) for label in (0, 1, None)}
    wanted = {i: ("".join(f"{at[i]:02x}" for at in final), errors[i], labelled[vectors[i][1]], digest) for i in vectors}
    found = vector_codes.compress(spark.createDataFrame(rows, SCHEMA).repartition(5), entries=16)
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == wanted


@pytest.mark.parametrize("n", [15, 3000])
def test_top_scores(spark, n, monkeypatch):
    rows = made_up_vectors(n)
    vectors = whole(rows, 64)
    wanted = {}
    for q in vectors:
        if q % 20 == 0:
            scored = sorted((-sum(a * b for a, b in zip(vectors[q][0], v)), i) for i, (v, _) in vectors.items() if i != q)
            wanted |= {(q, rank): (i, -score) for rank, (score, i) in enumerate(scored[:20], 1)}
    monkeypatch.setattr("cargowatch.llm.top_scores.CANDIDATES", 1100)
    monkeypatch.setattr("cargowatch.llm.top_scores.QUERIES", 60)
    found = top_scores(spark.createDataFrame(rows, SCHEMA).repartition(5), "vec_id % 20 = 0")
    assert {(r.query_id, r.rank): (r.vec_id, r.score) for r in found.collect()} == wanted


def test_no_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert vector_codes.compress(empty).count() == 0
    assert top_scores(empty, "vec_id % 20 = 0").count() == 0
