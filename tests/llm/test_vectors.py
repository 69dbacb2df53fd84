import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ferrule.llm import vector_codes, vector_search

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def clustered(seed, n, width=16):
    """Made-up vectors around a few centers, with repeats and rows that can't be used."""
    rng = np.random.default_rng(seed)
    centers = rng.normal(0, 1, (12, width))
    rows = (centers[rng.integers(12, size=n)] + rng.normal(0, 0.1, (n, width))).astype(np.float32)
    rows[n // 2:n // 2 + n // 10] = rows[0]
    rows = [(i, r.tolist(), i % 3 or None) for i, r in enumerate(rows)]
    odd = [None, [None] * width, [math.nan] * width, [math.inf] + [0.0] * (width - 1), [0.5] * (width - 3), []]
    return rows + [(n + i, v, None) for i, v in enumerate(odd)]


def whole(rows, width):
    """Usable rows by id, as whole numbers filled up with zeros."""
    return {i: [math.floor(256 * x) for x in v] + [0] * (width - len(v)) for i, v, _ in rows
            if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}


@pytest.mark.parametrize("block, held", [(4096, 256), (60, 1)])
def test_search_equals_all_products(spark, monkeypatch, block, held):
    monkeypatch.setattr(vector_search, "BLOCK", block)
    monkeypatch.setattr(vector_search, "HELD", held)
    rows = clustered(1, 1500)
    vectors = whole(rows, 16)
    docs = spark.createDataFrame(rows + rows[:1] + [(None, rows[0][1], 1)], SCHEMA).withColumn("ids", F.lit("clash"))
    got = vector_search.most_similar(docs, F.col("vec_id") % 50 == 0, 5).collect()
    want = []
    for q in (i for i in vectors if i % 50 == 0):
        scored = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:5], 1)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_bounds_hold_and_save_work():
    rng = np.random.default_rng(2)
    centers = rng.integers(-2000, 2000, (30, 8))
    rows = centers[rng.integers(30, size=3000)] + rng.integers(-20, 20, (3000, 8))
    pivots = vector_search.spread_out(rows, 64)
    distances = np.stack([np.sqrt(((rows - p) ** 2).sum(axis=1)) for p in pivots]).astype(np.float32)
    block = vector_search.Block({"ids": np.arange(3000).tobytes(), "asks": bytes(3000), "vectors": rows.tobytes(),
                                 "distances": distances.tobytes()}, 8)
    bounds, products = np.stack(list(vector_search.highest_products(block, block))), rows @ rows.T
    assert (bounds >= products).all()
    fifth = np.sort(products, axis=1)[:, -5]
    assert (bounds >= fifth[:, None]).mean() < 0.25


def test_search_of_few_or_no_vectors(spark):
    one = spark.createDataFrame([(0, [1.0], 1), (1, [-0.001], 1)], SCHEMA)
    assert [tuple(r) for r in vector_search.most_similar(one, F.col("vec_id") == 0).collect()] == [(0, 1, 1, -256)]
    assert vector_search.most_similar(one.limit(0), F.col("vec_id") == 0).count() == 0
    assert vector_search.most_similar(one, F.lit(False)).count() == 0


def coded(vectors, parts, entries, rounds):
    """Codes, errors and the codebooks' digest, part by part with plain loops."""
    width = len(next(iter(vectors.values()))) // parts
    cut = {i: [tuple(v[p * width:(p + 1) * width]) for p in range(parts)] for i, v in vectors.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            mine = [[] for _ in book]
            for v in cut.values():
                mine[nearest(v[p], book)[1]].append(v[p])
            books[p] = [tuple(sum(x) // len(m) for x in zip(*m)) if m else e for m, e in zip(mine, book)]
    text = ",".join(str(x) for book in books for e in book for x in e)
    found = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: (bytes(k for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}, hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("parts, entries", [(4, 64), (5, 7), (16, 3)])
def test_codes_equal_plain_loops(spark, parts, entries):
    rows = clustered(3, 400)
    random.Random(1).shuffle(rows)
    want, digest = coded(whole(rows, 20 if parts == 5 else 16), parts, entries, 2)
    got = vector_codes.compress(spark.createDataFrame(rows, SCHEMA).repartition(3), parts, entries).collect()
    assert {r.vec_id: (bytes(r.code), r.error) for r in got} == want and len(got) == len(want)
    assert {r.codebooks_sha256 for r in got} == {digest}


def test_codes_of_few_or_no_vectors(spark):
    one = spark.createDataFrame([(None, [1.0, 2.0], None)], SCHEMA)
    assert [tuple(r[:4]) for r in vector_codes.compress(one, 2).collect()] == [(None, None, bytearray(b"\0\0"), 0)]
    assert vector_codes.compress(one.limit(0)).count() == 0


def test_transform_multiplies_distances():
    for size in (1, 2, 3, 8, 13):
        turn = vector_codes.walsh_hadamard(size)
        assert (turn @ turn.T == len(turn) * np.eye(len(turn))).all()
        assert ((turn[:, 1:] != turn[:, :-1]).sum(axis=1) == np.arange(len(turn))).all()
