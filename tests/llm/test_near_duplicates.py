import random

import numpy as np
import pytest

from ferrule.llm import near_duplicates as nd
from ferrule.llm.components import components


def brute_force(texts, width):
    """Smallest reachable id of each text, from all pairs."""
    sets = {}
    for i, t in texts:
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[j:j + width]) for j in range(max(1, len(w) - width + 1))} if w else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in ids}


def edited(text, changes, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("block", [512, 20])
def test_components_match_all_pairs(documents, prose, monkeypatch, block):
    monkeypatch.setattr(nd, "BLOCK_TEXTS", block)
    base = [prose(i, 150) for i in range(6)]
    texts = [edited(base[0], i % 9, i) for i in range(70)] + [edited(b, c, c) for b in base[1:] for c in (0, 1, 2, 3, 4, 6)]
    texts += [base[1].upper().replace("W", "w"), None, "", "  ", "one", "One", "one two", "a b c d", "a b c e", prose(99, 15_000)]
    texts = [(1000 - i, t) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in nd.near_duplicates(documents(texts), width=4).collect()}
    want = brute_force(texts, 4)
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == want
    assert all(r.kept == (r.component_id == i) for i, r in got.items())


def test_one_row_of_each_group_stays(spark, documents, prose):
    text = prose(1, 60)
    docs = documents([(5, text), (3, text + " more"), (3, text + " more"), (None, text), (9, None), (8, None), (7, prose(2, 60))])
    from pyspark.sql import functions as F
    docs = docs.withColumn("component_id", F.lit("mine"))
    out = nd.one_of_each(docs)
    assert out.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in out.collect()) == [0, 3, 7, 8, 9]
    assert nd.one_of_each(docs.limit(0)).count() == 0


def test_unrelated_texts_of_one_id_stay(documents, prose):
    texts = [(5, prose(1, 60)), (5, prose(2, 60)), (5, prose(2, 60)), (7, prose(1, 60)), (3, prose(2, 60) + " x"), (8, prose(3, 60))]
    docs = documents(texts).selectExpr("*", "'mine' as block", "1 as lane0", "2 as _lane3", "3 as row_id", "4 as kept")
    out = nd.one_of_each(docs)
    assert out.columns == docs.columns
    kept = [r.text for r in out.collect()]
    assert len(kept) == 3 and sum(t == prose(1, 60) for t in kept) == sum(t.startswith(prose(2, 60)) for t in kept) == 1


def test_shared_minima_and_maxima_estimate_the_similarity():
    rng = np.random.default_rng(3)
    x = rng.integers(0, 2**63, 1200, dtype=np.uint64)
    same = np.mean(nd.min_max(x[:1000]) == nd.min_max(x[200:]))
    assert abs(same - 800 / 1200) < 0.12


def test_components_of_a_chain_a_star_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (500, 500), (3, 2)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 500: 500}
    assert components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0
