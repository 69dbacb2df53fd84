"""Suggestions for unknown words, compared with the distances of all pairs."""

import random

import pytest

from ferrule.operators.suggestions import word_suggestions


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def direct(asked, indexed):
    out = {}
    for term in set(asked) - set(indexed) - {"the", "of"}:
        near = min((distance(term, t), -n, t) for t, n in indexed.items())
        found = near[0] <= (1 if len(term) <= 5 else 2)
        out[term] = (asked.count(term), near[2] if found else None, near[0] if found else None)
    return out


@pytest.mark.parametrize("bucket", [1 << 16, 2])
def test_all_pairs(spark, bucket):
    rnd = random.Random(5)

    def word(longest):
        return "".join(rnd.choice("abé𝄞") for _ in range(rnd.randint(1, longest)))
    indexed = {word(9): rnd.randint(1, 4) for _ in range(150)} | {"x" * 3000 + "abc": 1}
    asked = [word(10) for _ in range(150)] + ["the", "of", "qqqqqqqq", "x" * 3000 + "ac", "b" * 40]
    got = word_suggestions(spark.createDataFrame([(w,) for w in asked], "term string"),
                           spark.createDataFrame(list(indexed.items()), "term string, n_pages bigint"), bucket)
    assert {r.term: (r.n_asked, r.suggestion, r.distance) for r in got.collect()} == direct(asked, indexed)


def test_nothing_asked_or_indexed(spark):
    words = spark.createDataFrame([("stack",), ("stack",)], "term string")
    none = spark.createDataFrame([], "term string, n_pages bigint")
    assert [tuple(r) for r in word_suggestions(words, none).collect()] == [("stack", 2, None, None)]
    assert word_suggestions(words.limit(0), none).count() == 0
