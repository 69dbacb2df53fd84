"""Scores of labels, compared with a direct minimisation."""

import numpy as np

from ferrule.operators.label_scores import label_scores


def fitted(x, y, penalty=0.005):
    """Newton's steps towards the least mean log loss plus the penalty; the last weight is the constant."""
    x = np.hstack([x, np.ones((len(x), 1))])
    ridge = np.diag([2 * penalty] * (x.shape[1] - 1) + [0])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x / len(x) + ridge, x.T @ (p - y) / len(x) + ridge @ w)
    return w


def test_direct_minimisation(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 4)) * [1, 50, 0.1, 0] + [0, 0, 0, 2]
    y = (x[:, 0] + x[:, 1] / 50 + rng.normal(size=200) > 0).astype(int)
    ids = np.arange(200) - 60
    rows = [(int(i), [*map(float, v), float(t)]) for i, v, t in zip(ids, x, y)] + [(900, [1.0, 1.0, 1.0, 2.0, 0.5])]
    got = {r.point_id: (r.label, r.score) for r in
           label_scores(spark.createDataFrame(rows, "point_id bigint, features array<double>")).collect()}
    assert set(got) == set(ids)
    z = np.sign(x) * np.log1p(np.abs(x))
    for fold in range(5):
        own = ids % 5 == fold
        w = fitted(z[~own], y[~own])
        for i, label, v in zip(ids[own], y[own], z[own]):
            assert got[i][0] == label and abs(got[i][1] - 1 / (1 + np.exp(-(v @ w[:-1] + w[-1])))) < 1e-4


def test_one_label_only(spark):
    rows = [(i, [float(i), 1.0 if i == 3 else 0.0]) for i in range(10)]
    points = spark.createDataFrame(rows, "point_id bigint, features array<double>")
    got = {r.point_id: r.score for r in label_scores(points).collect()}
    assert len(got) == 10 and {i for i in got if got[i] is None} == {3, 8}
    assert label_scores(points.limit(0)).count() == 0
