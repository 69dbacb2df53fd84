"""Clustering on hand-made points and against a direct computation."""

import math
import random

import numpy as np
import pytest
from ferrule.plans import clustering as cp
from ferrule.sources.points import classify_point_lines

# Made-up points for the test, ids 0..5; the last two are equal.
POINTS = [(0, [0.0, 0.0]), (1, [1.0, 0.0]), (2, [10.0, 0.0]), (3, [0.0, 10.0]),
          (4, [10.0, 10.0]), (5, [10.0, 10.0])]


@pytest.fixture(scope="module")
def pts(spark):
    return spark.createDataFrame(POINTS, "point_id long, features array<double>").cache()


def ids(centers):
    return [c.point_id for c in centers]


def _drawn_points(x, k, seed):
    """Ordinals and final distances by the rule itself: a draw picks the first point whose
    share of the summed distances covers it."""
    draws, picks = random.Random(seed), []
    near = np.full(len(x), np.inf)
    for _ in range(k):
        shares = np.cumsum(near)
        if np.isinf(near[0]) or shares[-1] == 0:
            picks.append(draws.randint(0, len(x) - 1))
        else:
            covered = np.flatnonzero(shares >= draws.random() * shares[-1])
            picks.append(int(covered[0]) if len(covered) else len(x) - 1)
        near = np.minimum(near, np.square(x - x[picks[-1]]).cumsum(axis=1)[:, -1])
    return picks, near


@pytest.fixture(scope="module")
def small_points(spark, data_root):
    return cp.points(spark, f"{data_root}/sf0.01").cache()


def test_point_line_classes(spark):
    good = ",".join(["1"] * 57 + ["0"])
    rows = [(1, good), (2, " " + good.replace(",", " , ") + "\r"), (3, good + ","), (4, ""),
            (5, "  \t"), (6, good.replace("1", "?", 1)), (7, good.replace("1", "NaN", 1)),
            (8, good.replace("1", "inf", 1)), (9, good.replace("1", "1e400", 1)),
            (10, good.replace("1", ".5", 1).replace("0", "-2.5e1", 1)), (11, good.replace("1", "1,5", 1))]
    df = spark.createDataFrame(rows, "line_no long, line string")
    got = {r.line_no: (r.status, r.features) for r in classify_point_lines(df).collect()}
    assert got[1][0] == got[2][0] == got[10][0] == "point"
    assert got[2][1] == got[1][1]
    assert got[10][1][0] == 0.5 and got[10][1][-1] == -25.0
    assert got[4][0] == got[5][0] == "blank"
    assert all(got[i][0] == "bad" for i in (3, 6, 7, 8, 9, 11))
