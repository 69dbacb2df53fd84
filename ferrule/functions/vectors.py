"""Vector arithmetic as Spark column expressions.

Distances to a center known on the driver are unrolled into one arithmetic
expression per center (``((0 + d0^2) + d1^2) + ...``, a left-to-right sum), which
whole-stage code generation compiles; no Python runs per row.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def sq_dist(features: Column | str, center: Sequence[float]) -> Column:
    """Squared Euclidean distance between an ``array<double>`` column and a
    fixed center, summed left to right over the coordinates (no square root).

    For a column given by name the expression is written as one SQL string, so
    building it costs one call into the JVM instead of several per coordinate;
    ``repr`` of a double parses back to the same double.
    """
    values = [float(c) for c in center]
    if isinstance(features, str) and all(math.isfinite(v) for v in values):
        name = "`" + features.replace("`", "``") + "`"
        acc = "0.0D"
        for i, v in enumerate(values):
            d = f"({name}[{i}] - ({v!r}D))"
            acc = f"({acc} + ({d} * {d}))"
        return F.expr(acc)
    f = F.col(features) if isinstance(features, str) else features
    acc = F.lit(0.0)
    for i, c in enumerate(values):
        d = f[i] - F.lit(c)
        acc = acc + d * d
    return acc


# ------------------------------------------------------------------ many centers
#
# An unrolled expression per center is fine for one or two centers, but with
# tens of centers the generated code outgrows the JVM method size limit and
# compiling it costs more than the work. For many centers the distances are
# computed per Arrow batch with numpy, in the same order of operations
# (difference, square, running sum over coordinates), so the values are the
# same doubles as the unrolled expression gives.

def distance_matrix(x, centers):
    """``(rows, k)`` squared distances, summed left to right over coordinates."""
    c = np.asarray(centers, dtype=np.float64)
    out = np.empty((x.shape[0], c.shape[0]), dtype=np.float64)
    for j in range(c.shape[0]):
        acc = np.zeros(x.shape[0], dtype=np.float64)
        for i in range(c.shape[1]):
            d = x[:, i] - c[j, i]
            acc = acc + d * d
        out[:, j] = acc
    return out


def _stack(features):
    if len(features) == 0:
        return np.zeros((0, 0))
    return np.vstack(features.to_numpy())


def nearest_udf(centers: Sequence[Sequence[float]]):
    """Pandas UDF ``features -> struct<d double, rank int>`` of the nearest
    center; the first (lowest) rank wins ties."""
    cs = [list(map(float, c)) for c in centers]

    @F.pandas_udf("struct<d:double,rank:int>")
    def nearest_center(features: pd.Series) -> pd.DataFrame:
        x = _stack(features)
        if x.shape[0] == 0:
            return pd.DataFrame({"d": pd.Series([], dtype="float64"),
                                 "rank": pd.Series([], dtype="int32")})
        dm = distance_matrix(x, cs)
        idx = np.argmin(dm, axis=1)
        return pd.DataFrame({"d": dm[np.arange(len(idx)), idx], "rank": (idx + 1).astype("int32")})

    return nearest_center


def distances_udf(centers: Sequence[Sequence[float]]):
    """Pandas UDF ``features -> array<double>``: distance to each center in order."""
    cs = [list(map(float, c)) for c in centers]

    @F.pandas_udf("array<double>")
    def center_distances(features: pd.Series) -> pd.Series:
        x = _stack(features)
        if x.shape[0] == 0:
            return pd.Series([], dtype=object)
        return pd.Series(list(distance_matrix(x, cs)))

    return center_distances


def running_min_udf(centers: Sequence[Sequence[float]]):
    """Pandas UDF ``(features, m) -> array<double>``: the nearest distance after
    adding each center in turn (element i covers centers 1..i+1)."""
    cs = [list(map(float, c)) for c in centers]

    @F.pandas_udf("array<double>")
    def running_min(features: pd.Series, m: pd.Series) -> pd.Series:
        x = _stack(features)
        if x.shape[0] == 0:
            return pd.Series([], dtype=object)
        dm = distance_matrix(x, cs)
        run = np.minimum.accumulate(np.column_stack([m.to_numpy(dtype=np.float64), dm]), axis=1)
        return pd.Series(list(run[:, 1:]))

    return running_min


def cluster_sums(centers: Sequence[Sequence[float]]):
    """Function for ``mapInArrow`` over ``features``: for each nearest center that a task's
    points have, ``center_rank``, their number, summed distance and summed coordinates."""
    cs = np.asarray(centers, dtype=np.float64)

    def run(batches):
        n, cost, sums = np.zeros(len(cs), dtype=np.int64), np.zeros(len(cs)), np.zeros_like(cs)
        for batch in batches:
            if batch.num_rows:
                x = batch.column("features").flatten().to_numpy().reshape(batch.num_rows, -1)
                apart = distance_matrix(x, cs)
                best = apart.argmin(axis=1)                          # the lowest rank of equally near ones
                n += np.bincount(best, minlength=len(cs))
                cost += np.bincount(best, apart[np.arange(len(x)), best], len(cs))
                np.add.at(sums, best, x)
        used = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used + 1, pa.int32()), pa.array(n[used]), pa.array(cost[used]), pa.array(list(sums[used]), pa.list_(pa.float64()))],
            names=["center_rank", "n", "cost", "sums"])

    return run


# The kernels above travel to Python workers with the UDFs, so workers need not
# have this package installed.
try:
    from pyspark import cloudpickle as _cloudpickle
    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError):
    pass
