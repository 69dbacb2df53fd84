"""Finding wrong labels: every point's label is scored by a model that has not seen the point."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FOLDS = 5
#: Weight of the squared model weights beside the mean log loss.
PENALTY = 0.005


def label_scores(points: DataFrame, folds: int = FOLDS, penalty: float = PENALTY) -> DataFrame:
    """``(point_id, label, score)`` for the points of ``points(point_id, features)`` whose last value is 0 or 1.

    That value is the label. The others, on a signed logarithmic scale, enter a logistic regression.
    Points are dealt over folds by ``point_id``; ``score`` is the chance of label 1 by the model fitted on all
    other folds, or null if these lack one of the two labels.
    """
    last = F.element_at("features", -1)
    scaled = F.transform(F.slice("features", F.lit(1), F.size("features") - 1), lambda v: F.signum(v) * F.log1p(F.abs(v)))
    rows = (points.where(last.isin(0.0, 1.0))
            .select("point_id", F.pmod("point_id", F.lit(folds)).cast("int").alias("fold"), last.cast("int").alias("label"),
                    array_to_vector(scaled).alias("x")).persist(StorageLevel.MEMORY_AND_DISK))
    counts = {(r.fold, r.label): r["count"] for r in rows.groupBy("fold", "label").count().collect()}
    # The library halves the penalty and would otherwise apply it to standardised values.
    fit = LogisticRegression(featuresCol="x", labelCol="label", regParam=2 * penalty, standardization=False,
                             tol=1e-10, maxIter=1000)
    parts = []
    for fold in range(folds):
        own = rows.where(F.col("fold") == fold)
        score = F.lit(None).cast("double")
        if {label for f, label in counts if f != fold} == {0, 1} and any(f == fold for f, _ in counts):
            own = fit.fit(rows.where(F.col("fold") != fold)).transform(own)
            score = vector_to_array("probability")[1]
        parts.append(own.select("point_id", "label", score.alias("score")))
    result = reduce(DataFrame.union, parts).checkpoint()
    rows.unpersist()
    return result
