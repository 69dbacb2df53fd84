"""Centers that stand for all points of a stream so far.

At most ``k`` points are kept, with a reach ``t``: every point seen lies within ``2 t`` of a
center, and centers are more than ``t`` apart. A point further away than that becomes a center. Once
there are too many, the reach is doubled and centers within it of another one are dropped. More than
``k`` points that far apart prove that no ``k`` centers could do much better: ``2 t`` is at most
eight times the best possible radius.

Tasks look for points that no center covers yet; the driver only sees those furthest away.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.functions.vectors import distance_matrix, nearest_udf
from ferrule.plans.store import children, committed
from ferrule.session import work_dir
from ferrule.sources.points import parse_points
from ferrule.streaming.jobs import _reader, _run

POINT_SCHEMA = "line_no bigint, line string"
CENTER_SCHEMA = "point_id bigint, features array<double>, reach double"
#: Uncovered points brought to the driver at a time.
UNCOVERED = 512


@dataclass
class Cover:
    """The centers ``(point_id, features)`` and their reach."""

    k: int
    reach: float = 0.0
    centers: list[tuple[int, list[float]]] = field(default_factory=list)

    @property
    def radius(self) -> float:
        return 2 * self.reach

    def _apart(self) -> np.ndarray:
        vectors = [features for _, features in self.centers]
        return np.sqrt(distance_matrix(np.asarray(vectors, dtype=np.float64), vectors))

    def add(self, point_id: int, features: list[float]):
        """Make the point a center unless one covers it already."""
        if self.centers:
            near = distance_matrix(np.asarray([features], dtype=np.float64), [f for _, f in self.centers])
            if math.sqrt(near.min()) <= self.radius:
                return
        self.centers.append((point_id, list(features)))
        while len(self.centers) > self.k:
            apart = self._apart()
            self.reach = 2 * (self.reach or float(apart[np.triu_indices(len(apart), 1)].min()))
            kept: list[int] = []
            for i in range(len(apart)):
                if not kept or apart[i, kept].min() > self.reach:
                    kept.append(i)
            self.centers = [self.centers[i] for i in kept]


def extend_cover(cover: Cover, points: DataFrame):
    """Cover all of ``points(point_id, features)`` too."""
    while True:
        if cover.centers:
            near = nearest_udf([f for _, f in cover.centers])("features")["d"]
            far = points.withColumn("away", F.sqrt(near)).where(F.col("away") > cover.radius)
        else:
            far = points.withColumn("away", F.lit(0.0))
        rows = far.orderBy(F.desc("away"), "point_id").limit(UNCOVERED).collect()
        for row in rows:
            cover.add(row.point_id, row.features)
        if len(rows) < UNCOVERED:
            return


def point_stream_centers(spark: SparkSession, source: str, pattern: str = "*.parquet", k: int = 50,
                         out_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """``(point_id, radius)``: at most ``k`` centers after the whole stream; every valid point lies
    within ``radius`` of one.

    Each micro-batch starts from the centers stored by the one before, reads no earlier point, and stores
    its own centers and bad lines under its number. A replayed batch replaces what it had stored.
    """
    out = (out_dir or work_dir(spark, "point_stream_centers")).rstrip("/")

    def latest(below: float = math.inf) -> DataFrame:
        done = [int(c[2:]) for c in children(spark, f"{out}/centers") if committed(spark, f"{out}/centers/{c}")]
        last = max((b for b in done if b < below), default=None)
        return (spark.createDataFrame([], CENTER_SCHEMA) if last is None
                else spark.read.schema(CENTER_SCHEMA).parquet(f"{out}/centers/b={last}"))

    def step(batch: DataFrame, batch_id: int):
        before = latest(batch_id).collect()
        cover = Cover(k, before[0].reach if before else 0.0, [(r.point_id, r.features) for r in before])
        parsed = parse_points(batch)
        parsed.quarantine.write.mode("overwrite").parquet(f"{out}/quarantine/b={batch_id}")
        points = parsed.points.persist(StorageLevel.MEMORY_AND_DISK)
        extend_cover(cover, points)
        points.unpersist()
        (spark.createDataFrame([(*c, cover.reach) for c in cover.centers], CENTER_SCHEMA).coalesce(1)
         .write.mode("overwrite").parquet(f"{out}/centers/b={batch_id}"))

    _run(_reader(spark, POINT_SCHEMA, source, pattern, files_per_batch).writeStream
         .foreachBatch(step).option("checkpointLocation", f"{out}/_ckpt").trigger(availableNow=True).start())
    return latest().select("point_id", (2 * F.col("reach")).alias("radius"))
