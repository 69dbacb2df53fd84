"""Centers of a stream, with a restart, checked against all points."""

import numpy as np

from ferrule.sources.points import parse_points
from ferrule.streaming.centers import Cover, point_stream_centers
from tests.test_streaming import _split


def greedy_radius(x, k):
    near = np.linalg.norm(x - x[0], axis=1)
    for _ in range(k - 1):
        near = np.minimum(near, np.linalg.norm(x - x[near.argmax()], axis=1))
    return near.max()


def test_all_points_are_covered_after_a_restart(spark, data_root, tmp_path):
    table, src, out = f"{data_root}/sf0.01/vector_text.parquet", tmp_path / "in", str(tmp_path / "out")
    src.mkdir()
    names = _split(table, src, "points", 3, [2, 0, 1])
    (src / names[2]).rename(tmp_path / names[2])
    point_stream_centers(spark, str(src), "points-*.parquet", 50, out, files_per_batch=1)
    (tmp_path / names[2]).rename(src / names[2])
    rows = point_stream_centers(spark, str(src), "points-*.parquet", 50, out, files_per_batch=1).collect()
    parsed = parse_points(spark.read.parquet(table))
    points = {r.point_id: r.features for r in parsed.points.collect()}
    x = np.array(list(points.values()))
    centers, radius = np.array([points[r.point_id] for r in rows]), rows[0].radius
    away = np.min([np.linalg.norm(x - c, axis=1) for c in centers], axis=0)
    assert 1 <= len({r.point_id for r in rows}) == len(rows) <= 50 and {r.radius for r in rows} == {radius}
    assert away.max() <= radius * (1 + 1e-9) and radius <= 8 * greedy_radius(x, 50)
    assert spark.read.parquet(f"{out}/quarantine/b=*").count() == parsed.quarantine.count()


def test_few_distinct_points_are_all_kept():
    cover = Cover(3)
    for i, v in enumerate([1.0, 2.0, 1.0, 5.0, 2.0]):
        cover.add(i, [v])
    assert [i for i, _ in cover.centers] == [0, 1, 3] and cover.radius == 0
    cover.add(9, [9.0])
    assert len(cover.centers) <= 3 and cover.radius == 4
