"""Clustering jobs over a folder holding ``vector_text`` and ``seeding_run``."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.operators import clustering as cl
from ferrule.operators import label_scores as scores
from ferrule.operators.text_index import spread
from ferrule.plans.tables import table
from ferrule.sources.points import parse_points, point_file_summary

N_FIXED = 10        # fixed centers: the ten smallest point_ids
K_TRAVERSAL = 50    # farthest-first centers
K_SEEDS = 10        # k-means++ centers
SEED = 42
DRAW_US = (0.0, 0.25, 0.5, 0.75, 0.999999)
MAX_PARALLEL_CHAINS = 4    # iterative jobs of one experiment table run side by side


def points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid points of the point file."""
    return parse_points(spread(table(spark, tables_dir, "vector_text"))).points


@contextmanager
def kept(df: DataFrame):
    """Cache ``df`` while an iterative job reads it repeatedly, then release it;
    lazy results built on ``df`` afterwards read their input again."""
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


def fixed_centers(pts: DataFrame, k: int = N_FIXED) -> list[cl.Center]:
    rows = pts.orderBy("point_id").limit(k).collect()
    return [cl.Center(i + 1, r["point_id"], list(r["features"])) for i, r in enumerate(rows)]


def centers_frame(spark: SparkSession, centers) -> DataFrame:
    rows = [(c.rank, c.point_id) for c in centers]
    return spark.createDataFrame(rows, "center_rank int, point_id bigint")


def point_set_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of the point file: lines, blank, bad, points, dimension, distinct."""
    return point_file_summary(parse_points(table(spark, tables_dir, "vector_text")).classified)


def center_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Squared distance from every point to each of the ten fixed centers."""
    pts = points(spark, tables_dir)
    return cl.center_distances(pts, fixed_centers(pts))


def nearest_center(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each point's nearest fixed center and its squared distance."""
    pts = points(spark, tables_dir)
    return cl.nearest_center(pts, fixed_centers(pts))


def farthest_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The point farthest from its nearest fixed center."""
    pts = points(spark, tables_dir)
    return cl.farthest_point(cl.nearest_center(pts, fixed_centers(pts)))


def _traversal(spark, tables_dir, track=False):
    pts = points(spark, tables_dir)
    with kept(pts):
        return pts, cl.kcenter(pts, K_TRAVERSAL, track=track)


def kcenter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fifty farthest-first centers with their gains."""
    _, res = _traversal(spark, tables_dir)
    rows = [(c.rank, c.point_id, c.gain) for c in res.centers]
    return spark.createDataFrame(rows, "center_rank int, point_id bigint, gain double")


def kcenter_radius(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Covering radius of the first k farthest-first centers, k = 1..50."""
    _, res = _traversal(spark, tables_dir, track=True)
    rows = [(i + 1, r) for i, r in enumerate(res.radius_sq)]
    return spark.createDataFrame(rows, "k int, radius_sq double")


def objective_by_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean nearest-center distance of the first k farthest-first centers."""
    _, res = _traversal(spark, tables_dir, track=True)
    rows = [(i + 1, o) for i, o in enumerate(res.objective)]
    return spark.createDataFrame(rows, "k int, objective double")


def weighted_draw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draws proportional to squared distance from the first point, five fixed u."""
    pts = points(spark, tables_dir)
    with kept(pts):
        rows = cl.weighted_draws(pts, DRAW_US)
    return spark.createDataFrame(rows, "u double, point_id bigint")


def _seeds(spark, tables_dir):
    pts = points(spark, tables_dir)
    with kept(pts):
        return pts, cl.kmeans_pp(pts, K_SEEDS, SEED).centers


def kmeans_pp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k-means++ seeding of ten centers with seed 42."""
    _, centers = _seeds(spark, tables_dir)
    return centers_frame(spark, centers)


def kmeans_objective(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean squared distance of all points to their nearest k-means++ center."""
    pts, centers = _seeds(spark, tables_dir)
    return cl.kmeans_objective(pts, centers)


def point_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each point's nearest k-means++ center."""
    pts, centers = _seeds(spark, tables_dir)
    return cl.point_assignment(pts, centers)


def center_cluster_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points and summed distance per k-means++ center."""
    pts, centers = _seeds(spark, tables_dir)
    return cl.cluster_sizes(cl.point_assignment(pts, centers), K_SEEDS)


def coreset_seeding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten centers seeded from a 50-point farthest-first summary, scored on all points."""
    pts = points(spark, tables_dir)
    with kept(pts):
        chosen, _ = cl.coreset_seeding(pts, K_SEEDS, K_TRAVERSAL, SEED)
        obj = cl.objective_value(pts, [c for _, _, c in chosen])
    rows = [(rank, srank, c.point_id, obj) for rank, srank, c in chosen]
    return spark.createDataFrame(
        rows, "center_rank int, summary_rank int, point_id bigint, objective double")


RESULT_SCHEMA = ("run_id bigint, n_points bigint, dim int, k int, k1 int, "
                 "obj_direct double, obj_coreset double, error string")


def compare_runs(pts: DataFrame, runs: list, centers_out: list | None = None) -> list[tuple]:
    """Score direct and coreset seeding for each run ``(run_id, k, k1, seed)``.

    One farthest-first traversal to the largest k1 serves every run (its first
    k1 centers are the k1 summary), and one seeding per seed to the largest k
    serves every k of that seed (its first k centers are the k-seeding).
    """
    n = pts.count()
    dim = 58 if n else None
    if n:
        dim = len(pts.select("features").first()["features"])
    valid = [r for r in runs if r["k"] < r["k1"]]
    max_k1 = max([r["k1"] for r in valid], default=0)
    seeds = sorted({r["seed"] for r in valid})
    # The traversal and the seedings are independent chains of small jobs;
    # submitted from their own driver threads, the scheduler overlaps them.
    with ThreadPoolExecutor(max_workers=min(MAX_PARALLEL_CHAINS, 1 + len(seeds))) as pool:
        traversal = pool.submit(cl.kcenter, pts, max_k1) if max_k1 > 0 else None
        pending = {seed: pool.submit(cl.kmeans_pp, pts,
                                     max(r["k"] for r in valid if r["seed"] == seed),
                                     seed, track=True)
                   for seed in seeds}
        summary = traversal.result().centers if traversal is not None else []
        seeded = {seed: f.result() for seed, f in pending.items()}
    # Coreset centers of every run first, then all of them scored in one pass.
    plans = []
    for r in runs:
        k, k1 = r["k"], r["k1"]
        if k >= k1 or n == 0 or k <= 0:
            plans.append((r, [], []))
            continue
        chosen, _ = cl.coreset_seeding(pts, k, k1, r["seed"], summary=summary[:k1])
        plans.append((r, seeded[r["seed"]].centers[:k], [c for _, _, c in chosen]))
    scored = [p for p in plans if p[2]]
    coreset_obj = dict(zip((p[0]["run_id"] for p in scored),
                           cl.objective_values(pts, [p[2] for p in scored])))
    out = []
    for r, direct, coreset in plans:
        k, k1 = r["k"], r["k1"]
        if k >= k1:
            out.append((r["run_id"], n, dim, k, k1, None, None, "k must be smaller than k1"))
            continue
        if n == 0:
            obj_d = obj_c = 0.0
        elif k <= 0:
            obj_d = obj_c = float("inf")
        else:
            obj_d = seeded[r["seed"]].objective[k - 1]
            obj_c = coreset_obj[r["run_id"]]
        if centers_out is not None:
            centers_out.extend((r["run_id"], "direct", i + 1, c.point_id)
                               for i, c in enumerate(direct))
            centers_out.extend((r["run_id"], "coreset", i + 1, c.point_id)
                               for i, c in enumerate(coreset))
        out.append((r["run_id"], n, dim, k, k1, obj_d, obj_c, None))
    return out


def compare_seedings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direct k-means++ against coreset seeding for every experiment of seeding_run."""
    pts = points(spark, tables_dir)
    runs = table(spark, tables_dir, "seeding_run").orderBy("run_id").collect()
    with kept(pts):
        rows = compare_runs(pts, runs)
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def point_file_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bad non-blank lines of the point file with the reason they were rejected."""
    return parse_points(spread(table(spark, tables_dir, "vector_text"))).quarantine


def label_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance of label 1 of every labelled point, by a model fitted on other points."""
    return scores.label_scores(points(spark, tables_dir))


def point_stream_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The point file read as a stream, keeping at most 50 centers that stand for all points so far."""
    from ferrule.streaming import centers, jobs
    return centers.point_stream_centers(spark, *jobs.table_source(spark, tables_dir, "vector_text"), k=K_TRAVERSAL)
