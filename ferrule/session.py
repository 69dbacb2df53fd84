"""Session helpers: checkpoint folder and partition counts."""

from __future__ import annotations

import tempfile
import threading
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder used to cut lineage of iterative jobs.

    The cluster names a shared folder in ``spark.checkpoint.dir``; it is applied
    to the SparkContext when the context has none yet. Only a local-mode session
    without that setting gets a fresh private folder, since there every task runs
    on this machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ferrule-ckpt-"))
        return sc.getCheckpointDir()
    raise ValueError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's written tables under the checkpoint folder."""
    import uuid
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


_plans_lock = threading.Lock()
_plans_users: dict[int, list] = {}    # id(session) -> [users, settings to restore]


@contextmanager
def fixed_plans(spark, partitions: int):
    """Plan each round statically, with ``partitions`` shuffle partitions.

    Iterative jobs run one small job per round over cached tables and lay out
    their own partitioning (for PageRank: edges, vertices and ranks hashed the
    same way, so joins between them move nothing). Adaptive re-planning would
    only undo that, and re-planning the nested cached plans of every round costs
    more than the round itself on small data.

    The settings belong to the session, which driver threads share: iterative
    jobs running side by side (or nested) count themselves in, and the settings
    from before the first of them are restored when the last one leaves.
    """
    keys = {"spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": str(partitions)}
    sid = id(spark)
    with _plans_lock:
        users = _plans_users.get(sid)
        if users is None:
            users = _plans_users[sid] = [0, {k: spark.conf.get(k) for k in keys}]
        users[0] += 1
        for k, v in keys.items():
            spark.conf.set(k, v)
    try:
        yield
    finally:
        with _plans_lock:
            users[0] -= 1
            if users[0] == 0:
                del _plans_users[sid]
                for k, v in users[1].items():
                    spark.conf.set(k, v)
