"""Directed graphs and PageRank on flat edge rows.

The graph is two tables: ``edges(src, dst)`` (distinct) and
``vertices(node, out_degree)`` covering every edge endpoint. No per-node neighbor
list is built for the computation, so a hub is never one huge row; ``adjacency``
builds those lists for output only.

PageRank (rank flows from src to dst):

    r'(v) = sum over edges u->v of beta * r(u) / out_degree(u)
            + (1 - beta) / n + beta * D / n

where D is the previous round's rank held by nodes with no out-edges.

Edges may have a column ``graph``. Each graph then has its own nodes, degrees and sink
mass, and PageRank ranks all of them in the same rounds.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from ferrule.operators.edge_arrays import EDGES_PER_PARTITION, EDGES_PER_ROW, EdgeArrays, numbers, received
from ferrule.operators.hot_keys import bucketed_join
from ferrule.session import fixed_plans

# Out-edges of one source handled in one task, at most.
EDGES_PER_BUCKET = 1 << 20

# A block of nodes in a PageRank round: ranks, what is sent on, and scalars per graph.
RANKS = ("block bigint, value binary, sent binary, "
         "scalars array<struct<graph: int, d: double, t: double, node: bigint, rank: double, moved: double>>")
SCALARS = pa.list_(pa.struct([("graph", pa.int32()), ("d", pa.float64()), ("t", pa.float64()),
                              ("node", pa.int64()), ("rank", pa.float64()), ("moved", pa.float64())]))


def by_graph(df: DataFrame) -> list[str]:
    """The column that tells graphs apart, if there is one."""
    return ["graph"] if "graph" in df.columns else []


def distinct_edges(edges: DataFrame) -> DataFrame:
    """``(src, dst)``: repeated directed edges collapsed; self-loops kept."""
    return edges.select(*by_graph(edges), "src", "dst").distinct()


def graph_vertices(dedup: DataFrame) -> DataFrame:
    """``(node)``: every id at either end of an edge."""
    return dedup.select(F.explode(F.array("src", "dst")).alias("node")).distinct()


def out_degrees(dedup: DataFrame) -> DataFrame:
    return dedup.groupBy("src").agg(F.count("*").alias("out_degree")).withColumnRenamed("src", "node")


def in_degrees(dedup: DataFrame) -> DataFrame:
    return dedup.groupBy("dst").agg(F.count("*").alias("in_degree")).withColumnRenamed("dst", "node")


def vertex_degrees(dedup: DataFrame) -> DataFrame:
    """``(node, out_degree, in_degree)`` for every node, in one aggregation."""
    by = by_graph(dedup)
    ends = dedup.select(*by, F.explode(F.array(
        F.struct(F.col("src").alias("node"), F.lit(1).alias("o"), F.lit(0).alias("i")),
        F.struct(F.col("dst").alias("node"), F.lit(0).alias("o"), F.lit(1).alias("i")))).alias("e"))
    return (ends.groupBy(*by, F.col("e.node").alias("node"))
            .agg(F.sum("e.o").cast("long").alias("out_degree"),
                 F.sum("e.i").cast("long").alias("in_degree")))


def adjacency(dedup: DataFrame) -> DataFrame:
    """``(node, out_degree, neighbors)``; sinks get an empty list."""
    lists = (dedup.groupBy("src").agg(F.sort_array(F.collect_list("dst")).alias("neighbors"))
             .withColumnRenamed("src", "node"))
    return (graph_vertices(dedup).join(lists, "node", "left")
            .select("node", F.coalesce("neighbors", F.array().cast("array<bigint>")).alias("neighbors"))
            .select("node", F.size("neighbors").cast("long").alias("out_degree"), "neighbors"))


def graph_summary(raw_edges: DataFrame, dedup: DataFrame) -> DataFrame:
    """One row: nodes, distinct edges, sinks, distinct self-loops, raw edge rows."""
    deg = vertex_degrees(dedup).agg(F.count("*").alias("n_nodes"),
                                    F.count(F.when(F.col("out_degree") == 0, 1)).alias("n_sinks"))
    e = dedup.agg(F.count("*").alias("n_edges"),
                  F.count(F.when(F.col("src") == F.col("dst"), 1)).alias("n_self_loops"))
    r = raw_edges.agg(F.count("*").alias("n_raw_edges"))
    return (deg.crossJoin(e).crossJoin(r)
            .select("n_nodes", "n_edges", "n_sinks", "n_self_loops", "n_raw_edges"))


def dangling_nodes(dedup: DataFrame) -> DataFrame:
    """``(node, in_degree)`` of nodes with no out-edges."""
    return (vertex_degrees(dedup).filter(F.col("out_degree") == 0)
            .select("node", "in_degree"))


def source_only_nodes(dedup: DataFrame) -> DataFrame:
    """``(node, out_degree)`` of nodes that are never a destination."""
    return (vertex_degrees(dedup).filter(F.col("in_degree") == 0)
            .select("node", "out_degree"))


def _node_count(dedup: DataFrame) -> DataFrame:
    return graph_vertices(dedup).agg(F.count("*").alias("n"))


def rank_contributions(dedup: DataFrame, beta: float = 0.8,
                       edges_per_bucket: int = EDGES_PER_BUCKET) -> DataFrame:
    """``(node, contrib)``: one propagation step from uniform ranks ``1/n``."""
    deg = out_degrees(dedup).withColumnRenamed("node", "src")
    n = _node_count(dedup)
    share = F.lit(beta) * (F.lit(1.0) / F.col("n")) / F.col("out_degree")
    counts = deg.withColumnRenamed("out_degree", "_n")
    return (bucketed_join(dedup, deg, "src", "dst", edges_per_bucket, counts).crossJoin(F.broadcast(n))
            .groupBy(F.col("dst").alias("node")).agg(F.sum(share).alias("contrib")))


def dangling_mass(dedup: DataFrame, beta: float = 0.8) -> DataFrame:
    """One row ``(n_sinks, mass, share)`` under uniform ranks ``1/n``."""
    deg = vertex_degrees(dedup)
    agg = deg.agg(F.count("*").alias("n"),
                  F.count(F.when(F.col("out_degree") == 0, 1)).alias("n_sinks"))
    mass = F.col("n_sinks") * (F.lit(1.0) / F.col("n"))
    return agg.select("n_sinks",
                      F.when(F.col("n") > 0, mass).otherwise(F.lit(0.0)).alias("mass"),
                      F.when(F.col("n") > 0, F.lit(beta) * mass / F.col("n"))
                      .otherwise(F.lit(0.0)).alias("share"))


@dataclass
class RoundStats:
    """What each PageRank round reports back to the driver (a few scalars)."""

    round: int
    dangling: float
    total: float
    top_node: int | None
    top_rank: float | None
    graph: str | None = None
    change: float | None = None           # summed over nodes, if asked for


@dataclass
class PageRankResult:
    ranks: DataFrame                      # node, rank (after the last round)
    n: int
    stats: list[RoundStats] = field(default_factory=list)
    snapshots: dict[int, DataFrame] = field(default_factory=dict)


class PageRank:
    """Fixed-round PageRank over distinct edges.

    The edges are laid out once as arrays (``EdgeArrays``) and never moved again. In each
    round every block of nodes sends its ranks along its edges, summed by destination, so a
    hot destination costs one number per block; edges of a hot source lie in several rows
    of at most ``edges_per_bucket``.

    Each round is materialized once; its aggregate returns the dangling mass, the
    total and the top node. Lineage is cut with a reliable checkpoint every
    ``checkpoint_every`` rounds, so a lost executor recomputes at most that many
    rounds, and the plans of later rounds stay small.
    """

    def __init__(self, dedup: DataFrame, beta: float = 0.8, partitions: int | None = None,
                 edges_per_bucket: int = EDGES_PER_ROW, edges_per_partition: int = EDGES_PER_PARTITION,
                 checkpoint_every: int = 5,
                 storage: StorageLevel = StorageLevel.MEMORY_AND_DISK):
        self.spark = dedup.sparkSession
        self.beta = float(beta)
        self.checkpoint_every = checkpoint_every
        self.storage = storage
        self.by = by_graph(dedup)
        # Degrees and the edge layout both read the distinct edges; keep them
        # while the arrays are built.
        kept = dedup.persist(storage)
        if self.by:
            # As many rows as there are graphs. Their numbers take the place of their names.
            names = [r["graph"] for r in kept.select("graph").distinct().orderBy("graph").collect()]
            self.names = self.spark.createDataFrame(list(enumerate(names)), StructType(
                [StructField("number", IntegerType()), kept.schema["graph"]]))
            dedup = (kept.join(F.broadcast(self.names), "graph")
                     .select(F.col("number").alias("graph"), "src", "dst"))
        else:
            names, dedup = [None], kept
        degrees = vertex_degrees(dedup).persist(storage)
        # One row per graph.
        sizes = degrees.groupBy(*self.by).agg(
            F.count("*").alias("n_nodes"), F.sum("out_degree").alias("n_edges"),
            F.count(F.when(F.col("out_degree") == 0, 1)).alias("n_sinks")).collect()
        #: Nodes, edges and sinks of every graph.
        self.sizes = {names[r["graph"] if self.by else 0]: (r["n_nodes"], r["n_edges"] or 0, r["n_sinks"]) for r in sizes}
        self.graphs = names
        self.n = sum(n for n, _, _ in self.sizes.values())
        self.arrays = EdgeArrays(dedup, degrees, sum(e for _, e, _ in self.sizes.values()), partitions,
                                 edges_per_bucket, edges_per_partition, storage) if self.n else None
        degrees.unpersist()
        kept.unpersist()

    def _ranked(self, nodes: pa.Table, rank: np.ndarray, old: np.ndarray | None = None) -> pa.Table:
        """A block's row: its ranks, what its nodes send on, and its part of each graph's scalars."""
        graph, node, degree = (numbers(nodes[c][0], t) for c, t in (("graph", np.int32), ("node", np.int64), ("out_degree", np.int64)))
        # Nodes are sorted by graph and id, so the first of the highest has the smallest id.
        bounds = [*np.flatnonzero(np.diff(graph, prepend=-1)), len(graph)]
        scalars = []
        for a, b in zip(bounds, bounds[1:]):
            top = a + int(rank[a:b].argmax())
            scalars.append({"graph": int(graph[a]), "d": float(rank[a:b][degree[a:b] == 0].sum()), "t": float(rank[a:b].sum()),
                            "node": int(node[top]), "rank": float(rank[top]),
                            "moved": None if old is None else float(np.abs(rank[a:b] - old[a:b]).sum())})
        sent = self.beta * rank / np.maximum(degree, 1)
        return pa.table({"block": nodes["block"], "value": pa.array([rank.tobytes()], pa.binary()),
                         "sent": pa.array([sent.tobytes()], pa.binary()), "scalars": pa.array([scalars], SCALARS)})

    def _task_copy(self) -> PageRank:
        """What tasks need of this object: no session, no tables."""
        bare = object.__new__(PageRank)
        bare.beta = self.beta
        return bare

    def _round_frame(self, ranks: DataFrame, base: dict, changes: bool = False) -> DataFrame:
        """The next ranks from ``ranks``; ``base`` is what every node of a graph gets. With
        ``changes`` the scalars tell how far the ranks moved."""
        nodes, bare = self.arrays.nodes, self._task_copy()
        shares = np.array([base.get(g, 0.0) for g in self.graphs])
        if changes:
            nodes = nodes.join(ranks.select("block", F.col("value").alias("old")).hint("shuffle_hash"), "block")

        def update(messages: pa.Table, nodes: pa.Table) -> pa.Table:
            graph = numbers(nodes["graph"][0], np.int32)
            rank = received(messages, len(graph), np.add, 0.0) + shares[graph]
            return bare._ranked(nodes, rank, numbers(nodes["old"][0], np.float64) if changes else None)

        return (self.arrays.send(ranks, np.add, 0.0).groupBy("block").cogroup(nodes.groupBy("block"))
                .applyInArrow(update, RANKS))

    def _measure(self, ranks: DataFrame, rnd: int) -> list[RoundStats]:
        """The round's scalars, one row per graph."""
        rows = ranks.select(F.inline("scalars")).groupBy("graph").agg(
            F.sum("d").alias("d"), F.sum("t").alias("t"),
            F.max_by(F.struct("node", "rank"), F.struct("rank", -F.col("node"))).alias("top"),
            F.sum("moved").alias("change")).collect()
        return [RoundStats(rnd, r["d"], r["t"], r["top"]["node"], r["top"]["rank"], self.graphs[r["graph"]], r["change"]) for r in rows]

    def _start(self, ranks: DataFrame | None) -> DataFrame:
        """The rows of all blocks with uniform ranks, or with ``ranks(node, rank)``."""
        bare = self._task_copy()
        even = np.array([1.0 / self.sizes[g][0] for g in self.graphs])
        nodes = self.arrays.nodes
        if ranks is not None:
            nodes = nodes.join(self.arrays.pack(ranks.select(*self.by, "node", F.col("rank").alias("value"))), "block")

        def first(nodes: pa.Table) -> pa.Table:
            known = "value" in nodes.column_names
            return bare._ranked(nodes, numbers(nodes["value"][0], np.float64) if known else even[numbers(nodes["graph"][0], np.int32)])

        return nodes.groupBy("block").applyInArrow(first, RANKS)

    def _flat(self, ranks: DataFrame) -> DataFrame:
        """``(node, rank)``, after its graph if there are several."""
        rows = self.arrays.unpack(ranks, np.float64).withColumnRenamed("value", "rank")
        if self.by:
            rows = rows.withColumnRenamed("graph", "number").join(F.broadcast(self.names), "number")
        return rows.select(*self.by, "node", "rank")

    def run(self, rounds: int = 40, snapshot_rounds=(), start: DataFrame | None = None,
            start_round: int = 0, on_round=None, history=None, changes: bool = False) -> PageRankResult:
        """Run rounds ``start_round + 1 .. rounds`` from ``start`` (uniform when None).

        ``on_round(round, ranks, stats)`` sees each materialized round and the
        scalars of all rounds so far. ``history`` holds the scalars of the
        rounds before ``start_round`` when resuming. Rounds listed in
        ``snapshot_rounds`` stay available in the result. With ``changes`` the scalars tell
        how far the ranks moved in each round.
        """
        if self.n == 0:
            graph = [self.names.schema["graph"]] if self.by else []
            return PageRankResult(self.spark.createDataFrame([], StructType(
                [*graph, StructField("node", LongType()), StructField("rank", DoubleType())])), 0)
        with fixed_plans(self.spark, self.arrays.parts):
            return self._run(rounds, snapshot_rounds, start, start_round, on_round, history, changes)

    def _run(self, rounds, snapshot_rounds, start, start_round, on_round, history, changes) -> PageRankResult:
        prev = self._start(start).persist(self.storage)
        stats = self._measure(prev, start_round)
        history, snaps = list(history or []), {}
        for rnd in range(start_round + 1, rounds + 1):
            base = {s.graph: (1.0 - self.beta + self.beta * s.dangling) / self.sizes[s.graph][0] for s in stats}
            ranks = self._round_frame(prev, base, changes).persist(self.storage)
            stats = self._measure(ranks, rnd)
            history += stats
            if on_round is not None:
                on_round(rnd, self._flat(ranks), history)
            # Kept rounds outlive the loop's cached tables.
            if rnd % self.checkpoint_every == 0 or rnd in snapshot_rounds or rnd == rounds:
                cut = ranks.checkpoint(eager=True)
                ranks.unpersist()
                ranks = cut
            if rnd in snapshot_rounds:
                snaps[rnd] = self._flat(ranks)
            prev.unpersist()
            prev = ranks
        return PageRankResult(self._flat(prev), self.n, history, snaps)

    def release(self):
        if self.arrays:
            self.arrays.release()


def top_bottom(ranks: DataFrame, k: int = 5) -> DataFrame:
    """``(side, place, node, rank)``: the k highest ranks descending and the k
    lowest ascending, ties to the smaller node id; so for each graph if there are several."""
    by = by_graph(ranks)
    sides = []
    for side, order in (("top", F.desc("rank")), ("bottom", F.asc("rank"))):
        if by:
            # Spark cuts each task's rows to the first k per graph before they are moved.
            place = F.row_number().over(Window.partitionBy(*by).orderBy(order, "node"))
            first = ranks.withColumn("place", place).filter(F.col("place") <= k)
        else:
            # At most k rows remain for the window.
            place = F.row_number().over(Window.orderBy(order, "node"))
            first = ranks.orderBy(order, "node").limit(k).withColumn("place", place)
        sides.append(first.select(*by, F.lit(side).alias("side"), F.col("place").cast("int").alias("place"), "node", "rank"))
    return sides[0].unionByName(sides[1])
