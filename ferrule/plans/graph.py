"""Link-ranking jobs over a folder holding ``edge_text`` (``line_no``, ``line``)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.operators import graph as g
from ferrule.operators import link_structure as ls
from ferrule.operators.text_index import spread
from ferrule.plans.tables import table
from ferrule.sources.edges import parse_edges

BETA = 0.8
ROUNDS = 40
TRACE_ROUNDS = (1, 5, 10, 20, 40)


def edge_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(table(spark, tables_dir, "edge_text"))


def raw_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_edges(edge_lines(spark, tables_dir)).edges


def dedup_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.distinct_edges(raw_edges(spark, tables_dir))


def distinct_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct directed (src, dst) pairs, self-loops kept."""
    return dedup_edges(spark, tables_dir)


def graph_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every node at either end of an edge."""
    return g.graph_vertices(dedup_edges(spark, tables_dir))


def adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted out-neighbors and out-degree of every node."""
    return g.adjacency(dedup_edges(spark, tables_dir))


def graph_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Node, edge, sink, self-loop and raw edge counts."""
    raw = raw_edges(spark, tables_dir)
    return g.graph_summary(raw, g.distinct_edges(raw))


def dangling_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes without out-edges, with their in-degree."""
    return g.dangling_nodes(dedup_edges(spark, tables_dir))


def source_only_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes that are never a destination, with their out-degree."""
    return g.source_only_nodes(dedup_edges(spark, tables_dir))


def rank_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One propagation step from uniform ranks, summed by destination."""
    return g.rank_contributions(dedup_edges(spark, tables_dir), BETA)


def dangling_mass(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sink-held rank under uniform ranks and its per-node share."""
    return g.dangling_mass(dedup_edges(spark, tables_dir), BETA)


def _run(spark, tables_dir, snapshot_rounds=()):
    """Run PageRank and release its cached edge and vertex tables; the final
    round and kept rounds are checkpointed, so results do not depend on them."""
    pr = g.PageRank(dedup_edges(spark, tables_dir), BETA)
    res = pr.run(ROUNDS, snapshot_rounds=snapshot_rounds)
    pr.release()
    return pr, res


def pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks after 40 rounds with beta 0.8 and sink mass spread evenly."""
    _, res = _run(spark, tables_dir)
    return res.ranks


def pagerank_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full rank vector after rounds 1, 5, 10, 20 and 40."""
    _, res = _run(spark, tables_dir, TRACE_ROUNDS)
    if not res.snapshots:
        return spark.createDataFrame([], "round int, node bigint, rank double")
    parts = [res.snapshots[r].select(F.lit(r).alias("round"), "node", "rank")
             for r in TRACE_ROUNDS]
    return reduce(DataFrame.unionByName, parts)


def trace_frame(spark: SparkSession, res: g.PageRankResult, rounds=TRACE_ROUNDS) -> DataFrame:
    rows = [(s.round, s.top_node, s.top_rank, s.total) for s in res.stats if s.round in rounds]
    return spark.createDataFrame(rows, "round int, top_node bigint, top_rank double, total_rank double")


def pagerank_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top node, its rank and the total rank at rounds 1, 5, 10, 20 and 40."""
    _, res = _run(spark, tables_dir)
    return trace_frame(spark, res)


def top_bottom_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest and five lowest ranked nodes after 40 rounds."""
    _, res = _run(spark, tables_dir)
    return g.top_bottom(res.ranks, 5)


def pagerank_convergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the rank vector moved in each of the 40 rounds, summed over all nodes."""
    pr = g.PageRank(dedup_edges(spark, tables_dir), BETA)
    res = pr.run(ROUNDS, changes=True)
    pr.release()
    return spark.createDataFrame([(s.round, round(s.change, 12)) for s in res.stats], "round int, l1_change double")


def link_structure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of nodes that all reach each other, and each node's place around the largest one."""
    return ls.link_structure(dedup_edges(spark, tables_dir))


def edge_stream_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The edge lines read as a stream, keeping the set of distinct edges."""
    from ferrule.streaming import jobs
    return jobs.edge_stream_dedup(spark, *jobs.table_source(spark, tables_dir, "edge_text"))


def edge_list_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge lines whose first two fields are not 64-bit integers."""
    return parse_edges(edge_lines(spark, tables_dir)).quarantine
