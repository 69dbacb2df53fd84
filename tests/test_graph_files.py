"""Several edge files ranked in the same rounds."""

import math
import random

import pytest

from ferrule.operators import graph as g
from ferrule.plans import runs
from ferrule.sources.edges import parse_edges


def _lines(seed, n, nodes):
    """Made-up edge lines with a hub, sinks, repeats, comments and bad ids."""
    rng = random.Random(seed)
    lines = [f"{rng.choice([1, rng.randrange(nodes)])}\t{rng.randrange(2 * nodes)}" for _ in range(n)]
    return lines + lines[:5] + ["# note", "", "7", "x 1", "3 3", "1 7.5"]


@pytest.fixture
def files(tmp_path):
    files = {"a.txt": _lines(1, 300, 40), "b.txt": _lines(2, 60, 9), "c d": ["5 5"], "e": ["6 7"], "none": ["# no edges"]}
    folder = tmp_path / "edges"
    folder.mkdir()
    for name, lines in files.items():
        (folder / name).write_text("\n".join(lines) + "\n")
    return files


def test_each_file_is_a_graph_of_its_own(spark, files, tmp_path):
    out = str(tmp_path / "out")
    got = {}
    for r in runs.pagerank_files_run(spark, str(tmp_path / "edges"), out).collect():
        got.setdefault(r.graph, {})[r.node] = r.rank
    tables = {name: spark.read.parquet(f"{out}/{name}").collect() for name in ("summary", "trace", "top_bottom", "quarantine")}
    assert got.keys() == files.keys() - {"none"}
    for name, ranks in got.items():
        lines = spark.createDataFrame(list(enumerate(files[name], 1)), "line_no bigint, line string")
        edges = g.distinct_edges(parse_edges(lines).edges)
        alone = g.PageRank(edges, 0.8).run(40)
        want = {r.node: r.rank for r in alone.ranks.collect()}
        assert ranks.keys() == want.keys() and all(math.isclose(ranks[n], want[n], rel_tol=1e-9) for n in want)
        assert math.isclose(sum(ranks.values()), 1)
        summary = next(r for r in tables["summary"] if r.graph == name)
        assert (summary.n_nodes, summary.n_edges) == (len(want), edges.count())
        trace = {r.round: (r.top_node, round(r.top_rank, 12)) for r in tables["trace"] if r.graph == name}
        assert trace == {s.round: (s.top_node, round(s.top_rank, 12)) for s in alone.stats if s.round in (1, 5, 10, 20, 40)}
        ends = [(r.side, r.place, r.node) for r in tables["top_bottom"] if r.graph == name]
        assert sorted(ends) == sorted((r.side, r.place, r.node) for r in g.top_bottom(alone.ranks).collect())
    assert sorted((r.graph, r.line) for r in tables["quarantine"]) == [(f, x) for f in ("a.txt", "b.txt") for x in ("1 7.5", "x 1")]


def test_graphs_with_split_hubs(spark, files, tmp_path):
    edges = spark.createDataFrame([(name, a, b) for name, n in (("x", 30), ("y", 4)) for a, b in
                                   [(1, i) for i in range(n)] + [(i, 1) for i in range(n)]], "graph string, src bigint, dst bigint")
    edges = g.distinct_edges(edges)
    whole, split = ({(r.graph, r.node): r.rank for r in g.PageRank(edges, edges_per_bucket=b).run(9).ranks.collect()} for b in (99, 3))
    assert whole.keys() == split.keys() and all(math.isclose(whole[k], split[k], rel_tol=1e-9) for k in whole)
