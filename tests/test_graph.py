"""Edge parsing, graph tables and PageRank on a hand-made graph."""

import math

import pytest
from pyspark.sql import functions as F

from ferrule.operators import graph as g
from ferrule.plans import graph as gp
from ferrule.plans import runs
from ferrule.sources.edges import classify_edge_lines, parse_edges

# Made-up edge list for the test: a comment, a repeated edge, an extra field, a
# blank line, a self-loop, a one-field line, and node 4 without in-edges.
LINES = ["# comment", "1 2", "1 2", "1 3 99", "", "2 2", "2 3", "7", "4 1"]

# Expected ranks with beta 0.8: 4 nodes, node 3 is a sink.
ROUND_1 = {1: 0.3, 2: 0.3, 3: 0.3, 4: 0.1}
ROUND_2 = {1: 0.19, 2: 0.35, 3: 0.35, 4: 0.11}
ROUND_40 = {1: 0.2109375, 2: 0.3359375, 3: 0.3359375, 4: 0.1171875}


@pytest.fixture(scope="module")
def edges(spark):
    lines = spark.createDataFrame(list(enumerate(LINES, start=1)), "line_no long, line string")
    return g.distinct_edges(parse_edges(lines).edges).cache()


def test_edge_line_classes(spark):
    rows = [(1, "12x 5"), (2, "-5 3"), (3, "+7 8"), (4, "7.0 3"), (5, "99999999999999999999 1"),
            (6, "#c 1"), (7, "  \t "), (8, "5"), (9, "1\t2\r"), (10, " 9   10  extra more ")]
    df = spark.createDataFrame(rows, "line_no long, line string")
    got = {r.line_no: (r.status, r.src, r.dst) for r in classify_edge_lines(df).collect()}
    assert got[1][0] == "bad" and got[4][0] == "bad" and got[5][0] == "bad"
    assert got[2] == ("edge", -5, 3) and got[3] == ("edge", 7, 8)
    assert got[6][0] == "comment" and got[7][0] == "blank" and got[8][0] == "short"
    assert got[9] == ("edge", 1, 2) and got[10] == ("edge", 9, 10)


def test_graph_tables(edges):
    assert sorted(map(tuple, edges.collect())) == [(1, 2), (1, 3), (2, 2), (2, 3), (4, 1)]
    adj = {r.node: (r.out_degree, r.neighbors) for r in g.adjacency(edges).collect()}
    assert adj == {1: (2, [2, 3]), 2: (2, [2, 3]), 3: (0, []), 4: (1, [1])}
    assert [tuple(r) for r in g.dangling_nodes(edges).collect()] == [(3, 2)]
    assert [tuple(r) for r in g.source_only_nodes(edges).collect()] == [(4, 1)]
    mass = g.dangling_mass(edges).first()
    assert mass.n_sinks == 1 and math.isclose(mass.mass, 0.25) and math.isclose(mass.share, 0.05)


def _ranks(df):
    return {r.node: r.rank for r in df.collect()}


@pytest.mark.parametrize("bucket", [1 << 20, 1])
def test_pagerank_rounds(edges, bucket):
    pr = g.PageRank(edges, 0.8, edges_per_bucket=bucket, checkpoint_every=3)
    res = pr.run(40, snapshot_rounds=(1, 2, 40))
    for rnd, want in ((1, ROUND_1), (2, ROUND_2), (40, ROUND_40)):
        got = _ranks(res.snapshots[rnd])
        assert got.keys() == want.keys()
        for k in want:
            assert math.isclose(got[k], want[k], rel_tol=1e-9), (rnd, k)
    assert res.stats[-1].top_node == 2
    assert all(abs(s.total - 1.0) < 1e-12 for s in res.stats)
    pr.release()


def test_changes_of_each_round(edges):
    pr = g.PageRank(edges, 0.8)
    stats = pr.run(2, changes=True).stats
    pr.release()
    start = dict.fromkeys(ROUND_1, 0.25)
    for s, before, after in zip(stats, (start, ROUND_1), (ROUND_1, ROUND_2), strict=True):
        assert math.isclose(s.change, sum(abs(after[n] - before[n]) for n in after), rel_tol=1e-9)


def test_top_bottom_ties_to_smaller_node(spark):
    ranks = spark.createDataFrame([(5, 0.1), (3, 0.3), (2, 0.3), (9, 0.1), (1, 0.2)], "node long, rank double")
    got = [(r.side, r.place, r.node) for r in g.top_bottom(ranks, 2).orderBy("side", "place").collect()]
    assert got == [("bottom", 1, 5), ("bottom", 2, 9), ("top", 1, 2), ("top", 2, 3)]


def test_salted_edges_give_the_same_ranks(spark, data_root):
    dedup = gp.dedup_edges(spark, f"{data_root}/sf0.01").cache()
    plain = _ranks(g.PageRank(dedup, 0.8).run(5).ranks)
    salted = _ranks(g.PageRank(dedup, 0.8, edges_per_bucket=3).run(5).ranks)
    assert plain.keys() == salted.keys()
    assert all(math.isclose(plain[k], salted[k], rel_tol=1e-9, abs_tol=1e-15) for k in plain)


def test_pagerank_run_resumes_after_a_stop(spark, data_root, tmp_path, monkeypatch):
    tables = f"{data_root}/sf0.001"
    full = _ranks(runs.pagerank_run(spark, tables, str(tmp_path / "straight")))
    calls = {"n": 0}
    original = g.PageRank._measure

    def stop_at_round_12(self, ranks, rnd):
        if rnd == 12 and calls["n"] == 0:
            calls["n"] += 1
            raise RuntimeError("stopped for the test")
        return original(self, ranks, rnd)

    monkeypatch.setattr(g.PageRank, "_measure", stop_at_round_12)
    out = str(tmp_path / "resumed")
    with pytest.raises(RuntimeError):
        runs.pagerank_run(spark, tables, out)
    resumed = _ranks(runs.pagerank_run(spark, tables, out))
    assert resumed.keys() == full.keys()
    assert all(math.isclose(full[k], resumed[k], rel_tol=1e-9) for k in full)
    trace = spark.read.parquet(out + "/trace").orderBy("round").collect()
    assert [r.round for r in trace] == [1, 5, 10, 20, 40]
    assert abs(sum(resumed.values()) - 1.0) < 1e-9


def test_changes_need_no_further_job(edges, monkeypatch):
    jobs = []
    collect = type(edges).collect
    monkeypatch.setattr(type(edges), "collect", lambda df: jobs.append(1) or collect(df))
    pr = g.PageRank(edges, 0.8)
    counts = []
    for changes in (False, True):
        jobs.clear()
        pr.run(3, changes=changes)
        counts.append(len(jobs))
    pr.release()
    assert counts[0] == counts[1]
