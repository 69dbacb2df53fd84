"""Whole jobs and the side tables that they store."""

from pyspark.sql import functions as F
from ferrule.operators import graph as ranking
from ferrule.plans import clustering, graph, runs, search
from ferrule.plans.store import write_once
from tests.frames import assert_same_rows


def test_loaders_store_bad_lines_and_counts(spark, data_root, tmp_path):
    tables = f"{data_root}/odd"
    points = runs.load_point_file(spark, tables, str(tmp_path / "points"))
    edges = runs.load_edge_list(spark, tables, str(tmp_path / "edges"))
    summary = clustering.point_set_summary(spark, tables).first()
    counts = {r.status: r.n for r in spark.read.parquet(str(tmp_path / "points/line_counts")).collect()}
    assert points.count() == summary.n_points == counts["point"] and counts.get("blank", 0) == summary.n_blank
    for name, quarantine in (("points", clustering.point_file_quarantine), ("edges", graph.edge_list_quarantine)):
        stored = spark.read.parquet(str(tmp_path / name / "quarantine"))
        assert sorted(map(str, stored.collect())) == sorted(map(str, quarantine(spark, tables).collect()))
    assert spark.read.parquet(str(tmp_path / "edges/line_counts")).count() > 0 and edges.columns == ["line_no", "src", "dst"]


def _stored(spark, *path):
    return spark.read.parquet("/".join(map(str, path)))


def _same(got, want):
    assert_same_rows(got.select(want.columns).collect(), want.collect())


def test_page_folder_stores_documents_and_missing_pages(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.001"
    _same(runs.load_page_folder(spark, tables, str(tmp_path)), search.docs(spark, tables))
    missing = {r.page for r in search.page_visibility(spark, tables).filter("not has_file").collect()}
    assert {r[0] for r in _stored(spark, tmp_path, "missing_pages").collect()} == missing


def test_index_build_stores_postings_and_lengths_and_resumes(spark, data_root, tmp_path):
    tables, out = f"{data_root}/sf0.001", str(tmp_path)
    want = search.flat_postings(spark, tables)
    _same(runs.page_index_build(spark, tables, out), want)
    _same(_stored(spark, out, "page_stats"), search.document_lengths(spark, tables))
    (tmp_path / "page_stats/_SUCCESS").rename(tmp_path / "not-committed")     # as if stopped while writing
    kept = sorted(p.name for p in (tmp_path / "postings").iterdir())
    _same(runs.page_index_build(spark, tables, out), want)
    assert sorted(p.name for p in (tmp_path / "postings").iterdir()) == kept
    _same(_stored(spark, out, "page_stats"), search.document_lengths(spark, tables))


def test_search_run_stores_answers_and_the_index_of_added_pages(spark, data_root, tmp_path):
    tables, out = f"{data_root}/sf0.001", str(tmp_path)
    answers = runs.search_engine_run(spark, tables, out).collect()
    assert_same_rows(answers, search.replay_actions(spark, tables).collect())
    assert [r.seq for r in answers] == sorted(r.seq for r in answers)
    added = search.page_visibility(spark, tables).filter("has_file").selectExpr("page as doc_id")
    _same(_stored(spark, out, "final_postings"), search.flat_postings(spark, tables).join(added, "doc_id", "left_semi"))
    _same(_stored(spark, out, "final_page_stats"), search.document_lengths(spark, tables).join(added, "doc_id", "left_semi"))
    _same(_stored(spark, out, "commands"), search.load_action_log(spark, tables))
    assert runs.search_engine_run(spark, tables, out).collect() == answers    # a rerun reads what is stored


def test_clustering_run_stores_centers_and_results(spark, data_root, tmp_path):
    tables, out = f"{data_root}/sf0.001", str(tmp_path)
    results = runs.clustering_run(spark, tables, out)
    _same(results, clustering.compare_seedings(spark, tables))
    points = {r.point_id for r in _stored(spark, out, "points").select("point_id").collect()}
    centers = _stored(spark, out, "centers").collect()
    assert centers and {r.point_id for r in centers} <= points
    assert len({(r.run_id, r.method, r.center_rank) for r in centers}) == len(centers)
    _same(runs.clustering_run(spark, tables, out), results)


def test_kmeans_run_stores_assignment_and_objectives(spark, data_root, tmp_path):
    tables, out = f"{data_root}/sf0.001", str(tmp_path)
    clusters = runs.kmeans_run(spark, tables, out).collect()
    sizes = {r.center_rank: r.n_points for r in clusters}
    stored = _stored(spark, out, "assignment").groupBy("center_rank").count().collect()
    assert {r.center_rank: r["count"] for r in stored} == {k: n for k, n in sizes.items() if n} and len(clusters) == 10
    assert sum(sizes.values()) == _stored(spark, out, "points").count()
    seeds = clustering.kmeans_objective(spark, tables).first().objective
    objectives = [r.objective for r in _stored(spark, out, "objectives").orderBy("round").collect()]
    assert abs(objectives[0] / seeds - 1) < 1e-9 and clusters[0].objective == objectives[-1] <= objectives[0]


def test_rows_written_in_ranges_are_computed_once(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    def message(seq):
        computed.add(1)
        return f"answer {seq}"
    keys = spark.range(300).selectExpr("(id * 77) % 300 AS seq")
    rows = keys.select("seq", F.udf(message)("seq").alias("message"))
    stored = write_once(rows, str(tmp_path / "out"), range_by=["seq"], sort_by=["seq"], partitions=4, keys=keys)
    assert computed.value == 300
    assert sorted(map(tuple, stored.collect())) == [(i, f"answer {i}") for i in range(300)]
    files = [[r.seq for r in spark.read.parquet(str(f)).collect()] for f in sorted((tmp_path / "out").glob("*.parquet"))]
    assert len(files) == 4 and sum(files, []) == list(range(300))


def test_ranking_counts_its_graph_once(spark, tmp_path, monkeypatch):
    lines = ["1 2", "1 2", "2 2", "2 3", "# note", "4 x"]
    spark.createDataFrame(list(enumerate(lines)), "line_no bigint, line string").write.parquet(f"{tmp_path}/edge_text.parquet")
    counted, degrees = [], ranking.vertex_degrees
    monkeypatch.setattr(ranking, "vertex_degrees", lambda edges: counted.append(1) or degrees(edges))
    runs.pagerank_run(spark, str(tmp_path), f"{tmp_path}/out", rounds=1)
    assert len(counted) == 1
    assert spark.read.parquet(f"{tmp_path}/out/summary").first().asDict() == {
        "n_nodes": 3, "n_edges": 3, "n_sinks": 1, "n_self_loops": 1, "n_raw_edges": 4}
