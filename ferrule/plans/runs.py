"""Whole jobs that write their results and can be rerun after a stop.

Every stage writes a table under the job's output folder; a rerun skips stages
whose table is committed and redoes the rest, so no answer is lost or written
twice. Without an explicit folder, a fresh one is made under the session's
checkpoint folder (``spark.checkpoint.dir``), which a cluster shares between
machines.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.operators import clustering as cl
from ferrule.operators import graph as g
from ferrule.operators import replay as rp
from ferrule.operators import text_index as ti
from ferrule.plans import clustering as cp
from ferrule.plans import graph as gp
from ferrule.plans import search as sp
from ferrule.plans.index_store import IndexStore
from ferrule.plans.store import LONG_TEXTS, children, committed, write_once
from ferrule.plans.tables import table
from ferrule.session import work_dir
from ferrule.sources.actions import parse_actions
from ferrule.sources.edges import classify_edge_lines, edge_line_counts
from ferrule.sources.lines import read_numbered_files
from ferrule.sources.pages import missing_pages
from ferrule.sources.points import classify_point_lines, parse_points


def _out(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return (out_dir or work_dir(spark, name)).rstrip("/")


# ------------------------------------------------------------------ search

def load_page_folder(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the pages as a documents table, and a report of page names the
    command log adds that have no file. Returns the documents table."""
    out = _out(spark, "load_page_folder", out_dir)
    docs = sp.docs(spark, tables_dir)
    stored = write_once(docs, f"{out}/documents", range_by=["doc_id"], sort_by=["doc_id"])
    write_once(missing_pages(sp.actions(spark, tables_dir), stored), f"{out}/missing_pages")
    return stored


def page_index_build(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the flat postings, clustered by term, and per-page statistics.

    Postings are range-partitioned and sorted by ``(term, doc_id)``, so a lookup
    of a few terms reads only the row groups whose term range covers them.
    """
    out = _out(spark, "page_index_build", out_dir)
    docs = sp.docs(spark, tables_dir)
    post = ti.page_index(ti.term_occurrences(docs)).select("term", "doc_id", "positions")
    stored = write_once(post, f"{out}/postings", range_by=["term"], sort_by=["term", "doc_id"])
    write_once(ti.document_lengths(docs), f"{out}/page_stats", range_by=["doc_id"])
    return stored


def search_engine_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay the whole command log: write parsed commands, the answers ordered
    by seq, and the final index and statistics of the pages the log added."""
    out = _out(spark, "search_engine_run", out_dir)
    acts = write_once(sp.actions(spark, tables_dir), f"{out}/commands",
                      range_by=["seq"], sort_by=["seq"])
    docs = sp.docs(spark, tables_dir)
    post = write_once(ti.page_index(ti.term_occurrences(docs)).select("term", "doc_id", "positions"),
                      f"{out}/all_postings", range_by=["term"], sort_by=["term", "doc_id"])
    doc_ids = sp.doc_ids(spark, tables_dir)
    answers = write_once(rp.replay_actions(acts, post, doc_ids), f"{out}/answers",
                         range_by=["seq"], sort_by=["seq"], keys=acts, options=LONG_TEXTS)
    added = (rp.page_visibility(acts, doc_ids).filter(F.col("has_file"))
             .select(F.col("page").alias("doc_id")))
    write_once(post.join(added, "doc_id", "left_semi"), f"{out}/final_postings",
               range_by=["term"], sort_by=["term", "doc_id"])
    write_once(ti.document_lengths(docs.join(added, "doc_id", "left_semi")), f"{out}/final_page_stats")
    return answers.orderBy("seq")


def search_sessions_run(spark: SparkSession, commands_path: str, docs: DataFrame, out_dir: str | None = None,
                        name: str = r"([^/]+)$") -> DataFrame:
    """Answer every plain text command file under ``commands_path`` as a session of its own.

    Returns ``(session, line_no, message)`` and stores it as ``answers``, each session in
    line order. A session is named by what ``name`` finds in its file's path. The pages that
    sessions can add are ``docs(doc_id, text)``.
    """
    out = _out(spark, "search_sessions", out_dir)
    lines = read_numbered_files(spark, commands_path, name).withColumnRenamed("file", "session")
    commands = write_once(parse_actions(lines, "line_no", keep=("session",)), f"{out}/commands")
    postings = write_once(ti.postings(ti.term_occurrences(docs)), f"{out}/postings",
                          range_by=["term"], sort_by=["term", "doc_id"])
    answers = rp.replay_actions(commands, postings, docs.select("doc_id")).withColumnRenamed("seq", "line_no")
    order = ["session", "line_no"]
    return write_once(answers, f"{out}/answers", range_by=order, sort_by=order,
                      keys=commands.withColumnRenamed("seq", "line_no"), options=LONG_TEXTS)


def page_index_append(spark: SparkSession, stored_docs: DataFrame, batches: list[DataFrame],
                      out_dir: str | None = None) -> DataFrame:
    """Build an index from ``stored_docs`` and add each batch to it as a segment; returns
    the flat postings ``(term, doc_id, positions)`` of all pages as last sent."""
    store = IndexStore(spark, _out(spark, "page_index", out_dir))
    for i, batch in enumerate([stored_docs, *batches]):
        store.upsert(batch, i)
    return store.postings()


# ------------------------------------------------------------------ graph

def pagerank_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                 rounds: int = 40, beta: float = 0.8, save_every: int = 5,
                 trace_rounds=(1, 5, 10, 20, 40)) -> DataFrame:
    """Parse, build the graph, rank, and write ranks and reports.

    Writes ``quarantine`` (bad edge lines), ``line_counts``, ``summary``,
    ``state/r<round>`` every ``save_every`` rounds (ranks plus the scalars of all
    rounds so far), ``trace``, ``top_bottom`` and ``ranks``. A rerun resumes from
    the last saved round.
    """
    out = _out(spark, "pagerank_run", out_dir)
    if committed(spark, f"{out}/ranks"):
        return spark.read.parquet(f"{out}/ranks")
    raw = load_edge_list(spark, tables_dir, out)
    dedup = g.distinct_edges(raw)
    pr = g.PageRank(dedup, beta)
    # The layout has counted nodes, edges and sinks already.
    counted = [F.lit(n).cast("long").alias(c) for c, n in zip(("n_nodes", "n_edges", "n_sinks"), pr.sizes[None])]
    loops = raw.filter("src = dst").agg(F.countDistinct("src").alias("n_self_loops"))
    write_once(loops.crossJoin(raw.agg(F.count("*").alias("n_raw_edges"))).select(*counted, "n_self_loops", "n_raw_edges"),
               f"{out}/summary")

    saved = [int(n[1:]) for n in children(spark, f"{out}/state")
             if n.startswith("r") and n[1:].isdigit() and committed(spark, f"{out}/state/{n}/ranks")]
    start, start_round, history = None, 0, []
    if saved:
        start_round = max(saved)
        base = f"{out}/state/r{start_round:04d}"
        start = spark.read.parquet(f"{base}/ranks")
        history = [g.RoundStats(r["round"], r["dangling"], r["total"], r["top_node"], r["top_rank"])
                   for r in spark.read.parquet(f"{base}/stats").orderBy("round").collect()]
    stats_schema = "round int, dangling double, total double, top_node bigint, top_rank double"

    def save(rnd: int, ranks: DataFrame, stats: list):
        if rnd % save_every and rnd != rounds:
            return
        base = f"{out}/state/r{rnd:04d}"
        spark.createDataFrame([(s.round, s.dangling, s.total, s.top_node, s.top_rank) for s in stats],
                              stats_schema).coalesce(1).write.mode("overwrite").parquet(f"{base}/stats")
        ranks.write.mode("overwrite").parquet(f"{base}/ranks")

    res = pr.run(rounds, start=start, start_round=start_round, on_round=save, history=history)
    trace = [(s.round, s.top_node, s.top_rank, s.total) for s in res.stats if s.round in trace_rounds]
    write_once(spark.createDataFrame(trace, "round int, top_node bigint, top_rank double, total_rank double"),
               f"{out}/trace")
    write_once(g.top_bottom(res.ranks, 5), f"{out}/top_bottom")
    ranks = write_once(res.ranks, f"{out}/ranks")
    pr.release()
    return ranks


def load_edge_list(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the parsed ``edges (line_no, src, dst)``, repeats and self-loops kept, the
    ``quarantine`` of lines with bad ids, and ``line_counts`` by status; return the edges."""
    out = _out(spark, "load_edge_list", out_dir)
    return _store_edges(gp.edge_lines(spark, tables_dir), out)


def _store_edges(lines: DataFrame, out: str) -> DataFrame:
    """Parse ``lines`` once for the edges, the quarantine and the counts."""
    keep = tuple(g.by_graph(lines))
    tagged = classify_edge_lines(lines, keep=keep).persist()
    edges = write_once(tagged.filter("status = 'edge'").select(*keep, "line_no", "src", "dst"), f"{out}/edges")
    write_once(tagged.filter("status = 'bad'").select(*keep, "line_no", "line"), f"{out}/quarantine")
    write_once(edge_line_counts(tagged), f"{out}/line_counts")
    tagged.unpersist()
    return edges


def pagerank_files_run(spark: SparkSession, edges_path: str, out_dir: str | None = None, rounds: int = 40,
                       beta: float = 0.8, trace_rounds=(1, 5, 10, 20, 40), name: str = r"([^/]+)$") -> DataFrame:
    """Rank the nodes of every plain text edge file under ``edges_path``, each a graph of its own.

    Returns and stores ``ranks (graph, node, rank)``; a graph is named by what ``name`` finds
    in its file's path. Also writes ``quarantine`` (bad lines with graph and text),
    ``summary`` (nodes, distinct edges and sinks), ``trace`` (top node and total rank at
    ``trace_rounds``) and ``top_bottom`` (the five highest and lowest nodes), each per graph.
    All graphs go through the same rounds, so many small files cost no more jobs than one.
    """
    out = _out(spark, "pagerank_files", out_dir)
    if committed(spark, f"{out}/ranks"):
        return spark.read.parquet(f"{out}/ranks")
    lines = read_numbered_files(spark, edges_path, name).withColumnRenamed("file", "graph")
    pr = g.PageRank(g.distinct_edges(_store_edges(lines, out)), beta)
    write_once(spark.createDataFrame([(graph, *size) for graph, size in pr.sizes.items()],
                                     "graph string, n_nodes bigint, n_edges bigint, n_sinks bigint"), f"{out}/summary")
    res = pr.run(rounds)
    trace = [(s.graph, s.round, s.top_node, s.top_rank, s.total) for s in res.stats if s.round in trace_rounds]
    write_once(spark.createDataFrame(trace, "graph string, round int, top_node bigint, top_rank double, total_rank double"),
               f"{out}/trace")
    write_once(g.top_bottom(res.ranks, 5), f"{out}/top_bottom")
    ranks = write_once(res.ranks, f"{out}/ranks")
    pr.release()
    return ranks


# ------------------------------------------------------------------ clustering

def load_point_file(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the valid ``points``, the ``quarantine`` of bad lines with a reason, and
    ``line_counts`` by status, blank lines included; return the points."""
    out = _out(spark, "load_point_file", out_dir)
    parsed = parse_points(ti.spread(table(spark, tables_dir, "vector_text")))
    tagged = parsed.classified.persist()                  # parsed once for all three tables
    points = write_once(parsed.points, f"{out}/points")
    write_once(parsed.quarantine, f"{out}/quarantine")
    write_once(tagged.groupBy("status").agg(F.count("*").alias("n")), f"{out}/line_counts")
    tagged.unpersist()
    return points


def clustering_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score direct and coreset seeding for every run of ``seeding_run``.

    Writes ``quarantine`` (bad point lines with a reason), ``line_counts``,
    ``centers`` (run_id, method, center_rank, point_id) and ``results``.
    """
    out = _out(spark, "clustering_run", out_dir)
    if committed(spark, f"{out}/results"):
        return spark.read.parquet(f"{out}/results")
    pts = load_point_file(spark, tables_dir, out).persist()
    runs = table(spark, tables_dir, "seeding_run").orderBy("run_id").collect()
    centers = []
    rows = cp.compare_runs(pts, runs, centers_out=centers)
    write_once(spark.createDataFrame(centers, "run_id bigint, method string, center_rank int, point_id bigint"),
               f"{out}/centers")
    results = write_once(spark.createDataFrame(rows, cp.RESULT_SCHEMA), f"{out}/results")
    pts.unpersist()
    return results


def kmeans_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None, rounds: int = 20) -> DataFrame:
    """Refine the k-means++ seeds for up to ``rounds`` rounds.

    Returns and stores ``clusters (center_rank, n_points, center, objective)``. Also writes
    ``assignment`` (each point's final cluster and distance) and ``objectives`` (the mean
    distance under the seeds, round 0, and after every round).
    """
    out = _out(spark, "kmeans_run", out_dir)
    if committed(spark, f"{out}/clusters"):
        return spark.read.parquet(f"{out}/clusters")
    pts = load_point_file(spark, tables_dir, out)
    with cp.kept(pts):
        result = cl.refine(pts, cl.kmeans_pp(pts, cp.K_SEEDS, cp.SEED).centers, rounds)
        if result.centers:
            write_once(cl.point_assignment(pts, result.centers), f"{out}/assignment")
    write_once(spark.createDataFrame(list(enumerate(result.objective)), "round int, objective double"), f"{out}/objectives")
    rows = [(c.rank, n, c.features, result.objective[-1]) for c, n in zip(result.centers, result.sizes)]
    return write_once(spark.createDataFrame(rows, "center_rank int, n_points bigint, center array<double>, objective double"),
                      f"{out}/clusters")


def clustering_files_run(spark: SparkSession, points_path: str, out_dir: str | None = None, k: int = cp.K_SEEDS,
                         k1: int = cp.K_TRAVERSAL, seed: int = cp.SEED, name: str = r"([^/]+)$") -> DataFrame:
    """Compare direct with coreset seeding on every plain text point file under ``points_path``.

    Returns and stores ``results (file, n_points, obj_direct, obj_coreset)``; a file is named
    by what ``name`` finds in its path. Also writes ``points``, a folder per file, and
    ``quarantine`` (bad lines with file, text and reason). Every file is a data set of its
    own; the experiments of several files run side by side.
    """
    out = _out(spark, "clustering_files", out_dir)
    if committed(spark, f"{out}/results"):
        return spark.read.parquet(f"{out}/results")
    tagged = classify_point_lines(read_numbered_files(spark, points_path, name), keep=("file",)).persist()
    write_once(tagged.filter("status = 'bad'").select("file", "line_no", "line", "reason"), f"{out}/quarantine")
    points = tagged.filter("status = 'point'").select("file", F.col("line_no").alias("point_id"), "features")
    if not committed(spark, f"{out}/points"):
        points.write.mode("overwrite").partitionBy("file").parquet(f"{out}/points")
    files = sorted(r["file"] for r in tagged.select("file").distinct().collect())
    tagged.unpersist()
    stored = spark.read.schema(points.schema).parquet(f"{out}/points")

    def compare(file: str) -> tuple:
        with cp.kept(stored.filter(F.col("file") == file).select("point_id", "features")) as mine:
            _, n, _, _, _, direct, coreset, _ = cp.compare_runs(mine, [{"run_id": 0, "k": k, "k1": k1, "seed": seed}])[0]
        return file, n, direct, coreset

    with ThreadPoolExecutor(max_workers=cp.MAX_PARALLEL_CHAINS) as pool:
        rows = list(pool.map(compare, files))
    return write_once(spark.createDataFrame(rows, "file string, n_points bigint, obj_direct double, obj_coreset double"),
                      f"{out}/results")
