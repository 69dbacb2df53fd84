"""Streaming jobs fed in several files, out of order, with a restart midway."""

import pyarrow.parquet as pq
import pytest

from ferrule.plans import graph as gp
from ferrule.plans import search as sp
from ferrule.plans.index_store import IndexStore
from ferrule.streaming import jobs


def _split(src, folder, name, parts, order):
    """Write ``src`` as ``parts`` files (rows dealt round-robin), named so the
    stream reads them in ``order``; returns the file names."""
    table = pq.read_table(src)
    names = []
    for rank, i in enumerate(order):
        idx = list(range(i, table.num_rows, parts))
        fname = f"{name}-{rank:02d}.parquet"
        pq.write_table(table.take(idx), f"{folder}/{fname}")
        names.append(fname)
    return names


def _rows(df, cols):
    return sorted(tuple(tuple(v) if isinstance(v, list) else v for v in (r[c] for c in cols))
                  for r in df.collect())


def test_replay_stream_with_late_rows_and_restart(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.01"
    src = tmp_path / "in"
    src.mkdir()
    # Rows of later positions arrive first: files are read in reverse deal order.
    names = _split(f"{tables}/action_log.parquet", src, "log", 4, [3, 1, 2, 0])
    out = str(tmp_path / "out")
    page_file = spark.read.parquet(f"{tables}/page_file.parquet")
    hidden = src / "hold"
    hidden.mkdir()
    (src / names[3]).rename(hidden / names[3])
    first = jobs.action_log_stream_replay(spark, str(src), page_file, "log-*.parquet", out, files_per_batch=1)
    assert first.count() > 0
    (hidden / names[3]).rename(src / names[3])
    final = jobs.action_log_stream_replay(spark, str(src), page_file, "log-*.parquet", out, files_per_batch=1)
    want = sp.replay_actions(spark, tables)
    assert _rows(final, ["seq", "message"]) == _rows(want, ["seq", "message"])


def test_edge_stream_keeps_each_edge_once_after_a_restart(spark, data_root, tmp_path):
    tables, src, out = f"{data_root}/sf0.01", tmp_path / "in", str(tmp_path / "out")
    src.mkdir()
    names = _split(f"{tables}/edge_text.parquet", src, "edges", 3, [2, 0, 1])
    (src / names[2]).rename(tmp_path / names[2])
    first = jobs.edge_stream_dedup(spark, str(src), "edges-*.parquet", out, files_per_batch=1).count()
    (tmp_path / names[2]).rename(src / names[2])
    got = jobs.edge_stream_dedup(spark, str(src), "edges-*.parquet", out, files_per_batch=1)
    want = gp.distinct_edges(spark, tables)
    assert 0 < first < got.count() and _rows(got, ["src", "dst"]) == _rows(want, ["src", "dst"])
    assert _rows(spark.read.parquet(f"{out}/quarantine"), ["line_no"]) == _rows(gp.edge_list_quarantine(spark, tables), ["line_no"])


def test_page_stream_replaces_resent_pages_after_a_restart(spark, data_root, tmp_path):
    tables, src, out = f"{data_root}/sf0.001", tmp_path / "in", str(tmp_path / "out")
    src.mkdir()
    _split(f"{tables}/page_file.parquet", src, "pages", 2, [0, 1])
    jobs.page_stream_indexing(spark, str(src), "pages-*.parquet", out, files_per_batch=1)
    table = pq.read_table(f"{tables}/page_file.parquet")
    # A later file re-sends the first page with a made-up new body.
    resent = table.slice(0, 1).set_column(1, "body", [["replacement text only"]])
    pq.write_table(resent, f"{src}/pages-99.parquet")
    got = jobs.page_stream_indexing(spark, str(src), "pages-*.parquet", out, files_per_batch=1)
    name = table.column("page_name")[0].as_py()
    rows = [r for r in got.collect() if r.doc_id == name]
    assert sorted(r.term for r in rows) == ["only", "replacement", "text"]
    others = [r for r in got.collect() if r.doc_id != name]
    want = [r for r in sp.page_index(spark, tables).collect() if r.doc_id != name]
    assert _rows_plain(others) == _rows_plain(want)
    lengths = {r.doc_id: r.total_words for r in IndexStore(spark, f"{out}/index").page_stats().collect()}
    assert lengths == {r.doc_id: r.total_words for r in sp.document_lengths(spark, tables).collect()} | {name: 3}


def _rows_plain(rows):
    return sorted((r.term, r.doc_id, tuple(r.positions)) for r in rows)


def test_streams_read_tables_stored_as_folders(spark, data_root, tmp_path):
    for name in ("action_log", "page_file", "edge_text"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for job, cols in ((gp.edge_stream_dedup, ["src", "dst"]), (sp.page_stream_indexing, ["term", "doc_id", "positions"]),
                      (sp.action_log_stream_replay, ["seq", "message"])):
        whole, parts = job(spark, f"{data_root}/sf0.001"), job(spark, str(tmp_path))
        assert parts.count() > 0 and _rows(parts, cols) == _rows(whole, cols)


def test_answers_past_a_missing_position_are_stored_once(spark, data_root, tmp_path):
    tables, src, out = f"{data_root}/sf0.001", tmp_path / "in", str(tmp_path / "out")
    src.mkdir()
    log = pq.read_table(f"{tables}/action_log.parquet")
    seqs = log.column("seq").to_pylist()
    gap = sorted(seqs)[3]
    pq.write_table(log.take([i for i, s in enumerate(seqs) if s != gap]), src / "log.parquet")
    page_file = spark.read.parquet(f"{tables}/page_file.parquet")
    want = sorted(r.seq for r in sp.replay_actions(spark, tables).collect() if r.seq != gap)
    for _ in range(2):                                            # the second run is a restart
        jobs.action_log_stream_replay(spark, str(src), page_file, out_dir=out)
        stored = spark.read.parquet(*[str(p) for p in (tmp_path / "out/answers").glob("b=*")]).select("seq").union(
            spark.read.parquet(f"{out}/answers_past_gap").select("seq"))
        assert sorted(r.seq for r in stored.collect()) == want


def test_stored_answers_are_read_a_few_at_a_time(spark, tmp_path):
    # Made-up log: one page, then many questions. Spark unpacks a row group's answers together.
    log = [(1, "addPage p"), *((i, "queryFindPagesWhichContainWord apple") for i in range(2, 1500))]
    (spark.createDataFrame(log, "seq bigint, line string").selectExpr("*", "now() AS logged_at", "1L AS client_id")
     .coalesce(1).write.parquet(f"{tmp_path}/in"))
    pages = spark.createDataFrame([("p", "apple", 5)], "page_name string, body string, n_bytes bigint")
    got = jobs.action_log_stream_replay(spark, f"{tmp_path}/in", pages, out_dir=f"{tmp_path}/out")
    assert _rows(got, ["seq", "message"]) == [(i, "p") for i in range(2, 1500)]
    stored = [pq.ParquetFile(f).metadata for f in (tmp_path / "out/answers").glob("b=*/*.parquet")]
    assert max(m.row_group(i).num_rows for m in stored for i in range(m.num_row_groups)) <= 256


def test_streamed_pages_are_kept_while_they_are_indexed(spark, data_root, monkeypatch):
    kept, upsert = [], IndexStore.upsert

    def seen(store, docs, batch=None):
        kept.append(docs.storageLevel.useMemory)
        return upsert(store, docs, batch)

    monkeypatch.setattr(IndexStore, "upsert", seen)
    assert sp.page_stream_indexing(spark, f"{data_root}/sf0.001").count() > 0
    assert kept == [True]
