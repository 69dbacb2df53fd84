"""Streaming jobs: inputs arrive as a stream of files in any number of
micro-batches, and each job's stored result ends up equal to its batch job.

Exactly-once output comes from Spark's checkpointed offsets: after a restart a
micro-batch is replayed with the same id and the same rows, and every write
below is keyed by that id (a file sink, or a folder overwritten per batch), so
a replayed batch replaces its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.operators import replay as rp
from ferrule.operators import text_index as ti
from ferrule.plans.index_store import IndexStore
from ferrule.plans.store import LONG_TEXTS, children, committed, write_once
from ferrule.session import work_dir
from ferrule.sources.actions import parse_actions
from ferrule.sources.edges import classify_edge_lines
from ferrule.sources.pages import pages_from_table

EDGE_SCHEMA = "line_no bigint, line string"
ACTION_SCHEMA = "seq bigint, line string, logged_at timestamp, client_id bigint"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PAGE_SCHEMA = "page_name string, body string, n_bytes bigint, fetched_at timestamp"


def _run(query, timeout_s: float | None = None):
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def table_source(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    """Folder and file name pattern of a stored table, be it one file or a folder of part files."""
    if children(spark, f"{tables_dir}/{name}.parquet") == [f"{name}.parquet"]:
        return tables_dir, f"{name}.parquet"
    return f"{tables_dir}/{name}.parquet", "*.parquet"


def _reader(spark: SparkSession, schema: str, folder: str, pattern: str,
            files_per_batch: int | None):
    """Stream the Parquet files of ``folder`` whose names match ``pattern``; new
    files are picked up as they appear."""
    r = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(folder)


# ------------------------------------------------------------------ edges

def edge_stream_dedup(spark: SparkSession, source: str, pattern: str = "*.parquet",
                      out_dir: str | None = None,
                      files_per_batch: int | None = None) -> DataFrame:
    """Parse streamed edge lines; keep each distinct ``(src, dst)`` once.

    Two queries share the source: one appends bad lines to ``quarantine``, the
    other drops repeated edges with Streaming's keyed state (each key is
    emitted the first time it is seen, whichever batch it arrives in) and
    appends them to ``edges``. Both use the exactly-once file sink. The keys of all
    edges so far lie in RocksDB files, not in the executors' memory.
    """
    out = (out_dir or work_dir(spark, "edge_stream_dedup")).rstrip("/")
    tagged = classify_edge_lines(_reader(spark, EDGE_SCHEMA, source, pattern, files_per_batch))
    bad = (tagged.filter(F.col("status") == "bad").select("line_no", "line")
           .writeStream.format("parquet").option("path", f"{out}/quarantine")
           .option("checkpointLocation", f"{out}/_ckpt_quarantine")
           .trigger(availableNow=True).start())
    distinct = (tagged.filter(F.col("status") == "edge").select("src", "dst")
                .dropDuplicates(["src", "dst"])
                .writeStream.format("parquet").option("path", f"{out}/edges")
                .option("checkpointLocation", f"{out}/_ckpt_edges")
                .trigger(availableNow=True))
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        edges = distinct.start()                          # a query keeps the settings it started with
    finally:
        spark.conf.set(STATE_STORE, before)
    _run(bad)
    _run(edges)
    return spark.read.parquet(f"{out}/edges")


# ------------------------------------------------------------------ pages

def page_stream_indexing(spark: SparkSession, source: str, pattern: str = "*.parquet",
                         out_dir: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """Keep a stored index current while page files stream in.

    Each micro-batch becomes a segment of an ``IndexStore``: a page arriving again
    replaces its old postings and statistics. A replayed batch finds its segment
    committed and changes nothing.
    """
    out = (out_dir or work_dir(spark, "page_stream_indexing")).rstrip("/")
    store = IndexStore(spark, f"{out}/index")

    def upsert(batch: DataFrame, batch_id: int):
        # A page may be re-sent within one batch; the latest fetch wins.
        latest = (batch.groupBy("page_name")
                  .agg(F.max_by("body", F.struct("fetched_at", "body")).alias("body")))
        # Postings and statistics both read them; without this their texts are moved twice.
        pages = pages_from_table(latest).persist()
        try:
            store.upsert(pages, batch_id + 1)
        finally:
            pages.unpersist()

    q = (_reader(spark, PAGE_SCHEMA, source, pattern, files_per_batch).writeStream
         .foreachBatch(upsert).option("checkpointLocation", f"{out}/_ckpt")
         .trigger(availableNow=True).start())
    _run(q)
    return store.postings()


# ------------------------------------------------------------------ command log

def action_log_stream_replay(spark: SparkSession, source: str, page_file: DataFrame,
                             pattern: str = "*.parquet", out_dir: str | None = None,
                             files_per_batch: int | None = None) -> DataFrame:
    """Answer a streamed command log against a static page table.

    Log positions are numbered 1, 2, 3, ... A command is answered once every
    position before it has arrived (the *frontier*), so late or reordered rows
    still see exactly the pages added at smaller seq. Per micro-batch:

    * the batch's commands are stored under ``commands/b=<id>``;
    * the frontier is the first missing position minus one, found with an anti
      join of ``seq + 1`` against the stored positions past the previous
      frontier;
    * commands between the previous and the new frontier are answered, using
      every stored add up to the frontier for visibility, and written under
      ``answers/b=<id>``; the frontier goes to ``progress/b=<id>``.

    A position may never arrive. So when the input is used up, commands beyond the
    frontier are answered from what is there, under ``answers_past_gap``. The next run
    replaces that folder, so each command has one answer in the two together. The page
    index is built once before the stream starts.
    """
    out = (out_dir or work_dir(spark, "action_log_stream_replay")).rstrip("/")
    docs = ti.spread(pages_from_table(page_file))
    # Every batch reads all postings, so they need no order, for which pages would be tokenized twice.
    post = write_once(ti.postings(ti.term_occurrences(docs)), f"{out}/postings")
    doc_ids = page_file.select(F.col("page_name").alias("doc_id"))

    def batches(name: str, below: int | None = None) -> list[str]:
        done = []
        for c in children(spark, f"{out}/{name}"):
            if c.startswith("b=") and committed(spark, f"{out}/{name}/{c}"):
                if below is None or int(c[2:]) < below:
                    done.append(f"{out}/{name}/{c}")
        return done

    def stored_commands(upto: int | None = None) -> DataFrame:
        return spark.read.parquet(*batches("commands", None if upto is None else upto + 1))

    def frontier_before(batch_id: int) -> int:
        paths = batches("progress", batch_id)
        if not paths:
            return 0
        return int(spark.read.parquet(*paths).agg(F.max("frontier")).collect()[0][0] or 0)

    def answer(cmds: DataFrame, lo: int, hi: int | None) -> DataFrame:
        window = F.col("seq") > lo
        if hi is not None:
            window = window & (F.col("seq") <= hi)
            cmds = cmds.filter(F.col("seq") <= hi)
        acts = cmds.filter(F.col("op") != "blank").select("seq", "op", "word", "page", "raw")
        asked = acts.filter((F.col("op") == "add") | window)
        return rp.replay_actions(asked, post, doc_ids).filter(window)

    def step(batch: DataFrame, batch_id: int):
        parsed = parse_actions(batch)
        blanks = (batch.select("seq").join(parsed.select("seq"), "seq", "left_anti")
                  .select("seq", F.lit("blank").alias("op"), F.lit(None).cast("string").alias("word"),
                          F.lit(None).cast("string").alias("page"), F.lit("").alias("raw")))
        parsed.unionByName(blanks).write.mode("overwrite").parquet(f"{out}/commands/b={batch_id}")
        cmds = stored_commands(batch_id)
        lo = frontier_before(batch_id)
        # Only positions past the previous frontier can move it, so each batch
        # reads those alone (stored files below it are skipped by their seq
        # statistics) instead of the whole log so far.
        seqs = cmds.filter(F.col("seq") > lo).select("seq")
        after = (seqs.select((F.col("seq") + 1).alias("seq"))
                 .union(spark.range(lo + 1, lo + 2).select(F.col("id").alias("seq"))))
        first_gap = after.join(seqs, "seq", "left_anti").agg(F.min("seq")).collect()[0][0]
        hi = max(int(first_gap) - 1, lo)
        answer(cmds, lo, hi).write.mode("overwrite").options(**LONG_TEXTS).parquet(f"{out}/answers/b={batch_id}")
        spark.createDataFrame([(hi,)], "frontier bigint").write.mode("overwrite").parquet(
            f"{out}/progress/b={batch_id}")

    q = (_reader(spark, ACTION_SCHEMA, source, pattern, files_per_batch).writeStream
         .foreachBatch(step).option("checkpointLocation", f"{out}/_ckpt")
         .trigger(availableNow=True).start())
    _run(q)
    paths = batches("answers")
    if not paths:
        return spark.createDataFrame([], "seq bigint, message string")
    emitted = spark.read.parquet(*paths).select("seq", "message")
    pending = answer(stored_commands(), frontier_before(1 << 62), None)
    pending.select("seq", "message").write.mode("overwrite").options(**LONG_TEXTS).parquet(f"{out}/answers_past_gap")
    return emitted.unionByName(spark.read.schema(emitted.schema).parquet(f"{out}/answers_past_gap"))
