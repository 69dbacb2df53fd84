"""Finding benchmark passages in documents.

A document is compared with each benchmark item through windows of the item's own
length. Every window gets a 64-bit SimHash of its five-word shingles. Fingerprints
are cut into one block more than the search radius, so two fingerprints within the
radius agree in at least one block: joining on blocks finds all of them. The shared
shingles of window and item, counted with their multiplicity, then decide.

A window without any shingle of any item has similarity 0 to all, so only windows
that line up a shared shingle are fingerprinted. Everything is DataFrame and SQL work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrule.llm.stored import stored

WIDTH = 5
SIMILARITY = 0.8
#: Texts at the similarity limit differ in 10 of 64 bits on average; one in 5,000 in over 20.
RADIUS = 20
#: Shingles of up to this many bytes are copied to every executor; more are joined by key.
BROADCAST_BYTES = 64 << 20

_SPACE = " \t\n\x0b\f\r"


def _words(text: str) -> Column:
    return F.split(F.btrim(F.lower(F.col(text)), F.lit(_SPACE)), "[ \\t\\n\\x0B\\f\\r]+")


def _shingles(words: str) -> Column:
    """Hash of every run of ``WIDTH`` words, in order; none for shorter texts."""
    run = ", ".join(f"{words}[i + {k}]" for k in range(WIDTH))
    return F.expr(f"""if(size({words}) < {WIDTH}, cast(array() as array<bigint>),
        transform(sequence(0, size({words}) - {WIDTH}), i -> xxhash64({run})))""")


def _simhash(shingles: str) -> Column:
    """Bit b is set if it is set in more than half of the hashes."""
    return F.expr(f"""aggregate(sequence(0, 63), 0L, (f, b) -> f | if(
        2 * aggregate({shingles}, 0, (n, h) -> n + cast(shiftright(h, b) & 1 as int)) > size({shingles}),
        shiftleft(1L, b), 0L))""")


def _blocks(fingerprint: str, radius: int) -> Column:
    """``radius + 1`` rows ``(block, bits)`` that share out the 64 bits."""
    n = radius + 1
    edge = [64 * i // n for i in range(n + 1)]
    parts = [F.struct(F.lit(i).alias("block"),
                      F.shiftrightunsigned(F.col(fingerprint), edge[i])
                      .bitwiseAND(F.lit((1 << (edge[i + 1] - edge[i])) - 1)).alias("bits")) for i in range(n)]
    return F.inline(F.array(*parts))


def _small(df: DataFrame, rows: int, row_bytes: int) -> DataFrame:
    return F.broadcast(df) if rows * row_bytes <= BROADCAST_BYTES else df


def row_key() -> Column:
    """Identifies a document by id and text, also where ids are null or repeated."""
    return F.xxhash64("doc_id", "text")


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, *, similarity: float = SIMILARITY,
                      radius: int = RADIUS) -> DataFrame:
    """Documents holding a passage of at least ``similarity`` to a benchmark item:
    ``doc_id, item_id, similarity, start_word, n_words``, the best window of each pair,
    and ``document_key`` (``row_key``).

    Case and kinds of white space don't matter. Items under five words, null and blank
    texts match nothing. Repeated items each match; a document shorter than an item is
    compared whole.
    """
    items = stored(benchmark.select("item_id", _words("text").alias("item_words"))
                   .where(F.size("item_words") >= WIDTH).distinct()
                   .select("item_id", F.xxhash64("item_id", "item_words").alias("item"),
                           F.size("item_words").alias("length"), _shingles("item_words").alias("item_shingles"))
                   .withColumn("item_print", _simhash("item_shingles")), "benchmark-items")
    spots = items.select("length", F.posexplode("item_shingles").alias("item_pos", "shingle")).distinct()
    n_spots = spots.count()

    texts = documents.select("doc_id", "text").where("text is not null")
    found = (texts.select(row_key().alias("document_key"), _words("text").alias("words"))
             .select("document_key", F.size("words").alias("n"), _shingles("words").alias("shingles"))
             # Plain posexplode would add a filter that computes the shingles a second time.
             .select("document_key", "n", F.posexplode_outer("shingles").alias("pos", "shingle"))
             .join(_small(spots, n_spots, 24), "shingle"))
    start = F.greatest(F.lit(0), F.least(F.col("pos") - F.col("item_pos"), F.col("n") - F.col("length")))
    windows = stored(found.select("document_key", "length", start.alias("start")).distinct(), "benchmark-windows")

    # The few windows get their text back, are fingerprinted and looked up block by block.
    cut = F.slice("shingles", F.col("start") + 1, F.col("length") - (WIDTH - 1))
    printed = (texts.select("doc_id", "text", row_key().alias("document_key")).join(windows, "document_key")
               .select("doc_id", "document_key", "length", "start", _words("text").alias("words"))
               .withColumn("shingles", _shingles("words")).withColumn("shingles", cut).drop("words").distinct()
               .withColumn("print", _simhash("shingles")))
    printed = stored(printed, "benchmark-prints")
    index = items.select("item", "item_print", "length", _blocks("item_print", radius))
    near = (printed.select("document_key", "start", "length", "print", _blocks("print", radius))
            .join(index, ["length", "block", "bits"])
            .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= radius)
            .select("document_key", "start", "length", "item").distinct())

    pair = ["document_key", "start", "length", "item"]
    weights = items.select("item", F.explode("item_shingles").alias("shingle")).groupBy("item", "shingle").agg(
        F.count("*").alias("item_weight"))
    shared = (near.join(printed, ["document_key", "start", "length"])
              .select("doc_id", *pair, F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
              .groupBy("doc_id", *pair, "size", "shingle").agg(F.count("*").alias("weight"))
              .join(weights, ["item", "shingle"])
              .groupBy("doc_id", *pair, "size").agg(F.sum(F.least("weight", "item_weight")).alias("common")))
    score = F.col("common") / (F.col("size") + F.col("length") - (WIDTH - 1) - F.col("common"))
    return (shared.withColumn("similarity", score).where(F.col("similarity") >= similarity)
            .groupBy("doc_id", "document_key", "item")
            .agg(F.max(F.struct("similarity", (-F.col("start")).alias("back"), "length")).alias("best"))
            .join(items.select("item", "item_id"), "item")
            .select("doc_id", "item_id", "best.similarity", (-F.col("best.back")).alias("start_word"),
                    F.col("best.length").alias("n_words"), "document_key"))


def without_benchmark(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``documents`` that hold no benchmark passage, columns unchanged."""
    leaks = stored(benchmark_matches(documents, benchmark, **options).select("document_key").distinct(), "leaks")
    return documents.join(leaks, row_key() == leaks.document_key, "left_anti")
