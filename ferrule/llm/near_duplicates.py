"""Near-duplicate documents by min-max hashing.

Every text is a set of word shingles. Under each hash function both the smallest
and the largest value are kept, so half as many functions fill a signature. Bands
of six values (three functions) group texts that are probably alike.

From there on no link is missed and no bucket is expanded into pairs:

1. equal texts count as one;
2. in each bucket, texts are tied to its first and last member if their signature
   bits suggest a similarity of a half or more; connected texts form a group;
3. all texts of a group are compared on their full shingle sets. Large groups are
   cut into blocks and compared block against block, in separate tasks. A task
   returns one link per text at most, which is all that components need.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrule.llm.components import components
from ferrule.llm.stored import stored
from ferrule.llm.url_filter import split_by_filter
from ferrule.llm.words import WordHashes, mix, shingle_set, utf8

PERCENT = 80
#: Two texts at the limit share none of the bands once in 100,000 times.
BANDS = 38
FUNCTIONS_PER_BAND = 3
#: Signature bits that differ at a similarity of one half: a quarter of all.
WEAK_BITS = BANDS * FUNCTIONS_PER_BAND * 2 // 4
#: Texts and shingles of a block.
BLOCK_TEXTS, BLOCK_SHINGLES = 512, 2_000_000

_FACTORS = np.random.default_rng(7).integers(1, 2**63, BANDS * FUNCTIONS_PER_BAND, dtype=np.uint64) * 2 + 1


def min_max(shingles: np.ndarray) -> np.ndarray:
    """Smallest and largest value of the set under each function, as one row per band."""
    low = np.full(len(_FACTORS), 2**64 - 1, dtype=np.uint64)
    high = np.zeros(len(_FACTORS), dtype=np.uint64)
    for i in range(0, len(shingles), 1024):
        x = _FACTORS[:, None] * shingles[None, i:i + 1024]
        np.minimum(low, x.min(axis=1), out=low)
        np.maximum(high, x.max(axis=1), out=high)
    return np.concatenate([low.reshape(BANDS, -1), high.reshape(BANDS, -1)], axis=1)


def _signature(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The band keys, and one bit of every value packed into four integers."""
    values = min_max(shingles)
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in values.T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    bits = np.zeros(256, dtype=np.uint8)
    bits[:values.size] = (mix(values).ravel() >> np.uint64(40)) & np.uint64(1)
    return keys.view(np.int64), np.packbits(bits).view(np.int64)


def _signatures(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, recent = WordHashes(), {}
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                words = (text.as_py() or b"").lower().split()
                if not words:
                    rows.append((None, 0, None, None))
                    continue
                key = hashlib.blake2b(b" ".join(words), digest_size=16).digest()
                if key not in recent:
                    if len(recent) >= 10_000:
                        recent.clear()
                    shingles = shingle_set(words, width, hashes)
                    recent[key] = (key, len(shingles), *_signature(shingles))
                rows.append(recent[key])
            keys, sizes, bands, bits = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(keys, pa.binary()), pa.array(sizes, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(bits, pa.list_(pa.int64()))],
                names=["doc_id", "text_key", "n_shingles", "bands", "bits"])
    return run


def linked(sets: list[np.ndarray]) -> np.ndarray:
    """Matrix of which shingle sets have a Jaccard similarity of PERCENT or more."""
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    column, owner = (np.cumsum(shared) - 1)[column[shared[column]]], owner[shared[column]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((n, n))
    for first in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, [first, first + 4096])
        part = np.zeros((n, 4096), dtype=np.float32)
        part[owner[a:b], column[a:b] - first] = 1
        common += part @ part.T
    size = np.array([len(s) for s in sets], dtype=np.float64)
    return 100 * common >= PERCENT * (size[:, None] + size[None, :] - common)


def _block_links(width: int):
    def run(table: pa.Table) -> pa.Table:
        hashes = WordHashes()
        nodes = table.column("node").to_numpy()
        link = linked([shingle_set((t.as_py() or b"").lower().split(), width, hashes) for t in table.column("text")])
        todo, pairs = np.ones(len(nodes), dtype=bool), []
        for i in np.argsort(nodes, kind="stable"):
            if not todo[i]:
                continue
            todo[i], edge = False, np.array([i])
            while len(edge):
                edge = np.flatnonzero(link[edge].any(axis=0) & todo)
                todo[edge] = False
                pairs += [(int(nodes[j]), int(nodes[i])) for j in edge]
        a, b = zip(*pairs) if pairs else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return run


def _weak_links(texts: DataFrame) -> DataFrame:
    """Texts tied to the first and last text of each of their buckets."""
    banded = texts.select("node", F.explode("bands").alias("key"))
    buckets = (banded.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last"))
               .where("first < last"))
    ties = (banded.join(buckets, "key").select("node", F.explode(F.array("first", "last")).alias("pivot"))
            .where("node <> pivot").select(F.greatest("node", "pivot").alias("a"), F.least("node", "pivot").alias("b"))
            .distinct())
    bits = texts.select("node", "bits")
    apart = sum(F.bit_count(F.col("a_bits")[i].bitwiseXOR(F.col("b_bits")[i])) for i in range(4))
    return (ties.join(bits.select(F.col("node").alias("a"), F.col("bits").alias("a_bits")), "a")
            .join(bits.select(F.col("node").alias("b"), F.col("bits").alias("b_bits")), "b")
            .where(apart <= WEAK_BITS).select("a", "b"))


def _blocks(members: DataFrame) -> DataFrame:
    """One row per member and pair of blocks that it takes part in."""
    sizes = members.groupBy("component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("total"))
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_TEXTS, F.col("total") / BLOCK_SHINGLES)).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    return (members.join(sizes.select("component", blocks.alias("blocks")), "component").withColumn("own", own)
            .select("node", "component", "own", "blocks", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
            .where("own <> other or blocks = 1")
            .select("node", "component", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right")))


def near_duplicates(documents: DataFrame, width: int = 5) -> DataFrame:
    """A row for every row of ``documents(doc_id, text)``: ``doc_id, n_shingles,
    component_id, kept``.

    Documents are linked when the shingle sets of their whole texts (``width`` words,
    A-Z in lower case) are at least 80% alike. ``component_id`` is the smallest doc_id
    reachable over links; ``kept`` marks the document that bears it. A text of fewer
    words is one shingle. A null or blank text is linked with nothing. Rows sharing a
    doc_id each go by their own text; a row without doc_id is kept, in no component.
    """
    signed = stored(documents.select("doc_id", utf8("text").alias("text"))
                    .mapInArrow(_signatures(width), "doc_id bigint, text_key binary, n_shingles bigint, "
                                                    "bands array<bigint>, bits array<bigint>"), "signatures")
    named = signed.where("doc_id is not null and text_key is not null")
    firsts = stored(named.groupBy("text_key").agg(F.min("doc_id").alias("node")), "distinct-texts")
    texts = stored(named.withColumnRenamed("doc_id", "node").join(firsts, ["text_key", "node"], "left_semi")
                   .dropDuplicates(["text_key", "node"]), "text-signatures")

    groups = components(_weak_links(texts))
    members = stored(groups.join(texts.groupBy("node").agg(F.max("n_shingles").alias("n_shingles")), "node"), "groups")
    bodies, _ = split_by_filter(documents.select(F.col("doc_id").alias("node"), utf8("text").alias("text")),
                                "node", members, "node")
    links = (stored(_blocks(members), "blocks").join(bodies, "node")
             .groupBy("component", "left", "right").applyInArrow(_block_links(width), "a bigint, b bigint"))
    reached = stored(components(links), "components")
    named_texts = stored(firsts.join(reached, "node", "left")
                         .select("text_key", F.coalesce("component", "node").alias("found")), "text-components")
    # Texts without words have a key of their own, so they don't gather in one task.
    key = F.coalesce("text_key", F.col("doc_id").cast("string").cast("binary"))
    return (signed.select("doc_id", "n_shingles", key.alias("text_key")).join(named_texts, "text_key", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("found", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True))))


def _told_apart(documents: DataFrame, name: str) -> DataFrame:
    """``documents`` with a number ``name`` that only rows of the same doc_id and text share:
    the doc_id, unless rows of other texts bear it too."""
    texts = documents.where("doc_id is not null").select("doc_id", F.xxhash64("doc_id", "text").alias("own"))
    mixed = stored(texts.groupBy("doc_id").agg(F.min("own").alias("a"), F.max("own").alias("b")).where("a <> b")
                   .select("doc_id"), "mixed-ids")
    others, alone = split_by_filter(documents, "doc_id", mixed, "doc_id")
    own = mixed.select(F.col("doc_id").alias(name))
    others = (others.join(own, F.col("doc_id") == F.col(name), "left")
              .withColumn(name, F.when(F.col(name).isNotNull(), F.xxhash64("doc_id", "text")).otherwise(F.col("doc_id"))))
    return others.union(alone.withColumn(name, F.col("doc_id")))


def one_of_each(documents: DataFrame, width: int = 5) -> DataFrame:
    """``documents`` with one row of each group of near-duplicates, columns unchanged.

    Rows without doc_id all stay. Rows that share a doc_id are told apart by their texts.
    """
    row = "row_id"
    while row in documents.columns:
        row = "_" + row
    told = _told_apart(documents, row)
    verdicts = stored(near_duplicates(told.select(F.col(row).alias("doc_id"), "text"), width).where("doc_id is not null")
                      .groupBy("doc_id").agg(F.max("kept").alias("kept"), F.count("*").alias("n")), "duplicate-verdicts")
    # Most documents are alone in their group; only the others are moved.
    marked = verdicts.where("not kept or n > 1")
    others, alone = split_by_filter(told, row, marked, "doc_id")
    dropped = verdicts.where("not kept").select(F.col("doc_id").alias(row))
    return alone.union(others.join(dropped, row, "left_anti").select(told.columns).dropDuplicates([row])).drop(row)
