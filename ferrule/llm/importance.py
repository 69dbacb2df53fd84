"""Importance resampling: drawing the documents that read most like a target collection.

Texts are bags of hashed word runs. A bucket's gain is the log of how much more frequent
it is in the target than in all documents; a document's weight is the sum of its gains.
Noise of a Gumbel distribution on top turns "the highest scores" into a draw without
replacement in proportion to the exponential of the weights (Xie et al., 2023).

Texts stay in Arrow arrays: kernels lower, split and number the words, and only
distinct runs are hashed.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferrule.llm.stored import stored

#: What stands between words: ASCII characters other than letters and digits. A-Z come in lower case.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000
#: Rows whose words are held together.
ROWS = 1000


def word_runs(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1, 2, ... ``longest`` words: the bucket of every run, in text order, and
    where each text's runs start, with the end of the last. A null text has none."""
    lists = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), pattern=SEPARATORS)
    words, owner = pc.list_flatten(lists), pc.list_parent_indices(lists)
    filled = pc.greater(pc.binary_length(words), 0)                 # a split leaves empty ends
    encoded, owner = words.filter(filled).dictionary_encode(), owner.filter(filled).to_numpy()
    spelled = encoded.dictionary.cast(pa.binary()).to_pylist()
    word = encoded.indices.to_numpy().astype(np.int64)
    run, crc = word, np.fromiter(map(zlib.crc32, spelled), dtype=np.int64, count=len(spelled))
    for length in range(1, longest + 1):
        if length > 1:                                              # each run grows by the word after it
            inside = owner[length - 1:] == owner[:1 - length]
            pairs = (run[:len(inside)] * max(1, len(spelled)) + word[length - 1:])[inside]
            # Runs that cross into the next text are dropped here, and so can't grow further.
            distinct, found = np.unique(pairs, return_inverse=True)
            crc = np.fromiter((zlib.crc32(b" " + spelled[p % len(spelled)], int(crc[p // len(spelled)]))
                               for p in distinct.tolist()), dtype=np.int64, count=len(distinct))
            run = np.zeros(len(inside), dtype=np.int64)
            run[inside] = found
            yield (crc % buckets)[found], np.searchsorted(owner[:len(inside)][inside], np.arange(len(texts) + 1))
        else:
            yield (crc % buckets)[run], np.searchsorted(owner, np.arange(len(texts) + 1))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS):
            yield batch.slice(first, ROWS)


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many word runs of all ``texts(text)`` fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, dtype=np.int64)
        for part in _slices(batches):
            for found, _ in word_runs(part.column("text"), longest, buckets):
                counts += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counts[used])], names=["bucket", "n"])

    out = np.zeros(buckets, dtype=np.int64)
    summed = (texts.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "bucket int, n bigint")
              .groupBy("bucket").agg(F.sum("n").alias("n")))
    for row in summed.collect():                                    # one row per bucket at most
        out[row.bucket] = row.n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of both shares, smoothed by one per bucket and rounded down."""
    s_all, t_all, n = float(source.sum()), float(target.sum()), len(source)
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + n) / ((s + 1) * (t_all + n))))
                     for s, t in zip(source.tolist(), target.tolist())], dtype=np.int64)


def _weigh(gains: np.ndarray, longest: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            n_words, n_features, weight = None, 0, 0
            for found, starts in word_runs(part.column("text"), longest, len(gains)):
                sizes = np.diff(starts)
                sums = np.concatenate([[0], np.cumsum(gains.take(found))])
                n_words = sizes if n_words is None else n_words
                n_features, weight = n_features + sizes, weight + np.diff(sums[starts])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *[pa.array(x, pa.int64()) for x in (n_words, n_features, weight)]],
                names=["doc_id", "n_words", "n_features", "weight"])
    return run


def gumbel_noise(key: Column, seed: int) -> Column:
    """Thousandths of Gumbel noise that only ``seed`` and ``key`` decide, rounded down."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    return F.floor(F.lit(-1000.0) * F.ln(-F.ln(share)))


def resample(documents: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, longest: int = 1,
             buckets: int = BUCKETS, seed: int = 2024) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for every row of ``documents(doc_id, text)``.

    ``percent`` of the documents with ``min_words`` words or more are drawn: those of the
    highest scores, ties to the smaller doc_id, ranked from 1. ``rank`` is null for all
    others. ``target(text)`` is what the draw should resemble. Null and empty texts have no
    features and weight 0. A document without doc_id has no score and isn't drawn.
    Repeated rows take part each.
    """
    gains = bucket_gains(bucket_counts(documents, longest, buckets), bucket_counts(target, longest, buckets))
    weighed = (documents.select("doc_id", F.col("text").cast("string").alias("text"))
               .mapInArrow(_weigh(gains, longest), "doc_id bigint, n_words bigint, n_features bigint, weight bigint"))
    scored = stored(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
                    .withColumn("open", F.col("doc_id").isNotNull() & (F.col("n_words") >= min_words)), "weights")
    drawn = scored.where("open").count() * percent // 100

    # Sorted once in ranges over the cluster; a row's rank is its place in its range plus all earlier rows.
    order = [F.desc("open"), F.desc("score"), F.asc("doc_id")]
    ordered = stored(scored.repartitionByRange(*order).sortWithinPartitions(*order)
                     .withColumn("range", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id()),
                     "ordered-weights")
    ranges = ordered.groupBy("range").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    before = ranges.select("range", (F.sum("n").over(Window.orderBy("range")) - F.col("n") - F.col("first")).alias("before"))
    rank = F.col("place") + F.col("before") + 1
    return ordered.join(F.broadcast(before), "range").select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("open") & (rank <= drawn), rank).alias("rank"))
