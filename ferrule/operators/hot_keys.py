"""Joins on keys of which a few hold a large share of the rows.

Only frequent keys are split: their rows are dealt over buckets, and the rows they
meet are repeated once per bucket. All other keys keep one bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A bucket holds at least this fraction of all rows, so no more keys than this are
#: ever split and their list can be copied to every executor.
MOST_HOT_KEYS = 100_000


def hot_keys(counts: DataFrame, key: str | list[str], rows_per_bucket: int) -> DataFrame:
    """``(key, _buckets)`` of the keys with more rows than one bucket holds, from
    ``counts``: the keys and their number of rows ``_n``."""
    size = counts.agg(F.greatest(F.lit(rows_per_bucket), F.ceil(F.sum("_n") / MOST_HOT_KEYS)).alias("_size"))
    keys = [key] if isinstance(key, str) else key
    return (counts.crossJoin(F.broadcast(size)).filter("_n > _size")
            .select(*keys, F.ceil(F.col("_n") / F.col("_size")).cast("int").alias("_buckets")))


def deal(many: DataFrame, few: DataFrame, key: str | list[str], deal_by: str, rows_per_bucket: int,
         counts: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """``many`` and ``few`` with ``_bucket``: rows of ``many`` that share a frequent key are dealt
    over buckets by the hash of ``deal_by``, rows of ``few`` are repeated for every bucket.

    ``counts`` may give the rows of ``many`` per key, as ``_n``, where they are known.
    """
    keys = [key] if isinstance(key, str) else key
    if counts is None:
        counts = many.groupBy(*keys).agg(F.count("*").alias("_n"))
    hot = F.broadcast(hot_keys(counts, keys, rows_per_bucket))
    buckets = F.coalesce("_buckets", F.lit(1))
    dealt = (many.join(hot, keys, "left")
             .withColumn("_bucket", F.pmod(F.xxhash64(deal_by), buckets).cast("int")).drop("_buckets"))
    repeated = (few.join(hot, keys, "left")
                .withColumn("_bucket", F.explode(F.sequence(F.lit(0), buckets - 1))).drop("_buckets"))
    return dealt, repeated


def bucketed_join(many: DataFrame, few: DataFrame, key: str | list[str], deal_by: str, rows_per_bucket: int,
                  counts: DataFrame | None = None) -> DataFrame:
    """Inner join of ``many`` and ``few`` on one or more key columns, dealt over buckets as in ``deal``."""
    dealt, repeated = deal(many, few, key, deal_by, rows_per_bucket, counts)
    return dealt.join(repeated, [*([key] if isinstance(key, str) else key), "_bucket"]).drop("_bucket")
