"""Written tables that a rerun can trust.

A Spark write commits its files at the end of the job and then leaves a
``_SUCCESS`` marker, so a folder with the marker is complete and one without it
is an interrupted attempt that the next write replaces. Paths go through
Hadoop's FileSystem API, so they can live on any store the cluster mounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How tables of very long texts are written. Spark unpacks up to 4096 rows of a row group at
#: once, which would be gigabytes of text, so a row group has few rows. Texts that repeat most
#: of the ones before them, as page lists of the same word do, shrink to a hundredth.
LONG_TEXTS = {"compression": "zstd", "parquet.block.row.count.limit": "256"}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a completely written table."""
    fs, p = _fs(spark, path.rstrip("/") + "/_SUCCESS")
    return bool(fs.exists(p))


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is missing)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def _by_ranges(df: DataFrame, keys: DataFrame, range_by: list[str], n: int) -> DataFrame:
    """``df`` in ``n`` partitions of ascending key ranges that hold equal shares of ``keys``."""
    key = F.struct(*range_by)
    firsts = keys.repartitionByRange(n, *range_by).groupBy(F.spark_partition_id()).agg(F.min(key).alias("key")).collect()
    bounds = F.array(*[F.struct(*[F.lit(r.key[c]).alias(c) for c in range_by]) for r in firsts])
    # Keys below the first bound belong to the first range as well.
    place = F.greatest(F.lit(0), F.size(F.filter(bounds, lambda b: b <= key)) - 1)
    return df.repartitionById(n, place) if firsts else df


def write_once(df: DataFrame, path: str, *, sort_by=None, range_by=None, partitions=None,
               keys: DataFrame | None = None, options: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` unless ``path`` is already committed; return the stored table.

    ``range_by`` lays the rows out in key ranges (each file covers one range, so
    readers skip row groups by key); ``sort_by`` orders rows inside each file. Spark would
    compute ``df`` an extra time to find the ranges; they are taken from ``keys`` instead if
    this is given, a stored table with the same key columns. ``options`` are those of Spark's
    Parquet writer.
    """
    spark = df.sparkSession
    if not committed(spark, path):
        out = df
        if range_by:
            n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
            out = out.repartitionByRange(n, *range_by) if keys is None else _by_ranges(out, keys, range_by, n)
        if sort_by:
            out = out.sortWithinPartitions(*sort_by)
        out.write.mode("overwrite").options(**(options or {})).parquet(path)
    return spark.read.parquet(path)
