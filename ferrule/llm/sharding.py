"""Sharding over fixed virtual slots.

A record's hash picks one of a few thousand slots, for good. A small versioned map
says which shard holds each slot. Rebalancing, or adding a shard, edits only that
map: slots move whole, most of them stay, and no record is hashed anew.

Everything here is DataFrame and SQL work. The map has ``SLOTS`` rows at most,
whatever the size of the data, and is the only thing handled in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrule.llm.stored import stored

SLOTS = 4096


def slot_of(*columns: str) -> Column:
    """The record's virtual slot. Nulls count as absent values."""
    return F.pmod(F.xxhash64(*columns), F.lit(SLOTS)).cast("int")


def slot_sizes(records: DataFrame) -> DataFrame:
    """Rows and bytes of each slot in use, from ``records(slot, size)``."""
    return records.groupBy("slot").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes"))


def rebalance(sizes: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """Next version of the map ``(version, slot, shard)`` for ``shards`` shards.

    A shard keeps its largest slots up to its fair share of the bytes. The other
    slots, and those of ``current`` shards that are no more, go one by one, largest
    first, to the shard with the fewest bytes. Slots without records keep their
    shard or go to slot modulo shards. Ties fall to the lower slot and shard.
    """
    spark = sizes.sparkSession
    slots = spark.range(SLOTS).select(F.col("id").cast("int").alias("slot"))
    if current is None:
        current = slots.select(F.lit(0).alias("version"), "slot", F.lit(None).cast("int").alias("shard"))
    known = (slots.join(current, "slot", "left").join(sizes, "slot", "left")
             .select("slot", F.coalesce("version", F.lit(0)).alias("version"),
                     F.when(F.col("shard") < shards, F.col("shard")).alias("old"),
                     F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes")))
    # One row holding the whole map, largest slots first; its length is SLOTS.
    whole = known.agg(F.max("version").alias("version"), F.sum("bytes").alias("total"),
                      F.sort_array(F.collect_list(F.struct((-F.col("bytes")).alias("minus"), "slot", "old"))).alias("entries"))
    keep = f"""aggregate(entries,
        named_struct('load', array_repeat(0L, {shards}), 'kept', cast(array() as array<boolean>)),
        (s, x) -> named_struct(
            'load', if(x.old is not null and s.load[x.old] - x.minus <= ceil(total / {shards}),
                       transform(s.load, (v, i) -> if(i = x.old, v - x.minus, v)), s.load),
            'kept', array_append(s.kept, x.old is not null and s.load[x.old] - x.minus <= ceil(total / {shards}))))"""
    deal = f"""aggregate(zip_with(entries, kept.kept, (x, k) -> named_struct('minus', x.minus, 'slot', x.slot, 'old', if(k, x.old, null))),
        named_struct('load', kept.load, 'shards', cast(array() as array<int>)),
        (s, x) -> named_struct(
            'load', if(x.old is null, transform(s.load, (v, i) -> if(i = array_position(s.load, array_min(s.load)) - 1, v - x.minus, v)), s.load),
            'shards', array_append(s.shards, coalesce(x.old, if(x.minus = 0, pmod(x.slot, {shards}),
                                   cast(array_position(s.load, array_min(s.load)) - 1 as int))))))"""
    return (whole.withColumn("kept", F.expr(keep)).withColumn("dealt", F.expr(deal))
            .select((F.col("version") + 1).alias("version"),
                    F.inline(F.arrays_zip(F.col("entries.slot").alias("slot"), F.col("dealt.shards").alias("shard")))))


def store_map(slot_map: DataFrame, path: str) -> None:
    """Add a version of the map to the ones under ``path``."""
    slot_map.write.mode("append").partitionBy("version").parquet(path)


def load_map(spark, path: str, version: int | None = None) -> DataFrame:
    """A stored version of the map, the latest by default."""
    maps = spark.read.schema("slot int, shard int, version int").parquet(path)
    wanted = maps.agg(F.max("version").alias("v")) if version is None else spark.range(1).select(F.lit(version).alias("v"))
    return maps.join(wanted, F.col("version") == F.col("v"), "left_semi").select("version", "slot", "shard")


def place(records: DataFrame, slot_map: DataFrame, sizes: DataFrame) -> DataFrame:
    """``records`` with ``shard`` and ``position``: their place in it, from 0 without gaps.

    A record's position is the number of rows in the shard's earlier slots plus its
    rank in its own slot, so no task numbers a whole shard.
    """
    from pyspark.sql import Window
    by_slot = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = (slot_map.join(sizes, "slot")                       # SLOTS rows at most
              .select("slot", "shard", F.coalesce(F.sum("rows").over(by_slot), F.lit(0)).alias("first")))
    ranked = records.withColumn("rank", F.row_number().over(Window.partitionBy("slot").orderBy("doc_id", "text_crc32")))
    return (ranked.join(F.broadcast(starts), "slot")
            .withColumn("position", F.col("first") + F.col("rank") - 1).drop("first", "rank"))


def shard_documents(documents: DataFrame, shards: int = 8) -> DataFrame:
    """Every row of ``documents(doc_id, text)`` in one of ``shards`` shards of nearly
    equal bytes: ``doc_id, size`` (UTF-8 bytes plus 1; a null text has none),
    ``text_crc32``, ``virtual_slot``, ``shard``, ``position``.

    Only a slot as large as a shard's fair share (one giant document) can make
    sizes differ much. Repeated rows have positions of their own.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    records = documents.select("doc_id", (F.octet_length(text).cast("bigint") + 1).alias("size"),
                               F.crc32(text.cast("binary")).alias("text_crc32"),
                               slot_of("doc_id", "text").alias("slot"))
    sizes = stored(slot_sizes(records), "slot-sizes")
    slot_map = stored(rebalance(sizes, shards), "slot-map")
    return place(records, slot_map, sizes).withColumnRenamed("slot", "virtual_slot")
