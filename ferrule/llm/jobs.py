"""The operators applied to a folder of tables, with digests of long results."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.llm import (decontaminate, importance, language_model, near_duplicates, packing, quality, secret_scan,
                         sharding, token_counts, vector_codes, vector_search)
from ferrule.llm.stored import stored
from ferrule.plans.tables import table


def ranks_path(tokenizer_dir: str | None = None) -> str:
    """The rank file of the byte-level tokenizer, in ``tokenizer_dir`` or the folder that the
    environment variable TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the quality rules of their language and source."""
    return quality.quality_verdicts(table(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unigram token counts of all documents."""
    return token_counts.count_tokens(table(spark, tables_dir, "documents"), ranks_path())


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents over eight shards of nearly equal bytes."""
    placed = sharding.shard_documents(table(spark, tables_dir, "documents"), 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("position").cast("bigint").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
                         "virtual_slot")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark."""
    found = decontaminate.benchmark_matches(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.drop("document_key")


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 80% of their four-word shingles."""
    return near_duplicates.near_duplicates(table(spark, tables_dir, "documents"), width=4)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token sequences of at most 1024, with a checksum for the tokens of each piece."""
    pieces = packing.pack_documents(table(spark, tables_dir, "documents"), ranks_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds secrets, and how many of each fixed kind."""
    found = table(spark, tables_dir, "documents").select("doc_id", secret_scan.secret_spans("text", ranks_path()).alias("s"))
    say = "array_join(transform({}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')"
    count = [F.expr(f"cast(size(filter(s, x -> x.kind = '{k}')) as bigint)").alias(f"n_{k}") for k in secret_scan.KINDS]
    return found.select("doc_id", *count[:3],
                        F.sha2(F.expr(say.format("filter(s, x -> x.kind <> 'guess')")), 256).alias("base_sha256"),
                        F.expr(say.format("s")).alias("spans"), count[3])


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities of all documents under a language model trained on most of them."""
    return language_model.score_documents(table(spark, tables_dir, "documents"))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark."""
    return importance.resample(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most similar vectors of every fiftieth one."""
    return vector_search.most_similar(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def coded_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All vectors as codes of 16 bytes, with the errors summed per label."""
    coded = stored(vector_codes.compress(table(spark, tables_dir, "embeddings")), "vector-codes")
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", "codebooks_sha256")
