"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ferrule.llm import decontaminate, near_duplicates, packing, quality, secret_scan
from ferrule.llm.jobs import ranks_path
from ferrule.llm.stored import stored
from ferrule.plans.tables import table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    return quality.keep_good(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return decontaminate.without_benchmark(docs, table(spark, tables_dir, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts replaced."""
    return secret_scan.redact_secrets(docs, ranks_path())


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens in sequences of equal size."""
    return packing.pack_documents(docs, ranks_path())


STAGES = [("quality rules", quality_rules), ("near dedup", near_dedup), ("decontamination", decontamination),
          ("secret scans", secrets), ("packing", pack)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each one's result is written and read again by the next."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
