"""Intermediate tables that survive a lost executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ferrule.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back,
    so that later steps start from files every executor sees."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
