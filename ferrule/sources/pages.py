"""Pages: named documents whose text is indexed.

Pages come either from a table of fetched files (``page_name``, ``body``) or from a
folder with one file per page. Names are kept exactly, case and punctuation
included; empty bodies are pages with zero words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def pages_from_table(page_file: DataFrame, name_col: str = "page_name",
                     body_col: str = "body") -> DataFrame:
    """``(doc_id string, text string)`` from a table of page files."""
    return page_file.select(F.col(name_col).alias("doc_id"),
                            F.coalesce(F.col(body_col), F.lit("")).alias("text"))


def read_page_folder(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, text)`` with one row per file of a folder, read whole as UTF-8.

    File readers skip zero-length files, but an empty file is a page with no
    words, so those are added back from the folder listing (names only, the
    same listing the reader makes). Spark's readers hide names starting with ``_`` or
    ``.``; rather than lose such pages, this raises an error. They can be read through
    ``pages_from_table``.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    listed = [(str(st.getPath().getName()), st.getLen()) for st in fs.listStatus(root) if st.isFile()]
    hidden = [name for name, _ in listed if name.startswith(("_", "."))
              and not (name.startswith(".") and name.endswith(".crc"))]
    if hidden:
        raise ValueError(f"page names that file readers hide: {', '.join(sorted(hidden)[:5])}")
    files = spark.read.format("binaryFile").load(path)
    name = F.regexp_extract(F.col("path"), r"([^/]+)$", 1)
    read = files.select(
        name.alias("doc_id"),
        F.coalesce(F.decode(F.col("content"), "UTF-8"), F.lit("")).alias("text"))
    empty = [(name, "") for name, size in listed if size == 0]
    if not empty:
        return read
    return read.unionByName(spark.createDataFrame(empty, "doc_id string, text string"))


def missing_pages(actions: DataFrame, docs: DataFrame) -> DataFrame:
    """Distinct page names of ``add`` actions that match no document (case-sensitive)."""
    names = actions.filter(F.col("op") == "add").select(F.col("page").alias("doc_id")).distinct()
    return (names.join(docs.select("doc_id"), "doc_id", "left_anti")
            .select(F.col("doc_id").alias("page")))
