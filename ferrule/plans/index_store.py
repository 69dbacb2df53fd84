"""A stored page index that grows by segments.

Each batch of pages is written as a segment of its own, postings and page statistics, so
a batch costs what its own pages cost. A page sent again stays in its old segment; readers
take every page from the newest segment that has it. Now and then neighboring segments
are merged into one, which drops their replaced pages and keeps the number of segments
small: after ``merge_every`` batches those are merged, after ``merge_every`` merged ones
these, and so on. The first batch is usually a whole collection and stays as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.operators import text_index as ti
from ferrule.plans.store import children, committed

_SCHEMAS = {"postings": "term string, doc_id string, positions array<int>, batch int",
            "page_stats": "doc_id string, total_words int, batch int"}


class IndexStore:
    """Flat postings and page statistics under ``path``, updated batch by batch.

    Segments are folders ``<first batch>-<last batch>``. A segment counts once its
    ``page_stats`` are committed, so an interrupted batch or merge is written again. No
    folder is deleted: merged segments just stop being read.
    """

    def __init__(self, spark: SparkSession, path: str, merge_every: int = 8):
        self.spark, self.path, self.merge_every = spark, path.rstrip("/"), merge_every

    def segments(self, first: int = 0, last: int | None = None) -> list[tuple[int, int]]:
        """The widest committed segments from batch ``first`` to ``last``, in order."""
        named = [tuple(map(int, name.split("-"))) for name in children(self.spark, self.path)
                 if name.replace("-", "").isdigit()]
        found: list[tuple[int, int]] = []
        for a, b in sorted(named, key=lambda s: (s[0], -s[1])):
            inside = a >= first and (last is None or b <= last)
            if inside and (not found or a > found[-1][1]) and committed(self.spark, f"{self._folder(a, b)}/page_stats"):
                found.append((a, b))
        return found

    def upsert(self, docs: DataFrame, batch: int | None = None) -> int:
        """Add the pages ``docs(doc_id, text)``, each once; they replace older versions.

        Batches are numbered from 0. With ``batch`` given, one that is stored already
        changes nothing, so a batch can safely be sent again. Returns the last batch.
        """
        done = self.segments()
        last = done[-1][1] if done else -1
        if batch is None or batch > last:
            last = last + 1 if batch is None else batch
            postings = ti.postings(ti.term_occurrences(docs))
            self._write(last, last, postings.withColumn("batch", F.lit(last)),
                        ti.document_lengths(docs).withColumn("batch", F.lit(last)))
        size = self.merge_every
        while last and last % size == 0:
            parts = self.segments(last - size + 1, last)
            if len(parts) > 1:
                self._write(last - size + 1, last, self._newest(parts, "postings"), self._newest(parts, "page_stats"))
            size *= self.merge_every
        return last

    def postings(self) -> DataFrame:
        """``(term, doc_id, positions)`` of all pages as last sent."""
        return self._newest(self.segments(), "postings").drop("batch")

    def page_stats(self) -> DataFrame:
        """``(doc_id, total_words)`` of all pages as last sent."""
        return self._newest(self.segments(), "page_stats").drop("batch")

    def _folder(self, first: int, last: int) -> str:
        return f"{self.path}/{first:06d}-{last:06d}"

    def _read(self, segments: list[tuple[int, int]], name: str) -> DataFrame:
        if not segments:
            return self.spark.createDataFrame([], _SCHEMAS[name])
        return self.spark.read.schema(_SCHEMAS[name]).parquet(*[f"{self._folder(*s)}/{name}" for s in segments])

    def _newest(self, segments: list[tuple[int, int]], name: str) -> DataFrame:
        rows = self._read(segments, name)
        if len(segments) < 2:
            return rows
        # Only pages that several segments hold are looked up, usually a short list.
        again = (self._read(segments, "page_stats").groupBy(F.col("doc_id").alias("page"))
                 .agg(F.max("batch").alias("newest"), F.count("*").alias("n")).where("n > 1"))
        return rows.join(again, (F.col("doc_id") == F.col("page")) & (F.col("batch") < F.col("newest")), "left_anti")

    def _write(self, first: int, last: int, postings: DataFrame, page_stats: DataFrame) -> None:
        """Postings in ranges of terms, so that a lookup reads few row groups. The statistics
        come last: they commit the segment."""
        folder, order = self._folder(first, last), ["term", "doc_id"]
        (postings.repartitionByRange(*order).sortWithinPartitions(*order)
         .write.mode("overwrite").parquet(f"{folder}/postings"))
        page_stats.write.mode("overwrite").parquet(f"{folder}/page_stats")
