"""Short codes for vectors: each part is replaced by the nearest entry of its codebook.

Parts and entries are turned by an integer Walsh-Hadamard transform, which multiplies
squared distances by the number of its rows and gathers most of a difference in the rows
of few sign changes. Squared differences are added up row by row in that order; an entry
whose sum passes the distance of one already known is dropped. All numbers are whole, so
results are exact.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrule.llm.vectors import usable, whole_numbers, widest

#: Rows coded together.
ROWS = 2048


def walsh_hadamard(size: int) -> np.ndarray:
    """The transform of at least ``size`` rows, a power of two, by rising number of sign changes."""
    rows = np.ones((1, 1), dtype=np.int64)
    while len(rows) < size:
        rows = np.block([[rows, rows], [rows, -rows]])
    return rows[np.argsort((rows[:, 1:] != rows[:, :-1]).sum(axis=1))]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry of each part, the lowest of equally near ones, and its squared distance."""
    turn = walsh_hadamard(parts.shape[1])
    parts, entries = parts @ turn[:, :parts.shape[1]].T, entries @ turn[:, :entries.shape[1]].T
    sums = np.subtract.outer(parts[:, 0], entries[:, 0]) ** 2
    known = ((parts - entries[sums.argmin(axis=1)]) ** 2).sum(axis=1)
    row, entry = np.nonzero(sums <= known[:, None])
    sums = sums[row, entry]
    for i in range(1, len(turn)):
        sums += (parts[row, i] - entries[entry, i]) ** 2
        left = sums <= known[row]
        row, entry, sums = row[left], entry[left], sums[left]
    # What is left of a row stands together, by rising entry.
    best = np.minimum.reduceat(sums, np.flatnonzero(np.diff(row, prepend=-1))) if len(row) else sums
    row, entry = (x[sums == best[row]] for x in (row, entry))
    return entry[np.flatnonzero(np.diff(row, prepend=-1))], best // len(turn)


class PartedVectors:
    """Vectors cut into equal parts, as whole numbers."""

    def __init__(self, vectors: DataFrame, parts: int):
        self.parts = parts
        vector = F.col("embedding").cast("array<double>")
        self.rows = vectors.withColumn("embedding", vector).where(usable("embedding"))
        self.width = max(1, -(-widest(self.rows, "embedding") // parts))
        self.limit = math.isqrt(2**62 // (8 * self.width * self.width * parts))

    def read(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                part = batch.slice(first, ROWS)
                yield part, self.cut(part.column("embedding"))

    def cut(self, column: pa.Array) -> np.ndarray:
        """An array of rows, parts and components."""
        return whole_numbers(column, self.parts * self.width, self.limit).reshape(-1, self.parts, self.width)

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "rows"}


def _entry_sums(parted: PartedVectors, codebooks: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, times = np.zeros_like(codebooks), np.zeros(codebooks.shape[:2], dtype=np.int64)
        for _, rows in parted.read(batches):
            for p, entries in enumerate(codebooks):
                entry, _ = nearest_entries(rows[:, p], entries)
                np.add.at(sums[p], entry, rows[:, p])
                times[p] += np.bincount(entry, minlength=len(entries))
        part, entry = np.nonzero(times)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(times[part, entry]),
             pa.array(list(sums[part, entry]), pa.list_(pa.int64()))], names=["part", "entry", "n", "sums"])
    return run


def fit_codebooks(parted: PartedVectors, entries: int = 64, rounds: int = 2) -> np.ndarray:
    """Codebooks by part, entry and component. They start as the vectors of the smallest
    vec_ids; each round moves an entry to the mean of its parts, rounded down. With fewer
    vectors there are fewer entries."""
    first = parted.rows.select("embedding").orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).toArrow()
    codebooks = np.ascontiguousarray(parted.cut(first["embedding"].combine_chunks()).transpose(1, 0, 2))
    for _ in range(rounds if codebooks.size else 0):
        sums = (parted.rows.select("embedding")
                .mapInArrow(_entry_sums(parted, codebooks), "part int, entry int, n bigint, sums array<bigint>")
                .groupBy("part", "entry").agg(F.sum("n"), *[F.sum(F.col("sums")[i]) for i in range(parted.width)]))
        for part, entry, n, *total in sums.collect():              # one row per entry at most
            codebooks[part, entry] = [x // n for x in total]
    return codebooks


def encode(parted: PartedVectors, codebooks: np.ndarray, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of every usable vector, its ``code`` (one byte per part) and ``error``,
    the squared distance to what the code stands for."""
    columns = parted.rows.select(*keep, "embedding")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns.schema if f.name in keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows in parted.read(batches):
            found = [nearest_entries(rows[:, p], entries) for p, entries in enumerate(codebooks)]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in keep], pa.array([c.tobytes() for c in codes], pa.binary()),
                 pa.array(sum(error for _, error in found), pa.int64())], names=[*keep, "code", "error"])

    return columns.mapInArrow(run, f"{schema}, code binary, error bigint")


def digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimals with commas between."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> DataFrame:
    """``vec_id, label, code, error, codebooks_sha256`` for the rows of ``vectors(vec_id, embedding, label)``.

    Components are multiplied by 256 and rounded down first. Vectors that are null or hold
    null or infinite components or NaN are dropped. Shorter vectors are filled with zeros, and so are
    all if ``parts`` doesn't divide their length. Repeated rows are coded each. At most 256 ``entries``.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code byte tells apart 1 to 256 entries")
    parted = PartedVectors(vectors, parts)
    codebooks = fit_codebooks(parted, entries, rounds)
    return encode(parted, codebooks, ["vec_id", "label"]).withColumn("codebooks_sha256", F.lit(digest(codebooks)))
