"""Packing token sequences into training windows of equal size.

Documents are cut into whole windows; what is left over is cut into pieces and packed
in batches by multiway differencing (Karmarkar and Karp). Every piece starts as a
partial partition: one window holding it, the others empty. The two partitions with
the largest differences are merged, fullest windows onto emptiest, until one is left,
whose windows are nearly equal. If one of them exceeds the capacity, the batch is
packed again with one window more.

Tokenizing, packing and writing happen in one pass; nothing is shuffled.
"""

from __future__ import annotations

import base64
import heapq
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ferrule.llm.words import utf8

CAPACITY = 1024
#: Leftovers are cut to this length, so that windows can be filled evenly.
PIECE = 256
#: Windows packed together.
BATCH = 64

_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same cuts for texts without two spaces in a row, and much faster.
_FAST_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?(?:\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+)|\s"""
_TWO_SPACES = re.compile(r"\s\s")
#: Longer runs of white space go through the slower library, whose matching needs no stack.
LONGEST_SPACE = 100_000


class ByteTokenizer:
    """Byte-level BPE from a rank file. Names of special tokens in a text become their ids; they
    are listed in the tokenizer's JSON file beside the rank file."""

    def __init__(self, ranks_path: str):
        with open(ranks_path, "rb") as file:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}
        self.json_path = os.path.splitext(ranks_path)[0] + ".json"
        with open(self.json_path, encoding="utf-8") as file:
            special = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
        self.full, self.fast = (tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)
                                for name, pattern in (("full", _PATTERN), ("fast", _FAST_PATTERN)))

    def ids(self, text: str) -> list[int]:
        if not _TWO_SPACES.search(text):
            return self.fast.encode(text, allowed_special="all")
        if len(text) > LONGEST_SPACE and any(m.end() - m.start() > LONGEST_SPACE for m in re.finditer(r"\s+", text)):
            return Tokenizer.from_file(self.json_path).encode(text, add_special_tokens=False).ids
        return self.full.encode(text, allowed_special="all")


def differencing(sizes: list[int], windows: int) -> list[list[int]]:
    """Indexes of ``sizes`` in ``windows`` groups of nearly equal sums."""
    heap = []
    for i, size in enumerate(sizes):
        heap.append((-size, i, [(size, (i,))] + [(0, ())] * (windows - 1)))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, order, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        merged = [(x[0] + y[0], x[1] + y[1]) for x, y in zip(a, reversed(b))]
        merged.sort(key=lambda w: -w[0])
        heapq.heappush(heap, (merged[-1][0] - merged[0][0], order, merged))
    return [list(members) for _, members in heap[0][2]] if heap else []


def fill_windows(sizes: list[int], capacity: int) -> list[list[int]]:
    """As few groups as differencing keeps within ``capacity``; no size may exceed it."""
    windows = -(-sum(sizes) // capacity)
    while True:
        groups = differencing(sizes, windows)
        if all(sum(sizes[i] for i in g) <= capacity for g in groups):
            return [g for g in groups if g]
        windows += 1


def pack_documents(documents: DataFrame, ranks_path: str, capacity: int = CAPACITY) -> DataFrame:
    """All tokens of ``documents(doc_id, text)`` in sequences of at most ``capacity``.

    One row per piece: ``doc_id, start`` (tokens of the document before it), ``length``,
    ``ids`` (32-bit little-endian), ``doc_tokens``, ``sequence_id``, ``offset`` (place in the
    sequence, gapless from 0). Each document ends with token 0, so a null or empty text
    is that token alone. Repeated rows are packed each. ``ranks_path`` is a rank file
    with its JSON file beside it, which all workers can read.
    """
    schema = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
              "sequence_id bigint, offset bigint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer(ranks_path)
        sequence = TaskContext.get().partitionId() << 33
        rows, waiting, n_waiting = [], [], 0

        def pack() -> None:
            nonlocal sequence
            for group in fill_windows([len(w[2]) // 4 for w in waiting], capacity):
                offset = 0
                for i in group:
                    doc_id, start, ids, total = waiting[i]
                    rows.append((doc_id, start, len(ids) // 4, ids, total, sequence, offset))
                    offset += len(ids) // 4
                sequence += 1
            waiting.clear()

        def out() -> pa.RecordBatch:
            kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            columns = zip(*rows) if rows else [()] * 7
            batch = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)
            rows.clear()
            return batch

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = tokenizer.ids((text.as_py() or b"").decode("utf-8", "replace")) + [0]
                raw, total = np.array(ids, dtype="<u4").tobytes(), len(ids)
                whole = total // capacity * capacity
                for start in range(0, whole, capacity):
                    rows.append((doc_id, start, capacity, raw[4 * start:4 * (start + capacity)], total, sequence, 0))
                    sequence += 1
                for start in range(whole, total, PIECE):
                    waiting.append((doc_id, start, raw[4 * start:4 * (start + PIECE)], total))
                    n_waiting += len(waiting[-1][2]) // 4
                if n_waiting >= BATCH * capacity:
                    pack()
                    n_waiting = 0
                if len(rows) >= 5000:
                    yield out()
        pack()
        yield out()

    return documents.select("doc_id", utf8("text").alias("text")).mapInArrow(run, schema)
