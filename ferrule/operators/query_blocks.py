"""Answering many queries over many pages, block by block.

A common word is asked by many queries and stands in most pages, so a join by word has far
more rows than queries and pages together. Here a block of pages meets a block of queries
in one task, which matches them all at once, and only answers leave it.

Queries are ``(query_id, terms array<string>, ...)``, pages are rows ``(doc_id, term, ...)``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUERIES_PER_BLOCK = 1 << 16
#: Pages met at once where every answer is listed, and where few answers leave a block.
PAGES_LISTED = 256
PAGES_SEARCHED = 4096
#: Page names that a task lists before it passes them on.
NAMES_PER_BATCH = 1 << 20


def by_blocks(queries: DataFrame, pages: DataFrame, answer: Callable[[pa.Table, pa.Table], pa.Table], schema: str,
              pages_per_block: int, queries_per_block: int = QUERIES_PER_BLOCK) -> DataFrame:
    """What ``answer(queries, pages)`` returns for every block of queries and every block of pages."""
    query_blocks = queries.agg(F.greatest(F.lit(1), F.ceil(F.count("*") / queries_per_block)).cast("int").alias("_nq"))
    page_blocks = pages.agg(F.greatest(F.lit(1), F.ceil(F.approx_count_distinct("doc_id") / pages_per_block)).cast("int").alias("_np"))
    blocks = F.broadcast(query_blocks.crossJoin(page_blocks))
    dealt = (queries.crossJoin(blocks).withColumn("_q", F.pmod(F.xxhash64("query_id"), "_nq").cast("int"))
             .withColumn("_p", F.explode(F.sequence(F.lit(0), F.col("_np") - 1))).drop("_nq", "_np"))
    met = (pages.crossJoin(blocks).withColumn("_p", F.pmod(F.xxhash64("doc_id"), "_np").cast("int"))
           .withColumn("_q", F.explode(F.sequence(F.lit(0), F.col("_nq") - 1))).drop("_nq", "_np"))
    return dealt.groupBy("_q", "_p").cogroup(met.groupBy("_q", "_p")).applyInArrow(answer, schema)


class _Block:
    """Queries and pages of a block with terms and pages as numbers; pages count in order of doc_id."""

    def __init__(self, queries: pa.Table, pages: pa.Table):
        terms = queries["terms"].combine_chunks()
        lengths = pc.fill_null(pc.list_value_length(terms), 0).to_numpy(zero_copy_only=False)
        words = terms.flatten()
        vocabulary = pc.unique(words)
        self.n_terms = len(vocabulary)
        self.query = np.repeat(np.arange(len(terms)), lengths)
        self.word = pc.index_in(words, vocabulary).to_numpy(zero_copy_only=False).astype(np.int64)
        term = pc.index_in(pages["term"].combine_chunks(), vocabulary)
        self.pages = pages.filter(pc.is_valid(term))
        self.term = term.drop_null().to_numpy(zero_copy_only=False).astype(np.int64)
        names = pc.unique(self.pages["doc_id"].combine_chunks())
        self.names = names.take(pc.sort_indices(names))
        self.page = pc.index_in(self.pages["doc_id"].combine_chunks(), self.names).to_numpy(zero_copy_only=False).astype(np.int64)


def _grouped(keys: np.ndarray, values: np.ndarray, n: int) -> list[np.ndarray]:
    """The values of each key from 0 to ``n - 1``."""
    return np.split(values[np.argsort(keys, kind="stable")], np.cumsum(np.bincount(keys, minlength=n))[:-1]) if n else []


def _lists(values: pa.Array, picked: list[np.ndarray]) -> pa.Array:
    """One list per element of ``picked``: the values at its indexes."""
    ends = np.cumsum([0, *map(len, picked)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, values.take(pa.array(np.concatenate([np.empty(0, np.int32), *picked]))))


def _matches(queries: pa.Table, pages: pa.Table) -> pa.Table:
    """For each page the queries of which it holds at least ``need`` terms."""
    block = _Block(queries, pages)
    asking = _grouped(block.word, block.query, block.n_terms)
    need = queries["need"].to_numpy()
    found = []
    for terms in _grouped(block.page, block.term, len(block.names)):
        held = np.bincount(np.concatenate([asking[t] for t in terms]), minlength=len(need))
        found.append(np.flatnonzero(held >= need).astype(np.int32))
    return pa.table({"doc_id": block.names, "query_ids": _lists(queries["query_id"].combine_chunks(), found)})


def matches(queries: DataFrame, pages: DataFrame, queries_per_block: int = QUERIES_PER_BLOCK) -> DataFrame:
    """``(query_id, doc_id)`` where the page holds at least ``need`` of the query's distinct terms."""
    found = by_blocks(queries.where("need > 0"), pages.select("doc_id", "term"), _matches,
                      f"doc_id string, query_ids array<{dict(queries.dtypes)['query_id']}>", PAGES_LISTED, queries_per_block)
    return found.select(F.explode("query_ids").alias("query_id"), "doc_id")


def _found(parts: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For each query the pages that it finds in a block, as one bit per page in order of doc_id.
    The names of these pages come once for each part of the queries."""
    def found(queries: pa.Table, pages: pa.Table) -> pa.Table:
        names = pc.unique(pages["doc_id"].combine_chunks())
        names = names.take(pc.sort_indices(names))
        bits, ids, copies = [], queries.slice(0, 0), 0
        if len(names):
            number, copies = pages["_p"][0].as_py(), parts if pages["_q"][0].as_py() == 0 else 0
        if len(names) and len(queries):
            block = _Block(queries, pages)
            page = pc.index_in(block.pages["doc_id"].combine_chunks(), names).to_numpy(zero_copy_only=False)
            held = np.zeros((block.n_terms, -(-len(names) // 8)), np.uint8)
            np.bitwise_or.at(held, (block.term, page >> 3), (128 >> (page & 7)).astype(np.uint8))
            first = np.unique(block.query, return_index=True)[1]
            asked = held[block.word]
            both = [fold.reduceat(asked, first) for fold in (np.bitwise_and, np.bitwise_or)]
            answers = np.where(queries["every"].to_numpy()[:, None], *both)
            some = answers.any(axis=1)
            bits, ids = [a.tobytes() for a in answers[some]], queries.filter(pa.array(some))
        columns = {"_part": pa.array(range(copies), pa.int32()), "query_id": pa.nulls(copies, queries["query_id"].type),
                   "mode": pa.nulls(copies, pa.string()), "bits": pa.nulls(copies, pa.binary())}
        rows = pa.concat_tables([pa.table(columns), ids.select(["_part", "query_id", "mode"]).append_column("bits", pa.array(bits, pa.binary()))])
        listed = _lists(names, [np.arange(len(names))] * copies + [np.empty(0, np.int64)] * len(bits))
        return (rows.append_column("block", pa.array([number] * len(rows) if len(rows) else [], pa.int32()))
                .append_column("names", listed))
    return found


def answers(queries: DataFrame, pages: DataFrame, queries_per_block: int = QUERIES_PER_BLOCK) -> DataFrame:
    """``(query_id, mode, n_pages, pages)``: the sorted pages that hold one (mode ``any``) or every one
    (``all``) of a query's distinct terms.

    An answer can name every page. So what a query finds in a block of pages is moved as one bit
    per page, and names take their place only where the whole answer is put together. A task
    holds the names of all pages, no more than a single answer may have.
    """
    parts = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    types = dict(queries.dtypes)
    dealt = queries.withColumn("_part", F.pmod(F.xxhash64("query_id"), F.lit(parts)).cast("int"))
    asking = dealt.where("size(terms) > 0 AND mode IN ('any', 'all')").withColumn("every", F.col("mode") == "all").distinct()
    found = by_blocks(asking, pages.select("doc_id", "term"), _found(parts),
                      f"_part int, query_id {types['query_id']}, mode string, bits binary, block int, names array<string>",
                      PAGES_SEARCHED, queries_per_block)
    rows = found.withColumn("kind", F.when(F.col("bits").isNull(), 0).otherwise(2)).unionByName(
        dealt.select("_part", "query_id", "mode", F.lit(1).alias("kind")), allowMissingColumns=True)
    # Names come first, then the queries one by one.
    ordered = rows.repartitionById(parts, "_part").sortWithinPartitions(F.col("kind") > 0, "query_id", "mode", "kind", "block")
    return ordered.mapInArrow(_listed, f"query_id {types['query_id']}, mode string, n_pages bigint, pages array<string>")


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for batch in batches:
            plain = (batch[c].to_pylist() for c in ("kind", "query_id", "mode", "block", "bits"))
            yield from zip(*plain, batch["names"], [batch["query_id"].type] * batch.num_rows)

    def batch_of(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        ids, modes, picked = zip(*done)
        return pa.record_batch([pa.array(ids, kind), pa.array(modes, pa.string()), pa.array(map(len, picked), pa.int64()),
                                _lists(names, picked)], ["query_id", "mode", "n_pages", "pages"])

    names, order, span = pa.array([], pa.string()), np.empty(0, np.int64), {}
    done, size, id_type = [], 0, None
    for (is_query, query_id, mode), group in groupby(rows(), lambda r: (r[0] > 0, r[1], r[2])):
        if not is_query:
            blocks = [(r[3], r[5].values) for r in group]
            ends = np.cumsum([len(v) for _, v in blocks]).tolist()
            span = {b: slice(end - len(v), end) for (b, v), end in zip(blocks, ends)}
            names = pa.concat_arrays([v for _, v in blocks])
            order = pc.sort_indices(names).to_numpy()
            names = names.take(pa.array(order))
            continue
        held, copies = np.zeros(len(order), bool), 0
        for kind, _, _, block, bits, _, id_type in group:
            if kind == 1:
                copies += 1
            else:
                at = span[block]
                held[at] |= np.unpackbits(np.frombuffer(bits, np.uint8), count=at.stop - at.start).astype(bool)
        picked = np.flatnonzero(held[order]).astype(np.int32)
        for _ in range(copies):
            done.append((query_id, mode, picked))
            size += len(picked) + 1
            if size > NAMES_PER_BATCH:
                yield batch_of(done, id_type)
                done, size = [], 0
    if done:
        yield batch_of(done, id_type)


def _best(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def best(queries: pa.Table, pages: pa.Table) -> pa.Table:
        block = _Block(queries, pages)
        n, need = len(block.names), queries["need"].to_numpy()
        places = _grouped(block.term, block.page, block.n_terms)
        weights = _grouped(block.term, block.pages["score"].to_numpy(), block.n_terms)
        rows, found, scores = [], [], []
        for row, terms in enumerate(_grouped(block.query, block.word, len(need))):
            if not len(terms) or not n:
                continue
            at = np.concatenate([places[t] for t in terms])
            held = np.flatnonzero(np.bincount(at, minlength=n) >= need[row])
            score = np.round(np.bincount(at, np.concatenate([weights[t] for t in terms]), n)[held], 12)
            if len(held) > k:
                good = score >= np.partition(score, -k)[-k]
                held, score = held[good], score[good]
            first = np.argsort(-score, kind="stable")[:k]      # pages are in order of doc_id
            rows.append(np.full(len(first), row))
            found.append(held[first])
            scores.append(score[first])
        joined = [np.concatenate([np.empty(0, kind), *parts]) for kind, parts in ((np.int64, rows), (np.int64, found), (float, scores))]
        return pa.table({"query_id": queries["query_id"].combine_chunks().take(pa.array(joined[0])),
                         "doc_id": block.names.take(pa.array(joined[1])), "score": joined[2]})
    return best


def best_matches(queries: DataFrame, scores: DataFrame, k: int, queries_per_block: int = QUERIES_PER_BLOCK) -> DataFrame:
    """``(query_id, doc_id, score)``: the ``k`` best pages of each query in every block of pages, by the
    summed ``score`` of the query's terms, rounded to 12 decimals; ties by doc_id."""
    return by_blocks(queries.where("need > 0"), scores.select("doc_id", "term", "score"), _best(k),
                     f"query_id {dict(queries.dtypes)['query_id']}, doc_id string, score double", PAGES_SEARCHED, queries_per_block)


def _phrases(queries: pa.Table, pages: pa.Table) -> pa.Table:
    """Follow all phrases at once, word by word; those that begin alike are followed together."""
    block = _Block(queries, pages)
    n, positions = block.n_terms, block.pages["positions"].combine_chunks()
    lengths = pc.list_value_length(positions).to_numpy(zero_copy_only=False)
    # Every asked word of the pages in reading order, as page and position in one number.
    place = np.repeat(block.page << 32, lengths) + positions.flatten().to_numpy(zero_copy_only=False)
    order = np.argsort(place)
    place, word = place[order], np.repeat(block.term, lengths)[order]
    size = np.bincount(block.query, minlength=len(queries))
    first = np.cumsum(size) - size
    start, at, reached = place, np.zeros(len(place), np.int64), np.zeros(len(queries), np.int64)
    docs, starts, asked = [], [], []
    for step in range(size.max(initial=0)):
        going = np.flatnonzero(size > step)
        known, reached[going] = np.unique(reached[going] * n + block.word[first[going] + step], return_inverse=True)
        here = np.minimum(np.searchsorted(place, start + step), max(len(place) - 1, 0))
        there = place[here] == start + step
        key = at[there] * n + word[here[there]]
        start, at = start[there], np.minimum(np.searchsorted(known, key), len(known) - 1)
        same = known[at] == key
        start, at = start[same], at[same]
        ended = going[size[going] == step + 1]
        for phrase, hits in zip(_grouped(reached[ended], ended, len(known)), _grouped(at, start, len(known))):
            if len(phrase) and len(hits):
                page, cut = np.unique(hits >> 32, return_index=True)
                docs.append(page)
                starts += np.split((hits & 0xFFFFFFFF).astype(np.int32), cut[1:])
                asked += [phrase] * len(page)
    ends = np.cumsum([0, *map(len, starts)]).astype(np.int32)
    return pa.table({"doc_id": block.names.take(pa.array(np.concatenate([np.empty(0, np.int64), *docs]))),
                     "starts": pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.empty(0, np.int32), *starts]))),
                     "query_ids": _lists(queries["query_id"].combine_chunks(), asked)})


def phrases(queries: DataFrame, pages: DataFrame, queries_per_block: int = QUERIES_PER_BLOCK) -> DataFrame:
    """``(query_id, doc_id, starts)``: where the query's terms stand next to each other in order."""
    found = by_blocks(queries, pages.select("doc_id", "term", "positions"), _phrases,
                      f"doc_id string, starts array<int>, query_ids array<{dict(queries.dtypes)['query_id']}>",
                      PAGES_LISTED, queries_per_block)
    return found.select(F.explode("query_ids").alias("query_id"), "doc_id", "starts")
