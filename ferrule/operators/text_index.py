"""Positional inverted index over documents ``(doc_id, text)``.

Flat rows are the unit of work: one row per token, per ``(doc_id, term)`` posting,
per page. Nested per-term or per-page arrays are built only for output, since a
common term can occur in every page.

Positions number all tokens of a page from 1; stop words are removed *after*
numbering, so positions keep their gaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrule.functions.text import is_stop_word, normalize_term, tokens, STOP_WORDS, PLURALS


def spread(df: DataFrame) -> DataFrame:
    """Round-robin small inputs over the session's cores.

    A small table can arrive as a single file split, which would tokenize in one
    task. Inputs that already have enough splits are left untouched, so large
    tables are not reshuffled.
    """
    want = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df


def tokenize_corpus(docs: DataFrame) -> DataFrame:
    """``(doc_id, pos int, token)``: every token in text order, original case kept."""
    return (docs.select("doc_id", F.posexplode(tokens("text")).alias("_p", "token"))
            .select("doc_id", (F.col("_p") + 1).cast("int").alias("pos"), "token"))


def term_occurrences(docs: DataFrame, stop_words=STOP_WORDS, plurals=PLURALS,
                     with_total: bool = False) -> DataFrame:
    """``(doc_id, pos, term)`` with stop words dropped after numbering.

    With ``with_total`` each row also carries its page's ``total_words`` (stop
    words included), taken from the same tokenizing pass.
    """
    toks = docs.select("doc_id", tokens("text").alias("_t"))
    cols = ["doc_id"]
    if with_total:
        toks = toks.withColumn("total_words", F.size("_t").cast("int"))
        cols.append("total_words")
    # Terms are normalized inside the generator's input, so each token is
    # lowercased once and the stop-word filter reads the generated column.
    terms = F.transform("_t", lambda x: normalize_term(x, plurals))
    occ = (toks.select(*cols, F.posexplode(terms).alias("_p", "term"))
           .select(*cols, (F.col("_p") + 1).cast("int").alias("pos"), "term"))
    return occ.filter(~is_stop_word("term", stop_words))


def document_lengths(docs: DataFrame) -> DataFrame:
    """``(doc_id, total_words int)`` for every document, empty ones with 0."""
    return docs.select("doc_id", F.size(tokens("text")).cast("int").alias("total_words"))


def page_stats(docs: DataFrame, stop_words=STOP_WORDS, plurals=PLURALS) -> DataFrame:
    """``(doc_id, total_words int, n_terms bigint)`` in one pass, without a shuffle:
    the token array of a page is reduced inside its own row."""
    return docs.select("doc_id", F.size(tokens("text")).cast("int").alias("total_words"),
                       F.size(_distinct_terms(stop_words, plurals)).cast("long").alias("n_terms"))


def _distinct_terms(stop_words, plurals) -> Column:
    terms = F.transform(tokens("text"), lambda x: normalize_term(x, plurals))
    return F.array_distinct(F.filter(terms, lambda x: ~x.isin(list(stop_words))))


def held_terms(docs: DataFrame, stop_words=STOP_WORDS, plurals=PLURALS) -> DataFrame:
    """``(term, doc_id)``: the terms of every page without their positions, found inside the
    page's own row, so nothing is shuffled."""
    return docs.select(F.explode(_distinct_terms(stop_words, plurals)).alias("term"), "doc_id")


def postings(occurrences: DataFrame) -> DataFrame:
    """Flat postings ``(term, doc_id, positions array<int>)``, positions ascending.

    A page's tokens come from one input row, so map-side partial aggregation
    already collapses each ``(doc_id, term)`` group before the shuffle. When the
    occurrences carry ``total_words`` it is kept on the posting.
    """
    aggs = [F.sort_array(F.collect_list("pos")).alias("positions")]
    extra = []
    if "total_words" in occurrences.columns:
        aggs.append(F.max("total_words").alias("total_words"))
        extra.append("total_words")
    return (occurrences.groupBy("term", "doc_id").agg(*aggs)
            .select("term", "doc_id", "positions", *extra))


def page_index(occurrences: DataFrame) -> DataFrame:
    """Per-page index ``(doc_id, term, positions)``."""
    return postings(occurrences).select("doc_id", "term", "positions")


def inverted_index(post: DataFrame) -> DataFrame:
    """Nested view ``(term, n_pages, n_occurrences, postings)`` of flat postings.

    ``postings`` holds one ``struct<doc_id, positions>`` per page, ordered by
    doc_id in code point order (binary string order).
    """
    return (post.groupBy("term").agg(
        F.count("*").alias("n_pages"),
        F.sum(F.size("positions")).cast("long").alias("n_occurrences"),
        F.sort_array(F.collect_list(F.struct("doc_id", "positions"))).alias("postings")))


def term_stats(post: DataFrame) -> DataFrame:
    """``(term, n_pages, n_occurrences)`` with partial aggregation only."""
    return post.groupBy("term").agg(
        F.count("*").alias("n_pages"),
        F.sum(F.size("positions")).cast("long").alias("n_occurrences"))


def page_entries(post: DataFrame) -> DataFrame:
    """``(doc_id, entries array<struct<term, positions>>)`` ordered by term."""
    return post.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("term", "positions"))).alias("entries"))
