"""Search jobs over a folder holding ``page_file``, ``action_log`` and ``word_query``.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame; nothing is
collected. Pages are ``page_file`` rows (``doc_id = page_name``), commands are
``action_log`` rows parsed in log order, multi-word queries are ``word_query`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.functions.text import normalize_term
from ferrule.operators import replay as rp
from ferrule.operators import search as se
from ferrule.operators import suggestions as su
from ferrule.operators import text_index as ti
from ferrule.plans.store import write_once
from ferrule.plans.tables import table
from ferrule.session import work_dir
from ferrule.sources.actions import parse_actions
from ferrule.sources.pages import pages_from_table


def docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ti.spread(pages_from_table(table(spark, tables_dir, "page_file")))


def doc_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "page_file").select(F.col("page_name").alias("doc_id"))


def n_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "page_file").agg(F.count("*").alias("n_docs"))


def actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_actions(table(spark, tables_dir, "action_log"))


def postings_with_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat postings carrying each page's total_words, from one tokenizing pass."""
    return ti.postings(ti.term_occurrences(docs(spark, tables_dir), with_total=True))


def flat_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ti.postings(ti.term_occurrences(docs(spark, tables_dir)))


def asked_postings(spark: SparkSession, tables_dir: str, words: DataFrame) -> DataFrame:
    """Postings of the terms of ``words(word)``, with page lengths. They are stored, since
    a lookup reads them several times and would tokenize all pages each time."""
    terms = words.select(normalize_term("word").alias("term"))
    return write_once(se.asked_postings(postings_with_totals(spark, tables_dir), terms), work_dir(spark, "asked-postings"))


def _query_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "word_query").select(F.explode("words").alias("word"))


def tokenize_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token of every page, numbered from 1, original case."""
    return ti.tokenize_corpus(docs(spark, tables_dir))


def normalize_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each typed query word with its index term (lowercase, plurals folded)."""
    return se.query_terms(table(spark, tables_dir, "word_query"))


def term_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized occurrences with stop words removed after numbering."""
    return ti.term_occurrences(docs(spark, tables_dir))


def document_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every page, stop words included, empty pages with 0."""
    return ti.document_lengths(docs(spark, tables_dir))


def page_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ascending positions of each term in each page."""
    return ti.page_index(ti.term_occurrences(docs(spark, tables_dir)))


def inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every term: its pages (by doc_id) with their positions."""
    return ti.inverted_index(flat_postings(spark, tables_dir))


def top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 terms held by the most pages."""
    return se.top_terms(flat_postings(spark, tables_dir), 100)


def term_indexed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each distinct typed query word's term is in the index."""
    words = table(spark, tables_dir, "word_query").select(F.explode("words").alias("word"))
    return se.term_indexed(words, flat_postings(spark, tables_dir))


def page_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known/unknown status and word counts of page names named in the log."""
    asked = (actions(spark, tables_dir).filter(F.col("op").isin("add", "position"))
             .select("page"))
    return se.page_lookup(asked, ti.page_stats(docs(spark, tables_dir)))


def pages_with_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted pages holding each word asked in the log (log order ignored)."""
    words = actions(spark, tables_dir).filter(F.col("op") == "word").select("word")
    return se.pages_with_word(words, flat_postings(spark, tables_dir))


def word_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions of each asked (word, page), telling unknown pages from absent words."""
    asks = actions(spark, tables_dir).filter(F.col("op") == "position").select("word", "page")
    return se.word_positions(asks, flat_postings(spark, tables_dir), doc_ids(spark, tables_dir))


def page_word_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested per-page index of every known page named in the log."""
    asked = (actions(spark, tables_dir).filter(F.col("op").isin("add", "position"))
             .select(F.col("page").alias("doc_id")).distinct())
    pages = docs(spark, tables_dir).join(asked, "doc_id", "left_semi")
    entries = ti.page_entries(ti.postings(ti.term_occurrences(pages)))
    lengths = ti.document_lengths(pages)
    return (lengths.join(entries, "doc_id", "left")
            .select(F.col("doc_id").alias("page"), "total_words",
                    F.coalesce("entries", F.array().cast(
                        "array<struct<term:string,positions:array<int>>>")).alias("entries")))


def page_visibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each added page name: has a file, number of adds, first add seq."""
    return rp.page_visibility(actions(spark, tables_dir), doc_ids(spark, tables_dir))


def replay_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged command answered against the pages added before it."""
    return rp.replay_actions(actions(spark, tables_dir), flat_postings(spark, tables_dir),
                             doc_ids(spark, tables_dir))


def replay_message_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many messages of each kind the replay emits."""
    replayed = rp.replay_with_kinds(actions(spark, tables_dir), ti.held_terms(docs(spark, tables_dir)),
                                    doc_ids(spark, tables_dir), list_pages=False)
    return rp.message_counts(replayed)


def pages_with_any(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OR query: pages with at least one of each query's words."""
    qt = se.query_terms(table(spark, tables_dir, "word_query"))
    return se.pages_with_any(qt, asked_postings(spark, tables_dir, qt))


def pages_with_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AND query: pages with every one of each query's words."""
    qt = se.query_terms(table(spark, tables_dir, "word_query"))
    return se.pages_with_all(qt, asked_postings(spark, tables_dir, qt))


def word_query_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each multi-word query answered by its own mode, as a sorted page list."""
    terms = _query_words(spark, tables_dir).select(normalize_term("word").alias("term"))
    # Positions aren't asked for, so each page gives its terms from its own row.
    held = write_once(se.asked_postings(ti.held_terms(docs(spark, tables_dir)), terms), work_dir(spark, "held-terms"))
    return se.word_query_answers(table(spark, tables_dir, "word_query"), held)


def phrase_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages where each query's words stand next to each other in order, and where."""
    qt = se.query_terms(table(spark, tables_dir, "word_query"))
    return se.phrase_search(qt, asked_postings(spark, tables_dir, qt))


def ranked_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best pages of each multi-word query by the summed TF-IDF of its words."""
    return se.ranked_search(table(spark, tables_dir, "word_query"),
                            asked_postings(spark, tables_dir, _query_words(spark, tables_dir)), n_docs(spark, tables_dir))


def term_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each page's tokens taken by each of its terms."""
    return se.term_frequency(postings_with_totals(spark, tables_dir))


def inverse_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages per term and ln(N / n_pages) over all pages."""
    return se.inverse_document_frequency(flat_postings(spark, tables_dir),
                                         n_docs(spark, tables_dir))


def tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF of every term in every page holding it."""
    # Counted by term and then scored, so the frequencies are stored instead of computed twice.
    tf = write_once(term_frequency(spark, tables_dir), work_dir(spark, "term-frequency"))
    return se.tfidf(tf, n_docs(spark, tables_dir))


def tfidf_top_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best pages by TF-IDF for each word asked in the log."""
    words = actions(spark, tables_dir).filter(F.col("op") == "word").select("word")
    return se.tfidf_top_pages(words, asked_postings(spark, tables_dir, words), n_docs(spark, tables_dir), 10)


def tfidf_pair_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF of each word and page asked together in the log, 0 where there is no match."""
    asks = actions(spark, tables_dir).filter(F.col("op") == "position").select("word", "page")
    return se.tfidf_pair_scores(asks, asked_postings(spark, tables_dir, asks), n_docs(spark, tables_dir))


def late_page_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each logged word query, the matching pages it found and those added too late."""
    return rp.late_page_matches(actions(spark, tables_dir), flat_postings(spark, tables_dir), doc_ids(spark, tables_dir))


def word_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The closest indexed term for every word asked in the log that no page holds."""
    asked = actions(spark, tables_dir).filter(F.col("op") == "word").select(normalize_term("word").alias("term"))
    pages = ti.term_occurrences(docs(spark, tables_dir)).groupBy("term").agg(F.countDistinct("doc_id").alias("n_pages"))
    return su.word_suggestions(asked, write_once(pages, work_dir(spark, "terms")))


def load_action_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The command log as typed actions in log order."""
    return actions(spark, tables_dir)


def action_log_stream_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The command log read as a stream, answered against the static pages."""
    from ferrule.streaming import jobs
    folder, pattern = jobs.table_source(spark, tables_dir, "action_log")
    return jobs.action_log_stream_replay(spark, folder, table(spark, tables_dir, "page_file"), pattern)


def page_stream_indexing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The page files read as a stream, keeping a stored index current."""
    from ferrule.streaming import jobs
    return jobs.page_stream_indexing(spark, *jobs.table_source(spark, tables_dir, "page_file"))
