"""Lookups and scores over flat postings ``(term, doc_id, positions)``.

Lookups take a *table* of questions and answer all of them with joins. The
question side is first used to semi-join the postings down to the asked terms,
so only postings that can matter are shuffled further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferrule.functions.text import normalize_term, PLURALS
from ferrule.operators import query_blocks as qb
from ferrule.operators.hot_keys import bucketed_join

# Hash buckets of doc_id that each cut a term's pages to their own top k first.
TOP_K_BUCKETS = 64
# Queries of one term joined with its pages in one task, at most.
QUERIES_PER_BUCKET = 2048
# Pages of one term scored in one task, at most.
PAGES_PER_BUCKET = 1 << 20


def asked_postings(post: DataFrame, asked_terms: DataFrame) -> DataFrame:
    """Postings restricted to the distinct asked terms."""
    return post.join(asked_terms.select("term").distinct(), "term", "left_semi")


def query_terms(word_query: DataFrame, plurals=PLURALS) -> DataFrame:
    """``(query_id, idx, word, term)``: one row per element of each query's words."""
    return (word_query.select("query_id", F.posexplode("words").alias("_i", "word"))
            .select("query_id", (F.col("_i") + 1).cast("int").alias("idx"), "word",
                    normalize_term("word", plurals).alias("term")))


def term_indexed(words: DataFrame, post: DataFrame, plurals=PLURALS) -> DataFrame:
    """``(word, term, indexed)`` for distinct typed words."""
    asked = words.select("word").distinct().select(
        "word", normalize_term("word", plurals).alias("term"))
    present = asked_postings(post, asked).select("term").distinct().withColumn("_hit", F.lit(True))
    return (asked.join(present, "term", "left")
            .select("word", "term", F.coalesce("_hit", F.lit(False)).alias("indexed")))


def page_lookup(pages: DataFrame, stats: DataFrame) -> DataFrame:
    """``(page, known, total_words, n_terms)`` for distinct asked page names.

    ``stats`` is ``(doc_id, total_words, n_terms)`` of every document.
    """
    asked = pages.select("page").distinct()
    found = stats.join(asked.select(F.col("page").alias("doc_id")), "doc_id", "left_semi")
    return (asked.join(found.withColumnRenamed("doc_id", "page"), "page", "left")
            .select("page", F.col("total_words").isNotNull().alias("known"),
                    "total_words", "n_terms"))


def pages_with_word(words: DataFrame, post: DataFrame, plurals=PLURALS) -> DataFrame:
    """``(word, n_pages, pages)``: sorted distinct pages holding each word's term."""
    asked = words.select("word").distinct().select(
        "word", normalize_term("word", plurals).alias("term"))
    hits = (asked_postings(post, asked).groupBy("term")
            .agg(F.sort_array(F.collect_set("doc_id")).alias("pages")))
    out = asked.join(hits, "term", "left").select(
        "word", F.coalesce("pages", F.array().cast("array<string>")).alias("pages"))
    return out.select("word", F.size("pages").cast("long").alias("n_pages"), "pages")


def word_positions(asks: DataFrame, post: DataFrame, doc_ids: DataFrame,
                   plurals=PLURALS) -> DataFrame:
    """``(word, page, status, positions)`` for distinct ``(word, page)`` questions.

    status is ``no_page`` when the page is unknown, ``no_word`` when its index
    lacks the term, else ``found``.
    """
    asked = asks.select("word", "page").distinct().withColumn(
        "term", normalize_term("word", plurals))
    known = doc_ids.select(F.col("doc_id").alias("page")).join(
        asked.select("page").distinct(), "page", "left_semi").withColumn("_known", F.lit(True))
    hits = (post.join(asked.select("term", F.col("page").alias("doc_id")).distinct(),
                      ["term", "doc_id"], "left_semi")
            .select("term", F.col("doc_id").alias("page"), "positions"))
    joined = asked.join(known, "page", "left").join(hits, ["term", "page"], "left")
    status = (F.when(F.col("_known").isNull(), F.lit("no_page"))
              .when(F.col("positions").isNull(), F.lit("no_word"))
              .otherwise(F.lit("found")))
    return joined.select("word", "page", status.alias("status"),
                         F.coalesce("positions", F.array().cast("array<int>")).alias("positions"))


def _needs(qterms: DataFrame, every: bool) -> DataFrame:
    """``(query_id, terms, need)``: each query's distinct terms and how many of them a page must hold."""
    terms = F.collect_set("term")
    return qterms.groupBy("query_id").agg(terms.alias("terms"), (F.size(terms) if every else F.lit(1)).alias("need"))


def pages_with_any(qterms: DataFrame, post: DataFrame, queries_per_block: int = qb.QUERIES_PER_BLOCK) -> DataFrame:
    """``(query_id, doc_id)`` where the page holds at least one of the query's terms."""
    return qb.matches(_needs(qterms, every=False), asked_postings(post, qterms), queries_per_block)


def pages_with_all(qterms: DataFrame, post: DataFrame, queries_per_block: int = qb.QUERIES_PER_BLOCK) -> DataFrame:
    """``(query_id, doc_id)`` where the page holds every one of the query's terms."""
    return qb.matches(_needs(qterms, every=True), asked_postings(post, qterms), queries_per_block)


def word_query_answers(word_query: DataFrame, post: DataFrame, plurals=PLURALS,
                       queries_per_block: int = qb.QUERIES_PER_BLOCK) -> DataFrame:
    """``(query_id, mode, n_pages, pages)``: each query answered by its own mode."""
    terms = F.array_distinct(F.array_compact(F.transform("words", lambda w: normalize_term(w, plurals))))
    queries = word_query.select("query_id", "mode", F.coalesce(terms, F.array().cast("array<string>")).alias("terms"))
    return qb.answers(queries, asked_postings(post, query_terms(word_query, plurals)), queries_per_block)


def term_frequency(post: DataFrame, lengths: DataFrame | None = None) -> DataFrame:
    """``(term, doc_id, tf)``: occurrences over the page's token count.

    Postings that already carry ``total_words`` need no join.
    """
    if "total_words" not in post.columns:
        post = post.join(lengths.select("doc_id", "total_words"), "doc_id")
    tf = F.size("positions").cast("double") / F.col("total_words").cast("double")
    return post.select("term", "doc_id", tf.alias("tf"))


def inverse_document_frequency(post: DataFrame, n_docs: DataFrame) -> DataFrame:
    """``(term, n_pages, idf)`` with ``idf = ln(N / n_pages)``, no smoothing.

    ``n_docs`` is a one-row DataFrame ``(n_docs)`` counting all pages, empty ones
    included; joining it keeps N inside the plan instead of on the driver.
    """
    df_ = post.groupBy("term").agg(F.count("*").alias("n_pages"))
    return (df_.crossJoin(F.broadcast(n_docs))
            .select("term", "n_pages",
                    F.log(F.col("n_docs").cast("double") / F.col("n_pages")).alias("idf")))


def tfidf(post: DataFrame, n_docs: DataFrame, lengths: DataFrame | None = None,
          pages_per_bucket: int = PAGES_PER_BUCKET) -> DataFrame:
    """``(term, doc_id, score)`` for every posting: ``tf * idf``. Rows that already
    carry ``tf`` need no positions."""
    tf = post if "tf" in post.columns else term_frequency(post, lengths)
    idf = inverse_document_frequency(post, n_docs)
    counts = idf.select("term", F.col("n_pages").alias("_n"))
    return (bucketed_join(tf, idf.select("term", "idf"), "term", "doc_id", pages_per_bucket, counts)
            .select("term", "doc_id", (F.col("tf") * F.col("idf")).alias("score")))


def best_pages(scores: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` rows of the highest ``score`` per ``key``, ties by doc_id, numbered as ``rank``.

    A common key holds most pages. They are first cut to the k best of each doc_id
    bucket, so the final ranking sees at most ``TOP_K_BUCKETS * k`` rows per key.
    """
    order = [F.desc("score"), F.asc("doc_id")]
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(TOP_K_BUCKETS))
    # Hashed by (key, bucket) explicitly: rows hashed by the key alone would also
    # satisfy the first window and keep the whole key in one task.
    partial = (scores.withColumn("_b", bucket).repartition(key, "_b")
               .withColumn("_r", F.row_number().over(Window.partitionBy(key, "_b").orderBy(*order)))
               .filter(F.col("_r") <= k))
    return (partial.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy(*order)).cast("int"))
            .filter(F.col("rank") <= k).drop("_b", "_r"))


def tfidf_top_pages(words: DataFrame, post: DataFrame, n_docs: DataFrame, k: int = 10,
                    plurals=PLURALS) -> DataFrame:
    """``(word, rank, doc_id, score)``: the k best pages per asked word by TF-IDF,
    ties broken by doc_id. idf needs every posting of the term, so it is computed
    from the asked terms' full posting lists."""
    asked = words.select("word").distinct().select(
        "word", normalize_term("word", plurals).alias("term"))
    top = best_pages(tfidf(asked_postings(post, asked), n_docs), "term", k)
    return asked.join(top, "term").select("word", "rank", "doc_id", "score")


def tfidf_pair_scores(asks: DataFrame, post: DataFrame, n_docs: DataFrame, plurals=PLURALS) -> DataFrame:
    """``(word, page, score)``: TF-IDF of each distinct asked word in the page asked with it,
    0.0 for an unknown page or one without the word."""
    asked = asks.select("word", "page").distinct().withColumn("term", normalize_term("word", plurals))
    found = asked_postings(post, asked)
    pairs = asked.select("term", F.col("page").alias("doc_id")).distinct()
    tf = term_frequency(found).join(pairs, ["term", "doc_id"], "left_semi").withColumnRenamed("doc_id", "page")
    scores = tf.join(inverse_document_frequency(found, n_docs), "term")
    return (asked.join(scores, ["term", "page"], "left")
            .select("word", "page", F.coalesce(F.col("tf") * F.col("idf"), F.lit(0.0)).alias("score")))


def ranked_search(word_query: DataFrame, post: DataFrame, n_docs: DataFrame, k: int = 10, plurals=PLURALS,
                  queries_per_block: int = qb.QUERIES_PER_BLOCK) -> DataFrame:
    """``(query_id, place, doc_id, score)``: the k best pages of each multi-word query.

    A page's score is the sum of its TF-IDF over the query's distinct terms, rounded to
    12 decimals, so that the order of adding can't decide between equal pages. In mode
    ``all`` a page must hold every term, in mode ``any`` one of them.
    """
    terms = query_terms(word_query, plurals).select("query_id", "term").distinct()
    need = F.when(F.col("mode") == "any", 1).otherwise(F.col("_n")).cast("int")
    queries = (terms.groupBy("query_id").agg(F.collect_list("term").alias("terms"), F.count("*").alias("_n"))
               .join(word_query.select("query_id", "mode"), "query_id").select("query_id", "terms", need.alias("need")))
    found = qb.best_matches(queries, tfidf(asked_postings(post, terms), n_docs), k, queries_per_block)
    best = best_pages(found.withColumn("score", F.round("score", 12)), "query_id", k)
    return best.select("query_id", F.col("rank").alias("place"), "doc_id", "score")


def phrase_search(qterms: DataFrame, post: DataFrame, queries_per_block: int = qb.QUERIES_PER_BLOCK) -> DataFrame:
    """``(query_id, doc_id, starts)``: pages where a query's terms stand next to each other in
    order, and every position at which they start. A query with a null word finds nothing."""
    words = (qterms.groupBy("query_id").agg(F.sort_array(F.collect_list(F.struct("idx", "term"))).alias("_w"))
             .select("query_id", F.col("_w.term").alias("terms")).where(~F.exists("terms", lambda t: t.isNull())))
    return qb.phrases(words, asked_postings(post, qterms), queries_per_block)


def top_terms(post: DataFrame, k: int = 100) -> DataFrame:
    """``(place, term, n_pages, n_occurrences)``: terms in the most pages."""
    from ferrule.operators.text_index import term_stats
    order = [F.desc("n_pages"), F.desc("n_occurrences"), F.asc("term")]
    best = term_stats(post).orderBy(*order).limit(k)
    # At most k rows remain, so one ordered window over them is cheap.
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("place"),
                       "term", "n_pages", "n_occurrences")
