"""Frequent keys split over buckets give the rows of a plain join."""

from collections import Counter

from pyspark.sql import functions as F

from ferrule.operators import graph as g
from ferrule.operators import search as se
from ferrule.operators.hot_keys import bucketed_join, hot_keys
from ferrule.plans import graph as gp
from ferrule.plans import search as sp
from tests.frames import assert_same_rows


def test_bucketed_join_equals_a_plain_join(spark):
    many = spark.createDataFrame([("hot", i) for i in range(50)] + [("hot", 1), ("rare", 1), (None, 2), ("left", 3)],
                                 "k string, i long")
    few = spark.createDataFrame([("hot", "x"), ("hot", "y"), ("rare", "z"), (None, "n"), ("right", "r")],
                                "k string, v string")
    assert [(r.k, r._buckets) for r in hot_keys(many.groupBy("k").agg(F.count("*").alias("_n")), "k", 7).collect()] == [("hot", 8)]
    got = bucketed_join(many, few, "k", "i", 7)
    assert got.columns == ["k", "i", "v"]
    assert Counter(got.collect()) == Counter(many.join(few, "k").collect())
    assert bucketed_join(many.limit(0), few, "k", "i", 7).count() == 0
    both = bucketed_join(many.withColumn("j", F.lit(1)), few.withColumn("j", F.lit(1)), ["j", "k"], "i", 7)
    assert Counter(both.select("k", "i", "v").collect()) == Counter(many.join(few, "k").collect())


def test_queries_and_scores_with_tiny_buckets(spark, data_root):
    tables = f"{data_root}/sf0.001"
    queries = spark.read.parquet(f"{tables}/word_query.parquet")
    # Every query also comes under a second id, so all terms repeat.
    queries = queries.union(queries.withColumn("query_id", -F.col("query_id") - 1))
    terms, post = se.query_terms(queries), sp.postings_with_totals(spark, tables).cache()
    pages = {}
    for r in post.collect():
        pages.setdefault(r.term, set()).add(r.doc_id)
    asked = {}
    for r in terms.collect():
        asked.setdefault(r.query_id, []).append(pages.get(r.term, set()))
    for find, combine in ((se.pages_with_any, set.union), (se.pages_with_all, set.intersection)):
        want = {(q, p) for q, lists in asked.items() for p in combine(*lists)}
        for size in (1, 1 << 20):
            assert Counter(map(tuple, find(terms, post, size).collect())) == Counter(want)
    n = sp.n_docs(spark, tables)
    assert_same_rows(se.tfidf(post, n, pages_per_bucket=2).collect(), se.tfidf(post, n).collect())


def test_contributions_of_split_sources(spark, data_root):
    edges = gp.dedup_edges(spark, f"{data_root}/sf0.001")
    assert_same_rows(g.rank_contributions(edges, edges_per_bucket=2).collect(), g.rank_contributions(edges).collect())
