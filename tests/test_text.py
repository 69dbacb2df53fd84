"""Text rules, index, lookups and replay on small hand-made pages."""

import math

import pytest
from pyspark.sql import functions as F

from ferrule.functions.text import WHITESPACE_CHARS, normalize_term, tokens
from ferrule.operators import search as se
from ferrule.operators import text_index as ti

# Made-up page texts for the test.
PAGES = [
    ("alpha", "The Stacks of C++ data-structures: a stack."),
    ("beta", "It's data, and/or magazines"),
    ("gamma", "the a of"),
    ("delta", ""),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(PAGES, "doc_id string, text string")


@pytest.fixture(scope="module")
def post(docs):
    return ti.postings(ti.term_occurrences(docs, with_total=True)).cache()


def n_docs(spark):
    return spark.createDataFrame([(len(PAGES),)], "n_docs long")


def test_tokens_keep_case_and_split_on_separators(spark, docs):
    rows = ti.tokenize_corpus(docs).filter("doc_id = 'beta'").orderBy("pos").collect()
    assert [(r.pos, r.token) for r in rows] == [(1, "It"), (2, "s"), (3, "data"), (4, "and/or"),
                                                (5, "magazines")]


def test_every_whitespace_character_separates_and_others_do_not(spark):
    text = "a" + "a".join(WHITESPACE_CHARS) + "a"
    zero_width = "x\u200by"
    df = spark.createDataFrame([(text, zero_width)], "t string, z string")
    row = df.select(F.size(tokens("t")).alias("n"), tokens("z").alias("z")).first()
    assert row.n == len(WHITESPACE_CHARS) + 1
    assert row.z == [zero_width]


def test_positions_keep_gaps_of_stop_words(post):
    got = {(r.doc_id, r.term): (r.positions, r.total_words) for r in post.collect()}
    assert got[("alpha", "stack")] == ([2, 8], 8)
    assert got[("alpha", "c++")] == ([4], 8)
    assert got[("alpha", "data")] == ([5], 8)
    assert got[("alpha", "structure")] == ([6], 8)
    assert got[("beta", "it")] == ([1], 5)
    assert got[("beta", "magazines")] == ([5], 5)
    assert not any(doc == "gamma" for doc, _ in got)
    assert not any(term in ("the", "a", "of") for _, term in got)


def test_document_lengths_include_empty_pages(docs):
    got = {r.doc_id: r.total_words for r in ti.document_lengths(docs).collect()}
    assert got == {"alpha": 8, "beta": 5, "gamma": 3, "delta": 0}


def test_normalize_full_unicode_lowercase_and_three_plurals(spark):
    words = ["ΟΔΟΣ", "İstanbul", "STACKS", "Structures", "applications", "magazines", "data-structures"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = [r.t for r in df.select(normalize_term("w").alias("t")).collect()]
    assert got == ["οδος", "i̇stanbul", "stack", "structure", "application", "magazines",
                   "data-structures"]


def test_tfidf_scores(spark, post):
    got = {(r.term, r.doc_id): r.score for r in se.tfidf(post, n_docs(spark)).collect()}
    assert math.isclose(got[("stack", "alpha")], 2 / 8 * math.log(4), rel_tol=1e-12)
    assert math.isclose(got[("data", "alpha")], 1 / 8 * math.log(2), rel_tol=1e-12)
    assert math.isclose(got[("data", "beta")], 1 / 5 * math.log(2), rel_tol=1e-12)
    assert ("the", "gamma") not in got


def test_any_and_all_queries(spark, post):
    wq = spark.createDataFrame(
        [(1, ["stack", "MAGAZINES"], "any"), (2, ["Stacks", "data"], "all"), (3, ["magazine"], "any"),
         (4, ["data-structures"], "any"), (5, [], "all"), (6, ["data", "the"], "all")],
        "query_id long, words array<string>, mode string")
    qt = se.query_terms(wq)
    anys = sorted((r.query_id, r.doc_id) for r in se.pages_with_any(qt, post).collect())
    alls = sorted((r.query_id, r.doc_id) for r in se.pages_with_all(qt, post).collect())
    assert (1, "alpha") in anys and (1, "beta") in anys
    assert not [q for q, _ in anys if q in (3, 4, 5)]
    assert [d for q, d in alls if q == 2] == ["alpha"]
    assert not [q for q, _ in alls if q in (5, 6)]
    answers = {r.query_id: r.pages for r in se.word_query_answers(wq, post).collect()}
    assert answers[1] == ["alpha", "beta"] and answers[2] == ["alpha"] and answers[5] == []


# Made-up command log for the test; "omega" has no page.
LOG = [
    (1, "queryFindPagesWhichContainWord Data"),
    (2, "addPage beta"),
    (3, "queryFindPositionsOfWordInAPage stack alpha"),
    (4, "  addPage\talpha \r"),
    (5, "queryFindPagesWhichContainWord Data"),
    (6, "queryFindPositionsOfWordInAPage STACKS alpha"),
    (7, "queryFindPositionsOfWordInAPage the alpha"),
    (8, "addPage omega"),
    (9, "addPage"),
    (10, "addPage alpha"),
    (11, "queryFindPagesWhichContainWord c++"),
    (12, "   "),
    (13, "QUERYFINDPAGESWHICHCONTAINWORD data"),
]

EXPECTED = {
    1: "No webpage contains word Data",
    3: "No webpage alpha found",
    5: "alpha, beta",
    6: "2, 8",
    7: "Webpage alpha does not contain word the",
    8: "No file omega found",
    9: "Unknown action: addPage",
    11: "alpha",
    13: "Unknown action: QUERYFINDPAGESWHICHCONTAINWORD data",
}


def test_tfidf_top_pages_of_a_term_in_most_pages(spark):
    # Made-up pages: "hot" is in 300 of 310 pages with a few distinct lengths,
    # so many pages tie on score and the bucketed cut must keep the exact top k.
    rows = [(f"p{i:03d}", "hot " + "x " * (i % 7)) for i in range(300)]
    rows += [(f"q{i:03d}", "cold words only") for i in range(10)]
    pages = spark.createDataFrame(rows, "doc_id string, text string")
    post = ti.postings(ti.term_occurrences(pages, with_total=True))
    n_docs = pages.agg(F.count("*").alias("n_docs"))
    words = spark.createDataFrame([("HOT",), ("cold",), ("absent",)], "word string")
    got = [(r.word, r.rank, r.doc_id) for r in
           se.tfidf_top_pages(words, post, n_docs, 5).orderBy("word", "rank").collect()]
    idf_hot = math.log(310 / 300)
    hot = sorted(((1 / (1 + i % 7)) * idf_hot, d) for i, (d, _) in enumerate(rows[:300]))
    hot = sorted(hot, key=lambda t: (-t[0], t[1]))[:5]
    cold = sorted((d for d, _ in rows[300:]))[:5]
    want = [("HOT", i + 1, d) for i, (_, d) in enumerate(hot)]
    want = [("cold", i + 1, d) for i, d in enumerate(cold)] + want
    assert sorted(got) == sorted(want)


def test_phrases_follow_each_other(spark):
    # Made-up pages; "the" is numbered but not indexed.
    rows = [("a", "x y x y x"), ("b", "x, Y\n x"), ("c", "x the y"), ("d", "y x")]
    post = ti.postings(ti.term_occurrences(spark.createDataFrame(rows, "doc_id string, text string")))
    queries = {1: ["X", "y", "x"], 2: ["x", "the", "y"], 3: ["y"], 4: [], 5: ["x", None], 6: ["x", "x"], 7: ["x-y"], 8: ["x", "y"]}
    qt = se.query_terms(spark.createDataFrame(list(queries.items()), "query_id long, words array<string>"))
    want = {(1, "a"): [1, 3], (1, "b"): [1], (3, "a"): [2, 4], (3, "b"): [2], (3, "c"): [3], (3, "d"): [1], (8, "a"): [1, 3], (8, "b"): [1]}
    for size in (1, 2048):
        assert {(r.query_id, r.doc_id): r.starts for r in se.phrase_search(qt, post, size).collect()} == want
