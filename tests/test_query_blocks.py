"""Many queries over many pages: answers leave the blocks without being moved again, and
don't depend on the size of blocks."""

import pytest

from ferrule.operators import query_blocks as qb
from ferrule.operators import search as se
from ferrule.operators import text_index as ti


@pytest.fixture(scope="module")
def tables(spark):
    # Made-up pages and queries; "hot" is in all pages and most queries.
    pages = [(f"p{i:02d}", f"hot w{i % 5} hot w{i % 3}") for i in range(40)]
    queries = [(i, ["hot", f"w{i % 7}"][: 1 + i % 2], ("any", "all")[i % 3 == 0]) for i in range(30)]
    docs = spark.createDataFrame(pages, "doc_id string, text string")
    post = ti.postings(ti.term_occurrences(docs, with_total=True)).cache()
    n_docs = spark.createDataFrame([(len(pages),)], "n_docs long")
    return spark.createDataFrame(queries, "query_id long, words array<string>, mode string"), post, n_docs


FIND = {
    "pages_with_all": lambda q, post, n: se.pages_with_all(se.query_terms(q), post),
    "pages_with_any": lambda q, post, n: se.pages_with_any(se.query_terms(q), post),
    "phrase_search": lambda q, post, n: se.phrase_search(se.query_terms(q), post),
    "word_query_answers": lambda q, post, n: se.word_query_answers(q, post),
    "ranked_search": lambda q, post, n: se.ranked_search(q, post, n),
}


@pytest.mark.parametrize("name", sorted(FIND))
def test_answers_do_not_depend_on_blocks(tables, monkeypatch, name):
    whole = sorted(FIND[name](*tables).collect())
    monkeypatch.setattr(qb, "PAGES_LISTED", 3)
    monkeypatch.setattr(qb, "PAGES_SEARCHED", 3)
    assert whole and sorted(FIND[name](*tables).collect()) == whole


def test_answers_move_as_bits_until_they_are_listed(spark, tables, monkeypatch):
    queries, post, _ = tables
    monkeypatch.setattr(qb, "PAGES_SEARCHED", 7)
    monkeypatch.setattr(qb, "NAMES_PER_BATCH", 50)
    odd = spark.createDataFrame([(90, [], "any"), (91, None, "all"), (92, ["hot", None], "all"), (93, [None], "any"),
                                 (94, ["hot"], None), (95, ["nowhere", "hot"], "all")], queries.schema)
    asked = queries.union(odd)
    found = se.word_query_answers(asked, post)
    held = {}
    for r in post.select("doc_id", "term").collect():
        held.setdefault(r.term, set()).add(r.doc_id)
    for r, q in zip(found.orderBy("query_id").collect(), asked.orderBy("query_id").collect()):
        pages = [held.get(w, set()) for w in q.words or [] if w]
        want = sorted({"any": set.union, "all": set.intersection}[q.mode](*pages)) if pages and q.mode else []
        assert r == (q.query_id, q.mode, len(want), want)
    above, listed, _ = found._jdf.queryExecution().sparkPlan().toString().partition("MapInArrow")
    assert listed and "Aggregate" not in above and "Join" not in above


@pytest.mark.parametrize("name", ["pages_with_all", "pages_with_any", "phrase_search"])
def test_answers_are_not_moved(tables, name):
    plan = FIND[name](*tables)._jdf.queryExecution().sparkPlan().toString()
    above, found, _ = plan.partition("FlatMapCoGroupsInArrow")
    assert found and "Aggregate" not in above and "Join" not in above
