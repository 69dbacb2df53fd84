"""An index that grows batch by batch, against one build over the final pages."""

import random

from ferrule.operators import text_index as ti
from ferrule.plans.index_store import IndexStore


def _rows(df):
    return sorted(map(str, df.collect()))


def _pages(rng, n):
    """Made-up pages of a few words, some empty."""
    return {f"p{rng.randrange(40)}": " ".join(f"w{rng.randrange(30)}" for _ in range(rng.randrange(9))) for _ in range(n)}


def test_segments_equal_one_build_also_after_stops(spark, tmp_path):
    rng, final = random.Random(4), {}
    store = IndexStore(spark, str(tmp_path), merge_every=3)
    assert store.postings().count() == store.page_stats().count() == 0
    for batch in range(11):
        pages = _pages(rng, 30 if batch == 0 else 4)
        docs = spark.createDataFrame(list(pages.items()), "doc_id string, text string")
        final |= pages
        assert store.upsert(docs, batch) == batch
        if batch in (4, 6, 9):                           # as if stopped while writing, then sent again
            (tmp_path / f"{batch:06d}-{batch:06d}/page_stats/_SUCCESS").unlink()
            if batch % 3 == 0:
                (tmp_path / f"{batch - 2:06d}-{batch:06d}/page_stats/_SUCCESS").unlink()
            store.upsert(docs, batch)
        store.upsert(docs.limit(0), batch)               # a batch that is stored changes nothing
        own = spark.read.parquet(f"{tmp_path}/{batch:06d}-{batch:06d}/postings")
        assert _rows(own.drop("batch")) == _rows(ti.postings(ti.term_occurrences(docs)))
    all_pages = spark.createDataFrame(list(final.items()), "doc_id string, text string")
    assert store.segments() == [(0, 0), (1, 9), (10, 10)]
    assert _rows(store.postings()) == _rows(ti.postings(ti.term_occurrences(all_pages)))
    assert _rows(store.page_stats()) == _rows(ti.document_lengths(all_pages))
    merged = spark.read.parquet(f"{tmp_path}/000001-000009/page_stats")
    assert merged.count() == merged.select("doc_id").distinct().count()
