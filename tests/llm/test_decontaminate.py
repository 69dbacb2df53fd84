from ferrule.llm import decontaminate as dc


def test_passages_are_found_and_clean_texts_left_alone(spark, documents, prose):
    items = [(i, prose(500 + i, 30 + i)) for i in range(8)] + [(8, None), (9, ""), (10, "w1 w2 w3"), (11, prose(500, 30))]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    one_changed = items[2][1].split()
    one_changed[0] = "other"
    texts = [prose(1, 200), prose(2, 80) + "\n" + items[0][1].upper() + " " + prose(3, 50), items[1][1],
             prose(4, 40) + " " + " ".join(one_changed) + " " + prose(5, 9), None, "", "w1 w2 w3",
             " ".join(items[3][1].split()[:12]) + " " + prose(6, 60),                       # a third of an item
             prose(7, 20_000) + "  " + items[4][1], " ".join(items[5][1].split()[:-3])]
    docs = documents(texts)
    docs = docs.union(docs.where("doc_id = 2")).union(documents([(None, items[1][1])]))
    found = {(r.doc_id, r.item_id): r for r in dc.benchmark_matches(docs, benchmark).collect()}
    assert set(found) == {(1, 0), (1, 11), (2, 1), (None, 1), (3, 2), (8, 4), (9, 5)}
    assert found[1, 0].similarity == 1.0 and found[1, 0].start_word == 80 and found[8, 4].start_word == 20_000
    clean = dc.without_benchmark(docs, benchmark)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id for r in clean.collect()) == [0, 4, 5, 6, 7]
    assert dc.benchmark_matches(docs, benchmark.limit(0)).count() == 0
    assert dc.benchmark_matches(docs.limit(0), benchmark).count() == 0


def test_blocks_share_out_all_bits(spark):
    row = spark.range(1).selectExpr("-6148914691236517206L as x").select("x", dc._blocks("x", 20)).orderBy("block").collect()
    assert len(row) == 21
    assert sum(bin(r.bits).count("1") for r in row) == 32
