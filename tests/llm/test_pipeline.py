from ferrule.llm.jobs import ranks_path as default_path


def test_stages_pass_documents_on(spark, documents, prose, ranks_path, tmp_path):
    import corpus_pipeline
    assert default_path() == ranks_path
    item = prose(800, 40)
    spark.createDataFrame([(0, item)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    texts = [prose(i, 80) for i in range(20)]
    # The key is made up for the test.
    texts += [texts[0] + " end", prose(30, 60) + " " + item, "too short", prose(31, 50) + " secret = abcdef1234567890abcdef", None]
    documents(texts).write.parquet(str(tmp_path / "documents.parquet"))
    docs, left = documents(texts), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == documents([]).columns
        left.append({r.doc_id for r in docs.collect()})
    everything = set(range(len(texts)))
    assert left == [everything - {22, 24}, everything - {20, 22, 24}, everything - {20, 21, 22, 24}, everything - {20, 21, 22, 24}]
    assert "[SECRET]" in docs.where("doc_id = 23").first().text
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == left[-1]
