import zlib

from ferrule.llm import sharding


def test_shards_are_even_and_positions_gapless(documents, prose):
    texts = [prose(i, 20 + i % 300) for i in range(600)] + [None, "", "é"] + ["same text"] * 200
    docs = documents(texts)
    rows = sharding.shard_documents(docs.union(docs.where("doc_id = 0")), 8).collect()
    assert len(rows) == len(texts) + 1
    size, places = [0] * 8, [[] for _ in range(8)]
    for r in rows:
        raw = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(raw) + 1, zlib.crc32(raw))
        size[r.shard] += r.size
        places[r.shard].append(r.position)
    assert max(size) - min(size) < 0.01 * sum(size)
    assert all(sorted(p) == list(range(len(p))) for p in places)
    assert sharding.shard_documents(docs.limit(0)).count() == 0


def test_rebalancing_moves_few_bytes(spark, tmp_path):
    sizes = spark.range(sharding.SLOTS).selectExpr("cast(id as int) as slot", "1L as rows", "100 + id % 50 as bytes")
    first = sharding.rebalance(sizes, 8)
    path = str(tmp_path / "map")
    sharding.store_map(first, path)
    sharding.store_map(sharding.rebalance(sizes, 9, sharding.load_map(spark, path)), path)
    old = {r.slot: r.shard for r in sharding.load_map(spark, path, 1).collect()}
    new = {r.slot: r.shard for r in sharding.load_map(spark, path).collect()}
    assert len(old) == len(new) == sharding.SLOTS and set(new.values()) == set(range(9))
    moved = [s for s in old if old[s] != new[s]]
    size = {r.slot: r.bytes for r in sizes.collect()}
    assert sum(size[s] for s in moved) < 1.02 * sum(size.values()) / 9
    assert sum(new[s] == 8 for s in moved) > 0.95 * len(moved)
    fewer = {r.slot: r.shard for r in sharding.rebalance(sizes, 7, sharding.load_map(spark, path)).collect()}
    assert set(fewer.values()) == set(range(7))
