import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from ferrule.llm import importance


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def features(text, longest):
    w = words(text)
    return [" ".join(w[i:i + n]) for n in range(1, longest + 1) for i in range(len(w) - n + 1)]


def expected(docs, target, longest, buckets, percent, min_words):
    """The draw computed text by text."""
    def bucket(feature):
        return zlib.crc32(feature.encode()) % buckets
    source = Counter(bucket(f) for _, t in docs for f in features(t, longest))
    wanted = Counter(bucket(f) for t in target for f in features(t, longest))
    rows = []
    for i, text in docs:
        fs = features(text, longest)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (source.total() + buckets)
                                                / ((source[b] + 1) * (wanted.total() + buckets)))) for b in map(bucket, fs))
        score = None
        if i is not None:
            h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append([i, len(fs), weight, score, None, len(words(text))])
    able = sorted((r for r in rows if r[0] is not None and r[5] >= min_words), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[:len(able) * percent // 100], 1):
        row[4] = rank
    return sorted(map(str, (tuple(r[:5]) for r in rows)))


@pytest.mark.parametrize("longest, buckets", [(1, 10_000), (3, 50)])
def test_draw_equals_a_direct_computation(spark, documents, prose, longest, buckets):
    texts = [prose(i, 5 + i % 60, 300) for i in range(400)]
    texts += [None, "", " - ", "É2 été-ÉTÉ x", "one", "Same WORDS " * 30, "Same WORDS " * 30, prose(1, 60_000), "w" * 100_000]
    docs = [(i * 3, t) for i, t in enumerate(texts)] + [(None, prose(3, 40)), (6, texts[2]), (6, texts[2])]
    target = [prose(i, 80, 40) for i in range(20)] + [None, ""]
    got = importance.resample(documents(docs), spark.createDataFrame([(t,) for t in target], "text string"),
                              percent=30, longest=longest, buckets=buckets)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(str(tuple(r)) for r in got.collect()) == expected(docs, target, longest, buckets, 30, 20)


def test_drawn_documents_resemble_the_target(spark, documents, prose):
    """A tenth of the made-up documents use the target's words."""
    docs = documents([prose(i, 60, 50 if i % 10 == 0 else 5000) for i in range(1000)])
    target = spark.createDataFrame([(prose(i, 60, 50),) for i in range(2000, 2050)], "text string")
    drawn = importance.resample(docs, target).where("rank is not null").collect()
    assert len(drawn) == 100 and sum(r.doc_id % 10 == 0 for r in drawn) > 95


def test_empty_tables(spark, documents):
    nothing = spark.createDataFrame([], "text string")
    assert importance.resample(documents([]), nothing).count() == 0
    assert importance.resample(documents(["a b"]), nothing).first().rank is None
