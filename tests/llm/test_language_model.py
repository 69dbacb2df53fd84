import math
import random
import zlib
from collections import Counter

import numpy as np

from ferrule.llm import language_model as lm


def sentences(seed, n):
    """Made-up text in which each word narrows down the next one."""
    rng, out = random.Random(seed), ["w0"]
    for _ in range(n):
        last = int(out[-1][1:])
        out.append(f"w{(last * 7 + rng.randrange(3)) % 40}" if rng.random() < 0.9 else f"w{rng.randrange(2000)}")
    return " ".join(out)


def test_scores(documents):
    texts = [sentences(i, 120) for i in range(250)] + [None, "", "never seen Words", "W1 w2\tw3 " + "z" * 50_000]
    rows = lm.score_documents(documents(texts)).collect()
    assert len(rows) == len(texts)
    tokens = {i: (t or "").encode().lower().split() + [b""] for i, t in enumerate(texts)}
    out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in tokens}
    counts = Counter(w for i, ws in tokens.items() if not out[i] for w in ws)
    total, distinct = counts.total(), len(counts)
    better = []
    for r in rows:
        words = tokens[r.doc_id]
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words)
        assert (r.held_out, r.n_tokens, r.train_tokens) == (out[r.doc_id], len(words), total)
        assert r.n_known == sum(counts[w] > 0 for w in words)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
        if r.held_out and r.n_tokens > 50:
            better.append((r.score - r.base_score) / r.n_tokens)
    assert len(better) > 20 and np.mean(better) > 0.3         # at least twice as likely per word, on texts not trained on


def test_probabilities_are_normalised():
    for n in (2, 7, 300):
        model, leaves = lm.Model(1000.0 / np.arange(1, n + 1)), np.arange(n, dtype=np.int32)
        training = lm.Training(model, 0.5)
        for _ in range(20):
            training.learn([leaves, leaves[::-1]])
        for far, near in ((model.start, model.start), (n - 1, 0)):
            assert np.isclose((10 ** model.log10(leaves * 0 + far, leaves * 0 + near, leaves)).sum(), 1, atol=1e-5)


def test_order_of_uncommon_words_counts(documents):
    """Words beyond the most frequent ones have a usual order too."""
    rng = random.Random(5)
    pairs = [(f"a{i}", f"b{i}") for i in range(400)]          # made-up words, all equally frequent
    texts = [" ".join(w for p in rng.choices(pairs, k=60) for w in p) for _ in range(400)]
    held = [i for i in range(1000, 1200) if zlib.crc32(str(i).encode()) % 7 == 2][:20]
    right = [[w for p in rng.choices(pairs, k=60) for w in p] for _ in held[:10]]
    swapped = [[w for a, b in zip(x[::2], x[3::2] + x[1:2]) for w in (a, b)] for x in right]
    rows = lm.score_documents(documents([*enumerate(texts), *zip(held, map(" ".join, right + swapped))])).collect()
    score = {r.doc_id: r.score for r in rows}
    assert all(score[a] > score[b] + 10 for a, b in zip(held[:10], held[10:]))


def test_without_training_texts(documents):
    assert lm.score_documents(documents([])).count() == 0
    alone = next(i for i in range(50) if zlib.crc32(str(i).encode()) % 7 == 2)
    row = lm.score_documents(documents([(alone, "a b")])).first()
    assert (row.n_known, row.train_tokens, row.base_score) == (0, 0, 0.0) and math.isfinite(row.score)
