import math
import os
import random
import zlib

import pytest

from ferrule.llm import packing, token_counts


def cheapest_split(word, scores):
    """Best score and fewest pieces over all splits of a word."""
    best = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        best.append(max((best[s][0] + scores[word[s:end]], best[s][1] - 1) for s in range(end) if word[s:end] in scores))
    return -best[-1][1]


def test_counts_match_each_word_on_its_own(documents, prose, ranks_path):
    scores = token_counts.ranked_pieces(ranks_path)
    assert math.isclose(sum(map(math.exp, scores.values())), 1)
    texts = [None, "", " \n", "the theme of their thesis", "naïve 漢字 c++", "a" * 3000, prose(1, 500)]
    for r in token_counts.count_tokens(documents(texts), ranks_path).collect():
        words = (texts[r.doc_id] or "").encode().split()
        assert r.n_words == len(words)
        assert r.n_tokens == sum(cheapest_split(b" " + w, scores) for w in words)
    assert token_counts.count_tokens(documents(texts).limit(0), ranks_path).count() == 0


def test_a_full_trie_gives_the_same_counts():
    scores = {bytes([i]): -5.0 for i in b" abcd"} | {b"ab": -6.0, b"abc": -7.0, b"bcd": -6.5, b" a": -5.5}
    words = [bytes(random.Random(i % 200).choices(b"abcd", k=i % 9)) for i in range(600)]
    large, small = token_counts.WordTrie(scores), token_counts.WordTrie(scores, most_nodes=20, most_words=15)
    assert [large[w] for w in words] == [small[w] for w in words] == [cheapest_split(b" " + w, scores) for w in words]
    assert len(small) <= 15 and len(small.best) == 20


def test_packing_keeps_every_token_once(documents, prose, ranks_path):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.path.dirname(ranks_path), "byte_bpe_50k.json"))
    texts = [None, "", "it's  two\n\n spaces \x1c and\x85more ", "  ", "x" * 5000, prose(1, 9000)]
    texts += ["a<|endoftext|>b", "two  <|endoftext|> <|endoftext|>\n", "<|endoftext|", "one <|endoftext|> two"]
    texts += [prose(i, random.Random(i).randrange(1, 500)) for i in range(400)]
    rows = packing.pack_documents(documents(texts), ranks_path).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        raw = b"".join(x.to_bytes(4, "little") for x in ids)
        mine = sorted(pieces[i], key=lambda r: r.start)
        assert b"".join(bytes(r.ids) for r in mine) == raw and {r.doc_tokens for r in mine} == {len(ids)}
        assert [r.start for r in mine] == [sum(p.length for p in mine[:k]) for k in range(len(mine))]
        assert all(zlib.crc32(bytes(r.ids)) == zlib.crc32(raw[4 * r.start:4 * (r.start + r.length)]) for r in mine)
    total = 0
    for group in sequences.values():
        at = 0
        for r in sorted(group, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 1024
        total += at
    assert total > 0.95 * 1024 * len(sequences)
    assert packing.pack_documents(documents([]), ranks_path).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_windows_are_nearly_equal_and_never_too_full(seed):
    rng = random.Random(seed)
    sizes = [rng.randrange(1, 257) for _ in range(300)]
    sums = [sum(sizes[i] for i in g) for g in packing.differencing(sizes, 30)]
    assert sum(sums) == sum(sizes) and max(sums) - min(sums) <= 8
    groups = packing.fill_windows([600] * 5 + [424] * 2, 1024)      # three windows would do by sum alone
    assert sorted(i for g in groups for i in g) == list(range(7)) and len(groups) == 5


def test_very_long_runs_are_tokenized(ranks_path):
    from tokenizers import Tokenizer
    tokenizer, own = (Tokenizer.from_file(os.path.join(os.path.dirname(ranks_path), "byte_bpe_50k.json")),
                      packing.ByteTokenizer(ranks_path))
    for text in ("a" + " " * 1_100_000 + "b  c", "\n" * 1_100_000, "x  " + "-" * 1_100_000, "x  " + "é" * 300_000):
        assert own.ids(text) == tokenizer.encode(text, add_special_tokens=False).ids
