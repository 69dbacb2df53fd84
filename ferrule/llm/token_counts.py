"""Token counts of a unigram tokenizer.

A unigram tokenizer splits each word into the pieces of the best total score. The
best score of a prefix doesn't depend on what follows it. So the distinct words of a
partition share a trie: each node stores the best score of its prefix, computed when
the first word with that prefix arrives. The counts of whole words are kept beside it.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from ferrule.llm.words import utf8


def ranked_pieces(path: str) -> dict[bytes, float]:
    """Scores for the pieces of a rank file (base64 piece and rank per line).

    The file orders pieces by frequency but has no probabilities. By the rule for word
    frequencies (Zipf and Mandelbrot) the piece of rank r has one in proportion to
    1 / (r + 256); the shift keeps the 256 single bytes from being the best choice.
    """
    with open(path, "rb") as file:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}
    total = math.log(sum(1 / (r + 256) for r in ranks.values()))
    return {piece: -math.log(r + 256) - total for piece, r in ranks.items()}


class WordTrie(dict):
    """Pieces of words; of equally good splits, one with fewest pieces. Every single byte has to be a piece.

    Counts are looked up like in a dictionary, by word. It is emptied when it holds ``most_words``;
    the trie under it keeps its nodes, and when those are ``most_nodes`` it takes no more: further
    words go on from the longest prefix it has.
    """

    def __init__(self, scores: dict[bytes, float], most_nodes: int = 600_000, most_words: int = 600_000):
        super().__init__()
        self.scores, self.longest = scores, max(map(len, scores))
        self.most_nodes, self.most_words = most_nodes, most_words
        self.child: dict[int, int] = {}                 # node * 256 + byte -> node
        self.best = [(0.0, 0)]                          # node -> (score, minus the number of pieces)

    def __missing__(self, word: bytes) -> int:
        """Pieces of a space and ``word``."""
        if len(self) >= self.most_words:
            self.clear()
        child, best, scores, longest = self.child, self.best, self.scores, self.longest
        text = b" " + word
        node, path = 0, [best[0]]
        for end, byte in enumerate(text, 1):
            key = node << 8 | byte
            node = child.get(key, -1) if node >= 0 else -1
            if node < 0:
                top = (-math.inf, 0)
                for start in range(max(0, end - longest), end):
                    score = scores.get(text[start:end])
                    if score is not None:
                        before, pieces = path[start]
                        if (before + score, pieces - 1) > top:
                            top = (before + score, pieces - 1)
                if key >= 0 and len(best) < self.most_nodes:
                    node = child[key] = len(best)
                    best.append(top)
                path.append(top)
            else:
                path.append(best[node])
        self[word] = -path[-1][1]
        return self[word]


def count_tokens(documents: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id, n_words, n_bytes, n_tokens`` for every row of ``documents(doc_id, text)``.

    Each word is split with a space before it; other white space is no token. Null and
    blank texts have no tokens. ``ranks_path`` is a rank file all workers can read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = WordTrie(ranked_pieces(ranks_path)).__getitem__
        for batch in batches:
            n_words, n_bytes, n_tokens = [], [], []
            for text in batch.column("text"):
                text = text.as_py() or b""
                words = text.split()
                n_words.append(len(words))
                n_bytes.append(len(text))
                n_tokens.append(sum(map(count, words)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(x, pa.int64()) for x in (n_words, n_bytes, n_tokens)]],
                names=["doc_id", "n_words", "n_bytes", "n_tokens"])

    return (documents.select("doc_id", utf8("text").alias("text"))
            .mapInArrow(run, "doc_id bigint, n_words bigint, n_bytes bigint, n_tokens bigint"))
