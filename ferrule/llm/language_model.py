"""Scoring texts with a log-bilinear language model.

The model predicts the next word from the two before it: their vectors, each multiplied
by a matrix of its position, add up to a predicted vector, whose product with a word's own
vector is that word's score (Mnih and Hinton, 2007). Words stand in classes of about equal
frequency, as many as the root of the vocabulary. A class and a word in its class are each
chosen by normalised scores, so all probabilities add up to one and a token costs two
short rows of matrix products.

Training is noise-contrastive (Mnih and Teh, 2012): real words are told apart from words
drawn by frequency. A step's tokens share the drawn words, so it consists of matrix products.

The vocabulary grows with the corpus: a word has vectors of its own from a number of
occurrences that rises more slowly than the corpus does. Rarer words share one place in the
model, where corpus counts tell them apart.

Tasks train copies of the model on their texts. Their changes are averaged, spread over
the cluster by blocks of parameters, and the next round starts from the result. Word
counts cover the whole corpus; workers know words by hash, counts of rare ones are joined.
"""

from __future__ import annotations

import copy
import ctypes
import glob
import math
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrule.llm.stored import stored
from ferrule.llm.words import utf8

#: The end of a text; no word is empty.
END = b""
DIMENSIONS = 15
#: Every text is trained on once, in one of the rounds.
ROUNDS = 2
#: Training tokens for which a task of its own pays off.
TASK_TOKENS = 1_000_000
#: Tokens whose gradients are followed together, and words and classes drawn as noise for them.
STEP, NOISE, CLASS_NOISE = 1024, 128, 32
RATE = 0.1
#: Parameter rows averaged together.
BLOCK = 4096
#: Tokens of a task whose texts are mixed before training, and those scored together.
TOGETHER = 1_000_000
SCORED = 32_000
#: Rows of scores handled together, so that they stay in the processor's cache.
ROWS = 1024


def least_count(tokens: int) -> int:
    """Occurrences from which a word has vectors of its own. The vocabulary then grows
    about with the fourth root of the corpus."""
    return 5 + int(tokens ** 0.75 / 10_000)


def held_out() -> Column:
    """Whether a document is kept from training; one without doc_id isn't."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()

    def out() -> Iterator[pa.RecordBatch]:
        words, times = list(counts), list(counts.values())
        for i in range(0, len(words), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(words[i:i + 100_000], pa.binary()),
                                              pa.array(times[i:i + 100_000], pa.int64())], names=["word", "n"])
        counts.clear()

    for batch in batches:
        for text in batch.column("text"):
            counts.update((text.as_py() or b"").lower().split())
            if len(counts) > 500_000:
                yield from out()
        counts[END] += batch.num_rows
    yield from out()


class WordPlaces(dict):
    """Place of each word in the model, by hash; rare words have the last. Words are
    remembered up to ``limit``; then the memory is emptied, which changes no place."""

    def __init__(self, hashes: np.ndarray, limit: int = 500_000):
        super().__init__()
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.rare, self.limit = len(hashes), limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        h = np.uint64(xxhash.xxh64_intdigest(word, 42))               # as Spark's xxhash64
        i = self.hashes.searchsorted(h)
        found = i < self.rare and self.hashes[i] == h
        place = self[word] = int(self.order[i]) if found else self.rare
        return place

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype=np.int32, count=len(words))


class Model:
    """One matrix of parameters: the vectors of all words and of the start of a text as
    context, those of words and classes as outcome with their bias, and the matrices of both
    positions. ``weights`` are the frequencies of the words, in an order that classes follow."""

    def __init__(self, weights: np.ndarray):
        share = weights / weights.sum()
        slot = ((np.cumsum(share) - share) * math.ceil(math.sqrt(len(share)))).astype(np.int64)
        self.class_of = np.cumsum(np.diff(slot, prepend=slot[0]) > 0)
        self.first = np.flatnonzero(np.diff(self.class_of, prepend=-1, append=len(share)))
        self.word_share, self.class_share = share, np.add.reduceat(share, self.first[:-1])
        self.start = len(share)
        self.words = self.start + 1
        self.classes = self.words + len(share)
        self.matrices = self.classes + len(self.class_share)
        rng = np.random.default_rng(0)
        self.rows = np.zeros((self.matrices + 2 * DIMENSIONS, DIMENSIONS + 1), dtype=np.float32)
        self.rows[:self.words, :-1] = rng.normal(0, 0.3, (self.words, DIMENSIONS))
        self.rows[self.words:self.matrices, -1] = np.log(np.concatenate([share, self.class_share]))
        self.rows[self.matrices:, :-1] = np.tile(np.eye(DIMENSIONS), (2, 1))

    def contexts(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What stands two before and one before each word of a text."""
        before = np.concatenate([[self.start, self.start], words]).astype(np.int32)
        return before[:-2], before[1:-1]

    def predict(self, far: np.ndarray, near: np.ndarray) -> np.ndarray:
        """Predicted vectors from those of the context, with a one for the bias."""
        out = np.ones((len(far), DIMENSIONS + 1), dtype=np.float32)
        matrices = self.rows[self.matrices:, :-1]
        out[:, :-1] = far @ matrices[:DIMENSIONS] + near @ matrices[DIMENSIONS:]
        return out

    def log10(self, far: np.ndarray, near: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Log10 probability of each word after its context."""
        classes = self.class_of[words]
        order = np.argsort(classes, kind="stable")
        words, classes = words[order], classes[order]
        predicted = self.predict(self.rows[far[order], :-1], self.rows[near[order], :-1])
        outcomes = self.rows[self.classes:self.matrices].T
        out = np.concatenate([_log_share(predicted[i:i + ROWS] @ outcomes, classes[i:i + ROWS])
                              for i in range(0, len(words), ROWS)])
        edges = np.flatnonzero(np.diff(classes, prepend=-1, append=-1))
        for a, b in zip(edges[:-1], edges[1:]):
            first, last = self.first[classes[a]], self.first[classes[a] + 1]
            if last - first > 1:
                members = self.rows[self.words + first:self.words + last]
                out[a:b] += _log_share(predicted[a:b] @ members.T, words[a:b] - first)
        back = np.empty_like(out)
        back[order] = out / np.log(10)
        return back


def _log_share(scores: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Log of the chosen column's part in the sum of each row's exponentials."""
    scores -= scores.max(axis=1, keepdims=True)
    picked = scores[np.arange(len(chosen)), chosen].astype(np.float64)
    return picked - np.log(np.exp(scores, out=scores) @ np.ones(scores.shape[1], dtype=np.float32))


def _chance(odds: np.ndarray) -> np.ndarray:
    """1 / (1 + exp(odds)), in place."""
    with np.errstate(over="ignore"):
        np.exp(odds, out=odds)
    odds += 1
    return np.reciprocal(odds, out=odds)


def one_thread_each() -> None:
    """Keep matrix products on the task's own core. Spark lets them use all cores of the
    executor, where on small products the other threads only wait, at full load."""
    for path in glob.glob(os.path.dirname(np.__file__) + ".libs/*openblas*"):
        setter = getattr(ctypes.CDLL(path), "scipy_openblas_set_num_threads64_", None)
        if setter:
            setter(1)


class Training:
    """Follows the noise-contrastive gradient, with a step size for each row that shrinks
    with the gradients it has seen."""

    def __init__(self, model: Model, rate: float):
        self.model, self.rate, self.rng = model, rate, np.random.default_rng(0)
        self.seen = np.full(len(model.rows), 0.1, dtype=np.float32)
        self.seen[model.matrices:] = 1
        self.drawn = [(np.cumsum(model.word_share), NOISE, 0), (np.cumsum(model.class_share), CLASS_NOISE, len(model.word_share))]
        self.odds = np.log(np.concatenate([NOISE * model.word_share, CLASS_NOISE * model.class_share])).astype(np.float32)

    def noise(self) -> np.ndarray:
        """Words, then classes, drawn by frequency and spread evenly over it, as numbers of outcomes."""
        return np.concatenate([first + np.minimum(below.searchsorted((np.arange(n) + self.rng.random(n)) / n), len(below) - 1)
                               for below, n, first in self.drawn])

    def _move(self, at: np.ndarray | slice, slope: np.ndarray) -> None:
        self.seen[at] += np.einsum("ij,ij->i", slope, slope) / slope.shape[1]
        self.model.rows[at, :slope.shape[1]] += self.rate * slope / np.sqrt(self.seen[at])[:, None]

    def _move_each(self, rows: np.ndarray, slope: np.ndarray) -> None:
        """Rows that occur repeatedly take one step along their summed slopes."""
        order = np.argsort(rows, kind="stable")
        rows = rows[order]
        first = np.flatnonzero(np.diff(rows, prepend=-1))
        self._move(rows[first], np.add.reduceat(slope[order], first))

    def step(self, far: np.ndarray, near: np.ndarray, words: np.ndarray) -> None:
        model, n = self.model, len(words)
        far_vectors, near_vectors = model.rows[far, :-1], model.rows[near, :-1]
        predicted = model.predict(far_vectors, near_vectors)

        # Every token has two real outcomes, its word and the word's class.
        real = np.concatenate([words, len(model.word_share) + model.class_of[words]])
        noise, twice = self.noise(), np.concatenate([predicted, predicted])
        real_rows, noise_rows = model.rows[model.words + real], model.rows[model.words + noise]
        right = _chance(np.einsum("ij,ij->i", real_rows, twice) - self.odds[real])[:, None]
        wrong = _chance(self.odds[noise] - predicted @ noise_rows.T)
        real_rows *= right
        back = (real_rows[:n] + real_rows[n:] - wrong @ noise_rows)[:, :-1]

        matrices = model.rows[model.matrices:, :-1].copy()
        twice *= right
        self._move_each(model.words + np.concatenate([real, noise]), np.concatenate([twice, -(wrong.T @ predicted)]))
        self._move(slice(model.matrices, None), np.concatenate([far_vectors.T @ back, near_vectors.T @ back]))
        self._move_each(np.concatenate([far, near]), np.concatenate([back @ matrices[:DIMENSIONS].T, back @ matrices[DIMENSIONS:].T]))

    def learn(self, texts: list[np.ndarray]) -> None:
        """Go through texts, given as words of the model, in random order of their tokens."""
        far, near = (np.concatenate(x) for x in zip(*map(self.model.contexts, texts)))
        words = np.concatenate(texts)
        order = self.rng.permutation(len(words))
        for i in range(0, len(order), STEP):
            at = order[i:i + STEP]
            self.step(far[at], near[at], words[at])


def _train(shared, rate: float):
    """Changes that a task's texts make to the model, in blocks of rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one_thread_each()
        hashes, model = shared.value
        places, before = WordPlaces(hashes), model.rows
        model = copy.copy(model)
        model.rows = before.copy()
        training, texts, waiting = Training(model, rate), [], 0
        for batch in batches:
            for text in batch.column("text"):
                texts.append(places.of((text.as_py() or b"").lower().split() + [END]))
                waiting += len(texts[-1])
                if waiting >= TOGETHER:
                    training.learn(texts)
                    texts, waiting = [], 0
        if texts:
            training.learn(texts)
        for i in range(0, len(before), BLOCK):
            change = (model.rows[i:i + BLOCK] - before[i:i + BLOCK]).astype(np.float16)
            if change.any():
                yield pa.RecordBatch.from_arrays([pa.array([i]), pa.array([change.tobytes()])], names=["first", "change"])
    return run


def _average(changes: pa.Table) -> pa.Table:
    """Mean change of each row over the tasks that changed it."""
    total, times = 0.0, 0
    for change in changes["change"]:
        change = np.frombuffer(change.as_py(), dtype=np.float16).reshape(-1, DIMENSIONS + 1).astype(np.float32)
        total, times = total + change, times + change.any(axis=1)
    mean = (total / np.maximum(times, 1)[:, None]).astype(np.float16)
    return pa.table({"first": changes["first"][:1], "change": pa.array([mean.tobytes()])})


def train(training: DataFrame, hashes: np.ndarray, weights: np.ndarray, tokens: int) -> Model:
    """Model trained on all of ``training(text)``; ``weights`` are the counts of its words."""
    context, model = training.sparkSession.sparkContext, Model(weights)
    tasks = -(-tokens // (ROUNDS * TASK_TOKENS))           # at most one per partition of the input
    for part in range(ROUNDS if tokens else 0):
        shared = context.broadcast((hashes, model))
        changes = (training.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == part).coalesce(tasks)
                   .mapInArrow(_train(shared, RATE / (part + 1)), "first bigint, change binary")
                   .groupBy("first").applyInArrow(_average, "first bigint, change binary"))
        for batch in changes.toArrow().to_batches():
            for first, change in zip(batch["first"].to_pylist(), batch["change"]):
                change = np.frombuffer(change.as_py(), dtype=np.float16).reshape(-1, DIMENSIONS + 1)
                model.rows[first:first + len(change)] += change
        shared.destroy()
    return model


def _score(shared):
    """Scores of the tokens that workers know, and the rest as counted words."""
    schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()),
                        ("n_rare", pa.int64()), ("known_sum", pa.float64()), ("model_sum", pa.float64()),
                        ("rare", pa.list_(pa.struct([("word", pa.binary()), ("n", pa.int64())])))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one_thread_each()
        hashes, counts, model = shared.value
        places, rare_place = WordPlaces(hashes), len(hashes)
        weight = np.append(np.log10(counts + 1.0), 0.0)
        row = TaskContext.get().partitionId() << 33
        waiting, n_waiting = [], 0

        def out() -> pa.RecordBatch:
            nonlocal row
            found = [w[2] for w in waiting]
            far, near = (np.concatenate(x) for x in zip(*map(model.contexts, found)))
            sizes, found = [len(x) for x in found], np.concatenate(found)
            starts = np.cumsum([0] + sizes[:-1])
            scores = np.concatenate([model.log10(far[i:i + SCORED], near[i:i + SCORED], found[i:i + SCORED])
                                     for i in range(0, len(found), SCORED)])
            rare = [w[3] for w in waiting]
            counted = pa.StructArray.from_arrays([pa.array([w for r in rare for w in r], pa.binary()),
                                                  pa.array([n for r in rare for n in r.values()], pa.int64())], names=["word", "n"])
            columns = [range(row, row + len(sizes)), [w[0] for w in waiting], [w[1] for w in waiting], sizes,
                       [r.total() for r in rare], np.add.reduceat(weight[found], starts), np.add.reduceat(scores, starts)]
            row += len(sizes)
            ends = pa.array(np.cumsum([0] + [len(r) for r in rare]), pa.int32())
            return pa.RecordBatch.from_arrays([*[pa.array(c, f.type) for c, f in zip(columns, schema)],
                                               pa.ListArray.from_arrays(ends, counted)], schema=schema)

        for batch in batches:
            for doc_id, kept_out, text in zip(batch.column("doc_id").to_pylist(), batch.column("held_out").to_pylist(),
                                              batch.column("text")):
                tokens = (text.as_py() or b"").lower().split() + [END]
                found = places.of(tokens)
                rare = Counter([tokens[i] for i in np.flatnonzero(found == rare_place)])
                waiting.append((doc_id, kept_out, found, rare))
                n_waiting += len(found)
                if n_waiting >= SCORED:
                    yield out()
                    waiting, n_waiting = [], 0
        if waiting:
            yield out()
    return run


def score_documents(documents: DataFrame) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every row of
    ``documents(doc_id, text)``.

    Tokens are the words, A-Z in lower case, and one end per text. ``score`` is the model's log10
    probability of the whole text, ``base_score`` that of word counts alone, smoothed by one;
    ``n_known`` counts tokens seen in training. The seventh of the documents marked ``held_out``
    isn't trained on. A null text is empty. Repeated rows are scored each.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", held_out().alias("held_out"), utf8("text").alias("text"))
    training = texts.where("not held_out").select("text")
    counts = stored(training.mapInArrow(_count_words, "word binary, n bigint").groupBy("word")
                    .agg(F.sum("n").alias("n")), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    ends = counts.where(F.octet_length("word") == 0).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    known = (counts.where((F.col("n") >= least_count(total)) & (F.octet_length("word") > 0)).orderBy("word")
             .select(F.xxhash64("word").alias("hash"), "n").toArrow())
    hashes = np.append(np.uint64(xxhash.xxh64_intdigest(END, 42)), known["hash"].to_numpy().view(np.uint64))
    times = np.append(ends, known["n"].to_numpy())
    # Rare words, seen or not, share their place by count plus one.
    others = float(total - times.sum() + distinct - np.count_nonzero(times) + 1)

    model = train(training, hashes, np.append(times + 1.0, others), total)
    shared = spark.sparkContext.broadcast((hashes, times, model))
    scored = stored(texts.mapInArrow(_score(shared), "row bigint, doc_id bigint, held_out boolean, n_tokens bigint, "
                                     "n_rare bigint, known_sum double, model_sum double, "
                                     "rare array<struct<word:binary,n:bigint>>"), "scored")

    rare = (scored.select("row", F.inline("rare")).withColumnRenamed("n", "times").join(counts, "word")
            .groupBy("row").agg(F.sum("times").alias("more_known"),
                                F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_sum")))
    more, more_known = F.coalesce("more_sum", F.lit(0.0)), F.coalesce("more_known", F.lit(0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_tokens") - F.col("n_rare") + more_known - F.lit(0 if ends else 1)).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("known_sum") + more - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"),
        (F.col("model_sum") + more - F.col("n_rare") * F.log10(F.lit(others))).alias("score"))
