"""Quality rules with cutoffs that follow the data.

A fixed cutoff ("at most 5% symbols") fits one source and fails the next. Here
each (language, source) group keeps a quantile sketch of every measure, and a
text is rejected when it lies far above what is usual in its group:

    cutoff = lower quartile + spread * (lower quartile - 5% quantile) + room

The lower end of a group decides, so junk doesn't raise the cutoff until it makes up
three quarters of the group. The upper end only widens the room above: from three quarters
of a fixed slack, where even the 95% quantile is low, up to the whole slack. That quantile
counts up to the one of the group's language, so a bad source stands out. Sketches are merged up:
a group with fewer than ``min_rows`` texts takes the cutoffs of its language, and
a small language those of the whole corpus.

Texts that fail the base rules (under ten words, or over a fifth of the words in
repeated five-word windows) neither pass nor enter the sketches.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrule.llm.stored import stored
from ferrule.llm.words import WordHashes, utf8, windows

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5

#: Measure -> most room above the lower quartile of the group.
SLACK = {"symbol_share": 0.02, "capital_share": 0.2, "dup_line_share": 0.5, "echo_share": 0.3}

_SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(65, 91))
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_STATS = "struct<" + ",".join([f"{c}:bigint" for c in _COUNTS] + [f"{m}:double" for m in SLACK]) + ">"


def _measure(text: bytes | None, hashes: WordHashes) -> tuple:
    text = text or b""
    words = text.split()
    n = len(words)
    if not n:
        return (0,) * 5 + (0.0,) * 4
    joined = b"".join(words)
    chars = len(joined.decode("utf-8", "replace"))
    symbols = len(text) - len(text.translate(None, _SYMBOLS))
    lines = [x for x in text.split(b"\n") if x.strip()]
    dup_lines = len(lines) - len(set(lines))
    h = hashes.of(words)
    repeated = 0
    w = windows(h, WINDOW)
    if len(w):
        _, place, times = np.unique(w, return_inverse=True, return_counts=True)
        if len(times) < len(w):
            again = np.flatnonzero(times[place] > 1)
            edges = np.zeros(n + 1, dtype=np.int64)
            np.add.at(edges, again, 1)
            np.add.at(edges, again + WINDOW, -1)
            repeated = int(np.count_nonzero(np.cumsum(edges[:n])))
    capitals = len(joined) - len(joined.translate(None, _CAPITALS))
    echoes = int(np.count_nonzero(h[1:] == h[:-1]))
    return (n, chars, symbols, dup_lines, repeated,
            symbols / chars, capitals / chars, dup_lines / len(lines), echoes / n)


def text_stats(column: str) -> Column:
    """Struct of counts and measures of a text. Null and blank texts have zeros.

    Characters are code points. ``n_dup_lines`` counts lines with a word that equal
    an earlier line; ``n_repeat_words`` the words within five-word windows found
    more than once, first occurrences included; ``echo_share`` words equal to the
    word before.
    """
    names = _COUNTS + list(SLACK)

    @F.arrow_udf(_STATS)
    def stats(texts: pa.Array) -> pa.Array:
        hashes = WordHashes()
        rows = [_measure(t.as_py(), hashes) for t in texts]
        kinds = [pa.int64()] * 5 + [pa.float64()] * 4
        columns = zip(*rows) if rows else [[] for _ in names]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    # Otherwise filters on the result would be moved ahead and measure each text again.
    return stats.asNondeterministic()(utf8(column))


def base_failed(stats: str) -> Column:
    return F.expr(f"{stats}.n_words < {MIN_WORDS} or "
                  f"100 * {stats}.n_repeat_words > {MAX_REPEAT_PERCENT} * {stats}.n_words")


def cutoffs(measured: DataFrame, *, min_rows: int = 100, spread: float = 6.0) -> DataFrame:
    """Cutoff of each measure per language and source.

    ``measured`` has ``lang``, ``source`` (null is a group of its own) and the
    struct ``stats``. One row per group: ``cut_lang``, ``cut_source`` and
    ``cut_<measure>``. Groups whose texts all fail the base rules have a row too.
    """
    sound = ~base_failed("stats")
    groups = measured.groupBy(F.col("lang").alias("cut_lang"), F.col("source").alias("cut_source")).agg(
        F.count(F.when(sound, 1)).alias("rows"),
        *[F.kll_sketch_agg_double(F.when(sound, F.col(f"stats.{m}"))).alias(m) for m in SLACK])

    def merged(rows: DataFrame, keys: list[str], prefix: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.sum("rows").alias(f"{prefix}_rows"),
                                       *[F.kll_merge_agg_double(m).alias(f"{prefix}_{m}") for m in SLACK])

    languages = merged(groups, ["cut_lang"], "lang").withColumnRenamed("cut_lang", "l")
    corpus = merged(groups, [], "all")
    wide = (groups.join(languages, F.col("cut_lang").eqNullSafe(F.col("l")))
            .crossJoin(corpus))                                     # one row
    quantile = F.kll_sketch_get_quantile_double

    def cutoff(m: str) -> Column:
        sketch = (F.when(F.col("rows") >= min_rows, F.col(m))
                  .when(F.col("lang_rows") >= min_rows, F.col(f"lang_{m}"))
                  .otherwise(F.col(f"all_{m}")))
        sketch = F.when(F.col("all_rows") > 0, sketch)
        language = F.when(F.col("lang_rows") >= min_rows, F.col(f"lang_{m}")).when(F.col("all_rows") > 0, F.col(f"all_{m}"))
        low = quantile(sketch, F.lit(0.25))
        high = F.least(quantile(sketch, F.lit(0.95)), quantile(language, F.lit(0.95)))
        room = F.least(F.lit(SLACK[m]), 0.75 * SLACK[m] + F.greatest(high - low, F.lit(0.0)))
        return low + spread * (low - quantile(sketch, F.lit(0.05))) + room

    return wide.select("cut_lang", "cut_source", *[cutoff(m).alias(f"cut_{m}") for m in SLACK])


def judge(measured: DataFrame, cuts: DataFrame) -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``: the text passes the base rules
    and exceeds no cutoff of its language and source."""
    joined = measured.join(cuts, F.col("lang").eqNullSafe(F.col("cut_lang"))
                           & F.col("source").eqNullSafe(F.col("cut_source")), "left")
    usual = F.lit(True)
    for m in SLACK:
        usual = usual & F.coalesce(F.col(f"stats.{m}") <= F.col(f"cut_{m}"), F.lit(True))
    return (joined.withColumn("base_failed", base_failed("stats"))
            .withColumn("kept", ~F.col("base_failed") & usual)
            .drop(*cuts.columns))


def quality_verdicts(documents: DataFrame, **options) -> DataFrame:
    """One row per row of ``documents(doc_id, text, lang, source)``: the counts of
    ``text_stats``, ``base_failed`` and ``kept``. Repeated rows are judged alike;
    an empty table gives an empty result."""
    measured = documents.select("doc_id", "lang", "source", text_stats("text").alias("stats"))
    measured = stored(measured, "text-stats")
    return (judge(measured, cutoffs(measured, **options))
            .select("doc_id", *[f"stats.{c}" for c in _COUNTS], "base_failed", "kept"))


def keep_good(documents: DataFrame, **options) -> DataFrame:
    """The rows of ``documents`` that pass, with their columns unchanged."""
    # Stored with the rows, so that each text is measured once.
    measured = stored(documents.select(F.struct("*").alias("row"), "lang", "source", text_stats("text").alias("stats")),
                      "measured-documents")
    cuts = stored(cutoffs(measured, **options), "quality-cutoffs")
    return judge(measured, cuts).where("kept").select("row.*")
