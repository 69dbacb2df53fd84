"""Spelling suggestions: the closest indexed term for words that no page holds.

Two terms at most ``k`` edits apart share a piece: if one is cut into ``k + 1`` pieces, an edit
spoils one at most, and the piece left whole has moved by at most ``k`` places in the other term.
Indexed terms are therefore joined with asked ones by piece, and only terms that meet are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrule.functions.text import is_stop_word
from ferrule.operators.hot_keys import bucketed_join

#: Terms of up to this many characters may differ in one edit, longer ones in two.
SHORT_TERM = 5
# Indexed terms sharing one piece that are compared in one task, at most.
TERMS_PER_BUCKET = 1 << 16

_KEY = ["edits", "size", "part", "piece"]


def _piece(at: str) -> Column:
    return F.xxhash64(F.substring("term", F.col(at) + 1, F.col("until") - F.col("start"))).alias("piece")


def _cut(terms: DataFrame) -> DataFrame:
    """A row per piece of a term with ``size`` characters: ``part``, its ``start`` and ``until``."""
    edge = "({} * size) div (edits + 1)"
    return (terms.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("edits"))))
            .withColumn("start", F.expr(edge.format("part")).cast("int"))
            .withColumn("until", F.expr(edge.format("(part + 1)")).cast("int")))


def _indexed_pieces(terms: DataFrame) -> DataFrame:
    size = F.length("term")
    # A term is cut for one edit, two edits, or both, by the lengths of asked terms it can meet.
    edits = F.array_compact(F.array(F.when(size <= SHORT_TERM + 1, 1), F.when(size >= SHORT_TERM - 1, 2)))
    cut = _cut(terms.select("term", "n_pages", size.alias("size"), F.explode(edits).alias("edits")))
    return cut.select(*_KEY[:3], _piece("start"), F.col("term").alias("suggestion"), "n_pages")


def _asked_pieces(terms: DataFrame) -> DataFrame:
    """The places of each asked term where a piece of an indexed term of a fitting size may be."""
    length = F.length("term")
    sizes = F.sequence(F.greatest(F.lit(1), length - F.col("edits")), length + F.col("edits"))
    cut = _cut(terms.withColumn("size", F.explode(sizes)))
    places = F.sequence(F.greatest(F.lit(0), F.col("start") - F.col("edits")), F.col("start") + F.col("edits"))
    return (cut.withColumn("at", F.explode(places)).where(F.col("at") + F.col("until") - F.col("start") <= length)
            .select(*_KEY[:3], _piece("at"), "term").distinct())


def word_suggestions(asked: DataFrame, indexed: DataFrame, terms_per_bucket: int = TERMS_PER_BUCKET) -> DataFrame:
    """``(term, n_asked, suggestion, distance)`` for every term of ``asked(term)`` that is neither a
    connector word nor in ``indexed(term, n_pages)``.

    ``distance`` counts inserted, deleted and replaced characters. The closest indexed term is
    suggested, ties to the one in more pages, then to the first by code point; none if all are further away
    than two edits, or one for short terms. ``indexed`` is read twice, so it should be stored.
    """
    unknown = (asked.where(~is_stop_word("term")).groupBy("term").agg(F.count("*").alias("n_asked"))
               .join(indexed, "term", "left_anti")
               .withColumn("edits", F.when(F.length("term") <= SHORT_TERM, 1).otherwise(2)))
    met = bucketed_join(_indexed_pieces(indexed), _asked_pieces(unknown.select("term", "edits")), _KEY, "suggestion",
                        terms_per_bucket)
    best = (met.withColumn("distance", F.levenshtein("term", "suggestion", 2))
            .where(F.col("distance").between(0, F.col("edits")))
            .groupBy("term").agg(F.min(F.struct("distance", -F.col("n_pages"), "suggestion")).alias("best")))
    return (unknown.join(best, "term", "left")
            .select("term", "n_asked", "best.suggestion", "best.distance"))
