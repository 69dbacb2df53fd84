"""Text rules of the search engine as Spark column expressions.

Everything here stays JVM-side: regular expressions, ``lower`` and ``CASE``
chains, so tokenizing and normalizing run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's str.split() knows it: tab, LF, VT, FF, CR, U+001C-U+001F,
# space, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE_CLASS = (
    r"\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
    r"\x{202f}\x{205f}\x{3000}"
)

# The nineteen punctuation marks that separate tokens like whitespace does, for a character
# class: { } [ ] < > = ( ) . , ; ' " ? # ! - :
_SEPARATOR_CLASS = r"""{}\[\]<>=().,;'"?#!:\-"""

# The same whitespace as a plain string of characters, for trimming.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Connector words that are numbered but never indexed.
STOP_WORDS = (
    "a", "an", "the", "they", "these", "this", "for", "is",
    "are", "was", "of", "or", "and", "does", "will", "whose",
)

# The only plural forms folded to their singular.
PLURALS = {
    "stacks": "stack",
    "structures": "structure",
    "applications": "application",
}


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing whitespace (the full class above, not just spaces)."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITESPACE_CHARS))


def ws_fields(col: Column | str) -> Column:
    """The whitespace-separated fields of a stripped value (``strip_ws``); an
    empty value has none.

    All whitespace becomes spaces first: splitting on a regular expression took most of the
    time of reading short lines.
    """
    spaced = F.translate(col, WHITESPACE_CHARS, " " * len(WHITESPACE_CHARS))
    return F.array_remove(F.split(spaced, " "), "")


def tokens(col: Column | str) -> Column:
    """The tokens of a text in text order, original case kept; NULL text gives [].

    Tokens are runs of other characters than whitespace and separators, computed by splitting on runs
    of whitespace and separators and dropping the empty strings left at the ends:
    the same array at well under half the cost of extracting the runs.
    """
    c = F.col(col) if isinstance(col, str) else col
    parts = F.split(F.coalesce(c, F.lit("")), "[" + WHITESPACE_CLASS + _SEPARATOR_CLASS + "]+")
    return F.array_remove(parts, "")


def normalize_term(col: Column | str, plurals: dict[str, str] | None = None) -> Column:
    """Lowercase (full Unicode rules) and fold the listed plurals.

    The word is not split: a word holding a separator keeps it and never matches
    an index term.
    """
    plurals = PLURALS if plurals is None else plurals
    low = F.lower(F.col(col) if isinstance(col, str) else col)
    if not plurals:
        return low
    expr = None
    for plural, singular in plurals.items():
        expr = (F.when(low == plural, F.lit(singular)) if expr is None
                else expr.when(low == plural, F.lit(singular)))
    return expr.otherwise(low)


def is_stop_word(col: Column | str, stop_words=STOP_WORDS) -> Column:
    """True when a normalized term is a connector word."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isin(list(stop_words))
