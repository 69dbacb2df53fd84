"""Finding secrets in texts.

Fixed patterns find assigned tokens, access keys and hexadecimal keys. Passwords have
no pattern, so values in a credential context ("password: ...") are judged by how many
guesses an attacker would need. A value is cut into words, dates, repeats, keyboard
walks and brute-force spans; the cheapest cut, found by dynamic programming, is its
cost. Values that are costly to guess are secrets, a plain word is not.
"""

from __future__ import annotations

import base64
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrule.llm.words import utf8

#: Kinds in the order in which spans starting together are listed.
KINDS = ["assign", "access", "hex", "guess"]
_ASSIGN = re.compile(rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
_HEX = re.compile(rb"[0-9a-f]{16,}")
#: A quoted value, or one up to white space, in the context of a credential.
_CONTEXT = re.compile(rb"""(?i:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|private|auth)[_-]?key)
                           ["']?[\x20\t]*[:=][\x20\t]*(?:"([^"\n]{6,})"|'([^'\n]{6,})'|([^\s"',;]{6,}))""", re.X)
_WORDS = [b"pass", b"pwd", b"secret", b"token", b"credential", b"key"]
_IS_HEX = bytes(48 if chr(i) in "0123456789abcdef" else 32 for i in range(256))

#: log10 of the guesses from which a value counts as a secret.
MIN_GUESSES = 10.0
#: The same for quoted values with spaces, as a few plain words may be a remark.
MIN_PHRASE_GUESSES = 16.0

_DATE = re.compile(r"(?:(?:19|20)\d\d([-/.]?)(?:0?[1-9]|1[0-2])\1(?:0?[1-9]|[12]\d|3[01])"
                   r"|(?:0?[1-9]|[12]\d|3[01])([-/.]?)(?:0?[1-9]|1[0-2])\2(?:(?:19|20)?\d\d)|(?:19|20)\d\d)")
_KEY_ROWS = ["1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm"]
_NEXT_KEYS = {(a, b) for row in _KEY_ROWS for x, y in zip(row, row[1:]) for a, b in ((x, y), (y, x))} | {
    (a, b) for up, down in zip(_KEY_ROWS, _KEY_ROWS[1:]) for x, y in zip(up, down) for a, b in ((x, y), (y, x))}
_KIND_CHOICE = math.log10(5)


class GuessCost:
    """log10 of the guesses for a value, given words by rank (1 is the most common)."""

    def __init__(self, ranks: dict[str, int]):
        self.costs = {word: math.log10(rank + 1) for word, rank in ranks.items()}
        self.longest = max(map(len, ranks), default=0)

    @staticmethod
    def _brute(char: str) -> float:
        return math.log10(10 if char.isdigit() else 26 if char.isalpha() else 33)

    def _spans(self, value: str) -> Iterator[tuple[int, int, float]]:
        """Spans ``(start, end, cost)`` of the value that follow a pattern."""
        lower, n = value.lower(), len(value)
        for start in range(n):
            for end in range(start + 2, min(n, start + self.longest) + 1):
                cost = self.costs.get(lower[start:end])
                if cost is not None:
                    yield start, end, cost + (math.log10(2) if value[start:end] != lower[start:end] else 0)
            for end in range(start + 4, min(n, start + 10) + 1):
                if _DATE.fullmatch(value, start, end):
                    yield start, end, math.log10(365 * 120)
        for period in range(1, 9):                                   # whole repeats only
            start = 0
            while start + period < n:
                end = start + period
                while end < n and value[end] == value[end - period]:
                    end += 1
                if end - start >= max(3, 2 * period):
                    unit = sum(map(self._brute, value[start:start + period]))
                    yield start, end, unit + math.log10(end - start)
                start = max(start + 1, end - period + 1)
        start = 0
        while start < n:
            end = start + 1
            while end < n and (lower[end - 1], lower[end]) in _NEXT_KEYS:
                end += 1
            if end - start >= 3:
                yield start, end, math.log10(36 * 6 * (end - start))
            start = end

    def _cheapest(self, value: str) -> list[float]:
        """Cost of the cheapest cut up to each place in the value."""
        n = len(value)
        ending: list[list[tuple[int, float]]] = [[] for _ in range(n + 1)]
        for start, end, cost in self._spans(value):
            ending[end].append((start, cost + _KIND_CHOICE))
        closed = [0.0] + [math.inf] * n          # cheapest cut that ends with a pattern, or at the start
        brute = [math.inf] * (n + 1)             # ... with brute force
        for end in range(1, n + 1):
            brute[end] = self._brute(value[end - 1]) + min(brute[end - 1], closed[end - 1] + _KIND_CHOICE)
            closed[end] = min((min(closed[s], brute[s]) + c for s, c in ending[end]), default=math.inf)
        return list(map(min, closed, brute))

    def __call__(self, value: str) -> float:
        """Cost of the cheapest cut; each pattern and run of brute force also costs the
        choice of its kind."""
        return self._cheapest(value)[-1]

    def reaches(self, value: str, limit: float) -> bool:
        """Whether the value costs ``limit`` or more. Of a long value only a beginning is read,
        if no cut gets past it for less: words and dates that cross its end start shortly
        before, and repeats and keyboard walks can be cut off there."""
        crossing = max(self.longest, 16)
        size = 4 * crossing
        while size < len(value):
            if min(self._cheapest(value[:size])[-crossing:]) >= limit:
                return True
            size *= 4
        return self(value) >= limit


def word_ranks(ranks_path: str) -> dict[str, int]:
    """Words and word parts of a tokenizer's rank file, which lists common ones first."""
    ranks: dict[str, int] = {}
    with open(ranks_path, "rb") as file:
        for piece, _ in map(bytes.split, file):
            word = base64.b64decode(piece).decode("utf-8", "ignore").strip().lower()
            if len(word) >= 3 and word.isalpha():
                ranks.setdefault(word, len(ranks) + 1)
    return ranks


def find_secrets(text: bytes, cost: GuessCost) -> list[tuple[str, int, int, int]]:
    """Spans ``(kind, start, end, value_start)`` in code points, by start and kind."""
    found: list[tuple[int, int, int, int]] = []
    if b":" in text or b"=" in text:
        lower = text.lower()
        if any(word in lower for word in _WORDS):
            found += [(m.start(), 0, m.end(), m.start(1)) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
            taken = [(start, end) for start, _, end, _ in found]
            for m in _CONTEXT.finditer(text):
                start, end = m.span(m.lastindex)
                if not any(a <= start and end <= b for a, b in taken):
                    value = m[m.lastindex].decode("utf-8", "replace")
                    if cost.reaches(value, MIN_PHRASE_GUESSES if " " in value else MIN_GUESSES):
                        found.append((start, 3, end, start))
    if b"AKIA" in text:
        found += [(m.start(), 1, m.end(), m.start()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    if b"0" * 16 in text.translate(_IS_HEX):
        found += [(m.start(), 2, m.end(), m.start()) for m in _HEX.finditer(text)]
    out, at, chars = [], 0, 0
    places = {}
    for place in sorted({p for start, _, end, value in found for p in (start, end, value)}):
        chars += len(text[at:place].decode("utf-8", "replace"))
        places[place], at = chars, place
    for start, kind, end, value in sorted(found):
        out.append((KINDS[kind], places[start], places[end], places[value]))
    return out


def secret_spans(column: str, ranks_path: str) -> Column:
    """Array of ``(kind, start, end, value_start)`` in code points; empty for null texts.

    ``ranks_path`` is a rank file all workers can read. ``start`` to ``end`` is the whole match,
    the secret itself begins at ``value_start``. Spans of different kinds may overlap.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value_start", pa.int64())]))
    names = ["kind", "start", "end", "value_start"]

    @F.arrow_udf("array<struct<kind:string,start:bigint,end:bigint,value_start:bigint>>")
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cost = GuessCost(word_ranks(ranks_path))
        for texts in batches:
            yield pa.array([[dict(zip(names, s)) for s in find_secrets(t.as_py() or b"", cost)] for t in texts], kind)

    return spans(utf8(column))


def redact_secrets(documents: DataFrame, ranks_path: str, mark: str = "[SECRET]") -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``mark``; ``n_chars``, where there is
    such a column, follows. All rows stay, null texts stay null."""
    @F.arrow_udf("string")
    def clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cost = GuessCost(word_ranks(ranks_path))
        for texts in batches:
            out = []
            for text in texts:
                raw = text.as_py()
                spans = find_secrets(raw, cost) if raw else []
                if not spans:
                    out.append(None if raw is None else raw.decode("utf-8", "replace"))
                    continue
                chars, parts, at = raw.decode("utf-8", "replace"), [], 0
                for start, end in sorted((value, end) for _, _, end, value in spans):
                    if start >= at:
                        parts += [chars[at:start], mark]
                    at = max(at, end)
                out.append("".join(parts) + chars[at:])
            yield pa.array(out, pa.string())

    cleaned = documents.withColumn("text", clean(utf8("text")))
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in documents.columns else cleaned
