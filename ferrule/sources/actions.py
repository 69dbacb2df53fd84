"""Command logs of the search engine: one command per line, in log order.

A line is stripped of whitespace; blank lines are skipped. The rest is split on
runs of whitespace. Verbs are case-sensitive and must come with the right number
of arguments:

* ``addPage NAME`` -> op ``add``
* ``queryFindPagesWhichContainWord WORD`` -> op ``word``
* ``queryFindPositionsOfWordInAPage WORD NAME`` -> op ``position``

Anything else is ``unknown``. ``raw`` keeps the stripped line for messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrule.functions.columns import bind
from ferrule.functions.text import strip_ws, ws_fields

ADD_VERB = "addPage"
WORD_VERB = "queryFindPagesWhichContainWord"
POSITION_VERB = "queryFindPositionsOfWordInAPage"


def parse_actions(log: DataFrame, seq_col: str = "seq", line_col: str = "line",
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed actions ``(seq, op, word, page, raw)`` for every non-blank line, after the
    columns named in ``keep``."""
    staged = bind(log.select(*keep, F.col(seq_col).alias("seq"), F.col(line_col).alias("_line")),
                  [*keep, "seq"], raw=strip_ws(F.coalesce(F.col("_line"), F.lit(""))))
    staged = bind(staged.filter(F.col("raw") != ""), [*keep, "seq", "raw"], _f=ws_fields("raw"))
    verb, n = F.get("_f", 0), F.size("_f")
    op = (F.when((verb == ADD_VERB) & (n == 2), F.lit("add"))
          .when((verb == WORD_VERB) & (n == 2), F.lit("word"))
          .when((verb == POSITION_VERB) & (n == 3), F.lit("position"))
          .otherwise(F.lit("unknown")))
    staged = staged.select(*keep, "seq", "raw", "_f", op.alias("op"))
    word = F.when(F.col("op").isin("word", "position"), F.get("_f", 1))
    page = (F.when(F.col("op") == "add", F.get("_f", 1))
            .when(F.col("op") == "position", F.get("_f", 2)))
    return staged.select(*keep, "seq", "op", word.alias("word"), page.alias("page"), "raw")
