"""Evaluating an expensive expression once per row.

When a later filter or projection refers to a computed column several times,
the optimizer may substitute the expression into every reference (a pushed-down
filter always does), so a regular expression can run many times per row, and
before a repartition meant to spread the work. ``bind`` computes the columns
inside a one-element generator: its outputs are evaluated once, and filters on
them cannot move below it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bind(df: DataFrame, keep: list[str], **exprs: Column) -> DataFrame:
    """``keep`` columns plus each named expression, evaluated exactly once."""
    packed = F.struct(*[e.alias(name) for name, e in exprs.items()])
    return df.select(*keep, F.inline(F.array(packed)))
