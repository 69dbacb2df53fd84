"""Point files: one comma-separated point per line.

A line is stripped of whitespace; blank lines are skipped. Every comma starts a
new field; each field, stripped, must be a finite decimal number. Lines with the
wrong number of fields or any other field are quarantined with a reason. The last
field (a 0/1 label in the usual data) is kept as a coordinate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrule.functions.columns import bind
from ferrule.functions.text import strip_ws

# Optional sign, digits, optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

DEFAULT_DIM = 58


@dataclass
class ParsedPoints:
    """Result of parsing a point file."""

    points: DataFrame       # point_id bigint, features array<double>
    quarantine: DataFrame   # line_no bigint, line string, reason string
    classified: DataFrame   # every line with its class: point, blank or bad


def classify_point_lines(lines: DataFrame, dim: int = DEFAULT_DIM, id_col: str = "line_no", line_col: str = "line",
                         keep: tuple[str, ...] = ()) -> DataFrame:
    """Tag each line as ``point``, ``blank`` or ``bad``.

    Output: line_no, line, status, reason, features (array<double>, NULL unless a point),
    after the columns named in ``keep``.
    """
    staged = lines.select(*keep, F.col(id_col).alias("line_no"), F.col(line_col).alias("line"))
    staged = bind(staged, [*keep, "line_no", "line"], _body=strip_ws("line"))
    staged = bind(staged, [*keep, "line_no", "line", "_body"],
                  _fields=F.transform(F.split("_body", ",", -1), lambda f: strip_ws(f)))
    n = F.size("_fields")
    is_blank = F.coalesce(F.col("_body"), F.lit("")) == ""
    reason = (F.when(is_blank, F.lit(None))
              .when(n != dim, F.format_string("expected %d fields, got %d", F.lit(dim), n))
              .when(~F.forall("_fields", lambda f: f.rlike(NUMBER_PATTERN)),
                    F.lit("field is not a decimal number"))
              .when(~F.forall(F.transform("_fields", lambda f: f.try_cast("double")),
                              lambda v: v.isNotNull() & ~F.isnan(v)
                              & (F.abs(v) < F.lit(float("inf")))),
                    F.lit("field is not finite")))
    status = (F.when(is_blank, F.lit("blank"))
              .when(F.col("reason").isNull(), F.lit("point"))
              .otherwise(F.lit("bad")))
    tagged = bind(staged, [*keep, "line_no", "line", "_body", "_fields"], reason=reason)
    tagged = bind(tagged, [*keep, "line_no", "line", "_fields", "reason"], status=status)
    return tagged.select(
        *keep, "line_no", "line", "status", "reason",
        F.when(F.col("status") == "point",
               F.transform("_fields", lambda f: f.cast("double")))
        .alias("features"))


def parse_points(lines: DataFrame, dim: int = DEFAULT_DIM,
                 id_col: str = "line_no", line_col: str = "line") -> ParsedPoints:
    """Parse ``(line_no, line)`` rows into points keyed by line number."""
    tagged = classify_point_lines(lines, dim, id_col, line_col)
    points = (tagged.filter(F.col("status") == "point")
              .select(F.col("line_no").alias("point_id"), "features"))
    quarantine = (tagged.filter(F.col("status") == "bad")
                  .select("line_no", "line", "reason"))
    return ParsedPoints(points, quarantine, tagged)


def point_file_summary(tagged: DataFrame, dim: int = DEFAULT_DIM) -> DataFrame:
    """Counts over classified lines: lines, blank, bad, points, dimension, distinct
    points and points whose last coordinate is 1."""
    is_point = F.col("status") == "point"
    counts = tagged.agg(
        F.count("*").alias("n_lines"),
        F.count(F.when(F.col("status") == "blank", 1)).alias("n_blank"),
        F.count(F.when(F.col("status") == "bad", 1)).alias("n_bad"),
        F.count(F.when(is_point, 1)).alias("n_points"),
        F.count(F.when(is_point & (F.element_at("features", -1) == 1.0), 1))
        .alias("n_label_one"))
    distinct = (tagged.filter(is_point).select("features").distinct()
                .agg(F.count("*").alias("n_distinct")))
    return counts.crossJoin(distinct).select(
        "n_lines", "n_blank", "n_bad", "n_points",
        F.when(F.col("n_points") > 0, F.lit(dim)).cast("int").alias("dim"),
        "n_distinct", "n_label_one")
