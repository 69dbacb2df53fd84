"""Edge lists: one whitespace-separated directed edge per line.

Lines are stripped; blank lines, ``#`` comments and lines with fewer than two
fields are dropped. Fields after the second are ignored. The first two fields must
be integers (optional sign, decimal digits, within signed 64 bits); lines failing
that are quarantined. Repeated edges and self-loops are kept at this stage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrule.functions.columns import bind
from ferrule.functions.text import strip_ws, ws_fields

INTEGER_PATTERN = r"^[+-]?[0-9]+$"


@dataclass
class ParsedEdges:
    edges: DataFrame        # line_no bigint, src bigint, dst bigint
    quarantine: DataFrame   # line_no bigint, line string
    classified: DataFrame   # line_no, line, status, src, dst


def classify_edge_lines(lines: DataFrame, id_col: str = "line_no", line_col: str = "line",
                        keep: tuple[str, ...] = ()) -> DataFrame:
    """Tag each line ``edge``, ``blank``, ``comment``, ``short`` or ``bad``. Columns named in
    ``keep`` come first."""
    staged = lines.select(*keep, F.col(id_col).alias("line_no"), F.col(line_col).alias("line"))
    body = strip_ws("line")
    staged = bind(staged, [*keep, "line_no", "line"], _body=body)
    staged = bind(staged, [*keep, "line_no", "line", "_body"], _f=ws_fields("_body"))
    first, second = F.get("_f", 0), F.get("_f", 1)
    src = F.when(first.rlike(INTEGER_PATTERN), first.try_cast("bigint"))
    dst = F.when(second.rlike(INTEGER_PATTERN), second.try_cast("bigint"))
    staged = bind(staged, [*keep, "line_no", "line", "_body", "_f"], src=src, dst=dst)
    status = (F.when(F.coalesce(F.col("_body"), F.lit("")) == "", F.lit("blank"))
              .when(F.col("_body").startswith("#"), F.lit("comment"))
              .when(F.size("_f") < 2, F.lit("short"))
              .when(F.col("src").isNull() | F.col("dst").isNull(), F.lit("bad"))
              .otherwise(F.lit("edge")))
    return staged.select(*keep, "line_no", "line", status.alias("status"), "src", "dst")


def parse_edges(lines: DataFrame, id_col: str = "line_no",
                line_col: str = "line") -> ParsedEdges:
    """Parse ``(line_no, line)`` rows into integer directed edges."""
    tagged = classify_edge_lines(lines, id_col, line_col)
    edges = tagged.filter(F.col("status") == "edge").select("line_no", "src", "dst")
    quarantine = tagged.filter(F.col("status") == "bad").select("line_no", "line")
    return ParsedEdges(edges, quarantine, tagged)


def edge_line_counts(tagged: DataFrame) -> DataFrame:
    """One row per line class with its count (every class listed, 0 when absent)."""
    counts = tagged.groupBy("status").agg(F.count("*").alias("n"))
    kinds = tagged.sparkSession.createDataFrame(
        [(k,) for k in ("edge", "bad", "blank", "comment", "short")], "status string")
    return (kinds.join(counts, "status", "left")
            .select("status", F.coalesce("n", F.lit(0)).alias("n")))
