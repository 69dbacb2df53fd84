"""DuckDB SQL stating what each link-ranking query returns, used to test the
Spark jobs. The input is visible as the view ``edge_text``.

PageRank is written as a recursive query: each round joins the previous ranks
to the edges plus one self-link per node, so every node gets a row, and takes
the sink-held mass with a window over that round.
"""

from ferrule.plans.search_sql import FIELD_RE, WS_CHARS, _q

_EDGES = f"""
lines AS (SELECT line_no, trim(coalesce(line, ''), {WS_CHARS}) AS body FROM edge_text),
fields AS (SELECT line_no, body, regexp_extract_all(body, '{_q(FIELD_RE)}') AS f FROM lines),
classified AS (
  SELECT line_no, body,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS src,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS dst,
         len(f) AS nf
  FROM fields),
raw_edges AS (SELECT line_no, src, dst FROM classified
              WHERE body <> '' AND NOT starts_with(body, '#') AND nf >= 2
                AND src IS NOT NULL AND dst IS NOT NULL),
edges AS (SELECT DISTINCT src, dst FROM raw_edges),
nodes AS (SELECT src AS node FROM edges UNION SELECT dst FROM edges),
deg AS (SELECT n.node, count(e.dst) AS out_degree FROM nodes n LEFT JOIN edges e ON e.src = n.node
        GROUP BY n.node),
indeg AS (SELECT n.node, count(e.src) AS in_degree FROM nodes n LEFT JOIN edges e ON e.dst = n.node
          GROUP BY n.node),
cnt AS (SELECT count(*) AS n FROM nodes)
"""

_PAGERANK = """
links AS (SELECT e.src, e.dst AS tgt, 1.0 / d.out_degree AS w, false AS self
          FROM edges e JOIN deg d ON d.node = e.src
          UNION ALL SELECT node, node, 0.0, true FROM nodes),
pr AS (
  SELECT 0 AS it, d.node, d.out_degree, 1.0 / c.n AS rank FROM deg d, cnt c
  UNION ALL
  SELECT s.it + 1, s.tgt, s.out_degree,
         0.8 * s.c + 0.2 / (SELECT n FROM cnt) + 0.8 * s.dm / (SELECT n FROM cnt)
  FROM (SELECT it, tgt, sum(val) AS c, max(dm) AS dm, max(tdeg) AS out_degree
        FROM (SELECT p.it, x.tgt, x.w * p.rank AS val,
                     CASE WHEN x.self THEN p.out_degree END AS tdeg,
                     sum(CASE WHEN x.self AND p.out_degree = 0 THEN p.rank ELSE 0.0 END) OVER () AS dm
              FROM pr p JOIN links x ON x.src = p.node
              WHERE p.it < 40)
        GROUP BY it, tgt) s)
"""


def _with(*parts: str) -> str:
    return "WITH RECURSIVE " + ",\n".join(p.strip() for p in parts) + "\n"


LOAD_EDGE_LIST_SQL = _with(_EDGES) + "SELECT line_no, src, dst FROM raw_edges"

DISTINCT_EDGES_SQL = _with(_EDGES) + "SELECT src, dst FROM edges"

GRAPH_VERTICES_SQL = _with(_EDGES) + "SELECT node FROM nodes"

ADJACENCY_SQL = _with(_EDGES) + """
SELECT n.node, count(e.dst) AS out_degree,
       coalesce(list(e.dst ORDER BY e.dst) FILTER (WHERE e.dst IS NOT NULL), []::BIGINT[]) AS neighbors
FROM nodes n LEFT JOIN edges e ON e.src = n.node GROUP BY n.node
"""

GRAPH_SUMMARY_SQL = _with(_EDGES) + """
SELECT (SELECT count(*) FROM nodes) AS n_nodes, (SELECT count(*) FROM edges) AS n_edges,
       (SELECT count(*) FROM deg WHERE out_degree = 0) AS n_sinks,
       (SELECT count(*) FROM edges WHERE src = dst) AS n_self_loops,
       (SELECT count(*) FROM raw_edges) AS n_raw_edges
"""

DANGLING_NODES_SQL = _with(_EDGES) + """
SELECT d.node, i.in_degree FROM deg d JOIN indeg i USING (node) WHERE d.out_degree = 0
"""

SOURCE_ONLY_NODES_SQL = _with(_EDGES) + """
SELECT d.node, d.out_degree FROM deg d JOIN indeg i USING (node) WHERE i.in_degree = 0
"""

RANK_CONTRIBUTIONS_SQL = _with(_EDGES) + """
SELECT e.dst AS node, sum(0.8 * (1.0 / c.n) / d.out_degree) AS contrib
FROM edges e JOIN deg d ON d.node = e.src, cnt c GROUP BY e.dst
"""

DANGLING_MASS_SQL = _with(_EDGES) + """
SELECT count(*) FILTER (WHERE out_degree = 0) AS n_sinks,
       coalesce(count(*) FILTER (WHERE out_degree = 0) * (1.0 / max(c.n)), 0.0) AS mass,
       coalesce(0.8 * count(*) FILTER (WHERE out_degree = 0) * (1.0 / max(c.n)) / max(c.n), 0.0) AS share
FROM deg, cnt c
"""

PAGERANK_SQL = _with(_EDGES, _PAGERANK) + "SELECT node, rank FROM pr WHERE it = 40"

PAGERANK_SNAPSHOTS_SQL = _with(_EDGES, _PAGERANK) + """
SELECT it::INTEGER AS round, node, rank FROM pr WHERE it IN (1, 5, 10, 20, 40)
"""

PAGERANK_TRACE_SQL = _with(_EDGES, _PAGERANK) + """
SELECT it::INTEGER AS round, arg_max(node, (rank, -node)) AS top_node, max(rank) AS top_rank,
       sum(rank) AS total_rank
FROM pr WHERE it IN (1, 5, 10, 20, 40) GROUP BY it
"""

PAGERANK_CONVERGENCE_SQL = _with(_EDGES, _PAGERANK) + """
SELECT a.it::INTEGER AS round, round(sum(abs(a.rank - b.rank)), 12) AS l1_change
FROM pr a JOIN pr b ON b.node = a.node AND b.it = a.it - 1 GROUP BY a.it
"""

TOP_BOTTOM_NODES_SQL = _with(_EDGES, _PAGERANK) + """
SELECT side, place::INTEGER AS place, node, rank FROM (
  SELECT 'top' AS side, row_number() OVER (ORDER BY rank DESC, node) AS place, node, rank
  FROM pr WHERE it = 40
  UNION ALL
  SELECT 'bottom', row_number() OVER (ORDER BY rank, node), node, rank FROM pr WHERE it = 40)
WHERE place <= 5
"""

PAGERANK_RUN_SQL = PAGERANK_SQL
EDGE_STREAM_DEDUP_SQL = DISTINCT_EDGES_SQL

EDGE_LIST_QUARANTINE_SQL = _with(_EDGES) + """
SELECT c.line_no, t.line FROM classified c JOIN edge_text t USING (line_no)
WHERE c.body <> '' AND NOT starts_with(c.body, '#') AND c.nf >= 2
  AND (c.src IS NULL OR c.dst IS NULL)
"""
