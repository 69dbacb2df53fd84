"""DuckDB SQL stating what the deterministic clustering queries return, used to
test the Spark jobs. The input is visible as the view ``vector_text``.

Squared distances are summed left to right over the coordinates, as the Spark
expressions do, so equal inputs give equal doubles. Seeded k-means++ draws come
from Python's generator and have no SQL statement; they are tested against a
direct computation instead.
"""

from ferrule.plans.search_sql import WS_CHARS

NUMBER_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _dist(a: str, b: str) -> str:
    return (f"list_reduce(list_transform(range(1, len({a}) + 1), "
            f"lambda i: ({a}[i] - {b}[i]) * ({a}[i] - {b}[i])), lambda x, y: x + y)")


_POINTS = f"""
lines AS (SELECT line_no, trim(coalesce(line, ''), {WS_CHARS}) AS body FROM vector_text),
split AS (SELECT line_no, body,
                 list_transform(string_split(body, ','), lambda x: trim(x, {WS_CHARS})) AS f
          FROM lines),
tagged AS (
  SELECT line_no, body, f,
         body <> '' AND len(f) = 58
         AND list_bool_and(list_transform(f, lambda x: regexp_full_match(x, '{NUMBER_RE}')))
         AND list_bool_and(list_transform(f, lambda x: isfinite(TRY_CAST(x AS DOUBLE)))) AS ok
  FROM split),
points AS (SELECT line_no AS point_id, list_transform(f, lambda x: x::DOUBLE) AS features
           FROM tagged WHERE ok),
fixed AS (SELECT point_id AS center_id, features AS cf,
                 row_number() OVER (ORDER BY point_id) AS center_rank
          FROM points QUALIFY center_rank <= 10),
dists AS (SELECT p.point_id, c.center_rank::INTEGER AS center_rank, {_dist('p.features', 'c.cf')} AS sq_dist
          FROM points p, fixed c),
nearest AS (SELECT point_id, min(sq_dist) AS min_sq_dist,
                   arg_min(center_rank, (sq_dist, center_rank)) AS center_rank
            FROM dists GROUP BY point_id)
"""

_TRAVERSAL = f"""
first AS (SELECT point_id, features FROM points ORDER BY point_id LIMIT 1),
kc AS (
  SELECT 1 AS it, p.point_id, p.features, {_dist('p.features', 'f.features')} AS m,
         f.point_id AS c_id, NULL::DOUBLE AS c_gain
  FROM points p, first f
  UNION ALL
  SELECT it + 1, point_id, features, least(m, {_dist('features', 'nf')}), nid, ngain
  FROM (SELECT it, point_id, features, m,
               first_value(point_id) OVER w AS nid, first_value(features) OVER w AS nf,
               first_value(m) OVER w AS ngain
        FROM kc WHERE it < 50
        WINDOW w AS (ORDER BY m DESC, point_id))
)
"""


def _with(*parts: str) -> str:
    return "WITH RECURSIVE " + ",\n".join(p.strip() for p in parts) + "\n"


LOAD_POINT_FILE_SQL = _with(_POINTS) + "SELECT point_id, features FROM points"

POINT_SET_SUMMARY_SQL = _with(_POINTS) + """
SELECT count(*) AS n_lines, count(*) FILTER (WHERE body = '') AS n_blank,
       count(*) FILTER (WHERE body <> '' AND NOT ok) AS n_bad,
       count(*) FILTER (WHERE ok) AS n_points,
       CASE WHEN count(*) FILTER (WHERE ok) > 0 THEN 58 END::INTEGER AS dim,
       (SELECT count(DISTINCT features) FROM points) AS n_distinct,
       (SELECT count(*) FROM points WHERE features[58] = 1.0) AS n_label_one
FROM tagged
"""

CENTER_DISTANCES_SQL = _with(_POINTS) + "SELECT point_id, center_rank, sq_dist FROM dists"

NEAREST_CENTER_SQL = _with(_POINTS) + "SELECT point_id, min_sq_dist, center_rank FROM nearest"

FARTHEST_POINT_SQL = _with(_POINTS) + """
SELECT arg_max(point_id, (min_sq_dist, -point_id)) AS point_id, max(min_sq_dist) AS min_sq_dist
FROM nearest HAVING count(*) > 0
"""

KCENTER_SQL = _with(_POINTS, _TRAVERSAL) + """
SELECT DISTINCT it::INTEGER AS center_rank, c_id AS point_id, c_gain AS gain FROM kc
"""

KCENTER_RADIUS_SQL = _with(_POINTS, _TRAVERSAL) + """
SELECT it::INTEGER AS k, max(m) AS radius_sq FROM kc GROUP BY it
"""

OBJECTIVE_BY_K_SQL = _with(_POINTS, _TRAVERSAL) + """
SELECT it::INTEGER AS k, avg(m) AS objective FROM kc GROUP BY it
"""

_DRAWS = f"""
first AS (SELECT features FROM points ORDER BY point_id LIMIT 1),
w AS (SELECT p.point_id, {_dist('p.features', 'f.features')} AS wt,
             row_number() OVER (ORDER BY p.point_id) - 1 AS ord
      FROM points p, first f),
cum AS (SELECT point_id, ord, sum(wt) OVER (ORDER BY point_id ROWS UNBOUNDED PRECEDING) AS cs FROM w),
tot AS (SELECT max(cs) AS total, count(*) AS n FROM cum),
us AS (SELECT unnest([0.0, 0.25, 0.5, 0.75, 0.999999]::DOUBLE[]) AS u)
"""

WEIGHTED_DRAW_SQL = _with(_POINTS, _DRAWS) + """
SELECT us.u,
       CASE WHEN tot.total <= 0 THEN (SELECT point_id FROM w WHERE ord = floor(us.u * tot.n))
            ELSE coalesce((SELECT min(point_id) FROM cum WHERE cs >= us.u * tot.total),
                          (SELECT max(point_id) FROM w)) END AS point_id
FROM us, tot WHERE tot.n > 0
"""

# Reasons are checked in this order: field count, number syntax, finiteness.
POINT_FILE_QUARANTINE_SQL = _with(_POINTS) + f"""
SELECT line_no, line,
       CASE WHEN len(f) <> 58 THEN 'expected 58 fields, got ' || len(f)
            WHEN NOT list_bool_and(list_transform(f, lambda x: regexp_full_match(x, '{NUMBER_RE}')))
              THEN 'field is not a decimal number'
            ELSE 'field is not finite' END AS reason
FROM tagged JOIN vector_text USING (line_no)
WHERE body <> '' AND NOT ok
"""
