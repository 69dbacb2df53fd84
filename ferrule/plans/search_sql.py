"""DuckDB SQL stating what each search query returns, used to test the Spark jobs.

Tables are visible as views named like the inputs: ``page_file``, ``action_log``
and ``word_query``. The text rules are spelled out again in SQL: the token
pattern, whitespace trimming, full Unicode lowercasing (DuckDB's ``lower`` maps
``İ`` to a plain ``i`` and never produces a final sigma, so both are handled
before lowering), the three folded plurals and the sixteen stop words.
"""

# Maximal runs of characters that are neither whitespace nor a separator (RE2).
TOKEN_RE = (r"[^\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
            r"\x{202f}\x{205f}\x{3000}{}\[\]<>=().,;'" + '"' + r"?#!:\-]+")
# Maximal runs of non-whitespace (command and edge fields).
FIELD_RE = (r"[^\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
            r"\x{202f}\x{205f}\x{3000}]+")
# Whitespace characters for trimming, as a SQL string expression.
WS_CHARS = ("chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||"
            "chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||"
            "chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||"
            "chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)")
STOP_LIST = ("'a','an','the','they','these','this','for','is','are','was','of','or','and',"
             "'does','will','whose'")


def _q(s: str) -> str:
    return s.replace("'", "''")


def _norm(expr: str) -> str:
    """SQL expression normalizing a word: lowercase, then fold three plurals."""
    low = (f"lower(regexp_replace(replace({expr}, 'İ', 'i' || chr(775)), "
           f"'(\\pL)Σ($|\\PL)', '\\1ς\\2', 'g'))")
    return (f"(CASE {low} WHEN 'stacks' THEN 'stack' WHEN 'structures' THEN 'structure' "
            f"WHEN 'applications' THEN 'application' ELSE {low} END)")


_BASE = f"""
docs AS (SELECT page_name AS doc_id, coalesce(body, '') AS text FROM page_file),
tok_lists AS (SELECT doc_id, regexp_extract_all(text, '{_q(TOKEN_RE)}') AS l FROM docs),
tok AS (SELECT doc_id, unnest(l) AS token, generate_subscripts(l, 1) AS pos FROM tok_lists),
tok_norm AS (SELECT w, {_norm('w')} AS term FROM (SELECT DISTINCT token AS w FROM tok)),
occ AS (SELECT tok.doc_id, tok.pos, n.term FROM tok JOIN tok_norm n ON tok.token = n.w
        WHERE n.term NOT IN ({STOP_LIST})),
post AS (SELECT term, doc_id, list_sort(list(pos)) AS positions FROM occ GROUP BY term, doc_id),
lengths AS (SELECT doc_id, len(l) AS total_words FROM tok_lists)
"""

_ACTIONS = f"""
raw_log AS (SELECT seq, trim(coalesce(line, ''), {WS_CHARS}) AS raw FROM action_log),
fields AS (SELECT seq, raw, regexp_extract_all(raw, '{_q(FIELD_RE)}') AS f FROM raw_log WHERE raw <> ''),
acts AS (
  SELECT seq,
         CASE WHEN f[1] = 'addPage' AND len(f) = 2 THEN 'add'
              WHEN f[1] = 'queryFindPagesWhichContainWord' AND len(f) = 2 THEN 'word'
              WHEN f[1] = 'queryFindPositionsOfWordInAPage' AND len(f) = 3 THEN 'position'
              ELSE 'unknown' END AS op,
         f, raw
  FROM fields),
actions AS (
  SELECT seq, op,
         CASE WHEN op IN ('word', 'position') THEN f[2] END AS word,
         CASE WHEN op = 'add' THEN f[2] WHEN op = 'position' THEN f[3] END AS page,
         raw
  FROM acts)
"""


def _with(*parts: str) -> str:
    return "WITH " + ",\n".join(p.strip() for p in parts) + "\n"


TOKENIZE_CORPUS_SQL = _with(_BASE) + "SELECT doc_id, pos::INTEGER AS pos, token FROM tok"

NORMALIZE_TERMS_SQL = f"""
SELECT query_id, idx::INTEGER AS idx, word, {_norm('word')} AS term
FROM (SELECT query_id, unnest(words) AS word, generate_subscripts(words, 1) AS idx FROM word_query)
"""

TERM_OCCURRENCES_SQL = _with(_BASE) + "SELECT doc_id, pos::INTEGER AS pos, term FROM occ"

DOCUMENT_LENGTHS_SQL = _with(_BASE) + "SELECT doc_id, total_words::INTEGER AS total_words FROM lengths"

PAGE_INDEX_SQL = _with(_BASE) + "SELECT doc_id, term, positions FROM post"

INVERTED_INDEX_SQL = _with(_BASE) + """
SELECT term, count(*) AS n_pages, sum(len(positions))::BIGINT AS n_occurrences,
       list({'doc_id': doc_id, 'positions': positions} ORDER BY doc_id) AS postings
FROM post GROUP BY term
"""

TOP_TERMS_SQL = _with(_BASE) + """
SELECT (row_number() OVER (ORDER BY n_pages DESC, n_occurrences DESC, term))::INTEGER AS place,
       term, n_pages, n_occurrences
FROM (SELECT term, count(*) AS n_pages, sum(len(positions))::BIGINT AS n_occurrences
      FROM post GROUP BY term)
ORDER BY place LIMIT 100
"""

TERM_INDEXED_SQL = _with(_BASE) + f"""
SELECT w.word, w.term, w.term IN (SELECT term FROM post) AS indexed
FROM (SELECT word, {_norm('word')} AS term
      FROM (SELECT DISTINCT unnest(words) AS word FROM word_query)) w
"""

LOAD_ACTION_LOG_SQL = _with(_ACTIONS) + "SELECT seq, op, word, page, raw FROM actions"

PAGE_LOOKUP_SQL = _with(_BASE, _ACTIONS) + f"""
SELECT a.page, l.doc_id IS NOT NULL AS known, l.total_words::INTEGER AS total_words,
       CASE WHEN l.doc_id IS NOT NULL THEN coalesce(t.n_terms, 0) END::BIGINT AS n_terms
FROM (SELECT DISTINCT page FROM actions WHERE op IN ('add', 'position')) a
LEFT JOIN lengths l ON l.doc_id = a.page
LEFT JOIN (SELECT doc_id, count(*) AS n_terms FROM post GROUP BY doc_id) t ON t.doc_id = a.page
"""

PAGES_WITH_WORD_SQL = _with(_BASE, _ACTIONS) + f"""
SELECT w.word, count(p.doc_id) AS n_pages,
       coalesce(list(p.doc_id ORDER BY p.doc_id) FILTER (WHERE p.doc_id IS NOT NULL), []) AS pages
FROM (SELECT word, {_norm('word')} AS term FROM (SELECT DISTINCT word FROM actions WHERE op = 'word')) w
LEFT JOIN post p ON p.term = w.term
GROUP BY w.word
"""

WORD_POSITIONS_SQL = _with(_BASE, _ACTIONS) + f"""
SELECT q.word, q.page,
       CASE WHEN d.doc_id IS NULL THEN 'no_page' WHEN p.positions IS NULL THEN 'no_word'
            ELSE 'found' END AS status,
       coalesce(p.positions, []::INTEGER[]) AS positions
FROM (SELECT DISTINCT word, page FROM actions WHERE op = 'position') q
LEFT JOIN docs d ON d.doc_id = q.page
LEFT JOIN post p ON p.doc_id = q.page AND p.term = {_norm('q.word')}
"""

PAGE_WORD_ENTRIES_SQL = _with(_BASE, _ACTIONS) + """
SELECT l.doc_id AS page, l.total_words::INTEGER AS total_words,
       coalesce(list({'term': p.term, 'positions': p.positions} ORDER BY p.term)
                FILTER (WHERE p.term IS NOT NULL), []) AS entries
FROM lengths l
LEFT JOIN post p ON p.doc_id = l.doc_id
WHERE l.doc_id IN (SELECT page FROM actions WHERE op IN ('add', 'position'))
GROUP BY l.doc_id, l.total_words
"""

PAGE_VISIBILITY_SQL = _with(_ACTIONS) + """
SELECT page, has_file, n_adds, CASE WHEN has_file THEN first_seq END AS first_add_seq
FROM (SELECT page, page IN (SELECT page_name FROM page_file) AS has_file,
             count(*) AS n_adds, min(seq) AS first_seq
      FROM actions WHERE op = 'add' GROUP BY page)
"""

_REPLAY = f"""
vis AS (SELECT page, min(seq) AS first_seq FROM actions
        WHERE op = 'add' AND page IN (SELECT page_name FROM page_file) GROUP BY page),
word_hits AS (
  SELECT a.seq, list(p.doc_id ORDER BY p.doc_id) AS pages
  FROM actions a JOIN post p ON p.term = {_norm('a.word')}
  JOIN vis v ON v.page = p.doc_id AND v.first_seq < a.seq
  WHERE a.op = 'word' GROUP BY a.seq),
messages AS (
  SELECT seq, 'missing_file' AS kind, 'No file ' || page || ' found' AS message
  FROM actions WHERE op = 'add' AND page NOT IN (SELECT page_name FROM page_file)
  UNION ALL
  SELECT seq, 'unknown', 'Unknown action: ' || raw FROM actions WHERE op = 'unknown'
  UNION ALL
  SELECT a.seq, CASE WHEN h.pages IS NULL THEN 'word_none' ELSE 'word_found' END,
         CASE WHEN h.pages IS NULL THEN 'No webpage contains word ' || a.word
              ELSE array_to_string(h.pages, ', ') END
  FROM actions a LEFT JOIN word_hits h ON h.seq = a.seq WHERE a.op = 'word'
  UNION ALL
  SELECT a.seq,
         CASE WHEN v.page IS NULL OR v.first_seq >= a.seq THEN 'page_none'
              WHEN p.positions IS NULL THEN 'word_absent' ELSE 'positions' END,
         CASE WHEN v.page IS NULL OR v.first_seq >= a.seq THEN 'No webpage ' || a.page || ' found'
              WHEN p.positions IS NULL
                THEN 'Webpage ' || a.page || ' does not contain word ' || a.word
              ELSE array_to_string(p.positions, ', ') END
  FROM actions a LEFT JOIN vis v ON v.page = a.page
  LEFT JOIN post p ON p.doc_id = a.page AND p.term = {_norm('a.word')}
  WHERE a.op = 'position')
"""

REPLAY_ACTIONS_SQL = _with(_BASE, _ACTIONS, _REPLAY) + "SELECT seq, message FROM messages"

REPLAY_MESSAGE_COUNTS_SQL = _with(_BASE, _ACTIONS, _REPLAY) + """
SELECT k.kind, count(m.seq) AS n
FROM (SELECT unnest(['missing_file', 'word_found', 'word_none', 'page_none', 'word_absent',
                     'positions', 'unknown']) AS kind) k
LEFT JOIN messages m ON m.kind = k.kind
GROUP BY k.kind
"""

_QUERY_TERMS = f"""
qt AS (SELECT DISTINCT query_id, {_norm('word')} AS term
       FROM (SELECT query_id, unnest(words) AS word FROM word_query)),
any_hits AS (SELECT DISTINCT qt.query_id, p.doc_id FROM qt JOIN post p ON p.term = qt.term),
all_hits AS (
  SELECT h.query_id, h.doc_id
  FROM (SELECT qt.query_id, p.doc_id, count(*) AS have FROM qt JOIN post p ON p.term = qt.term
        GROUP BY qt.query_id, p.doc_id) h
  JOIN (SELECT query_id, count(*) AS need FROM qt GROUP BY query_id) n USING (query_id)
  WHERE h.have = n.need)
"""

PAGES_WITH_ANY_SQL = _with(_BASE, _QUERY_TERMS) + "SELECT query_id, doc_id FROM any_hits"

PAGES_WITH_ALL_SQL = _with(_BASE, _QUERY_TERMS) + "SELECT query_id, doc_id FROM all_hits"

WORD_QUERY_ANSWERS_SQL = _with(_BASE, _QUERY_TERMS) + """
SELECT q.query_id, q.mode, count(h.doc_id) AS n_pages,
       coalesce(list(h.doc_id ORDER BY h.doc_id) FILTER (WHERE h.doc_id IS NOT NULL), []) AS pages
FROM word_query q
LEFT JOIN (SELECT query_id, doc_id, 'any' AS mode FROM any_hits
           UNION ALL SELECT query_id, doc_id, 'all' FROM all_hits) h
  ON h.query_id = q.query_id AND h.mode = q.mode
GROUP BY q.query_id, q.mode
"""

PHRASE_SEARCH_SQL = _with(_BASE) + f"""
SELECT query_id, doc_id, list(start ORDER BY start)::INTEGER[] AS starts
FROM (SELECT q.query_id, o.doc_id, o.pos - q.idx + 1 AS start, q.n
      FROM (SELECT query_id, n, idx, {_norm('word')} AS term
            FROM (SELECT query_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS idx
                  FROM word_query)) q
      JOIN occ o ON o.term = q.term
      GROUP BY q.query_id, o.doc_id, o.pos - q.idx, q.n HAVING count(*) = q.n)
GROUP BY query_id, doc_id
"""

LATE_PAGE_MATCHES_SQL = _with(_BASE, _ACTIONS, _REPLAY) + f"""
SELECT a.seq, a.word, count(*) FILTER (WHERE v.first_seq < a.seq) AS n_found,
       count(*) FILTER (WHERE v.first_seq > a.seq) AS n_missed
FROM actions a LEFT JOIN post p ON p.term = {_norm('a.word')} LEFT JOIN vis v ON v.page = p.doc_id
WHERE a.op = 'word' GROUP BY a.seq, a.word
"""

TERM_FREQUENCY_SQL = _with(_BASE) + """
SELECT p.term, p.doc_id, len(p.positions)::DOUBLE / l.total_words AS tf
FROM post p JOIN lengths l USING (doc_id)
"""

INVERSE_DOCUMENT_FREQUENCY_SQL = _with(_BASE) + """
SELECT term, count(*) AS n_pages, ln((SELECT count(*) FROM page_file)::DOUBLE / count(*)) AS idf
FROM post GROUP BY term
"""

_SCORES = """
idf AS (SELECT term, ln((SELECT count(*) FROM page_file)::DOUBLE / count(*)) AS idf
        FROM post GROUP BY term),
scores AS (SELECT p.term, p.doc_id, (len(p.positions)::DOUBLE / l.total_words) * i.idf AS score
           FROM post p JOIN lengths l USING (doc_id) JOIN idf i USING (term))
"""

TFIDF_SQL = _with(_BASE, _SCORES) + "SELECT term, doc_id, score FROM scores"

TFIDF_TOP_PAGES_SQL = _with(_BASE, _ACTIONS, _SCORES) + f"""
SELECT word, rank::INTEGER AS rank, doc_id, score
FROM (SELECT w.word, s.doc_id, s.score,
             row_number() OVER (PARTITION BY w.word ORDER BY s.score DESC, s.doc_id) AS rank
      FROM (SELECT word, {_norm('word')} AS term
            FROM (SELECT DISTINCT word FROM actions WHERE op = 'word')) w
      JOIN scores s ON s.term = w.term)
WHERE rank <= 10
"""

TFIDF_PAIR_SCORES_SQL = _with(_BASE, _ACTIONS, _SCORES) + f"""
SELECT a.word, a.page, coalesce(s.score, 0.0) AS score
FROM (SELECT DISTINCT word, page, {_norm('word')} AS term FROM actions WHERE op = 'position') a
LEFT JOIN scores s ON s.term = a.term AND s.doc_id = a.page
"""

RANKED_SEARCH_SQL = _with(_BASE, _QUERY_TERMS, _SCORES) + """
SELECT query_id, place::INTEGER AS place, doc_id, score
FROM (SELECT query_id, doc_id, score,
             row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id) AS place
      FROM (SELECT h.query_id, h.doc_id, round(sum(s.score), 12) AS score
            FROM (SELECT query_id, doc_id, 'any' AS mode FROM any_hits
                  UNION ALL SELECT query_id, doc_id, 'all' FROM all_hits) h
            JOIN word_query q ON q.query_id = h.query_id AND q.mode = h.mode
            JOIN qt ON qt.query_id = h.query_id JOIN scores s ON s.term = qt.term AND s.doc_id = h.doc_id
            GROUP BY h.query_id, h.doc_id))
WHERE place <= 10
"""

LOAD_PAGE_FOLDER_SQL = "SELECT page_name AS doc_id, body AS text FROM page_file"

SEARCH_ENGINE_RUN_SQL = REPLAY_ACTIONS_SQL
PAGE_INDEX_BUILD_SQL = _with(_BASE) + "SELECT term, doc_id, positions FROM post"
