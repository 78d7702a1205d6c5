"""Result SQL (DuckDB dialect) for the roster and score jobs, over views named
``roster_lines`` and ``scores``."""

# Roster lines split on ',' with trailing empty fields dropped, and their typed fields.
ROSTER_ROWS = r"""
WITH split AS (
  SELECT value, regexp_replace(value, ',+$', '') AS stripped FROM roster_lines),
fields AS (
  SELECT value, CASE WHEN stripped = '' AND value <> '' THEN []::VARCHAR[]
                     ELSE string_split(stripped, ',') END AS f
  FROM split),
typed AS (
  SELECT value, f,
         CASE WHEN regexp_full_match(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+')
              THEN TRY_CAST(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS id,
         f[2] AS name,
         CASE WHEN regexp_full_match(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+')
              THEN TRY_CAST(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS age
  FROM fields),
checked AS (
  SELECT *, CASE WHEN len(f) < 3 THEN 'too_few_fields' WHEN id IS NULL THEN 'bad_id'
                 WHEN age IS NULL THEN 'bad_age' END AS reason
  FROM typed),
roster AS (SELECT id, name, age FROM checked WHERE reason IS NULL)
"""

ROSTER_LOAD = ROSTER_ROWS + "SELECT id, name, age FROM roster"

ROSTER_REJECTS = ROSTER_ROWS + "SELECT value, reason FROM checked WHERE reason IS NOT NULL"

ROSTER_CLASS_SCHEMA = ROSTER_ROWS + "SELECT age, id, name FROM roster"

ROSTER_BY_AGE = ROSTER_ROWS + "SELECT id, name, age FROM roster WHERE age <= 18"

ROSTER_REPORT_LINES = ROSTER_ROWS + """
SELECT 'Student [id=' || id || ', name=' || name || ', age=' || age || ']' AS value
FROM roster WHERE age <= 18"""

ROSTER_SORTED_BY_AGE = ROSTER_ROWS + """
SELECT row_number() OVER (ORDER BY age DESC, id, name) AS position, id, name, age FROM roster"""

ROSTER_RUNTIME_SCHEMA = r"""
WITH f AS (SELECT string_split(value, ',') AS f FROM roster_lines),
t AS (SELECT f, regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS i,
             regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS a FROM f)
SELECT CASE WHEN regexp_full_match(i, '[+-]?[0-9]+') THEN TRY_CAST(i AS INTEGER) END AS id,
       f[2] AS name,
       CASE WHEN regexp_full_match(a, '[+-]?[0-9]+') THEN TRY_CAST(a AS INTEGER) END AS age
FROM t"""

SCORES_DOUBLED = "SELECT score_id, CAST(score AS BIGINT) * 2 AS doubled FROM scores"

SCORES_EVEN = "SELECT score_id, student_id, class, score, recorded_at FROM scores WHERE score % 2 = 0"

SCORES_TOTAL = "SELECT CAST(sum(score) AS BIGINT) AS total, count(*) AS rows FROM scores"

SCORES_SUM_BY_CLASS = "SELECT class, CAST(sum(score) AS BIGINT) AS total, count(*) AS rows FROM scores GROUP BY class"

SCORES_BY_CLASS = "SELECT class, list(score ORDER BY score NULLS FIRST) AS scores FROM scores GROUP BY class"

SCORES_SORTED_DESC = """
SELECT row_number() OVER (ORDER BY score DESC NULLS LAST, score_id) AS position, score_id, score FROM scores"""

ROSTER_JOIN_SCORES = ROSTER_ROWS + """
SELECT r.id, r.name, s.score_id, s.score FROM roster r JOIN scores s ON CAST(r.id AS BIGINT) = s.student_id"""

CLASS_LABELS = """
SELECT s.score_id, s.class, v.room FROM scores s
JOIN (VALUES ('class1', 'Room A'), ('class2', 'Room B'), ('class3', 'Room C')) v(class, room) ON s.class = v.class"""

STUDENT_SCORE_TOTALS = ROSTER_ROWS + """
SELECT student_id, CAST(sum(score) AS BIGINT) AS total, count(*) AS scored FROM scores
WHERE student_id IN (SELECT CAST(id AS BIGINT) FROM roster) GROUP BY student_id"""

TOP_CLASSES_BY_TOTAL = """
WITH t AS (SELECT class, CAST(sum(score) AS BIGINT) AS total FROM scores GROUP BY class HAVING sum(score) IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY total DESC, class) AS INT) AS rank, class, total
FROM t ORDER BY total DESC, class LIMIT 10"""

SCORE_REPORT_LINES = ROSTER_ROWS + """,
j AS (SELECT r.id, r.name, s.score FROM roster r JOIN scores s ON CAST(r.id AS BIGINT) = s.student_id
      WHERE s.score IS NOT NULL)
SELECT row_number() OVER (ORDER BY score DESC, name, id) AS position, CAST(score AS VARCHAR) || ': ' || name AS value
FROM j"""

CLASS_RANKINGS = """
WITH once AS (
  SELECT DISTINCT ON (score_id) translate(trim(class, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS class,
         student_id, score
  FROM scores),
students AS (
  SELECT class, student_id, count(*) AS scored, avg(score) AS average
  FROM once WHERE student_id IS NOT NULL AND score BETWEEN 0 AND 100 GROUP BY class, student_id)
SELECT class, student_id, scored, average,
       CAST(rank() OVER (PARTITION BY class ORDER BY average DESC) AS INT) AS rank
FROM students"""
