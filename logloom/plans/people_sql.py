"""Result SQL (DuckDB dialect) for the people jobs, over a view named ``people_json``."""

# Object lines and their strictly typed fields.
PEOPLE_ROWS = r"""
WITH lines AS (
  SELECT value, regexp_replace(value, '^\s+|\s+$', '', 'g') AS trimmed FROM people_json),
kinds AS (
  SELECT value,
         CASE WHEN trimmed = '' THEN 'blank'
              WHEN starts_with(trimmed, '{') AND ends_with(trimmed, '}') AND json_valid(value) THEN 'object'
              ELSE 'malformed' END AS kind
  FROM lines),
people AS (
  SELECT CASE WHEN json_type(value, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(value, '$.id') AS BIGINT) END AS id,
         CASE WHEN json_type(value, '$.name') = 'VARCHAR' THEN json_extract_string(value, '$.name') END AS name,
         CASE WHEN json_type(value, '$.age') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(value, '$.age') AS BIGINT) END AS age
  FROM kinds WHERE kind = 'object')
"""

PEOPLE_JSON_LOAD = PEOPLE_ROWS + "SELECT id, name, age FROM people"

PEOPLE_NAMES = PEOPLE_ROWS + "SELECT name FROM people"

PEOPLE_NEXT_AGE = PEOPLE_ROWS + "SELECT name, age + 1 AS next_age FROM people"

PEOPLE_OVER_18 = PEOPLE_ROWS + "SELECT id, name, age FROM people WHERE age > 18"

PEOPLE_COUNT_BY_AGE = PEOPLE_ROWS + "SELECT age, count(*) AS count FROM people GROUP BY age"

PEOPLE_JSON_REJECTS = PEOPLE_ROWS + "SELECT value FROM kinds WHERE kind = 'malformed'"

PEOPLE_FIRST_ROWS = PEOPLE_ROWS + """
SELECT CAST(row_number() OVER (ORDER BY id NULLS LAST, name NULLS LAST, age NULLS LAST) AS INT) AS rank,
       id, name, age
FROM people ORDER BY id NULLS LAST, name NULLS LAST, age NULLS LAST LIMIT 20"""

PEOPLE_TO_DELIMITED = PEOPLE_ROWS + """
SELECT concat_ws(',', coalesce(CAST(id AS VARCHAR), ''), coalesce(CAST(age AS VARCHAR), ''),
                 coalesce(name, '')) AS value
FROM people"""
