"""Result SQL (DuckDB dialect) for the word jobs, over a view named ``corpus_lines``."""

# One row per token: split on U+0020, trailing empty tokens dropped, a line of spaces gives none.
CORPUS_WORDS = r"""
WITH words AS (
  SELECT unnest(CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(value, ' '), ' ') END) AS word
  FROM corpus_lines),
counts AS (SELECT word, count(*) AS count FROM words GROUP BY word)
"""

WORD_TOKENS = CORPUS_WORDS + "SELECT word FROM words"

WORD_PAIRS = CORPUS_WORDS + "SELECT word AS key, CAST(1 AS BIGINT) AS value FROM words"

WORD_COUNT = CORPUS_WORDS + "SELECT word, count FROM counts"

WORD_COUNT_TOP = CORPUS_WORDS + """
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INT) AS rank, word, count
FROM counts ORDER BY count DESC, word LIMIT 20"""

WORD_COUNT_REPORT = CORPUS_WORDS + "SELECT word || '次数' || CAST(count AS VARCHAR) AS value FROM counts"

TEXT_LINES = "SELECT value FROM corpus_lines"
