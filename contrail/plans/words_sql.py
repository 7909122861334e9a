"""Reference SQL for the word queries (DuckDB, tables as views)."""

from __future__ import annotations

# Tokens of each line under the split rules: an empty line is one empty token, a
# line of only spaces has none, otherwise split the right-trimmed line at spaces.
TOKENS_CTE = r"""
WITH toks AS (
  SELECT line_id,
         CASE WHEN value = '' THEN ['']
              WHEN regexp_matches(value, '^ +$') THEN CAST([] AS VARCHAR[])
              ELSE string_split(rtrim(value, ' '), ' ') END AS t
  FROM text_lines
), tokens AS (
  SELECT line_id, unnest(generate_series(1, len(t))) AS pos, unnest(t) AS word FROM toks
)
"""

TOKENIZE_LINES = TOKENS_CTE + "SELECT line_id, CAST(pos AS INTEGER) AS pos, word FROM tokens"

WORD_COUNTS = TOKENS_CTE + "SELECT word, count(*) AS n FROM tokens GROUP BY word"

SEEDED_WORD_COUNT_JOB = TOKENS_CTE + """
SELECT word, CAST(sum(n) AS BIGINT) AS n FROM (
  SELECT word, count(*) AS n FROM tokens GROUP BY word
  UNION ALL
  SELECT word, n FROM seed_words)
GROUP BY word
"""
