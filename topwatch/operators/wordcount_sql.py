"""Word-count table edits restated in DuckDB SQL, as test oracles."""

WORDCOUNT_SCAN_SQL = 'SELECT words, "count" FROM wordcount'

_COMMITTED_INSERTS = """
WITH ins AS (
  SELECT tx_id, edit_id, words, "count" AS raw,
         CASE WHEN regexp_matches(trim("count"), '^[+-]?[0-9]+$') THEN try_cast(trim("count") AS INTEGER) END AS cnt
  FROM wordcount_edits WHERE action = 'insert'
),
tx AS (
  SELECT tx_id, bool_and(raw IS NULL OR cnt IS NOT NULL) AS ok, min(edit_id) AS applied_at
  FROM ins GROUP BY tx_id
),
committed AS (
  SELECT ins.words, ins.cnt AS "count", tx.applied_at FROM ins JOIN tx USING (tx_id) WHERE tx.ok
)
"""

# Stored rows plus every insert of a transaction whose counts all convert.
WORDCOUNT_APPEND_SQL = _COMMITTED_INSERTS + """
SELECT words, "count" FROM wordcount UNION ALL SELECT words, "count" FROM committed
"""

# Stored rows whose word no delete names exactly.
WORDCOUNT_DELETE_SQL = """
SELECT words, "count" FROM wordcount w
WHERE NOT EXISTS (SELECT 1 FROM wordcount_edits e WHERE e.action = 'delete' AND e.words = w.words)
"""

# The table after all edits: a row survives unless a delete of its exact word
# comes after the row appeared (stored rows appear before every edit).
WORDCOUNT_MAINTENANCE_SQL = _COMMITTED_INSERTS + """,
all_rows AS (
  SELECT words, "count", CAST(NULL AS BIGINT) AS applied_at FROM wordcount
  UNION ALL SELECT words, "count", applied_at FROM committed
)
SELECT words, "count" FROM all_rows r
WHERE NOT EXISTS (
  SELECT 1 FROM wordcount_edits d
  WHERE d.action = 'delete' AND d.words = r.words AND (r.applied_at IS NULL OR d.edit_id > r.applied_at)
)
"""
