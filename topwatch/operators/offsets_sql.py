"""Offset-range and ledger queries restated in DuckDB SQL, as test oracles."""

# Offset range of each partition over all raw rows.
BATCH_OFFSET_RANGES_SQL = """
SELECT topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS next_offset
FROM recharge_log GROUP BY topic, "partition"
"""

# Stored positions of the default consumer group.
OFFSET_LEDGER_SCAN_SQL = """
SELECT DISTINCT topicName AS topic, partitionId AS "partition", "offset" AS next_offset, groupId AS group_id
FROM offset_ledger WHERE groupId = 'kpi-monitor-000'
"""

# Log rows the default group has not processed yet, copies of a position included.
UNPROCESSED_ROWS_SQL = """
SELECT l.topic, l."partition", l."offset", l.log_ts, l.value
FROM recharge_log l
LEFT JOIN (""" + OFFSET_LEDGER_SCAN_SQL + """) p ON l.topic = p.topic AND l."partition" = p."partition"
WHERE p.next_offset IS NULL OR l."offset" >= p.next_offset
"""

RESUME_FROM_OFFSETS_SQL = "SELECT DISTINCT * FROM (" + UNPROCESSED_ROWS_SQL + ")"

# The whole ledger after storing the default group's next positions.
OFFSET_LEDGER_UPSERT_SQL = """
WITH fresh AS (
  SELECT topic, "partition", max("offset") + 1 AS next_offset, 'kpi-monitor-000' AS group_id
  FROM (""" + UNPROCESSED_ROWS_SQL + """) GROUP BY topic, "partition"
),
stored AS (
  SELECT DISTINCT topicName AS topic, partitionId AS "partition", "offset" AS next_offset, groupId AS group_id
  FROM offset_ledger
)
SELECT s.* FROM stored s
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.topic = s.topic AND f."partition" = s."partition"
                  AND f.group_id = s.group_id)
UNION ALL SELECT * FROM fresh
"""

# Missing offsets between each record and the next of its partition.
OFFSET_GAPS_SQL = """
SELECT topic, "partition", "offset" + 1 AS first_missing, next_offset - 1 AS last_missing,
       next_offset - "offset" - 1 AS missing, log_ts AS before_ts, next_ts AS after_ts
FROM (SELECT *, lead("offset") OVER w AS next_offset, lead(log_ts) OVER w AS next_ts
      FROM (SELECT DISTINCT topic, "partition", "offset", log_ts FROM recharge_log)
      WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset"))
WHERE next_offset > "offset" + 1
"""
