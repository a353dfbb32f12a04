"""Store additions, upserts and idle expiry restated in DuckDB SQL, as test
oracles. Each statement defines the same rows as its Spark operator through
plain joins and window functions."""

from topwatch.operators.kpis_sql import serving_rows_sql
from topwatch.operators.offsets_sql import UNPROCESSED_ROWS_SQL
from topwatch.operators.records_sql import RECHARGE_FACTS_SQL, facts_sql_over

_STORED = """
stored AS (
  SELECT key, field, try_cast(value AS DOUBLE) AS value, expire_at
  FROM (SELECT DISTINCT key, field, value, expire_at FROM kpi_store)
)
"""

# Stored totals plus the sums of the whole log (KPI families and counters).
RUNNING_TOTALS_SQL = (
    serving_rows_sql(RECHARGE_FACTS_SQL, with_counters=True)
    + ","
    + _STORED
    + """
SELECT coalesce(s.key, n.key) AS key, coalesce(s.field, n.field) AS field,
       CASE WHEN s.key IS NOT NULL AND s.value IS NULL THEN NULL
            ELSE coalesce(s.value, 0) + coalesce(n.value, 0) END AS value
FROM stored s FULL OUTER JOIN serving_rows n ON s.key = n.key AND s.field IS NOT DISTINCT FROM n.field
"""
)

# The store after writing the absolute KPIs of the whole log at its latest arrival.
SERVING_UPSERT_SQL = (
    serving_rows_sql(RECHARGE_FACTS_SQL)
    + ","
    + _STORED
    + """,
written AS (SELECT DISTINCT key FROM serving_rows),
clock AS (SELECT max(log_ts) + INTERVAL 48 HOUR AS expires FROM recharge_log)
SELECT coalesce(n.key, s.key) AS key, coalesce(n.field, s.field) AS field,
       CASE WHEN n.key IS NOT NULL THEN n.value ELSE s.value END AS value,
       CASE WHEN coalesce(n.key, s.key) IN (SELECT key FROM written) THEN (SELECT expires FROM clock)
            ELSE s.expire_at END AS expire_at
FROM stored s FULL OUTER JOIN serving_rows n ON s.key = n.key AND s.field IS NOT DISTINCT FROM n.field
"""
)

# Daily KPIs of each day's last session, for days live at the latest arrival.
IDLE_EXPIRY_SQL = (
    "WITH facts AS (" + RECHARGE_FACTS_SQL + """),
clock AS (SELECT max(log_ts) AS as_of FROM recharge_log),
gaps AS (
  SELECT *, CASE WHEN log_ts - lag(log_ts) OVER (PARTITION BY day ORDER BY log_ts) > INTERVAL 48 HOUR
                 THEN 1 ELSE 0 END AS starts
  FROM facts WHERE log_ts <= (SELECT as_of FROM clock)
),
sessions AS (
  SELECT *, sum(starts) OVER (PARTITION BY day ORDER BY log_ts ROWS UNBOUNDED PRECEDING) AS session,
         max(log_ts) OVER (PARTITION BY day) AS last_ts
  FROM gaps
),
last AS (
  SELECT * FROM sessions s
  WHERE session = (SELECT max(session) FROM sessions t WHERE t.day = s.day)
    AND (SELECT as_of FROM clock) - last_ts <= INTERVAL 48 HOUR
)
SELECT day, CAST(count(*) AS BIGINT) AS total, CAST(sum(success) AS BIGINT) AS success,
       CAST(sum(money) AS DOUBLE) AS money, CAST(sum(cost_ms) AS BIGINT) AS cost_ms
FROM last GROUP BY day
"""
)

_HASH_STORED = """
hash_stored AS (
  SELECT * FROM stored
  WHERE field IS NOT NULL AND (key LIKE 'A-%' OR key LIKE 'B-%' OR key LIKE 'C-%' OR key LIKE 'D-%')
)
"""

# Stored A- to D- totals plus the sums of the default group's unprocessed records.
INCREMENTAL_KPI_RUN_SQL = (
    serving_rows_sql(facts_sql_over("(" + UNPROCESSED_ROWS_SQL + ")"))
    + ","
    + _STORED
    + ","
    + _HASH_STORED
    + """
SELECT coalesce(s.key, n.key) AS key, coalesce(s.field, n.field) AS field,
       CASE WHEN s.key IS NOT NULL AND s.value IS NULL THEN NULL
            ELSE coalesce(s.value, 0) + coalesce(n.value, 0) END AS value
FROM hash_stored s FULL OUTER JOIN serving_rows n ON s.key = n.key AND s.field = n.field
"""
)

# Stored counters plus each day's successes over the whole log.
DAILY_SUCCESS_COUNTER_JOB_SQL = (
    "WITH facts AS (" + RECHARGE_FACTS_SQL + "),"
    + _STORED
    + """,
fresh AS (SELECT 'TOPUP-' || day AS key, CAST(sum(success) AS DOUBLE) AS value FROM facts GROUP BY day),
counters AS (SELECT key, value FROM stored WHERE field IS NULL)
SELECT coalesce(s.key, n.key) AS key,
       CASE WHEN s.key IS NOT NULL AND s.value IS NULL THEN NULL
            ELSE coalesce(s.value, 0) + coalesce(n.value, 0) END AS value
FROM counters s FULL OUTER JOIN fresh n ON s.key = n.key
"""
)

_SELECTED = "(SELECT DISTINCT * FROM (" + UNPROCESSED_ROWS_SQL + "))"

# Facts among the records that the default group has not processed.
UNPROCESSED_FACTS_SQL = facts_sql_over(_SELECTED)

_SESSIONS = (
    "WITH all_facts AS (" + UNPROCESSED_FACTS_SQL + """),
gaps AS (
  SELECT *, CASE WHEN log_ts - lag(log_ts) OVER (PARTITION BY day ORDER BY log_ts) > INTERVAL 48 HOUR
                 THEN 1 ELSE 0 END AS starts
  FROM all_facts
),
sessions AS (
  SELECT *, sum(starts) OVER (PARTITION BY day ORDER BY log_ts ROWS UNBOUNDED PRECEDING) AS session FROM gaps
),
days AS (
  SELECT day, min(log_ts) AS first_ts, max(log_ts) AS last_ts, max(session) AS last_session
  FROM sessions GROUP BY day
)
"""
)

# Facts of each day's last session of writes among the default group's unprocessed records.
_LAST_SESSION_FACTS = (
    _SESSIONS
    + """SELECT s.topic, s."partition", s."offset", s.log_ts, s.day, s.hour, s.minute, s.province_code,
       s.success, s.money, s.cost_ms
FROM sessions s JOIN days d ON s.day = d.day AND s.session = d.last_session
"""
)

# The serving store the KPI monitor leaves: stored A- to D- values still live
# at the day's first write (and never interrupted by a 48-hour gap) plus the
# sums of the day's last session, for days written within 48 hours of the
# latest arrival read; untouched stored keys while still live then.
REALTIME_KPI_MONITOR_SQL = (
    serving_rows_sql(_LAST_SESSION_FACTS)
    + ","
    + _STORED
    + ","
    + _HASH_STORED
    + """,
clock AS (SELECT max(log_ts) AS clock_end FROM """ + _SELECTED + """),
days AS (
  SELECT day, min(log_ts) AS first_ts, max(log_ts) AS last_ts,
         max(CASE WHEN gap > INTERVAL 48 HOUR THEN 1 ELSE 0 END) AS interrupted
  FROM (SELECT day, log_ts, log_ts - lag(log_ts) OVER (PARTITION BY day ORDER BY log_ts) AS gap
        FROM (""" + facts_sql_over(_SELECTED) + """))
  GROUP BY day
),
kept_stored AS (
  SELECT s.key, s.field, s.value FROM hash_stored s LEFT JOIN days d ON d.day = substr(s.key, 3)
  WHERE CASE WHEN d.day IS NOT NULL
             THEN d.interrupted = 0 AND (s.expire_at IS NULL OR s.expire_at >= d.first_ts)
                  AND (SELECT clock_end FROM clock) - d.last_ts <= INTERVAL 48 HOUR
             ELSE s.expire_at IS NULL OR s.expire_at >= (SELECT clock_end FROM clock) END
),
live_new AS (
  SELECT n.* FROM serving_rows n JOIN days d ON d.day = substr(n.key, 3)
  WHERE (SELECT clock_end FROM clock) - d.last_ts <= INTERVAL 48 HOUR
)
SELECT coalesce(s.key, n.key) AS key, coalesce(s.field, n.field) AS field,
       CASE WHEN s.key IS NOT NULL AND s.value IS NULL THEN NULL
            ELSE coalesce(s.value, 0) + coalesce(n.value, 0) END AS value
FROM kept_stored s FULL OUTER JOIN live_new n ON s.key = n.key AND s.field = n.field
"""
)
