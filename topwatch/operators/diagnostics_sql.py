"""Diagnostics of orders, positions and stored KPIs restated in DuckDB SQL, as test oracles."""

from topwatch.operators.kpis_sql import serving_rows_sql
from topwatch.operators.records_sql import CHECKED_RECORDS_SQL, RECHARGE_FACTS_SQL
from topwatch.operators.store_sql import REALTIME_KPI_MONITOR_SQL, UNPROCESSED_FACTS_SQL

_ORDERS = (
    "WITH orders AS (\n"
    "  SELECT c.*, substr(requestId, 1, 17) AS start, coalesce(d.province_name, provinceCode, 'unknown') AS province\n"
    "  FROM (" + CHECKED_RECORDS_SQL + ") c LEFT JOIN province_dim d ON coalesce(c.provinceCode, 'unknown') = d.province_code\n"
    "  WHERE recharge AND reason IS NULL)\n"
)

# Failed orders per day, province and code.
FAILURE_CODES_SQL = _ORDERS + """
SELECT substr(start, 1, 8) AS day, province, bussinessRst AS result_code, count(*) AS orders
FROM orders WHERE NOT succeeded GROUP BY ALL
"""

# Failures between the same two successes form a streak.
FAILURE_STREAKS_SQL = _ORDERS + """
SELECT province, min(start) AS first_start, max(start) AS last_start, count(*) AS orders, recovered_start
FROM (SELECT *, count(*) FILTER (succeeded) OVER earlier AS streak,
             min(start) FILTER (succeeded) OVER later AS recovered_start
      FROM orders
      WINDOW earlier AS (PARTITION BY province ORDER BY start, succeeded DESC ROWS UNBOUNDED PRECEDING),
             later AS (PARTITION BY province ORDER BY start, succeeded DESC
                       ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
WHERE NOT succeeded GROUP BY province, streak, recovered_start
"""

# All facts of a request id but one are in excess; the first success is genuine.
RESENT_ORDERS_SQL = _ORDERS + """
SELECT requestId AS request_id, substr(requestId, 1, 8) AS day, count(*) - 1 AS excess_total,
       count(*) FILTER (succeeded AND place > 1) AS excess_success,
       CAST(coalesce(sum(fee) FILTER (succeeded AND place > 1), 0) AS DOUBLE) AS excess_money,
       CAST(coalesce(sum(latency) FILTER (succeeded AND place > 1), 0) AS BIGINT) AS excess_cost_ms
FROM (SELECT *, row_number() OVER (PARTITION BY requestId, succeeded
                                   ORDER BY log_ts, topic, "partition", "offset") AS place FROM orders)
GROUP BY requestId HAVING count(*) > 1
"""

# Every group against every log partition.
CONSUMER_LAG_SQL = """
WITH records AS (SELECT DISTINCT topic, "partition", "offset", log_ts FROM recharge_log),
pairs AS (
  SELECT g.group_id, p.*, l."offset" AS next_offset
  FROM (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM records GROUP BY ALL) p
  CROSS JOIN (SELECT DISTINCT groupId AS group_id FROM offset_ledger) g
  LEFT JOIN (SELECT DISTINCT * FROM offset_ledger) l
    ON l.topicName = p.topic AND l.partitionId = p."partition" AND l.groupId = g.group_id
)
SELECT p.group_id, p.topic, p."partition", p.next_offset, p.end_offset, count(r."offset") AS pending,
       min_by(r.log_ts, r."offset") AS waiting_since
FROM pairs p LEFT JOIN records r
  ON r.topic = p.topic AND r."partition" = p."partition" AND r."offset" >= coalesce(p.next_offset, r."offset")
GROUP BY ALL
"""

# Stored values beside recomputed ones.
KPI_STORE_AUDIT_SQL = serving_rows_sql(RECHARGE_FACTS_SQL, with_counters=True) + """,
held AS (
  SELECT DISTINCT key, field, true AS held,
         CASE WHEN regexp_full_match(value, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(value AS DOUBLE) END AS stored
  FROM kpi_store
)
SELECT coalesce(h.key, n.key) AS key, coalesce(h.field, n.field) AS field, stored, n.value AS computed,
       CASE WHEN held IS NULL THEN 'missing_in_store' WHEN stored IS NULL THEN 'not_a_number'
            WHEN n.key IS NULL THEN 'missing_in_log' WHEN abs(stored - n.value) < 0.00005 THEN 'equal'
            ELSE 'different' END AS status
FROM held h FULL OUTER JOIN serving_rows n ON h.key = n.key AND h.field IS NOT DISTINCT FROM n.field
"""

# Changes between the stored KPIs and those that the monitor leaves.
KPI_STORE_PUBLISH_SQL = "WITH final AS (" + REALTIME_KPI_MONITOR_SQL + """),
written AS (SELECT day, max(log_ts) + INTERVAL 48 HOUR AS expire_at FROM (""" + UNPROCESSED_FACTS_SQL + """) GROUP BY day)
SELECT key, field, 'set' AS action, value, expire_at FROM final JOIN written ON day = substr(key, 3)
UNION ALL
SELECT DISTINCT key, field, 'delete', CAST(NULL AS DOUBLE), CAST(NULL AS TIMESTAMP)
FROM kpi_store s WHERE regexp_matches(key, '^[A-D]-') AND field IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM final f WHERE f.key = s.key AND f.field = s.field)
"""
