"""The KPI and serving-row definitions restated in DuckDB SQL, as test
oracles over the tables ``recharge_log`` and ``province_dim``."""

from topwatch.operators.records_sql import RECHARGE_FACTS_SQL

_FACTS = "WITH facts AS (" + RECHARGE_FACTS_SQL + ")\n"

_LABELLED = (
    "WITH facts AS (" + RECHARGE_FACTS_SQL + "),\n"
    "labelled AS (SELECT f.*, coalesce(d.province_name, f.province_code) AS province\n"
    "             FROM facts f LEFT JOIN province_dim d ON f.province_code = d.province_code)\n"
)

# Per day: orders, successes, successful amount, summed latency.
KPI_DAILY_SQL = _FACTS + """
SELECT day, CAST(count(*) AS BIGINT) AS total, CAST(sum(success) AS BIGINT) AS success,
       CAST(sum(money) AS DOUBLE) AS money, CAST(sum(cost_ms) AS BIGINT) AS cost_ms
FROM facts GROUP BY day
"""

# Per day and hour: orders and successes.
KPI_HOURLY_SQL = _FACTS + """
SELECT day, hour, CAST(count(*) AS BIGINT) AS total, CAST(sum(success) AS BIGINT) AS success
FROM facts GROUP BY day, hour
"""

# Per day and province label: successes.
KPI_PROVINCE_SQL = _LABELLED + """
SELECT day, province, CAST(sum(success) AS BIGINT) AS success FROM labelled GROUP BY day, province
"""

# Per day, hour and minute: successes and amount.
KPI_MINUTE_SQL = _FACTS + """
SELECT day, hour, minute, CAST(sum(success) AS BIGINT) AS success, CAST(sum(money) AS DOUBLE) AS money
FROM facts GROUP BY day, hour, minute
"""

DAILY_SUCCESS_COUNT_SQL = _FACTS + "SELECT day, CAST(sum(success) AS BIGINT) AS success FROM facts GROUP BY day"

DAILY_SUCCESS_MONEY_SQL = _FACTS + "SELECT day, CAST(sum(money) AS DOUBLE) AS money FROM facts GROUP BY day"

DAILY_SUCCESS_LATENCY_SQL = _FACTS + "SELECT day, CAST(sum(cost_ms) AS BIGINT) AS cost_ms FROM facts GROUP BY day"

ORDER_COUNT_SQL = _FACTS + "SELECT CAST(count(*) AS BIGINT) AS total FROM facts"

# Label of each province code used by the facts.
PROVINCE_LOOKUP_SQL = _FACTS + """
SELECT c.province_code, coalesce(d.province_name, c.province_code) AS province
FROM (SELECT DISTINCT province_code FROM facts) c LEFT JOIN province_dim d ON c.province_code = d.province_code
"""

PROVINCE_DIMENSION_SQL = "SELECT province_code, province_name FROM province_dim"

# The four families as serving rows.
_DAILY_ROWS = """
SELECT 'A-' || day AS key, f.field, f.value FROM (
  SELECT day, count(*) AS total, sum(success) AS success, sum(money) AS money, sum(cost_ms) AS cost_ms
  FROM facts GROUP BY day) d,
  LATERAL (VALUES ('total', CAST(d.total AS DOUBLE)), ('success', CAST(d.success AS DOUBLE)),
                  ('money', CAST(d.money AS DOUBLE)), ('cost', CAST(d.cost_ms AS DOUBLE))) f(field, value)
"""

_HOURLY_ROWS = """
SELECT 'B-' || day AS key, f.field, f.value FROM (
  SELECT day, hour, count(*) AS total, sum(success) AS success FROM facts GROUP BY day, hour) h,
  LATERAL (VALUES ('total' || h.hour, CAST(h.total AS DOUBLE)), ('success' || h.hour, CAST(h.success AS DOUBLE))) f(field, value)
"""

_PROVINCE_ROWS = """
SELECT 'C-' || day AS key, province AS field, CAST(sum(success) AS DOUBLE) AS value
FROM labelled GROUP BY day, province
"""

_MINUTE_ROWS = """
SELECT 'D-' || day AS key, f.field, f.value FROM (
  SELECT day, hour, minute, sum(success) AS success, sum(money) AS money FROM facts GROUP BY day, hour, minute) m,
  LATERAL (VALUES ('C:' || m.hour || m.minute, CAST(m.success AS DOUBLE)),
                  ('M:' || m.hour || m.minute, CAST(m.money AS DOUBLE))) f(field, value)
"""

KV_DAILY_SQL = _FACTS + _DAILY_ROWS
KV_HOURLY_SQL = _FACTS + _HOURLY_ROWS
KV_PROVINCE_SQL = _LABELLED + _PROVINCE_ROWS
KV_MINUTE_SQL = _FACTS + _MINUTE_ROWS

KV_DAY_COUNTER_SQL = _FACTS + """
SELECT 'TOPUP-' || day AS key, CAST(sum(success) AS DOUBLE) AS value FROM facts GROUP BY day
"""

# Union of the four families.
_FAMILY_ROWS = (
    "SELECT * FROM (" + _DAILY_ROWS + ") UNION ALL SELECT * FROM (" + _HOURLY_ROWS
    + ") UNION ALL SELECT * FROM (" + _PROVINCE_ROWS + ") UNION ALL SELECT * FROM (" + _MINUTE_ROWS + ")"
)

KV_SERVING_ROWS_SQL = _LABELLED + _FAMILY_ROWS


def serving_rows_sql(facts_sql: str, with_counters: bool = False) -> str:
    """CTEs ``facts``, ``labelled`` and ``serving_rows`` (key, field, value) over
    the facts of ``facts_sql``; counters ``TOPUP-<day>`` with a NULL field are
    included on request. Ends without a trailing comma."""
    counters = (
        " UNION ALL SELECT 'TOPUP-' || day, CAST(NULL AS VARCHAR), CAST(sum(success) AS DOUBLE) FROM facts GROUP BY day"
        if with_counters
        else ""
    )
    return (
        "WITH facts AS (" + facts_sql + "),\n"
        "labelled AS (SELECT f.*, coalesce(d.province_name, f.province_code) AS province\n"
        "             FROM facts f LEFT JOIN province_dim d ON f.province_code = d.province_code),\n"
        "serving_rows AS (" + _FAMILY_ROWS + counters + ")\n"
    )


# The four families in one table, grouping columns outside a family NULL.
KPI_FAMILIES_SQL = _LABELLED + """
SELECT 'day' AS family, day, NULL::VARCHAR AS hour, NULL::VARCHAR AS minute, NULL::VARCHAR AS province,
       CAST(count(*) AS BIGINT) AS total, CAST(sum(success) AS BIGINT) AS success,
       CAST(sum(money) AS DOUBLE) AS money, CAST(sum(cost_ms) AS BIGINT) AS cost_ms
FROM labelled GROUP BY day
UNION ALL
SELECT 'hour', day, hour, NULL, NULL, CAST(count(*) AS BIGINT), CAST(sum(success) AS BIGINT), NULL, NULL
FROM labelled GROUP BY day, hour
UNION ALL
SELECT 'province', day, NULL, NULL, province, NULL, CAST(sum(success) AS BIGINT), NULL, NULL
FROM labelled GROUP BY day, province
UNION ALL
SELECT 'minute', day, hour, minute, NULL, NULL, CAST(sum(success) AS BIGINT), CAST(sum(money) AS DOUBLE), NULL
FROM labelled GROUP BY day, hour, minute
"""
