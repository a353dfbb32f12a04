"""Field profile, unusual hours and KPI versions restated in DuckDB SQL, as test oracles."""

from topwatch.operators.records_sql import DECODED_RECORDS_SQL, RECHARGE_FACTS_SQL

# Each field of each JSON object with the type of its value.
LOG_FIELD_PROFILE_SQL = """
SELECT topic, field, value_type, count(*) AS records, min(log_ts) AS first_seen, max(log_ts) AS last_seen
FROM (SELECT topic, log_ts, field,
             CASE json_type(json_extract(value, '$."' || field || '"'))
               WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
               WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS value_type
      FROM (SELECT DISTINCT topic, "partition", "offset", log_ts, value, unnest(json_keys(value)) AS field
            FROM (""" + DECODED_RECORDS_SQL + """) WHERE parse_ok))
GROUP BY ALL
"""

# Orders of each province and hour against the median of that hour over all days.
VOLUME_ANOMALIES_SQL = """
WITH facts AS (
  SELECT day, hour, coalesce(province_name, f.province_code) AS province
  FROM (""" + RECHARGE_FACTS_SQL + """) f LEFT JOIN province_dim d ON f.province_code = d.province_code),
grid AS (
  SELECT province, day, lpad(CAST(h AS VARCHAR), 2, '0') AS hour
  FROM (SELECT DISTINCT province FROM facts), (SELECT DISTINCT day FROM facts), range(24) r(h)),
counts AS (
  SELECT g.*, count(f.day) AS orders FROM grid g LEFT JOIN facts f USING (province, day, hour) GROUP BY ALL),
usual AS (SELECT *, median(orders) OVER (PARTITION BY province, hour) AS expected FROM counts),
typical AS (SELECT *, median(abs(orders - expected)) OVER (PARTITION BY province, hour) AS typical FROM usual)
SELECT province, day, hour, orders, CAST(expected AS DOUBLE) AS expected,
       (orders - expected) / greatest(1, sqrt(expected), 1.5 * typical) AS score
FROM typical WHERE abs((orders - expected) / greatest(1, sqrt(expected), 1.5 * typical)) > 3
"""

# All facts before each full hour at which a report has a new one.
KPI_DAILY_VERSIONS_SQL = """
WITH facts AS (
  SELECT *, date_trunc('hour', log_ts) + INTERVAL 1 HOUR AS reported FROM (""" + RECHARGE_FACTS_SQL + """)),
reports AS (SELECT DISTINCT day, reported AS valid_from FROM facts)
SELECT r.day, valid_from, lead(valid_from) OVER (PARTITION BY r.day ORDER BY valid_from) AS valid_to,
       count(*) AS total, CAST(sum(success) AS BIGINT) AS success, CAST(sum(money) AS DOUBLE) AS money,
       CAST(sum(cost_ms) AS BIGINT) AS cost_ms
FROM reports r JOIN facts f ON f.day = r.day AND f.log_ts < valid_from
GROUP BY r.day, valid_from
"""

# Every success starts a timer, and so does a province's first order.
OUTAGE_ALERTS_SQL = """
WITH facts AS (
  SELECT log_ts, success, coalesce(province_name, f.province_code) AS province
  FROM (""" + RECHARGE_FACTS_SQL + """) f LEFT JOIN province_dim d ON f.province_code = d.province_code),
timers AS (
  SELECT province, log_ts AS began FROM facts WHERE success = 1
  UNION SELECT province, min(log_ts) FROM facts GROUP BY province),
ended AS (SELECT *, lead(began) OVER (PARTITION BY province ORDER BY began) AS cleared_at FROM timers)
SELECT e.province, began + INTERVAL 30 MINUTE AS raised_at, cleared_at, count(f.log_ts) AS failures
FROM ended e LEFT JOIN facts f
  ON f.province = e.province AND success = 0 AND f.log_ts >= began AND (cleared_at IS NULL OR f.log_ts < cleared_at)
WHERE coalesce(cleared_at, (SELECT max(log_ts) FROM recharge_log)) - began > INTERVAL 30 MINUTE
GROUP BY ALL
"""
