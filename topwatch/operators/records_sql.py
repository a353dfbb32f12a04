"""The validation rules restated in DuckDB SQL over the table ``recharge_log``.

These statements compute the same rows as the Spark operators in
``records.py`` by independent means (DuckDB's own JSON and time parsers), and
serve as test oracles.
"""

# Every distinct log position of {source} with its six fields decoded.
_DECODED_TEMPLATE = r"""
SELECT topic, "partition", "offset", log_ts, value, parse_ok,
       json_extract_string(doc, '$.serviceName') AS serviceName,
       json_extract_string(doc, '$.bussinessRst') AS bussinessRst,
       json_extract_string(doc, '$.chargefee') AS chargefee,
       json_extract_string(doc, '$.requestId') AS requestId,
       json_extract_string(doc, '$.receiveNotifyTime') AS receiveNotifyTime,
       json_extract_string(doc, '$.provinceCode') AS provinceCode
FROM (
  SELECT *, CASE WHEN parse_ok THEN value ELSE '{}' END AS doc
  FROM (
    SELECT DISTINCT topic, "partition", "offset", log_ts, value,
           coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) AS parse_ok
    FROM {source}
  )
)
"""

DECODED_RECORDS_SQL = _DECODED_TEMPLATE.replace("{source}", "recharge_log")


def facts_sql_over(source: str) -> str:
    """Fact rows of the log rows of ``source`` (a table name or a subquery)."""
    return (
        RECHARGE_FACTS_SQL.replace(DECODED_RECORDS_SQL, _DECODED_TEMPLATE.replace("{source}", source))
    )


# Decoded records with the checks a recharge notification goes through.
CHECKED_RECORDS_SQL = r"""
SELECT *,
  CASE
    WHEN NOT parse_ok THEN 'malformed_json'
    WHEN serviceName IS NULL THEN 'missing_service'
    WHEN lower(serviceName) <> 'rechargenotifyreq' THEN NULL
    WHEN bussinessRst IS NULL THEN 'missing_result'
    WHEN NOT start_ok THEN 'bad_request_id'
    WHEN succeeded AND fee IS NULL THEN 'bad_fee'
    WHEN succeeded AND NOT end_ok THEN 'bad_notify_time'
  END AS reason,
  coalesce(lower(serviceName) = 'rechargenotifyreq', false) AS recharge
FROM (
  SELECT *,
    coalesce(bussinessRst = '0000', false) AS succeeded,
    CASE WHEN regexp_matches(trim(chargefee), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')
         THEN try_cast(trim(chargefee) AS DECIMAL(18,4)) END AS fee,
    coalesce(regexp_matches(requestId, '^[0-9]{17}')
             AND try_strptime(substr(requestId, 1, 14), '%Y%m%d%H%M%S') IS NOT NULL, false) AS start_ok,
    coalesce(regexp_matches(receiveNotifyTime, '^[0-9]{17}$')
             AND try_strptime(substr(receiveNotifyTime, 1, 14), '%Y%m%d%H%M%S') IS NOT NULL, false) AS end_ok,
    (epoch_ms(try_strptime(substr(receiveNotifyTime, 1, 14), '%Y%m%d%H%M%S'))
       + try_cast(substr(receiveNotifyTime, 15, 3) AS BIGINT))
    - (epoch_ms(try_strptime(substr(requestId, 1, 14), '%Y%m%d%H%M%S'))
       + try_cast(substr(requestId, 15, 3) AS BIGINT)) AS latency
  FROM (""" + DECODED_RECORDS_SQL + r""")
)
"""

# One typed fact per usable recharge notification.
RECHARGE_FACTS_SQL = r"""
SELECT topic, "partition", "offset", log_ts,
       substr(requestId, 1, 8) AS day, substr(requestId, 9, 2) AS hour, substr(requestId, 11, 2) AS minute,
       coalesce(provinceCode, 'unknown') AS province_code,
       CAST(succeeded AS BIGINT) AS success,
       CAST(CASE WHEN succeeded THEN fee ELSE 0 END AS DECIMAL(18,4)) AS money,
       CAST(CASE WHEN succeeded THEN latency ELSE 0 END AS BIGINT) AS cost_ms
FROM (""" + CHECKED_RECORDS_SQL + r""")
WHERE recharge AND reason IS NULL
"""

# Records that cannot be used, with the first failing check.
RECHARGE_REJECTS_SQL = r"""
SELECT topic, "partition", "offset", value, reason
FROM (""" + CHECKED_RECORDS_SQL + r""")
WHERE reason IS NOT NULL
"""

# The six fields of every distinct position.
JSON_DECODE_SQL = r"""
SELECT topic, "partition", "offset", serviceName, bussinessRst, chargefee, requestId,
       receiveNotifyTime, provinceCode, parse_ok
FROM (""" + DECODED_RECORDS_SQL + r""")
"""

# Positions whose record is a recharge notification.
SERVICE_FILTER_SQL = r"""
SELECT topic, "partition", "offset", serviceName
FROM (""" + DECODED_RECORDS_SQL + r""")
WHERE parse_ok AND lower(serviceName) = 'rechargenotifyreq'
"""

# Fee of each recharge notification as an exact decimal.
FEE_CAST_SQL = r"""
SELECT topic, "partition", "offset", fee
FROM (""" + CHECKED_RECORDS_SQL + r""")
WHERE parse_ok AND recharge
"""

# Day, hour and minute of each recharge notification with a valid start time.
TIME_BUCKETS_SQL = r"""
SELECT topic, "partition", "offset",
       substr(requestId, 1, 8) AS day, substr(requestId, 9, 2) AS hour, substr(requestId, 11, 2) AS minute
FROM (""" + CHECKED_RECORDS_SQL + r""")
WHERE parse_ok AND recharge AND start_ok
"""

# Latency of each recharge notification with two valid times.
LATENCY_MS_SQL = r"""
SELECT topic, "partition", "offset", CAST(latency AS BIGINT) AS latency_ms
FROM (""" + CHECKED_RECORDS_SQL + r""")
WHERE parse_ok AND recharge AND start_ok AND end_ok
"""

# Success flag and successful measures of each fact.
SUCCESS_MEASURES_SQL = r"""
SELECT topic, "partition", "offset", success, money, cost_ms FROM (""" + RECHARGE_FACTS_SQL + r""")
"""
