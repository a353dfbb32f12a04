"""Final tables of the streaming jobs restated in DuckDB SQL over the whole
log, as test oracles: whatever the batch split, a stream ends equal to these."""

from topwatch.operators.kpis_sql import KPI_FAMILIES_SQL, KPI_MINUTE_SQL
from topwatch.operators.records_sql import RECHARGE_FACTS_SQL

# Raw table of the subscribed topics, one row per position.
LOG_INGEST_SQL = """
SELECT DISTINCT topic, "partition", "offset", log_ts, value FROM recharge_log
WHERE topic IN ('topup.notify', 'topup.gateway')
"""

FACTS_STREAM_WRITE_SQL = RECHARGE_FACTS_SQL

STREAM_KPIS_SQL = KPI_FAMILIES_SQL

LATE_ROWS_SQL = KPI_MINUTE_SQL
