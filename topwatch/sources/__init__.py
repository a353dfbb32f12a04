"""Readers for the log, the dimension, the offset ledger, the KPI store and the
word-count tables, in batch and as streams."""

from topwatch.sources.tables import (
    LOG_COLUMNS,
    read_kpi_store,
    read_offset_ledger,
    read_province_dim,
    read_recharge_log,
    read_wordcount,
    read_wordcount_edits,
    table_path,
)
from topwatch.sources.streams import kafka_log_stream, kafka_starting_offsets, log_stream

__all__ = [
    "LOG_COLUMNS",
    "kafka_log_stream",
    "kafka_starting_offsets",
    "log_stream",
    "read_kpi_store",
    "read_offset_ledger",
    "read_province_dim",
    "read_recharge_log",
    "read_wordcount",
    "read_wordcount_edits",
    "table_path",
]
