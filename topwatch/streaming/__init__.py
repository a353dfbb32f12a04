"""Structured Streaming jobs over the log: raw ingest, the validated fact
table, running KPI totals, per-day counters and the KPI monitor."""
