"""Mobile top-up monitoring on Spark.

Turns JSON service logs of top-up (recharge) calls into validated fact rows
and KPI figures by day, hour, minute and province, in batch and as
Structured Streaming jobs.
"""

__all__ = ["settings"]
