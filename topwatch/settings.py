"""Domain constants shared by the jobs. Every one of them is also a parameter
of the functions that use it, so callers can override them."""

from datetime import timedelta

# Service name kept by the jobs (compared ignoring letter case, never trimmed).
RECHARGE_SERVICE = "reChargeNotifyReq"

# Result code that marks a successful top-up (compared as exact text).
SUCCESS_CODE = "0000"

# Label for a fact whose record carries no province code.
UNKNOWN_PROVINCE = "unknown"

# Serving-store key prefixes of the four KPI families.
DAILY_KEY_PREFIX = "A-"
HOURLY_KEY_PREFIX = "B-"
PROVINCE_KEY_PREFIX = "C-"
MINUTE_KEY_PREFIX = "D-"

# Prefix of the plain per-day success counters.
COUNTER_PREFIX = "TOPUP"

# A day's KPI keys expire this long after their last write.
IDLE_TIMEOUT = timedelta(hours=48)

# Topics subscribed by default, and the consumer group of the KPI monitor.
DEFAULT_TOPICS = ("topup.notify", "topup.gateway")
DEFAULT_GROUP = "kpi-monitor-000"
