"""KPI tables as serving rows ``(key, field, value)`` of a key-value store.

One hash per family and day: ``A-<day>`` daily, ``B-<day>`` hourly (hour in
the field name), ``C-<day>`` per province label and ``D-<day>`` per minute.
Plain per-day counters are ``<prefix>-<day>`` with no field.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topwatch import settings

SERVING_COLUMNS = ["key", "field", "value"]


def _entry(field: Column | str, value: Column | str) -> Column:
    field = F.lit(field) if isinstance(field, str) else field
    value = F.col(value) if isinstance(value, str) else value
    return F.struct(field.alias("field"), value.cast("double").alias("value"))


def _rows(df: DataFrame, prefix: str, entries: list[Column], by: tuple[str, ...] = ()) -> DataFrame:
    return df.select(
        *by,
        F.concat(F.lit(prefix), F.col("day")).alias("key"),
        F.inline(F.array(*entries)),
    )


def kv_daily(daily: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Daily KPIs: fields ``total``, ``success``, ``money`` and ``cost``."""
    return _rows(
        daily,
        settings.DAILY_KEY_PREFIX,
        [_entry("total", "total"), _entry("success", "success"), _entry("money", "money"), _entry("cost", "cost_ms")],
        by,
    )


def kv_hourly(hourly: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Hourly KPIs: fields ``total<HH>`` and ``success<HH>``, no separator."""
    return _rows(
        hourly,
        settings.HOURLY_KEY_PREFIX,
        [
            _entry(F.concat(F.lit("total"), F.col("hour")), "total"),
            _entry(F.concat(F.lit("success"), F.col("hour")), "success"),
        ],
        by,
    )


def kv_province(province: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Successes per province label; the field is the label itself."""
    return _rows(province, settings.PROVINCE_KEY_PREFIX, [_entry(F.col("province"), "success")], by)


def kv_minute(minute: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per-minute KPIs: ``C:<HHmm>`` successes and ``M:<HHmm>`` amount."""
    hhmm = F.concat(F.col("hour"), F.col("minute"))
    return _rows(
        minute,
        settings.MINUTE_KEY_PREFIX,
        [_entry(F.concat(F.lit("C:"), hhmm), "success"), _entry(F.concat(F.lit("M:"), hhmm), "money")],
        by,
    )


def kv_day_counter(daily_success: DataFrame, prefix: str = settings.COUNTER_PREFIX) -> DataFrame:
    """Plain counters ``<prefix>-<day>`` holding the day's successes."""
    return daily_success.select(
        F.concat(F.lit(prefix), F.lit("-"), F.col("day")).alias("key"),
        F.col("success").cast("double").alias("value"),
    )


def family_rows(families: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Serving rows of all four families from the output of ``kpi_families``.

    A single projection and ``inline``: no extra scan or shuffle.
    """
    f = F.col("family")
    hhmm = F.concat(F.col("hour"), F.col("minute"))
    prefix = (
        F.when(f == "day", F.lit(settings.DAILY_KEY_PREFIX))
        .when(f == "hour", F.lit(settings.HOURLY_KEY_PREFIX))
        .when(f == "province", F.lit(settings.PROVINCE_KEY_PREFIX))
        .otherwise(F.lit(settings.MINUTE_KEY_PREFIX))
    )
    entries = (
        F.when(
            f == "day",
            F.array(
                _entry("total", "total"),
                _entry("success", "success"),
                _entry("money", "money"),
                _entry("cost", "cost_ms"),
            ),
        )
        .when(
            f == "hour",
            F.array(
                _entry(F.concat(F.lit("total"), F.col("hour")), "total"),
                _entry(F.concat(F.lit("success"), F.col("hour")), "success"),
            ),
        )
        .when(f == "province", F.array(_entry(F.col("province"), "success")))
        .otherwise(
            F.array(
                _entry(F.concat(F.lit("C:"), hhmm), "success"),
                _entry(F.concat(F.lit("M:"), hhmm), "money"),
            )
        )
    )
    return families.select(*by, F.concat(prefix, F.col("day")).alias("key"), F.inline(entries))
