"""From raw log rows to validated recharge facts and quarantined rejects.

A log position ``(topic, partition, offset)`` is one record: repeated rows of a
position are copies and count once, while the same text at another offset is a
re-sent record and counts again. Every record is parsed exactly once, and the
copies are removed only after the rows have been narrowed to the few columns
the facts need, so the shuffle never carries the raw text of a kept record.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topwatch import settings
from topwatch.functions import (
    RECORD_FIELDS,
    exact_amount,
    parse_record,
    record_field,
    record_is_object,
    ts17_is_valid,
    ts17_millis,
)
from topwatch.functions.numbers import AMOUNT_TYPE

POSITION = ["topic", "partition", "offset"]

FACT_COLUMNS = [
    "topic",
    "partition",
    "offset",
    "log_ts",
    "day",
    "hour",
    "minute",
    "province_code",
    "success",
    "money",
    "cost_ms",
]

FACT_SCHEMA = (
    "topic string, partition int, offset bigint, log_ts timestamp, day string, hour string, "
    "minute string, province_code string, success bigint, money decimal(18,4), cost_ms bigint"
)

REJECT_COLUMNS = ["topic", "partition", "offset", "value", "reason"]

USABLE_SCHEMA = f"{FACT_SCHEMA}, value string, reason string, outcome string"

# Reasons a record is quarantined, in the order the checks are made.
REJECT_REASONS = (
    "malformed_json",
    "missing_service",
    "missing_result",
    "bad_request_id",
    "bad_fee",
    "bad_notify_time",
)


def decode(log: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Parse each log row's JSON text into the six record fields, those named in ``also``, and ``parse_ok``.

    The parse runs inside a generator that emits the parsed record as its own
    column. Filters cannot be pushed below a generator, so each record's text
    is parsed exactly once even when later filters test the parsed fields.
    Copies of a position are kept; callers remove them once rows are narrow.
    """
    parsed = log.select(*log.columns, F.explode(F.array(parse_record(F.col("value"), also))).alias("parsed"))
    ok = record_is_object(F.col("parsed"), F.col("value"))
    return parsed.select(
        *log.columns,
        *[F.when(ok, record_field(F.col("parsed"), F.col("value"), name)).alias(name) for name in (*RECORD_FIELDS, *also)],
        ok.alias("parse_ok"),
    )


def is_recharge(service: Column, service_name: str = settings.RECHARGE_SERVICE) -> Column:
    """Recharge notification test: equal ignoring letter case, never trimmed."""
    return F.coalesce(F.lower(service) == service_name.lower(), F.lit(False))


def classify(
    log: DataFrame,
    service_name: str = settings.RECHARGE_SERVICE,
    success_code: str = settings.SUCCESS_CODE,
    also: tuple[str, ...] = (),
) -> DataFrame:
    """Decode the log and tag every row ``fact``, ``reject`` or ``other``.

    Adds ``reason`` (the first failing check of a reject) and the fact columns
    ``day``, ``hour``, ``minute``, ``province_code``, ``success``, ``money`` and
    ``cost_ms``, meaningful on facts only.
    """
    d = decode(log, also)
    succeeded = F.coalesce(F.col("bussinessRst") == success_code, F.lit(False))
    fee = exact_amount(F.col("chargefee"))
    start_ok = ts17_is_valid(F.col("requestId"))
    end_ok = ts17_is_valid(F.col("receiveNotifyTime"), whole=True)
    recharge = is_recharge(F.col("serviceName"), service_name)
    reason = (
        F.when(~F.col("parse_ok"), F.lit("malformed_json"))
        .when(F.col("serviceName").isNull(), F.lit("missing_service"))
        .when(~recharge, F.lit(None))
        .when(F.col("bussinessRst").isNull(), F.lit("missing_result"))
        .when(~start_ok, F.lit("bad_request_id"))
        .when(succeeded & fee.isNull(), F.lit("bad_fee"))
        .when(succeeded & ~end_ok, F.lit("bad_notify_time"))
    )
    outcome = (
        F.when(F.col("reason").isNotNull(), F.lit("reject"))
        .when(recharge, F.lit("fact"))
        .otherwise(F.lit("other"))
    )
    latency = ts17_millis(F.col("receiveNotifyTime")) - ts17_millis(F.col("requestId"))
    return (
        d.withColumn("reason", reason)
        .withColumn("outcome", outcome)
        .withColumn("day", F.substring("requestId", 1, 8))
        .withColumn("hour", F.substring("requestId", 9, 2))
        .withColumn("minute", F.substring("requestId", 11, 2))
        .withColumn("province_code", F.coalesce(F.col("provinceCode"), F.lit(settings.UNKNOWN_PROVINCE)))
        .withColumn("success", succeeded.cast("bigint"))
        .withColumn("money", F.when(succeeded, fee).otherwise(F.lit(0).cast(AMOUNT_TYPE)))
        .withColumn("cost_ms", F.when(succeeded, latency).otherwise(F.lit(0)).cast("bigint"))
    )


def one_per_position(rows: DataFrame) -> DataFrame:
    """Remove copies of a position from rows that include the position columns.

    Rows of one position are copies of one record, so they agree on every
    column derived from it: a plain ``distinct`` over the (narrow) columns
    removes exactly the copies. It runs as a hash aggregation with a map-side
    pass and needs no sort, unlike keeping the first row per position.
    """
    return rows.distinct()


def facts_of(classified: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Fact rows of a classified log, one per position.

    With ``columns`` they have only these besides the position, and only these
    are shuffled to find copies.
    """
    wanted = FACT_COLUMNS if columns is None else [*POSITION, *columns]
    return one_per_position(classified.where(F.col("outcome") == "fact").select(*wanted))


def rejects_of(classified: DataFrame) -> DataFrame:
    """Rejected records of a classified log, one per position, with the raw text."""
    return one_per_position(classified.where(F.col("outcome") == "reject").select(*REJECT_COLUMNS))


def recharge_facts(log: DataFrame, columns: tuple[str, ...] | None = None, **options) -> DataFrame:
    """One typed fact per usable recharge notification of the log.

    Failures stay as orders with ``money`` and ``cost_ms`` 0; successes carry
    the exact fee and the latency in milliseconds, which may be negative.
    ``columns`` narrows the facts to what a query needs (see `facts_of`).
    """
    return facts_of(classify(log, **options), columns)


def recharge_rejects(log: DataFrame, **options) -> DataFrame:
    """Quarantine: records that cannot be used, each with its first failing check."""
    return rejects_of(classify(log, **options))


def narrow_records(log: DataFrame, **options) -> DataFrame:
    """Every record with its outcome, without the text that is no longer needed.

    Only rejects carry their text and reason, only facts a day. Copies of a position are kept.
    """
    fact = F.col("outcome") == "fact"
    columns = [F.when(fact, F.col("day")).alias("day") if c == "day" else F.col(c) for c in FACT_COLUMNS]
    text = F.when(F.col("outcome") == "reject", F.col("value")).alias("value")
    return classify(log, **options).select(*columns, text, "reason", "outcome")


def usable_records(log: DataFrame, **options) -> DataFrame:
    """Facts and rejects in one table, to be written once and read by `facts_of` and `rejects_of`."""
    return narrow_records(log, **options).where(F.col("outcome") != "other")


def json_decode(log: DataFrame) -> DataFrame:
    """The six fields of every distinct position, as text, with ``parse_ok``."""
    return (
        decode(log)
        .select(*POSITION, *RECORD_FIELDS, "parse_ok")
        .distinct()
    )


def service_filter(log: DataFrame, service_name: str = settings.RECHARGE_SERVICE) -> DataFrame:
    """Positions whose record is a recharge notification, service name as read."""
    return (
        decode(log)
        .where(F.col("parse_ok") & is_recharge(F.col("serviceName"), service_name))
        .select(*POSITION, "serviceName")
        .distinct()
    )


def _kept_notifications(log: DataFrame, service_name: str) -> DataFrame:
    return decode(log).where(F.col("parse_ok") & is_recharge(F.col("serviceName"), service_name))


def fee_cast(log: DataFrame, service_name: str = settings.RECHARGE_SERVICE) -> DataFrame:
    """Each recharge notification's fee as an exact decimal, NULL when unusable."""
    return (
        _kept_notifications(log, service_name)
        .select(*POSITION, exact_amount(F.col("chargefee")).alias("fee"))
        .distinct()
    )


def time_buckets(log: DataFrame, service_name: str = settings.RECHARGE_SERVICE) -> DataFrame:
    """Day, hour and minute text sliced from the request's start time."""
    return (
        _kept_notifications(log, service_name)
        .where(ts17_is_valid(F.col("requestId")))
        .select(
            *POSITION,
            F.substring("requestId", 1, 8).alias("day"),
            F.substring("requestId", 9, 2).alias("hour"),
            F.substring("requestId", 11, 2).alias("minute"),
        )
        .distinct()
    )


def latency_ms(log: DataFrame, service_name: str = settings.RECHARGE_SERVICE) -> DataFrame:
    """End time minus start time in milliseconds, where both times are valid."""
    return (
        _kept_notifications(log, service_name)
        .where(ts17_is_valid(F.col("requestId")) & ts17_is_valid(F.col("receiveNotifyTime"), whole=True))
        .select(
            *POSITION,
            (ts17_millis(F.col("receiveNotifyTime")) - ts17_millis(F.col("requestId"))).alias("latency_ms"),
        )
        .distinct()
    )


def success_measures(facts: DataFrame) -> DataFrame:
    """Success flag, successful amount and successful latency of each fact."""
    return facts.select(*POSITION, "success", "money", "cost_ms")
