"""Publishing serving rows to an external key-value store.

The store holds one hash per key. Rows carry absolute values, so writing is a
plain field set (never an increment): a replayed batch writes the same values
again and the store is unchanged. Each task opens one connection for its
partition and sends its writes in pipelined chunks.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topwatch import settings


def _push_partition(rows: Iterable, connect: Callable, ttl_seconds: int, chunk: int) -> None:
    client = connect()
    touched: set[str] = set()
    pending = 0
    pipe = client.pipeline()
    for row in rows:
        if row["field"] is None:
            pipe.set(row["key"], row["value"])
        else:
            pipe.hset(row["key"], row["field"], row["value"])
            touched.add(row["key"])
        pending += 1
        if pending >= chunk:
            pipe.execute()
            pipe, pending = client.pipeline(), 0
    for key in touched:
        pipe.expire(key, ttl_seconds)
    pipe.execute()


def publish_serving_rows(
    rows: DataFrame,
    connect: Callable,
    ttl_seconds: int = int(settings.IDLE_TIMEOUT.total_seconds()),
    chunk: int = 500,
) -> None:
    """Write ``(key, field, value)`` rows to the store reached by ``connect()``.

    ``connect`` is called once per task on the executors and must return a
    client with ``pipeline()``, whose pipeline offers ``hset``, ``set``,
    ``expire`` and ``execute`` (a Redis client does). Hash keys get their
    expiry renewed; counters (NULL field) never expire. Rows are grouped by
    key first, so each key's fields and expiry are sent by one task.
    """
    by_key = rows.select("key", "field", "value").repartition("key")
    by_key.foreachPartition(lambda part: _push_partition(part, connect, ttl_seconds, chunk))


def foreach_batch_publisher(connect: Callable, **options) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function publishing each batch's serving rows."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_serving_rows(batch, connect, **options)

    return publish


def _send_partition(rows: Iterable, connect: Callable, chunk: int) -> None:
    pipe, pending, expiry = connect().pipeline(), 0, {}
    for row in rows:
        if row["action"] == "delete":
            pipe.hdel(row["key"], row["field"])
        else:
            pipe.hset(row["key"], row["field"], row["value"])
            expiry[row["key"]] = row["expires"]
        pending += 1
        if pending % chunk == 0:
            pipe.execute()
    for key, at in expiry.items():
        pipe.expireat(key, at)
    pipe.execute()


def send_changes(changes: DataFrame, connect: Callable, chunk: int = 500) -> None:
    """Send the rows of `store_changes` to the store reached by ``connect()``.

    The client is as in `publish_serving_rows`; its pipeline also offers ``hdel`` and ``expireat``. A value
    that is not known is left as it is. Expiry is a point in time, so sending again changes nothing.
    """
    known = changes.where("action = 'delete' OR value IS NOT NULL").withColumn("expires", F.unix_seconds("expire_at"))
    known.repartition("key").foreachPartition(lambda part: _send_partition(part, connect, chunk))
