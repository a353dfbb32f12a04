"""Shared pieces of the streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from topwatch.operators import records
from topwatch.plans import storage


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def one_per_position(rows: DataFrame, copies: bool) -> DataFrame:
    """Streaming rows without copies of a position, across all batches.

    The state holds every position seen; no watermark is used, so no record is
    ever dropped for arriving late. A source that delivers each position once,
    such as Kafka, has no ``copies`` and needs no state.
    """
    return rows.dropDuplicates(records.POSITION) if copies else rows


def stream_facts(log: DataFrame, copies: bool = True) -> DataFrame:
    """Fact rows of a streaming log, one per position."""
    facts = records.classify(log).where(F.col("outcome") == "fact").select(*records.FACT_COLUMNS)
    return one_per_position(facts, copies)


def start(spark: SparkSession, writer: DataStreamWriter, trigger: dict | None) -> StreamingQuery:
    """Start a query with a trigger such as ``{"processingTime": "2 seconds"}``;
    the default processes everything available and stops.

    State is kept in RocksDB, on disk rather than in executor memory, unless
    the session names another store.
    """
    chosen = spark.conf.get(STATE_STORE, None)
    if not chosen:
        spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.trigger(**(trigger or {"availableNow": True})).start()
    finally:
        if not chosen:
            spark.conf.unset(STATE_STORE)


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait for ``availableNow`` queries, however long they take.

    The failure of one is raised after the others have been stopped.
    """
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def upsert_by_keys(previous: DataFrame | None, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Replace rows of ``previous`` by the rows of ``updates`` with equal keys
    (NULL keys equal), keeping every other row. One aggregation, no join."""
    values = [c for c in updates.columns if c not in keys]
    fresh = updates.withColumn("_rank", F.lit(1))
    if previous is None:
        return updates
    both = previous.select(*updates.columns).withColumn("_rank", F.lit(0)).unionByName(fresh)
    kept = both.groupBy(*keys).agg(F.max_by(F.struct(*values), "_rank").alias("_row"))
    return kept.select(*keys, *[F.col(f"_row.{v}").alias(v) for v in values])


def snapshot_upserter(
    spark: SparkSession,
    root: str,
    keys: list[str],
    initial: Callable[[], DataFrame | None] = lambda: None,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that upserts each batch's absolute values
    into the snapshot table at ``root``; version ``n`` is written by batch ``n``,
    so a replayed batch writes its own version again with the same rows."""
    save = storage.snapshot_writer(spark, root)

    def write(batch: DataFrame, batch_id: int) -> None:
        previous = read_version_below(spark, root, batch_id, initial)
        save(upsert_by_keys(previous, batch, keys), batch_id)

    return write


def newest_days(spark: SparkSession, root: str, below: int | None = None) -> dict[str, str]:
    """For each day of the table that `day_upserter` writes at ``root``: the folder with its newest rows."""
    versions = storage.complete_versions(spark, root).items()
    complete = {path: version for version, path in versions if below is None or version < below}
    fs, pattern = storage.file_system(spark, f"{root}/v=*/*/kept_day=*")
    folders = [status.getPath() for status in fs.globStatus(pattern) or []]
    held = [(complete.get(f.getParent().toString(), -1), f.getName().partition("=")[2], f.toString()) for f in folders]
    return {day: path for version, day, path in sorted(held) if version >= 0}


def read_days(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest rows of every day, or None before the first batch with rows."""
    paths = newest_days(spark, root).values()
    return spark.read.parquet(*paths) if paths else None


def day_upserter(spark: SparkSession, root: str, keys: list[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that upserts each batch's absolute values, which have a ``day``, into the
    table at ``root``.

    A batch reads and writes only the days that it touches, each in a folder of its own, so its cost does not
    depend on how many days the table holds. A replayed batch writes the same rows again. Folders that this run
    wrote and replaced are deleted some batches later.
    """
    newest: dict[str, str] = {}
    last = -1
    own: set[str] = set()
    replaced: list[tuple[int, str]] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        nonlocal newest, last
        if last < 0 or batch_id != last + 1:
            newest = newest_days(spark, root, batch_id)
        batch = batch.persist()
        try:
            days = [row.day for row in batch.select("day").distinct().collect()]
            before = [newest[day] for day in days if day in newest]
            merged = upsert_by_keys(spark.read.parquet(*before) if before else None, batch, keys)
            path = storage.write_snapshot(merged.withColumn("kept_day", F.col("day")).repartition("kept_day"), root, batch_id, by=("kept_day",))
        finally:
            batch.unpersist()
        replaced.extend((batch_id, folder) for folder in before if folder in own)
        newest |= {day: f"{path}/kept_day={day}" for day in days}
        own.update(newest[day] for day in days)
        last = batch_id
        while replaced and replaced[0][0] <= batch_id - storage.KEPT_VERSIONS:
            fs, old = storage.file_system(spark, replaced.pop(0)[1])
            fs.delete(old, True)

    return write


def read_version_below(
    spark: SparkSession, root: str, batch_id: int, initial: Callable[[], DataFrame | None] = lambda: None
) -> DataFrame | None:
    """The snapshot a batch builds on: the greatest complete version before it."""
    path = storage.latest_path_below(spark, root, batch_id)
    return initial() if path is None else spark.read.parquet(path)
