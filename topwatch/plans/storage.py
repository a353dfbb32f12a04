"""Where jobs keep their state and output, and versioned table snapshots.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach. Tables that are
replaced as a whole (the serving store, the offset ledger, the word-count
table) are written as numbered snapshots ``<root>/v=<n>/<attempt>``. Every
write has a folder of its own, so nothing is overwritten; readers take the
newest complete attempt (one with Spark's ``_SUCCESS`` marker) of a version.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

#: Versions that a running job leaves for readers before it deletes those it wrote earlier.
KEPT_VERSIONS = 10


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session settings."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    return f"{shared_folder(spark)}/topwatch/{job}/{uuid.uuid4().hex}"


def file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it takes it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def write_snapshot(df: DataFrame, root: str, version: int, attempt: str | None = None, by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as version ``version`` of the table at ``root``, in a folder for each value of ``by``;
    returns the path to read it from."""
    path = f"{root}/v={version:012d}/{attempt or uuid.uuid4().hex}"
    df.write.partitionBy(*by).parquet(path)
    return path


def snapshot_writer(spark: SparkSession, root: str) -> Callable[[DataFrame, int], str]:
    """`write_snapshot` for a job that writes version after version of one table.

    It deletes what it wrote `KEPT_VERSIONS` versions ago, and nothing that another run wrote.
    """
    written: list[str] = []

    def write(df: DataFrame, version: int) -> str:
        written.append(write_snapshot(df, root, version))
        if len(written) > KEPT_VERSIONS:
            fs, old = file_system(spark, written.pop(0))
            fs.delete(old, True)
        return written[-1]

    return write


def complete_versions(spark: SparkSession, root: str, version: str = "*") -> dict[int, str]:
    """Paths of the versions of the table at ``root`` whose write completed, by ascending version."""
    fs, markers = file_system(spark, f"{root}/v={version}/*/_SUCCESS")
    newest_last = sorted(fs.globStatus(markers) or [], key=lambda status: status.getModificationTime())
    folders = [status.getPath().getParent() for status in newest_last]
    return dict(sorted({int(f.getParent().getName()[2:]): f.toString() for f in folders}.items()))


def latest_path(spark: SparkSession, root: str) -> str | None:
    """Path of the greatest complete version of the table at ``root``, or None."""
    return next(reversed(complete_versions(spark, root).values()), None)


def latest_path_below(spark: SparkSession, root: str, below: int) -> str | None:
    """Path of the greatest complete version smaller than ``below``, or None.

    A stream writes every version in turn, so the one just below is there and
    is the only one looked up; only after a gap are the others listed.
    """
    if below <= 0:
        return None
    found = complete_versions(spark, root, f"{below - 1:012d}") or complete_versions(spark, root)
    return next((path for version, path in reversed(found.items()) if version < below), None)


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    """The greatest complete version of the table at ``root``, or None."""
    path = latest_path(spark, root)
    return None if path is None else spark.read.parquet(path)
