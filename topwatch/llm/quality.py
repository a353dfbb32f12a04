"""Quality selection by importance resampling.

Two generative models over hashed n-grams, one of good texts and one of the whole corpus, give each text
a log-likelihood ratio. Documents are drawn in proportion to it by Gumbel top-k: add Gumbel noise to the
log weight and keep the k largest sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topwatch.llm.links import saved
from topwatch.llm.text import raw_bytes, slices, words

BUCKETS = 1 << 16
#: Labelled documents that the model of good texts and the choice of k are fitted on, about; at random by id.
LABELLED = 40_000


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each n-gram, and where each row begins: all runs of four bytes, and whether a word repeats the last one.

    The second kind holds one term for each word but a text's first. It sees stuttering texts, whose
    characters are those of ordinary prose.
    """
    data, rows = raw_bytes(texts)
    found = words(texts, lower=False)
    padded = np.concatenate([data, np.zeros(4, dtype=np.uint8)])
    runs = np.ndarray(shape=(len(data),), dtype="<u4", buffer=padded.data, strides=(1,))
    bucket = ((runs * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int32)
    bucket = np.where(bucket < 2, 2, bucket)
    bucket[found.start[1:]] = found.hash[1:] == found.hash[:-1]
    return bucket, rows


def _row_sums(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return total[rows[1:]] - total[rows[:-1]]


@dataclass(frozen=True)
class QualityModel:
    """Log ratio of each bucket, the mean ratio that separates good from bad, and how many to keep of all."""

    ratio: np.ndarray
    least: float

    def weight(self, text: Column) -> Column:
        """Log importance weight of a text: 0 lies on the border, and empty texts lie below it."""
        ratio, least = self.ratio, self.least

        def score(texts: pa.Array) -> pa.Array:
            batch, out = pa.record_batch([texts], names=["text"]), []
            for part in slices(batch):
                bucket, rows = _terms(part.column(0))
                out.append(np.where(np.diff(rows) > 0, _row_sums(ratio[bucket] - least, rows), -1e6))
            return pa.array(np.concatenate(out) if out else [], pa.float64())

        return F.arrow_udf(score, "double")(text)


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fits on `docs` (`doc_id`, `text`) and `labels` (`doc_id`, `quality`: 1 good, 0 bad, null ignored).

    The corpus model counts every text. Without good labels all ratios are 0 and everything is kept.
    """
    known = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    share = min(1.0, LABELLED / max(1, known.count()))
    some = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    marked = docs.select("doc_id", "text").join(F.broadcast(some), "doc_id", "left")
    fold = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2))
    marked = marked.select("text", F.when((F.col("quality") == 1) & (fold == 0), 1).otherwise(0).alias("good"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS), dtype=np.int64)
        for batch in batches:
            for part in slices(batch):
                bucket, rows = _terms(part.column("text"))
                total[0] += np.bincount(bucket, minlength=BUCKETS)
                good = np.repeat(part.column("good").to_numpy() == 1, np.diff(rows))
                total[1] += np.bincount(bucket[good], minlength=BUCKETS)
        some = np.flatnonzero(total[0])
        yield pa.record_batch([pa.array(x) for x in (some, total[0][some], total[1][some])], names=["bucket", "raw", "good"])

    counts = marked.mapInArrow(count, "bucket long, raw long, good long").groupBy("bucket").agg(F.sum("raw"), F.sum("good")).toPandas().to_numpy()
    raw, good = np.ones(BUCKETS), np.ones(BUCKETS)
    if len(counts) and counts[:, 2].sum():
        raw[counts[:, 0].astype(int)] += counts[:, 1]
        good[counts[:, 0].astype(int)] += counts[:, 2]
    ratio = (np.log(good / good.sum()) - np.log(raw / raw.sum())).astype(np.float32)
    weigh = QualityModel(ratio, 0.0).weight("text") / F.greatest(F.octet_length("text"), F.lit(1))
    tried = docs.select("doc_id", "text").join(F.broadcast(some), "doc_id").where(fold == 1)
    # means of the log ratio, counted by thousandths: the border is where the fewest of either kind lie wrong
    table = tried.select("quality", F.round(F.greatest(weigh, F.lit(-20.0)) * 1000).alias("mean")).groupBy("mean").agg(
        F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad")
    ).orderBy("mean").toPandas()
    if not table["good"].sum() or not table["bad"].sum():
        return QualityModel(ratio, -1e3)
    lost = np.concatenate([[0], np.cumsum(table["good"])]) / table["good"].sum()
    passed = 1 - np.concatenate([[0], np.cumsum(table["bad"])]) / table["bad"].sum()
    wrong = lost + passed
    best = np.flatnonzero(wrong <= wrong.min() + 1e-9)
    edges = np.concatenate([[table["mean"].iloc[0] - 1], (table["mean"][:-1].to_numpy() + table["mean"][1:].to_numpy()) / 2, [table["mean"].iloc[-1] + 1]])
    return QualityModel(ratio, float(edges[best].mean()) / 1000)


def gumbel(*seeds: str | Column) -> Column:
    """Gumbel noise that is the same for the same values, in any order of rows and after any restart."""
    uniform = (F.shiftrightunsigned(F.xxhash64(*seeds), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(-F.log(uniform))


def kth_largest(df: DataFrame, column: str, k: int) -> float:
    """A value that `k` rows reach, or more if rows tie there: counts by ever finer steps, without a sort."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    if low is None or k <= 0:
        return float("inf")
    above, steps = 0, 4096
    while high - low > 1e-9 * max(1.0, abs(low), abs(high)):
        width = (high - low) / steps
        inside = df.where(F.col(column).between(low, high))
        step = F.least(F.floor((F.col(column) - low) / width), F.lit(steps - 1)).cast("int").alias("step")
        for at, n in sorted(((r.step, r["count"]) for r in inside.groupBy(step).count().collect()), reverse=True):
            if above + n >= k:
                break
            above += n
        if above + n == k:
            return low + at * width
        low, high = low + at * width, low + (at + 1) * width
    return low


def select_by_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """`doc_id`, `log_weight`, `draw`, `kept` for each row of `docs`: the k largest draws are kept.

    k is the number of texts on the good side of the border that the labels give, so that the selection is
    as large as the good part of the corpus. Noise decides only about texts close to the border. Null and
    empty texts are not kept. Repeated rows share their fate.
    """
    _, weighed, least = _drawn(docs, labels)
    return weighed.withColumn("kept", F.col("draw") >= least)


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of `docs` that `select_by_quality` keeps, with all their columns."""
    model, _, least = _drawn(docs, labels)
    return docs.where(model.weight("text") + gumbel("doc_id") >= least)


def _drawn(docs: DataFrame, labels: DataFrame) -> tuple[QualityModel, DataFrame, float]:
    model = fit_quality(docs, labels)
    weighed = saved(
        docs.select("doc_id", model.weight("text").alias("log_weight")).withColumn("draw", F.col("log_weight") + gumbel("doc_id"))
    )
    return model, weighed, kth_largest(weighed, "draw", weighed.where("log_weight >= 0").count())
