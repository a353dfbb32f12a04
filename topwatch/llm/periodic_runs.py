"""Words that repeat with a period: found tile by tile for each octave of periods, then stitched together.

A run of period q is a stretch in which words q apart are identical. For the periods of an octave (those from
2^k to 2^(k+1) - 1), each document is cut into overlapping tiles that grow with the octave. A tile is solved on its
own: where a block at one of its boundaries comes again at a period's distance, Z-functions in both directions
from that boundary tell how far each period reaches. What a tile finds is clipped to it, so pieces of the same
document and period are brought together and merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topwatch.llm.links import saved
from topwatch.llm.text import mix, slices, words

#: Words of the shortest run.
SHORTEST = 12
#: Words of a tile at least, and of a tile for each word of its longest period.
LEAST_TILE, TILE = 1024, 8
#: Values compared at once.
_AT_ONCE = 1 << 20


def _z_values(text: list[int], size: int) -> list[int]:
    """How many values from each of the first `size` places on equal those from the start on."""
    out = [0] * size
    left = right = 0
    for i in range(1, size):
        k = 0
        if i < right:
            k = out[i - left]
            if k < right - i:
                out[i] = k
                continue
            k = right - i
        while i + k < len(text) and text[k] == text[i + k]:
            k += 1
        out[i] = k
        if i + k > right:
            left, right = i, i + k
    return out


def _solve(own: np.ndarray, low: int, high: int, start: int, stop: int, at: np.ndarray, period: np.ndarray, block: int) -> list[tuple[int, int, int]]:
    """(period, first, end) of the places i from `start` to `stop` with equal words at i and i + period.

    `at` and `period` say at which boundaries a block comes again, and how far away.
    """
    found = []
    reached = np.zeros(high, dtype=np.int64)
    for m in np.unique(at).tolist():
        new = period[at == m]
        new = new[reached[new] < m + block]
        if not len(new):
            continue
        ahead = _z_values(own[m : stop + high].tolist(), min(high, len(own) - m))
        behind = own[start:m][::-1].tolist()
        after = own[start : m + high][::-1].tolist()
        missing = m + high - len(own) if m + high > len(own) else 0
        back = _z_values([*behind, -1, *after], len(behind) + 2 + high - low - missing)
        for q in new.tolist():
            first, end = m - back[len(behind) + 1 + high - q - missing], min(m + ahead[q], stop)
            reached[q] = end
            if end - first >= max(q, SHORTEST - q) or first == start or end == stop:
                found.append((q, first, end))
    return found


def _fragments(hashes: np.ndarray, rows: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """For each text (words `rows[i]` to `rows[i + 1]`) the (period, first, end) found in its tiles, from 0 on."""
    found = [[] for _ in rows[1:]]
    sizes = np.diff(rows)
    row_of = np.repeat(np.arange(len(sizes)), sizes)
    ends = np.repeat(rows[1:], sizes)
    blocks, block, low = hashes, 1, 1
    while low * 2 <= sizes.max(initial=0):
        high = max(2 * low, 8)
        step = 3 if low == 1 else low // 2  # a run of this octave holds a whole block that begins at a multiple of this
        while block < max(step, 4):
            blocks = mix(blocks[: len(blocks) - block] * np.uint64(0x9E3779B97F4A7C15) + blocks[block:]) if len(blocks) > block else blocks[:0]
            block *= 2
        at = np.arange(0, len(blocks), step)
        at = at[ends[at] - at >= low + block]
        ahead = np.lib.stride_tricks.sliding_window_view(np.concatenate([blocks, np.zeros(high, dtype=np.uint64)]), high - low)
        hits = [(at[:0], at[:0])]
        for i in range(0, len(at), max(1, _AT_ONCE // (high - low))):
            some = at[i : i + max(1, _AT_ONCE // (high - low))]
            some = some[some + low < len(ahead)]
            which, q = np.nonzero(ahead[some + low] == blocks[some][:, None])
            hits.append((some[which], q + low))
        at, period = (np.concatenate(x) for x in zip(*hits, strict=True))
        inside = at + period + block <= ends[at]
        at, period = at[inside], period[inside]
        core = max(LEAST_TILE, TILE * high)
        bounds = np.flatnonzero(np.diff(row_of[at], prepend=-1, append=len(sizes)))
        for i, j in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            row = int(row_of[at[i]])
            own, places, periods = hashes[rows[row] : rows[row + 1]].view(np.int64), at[i:j] - rows[row], period[i:j]
            for tile in np.unique(np.concatenate([places // core, np.maximum(places - high, 0) // core])).tolist():
                start, stop = tile * core, min((tile + 1) * core + high, len(own))
                mine = (places >= start) & (places + block <= stop)
                found[row] += _solve(own, low, high, start, stop, places[mine], periods[mine], block)
        low = high
    return found


def _collapse(texts: pa.Array, runs: pa.Array) -> pa.Array:
    out = []
    for text, own in zip(texts, runs, strict=True):
        if not own.is_valid:
            out.append(None)
            continue
        parts = text.as_py().encode().split()
        start, length, period = (own.values.field(k).to_numpy() for k in ("start", "length", "period"))
        inside = np.zeros(len(parts) + 1, dtype=np.int64)
        np.add.at(inside, start + period, 1)
        np.add.at(inside, start + length, -1)
        out.append(b" ".join(compress(parts, np.cumsum(inside) == 0)).decode())
    return pa.array(out, pa.string())


def collapse_runs(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """`doc_id`, the columns named in `keep`, `runs` and `collapsed` for each row of `docs` (`doc_id`, `text`).

    `runs` lists each stretch of at least 12 words, and of two periods, that repeats with `period` and can't be
    extended: its first word's number from 0 (`start`), its `length` and its smallest `period`, in this order.
    `collapsed` is the text with only the first period of every run, its words joined by single spaces. Both are null
    for texts without runs, as are null and empty ones. Words are separated by space, tab to carriage return, and
    compared exactly. Repeated rows are separate documents.

    Only texts with runs are saved and joined again; all others pass once.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                split = words(part.column("text"), lower=False)
                found = _fragments(split.hash, split.rows)
                text = part.column("text").take(pa.array([i if own else None for i, own in enumerate(found)], pa.int64()))
                pieces = pa.array([[dict(zip(("period", "first", "end"), x, strict=True)) for x in own] for own in found], _PIECES)
                yield pa.record_batch([part.column("row"), part.column("own"), text, pieces], names=["row", "own", "text", "pieces"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.struct("doc_id", *keep).alias("own"), F.col("text").cast("string"))
    kind = rows.schema["own"].dataType.simpleString()
    found = saved(rows.mapInArrow(search, f"row long, own {kind}, text string, pieces array<struct<period: long, first: long, end: long>>"))

    order = Window.partitionBy("row", "period").orderBy("first", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    pieces = found.select("row", F.explode("pieces").alias("p")).select("row", "p.*").withColumn("fresh", (F.col("first") > before).cast("int"))
    stretches = pieces.withColumn("stretch", F.sum(F.coalesce("fresh", F.lit(0))).over(order)).groupBy("row", "period", "stretch")
    stretches = stretches.agg(F.min("first").alias("start"), F.max("end").alias("end"))
    stretches = stretches.where(F.col("end") - F.col("start") >= F.greatest("period", SHORTEST - F.col("period")))
    # a multiple of the smallest period reaches exactly as far
    runs = stretches.groupBy("row", "start", (F.col("end") - F.col("start") + F.col("period")).alias("length")).agg(F.min("period").alias("period"))
    runs = runs.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "length", "period"))).alias("runs"))
    return found.join(runs, "row", "left").select("own.*", "runs", F.arrow_udf(_collapse, "string")("text", "runs").alias("collapsed"))


_PIECES = pa.list_(pa.struct([(x, pa.int64()) for x in ("period", "first", "end")]))
