"""Packing pieces of text into as few sequences of a fixed length as possible.

Each partition packs its own pieces by best-fit decreasing and computes a lower bound for its number of
sequences from dual-feasible functions. Where both are equal, the packing is proven optimal. Partitions
with a gap exchange the pieces of their unfilled sequences and pack these anew, as long as that helps.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topwatch.llm.links import saved

#: Pieces in a partition, about. More pieces leave a smaller share of unfilled sequences.
PER_PARTITION = 20_000
ROUNDS = 4


def least_bins(sizes: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing of `sizes` can go below.

    For each k up to half the capacity, a size above `capacity - k` counts as a whole bin, one below k as
    nothing, and one between as itself. Sizes changed so still fit wherever the old ones fit.
    """
    counts = np.bincount(sizes, minlength=capacity + 1)
    pieces, tokens = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    k = np.arange(capacity // 2 + 1)
    below = np.where(k > 0, tokens[np.maximum(k - 1, 0)], 0)
    total = (pieces[-1] - pieces[capacity - k]) * capacity + tokens[capacity - k] - below
    return int(-(-total.max() // capacity))


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Bin and offset of each size, and the room left in each bin: largest first, each where least room stays."""
    bins, offsets = np.zeros(len(sizes), dtype=np.int64), np.zeros(len(sizes), dtype=np.int64)
    room: list[int] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_ = 0  # bit r is set if some bin has room r
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fitting = open_ >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            at = with_room[left].pop()
            if not with_room[left]:
                open_ ^= 1 << left
        else:
            at, left = len(room), capacity
            room.append(capacity)
        bins[i], offsets[i] = at, capacity - left
        room[at] = left - size
        if room[at]:
            with_room[room[at]].append(at)
            open_ |= 1 << room[at]
    return bins, offsets, room


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """`pieces` with `sequence_id` and `offset`, gapless from 0 within each sequence.

    Needs a column `length` from 1 to `capacity`; all other columns stay as they are and may hold nulls and
    repeated rows. An empty table gives an empty result.
    """
    names = pieces.columns
    now = saved(pieces.select(F.struct(*names).alias("p"), F.col("length").cast("int").alias("size"), F.monotonically_increasing_id().alias("row")))
    done = []
    waiting, before = now, None
    for turn in range(ROUNDS):
        count = waiting.count()
        parts = max(1, round(count / PER_PARTITION))
        dealt = waiting.select("row", "size", F.pmod(F.xxhash64("row", F.lit(turn)), F.lit(parts)).alias("part"))
        packed = saved(_packed(dealt, capacity, turn))
        used = packed.where("offset = 0").agg(F.count("*"), F.count_if("open")).first()
        if before is not None and used[0] >= before[0]:
            done.append(before[1])
            break
        done.append(packed.where("NOT open"))
        rest = packed.where("open")
        if used[1] == 0:
            break
        before = used[1], rest
        if turn == ROUNDS - 1 or (parts == 1 and turn):
            done.append(rest)
            break
        waiting = rest
    places = done[0]
    for more in done[1:]:
        places = places.union(more)
    return now.join(places.select("row", "sequence_id", "offset"), "row").select("p.*", "sequence_id", "offset")


def _packed(dealt: DataFrame, capacity: int, turn: int) -> DataFrame:
    """`open` marks the pieces of unfilled sequences in partitions that are not proven optimal."""

    def one(key: tuple, table: pa.Table) -> pa.Table:
        sizes = table["size"].to_numpy().astype(np.int64)
        bins, offsets, room = best_fit(sizes, capacity)
        gap = len(room) > least_bins(sizes, capacity)
        ids = (turn << 58) + (key[0].as_py() << 30) + bins
        return pa.table(
            {"row": table["row"], "size": table["size"], "sequence_id": ids, "offset": offsets, "open": gap & (np.array(room)[bins] > 0)}
        )

    return dealt.groupBy("part").applyInArrow(one, "row long, size int, sequence_id long, offset long, open boolean")


def sequences(packed: DataFrame) -> DataFrame:
    """`sequence_id`, `doc_ids`, `starts`, `ids`: the packed pieces (`doc_id`, `ids` binary) of each sequence in order.

    `starts` has each piece's offset, so that attention can be kept within documents.
    """
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    whole = F.aggregate("pieces", F.lit(b""), lambda done, p: F.concat(done, p["ids"]))
    return packed.groupBy("sequence_id").agg(pieces.alias("pieces")).select(
        "sequence_id", F.col("pieces.doc_id").alias("doc_ids"), F.col("pieces.offset").alias("starts"), whole.alias("ids")
    )
