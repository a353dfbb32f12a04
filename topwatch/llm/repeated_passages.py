"""Passages that stand more than once in the corpus, by a sparse suffix array.

A full suffix array sorts the text from every word on. Here only suffixes at minimisers remain: of each
window of positions, the one whose next `RUN` words hash lowest. Equal passages have equal minimisers, so
any passage of `PASSAGE` words holds one with its run. Suffixes whose run occurs once are dropped. Those
whose run occurs a few times are sorted, and all with the same run compared to the right and to the left.
Where a run is more common, two suffixes that share a passage may sort far apart; there every stretch of
`PASSAGE` words around the run is hashed and counted instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topwatch.llm.links import saved, saved_compact
from topwatch.llm.text import mix, ragged, shingles, slices, words

PASSAGE = 50
RUN = 10
#: How far apart in the sorted order suffixes are compared: any two of a run that occurs once more than this.
NEIGHBOURS = 8
_WINDOW = PASSAGE - RUN + 1
_SIDE = 2 * PASSAGE  # bytes: two for each word


def _minimisers(runs: np.ndarray) -> np.ndarray:
    """The place chosen for each stretch of `PASSAGE` words."""
    if len(runs) < _WINDOW:
        return np.zeros(0, dtype=np.int64)
    views = np.lib.stride_tricks.sliding_window_view(runs, _WINDOW)
    return np.concatenate([views[i : i + 50_000].argmin(axis=1) + np.arange(i, min(i + 50_000, len(views))) for i in range(0, len(views), 50_000)])


def _positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            found = words(part.column("text"))
            places, runs = [], []
            for a, b in zip(found.rows[:-1], found.rows[1:], strict=True):
                own = shingles(found.hash[a:b], RUN)
                places.append(np.unique(_minimisers(own)))
                runs.append(own[places[-1]])
            at = np.cumsum([0, *map(len, places)])
            columns = [part.column("id"), ragged(np.concatenate(places), at, pa.int32()), ragged(np.concatenate(runs).view(np.int64), at, pa.int64())]
            yield pa.record_batch(columns, names=["id", "places", "runs"])


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The 50 words from each place on, and the 50 before it from the nearest back, as two bytes of hash each."""
    for batch in batches:
        for part in slices(batch, most=2 << 20):
            found = words(part.column("text"))
            short = (mix(found.hash) >> np.uint64(48)).astype(">u2")
            for i, doc in enumerate(part.column("id").to_pylist()):
                own = short[found.rows[i] : found.rows[i + 1]]
                places = part.column("places")[i].as_py()
                right = [own[p : p + PASSAGE].tobytes() for p in places]
                left = [own[max(0, p - PASSAGE) : p][::-1].tobytes() for p in places]
                columns = [pa.array([doc] * len(places), pa.int64()), pa.array(places, pa.int32()), pa.array(right, pa.binary()), pa.array(left, pa.binary())]
                yield pa.record_batch(columns, names=["id", "place", "right", "left"])


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash and first word of each stretch of `PASSAGE` words whose minimiser is one of the common places.

    `again` marks those that the same document holds further ahead.
    """
    for batch in batches:
        for part in slices(batch):
            found = words(part.column("text"))
            for i, doc in enumerate(part.column("id").to_pylist()):
                common = part.column("common")[i].values.to_numpy()
                own = shingles(found.hash[found.rows[i] : found.rows[i + 1]], RUN)
                at = np.flatnonzero(np.isin(_minimisers(own), common)) if len(common) else common
                if len(at):
                    # runs one after the other cover the stretch
                    stretch = shingles(np.stack([own[at + k] for k in range(0, PASSAGE, RUN)]), PASSAGE // RUN)[0]
                    again = np.ones(len(at), dtype=bool)
                    again[np.unique(stretch, return_index=True)[1]] = False
                    text = int(found.hash[found.rows[i] : found.rows[i + 1]].sum() & np.uint64(0x7FFFFFFF))
                    columns = [pa.array(stretch.view(np.int64)), pa.array(np.full(len(at), doc, np.int64)), pa.array((at << 31) | text, pa.int64()), pa.array(again)]
                    yield pa.record_batch(columns, names=["stretch", "id", "at", "again"])


def _wide(column: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    text = b"".join(x.ljust(_SIDE, b"\0") for x in column)
    return np.frombuffer(text, dtype=np.uint16).reshape(len(column), PASSAGE), np.array([len(x) // 2 for x in column])


def _shared(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """How many words two lists of contexts share from their start, row by row."""
    differs = np.concatenate([a[0] != b[0], np.ones((len(a[0]), 1), dtype=bool)], axis=1)
    return np.minimum(differs.argmax(axis=1), np.minimum(a[1], b[1]))


def _spans(held: pa.RecordBatch, before: list[dict], sides: list[dict], after: list[dict]) -> Iterator[pa.RecordBatch]:
    """The widest stretch around each suffix of a batch that it shares with suffixes sorted next to it.

    All that a suffix shares contains its own place, so the stretches join to one. `copy_start` and `copy_stop`
    bound what it shares with suffixes that stand earlier in the corpus.
    """
    around = [*before, *sides, *after]
    right, left = (_wide([x[c] for x in around]) for c in ("right", "left"))
    ids, places = (np.array([x[c] for x in around], dtype=np.int64) for c in ("id", "place"))
    back, on = np.zeros((2, 2, len(around)), dtype=np.int64)
    for far in range(1, min(NEIGHBOURS, len(around) - 1) + 1):
        r, l = (_shared((x[0][far:], x[1][far:]), (x[0][:-far], x[1][:-far])) for x in (right, left))
        at = np.flatnonzero((r >= RUN) & (r + l >= PASSAGE))
        for own, other in ((at, at + far), (at + far, at)):
            later = (ids[own] > ids[other]) | ((ids[own] == ids[other]) & (places[own] > places[other]))
            for kind, some in enumerate((np.ones(len(at), dtype=bool), later)):
                back[kind, own[some]] = np.maximum(back[kind, own[some]], l[at[some]])
                on[kind, own[some]] = np.maximum(on[kind, own[some]], r[at[some]])
    row = len(before) + np.flatnonzero(on[0, len(before) : len(before) + held.num_rows])
    single = on[1, row] == 0
    columns = [pa.array(ids[row])]
    for kind, none in enumerate((None, single)):
        columns += [pa.array(places[row] - back[kind, row], mask=none), pa.array(places[row] + on[kind, row], mask=none)]
    yield pa.record_batch(columns, names=["id", "start", "stop", "copy_start", "copy_stop"])


def _merged(start: str, stop: str) -> Column:
    """The stretches of a group, in order, with those that touch joined.

    Each is gathered as one number, a quarter of what a struct takes in a shuffle.
    """
    both = F.array_sort(F.collect_set(F.shiftleft(start, 31).bitwiseOR(F.col(stop))))
    return F.aggregate(
        F.transform(both, lambda x: F.struct(F.shiftright(x, 31).alias("start"), x.bitwiseAND(F.lit((1 << 31) - 1)).alias("stop"))),
        F.expr("cast(array() AS array<struct<start: bigint, stop: bigint>>)"),
        lambda done, s: F.when(
            (F.size(done) > 0) & (s["start"] <= F.element_at(done, -1)["stop"]),
            F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(F.struct(F.element_at(done, -1)["start"].alias("start"), F.greatest(F.element_at(done, -1)["stop"], s["stop"]).alias("stop")))),
        ).otherwise(F.concat(done, F.array(s))),
    )


def repeated_passages(docs: DataFrame) -> DataFrame:
    """`doc_id`, `first_word`, `n_words`, `copies` of each stretch of `docs` (`doc_id` long, `text`) that is covered by repeats.

    A repeat is a passage of 50 words or more that stands elsewhere in the corpus, in any document or in the
    same one. Words are split at white space and compared without the case of A to Z. All places of a passage are
    given; `copies` lists the parts of a stretch (`first_word`, `n_words`) that also stand earlier, by doc_id and
    then position, and could go without loss. Null, empty and short texts have none; rows with a null doc_id are left out, as are further rows of a
    repeated doc_id with the same text.
    """
    plain = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("id"), "text")
    found = saved_compact(plain.mapInArrow(_positions, "id long, places array<int>, runs array<long>").where("size(places) > 0").select("id", F.inline(F.arrays_zip("places", "runs"))).toDF("id", "place", "run"))
    often = found.groupBy("run").agg(F.count("*").alias("n")).where("n > 1").select("run", (F.col("n") > NEIGHBOURS + 1).alias("common"))
    places = [F.array_sort(F.collect_set(F.when(x, F.col("place")))).alias(name) for x, name in ((~F.col("common"), "places"), (F.col("common"), "common"))]
    wanted = saved(found.join(saved(often).hint("merge"), "run").groupBy("id").agg(*places))
    texts = plain.join(wanted, "id").select("id", "text", "places", "common")
    suffixes = texts.mapInArrow(_suffixes, "id long, place int, right binary, left binary")
    ordered = saved(suffixes.repartitionByRange("right", "left", "id", "place").sortWithinPartitions("right", "left", "id", "place"))

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first: list[dict] = []
        last: list[dict] = []
        for batch in batches:
            first += batch.slice(0, NEIGHBOURS - len(first)).to_pylist()
            last = [*last, *batch.slice(max(0, batch.num_rows - NEIGHBOURS)).to_pylist()][-NEIGHBOURS:]
        if first:
            yield pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId(), "first": first, "last": last}], schema=edge)

    side = pa.list_(pa.struct([("id", pa.int64()), ("place", pa.int32()), ("right", pa.binary()), ("left", pa.binary())]))
    edge = pa.schema([("part", pa.int64()), ("first", side), ("last", side)])
    rows = "array<struct<id long, place int, right binary, left binary>>"
    edges = ordered.mapInArrow(ends, f"part long, first {rows}, last {rows}").toArrow().sort_by("part").to_pylist()
    before = {b["part"]: a["last"] for a, b in zip(edges[:-1], edges[1:], strict=True)}
    after = {a["part"]: b["first"] for a, b in zip(edges[:-1], edges[1:], strict=True)}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each batch is handled once the first rows of the next one are known."""
        part = TaskContext.get().partitionId()
        previous, held = before.get(part, []), None
        for batch in _and_end(batches):
            if held is not None:
                sides = held.to_pylist()
                following = after.get(part, []) if batch is None else batch.slice(0, NEIGHBOURS).to_pylist()
                yield from _spans(held, previous, sides, following)
                previous = [*previous, *sides][-NEIGHBOURS:]
            held = batch

    spans = ordered.mapInArrow(compare, "id long, start long, stop long, copy_start long, copy_stop long").union(_common_spans(texts))
    out = spans.groupBy("id").agg(_merged("start", "stop").alias("spans"), _merged("copy_start", "copy_stop").alias("copies"))
    out = out.select("id", F.inline("spans"), "copies")
    inside = F.filter("copies", lambda c: (c["start"] >= F.col("start")) & (c["stop"] <= F.col("stop")))
    sized = lambda start, stop: (start.alias("first_word"), (stop - start).alias("n_words"))
    copies = F.transform(inside, lambda c: F.struct(*sized(c["start"], c["stop"])))
    return out.select(F.col("id").alias("doc_id"), *sized(F.col("start"), F.col("stop")), copies.alias("copies"))


def _without(texts: pa.Array, copies: pa.Array) -> pa.Array:
    """Each text without the words that its list of (`first_word`, `n_words`) names, and the white space behind them."""
    out = []
    for text, gone in zip(texts, copies, strict=True):
        found = words(pa.array([text.as_py()], pa.large_string()))
        starts, raw, at = np.append(found.start, len(found.data)), found.data.tobytes(), 0
        pieces = []
        for span in sorted(gone.as_py(), key=lambda x: x["first_word"]):
            pieces.append(raw[at : starts[span["first_word"]]])
            at = starts[span["first_word"] + span["n_words"]]
        out.append(b"".join([*pieces, raw[at:]]).decode())
    return pa.array(out, pa.string())


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """`docs` with only the first place of each passage of 50 words or more that stands in several.

    All other text stays byte for byte, and a text that is a copy as a whole becomes empty. Rows with a null doc_id
    and null texts stay as they are. Other columns stay, whatever their names.
    """
    found = repeated_passages(docs).where("size(copies) > 0").groupBy(F.col("doc_id").alias("of")).agg(F.flatten(F.collect_list("copies")).alias("copies"))
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), F.struct("*").alias("own")).join(found, F.col("id") == F.col("of"), "left")
    hit = F.col("of").isNotNull() & F.col("own.text").isNotNull()
    cut = rows.where(hit).withColumn("text", F.arrow_udf(_without, "string")("own.text", "copies"))
    both = cut.unionByName(rows.where(~hit).withColumn("text", F.col("own.text")))
    return both.select(*(F.col("text") if c == "text" else F.col("own")[c].alias(c) for c in docs.columns))


def _common_spans(texts: DataFrame) -> DataFrame:
    """`id`, `start`, `stop` of the stretches around common runs that stand in several places.

    `at` holds the place and a mark of the text, so that only a repeated row counts as the same place. Equal
    stretches compress so well that Spark would take them for a table to broadcast, hence the merge joins.
    """
    stretches = saved_compact(texts.mapInArrow(_stretches, "stretch long, id long, at long, again boolean"))
    ends = [f(c).alias(f"{name}_{c}") for c in ("id", "at") for f, name in ((F.min, "least"), (F.max, "most"))]
    several = stretches.groupBy("stretch").agg(*ends).where("least_id < most_id OR least_at < most_at").select("stretch", "least_id")
    start = F.shiftright("at", 31)
    copy = F.when(F.col("again") | (F.col("id") > F.col("least_id")), start)
    return stretches.join(saved(several).hint("merge"), "stretch").select("id", start.alias("start"), (start + PASSAGE).alias("stop"), copy.alias("copy_start"), (copy + PASSAGE).alias("copy_stop"))


def _and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    for batch in batches:
        if batch.num_rows:
            yield batch
    yield None
