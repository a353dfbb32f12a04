"""Near-duplicate documents by the exact Jaccard similarity of their word shingles.

1. Documents with the same set of shingles form one class; only one of each class goes on.
2. A class keeps the `SKETCH` smallest values of one hash function over its shingles. Similar sets keep
   mostly the same values, so their inverted lists bring them together. Each class enters only the
   lists of its rarest values only: half of them for a similarity of 0.85, so that two sets meet unless
   half of their values differ, three times as many as expected at most.
3. Pairs from short lists are filtered by the similarity that the two sketches estimate, then
   confirmed on the full sets.
4. Long lists come from passages or whole texts with many different copies. The classes that such lists
   connect are compared block against block on their full sets; a task returns a spanning forest of
   the links it finds, never the pairs.
5. Links become groups; every document gets the smallest id of its group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topwatch.llm.links import connected_components, saved
from topwatch.llm.text import mix, ragged, shingle_set, slices, words

SKETCH = 32
LONG_LIST = 100
BLOCK = 400


def near_duplicates(docs: DataFrame, size: int = 3, percent: int = 85) -> DataFrame:
    """`doc_id`, `n_shingles`, `component_id`, `kept` for each document of `docs` (`doc_id` long, `text`).

    Documents are linked if 100 * |A and B| >= percent * |A or B| for their sets of `size`-word shingles.
    A text with fewer words is one shingle. Null, empty and blank texts have no shingle and stay alone.
    Rows that repeat a doc_id count as that one document with the shingles of all, and give one row;
    a null doc_id gives a row of its own with null `component_id` that is kept. Other columns are ignored.
    """
    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketched = saved(
        plain.where("doc_id IS NOT NULL")
        .mapInArrow(lambda it: _sketches(it, size), "doc_id long, n_shingles long, digest binary, sketch array<long>")
        .groupBy("doc_id")
        .agg(F.max_by(F.struct("n_shingles", "digest", "sketch"), F.struct("n_shingles", "digest")).alias("s"))
        .select("doc_id", "s.*")
    )
    classes = saved(
        sketched.where("n_shingles > 0").groupBy("n_shingles", "digest").agg(F.min("doc_id").alias("id"), F.first("sketch").alias("sketch"))
    )
    short, grouped = _candidates(classes, percent)
    sets = _sets_of(plain, short, grouped, size)
    links = _confirmed(short, sets, percent).union(_block_links(grouped, sets, percent))
    roots = connected_components(links)
    members = classes.join(roots, F.col("id") == F.col("node"), "left").select(
        "n_shingles", "digest", F.coalesce("root", "id").alias("component_id")
    )
    out = sketched.drop("sketch").join(members, ["n_shingles", "digest"], "left")
    out = out.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    nameless = plain.where("doc_id IS NULL").select("doc_id", F.lit(0).cast("long"), "doc_id")
    return out.union(nameless).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def _sketches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    import hashlib

    for batch in batches:
        for part in slices(batch):
            found = words(part.column("text"))
            counts, digests, kept, at = [], [], [], [0]
            for a, b in zip(found.rows[:-1], found.rows[1:], strict=True):
                own = shingle_set(found.hash[a:b], size)
                counts.append(len(own))
                digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
                order = mix(own)
                kept.append(np.sort(order if len(own) <= SKETCH else np.partition(order, SKETCH)[:SKETCH]))
                at.append(at[-1] + len(kept[-1]))
            values = np.concatenate(kept).view(np.int64)
            yield pa.record_batch(
                [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), ragged(values, np.array(at), pa.int64())],
                names=["doc_id", "n_shingles", "digest", "sketch"],
            )


def _candidates(classes: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Pairs `a`, `b` from short lists that may be similar, and `grp`, `id` of classes that long lists connect."""
    most = -(-SKETCH * (100 - percent) // 30)
    entries = classes.select("id", "n_shingles", F.explode("sketch").alias("value"))
    often = entries.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    total = classes.agg(F.sum(F.size("sketch"))).first()[0] or 0
    listed = saved(
        _with_value(entries, often, total)
        .groupBy("id", "n_shingles")
        .agg(F.array_sort(F.collect_list(F.struct("n", "value"))).alias("common"), F.count("*").alias("shared"))
        # values that no other class keeps are the rarest and fill the first places
        .withColumn("places", F.greatest(F.lit(0), F.lit(most) - F.least("n_shingles", F.lit(SKETCH)) + F.col("shared")).cast("int"))
        .withColumn("places", F.when(F.col("n_shingles") < SKETCH, F.col("shared")).otherwise(F.col("places")).cast("int"))
        .select("id", "n_shingles", F.explode(F.slice("common", F.lit(1), F.col("places"))).alias("c"))
        .select("id", "n_shingles", "c.n", "c.value")
    )
    few = listed.where(F.col("n") <= LONG_LIST).select("value", "id", "n_shingles")
    left, right = (few.select("value", F.col("id").alias(x), F.col("n_shingles").alias(f"n_{x}")) for x in "ab")
    close = (F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent) & (F.col("a") < F.col("b"))
    pairs = left.join(right, "value").where(close).select("a", "b").distinct()
    own = classes.select("id", "sketch")
    pairs = (
        pairs.join(own.select(F.col("id").alias("a"), F.col("sketch").alias("sa")), "a")
        .join(own.select(F.col("id").alias("b"), F.col("sketch").alias("sb")), "b")
        .where(_estimate("sa", "sb") * 100 >= percent - 35)
        .select("a", "b")
    )
    many = listed.where(F.col("n") > LONG_LIST).select("value", "id", "n")
    heads = many.groupBy("value", "n").agg(F.min("id").alias("head"))
    edges = _with_value(many.drop("n"), heads, total).select(F.col("id").alias("a"), F.col("head").alias("b"))
    members = connected_components(edges)
    grouped = members.union(members.select("root", "root").distinct()).select(F.col("root").alias("grp"), F.col("node").alias("id"))
    return saved(pairs), saved(grouped)


def _with_value(rows: DataFrame, values: DataFrame, total: int) -> DataFrame:
    """`rows` joined with `values`, which tells of each value how many (`n`) of all `total` entries have it.

    Fewer than 1,000 values can have over a thousandth of the entries each. These are broadcast, so that the
    rows of a common value stay where they are and only the others are dealt to tasks by value.
    """
    common = F.col("n") > total / 1000
    hot = F.broadcast(values.where(common))
    others = rows.join(hot.select("value"), "value", "left_anti").join(values.where(~common), "value")
    return rows.join(hot, "value").unionByName(others)


def _estimate(a: str, b: str):
    """Similarity by the smallest values of the union of two sketches: the share that both have."""
    union = F.slice(F.array_sort(F.array_union(a, b)), 1, SKETCH)
    return F.size(F.array_intersect(F.array_intersect(a, b), union)) / F.size(union)


def _sets_of(plain: DataFrame, pairs: DataFrame, grouped: DataFrame, size: int) -> DataFrame:
    """`id`, `shingles` of the classes that take part in a comparison."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).union(grouped.select("id")).distinct()

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = words(part.column("text"))
                own = [shingle_set(found.hash[a:b], size) for a, b in zip(found.rows[:-1], found.rows[1:], strict=True)]
                at = np.cumsum([0, *map(len, own)])
                yield pa.record_batch(
                    [part.column("doc_id"), ragged(np.concatenate(own).view(np.int64), at, pa.int64())], names=["id", "shingles"]
                )

    found = plain.join(wanted, "doc_id", "left_semi").select("doc_id", "text").mapInArrow(sets, "id long, shingles array<long>")
    return saved(found.groupBy("id").agg(F.max_by("shingles", F.size("shingles")).alias("shingles")))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    a, b = (sets.select(F.col("id").alias(x), F.col("shingles").alias(f"s{x}")) for x in "ab")
    both = F.size(F.array_intersect("sa", "sb"))
    linked = both * 100 >= (F.size("sa") + F.size("sb") - both) * percent
    return pairs.join(a, "a").join(b, "b").where(linked).select("a", "b")


def _block_links(grouped: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links within each group: blocks of about `BLOCK` classes meet pairwise, each pair of blocks in its own call."""
    sizes = grouped.groupBy("grp").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    mine = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: F.struct(F.least(x, "own").alias("i"), F.greatest(x, "own").alias("j")))
    dealt = (
        grouped.join(sizes, "grp")
        .withColumn("own", mine)
        .select("grp", "id", "own", F.explode(others).alias("at"))
        .join(sets, "id")
        .select("grp", "at.i", "at.j", "id", "own", "shingles")
    )

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        i, j = key[1].as_py(), key[2].as_py()
        ids, own = table["id"].to_numpy(), table["own"].to_numpy()
        column = table["shingles"].combine_chunks()
        size = pc.list_value_length(column).to_numpy().astype(np.int64)
        owner = np.repeat(np.arange(len(ids)), size)
        _, value = np.unique(column.flatten().to_numpy(), return_inverse=True)
        order = np.argsort(value, kind="stable")
        holders, first = owner[order], np.concatenate([[0], np.cumsum(np.bincount(value))])
        ends = np.cumsum(size)
        label = np.arange(len(ids))
        for x in np.flatnonzero(own == i):
            have = value[ends[x] - size[x] : ends[x]]
            count = first[have + 1] - first[have]
            at = np.repeat(first[have] - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
            both = np.bincount(holders[at], minlength=len(ids))
            near = np.flatnonzero((100 * both >= percent * (size[x] + size - both)) & ((own == j) | (own == i)))
            roots = np.unique(label[near])
            if len(roots) > 1:
                label[np.isin(label, roots)] = roots[0]
        linked = label != np.arange(len(ids))
        return pa.table({"a": ids[linked], "b": ids[label[linked]]})

    return dealt.groupBy("grp", "i", "j").applyInArrow(compare, "a long, b long")
