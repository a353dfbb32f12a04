"""SimHash fingerprints, their likeness, and a search for all within a Hamming radius."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topwatch.llm.links import saved
from topwatch.llm.text import mix, ragged, shingles, slices, words

BITS = 128
BLOCKS = 5
#: Bits of one block that may differ. Only if more than `RADIUS` bits differ can every block have more.
FLIPS = 2
#: Nearly all copies with one word in 100 replaced are this near; unrelated texts differ in about 64 bits.
RADIUS = BLOCKS * (FLIPS + 1) - 1
_AT_ONCE = 20_000


def _fingerprints(texts: pa.Array) -> pa.Array:
    out = []
    for part in slices(pa.record_batch([texts], names=["text"])):
        found = words(part.column(0))
        size = np.minimum(found.end - found.start, 16).astype(np.float32)
        for a, b in zip(found.rows[:-1], found.rows[1:], strict=True):
            terms, weight = found.hash[a:b], size[a:b]
            if b - a > 1:
                terms, weight = shingles(terms, 2), weight[1:] + weight[:-1]
            votes = np.zeros(BITS, dtype=np.float64)
            for i in range(0, len(terms), _AT_ONCE):
                some = terms[i : i + _AT_ONCE]
                bits = np.unpackbits(np.stack([some, mix(some ^ np.uint64(0x5851F42D4C957F2D))], axis=1).view(np.uint8), axis=1)
                own = weight[i : i + _AT_ONCE]
                votes += 2 * (own @ bits.astype(np.float32)) - own.sum()
            out.append(np.packbits(votes > 0).tobytes().hex())
    return pa.array(out, pa.string())


def fingerprint(text: Column | str) -> Column:
    """128 bits as 32 hex digits: each pair of neighbouring words votes on every bit by its hash.

    Longer words weigh more, since they are rarer. A single word is one term. Null, empty and blank texts
    have no term and get zeros.
    """
    return F.arrow_udf(_fingerprints, "string")(text)


def _differing(a: Column, b: Column) -> Column:
    half = lambda x, at: F.conv(F.substring(x, at, 16), 16, -10).cast("long")
    return F.bit_count(half(a, 1).bitwiseXOR(half(b, 1))) + F.bit_count(half(a, 17).bitwiseXOR(half(b, 17)))


def likeness(a: Column, b: Column) -> Column:
    """Cosine of the two texts' term vectors as their fingerprints estimate it: 1 if equal, about 0 if unrelated, null if either is null."""
    return F.when(a.isNotNull() & b.isNotNull(), F.greatest(F.lit(0.0), F.cos(F.lit(float(np.pi)) * _differing(a, b) / BITS)))


def _blocks(prints: pa.Array) -> np.ndarray:
    """Each fingerprint cut into blocks: a row of numbers that also tell which block they are."""
    bits = np.unpackbits(np.frombuffer(bytes.fromhex("".join(prints.to_pylist())), dtype=np.uint8)).reshape(len(prints), BITS)
    parts = np.array_split(bits.astype(np.int64), BLOCKS, axis=1)
    return np.stack([(i << 32) + part @ (1 << np.arange(part.shape[1])) for i, part in enumerate(parts)], axis=1)


def _lists(rows: np.ndarray) -> pa.Array:
    return ragged(rows.ravel(), np.arange(len(rows) + 1) * rows.shape[1], pa.int64())


def _keys(prints: pa.Array) -> pa.Array:
    return _lists(_blocks(prints))


def _nearby_keys(prints: pa.Array) -> pa.Array:
    """The keys of all fingerprints within the radius: at least one of their blocks differs in at most `FLIPS` bits."""
    widths = [len(x) for x in np.array_split(np.arange(BITS), BLOCKS)]
    flips = [[sum(1 << x for x in some) for n in range(FLIPS + 1) for some in combinations(range(width), n)] for width in widths]
    blocks = _blocks(prints)
    return _lists(np.concatenate([blocks[:, i : i + 1] ^ np.array(x, dtype=np.int64) for i, x in enumerate(flips)], axis=1))


def within_radius(queries: DataFrame, prints: DataFrame) -> DataFrame:
    """`fingerprint`, `n_near`: for each distinct fingerprint of `queries`, how many rows of `prints` differ in at most 14 bits.

    Equal fingerprints are counted first and looked up once, so large groups of copies cost nothing. `queries`
    should be few: each is looked up under some 1,700 keys, so that each of `prints` needs only five.
    """
    keys, nearby = (F.explode(F.arrow_udf(f, "array<long>")("fingerprint")).alias("key") for f in (_keys, _nearby_keys))
    kinds = prints.groupBy("fingerprint").agg(F.count("*").alias("n")).select(keys, F.col("fingerprint").alias("other"), "n")
    asked = queries.select("fingerprint").distinct().select("fingerprint", nearby)
    # keys of one fingerprint compress so well that Spark would take them for a table to broadcast
    near = asked.hint("merge").join(kinds, "key").where(_differing(F.col("fingerprint"), F.col("other")) <= RADIUS)
    return near.select("fingerprint", "other", "n").distinct().groupBy("fingerprint").agg(F.sum("n").alias("n_near"))


def compare_versions(docs: DataFrame) -> DataFrame:
    """How alike the fingerprint of each document is to those of an edited version and of another document.

    `docs` holds `doc_id`, `text` with its `fingerprint`, the version `edited`, and `next_fingerprint` of the other
    document; further columns are left out. `near_edited` and `near_next` are likenesses. `n_near` is set where
    doc_id is divisible by 100: the number of documents, itself included, whose fingerprints differ in at most
    14 bits. Null counts as an empty text, and a null fingerprint gives a null likeness; repeated rows stay.
    """
    text, edited = (F.coalesce(c, F.lit("")) for c in ("text", "edited"))
    digests = (F.length(text).cast("long").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"))
    out = saved(docs.select("doc_id", *digests, "fingerprint", fingerprint("edited").alias("edited_fingerprint"), "next_fingerprint"))
    asked = F.coalesce(F.col("doc_id") % 100 == 0, F.lit(False))
    near = within_radius(out.where(asked), out)
    found = out.where(asked).join(near, "fingerprint", "left").unionByName(out.where(~asked).withColumn("n_near", F.lit(None).cast("long")))
    one, other, following = F.col("fingerprint"), F.col("edited_fingerprint"), F.col("next_fingerprint")
    return found.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(one, other).alias("near_edited"), likeness(one, following).alias("near_next"), "n_near",
    )
