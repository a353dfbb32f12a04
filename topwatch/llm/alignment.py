"""Tokens of two tokenizers beside each other: which cover the same bytes, and how often such pairs occur.

Both tokenizers cover the same text, so their tokens are intervals of bytes. Sorted by start, with a running
maximum of their ends, they fall into groups wherever a start reaches that maximum: there both have a token end.
"""

from __future__ import annotations

import functools
import json
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topwatch.llm.links import saved
from topwatch.llm.text import cut_long, segments, slices
from topwatch.llm.token_counts import cuts_at_spaces, processor

#: Bytes of text that are aligned at once, and whose documents share a list of pairs.
AT_ONCE = 2 << 20


def _byte_level() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: visible ones as they are, others from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


#: How byte-level vocabularies cut a text before they join bytes.
_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class Pair:
    """Two loaded tokenizers with the bytes of every token: A is a byte-level `tokenizers` file, B one of `sentencepiece`.

    A is run by `tiktoken`, which gives the same ids several times faster if they rise with the order of merges.
    """

    def __init__(self, a_json: str, b_model: bytes):
        self.b = processor(b_model)
        if not cuts_at_spaces(b_model):
            raise ValueError("tokens of the second tokenizer reach across spaces")
        model, letters = json.loads(a_json)["model"], _byte_level()
        merged = [model["vocab"]["".join(x) if isinstance(x, list) else x.replace(" ", "")] for x in model["merges"]]
        if merged != sorted(set(merged)):
            raise ValueError("ids of the first tokenizer don't rise with the order of its merges")
        a_bytes = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if set(token) <= letters.keys()}
        self.a = tiktoken.Encoding("a", pat_str=_PARTS, mergeable_ranks=a_bytes, special_tokens={})
        pieces = [(self.b.is_byte(i), self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if is_byte else p.replace("▁", " ").encode() for is_byte, p in pieces]
        self.a_size = np.zeros(max(a_bytes.values()) + 1, dtype=np.int64)
        self.a_size[list(a_bytes.values())] = [len(x) for x in a_bytes]
        self.b_size = np.array([len(x) for x in self.b_bytes], dtype=np.int64)
        #: How a token is written behind each sign between tokens.
        self.written = [f"{sign}{i}" for sign in ";|," for i in range(max(len(self.a_size), len(self.b_size)))]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of A and the text of each, then those of B. Each text gets a space before it.

        Texts must be as `segments` cuts them. Those that B's tokens don't give back have no tokens.
        """
        spaced = [b" " + t.encode() for t in texts]
        ends = np.cumsum([len(x) for x in spaced])
        a_ids = self.a.encode_to_numpy(b"".join(spaced).decode()).astype(np.int64)
        a_text = np.searchsorted(ends, np.cumsum(self.a_size[a_ids]))
        b = self.b.encode(texts, num_threads=1)
        b_text = np.repeat(np.arange(len(b)), [len(ids) for ids in b])
        b_ids = np.fromiter(chain.from_iterable(b), dtype=np.int64, count=len(b_text))
        if b"".join([self.b_bytes[k] for k in b_ids.tolist()]) != b"".join(spaced):
            same = np.array([b"".join([self.b_bytes[k] for k in ids]) == raw for ids, raw in zip(b, spaced, strict=True)], dtype=bool)
            a_ids, a_text = a_ids[same[a_text]], a_text[same[a_text]]
            b_ids, b_text = b_ids[same[b_text]], b_text[same[b_text]]
        return a_ids, a_text, b_ids, b_text


@functools.lru_cache(maxsize=1)
def _pair(a_json: str, b_model: bytes) -> Pair:
    return Pair(a_json, b_model)


def _spread(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """All numbers from `first[i]` on, `count[i]` of them, for each i."""
    ends = np.cumsum(count)
    return np.repeat(first - ends + count, count) + np.arange(ends[-1] if len(ends) else 0)


class _Aligned:
    """Alignment of several texts: per text its numbers of tokens, groups and links, the groups as text, and the links."""

    def __init__(self, texts: list[str], pair: Pair):
        a_ids, a_text, b_ids, b_text = pair.encode(texts)
        n, n_a = len(texts), len(a_ids)
        ids, text = np.concatenate([a_ids, b_ids]), np.concatenate([a_text, b_text])
        a_end, b_end = np.cumsum(pair.a_size[a_ids]), np.cumsum(pair.b_size[b_ids])
        end = np.concatenate([a_end, b_end])
        start = end - np.concatenate([pair.a_size[a_ids], pair.b_size[b_ids]])
        order = np.lexsort((end, start))
        reach = np.maximum.accumulate(end[order])
        fresh = np.ones(len(ids), dtype=bool)
        fresh[1:] = start[order][1:] >= reach[:-1]
        group = np.empty(len(ids), dtype=np.int64)
        group[order] = np.cumsum(fresh) - 1

        # each token is written behind `;` if it begins a group, `|` if it is the group's first of B, else `,`
        is_b = np.arange(len(ids)) >= n_a
        order = np.lexsort((is_b, group))
        sign = np.full(len(ids), 2)
        sign[1:][is_b[order][1:] & ~is_b[order][:-1]] = 1
        sign[np.flatnonzero(np.diff(group[order], prepend=-1))] = 0
        written = [pair.written[k] for k in (sign * (len(pair.written) // 3) + ids[order]).tolist()]
        ends = np.searchsorted(text[order], np.arange(n + 1)).tolist()
        self.groups = ["".join(written[i:j]) for i, j in zip(ends[:-1], ends[1:], strict=True)]

        # tokens of B that overlap one of A stand side by side
        low = np.searchsorted(b_end, start[:n_a], side="right")
        count = np.searchsorted(end[n_a:] - pair.b_size[b_ids], a_end, side="left") - low
        self.links = np.repeat(a_ids << 32, count) | b_ids[_spread(low, count)]
        self.at = np.searchsorted(np.repeat(a_text, count), np.arange(n + 1))
        self.broken = np.bincount(a_text, minlength=n) == 0
        self.counts = np.stack([np.bincount(a_text, minlength=n), np.bincount(b_text, minlength=n), np.bincount(text[order][sign == 0], minlength=n), np.diff(self.at)])


def _unique_sums(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of each one's weights."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, dtype=np.int64)
    return keys[first], np.add.reduceat(weights[order], first) if len(keys) else weights


def _align(texts: pa.Array, pair: Pair) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Counts (4 x rows) and groups of each text, the distinct pairs, and (row, pair, times) of each row's links."""
    n = len(texts)
    counts, groups, broken = np.zeros((4, n), dtype=np.int64), [[] for _ in range(n)], np.zeros(n, dtype=bool)
    links = []
    pieces, rows = cut_long(texts, AT_ONCE)
    for part in slices(pa.record_batch([pieces, pa.array(rows)], names=["text", "row"]), most=AT_ONCE):
        found = segments(part.column("text"))
        _, first, which = np.unique(found.hash, return_index=True, return_inverse=True)
        raw = found.data.tobytes()
        done = _Aligned([raw[i:j].decode() for i, j in zip(found.start[first].tolist(), found.end[first].tolist(), strict=True)], pair)
        own = part.column("row").to_numpy()
        row = np.repeat(own, np.diff(found.rows))
        for k in range(4):
            counts[k] += np.bincount(row, weights=done.counts[k][which], minlength=n).astype(np.int64)
        broken |= np.bincount(row, weights=done.broken[which], minlength=n) > 0
        places = which.tolist()
        for r, i, j in zip(own.tolist(), found.rows[:-1].tolist(), found.rows[1:].tolist(), strict=True):
            groups[r] += [done.groups[k] for k in places[i:j]]
        # a segment that a text repeats is spread into its links only once
        kinds, times = _unique_sums(row * len(first) + which, np.ones(len(which), dtype=np.int64))
        segment = kinds % max(len(first), 1)
        count = np.diff(done.at)[segment]
        links.append((np.repeat(kinds // max(len(first), 1), count), done.links[_spread(done.at[segment], count)], np.repeat(times, count)))
    row, link, times = (np.concatenate(x) for x in zip(*links, strict=True))
    whole = ~broken[row]
    pairs, place = np.unique(link[whole], return_inverse=True)
    keys, times = _unique_sums(row[whole] * max(len(pairs), 1) + place, times[whole])
    counts[:, broken] = 0
    texts_ = ["" if bad else "".join(own)[1:] for own, bad in zip(groups, broken.tolist(), strict=True)]
    return counts, texts_, pairs, keys // max(len(pairs), 1), keys % max(len(pairs), 1), times


def _packed(place: np.ndarray, times: np.ndarray) -> bytes:
    """Ascending places and how often each occurs, in about a byte each: steps between them, split into byte planes."""
    return zlib.compress(np.stack([np.diff(place, prepend=0), times]).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpacked(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    planes = np.frombuffer(zlib.decompress(packed), dtype=np.uint8).reshape(4, -1)
    steps, times = np.ascontiguousarray(planes.T).view("<u4").reshape(2, -1).astype(np.int64)
    return np.cumsum(steps), times


def align_tokenizers(docs: DataFrame, a_json: str, b_model: bytes) -> DataFrame:
    """`doc_id`, `n_a`, `n_b`, `n_groups`, `n_links`, `groups`, and three columns for `with_pair_counts`.

    Each text is encoded with a space before it, without special tokens. `groups` gives the ids of A and B that
    cover the same bytes, as `a1,a2|b1;a3|b2,b3`. A link is a token of A and one of B that overlap.
    Null and empty texts have no tokens, nor have texts whose tokens don't give their bytes back. Repeated rows are
    separate documents; other columns are left out. Texts of any length are aligned whole, some MB at a time.

    `pairs` lists the id pairs of some neighbouring documents (their `block`), in the row of the first one, and
    `links` tells which of them each document has, and how often.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _pair(a_json, b_model)
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, most=AT_ONCE):
                counts, groups, pairs, row, place, times = _align(part.column("text"), pair)
                ends = np.searchsorted(row, np.arange(part.num_rows + 1)).tolist()
                seen = np.bincount(place, minlength=len(pairs))
                first = pa.array([list(zip(pairs.tolist(), seen.tolist(), strict=True)), *[None] * (part.num_rows - 1)], _PAIRS)
                links = [_packed(place[i:j], times[i:j]) for i, j in zip(ends[:-1], ends[1:], strict=True)]
                columns = [part.column("doc_id"), *map(pa.array, counts), pa.array(groups, pa.string())]
                columns += [pa.array([block] * part.num_rows, pa.int64()), first, pa.array(links, pa.binary())]
                yield pa.record_batch(columns, names=[*_COLUMNS, "block", "pairs", "links"])
                block += 1

    kind = docs.select("doc_id").schema["doc_id"].dataType.simpleString()
    numbers = ", ".join(f"{c} long" for c in _COLUMNS[1:5])
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        align, f"doc_id {kind}, {numbers}, groups string, block long, pairs array<struct<pair: long, docs: long>>, links binary"
    )


_COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups"]
_PAIRS = pa.list_(pa.struct([("pair", pa.int64()), ("docs", pa.int64())]))


def with_pair_counts(aligned: DataFrame) -> DataFrame:
    """Adds `n_best` and `count_sum` to rows of `align_tokenizers`; any other columns stay.

    The count of an id pair is the number of documents that hold it linked. `count_sum` adds it up over all links
    of a document; `n_best` tells how many links have the highest count of all pairs with the same id of A.

    Only the distinct pairs of each block are shuffled to be counted, never those of each document; then each
    block gets the counts of its own pairs back.
    """
    rows = saved(aligned)
    pairs = rows.where("pairs IS NOT NULL").select("block", F.posexplode("pairs").alias("place", "p")).select("block", "place", "p.*")
    counts = pairs.groupBy("pair").agg(F.sum("docs").alias("count"))
    best = F.max("count").over(Window.partitionBy(F.shiftright("pair", 32)))
    counts = counts.withColumn("best", F.col("count") == best)
    known = pairs.join(counts, "pair").select(F.col("block").alias("of"), "place", "count", "best")
    kept = [c for c in aligned.columns if c not in ("block", "pairs", "links")]

    def rate(docs: pa.Table, known: pa.Table) -> pa.Table:
        order = np.argsort(known.column("place").to_numpy())
        count, best = (known.column(c).to_numpy()[order].astype(np.int64) for c in ("count", "best"))
        sums = []
        for packed in docs.column("links").to_pylist():
            place, times = _unpacked(packed)
            sums.append((int(best[place] @ times), int(count[place] @ times)))
        n_best, count_sum = zip(*sums, strict=True) if sums else ((), ())
        return docs.select(kept).append_column("n_best", pa.array(n_best, pa.int64())).append_column("count_sum", pa.array(count_sum, pa.int64()))

    schema = ", ".join([*(f"`{c}` {aligned.schema[c].dataType.simpleString()}" for c in kept), "n_best long", "count_sum long"])
    return rows.select(*kept, "block", "links").groupBy("block").cogroup(known.groupBy("of")).applyInArrow(rate, schema)
