"""Word hashing over whole Arrow batches, shared by the operators that run numpy in tasks.

A word is a run of bytes outside space and tab to carriage return, with A-Z read as a-z.
Nothing here loops over words: cost is a few nanoseconds per byte.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_TAIL = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [(1 << 64) - 1], dtype=np.uint64)
_M1, _M2, _M3 = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))
_LONG_WORD = 1024
#: A space between two letters, digits or signs of one or two bytes.
_GAP = re.compile(rb"(?:[!-~]|[\xc3-\xdf][\x80-\xbf]) (?=[!-~\xc3-\xdf])")


@dataclass
class Words:
    """Words of a batch: row i has words `rows[i]` to `rows[i + 1]`; `start` and `end` are byte positions in `data`."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    rows: np.ndarray
    hash: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit over all bits."""
    x = (x ^ (x >> np.uint64(30))) * _M2
    x = (x ^ (x >> np.uint64(27))) * _M3
    return x ^ (x >> np.uint64(31))


def slices(batch: pa.RecordBatch, column: str = "text", most: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of at most `most` bytes of text, or of one row, so that memory stays bounded."""
    if batch.num_rows == 0:
        return
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes.astype(np.int64))
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.slice(at, to - at)
        at = to


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each row begins; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def words(texts: pa.Array, lower: bool = True) -> Words:
    """All words of a column of texts with a 64-bit hash each."""
    data, offsets = raw_bytes(texts)
    inside = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    rows = np.searchsorted(start, offsets)
    return Words(data, start, end, rows, _hashes(_LOWER[data] if lower else data, start, end))


def _blank(lead: np.ndarray, second: np.ndarray, third: np.ndarray) -> np.ndarray:
    """Whether three bytes may be a Unicode space, or the mark that stands for one in tokenizer files."""
    return (
        ((lead == 0xE2) & ((second == 0x80) | (second == 0x81) | ((second == 0x96) & (third == 0x81))))
        | ((lead == 0xE1) & (second == 0x9A))
        | ((lead == 0xE3) & (second == 0x80))
    )


def segments(texts: pa.Array) -> Words:
    """Texts cut at every single space between two visible characters; that space belongs to no segment.

    Byte-pair tokenizers that keep a space with the word behind it never join what such a cut separates. So
    the tokens of a text are those of its segments, each with a space before it.
    """
    data, offsets = raw_bytes(texts)
    padded = np.concatenate([np.zeros(3, dtype=np.uint8), data, np.zeros(3, dtype=np.uint8)])
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    at = np.flatnonzero(data == 32)
    at = at[~edge[at] & ~edge[at + 1]]
    third, second, before, after, then, last = (padded[at + 3 + k] for k in (-3, -2, -1, 1, 2, 3))
    visible = (before > 32) & (after > 32) & ~_blank(third, second, before) & ~_blank(after, then, last)
    for lead, byte in ((second, before), (after, then)):
        visible &= ~((lead == 0xC2) & ((byte == 0x85) | (byte == 0xA0)))
    at = at[visible]
    filled = offsets[1:] > offsets[:-1]
    start = np.sort(np.concatenate([offsets[:-1][filled], at + 1]))
    end = np.sort(np.concatenate([offsets[1:][filled], at]))
    return Words(data, start, end, np.searchsorted(start, offsets), _hashes(data, start, end))


def cut_long(texts: pa.Array, most: int) -> tuple[pa.Array, np.ndarray]:
    """Pieces of at most about `most` bytes and the row of each; longer texts are cut where segments end.

    A long text without such a place stays whole.
    """
    sizes = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
    if not len(sizes) or sizes.max() <= most:
        return texts, np.arange(len(texts))
    pieces, rows = [], []
    for row, text in enumerate(texts):
        raw, at = (text.as_py() or "").encode(), 0
        while len(raw) - at > most and (gap := _GAP.search(raw, at + most)):
            pieces.append(raw[at : gap.end() - 1])
            rows.append(row)
            at = gap.end()
        pieces.append(raw[at:])
        rows.append(row)
    return pa.array(pieces, pa.large_binary()).cast(pa.large_string()), np.array(rows)


def _hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    lanes = np.ndarray(shape=(len(data) + 1,), dtype="<u8", buffer=padded.data, strides=(1,))
    size = end - start
    out = size.astype(np.uint64) * _M1
    at = np.flatnonzero(size <= _LONG_WORD)
    step = 0
    while len(at):
        value = lanes[start[at] + step] & _TAIL[np.minimum(size[at] - step, 8)]
        part = (out[at] ^ value) * _M2
        out[at] = part ^ (part >> np.uint64(29))
        step += 8
        at = at[size[at] > step]
    for i in np.flatnonzero(size > _LONG_WORD):
        digest = hashlib.blake2b(data[start[i] : end[i]].tobytes(), digest_size=8).digest()
        out[i] = np.frombuffer(digest, dtype=np.uint64)[0]
    return mix(out)


def shingles(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every `n` neighbouring words; empty if there are fewer."""
    if len(hashes) < n:
        return hashes[:0]
    out = hashes[: len(hashes) - n + 1].copy()
    for i in range(1, n):
        out = mix(out * _M1 + hashes[i : len(hashes) - n + 1 + i])
    return out


def shingle_set(hashes: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct shingles of one text; a shorter text is one shingle, an empty text none."""
    if 0 < len(hashes) < n:
        return shingles(hashes, len(hashes))
    return np.unique(shingles(hashes, n))


def ragged(values: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list column of `values` cut at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, kind))
