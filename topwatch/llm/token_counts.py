"""How many tokens a text has for a `sentencepiece` model, without keeping any of them."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from topwatch.llm.text import Words, cut_long, raw_bytes, segments, slices

#: Bytes of text that are encoded at once.
AT_ONCE = 4 << 20


@functools.lru_cache(maxsize=2)
def processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    """The loaded model, kept by each worker."""
    return sentencepiece.SentencePieceProcessor(model_proto=model)


@functools.lru_cache(maxsize=2)
def cuts_at_spaces(model: bytes) -> bool:
    """Whether no token reaches from a word into the space behind it, so that words can be encoded apart."""
    known = processor(model)
    inner = any("▁" in piece.lstrip("▁") for piece in map(known.id_to_piece, range(known.get_piece_size())))
    return not inner and "".join(known.encode(" a  b ", out_type=str)) == "▁▁a▁▁b▁"


def _whole(texts: pa.Array) -> Words:
    data, offsets = raw_bytes(texts)
    filled = np.flatnonzero(offsets[1:] > offsets[:-1])
    start, end = offsets[filled], offsets[filled + 1]
    return Words(data, start, end, np.searchsorted(start, offsets), np.arange(len(start), dtype=np.uint64))


def count_tokens(text: Column | str, model: bytes) -> Column:
    """Number of tokens of each text (long), as the model's own library gives them; null and empty texts have none.

    `model` is the content of the model file, since tasks may not see its folder. Nothing is truncated: long texts
    are cut at spaces that no token crosses. Each batch holds a bounded number of bytes, whatever the number of
    rows, and encodes a word once however often it occurs there.
    """

    def counts(texts: pa.Array) -> pa.Array:
        known, apart = processor(model), cuts_at_spaces(model)
        total = np.zeros(len(texts), dtype=np.int64)
        pieces, rows = cut_long(texts, AT_ONCE) if apart else (texts, np.arange(len(texts)))
        for part in slices(pa.record_batch([pieces, pa.array(rows)], names=["text", "row"]), most=AT_ONCE):
            found = (segments if apart else _whole)(part.column("text"))
            _, first, which = np.unique(found.hash, return_index=True, return_inverse=True)
            raw = found.data.tobytes()
            parts = [raw[a:b].decode() for a, b in zip(found.start[first].tolist(), found.end[first].tolist(), strict=True)]
            sizes = np.array([len(ids) for ids in known.encode(parts, num_threads=1)], dtype=np.int64)
            ends = np.concatenate([[0], np.cumsum(sizes[which])])
            np.add.at(total, part.column("row").to_numpy(), ends[found.rows[1:]] - ends[found.rows[:-1]])
        return pa.array(total)

    return F.arrow_udf(counts, "long")(F.col(text) if isinstance(text, str) else text)
