"""Token ids of whole documents, as they come from a `tokenizers` file.

Byte-pair encoding is the slow part, and it never joins what white space separates. So each worker encodes
a word once and looks it up from then on.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topwatch.llm.text import raw_bytes, slices, words

#: Words that a worker remembers at most; then it starts afresh. About 100 bytes each.
REMEMBERED = 1_500_000
#: Stands between words while they are encoded together; a text that contains it is encoded as a whole.
BREAK = "\x01"


class WordIds:
    """Ids of the words met so far: sorted hashes, and for each a range in `ids`."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.mark = self.tokenizer.encode(BREAK, add_special_tokens=False).ids
        self.clear()

    def clear(self) -> None:
        self.hash = np.zeros(0, dtype=np.uint64)
        self.first = np.zeros(0, dtype=np.int64)
        self.count = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows in one array, and where each row begins in it."""
        data, _ = raw_bytes(texts)
        raw = data.tobytes()
        if len(self.mark) != 1 or BREAK.encode() in raw:
            rows = [x.ids for x in self.tokenizer.encode_batch_fast(texts.fill_null("").to_pylist(), add_special_tokens=False)]
            return np.array([i for row in rows for i in row], dtype=np.uint32), np.cumsum([0, *map(len, rows)])
        found = words(texts, lower=b"<|" not in raw)  # special tokens are told apart by case
        hashes, at, inverse = np.unique(found.hash, return_index=True, return_inverse=True)
        if len(self.hash) + len(hashes) > REMEMBERED:
            self.clear()
        place = np.searchsorted(self.hash, hashes)
        known = place < len(self.hash)
        known[known] = self.hash[place[known]] == hashes[known]
        fresh = at[~known]
        self._learn(hashes[~known], [raw[a:b] for a, b in zip(found.start[fresh].tolist(), found.end[fresh].tolist(), strict=True)])
        place = np.searchsorted(self.hash, hashes)[inverse]
        first, count = self.first[place], self.count[place]
        total = np.concatenate([[0], np.cumsum(count)])
        return self.ids[np.repeat(first - total[:-1], count) + np.arange(total[-1])], total[found.rows]

    def _learn(self, hashes: np.ndarray, texts: list[bytes]) -> None:
        for i in range(0, len(texts), 5000):
            text = f" {BREAK} ".encode().join(texts[i : i + 5000]).decode()
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.uint32)
            ends = np.append(np.flatnonzero(ids == self.mark[0]), len(ids))
            first = np.concatenate([[0], ends[:-1] + 1])
            self.first = np.append(self.first, first + len(self.ids))
            self.count = np.append(self.count, ends - first)
            self.ids = np.append(self.ids, ids)
        self.hash = np.append(self.hash, hashes)
        order = np.argsort(self.hash)
        self.hash, self.first, self.count = self.hash[order], self.first[order], self.count[order]


@functools.lru_cache(maxsize=1)
def word_ids(tokenizer_json: str) -> WordIds:
    """The words that this worker has met, in whatever task."""
    return WordIds(tokenizer_json)


def token_pieces(docs: DataFrame, tokenizer_json: str, longest: int, end_id: int = 0) -> DataFrame:
    """`doc_id`, `piece`, `start`, `ids` (little-endian unsigned 32-bit numbers): each text's ids, then `end_id`.

    Only documents of over `longest` ids are cut, into pieces of that length; the last one may be shorter.
    `start` counts the document's ids before the piece. Null counts as an empty text. Repeated rows are
    separate documents here. `tokenizer_json` is the content of the file, since tasks may not see its folder.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(tokenizer_json)
        for batch in batches:
            for part in slices(batch, most=8 << 20):
                ids, rows = known.encode(part.column("text"))
                out = []
                for doc, a, b in zip(part.column("doc_id").to_pylist(), rows[:-1].tolist(), rows[1:].tolist(), strict=True):
                    own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4").tobytes()
                    out += [(doc, k, k * longest, own[4 * k * longest : 4 * (k + 1) * longest]) for k in range(-(-len(own) // (4 * longest)))]
                columns = zip(*out, strict=True)
                kinds = (part.schema.field("doc_id").type, pa.int32(), pa.int64(), pa.binary())
                yield pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], names=["doc_id", "piece", "start", "ids"])

    kind = docs.select("doc_id").schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(pieces, f"doc_id {kind}, piece int, start long, ids binary")
