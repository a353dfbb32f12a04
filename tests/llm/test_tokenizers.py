"""Token counts and alignment against the tokenizers themselves. All texts here are made up for the tests."""

import os
import random
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from topwatch.llm import alignment
from topwatch.llm.alignment import align_tokenizers, with_pair_counts
from topwatch.llm.token_counts import count_tokens

PARTS = ["a", "b", "the", "ing", " ", "  ", "\n", " ", "é", "ß", "　", "\x00", "'s", "1", "日本", "<s>", "<|endoftext|>", "\r", " x", "“", " "]


def content(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    made = ["".join(rng.choices(PARTS, k=rng.randint(1, 60))) for _ in range(300)]
    return [*made, None, "", " ", "same words", "same words", "one ▁ mark", " ".join(made)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, "x", 1) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_a string, block int").repartition(3).cache()


def test_counts_equal_the_library(docs, texts):
    model = content("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    found = {r.doc_id: r.n for r in docs.select("doc_id", count_tokens("text", model).alias("n")).collect()}
    assert found == {i: len(library.encode(text or "")) for i, text in enumerate(texts)}
    assert docs.limit(0).select(count_tokens("text", model)).count() == 0


def test_long_texts_are_cut_between_tokens(texts):
    import pyarrow as pa

    from topwatch.llm.text import cut_long

    pieces, rows = cut_long(pa.array(texts), 100)
    library = sentencepiece.SentencePieceProcessor(model_proto=content("piece_bpe_32k.model"))
    found = Counter()
    for piece, row in zip(pieces.to_pylist(), rows.tolist(), strict=True):
        found[row] += len(library.encode(piece or ""))
    assert len(pieces) > len(texts) + 20
    assert found == Counter({i: len(library.encode(text or "")) for i, text in enumerate(texts)})


def brute_alignment(texts):
    """Bytes of every token laid side by side, one text at a time."""
    a_json, b_model = content("byte_bpe_50k.json").decode(), content("piece_bpe_32k.model")
    a, b = Tokenizer.from_str(a_json), sentencepiece.SentencePieceProcessor(model_proto=b_model)
    a.encode_special_tokens = True
    letters = alignment._byte_level()
    a_bytes = {i: bytes(letters[c] for c in token) for token, i in a.get_vocab().items() if set(token) <= letters.keys()}
    tables = (a_bytes, alignment.Pair(a_json, b_model).b_bytes)
    rows, holders = {}, Counter()
    for i, text in enumerate(texts):
        own = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        whole = [b"".join(table[k] for k in ids) for ids, table in zip(own, tables, strict=True)]
        if text and whole != [(" " + text).encode()] * 2:
            own = ([], [])
        spans = []
        for ids, table in zip(own, tables, strict=True):
            at, found = 0, []
            for k in ids:
                found.append((at, at + len(table[k]), k))
                at += len(table[k])
            spans.append(found)
        ends = sorted({x[1] for x in spans[0]} & {x[1] for x in spans[1]})
        groups = ["|".join(",".join(str(k) for low, high, k in side if start <= low and high <= end) for side in spans) for start, end in zip([0, *ends], ends, strict=False)]
        links = [(x[2], y[2]) for x in spans[0] for y in spans[1] if x[0] < y[1] and y[0] < x[1]]
        rows[i] = (len(own[0]), len(own[1]), len(groups), len(links), ";".join(groups), links)
        holders.update(set(links))
    best = {}
    for (k, _), n in holders.items():
        best[k] = max(best.get(k, 0), n)
    return {i: (*r[:5], sum(holders[x] == best[x[0]] for x in r[5]), sum(holders[x] for x in r[5])) for i, r in rows.items()}


def test_alignment_equals_brute_force(docs, texts):
    aligned = align_tokenizers(docs, content("byte_bpe_50k.json").decode(), content("piece_bpe_32k.model"))
    rated = with_pair_counts(aligned.withColumn("count", F.lit("own")))
    found = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum) for r in rated.collect()}
    expected = brute_alignment(texts)
    assert found == expected
    assert expected[texts.index("one ▁ mark")] == (0, 0, 0, 0, "", 0, 0)
    assert with_pair_counts(align_tokenizers(docs.limit(0), content("byte_bpe_50k.json").decode(), content("piece_bpe_32k.model"))).count() == 0


def test_alignment_of_cut_texts(texts, monkeypatch):
    import pyarrow as pa

    pair = alignment.Pair(content("byte_bpe_50k.json").decode(), content("piece_bpe_32k.model"))
    whole = alignment._align(pa.array(texts), pair)
    monkeypatch.setattr(alignment, "AT_ONCE", 200)
    cut = alignment._align(pa.array(texts), pair)
    assert whole[1] == cut[1]
    assert all((x == y).all() for x, y in zip((whole[0], *whole[2:]), (cut[0], *cut[2:]), strict=True))
