"""Repeated runs against one period after another. All texts here are made up for the tests."""

import random

import pyarrow as pa
import pytest

from topwatch.llm import periodic_runs
from topwatch.llm.jobs import repeated_run_digests
from topwatch.llm.periodic_runs import collapse_runs
from topwatch.llm.text import words


def brute_runs(parts):
    """(start, length, period) of every run, in order."""
    found = {}
    for q in range(1, len(parts) // 2 + 1):
        i = 0
        while i + q < len(parts):
            j = i
            while j + q < len(parts) and parts[j] == parts[j + q]:
                j += 1
            if j - i + q >= max(12, 2 * q):
                found.setdefault((i, j - i + q), q)
            i = max(j, i + 1)
    return sorted((start, length, q) for (start, length), q in found.items())


def repetitive(rng):
    parts = []
    for _ in range(rng.randint(0, 6)):
        parts += rng.choices("abcdefgh"[: rng.randint(1, 8)], k=rng.randint(1, 40)) * rng.randint(1, 4)
    return parts


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    made = [" \n".join(repetitive(rng)) for _ in range(120)]
    return [*made, None, "", "\t ", "A a " * 9, "one " * 5000, "one " * 5000, " ".join(map(str, range(3000))) + " 5 6" * 20]


@pytest.mark.parametrize("tile", [(1024, 8), (16, 2)])
def test_runs_equal_brute_force(spark, texts, tile, monkeypatch):
    """Also with tiles so small that most runs reach over several."""
    for name, size in zip(("LEAST_TILE", "TILE"), tile, strict=True):
        monkeypatch.setattr(periodic_runs, name, size)
    split = words(pa.array(texts), lower=False)
    pieces = periodic_runs._fragments(split.hash, split.rows)
    if tile[0] == 16:
        assert max(map(len, pieces)) > 20
    for text, own in zip(texts, pieces, strict=True):
        for start, length, q in brute_runs((text or "").split())[:50]:
            covered = {i for p, first, end in own if p == q for i in range(first, end)}
            assert covered >= set(range(start, start + length - q))


def test_texts_are_collapsed(spark, texts):
    docs = spark.createDataFrame([(i, text, str(i), 7) for i, text in enumerate(texts)], "doc_id long, text string, pieces string, row int")
    found = {r.doc_id: r for r in collapse_runs(docs.repartition(3), keep=("pieces", "row")).collect()}
    for i, text in enumerate(texts):
        parts = (text or "").split()
        runs = brute_runs(parts)
        gone = {k for start, length, q in runs for k in range(start + q, start + length)}
        assert [tuple(r) for r in found[i].runs or []] == runs
        assert found[i].collapsed == (" ".join(w for k, w in enumerate(parts) if k not in gone) if runs else None)
    assert repeated_run_digests(docs).count() == len(texts)
    assert collapse_runs(docs.limit(0)).count() == 0
