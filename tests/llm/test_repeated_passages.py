"""Removal of repeated passages, against a plain search for every stretch of 50 words."""

import random

import pytest

from topwatch.llm.repeated_passages import PASSAGE, drop_repeated_passages, repeated_passages

SCHEMA = "doc_id long, text string, copies string, own string"


def prose(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)]


def corpus():
    """Passages in two to forty documents, some overlapping, some twice in one, and a document that is a copy."""
    texts = []
    for i in range(90):
        rare, common, often = prose(1000 + i // 3, 120), prose(7, 70), prose(8, 90)
        parts = [prose(i, 40), rare[i % 3 * 20 : i % 3 * 20 + 75], prose(100 + i, 30)]
        parts += [common] * (i % 4 == 0) + [prose(200 + i, 20)] + [often[i % 30 :]] * (i % 2) + [common] * (i % 20 == 0)
        texts.append((i, " ".join(w for part in parts for w in part)))
    return [*texts, (90, texts[5][1]), (91, None), (92, ""), (93, "a few words"), (None, texts[5][1])]


def stretches(text):
    words = (text or "").split()
    return [tuple(words[i : i + PASSAGE]) for i in range(len(words) - PASSAGE + 1)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "mine", None) for i, t in corpus()], SCHEMA).repartition(5).cache()


def test_copies_are_all_but_the_first_places(docs):
    first, repeated, copied = {}, {}, {}
    texts = [(i, t) for i, t in corpus() if i is not None]
    for i, text in texts:
        for at, stretch in enumerate(stretches(text)):
            if stretch in first:
                covered = range(at, at + PASSAGE)
                copied.setdefault(i, set()).update(covered)
                repeated.setdefault(i, set()).update(covered)
                other, place = first[stretch]
                repeated.setdefault(other, set()).update(range(place, place + PASSAGE))
            first.setdefault(stretch, (i, at))
    all_places, copies = {}, {}
    for r in repeated_passages(docs).collect():
        all_places.setdefault(r.doc_id, set()).update(range(r.first_word, r.first_word + r.n_words))
        for c in r.copies:
            copies.setdefault(r.doc_id, set()).update(range(c.first_word, c.first_word + c.n_words))
    assert all_places == repeated and copies == copied


def test_one_place_of_each_passage_stays(docs):
    rows = drop_repeated_passages(docs).collect()
    assert len(rows) == len(corpus()) and {(r.copies, r.own) for r in rows} == {("mine", None)}
    left = {r.doc_id: r.text for r in rows}
    before = dict(corpus())
    assert left[90] == "" and left[None] == before[None] and [left[i] for i in (91, 92, 93)] == [None, "", "a few words"]
    kept = [s for i, t in left.items() if i is not None for s in stretches(t)]
    assert len(kept) == len(set(kept))
    words = {w for i, t in before.items() if i is not None for w in (t or "").split()}
    assert {w for i, t in left.items() if i is not None for w in (t or "").split()} == words


def test_a_table_without_rows(docs):
    assert drop_repeated_passages(docs.limit(0)).collect() == []
