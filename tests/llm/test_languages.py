"""Language identification with many languages, all made up for the tests."""

import random

from topwatch.llm.language import fit_languages, identify_language


def test_hundreds_of_languages(spark):
    rng = random.Random(5)
    rows = []
    for number in range(300):
        syllables = ["".join(rng.choices("bcdfghklmnprstvz", k=1) + rng.choices("aeiouy", k=rng.randint(1, 2))) for _ in range(12)]
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(60)]
        rows += [(f"l{number:03}", " ".join(rng.choices(words, k=60)), n == 0) for n in range(6)]
    docs = spark.createDataFrame(rows, "lang string, text string, held_out boolean").repartition(4)
    model = fit_languages(docs.where("NOT held_out"))
    assert len(model.languages) == 300
    room = sum(part.nbytes for table in model.tables for kind in (table.runs, table.chance, table.rest) for part in kind)
    assert room < 50_000_000
    found = docs.where("held_out").select("lang", identify_language(docs, model).alias("found")).collect()
    assert sum(r.lang == r.found.lang for r in found) >= 0.98 * len(found)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(None, "some words"), ("a", None)], "lang string, text string")
    model = fit_languages(docs)
    assert model.languages == []
    assert {tuple(r.found) for r in docs.select(identify_language(docs, model).alias("found")).collect()} == {("und", 0.0, False)}
