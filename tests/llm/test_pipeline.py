"""The whole pipeline on a small corpus. All texts here are made up for the tests."""

import random

import corpus_pipeline
from pyspark.sql import functions as F


def test_each_stage_works_on_what_the_one_before_kept(spark, tmp_path):
    rng = random.Random(6)
    line = lambda n: " ".join("".join(rng.choices("abcdefghijklm", k=rng.randint(2, 7))) for _ in range(n))
    texts = {i: "\n".join(line(12) for _ in range(5)) for i in range(120)}
    shared = line(10)
    for i in range(0, 20):
        texts[i] += f"\n{shared}"
    texts |= {200 + i: texts[30 + i].replace("\n", " ") + " end" for i in range(10)}  # near copies with other line breaks
    texts |= {300 + i: " ".join(w.upper() + "!!" for w in line(60).split()) for i in range(40)}
    rows = [(i, text, "en", f"s{i % 2}", len(text), None) for i, text in texts.items()]
    docs = spark.createDataFrame([*rows, (900, None, None, None, None, None)], "doc_id long, text string, lang string, source string, n_chars long, own string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 300), 0) for i in texts if i % 2 == 0]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    kept = docs
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:4]):
        kept = stage(spark, kept, str(tmp_path)).cache()
        assert kept.columns == docs.columns
        ids = {r.doc_id for r in kept.select("doc_id").collect()}
        if number == 0:
            assert ids == {i for i in texts if i < 300}
        if number == 1:
            assert kept.where(F.col("text").contains(shared)).count() == 1
        if number == 2:
            assert ids == set(range(120))
    sequences = corpus_pipeline.run(spark, str(tmp_path))
    assert {i for r in sequences.collect() for i in r.doc_ids} == ids
