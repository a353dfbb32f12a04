"""Repeated lines against a plain search for earlier places. All texts here are made up for the tests."""

import random
import re
import time

from topwatch.llm.repeated_lines import drop_repeated_lines


def brute_force(docs):
    """Goes through all documents in order and remembers every pair of lines and every long line."""
    seen, out = set(), {}
    for doc_id, text in sorted(docs, key=lambda d: (d[0] is not None, d[0])):
        if text is None or not text.strip(" \t\n\v\f\r"):
            out[doc_id] = text
            continue
        lines = re.split(r"(?<=\n)(?=[^\n])", text)
        bare = [x.rstrip(" \t\n\r") for x in lines]
        runs = [((i, i + 1), (bare[i], bare[i + 1])) for i in range(len(lines) - 1)]
        runs += [((i,), (x,)) for i, x in enumerate(bare) if len(x.lstrip(" \t")) >= 20 or len(lines) == 1]
        gone = set()
        for places, run in sorted(runs):
            gone |= set(places) if run in seen else set()
            seen.add(run)
        if len(gone) < len(lines):
            out[doc_id] = "".join(x for i, x in enumerate(lines) if i not in gone)
    return out


def test_lines_equal_brute_force(spark):
    rng = random.Random(2)
    pool = [f"line {i}" + " and more words" * (i % 3) for i in range(60)] + ["", " ", "}", "a", "a  "]
    docs = [(i, "\n".join(rng.choices(pool, k=rng.randint(1, 14)))) for i in range(150)]
    docs += [(None, "\n".join(pool[:3])), (500, None), (501, ""), (502, " \n"), (503, "x\n\n\ny\n"), (504, "x\n\n\ny\n")]
    rows = [(i, text, "a", "b", "c") for i, text in docs]
    table = spark.createDataFrame(rows, "doc_id long, text string, id string, gone string, lines string").repartition(4)
    found = drop_repeated_lines(table)
    assert found.columns == table.columns
    assert {r.doc_id: r.text for r in found.collect()} == brute_force(docs)


def test_time_follows_the_number_of_lines(spark):
    def seconds(lines):
        text = "\n".join(f"{i % (lines // 2)} is the number of this line" for i in range(lines))
        table = spark.createDataFrame([(1, text), (2, text + "\nend")], "doc_id long, text string")
        began = time.time()
        assert [len(r.text.split("\n")) for r in drop_repeated_lines(table).orderBy("doc_id").collect()] == [lines // 2 + 1, 1]
        return time.time() - began

    seconds(1000)
    assert seconds(100_000) < 12 * max(seconds(10_000), 2)
