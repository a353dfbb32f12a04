"""Corpus operators on small tables with odd rows. All texts here are made up for the tests."""

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from topwatch.llm import jobs
from topwatch.llm.exact_duplicates import exact_duplicates
from topwatch.llm.language import fit_languages, identify_language
from topwatch.llm.licenses import find_licenses
from topwatch.llm.links import connected_components
from topwatch.llm.mixing import draw_mix, with_rates
from topwatch.llm.near_duplicates import near_duplicates
from topwatch.llm.packing import best_fit, least_bins, pack
from topwatch.llm.quality import keep_good, kth_largest, select_by_quality
from topwatch.llm.repeated_lines import drop_repeated_lines
from topwatch.llm.repeated_passages import repeated_passages
from topwatch.llm.simhash import compare_versions, fingerprint
from topwatch.llm.tokens import token_pieces

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component_id string, kept string"


def prose(seed, n, letters="abcdefghij"):
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n)]


def table(spark, texts):
    rows = [(i, t, "en", "s", len(t or ""), "x", None) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, blanks, repeated rows, a long text and near copies, with clashing extra columns."""
    base = prose(1, 120)
    near = [*base[:60], "changed", *base[61:]]
    texts = [(1, " ".join(base)), (2, " ".join(near)), (3, None), (4, ""), (5, " \n\t"), (6, "one"), (7, "one"), (8, "ONE two")]
    texts += [(9, " ".join(prose(2, 30_000))), (9, " ".join(prose(2, 30_000))), (None, "no id"), (10, "\x01 ünï <|endoftext|>")]
    return table(spark, texts).cache()


def brute_components(texts, size, percent):
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + size]) for k in range(max(len(words) - size + 1, 1))} if words else set()
    root = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                both, union = len(sets[a] & sets[b]), len(sets[a] | sets[b])
                if both and 100 * both >= percent * union and root[a] > root[b]:
                    root[a], changed = root[b], True
    return root


def test_near_duplicates_equal_brute_force(spark):
    rng, texts = random.Random(3), {}
    for i in range(160):
        words = prose(i % 12, 80)
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(80)] = "edit"
        texts[i] = " ".join(words)
    # one text with so many different copies that they are compared in blocks
    texts |= {200 + i: " ".join([*prose(99, 90)[: 90 - i % 7], *prose(1000 + i, i % 7)]) for i in range(130)}
    found = {r.doc_id: r.component_id for r in near_duplicates(table(spark, texts.items())).collect()}
    assert found == brute_components(texts, 3, 85)


def test_components_of_a_long_chain(spark):
    edges = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {tuple(r) for r in connected_components(edges).collect()} == {(i, 0) for i in range(1, 301)}


def test_exact_duplicates(spark, odd):
    rows = {(r.doc_id, r.kept): r for r in exact_duplicates(odd).collect()}
    assert rows[6, True].group_size == 2 and rows[7, False].keep_id == 6
    assert rows[5, True].group_size == 3 and rows[3, False].keep_id == 5  # the most code points stay
    assert rows[8, True].text_sha256 == hashlib.sha256(b"ONEtwo").hexdigest()
    assert (9, True) in rows and (9, False) in rows


def test_packing_is_gapless_and_bounded(spark):
    rng = random.Random(5)
    sizes = [rng.randint(1, 100) for _ in range(3000)]
    rows = spark.createDataFrame([(s, None) for s in sizes], "length int, offset_note string")
    found = pack(rows, 100).toPandas().sort_values(["sequence_id", "offset"])
    assert sorted(found.length) == sorted(sizes)
    assert (found.groupby("sequence_id").length.cumsum() - found.length == found.offset).all()
    assert found.groupby("sequence_id").length.sum().max() <= 100
    assert found.sequence_id.nunique() <= -(-sum(sizes) // 100) * 1.02 + 1


def test_lower_bound_never_exceeds_a_packing():
    import numpy as np

    for seed in range(50):
        sizes = np.array([random.Random(seed * 100 + i).randint(1, 20) for i in range(12)])
        assert least_bins(sizes, 20) <= len(best_fit(sizes, 20)[2])
    assert least_bins(np.array([11, 11, 11]), 20) == 3


def test_pieces_hold_the_tokenizers_ids(spark, odd):
    import numpy as np
    from tokenizers import Tokenizer

    content = jobs.tokenizer_json(os.environ["TOKENIZER_DIR"])
    tokenizer, found = Tokenizer.from_str(content), {}
    for r in token_pieces(odd.dropDuplicates(["doc_id"]), content, 2048).orderBy("piece").collect():
        found.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    for r in odd.dropDuplicates(["doc_id"]).collect():
        assert found[r.doc_id] == [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0]


def test_repeated_lines_go_from_later_documents(spark):
    docs = table(spark, [(1, "a\nb\nc\nd"), (2, "x\nb\nc\nd\ny"), (3, "a\nb\nc\nd"), (4, None), (5, ""), (6, "alone"), (7, "alone")])
    found = {r.doc_id: (r.text, r.n_chars) for r in drop_repeated_lines(docs).collect()}
    assert found == {1: ("a\nb\nc\nd", 7), 2: ("x\ny", 3), 4: (None, 0), 5: ("", 0), 6: ("alone", 5)}


def test_single_repeated_lines_go_if_long(spark):
    line = "a longer line between other neighbours"
    docs = table(spark, [(i, f"own {i}\n{line}\nother {i}\nshort\nthen {i}\npair {i // 2}\nof {i // 2}\nend {i}") for i in range(4)])
    found = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    assert found[0] == docs.where("doc_id = 0").first().text
    assert found[1] == "own 1\nother 1\nshort\nthen 1\nend 1"
    assert found[2] == "own 2\nother 2\nshort\nthen 2\npair 1\nof 1\nend 2"


def test_repeated_passages_around_a_common_one(spark):
    """Pairs share 25 words of their own before, after or around 30 words that all documents hold."""
    common, texts = prose(11, 30), []
    for i in range(120):
        own = prose(2000 + i // 2, 25)
        cut = (25, 0, 12)[i // 2 % 3]
        texts.append((i, " ".join([*prose(3000 + i, 60), *own[:cut], *common, *own[cut:], *prose(4000 + i, 60)])))
    found = {r.doc_id: (r.first_word, r.n_words) for r in repeated_passages(table(spark, texts)).collect()}
    assert found == {i: (60, 55) for i in range(120)}


def test_repeated_passages(spark):
    passage = " ".join(prose(7, 55))
    docs = table(spark, [(i, " ".join([*prose(50 + i, 30 * i), passage, *prose(90 + i, 40)])) for i in (1, 2, 3)] + [(4, " ".join(prose(8, 400))), (5, None), (None, passage)])
    found = {r.doc_id: (r.first_word, r.n_words) for r in repeated_passages(docs).collect()}
    assert found == {1: (30, 55), 2: (60, 55), 3: (90, 55)}


def versions(docs):
    """Each text beside itself in capitals, and beside no other document."""
    return compare_versions(docs.select("*", fingerprint("text").alias("fingerprint"), F.upper("text").alias("edited"), F.lit(None).cast("string").alias("next_fingerprint")))


def test_fingerprints(spark, odd):
    rows = {r.doc_id: r for r in versions(odd.where("doc_id <> 9 OR doc_id IS NULL")).collect()}
    assert rows[6].fingerprint == rows[7].fingerprint and rows[6].near_edited == 1.0 and rows[6].near_next is None
    assert rows[6].edited_sha256 == hashlib.sha256(b"ONE").hexdigest()
    assert rows[3].n_chars == 0 and rows[3].fingerprint == rows[4].fingerprint == "0" * 32 and len(rows) == 10


def test_near_fingerprints_equal_brute_force(spark):
    """Each text has four copies with one to four of its 100 words replaced."""
    texts = []
    for i in range(60):
        words = prose(i, 100)
        texts.append((100 * i, " ".join(words)))
        for n in range(1, 5):
            for k in range(n):
                words[(17 * i + 23 * k) % 100] = f"edit{n}{k}"
            texts.append((100 * i + n, " ".join(words)))
    rows = versions(table(spark, texts)).select("doc_id", "fingerprint", "n_near").collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    near = {i: sum((prints[i] ^ x).bit_count() <= 14 for x in prints.values()) for i in prints if i % 100 == 0}
    assert {r.doc_id: r.n_near for r in rows if r.n_near is not None} == near
    assert sum((prints[i] ^ prints[i + 1]).bit_count() <= 14 for i in near) >= 54
    assert sum(near.values()) >= 180


def test_languages_are_told_apart(spark):
    pairs = [(" ".join(prose(i, 60, "abcde" if i % 2 else "defgh")), "x" if i % 2 else "y") for i in range(80)]
    learned = fit_languages(spark.createDataFrame(pairs[:60], "text string, lang string"))
    rest = spark.createDataFrame([*pairs[60:], (None, "und"), ("12 !", "und")], "text string, lang string")
    found = rest.select("lang", identify_language(rest, learned).alias("f")).select("lang", "f.*").toPandas()
    found.columns = ["truth", "lang", "score", "accepted"]
    assert (found.truth == found.lang).all() and found.score.between(0, 1).all()


def test_licences(spark):
    docs = table(spark, [(1, "some words\nReleased under the MIT License."), (2, None), (3, "the licence of a poet\nplain words"), *((10 + i, " ".join(prose(i, 30))) for i in range(200))])
    found = [(r.doc_id, r.line, r.family) for r in find_licenses(docs).where("confirmed").collect()]
    assert found == [(1, 1, "MIT")]


def test_licences_without_the_word(spark):
    lines = ["Released under the GPL v3.", "This work is under CC BY-SA 4.0.", "CC BY-NC 4.0"]
    docs = table(spark, [*enumerate(lines), *((10 + i, " ".join(prose(i, 30))) for i in range(200))])
    found = {r.doc_id: r.family for r in find_licenses(docs).where("confirmed").collect()}
    assert found == {0: "GPL", 1: "CC", 2: "CC"}


def test_quality_keeps_good_texts(spark):
    texts = [(i, " ".join(w.upper() + "!!" if i % 4 == 0 else w for w in prose(i, 60))) for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 100)], "doc_id long, quality int")
    docs = table(spark, [*texts, (900, None), (901, "")])
    kept = {r.doc_id for r in keep_good(docs, labels).collect()}
    assert kept == {i for i, _ in texts if i % 4}
    assert select_by_quality(docs.limit(0), labels).count() == 0


def test_kth_largest(spark):
    rows = spark.range(1000).select((F.col("id") % 500 / 7.0).alias("x"))
    least = kth_largest(rows, "x", 100)
    assert rows.where(F.col("x") >= least).count() == 100


def test_mix_meets_targets(spark):
    rows = [(i, " ".join(prose(i, 40)), "en", "big" if i % 10 else "small", 1, None, None) for i in range(2000)]
    mixed = with_rates(spark.createDataFrame(rows, SCHEMA), share=0.4, evenness=0.5)
    tokens = {r.source: r.t for r in mixed.groupBy("source").agg(F.sum(F.col("_mix.tokens") * F.col("_mix.rate")).alias("t")).collect()}
    assert tokens["small"] / sum(tokens.values()) == pytest.approx(0.25, abs=0.02)
    assert draw_mix(spark.createDataFrame([], SCHEMA)).count() == 0


def test_mix_keeps_columns_that_clash(spark):
    rows = [(i, " ".join(prose(i, 20)), "en", "s", 1, "m", True) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, rate long, _mix string, own boolean")
    drawn = draw_mix(docs).collect()
    assert 90 < len(drawn) < 210 and {tuple(r) for r in drawn} <= set(rows)


def test_odd_and_empty_tables_do_not_break(spark, odd):
    for operator in (near_duplicates, exact_duplicates, drop_repeated_lines, repeated_passages, versions, with_rates):
        operator(odd).collect()
        assert operator(odd.limit(0)).count() == 0
    assert near_duplicates(odd).count() == 11
