"""Licence notices in documents, in DataFrame operations only.

A multinomial logistic regression over word n-grams tells licence families from ordinary
paragraphs. It is trained on notices below, each with many random gaps, and on paragraphs of the corpus.
A prediction counts if it is surer than nearly all predictions for unseen ordinary paragraphs, and is
confirmed if the paragraph also holds much of one of the family's notices, above all of what no other
family's notices say.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topwatch.llm.links import saved

# Usual short notices of each family, as projects print them.
NOTICES = {
    "AGPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License.",
        "Licensed under the GNU Affero General Public License, version 3.",
        "Released under the GNU AGPL v3.",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "This software is distributed under the terms of the Apache License 2.0.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "This software is released under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license.",
    ),
    "Boost": (
        "Distributed under the Boost Software License, Version 1.0.",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation",
    ),
    "CC": (
        "Licensed under CC BY 4.0.",
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "EPL": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0.",
        "Licensed under the Eclipse Public License 2.0.",
        "Released under the EPL 2.0.",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
        "Released under the GNU GPL v3.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "Released under the ISC License.",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License.",
        "Licensed under the GNU Lesser General Public License, version 3.",
        "Released under the GNU LGPL v3.",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "Distributed under the MIT license.",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
        "Released under the Unlicense.",
    ),
}
#: Words that tell little, since ordinary paragraphs are full of them.
COMMON = frozenset("a and any are be by for from in is it may not of or that the this to under use with you".split())
ORDINARY = "unknown"
#: Ordinary paragraphs to learn from, about; as many again set the least score.
PARAGRAPHS = 4000
VARIANTS = 30
#: Share of a notice's n-grams, and of those that only its family has, that a confirmed paragraph holds.
CONFIRMED = 0.5

_WORDS = r"filter(split(lower(paragraph), '[^\\p{L}\\p{N}]+'), w -> w <> '')"
_GRAMS = "array_distinct(concat(words, transform(sequence(1, greatest(size(words) - 1, 1)), i -> array_join(slice(words, i, 2), ' '))))"


def _with_grams(df: DataFrame) -> DataFrame:
    return df.withColumn("words", F.expr(_WORDS)).where("size(words) > 0").withColumn("grams", F.expr(_GRAMS))


def paragraphs(docs: DataFrame) -> DataFrame:
    """`doc_id`, `line` (from 0), `paragraph` for each line with text."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "paragraph"))
    return lines.where("paragraph RLIKE '[^ \\\\t-\\\\r]'")


def notices(spark: SparkSession) -> DataFrame:
    """`family`, `words`, `grams` and `own` of each notice; `own` are the n-grams that no other family's notices have."""
    rows = [(family, text) for family, texts in NOTICES.items() for text in texts]
    known = _with_grams(spark.createDataFrame(rows, "family string, paragraph string"))
    shared = known.select("family", F.explode("grams").alias("gram")).groupBy("gram").agg(F.count_distinct("family").alias("n"))
    shared = shared.where("n > 1").agg(F.collect_list("gram").alias("shared"))
    return known.join(F.broadcast(shared)).withColumn("own", F.array_except("grams", "shared")).drop("shared")


def features(spark: SparkSession) -> list[str]:
    """The n-grams that the classifier weighs: those of the notices that hold more than common words."""
    grams = notices(spark).select(F.explode("grams").alias("gram")).distinct().collect()
    return sorted(g.gram for g in grams if not COMMON.issuperset(g.gram.split(" ")))


def fit_licenses(docs: DataFrame, vocabulary: list[str]) -> tuple[LogisticRegressionModel, list[str], float]:
    """The classifier, its labels (the ordinary one first), and the least probability that counts as a licence.

    It learns from a few thousand rows at any corpus size, so one task holds them all.
    """
    spark = docs.sparkSession
    total = docs.count()
    drawn = F.pmod(F.xxhash64("doc_id", "text", F.lit(2)), F.lit(1_000_000)) * total < 2 * PARAGRAPHS * 1_000_000
    lines = docs.where("text IS NOT NULL").where(drawn).select("doc_id", F.element_at(F.shuffle(F.split("text", "\n"), F.lit(1)), 1).alias("paragraph"))
    plain = _with_grams(lines).where(~F.exists("words", lambda w: w.startswith("licen")))
    held = F.size(F.array_intersect("notice", "grams")) >= CONFIRMED * F.size("notice")
    plain = plain.join(F.broadcast(notices(spark).select(F.col("grams").alias("notice"))), held, "left_anti")
    plain = plain.select(F.lit(ORDINARY).alias("family"), "grams", (F.pmod(F.xxhash64("paragraph"), F.lit(2)) == 0).alias("fit"))
    gaps = notices(spark).select("family", "words", F.explode(F.sequence(F.lit(0), F.lit(VARIANTS))).alias("n"))
    thinned = F.filter("words", lambda w, i: (F.pmod(F.xxhash64(w, i, F.col("n")), F.lit(8)) > 0) | (F.col("n") == 0))
    varied = gaps.select("family", thinned.alias("words")).where("size(words) > 1").select("family", F.expr(_GRAMS).alias("grams"), F.lit(True).alias("fit"))
    labels = [ORDINARY, *NOTICES]
    rows = _vectors(saved(varied.union(plain)).coalesce(1), vocabulary).withColumn("label", (F.array_position(F.lit(labels), F.col("family")) - 1).cast("double"))
    model = LogisticRegression(maxIter=40, regParam=1e-4, elasticNetParam=0.5, family="multinomial").fit(rows.where("fit"))
    chance = F.array_max(F.slice(vector_to_array("probability"), 2, len(labels)))
    seen = model.transform(rows.where(~F.col("fit"))).select(F.percentile(chance, F.lit(0.999))).first()[0]
    return model, labels, max(0.5, seen or 0.0)


def _vectors(df: DataFrame, vocabulary: list[str]) -> DataFrame:
    return CountVectorizerModel.from_vocabulary(vocabulary, inputCol="grams", outputCol="features").setBinary(True).transform(df)


def find_licenses(docs: DataFrame) -> DataFrame:
    """`doc_id`, `line`, `paragraph`, `family`, `score`, `overlap`, `confirmed` for each paragraph that may be a notice.

    These are the paragraphs that are more likely a notice than not. `family` is `unknown` where the classifier is not
    sure which, or where a paragraph has nothing that only this family's notices say, as with licences
    that are not listed. Null and empty texts have none; repeated rows each give theirs.
    """
    spark = docs.sparkSession
    vocabulary = features(spark)
    model, labels, least = fit_licenses(docs, vocabulary)
    # All paragraphs without a weighed word have the same, empty vector: they are ordinary.
    weighed = sorted({word for gram in vocabulary for word in gram.split(" ")} - COMMON)
    some = paragraphs(docs).where(F.exists(F.split(F.lower("paragraph"), r"[^\p{L}\p{N}]+"), lambda w: w.isin(weighed)))
    scored = model.transform(_vectors(_with_grams(some), vocabulary))
    # Filters aren't moved below a generator, so the model is applied once to each row.
    chances = F.explode(F.array(vector_to_array("probability"))).alias("chances")
    scored = scored.select("doc_id", "line", "paragraph", "grams", chances).where(F.col("chances")[0] < 0.5)
    best = F.array_max(F.transform(F.slice("chances", 2, len(labels)), lambda c, i: F.struct(c.alias("score"), (i + 2).alias("place"))))
    likely = scored.withColumn("best", best).withColumn("likely", F.element_at(F.lit(labels), F.col("best.place")))
    likely = likely.select("doc_id", "line", "paragraph", "grams", "best.score", "likely")
    known = notices(spark).groupBy(F.col("family").alias("likely")).agg(F.collect_list(F.struct("grams", "own")).alias("notices"))
    part = lambda some: F.size(F.array_intersect(some, F.col("grams"))) / F.size(some)
    told = F.array_max(F.transform("notices", lambda n: F.when(part(n["own"]) >= CONFIRMED, part(n["grams"])).otherwise(0.0)))
    out = likely.join(F.broadcast(known), "likely").withColumn("overlap", told)
    family = F.when((F.col("score") >= least) & (F.col("overlap") > 0), F.col("likely")).otherwise(ORDINARY)
    confirmed = (family != ORDINARY) & (F.col("overlap") >= CONFIRMED)
    return out.select("doc_id", "line", "paragraph", family.alias("family"), "score", "overlap", confirmed.alias("confirmed"))
