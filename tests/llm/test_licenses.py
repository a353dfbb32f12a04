"""Licence families told from their neighbours. Ordinary texts here are made up for the tests."""

import random

from topwatch.llm.licenses import find_licenses

NOTICES = {
    "ISC": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that this notice appears",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software)",
    "Boost": "Distributed under the Boost Software License, Version 1.0. (See accompanying file)",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "EPL": "Made available under the terms of the Eclipse Public License 2.0",
    "MPL": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "LGPL": "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
    "AGPL": "You can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
    "GPL": "You can redistribute it and/or modify it under the terms of the GNU General Public License",
    "Apache": "Licensed under the Apache License, Version 2.0",
}
UNLISTED = ["Released under the Zlib License.", "Licensed under the European Union Public Licence 1.2.", "Distributed under the Artistic License 2.0."]


def test_families_are_told_apart(spark):
    rng = random.Random(3)
    prose = lambda: " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(30))
    rows = [(i, f"{prose()}\n{text}", "x", 1.0) for i, text in enumerate([*NOTICES.values(), *UNLISTED])]
    rows += [(100 + i, prose(), "x", 1.0) for i in range(200)] + [(400, None, None, None), (401, "", None, None), (402, " \n ", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, family string, score double")
    found = find_licenses(docs).collect()
    assert {r.doc_id: r.family for r in found if r.confirmed} == dict(enumerate(NOTICES))
    assert {r.family for r in found if r.doc_id >= len(NOTICES)} <= {"unknown"}
    assert find_licenses(docs.limit(0)).count() == 0
