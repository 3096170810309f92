"""Licence notices in documents made up for the test."""

import random

from tablelearn.llm.licences import find_licences


def test_notices_that_name_no_licence(spark):
    rng, words = random.Random(3), "the house and river with green light over there all free program any use right you".split()
    plain = ["\n".join(" ".join(rng.choice(words) for _ in range(rng.randint(1, 30))) for _ in range(5)) for _ in range(200)]
    notices = ["All rights reserved.", "Distributed under GPLv3", "you can redistribute it and/or modify it", "Released under the MIT License.",
               "to deal in the Software without restriction, including without limitation", "She lost her driver's licence."]
    rows = [(i, x) for i, x in enumerate(plain)] + [(1000 + i, f"{plain[i]}\n{x}") for i, x in enumerate(notices)] + [(None, None)]
    found = find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.notice, r.licence) for r in found if r.doc_id >= 1000 and r.line == 5} == set(
        zip(notices, ["unknown", "GPL", "GPL", "MIT", "MIT", "unknown"]))
    assert len(found) == len(notices)


def test_plain_text_is_learned_from_every_document(spark):
    # Made-up lines; those of some keys share words with notices and make up a third of all text.
    docs = spark.range(3000).selectExpr("id AS doc_id", """CASE WHEN pmod(xxhash64('sample', id), 1000000) >= 670000
        THEN concat('see the documentation and other materials for conditions of any kind ', id)
        ELSE concat('green light over the river and the house ', id) END AS text""")
    assert find_licences(docs).count() == 0
