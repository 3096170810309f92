"""Licence notices in documents: a classifier reads every paragraph, and notice templates confirm the family.

Everything is DataFrame and MLlib work on the executors' JVMs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.common import table, written

#: Usual notices of each licence family.
NOTICES = {
    "Apache": ["Licensed under the Apache License, Version 2.0",
               "you may not use this file except in compliance with the License",
               "SPDX-License-Identifier: Apache-2.0"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted",
            "Use of this source code is governed by a BSD-style license", "SPDX-License-Identifier: BSD-3-Clause"],
    "CC": ["Licensed under CC BY 4.0", "Licensed under CC BY-NC 4.0", "Licensed under CC BY-SA 4.0",
           "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "GPL": ["This work is licensed under the GNU General Public License, version 3",
            "under the terms of the GNU General Public License as published by the Free Software Foundation",
            "under the terms of the GNU Lesser General Public License", "Distributed under GPLv3",
            "Licensed under the GPL, version 2 or later", "SPDX-License-Identifier: GPL-3.0-or-later"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License", "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
            "SPDX-License-Identifier: MPL-2.0"],
}
#: Longer notices, which texts often wrap into lines that name no licence.
LONG_NOTICES = {
    "Apache": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
        the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable
        law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
        CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and
        limitations under the License.""",
    "BSD": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions
        and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of
        conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. Neither
        the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from
        this software without specific prior written permission.""",
    "GPL": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License
        as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version. This
        program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
        MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details. You should have
        received a copy of the GNU General Public License along with this program.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
        files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy,
        modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software
        is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be
        included in all copies or substantial portions of the Software.""",
}
#: Notices that name no family.
OTHER_NOTICES = ("All rights reserved.", "All rights reserved by the authors", "Copyright 2024 the authors. All rights reserved.",
                 "No part of this publication may be reproduced without the prior written permission of the publisher",
                 "This software is proprietary and confidential", "Unauthorized copying of this file is strictly prohibited",
                 "Alle Rechte vorbehalten.", "Tous droits réservés.", "Todos los derechos reservados.")
#: Paragraphs with one of these are reported even where the classifier takes them for plain text.
MENTIONS = r"(?i)licen[sc]|redistribution|permission is hereby"
#: Paragraphs with one of these do not serve as examples of plain text; the classifier still judges them.
DOUBTFUL = (MENTIONS + r"|copyright|©|rights reserved|redistribut|warrant|permi(?:t|ssion)|\bl?gpl|merchantab|free software|sublicen|"
            r"disclaimer|proprietary|prohibited|restriction|rechte vorbehalten|droits réservés|derechos reservados")
#: Share of a notice's words that a paragraph must hold to confirm the predicted family, or of its own word pairs that a
#: long notice must hold; the latter counts from so many pairs on.
CONFIRMED, FEWEST_PAIRS = 0.7, 3
#: Words of the pieces of long notices that the classifier learns from.
PIECE_WORDS = (6, 12)
PLAIN, UNKNOWN = "none", "unknown"


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _pairs(words: Column) -> Column:
    return F.zip_with(words, F.slice(words, 2, 1 << 30), lambda a, b: F.concat_ws(" ", a, b))


def _terms(paragraphs: DataFrame) -> DataFrame:
    """Add the words and word pairs of every ``paragraph``."""
    return paragraphs.withColumn("terms", F.flatten(F.transform(
        F.array(_words(F.col("paragraph"))), lambda words: F.concat(words, _pairs(words)))))


def _vectors(terms: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Replace ``terms`` by ``features``: which terms of notices occur, and how many terms there are in all."""
    known = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="terms", outputCol="known").setBinary(True)
    return VectorAssembler(inputCols=["known", "length"], outputCol="features").transform(
        known.transform(terms).withColumn("length", F.log1p(F.size("terms")))).drop("terms", "known", "length")


def _pieces(notice: str) -> list[str]:
    """Overlapping runs of words, as line breaks may leave them."""
    words = notice.split()
    return [" ".join(words[k:k + n]) for n in PIECE_WORDS for k in range(0, len(words) - n // 2, n // 2)]


def _likeness(notices: dict[str, list[str]], long_notices: dict[str, str]) -> dict[str, Column]:
    """How much of each family's closest notice ``paragraph`` holds, or a long notice of it."""
    words = _words(F.col("paragraph"))
    found = {}
    for family in notices:
        same = [F.lit(0.0), F.lit(0.0)]
        for notice in notices[family]:
            known = F.array_distinct(_words(F.lit(notice)))
            same.append(F.size(F.array_intersect(words, known)) / F.size(known))
        if family in long_notices:
            own = F.array_distinct(_pairs(words))
            same.append(F.when(F.size(own) >= FEWEST_PAIRS, F.size(F.array_intersect(
                own, _pairs(_words(F.lit(" ".join(long_notices[family].split())))))) / F.size(own)).otherwise(0.0))
        found[family] = F.greatest(*same)
    return found


def _rows(spark: SparkSession, rows: list[tuple[int, str]]) -> DataFrame:
    return spark.range(1).select(F.inline(F.array(*(
        F.struct(F.lit(float(k)).alias("label"), F.lit(text).alias("paragraph")) for k, text in rows))))


def find_licences(docs: DataFrame, notices: dict[str, list[str]] = NOTICES) -> DataFrame:
    """One row per paragraph (line) that is a licence notice or mentions a licence.

    ``docs`` needs ``doc_id`` and ``text``.  Returns ``doc_id``, ``line`` (from
    0), ``licence`` (a family of ``notices``, or ``unknown``), ``probability``
    of the likeliest kind of notice and ``notice``, the paragraph itself.  The
    classifier reads every paragraph.  It learns plain text from half of all
    paragraphs without a doubtful word, and finds a notice above a probability
    that the other half hardly reaches; the family is reported if one of its
    notices confirms it, and is ``unknown`` otherwise.
    """
    spark = docs.sparkSession
    names = [PLAIN, UNKNOWN, *sorted(notices)]
    long_notices = {k: v for k, v in LONG_NOTICES.items() if k in notices}
    likeness = _likeness(notices, long_notices)
    known = [(names.index(k), x) for k, v in notices.items() for x in v] + [(1, x) for x in OTHER_NOTICES]
    examples = _terms(_rows(spark, [*known, *((k, f"Copyright 2024 the authors. {x}") for k, x in known),
                                    *((names.index(k), x) for k, v in long_notices.items() for x in _pieces(v))]))
    vocabulary = sorted(r[0] for r in examples.select(F.explode("terms")).distinct().collect())
    examples = _vectors(examples, vocabulary)

    paragraphs = docs.filter("text is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "paragraph"))
    # 0 and 1 are the halves of plain text.
    half = F.when(~F.col("paragraph").rlike(DOUBTFUL), F.pmod(F.xxhash64("doc_id", "paragraph"), F.lit(2)))
    read = written(_vectors(_terms(paragraphs.withColumn("half", half)), vocabulary), "paragraphs")
    plain = read.filter("half = 0").select(F.lit(0.0).alias("label"), "features")
    # Plain text and notices weigh the same, however much text there is.
    weight = F.when(F.col("label") > 0, 1.0).otherwise(examples.count() / max(plain.count(), 1))
    train = examples.select("label", "features").union(plain).withColumn("weight", weight)
    model = LogisticRegression(family="multinomial", weightCol="weight", regParam=1e-4, maxIter=50).fit(train)

    def judged(rows: DataFrame) -> DataFrame:
        return model.transform(rows).withColumn("chances", F.slice(vector_to_array("probability"), 2, len(names)))

    best = F.array_max("chances")
    limit = max(judged(read.filter("half = 1")).agg(F.percentile_approx(best, 0.9999, 100_000)).first()[0] or 0.0, 0.5)
    found = judged(read).filter((best >= limit) | F.col("paragraph").rlike(MENTIONS))
    family = F.element_at(F.array(*map(F.lit, names[1:])), F.array_position("chances", best).cast("int"))
    same = reduce(lambda rest, k: F.when(family == k, likeness[k]).otherwise(rest), likeness, F.lit(0.0))
    return found.select("doc_id", "line", F.when((best >= limit) & (same >= CONFIRMED), family).otherwise(UNKNOWN).alias("licence"),
                        best.alias("probability"), F.col("paragraph").alias("notice"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_licences(table(spark, folder, "documents"))
