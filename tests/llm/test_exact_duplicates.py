"""Exact duplicates within and across batches, on made-up texts."""

import hashlib
import string
from collections import defaultdict

from pyspark.sql import functions as F

from tablelearn.llm.exact_duplicates import exact_duplicates, open_index

SCHEMA = "doc_id long, text string"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def in_plain_python(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[(text or "").translate(LOWER)].append(i)
    return sorted((i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
                  for text, ids in groups.items() for i in ids)


def found(df):
    assert df.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    return sorted(tuple(x) for x in df.collect())


def test_one_batch(spark, tmp_path):
    texts = [None, "", "One text", "one TEXT", "one text ", "ÉTÉ", "été", "É" * 300_000, "x\x00y", "x\x00Y", "İ", "i̇"]
    # Two texts hold most rows.
    rows = list(enumerate(texts * 3 + ["Hot"] * 3000 + ["warm"] * 40 + [f"text {i}" for i in range(2000)]))
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({"digest": F.lit(1), "row": F.lit(2), "batch": F.lit("x")})
    index = open_index(spark, str(tmp_path / "index"), 3)
    assert found(exact_duplicates(docs, index, "a")) == in_plain_python(rows)
    assert spark.table(index).count() == len({(t or "").translate(LOWER) for _, t in rows})


def test_later_batches_bring_only_new_texts(spark, tmp_path):
    path = str(tmp_path / "index")
    index = open_index(spark, path, 3)
    one = spark.createDataFrame([(1, "a"), (2, "A"), (3, "b")], SCHEMA)
    two = spark.createDataFrame([(9, "a"), (8, "c"), (7, "c"), (2, "b")], SCHEMA)
    first = found(exact_duplicates(one, index, "monday"))
    second = found(exact_duplicates(two, index, "tuesday"))
    assert [x[:4] for x in first] == [(1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True)]
    assert [x[:4] for x in second] == [(2, 3, 1, False), (7, 8, 2, False), (8, 8, 2, True), (9, 2, 1, False)]
    # A later session finds the index by its path, with the buckets it was made with.
    spark.sql(f"DROP TABLE {index}")
    assert open_index(spark, path, 5) == index
    assert found(exact_duplicates(two, index, "tuesday")) == second and found(exact_duplicates(one, index, "monday")) == first
    assert spark.table(index).count() == 3


def test_repeated_rows_and_missing_ids(spark, tmp_path):
    index = open_index(spark, str(tmp_path / "index"), 2)
    rows = [(5, "a"), (5, "a"), (None, "a"), (None, "b"), (None, "b")]
    marked = exact_duplicates(spark.createDataFrame(rows, SCHEMA), index, "x").collect()
    assert len(marked) == 5 and sorted(x.doc_id or 0 for x in marked if x.kept) == [0, 5]
    assert found(exact_duplicates(spark.createDataFrame([], SCHEMA), index, "y")) == []


def test_the_index_is_not_shuffled(spark, tmp_path):
    index = open_index(spark, str(tmp_path / "index"), 8)
    spark.range(100).select(F.unhex(F.sha2(F.col("id").cast("string"), 256)), "id", F.lit("x")).write.insertInto(index)
    new = spark.range(9).select(F.unhex(F.sha2(F.col("id").cast("string"), 256)).alias("digest"))
    plan = new.join(spark.table(index).hint("merge"), "digest", "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan and plan.count("Exchange hashpartitioning") == 1
