"""One CSV file read in many byte ranges gives the rows of a single-task read; the file is made up."""

import csv
import random

from pyspark.sql.types import LongType, StringType, StructField, StructType

from tablelearn.plans.housing import LISTING_COLUMNS, load_listings_csv
from tablelearn.sources.large_csv import csv_records, read_large_csv

SCHEMA = StructType([StructField("id", LongType()), StructField("a", StringType()), StructField("b", StringType())])


def write(path, rows):
    with open(path, "w", newline="") as f:
        csv.writer(f, lineterminator="\n").writerows([["id", "a", "b"], *rows])


def test_ranges_that_cut_quoted_fields(spark, tmp_path):
    rng = random.Random(8)
    piece = lambda: "".join(rng.choice(['x', ',', '"', '\n', '\r', ' ', 'é', '""', '\n\n']) for _ in range(rng.randrange(1, 30))).strip(" ")
    rows = [[i, piece() or None, piece() or None] for i in range(3000)]
    rows[1500][1] = "long\n" * 5000
    path = str(tmp_path / "t.csv")
    write(path, rows)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        assert spark.read.text(path).rdd.getNumPartitions() > 15
        found = read_large_csv(spark, path, SCHEMA).collect()
        records = csv_records(spark, path).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert all(r["__broken"] is None for r in found)
    assert sorted((r.id, r.a, r.b) for r in found) == [tuple(r) for r in rows]
    line = 1
    for r in sorted(records, key=lambda r: r.first_line):
        assert r.first_line == line and r.last_line == line + r.record.count("\n")
        line = r.last_line + 1


def test_broken_records_leave_their_neighbours_alone(spark, tmp_path):
    path = str(tmp_path / "t.csv")
    write(path, [[1, "a\nb", "c"], [2, "only\ntwo"], ["x", "a", "b"], [3, None, 'say "hi"'], [4, "a", "b", "c"]])
    with open(path, "a") as f:
        f.write("\n5,\"\",z")
    found = read_large_csv(spark, path, SCHEMA).collect()
    assert sorted((r.id, r.a, r.b) for r in found if r["__broken"] is None) == [(1, "a\nb", "c"), (3, None, 'say "hi"'), (5, None, "z")]
    assert sorted(tuple(r["__broken"]) for r in found if r["__broken"] is not None) == [
        (4, 5, ["2", "only\ntwo"]), (6, 6, ["x", "a", "b"]), (8, 8, ["4", "a", "b", "c"])]


def test_landed_listings(spark, tmp_path):
    path = str(tmp_path / "t.csv")
    with open(path, "w") as f:
        f.write(",".join(LISTING_COLUMNS.names) + '\n1,1,2,3,,5,6.5,"x\ny"\n2,1,2,3,4,5,"x, z"\n')
    landed, broken = load_listings_csv(spark, path)
    assert [tuple(r) for r in landed.collect()] == [(1, 1.0, 2.0, 3.0, None, 5.0, 6.5, "x\ny")]
    assert [tuple(r) for r in broken.collect()] == [(4, 4, 2, "x, z")]
