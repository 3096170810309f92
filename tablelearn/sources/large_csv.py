"""One large CSV file whose quoted fields hold newlines, read by many tasks.

Spark's own reader takes such a file as a whole into one task.  Here the file is
read line by line in byte ranges.  Whether a line starts inside a quoted field
follows from the number of quotes before it, so each range only needs the count
of those before it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# A comma and the field after it, quoted or not.
_FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``file``, ``first_line``, ``last_line`` and ``record`` (the text, without its line end) of every record.

    Lines count from 1, also those inside quoted fields.  A quote that is never
    closed takes the rest of its file into one record.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("range"),
        F.monotonically_increasing_id().alias("place"), "value", quotes.alias("quotes"))
    # A line with an odd number of quotes opens or closes a field that goes on over lines.
    turn = F.when(F.col("quotes") % 2 == 1, F.col("place"))
    earlier = Window.partitionBy("file").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (lines.groupBy("file", "range").agg(F.count("*").alias("n"), F.sum("quotes").alias("quotes"),
                                                 (F.max(turn) - F.min("place") + 1).alias("turn"))
              .withColumn("lines_before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
              .select("file", "range", "lines_before", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)).alias("quotes_before"),
                      F.max(F.col("lines_before") + F.col("turn")).over(earlier).alias("open_since")))
    own = Window.partitionBy("file", "range").orderBy("place")
    before = F.col("quotes_before") + F.sum("quotes").over(own) - F.col("quotes")
    # One row per byte range of at least a few megabytes.
    numbered = (lines.join(F.broadcast(ranges), ["file", "range"])
                .withColumns({"line": F.col("lines_before") + F.row_number().over(own), "inside": before % 2 == 1})
                .withColumn("first_line", F.coalesce(F.max(F.when(~F.col("inside"), F.col("line"))).over(own), "open_since")))
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line", "value"))), lambda x: x["value"]), "\n")
    return numbered.groupBy("file", "first_line").agg(F.max("line").alias("last_line"), text.alias("record")).select(
        "file", "first_line", "last_line", F.regexp_replace("record", "\r\\z", "").alias("record"))


def fields_of(record: Column) -> Column:
    """The record's fields as texts, unquoted; empty ones are null."""
    found = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), 1)
    plain = lambda x: F.when(x.startswith('"') & (F.length(x) > 1), F.replace(
        F.substring(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))).otherwise(x)
    return F.transform(found, lambda x: F.nullif(plain(x), F.lit("")))


def read_large_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All records of headed CSV under a declared schema, with the sound ones told from the broken ones.

    Returns the columns of ``schema`` and ``__broken``: null for a sound record,
    else a struct of ``first_line``, ``last_line`` and ``fields``, beside columns
    that are all null.  A record is broken if its number of fields is wrong or a
    field does not have its type.  Empty lines are left out.
    """
    rows = (csv_records(spark, path).filter("first_line > 1 and record != ''")
            .select("first_line", "last_line", fields_of(F.col("record")).alias("fields")))
    typed = [F.get("fields", F.lit(i)).try_cast(field.dataType) for i, field in enumerate(schema)]
    fits = reduce(Column.__and__, (x.isNotNull() | F.get("fields", F.lit(i)).isNull() for i, x in enumerate(typed)))
    sound = (F.size("fields") == len(schema)) & fits
    return rows.select(*[F.when(sound, x).alias(field.name) for x, field in zip(typed, schema)],
                       F.when(~sound, F.struct("first_line", "last_line", "fields")).alias("__broken"))
