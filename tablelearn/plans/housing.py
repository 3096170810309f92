"""Jobs over listed homes (``housing_listings``): price regression and profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tablelearn.functions.keys import hash_unit
from tablelearn.functions.cleaning import nan_to_null
from tablelearn.operators.clean import drop_nulls
from tablelearn.operators.distributions import histogram
from tablelearn.operators.metrics import regression_metrics, residuals
from tablelearn.operators.profile import corr_matrix, describe_quartiles
from tablelearn.operators.regression import coefficient_items, fit_ols, linear_prediction, weights
from tablelearn.plans.common import items_frame
from tablelearn.session import scratch_path, table_path
from tablelearn.sources.large_csv import read_large_csv
from tablelearn.sources.tables import read_table

AREA = ["area_income", "area_house_age", "area_rooms", "area_bedrooms", "area_population"]
LABEL = "price"


LISTING_COLUMNS = StructType([StructField("listing_id", LongType()), *(StructField(c, DoubleType()) for c in [*AREA, LABEL]),
                              StructField("address", StringType())])


def listings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "housing_listings")


def price_model(df: DataFrame):
    """Complete listings split by listing_id hash; least squares on the training part."""
    data = drop_nulls(df.select("listing_id", *AREA, LABEL), AREA + [LABEL])
    data = data.withColumn("__test", hash_unit(F.col("listing_id")) < 0.3)
    train, test = data.filter(~F.col("__test")), data.filter(F.col("__test"))
    b0, w = weights(fit_ols(train, LABEL, AREA))
    return train, test, b0, w


def housing_price_regression(spark: SparkSession, folder: str) -> DataFrame:
    train, test, b0, w = price_model(listings(spark, folder))
    m = regression_metrics(test.withColumn("__pred", linear_prediction(b0, w, AREA)),
                           label=LABEL, prediction="__pred")
    items = coefficient_items(b0, w, AREA)
    items += [("train_rows", train.count()), ("test_rows", m["n"]), ("test_mae", m["mae"]),
              ("test_mse", m["mse"]), ("test_rmse", m["rmse"]), ("test_r2", m["r2"])]
    return items_frame(spark, items)


def housing_test_residuals(spark: SparkSession, folder: str) -> DataFrame:
    _, test, b0, w = price_model(listings(spark, folder))
    scored = test.withColumn("prediction", linear_prediction(b0, w, AREA))
    return residuals(scored, label=LABEL, prediction="prediction", keep=["listing_id"])


def housing_corr_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return corr_matrix(listings(spark, folder), AREA + [LABEL])


def housing_describe_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    return describe_quartiles(listings(spark, folder), AREA + [LABEL])


def housing_price_by_bedrooms(spark: SparkSession, folder: str) -> DataFrame:
    """Price histogram of the homes with each number of bedrooms, over shared bins whose number follows from all prices."""
    bedrooms = F.floor(nan_to_null("area_bedrooms")).cast("int")
    return histogram(listings(spark, folder), LABEL, by=bedrooms).withColumnRenamed("by", "bedrooms")


def load_listings_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Land one large CSV export of listings; returns the landed table and the broken records.

    Broken records stay out of the table.  Each comes with its lines in the
    file (the header is line 1), its listing_id and its last field, the address.
    """
    staged = scratch_path(spark, "listings_csv")
    read_large_csv(spark, path, LISTING_COLUMNS).write.parquet(staged)
    rows = spark.read.parquet(staged)
    landed = table_path(spark, "housing_listings", path)
    rows.filter("__broken is null").drop("__broken").write.mode("overwrite").parquet(landed)
    broken = rows.filter("__broken is not null").select("__broken.*").select(
        "first_line", "last_line", F.col("fields")[0].try_cast("bigint").alias("listing_id"),
        F.element_at("fields", -1).alias("address"))
    return spark.read.parquet(landed), broken


# The same results restated in DuckDB SQL over the raw table, used as checks.

_AREA_COLUMNS = ["area_income", "area_house_age", "area_rooms", "area_bedrooms", "area_population", "price"]


def _pairwise_correlation_sql() -> str:
    parts = []
    for x in _AREA_COLUMNS:
        for y in _AREA_COLUMNS:
            parts.append(f"""
  SELECT '{x}' AS x, '{y}' AS y, count(*) AS n,
         CASE WHEN count(*) >= 2 AND var_pop({x}) > 0 AND var_pop({y}) > 0
              THEN {'1.0' if x == y else f'greatest(-1.0, least(1.0, covar_pop({x}, {y}) / sqrt(var_pop({x}) * var_pop({y}))))'}
         END AS r
  FROM housing_listings WHERE {x} IS NOT NULL AND {y} IS NOT NULL""")
    return " UNION ALL ".join(parts)


PAIRWISE_CORRELATION_SQL = _pairwise_correlation_sql()

COLUMN_QUARTILES_SQL = " UNION ALL ".join(
    f"""
  SELECT '{c}' AS "column", count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std,
         min({c}) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50,
         quantile_cont({c}, 0.75) AS q75, max({c}) AS max
  FROM housing_listings""" for c in _AREA_COLUMNS)

PRICE_BINS_BY_BEDROOMS_SQL = """
WITH r AS (SELECT price, CASE WHEN NOT isnan(area_bedrooms) THEN floor(area_bedrooms)::INT END AS bedrooms
           FROM housing_listings WHERE NOT isnan(price)),
s AS (SELECT count(*) AS n, min(price) AS lo, max(price) AS hi, quantile_cont(price, 0.75) - quantile_cont(price, 0.25) AS iqr FROM r),
b AS (SELECT *, least(50, CASE WHEN iqr = 0 THEN floor(sqrt(n)) ELSE ceil((hi - lo) / (2 * iqr / n ^ (1.0 / 3))) END)::INT AS bins FROM s),
w AS (SELECT *, (hi - lo) / bins AS width FROM b),
g AS (SELECT bedrooms, count(*) AS members FROM r GROUP BY 1),
c AS (SELECT bedrooms, least(floor((price - lo) / width), bins - 1)::INT AS bin, count(*) AS rows FROM r, w GROUP BY ALL)
SELECT g.bedrooms, i.bin, lo + i.bin * width AS lower, lo + i.bin * width + width AS upper, coalesce(c.rows, 0) AS rows,
       coalesce(c.rows, 0) / (members * width) AS density
FROM w, g, (SELECT unnest(range(50))::INT AS bin) i
LEFT JOIN c ON c.bedrooms IS NOT DISTINCT FROM g.bedrooms AND c.bin = i.bin
WHERE i.bin < bins
"""
