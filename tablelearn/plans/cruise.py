"""Jobs over the ship register (``cruise_ships``): crew regression and operator encoding.

Ships have no unique key, so splits hash ship_name || '|' || cruise_line:
ships with equal keys fall on the same side.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.keys import hash_unit
from tablelearn.operators.features import level_index, with_level_index
from tablelearn.operators.pipeline import FrequencyOneHot, fit_pipeline, replay
from tablelearn.operators.metrics import regression_metrics
from tablelearn.operators.profile import group_count, pearson_corr
from tablelearn.operators.regression import LeastSquares, coefficient_items, fit_ols, linear_prediction, weights
from tablelearn.plans.common import items_frame
from tablelearn.sources.tables import read_table

NUMERIC = ["age", "tonnage", "passengers", "length", "cabins", "passenger_density"]
LABEL = "crew"


def ships(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cruise_ships")


def split_flag(df: DataFrame) -> DataFrame:
    key = F.concat(F.col("ship_name"), F.lit("|"), F.col("cruise_line"))
    return df.withColumn("__test", hash_unit(key) < 0.3)


def cruise_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    return group_count(ships(spark, folder), ["cruise_line"], "ships")


def cruise_line_index(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's frequency rank: 0 for the most ships, ties by code-point order."""
    return level_index(ships(spark, folder), "cruise_line", count_name="ships", index_name="line_index")


def cruise_crew_cabin_corr(spark: SparkSession, folder: str) -> DataFrame:
    return pearson_corr(ships(spark, folder), LABEL, "cabins")


def cruise_crew_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Crew on ship attributes plus the operator's frequency rank, as in the register.

    The rank is learned over all rows (it is a property of the register, not of
    the training part) and used as a number.
    """
    df = ships(spark, folder)
    levels = level_index(df, "cruise_line", index_name="line_index")
    data = split_flag(with_level_index(df, "cruise_line", levels, "line_index"))
    feats = NUMERIC + ["line_index"]
    data = data.cache()
    train, test = data.filter(~F.col("__test")), data.filter(F.col("__test"))
    b0, w = weights(fit_ols(train, LABEL, feats))
    m = regression_metrics(test.withColumn("__pred", linear_prediction(b0, w, feats)),
                           label=LABEL, prediction="__pred")
    corr = pearson_corr(df, LABEL, "cabins").first()["r"]
    items = coefficient_items(b0, w, feats)
    items += [("train_rows", train.count()), ("test_rows", m["n"]), ("test_rmse", m["rmse"]),
              ("test_r2", m["r2"]), ("test_mae", m["mae"]), ("corr_crew_cabins", corr)]
    data.unpersist()
    return items_frame(spark, items)


def encoded_ols_chain() -> list:
    """Stages: operator one-hot (k - 1 slots, frequency order), assembler, least squares."""
    return [FrequencyOneHot(inputCol="cruise_line", outputCol="__line_vec"),
            VectorAssembler(inputCols=[*NUMERIC, "__line_vec"], outputCol="__features", handleInvalid="error"),
            LeastSquares(featuresCol="__features", labelCol=LABEL, predictionCol="prediction")]


def cruise_encoded_ols_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Encoder and model fitted on training ships as one pipeline, replayed unchanged on held-out ships."""
    data = split_flag(ships(spark, folder)).withColumn(LABEL, F.col(LABEL).cast("double"))
    train, test = data.filter(~F.col("__test")), data.filter(F.col("__test"))
    model = fit_pipeline(train, encoded_ols_chain())
    return replay(model, test).select("ship_name", "cruise_line", LABEL, "prediction")


# The same results restated in DuckDB SQL over the raw table, used as checks.

SHIPS_PER_LINE_SQL = """
SELECT cruise_line, count(*) AS ships FROM cruise_ships GROUP BY cruise_line
"""

LINE_FREQUENCY_INDEX_SQL = """
SELECT cruise_line, count(*) AS ships,
       CAST(row_number() OVER (ORDER BY count(*) DESC, cruise_line) - 1 AS INTEGER) AS line_index
FROM cruise_ships WHERE cruise_line IS NOT NULL GROUP BY cruise_line
"""

CREW_CABIN_CORRELATION_SQL = """
WITH p AS (SELECT crew AS y, cabins AS x FROM cruise_ships
           WHERE crew IS NOT NULL AND cabins IS NOT NULL AND NOT isnan(crew) AND NOT isnan(cabins))
SELECT count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0
            THEN greatest(-1.0, least(1.0, covar_pop(x, y) / sqrt(var_pop(x) * var_pop(y)))) END AS r
FROM p
"""
