"""Jobs over client accounts (``churn_accounts``) and new accounts (``prospects``).

The churn model is an unpenalised logistic regression on five account
features.  It is checked on a hash split, refitted on every labelled account,
written to the shared folder and read back for scoring, so batch and stream
scoring use the very same saved model.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.keys import hash_unit
from tablelearn.operators.classify import positive_probability
from tablelearn.operators.clean import drop_nulls
from tablelearn.operators.features import feature_array
from tablelearn.operators.metrics import roc_auc, threshold_curve
from tablelearn.operators.pipeline import fit_pipeline
from tablelearn.operators.profile import describe, distribution_gaps
from tablelearn.session import table_path
from tablelearn.sources.tables import read_table

FEATURES = ["age", "total_purchase", "account_manager", "years", "num_sites"]
LABEL = "churn"
CARRIED = ["company", "names", "onboard_date"]
SCORE_SCHEMA = "company string, names string, onboard_date timestamp_ntz, probability double, prediction int"


def accounts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "churn_accounts")


def prospects(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "prospects")


def labelled_rows(df: DataFrame) -> DataFrame:
    """Accounts with every feature present; exact repeated rows counted once."""
    return drop_nulls(df, FEATURES).distinct()


def split_unit(df: DataFrame, separator: str = "|") -> DataFrame:
    """Repeatable split number of each account, from its contact and company joined by ``separator``."""
    return df.withColumn("__u", hash_unit(F.concat(F.col("names"), F.lit(separator), F.col("company"))))


def churn_stages() -> list:
    """Assembler and unpenalised logistic model; saved together, so the feature order travels with it."""
    return [VectorAssembler(inputCols=FEATURES, outputCol="__features", handleInvalid="error"),
            LogisticRegression(featuresCol="__features", labelCol="__label", family="binomial", regParam=0.0,
                               standardization=False, fitIntercept=True, maxIter=1000, tol=1e-12)]


def fit_churn(rows: DataFrame) -> PipelineModel:
    return fit_pipeline(rows.withColumn("__label", F.col(LABEL).cast("double")), churn_stages())


def score_rows(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Append probability of churn and the 0/1 prediction (probability > 0.5)."""
    scored = model.transform(rows)
    p = positive_probability("probability")
    return scored.withColumn("__p", p).withColumn(
        "__pred", F.when(F.col("__p") > 0.5, F.lit(1)).otherwise(F.lit(0)))


def scoreable_prospects(df: DataFrame) -> DataFrame:
    """Distinct prospects rows with every feature present."""
    return drop_nulls(df, FEATURES).distinct()


def prospect_scores(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return score_rows(model, rows).select(*CARRIED, F.col("__p").alias("probability"),
                                          F.col("__pred").cast("int").alias("prediction"))


def model_path(spark: SparkSession, folder: str) -> str:
    return table_path(spark, "churn_model", folder)


def train_and_save(spark: SparkSession, folder: str) -> tuple[str, float | None]:
    """Hold-out check, refit on all labelled accounts, save; returns (model path, hold-out AUC)."""
    labelled = split_unit(labelled_rows(accounts(spark, folder)), separator="").cache()
    check = fit_churn(labelled.filter(F.col("__u") >= 0.3))
    held = score_rows(check, labelled.filter(F.col("__u") < 0.3))
    auc = roc_auc(held, label=LABEL, score="__p")["auc"]
    final = fit_churn(labelled)
    path = model_path(spark, folder)
    final.write().overwrite().save(f"{path}/model")
    spark.createDataFrame([("holdout_auc", auc)], "item string, value double") \
         .write.mode("overwrite").parquet(f"{path}/report")
    labelled.unpersist()
    return f"{path}/model", auc


def churn_fit_and_score(spark: SparkSession, folder: str) -> DataFrame:
    """Score every distinct complete prospect with the saved, refitted churn model."""
    path, _ = train_and_save(spark, folder)
    model = PipelineModel.load(path)
    return prospect_scores(model, scoreable_prospects(prospects(spark, folder)))


def churn_prospect_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Feature by feature, whether prospects look like the accounts that the churn model learns from.

    A large ``gap`` or ``outside_share`` means that its scores rest on unlike accounts.
    """
    found = distribution_gaps(labelled_rows(accounts(spark, folder)), scoreable_prospects(prospects(spark, folder)), FEATURES)
    return found.select(F.col("column").alias("feature"), F.col("n1").alias("accounts"), F.col("n2").alias("prospects"),
                        F.col("mean1").alias("account_mean"), F.col("mean2").alias("prospect_mean"), "gap", "outside_share")


def churn_training_summary(spark: SparkSession, folder: str) -> DataFrame:
    """count, mean, deviation, min and max of true and predicted churn on the training rows."""
    labelled = split_unit(labelled_rows(accounts(spark, folder)))
    train = labelled.filter(F.col("__u") >= 0.3).cache()
    model = fit_churn(train)
    scored = score_rows(model, train).withColumn("prediction", F.col("__pred"))
    out = describe(scored, [LABEL, "prediction"])
    return out


def churn_threshold_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Share flagged, precision and recall of the churn model on held-out accounts, per threshold.

    The model is the hold-out check of churn_fit_and_score (fitted on accounts
    with u >= 0.3, scored on the rest); thresholds run 0.05, 0.10, ..., 0.95,
    so an account manager can pick the cut that trades missed churners
    against accounts to call.
    """
    labelled = split_unit(labelled_rows(accounts(spark, folder)))
    model = fit_churn(labelled.filter(F.col("__u") >= 0.3))
    held = score_rows(model, labelled.filter(F.col("__u") < 0.3))
    return threshold_curve(held, label=LABEL, score="__p", thresholds=[round(0.05 * i, 2) for i in range(1, 20)])


def churn_describe(spark: SparkSession, folder: str) -> DataFrame:
    return describe(accounts(spark, folder), FEATURES + [LABEL])


def churn_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five features as one array<double> per complete account row (copies kept)."""
    rows = drop_nulls(accounts(spark, folder), FEATURES)
    return rows.select("company", "names", LABEL, feature_array(FEATURES).alias("features"))


# The same results restated in DuckDB SQL over the raw table, used as checks.

ACCOUNT_SUMMARY_SQL = " UNION ALL ".join(
    f"""
  SELECT '{c}' AS "column", count({c}) AS count, avg({c}::DOUBLE) AS mean,
         CASE WHEN count({c}) >= 2 THEN stddev_samp({c}::DOUBLE) END AS stddev,
         min({c})::DOUBLE AS min, max({c})::DOUBLE AS max
  FROM churn_accounts""" for c in ["age", "total_purchase", "account_manager", "years", "num_sites", "churn"])

ACCOUNT_FEATURE_ARRAYS_SQL = """
SELECT company, names, churn,
       [age::DOUBLE, total_purchase::DOUBLE, account_manager::DOUBLE, years::DOUBLE, num_sites::DOUBLE]
         AS features
FROM churn_accounts
WHERE age IS NOT NULL AND total_purchase IS NOT NULL AND account_manager IS NOT NULL
  AND years IS NOT NULL AND num_sites IS NOT NULL
  AND NOT isnan(age) AND NOT isnan(total_purchase) AND NOT isnan(years) AND NOT isnan(num_sites)
"""


def _feature_drift_sql() -> str:
    present = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c}::DOUBLE)" for c in FEATURES)
    parts = [f"""
  SELECT '{c}' AS feature, (SELECT count(*) FROM a) AS accounts, (SELECT count(*) FROM p) AS prospects,
         (SELECT avg({c}) FROM a) AS account_mean, (SELECT avg({c}) FROM p) AS prospect_mean,
         (SELECT max(abs((SELECT avg(({c} <= v)::INT) FROM a) - (SELECT avg(({c} <= v)::INT) FROM p)))
          FROM (SELECT {c} AS v FROM a UNION SELECT {c} FROM p)) AS gap,
         (SELECT avg(({c} < (SELECT min({c}) FROM a) OR {c} > (SELECT max({c}) FROM a))::INT) FROM p) AS outside_share"""
             for c in FEATURES]
    return f"""
WITH a AS (SELECT DISTINCT * FROM churn_accounts WHERE {present}),
     p AS (SELECT DISTINCT * FROM prospects WHERE {present})""" + " UNION ALL ".join(parts)


FEATURE_DRIFT_SQL = _feature_drift_sql()
