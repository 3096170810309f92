"""Jobs over anonymised numeric features (``anon_measurements``).

Ten features on very different scales: they are standardised (centred,
divided by the population deviation over all rows) before any distance is
taken.  The test set is exactly ceil(0.3·n) rows chosen by key hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators.features import pca_components, project, standardize
from tablelearn.operators.kernel import fit_kernel_svm, kernel_gamma
from tablelearn.operators.metrics import classification_report, confusion_matrix
from tablelearn.operators.neighbors import majority_votes, nearest_neighbours
from tablelearn.operators.split import exact_split
from tablelearn.sources.tables import read_table

FEATURES = ["qvr", "lmk", "zet", "hob", "ujy", "rax", "pwn", "dof", "kei", "tsu"]
KEY, LABEL = "row_index", "target_class"


def measurements(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "anon_measurements")


def standardised(df: DataFrame) -> DataFrame:
    return standardize(df, FEATURES, keep=[KEY, LABEL])


def anon_standardize(spark: SparkSession, folder: str) -> DataFrame:
    return standardised(measurements(spark, folder))


def split_scaled(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Scaled rows as (key, label, x) split exactly 70/30 by key hash; both persisted."""
    rows = standardised(df).select(KEY, LABEL, F.array(*FEATURES).alias("x"))
    parts = exact_split(rows, KEY, 0.3).persist()
    return parts.filter(F.col("part") == "train").drop("part"), parts.filter(F.col("part") == "test").drop("part")


def test_neighbours(df: DataFrame, k: int, exact: bool = True):
    train, test = split_scaled(df)
    nb = nearest_neighbours(train, test, key=KEY, label=LABEL, x="x", k=k, exact=exact)
    return train, test, nb


def anon_knn_k_selection(spark: SparkSession, folder: str, max_k: int = 39) -> DataFrame:
    """Held-out error rate of the k-nearest-neighbour vote for every k in 1..max_k, one search."""
    _, test, nb = test_neighbours(measurements(spark, folder), max_k)
    votes = majority_votes(nb, list(range(1, max_k + 1)))
    truth = test.select(F.col(KEY).alias("query_key"), F.col(LABEL).alias("__y"))
    n_test = truth.count()
    joined = votes.join(truth, "query_key")
    return joined.groupBy("k").agg(
        F.avg((F.col("prediction") != F.col("__y")).cast("double")).alias("error_rate")) \
        .withColumn("test_rows", F.lit(n_test).cast("bigint")).orderBy("k")


def knn_predictions(df: DataFrame, k: int) -> DataFrame:
    _, test, nb = test_neighbours(df, k)
    votes = majority_votes(nb, [k])
    truth = test.select(F.col(KEY).alias("query_key"), F.col(LABEL))
    return truth.join(votes, "query_key", "left").select(
        F.col("query_key").alias(KEY), LABEL, "prediction", "votes")


def anon_knn_predict(spark: SparkSession, folder: str) -> DataFrame:
    return knn_predictions(measurements(spark, folder), 23)


def anon_knn_confusion(spark: SparkSession, folder: str) -> DataFrame:
    pred = knn_predictions(measurements(spark, folder), 1)
    return confusion_matrix(pred, label=LABEL, prediction="prediction")


def anon_knn_report(spark: SparkSession, folder: str) -> DataFrame:
    pred = knn_predictions(measurements(spark, folder), 23)
    return classification_report(confusion_matrix(pred, label=LABEL, prediction="prediction"),
                                 with_accuracy=True)


def anon_approx_neighbors(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """About k nearest training rows per test row, searching only the nearest cells."""
    _, _, nb = test_neighbours(measurements(spark, folder), k, exact=False)
    return nb.select(F.col("query_key").alias("test_index"), F.col("train_key").alias("train_index"),
                     "distance", "rank")


def anon_pca_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Scores on the two leading principal components of the standardised features."""
    scaled = standardised(measurements(spark, folder)).cache()
    comps = pca_components(scaled, FEATURES, 2)
    return project(scaled, FEATURES, comps, keep=[KEY], names=["pc1", "pc2"])


def anon_kernel_svm(spark: SparkSession, folder: str) -> DataFrame:
    """RBF soft-margin classifier (Nyström approximation, C = 1) scored on the exact test split."""
    df = measurements(spark, folder)
    gamma = kernel_gamma(df, FEATURES, "scale")
    rows = df.select(KEY, LABEL, F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("x"))
    parts = exact_split(rows, KEY, 0.3).persist()
    train = parts.filter(F.col("part") == "train")
    test = parts.filter(F.col("part") == "test")
    score = fit_kernel_svm(train, key=KEY, x="x", label=LABEL, c=1.0, gamma=gamma)
    return score(test).select(KEY, LABEL, F.col("__pred").alias("prediction"))


# The same result restated in DuckDB SQL over the raw table, used as a check.

STANDARD_SCORES_SQL = (
    "WITH s AS (SELECT " + ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in FEATURES)
    + " FROM anon_measurements) SELECT row_index, target_class, "
    + ", ".join(f"CASE WHEN s_{c} = 0 OR s_{c} IS NULL THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS {c}"
                for c in FEATURES)
    + " FROM anon_measurements, s")

_EXACT_TEST_SPLIT_SQL = f"""
WITH z AS ({STANDARD_SCORES_SQL}),
r AS (SELECT *, row_number() OVER (
        ORDER BY (('0x' || substr(md5('101:' || CAST(row_index AS VARCHAR)), 1, 8))::UBIGINT)::DOUBLE
                 / 4294967296.0, row_index) AS rk,
      count(*) OVER () AS n FROM z)
SELECT *, rk <= ceil(0.3 * n) AS is_test FROM r
"""


def _neighbour_ranks_sql(k: int) -> str:
    dist = " + ".join(f"(q.{c} - t.{c}) * (q.{c} - t.{c})" for c in FEATURES)
    return f"""
WITH p AS ({_EXACT_TEST_SPLIT_SQL}),
d AS (SELECT q.row_index AS q, q.target_class AS y, t.row_index AS tk, t.target_class AS tl,
             sqrt({dist}) AS dist
      FROM p q, p t WHERE q.is_test AND NOT t.is_test),
nb AS (SELECT *, row_number() OVER (PARTITION BY q ORDER BY dist, tk) AS rk FROM d QUALIFY rk <= {k})
"""


def _votes_sql(k_values: str, k_max: int) -> str:
    return _neighbour_ranks_sql(k_max) + f""",
ks AS (SELECT k FROM {k_values}),
cnt AS (SELECT q, y, k, tl, count(*) AS c FROM nb, ks WHERE rk <= k GROUP BY q, y, k, tl),
pred AS (SELECT q, y, k, arg_max(tl, (c, -tl)) AS p, max(c) AS votes FROM cnt GROUP BY q, y, k)
"""


NEIGHBOUR_ERROR_BY_K_SQL = _votes_sql("range(1, 40) t(k)", 39) + """
SELECT CAST(k AS INTEGER) AS k, avg((p != y)::DOUBLE) AS error_rate, count(*) AS test_rows
FROM pred GROUP BY k
"""

NEIGHBOUR_VOTE_23_SQL = _votes_sql("(VALUES (23)) t(k)", 23) + """
SELECT q AS row_index, y AS target_class, CAST(p AS INTEGER) AS prediction, CAST(votes AS INTEGER) AS votes
FROM pred
"""

NEAREST_NEIGHBOUR_CONFUSION_SQL = _votes_sql("(VALUES (1)) t(k)", 1) + """,
cls AS (SELECT y AS c FROM pred UNION SELECT p FROM pred)
SELECT a.c AS actual, b.c AS predicted, count(pred.q) AS rows
FROM cls a CROSS JOIN cls b LEFT JOIN pred ON pred.y = a.c AND pred.p = b.c
GROUP BY a.c, b.c
"""
