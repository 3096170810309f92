"""Evaluation of scored tables.

Metrics take a scored table (label and prediction or score columns), not a
model, so the same code checks any model.  Each metric is one aggregate; the
confusion table has one row per pair of classes, so the reports built from it
are model-sized, never row-sized.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.operators.profile import q


def residuals(scored: DataFrame, *, label: str, prediction: str, keep: list[str]) -> DataFrame:
    """Actual minus predicted, per row, with the key columns kept."""
    return scored.select(*[q(k) for k in keep], q(label), q(prediction),
                         (q(label) - q(prediction)).alias("residual"))


def regression_metrics(scored: DataFrame, *, label: str, prediction: str) -> dict:
    """n, MAE, MSE, RMSE and R² (1 - SSE / sum of squares about the mean), in one pass."""
    err = q(label) - q(prediction)
    row = scored.agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"),
                     F.avg(err * err).alias("mse"), F.sum(err * err).alias("sse"),
                     F.var_pop(q(label)).alias("var")).first()
    n = row["n"]
    out = {"n": n, "mae": row["mae"], "mse": row["mse"],
           "rmse": row["mse"] ** 0.5 if row["mse"] is not None else None, "r2": None}
    if n and row["var"]:
        out["r2"] = 1.0 - row["sse"] / (row["var"] * n)
    return out


def accuracy(scored: DataFrame, *, label: str, prediction: str) -> tuple[int, float | None]:
    """(rows, share of rows whose prediction equals the label)."""
    row = scored.agg(F.count(F.lit(1)).alias("n"),
                     F.avg((q(label) == q(prediction)).cast("double")).alias("acc")).first()
    return row["n"], row["acc"]


def roc_auc(scored: DataFrame, *, label: str, score: str) -> dict:
    """Positives, negatives and exact area under the ROC curve of ``score``.

    Ties count one half.  Rows whose label is neither 0 nor 1 are left out;
    the area is null when a class is empty.  MLlib's evaluator with
    ``numBins=0`` sorts the distinct scores in a distributed way.
    """
    data = scored.select(q(label).cast("double").alias("__y"), q(score).cast("double").alias("__s")) \
                 .filter(F.col("__y").isin(0.0, 1.0) & F.col("__s").isNotNull())
    counts = data.agg(F.count_if(F.col("__y") == 1.0).alias("p"),
                      F.count_if(F.col("__y") == 0.0).alias("n")).first()
    out = {"positives": counts["p"], "negatives": counts["n"], "auc": None}
    if counts["p"] and counts["n"]:
        ev = BinaryClassificationEvaluator(rawPredictionCol="__s", labelCol="__y",
                                           metricName="areaUnderROC", numBins=0)
        out["auc"] = float(ev.evaluate(data))
    return out


def confusion_matrix(scored: DataFrame, *, label: str, prediction: str) -> DataFrame:
    """(actual, predicted, rows) for every pair of classes seen in either column, zeros included."""
    pairs = scored.groupBy(q(label).alias("actual"), q(prediction).alias("predicted")).agg(
        F.count(F.lit(1)).alias("rows"))
    classes = pairs.select(F.explode(F.array("actual", "predicted")).alias("actual")).distinct()
    # The result has a row for every pair of classes, so both sides are as small as its edge.
    grid = classes.crossJoin(classes.toDF("predicted")).withColumn("rows", F.lit(0).cast("bigint"))
    return grid.union(pairs).groupBy("actual", "predicted").agg(F.sum("rows").alias("rows"))


def classification_report(confusion: DataFrame, *, with_accuracy: bool = False) -> DataFrame:
    """Per-class precision, recall, F1 and support, then macro and weighted averages.

    Built from the confusion table by aggregates; 0/0 gives 0.  Classes come
    first, in their order, and are named by their text ("None" for null).
    """
    none = F.lit(0).cast("bigint")
    per = confusion.select(F.inline(F.array(
        F.struct(F.col("actual").alias("c"), F.col("rows").alias("support"), none.alias("flagged"),
                 F.when(F.col("actual").eqNullSafe(F.col("predicted")), F.col("rows")).otherwise(none).alias("hits")),
        F.struct(F.col("predicted").alias("c"), none.alias("support"), F.col("rows").alias("flagged"), none.alias("hits")))))

    def ratio(a: Column, b: Column) -> Column:
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))

    per = per.groupBy("c").agg(*[F.sum(x).alias(x) for x in ("support", "flagged", "hits")])
    per = per.withColumns({"precision": ratio(F.col("hits"), F.col("flagged")), "recall": ratio(F.col("hits"), F.col("support"))})
    per = per.withColumn("f1", ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
    scores = ["precision", "recall", "f1"]
    total = per.agg(F.count("*").alias("classes"), F.coalesce(F.sum("support"), none).alias("n"),
                    ratio(F.sum("hits"), F.sum("support")).alias("accuracy"), *[F.avg(x).alias(f"macro_{x}") for x in scores],
                    *[ratio(F.sum(F.col(x) * F.col("support")), F.sum("support")).alias(f"weighted_{x}") for x in scores])
    lines = [F.struct(F.lit(place).alias("place"), F.lit(f"{kind} avg").alias("label"),
                      *[F.col(f"{kind}_{x}").alias(x) for x in scores], F.col("n").alias("support"))
             for place, kind in ((1, "macro"), (2, "weighted"))]
    overall = F.struct(F.lit(3).alias("place"), F.lit("accuracy").alias("label"), F.lit(None).cast("double").alias("precision"),
                       F.lit(None).cast("double").alias("recall"), F.col("accuracy").alias("f1"), F.col("n").alias("support"))
    averages = total.select("classes", F.inline(F.array(*lines, *([overall] if with_accuracy else [])))).filter(
        (F.col("classes") > 0) | (F.col("label") == "accuracy"))
    classes = per.select(F.lit(0).alias("place"), "c", F.coalesce(F.col("c").cast("string"), F.lit("None")).alias("label"), *scores, "support")
    return classes.unionByName(averages.drop("classes"), allowMissingColumns=True).orderBy(
        "place", F.col("c").asc_nulls_last()).select("label", *scores, "support")


def threshold_curve(scored: DataFrame, *, label: str, score: str, thresholds: list[float]) -> DataFrame:
    """Share flagged, precision and recall of the rule ``score > t`` for each threshold t.

    One aggregate over the scored rows carries two conditional counts per
    threshold, so the cost does not depend on how many thresholds are asked
    for beyond the width of one row.  Rows whose label is not 0/1 or whose
    score is missing are left out; 0/0 gives 0.
    """
    y = q(label).cast("double")
    s = q(score).cast("double")
    data = scored.select(y.alias("__y"), s.alias("__s")).filter(
        F.col("__y").isin(0.0, 1.0) & F.col("__s").isNotNull() & ~F.isnan("__s"))
    aggs = [F.count(F.lit(1)).alias("n"), F.count_if(F.col("__y") == 1.0).alias("pos")]
    for i, t in enumerate(thresholds):
        flagged = F.col("__s") > F.lit(float(t))
        aggs += [F.count_if(flagged).alias(f"f{i}"), F.count_if(flagged & (F.col("__y") == 1.0)).alias(f"t{i}")]
    wide = data.agg(*aggs)

    def ratio(a, b):
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))

    items = [F.struct(F.lit(float(t)).alias("threshold"), F.col("n").alias("rows"),
                      F.col(f"f{i}").alias("flagged"),
                      ratio(F.col(f"f{i}"), F.col("n")).alias("share_flagged"),
                      ratio(F.col(f"t{i}"), F.col(f"f{i}")).alias("precision"),
                      ratio(F.col(f"t{i}"), F.col("pos")).alias("recall"))
             for i, t in enumerate(thresholds)]
    return wide.select(F.inline(F.array(*items)))
