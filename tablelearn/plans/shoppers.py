"""Jobs over e-commerce customer snapshots (``shoppers``).

A customer is identified by the trimmed, lower-cased e-mail; one customer may
have several snapshots, later ones spelling the address differently.  The
latest snapshot per customer is chosen with a max over a struct whose leading
fields are the ordering, which aggregates partially on every partition.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.cleaning import nan_to_null, normalise_email
from tablelearn.functions.keys import hash_unit
from tablelearn.operators.clean import latest_per_key
from tablelearn.operators.distributions import (density_curve, hexbin, joint_distribution, pair_grid,
                                                trend_band)
from tablelearn.operators.metrics import regression_metrics
from tablelearn.operators.profile import column_info, describe_quartiles
from tablelearn.operators.regression import (coefficient_items, cross_validated_ols, fit_ols, fold_moments,
                                             linear_prediction, weights)
from tablelearn.plans.common import items_frame
from tablelearn.session import table_path
from tablelearn.sources.tables import read_table

USAGE = ["avg_session_length", "time_on_app", "time_on_website", "length_of_membership"]
LABEL = "yearly_amount_spent"
SHOPPER_COLUMNS = ["email", "address", "avatar", *USAGE, LABEL, "recorded_at"]


def shoppers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shoppers")


def latest_snapshots(df: DataFrame) -> DataFrame:
    """One row per customer: greatest recorded_at, then greatest spend."""
    return latest_per_key(df.select(*SHOPPER_COLUMNS), normalise_email(F.col("email")),
                          [F.col("recorded_at"), F.col(LABEL)], name="customer")


def spend_model(df: DataFrame):
    """Fit spend on usage over the latest snapshot of each customer; split by customer hash."""
    latest = latest_snapshots(df).dropna(subset=USAGE)
    latest = latest.withColumn("__test", hash_unit(F.col("customer")) < 0.3).cache()
    train = latest.filter(~F.col("__test"))
    test = latest.filter(F.col("__test"))
    model = fit_ols(train, LABEL, USAGE)
    b0, w = weights(model)
    return latest, train, test, b0, w


def shopper_spend_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients and held-out error of yearly spend on usage, latest snapshot per customer."""
    latest, train, test, b0, w = spend_model(shoppers(spark, folder))
    scored = test.withColumn("__pred", linear_prediction(b0, w, USAGE))
    m = regression_metrics(scored, label=LABEL, prediction="__pred")
    items = coefficient_items(b0, w, USAGE)
    items += [("train_rows", train.count()), ("test_rows", m["n"]), ("test_mae", m["mae"]),
              ("test_mse", m["mse"]), ("test_rmse", m["rmse"]), ("test_r2", m["r2"])]
    latest.unpersist()
    return items_frame(spark, items)


def shopper_spend_cv(spark: SparkSession, folder: str, folds: int = 5) -> DataFrame:
    """k-fold cross-validated error of the spend regression, folds by customer hash.

    Customers are those of shopper_spend_regression (latest snapshot, usage
    complete); fold = floor(u(customer)·folds).  One aggregate gives every
    fold's least-squares sums; each fold's model is fitted on the other folds'
    sums and scored on its own, so the table is read once for all folds.
    Rows: one per fold ('1'..'k'), then 'mean' and 'std' (sample deviation
    across folds) of the error columns.
    """
    import statistics

    latest = latest_snapshots(shoppers(spark, folder)).dropna(subset=USAGE)
    fold = F.floor(hash_unit(F.col("customer")) * F.lit(folds)).cast("int")
    results = cross_validated_ols(fold_moments(latest, USAGE, LABEL, fold))
    rows = [(str(r["fold"] + 1), r["train_rows"], r["test_rows"], r["rmse"], r["r2"]) for r in results]
    rmses = [r["rmse"] for r in results]
    r2s = [r["r2"] for r in results if r["r2"] is not None]
    spread = (lambda v: statistics.stdev(v) if len(v) >= 2 else None)
    rows.append(("mean", None, None, statistics.fmean(rmses) if rmses else None,
                 statistics.fmean(r2s) if r2s else None))
    rows.append(("std", None, None, spread(rmses), spread(r2s)))
    return spark.createDataFrame(rows, "fold string, train_rows bigint, test_rows bigint, test_rmse double, "
                                       "test_r2 double")


def _row_fingerprint(cols: list[str]):
    """Digest of a row's values, timestamps to the microsecond; a null leaves its column's name out."""
    exact = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols]),
                            {"timestampFormat": exact, "timestampNTZFormat": exact}), 256)


def merge_profiles(snapshots: DataFrame, profile: DataFrame | None = None,
                   seen: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Merge a batch of snapshots into the profile table.

    The profile keeps, per customer, the snapshot with the greatest
    (recorded_at, yearly_amount_spent, address); ``seen`` keeps one fingerprint
    per distinct snapshot so that ``snapshots`` counts distinct rows.  Both are
    idempotent and order-free: max and set union do not care about arrival
    order or repeats, so an older snapshot never overwrites a newer one.
    Returns (profile, seen) as new frames; the caller writes them.
    """
    batch = snapshots.select(*SHOPPER_COLUMNS)
    fingerprints = batch.select(normalise_email(F.col("email")).alias("email"),
                                _row_fingerprint(SHOPPER_COLUMNS).alias("fingerprint"))
    all_seen = (fingerprints if seen is None else seen.unionByName(fingerprints)).distinct()
    cand = batch.withColumn("email", normalise_email(F.col("email")))
    if profile is not None:
        cand = cand.unionByName(profile.select(*SHOPPER_COLUMNS))
    best = latest_per_key(cand, F.col("email"),
                          [F.col("recorded_at"), F.col(LABEL), F.col("address")], name="__key")
    best = best.drop("__key", "__n")
    counts = all_seen.groupBy("email").agg(F.count(F.lit(1)).alias("snapshots"))
    return best.join(counts, "email").select(*SHOPPER_COLUMNS, "snapshots"), all_seen


def _latest_version(spark: SparkSession, base: str) -> int:
    """Number of the newest complete version of the stored profile; 0 before the first."""
    try:
        versions = spark.read.schema("version long").parquet(f"{base}/versions")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0
    return versions.agg(F.max("version")).first()[0] or 0


def shopper_profile_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Current profile per customer, merged into the stored profile table keyed by e-mail.

    The stored profile and its set of seen snapshots (when a previous run left
    them) are merged with the snapshots read now; merging the same snapshots
    again changes nothing, and an older snapshot never replaces a newer one.
    Every run writes a new version beside the old ones and only then adds its
    number to the list of versions, so a failed run leaves the last one in use.
    Old versions stay until whoever runs the job removes them.
    """
    base = table_path(spark, "shopper_profiles", folder)
    last = _latest_version(spark, base)
    stored = [spark.read.parquet(f"{base}/{part}-{last}") for part in ("profile", "seen")] if last else [None, None]
    profile, seen = merge_profiles(shoppers(spark, folder), *stored)
    # A failed run may have left files under the next number.
    profile.write.mode("overwrite").parquet(f"{base}/profile-{last + 1}")
    seen.write.mode("overwrite").parquet(f"{base}/seen-{last + 1}")
    spark.range(last + 1, last + 2).select(F.col("id").alias("version")).write.mode("append").parquet(f"{base}/versions")
    return spark.read.parquet(f"{base}/profile-{last + 1}").select(*SHOPPER_COLUMNS, "snapshots")


def shopper_spend_density(spark: SparkSession, folder: str) -> DataFrame:
    return density_curve(shoppers(spark, folder), LABEL, 100)


def shopper_web_spend_joint(spark: SparkSession, folder: str) -> DataFrame:
    return joint_distribution(shoppers(spark, folder), "time_on_website", LABEL, 20)


def shopper_app_membership_hexbin(spark: SparkSession, folder: str) -> DataFrame:
    return hexbin(shoppers(spark, folder), "time_on_app", "length_of_membership", 30)


def shopper_membership_trend(spark: SparkSession, folder: str) -> DataFrame:
    return trend_band(shoppers(spark, folder), "length_of_membership", LABEL, 100)


def shopper_exploration_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The whole exploratory pass as one long report (section, item, value).

    Sections: column profile and quartiles, joint distribution of website time
    and spend, pairwise binned counts of the usage columns, trend of spend on
    membership, density of held-out residuals, and the model coefficients.
    """
    df = shoppers(spark, folder).cache()
    parts = []
    info = column_info(df)
    parts.append(info.select(F.lit("columns").alias("section"),
                             F.concat_ws(":", "column", "data_type").alias("item"),
                             F.col("non_null").cast("double").alias("value")))
    quart = describe_quartiles(df, [*USAGE, LABEL])
    for stat in ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]:
        parts.append(quart.select(F.lit("summary").alias("section"),
                                  F.concat_ws(":", "column", F.lit(stat)).alias("item"),
                                  F.col(stat).cast("double").alias("value")))
    joint = joint_distribution(df, "time_on_website", LABEL, 20)
    parts.append(joint.select(F.lit("joint").alias("section"),
                              F.concat_ws(",", F.concat(F.lit("bx="), F.coalesce(F.col("bx").cast("string"), F.lit("*"))),
                                          F.concat(F.lit("by="), F.coalesce(F.col("by").cast("string"), F.lit("*")))).alias("item"),
                              F.col("rows").cast("double").alias("value")))
    grid = pair_grid(df.withColumn("__all", F.lit("all")), USAGE + [LABEL], 10, "__all")
    parts.append(grid.select(F.lit("pairs").alias("section"),
                             F.concat_ws(",", "x_col", "y_col", F.col("bx").cast("string"),
                                         F.col("by").cast("string")).alias("item"),
                             F.col("rows").cast("double").alias("value")))
    trend = trend_band(df, "length_of_membership", LABEL, 100)
    parts.append(trend.select(F.lit("trend").alias("section"),
                              F.concat(F.lit("fit@"), F.col("j").cast("string")).alias("item"),
                              F.col("fit").alias("value")))
    latest, train, test, b0, w = spend_model(df)
    resid = test.select((F.col(LABEL) - linear_prediction(b0, w, USAGE)).alias("residual"))
    dens = density_curve(resid, "residual", 100)
    parts.append(dens.select(F.lit("residual_density").alias("section"),
                             F.concat(F.lit("x="), F.col("x").cast("string")).alias("item"),
                             F.col("density").alias("value")))
    coefs = items_frame(spark, coefficient_items(b0, w, USAGE))
    parts.append(coefs.select(F.lit("coefficients").alias("section"), "item", "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


__all__ = ["shopper_spend_regression", "shopper_profile_upsert", "shopper_spend_density",
           "shopper_web_spend_joint", "shopper_app_membership_hexbin", "shopper_membership_trend",
           "shopper_exploration_profile", "merge_profiles", "nan_to_null"]


SHOPPER_SCHEMA = ("email string, address string, avatar string, avg_session_length double, "
                  "time_on_app double, time_on_website double, length_of_membership double, "
                  "yearly_amount_spent double, recorded_at timestamp_ntz")


def read_shoppers_csv(spark: SparkSession, path: str) -> DataFrame:
    """Customer snapshots from headed CSV whose quoted addresses span lines, declared schema."""
    from tablelearn.sources.csv import read_csv

    return read_csv(spark, path, schema=SHOPPER_SCHEMA, multiline=True)


# The same results restated in DuckDB SQL over the raw table, used as checks.

SPEND_DENSITY_SQL = """
WITH v AS (SELECT yearly_amount_spent AS x FROM shoppers
           WHERE yearly_amount_spent IS NOT NULL AND NOT isnan(yearly_amount_spent)),
s AS (SELECT count(*) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi FROM v),
g AS (SELECT CAST(j AS INTEGER) AS j, lo + j * (hi - lo) / 99.0 AS gx, n, sd * pow(n, -0.2) AS h, sd
      FROM s, range(100) t(j) WHERE n > 0)
SELECT g.j, g.gx AS x,
       CASE WHEN g.n >= 2 AND g.sd > 0
            THEN sum(exp(-0.5 * pow((v.x - g.gx) / g.h, 2))) / (g.n * g.h * sqrt(2 * pi())) END AS density
FROM g, v GROUP BY g.j, g.gx, g.n, g.h, g.sd
"""

MEMBERSHIP_TREND_SQL = """
WITH p AS (SELECT length_of_membership AS x, yearly_amount_spent AS y FROM shoppers
           WHERE length_of_membership IS NOT NULL AND yearly_amount_spent IS NOT NULL
             AND NOT isnan(length_of_membership) AND NOT isnan(yearly_amount_spent)),
s AS (SELECT count(*) AS n, avg(x) AS mx, avg(y) AS my, min(x) AS lo, max(x) AS hi,
             regr_sxx(y, x) AS sxx, regr_sxy(y, x) AS sxy, regr_syy(y, x) AS syy FROM p),
f AS (SELECT *, sxy / nullif(sxx, 0) AS b FROM s),
g AS (SELECT CAST(j AS INTEGER) AS j, lo + j * (hi - lo) / 99.0 AS gx, f.* FROM f, range(100) t(j) WHERE n > 0)
SELECT j, gx AS x,
       CASE WHEN n >= 3 AND sxx > 0 THEN (my - b * mx) + b * gx END AS fit,
       CASE WHEN n >= 3 AND sxx > 0 THEN (my - b * mx) + b * gx
            - 1.96 * sqrt(greatest(syy - sxy * sxy / sxx, 0) / (n - 2)) * sqrt(1.0 / n + pow(gx - mx, 2) / sxx) END
         AS lower,
       CASE WHEN n >= 3 AND sxx > 0 THEN (my - b * mx) + b * gx
            + 1.96 * sqrt(greatest(syy - sxy * sxy / sxx, 0) / (n - 2)) * sqrt(1.0 / n + pow(gx - mx, 2) / sxx) END
         AS upper
FROM g
"""

WEB_SPEND_GRID_SQL = """
WITH p AS (SELECT time_on_website AS x, yearly_amount_spent AS y FROM shoppers
           WHERE time_on_website IS NOT NULL AND yearly_amount_spent IS NOT NULL
             AND NOT isnan(time_on_website) AND NOT isnan(yearly_amount_spent)),
s AS (SELECT min(x) AS xlo, max(x) AS xhi, min(y) AS ylo, max(y) AS yhi FROM p),
b AS (SELECT CASE WHEN xhi = xlo THEN 0 ELSE CAST(least(floor((x - xlo) / ((xhi - xlo) / 20.0)), 19) AS INTEGER) END AS bx,
             CASE WHEN yhi = ylo THEN 0 ELSE CAST(least(floor((y - ylo) / ((yhi - ylo) / 20.0)), 19) AS INTEGER) END AS "by"
      FROM p, s)
SELECT bx, "by", count(*) AS rows FROM b GROUP BY GROUPING SETS ((bx, "by"), (bx), ("by"))
"""

APP_MEMBERSHIP_HEX_CELLS_SQL = """
WITH p AS (SELECT time_on_app AS x, length_of_membership AS y FROM shoppers
           WHERE time_on_app IS NOT NULL AND length_of_membership IS NOT NULL
             AND NOT isnan(time_on_app) AND NOT isnan(length_of_membership)),
s AS (SELECT min(x) AS xlo, max(x) AS xhi, min(y) AS ylo, max(y) AS yhi FROM p),
g AS (SELECT CASE WHEN xhi = xlo THEN 0.0 ELSE 30.0 * (x - xlo) / (xhi - xlo) END AS u,
             CASE WHEN yhi = ylo THEN 0.0 ELSE 17.0 * (y - ylo) / (yhi - ylo) END AS v FROM p, s),
c AS (SELECT u, v, floor(u + 0.5) AS ai, floor(v + 0.5) AS aj,
             least(floor(u), 29) AS bi, least(floor(v), 16) AS bj FROM g),
d AS (SELECT *, pow(u - ai, 2) + 3 * pow(v - aj, 2) AS da,
             pow(u - (bi + 0.5), 2) + 3 * pow(v - (bj + 0.5), 2) AS db FROM c)
SELECT CASE WHEN da <= db THEN 'a' ELSE 'b' END AS lattice,
       CAST(CASE WHEN da <= db THEN ai ELSE bi END AS INTEGER) AS i,
       CAST(CASE WHEN da <= db THEN aj ELSE bj END AS INTEGER) AS j,
       count(*) AS rows
FROM d GROUP BY 1, 2, 3
"""

CURRENT_PROFILES_SQL = """
WITH d AS (SELECT DISTINCT * FROM shoppers),
k AS (SELECT *, lower(trim(email)) AS customer FROM d),
latest AS (
  SELECT DISTINCT ON (customer) customer, address, avatar, avg_session_length, time_on_app, time_on_website,
         length_of_membership, yearly_amount_spent, recorded_at
  FROM k ORDER BY customer, recorded_at DESC, yearly_amount_spent DESC, address DESC),
c AS (SELECT customer, count(*) AS snapshots FROM k GROUP BY customer)
SELECT latest.customer AS email, address, avatar, avg_session_length, time_on_app, time_on_website,
       length_of_membership, yearly_amount_spent, recorded_at, snapshots
FROM latest JOIN c USING (customer)
"""
