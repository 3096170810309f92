"""Jobs over ship passengers (``voyagers``): cleaning, encoding and survival models.

About 30% of passengers are unlabelled (survived is null); models use the
labelled ones.  Missing ages are imputed per travel class; categorical
columns are encoded either by frequency rank with a dropped last level (as
MLlib's encoder does) or by sorted level with a dropped first level
(indicator columns), the two conventions found in practice.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.keys import hash_unit
from tablelearn.operators.classify import fit_logistic, positive_probability
from tablelearn.operators.clean import (concat_by_key, drop_columns, drop_nulls, impute_by_group, impute_group_median,
                                       null_mask)
from tablelearn.operators.distributions import box_stats, histogram, missingness_map
from tablelearn.operators.features import (dummy_columns, dummy_long, level_index, one_hot_array,
                                           sorted_levels, with_level_index)
from tablelearn.operators.metrics import classification_report, confusion_matrix, roc_auc
from tablelearn.operators.profile import group_count
from tablelearn.operators.pipeline import FrequencyOneHot, fit_pipeline, replay
from tablelearn.operators.split import exact_split
from tablelearn.session import table_path
from tablelearn.sources.tables import read_table

COLUMNS = ["survived", "pclass", "name", "sex", "age", "sibsp", "parch", "ticket", "fare", "cabin",
           "embarked"]
MODEL_COLUMNS = ["survived", "pclass", "sex", "age", "sibsp", "parch", "fare", "embarked"]
AGE_BY_CLASS = {1: 37.0, 2: 29.0}  # median-like fill per travel class; other classes get 24
AGE_DEFAULT = 24.0


def voyagers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "voyagers")


def impute_age(df: DataFrame, flag: str | None = None) -> DataFrame:
    return impute_by_group(df, "age", "pclass", AGE_BY_CLASS, AGE_DEFAULT, flag=flag)


def voyager_drop_nulls(spark: SparkSession, folder: str) -> DataFrame:
    df = voyagers(spark, folder).select("passenger_id", *MODEL_COLUMNS)
    return drop_nulls(df, MODEL_COLUMNS)


def voyager_model_table(spark: SparkSession, folder: str) -> DataFrame:
    """Passengers ready for modelling: free text and the mostly empty cabin dropped, then every incomplete row."""
    return drop_nulls(drop_columns(voyagers(spark, folder), ["name", "ticket", "cabin"]))


def voyager_null_mask(spark: SparkSession, folder: str) -> DataFrame:
    return null_mask(voyagers(spark, folder), "passenger_id", COLUMNS)


def voyager_age_impute(spark: SparkSession, folder: str) -> DataFrame:
    out = impute_age(voyagers(spark, folder), flag="imputed")
    return out.select("passenger_id", "pclass", "age", "imputed")


# The title sits between "Surname, " and the next full stop: "Braund, Mr. Owen Harris" -> "Mr".
TITLE_PATTERN = r",\s*([^.]+)\."


def title_of(name_col: str = "name"):
    """Honorific parsed from "Surname, Title. Given"; null when the name has none."""
    return F.nullif(F.trim(F.regexp_extract(F.col(name_col), TITLE_PATTERN, 1)), F.lit(""))


def voyager_title_age_impute(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing ages with the exact median age of the passenger's title.

    A title says more about age than the travel class does ("Master" is a
    boy, "Miss" often a young woman).  Titles with no known age (and names
    without a title) fall back to the median of all known ages.
    """
    titled = voyagers(spark, folder).select("passenger_id", title_of().alias("title"), "age")
    out = impute_group_median(titled, "age", "title", flag="imputed")
    return out.select("passenger_id", "title", "age", "imputed")


def cleaned_labelled(df: DataFrame) -> DataFrame:
    """Labelled passengers, ages imputed, rows missing any model input dropped."""
    labelled = impute_age(df.filter(F.col("survived").isNotNull()))
    return drop_nulls(labelled, ["pclass", "sex", "age", "sibsp", "parch", "fare", "embarked"])


def voyager_feature_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric columns and sex/port indicators side by side, matched on passenger_id."""
    rows = cleaned_labelled(voyagers(spark, folder))
    numeric = rows.select("passenger_id", "survived", "pclass", "age", "sibsp", "parch", "fare")
    flags = rows.select("passenger_id",
                        (F.col("sex") == "male").cast("int").alias("male"),
                        (F.col("embarked") == "Q").cast("int").alias("embarked_q"),
                        (F.col("embarked") == "S").cast("int").alias("embarked_s"))
    return concat_by_key(numeric, flags, "passenger_id")


def voyager_survival_by_class(spark: SparkSession, folder: str) -> DataFrame:
    return group_count(voyagers(spark, folder), ["survived", "pclass"], "passengers")


def voyager_fare_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return histogram(voyagers(spark, folder), "fare", 40)


def voyager_age_box_by_class(spark: SparkSession, folder: str) -> DataFrame:
    return box_stats(voyagers(spark, folder), "age", "pclass")


def voyager_missingness_map(spark: SparkSession, folder: str) -> DataFrame:
    return missingness_map(voyagers(spark, folder), "passenger_id", COLUMNS, 50)


def voyager_port_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency index of the port and its one-hot vector (last level all zeros)."""
    df = voyagers(spark, folder).filter(F.col("embarked").isNotNull())
    levels = level_index(df, "embarked", index_name="embarked_index")
    return with_level_index(df, "embarked", levels, "embarked_index").select(
        "passenger_id", "embarked", "embarked_index",
        one_hot_array(F.col("embarked_index"), levels.count()).alias("embarked_vec"))


def voyager_dummy_levels(spark: SparkSession, folder: str) -> DataFrame:
    return dummy_long(voyagers(spark, folder), "passenger_id", ["sex", "embarked"])


def voyager_exact_split(spark: SparkSession, folder: str) -> DataFrame:
    labelled = voyagers(spark, folder).filter(F.col("survived").isNotNull()).select("passenger_id")
    return exact_split(labelled, "passenger_id", 0.3).select("passenger_id", "part")


def survival_chain_stages() -> list:
    """Stages: sex and port one-hot (frequency order, k - 1 slots), assembler, unpenalised logistic."""
    return [FrequencyOneHot(inputCol="sex", outputCol="__sex_vec"),
            FrequencyOneHot(inputCol="embarked", outputCol="__port_vec"),
            VectorAssembler(inputCols=["pclass", "__sex_vec", "age", "sibsp", "parch", "fare", "__port_vec"],
                            outputCol="__features", handleInvalid="error"),
            LogisticRegression(featuresCol="__features", labelCol="__label", family="binomial", regParam=0.0,
                               standardization=False, fitIntercept=True, maxIter=1000, tol=1e-12)]


def survival_chain(df: DataFrame):
    """Encode-assemble-logistic pipeline fitted on training passengers only.

    Returns (test rows scored, test AUC).
    """
    rows = drop_nulls(df.select("passenger_id", *MODEL_COLUMNS), MODEL_COLUMNS)
    rows = rows.withColumn("__label", F.col("survived").cast("double")) \
               .withColumn("__test", hash_unit(F.col("passenger_id")) < 0.3).cache()
    train, test = rows.filter(~F.col("__test")), rows.filter(F.col("__test"))
    model = fit_pipeline(train, survival_chain_stages())
    scored = replay(model, test).withColumn("probability", positive_probability("probability"))
    scored = scored.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))
    auc = roc_auc(scored, label="survived", score="probability")["auc"]
    return scored.select("passenger_id", "survived", "probability", "prediction"), auc


def voyager_survival_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out survival probabilities; the test AUC is written next to the scores."""
    scored, auc = survival_chain(voyagers(spark, folder))
    path = table_path(spark, "voyager_survival_chain", folder)
    spark.createDataFrame([("test_auc", auc)], "item string, value double") \
         .write.mode("overwrite").parquet(f"{path}/report")
    return scored


INDICATOR_SOURCES = ["sex", "embarked"]
NUMERIC_FEATURES = ["pclass", "age", "sibsp", "parch", "fare"]


def l2_survival_model(df: DataFrame):
    """L2-penalised (C = 1) logistic model on the cleaned, indicator-encoded, exact-split rows.

    Indicator levels are the sorted levels of the whole table, first omitted.
    Returns (model, feature names, test rows).
    """
    levels = {c: sorted_levels(df, c) for c in INDICATOR_SOURCES}
    rows = cleaned_labelled(df)
    rows, indicator_names = dummy_columns(rows, INDICATOR_SOURCES, levels)
    rows = exact_split(rows, "passenger_id", 0.3).cache()
    names = NUMERIC_FEATURES + indicator_names
    assembled = VectorAssembler(inputCols=names, outputCol="__features").transform(
        rows.select("passenger_id", "survived", "part", *[F.col(n).cast("double").alias(n) for n in names]))
    train = assembled.filter(F.col("part") == "train")
    test = assembled.filter(F.col("part") == "test")
    model = fit_logistic(train, "__features", "survived", l2_c=1.0)
    return model, names, test


def voyager_l2_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    model, names, _ = l2_survival_model(voyagers(spark, folder))
    rows = [("intercept", float(model.intercept))]
    rows += [(n, float(w)) for n, w in zip(names, model.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, coefficient double")


def voyager_survival_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class precision, recall and F1 of the L2 model on the exact test split."""
    model, _, test = l2_survival_model(voyagers(spark, folder))
    scored = model.transform(test).withColumn("__pred", F.col("prediction").cast("int"))
    conf = confusion_matrix(scored, label="survived", prediction="__pred")
    return classification_report(conf)


def read_voyagers_csv(spark: SparkSession, path: str) -> DataFrame:
    """Passengers from headed CSV, every column's type inferred from its text."""
    from tablelearn.sources.csv import read_csv

    return read_csv(spark, path, schema=None, multiline=False)


# The same results restated in DuckDB SQL over the raw table, used as checks.

_U_PASSENGER = ("(('0x' || substr(md5('101:' || CAST(passenger_id AS VARCHAR)), 1, 8))::UBIGINT)::DOUBLE"
                " / 4294967296.0")

WITHOUT_FREE_TEXT_SQL = """
SELECT * EXCLUDE (name, ticket, cabin) FROM voyagers
WHERE passenger_id IS NOT NULL AND survived IS NOT NULL AND pclass IS NOT NULL AND sex IS NOT NULL
  AND age IS NOT NULL AND NOT isnan(age) AND sibsp IS NOT NULL AND parch IS NOT NULL
  AND fare IS NOT NULL AND NOT isnan(fare) AND embarked IS NOT NULL
"""

COMPLETE_MODEL_ROWS_SQL = """
SELECT passenger_id, survived, pclass, sex, age, sibsp, parch, fare, embarked FROM voyagers
WHERE survived IS NOT NULL AND pclass IS NOT NULL AND sex IS NOT NULL AND age IS NOT NULL AND NOT isnan(age)
  AND sibsp IS NOT NULL AND parch IS NOT NULL AND fare IS NOT NULL AND NOT isnan(fare) AND embarked IS NOT NULL
"""

MISSING_FLAGS_SQL = """
SELECT passenger_id, survived IS NULL AS survived_missing, pclass IS NULL AS pclass_missing,
       name IS NULL AS name_missing, sex IS NULL AS sex_missing,
       (age IS NULL OR isnan(age)) AS age_missing, sibsp IS NULL AS sibsp_missing,
       parch IS NULL AS parch_missing, ticket IS NULL AS ticket_missing,
       (fare IS NULL OR isnan(fare)) AS fare_missing, cabin IS NULL AS cabin_missing,
       embarked IS NULL AS embarked_missing
FROM voyagers
"""

AGE_BY_CLASS_FILL_SQL = """
SELECT passenger_id, pclass,
       CASE WHEN age IS NULL OR isnan(age)
            THEN CASE WHEN pclass = 1 THEN 37.0 WHEN pclass = 2 THEN 29.0 ELSE 24.0 END
            ELSE age END AS age,
       (age IS NULL OR isnan(age)) AS imputed
FROM voyagers
"""

SURVIVAL_BY_CLASS_COUNTS_SQL = """
SELECT survived, pclass, count(*) AS passengers FROM voyagers GROUP BY survived, pclass
"""

FARE_HISTOGRAM_SQL = """
WITH v AS (SELECT fare AS x FROM voyagers WHERE fare IS NOT NULL AND NOT isnan(fare)),
b AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n, (max(x) - min(x)) / 40.0 AS w FROM v),
c AS (SELECT CAST(least(floor((x - lo) / w), 39) AS INTEGER) AS bin, count(*) AS rows FROM v, b
      WHERE b.hi > b.lo GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + g.bin * w AS lower, lo + g.bin * w + w AS upper,
       coalesce(c.rows, 0) AS rows, coalesce(c.rows, 0) / (n * w) AS density
FROM b, range(40) g(bin) LEFT JOIN c ON c.bin = g.bin WHERE b.hi > b.lo
UNION ALL
SELECT 0, lo, lo, n, NULL FROM b WHERE b.n > 0 AND b.hi = b.lo
"""

AGE_BOX_BY_CLASS_SQL = """
WITH v AS (SELECT pclass, age AS x FROM voyagers WHERE age IS NOT NULL AND NOT isnan(age)),
q AS (SELECT pclass, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY pclass),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo_f, q3 + 1.5 * (q3 - q1) AS hi_f FROM q)
SELECT f.pclass, f.n, f.q1, f.median, f.q3,
       min(v.x) FILTER (WHERE v.x >= f.lo_f) AS whisker_low,
       max(v.x) FILTER (WHERE v.x <= f.hi_f) AS whisker_high,
       count(*) FILTER (WHERE v.x < f.lo_f OR v.x > f.hi_f) AS outliers
FROM f JOIN v ON v.pclass IS NOT DISTINCT FROM f.pclass
GROUP BY f.pclass, f.n, f.q1, f.median, f.q3
"""

MISSING_SHARE_BY_BLOCK_SQL = """
WITH r AS (SELECT *, row_number() OVER (ORDER BY passenger_id) AS rk, count(*) OVER () AS n FROM voyagers),
b AS (SELECT *, CAST(floor((rk - 1) * 50 / n) AS INTEGER) AS block FROM r),
m AS (SELECT block, count(*) AS rows,
             avg((survived IS NULL)::INT) AS survived, avg((pclass IS NULL)::INT) AS pclass,
             avg((name IS NULL)::INT) AS name, avg((sex IS NULL)::INT) AS sex,
             avg((age IS NULL OR isnan(age))::INT) AS age, avg((sibsp IS NULL)::INT) AS sibsp,
             avg((parch IS NULL)::INT) AS parch, avg((ticket IS NULL)::INT) AS ticket,
             avg((fare IS NULL OR isnan(fare))::INT) AS fare, avg((cabin IS NULL)::INT) AS cabin,
             avg((embarked IS NULL)::INT) AS embarked
      FROM b GROUP BY block)
UNPIVOT m ON survived, pclass, name, sex, age, sibsp, parch, ticket, fare, cabin, embarked
INTO NAME "column" VALUE missing_share
"""

PORT_FREQUENCY_ENCODING_SQL = """
WITH lv AS (SELECT embarked, CAST(row_number() OVER (ORDER BY count(*) DESC, embarked) - 1 AS INTEGER) AS idx
            FROM voyagers WHERE embarked IS NOT NULL GROUP BY embarked),
k AS (SELECT count(*) AS k FROM lv)
SELECT v.passenger_id, v.embarked, lv.idx AS embarked_index,
       list_transform(range(k.k - 1), lambda i: CASE WHEN i = lv.idx THEN 1.0 ELSE 0.0 END) AS embarked_vec
FROM voyagers v JOIN lv USING (embarked), k
"""

SORTED_LEVEL_INDICATORS_SQL = """
WITH sx AS (SELECT sex AS lv FROM voyagers WHERE sex IS NOT NULL GROUP BY sex
            ORDER BY sex OFFSET 1),
em AS (SELECT embarked AS lv FROM voyagers WHERE embarked IS NOT NULL GROUP BY embarked
       ORDER BY embarked OFFSET 1)
SELECT passenger_id, 'sex_' || lv AS indicator, coalesce((sex = lv)::INTEGER, 0) AS value
FROM voyagers, sx
UNION ALL
SELECT passenger_id, 'embarked_' || lv, coalesce((embarked = lv)::INTEGER, 0) FROM voyagers, em
"""

EXACT_LABELLED_SPLIT_SQL = f"""
WITH l AS (SELECT passenger_id, {_U_PASSENGER} AS u FROM voyagers WHERE survived IS NOT NULL),
r AS (SELECT *, row_number() OVER (ORDER BY u, passenger_id) AS rk, count(*) OVER () AS n FROM l)
SELECT passenger_id, CASE WHEN rk <= ceil(0.3 * n) THEN 'test' ELSE 'train' END AS part FROM r
"""

SIDE_BY_SIDE_FEATURES_SQL = """
WITH c AS (
  SELECT passenger_id, survived, pclass, sex, sibsp, parch, fare, embarked,
         CASE WHEN age IS NULL OR isnan(age)
              THEN CASE WHEN pclass = 1 THEN 37.0 WHEN pclass = 2 THEN 29.0 ELSE 24.0 END
              ELSE age END AS age
  FROM voyagers WHERE survived IS NOT NULL)
SELECT passenger_id, survived, pclass, age, sibsp, parch, fare,
       (sex = 'male')::INTEGER AS male, (embarked = 'Q')::INTEGER AS embarked_q,
       (embarked = 'S')::INTEGER AS embarked_s
FROM c
WHERE pclass IS NOT NULL AND sex IS NOT NULL AND age IS NOT NULL AND sibsp IS NOT NULL
  AND parch IS NOT NULL AND fare IS NOT NULL AND NOT isnan(fare) AND embarked IS NOT NULL
"""

TITLE_MEDIAN_FILL_SQL = """
WITH t AS (SELECT passenger_id, age,
                  nullif(trim(regexp_extract(name, ',\\s*([^.]+)\\.', 1)), '') AS title FROM voyagers),
k AS (SELECT title, age FROM t WHERE age IS NOT NULL AND NOT isnan(age)),
m AS (SELECT title, quantile_cont(age, 0.5) AS med FROM k GROUP BY title),
o AS (SELECT quantile_cont(age, 0.5) AS med FROM k)
SELECT t.passenger_id, t.title,
       CASE WHEN t.age IS NULL OR isnan(t.age) THEN coalesce(m.med, (SELECT med FROM o)) ELSE t.age END AS age,
       (t.age IS NULL OR isnan(t.age)) AS imputed
FROM t LEFT JOIN m ON t.title IS NOT DISTINCT FROM m.title
"""
