"""Fitted models against NumPy solutions of the same problems, and the quality each promises."""

import hashlib
import math

import numpy as np

from compare import duck
from tablelearn.plans import (anon, churn, colleges, cruise, feed, housing, kernels, sessions, shoppers,
                              voyagers)


def u_of(key) -> float:
    return int(hashlib.md5(f"101:{key}".encode()).hexdigest()[:8], 16) / 2**32


def items(df):
    return {r["item"]: r["value"] for r in df.collect()}


def ols(x: np.ndarray, y: np.ndarray):
    a = np.column_stack([np.ones(len(x)), x])
    beta = np.linalg.lstsq(a, y, rcond=None)[0]
    return beta[0], beta[1:]


def test_housing_ols_matches_numpy(spark, sf001):
    cols = ["area_income", "area_house_age", "area_rooms", "area_bedrooms", "area_population"]
    pdf = duck(sf001).execute("SELECT * FROM housing_listings").df().dropna(subset=cols + ["price"])
    test = pdf["listing_id"].map(u_of) < 0.3
    b0, w = ols(pdf.loc[~test, cols].to_numpy(), pdf.loc[~test, "price"].to_numpy())
    got = items(housing.housing_price_regression(spark, sf001))
    assert math.isclose(got["intercept"], b0, rel_tol=1e-6, abs_tol=1e-3)
    for c, wc in zip(cols, w):
        assert math.isclose(got[c], wc, rel_tol=1e-6, abs_tol=1e-6)
    assert got["train_rows"] == (~test).sum() and got["test_rows"] == test.sum()
    pred = b0 + pdf.loc[test, cols].to_numpy() @ w
    err = pdf.loc[test, "price"].to_numpy() - pred
    assert math.isclose(got["test_rmse"], float(np.sqrt(np.mean(err ** 2))), rel_tol=1e-6)
    assert math.isclose(got["test_mae"], float(np.mean(np.abs(err))), rel_tol=1e-6)

    resid = housing.housing_test_residuals(spark, sf001).toPandas()
    assert len(resid) == test.sum()
    assert np.allclose(resid["residual"], resid["price"] - resid["prediction"])


def test_shopper_spend_ols_uses_latest_snapshot(spark, sf001):
    usage = ["avg_session_length", "time_on_app", "time_on_website", "length_of_membership"]
    pdf = duck(sf001).execute("SELECT * FROM shoppers").df()
    pdf["customer"] = pdf["email"].str.strip().str.lower()
    latest = (pdf.sort_values(["customer", "recorded_at", "yearly_amount_spent"])
              .groupby("customer").tail(1).dropna(subset=usage))
    test = latest["customer"].map(u_of) < 0.3
    b0, w = ols(latest.loc[~test, usage].to_numpy(), latest.loc[~test, "yearly_amount_spent"].to_numpy())
    got = items(shoppers.shopper_spend_regression(spark, sf001))
    assert math.isclose(got["intercept"], b0, rel_tol=1e-6, abs_tol=1e-6)
    for c, wc in zip(usage, w):
        assert math.isclose(got[c], wc, rel_tol=1e-6, abs_tol=1e-6)
    assert got["train_rows"] == (~test).sum() and got["test_rows"] == test.sum()


def test_cruise_ols_with_frequency_rank(spark, sf001):
    feats = ["age", "tonnage", "passengers", "length", "cabins", "passenger_density"]
    pdf = duck(sf001).execute("SELECT * FROM cruise_ships").df()
    counts = pdf["cruise_line"].value_counts()
    order = sorted(counts.index, key=lambda line: (-counts[line], line))
    pdf["line_index"] = pdf["cruise_line"].map({line: i for i, line in enumerate(order)}).astype(float)
    test = (pdf["ship_name"] + "|" + pdf["cruise_line"]).map(u_of) < 0.3
    x = pdf.loc[~test, feats + ["line_index"]].to_numpy()
    b0, w = ols(x, pdf.loc[~test, "crew"].to_numpy())
    got = items(cruise.cruise_crew_regression(spark, sf001))
    pred = b0 + pdf.loc[test, feats + ["line_index"]].to_numpy() @ w
    err = pdf.loc[test, "crew"].to_numpy() - pred
    assert math.isclose(got["test_rmse"], float(np.sqrt(np.mean(err ** 2))), rel_tol=1e-5)
    assert math.isclose(got["corr_crew_cabins"], float(np.corrcoef(pdf["crew"], pdf["cabins"])[0, 1]),
                        rel_tol=1e-9)
    assert got["test_rows"] == test.sum()


def test_cruise_replay_fits_encoder_on_train_only(spark, sf001):
    feats = ["age", "tonnage", "passengers", "length", "cabins", "passenger_density"]
    pdf = duck(sf001).execute("SELECT * FROM cruise_ships").df()
    test = (pdf["ship_name"] + "|" + pdf["cruise_line"]).map(u_of) < 0.3
    train = pdf[~test]
    counts = train["cruise_line"].value_counts()
    levels = sorted(counts.index, key=lambda line: (-counts[line], line))

    def design(frame):
        onehot = np.zeros((len(frame), len(levels) - 1))
        for r, line in enumerate(frame["cruise_line"]):
            if line in levels and levels.index(line) < len(levels) - 1:
                onehot[r, levels.index(line)] = 1.0
        return np.column_stack([frame[feats].to_numpy(), onehot])

    b0, w = ols(design(train), train["crew"].to_numpy())
    expected = sorted(b0 + design(pdf[test]) @ w)
    got = sorted(r["prediction"] for r in cruise.cruise_encoded_ols_replay(spark, sf001).collect())
    assert len(got) == len(expected)
    assert np.allclose(got, expected, rtol=1e-5, atol=1e-6)


def newton_logistic(x: np.ndarray, t: np.ndarray, c: float | None):
    """Minimise 0.5|w|² + c·Σ log(1 + exp(-t·(b + w·x))) (no penalty when c is None)."""
    a = np.column_stack([np.ones(len(x)), x])
    beta = np.zeros(a.shape[1])
    pen = np.ones(a.shape[1]) / c if c else np.zeros(a.shape[1])
    pen[0] = 0.0
    for _ in range(100):
        z = a @ beta
        p = 1 / (1 + np.exp(-t * z))
        grad = -(a * ((1 - p) * t)[:, None]).sum(0) + pen * beta
        hess = (a * (p * (1 - p))[:, None]).T @ a + np.diag(pen)
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return beta


def test_l2_logistic_matches_newton(spark, sf001):
    pdf = duck(sf001).execute("SELECT * FROM voyagers WHERE survived IS NOT NULL").df()
    fill = {1: 37.0, 2: 29.0}
    pdf["age"] = [a if a == a else fill.get(p, 24.0) for a, p in zip(pdf["age"], pdf["pclass"])]
    pdf = pdf.dropna(subset=["pclass", "sex", "age", "sibsp", "parch", "fare", "embarked"])
    names = ["pclass", "age", "sibsp", "parch", "fare"]
    allv = duck(sf001).execute("SELECT sex, embarked FROM voyagers").df()
    for c in ["sex", "embarked"]:
        for lv in sorted(allv[c].dropna().unique())[1:]:
            pdf[f"{c}_{lv}"] = (pdf[c] == lv).astype(float)
            names.append(f"{c}_{lv}")
    pdf["u"] = pdf["passenger_id"].map(u_of)
    pdf = pdf.sort_values(["u", "passenger_id"])
    n_test = math.ceil(0.3 * len(pdf))
    train = pdf.iloc[n_test:]
    t = np.where(train["survived"] == 1, 1.0, -1.0)
    beta = newton_logistic(train[names].to_numpy(float), t, c=1.0)
    got = {r["term"]: r["coefficient"] for r in voyagers.voyager_l2_coefficients(spark, sf001).collect()}
    assert set(got) == {"intercept", *names}
    assert math.isclose(got["intercept"], beta[0], rel_tol=1e-4, abs_tol=1e-4)
    for name, b in zip(names, beta[1:]):
        assert math.isclose(got[name], b, rel_tol=1e-4, abs_tol=1e-4), name

    report = {r["label"]: r for r in voyagers.voyager_survival_cleaned(spark, sf001).collect()}
    test = pdf.iloc[:n_test]
    assert report["0"]["support"] == (test["survived"] == 0).sum()
    assert report["1"]["support"] == (test["survived"] == 1).sum()
    assert report["macro avg"]["support"] == n_test


def test_survival_chain_ranks_well(spark, sf001):
    out = voyagers.voyager_survival_chain(spark, sf001).toPandas()
    from tablelearn.operators.metrics import roc_auc
    auc = roc_auc(spark.createDataFrame(out), label="survived", score="probability")["auc"]
    if len(out) >= 100:
        assert auc > 0.7
    assert ((out["probability"] > 0.5).astype(int) == out["prediction"]).all()


def test_churn_scores_every_distinct_complete_prospect(spark, sf001):
    feats = ["age", "total_purchase", "account_manager", "years", "num_sites"]
    pros = duck(sf001).execute("SELECT DISTINCT * FROM prospects").df().dropna(subset=feats)
    out = churn.churn_fit_and_score(spark, sf001).toPandas()
    assert len(out) == len(pros)
    assert sorted(zip(out["company"], out["names"])) == sorted(zip(pros["company"], pros["names"]))
    assert np.corrcoef(pros.sort_values(["company", "names"])["num_sites"],
                       out.sort_values(["company", "names"])["probability"])[0, 1] > 0
    summary = {r["column"]: r for r in churn.churn_training_summary(spark, sf001).collect()}
    assert abs(summary["prediction"]["mean"] - summary["churn"]["mean"]) <= 0.1


def test_unpenalised_logistic_matches_newton(spark):
    from tablelearn.operators.classify import fit_logistic, vectorize

    rng = np.random.default_rng(7)
    x = rng.normal(size=(400, 3))
    y = (x @ np.array([1.0, -2.0, 0.5]) + 0.3 + rng.logistic(size=400) > 0).astype(float)
    df = spark.createDataFrame([(float(a), float(b), float(c), float(t)) for (a, b, c), t in zip(x, y)],
                               "a double, b double, c double, y double")
    model = fit_logistic(vectorize(df, ["a", "b", "c"], "f"), "f", "y")
    beta = newton_logistic(x, np.where(y == 1, 1.0, -1.0), c=None)
    assert np.allclose([model.intercept, *model.coefficients.toArray()], beta, rtol=1e-4, atol=1e-5)


def test_tree_models_beat_the_majority_class(spark, sf001):
    out = {r["model"]: r for r in colleges.college_three_models(spark, sf001).collect()}
    pdf = duck(sf001).execute("SELECT college_name, private FROM colleges").df()
    test = pdf[pdf["college_name"].map(u_of) < 0.3]
    majority = test["private"].value_counts(normalize=True).max()
    assert set(out) == {"decision_tree", "random_forest", "boosted_trees"}
    for r in out.values():
        assert r["test_rows"] == len(test)
        if len(test) >= 100:
            assert r["accuracy"] > majority
        if len(test) >= 500:
            assert r["accuracy"] >= 0.8

    report = colleges.college_tree_vs_forest_report(spark, sf001).collect()
    for r in report:
        if r["label"] in ("No", "Yes"):
            assert r["support"] == (test["private"] == r["label"]).sum()
        else:
            assert r["support"] == len(test)


def test_feed_importances(spark, sf001):
    out = {r["feature"]: r for r in feed.feed_spoilage_drivers(spark, sf001).collect()}
    assert abs(sum(r["importance"] for r in out.values()) - 1.0) < 1e-9
    assert out["c"]["rank"] == 1 and out["c"]["importance"] > 0.5


def _own_centre_checks(points: np.ndarray, centres: np.ndarray, labels: np.ndarray):
    d2 = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(2)
    assert (d2.argmin(1) == labels).all() or np.allclose(d2.min(1), d2[np.arange(len(points)), labels])
    for j in range(len(centres)):
        assert np.allclose(points[labels == j].mean(0), centres[j], atol=1e-6)


def test_kernel_kmeans_centres_are_means(spark, sf001):
    cols = ["area", "perimeter", "compactness", "kernel_length", "kernel_width", "asymmetry", "groove_length"]
    pdf = duck(sf001).execute("SELECT * FROM grain_kernels").df()
    x = pdf[cols].to_numpy() / pdf[cols].std(ddof=1).to_numpy()
    out = sorted(kernels.kernel_kmeans_three(spark, sf001).collect(), key=lambda r: r["cluster"])
    centres = np.array([r["centre"] for r in out])
    labels = ((x[:, None, :] - centres[None]) ** 2).sum(2).argmin(1)
    _own_centre_checks(x, centres, labels)
    assert [r["rows"] for r in out] == [int((labels == j).sum()) for j in range(3)]
    assert [tuple(c) for c in centres] == sorted(tuple(c) for c in centres)
    cost = sum(((x[labels == j] - centres[j]) ** 2).sum() for j in range(3))
    assert math.isclose(sum(r["cost"] for r in out), cost, rel_tol=1e-9)

    table = kernels.kernel_cluster_recovery(spark, sf001).toPandas()
    assert table["rows"].sum() == len(pdf)
    purity = table.groupby("cluster")["rows"].max().sum() / len(pdf)
    if len(pdf) >= 300:
        assert purity >= 0.75


def test_session_cluster_search_sizes_and_assignments(spark, sf001):
    search = sessions.session_cluster_search(spark, sf001).toPandas()
    assign = sessions.session_cluster_assign(spark, sf001).toPandas()
    kept = assign["session_id"].nunique()
    assert len(assign) == kept
    for k, grp in search.groupby("k"):
        assert sorted(grp["cluster"]) == list(range(k))
        assert grp["rows"].sum() == kept
    sizes = assign.groupby("cluster").size().sort_index().tolist()
    assert sizes == search[search["k"] == 3].sort_values("cluster")["rows"].tolist()


def test_pca_matches_numpy(spark, sf001):
    cols = anon.FEATURES
    pdf = duck(sf001).execute("SELECT * FROM anon_measurements").df().sort_values("row_index")
    z = (pdf[cols] - pdf[cols].mean()) / pdf[cols].std(ddof=0)
    vals, vecs = np.linalg.eigh(np.cov(z.to_numpy().T))
    comps = vecs[:, np.argsort(vals)[::-1][:2]]
    for j in range(2):
        if comps[np.argmax(np.abs(comps[:, j])), j] < 0:
            comps[:, j] *= -1
    expected = z.to_numpy() @ comps
    got = anon.anon_pca_projection(spark, sf001).toPandas().sort_values("row_index")
    assert np.allclose(got[["pc1", "pc2"]].to_numpy(), expected, atol=1e-8)


def _scaled_split(folder):
    cols = anon.FEATURES
    pdf = duck(folder).execute("SELECT * FROM anon_measurements").df()
    z = ((pdf[cols] - pdf[cols].mean()) / pdf[cols].std(ddof=0)).to_numpy()
    pdf["u"] = pdf["row_index"].map(u_of)
    order = np.lexsort((pdf["row_index"].to_numpy(), pdf["u"].to_numpy()))
    n_test = math.ceil(0.3 * len(pdf))
    test_idx, train_idx = order[:n_test], order[n_test:]
    return pdf, z, test_idx, train_idx


def test_approximate_neighbours_recall(spark, sf001):
    pdf, z, test_idx, train_idx = _scaled_split(sf001)
    keys = pdf["row_index"].to_numpy()
    got = anon.anon_approx_neighbors(spark, sf001).toPandas()
    found = set(zip(got["test_index"], got["train_index"]))
    hits = total = 0
    for q in test_idx:
        d = np.sqrt(((z[train_idx] - z[q]) ** 2).sum(1))
        best = train_idx[np.lexsort((keys[train_idx], d))[:10]]
        hits += sum((keys[q], keys[t]) in found for t in best)
        total += len(best)
    assert hits / total >= 0.9
    assert set(got["test_index"]) == set(keys[test_idx])
    assert got.groupby("test_index").size().max() <= 10
    row = got.iloc[0]
    qi, ti = np.where(keys == row["test_index"])[0][0], np.where(keys == row["train_index"])[0][0]
    assert math.isclose(row["distance"], float(np.sqrt(((z[qi] - z[ti]) ** 2).sum())), rel_tol=1e-9)


def test_kernel_svm_beats_majority(spark, sf001):
    out = anon.anon_kernel_svm(spark, sf001).toPandas()
    pdf, _, test_idx, _ = _scaled_split(sf001)
    assert sorted(out["row_index"]) == sorted(pdf["row_index"].to_numpy()[test_idx])
    share = out["target_class"].value_counts(normalize=True).max()
    if len(out) >= 100:
        assert (out["prediction"] == out["target_class"]).mean() > share


def test_kernel_svm_separates_rings(spark):
    from pyspark.sql import functions as F

    from tablelearn.operators.kernel import fit_kernel_svm

    rng = np.random.default_rng(3)
    n = 600
    r = np.where(np.arange(n) % 2 == 0, 1.0, 3.0) + rng.normal(scale=0.2, size=n)
    a = rng.uniform(0, 2 * np.pi, size=n)
    rows = [(i, [float(r[i] * np.cos(a[i])), float(r[i] * np.sin(a[i]))], int(i % 2)) for i in range(n)]
    df = spark.createDataFrame(rows, "k bigint, x array<double>, y int")
    train, test = df.filter(F.col("k") % 3 != 0), df.filter(F.col("k") % 3 == 0)
    score = fit_kernel_svm(train, key="k", x="x", label="y", c=1.0, gamma=0.5, landmarks=64)
    out = score(test).toPandas()
    assert (out["__pred"] == out["y"]).mean() > 0.95


def test_spend_cross_validation_matches_numpy_folds(spark, sf001):
    usage = ["avg_session_length", "time_on_app", "time_on_website", "length_of_membership"]
    pdf = duck(sf001).execute("SELECT * FROM shoppers").df()
    pdf["customer"] = pdf["email"].str.strip().str.lower()
    latest = (pdf.sort_values(["customer", "recorded_at", "yearly_amount_spent"])
              .groupby("customer").tail(1).dropna(subset=usage))
    fold = np.floor(latest["customer"].map(u_of).to_numpy() * 5).astype(int)
    x, y = latest[usage].to_numpy(), latest["yearly_amount_spent"].to_numpy()
    got = {r["fold"]: r for r in shoppers.shopper_spend_cv(spark, sf001).collect()}
    rmses = []
    for f in range(5):
        b0, w = ols(x[fold != f], y[fold != f])
        err = y[fold == f] - (b0 + x[fold == f] @ w)
        rmse = float(np.sqrt(np.mean(err ** 2)))
        r2 = 1 - (err ** 2).sum() / ((y[fold == f] - y[fold == f].mean()) ** 2).sum()
        row = got[str(f + 1)]
        assert row["test_rows"] == (fold == f).sum() and row["train_rows"] == (fold != f).sum()
        assert math.isclose(row["test_rmse"], rmse, rel_tol=1e-6)
        assert math.isclose(row["test_r2"], r2, rel_tol=1e-6)
        rmses.append(rmse)
    assert math.isclose(got["mean"]["test_rmse"], float(np.mean(rmses)), rel_tol=1e-6)
    assert math.isclose(got["std"]["test_rmse"], float(np.std(rmses, ddof=1)), rel_tol=1e-4)


def test_churn_threshold_curve_is_monotone(spark, sf001):
    out = sorted(churn.churn_threshold_curve(spark, sf001).collect(), key=lambda r: r["threshold"])
    assert len(out) == 19 and len({r["rows"] for r in out}) == 1
    assert all(a["flagged"] >= b["flagged"] and a["recall"] >= b["recall"] for a, b in zip(out, out[1:]))
    assert all(0.0 <= r["precision"] <= 1.0 for r in out)


def test_knn_report_recomputes_from_predictions(spark, sf001):
    pred = anon.anon_knn_predict(spark, sf001).toPandas()
    report = {r["label"]: r for r in anon.anon_knn_report(spark, sf001).collect()}
    classes = sorted(set(pred["target_class"]) | set(pred["prediction"]))
    f1s = []
    for c in classes:
        tp = ((pred["target_class"] == c) & (pred["prediction"] == c)).sum()
        p = tp / max((pred["prediction"] == c).sum(), 1)
        r = tp / max((pred["target_class"] == c).sum(), 1)
        f1 = 2 * p * r / (p + r) if p + r else 0.0
        f1s.append(f1)
        row = report[str(c)]
        assert math.isclose(row["precision"], p) and math.isclose(row["recall"], r)
        assert math.isclose(row["f1"], f1) and row["support"] == (pred["target_class"] == c).sum()
    assert math.isclose(report["macro avg"]["f1"], float(np.mean(f1s)))
    assert math.isclose(report["accuracy"]["f1"], float((pred["target_class"] == pred["prediction"]).mean()))
    assert report["accuracy"]["support"] == len(pred)


def test_exploration_profile_agrees_with_its_parts(spark, sf001):
    out = shoppers.shopper_exploration_profile(spark, sf001).toPandas()
    assert set(out["section"]) == {"columns", "summary", "joint", "pairs", "trend", "residual_density",
                                   "coefficients"}
    coefs = dict(zip(out.loc[out["section"] == "coefficients", "item"],
                     out.loc[out["section"] == "coefficients", "value"]))
    fitted = items(shoppers.shopper_spend_regression(spark, sf001))
    for term, value in coefs.items():
        assert math.isclose(value, fitted[term], rel_tol=1e-9, abs_tol=1e-9)
    joint = out[out["section"] == "joint"]
    cells = joint[~joint["item"].str.contains(r"\*")]["value"].sum()
    x_marginals = joint[joint["item"].str.endswith("by=*")]["value"].sum()
    assert cells == x_marginals > 0
    n = duck(sf001).execute("SELECT count(*) FROM shoppers").fetchall()[0][0]
    assert out.loc[(out["section"] == "columns") & (out["item"] == "email:string"), "value"].iloc[0] == n


def test_forest_depth_sweep_shares_one_split(spark, sf001):
    out = sorted(colleges.college_forest_depth_sweep(spark, sf001).collect(), key=lambda r: r["depth"])
    pdf = duck(sf001).execute("SELECT college_name, private FROM colleges").df()
    test = pdf[pdf["college_name"].map(u_of) < 0.3]
    majority = test["private"].value_counts(normalize=True).max()
    assert [r["depth"] for r in out] == list(range(2, 11))
    assert all(r["test_rows"] == len(test) for r in out)
    if len(test) >= 100:
        assert all(r["accuracy"] > majority for r in out)
