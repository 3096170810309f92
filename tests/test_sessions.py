"""Session-log and customer-profile jobs: approximate answers within their stated bounds,
order-free merging, and re-runs that replace rather than append."""

import math

import numpy as np

from compare import duck
from tablelearn.plans import sessions, shoppers


def _distinct_sessions(folder):
    return duck(folder).execute("""
        SELECT DISTINCT ON (session_id) *, nullif(upper(trim(location)), '') AS loc
        FROM net_sessions ORDER BY session_id, logged_at, client_banner""").df()


def test_approx_quartiles_within_rank_error(spark, sf001):
    s = _distinct_sessions(sf001)
    got = sessions.session_approx_quartiles(spark, sf001).toPandas()
    groups = {}
    for loc, grp in s.groupby(s["loc"].fillna("<null>")):
        for measure in ["bytes_transferred", "session_connection_time"]:
            groups[(None if loc == "<null>" else loc, measure)] = np.sort(grp[measure].dropna().to_numpy())
    assert len(got) == len([v for v in groups.values() if len(v)])
    for r in got.itertuples():
        values = groups[(r.location if isinstance(r.location, str) else None, r.measure)]
        n = len(values)
        assert r.n == n
        for p, q in [(0.25, r.q25), (0.5, r.q50), (0.75, r.q75)]:
            exact = math.ceil(p * n)
            ranks = np.nonzero(values == q)[0] + 1
            assert len(ranks), "reported quartile must be an actual value"
            assert np.min(np.abs(ranks - exact)) <= 0.01 * n + 1e-9


def test_approx_distinct_sources_within_five_percent(spark, sf001):
    exact = duck(sf001).execute("""
        SELECT CAST(started_at AS DATE) AS day, count(DISTINCT session_id) AS s,
               count(DISTINCT source_ip) AS d FROM net_sessions GROUP BY 1""").df()
    got = sessions.session_approx_distinct_sources(spark, sf001).toPandas()
    merged = exact.merge(got, left_on=exact["day"].dt.date, right_on="day")
    assert len(merged) == len(exact) == len(got)
    assert (merged["s"] == merged["sessions"]).all()
    assert (np.abs(merged["sources_estimate"] - merged["d"]) <= 0.05 * merged["d"]).all()


def test_ingest_rerun_replaces_the_table(spark, sf001):
    first = sessions.session_ingest_dedup(spark, sf001).count()
    again = sessions.session_ingest_dedup(spark, sf001)
    assert again.count() == first == again.select("session_id").distinct().count()


def _profile_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_profile_merge_is_order_free_and_idempotent(spark, sf001):
    from pyspark.sql import functions as F

    raw = shoppers.shoppers(spark, sf001)
    whole, _ = shoppers.merge_profiles(raw)
    expected = _profile_rows(whole)

    newer = raw.filter(F.col("recorded_at") >= F.lit("2026-03-01").cast("timestamp_ntz"))
    older = raw.filter(F.col("recorded_at") < F.lit("2026-03-01").cast("timestamp_ntz"))
    p1, s1 = shoppers.merge_profiles(newer)
    p2, s2 = shoppers.merge_profiles(older, p1, s1)
    assert _profile_rows(p2) == expected
    p3, _ = shoppers.merge_profiles(older, p2, s2)
    assert _profile_rows(p3) == expected

    pdf = duck(sf001).execute("SELECT DISTINCT * FROM shoppers").df()
    pdf["key"] = pdf["email"].str.strip().str.lower()
    assert len(expected) == pdf["key"].nunique()
    snapshots = pdf.groupby("key").size().to_dict()
    latest = pdf.sort_values(["key", "recorded_at", "yearly_amount_spent", "address"]).groupby("key").tail(1)
    spend = dict(zip(latest["key"], latest["yearly_amount_spent"]))
    for r in whole.collect():
        assert r["snapshots"] == snapshots[r["email"]]
        assert r["yearly_amount_spent"] == spend[r["email"]]


def test_head_orders_by_session_and_keeps_copies(spark, odd):
    rows = sessions.session_head(spark, odd).collect()
    ids = [r["session_id"] for r in rows]
    assert ids == sorted(ids) and len(rows) == min(20, duck(odd).execute(
        "SELECT count(*) FROM net_sessions").fetchall()[0][0])


def test_profile_upsert_rerun_changes_nothing(spark, sf001):
    first = _profile_rows(shoppers.shopper_profile_upsert(spark, sf001))
    again = _profile_rows(shoppers.shopper_profile_upsert(spark, sf001))
    assert first == again
