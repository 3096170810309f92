"""Each job with a SQL restatement gives the same rows as DuckDB on the same tables."""

import pytest

from tablelearn.plans import anon, churn, cruise, feed, housing, kernels, sessions, shoppers, voyagers

from compare import assert_same_rows, duck

CASES = [
    (sessions.session_lateness_profile, sessions.LATENESS_BY_DAY_SQL),
    (sessions.session_country_day_profile, sessions.COUNTRY_DAY_ACTIVITY_SQL),
    (sessions.session_source_profile, sessions.SOURCE_PROFILE_SQL),
    (sessions.session_top_sources, sessions.TOP_SOURCES_BY_BYTES_SQL),
    (sessions.session_source_bursts, sessions.SOURCE_BURSTS_SQL),
    (sessions.session_random_split, sessions.SESSION_SPLIT_SQL),
    (sessions.session_head, sessions.FIRST_TWENTY_SESSIONS_SQL),
    (sessions.session_ingest_dedup, sessions.LANDED_SESSIONS_SQL),
    (sessions.session_column_info, sessions.SESSION_COLUMN_PRESENCE_SQL),
    (sessions.session_peak_load, sessions.PEAK_LOAD_SQL),
    (churn.churn_prospect_drift, churn.FEATURE_DRIFT_SQL),
    (housing.housing_price_by_bedrooms, housing.PRICE_BINS_BY_BEDROOMS_SQL),
    (cruise.cruise_line_counts, cruise.SHIPS_PER_LINE_SQL),
    (cruise.cruise_line_index, cruise.LINE_FREQUENCY_INDEX_SQL),
    (cruise.cruise_crew_cabin_corr, cruise.CREW_CABIN_CORRELATION_SQL),
    (housing.housing_corr_matrix, housing.PAIRWISE_CORRELATION_SQL),
    (housing.housing_describe_quartiles, housing.COLUMN_QUARTILES_SQL),
    (churn.churn_describe, churn.ACCOUNT_SUMMARY_SQL),
    (churn.churn_feature_vectors, churn.ACCOUNT_FEATURE_ARRAYS_SQL),
    (voyagers.voyager_drop_nulls, voyagers.COMPLETE_MODEL_ROWS_SQL),
    (voyagers.voyager_model_table, voyagers.WITHOUT_FREE_TEXT_SQL),
    (voyagers.voyager_null_mask, voyagers.MISSING_FLAGS_SQL),
    (voyagers.voyager_age_impute, voyagers.AGE_BY_CLASS_FILL_SQL),
    (voyagers.voyager_title_age_impute, voyagers.TITLE_MEDIAN_FILL_SQL),
    (voyagers.voyager_survival_by_class, voyagers.SURVIVAL_BY_CLASS_COUNTS_SQL),
    (voyagers.voyager_fare_histogram, voyagers.FARE_HISTOGRAM_SQL),
    (voyagers.voyager_age_box_by_class, voyagers.AGE_BOX_BY_CLASS_SQL),
    (voyagers.voyager_missingness_map, voyagers.MISSING_SHARE_BY_BLOCK_SQL),
    (voyagers.voyager_port_one_hot, voyagers.PORT_FREQUENCY_ENCODING_SQL),
    (voyagers.voyager_dummy_levels, voyagers.SORTED_LEVEL_INDICATORS_SQL),
    (voyagers.voyager_exact_split, voyagers.EXACT_LABELLED_SPLIT_SQL),
    (voyagers.voyager_feature_frame, voyagers.SIDE_BY_SIDE_FEATURES_SQL),
    (kernels.kernel_unit_std_scale, kernels.UNIT_DEVIATION_SCALING_SQL),
    (kernels.kernel_scatter_sample, kernels.HASH_SAMPLE_PER_VARIETY_SQL),
    (kernels.kernel_pair_grid, kernels.PAIRWISE_BINNED_COUNTS_SQL),
    (kernels.kernel_nearest_variety_centre, kernels.NEAREST_VARIETY_CENTRE_SQL),
    (kernels.kernel_centre_cost, kernels.NEAREST_CENTRE_COST_SQL),
    (shoppers.shopper_spend_density, shoppers.SPEND_DENSITY_SQL),
    (shoppers.shopper_membership_trend, shoppers.MEMBERSHIP_TREND_SQL),
    (shoppers.shopper_web_spend_joint, shoppers.WEB_SPEND_GRID_SQL),
    (shoppers.shopper_app_membership_hexbin, shoppers.APP_MEMBERSHIP_HEX_CELLS_SQL),
    (shoppers.shopper_profile_upsert, shoppers.CURRENT_PROFILES_SQL),
    (feed.feed_preservative_auc, feed.PRESERVATIVE_C_AUC_SQL),
    (anon.anon_standardize, anon.STANDARD_SCORES_SQL),
    (anon.anon_knn_k_selection, anon.NEIGHBOUR_ERROR_BY_K_SQL),
    (anon.anon_knn_predict, anon.NEIGHBOUR_VOTE_23_SQL),
    (anon.anon_knn_confusion, anon.NEAREST_NEIGHBOUR_CONFUSION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, job, sql, scale):
    import os

    folder = os.path.join(data_root, scale)
    expected = duck(folder).execute(sql).df()
    assert_same_rows(job(spark, folder), expected)
