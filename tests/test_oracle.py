"""Every job whose result SQL can state exactly is compared with that SQL
run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from oracle import assert_same
from shelfwise.plans import (
    basket_jobs,
    catalog_jobs,
    cluster_jobs,
    factor_jobs,
    model_jobs,
    offer_jobs,
    sales_reports,
    similarity_jobs,
    stream_jobs,
)

CASES = [
    (sales_reports, "split_sizes"),
    (sales_reports, "customer_holdout_split"),
    (sales_reports, "holdout_rows_split"),
    (sales_reports, "recent_weeks_split"),
    (sales_reports, "calendar_recent_weeks_split"),
    (sales_reports, "build_interactions"),
    (sales_reports, "interaction_stats"),
    (sales_reports, "user_histories"),
    (sales_reports, "build_baskets"),
    (sales_reports, "distinct_customers"),
    (sales_reports, "null_counts"),
    (sales_reports, "sentinel_counts"),
    (sales_reports, "describe_quantity"),
    (sales_reports, "distinct_counts"),
    (sales_reports, "profile_sales"),
    (sales_reports, "earliest_sales"),
    (sales_reports, "uncatalogued_products"),
    (catalog_jobs, "ingest_raw_sales"),
    (catalog_jobs, "clean_product_names"),
    (catalog_jobs, "lookup_product_names"),
    (catalog_jobs, "load_product_catalog"),
    (catalog_jobs, "upsert_catalog_batch"),
    (catalog_jobs, "complete_product_catalog"),
    (factor_jobs, "score_customer_items"),
    (factor_jobs, "holdout_rmse"),
    (factor_jobs, "top5_all_customers"),
    (factor_jobs, "recommend_for_customers"),
    (factor_jobs, "exclude_purchased_recommendations"),
    (factor_jobs, "precision_at_5"),
    (factor_jobs, "ndcg_at_5"),
    (factor_jobs, "mean_average_precision"),
    (factor_jobs, "evaluation_report"),
    (factor_jobs, "actual_vs_recommended"),
    (factor_jobs, "popularity_baseline_metrics"),
    (similarity_jobs, "similar_products"),
    (similarity_jobs, "similar_products_all"),
    (similarity_jobs, "similar_products_named"),
    (similarity_jobs, "basket_holdout_hit_rate"),
    (similarity_jobs, "serve_checkout_batch"),
    (similarity_jobs, "copurchase_lift_recommendations"),
    (cluster_jobs, "assign_clusters"),
    (cluster_jobs, "silhouette_of_assignments"),
    (cluster_jobs, "cluster_members"),
    (cluster_jobs, "cluster_vectors"),
    (cluster_jobs, "cluster_samples"),
    (cluster_jobs, "save_load_clusters"),
    (model_jobs, "save_load_factors"),
    (model_jobs, "export_item_vectors"),
    (model_jobs, "save_load_vectors"),
    (basket_jobs, "copurchase_pair_counts"),
    (basket_jobs, "copurchase_top_partners"),
    (offer_jobs, "complete_open_baskets"),
    (stream_jobs, "stream_ingest_raw_sales"),
    (stream_jobs, "stream_dedupe_checkout_events"),
    (stream_jobs, "stream_basket_assembly"),
    (stream_jobs, "stream_customer_histories"),
    (stream_jobs, "serve_checkout_stream"),
    (stream_jobs, "stream_suggestion_quality"),
]


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_sql(spark, sf001, module, name):
    df = getattr(module, name)(spark, sf001)
    sql = getattr(module, name.upper() + "_SQL")
    assert_same(df, sql, sf001)


# The odd copy holds NULLs, repeated rows and repeated keys; every job must
# still give exactly what its SQL states.
ODD_CASES = CASES


@pytest.mark.parametrize("module,name", ODD_CASES, ids=[n for _, n in ODD_CASES])
def test_matches_sql_on_odd_rows(spark, odd, module, name):
    df = getattr(module, name)(spark, odd)
    sql = getattr(module, name.upper() + "_SQL")
    assert_same(df, sql, odd)
