"""Reports, analyses, profiles and checks against SQL stating their expected results."""

from __future__ import annotations

import os

import pytest

from martcraft import jobs
from martcraft.plans import reports_sql

REPORTS = [
    "sales_kpis", "filtered_sales_kpis", "revenue_by_day_channel", "revenue_by_channel",
    "avg_revenue_by_weekday", "revenue_by_hour", "revenue_by_category", "top_products",
    "facet_counts", "executive_kpis", "sales_by_region_category", "sales_by_brand",
    "ticket_by_channel", "vip_channel_mix", "sales_breakdown", "monthly_cohorts",
    "customer_vip_share", "filtered_customer_segments",
    "customer_kpis", "segment_summary", "revenue_by_region", "top_customers", "vip_summary",
    "pricing_kpis", "price_class_summary", "price_gap_by_category", "overpriced_products",
    "filtered_price_position", "catalogue_kpis", "best_sellers", "peak_hour",
    "suspect_revenue_by_day", "unregistered_product_sales", "sales_before_listing",
    "price_by_channel", "quote_history", "rfm_scores", "profile_defects", "profile_numeric",
    "multi_price_products", "channel_value_counts", "duplicate_sale_ids",
]

RAW_PROFILES = ["profile_defects", "profile_numeric", "multi_price_products",
                "channel_value_counts", "duplicate_sale_ids"]


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, sf001, against_sql, name):
    sql = getattr(reports_sql, f"{name.upper()}_SQL")
    against_sql(getattr(jobs, name)(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name", RAW_PROFILES)
def test_raw_profiles_on_odd_rows(spark, odd_dir, against_sql, name):
    sql = getattr(reports_sql, f"{name.upper()}_SQL")
    against_sql(getattr(jobs, name)(spark, odd_dir), sql, odd_dir)
