"""Laws that tie reports to each other, checked on the odd tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from mercato.plans import catalog, shop


def test_concentration_shares_sum_to_one(spark, odd_dir):
    rows = catalog.category_concentration(spark, odd_dir).collect()
    assert math.isclose(sum(r.share for r in rows), 1.0, rel_tol=1e-12)
    largest = min(rows, key=lambda r: (-r.listing_count, r.category.encode()))
    assert math.isclose(largest.cumulative_share, largest.share, rel_tol=1e-12)
    assert math.isclose(max(r.cumulative_share for r in rows), 1.0, rel_tol=1e-12)


def test_outlier_rows_match_outlier_count(spark, odd_dir):
    summary = catalog.box_summary(spark, odd_dir).first()
    assert catalog.box_outliers(spark, odd_dir).count() == summary.outlier_count


def test_union_equals_full_join_without_repeats(spark, odd_dir):
    full = shop.full_outer_join(spark, odd_dir).distinct()
    union = shop.union_distinct(spark, odd_dir)
    assert full.exceptAll(union).count() == 0 and union.exceptAll(full).count() == 0


def test_monthly_revenue_adds_up_to_status_revenue(spark, odd_dir):
    monthly = shop.monthly_revenue_by_status(spark, odd_dir).groupBy("status").agg(F.sum("total_revenue").alias("t"))
    by_status = {r.status: r.total_revenue for r in shop.revenue_by_status(spark, odd_dir).collect()}
    assert {r.status: r.t for r in monthly.collect()} == by_status


def test_histogram_and_scatter_counts_add_up(spark, odd_dir):
    clean = catalog.cleaned_catalog(spark, odd_dir)
    prices = clean.where("final_price IS NOT NULL").count()
    assert sum(r["count"] for r in catalog.price_histogram(spark, odd_dir).collect()) == prices
    grid = catalog.scatter_grid(spark, odd_dir).groupBy("y_measure").agg(F.sum("count").alias("n"))
    pairs = {
        "final_price": clean.where("rating IS NOT NULL AND final_price IS NOT NULL").count(),
        "popularity": clean.where("rating IS NOT NULL AND popularity IS NOT NULL").count(),
    }
    assert {r.y_measure: r.n for r in grid.collect()} == pairs


def test_value_counts_sum_to_cleaned_rows(spark, odd_dir):
    total = sum(r["count"] for r in catalog.value_counts(spark, odd_dir).collect())
    assert total == catalog.cleaned_catalog(spark, odd_dir).count()


def test_cleaning_audit_agrees_with_cleaned_table(spark, odd_dir):
    audit = catalog.catalog_cleaning_audit(spark, odd_dir).first()
    assert audit.rows_after == catalog.cleaned_catalog(spark, odd_dir).count()
    assert audit.rows_before == audit.rows_after + audit.duplicate_rows
