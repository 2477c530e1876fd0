"""Catalog cleaning and reports agree with their SQL statements."""

from __future__ import annotations

import pytest

from mercato.plans import catalog
from tests.compare import assert_same_rows

REPORTS = [
    ("table_shape", catalog.table_shape, catalog.TABLE_SHAPE_SQL),
    ("catalog_price_fit", catalog.catalog_price_fit, catalog.CATALOG_PRICE_FIT_SQL),
    ("catalog_profile", catalog.catalog_profile, catalog.CATALOG_PROFILE_SQL),
    ("catalog_cleaning_audit", catalog.catalog_cleaning_audit, catalog.CATALOG_CLEANING_AUDIT_SQL),
    ("catalog_clean", catalog.cleaned_catalog, catalog.CATALOG_CLEAN_SQL),
    ("price_histogram", catalog.price_histogram, catalog.PRICE_HISTOGRAM_SQL),
    ("rating_histogram", catalog.rating_histogram, catalog.RATING_HISTOGRAM_SQL),
    ("price_density_curve", catalog.price_density_curve, catalog.PRICE_DENSITY_CURVE_SQL),
    ("rating_density_curve", catalog.rating_density_curve, catalog.RATING_DENSITY_CURVE_SQL),
    ("box_summary", catalog.box_summary, catalog.BOX_SUMMARY_SQL),
    ("box_outliers", catalog.box_outliers, catalog.BOX_OUTLIERS_SQL),
    ("scatter_grid", catalog.scatter_grid, catalog.SCATTER_GRID_SQL),
    ("category_summary", catalog.category_summary, catalog.CATEGORY_SUMMARY_SQL),
    ("catalog_category_report", catalog.catalog_category_report, catalog.CATALOG_CATEGORY_REPORT_SQL),
    ("category_opportunities", catalog.category_opportunities, catalog.CATEGORY_OPPORTUNITIES_SQL),
    ("category_concentration", catalog.category_concentration, catalog.CATEGORY_CONCENTRATION_SQL),
    ("top_k_frequent", catalog.top_k_frequent, catalog.TOP_K_FREQUENT_SQL),
    ("value_counts", catalog.value_counts, catalog.VALUE_COUNTS_SQL),
    ("preview", catalog.preview, catalog.PREVIEW_SQL),
    ("describe_numeric", catalog.describe_numeric, catalog.DESCRIBE_NUMERIC_SQL),
    ("catalog_insight_metrics", catalog.catalog_insight_metrics, catalog.CATALOG_INSIGHT_METRICS_SQL),
    ("correlation_matrix", catalog.correlation_matrix, catalog.CORRELATION_MATRIX_SQL),
    ("cleaned_null_counts", catalog.cleaned_null_counts, catalog.CLEANED_NULL_COUNTS_SQL),
    ("category_price_quartiles", catalog.category_price_quartiles, catalog.CATEGORY_PRICE_QUARTILES_SQL),
    ("seller_rating_summary", catalog.seller_rating_summary, catalog.SELLER_RATING_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,job,sql", REPORTS, ids=[r[0] for r in REPORTS])
def test_report_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir, digits=8)


@pytest.mark.parametrize("name,job,sql", REPORTS, ids=[r[0] for r in REPORTS])
def test_report_matches_sql(spark, mid_dir, name, job, sql):
    assert_same_rows(job(spark, mid_dir), sql, mid_dir, digits=8)


def test_approximate_quartiles_are_values_of_the_column_within_rank_tolerance(spark, odd_dir):
    from tests.compare import duck_rows

    rows = {r.column_name: r for r in catalog.describe_numeric_approx(spark, odd_dir).collect()}
    for col in ("final_price", "rating"):
        _, vals = duck_rows(f"SELECT {col} FROM ({catalog.CATALOG_CLEAN_SQL}) WHERE {col} IS NOT NULL", odd_dir)
        values = sorted(v[0] for v in vals)
        n = len(values)
        row = rows[col]
        assert row["count"] == n and row["min"] == values[0] and row["max"] == values[-1]
        assert row["min"] <= row.p25 <= row.p50 <= row.p75 <= row["max"]
        for q, got in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, f"{got} is not a value of {col}"
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_price_strategy_covers_the_most_populated_categories(spark, odd_dir):
    from tests.compare import duck_rows

    rows = catalog.price_strategy_by_category(spark, odd_dir).collect()
    _, top = duck_rows(
        f"SELECT category, count(*) FROM ({catalog.CATALOG_CLEAN_SQL}) WHERE category IS NOT NULL "
        "GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10",
        odd_dir,
    )
    assert {r.category: r.listing_count for r in rows} == dict(top)
    assert sorted(r["rank"] for r in rows) == list(range(1, len(top) + 1))
    advice = {
        "add discounted and mid-tier items",
        "add discounted items",
        "add mid-tier items",
        "keep the current mix of discount and mid-tier items",
    }
    for r in rows:
        assert 0.0 <= r.discounted_share <= 1.0 and 0.0 <= r.mid_tier_share <= 1.0
        assert r.mid_tier_low <= r.median_price <= r.mid_tier_high
        assert r.advice in advice
