"""Plans: filters reach the scan, top-k avoids a full sort, and no Python runs per row."""

from __future__ import annotations

import pytest

from mercato.plans import catalog, shop


def physical_plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_status_filter_is_pushed_to_parquet(spark, small_dir):
    plan = physical_plan(shop.filter_equals(spark, small_dir))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,Delivered)]" in plan


def test_date_range_is_pushed_to_parquet(spark, small_dir):
    plan = physical_plan(shop.filter_dates_excluding(spark, small_dir))
    assert "GreaterThanOrEqual(order_date,2024-08-10)" in plan and "LessThanOrEqual(order_date,2024-08-25)" in plan


def test_only_needed_columns_are_read(spark, small_dir):
    plan = physical_plan(shop.group_min_max(spark, small_dir))
    assert "ReadSchema: struct<category:string,unit_price:decimal(10,2)>" in plan


def test_top_k_takes_ordered_without_full_sort(spark, small_dir):
    plan = physical_plan(shop.top_products_by_quantity(spark, small_dir))
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    "job",
    [
        shop.revenue_by_status,
        shop.inner_join,
        shop.full_outer_join,
        shop.net_revenue_by_category,
        shop.reconcile_order_totals,
        catalog.category_summary,
        catalog.catalog_insight_metrics,
        catalog.top_k_frequent,
        catalog.preview,
    ],
)
def test_no_python_evaluation(spark, small_dir, job):
    plan = physical_plan(job(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan


def test_catalog_copies_are_removed_by_hashing(spark, small_dir):
    plan = physical_plan(catalog.category_summary(spark, small_dir))
    assert "HashAggregate" in plan and "SortAggregate" not in plan
