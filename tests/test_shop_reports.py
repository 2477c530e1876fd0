"""Shop reports agree with their SQL statements on clean and on odd data."""

from __future__ import annotations

import pytest

from mercato.plans import shop
from tests.compare import assert_same_rows

REPORTS = [
    ("table_scan", shop.table_scan, shop.TABLE_SCAN_SQL),
    ("project", shop.project, shop.PROJECT_SQL),
    ("distinct_values", shop.distinct_values, shop.DISTINCT_VALUES_SQL),
    ("filter_equals", shop.filter_equals, shop.FILTER_EQUALS_SQL),
    ("filter_category_price", shop.filter_category_price, shop.FILTER_CATEGORY_PRICE_SQL),
    ("filter_state_dates", shop.filter_state_dates, shop.FILTER_STATE_DATES_SQL),
    ("filter_dates_excluding", shop.filter_dates_excluding, shop.FILTER_DATES_EXCLUDING_SQL),
    ("filter_on_date", shop.filter_on_date, shop.FILTER_ON_DATE_SQL),
    ("filter_year", shop.filter_year, shop.FILTER_YEAR_SQL),
    ("count_orders", shop.count_orders, shop.COUNT_ORDERS_SQL),
    ("filtered_sum", shop.filtered_sum, shop.FILTERED_SUM_SQL),
    ("group_average", shop.group_average, shop.GROUP_AVERAGE_SQL),
    ("revenue_by_status", shop.revenue_by_status, shop.REVENUE_BY_STATUS_SQL),
    ("group_min_max", shop.group_min_max, shop.GROUP_MIN_MAX_SQL),
    ("group_having", shop.group_having, shop.GROUP_HAVING_SQL),
    ("conditional_counts", shop.conditional_counts, shop.CONDITIONAL_COUNTS_SQL),
    ("price_tiers", shop.price_tiers, shop.PRICE_TIERS_SQL),
    ("inner_join", shop.inner_join, shop.INNER_JOIN_SQL),
    ("left_join", shop.left_join, shop.LEFT_JOIN_SQL),
    ("right_join", shop.right_join, shop.RIGHT_JOIN_SQL),
    ("full_outer_join", shop.full_outer_join, shop.FULL_OUTER_JOIN_SQL),
    ("union_distinct", shop.union_distinct, shop.UNION_DISTINCT_SQL),
    ("three_table_join", shop.three_table_join, shop.THREE_TABLE_JOIN_SQL),
    ("customer_order_summary", shop.customer_order_summary, shop.CUSTOMER_ORDER_SUMMARY_SQL),
    ("monthly_revenue_by_status", shop.monthly_revenue_by_status, shop.MONTHLY_REVENUE_BY_STATUS_SQL),
    ("net_revenue_by_category", shop.net_revenue_by_category, shop.NET_REVENUE_BY_CATEGORY_SQL),
    ("top_products_by_quantity", shop.top_products_by_quantity, shop.TOP_PRODUCTS_BY_QUANTITY_SQL),
    ("tier_revenue", shop.tier_revenue, shop.TIER_REVENUE_SQL),
    ("repeat_customer_share", shop.repeat_customer_share, shop.REPEAT_CUSTOMER_SHARE_SQL),
    ("requested_demand_vs_stock", shop.requested_demand_vs_stock, shop.REQUESTED_DEMAND_VS_STOCK_SQL),
    ("reconcile_order_totals", shop.reconcile_order_totals, shop.RECONCILE_ORDER_TOTALS_SQL),
    ("customer_state_revenue", shop.customer_state_revenue, shop.CUSTOMER_STATE_REVENUE_SQL),
    (
        "order_status_normalised_revenue",
        shop.order_status_normalised_revenue,
        shop.ORDER_STATUS_NORMALISED_REVENUE_SQL,
    ),
]


@pytest.mark.parametrize("name,job,sql", REPORTS, ids=[r[0] for r in REPORTS])
def test_report_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize("name,job,sql", REPORTS, ids=[r[0] for r in REPORTS])
def test_report_matches_sql(spark, mid_dir, name, job, sql):
    assert_same_rows(job(spark, mid_dir), sql, mid_dir)
