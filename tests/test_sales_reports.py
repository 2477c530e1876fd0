"""Sales reports against their SQL statements, on clean and on odd tables."""

from __future__ import annotations

import pytest

from mercato.plans import sales
from tests.compare import assert_same_rows

REPORTS = [
    (sales.customer_retention, sales.CUSTOMER_RETENTION_SQL),
    (sales.stock_cover, sales.STOCK_COVER_SQL),
    (sales.products_bought_together, sales.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (sales.feedback_terms, sales.FEEDBACK_TERMS_SQL),
]


@pytest.mark.parametrize("report,sql", REPORTS, ids=lambda x: getattr(x, "__name__", ""))
def test_report(spark, small_dir, odd_dir, report, sql):
    for folder in (small_dir, odd_dir):
        assert_same_rows(report(spark, folder), sql, folder, digits=8)


def test_first_month_retains_everyone(spark, odd_dir):
    first = sales.customer_retention(spark, odd_dir).where("months_since = 0")
    assert first.where("retention <> 1").count() == 0 and first.count() > 0
