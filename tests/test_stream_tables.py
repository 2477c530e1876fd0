"""Streams over tables that are one file or a folder of files."""

from __future__ import annotations

import datetime as dt
import glob
import shutil
from decimal import Decimal

import pytest

from mercato.sources import tables
from mercato.streaming import catalog_stream, order_intake, request_counts, running_profile

NOW, ONE = dt.datetime(2025, 1, 1, 12), Decimal(1)


@pytest.fixture(scope="module", params=["file", "folder"])
def base_dir(request, spark, tmp_path_factory):
    """Nine listings, one of them twice, and nine requests for one product of which there are five."""
    listing = lambda k: (k, f"title {k}", "c", 2.0, "1", None, 4.0, 3, None, "s", None, None, None, None)
    rows = {
        tables.CATALOG_LISTINGS: ([listing(k) for k in (*range(9), 0)], tables.CATALOG_SCHEMA),
        tables.ORDER_REQUESTS: ([(k, 1, ONE, 1, NOW, NOW) for k in range(9)], tables.ORDER_REQUESTS_SCHEMA),
        tables.ORDER_REQUEST_ITEMS: ([(k, k, 1, 1, ONE, None) for k in range(9)], tables.ORDER_ITEMS_SCHEMA),
        tables.SHOP_CUSTOMERS: ([(1, "a", "b", "e", "c", "s", NOW.date(), True)], tables.CUSTOMERS_SCHEMA),
        tables.SHOP_PRODUCTS: ([(1, "p", "c", "b", ONE, 5)], tables.PRODUCTS_SCHEMA),
        tables.SHOP_ORDERS: ([], tables.ORDERS_SCHEMA),
        tables.SHOP_ORDER_ITEMS: ([], tables.ORDER_ITEMS_SCHEMA),
    }
    root = tmp_path_factory.mktemp("tables")
    for name, (content, schema) in rows.items():
        table = spark.createDataFrame(content, schema)
        if request.param == "folder":
            table.repartition(3).write.parquet(tables.table_path(str(root), name))
        else:
            table.coalesce(1).write.parquet(str(root / "written" / name))
            shutil.copy(glob.glob(str(root / "written" / name / "*.parquet"))[0], tables.table_path(str(root), name))
    return str(root)


def test_listings(spark, base_dir):
    assert sorted(r.product_id for r in catalog_stream.catalog_clean_stream(spark, base_dir).collect()) == [*range(9)]
    profile = {r.column_name: r.non_missing_count for r in running_profile.catalog_running_profile(spark, base_dir).collect()}
    assert len(profile) == 14 and profile["title"] == 10 and profile["videos"] == 0


def test_requests(spark, base_dir):
    assert [r.on_time_count for r in request_counts.hourly_request_counts_stream(spark, base_dir).collect()] == [9]
    assert sorted(r.order_id for r in order_intake.order_intake_stream(spark, base_dir).where("accepted").collect()) == [*range(5)]
