"""The ledger of all batches equals placing them one after the other."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mercato.plans.stock_ledger import stock_ledger_by_batch
from mercato.sources import tables
from tests.serial_orders import serial_ledger

COLUMNS = ["batch_id", "product_id", "opening_stock", "units", "closing_stock"]


@pytest.mark.parametrize("which", ["odd", "mid"])
def test_ledger_matches_serial_batches(spark, odd_dir, mid_dir, which):
    base = odd_dir if which == "odd" else mid_dir
    ledger = stock_ledger_by_batch(spark, base)
    assert ledger.columns == COLUMNS
    rows = [tuple(r) for r in ledger.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == serial_ledger(base)


def test_placing_all_requests_again_changes_nothing(spark, small_dir, tmp_path):
    paths = {"orders_table": str(tmp_path / "orders"), "items_table": str(tmp_path / "items")}
    day = dt.date(2026, 1, 20)
    first = stock_ledger_by_batch(spark, small_dir, day, str(tmp_path / "one"), **paths)
    placed = spark.read.parquet(paths["orders_table"])
    assert first.count() > 0 and placed.where("status = 'Pending' AND order_date = DATE'2026-01-20'").count() == placed.count() > 0
    assert first.agg(F.sum("units")).first() == spark.read.parquet(paths["items_table"]).agg(F.sum("quantity")).first()
    again = stock_ledger_by_batch(spark, small_dir, day, str(tmp_path / "two"), **paths)
    assert again.count() == 0 and spark.read.parquet(paths["orders_table"]).count() == placed.count()
    stock = [spark.read.parquet(str(tmp_path / run / "products")).agg(F.sum("stock_qty")).first()[0] for run in ("one", "two")]
    assert stock[0] == stock[1]


def test_a_line_id_can_be_used_again_only_if_its_order_was_refused(spark, tmp_path):
    """Made-up requests: order 1 takes line id 70, so order 2 may not; order 3 is refused for stock, so order 4 may use 71."""
    price, when = Decimal("5.00"), dt.datetime(2026, 1, 1)
    made_up = {
        tables.SHOP_CUSTOMERS: (tables.CUSTOMERS_SCHEMA, [(9, "A", "B", "a@b", "C", "D", when.date(), True)]),
        tables.SHOP_PRODUCTS: (tables.PRODUCTS_SCHEMA, [(5, "P", "K", "M", price, 4), (6, "Q", "K", "M", price, None)]),
        tables.SHOP_ORDERS: (tables.ORDERS_SCHEMA, []),
        tables.SHOP_ORDER_ITEMS: (tables.ORDER_ITEMS_SCHEMA, []),
        tables.ORDER_REQUESTS: (
            tables.ORDER_REQUESTS_SCHEMA,
            [(order, 9, price, batch, when, when) for order, batch in ((4, 4), (3, 3), (2, 2), (1, 1))],
        ),
        tables.ORDER_REQUEST_ITEMS: (
            tables.ORDER_ITEMS_SCHEMA,
            [(i, o, p, q, price, None) for i, o, p, q in ((70, 1, 5, 3), (70, 2, 6, 1), (71, 3, 5, 2), (71, 4, 5, 1), (72, 4, 6, 8))],
        ),
    }
    for name, (schema, rows) in made_up.items():
        spark.createDataFrame(rows, schema).write.parquet(tables.table_path(str(tmp_path), name))
    ledger = stock_ledger_by_batch(spark, str(tmp_path), out_dir=str(tmp_path / "out"))
    assert {tuple(r) for r in ledger.collect()} == {(1, 5, 4, 3, 1), (4, 5, 1, 1, 0), (4, 6, None, 8, None)}
