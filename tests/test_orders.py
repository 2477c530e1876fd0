"""Order placement gives the one-at-a-time answer, and deletes remove exactly the named orders."""

from __future__ import annotations

import datetime as dt

import pytest

from mercato.plans import orders
from tests.compare import assert_same_rows
from tests.serial_orders import serial_outcomes


@pytest.mark.parametrize("which", ["odd", "mid"])
def test_outcomes_match_serial_placement(spark, odd_dir, mid_dir, which):
    base = odd_dir if which == "odd" else mid_dir
    got = {r.order_id: (r.status == "Succeeded", list(r.reasons)) for r in orders.order_outcomes(spark, base).collect()}
    want = serial_outcomes(base)
    assert got == want


def test_place_order_batch_writes_consistent_tables(spark, odd_dir, tmp_path):
    out = str(tmp_path / "placed")
    placed = orders.place_order_batch(spark, odd_dir, as_of=dt.date(2026, 1, 15), out_dir=out)
    accepted = {r.order_id for r in placed.where("accepted").collect()}
    want = {o for o, (ok, _) in serial_outcomes(odd_dir).items() if ok}
    assert accepted == want
    new_orders = spark.read.parquet(f"{out}/orders")
    assert {r.order_id for r in new_orders.collect()} == accepted
    assert new_orders.where("status <> 'Pending' OR order_date <> DATE'2026-01-15'").count() == 0
    new_lines = spark.read.parquet(f"{out}/order_items")
    assert {r.order_id for r in new_lines.select("order_id").distinct().collect()} == accepted
    before = spark.read.parquet(f"{odd_dir}/shop_products.parquet").dropDuplicates()
    after = spark.read.parquet(f"{out}/products")
    taken = new_lines.groupBy("product_id").sum("quantity").collect()
    drops = {r.product_id: r[1] for r in taken}
    stock_before = {r.product_id: r.stock_qty for r in before.collect()}
    for r in after.collect():
        if stock_before[r.product_id] is not None:
            assert stock_before[r.product_id] - r.stock_qty == drops.get(r.product_id, 0)
    products = spark.read.parquet(f"{out}/products")
    assert products.where("stock_qty < 0").count() <= spark.read.parquet(f"{odd_dir}/shop_products.parquet").where(
        "stock_qty < 0"
    ).select("product_id").distinct().count()


def test_delete_orders_matches_sql(spark, odd_dir, tmp_path):
    assert_same_rows(orders.delete_orders(spark, odd_dir, out_dir=str(tmp_path / "d")), orders.DELETE_ORDERS_SQL, odd_dir)


def test_placing_the_same_requests_again_accepts_none(spark, odd_dir, tmp_path):
    out = str(tmp_path / "first")
    orders.place_order_batch(spark, odd_dir, as_of=dt.date(2026, 1, 15), out_dir=out)
    base = orders.ShopState.read(spark, odd_dir)
    after = orders.ShopState(
        customers=base.customers,
        products=spark.read.parquet(f"{out}/products"),
        orders=base.orders.unionByName(spark.read.parquet(f"{out}/orders")),
        items=base.items.unionByName(spark.read.parquet(f"{out}/order_items")),
    )
    requests = spark.read.parquet(f"{odd_dir}/order_requests.parquet")
    lines = spark.read.parquet(f"{odd_dir}/order_request_items.parquet")
    again, _ = orders.decide_orders(after, requests, lines)
    assert again.where("accepted").count() == 0


def test_accepted_orders_never_drive_stock_below_zero(spark, odd_dir, tmp_path):
    out = str(tmp_path / "placed")
    orders.place_order_batch(spark, odd_dir, as_of=dt.date(2026, 1, 15), out_dir=out)
    before = {r.product_id: r.stock_qty for r in spark.read.parquet(f"{odd_dir}/shop_products.parquet").collect()}
    for r in spark.read.parquet(f"{out}/products").collect():
        if r.stock_qty is not None and r.stock_qty < 0:
            assert before[r.product_id] == r.stock_qty  # only stock that was already negative
