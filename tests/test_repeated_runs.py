"""Jobs that append to a table see what earlier runs have put there; exact sums where rounding would show."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from mercato.operators.distribution import histogram
from mercato.plans.customers import customer_signup_append
from mercato.plans.orders import place_order_batch
from mercato.plans.shop import group_average, group_having
from mercato.sources.layout import clustered_write, read_clustered
from mercato.sources.tables import ORDERS_SCHEMA, PRODUCTS_SCHEMA, SHOP_PRODUCTS


def test_placing_the_same_requests_again_accepts_none(spark, small_dir, tmp_path):
    tables = {"orders_table": str(tmp_path / "orders"), "items_table": str(tmp_path / "items")}
    day = dt.date(2026, 1, 20)
    first = place_order_batch(spark, small_dir, day, str(tmp_path / "one"), **tables)
    accepted = first.where("accepted").count()
    assert accepted > 0
    again = place_order_batch(spark, small_dir, day, str(tmp_path / "two"), **tables)
    assert again.where("accepted").count() == 0
    assert spark.read.parquet(tables["orders_table"]).count() == accepted
    stock = [spark.read.parquet(str(tmp_path / run / "products")).agg(F.sum("stock_qty")).first()[0] for run in ("one", "two")]
    assert stock[0] == stock[1]


def test_appending_the_same_signups_again_adds_none(spark, small_dir, tmp_path):
    table = str(tmp_path / "customers")
    customer_signup_append(spark, small_dir, str(tmp_path / "one"), table)
    added = spark.read.parquet(table).count()
    again = customer_signup_append(spark, small_dir, str(tmp_path / "two"), table)
    assert added > 0 and again.where("accepted").count() == 0
    assert spark.read.parquet(table).count() == added


def _products(spark, path, prices):
    """Made-up products of one category with the given prices."""
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(prices)], "product_id long, price string")
    columns = {f.name: F.lit(None).cast(f.dataType) for f in PRODUCTS_SCHEMA.fields}
    columns |= {"product_id": F.col("product_id"), "category": F.lit("A"), "unit_price": F.col("price").cast("decimal(10,2)")}
    rows.select(*[c.alias(name) for name, c in columns.items()]).write.parquet(f"{path}/{SHOP_PRODUCTS}.parquet")
    return str(path)


def test_a_mean_just_above_the_bound_counts(spark, tmp_path):
    folder = _products(spark, tmp_path, ["2000.01"] + ["2000.00"] * 29_999)
    assert [r.average_unit_price for r in group_having(spark, folder).collect()] == [Decimal("2000.00")]


def test_a_mean_is_rounded_once(spark, tmp_path):
    folder = _products(spark, tmp_path, ["10.00"] * 15_001 + ["10.01"] * 14_999)
    assert group_average(spark, folder).first().average_unit_price == Decimal("10.00")


def test_tenths_fall_into_the_bin_that_they_open(spark):
    tenths = list(range(10, 51))
    ratings = spark.createDataFrame([(t / 10,) for t in tenths], "rating double")
    counts = {r["bin"]: r["count"] for r in histogram(spark, ratings, "rating", 20).collect()}
    # 20 bins from 1.0 to 5.0 are two tenths wide; the last one also holds its end.
    assert counts == {b: sum(min((t - 10) // 2, 19) == b for t in tenths) for b in range(20)}


def test_empty_and_missing_statuses_survive_the_clustered_layout(spark, tmp_path):
    rows = [(i, 1, dt.date(2024, 5, 1), s, Decimal("1.00")) for i, s in enumerate(["", None, "Delivered"])]
    clustered_write(spark.createDataFrame(rows, ORDERS_SCHEMA), str(tmp_path / "orders"))
    back = read_clustered(spark, str(tmp_path / "orders"))
    assert {(r.order_id, r.status) for r in back.collect()} == {(0, ""), (1, None), (2, "Delivered")}
    assert [r.order_id for r in read_clustered(spark, str(tmp_path / "orders"), statuses=[""]).collect()] == [0]
