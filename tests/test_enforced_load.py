"""The enforcing load, column defaults and the curve layout."""

from __future__ import annotations

import datetime as dt
import glob
import random
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from mercato.plans import enforced_load
from mercato.plans.integrity import audit_tables
from mercato.session import fresh_path
from mercato.sources import layout
from mercato.sources.setup import SHOP_TABLES
from mercato.sources.tables import CUSTOMERS_SCHEMA, table_path

DAY, ONE = dt.date(2025, 1, 1), Decimal(1)


def test_loaded_tables_keep_every_rule(spark, odd_dir):
    report = enforced_load.shop_enforced_load(spark, odd_dir, "enforced_odd").toPandas()
    tables = {source: spark.table(f"enforced_odd.{name}") for name, source, _ in SHOP_TABLES}
    assert {r.rule for r in audit_tables(tables).select("rule").distinct().collect()} <= {"has_items:order_id"}
    for source, table in tables.items():
        accepted = report[(report.table_name == source) & (report.reasons.map(len) == 0)]
        assert sorted(accepted.row_id) == sorted(r[0] for r in table.select(table.columns[0]).collect())
    counts = {name: spark.table(f"enforced_odd.{name}").count() for name in ("customers", "orders", "quarantine")}
    enforced_load.shop_enforced_load(spark, odd_dir, "enforced_odd")
    assert counts == {name: spark.table(f"enforced_odd.{name}").count() for name in counts}


def test_reasons_and_defaults(spark):
    # Customers, products, orders and lines made up to break one rule or another.
    customer = lambda k, email, **other: tuple(({"customer_id": k, "first_name": "a", "last_name": "b", "email": email, "city": "c", "state": "s", "join_date": DAY, "is_premium": True} | other).values())
    rows = {
        "shop_customers": [customer(1, "É@x"), customer(2, "e@X"), customer(3, "y", city=None), customer(4, "Y", is_premium=None), customer(5, "z"), customer(5, "w"), customer(5, "w"), customer(6, "q" * 101, first_name=None)],
        "shop_products": [(1, "p", "c", "b", ONE, None), (2, "p", "c", "b", ONE, -1)],
        "shop_orders": [(1, 1, DAY, None, ONE), (2, 2, DAY, "Pending", ONE), (3, 4, DAY, "pending", ONE)],
        "shop_order_items": [(1, 1, 1, 1, ONE, None), (2, 1, 2, 1, ONE, ONE), (3, 3, 2, 0, ONE, ONE), (4, 1, 1, 1, ONE, ONE)],
    }
    folder = fresh_path(spark, "enforced_test")
    for _, source, schema in SHOP_TABLES:
        spark.createDataFrame(rows[source], schema).write.parquet(table_path(folder, source))
    found = {(r.table_name.removeprefix("shop_"), r.row_id): (r.reasons, r.defaulted) for r in enforced_load.shop_enforced_load(spark, folder, "enforced_small").collect()}
    assert found == {
        ("customers", 1): ([], False),
        ("customers", 2): (["unique"], False),
        ("customers", 3): (["not_null"], False),
        ("customers", 4): ([], True),
        ("customers", 5): (["primary_key"], False),
        ("customers", 6): (["length", "not_null"], False),
        ("products", 1): ([], True),
        ("products", 2): (["check"], False),
        ("orders", 1): ([], True),
        ("orders", 2): (["foreign_key"], False),
        ("orders", 3): (["check"], False),
        ("order_items", 1): ([], True),
        ("order_items", 2): (["foreign_key"], False),
        ("order_items", 3): (["check", "foreign_key"], False),
        ("order_items", 4): ([], False),
    }
    stored = lambda table, column: {r[0]: r[1] for r in spark.table(f"enforced_small.{table}").select("*").select(spark.table(f"enforced_small.{table}").columns[0], column).collect()}
    assert stored("customers", "is_premium")[4] is False and stored("products", "stock_qty") == {1: 0}
    assert stored("orders", "status") == {1: "Pending"} and stored("order_items", "discount_pct") == {1: 0, 4: 1}


@pytest.mark.parametrize("column", ["city", "state", "join_date"])
def test_filters_skip_most_files_of_a_curve_layout(spark, column):
    draw = random.Random(3)
    cities, states = [f"city{k:03}" for k in range(120)], [f"state{k:02}" for k in range(28)]
    rows = [(k, "a", "b", "e", draw.choice(cities), draw.choice(states), DAY + dt.timedelta(draw.randrange(900)), None) for k in range(8_000)]
    path = fresh_path(spark, "curve_test")
    layout.along_curve(spark.createDataFrame(rows, CUSTOMERS_SCHEMA), ["city", "state", "join_date"], "customer_id", 64).write.parquet(path)
    ranges = []
    for file in glob.glob(f"{path.removeprefix('file:')}/*.parquet"):
        table = pq.ParquetFile(file)
        place = table.schema_arrow.names.index(column)
        ranges += [(s.min, s.max) for k in range(table.num_row_groups) if (s := table.metadata.row_group(k).column(place).statistics)]
    assert len(ranges) > 40
    values = [row[CUSTOMERS_SCHEMA.fieldNames().index(column)] for row in draw.sample(rows, 50)]
    read = sum(low <= value <= high for value in values for low, high in ranges) / len(values) / len(ranges)
    assert read < 0.5


def test_layout_by_one_column_draws_no_ranges(spark, monkeypatch):
    monkeypatch.setattr(layout, "curve_place", None)
    rows = layout.along_curve(spark.range(90).selectExpr("id AS item_id", "id * 37 % 30 AS order_id"), ["order_id"], "item_id", 1).collect()
    assert [(r.order_id, r.item_id) for r in rows] == sorted((r.order_id, r.item_id) for r in rows)
