"""The order archive: its report, which files it rewrites, and stopped or repeated runs."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from mercato.plans import order_archive as archive
from mercato.plans import orders
from mercato.session import fresh_path
from mercato.sources.file_sets import FileSet
from mercato.sources.tables import ORDER_ITEMS_SCHEMA, ORDERS_SCHEMA, SHOP_ORDER_ITEMS, SHOP_ORDERS
from tests.compare import assert_same_rows


def test_report_matches_sql(spark, mid_dir):
    assert_same_rows(archive.order_archive(spark, mid_dir), archive.ORDER_ARCHIVE_SQL, mid_dir)


@pytest.fixture()
def many_files(spark):
    """Keeps small shuffle partitions, and so files, apart."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_deleting_orders_leaves_other_files(spark, many_files):
    schemas = {SHOP_ORDERS: ORDERS_SCHEMA, SHOP_ORDER_ITEMS: ORDER_ITEMS_SCHEMA}
    rows = {
        SHOP_ORDERS: spark.createDataFrame([(k, 1, None, None, None) for k in range(80)], ORDERS_SCHEMA),
        SHOP_ORDER_ITEMS: spark.createDataFrame([(k, k // 2, 1, 1, None, None) for k in range(160)], ORDER_ITEMS_SCHEMA),
    }
    folders = {name: fresh_path(spark, "delete_test", name) for name in rows}
    for name, table in rows.items():
        table.repartitionByRange(8, "order_id").write.parquet(folders[name])
    tables = FileSet(spark, fresh_path(spark, "delete_test"), schemas).adopt(folders)
    after, removed = orders.delete_order_rows(tables, spark.createDataFrame([(3,), (3,), (4,), (None,), (999,)], "order_id long"))
    assert sorted(map(tuple, removed.collect())) == [(SHOP_ORDER_ITEMS, k, k // 2) for k in range(6, 10)] + [(SHOP_ORDERS, k, k) for k in (3, 4)]
    for name, count in ((SHOP_ORDERS, 78), (SHOP_ORDER_ITEMS, 156)):
        assert after.read(name).count() == count and after.read(name).where("order_id IN (3, 4)").count() == 0
        assert len(set(after.files[name]) & set(tables.files[name])) == 7
    assert orders.delete_order_rows(after, spark.createDataFrame([(3,)], "order_id long"))[0].version == after.version


def test_only_files_with_moved_rows_are_rewritten(spark, many_files, monkeypatch):
    day = dt.date(2024, 3, 5)
    placed = [(k, 1, day.replace(year=2023 + k % 3), ["Delivered", "Cancelled", "Pending", None][k % 4], Decimal(k)) for k in range(240)]
    items = [(k, k % 250, 1, 1, Decimal(1), None) for k in range(500)]  # ten orders do not exist
    tables = archive.order_tables(spark, fresh_path(spark, "archive_test"))
    tables = archive.load_orders(tables, spark.createDataFrame(placed, ORDERS_SCHEMA), spark.createDataFrame(items, ORDER_ITEMS_SCHEMA))
    before = {t: set(files) for t, files in tables.files.items()}

    def fails(*_):
        raise OSError("no space left")

    with monkeypatch.context() as patch:  # stopped before the new list is written
        patch.setattr(archive.FileSet, "commit", fails)
        with pytest.raises(OSError):
            archive.archive_finished(tables)
    again = archive.order_tables(spark, tables.root)
    assert again.version == 1 and {t: set(files) for t, files in again.files.items()} == before

    moved = archive.archive_finished(again)
    gone = {o[0] for o in placed if o[2].year < 2025 and o[3] in archive.FINISHED}
    ids = lambda name: Counter(r.order_id for r in moved.read(name).collect())
    assert set(ids(archive.ARCHIVED_ORDERS)) == set(ids(archive.ARCHIVED_ITEMS)) == gone
    assert ids(SHOP_ORDERS) + ids(archive.ARCHIVED_ORDERS) == Counter(o[0] for o in placed)
    assert ids(SHOP_ORDER_ITEMS) + ids(archive.ARCHIVED_ITEMS) == Counter(i[1] for i in items)
    for table in (SHOP_ORDERS, SHOP_ORDER_ITEMS):
        untouched = before[table] - set(tables.files_with(table, spark.createDataFrame([(k,) for k in gone], "order_id long"), "order_id"))
        assert untouched and untouched <= set(moved.files[table])
    assert archive.archive_finished(moved).version == moved.version  # nothing is left to move
