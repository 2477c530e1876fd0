"""Moving finished orders of earlier years, with their lines, to an archive.

Live and archived tables form one set of files, so a move takes effect for all of them at
once. Only live files that hold a moved row are rewritten. Live orders are laid out by date
and their lines likewise, which keeps finished and current orders in different files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.session import fresh_path, materialize, partitions_for
from mercato.sources.file_sets import FileSet
from mercato.sources.tables import ORDER_ITEMS_SCHEMA, ORDERS_SCHEMA, SHOP_ORDER_ITEMS, SHOP_ORDERS, read_table, shop_table

ARCHIVED_ORDERS, ARCHIVED_ITEMS = "archived_orders", "archived_order_items"
FINISHED = ("Delivered", "Cancelled")
_SCHEMAS = {SHOP_ORDERS: ORDERS_SCHEMA, SHOP_ORDER_ITEMS: ORDER_ITEMS_SCHEMA, ARCHIVED_ORDERS: ORDERS_SCHEMA, ARCHIVED_ITEMS: ORDER_ITEMS_SCHEMA}


def order_tables(spark: SparkSession, root: str) -> FileSet:
    """The live and archived tables kept under ``root``."""
    return FileSet(spark, root, _SCHEMAS)


def load_orders(tables: FileSet, orders: DataFrame, items: DataFrame) -> FileSet:
    """Makes ``orders`` and ``items`` the live tables, in files by year, whether the order is finished, and date."""
    year, finished = F.year("order_date"), F.col("status").isin(*FINISHED)
    layout = orders.groupBy("order_id").agg(F.min("order_date").alias("__day"), F.min(finished).alias("__done"))
    placed = items.join(layout, "order_id", "left")
    return tables.commit(
        {
            SHOP_ORDERS: orders.repartitionByRange(year, finished, "order_date", "order_id").sortWithinPartitions("order_date"),
            SHOP_ORDER_ITEMS: placed.repartitionByRange(F.year("__day"), "__done", "__day", "order_id")
            .sortWithinPartitions("__day")
            .select(*ORDER_ITEMS_SCHEMA.fieldNames()),
        }
    )


def archive_finished(tables: FileSet) -> FileSet:
    """Moves orders of earlier years that are delivered or cancelled, with their lines; changes nothing if there are none.

    Earlier means before the year of the latest order, live or archived. If rows with one ``order_id``
    differ, those that are finished move, and the lines stay as long as any other is live.
    """
    orders = tables.read(SHOP_ORDERS)
    latest = orders.select("order_date").union(tables.read(ARCHIVED_ORDERS).select("order_date")).agg(F.max("order_date")).first()[0]
    if latest is None:
        return tables
    is_old = (F.col("order_date") < F.lit(latest.replace(month=1, day=1))) & F.col("status").isin(*FINISHED)
    moved = materialize(orders.groupBy("order_id").agg(F.min(F.coalesce(is_old, F.lit(False))).alias("all_old")).where("all_old").select("order_id"))
    dropped = {t: tables.files_with(t, moved, "order_id") for t in (SHOP_ORDERS, SHOP_ORDER_ITEMS)}
    if not dropped[SHOP_ORDERS]:
        return tables
    added = {t: tables.without(t, files, moved, "order_id") for t, files in dropped.items()}
    for live, archive in ((SHOP_ORDERS, ARCHIVED_ORDERS), (SHOP_ORDER_ITEMS, ARCHIVED_ITEMS)):
        added[archive] = tables.read(live).join(moved, "order_id", "left_semi").select(*_SCHEMAS[live].fieldNames())
    return tables.commit(added, dropped)


def archive_report(tables: FileSet) -> DataFrame:
    """Orders, lines and amounts of each month: archived and still live."""

    def by_month(orders: str, items: str, prefix: str) -> DataFrame:
        lines = tables.read(items).groupBy("order_id").agg(F.count("*").alias("lines"))
        month = F.trunc("order_date", "month").alias("order_month")
        return tables.read(orders).join(lines, "order_id", "left").groupBy(month).agg(
            F.count("*").alias(f"{prefix}_orders"),
            F.coalesce(F.sum("lines"), F.lit(0)).alias(f"{prefix}_lines"),
            F.sum("total_amount").cast("decimal(22,2)").alias(f"{prefix}_amount"),
        )

    months = by_month(ARCHIVED_ORDERS, ARCHIVED_ITEMS, "archived").join(by_month(SHOP_ORDERS, SHOP_ORDER_ITEMS, "live"), "order_month", "full")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    amount = F.coalesce("archived_amount", F.lit(0)).cast("decimal(22,2)").alias("archived_amount")
    return months.select("order_month", count("archived_orders"), count("archived_lines"), amount, count("live_orders"), count("live_lines"))


def order_archive(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Archives the finished orders of earlier years and reports on every month.

    The tables are kept under ``root``, a new folder by default. They are loaded from the shop's tables on
    the first run; later runs go on from where the last one ended.
    """
    tables = order_tables(spark, root or fresh_path(spark, "order_archive"))
    with partitions_for(spark, read_table(spark, base_dir, SHOP_ORDER_ITEMS).count() + read_table(spark, base_dir, SHOP_ORDERS).count()):
        if not tables.version:
            tables = load_orders(tables, shop_table(spark, base_dir, SHOP_ORDERS), shop_table(spark, base_dir, SHOP_ORDER_ITEMS))
        return materialize(archive_report(archive_finished(tables)))


ORDER_ARCHIVE_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders), l AS (SELECT order_id, count(*) AS n FROM (SELECT DISTINCT * FROM shop_order_items) GROUP BY order_id),
m AS (SELECT o.*, coalesce(n, 0) AS n, status IN ('Delivered', 'Cancelled') IS TRUE
             AND order_date < (SELECT date_trunc('year', max(order_date)) FROM o) AS moved FROM o LEFT JOIN l USING (order_id))
SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) FILTER (WHERE moved)::BIGINT AS archived_orders,
       coalesce(sum(n) FILTER (WHERE moved), 0)::BIGINT AS archived_lines,
       coalesce(sum(total_amount) FILTER (WHERE moved), 0)::DECIMAL(22,2) AS archived_amount,
       count(*) FILTER (WHERE NOT moved)::BIGINT AS live_orders, coalesce(sum(n) FILTER (WHERE NOT moved), 0)::BIGINT AS live_lines
FROM m GROUP BY 1
"""
