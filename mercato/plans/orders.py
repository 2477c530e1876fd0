"""Placing batches of requested orders, all or nothing per order.

A request is refused for any of these reasons, checked against the shop tables
and against the rest of the batch:

* ``duplicate_order_id``: its id is an existing order's, or on two different request rows;
* ``unknown_customer``: its customer does not exist;
* ``no_items``: it has no lines;
* ``duplicate_item_id``: a line's id is an existing line's, or on two different lines;
* ``unknown_product``: a line names no existing product;
* ``bad_quantity`` (<= 0), ``bad_price`` (unit price <= 0), ``bad_discount``
  (outside 0..100; NULL passes), ``negative_total``.

The remaining orders are placed one at a time in ascending order id; an order
that would drive any product's stock below zero is refused as
``out_of_stock`` and takes nothing (``mercato.operators.allocation``). Accepted
orders are appended as Pending orders dated ``as_of`` with their lines, and
product stock falls by exactly their quantities.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators.allocation import allocate
from mercato.operators.integrity import apply_defaults
from mercato.operators.ordering import global_row_number
from mercato.session import ensure_checkpoint_dir, fresh_path, materialize
from mercato.sources.file_sets import FileSet
from mercato.sources.tables import (
    ORDER_ITEMS_SCHEMA,
    ORDER_REQUEST_ITEMS,
    ORDER_REQUESTS,
    ORDERS_SCHEMA,
    PRODUCTS_SCHEMA,
    SHOP_CUSTOMERS,
    SHOP_ORDER_ITEMS,
    SHOP_ORDERS,
    SHOP_PRODUCTS,
    read_if_written,
    read_table,
    shop_specs,
    table_path,
    unique_rows,
)

OUT_OF_STOCK = "out_of_stock"
ORDER_REASONS = ("duplicate_order_id", "negative_total", "unknown_customer")
LINE_REASONS = ("bad_discount", "bad_price", "bad_quantity", "duplicate_item_id", "unknown_product")


@dataclass
class ShopState:
    """The shop tables a batch is placed against."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    items: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, base_dir: str) -> "ShopState":
        return cls(
            customers=read_table(spark, base_dir, SHOP_CUSTOMERS),
            products=read_table(spark, base_dir, SHOP_PRODUCTS),
            orders=read_table(spark, base_dir, SHOP_ORDERS),
            items=read_table(spark, base_dir, SHOP_ORDER_ITEMS),
        )


    def after(self, placed_orders: DataFrame, placed_lines: DataFrame) -> "ShopState":
        """The shop once orders placed earlier are part of it: their rows added, their quantities off the stock."""
        taken = placed_lines.groupBy("product_id").agg(F.sum("quantity").alias("__taken"))
        products = unique_rows(self.products).join(taken, "product_id", "left")
        left = (F.col("stock_qty") - F.coalesce("__taken", F.lit(0))).cast("int")
        return ShopState(
            customers=self.customers,
            products=products.withColumn("stock_qty", left).drop("__taken"),
            orders=self.orders.select(*ORDERS_SCHEMA.fieldNames()).unionByName(placed_orders),
            items=self.items.select(*ORDER_ITEMS_SCHEMA.fieldNames()).unionByName(placed_lines),
        )


def _ids(df: DataFrame, col: str, alias: str, asked: DataFrame) -> DataFrame:
    """The distinct ids of a shop table that the batch asks about, so that only those are shuffled to be compared."""
    wanted = asked.select(F.col(col).alias("__wanted")).distinct()
    return df.select(F.col(col).alias(alias)).join(wanted, F.col(alias) == F.col("__wanted"), "left_semi").distinct()


def _flags_array(flags: dict[str, Column]) -> Column:
    return F.array_compact(F.array(*[F.when(flags[r], F.lit(r)) for r in sorted(flags)]))


def validate_requests(
    state: ShopState,
    requests: DataFrame,
    request_items: DataFrame,
    item_scope: DataFrame | None = None,
    within: tuple[str, ...] = (),
):
    """(orders, lines) of the distinct requests with their refusal reasons.

    ``orders``: one row per distinct requested order id, with the request's
    columns (from one of its rows), ``n_rows`` and ``reasons`` (sorted, without
    stock). ``lines``: the distinct lines of requested orders.

    A line id is a duplicate if it is an existing line's or is carried by two
    different lines of ``item_scope`` -- by default the lines of the requests
    given. A stream that places requests window by window passes all request
    lines, so that a reuse with a line of a later window is seen too.

    ``within`` names request columns, never NULL, that part the requests into
    batches. Each batch is then checked by itself: an order id has a row, and its
    lines, in each batch that requests it.
    """
    key = [*within, "order_id"]
    req = unique_rows(requests)
    lines = unique_rows(request_items)

    per_id = req.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max(F.col("total_amount") < 0).alias("negative_total"),
        F.min_by(F.struct(*[c for c in req.columns if c not in key]), F.col("customer_id")).alias("__req"),
    )
    known_customers = _ids(state.customers, "customer_id", "__cid", req)
    missing_customer = (
        req.select(*key, "customer_id")
        .join(known_customers, F.col("customer_id") == F.col("__cid"), "left_anti")
        .select(*key)
        .distinct()
        .withColumn("unknown_customer", F.lit(True))
    )
    existing_orders = _ids(state.orders, "order_id", "__oid", req)
    orders = (
        per_id.join(existing_orders, F.col("order_id") == F.col("__oid"), "left")
        .join(missing_customer, key, "left")
        .select(
            *key,
            "__req.*",
            "n_rows",
            (F.col("__oid").isNotNull() | (F.col("n_rows") > 1)).alias("duplicate_order_id"),
            F.coalesce("negative_total", F.lit(False)).alias("negative_total"),
            F.coalesce("unknown_customer", F.lit(False)).alias("unknown_customer"),
        )
    )

    own_lines = lines.join(orders.select(*key), "order_id")
    scope = own_lines if item_scope is None else unique_rows(item_scope)
    item_uses = scope.groupBy(*[F.col(c).alias(f"__{c}") for c in (*within, "item_id")]).agg(F.count(F.lit(1)).alias("__uses"))
    same_item = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in (*within, "item_id")]
    existing_items = _ids(state.items, "item_id", "__xid", own_lines)
    known_products = _ids(state.products, "product_id", "__pid", own_lines)
    line_flags = (
        own_lines.join(item_uses, same_item, "left")
        .join(existing_items, F.col("item_id") == F.col("__xid"), "left")
        .join(known_products, F.col("product_id") == F.col("__pid"), "left")
        .select(
            *key,
            (F.col("__xid").isNotNull() | (F.col("__uses") > 1)).alias("duplicate_item_id"),
            F.col("__pid").isNull().alias("unknown_product"),
            F.coalesce(F.col("quantity") <= 0, F.lit(False)).alias("bad_quantity"),
            F.coalesce(F.col("unit_price") <= 0, F.lit(False)).alias("bad_price"),
            F.coalesce(~F.col("discount_pct").between(0, 100), F.lit(False)).alias("bad_discount"),
        )
    )
    per_order_lines = line_flags.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_lines"), *[F.max(r).alias(r) for r in LINE_REASONS]
    )
    flagged = orders.join(per_order_lines, key, "left")
    flags = {r: F.col(r) for r in ORDER_REASONS}
    flags.update({r: F.coalesce(F.col(r), F.lit(False)) for r in LINE_REASONS})
    flags["no_items"] = F.col("n_lines").isNull()
    reasons = _flags_array(flags)
    return flagged.select(*orders.columns, reasons.alias("reasons")), own_lines


def placement_sequence(valid_orders: DataFrame, order_by: tuple[str, ...]) -> DataFrame:
    """(order_id, seq): the whole-number position of each order in the placement order.

    Positions have no gaps, however far apart the ids lie, so ranges of them hold
    equally many orders.
    """
    keys = [F.col(c).asc_nulls_last() for c in order_by]
    return global_row_number(valid_orders.select("order_id", *[c for c in order_by if c != "order_id"]), keys, "seq").select(
        "order_id", "seq"
    )


def order_demand(valid_orders: DataFrame, lines: DataFrame, order_by: tuple[str, ...] = ("order_id",)) -> DataFrame:
    """(order_id, seq, product_id, qty): each valid order's summed quantity per product."""
    keyed = placement_sequence(valid_orders, order_by)
    return (
        lines.join(keyed, "order_id")
        .groupBy("order_id", "seq", "product_id")
        .agg(F.sum("quantity").alias("qty"))
    )


def product_stock(products: DataFrame) -> DataFrame:
    return unique_rows(products).select("product_id", "stock_qty")


def decide_orders(
    state: ShopState,
    requests: DataFrame,
    request_items: DataFrame,
    order_by: tuple[str, ...] = ("order_id",),
    item_scope: DataFrame | None = None,
):
    """(outcomes, lines): per requested order ``accepted`` and full ``reasons``; the request lines.

    Valid orders are placed one at a time in the order of the ``order_by`` columns.
    """
    orders, lines = validate_requests(state, requests, request_items, item_scope)
    ensure_checkpoint_dir(orders.sparkSession)
    orders = orders.checkpoint()
    valid = orders.where(F.size("reasons") == 0)
    demand = order_demand(valid, lines, order_by)
    placed = allocate(demand, product_stock(state.products))
    outcomes = orders.join(placed, "order_id", "left").select(
        *orders.columns,
        F.when(F.size("reasons") > 0, F.lit(False)).otherwise(F.col("accepted")).alias("accepted"),
    )
    outcomes = outcomes.withColumn(
        "reasons",
        F.when(F.col("accepted"), F.col("reasons")).when(F.size("reasons") == 0, F.array(F.lit(OUT_OF_STOCK))).otherwise(
            F.col("reasons")
        ),
    )
    return outcomes, lines


def applied_tables(
    state: ShopState, outcomes: DataFrame, lines: DataFrame, order_date: Column
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(new orders, new lines, products with lowered stock) for the accepted orders."""
    accepted = outcomes.where("accepted")
    # The status is omitted, so the table's default (Pending) applies.
    new_orders = apply_defaults(
        accepted.select("order_id", "customer_id", order_date.cast("date").alias("order_date"), "total_amount"),
        shop_specs()[SHOP_ORDERS],
    )
    new_lines = lines.join(accepted.select("order_id"), "order_id", "left_semi").select(*ORDER_ITEMS_SCHEMA.fieldNames())
    taken = new_lines.groupBy("product_id").agg(F.sum("quantity").alias("__taken"))
    products = unique_rows(state.products)
    lowered = products.join(taken, "product_id", "left").select(
        *[
            (F.col("stock_qty") - F.coalesce(F.col("__taken"), F.lit(0))).cast("int").alias("stock_qty")
            if c == "stock_qty"
            else F.col(c)
            for c in PRODUCTS_SCHEMA.fieldNames()
        ]
    )
    return new_orders, new_lines, lowered


def write_placement(
    state: ShopState,
    outcomes: DataFrame,
    lines: DataFrame,
    order_date: Column,
    out: str,
    orders_table: str | None,
    items_table: str | None,
) -> None:
    """Writes the lowered products and appends the accepted orders and their lines; tables without a path go to ``out``."""
    new_orders, new_lines, lowered = applied_tables(state, outcomes, lines, order_date)
    lowered.write.parquet(f"{out}/products")
    new_orders.write.mode("append").parquet(orders_table or f"{out}/orders")
    new_lines.write.mode("append").parquet(items_table or f"{out}/order_items")


def place_order_batch(
    spark: SparkSession,
    base_dir: str,
    as_of: dt.date | None = None,
    out_dir: str | None = None,
    orders_table: str | None = None,
    items_table: str | None = None,
    requests: DataFrame | None = None,
    request_items: DataFrame | None = None,
) -> DataFrame:
    """Places the requested orders and returns (order_id, accepted) for each.

    Accepted orders (status Pending, dated ``as_of`` or today) and their lines
    are *appended* to the Parquet tables at ``orders_table`` and
    ``items_table`` -- only the new rows are written, never a copy of the
    existing table. What these tables already hold counts as placed: its ids are
    taken and its quantities are off the stock, so a batch can follow another and
    placing the same requests again accepts none. The products with lowered stock
    are written as a new table under ``out_dir``, as are the others without paths.
    Refused orders leave no row anywhere. ``requests`` and ``request_items``
    default to the tables of ``base_dir``.
    """
    out = out_dir or fresh_path(spark, "place_order_batch")
    state = ShopState.read(spark, base_dir)
    if orders_table or items_table:
        state = state.after(
            read_if_written(spark, orders_table, ORDERS_SCHEMA), read_if_written(spark, items_table, ORDER_ITEMS_SCHEMA)
        )
    outcomes, lines = decide_orders(
        state,
        requests if requests is not None else read_table(spark, base_dir, ORDER_REQUESTS),
        request_items if request_items is not None else read_table(spark, base_dir, ORDER_REQUEST_ITEMS),
    )
    outcomes.select("order_id", "customer_id", "total_amount", "accepted", "reasons").write.parquet(f"{out}/outcomes")
    decided = spark.read.parquet(f"{out}/outcomes")
    day = F.lit(as_of) if as_of is not None else F.current_date()
    write_placement(state, decided, lines, day, out, orders_table, items_table)
    return decided.select("order_id", "accepted")


def order_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per requested order: 'Succeeded' or 'Failed' with every reason, instead of an error."""
    state = ShopState.read(spark, base_dir)
    outcomes, _ = decide_orders(
        state, read_table(spark, base_dir, ORDER_REQUESTS), read_table(spark, base_dir, ORDER_REQUEST_ITEMS)
    )
    return outcomes.select(
        "order_id",
        F.when(F.col("accepted"), "Succeeded").otherwise("Failed").alias("status"),
        F.when(F.col("accepted"), F.array().cast("array<string>")).otherwise(F.col("reasons")).alias("reasons"),
    )


def delete_order_rows(tables: FileSet, ids: DataFrame) -> tuple[FileSet, DataFrame]:
    """Deletes the orders in ``ids`` and their lines; returns the new tables and the removed rows.

    Only files that hold a removed row are rewritten. Stock is not restored.
    """
    doomed = materialize(ids.select("order_id").where("order_id IS NOT NULL").distinct())
    dropped = {name: tables.files_with(name, doomed, "order_id") for name in (SHOP_ORDER_ITEMS, SHOP_ORDERS)}
    removed = [
        tables.read(name).join(doomed, "order_id", "left_semi").select(F.lit(name).alias("table_name"), F.col(key).alias("row_id"), "order_id")
        for name, key in ((SHOP_ORDER_ITEMS, "item_id"), (SHOP_ORDERS, "order_id"))
    ]
    kept = {name: tables.without(name, files, doomed, "order_id") for name, files in dropped.items() if files}
    return tables.commit(kept, dropped) if kept else tables, removed[0].union(removed[1]).distinct()


def delete_orders(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Deletes the requested order ids' lines and orders; lists removed rows.

    ``out_dir``, a new folder by default, keeps the list of current files and those that were
    rewritten; the shop's own files stay as they are.
    """
    schemas = {SHOP_ORDERS: ORDERS_SCHEMA, SHOP_ORDER_ITEMS: ORDER_ITEMS_SCHEMA}
    tables = FileSet(spark, out_dir or fresh_path(spark, "delete_orders"), schemas)
    if not tables.version:
        tables = tables.adopt({name: table_path(base_dir, name) for name in schemas})
    return delete_order_rows(tables, read_table(spark, base_dir, ORDER_REQUESTS))[1]


DELETE_ORDERS_SQL = """
SELECT DISTINCT 'shop_order_items' AS table_name, item_id AS row_id, order_id FROM shop_order_items
WHERE order_id IN (SELECT order_id FROM order_requests)
UNION ALL
SELECT DISTINCT 'shop_orders', order_id, order_id FROM shop_orders WHERE order_id IN (SELECT order_id FROM order_requests)
"""
