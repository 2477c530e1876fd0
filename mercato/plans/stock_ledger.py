"""Placing order requests batch after batch, with a ledger of every product's stock.

Each batch meets the products, orders and lines that the batches before it left.
That need not be done one batch at a time: requests placed serially by batch, then
order id, see the same stock. What else a batch can inherit is the ids of accepted
lines, each of which only one request may use. Such an id is therefore allocated
like a product of which there is one unit, and a single allocation decides all batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.operators.allocation import allocate
from mercato.operators.ordering import global_row_number
from mercato.plans.orders import ShopState, product_stock, validate_requests, write_placement
from mercato.session import fresh_path, materialize
from mercato.sources.tables import (
    ORDER_ITEMS_SCHEMA,
    ORDER_REQUEST_ITEMS,
    ORDER_REQUESTS,
    ORDERS_SCHEMA,
    read_if_written,
    read_table,
)

REQUEST = ["batch_id", "order_id"]


def _claim(kind: str, column: str) -> Column:
    return F.struct(F.lit(kind).alias("kind"), F.col(column).alias("id")).alias("product_id")


def _place_in_sequence(lines: DataFrame, products: DataFrame) -> DataFrame:
    """(``seq``, ``accepted``) of the valid requests whose ``lines`` are given, placed by ascending ``seq``.

    A request made again in a later batch has the same lines, so their ids keep it
    from being accepted twice.
    """
    units = lines.groupBy("seq", _claim("product", "product_id")).agg(F.sum("quantity").alias("qty"))
    ids = lines.select("seq", _claim("line", "item_id"), F.lit(1).cast("long").alias("qty"))
    demand = units.union(ids).withColumn("request", F.col("seq"))
    stock = product_stock(products).select(_claim("product", "product_id"), "stock_qty")
    stock = stock.union(ids.select("product_id").distinct().withColumn("stock_qty", F.lit(1)))
    return allocate(demand, stock, order_key="request").withColumnRenamed("request", "seq")


def stock_ledger(accepted_lines: DataFrame, products: DataFrame) -> DataFrame:
    """One row per batch and product with accepted units: the stock before, the units, the stock after.

    Stock that is NULL stays NULL.
    """
    units = accepted_lines.groupBy("batch_id", "product_id").agg(F.sum("quantity").alias("units"))
    # A product has one row per batch here, however many orders name it.
    so_far = F.sum("units").over(Window.partitionBy("product_id").orderBy("batch_id"))
    closing = F.col("stock_qty") - so_far
    return units.join(product_stock(products), "product_id").select(
        "batch_id",
        "product_id",
        (closing + F.col("units")).cast("int").alias("opening_stock"),
        "units",
        closing.cast("int").alias("closing_stock"),
    )


def stock_ledger_by_batch(
    spark: SparkSession,
    base_dir: str,
    as_of: dt.date | None = None,
    out_dir: str | None = None,
    orders_table: str | None = None,
    items_table: str | None = None,
) -> DataFrame:
    """Places all requests of ``base_dir`` in ascending ``batch_id`` and returns the stock ledger.

    Rules, written tables and the meaning of the paths are those of
    ``place_order_batch``: what the tables at ``orders_table`` and ``items_table``
    already hold counts as placed, so a rerun accepts nothing, adds no row and
    lowers no stock. The ledger, and whether
    each request was accepted, are written to ``out_dir`` too.
    """
    out = out_dir or fresh_path(spark, "stock_ledger_by_batch")
    state = ShopState.read(spark, base_dir)
    if orders_table or items_table:
        state = state.after(
            read_if_written(spark, orders_table, ORDERS_SCHEMA), read_if_written(spark, items_table, ORDER_ITEMS_SCHEMA)
        )
    requests, lines = validate_requests(
        state,
        read_table(spark, base_dir, ORDER_REQUESTS),
        read_table(spark, base_dir, ORDER_REQUEST_ITEMS),
        within=("batch_id",),
    )
    requests = materialize(requests)
    valid = requests.where(F.size("reasons") == 0).select(*REQUEST)
    numbered = materialize(global_row_number(valid, [F.col(c) for c in REQUEST], "seq"))
    valid_lines = materialize(lines.join(numbered, REQUEST))
    placed = materialize(_place_in_sequence(valid_lines, state.products))

    accepted = F.coalesce("accepted", F.lit(False))
    outcomes = requests.join(numbered.join(placed, "seq"), REQUEST, "left").select(
        *REQUEST, "customer_id", "total_amount", accepted.alias("accepted")
    )
    outcomes.write.parquet(f"{out}/outcomes")
    accepted_lines = valid_lines.join(placed.where("accepted"), "seq", "left_semi")
    stock_ledger(accepted_lines, state.products).write.parquet(f"{out}/ledger")
    day = F.lit(as_of) if as_of is not None else F.current_date()
    write_placement(state, spark.read.parquet(f"{out}/outcomes"), accepted_lines, day, out, orders_table, items_table)
    return spark.read.parquet(f"{out}/ledger")
