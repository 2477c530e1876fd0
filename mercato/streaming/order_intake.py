"""Placing order requests continuously as they arrive.

Requests arrive in receipt order and carry ``batch_id``, the number of their
six-hour receipt window. Orders are placed one at a time in (batch_id,
order_id) order, each against the shop as the earlier windows left it, with the
UTC date of its receipt as order date. Late requests belong to the window that
received them, so nothing is dropped.

Each micro-batch appends the new request rows to a staging table (a replayed
micro-batch only adds exact copies, which placement ignores) and then places
every request of a *complete* window that has no outcome yet: a window is
complete once a request of a later window has arrived, or when the stream has
finished and ``place_ready(final=True)`` places the rest. What is pending is told by
order id, so a request that comes after the rest of its window was placed is
still placed, after the orders that were placed before it.

Each placement is an attempt whose orders, lines and outcomes are appended
under its own id, outcomes last: an order is placed once its outcome is
written, and rows of an attempt that died earlier are ignored, so placing it
again after a crash gives the same tables and nothing is overwritten.
The shop state for the next windows is the source tables plus every placed
window's accepted orders, lines and stock taken. Request lines are a table
known in full, so a line id reused by a request of a later window is caught in
the earlier one too.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from mercato.plans.orders import ShopState, applied_tables, decide_orders
from mercato.session import fresh_path
from mercato.sources.tables import (
    ORDER_ITEMS_SCHEMA,
    ORDER_REQUEST_ITEMS,
    ORDER_REQUESTS,
    ORDER_REQUESTS_SCHEMA,
    ORDERS_SCHEMA,
    read_if_written,
    read_table,
    table_files,
    unique_rows,
)

PLACEMENT_ORDER = ("batch_id", "order_id")


class OrderIntake:
    """The folders of one intake stream and the placement of its windows."""

    OUTCOME_SCHEMA = T.StructType(
        [
            T.StructField("order_id", T.LongType()),
            T.StructField("customer_id", T.LongType()),
            T.StructField("total_amount", T.DecimalType(12, 2)),
            T.StructField("accepted", T.BooleanType()),
            T.StructField("reasons", T.ArrayType(T.StringType())),
            T.StructField("batch_id", T.IntegerType()),
            T.StructField("attempt", T.StringType()),
        ]
    )

    def __init__(self, spark: SparkSession, base_dir: str, root: str):
        self.spark = spark
        self.base_dir = base_dir
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def stage(self, rows: DataFrame) -> None:
        """Appends request rows to the staging table, one folder per receipt window."""
        rows.select(*ORDER_REQUESTS_SCHEMA.fieldNames()).write.mode("append").partitionBy("batch_id").parquet(
            self.path("staged")
        )

    def outcomes(self) -> DataFrame:
        """Outcomes of every committed placement attempt."""
        return read_if_written(self.spark, self.path("outcomes"), self.OUTCOME_SCHEMA)

    def _committed(self, name: str, schema: T.StructType) -> DataFrame:
        """Rows of ``name`` written by attempts whose outcomes were committed."""
        tagged = T.StructType([*schema.fields, T.StructField("attempt", T.StringType())])
        attempts = self.outcomes().select("attempt").distinct()
        return read_if_written(self.spark, self.path(name), tagged).join(attempts, "attempt", "left_semi").drop("attempt")

    def state(self) -> ShopState:
        """The shop tables after every placed window."""
        return ShopState.read(self.spark, self.base_dir).after(
            self._committed("orders", ORDERS_SCHEMA), self._committed("lines", ORDER_ITEMS_SCHEMA)
        )

    def place_ready(self, final: bool = False) -> None:
        """Places every request of a complete window that has no outcome yet (of all windows when ``final``).

        One placement is one attempt: its orders, lines and outcomes are
        appended under its own attempt id, outcomes last. An attempt that died
        before its outcomes were written is ignored, and its requests are placed
        again by the next attempt.
        """
        spark = self.spark
        staged = unique_rows(read_if_written(spark, self.path("staged"), ORDER_REQUESTS_SCHEMA))
        pending = staged.join(self.outcomes().select("order_id").distinct(), "order_id", "left_anti")
        if not final:
            latest = staged.agg(F.max("batch_id")).scalar()
            pending = pending.where(F.col("batch_id") < latest)
        if pending.limit(1).count() == 0:
            return
        attempt = uuid.uuid4().hex
        state = self.state()
        request_lines = read_table(spark, self.base_dir, ORDER_REQUEST_ITEMS)
        outcomes, lines = decide_orders(state, pending, request_lines, PLACEMENT_ORDER, item_scope=request_lines)
        outcomes = outcomes.select("order_id", "customer_id", "total_amount", "accepted", "reasons", "batch_id")
        scratch = self.path(f"placing/{attempt}")
        outcomes.write.parquet(scratch)
        decided = spark.read.parquet(scratch)
        utc_day = F.to_date(F.to_utc_timestamp("received_at", F.current_timezone()))
        received = pending.select("order_id", utc_day.alias("__day")).groupBy("order_id").agg(
            F.min("__day").alias("__day")
        )
        dated = decided.join(received, "order_id", "left")
        new_orders, new_lines, _ = applied_tables(state, dated, lines, F.col("__day"))
        tag = F.lit(attempt).alias("attempt")
        new_orders.select("*", tag).write.mode("append").partitionBy("attempt").parquet(self.path("orders"))
        new_lines.select("*", tag).write.mode("append").partitionBy("attempt").parquet(self.path("lines"))
        decided.select("*", tag).write.mode("append").partitionBy("attempt").parquet(self.path("outcomes"))

    def write_products(self) -> str:
        """Writes the products table with stock lowered by every placed window; returns its folder."""
        path = self.path(f"products/{uuid.uuid4().hex}")
        self.state().products.write.parquet(path)
        return path

    def result(self) -> DataFrame:
        """One row per requested order id: its (smallest) window and whether it was accepted."""
        return self.outcomes().groupBy("order_id").agg(
            F.min("batch_id").cast("int").alias("batch_id"),
            F.min_by("accepted", "batch_id").alias("accepted"),
        )


def start_order_intake(
    intake: OrderIntake,
    source_dir: str,
    file_filter: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts the stream of request files under ``source_dir``; each batch stages and places."""
    spark = intake.spark
    reader = spark.readStream.schema(ORDER_REQUESTS_SCHEMA).option("pathGlobFilter", file_filter)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def handle(rows: DataFrame, epoch: int) -> None:
        intake.stage(rows)
        intake.place_ready()

    writer = reader.parquet(source_dir).writeStream.foreachBatch(handle).option(
        "checkpointLocation", intake.path("progress")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def order_intake_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streams the order requests in, places them window by window, and returns the outcomes.

    After the stream has caught up, the last windows are flushed and the
    products table with lowered stock is written. Calling again with the same
    ``out_dir`` resumes the stream; without it a new folder is used.
    """
    intake = OrderIntake(spark, base_dir, out_dir or fresh_path(spark, "streams", "order_intake"))
    query = start_order_intake(intake, table_files(base_dir, ORDER_REQUESTS), file_filter="*")
    query.awaitTermination()
    intake.place_ready(final=True)
    intake.write_products()
    return intake.result()
