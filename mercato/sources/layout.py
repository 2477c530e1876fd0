"""Layouts that let filters skip data: orders by month and status, other tables along a curve.

Rows are written in folders by order year, month and status, and sorted by
order date inside each file, which gives every file narrow order-date
statistics. The status also stays in the files, where an empty one and a missing one
differ. A range partitioning on (year, month, status, order_date) decides
which task writes which rows: a large (month, status) group is spread over
several tasks and files instead of landing in one task, and each task writes
to only a few folders.

Tables that are filtered by several columns alike are laid out along a space-filling curve
(``along_curve``): each column is cut into ranges of about equally many rows, and the range
numbers' bits are interleaved. Rows that are near each other on the curve lie in few ranges of every
column, so the statistics of a file or row group are narrow for all of them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.session import fresh_path
from mercato.sources.tables import ORDERS_SCHEMA, SHOP_ORDERS, read_table

PARTITION_COLUMNS = ("order_year", "order_month", "status_folder")


def clustered_write(
    df: DataFrame,
    path: str,
    date_col: str = "order_date",
    partitions: int | None = None,
    max_records_per_file: int = 5_000_000,
    tie_breaker: str = "order_id",
) -> None:
    """Writes ``df`` under a new ``path`` in year/month/status folders, date-sorted in each file."""
    keyed = df.withColumns({"order_year": F.year(date_col), "order_month": F.month(date_col), "status_folder": F.col("status")})
    range_keys = [*PARTITION_COLUMNS, date_col]
    # A trailing id splits one very busy day between tasks instead of one task.
    split_keys = [*range_keys, tie_breaker] if tie_breaker in df.columns else range_keys
    spread = keyed.repartitionByRange(partitions, *split_keys) if partitions else keyed.repartitionByRange(*split_keys)
    (
        spread.sortWithinPartitions(*range_keys)
        .write.option("maxRecordsPerFile", max_records_per_file)
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path)
    )


def read_clustered(
    spark: SparkSession,
    path: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    statuses: Sequence[str] | None = None,
) -> DataFrame:
    """Reads the clustered orders, turning a date range and statuses into folder filters.

    The order-date range is also stated on the year and month folder columns,
    so Spark skips whole folders, and on order_date itself, so row groups
    outside the range are skipped inside the remaining files.
    """
    schema = T.StructType(
        [
            *ORDERS_SCHEMA.fields,
            T.StructField("order_year", T.IntegerType()),
            T.StructField("order_month", T.IntegerType()),
            T.StructField("status_folder", T.StringType()),
        ]
    )
    df = spark.read.schema(schema).parquet(path)
    month_no = F.col("order_year") * 12 + F.col("order_month")
    if start is not None:
        df = df.where((month_no >= start.year * 12 + start.month) & (F.col("order_date") >= F.lit(start)))
    if end is not None:
        df = df.where((month_no <= end.year * 12 + end.month) & (F.col("order_date") <= F.lit(end)))
    if statuses is not None:
        folder = F.col("status_folder").isin(*statuses)
        # A folder name cannot tell an empty status from a missing one.
        df = df.where((folder | F.col("status_folder").isNull()) if "" in statuses else folder)
        df = df.where(F.col("status").isin(*statuses))
    return df.select(*ORDERS_SCHEMA.fieldNames())


def clustered_orders(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Writes the orders table clustered by month and status and returns its rows read back."""
    path = out_path or fresh_path(spark, "clustered_orders")
    clustered_write(read_table(spark, base_dir, SHOP_ORDERS), path)
    return read_clustered(spark, path)


# Rows that the ranges of a curve's columns are drawn from, at most.
CURVE_SAMPLE = 20_000


def curve_place(df: DataFrame, cols: Sequence[str], bits: int = 5) -> Column:
    """A row's place on a Z-order curve through ``cols``, each cut into up to 2^bits ranges; NULL comes first.

    Only the layout depends on the sampled ranges, never a result.
    """
    sample = df.select(*cols).orderBy(F.xxhash64(*cols)).limit(CURVE_SAMPLE).collect()
    place = F.lit(0)
    for k, c in enumerate(cols):
        values = sorted(row[c] for row in sample if row[c] is not None)
        cuts = sorted({values[i * len(values) >> bits] for i in range(1, 1 << bits)}) if values else []
        if not cuts:
            continue
        passed = F.coalesce(sum(((F.lit(cut) <= F.col(c)).cast("int") for cut in cuts), F.lit(0)), F.lit(0))
        # The bits of each range number, spread out to make room for those of the other columns.
        spread = [sum((number >> bit & 1) << (bit * len(cols) + k) for bit in range(bits)) for number in range(len(cuts) + 1)]
        place = place + F.get(F.array(*map(F.lit, spread)), passed)
    return place


def along_curve(df: DataFrame, cols: Sequence[str], tie_breaker: str, partitions: int | None = None) -> DataFrame:
    """``df`` dealt to tasks, and sorted in each, along a curve through ``cols``; ``tie_breaker`` splits very common values."""
    # Along a single column the curve is the column's own order.
    placed = df.withColumn("__place", curve_place(df, cols) if len(cols) > 1 else F.lit(0))
    keys = [*(["__place"] if len(cols) > 1 else []), *cols, tie_breaker]
    dealt = placed.repartitionByRange(partitions, *keys) if partitions else placed.repartitionByRange(*keys)
    return dealt.sortWithinPartitions(*keys).drop("__place")


CLUSTERED_WRITE_SQL = "SELECT * FROM shop_orders"
