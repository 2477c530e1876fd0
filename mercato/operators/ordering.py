"""Ordering operators that stay distributed: global row numbers and top-k.

A ``row_number()`` over a window with no partition moves every row into one
task. ``global_row_number`` instead range-partitions the rows by the sort keys,
numbers rows inside each range, and adds the count of all earlier ranges, a
small table with one row per range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.session import materialize

_PART = "__range_part"
_LOCAL = "__local_pos"
_OFFSET = "__offset"


def global_row_number(df: DataFrame, order_by: Sequence[Column], name: str = "position") -> DataFrame:
    """Adds ``name``, numbering all rows from 1 in the order of ``order_by``.

    Ties must be broken by the caller's keys; rows that tie on every key get
    distinct but arbitrary numbers.
    """
    # Rows sorted within range partitions; an id tells the partition and the place in it. Read twice
    # below (sizes, then numbers), so computed once into the shared folder.
    placed = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by).withColumn(_LOCAL, F.monotonically_increasing_id())
    local = materialize(placed).select(
        *df.columns, F.shiftright(_LOCAL, 33).alias(_PART), (F.col(_LOCAL).bitwiseAND(F.lit((1 << 33) - 1)) + 1).alias(_LOCAL)
    )
    # One row per range partition: bounded by the partition count, not the data.
    sizes = local.groupBy(_PART).agg(F.max(_LOCAL).alias("__n"))
    offsets = sizes.select(
        _PART,
        (F.sum("__n").over(Window.orderBy(_PART)) - F.col("__n")).alias(_OFFSET),
    )
    return (
        local.join(F.broadcast(offsets), _PART)
        .withColumn(name, F.col(_OFFSET) + F.col(_LOCAL))
        .drop(_PART, _LOCAL, _OFFSET)
    )


def top_k(df: DataFrame, order_by: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in the order of ``order_by``, numbered 1..k.

    ``orderBy().limit(k)`` plans as a take-ordered operator: each task keeps
    its own k best rows and only those are merged, so no full sort happens.
    """
    best = df.orderBy(*order_by).limit(k)
    return best.withColumn(name, F.row_number().over(Window.orderBy(*order_by)))
