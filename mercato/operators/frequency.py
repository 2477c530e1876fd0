"""Frequencies of values: counts, ranked counts, top-k and concentration shares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.operators.ordering import global_row_number, top_k
from mercato.operators.prefix import sums_before


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """(value, count) for every non-NULL value; map-side combined before the shuffle."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("count"))


def ranked_value_counts(df: DataFrame, col: str, rank_name: str = "rank") -> DataFrame:
    """``value_counts`` numbered from 1 by count descending, ties by value ascending.

    The number of distinct values can grow with the data, so the numbering uses
    the distributed ``global_row_number`` rather than a single-task window.
    """
    counts = value_counts(df, col)
    return global_row_number(counts, [F.col("count").desc(), F.col(col).asc()], rank_name)


def top_k_frequent(df: DataFrame, col: str, k: int = 10) -> DataFrame:
    """The ``k`` commonest non-NULL values with their counts, numbered 1..k."""
    counts = value_counts(df, col)
    return top_k(counts, [F.col("count").desc(), F.col(col).asc()], k, "rank")


def concentration(df: DataFrame, col: str) -> DataFrame:
    """Each value's share of the non-NULL rows, and the running share from the largest down.

    Values are numbered by count descending (ties by value) with the
    distributed ``global_row_number``; the running count comes from the
    chunked ``sums_before``, and the total is a one-row aggregate broadcast to
    every value -- no step holds all values in one task.
    """
    counts = value_counts(df, col).withColumnRenamed("count", "listing_count")
    ranked = global_row_number(counts, [F.col("listing_count").desc(), F.col(col).asc()], "__pos")
    ranked = ranked.withColumn("__all", F.lit(0))
    running = sums_before(ranked, ["__all"], "__pos", {"__before": F.col("listing_count")})
    total = ranked.agg(F.sum("listing_count").alias("__total"))
    return running.join(F.broadcast(total)).select(
        col,
        "listing_count",
        (F.col("listing_count") / F.col("__total")).alias("share"),
        ((F.col("__before") + F.col("listing_count")) / F.col("__total")).alias("cumulative_share"),
    )
