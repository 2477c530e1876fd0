"""Running totals per key that stay balanced when one key holds many rows.

A window ``partitionBy(key).orderBy(seq)`` sends all rows of a key to one
task. Here each key's rows are cut into chunks by ranges of ``seq``: sums run
inside each (key, chunk) pair, a small table of chunk totals gives every chunk
the sum of the chunks before it, and one join adds the two. A key holding a
third of all rows is thus spread over up to ``chunks`` tasks, by default four
times as many as shuffles have partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_chunks(df: DataFrame, seq: str, chunks: int | None = None, name: str = "__chunk") -> DataFrame:
    """Adds ``name``: which of ``chunks`` equal ranges of ``seq`` each row falls in."""
    chunks = chunks or 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # One row: the sequence range and the width of a chunk.
    span = df.agg(F.min(seq).alias("__lo"), F.max(seq).alias("__hi")).select(
        "__lo", F.greatest(F.ceil((F.col("__hi") - F.col("__lo") + 1) / F.lit(chunks)), F.lit(1)).alias("__width")
    )
    return (
        df.join(F.broadcast(span))
        .withColumn(name, F.floor((F.col(seq) - F.col("__lo")) / F.col("__width")))
        .drop("__lo", "__width")
    )


def sums_before(
    df: DataFrame,
    keys: Sequence[str],
    seq: str,
    values: dict[str, Column],
    chunks: int | None = None,
) -> DataFrame:
    """Adds, for each name in ``values``, the sum of that value over rows of the same
    ``keys`` with a smaller ``seq`` (0 when there are none). ``seq`` must be a whole
    number, unique within each key.

    A ``__chunk`` column already present (from ``with_chunks``) is used as is,
    so repeated calls over the same rows skip that step."""
    keys = list(keys)
    chunked = df if "__chunk" in df.columns else with_chunks(df, seq, chunks)
    for name, value in values.items():
        chunked = chunked.withColumn(f"__v_{name}", value)

    earlier = Window.partitionBy(*keys, "__chunk").orderBy(seq).rowsBetween(Window.unboundedPreceding, -1)
    local = chunked.select(
        "*", *[F.coalesce(F.sum(f"__v_{n}").over(earlier), F.lit(0)).alias(f"__in_{n}") for n in values]
    )
    totals = local.groupBy(*keys, "__chunk").agg(*[F.sum(f"__v_{n}").alias(f"__t_{n}") for n in values])
    before_chunk = Window.partitionBy(*keys).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, "__chunk", *[F.coalesce(F.sum(f"__t_{n}").over(before_chunk), F.lit(0)).alias(f"__o_{n}") for n in values]
    )
    joined = local.join(offsets, [*keys, "__chunk"])
    return joined.select(
        *df.columns, *[(F.col(f"__in_{n}") + F.col(f"__o_{n}")).alias(n) for n in values]
    )
