"""Table profiles: shape, per-column missing counts and numeric summaries.

Every profile is one aggregate pass (partial aggregation on each task, a tiny
final merge); per-column results are turned into rows afterwards, on a
one-row frame.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.operators.distribution import attach
from mercato.operators.quantiles import narrowed_quantiles

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def table_shape(df: DataFrame) -> DataFrame:
    """Row count (repeats counted) and column count."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).withColumn(
        "column_count", F.lit(len(df.columns)).cast("int")
    )


def column_profile(df: DataFrame, is_missing: Callable[[str, T.DataType], Column] | None = None) -> DataFrame:
    """One row per column: column_name, position, data_type, non_missing_count, missing_count.

    ``is_missing(name, type)`` decides what counts as missing beyond NULL.
    """
    fields = df.schema.fields
    missing = []
    for f in fields:
        test = F.col(f"`{f.name}`").isNull()
        extra = is_missing(f.name, f.dataType) if is_missing is not None else None
        if extra is not None:
            test = test | F.coalesce(extra, F.lit(False))
        missing.append(F.count_if(test).alias(f"m{len(missing)}"))
    counts = df.agg(F.count(F.lit(1)).alias("__rows"), *missing)
    per_column = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"m{i}").alias("missing_count"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select("__rows", F.inline(per_column)).select(
        "column_name",
        "position",
        "data_type",
        (F.col("__rows") - F.col("missing_count")).alias("non_missing_count"),
        F.col("missing_count").cast("bigint").alias("missing_count"),
    )


def describe_numeric(df: DataFrame, cols: Sequence[str] | None = None, exact: bool = True) -> DataFrame:
    """count, mean, std, min, p25, p50, p75, max per numeric column.

    std is the sample deviation (NULL below two values). Quartiles interpolate
    linearly; with ``exact=False`` they come from Spark's mergeable quantile
    sketch (``percentile_approx``, rank error about n/10000) instead.
    """
    cols = list(cols) if cols else numeric_columns(df)
    values = [F.col(f"`{c}`").cast("double") for c in cols]
    # Moments are taken of value - min: large values with a small spread (ids,
    # timestamps) would otherwise lose most digits of the deviation to cancellation.
    lows = df.agg(*[F.min(value).alias(f"__low{i}") for i, value in enumerate(values)])
    probs, names = [0.25, 0.5, 0.75], ["p25", "p50", "p75"]
    quartiles = narrowed_quantiles(df, cols, probs) if exact else {}

    def summary(i: int) -> Column:
        value, low = values[i], F.col(f"__low{i}")
        fields = {
            "column_name": F.lit(cols[i]),
            "count": F.count(value),
            "mean": F.min(low) + F.avg(value - low),
            "std": F.stddev_samp(value - low),
            "min": F.min(value),
            "max": F.max(value),
        }
        if exact:
            fields |= {name: F.lit(q).cast("double") for name, q in zip(names, quartiles[cols[i]])}
        else:
            sketch = F.percentile_approx(value, probs, 10000)
            fields |= {name: sketch[k] for k, name in enumerate(names)}
        return F.struct(*[field.alias(name) for name, field in fields.items()])

    # All columns are summed up in one pass.
    found = attach(df, lows).agg(F.array(*[summary(i) for i in range(len(cols))]).alias("__columns")).select(F.inline("__columns"))
    return found.select("column_name", "count", "mean", "std", "min", *names, "max")
