"""Equi-joins written so that one very hot key does not stall a task.

Adaptive execution can split a skewed partition of an inner join on either
side, but of an outer join only on the side whose rows are all kept. Outer
joins are therefore composed from an inner join plus anti joins against the
*distinct* keys of the other side; the distinct keys are aggregated map-side
first, so a key held by a third of all rows shrinks to one row before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _null_columns(like: DataFrame, names: Sequence[str]) -> list:
    types = dict(like.dtypes)
    return [F.lit(None).cast(types[n]).alias(n) for n in names]


def join_parts(left: DataFrame, right: DataFrame, key: str):
    """(matched, left_only, right_only) of an equi-join on ``key``.

    A NULL key matches nothing, so rows with a NULL key land in the *_only parts.
    """
    matched = left.join(right, left[key] == right[key], "inner")
    right_keys = right.select(F.col(key).alias("__k")).where(F.col("__k").isNotNull()).distinct()
    left_keys = left.select(F.col(key).alias("__k")).where(F.col("__k").isNotNull()).distinct()
    left_only = left.join(right_keys, left[key] == right_keys["__k"], "left_anti")
    right_only = right.join(left_keys, right[key] == left_keys["__k"], "left_anti")
    return matched, left_only, right_only


def outer_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_cols: Sequence[str],
    right_cols: Sequence[str],
    how: str,
) -> DataFrame:
    """``left`` joined to ``right`` on ``key``, keeping unmatched rows as ``how`` says.

    ``how`` is 'inner', 'left', 'right' or 'full'. The output has ``left_cols``
    then ``right_cols``, taken from their own side, NULL-padded where unmatched.
    Identical output rows stay separate, as in a native join.
    """
    both = [*[left[c].alias(c) for c in left_cols], *[right[c].alias(c) for c in right_cols]]
    if how == "right":
        return left.join(right, left[key] == right[key], "right").select(*both)
    matched, left_only, right_only = join_parts(left, right, key)
    out = matched.select(*both)
    if how in ("left", "full"):
        out = out.unionByName(left_only.select(*left_cols, *_null_columns(right, right_cols)))
    if how == "full":
        out = out.unionByName(right_only.select(*_null_columns(left, left_cols), *right_cols))
    return out
