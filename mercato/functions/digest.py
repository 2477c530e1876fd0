"""A digest that stands for a whole row, so that wide rows need not be shuffled to be compared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_digest(df: DataFrame, cols: list[str]) -> Column:
    """SHA-256 (32 bytes) of the values of ``cols``; equal rows (NULL equal to NULL) share it."""
    types = dict(df.dtypes)
    fields = []
    for c in cols:
        col = F.col(f"`{c}`")
        if types[c] in ("double", "float"):
            col = F.when(col == 0, F.lit(0.0)).otherwise(col)
        fields.append(col.alias(c))
    return F.unhex(F.sha2(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}), 256))
