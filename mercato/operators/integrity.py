"""Schema rules checked as set-based jobs.

A database enforces keys, uniqueness, required values, lengths, value checks
and references one row at a time on write. Here each rule is a query that
returns the rows breaking it, tagged with the rule's name ``kind:column``, so a
whole table or an incoming batch is checked in one distributed pass per rule.
Every check reduces the other side to its distinct keys before joining, so a
key shared by a large share of rows costs one row in the join.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.session import ROWS_PER_PARTITION, materialize
from mercato.sources.tables import TableSpec, unique_rows

# Case- and accent-insensitive comparison, as a database without a declared
# collation compares text.
CI_AI = "UNICODE_CI_AI"


# Missing parents that are sent to every task, at most; more are joined by shuffling.
FEW_MISSING = 100_000


def folded(col: Column, collation: str = CI_AI) -> Column:
    return F.collate(col, collation)


def _violations(rows: DataFrame, key: str, rule: str) -> DataFrame:
    return rows.select(F.col(key).alias("row_id"), F.lit(rule).alias("rule"))


def id_partitions(df: DataFrame) -> int:
    """Into how many partitions to shuffle the ids of ``df``, so that each task holds few at any size of the table.

    Ids take so little room in a shuffle that adaptive execution, which goes by size, would put
    millions of them into one task. It leaves a stated number of partitions as it is.
    """
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // ROWS_PER_PARTITION))


def check_primary_key(df: DataFrame, key: str, partitions: int) -> DataFrame:
    """One violation per key that is NULL or shared by two different (distinct) rows."""
    rows_of_key = df.select(key).repartition(partitions, key).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    return _violations(rows_of_key.where(F.col(key).isNull() | (F.col("__n") > 1)), key, f"primary_key:{key}")


def check_unique(df: DataFrame, key: str, col: str, collation: str = CI_AI) -> DataFrame:
    """Rows whose ``col`` equals (under ``collation``) that of a row with another key."""
    fk = folded(F.col(col), collation)
    clashes = (
        df.where(F.col(col).isNotNull())
        .groupBy(fk.alias("__f"))
        .agg(F.count_distinct(key).alias("__n"))
        .where(F.col("__n") > 1)
    )
    bad = df.join(clashes, fk == clashes["__f"], "left_semi")
    return _violations(bad, key, f"unique:{col}")


def check_not_null(df: DataFrame, key: str, cols: Iterable[str]) -> DataFrame:
    """One violation per row and required column that is NULL."""
    parts = [_violations(df.where(F.col(c).isNull()), key, f"not_null:{c}") for c in cols]
    return _union(parts)


def check_length(df: DataFrame, key: str, max_length: dict[str, int]) -> DataFrame:
    """One violation per row and text column longer than its declared length."""
    parts = [_violations(df.where(F.length(c) > n), key, f"length:{c}") for c, n in max_length.items()]
    return _union(parts)


def check_predicates(df: DataFrame, key: str, checks: dict[str, str | Column]) -> DataFrame:
    """One violation per row and check that is false (NULL passes, as in SQL).

    A check is a Column or SQL predicate text.
    """
    parts = [
        _violations(df.where(~(F.expr(p) if isinstance(p, str) else p)), key, f"check:{c}") for c, p in checks.items()
    ]
    return _union(parts)


def check_foreign_key(child: DataFrame, key: str, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Child rows whose non-NULL reference names no parent row."""
    named = child.select(F.col(col).alias("__p")).where(F.col("__p").isNotNull()).distinct()
    # With few missing parents, as is usual, child rows need not be moved and sorted to find theirs.
    parents = parent.select(F.col(parent_col).alias("__parent")).repartition(id_partitions(parent), "__parent")
    # Not an anti join, which Spark may carry out before ``distinct``, with all rows of a very common parent in one task.
    missing = materialize(named.join(parents, F.col("__p") == F.col("__parent"), "left").where("__parent IS NULL").select("__p"))
    orphans = child.join(F.broadcast(missing) if missing.count() <= FEW_MISSING else missing, F.col(col) == F.col("__p"), "left_semi")
    return _violations(orphans, key, f"foreign_key:{col}")


def check_has_children(parent: DataFrame, key: str, child: DataFrame, child_col: str) -> DataFrame:
    """Parent rows that no child row points at."""
    used = child.select(F.col(child_col).alias("__c")).where(F.col("__c").isNotNull()).distinct()
    # Not an anti join, which Spark would carry out before it deals out the ids.
    lonely = parent.select(key).repartition(id_partitions(parent), key).join(used, F.col(key) == used["__c"], "left").where(F.col("__c").isNull())
    return _violations(lonely, key, f"has_items:{key}")


def check_type_fit(df: DataFrame, key: str, schema: T.StructType) -> DataFrame:
    """One violation per row and column whose non-NULL value does not fit the declared type.

    A value fits if it survives a cast to the declared type (numbers within
    range and precision, text that reads as a number or date); text lengths are
    ``check_length``'s concern.
    """
    present = set(df.columns)
    parts = [
        _violations(
            df.where(F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull()), key, f"type:{f.name}"
        )
        for f in schema.fields
        if f.name in present
    ]
    return _union(parts)


def apply_defaults(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Adds each column of ``spec`` that ``rows`` omits, set to its default (or NULL).

    As on a database insert, a default fills an omitted column only; a NULL
    given explicitly stays NULL. Columns come out in the table's order and types.
    """
    present = set(rows.columns)
    return rows.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(spec.defaults.get(f.name))).cast(f.dataType).alias(f.name)
            for f in spec.schema.fields
        ]
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_rule_violations(df: DataFrame, key: str, rules: dict[str, Column]) -> DataFrame:
    """(row_id, rule) for every row and rule whose ``broken`` test is true, in one pass.

    ``rules`` maps a rule name to a Column that is true where the row breaks it;
    each row yields the array of names it breaks, exploded into rows.
    """
    broken = F.array_compact(F.array(*[F.when(F.coalesce(test, F.lit(False)), F.lit(name)) for name, test in rules.items()]))
    return df.select(F.col(key).alias("row_id"), F.explode(broken).alias("rule"))


def row_rules(spec: TableSpec) -> dict[str, Column]:
    """The rules of ``spec`` that one row decides alone: required values, lengths, value checks."""
    rules: dict[str, Column] = {f"not_null:{c}": F.col(c).isNull() for c in spec.required}
    rules.update({f"length:{c}": F.length(c) > n for c, n in spec.max_length.items()})
    rules.update({f"check:{c}": ~F.expr(p) for c, p in spec.checks.items()})
    return rules


def check_table(df: DataFrame, spec: TableSpec) -> DataFrame:
    """All single-table rules of ``spec``: key, uniqueness, and the row rules in one pass.

    Repeated rows are removed for the key only. To the other rules they are harmless: they
    repeat violations, which takes much less room than comparing whole rows.
    """
    parts = [check_primary_key(unique_rows(df), spec.key, id_partitions(df)), row_rule_violations(df, spec.key, row_rules(spec))]
    parts += [check_unique(df, spec.key, c) for c in spec.unique_ci]
    return _union(parts)
