"""Audit of the shop tables against every rule of their schema at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators import integrity
from mercato.sources.tables import (
    SHOP_CUSTOMERS,
    SHOP_ORDER_ITEMS,
    SHOP_ORDERS,
    SHOP_PRODUCTS,
    read_table,
    shop_specs,
)


def audit_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rule, row_id) for every row that breaks a rule, each once.

    ``tables`` maps the four shop table names to their DataFrames; repeated
    rows count once. References are checked against the parent tables given,
    and an order with no line breaks ``has_items:order_id``.
    """
    specs = shop_specs()
    parts = []
    for name, spec in specs.items():
        df = tables[name]
        found = integrity.check_table(df, spec)
        for col, (parent, parent_col) in spec.references.items():
            found = found.unionByName(integrity.check_foreign_key(df, spec.key, col, tables[parent], parent_col))
        parts.append(found.select(F.lit(name).alias("table_name"), "rule", "row_id"))
    parts.append(
        integrity.check_has_children(tables[SHOP_ORDERS], "order_id", tables[SHOP_ORDER_ITEMS], "order_id").select(
            F.lit(SHOP_ORDERS).alias("table_name"), "rule", "row_id"
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def shop_integrity_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row of the four shop tables that breaks a schema rule, with the rule's name."""
    names = (SHOP_CUSTOMERS, SHOP_PRODUCTS, SHOP_ORDERS, SHOP_ORDER_ITEMS)
    return audit_tables({n: read_table(spark, base_dir, n) for n in names})


def _pk_sql(table: str, key: str) -> str:
    return f"""SELECT '{table}' AS table_name, 'primary_key:{key}' AS rule, {key} AS row_id FROM (SELECT DISTINCT * FROM {table}) t
  WHERE {key} IS NULL OR {key} IN (SELECT {key} FROM (SELECT DISTINCT * FROM {table}) GROUP BY {key} HAVING count(*) > 1)"""


def _rule_sql(table: str, key: str, rule: str, cond: str) -> str:
    return f"SELECT '{table}' AS table_name, '{rule}' AS rule, {key} AS row_id FROM (SELECT DISTINCT * FROM {table}) t WHERE {cond}"


def _audit_sql() -> str:
    parts = []
    for name, spec in shop_specs().items():
        k = spec.key
        parts.append(_pk_sql(name, k))
        for c in spec.required:
            parts.append(_rule_sql(name, k, f"not_null:{c}", f"{c} IS NULL"))
        for c, n in spec.max_length.items():
            parts.append(_rule_sql(name, k, f"length:{c}", f"length({c}) > {n}"))
        for c, (parent, pc) in spec.references.items():
            parts.append(
                _rule_sql(name, k, f"foreign_key:{c}", f"{c} IS NOT NULL AND {c} NOT IN (SELECT {pc} FROM {parent} WHERE {pc} IS NOT NULL)")
            )
    for name, spec in shop_specs().items():
        for c, predicate in spec.checks.items():
            parts.append(_rule_sql(name, spec.key, f"check:{c}", f"NOT ({predicate})"))
    parts.append(
        _rule_sql(
            SHOP_CUSTOMERS,
            "customer_id",
            "unique:email",
            "email IS NOT NULL AND lower(strip_accents(email)) IN (SELECT lower(strip_accents(email)) FROM "
            "(SELECT DISTINCT * FROM shop_customers) WHERE email IS NOT NULL GROUP BY 1 HAVING count(DISTINCT customer_id) > 1)",
        )
    )
    parts.append(
        _rule_sql(
            SHOP_ORDERS,
            "order_id",
            "has_items:order_id",
            "order_id IS NULL OR order_id NOT IN (SELECT order_id FROM shop_order_items WHERE order_id IS NOT NULL)",
        )
    )
    return "SELECT DISTINCT * FROM (" + "\nUNION ALL\n".join(parts) + ")"


SHOP_INTEGRITY_AUDIT_SQL = _audit_sql()
