"""Creating the shop database and loading its four typed tables.

The job is safe to rerun: it creates the database only if absent, drops the
tables child-first (order lines, orders, products, customers), recreates them
with the declared column types and defaults and loads one copy of each repeated row. Rows
are loaded as they are otherwise -- rule checks are a separate audit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.session import fresh_path
from mercato.sources.tables import (
    CUSTOMERS_SCHEMA,
    ORDER_ITEMS_SCHEMA,
    ORDERS_SCHEMA,
    PRODUCTS_SCHEMA,
    SHOP_CUSTOMERS,
    SHOP_ORDER_ITEMS,
    SHOP_ORDERS,
    SHOP_PRODUCTS,
    TableSpec,
    read_table,
    shop_specs,
    unique_rows,
)

# Catalog table name, source table and declared schema, parents first.
SHOP_TABLES = (
    ("customers", SHOP_CUSTOMERS, CUSTOMERS_SCHEMA),
    ("products", SHOP_PRODUCTS, PRODUCTS_SCHEMA),
    ("orders", SHOP_ORDERS, ORDERS_SCHEMA),
    ("order_items", SHOP_ORDER_ITEMS, ORDER_ITEMS_SCHEMA),
)


def _ddl(spec: TableSpec) -> str:
    """The columns with their types and defaults, which fill a column that an insert leaves out."""
    default = lambda name: f" DEFAULT {spec.defaults[name]!r}" if name in spec.defaults else ""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}{default(f.name)}" for f in spec.schema.fields)


def create_tables(spark: SparkSession, database: str, location: str) -> None:
    """Creates ``database`` if absent and (re)creates the four empty typed tables."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    for name, _, _ in reversed(SHOP_TABLES):
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
    for name, source, _ in SHOP_TABLES:
        spark.sql(f"CREATE TABLE `{database}`.`{name}` ({_ddl(shop_specs()[source])}) USING parquet")


def load_table(df: DataFrame, database: str, name: str, schema) -> None:
    """Appends the distinct rows of ``df``, cast to the declared types, to a created table."""
    typed = unique_rows(df).select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    typed.write.insertInto(f"`{database}`.`{name}`")


def row_counts(spark: SparkSession, database: str) -> DataFrame:
    """(table_name, record_count) for each shop table, as one union of counts."""
    parts = [
        spark.table(f"`{database}`.`{name}`").agg(F.count(F.lit(1)).alias("record_count")).select(
            F.lit(name).alias("table_name"), "record_count"
        )
        for name, _, _ in SHOP_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def shop_schema_setup(
    spark: SparkSession, base_dir: str, database: str = "shop", location: str | None = None
) -> DataFrame:
    """Creates and loads the shop database from the source tables; reports row counts."""
    # A database created now gets a folder of its own; an existing one keeps its location.
    create_tables(spark, database, location or fresh_path(spark, "warehouse", f"{database}.db"))
    for name, source, schema in SHOP_TABLES:
        load_table(read_table(spark, base_dir, source), database, name, schema)
    return row_counts(spark, database)


SHOP_SCHEMA_SETUP_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*)::BIGINT AS record_count FROM (SELECT DISTINCT * FROM {source})"
    for name, source, _ in SHOP_TABLES
)
