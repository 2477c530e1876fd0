"""Loading the shop tables as an enforcing database would: defaults filled in, every rule kept.

Tables load parents first. A row that breaks a rule, or whose parent was refused, goes to a
quarantine table with its reasons. The rest is inserted into typed tables; columns that a row
leaves out are left out of the insert, so the tables fill in their declared defaults.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators.integrity import folded, row_rules
from mercato.session import fresh_path, materialize
from mercato.sources.layout import along_curve
from mercato.sources.setup import SHOP_TABLES, create_tables
from mercato.sources.tables import TableSpec, shop_specs, shop_table

# The columns that each table is filtered by, which its files are laid out for.
FILTER_COLUMNS = {
    "customers": ("city", "state", "join_date"),
    "products": ("category",),
    "orders": ("order_date", "status"),
    "order_items": ("order_id",),
}


def check_rows(rows: DataFrame, spec: TableSpec, loaded: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with ``__reasons``, the sorted kinds of rules that each breaks; ``loaded`` has the parents' loaded rows.

    A NULL in a column with a default means that the column was left out and breaks nothing.
    """
    broken = {rule: test for rule, test in row_rules(spec).items() if rule.removeprefix("not_null:") not in spec.defaults}
    tests = [F.when(F.coalesce(test, F.lit(False)), rule.split(":")[0]) for rule, test in broken.items()]
    # Other rows decide the remaining rules. What is joined are only the keys that break one.
    shared = rows.groupBy(spec.key).agg(F.count("*").alias("n")).where("n > 1").select(F.col(spec.key).alias("__shared"))
    rows = rows.join(shared, F.col(spec.key) == F.col("__shared"), "left")
    tests.append(F.when(F.col(spec.key).isNull() | F.col("__shared").isNotNull(), "primary_key"))
    for column, (parent, key) in spec.references.items():
        missing = rows.select(F.col(column).alias(f"__{column}")).where(f"__{column} IS NOT NULL").distinct()
        missing = missing.join(loaded[parent], F.col(f"__{column}") == loaded[parent][key], "left_anti")
        rows = rows.join(missing, F.col(column) == F.col(f"__{column}"), "left")
        tests.append(F.when(F.col(f"__{column}").isNotNull(), "foreign_key"))
    reasons = F.array_sort(F.array_distinct(F.array_compact(F.array(*tests))))
    checked = rows.select(*spec.columns, reasons.alias("__reasons"))
    for column in spec.unique_ci:
        # Of the rows that could load, the one with the smallest key keeps the value.
        checked = materialize(checked)
        value = folded(F.col(column))
        first = checked.where(F.size("__reasons") == 0).groupBy(value.alias("__value")).agg(F.min(spec.key).alias("__first"), F.count("*").alias("n"))
        clash = (value == F.col("__value")) & (F.col(spec.key) > F.col("__first")) & (F.size("__reasons") == 0)
        late = F.when(F.col("__first").isNotNull(), F.array(F.lit("unique"))).otherwise(F.col("__reasons"))
        checked = checked.join(first.where("n > 1"), clash, "left").select(*spec.columns, late.alias("__reasons"))
    return materialize(checked)


def insert_rows(table: str, rows: DataFrame, spec: TableSpec, filter_columns: tuple[str, ...]) -> None:
    """Inserts ``rows`` laid out for filters; a column with a default is left out for the rows that have none."""
    (default,) = spec.defaults
    for is_left_out in (False, True):
        columns = ", ".join(f"`{c}`" for c in spec.columns if not (is_left_out and c == default))
        part = rows.where(F.col(default).isNull() == is_left_out)
        curve = tuple(c for c in filter_columns if not (is_left_out and c == default))
        rows.sparkSession.sql(f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {{part}}", part=along_curve(part, curve, spec.key))


def shop_enforced_load(spark: SparkSession, base_dir: str, database: str = "shop_enforced", location: str | None = None) -> DataFrame:
    """Loads the four shop tables into ``database``; for each id the reasons why it was refused, and whether it got a default.

    A rerun creates the tables anew with the same rows. Refused rows are in the table ``quarantine``, as JSON.
    """
    create_tables(spark, database, location or fresh_path(spark, "warehouse", f"{database}.db"))
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.quarantine")
    spark.sql(f"CREATE TABLE `{database}`.quarantine (table_name STRING, row_id BIGINT, reasons ARRAY<STRING>, content STRING) USING parquet")
    loaded: dict[str, DataFrame] = {}
    reports = []
    for name, source, _ in SHOP_TABLES:
        spec = shop_specs()[source]
        checked = check_rows(shop_table(spark, base_dir, source), spec, loaded)
        accepted, refused = checked.where(F.size("__reasons") == 0), checked.where(F.size("__reasons") > 0)
        insert_rows(f"`{database}`.`{name}`", accepted.select(*spec.columns), spec, FILTER_COLUMNS[name])
        content = F.to_json(F.struct(*spec.columns))
        refused.select(F.lit(source), spec.key, "__reasons", content).write.insertInto(f"`{database}`.quarantine")
        loaded[source] = accepted.select(spec.key)
        (default,) = spec.defaults
        defaulted = (F.size("__reasons") == 0) & F.col(default).isNull()
        table_name, row_id = F.lit(source).alias("table_name"), F.col(spec.key).alias("row_id")
        # Only rows without a key of their own have to be brought together.
        is_shared = F.array_contains("__reasons", "primary_key")
        reports.append(checked.where(~is_shared).select(table_name, row_id, F.col("__reasons").alias("reasons"), defaulted.alias("defaulted")))
        reports.append(
            checked.where(is_shared).groupBy(table_name, row_id).agg(
                F.array_sort(F.array_distinct(F.flatten(F.collect_set("__reasons")))).alias("reasons"), F.bool_or(defaulted).alias("defaulted")
            )
        )
    return reduce(DataFrame.union, reports)
