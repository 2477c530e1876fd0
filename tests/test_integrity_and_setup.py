"""Schema audit, signups, database setup and deletes agree with their SQL statements."""

from __future__ import annotations

import pytest

from mercato.operators import integrity as operators
from mercato.plans import customers, integrity
from mercato.session import materialize
from mercato.sources import setup
from mercato.sources.tables import unique_rows
from tests.compare import assert_same_rows


@pytest.mark.parametrize("few", [0, operators.FEW_MISSING])
def test_integrity_audit_matches_sql(spark, odd_dir, monkeypatch, few):
    monkeypatch.setattr(operators, "FEW_MISSING", few)
    assert_same_rows(integrity.shop_integrity_audit(spark, odd_dir), integrity.SHOP_INTEGRITY_AUDIT_SQL, odd_dir)


def test_audit_finds_every_kind_of_rule_on_odd_rows(spark, odd_dir):
    rules = {r.rule.split(":")[0] for r in integrity.shop_integrity_audit(spark, odd_dir).select("rule").distinct().collect()}
    assert {"primary_key", "unique", "not_null", "length", "check", "foreign_key", "has_items"} <= rules


def test_audit_compares_whole_rows_once_for_each_table(spark, odd_dir):
    plan = integrity.shop_integrity_audit(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    whole_rows = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "unit_price#" in line and "discount_pct#" in line]
    assert len(whole_rows) == 1


def test_audit_of_missing_and_shared_ids(spark):
    # Order lines made up with ids that are missing, repeated with their row, or on two different rows.
    lines = [(1, 1), (1, 1), (2, 1), (2, 3), (None, 1), (None, 1)]
    rows = spark.createDataFrame(lines, "item_id long, quantity int")
    found = operators.check_primary_key(unique_rows(rows), "item_id", 2).collect()
    assert {(r.row_id, r.rule) for r in found} == {(2, "primary_key:item_id"), (None, "primary_key:item_id")}


def test_orders_without_lines_are_dealt_out_by_number(spark):
    # Adaptive execution goes by size and would put millions of ids into one task.
    orders, lines = spark.createDataFrame([(1,), (2,), (2,), (None,)], "order_id long"), spark.createDataFrame([(1,), (1,), (None,)], "order_id long")
    lonely = operators.check_has_children(orders, "order_id", lines, "order_id")
    plan = lonely._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Join") < plan.index("REPARTITION_BY_NUM")
    assert sorted((r.row_id for r in lonely.collect()), key=str) == [2, 2, None]


def test_common_parent_is_looked_up_once(spark, monkeypatch):
    computed = []
    monkeypatch.setattr(operators, "materialize", lambda df: computed.append(df) or materialize(df))
    lines, orders = spark.createDataFrame([(1, 7), (2, 7), (3, 8), (4, None)], "item_id long, order_id long"), spark.createDataFrame([(8,), (None,)], "order_id long")
    found = operators.check_foreign_key(lines, "item_id", "order_id", orders, "order_id").collect()
    assert sorted(r.row_id for r in found) == [1, 2]
    plan = computed[0]._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Join") < plan.index("HashAggregate")


def test_signup_append_matches_sql(spark, odd_dir, tmp_path):
    out = str(tmp_path / "append")
    result = customers.customer_signup_append(spark, odd_dir, out_dir=out)
    assert_same_rows(result, customers.CUSTOMER_SIGNUP_APPEND_SQL, odd_dir)
    accepted = result.where("accepted").count()
    assert spark.read.parquet(f"{out}/customers").count() == accepted
    quarantined = spark.read.parquet(f"{out}/quarantine")
    assert quarantined.count() == result.where("NOT accepted").count()
    assert quarantined.where("size(reasons) = 0").count() == 0


def test_signup_batch_validation_matches_sql_and_refuses_whole_batch(spark, odd_dir, tmp_path):
    out = str(tmp_path / "batch")
    violations = customers.signup_batch_validation(spark, odd_dir, out_dir=out)
    assert_same_rows(violations, customers.SIGNUP_BATCH_VALIDATION_SQL, odd_dir)
    assert violations.count() > 0
    assert spark.read.parquet(f"{out}/customers").count() == 0


def test_schema_setup_is_safe_to_rerun(spark, odd_dir, tmp_path):
    location = str(tmp_path / "warehouse")
    first = {r.table_name: r.record_count for r in setup.shop_schema_setup(spark, odd_dir, "shop_check", location).collect()}
    again = {r.table_name: r.record_count for r in setup.shop_schema_setup(spark, odd_dir, "shop_check", location).collect()}
    assert first == again
    assert_same_rows(setup.row_counts(spark, "shop_check"), setup.SHOP_SCHEMA_SETUP_SQL, odd_dir)
    types = dict(spark.table("shop_check.orders").dtypes)
    assert types["total_amount"] == "decimal(12,2)" and types["order_date"] == "date"
