"""The shared folder: taken from the session, new paths per run, materialized copies."""

from __future__ import annotations

from mercato import session
from mercato.session import fresh_path, materialize, shared_root


def test_shared_root_is_the_sessions_checkpoint_folder(spark):
    root = shared_root(spark)
    assert root.rstrip("/").endswith("checkpoints") or "checkpoints" in root


def test_fresh_paths_never_repeat(spark):
    a, b = fresh_path(spark, "job"), fresh_path(spark, "job")
    assert a != b and a.startswith(shared_root(spark))


def test_materialize_keeps_rows(spark):
    df = spark.range(100).selectExpr("id % 7 AS k", "id")
    kept = materialize(df.groupBy("k").count())
    assert sorted(r["count"] for r in kept.collect()) == sorted(r["count"] for r in df.groupBy("k").count().collect())


def test_more_rows_start_with_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_PARTITION", 10)
    before = spark.conf.get(session.INITIAL_PARTITIONS_KEY, None)
    with session.partitions_for(spark, 1_234):
        plan = spark.range(5).groupBy("id").count().repartition("count")._jdf.queryExecution().executedPlan().toString()
    assert ", 124)" in plan and spark.conf.get(session.INITIAL_PARTITIONS_KEY, None) == before
