"""CSV ingest, clustered layout and the three streams, including restarts."""

from __future__ import annotations

import os

import pytest

import pyarrow.compute as pc
import pyarrow.parquet as pq

from mercato.plans.catalog import CATALOG_CLEAN_SQL, CATALOG_NO_TOKENS_SQL
from mercato.sources.csv_ingest import ingest_catalog_csv, write_catalog_csv
from mercato.sources.layout import clustered_write, read_clustered
from mercato.sources.tables import read_table
from mercato.streaming.catalog_stream import start_catalog_clean_stream
from mercato.streaming.order_intake import OrderIntake, start_order_intake
from mercato.streaming.request_counts import HOURLY_REQUEST_COUNTS_SQL, count_batch, hourly_counts_result, start_hourly_counts
from tests.compare import assert_same_rows
from tests.serial_orders import serial_outcomes


def split_table(src: str, dest: str, parts: int, sort_by: str | None = None) -> None:
    """Writes a table as ``parts`` files, in ``sort_by`` order when given."""
    table = pq.read_table(src)
    if sort_by:
        table = table.take(pc.sort_indices(table, sort_keys=[(sort_by, "ascending")]))
    os.makedirs(dest, exist_ok=True)
    size = -(-table.num_rows // parts)
    for i in range(parts):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        # Files arrive in order: a stream source takes them by modification time.
        os.utime(path, (1_700_000_000 + 60 * i, 1_700_000_000 + 60 * i))


def test_csv_round_trip_keeps_text_and_reads_tokens_as_null(spark, odd_dir, tmp_path):
    csv_dir = str(tmp_path / "csv")
    write_catalog_csv(read_table(spark, odd_dir, "catalog_listings").coalesce(1), csv_dir)
    assert len([f for f in os.listdir(csv_dir) if f.endswith(".csv")]) == 1
    table = ingest_catalog_csv(spark, csv_dir, str(tmp_path / "table"))
    assert_same_rows(table, CATALOG_NO_TOKENS_SQL, odd_dir)


def test_clustered_layout_round_trip_and_pruning(spark, odd_dir, tmp_path):
    import datetime as dt

    path = str(tmp_path / "orders")
    clustered_write(read_table(spark, odd_dir, "shop_orders"), path)
    assert_same_rows(read_clustered(spark, path), "SELECT * FROM shop_orders", odd_dir)
    some = read_clustered(spark, path, dt.date(2024, 8, 10), dt.date(2024, 8, 25), ["Delivered"])
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "order_month" in plan and "status" in plan
    sql = (
        "SELECT * FROM shop_orders WHERE order_date BETWEEN DATE '2024-08-10' AND DATE '2024-08-25' "
        "AND status = 'Delivered'"
    )
    assert_same_rows(some, sql, odd_dir)
    assert "GreaterThanOrEqual(order_date,2024-08-10)" in plan


def test_catalog_stream_drops_copies_across_batches_and_resumes(spark, odd_dir, tmp_path):
    source = str(tmp_path / "listings")
    split_table(os.path.join(odd_dir, "catalog_listings.parquet"), str(tmp_path / "all"), 4)
    os.makedirs(source)
    files = sorted(os.listdir(tmp_path / "all"))
    out, progress = str(tmp_path / "clean"), str(tmp_path / "progress")
    for batch in (files[:2], files[2:]):
        for f in batch:
            os.rename(tmp_path / "all" / f, os.path.join(source, f))
        start_catalog_clean_stream(spark, source, out, progress, max_files_per_trigger=1).awaitTermination()
    assert_same_rows(spark.read.parquet(out), CATALOG_CLEAN_SQL, odd_dir)


def test_order_intake_matches_serial_placement_after_restart(spark, odd_dir, tmp_path):
    source = str(tmp_path / "requests")
    split_table(os.path.join(odd_dir, "order_requests.parquet"), str(tmp_path / "all"), 6, sort_by="received_at")
    os.makedirs(source)
    files = sorted(os.listdir(tmp_path / "all"))
    intake = OrderIntake(spark, odd_dir, str(tmp_path / "intake"))
    for batch in (files[:3], files[3:]):
        for f in batch:
            os.rename(tmp_path / "all" / f, os.path.join(source, f))
        start_order_intake(intake, source, max_files_per_trigger=2).awaitTermination()
    intake.place_ready(final=True)
    got = {r.order_id: r.accepted for r in intake.result().collect()}
    want = serial_outcomes(odd_dir, order_key=lambda r: (r["batch_id"], r["order_id"]))
    assert got == {o: ok for o, (ok, _) in want.items()}


def test_order_intake_places_requests_of_windows_already_placed(spark, odd_dir, tmp_path):
    """Files come in the order of customer ids, and all windows are flushed before the last files arrive."""
    split_table(os.path.join(odd_dir, "order_requests.parquet"), str(tmp_path / "all"), 4, sort_by="customer_id")
    source = str(tmp_path / "requests")
    os.makedirs(source)
    files = sorted(os.listdir(tmp_path / "all"))
    intake = OrderIntake(spark, odd_dir, str(tmp_path / "intake"))
    for batch in (files[2:], files[:2]):
        for f in batch:
            os.rename(tmp_path / "all" / f, os.path.join(source, f))
        start_order_intake(intake, source).awaitTermination()
        intake.place_ready(final=True)
    requested = spark.read.parquet(os.path.join(odd_dir, "order_requests.parquet")).select("order_id").distinct()
    reported = intake.outcomes().select("order_id")
    assert sorted(r[0] for r in reported.collect()) == sorted(r[0] for r in requested.collect())


@pytest.mark.parametrize("sort_by", ["received_at", "customer_id"])
def test_hourly_counts_do_not_depend_on_batching(spark, odd_dir, tmp_path, sort_by):
    split_table(os.path.join(odd_dir, "order_requests.parquet"), str(tmp_path / "all"), 5, sort_by=sort_by)
    source, root = str(tmp_path / "requests"), str(tmp_path / "hourly")
    os.makedirs(source)
    files = sorted(os.listdir(tmp_path / "all"))
    for batch in (files[3:], files[:3]):
        for f in batch:
            os.rename(tmp_path / "all" / f, os.path.join(source, f))
        start_hourly_counts(spark, source, root, max_files_per_trigger=1).awaitTermination()
    assert_same_rows(hourly_counts_result(spark, root), HOURLY_REQUEST_COUNTS_SQL, odd_dir)
    # Closed hours are read from their counts alone.
    files = hourly_counts_result(spark, root).inputFiles()
    assert files and not any("/closed/" in f for f in files)


def test_closed_hours_take_stragglers_and_repeated_batches(spark, odd_dir, tmp_path):
    requests = spark.read.parquet(os.path.join(odd_dir, "order_requests.parquet"))
    root = str(tmp_path / "hourly")
    parts = [requests.where(f"order_id % 3 = {k}") for k in (0, 1, 2)]
    # The second batch is counted twice, as after a failure at its end.
    for batch, part in ((0, parts[0]), (1, parts[1]), (1, parts[1]), (2, parts[2])):
        count_batch(part, batch, root)
    assert_same_rows(hourly_counts_result(spark, root), HOURLY_REQUEST_COUNTS_SQL, odd_dir)
    left = spark.read.parquet(f"{root}/open/2").select("hour").distinct().count()
    assert left <= 4 < spark.read.parquet(f"{root}/counts").select("hour").distinct().count()


def test_catalog_clean_rerun_replaces_the_published_table(spark, odd_dir, tmp_path):
    from mercato.plans.catalog import catalog_clean

    first = catalog_clean(spark, odd_dir, str(tmp_path / "v1"), table_name="catalog_clean_check")
    catalog_clean(spark, odd_dir, str(tmp_path / "v2"), table_name="catalog_clean_check")
    assert spark.table("catalog_clean_check").count() == first.count()
    assert os.path.isdir(tmp_path / "v1")
