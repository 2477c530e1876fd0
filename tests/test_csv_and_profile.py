"""Parallel CSV reading, running profiles, star counts and exact quantiles, on small rows made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from mercato.plans import catalog
from mercato.session import fresh_path
from mercato.sources import csv_ingest
from mercato.sources.tables import CATALOG_SCHEMA
from mercato.streaming import running_profile


@pytest.fixture()
def small_blocks(spark):
    """Splits files into blocks of a few hundred bytes."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    old = {n: spark.conf.get(n) for n in names}
    for n in names:
        spark.conf.set(n, "300")
    yield
    for n, value in old.items():
        spark.conf.set(n, value)


def listings(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r.get(f.name) for f in CATALOG_SCHEMA.fields) for r in rows], CATALOG_SCHEMA)


def test_one_csv_file_is_read_by_many_tasks(spark, small_blocks):
    draw = random.Random(1)
    part = lambda: draw.choice(['"', '""', "\n", "\r\n", "\n\n", ",", " x ", "é", "plain", '",\n"', "\\", ""])
    text = lambda: "".join(part() for _ in range(draw.randrange(9)))
    rows = [{"product_id": k, "title": text() + "t", "what_customers_said": text(), "rating": k / 7, "videos": "NA"} for k in range(300)]
    rows[150]["title"] = 'long "\n' * 400  # spans many blocks
    rows[151]["title"] = "\n" * 900
    path = fresh_path(spark, "csv_test")
    csv_ingest.write_catalog_csv(listings(spark, rows).coalesce(1), path)
    assert spark.read.text(path, lineSep="\n").rdd.getNumPartitions() > 20
    plain = spark.read.schema(CATALOG_SCHEMA).csv(path, header=True, multiLine=True, escape='"')
    found = csv_ingest.read_catalog_csv(spark, path)
    assert Counter(found.collect()) == Counter(catalog.nullify_missing_tokens(plain).collect())
    assert {r.product_id: r.title for r in found.collect()} == {r["product_id"]: r["title"] for r in rows}


def test_csv_without_rows(spark):
    path = fresh_path(spark, "csv_test")
    csv_ingest.write_catalog_csv(listings(spark, []).coalesce(1), path)
    assert csv_ingest.read_catalog_csv(spark, path).count() == 0


def test_profile_is_extended_by_new_loads_only(spark):
    draw = random.Random(5)
    rows = [
        {"product_id": draw.randrange(900), "title": draw.choice(["a", "A", "NA", None, f"t{k}"]), "rating": draw.choice([None, 1.0, 2.5, k / 10]), "category": "c"}
        for k in range(2_000)
    ]
    source, kept = fresh_path(spark, "loads"), fresh_path(spark, "profile")
    for at in range(0, 2_000, 500):
        listings(spark, rows[at : at + 500]).coalesce(1).write.mode("append").parquet(source)
        found = {r.column_name: r for r in running_profile.extend_profile(spark, source, kept).collect()}
    exact = lambda rows: {r.column_name: r[:4] for r in rows}
    assert exact(running_profile.extend_profile(spark, source, kept).collect()) == exact(found.values()) and len(found) == 14  # nothing new
    assert spark.read.parquet(f"{kept}/sketches").select("load").distinct().count() == 4
    # An attempt at a load that was repeated after a failure counts once.
    spark.read.parquet(f"{kept}/sketches").where("load = 2").withColumn("attempt", F.lit("~")).coalesce(1).write.mode("append").parquet(f"{kept}/sketches")
    assert exact(running_profile.extend_profile(spark, source, kept).collect()) == exact(found.values())
    titles = [r["title"] for r in rows if r["title"] not in (None, "NA")]
    title, rating = found["title"], found["rating"]
    assert (title.non_missing_count, title.missing_count) == (len(titles), 2_000 - len(titles))
    assert abs(title.distinct_count - len(set(titles))) <= 0.05 * len(set(titles)) and sorted(title.frequent_values) == ["A", "a"]
    values = sorted(r["rating"] for r in rows if r["rating"] is not None)
    for q, value in ((0.25, rating.p25), (0.5, rating.p50), (0.75, rating.p75)):
        ranks = [k + 1 for k, v in enumerate(values) if v == value]
        assert min(abs(r - q * len(values)) for r in ranks) <= 0.01 * len(values) + 1
    assert title.p50 is None and rating.frequent_values is None and found["discount"].p25 is None and found["videos"].frequent_values == []


def test_star_counts(spark, monkeypatch):
    texts = {
        '{"5_stars":1, "1_stars" : 2,"other":{"x":"y"}}': (3, 7 / 3, False),
        '{"4_stars":13,"5_stars":7}': (20, 4.35, True),  # 4.35 rounds up to 4.4
        "{}": (0, None, None),
        '{"1_stars":null}': (None, None, None),
        '{"1_stars":-1}': (None, None, None),
        '{"1_stars":1.0}': (None, None, None),
        "[1]": (None, None, None),
        '{"1_stars":1} x': (None, None, None),
        "no": (None, None, None),
    }
    rows = [{"product_id": k, "title": "t", "rating": 4.4, "amount_of_stars": text} for k, text in enumerate([*texts, None])]
    monkeypatch.setattr(catalog, "raw_catalog", lambda session, folder: listings(session, rows))
    found = {r.product_id: (r.star_total, r.star_mean, r.agrees) for r in catalog.rating_vs_stars(spark, "").collect()}
    assert found == dict(enumerate([*texts.values(), (None, None, None)]))
