"""Edge cases of the column functions and operators, on small rows built here."""

from __future__ import annotations

import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercato.functions.money import hundredths_to_money, line_net_hundredths, price_tier
from mercato.functions.text import extract_star_count, parse_price
from mercato.operators import distribution, frequency, integrity
from mercato.operators.allocation import allocate
from mercato.operators.ordering import global_row_number
from mercato.operators.prefix import sums_before
from mercato.plans.catalog import clean_catalog
from mercato.sources.tables import CATALOG_SCHEMA


def one_col(spark, values, dtype="double"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


@pytest.mark.parametrize(
    "text,expected",
    [
        ('"₹1,234.50"', 1234.5),
        ("12.", 12.0),
        ("Rs. 499", 0.499),
        ("-5", 5.0),
        ("1e3", 13.0),
        ("10-20", 1020.0),
        ("1.2.3", None),
        ("free", None),
        ("", None),
        (None, None),
        (".", None),
        ("१२३", None),
    ],
)
def test_parse_price(spark, text, expected):
    got = one_col(spark, [text], "string").select(parse_price(F.col("x"))).first()[0]
    assert got == expected


def test_star_count(spark):
    rows = ['{"5_stars":12,"4_stars":1}', '{"5_stars": 9}', '{"4_stars":2}', None]
    got = [r[0] for r in one_col(spark, rows, "string").select(extract_star_count(F.col("x"))).collect()]
    assert got == [12.0, 0.0, 0.0, 0.0]


def test_cleaning_merges_rows_made_equal_by_filling(spark):
    base = [1, "Shirt", "Tops", 100.0, "₹90", None, 4.0, 10, None, None, "info", "ok", "v", "s"]
    filled = list(base)
    filled[9] = "Unknown"
    other_token = list(base)
    other_token[9] = "NA"  # a scraped missing-value token
    raw = spark.createDataFrame([tuple(base), tuple(filled), tuple(other_token)], CATALOG_SCHEMA)
    clean = clean_catalog(raw).collect()
    assert len(clean) == 1
    row = clean[0]
    assert row.seller_name == "Unknown" and row.discount == 0.0 and row.final_price == 90.0
    assert row.price_difference == 10.0 and row.popularity == 40.0 and row["5_star_count"] == 0.0


def test_box_summary_example(spark):
    row = distribution.box_summary(one_col(spark, [1.0, 2.0, 3.0, 10.0]), "x").first()
    assert (row.q1, row.q3, row.lower_whisker, row.upper_whisker, row.outlier_count, row.n) == (1.75, 4.75, 1.0, 4.75, 1, 4)


def test_box_summary_empty(spark):
    row = distribution.box_summary(one_col(spark, [None]), "x").first()
    assert row.n == 0 and row.outlier_count == 0 and row.q1 is None and row.lower_whisker is None


def test_correlation_pairs_and_constant(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, None), (3.0, 7.0), (10.0, 8.0)], "x double, y double")
    r = df.agg(distribution.correlation(F.col("x"), F.col("y"))).first()[0]
    assert math.isclose(r, 0.778951, rel_tol=1e-5)
    const = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0)], "x double, y double")
    assert const.agg(distribution.correlation(F.col("x"), F.col("y"))).first()[0] is None


def test_histogram_matches_numpy(spark):
    values = [0.0, 0.1, 0.2, 0.30000000000000004, 0.7, 1.0, 4.0, 4.2, 4.4, 5.0, 5.0]
    rows = distribution.histogram(spark, one_col(spark, values), "x", 20).orderBy("bin").collect()
    counts, edges = np.histogram(values, bins=20)
    assert [r["count"] for r in rows] == list(counts)
    assert np.allclose([r.lower for r in rows], edges[:-1])
    assert sum(r["count"] for r in rows) == len(values)


def test_histogram_constant_and_empty(spark):
    rows = distribution.histogram(spark, one_col(spark, [3.0, 3.0]), "x", 4).orderBy("bin").collect()
    assert rows[0].lower == 2.5 and rows[-1].upper == 3.5 and sum(r["count"] for r in rows) == 2
    assert distribution.histogram(spark, one_col(spark, [None]), "x", 4).count() == 0


def test_density_matches_direct_sum(spark):
    values = [1.0, 2.0, 2.0, 3.5, 9.0]
    rows = distribution.density_curve(spark, one_col(spark, values), "x", 50).orderBy("k").collect()
    arr = np.array(values)
    h = arr.std(ddof=1) * len(arr) ** (-0.2)
    grid = np.linspace(arr.min(), arr.max(), 50)
    want = np.exp(-(((grid[:, None] - arr[None, :]) / h) ** 2) / 2).sum(axis=1) / (len(arr) * h * math.sqrt(2 * math.pi))
    assert np.allclose([r.density for r in rows], want)
    assert distribution.density_curve(spark, one_col(spark, [2.0, 2.0]), "x", 50).count() == 0


def test_mean_rounds_half_up(spark):
    df = spark.createDataFrame([(Decimal("1.00"),), (Decimal("1.01"),)], "p decimal(10,2)")
    assert df.agg(F.round(F.avg("p"), 2)).first()[0] == Decimal("1.01")


def test_price_tiers_edges_and_null(spark):
    prices = [Decimal("999.99"), Decimal("1000"), Decimal("3000"), Decimal("3000.01"), None]
    df = spark.createDataFrame([(p,) for p in prices], "p decimal(10,2)")
    got = [r[0] for r in df.select(price_tier(F.col("p"))).collect()]
    assert got == ["Budget", "Mid-Range", "Mid-Range", "Premium", "Premium"]


def test_line_net_is_exact(spark):
    df = spark.createDataFrame(
        [(1, Decimal("899.00"), Decimal("12.52")), (1, Decimal("799.00"), None)], "q int, p decimal(10,2), d decimal(5,2)"
    )
    total = df.agg(hundredths_to_money(F.sum(line_net_hundredths(F.col("q"), F.col("p"), F.col("d"))))).first()[0]
    assert total == Decimal("1585.45")


def test_global_row_number_is_dense_and_ordered(spark):
    df = spark.range(1000).select(((F.col("id") * 7919) % 1000).alias("v"))
    rows = global_row_number(df.repartition(7), [F.col("v")], "pos").collect()
    assert sorted((r.pos, r.v) for r in rows) == [(i + 1, i) for i in range(1000)]


def test_sums_before_with_hot_key(spark):
    rows = [(1 if i % 3 else 2, i, i % 5) for i in range(300)]
    df = spark.createDataFrame(rows, "k int, seq long, v int")
    got = {(r.k, r.seq): r.before for r in sums_before(df, ["k"], "seq", {"before": F.col("v")}, chunks=7).collect()}
    running: dict = {}
    for k, seq, v in rows:
        assert got[(k, seq)] == running.get(k, 0)
        running[k] = running.get(k, 0) + v


def test_allocation_is_serial(spark):
    stock = spark.createDataFrame([(1, 5), (2, None)], "product_id long, stock_qty int")
    demand = spark.createDataFrame(
        [(10, 10, 1, 4), (11, 11, 1, 3), (12, 12, 1, 1), (12, 12, 2, 100), (13, 13, 2, 7)],
        "order_id long, seq long, product_id long, qty long",
    )
    got = {r.order_id: r.accepted for r in allocate(demand, stock).collect()}
    assert got == {10: True, 11: False, 12: True, 13: True}


def test_unique_ignores_case_and_accents(spark):
    # made-up addresses
    df = spark.createDataFrame(
        [(1, "Ana@x.com"), (2, "ana@x.com"), (3, "bob@x.com"), (4, " bob@x.com"), (5, "Zoë@x.com"), (6, "zoe@x.com")],
        "id long, email string",
    )
    bad = {r.row_id for r in integrity.check_unique(df, "id", "email").collect()}
    assert bad == {1, 2, 5, 6}


def test_empty_orders_give_zero_count_and_null_sums(spark, tmp_path):
    from mercato.plans import shop

    empty = spark.createDataFrame([], "order_id long, customer_id long, order_date date, status string, total_amount decimal(12,2)")
    empty.write.parquet(str(tmp_path / "shop_orders.parquet"))
    folder = str(tmp_path)
    assert shop.count_orders(spark, folder).first().total_orders == 0
    assert shop.filtered_sum(spark, folder).first().total_revenue_delivered is None
    counts = shop.conditional_counts(spark, folder).first()
    assert counts.delivered_count is None and counts.not_delivered_count is None


def test_ranked_value_counts_ties(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), ("c",)], "s string")
    got = [(r.s, r["count"], r["rank"]) for r in frequency.ranked_value_counts(df, "s").orderBy("rank").collect()]
    assert got == [("a", 2, 1), ("b", 2, 2), ("c", 1, 3)]


def test_in_year_range_is_pushed_to_parquet(spark, small_dir):
    from mercato.plans.shop import filter_year

    plan = filter_year(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(join_date), GreaterThanOrEqual(join_date,2024-01-01)" in plan


def test_defaults_fill_omitted_columns_only(spark):
    from mercato.operators.integrity import apply_defaults
    from mercato.sources.tables import SHOP_ORDER_ITEMS, shop_specs

    spec = shop_specs()[SHOP_ORDER_ITEMS]
    omitted = spark.createDataFrame([(1, 10, 5, 2, Decimal("3.00"))], "item_id long, order_id long, product_id long, quantity int, unit_price decimal(10,2)")
    assert apply_defaults(omitted, spec).first().discount_pct == Decimal("0")
    given_null = omitted.withColumn("discount_pct", F.lit(None).cast("decimal(5,2)"))
    assert apply_defaults(given_null, spec).first().discount_pct is None
    too_high = omitted.withColumn("discount_pct", F.lit(Decimal("100.01")))
    bad = integrity.check_predicates(apply_defaults(too_high, spec), "item_id", spec.checks).collect()
    assert [r.rule for r in bad] == ["check:discount_pct"]


def test_type_fit_flags_values_that_do_not_cast(spark):
    from pyspark.sql import types as T

    df = spark.createDataFrame([(1, "12.5", "2024-01-02"), (2, "abc", "not a date"), (3, "123456789012.00", None)], "id long, price string, day string")
    schema = T.StructType([T.StructField("price", T.DecimalType(10, 2)), T.StructField("day", T.DateType())])
    got = sorted((r.row_id, r.rule) for r in integrity.check_type_fit(df, "id", schema).collect())
    assert got == [(2, "type:day"), (2, "type:price"), (3, "type:price")]
