"""Recommendations, market prices and repeat orders: against SQL, and on small cases worked out by hand."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mercato.plans import market_prices, recommendations, repeat_orders
from tests.compare import assert_same_rows

REPORTS = [
    (recommendations.customer_recommendations, recommendations.CUSTOMER_RECOMMENDATIONS_SQL),
    (market_prices.market_price_check, market_prices.MARKET_PRICE_CHECK_SQL),
]


@pytest.mark.parametrize("report,sql", REPORTS, ids=lambda x: getattr(x, "__name__", ""))
def test_report(spark, small_dir, odd_dir, report, sql):
    for folder in (small_dir, odd_dir):
        assert_same_rows(report(spark, folder), sql, folder)


def test_recommendations_by_hand(spark):
    baskets = spark.createDataFrame([(1, 10), (1, 11), (2, 10), (2, 11), (3, 10), (3, 12), (4, 13)], "order_id long, product_id long")
    offered = spark.createDataFrame([(10,), (11,), (12,), (13,)], "product_id long")
    owned = spark.createDataFrame([(1, 10), (2, 11), (2, 12), (3, 13)], "customer_id long, product_id long")
    got = recommendations.recommend(owned, recommendations.similar_products(baskets, offered)).collect()
    # 10 is in three baskets, 11 in two of them, 12 in one; customer 3's product was always bought alone.
    assert sorted(map(tuple, got)) == [(1, 1, 11, 10, 2 / 3), (1, 2, 12, 10, 1 / 3), (2, 1, 10, 11, 2 / 3)]


def test_customers_with_many_products_lose_no_recommendation(spark):
    """Lists much longer than their first part, and customers who own most of what comes first in them."""
    draw = random.Random(5)
    baskets = [(o, p) for o in range(400) for p in {int(draw.paretovariate(0.6)) % 120 for _ in range(6)}]
    owned = [(c, p) for c in range(12) for p in draw.sample(range(120), 1 + 9 * c)]
    holding = {p: {o for o, q in baskets if q == p} for p in range(120)}
    expected = []
    for c in range(12):
        mine = [p for d, p in owned if d == c]
        best = {}
        for p in mine:
            for q in range(120):
                both = len(holding[p] & holding[q])
                if q not in mine and both:
                    best[q] = min(best.get(q, (0, 0)), (-both / len(holding[p] | holding[q]), p))
        ranked = sorted((score, q, p) for q, (score, p) in best.items())[:10]
        expected += [(c, i + 1, q, p, -score) for i, (score, q, p) in enumerate(ranked)]
    similar = recommendations.similar_products(
        spark.createDataFrame(baskets, "order_id long, product_id long"), spark.createDataFrame([(p,) for p in range(120)], "product_id long")
    )
    got = recommendations.recommend(spark.createDataFrame(owned, "customer_id long, product_id long"), similar)
    assert sorted(map(tuple, got.collect())) == expected


def test_candidates_stay_where_they_arise(spark):
    """For customers with few products, lists are moved whole; the many candidates in them are never moved again."""
    similar = spark.createDataFrame([(1, 2, 0.5), (2, 1, 0.5)], "product_id long, other long, similarity double")
    got = recommendations.recommend(spark.createDataFrame([(7, 1)], "customer_id long, product_id long"), similar)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate") < plan.index("Exchange")
    assert [tuple(r) for r in got.collect()] == [(7, 1, 2, 1, 0.5)]


def test_market_prices_by_hand(spark):
    products = spark.createDataFrame(
        [(1, "Red Mug 250", "Acme", Decimal("10.00")), (2, "MUG red", "acme", Decimal("7.00")), (3, "Café Mug", "Acme", Decimal("9.00")), (4, "12", "7", Decimal("1.00"))],
        "product_id long, product_name string, brand string, unit_price decimal(10,2)",
    )
    listings = spark.createDataFrame(
        [("acme mug, RED red", 7.0), ("Acme 3 red mug for tea", 10.0), ("Acme red mug", 8.0), ("Acme redmug", 1.0), ("Acme cafe mug", 2.0), ("Red Acme Mug", None), ("", 5.0)],
        "title string, final_price double",
    )
    got = market_prices.compare_prices(products, listings)
    # Equal prices are not cheaper; accents count; a product without words is offered by nobody.
    assert sorted(map(tuple, got.collect())) == [(1, Decimal("10.00"), 3, 7.0, 25 / 3, 2), (2, Decimal("7.00"), 3, 7.0, 25 / 3, 0)]


def test_no_rows(spark):
    products = spark.createDataFrame([], "product_id long, product_name string, brand string, unit_price decimal(10,2)")
    assert market_prices.compare_prices(products, spark.createDataFrame([], "title string, final_price double")).count() == 0
    assert repeat_orders.predict_repeat_orders(spark.createDataFrame([], "customer_id long, order_date date")).count() == 0


def test_predictions_beat_one_chance_for_all(spark, mid_dir):
    known = repeat_orders.repeat_order_prediction(spark, mid_dir).where("ordered IS NOT NULL").selectExpr("probability", "int(ordered) AS hit")
    share = known.agg(F.avg("hit")).first()[0]
    ours, flat = known.agg(F.avg((F.col("probability") - F.col("hit")) ** 2), F.avg((F.lit(share) - F.col("hit")) ** 2)).first()
    assert ours < 0.995 * flat


def test_predictions_use_no_later_orders(spark, small_dir):
    orders = spark.read.parquet(f"{small_dir}/shop_orders.parquet").select("customer_id", "order_date")
    last = orders.agg(F.max("order_date")).first()[0]
    cut = last - dt.timedelta(days=90)
    fewer = orders.where((F.col("order_date") <= cut) | (F.col("order_date") == last))
    by_day = lambda df: {r.customer_id: r.probability for r in repeat_orders.predict_repeat_orders(df).where(F.col("as_of") == cut).collect()}
    full, part = by_day(orders), by_day(fewer)
    assert full.keys() == part.keys() and all(part[c] == pytest.approx(full[c], abs=1e-6) for c in full)


def test_short_history_gives_one_chance_for_all(spark):
    day = dt.date(2025, 5, 1)
    got = repeat_orders.predict_repeat_orders(spark.createDataFrame([(1, day), (2, day)], "customer_id long, order_date date")).collect()
    assert [(r.as_of, r.customer_id, r.probability, r.ordered) for r in sorted(got)] == [(day, 1, 0.5, None), (day, 2, 0.5, None)]
