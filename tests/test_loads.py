"""Loading catalog listings and daily signups into the shop, and the sales mart."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from mercato.plans.customers import signup_daily_load
from mercato.plans.product_load import CATALOG_TO_PRODUCTS_SQL, catalog_to_products, flag_listings
from mercato.plans.sales import SALES_MART_SQL, sales_mart
from tests.compare import assert_same_rows, duck_rows


def test_catalog_load(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert_same_rows(catalog_to_products(spark, folder), CATALOG_TO_PRODUCTS_SQL, folder)


def test_loading_the_catalog_again_adds_none(spark, small_dir, tmp_path):
    table = str(tmp_path / "products")
    first = catalog_to_products(spark, small_dir, str(tmp_path / "one"), table)
    loaded = first.where(F.size("reasons") == 0).count()
    again = catalog_to_products(spark, small_dir, str(tmp_path / "two"), table)
    assert loaded > 0 and again.where(F.size("reasons") == 0).count() == 0
    assert spark.read.parquet(table).where("stock_qty = 0").count() == loaded


def test_prices_at_the_limits(spark):
    prices = {1: 0.145, 2: 0.004, 3: 99999999.994, 4: 99999999.995, 5: 1e30, 6: -1e30, 7: None, 8: 0.005, 9: 0.0049999999999999996}
    listings = spark.createDataFrame([(k, "t", "c", "s", p) for k, p in prices.items()], "product_id long, title string, category string, seller_name string, final_price double")
    found = {r.product_id: (r.unit_price, r.reasons) for r in flag_listings(listings.limit(0), listings).collect()}
    assert found == {
        1: (Decimal("0.15"), []),
        2: (Decimal("0.00"), ["check"]),
        3: (Decimal("99999999.99"), []),
        4: (None, ["type"]),
        5: (None, ["type"]),
        6: (None, ["check"]),
        7: (None, ["not_null"]),
        8: (Decimal("0.01"), []),
        9: (Decimal("0.00"), ["check"]),
    }


def test_sales_mart(spark, small_dir, odd_dir, tmp_path):
    for folder in (small_dir, odd_dir):
        assert_same_rows(sales_mart(spark, folder), SALES_MART_SQL, folder)


def _load_by_hand(folder):
    """(join_date, customer_id, email, accepted) of every signup row, decided one day after the other."""
    fold = "lower(strip_accents(email))"
    ids, mails = (set(r[0] for r in duck_rows(f"SELECT {c} FROM shop_customers WHERE {c} IS NOT NULL", folder)[1]) for c in ("customer_id", fold))
    _, rows = duck_rows(
        f"""SELECT join_date, customer_id, email, {fold},
        first_name IS NOT NULL AND last_name IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL AND email IS NOT NULL
        AND length(first_name) <= 50 AND length(last_name) <= 50 AND length(city) <= 50 AND length(state) <= 50 AND length(email) <= 100
        FROM (SELECT DISTINCT * FROM customer_signups) ORDER BY join_date""",
        folder,
    )
    days = defaultdict(list)
    for row in rows:
        days[row[0]].append(row)
    result = []
    for day in sorted(days):
        same_id, same_mail = defaultdict(int), defaultdict(set)
        for _, customer, _, mail, _ in days[day]:
            same_id[customer] += 1
            same_mail[mail].add(customer)
        good = [
            sound and same_id[customer] == 1 and len(same_mail[mail]) == 1 and customer not in ids and mail not in mails
            for _, customer, _, mail, sound in days[day]
        ]
        for row, accepted in zip(days[day], good):
            result.append((*row[:3], bool(accepted)))
            if accepted:
                ids.add(row[1])
                mails.add(row[3])
    return result


def test_daily_signups(spark, odd_dir, tmp_path):
    table = str(tmp_path / "customers")
    found = [tuple(r) for r in signup_daily_load(spark, odd_dir, str(tmp_path / "one"), table).collect()]
    assert sorted(found, key=repr) == sorted(_load_by_hand(odd_dir), key=repr)
    again = signup_daily_load(spark, odd_dir, str(tmp_path / "two"), table)
    assert again.where("accepted").count() == 0
    assert spark.read.parquet(table).count() == sum(accepted for *_, accepted in found)
