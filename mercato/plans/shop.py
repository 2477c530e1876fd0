"""Reports over the shop tables: scans, filters, aggregates and joins.

Each report is a function of DataFrames, plus a job of ``(spark, base_dir)``
that reads the tables from a folder of Parquet files. Shop feeds repeat rows,
so every report first keeps one copy of each row (``unique_rows``); where a
report filters, it filters before that de-duplication so the predicate reaches
the Parquet scan. Text compares exactly: 'Delivered', 'delivered' and
'Delivered ' are three statuses.

Beside each job is a SQL text that states the same result over views named
after the tables; the tests run it in DuckDB and compare.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.money import hundredths_to_money, line_net_hundredths, price_tier
from mercato.operators.joins import outer_join
from mercato.operators.ordering import global_row_number, top_k
from mercato.sources.tables import (
    ORDER_REQUEST_ITEMS,
    SHOP_CUSTOMERS,
    SHOP_ORDER_ITEMS,
    SHOP_ORDERS,
    SHOP_PRODUCTS,
    read_table,
    unique_rows,
)

DELIVERED = "Delivered"
CANCELLED = "Cancelled"


def _orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, SHOP_ORDERS)


# --------------------------------------------------------------------------
# Scans and projections


def table_scan(spark: SparkSession, base_dir: str, table: str = SHOP_CUSTOMERS) -> DataFrame:
    """Every row and column of a table as stored, repeats and NULLs kept."""
    return read_table(spark, base_dir, table)


TABLE_SCAN_SQL = "SELECT * FROM shop_customers"


def project(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names and city of each distinct customer row."""
    customers = read_table(spark, base_dir, SHOP_CUSTOMERS)
    return unique_rows(customers).select("first_name", "last_name", "city")


PROJECT_SQL = "SELECT first_name, last_name, city FROM (SELECT DISTINCT * FROM shop_customers)"


def distinct_values(spark: SparkSession, base_dir: str, column: str = "category") -> DataFrame:
    """The distinct values of a product column, NULL included."""
    return read_table(spark, base_dir, SHOP_PRODUCTS).select(column).distinct()


DISTINCT_VALUES_SQL = "SELECT DISTINCT category FROM shop_products"


# --------------------------------------------------------------------------
# Filters


def orders_with_status(orders: DataFrame, status: str = DELIVERED) -> DataFrame:
    return unique_rows(orders.where(F.col("status") == status))


def filter_equals(spark: SparkSession, base_dir: str, status: str = DELIVERED) -> DataFrame:
    """Distinct orders with one exact status."""
    return orders_with_status(_orders(spark, base_dir), status)


FILTER_EQUALS_SQL = "SELECT DISTINCT * FROM shop_orders WHERE status = 'Delivered'"


def products_in_category_above(products: DataFrame, category: str, above: Decimal) -> DataFrame:
    return unique_rows(products.where((F.col("category") == category) & (F.col("unit_price") > F.lit(above))))


def filter_category_price(
    spark: SparkSession, base_dir: str, category: str = "Electronics", above: Decimal = Decimal("2000.00")
) -> DataFrame:
    """Distinct products of one category priced strictly above a bound."""
    return products_in_category_above(read_table(spark, base_dir, SHOP_PRODUCTS), category, above)


FILTER_CATEGORY_PRICE_SQL = (
    "SELECT DISTINCT * FROM shop_products WHERE category = 'Electronics' AND unit_price > 2000.00"
)


def customers_of_state_joined(customers: DataFrame, state: str, start: dt.date, end: dt.date) -> DataFrame:
    return unique_rows(
        customers.where((F.col("state") == state) & F.col("join_date").between(F.lit(start), F.lit(end)))
    )


def filter_state_dates(
    spark: SparkSession,
    base_dir: str,
    state: str = "Eldoria",
    start: dt.date = dt.date(2024, 1, 1),
    end: dt.date = dt.date(2024, 12, 31),
) -> DataFrame:
    """Distinct customers of one state who joined within an inclusive date range."""
    return customers_of_state_joined(read_table(spark, base_dir, SHOP_CUSTOMERS), state, start, end)


FILTER_STATE_DATES_SQL = """
SELECT DISTINCT * FROM shop_customers
WHERE state = 'Eldoria' AND join_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
"""


def orders_between_excluding(orders: DataFrame, start: dt.date, end: dt.date, exclude: str) -> DataFrame:
    return unique_rows(
        orders.where(F.col("order_date").between(F.lit(start), F.lit(end)) & (F.col("status") != exclude))
    )


def filter_dates_excluding(
    spark: SparkSession,
    base_dir: str,
    start: dt.date = dt.date(2024, 8, 10),
    end: dt.date = dt.date(2024, 8, 25),
    exclude: str = CANCELLED,
) -> DataFrame:
    """Distinct orders dated within an inclusive range whose status is not ``exclude``."""
    return orders_between_excluding(_orders(spark, base_dir), start, end, exclude)


FILTER_DATES_EXCLUDING_SQL = """
SELECT DISTINCT * FROM shop_orders
WHERE order_date BETWEEN DATE '2024-08-10' AND DATE '2024-08-25' AND status <> 'Cancelled'
"""


def filter_on_date(spark: SparkSession, base_dir: str, day: dt.date = dt.date(2024, 8, 15)) -> DataFrame:
    """Distinct orders placed on one day."""
    return unique_rows(_orders(spark, base_dir).where(F.col("order_date") == F.lit(day)))


FILTER_ON_DATE_SQL = "SELECT DISTINCT * FROM shop_orders WHERE order_date = DATE '2024-08-15'"


def in_year(col: str, year: int):
    """A calendar-year test written as a date range, which Parquet can skip on.

    ``year(col) = y`` is opaque to the scan; the range is pushed down.
    """
    return (F.col(col) >= F.lit(dt.date(year, 1, 1))) & (F.col(col) <= F.lit(dt.date(year, 12, 31)))


def filter_year(spark: SparkSession, base_dir: str, year: int = 2024) -> DataFrame:
    """Distinct customers who joined in one calendar year."""
    return unique_rows(read_table(spark, base_dir, SHOP_CUSTOMERS).where(in_year("join_date", year)))


FILTER_YEAR_SQL = """
SELECT DISTINCT * FROM shop_customers
WHERE join_date >= DATE '2024-01-01' AND join_date <= DATE '2024-12-31'
"""


# --------------------------------------------------------------------------
# Aggregates


def count_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of distinct orders with an id."""
    orders = unique_rows(_orders(spark, base_dir).where(F.col("order_id").isNotNull()))
    return orders.agg(F.count("order_id").alias("total_orders"))


COUNT_ORDERS_SQL = (
    "SELECT count(order_id)::BIGINT AS total_orders FROM (SELECT DISTINCT * FROM shop_orders) WHERE order_id IS NOT NULL"
)


def filtered_sum(spark: SparkSession, base_dir: str, status: str = DELIVERED) -> DataFrame:
    """Exact revenue of the distinct orders with one status; NULL when there are none."""
    orders = orders_with_status(_orders(spark, base_dir), status)
    return orders.agg(F.sum("total_amount").cast("decimal(22,2)").alias("total_revenue_delivered"))


FILTERED_SUM_SQL = """
SELECT sum(total_amount)::DECIMAL(22,2) AS total_revenue_delivered
FROM (SELECT DISTINCT * FROM shop_orders) WHERE status = 'Delivered'
"""


def category_prices(products: DataFrame) -> DataFrame:
    """Sum and number of prices per category, over distinct products; a decimal ``avg`` would round the mean."""
    return unique_rows(products).groupBy("category").agg(
        F.sum("unit_price").alias("__sum"), F.count("unit_price").cast("decimal(18,0)").alias("__n")
    )


def rounded_mean() -> F.Column:
    return F.round(F.try_divide("__sum", "__n"), 2).cast("decimal(14,2)").alias("average_unit_price")


def group_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean unit price per category, rounded half up to cents."""
    return category_prices(read_table(spark, base_dir, SHOP_PRODUCTS)).select("category", rounded_mean())


GROUP_AVERAGE_SQL = """
SELECT category, round(avg(unit_price), 2)::DECIMAL(14,2) AS average_unit_price
FROM (SELECT DISTINCT * FROM shop_products) GROUP BY category
"""


def revenue_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order count and revenue per exact status, ranked by revenue."""
    orders = unique_rows(_orders(spark, base_dir))
    per_status = orders.groupBy("status").agg(
        F.count("order_id").alias("order_count"),
        F.sum("total_amount").cast("decimal(22,2)").alias("total_revenue"),
    )
    order = [F.col("total_revenue").desc_nulls_last(), F.col("status").asc_nulls_last()]
    ranked = global_row_number(per_status, order, "rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), "status", "order_count", "total_revenue")


REVENUE_BY_STATUS_SQL = """
SELECT (row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, status ASC NULLS LAST))::INT AS rank,
       status, order_count, total_revenue
FROM (
  SELECT status, count(order_id)::BIGINT AS order_count, sum(total_amount)::DECIMAL(22,2) AS total_revenue
  FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY status
)
"""


def normalised_status(col: str = "status"):
    """Status text with surrounding spaces removed and case folded: 'Delivered ' -> 'delivered'."""
    return F.lower(F.trim(F.col(col)))


def order_status_normalised_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and revenue per status once spelling variants are merged.

    One row per normalised status (NULL its own group): how many raw spellings
    it covers, its distinct orders and their exact revenue, and how many of
    those orders carry a spelling other than the canonical capitalised one --
    the revenue an exact-text report splits off.
    """
    orders = unique_rows(_orders(spark, base_dir)).withColumn("status_key", normalised_status())
    canonical = F.initcap(F.col("status_key"))
    return orders.groupBy("status_key").agg(
        F.count_distinct("status").alias("spellings"),
        F.count("order_id").alias("order_count"),
        F.sum("total_amount").cast("decimal(22,2)").alias("total_revenue"),
        F.count_if(F.col("status") != canonical).alias("variant_order_count"),
        F.sum(F.when(F.col("status") != canonical, F.col("total_amount"))).cast("decimal(22,2)").alias(
            "variant_revenue"
        ),
    )


ORDER_STATUS_NORMALISED_REVENUE_SQL = """
SELECT lower(trim(status)) AS status_key, count(DISTINCT status)::BIGINT AS spellings,
       count(order_id)::BIGINT AS order_count, sum(total_amount)::DECIMAL(22,2) AS total_revenue,
       count(*) FILTER (WHERE status <> upper(left(lower(trim(status)), 1)) || substr(lower(trim(status)), 2))::BIGINT
         AS variant_order_count,
       sum(CASE WHEN status <> upper(left(lower(trim(status)), 1)) || substr(lower(trim(status)), 2)
                THEN total_amount END)::DECIMAL(22,2) AS variant_revenue
FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY 1
"""


def customer_state_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers, orders and revenue per customer state.

    States compare exactly; ``state_key`` is the trimmed, case-folded form so
    variants can be rolled up. An order counts once under each state that its
    customer id was sent with, however often the customer was resent. Orders are
    aggregated per customer id before meeting the customers, so a customer
    with a large share of all orders is one row in that join.
    """
    customers = read_table(spark, base_dir, SHOP_CUSTOMERS).select("customer_id", "state").distinct()
    per_customer = unique_rows(_orders(spark, base_dir)).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("__orders"), F.sum("total_amount").alias("__revenue")
    )
    joined = customers.join(per_customer, "customer_id", "left")
    return joined.groupBy("state").agg(
        F.lower(F.trim(F.first("state"))).alias("state_key"),
        F.count_distinct("customer_id").alias("customers"),
        F.coalesce(F.sum("__orders"), F.lit(0)).cast("bigint").alias("order_count"),
        F.sum("__revenue").cast("decimal(22,2)").alias("total_revenue"),
    )


CUSTOMER_STATE_REVENUE_SQL = """
WITH cr AS (SELECT DISTINCT customer_id, state FROM shop_customers),
o AS (SELECT customer_id, count(*) AS n, sum(total_amount) AS r FROM (SELECT DISTINCT * FROM shop_orders)
      GROUP BY customer_id)
SELECT cr.state, lower(trim(cr.state)) AS state_key, count(DISTINCT cr.customer_id)::BIGINT AS customers,
       coalesce(sum(o.n), 0)::BIGINT AS order_count, sum(o.r)::DECIMAL(22,2) AS total_revenue
FROM cr LEFT JOIN o ON cr.customer_id = o.customer_id
GROUP BY cr.state
"""


def group_min_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest and lowest unit price per category; repeats cannot change these."""
    return (
        read_table(spark, base_dir, SHOP_PRODUCTS)
        .groupBy("category")
        .agg(F.max("unit_price").alias("max_unit_price"), F.min("unit_price").alias("min_unit_price"))
    )


GROUP_MIN_MAX_SQL = """
SELECT category, max(unit_price) AS max_unit_price, min(unit_price) AS min_unit_price
FROM shop_products GROUP BY category
"""


def group_having(spark: SparkSession, base_dir: str, above: Decimal = Decimal("2000.00")) -> DataFrame:
    """Categories whose unrounded mean price exceeds ``above``, shown rounded."""
    prices = category_prices(read_table(spark, base_dir, SHOP_PRODUCTS))
    return prices.where(F.col("__sum") > F.lit(above) * F.col("__n")).select("category", rounded_mean())


GROUP_HAVING_SQL = """
SELECT category, round(avg(unit_price), 2)::DECIMAL(14,2) AS average_unit_price
FROM (SELECT DISTINCT * FROM shop_products) GROUP BY category HAVING avg(unit_price) > 2000.00
"""


def conditional_counts(spark: SparkSession, base_dir: str, status: str = DELIVERED) -> DataFrame:
    """Counts of orders with and without one status, in one row.

    Written as sums of CASE so that an empty table gives NULL, as in SQL; a
    NULL status is in neither count.
    """
    orders = unique_rows(_orders(spark, base_dir).select("order_id", "status"))
    s = F.col("status")
    return orders.agg(
        F.sum(F.when(s == status, 1).otherwise(0)).cast("bigint").alias("delivered_count"),
        F.sum(F.when(s != status, 1).otherwise(0)).cast("bigint").alias("not_delivered_count"),
    )


CONDITIONAL_COUNTS_SQL = """
SELECT sum(CASE WHEN status = 'Delivered' THEN 1 ELSE 0 END)::BIGINT AS delivered_count,
       sum(CASE WHEN status <> 'Delivered' THEN 1 ELSE 0 END)::BIGINT AS not_delivered_count
FROM (SELECT DISTINCT * FROM shop_orders)
"""


def price_tiers(
    spark: SparkSession, base_dir: str, low: Decimal = Decimal("1000.00"), high: Decimal = Decimal("3000.00")
) -> DataFrame:
    """Every distinct product with its price tier, numbered cheapest first."""
    products = unique_rows(read_table(spark, base_dir, SHOP_PRODUCTS))
    tiered = products.select(
        "product_id", "product_name", "unit_price", price_tier(F.col("unit_price"), low, high).alias("price_tier")
    )
    numbered = global_row_number(
        tiered, [F.col("unit_price").asc_nulls_last(), F.col("product_id").asc_nulls_last()], "position"
    )
    return numbered.select("position", "product_id", "product_name", "unit_price", "price_tier")


PRICE_TIERS_SQL = """
SELECT row_number() OVER (ORDER BY unit_price ASC NULLS LAST, product_id ASC NULLS LAST) AS position,
       product_id, product_name, unit_price,
       CASE WHEN unit_price < 1000.00 THEN 'Budget' WHEN unit_price <= 3000.00 THEN 'Mid-Range'
            ELSE 'Premium' END AS price_tier
FROM (SELECT DISTINCT * FROM shop_products)
"""


# --------------------------------------------------------------------------
# Joins

_CUSTOMER_SIDE = ("customer_id", "first_name", "last_name")
_ORDER_SIDE = ("order_id", "order_date", "total_amount")


def customers_with_orders(customers: DataFrame, orders: DataFrame, how: str) -> DataFrame:
    """Distinct customers joined to distinct orders on customer_id.

    ``how`` keeps unmatched customers ('left'), unmatched orders ('right'),
    both ('full') or neither ('inner').
    """
    c = unique_rows(customers).select(*_CUSTOMER_SIDE)
    o = unique_rows(orders).select("customer_id", *_ORDER_SIDE)
    return outer_join(c, o, "customer_id", _CUSTOMER_SIDE, _ORDER_SIDE, how)


def _customer_order_join(spark: SparkSession, base_dir: str, how: str) -> DataFrame:
    return customers_with_orders(read_table(spark, base_dir, SHOP_CUSTOMERS), _orders(spark, base_dir), how)


def inner_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders with the names of their customers."""
    joined = _customer_order_join(spark, base_dir, "inner")
    return joined.select("order_id", "order_date", "first_name", "last_name", "total_amount")


INNER_JOIN_SQL = """
SELECT o.order_id, o.order_date, c.first_name, c.last_name, o.total_amount
FROM (SELECT DISTINCT * FROM shop_orders) o JOIN (SELECT DISTINCT * FROM shop_customers) c
  ON o.customer_id = c.customer_id
"""


def left_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """All customers with their orders, keeping customers who have none."""
    return _customer_order_join(spark, base_dir, "left")


LEFT_JOIN_SQL = """
SELECT c.customer_id, c.first_name, c.last_name, o.order_id, o.order_date, o.total_amount
FROM (SELECT DISTINCT * FROM shop_customers) c LEFT JOIN (SELECT DISTINCT * FROM shop_orders) o
  ON c.customer_id = o.customer_id
"""


def right_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """All orders with their customers' names, keeping orders with no customer."""
    return _customer_order_join(spark, base_dir, "right")


RIGHT_JOIN_SQL = """
SELECT c.customer_id, c.first_name, c.last_name, o.order_id, o.order_date, o.total_amount
FROM (SELECT DISTINCT * FROM shop_customers) c RIGHT JOIN (SELECT DISTINCT * FROM shop_orders) o
  ON c.customer_id = o.customer_id
"""


def full_outer_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers and orders matched where possible, unmatched rows of both kept."""
    return _customer_order_join(spark, base_dir, "full")


FULL_OUTER_JOIN_SQL = """
SELECT c.customer_id, c.first_name, c.last_name, o.order_id, o.order_date, o.total_amount
FROM (SELECT DISTINCT * FROM shop_customers) c FULL JOIN (SELECT DISTINCT * FROM shop_orders) o
  ON c.customer_id = o.customer_id
"""


def union_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    """The left join and the right join put together, identical rows merged."""
    return _customer_order_join(spark, base_dir, "full").distinct()


UNION_DISTINCT_SQL = LEFT_JOIN_SQL + " UNION " + RIGHT_JOIN_SQL


def order_lines_with_products(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct order lines that have both their order and their product."""
    o = unique_rows(orders).select("order_id")
    i = unique_rows(items)
    p = unique_rows(products).select("product_id", "product_name")
    return i.join(o, "order_id").join(p, "product_id")


def three_table_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines with product names; price and discount are the line's own."""
    lines = order_lines_with_products(
        _orders(spark, base_dir),
        read_table(spark, base_dir, SHOP_ORDER_ITEMS),
        read_table(spark, base_dir, SHOP_PRODUCTS),
    )
    return lines.select("order_id", "product_name", "quantity", "unit_price", "discount_pct")


THREE_TABLE_JOIN_SQL = """
SELECT o.order_id, p.product_name, i.quantity, i.unit_price, i.discount_pct
FROM (SELECT DISTINCT * FROM shop_orders) o
JOIN (SELECT DISTINCT * FROM shop_order_items) i ON o.order_id = i.order_id
JOIN (SELECT DISTINCT * FROM shop_products) p ON i.product_id = p.product_id
"""


# --------------------------------------------------------------------------
# Customer, month, category and product reports


def customer_order_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer: order count, total spent, first and last order date.

    Orders are aggregated per customer before the join, so a customer with a
    large share of all orders is one row by the time rows are shuffled to meet
    the customers.
    """
    customers = read_table(spark, base_dir, SHOP_CUSTOMERS).select("customer_id").where(
        F.col("customer_id").isNotNull()
    ).distinct()
    orders = unique_rows(_orders(spark, base_dir))
    per_customer = orders.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.sum("total_amount").cast("decimal(22,2)").alias("total_spent"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    joined = customers.join(per_customer, "customer_id", "left")
    return joined.select(
        "customer_id",
        F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
        "total_spent",
        "first_order_date",
        "last_order_date",
    )


CUSTOMER_ORDER_SUMMARY_SQL = """
SELECT c.customer_id, coalesce(s.order_count, 0)::BIGINT AS order_count, s.total_spent,
       s.first_order_date, s.last_order_date
FROM (SELECT DISTINCT customer_id FROM shop_customers WHERE customer_id IS NOT NULL) c
LEFT JOIN (
  SELECT customer_id, count(DISTINCT order_id) AS order_count, sum(total_amount)::DECIMAL(22,2) AS total_spent,
         min(order_date) AS first_order_date, max(order_date) AS last_order_date
  FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY customer_id
) s ON c.customer_id = s.customer_id
"""


def monthly_revenue_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order count and revenue per calendar month and exact status."""
    orders = unique_rows(_orders(spark, base_dir))
    return orders.groupBy(F.trunc("order_date", "month").alias("month"), "status").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total_amount").cast("decimal(22,2)").alias("total_revenue"),
    )


MONTHLY_REVENUE_BY_STATUS_SQL = """
SELECT date_trunc('month', order_date)::DATE AS month, status, count(*)::BIGINT AS order_count,
       sum(total_amount)::DECIMAL(22,2) AS total_revenue
FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY 1, 2
"""


def delivered_product_sales(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Per product of delivered lines: line count, units and net amount in hundredths.

    Lines are reduced to one row per product *before* meeting the products
    table, so a product named by a large share of all lines costs one row in
    that join.
    """
    delivered = unique_rows(orders.where(F.col("status") == DELIVERED)).select("order_id")
    lines = unique_rows(items).join(delivered, "order_id", "left_semi")
    per_product = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").alias("units"),
        F.sum(line_net_hundredths(F.col("quantity"), F.col("unit_price"), F.col("discount_pct"))).alias(
            "net_hundredths"
        ),
    )
    return per_product.join(unique_rows(products), "product_id")


def _delivered_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivered_product_sales(
        _orders(spark, base_dir),
        read_table(spark, base_dir, SHOP_ORDER_ITEMS),
        read_table(spark, base_dir, SHOP_PRODUCTS),
    )


def net_revenue_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, units and discounted revenue of delivered orders per product category."""
    sales = _delivered_sales(spark, base_dir)
    return sales.groupBy("category").agg(
        F.sum("line_count").cast("bigint").alias("line_count"),
        F.sum("units").cast("bigint").alias("units"),
        hundredths_to_money(F.sum("net_hundredths")).alias("net_revenue"),
    )


_DELIVERED_LINES_SQL = """
SELECT i.*, p.category, p.product_name, p.unit_price AS list_price,
       i.quantity * i.unit_price * (100 - coalesce(i.discount_pct, 0)) AS net_hundredths
FROM (SELECT DISTINCT * FROM shop_order_items) i
JOIN (SELECT DISTINCT * FROM shop_products) p ON i.product_id = p.product_id
WHERE i.order_id IN (SELECT order_id FROM shop_orders WHERE status = 'Delivered')
"""

NET_REVENUE_BY_CATEGORY_SQL = f"""
SELECT category, count(*)::BIGINT AS line_count, sum(quantity)::BIGINT AS units,
       round(sum(net_hundredths) * 0.01, 2)::DECIMAL(22,2) AS net_revenue
FROM ({_DELIVERED_LINES_SQL}) GROUP BY category
"""


def top_products_by_quantity(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the most units in delivered orders."""
    sales = _delivered_sales(spark, base_dir).select(
        "product_id",
        "product_name",
        F.col("units").cast("bigint").alias("units"),
        hundredths_to_money(F.col("net_hundredths")).alias("net_revenue"),
    )
    best = top_k(sales, [F.col("units").desc_nulls_last(), F.col("product_id").asc()], k, "rank")
    return best.select(F.col("rank").cast("int").alias("rank"), "product_id", "product_name", "units", "net_revenue")


TOP_PRODUCTS_BY_QUANTITY_SQL = f"""
SELECT (row_number() OVER (ORDER BY units DESC NULLS LAST, product_id))::INT AS rank, *
FROM (
  SELECT product_id, any_value(product_name) AS product_name, sum(quantity)::BIGINT AS units,
         round(sum(net_hundredths) * 0.01, 2)::DECIMAL(22,2) AS net_revenue
  FROM ({_DELIVERED_LINES_SQL}) GROUP BY product_id
)
ORDER BY units DESC NULLS LAST, product_id LIMIT 10
"""


def tier_revenue(
    spark: SparkSession, base_dir: str, low: Decimal = Decimal("1000.00"), high: Decimal = Decimal("3000.00")
) -> DataFrame:
    """Products, delivered units and discounted revenue per price tier."""
    products = unique_rows(read_table(spark, base_dir, SHOP_PRODUCTS)).withColumn(
        "price_tier", price_tier(F.col("unit_price"), low, high)
    )
    tier_products = products.groupBy("price_tier").agg(F.count_distinct("product_id").alias("product_count"))
    sales = _delivered_sales(spark, base_dir).withColumn("price_tier", price_tier(F.col("unit_price"), low, high))
    tier_sales = sales.groupBy("price_tier").agg(
        F.sum("units").cast("bigint").alias("units"),
        hundredths_to_money(F.sum("net_hundredths")).alias("net_revenue"),
    )
    return tier_products.join(tier_sales, "price_tier", "left").select(
        "price_tier", "product_count", "units", "net_revenue"
    )


TIER_REVENUE_SQL = f"""
WITH p AS (
  SELECT product_id, CASE WHEN unit_price < 1000.00 THEN 'Budget' WHEN unit_price <= 3000.00 THEN 'Mid-Range'
                          ELSE 'Premium' END AS price_tier
  FROM (SELECT DISTINCT * FROM shop_products)
), s AS (
  SELECT CASE WHEN list_price < 1000.00 THEN 'Budget' WHEN list_price <= 3000.00 THEN 'Mid-Range'
              ELSE 'Premium' END AS price_tier,
         sum(quantity)::BIGINT AS units, round(sum(net_hundredths) * 0.01, 2)::DECIMAL(22,2) AS net_revenue
  FROM ({_DELIVERED_LINES_SQL}) GROUP BY 1
)
SELECT p.price_tier, count(DISTINCT p.product_id)::BIGINT AS product_count, any_value(s.units) AS units,
       any_value(s.net_revenue) AS net_revenue
FROM p LEFT JOIN s ON p.price_tier = s.price_tier GROUP BY p.price_tier
"""


def repeat_customer_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers, customers with an order, those with two or more, and the repeat share."""
    customers = read_table(spark, base_dir, SHOP_CUSTOMERS).select("customer_id").where(
        F.col("customer_id").isNotNull()
    ).distinct()
    per_customer = _orders(spark, base_dir).groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("n_orders")
    )
    joined = customers.join(per_customer, "customer_id", "left")
    counts = joined.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("n_orders").isNotNull()).alias("with_orders"),
        F.count_if(F.col("n_orders") >= 2).alias("repeat_customers"),
    )
    return counts.select(
        "customers",
        "with_orders",
        "repeat_customers",
        F.try_divide(F.col("repeat_customers").cast("double"), F.col("with_orders").cast("double")).alias(
            "repeat_share"
        ),
    )


REPEAT_CUSTOMER_SHARE_SQL = """
WITH c AS (SELECT DISTINCT customer_id FROM shop_customers WHERE customer_id IS NOT NULL),
o AS (SELECT customer_id, count(DISTINCT order_id) AS n FROM shop_orders GROUP BY customer_id),
j AS (SELECT c.customer_id, o.n FROM c LEFT JOIN o ON c.customer_id = o.customer_id)
SELECT count(*)::BIGINT AS customers, count(n)::BIGINT AS with_orders,
       count(*) FILTER (WHERE n >= 2)::BIGINT AS repeat_customers,
       CASE WHEN count(n) = 0 THEN NULL ELSE (count(*) FILTER (WHERE n >= 2))::DOUBLE / count(n) END AS repeat_share
FROM j
"""


def requested_demand_vs_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units requested per product against its stock, and the shortfall."""
    lines = unique_rows(read_table(spark, base_dir, ORDER_REQUEST_ITEMS))
    demand = lines.groupBy("product_id").agg(
        F.coalesce(F.sum(F.when(F.col("quantity") > 0, F.col("quantity"))), F.lit(0))
        .cast("bigint")
        .alias("requested_units")
    )
    stock = unique_rows(read_table(spark, base_dir, SHOP_PRODUCTS)).select("product_id", "stock_qty")
    joined = demand.join(stock, "product_id", "left")
    gap = F.col("requested_units") - F.col("stock_qty")
    return joined.select(
        "product_id",
        "requested_units",
        "stock_qty",
        F.when(F.col("stock_qty").isNull(), F.lit(None)).otherwise(F.greatest(gap, F.lit(0))).cast("bigint").alias(
            "shortfall"
        ),
    )


REQUESTED_DEMAND_VS_STOCK_SQL = """
WITH d AS (
  SELECT product_id, coalesce(sum(CASE WHEN quantity > 0 THEN quantity END), 0)::BIGINT AS requested_units
  FROM (SELECT DISTINCT * FROM order_request_items) GROUP BY product_id
), s AS (SELECT DISTINCT product_id, stock_qty FROM shop_products)
SELECT d.product_id, d.requested_units, s.stock_qty,
       CASE WHEN s.stock_qty IS NULL THEN NULL ELSE greatest(d.requested_units - s.stock_qty, 0) END::BIGINT AS shortfall
FROM d LEFT JOIN s ON d.product_id = s.product_id
"""


def reconcile_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each distinct order's stored total against the discounted sum of its lines."""
    o = unique_rows(orders).select("order_id", "total_amount")
    lines = unique_rows(items)
    nets = lines.groupBy("order_id").agg(
        F.sum(line_net_hundredths(F.col("quantity"), F.col("unit_price"), F.col("discount_pct"))).alias("__h")
    )
    joined = o.join(nets, "order_id", "left")
    items_net = hundredths_to_money(F.col("__h"), 18)
    difference = (F.col("total_amount") - F.col("items_net")).cast("decimal(18,2)")
    return (
        joined.select("order_id", "total_amount", items_net.alias("items_net"))
        .withColumn("difference", difference)
        .withColumn("matches", F.coalesce(F.col("difference") == 0, F.lit(False)))
    )


def reconcile_order_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose stored total does or does not equal their lines' net, to the cent."""
    return reconcile_totals(_orders(spark, base_dir), read_table(spark, base_dir, SHOP_ORDER_ITEMS))


RECONCILE_ORDER_TOTALS_SQL = """
WITH o AS (SELECT DISTINCT order_id, total_amount FROM (SELECT DISTINCT * FROM shop_orders)),
n AS (
  SELECT order_id,
         round(sum(quantity * unit_price * (100 - coalesce(discount_pct, 0))) * 0.01, 2)::DECIMAL(18,2) AS items_net
  FROM (SELECT DISTINCT * FROM shop_order_items) GROUP BY order_id
)
SELECT o.order_id, o.total_amount, n.items_net, (o.total_amount - n.items_net)::DECIMAL(18,2) AS difference,
       coalesce(o.total_amount - n.items_net = 0, false) AS matches
FROM o LEFT JOIN n ON o.order_id = n.order_id
"""
