"""Sales reports for restocking, bundles and retention.

Each job reads the shop tables of a folder, counts exactly repeated rows once, and
has a SQL statement of its result beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.functions.money import hundredths_to_money, line_net_hundredths
from mercato.operators.distribution import attach
from mercato.plans.catalog import CATALOG_CLEAN_SQL, FILL_VALUES, cleaned_catalog
from mercato.session import fresh_path, materialize
from mercato.sources.tables import ORDER_ITEMS_SCHEMA, SHOP_CUSTOMERS, SHOP_ORDER_ITEMS, SHOP_ORDERS, SHOP_PRODUCTS, read_table, unique_rows

DELIVERED = "Delivered"


def customer_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many of each month's new buyers order again in each later month, and what they spend.

    Orders of known customers count, whatever their status. They are summed per
    customer and month first, so a customer with very many orders is a few rows.
    """
    known = read_table(spark, base_dir, SHOP_CUSTOMERS).select("customer_id").distinct()
    orders = unique_rows(read_table(spark, base_dir, SHOP_ORDERS)).withColumn("month", F.trunc("order_date", "month"))
    monthly = orders.groupBy("customer_id", "month").agg(F.sum("total_amount").alias("spent")).join(known, "customer_id", "left_semi")
    cohorts = monthly.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    active = monthly.join(cohorts, "customer_id").groupBy("cohort_month", "month").agg(
        F.count("*").alias("active_customers"), F.sum("spent").alias("revenue")
    )
    months = F.sequence("cohort_month", "last_month", F.expr("INTERVAL 1 MONTH"))
    grid = attach(sizes, monthly.agg(F.max("month").alias("last_month"))).select("*", F.explode(months).alias("month"))
    return grid.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "cohort_size",
        F.coalesce("active_customers", F.lit(0)).cast("bigint").alias("active_customers"),
        (F.coalesce("active_customers", F.lit(0)) / F.col("cohort_size")).alias("retention"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(22,2)").alias("revenue"),
    )


CUSTOMER_RETENTION_SQL = """
WITH o AS (SELECT customer_id, date_trunc('month', order_date)::DATE AS m, total_amount
           FROM (SELECT DISTINCT * FROM shop_orders) WHERE customer_id IN (SELECT customer_id FROM shop_customers)),
c AS (SELECT customer_id, min(m) AS cohort_month FROM o GROUP BY customer_id),
s AS (SELECT cohort_month, count(*) AS n FROM c GROUP BY cohort_month),
a AS (SELECT cohort_month, m, count(DISTINCT customer_id) AS k, sum(total_amount) AS r FROM o JOIN c USING (customer_id) GROUP BY ALL),
g AS (SELECT cohort_month, n, unnest(generate_series(cohort_month, (SELECT max(m) FROM o), INTERVAL 1 MONTH))::DATE AS m FROM s)
SELECT g.cohort_month, datediff('month', g.cohort_month, g.m)::INT AS months_since, n::BIGINT AS cohort_size,
       coalesce(k, 0)::BIGINT AS active_customers, coalesce(k, 0)::DOUBLE / n AS retention,
       coalesce(r, 0)::DECIMAL(22,2) AS revenue
FROM g LEFT JOIN a ON a.cohort_month = g.cohort_month AND a.m = g.m
"""


def stock_cover(spark: SparkSession, base_dir: str, days: int = 90) -> DataFrame:
    """How many days each product's stock lasts at its delivered sales of the last ``days`` days.

    The last of these days is the latest order date. Sales are summed per product
    before they meet the products.
    """
    orders = read_table(spark, base_dir, SHOP_ORDERS)
    recent = attach(orders.where(F.col("status") == DELIVERED), orders.agg(F.max("order_date").alias("latest")))
    recent = recent.where(F.col("order_date") > F.date_sub("latest", days)).select("order_id").distinct()
    lines = unique_rows(read_table(spark, base_dir, SHOP_ORDER_ITEMS).where("quantity > 0"))
    sold = lines.join(recent, "order_id", "left_semi").groupBy("product_id").agg(F.sum("quantity").alias("sold"))
    units = F.coalesce("sold", F.lit(0)).cast("bigint")
    return (
        unique_rows(read_table(spark, base_dir, SHOP_PRODUCTS))
        .join(sold, "product_id", "left")
        .select(
            "product_id",
            "stock_qty",
            units.alias("units_sold"),
            F.try_divide(F.when(F.col("stock_qty") > 0, F.col("stock_qty")).when(F.col("stock_qty") <= 0, 0).cast("double") * days, units).alias("days_of_cover"),
        )
    )


STOCK_COVER_SQL = """
WITH o AS (SELECT DISTINCT order_id FROM shop_orders
           WHERE status = 'Delivered' AND order_date > (SELECT max(order_date) FROM shop_orders) - 90),
s AS (SELECT product_id, sum(quantity) AS n FROM (SELECT DISTINCT * FROM shop_order_items)
      WHERE quantity > 0 AND order_id IN (SELECT order_id FROM o) GROUP BY product_id)
SELECT p.product_id, stock_qty, coalesce(n, 0)::BIGINT AS units_sold,
       CASE WHEN n > 0 AND stock_qty IS NOT NULL THEN greatest(stock_qty, 0) * 90.0::DOUBLE / n END AS days_of_cover
FROM (SELECT DISTINCT * FROM shop_products) p LEFT JOIN s ON s.product_id = p.product_id
"""


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every pair of products that share a delivered order, and how much more often than chance they do.

    ``lift`` is 1 if the two products meet as often as they would by chance.
    """
    delivered = read_table(spark, base_dir, SHOP_ORDERS).where(F.col("status") == DELIVERED).select("order_id")
    lines = read_table(spark, base_dir, SHOP_ORDER_ITEMS).where("quantity > 0").select("order_id", "product_id").distinct()
    baskets = lines.join(delivered.distinct(), "order_id", "left_semi")
    holding = baskets.groupBy("product_id").agg(F.count("*").alias("n"))
    # Only the products of one order are paired, and pairs are counted before they are shuffled.
    pairs = (
        baskets.withColumnRenamed("product_id", "product_a")
        .join(baskets.withColumnRenamed("product_id", "product_b"), "order_id")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("baskets_together"))
    )
    for side in ("a", "b"):
        pairs = pairs.join(holding.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"n_{side}")), f"product_{side}")
    together = F.col("baskets_together").cast("double")
    return attach(pairs, baskets.agg(F.count_distinct("order_id").alias("baskets"))).select(
        "product_a",
        "product_b",
        "baskets_together",
        (together / F.col("n_a")).alias("share_of_a"),
        (together / F.col("n_b")).alias("share_of_b"),
        (together * F.col("baskets") / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"),
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM shop_order_items
           WHERE quantity > 0 AND order_id IN (SELECT order_id FROM shop_orders WHERE status = 'Delivered')),
h AS (SELECT product_id, count(*) AS n FROM b GROUP BY product_id),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*)::BIGINT AS k
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL)
SELECT product_a, product_b, k AS baskets_together, k::DOUBLE / ha.n AS share_of_a, k::DOUBLE / hb.n AS share_of_b,
       k::DOUBLE * (SELECT count(DISTINCT order_id) FROM b) / (ha.n::DOUBLE * hb.n) AS lift
FROM p JOIN h ha ON ha.product_id = product_a JOIN h hb ON hb.product_id = product_b
"""


def feedback_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every word of the catalog's customer feedback: the listings that use it, and the mean rating with and without it.

    Words are runs of letters and combining marks in lower case.
    """
    rated = cleaned_catalog(spark, base_dir, "rating", "what_customers_said").where(
        F.col("rating").isNotNull() & (F.col("what_customers_said") != FILL_VALUES["what_customers_said"])
    )
    words = F.array_distinct(F.regexp_extract_all(F.lower("what_customers_said"), F.lit(r"[\p{L}\p{M}]+"), F.lit(0)))
    listings = rated.select("rating", words.alias("words"))
    terms = listings.select("rating", F.explode("words").alias("word")).groupBy("word").agg(
        F.count("*").alias("listing_count"), F.sum("rating").alias("total")
    )
    every = listings.agg(F.count("*").alias("all_count"), F.sum("rating").alias("all_total"))
    return attach(terms, every).select(
        "word",
        "listing_count",
        (F.col("total") / F.col("listing_count")).alias("avg_rating"),
        F.try_divide(F.col("all_total") - F.col("total"), F.col("all_count") - F.col("listing_count")).alias("avg_rating_without"),
    )


FEEDBACK_TERMS_SQL = f"""
WITH c AS (SELECT rating, what_customers_said AS t FROM ({CATALOG_CLEAN_SQL})
           WHERE rating IS NOT NULL AND what_customers_said <> 'No feedback'),
w AS (SELECT rating, unnest(list_distinct(regexp_extract_all(lower(t), '[\\p{{L}}\\p{{M}}]+'))) AS word FROM c),
a AS (SELECT count(*) AS n, sum(rating) AS s FROM c)
SELECT word, count(*)::BIGINT AS listing_count, sum(rating) / count(*) AS avg_rating,
       CASE WHEN any_value(a.n) > count(*) THEN (any_value(a.s) - sum(rating)) / (any_value(a.n) - count(*)) END AS avg_rating_without
FROM w, a GROUP BY word
"""


MART_LEVELS = ("month", "state", "category")


def joined_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order line with its order's status and month, its product's category and its customer's state.

    ``known`` tells whether the line names an order, a product and a customer that
    exist. A customer resent with another state counts under the first of them by name.
    """
    customers = read_table(spark, base_dir, SHOP_CUSTOMERS).groupBy("customer_id").agg(F.min("state").alias("state"))
    orders = unique_rows(read_table(spark, base_dir, SHOP_ORDERS)).select(
        "order_id", "customer_id", "status", F.trunc("order_date", "month").alias("month")
    )
    orders = orders.join(customers.withColumn("has_customer", F.lit(True)), "customer_id", "left")
    products = unique_rows(read_table(spark, base_dir, SHOP_PRODUCTS)).select("product_id", "category", F.lit(True).alias("has_product"))
    lines = unique_rows(read_table(spark, base_dir, SHOP_ORDER_ITEMS))
    known = F.coalesce(F.col("has_customer") & F.col("has_product"), F.lit(False))
    return (
        lines.join(orders, "order_id", "left")
        .join(products, "product_id", "left")
        .select(*lines.columns, "customer_id", "status", *MART_LEVELS, known.alias("known"))
    )


def sales_totals(sales: DataFrame) -> DataFrame:
    """Orders, units and net revenue of ``sales`` by month, state and category, with all subtotals.

    An order has one month and one state but may have several categories. One of its
    rows is marked to count it where categories are added up, so all counts are sums
    and the subtotals come from the few totals of the finest level.
    """
    net = line_net_hundredths(F.col("quantity"), F.col("unit_price"), F.col("discount_pct"))
    per_order = sales.groupBy("order_id", *MART_LEVELS).agg(F.sum("quantity").alias("units"), F.sum(net).alias("net"))
    place = F.row_number().over(Window.partitionBy("order_id").orderBy("category"))
    finest = per_order.withColumn("first", (place == 1).cast("int")).groupBy(*MART_LEVELS).agg(
        F.count("*").alias("in_category"), F.sum("first").alias("in_all"), F.sum("units").alias("units"), F.sum("net").alias("net")
    )
    names = [F.when(F.grouping(c) == 0, F.lit(c)) for c in MART_LEVELS]
    totals = finest.cube(*MART_LEVELS).agg(
        F.concat_ws(",", *names).alias("level"),
        F.when(F.grouping("category") == 0, F.sum("in_category")).otherwise(F.sum("in_all")).alias("orders"),
        F.sum("units").alias("units"),
        hundredths_to_money(F.sum("net")).alias("net_revenue"),
    )
    level = F.when(F.col("level") == "", "total").otherwise(F.col("level")).alias("level")
    # Without sales there is no total either.
    return totals.where("orders IS NOT NULL").select(level, *MART_LEVELS, "orders", "units", "net_revenue")


def sales_mart(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes delivered sales as a joined table and returns their totals at every level.

    The sales go to ``out_dir``/sales, one row per order line. Lines that name no existing
    order, product or customer go to ``out_dir``/quarantine.
    """
    out = out_dir or fresh_path(spark, "sales_mart")
    lines = materialize(joined_lines(spark, base_dir))
    lines.where("NOT known").select(*ORDER_ITEMS_SCHEMA.fieldNames()).write.parquet(f"{out}/quarantine")
    lines.where(F.col("known") & (F.col("status") == DELIVERED)).drop("known", "status").write.parquet(f"{out}/sales")
    return sales_totals(spark.read.parquet(f"{out}/sales"))


SALES_MART_SQL = """
WITH s AS (
  SELECT i.order_id, i.quantity, i.quantity * i.unit_price * (100 - coalesce(i.discount_pct, 0)) AS net,
         date_trunc('month', o.order_date)::DATE AS month, c.state, p.category
  FROM (SELECT DISTINCT * FROM shop_order_items) i
  JOIN (SELECT DISTINCT * FROM shop_orders WHERE status = 'Delivered') o ON o.order_id = i.order_id
  JOIN (SELECT DISTINCT * FROM shop_products) p ON p.product_id = i.product_id
  JOIN (SELECT customer_id, min(state) AS state FROM shop_customers GROUP BY 1) c ON c.customer_id = o.customer_id)
SELECT coalesce(nullif(concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(state) = 0 THEN 'state' END,
                CASE WHEN grouping(category) = 0 THEN 'category' END), ''), 'total') AS level,
       month, state, category, count(DISTINCT order_id)::BIGINT AS orders, sum(quantity)::BIGINT AS units,
       round(sum(net) * 0.01, 2)::DECIMAL(22,2) AS net_revenue
FROM s GROUP BY CUBE (month, state, category) HAVING count(*) > 0
"""
