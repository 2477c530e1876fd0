"""Products to recommend to each customer, from what is bought together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.operators.ordering import global_row_number
from mercato.operators.prefix import sums_before
from mercato.session import materialize
from mercato.sources.tables import SHOP_CUSTOMERS, SHOP_ORDER_ITEMS, SHOP_ORDERS, SHOP_PRODUCTS, read_table

MOST = 10
# Similar products kept together for each product. That is enough for customers with few products; see ``recommend``.
SHORT_LIST = 64
# Short lists that one task takes apart, about.
LISTS_PER_PARTITION = 100_000
# A product is popular if it makes up more than one in so many of all owned products; so there are fewer than that.
MOST_POPULAR = 1000
# Places in the first part of a product's list of similar products; each further part doubles what is before it.
FIRST_PART = 16


def _part(place: Column) -> Column:
    """Which part of a list its ``place`` (from 1) lies in."""
    units = F.floor((place - 1) / FIRST_PART)
    return F.when(units == 0, 0).otherwise(F.length(F.bin(units)))


def similar_products(baskets: DataFrame, offered: DataFrame) -> DataFrame:
    """(``product_id``, ``other``, ``similarity``): what shares a basket with each product.

    ``baskets`` holds each ``order_id`` and ``product_id`` once; ``other`` is always one of ``offered``.
    The similarity of two products is the share of baskets with either that hold both.
    Only the products of one basket are paired. Lines carry what is known of their product
    into the pairs, which are many more and would have to be moved again to look it up.
    """
    known = baskets.groupBy("product_id").agg(F.count("*").alias("n")).join(
        offered.select("product_id").distinct().withColumn("offered", F.lit(True)), "product_id", "left"
    )
    lines = baskets.join(known, "product_id")
    a, b = (lines.select("order_id", *[F.col(c).alias(f"{c}_{side}") for c in ("product_id", "n", "offered")]) for side in "ab")
    pairs = (
        a.join(b, "order_id")
        .where("product_id_a < product_id_b AND (offered_a OR offered_b)")
        .groupBy("product_id_a", "product_id_b")
        .agg(F.count("*").alias("together"), *[F.max(f"{c}_{side}").alias(f"{c}_{side}") for c in ("n", "offered") for side in "ab"])
    )
    similarity = (F.col("together") / (F.col("n_a") + F.col("n_b") - F.col("together"))).alias("similarity")
    # Read several times by ``recommend``. Each pair is written once, for both of its products.
    pairs = materialize(pairs.select("product_id_a", "product_id_b", similarity, "offered_a", "offered_b"))
    sides = [
        F.struct(F.col(f"product_id_{x}").alias("product_id"), F.col(f"product_id_{y}").alias("other"), "similarity", F.col(f"offered_{y}").alias("offered"))
        for x, y in ("ab", "ba")
    ]
    return pairs.select(F.inline(F.array(*sides))).where("offered").drop("offered")


def _short_lists(similar: DataFrame) -> DataFrame:
    """The first ``SHORT_LIST`` places of each product's list as one row: ``other`` and ``similarity`` are arrays."""
    place = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("similarity"), "other"))
    first = similar.withColumn("place", place).where(F.col("place") <= SHORT_LIST)
    lists = first.groupBy("product_id").agg(F.array_sort(F.collect_list(F.struct("place", "other", "similarity"))).alias("list"))
    return lists.select("product_id", "list.other", "list.similarity")


def _from_short_lists(owned: DataFrame, similar: DataFrame, most: int) -> DataFrame:
    """Recommendations for customers who need at most ``SHORT_LIST`` places (``needed``) of any list.

    The start of a list travels to a customer as one row, and all that follows happens where it arrives.
    """
    rows = owned.count()
    # Their lists go to every task, so that the many owners of one product don't meet in one.
    popular = F.broadcast(materialize(owned.groupBy("product_id").count().where(F.col("count") * MOST_POPULAR > rows).select("product_id")))
    listed = (
        owned.join(popular, "product_id", "left_semi")
        .join(F.broadcast(_short_lists(similar.join(popular, "product_id", "left_semi"))), "product_id", "left")
        .unionByName(owned.join(popular, "product_id", "left_anti").join(_short_lists(similar), "product_id", "left"))
    )
    # Every list starts with the product itself, which tells what a customer owns.
    starts = listed.select(
        "customer_id",
        F.col("product_id").alias("because_of"),
        *[
            F.concat(F.array(itself), F.coalesce(F.slice(column, F.lit(1), F.col("needed")), F.array().cast(kind))).alias(column)
            for column, itself, kind in (("other", F.col("product_id"), "array<bigint>"), ("similarity", F.lit(1.0), "array<double>"))
        ],
    )
    # Lists grow when they are taken apart, so the number of partitions follows their number and not their size.
    parts = max(int(owned.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows // LISTS_PER_PARTITION))
    candidates = starts.repartition(parts, "customer_id").select("customer_id", "because_of", F.inline(F.arrays_zip("other", "similarity")))
    best = (
        candidates.groupBy("customer_id", F.col("other").alias("candidate"))
        .agg(F.min(F.struct(-F.col("similarity"), "because_of")).alias("best"), F.bool_or(F.col("other") == F.col("because_of")).alias("is_owned"))
        .where("NOT is_owned")
    )
    return _ranked(best, most)


def _from_long_lists(owned: DataFrame, similar: DataFrame, most: int) -> DataFrame:
    """Recommendations for customers who may need many places (``needed``) of a list.

    Lists are cut into parts, and customers meet only the parts that they need. Places are
    counted over ranges, since a product in very many baskets has nearly all others in its list.
    """
    lists = similar.join(owned.select("product_id").distinct(), "product_id", "left_semi")
    numbered = global_row_number(lists, [F.desc("similarity"), F.col("other"), F.col("product_id")])
    placed = sums_before(numbered, ["product_id"], "position", {"before": F.lit(1)}).withColumn("place", F.col("before") + 1)
    wanted = owned.withColumn("part", F.explode(F.sequence(F.lit(0), _part(F.col("needed")))))
    candidates = (
        wanted.join(placed.withColumn("part", _part(F.col("place"))), ["product_id", "part"])
        .where("place <= needed")
        .select("customer_id", F.col("other").alias("candidate"), "similarity", F.col("product_id").alias("because_of"))
        .join(owned.select("customer_id", F.col("product_id").alias("candidate")), ["customer_id", "candidate"], "left_anti")
    )
    # Every task first keeps its own best rows of a customer, so no customer's candidates meet in one task.
    return _ranked(candidates.groupBy("customer_id", "candidate").agg(F.min(F.struct(-F.col("similarity"), "because_of")).alias("best")), most)


def _ranked(best: DataFrame, most: int) -> DataFrame:
    """The ``most`` best candidates of each customer, numbered."""
    scored = best.select("customer_id", F.col("candidate").alias("product_id"), "best.because_of", (-F.col("best.col1")).alias("score"))
    order = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select(
        "customer_id", "rank", "product_id", "because_of", "score"
    )


def recommend(owned: DataFrame, similar: DataFrame, most: int = MOST) -> DataFrame:
    """Up to ``most`` products for each customer of ``owned`` that they do not own, by similarity to any that they own.

    ``owned`` holds each ``customer_id`` and ``product_id`` once. Of the list of one owned
    product, most similar first and ties by id, a customer with k products can only need the
    first ``most`` + k - 1 places: k - 1 of them may be owned, and the others come before any
    later one. For most customers that is a short list.
    """
    counts = owned.groupBy("customer_id").agg((F.count("*") + most - 1).cast("int").alias("needed"))
    owned = materialize(owned.join(counts, "customer_id"))
    return _from_short_lists(owned.where(F.col("needed") <= SHORT_LIST), similar, most).union(
        _from_long_lists(owned.where(F.col("needed") > SHORT_LIST), similar, most)
    )


def customer_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to ten products for each customer that they have not bought but that go with products they have.

    Delivered orders and lines with a quantity above 0 count. Customers without such an
    order, or whose products were never bought with others, get none.
    """
    orders = read_table(spark, base_dir, SHOP_ORDERS).where("status = 'Delivered'").select("order_id", "customer_id")
    lines = read_table(spark, base_dir, SHOP_ORDER_ITEMS).where("quantity > 0").select("order_id", "product_id")
    # Copies are removed after the joins, where equal rows have already come together.
    baskets = materialize(lines.join(orders, "order_id", "left_semi").distinct())
    customers = read_table(spark, base_dir, SHOP_CUSTOMERS).select("customer_id")
    owned = baskets.join(orders.distinct(), "order_id").join(customers, "customer_id", "left_semi").select("customer_id", "product_id").distinct()
    return recommend(owned, similar_products(baskets, read_table(spark, base_dir, SHOP_PRODUCTS)))


CUSTOMER_RECOMMENDATIONS_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id FROM shop_orders WHERE status = 'Delivered'),
b AS (SELECT DISTINCT order_id, product_id FROM shop_order_items WHERE quantity > 0 AND order_id IN (SELECT order_id FROM o)),
h AS (SELECT product_id, count(*) AS n FROM b GROUP BY product_id),
t AS (SELECT x.product_id AS p, y.product_id AS q, count(*) AS k FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY ALL),
s AS (SELECT p, q, k::DOUBLE / (hp.n + hq.n - k) AS sim FROM t JOIN h hp ON hp.product_id = p JOIN h hq ON hq.product_id = q
      WHERE q IN (SELECT product_id FROM shop_products)),
own AS (SELECT DISTINCT customer_id, product_id FROM o JOIN b USING (order_id) WHERE customer_id IN (SELECT customer_id FROM shop_customers)),
c AS (SELECT customer_id, q, p, sim, row_number() OVER (PARTITION BY customer_id, q ORDER BY sim DESC, p) AS i
      FROM own JOIN s ON p = own.product_id WHERE (customer_id, q) NOT IN (SELECT (customer_id, product_id) FROM own)),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY sim DESC, q)::INT AS rank FROM c WHERE i = 1)
SELECT customer_id, rank, q AS product_id, p AS because_of, sim AS score FROM r WHERE rank <= 10
"""
