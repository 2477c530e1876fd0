"""How likely each customer is to order again, learned from what customers did before."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators.distribution import attach
from mercato.session import materialize
from mercato.sources.tables import SHOP_CUSTOMERS, SHOP_ORDERS, read_table, unique_rows

# Days ahead that are predicted, and the distance between the days that customers are looked at.
HORIZON = 90
# Earlier days that a model learns from, and how many horizons back it looks from each.
LESSONS = 3
LOOK_BACK = 4
FEATURES = ("orders", "recent_orders", "year_orders", "recency", "tenure")


def order_histories(orders: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """What was known of each customer on the latest order date (``step`` 0) and every ``horizon`` days before it.

    One row per ``step`` and customer with an order by then: ``as_of``, FEATURES from orders
    up to that day only, and ``ordered``, whether an order came within the ``horizon`` days
    after it (NULL at step 0). All steps come from one aggregation, so a customer with very many
    orders is one row.
    """
    steps = LESSONS + 2
    ends = [F.date_sub("last_day", horizon * s) for s in range(steps + LOOK_BACK)]
    dated = attach(orders, orders.agg(F.max("order_date").alias("last_day")))
    customers = dated.groupBy("customer_id", "last_day").agg(
        F.min("order_date").alias("first"),
        *[F.count_if(F.col("order_date") <= end).alias(f"n{s}") for s, end in enumerate(ends)],
        *[F.max(F.when(F.col("order_date") <= end, F.col("order_date"))).alias(f"latest{s}") for s, end in enumerate(ends[:steps])],
    )

    def history(s: int) -> Column:
        count = F.col(f"n{s}")
        return F.struct(
            F.lit(s).alias("step"),
            ends[s].alias("as_of"),
            F.log1p(count).alias("orders"),
            F.log1p(count - F.col(f"n{s + 1}")).alias("recent_orders"),
            F.log1p(count - F.col(f"n{s + LOOK_BACK}")).alias("year_orders"),
            F.log1p(F.date_diff(ends[s], f"latest{s}")).alias("recency"),
            F.log1p(F.date_diff(ends[s], "first")).alias("tenure"),
            (F.col(f"n{s - 1}") > count if s else F.lit(None).cast("boolean")).alias("ordered"),
        )

    rows = customers.select("customer_id", F.inline(F.array(*[history(s) for s in range(steps)])))
    return rows.where("recency IS NOT NULL")


def learned_probability(lessons: DataFrame) -> Column:
    """The chance of an order as an expression of FEATURES, by logistic regression on ``lessons``.

    If all customers of ``lessons`` did the same, or there are none, it is one value for all,
    drawn towards one half as if one more customer had ordered and one had not.
    """
    count, ordered = lessons.agg(F.count("*"), F.count_if("ordered")).first()
    if ordered in (0, count):
        return F.lit((ordered + 1) / (count + 2))
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(lessons)
    # The penalty weighs as much as a fixed number of customers, so it matters for small shops only.
    fit = LogisticRegression(labelCol="label", regParam=min(1.0, 10 / count)).fit(rows.select("features", F.col("ordered").cast("double").alias("label")))
    odds = F.lit(float(fit.intercept))
    for name, weight in zip(FEATURES, fit.coefficients):
        odds = odds + F.col(name) * float(weight)
    return 1 / (1 + F.exp(-odds))


def predict_repeat_orders(orders: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """The chance of each customer's ordering within ``horizon`` days, as of the latest order date and ``horizon`` days before it.

    ``orders`` has ``customer_id`` and ``order_date``. Each of the two days has a model of its own, which learns
    only from what had happened by that day. At the earlier day, ``ordered`` tells what came true.
    """
    histories = materialize(order_histories(orders, horizon))
    days = []
    for step in (1, 0):
        probability = learned_probability(histories.where(F.col("step").between(step + 1, step + LESSONS)))
        days.append(histories.where(F.col("step") == step).select("as_of", "customer_id", probability.alias("probability"), "ordered"))
    return days[0].union(days[1])


def repeat_order_prediction(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each known customer is to order again within 90 days; orders of any status count."""
    known = read_table(spark, base_dir, SHOP_CUSTOMERS).select("customer_id").distinct()
    orders = unique_rows(read_table(spark, base_dir, SHOP_ORDERS)).join(known, "customer_id", "left_semi")
    return predict_repeat_orders(orders.select("customer_id", "order_date"))
