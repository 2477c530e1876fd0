"""Customers seen as persons and as segments, for retention campaigns."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators.components import connected_components
from mercato.operators.distribution import attach
from mercato.operators.integrity import folded
from mercato.session import materialize
from mercato.sources.tables import CUSTOMER_SIGNUPS, SHOP_CUSTOMERS, SHOP_ORDERS, read_table, unique_rows

SEGMENTS = 5
# Clustering depends on where it starts; the best of so many starts is kept.
STARTS = 3
FEATURES = ("recency", "frequency", "spending")


def same_person(accounts: DataFrame) -> DataFrame:
    """(``customer_id``, ``person_id``, ``account_count``) for every distinct id of ``accounts``.

    ``accounts`` has ``customer_id`` and ``email``. Ids that share an email, ignoring
    case, accents and outer spaces, belong to one person, however long the chain.
    ``person_id`` is the smallest id of the person. NULL and blank emails link nobody;
    rows without an id are left out.
    """
    known = accounts.where("customer_id IS NOT NULL")
    mail = F.trim("email")
    mails = materialize(known.where(mail != "").select("customer_id", folded(mail).alias("mail")).distinct())
    # One link per id and email, to the smallest id with that email, so that a common email forms no pairs.
    first = mails.groupBy("mail").agg(F.min("customer_id").alias("a"))
    links = mails.join(first, "mail").select("a", F.col("customer_id").alias("b"))
    found = connected_components(links).withColumnRenamed("node", "customer_id")
    persons = known.select("customer_id").distinct().join(found, "customer_id", "left")
    persons = materialize(persons.select("customer_id", F.coalesce("component", "customer_id").alias("person_id")))
    sizes = persons.groupBy("person_id").agg(F.count("*").alias("account_count"))
    return persons.join(sizes, "person_id").select("customer_id", "person_id", "account_count")


def customer_identities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which customer accounts and signups belong to one person, through shared ids and retyped emails."""
    accounts = [read_table(spark, base_dir, name).select("customer_id", "email") for name in (SHOP_CUSTOMERS, CUSTOMER_SIGNUPS)]
    return same_person(accounts[0].union(accounts[1]))


CUSTOMER_IDENTITIES_SQL = """
WITH RECURSIVE r AS (
  SELECT customer_id AS id, nullif(trim(lower(strip_accents(email))), '') AS mail FROM shop_customers
  UNION SELECT customer_id, nullif(trim(lower(strip_accents(email))), '') FROM customer_signups),
l AS (SELECT DISTINCT x.id AS a, y.id AS b FROM r x JOIN r y ON x.mail = y.mail),
reach AS (SELECT DISTINCT id, id AS other FROM r WHERE id IS NOT NULL
          UNION SELECT reach.id, l.b FROM reach JOIN l ON reach.other = l.a)
SELECT id AS customer_id, min(other) AS person_id, count(*)::BIGINT AS account_count FROM reach GROUP BY id
"""


def customer_activity(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per customer with orders: days since the latest order of all, number of orders and total spent."""
    known = customers.select("customer_id").distinct()
    per_customer = (
        unique_rows(orders)
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("latest"),
            F.count_distinct("order_id").alias("order_count"),
            F.sum("total_amount").cast("decimal(22,2)").alias("total_spent"),
        )
        .join(known, "customer_id", "left_semi")
    )
    per_customer = materialize(per_customer)
    return attach(per_customer, per_customer.agg(F.max("latest").alias("last_day"))).select(
        "customer_id", F.date_diff("last_day", "latest").alias("recency_days"), "order_count", "total_spent"
    )


def _scaled_features(activity: DataFrame) -> DataFrame:
    """``activity`` with FEATURES, each of mean 0 and deviation 1; a constant one is 0."""
    spent = F.greatest(F.col("total_spent").cast("double"), F.lit(0.0))
    raw = {"recency": F.col("recency_days").cast("double"), "frequency": F.log("order_count"), "spending": F.log1p(spent)}
    wide = activity.withColumns(raw)
    scales = wide.agg(*[f(name).alias(f"{part}_{name}") for name in FEATURES for part, f in (("mean", F.avg), ("dev", F.stddev_pop))])
    # The deviation of equal values can differ from 0 in its last digits.
    scaled = {
        name: F.when(F.col(f"dev_{name}") > 1e-9, (F.col(name) - F.col(f"mean_{name}")) / F.col(f"dev_{name}")).otherwise(0.0)
        for name in FEATURES
    }
    return attach(wide, scales).select(*activity.columns, *[F.coalesce(c, F.lit(0.0)).alias(name) for name, c in scaled.items()])


def segment_customers(activity: DataFrame, segments: int = SEGMENTS) -> DataFrame:
    """``activity`` with ``segment``, from 1: customers of similar recency, order count and spending.

    Clustered by k-means over all customers; segment 1 has ordered most recently.
    Fewer different customers than segments leave some segments empty.
    """
    features = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(_scaled_features(activity))
    features = materialize(features.select(*activity.columns, "features"))
    if features.isEmpty():
        return activity.withColumn("segment", F.lit(None).cast("int"))
    fits = [KMeans(k=segments, seed=start, maxIter=100, tol=1e-4).fit(features) for start in range(STARTS)]
    # A start that finds fewer segments than another is never the better one.
    best = max(fits, key=lambda fit: (len(fit.clusterCenters()), -fit.summary.trainingCost))
    by_recency = sorted(range(len(best.clusterCenters())), key=lambda k: tuple(best.clusterCenters()[k]))
    number = F.array(*[F.lit(by_recency.index(k) + 1) for k in range(len(by_recency))])
    return best.transform(features).select(*activity.columns, F.get(number, F.col("prediction")).alias("segment"))


def customer_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five segments of ordering customers, for retention campaigns."""
    return segment_customers(customer_activity(read_table(spark, base_dir, SHOP_CUSTOMERS), read_table(spark, base_dir, SHOP_ORDERS)))
