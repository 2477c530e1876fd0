"""Adding new customers from the signup feed: row by row, all or nothing, or day by day.

The jobs share one rule check over the distinct signup rows, against the
existing customers and against the rest of the batch:

* ``primary_key``: the id is taken by an existing customer or by another,
  different signup row;
* ``unique_email``: the email is NULL, or equals -- ignoring case and accents,
  spaces counting -- an existing customer's email or the email of a signup
  row with another id;
* ``not_null``: email, first_name, last_name, city, state or join_date is NULL;
* ``length``: a name, city or state is over 50 characters, or the email over 100.

The checks join the batch to per-key aggregates of both sides, so no key's rows
gather in one task and nothing is compared pairwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators.integrity import folded
from mercato.session import fresh_path, materialize
from mercato.sources.tables import CUSTOMER_SIGNUPS, CUSTOMERS_SCHEMA, SHOP_CUSTOMERS, read_if_written, read_table, unique_rows

REQUIRED = ("email", "first_name", "last_name", "city", "state", "join_date")
MAX_LENGTH = {"first_name": 50, "last_name": 50, "city": 50, "state": 50, "email": 100}
RULES = ("primary_key", "unique_email", "not_null", "length")


def flag_signups(customers: DataFrame, signups: DataFrame) -> DataFrame:
    """The distinct signup rows with ``reasons``, the sorted names of the rules each breaks."""
    rows = unique_rows(signups)
    existing_ids = customers.select(F.col("customer_id").alias("__id")).where(F.col("__id").isNotNull()).distinct()
    batch_ids = rows.groupBy(F.col("customer_id").alias("__bid")).agg(F.count(F.lit(1)).alias("__rows_with_id"))

    existing_emails = (
        customers.where(F.col("email").isNotNull()).select(folded(F.col("email")).alias("__e")).distinct()
    )
    batch_emails = (
        rows.where(F.col("email").isNotNull())
        .groupBy(folded(F.col("email")).alias("__be"))
        .agg(F.count_distinct("customer_id").alias("__ids_with_email"))
    )

    key = folded(F.col("email"))
    flagged = (
        rows.join(existing_ids, F.col("customer_id") == F.col("__id"), "left")
        .join(batch_ids, F.col("customer_id").eqNullSafe(F.col("__bid")), "left")
        .join(existing_emails, key == F.col("__e"), "left")
        .join(batch_emails, key == F.col("__be"), "left")
    )
    broken = {
        "primary_key": F.col("__id").isNotNull() | (F.col("__rows_with_id") > 1),
        "unique_email": F.col("email").isNull() | F.col("__e").isNotNull() | (F.col("__ids_with_email") > 1),
        "not_null": F.greatest(*[F.col(c).isNull() for c in REQUIRED]),
        "length": F.coalesce(F.greatest(*[F.length(c) > n for c, n in MAX_LENGTH.items()]), F.lit(False)),
    }
    reasons = F.array_compact(F.array(*[F.when(broken[r], F.lit(r)) for r in sorted(RULES)]))
    return flagged.select(*rows.columns, reasons.alias("reasons"))


def _known_customers(spark: SparkSession, base_dir: str, added: str | None) -> DataFrame:
    """The shop's customers and those that earlier signups have added to the table at ``added``."""
    existing = read_table(spark, base_dir, SHOP_CUSTOMERS).select(*CUSTOMERS_SCHEMA.fieldNames())
    return existing.unionByName(read_if_written(spark, added, CUSTOMERS_SCHEMA)) if added else existing


def customer_signup_append(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, customers_table: str | None = None
) -> DataFrame:
    """Appends the signups that break no rule to the customers table.

    Only the accepted rows are written, appended to the Parquet table at
    ``customers_table`` (default ``out_dir``/customers). Customers already in that
    table count as existing, so appending the same signups again adds none. Refused rows go to a
    quarantine table with their reasons. Returns one row per distinct signup
    row: customer_id, email, accepted.
    """
    out = out_dir or fresh_path(spark, "customer_signup_append")
    customers = _known_customers(spark, base_dir, customers_table)
    flagged_path = f"{out}/checked"
    flag_signups(customers, read_table(spark, base_dir, CUSTOMER_SIGNUPS)).write.parquet(flagged_path)
    flagged = spark.read.parquet(flagged_path)
    accepted = flagged.where(F.size("reasons") == 0).select(*CUSTOMERS_SCHEMA.fieldNames())
    accepted.write.mode("append").parquet(customers_table or f"{out}/customers")
    flagged.where(F.size("reasons") > 0).write.parquet(f"{out}/quarantine")
    return flagged.select("customer_id", "email", (F.size("reasons") == 0).alias("accepted"))


def signup_violations(customers: DataFrame, signups: DataFrame) -> DataFrame:
    """(customer_id, rule) for every rule a signup row breaks, each pair once."""
    return flag_signups(customers, signups).select("customer_id", F.explode("reasons").alias("rule")).distinct()


def signup_batch_validation(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, customers_table: str | None = None
) -> DataFrame:
    """Validates the whole signup batch; appends it only if no row breaks a rule.

    The batch's rows are appended to the Parquet table at ``customers_table``
    (default ``out_dir``/customers), whose rows count as existing customers, when there is no violation; otherwise
    nothing is written to it. Returns the violations.
    """
    out = out_dir or fresh_path(spark, "signup_batch_validation")
    customers = _known_customers(spark, base_dir, customers_table)
    signups = unique_rows(read_table(spark, base_dir, CUSTOMER_SIGNUPS)).select(*CUSTOMERS_SCHEMA.fieldNames())
    signup_violations(customers, signups).write.parquet(f"{out}/violations")
    found = spark.read.parquet(f"{out}/violations")
    # The gate is a scalar subquery: the batch's rows pass only if no violation exists.
    no_violation = found.select(F.count(F.lit(1)) == 0).scalar()
    signups.where(no_violation).write.mode("append").parquet(customers_table or f"{out}/customers")
    return found


def signup_daily_load(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, customers_table: str | None = None
) -> DataFrame:
    """Loads the signups day by day, each day checked against the customers that earlier days have added.

    A day's signups are those with its ``join_date``. Accepted ones are appended to the
    Parquet table at ``customers_table`` (default ``out_dir``/customers), which the
    next day reads, so loading the same signups again adds none. Refused ones
    go to a quarantine table and bar nobody later. Returns one row per distinct signup row.
    """
    out = out_dir or fresh_path(spark, "signup_daily_load")
    table = customers_table or f"{out}/customers"
    signups = materialize(unique_rows(read_table(spark, base_dir, CUSTOMER_SIGNUPS)))
    # Only customers that share an id or an email with a signup matter; they are looked up once for all days.
    keys = read_table(spark, base_dir, SHOP_CUSTOMERS).select("customer_id", "email")
    mails = signups.where("email IS NOT NULL").select(folded(F.col("email")).alias("__mail")).distinct()
    same_id = keys.join(signups.select("customer_id").distinct(), "customer_id", "left_semi")
    existing = materialize(same_id.union(keys.join(mails, folded(F.col("email")) == F.col("__mail"), "left_semi")))
    # One number per day.
    days = [row["join_date"] for row in signups.select("join_date").distinct().orderBy("join_date").collect()]
    for number, day in enumerate(days):
        added = read_if_written(spark, table, CUSTOMERS_SCHEMA).select("customer_id", "email")
        checked = f"{out}/checked/load={number}"
        flag_signups(existing.union(added), signups.where(F.col("join_date").eqNullSafe(F.lit(day)))).write.parquet(checked)
        accepted = spark.read.parquet(checked).where(F.size("reasons") == 0)
        accepted.select(*CUSTOMERS_SCHEMA.fieldNames()).write.mode("append").parquet(table)
    if not days:
        return signups.select("join_date", "customer_id", "email", F.lit(False).alias("accepted"))
    flagged = spark.read.parquet(f"{out}/checked").drop("load")
    flagged.where(F.size("reasons") > 0).write.parquet(f"{out}/quarantine")
    return flagged.select("join_date", "customer_id", "email", (F.size("reasons") == 0).alias("accepted"))


_FLAGS_SQL = """
WITH s AS (SELECT DISTINCT * FROM customer_signups),
f AS (
  SELECT s.*,
    (s.customer_id IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)
      OR (SELECT count(*) FROM s s2 WHERE s2.customer_id = s.customer_id) > 1) AS pk,
    (s.email IS NULL
      OR lower(strip_accents(s.email)) IN (SELECT lower(strip_accents(email)) FROM shop_customers WHERE email IS NOT NULL)
      OR (SELECT count(DISTINCT s2.customer_id) FROM s s2
          WHERE lower(strip_accents(s2.email)) = lower(strip_accents(s.email))) > 1) AS ue,
    (s.email IS NULL OR s.first_name IS NULL OR s.last_name IS NULL OR s.city IS NULL OR s.state IS NULL
      OR s.join_date IS NULL) AS nn,
    coalesce(length(s.first_name) > 50 OR length(s.last_name) > 50 OR length(s.city) > 50 OR length(s.state) > 50
      OR length(s.email) > 100, false) AS ln
  FROM s
)
"""

CUSTOMER_SIGNUP_APPEND_SQL = (
    _FLAGS_SQL
    + "SELECT customer_id, email, NOT (coalesce(pk, false) OR coalesce(ue, false) OR nn OR ln) AS accepted FROM f"
)

SIGNUP_BATCH_VALIDATION_SQL = (
    _FLAGS_SQL
    + """
SELECT DISTINCT customer_id, rule FROM (
  SELECT customer_id, 'primary_key' AS rule FROM f WHERE pk
  UNION ALL SELECT customer_id, 'unique_email' FROM f WHERE ue
  UNION ALL SELECT customer_id, 'not_null' FROM f WHERE nn
  UNION ALL SELECT customer_id, 'length' FROM f WHERE ln
)
"""
)
