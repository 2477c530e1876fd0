"""Loading the cleaned catalog into the shop's products table.

A listing is refused for any of these reasons:

* ``not_null``: it has no id, title, category or final price;
* ``length``: its title, category or seller is longer than the column allows;
* ``type``: its price is too large for the price column;
* ``check``: its price, rounded to cents, is not above 0;
* ``primary_key``: its id is an existing product's or on two different listings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators.integrity import apply_defaults
from mercato.plans.catalog import CATALOG_CLEAN_SQL, cleaned_catalog
from mercato.session import fresh_path
from mercato.sources.tables import MONEY, PRODUCTS_SCHEMA, SHOP_PRODUCTS, read_if_written, read_table, shop_specs

REQUIRED = ("product_id", "product_name", "category", "final_price")


def flag_listings(products: DataFrame, listings: DataFrame) -> DataFrame:
    """The distinct listings as products, with ``unit_price`` and ``reasons``, the sorted names of the rules each breaks.

    The catalog knows no brands, so the seller takes their place. ``unit_price`` is
    NULL if the price does not fit.
    """
    rows = listings.select(
        "product_id", F.col("title").alias("product_name"), "category", F.col("seller_name").alias("brand"), "final_price"
    ).distinct()
    # Rounded by the digits that the number shows, not by its binary value; larger ones do not fit anyway.
    cents = F.round(F.col("final_price").try_cast("decimal(38,22)"), 2)
    rows = rows.withColumn("unit_price", cents.try_cast(MONEY))
    uses = rows.groupBy(F.col("product_id").alias("__used")).agg(F.count("*").alias("__uses")).where("__uses > 1")
    taken = products.select(F.col("product_id").alias("__taken")).distinct()
    joined = rows.join(uses, F.col("product_id") == F.col("__used"), "left").join(taken, F.col("product_id") == F.col("__taken"), "left")
    spec = shop_specs()[SHOP_PRODUCTS]
    broken = {
        "check": F.coalesce(F.col("unit_price"), F.col("final_price")) <= 0,
        "length": F.greatest(*[F.length(c) > n for c, n in spec.max_length.items()]),
        "not_null": F.greatest(*[F.col(c).isNull() for c in REQUIRED]),
        "primary_key": F.col("__used").isNotNull() | F.col("__taken").isNotNull(),
        "type": F.col("unit_price").isNull() & (F.col("final_price") > 0),
    }
    reasons = F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in sorted(broken.items())]))
    return joined.select(*rows.columns, reasons.alias("reasons"))


def catalog_to_products(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, products_table: str | None = None
) -> DataFrame:
    """Appends the listings that break no rule to the products table and returns all with their reasons.

    The rows are appended to the Parquet table at ``products_table`` (default
    ``out_dir``/products) with the default stock. Products already there count as existing, so
    loading the same catalog again adds none. Refused listings go to a quarantine table.
    """
    out = out_dir or fresh_path(spark, "catalog_to_products")
    loaded_before = read_if_written(spark, products_table, PRODUCTS_SCHEMA)
    products = read_table(spark, base_dir, SHOP_PRODUCTS).select("product_id").union(loaded_before.select("product_id"))
    flag_listings(products, cleaned_catalog(spark, base_dir)).write.parquet(f"{out}/checked")
    checked = spark.read.parquet(f"{out}/checked")
    loaded = checked.where(F.size("reasons") == 0).drop("final_price", "reasons")
    apply_defaults(loaded, shop_specs()[SHOP_PRODUCTS]).write.mode("append").parquet(products_table or f"{out}/products")
    checked.where(F.size("reasons") > 0).write.parquet(f"{out}/quarantine")
    return checked


CATALOG_TO_PRODUCTS_SQL = f"""
WITH c AS (SELECT DISTINCT product_id, title AS product_name, category, seller_name AS brand, final_price,
                  round(TRY_CAST(final_price::VARCHAR AS DECIMAL(38,22)), 2) AS cents FROM ({CATALOG_CLEAN_SQL})),
f AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS uses,
             product_id IN (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL) AS taken FROM c)
SELECT product_id, product_name, category, brand, final_price, TRY_CAST(cents AS DECIMAL(10,2)) AS unit_price,
  list_filter([
    CASE WHEN cents <= 0 THEN 'check' END,
    CASE WHEN length(product_name) > 100 OR length(category) > 50 OR length(brand) > 50 THEN 'length' END,
    CASE WHEN product_id IS NULL OR product_name IS NULL OR category IS NULL OR final_price IS NULL THEN 'not_null' END,
    CASE WHEN product_id IS NOT NULL AND (uses > 1 OR taken) THEN 'primary_key' END,
    CASE WHEN final_price >= 99999999.995 THEN 'type' END], lambda x: x IS NOT NULL) AS reasons
FROM f
"""
