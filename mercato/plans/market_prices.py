"""The shop's prices beside those that marketplace listings ask for the same products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators.ordering import global_row_number
from mercato.operators.prefix import sums_before
from mercato.plans.catalog import CATALOG_CLEAN_SQL, cleaned_catalog
from mercato.session import materialize
from mercato.sources.tables import SHOP_PRODUCTS, read_table, unique_rows


def word_set(text: Column) -> Column:
    """The different words of ``text`` in order: runs of letters and combining marks, in lower case."""
    return F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}]+"), F.lit(0))))


def covering_titles(wanted: DataFrame, titles: DataFrame) -> DataFrame:
    """(``words``, ``title_words``): each word set of ``wanted`` with every one of ``titles`` that holds all its words.

    Both have one row per set. A title that holds all words holds the rarest of them, so
    the two meet on that word alone and the rest is checked there. A word that no title has
    rules its set out.
    """
    by_word = titles.select("title_words", F.explode("title_words").alias("word"))
    frequency = by_word.groupBy("word").agg(F.count("*").alias("uses"))
    needed = wanted.select("words", F.explode("words").alias("word")).join(frequency, "word", "left")
    rarest = needed.groupBy("words").agg(F.min(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "word")).alias("rarest"))
    return (
        rarest.where("rarest.uses > 0")
        .select("words", F.col("rarest.word").alias("word"))
        .join(by_word, "word")
        .where(F.size(F.array_except("words", "title_words")) == 0)
        .select("words", "title_words")
    )


def compare_prices(products: DataFrame, listings: DataFrame) -> DataFrame:
    """What ``listings`` (``title``, ``final_price``) ask for each of ``products`` that any of them offers.

    A listing offers a product if its title has every word of the brand and product name;
    numbers do not count. Equal word sets are matched once, and cheaper listings are counted
    by running sums over all prices in order, so products and listings with the same words
    are never paired one by one.
    """
    named = materialize(products.select("product_id", "unit_price", word_set(F.concat_ws(" ", "brand", "product_name")).alias("words")))
    priced = listings.where("final_price IS NOT NULL").groupBy(word_set(F.col("title")).alias("title_words"), "final_price")
    priced = materialize(priced.agg(F.count("*").alias("n")))
    covers = covering_titles(named.select("words").distinct(), priced.select("title_words").distinct())
    asked = covers.join(priced, "title_words").groupBy("words", "final_price").agg(F.sum("n").alias("n"))
    asked = materialize(asked)
    totals = asked.groupBy("words").agg(
        F.sum("n").alias("listing_count"), F.min("final_price").alias("lowest_price"), F.sum(F.col("final_price") * F.col("n")).alias("total")
    )
    # At equal prices the product comes first: such a listing is not cheaper.
    own = named.select("words", F.col("unit_price").cast("double").alias("price"), F.lit(0).cast("bigint").alias("n"), "product_id", "unit_price")
    own = own.join(totals, "words", "left_semi")
    offers = asked.select("words", F.col("final_price").alias("price"), "n")
    line = global_row_number(own.unionByName(offers, allowMissingColumns=True), [F.col("price"), F.col("n")])
    cheaper = sums_before(line, ["words"], "position", {"cheaper_count": F.col("n")}).where("n = 0")
    return cheaper.join(totals, "words").select(
        "product_id",
        "unit_price",
        "listing_count",
        "lowest_price",
        (F.col("total") / F.col("listing_count")).alias("avg_price"),
        "cheaper_count",
    )


def market_price_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each shop product that catalog listings offer, with their number, lowest and mean price, and how many are cheaper."""
    products = unique_rows(read_table(spark, base_dir, SHOP_PRODUCTS))
    return compare_prices(products, cleaned_catalog(spark, base_dir, "title", "final_price"))


MARKET_PRICE_CHECK_SQL = f"""
WITH l AS (SELECT list_distinct(regexp_extract_all(lower(title), '[\\p{{L}}\\p{{M}}]+')) AS t, final_price AS f
           FROM ({CATALOG_CLEAN_SQL}) WHERE final_price IS NOT NULL),
p AS (SELECT product_id, unit_price, list_distinct(regexp_extract_all(lower(concat_ws(' ', brand, product_name)), '[\\p{{L}}\\p{{M}}]+')) AS w
      FROM (SELECT DISTINCT * FROM shop_products))
SELECT product_id, unit_price, count(*)::BIGINT AS listing_count, min(f) AS lowest_price, avg(f) AS avg_price,
       count(*) FILTER (WHERE f < unit_price::DOUBLE)::BIGINT AS cheaper_count
FROM p JOIN l ON len(w) > 0 AND list_has_all(t, w) GROUP BY product_id, unit_price
"""
