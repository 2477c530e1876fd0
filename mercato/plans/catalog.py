"""Product-catalog analysis: profile, clean, enrich and summarise scraped listings.

The cleaning order matters and is fixed: missing-value tokens become NULL,
the price text is parsed, six text and discount columns are filled, identical
rows are dropped, and only then are the derived columns added -- so rows made
equal by parsing or filling merge.

Every report over the cleaned catalog is a job of ``(spark, base_dir)`` that
cleans the raw ``catalog_listings`` table and computes from it; the SQL texts
beside them state the same results for DuckDB over a view of that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions.digest import row_digest
from mercato.functions.text import MISSING_TOKENS, extract_star_count, is_missing_token, null_if_missing, parse_price, star_counts
from mercato.operators import distribution, frequency, profile
from mercato.operators.distribution import attach
from mercato.operators.ordering import top_k
from mercato.operators.quantiles import quantile_columns
from mercato.session import fresh_path, materialize
from mercato.sources.tables import CATALOG_LISTINGS, CATALOG_SCHEMA, PRODUCTS_SCHEMA, read_table

# Values that fill missing cells of the cleaned catalog, by column.
FILL_VALUES = {
    "discount": 0.0,
    "seller_name": "Unknown",
    "seller_information": "Unknown",
    "what_customers_said": "No feedback",
    "videos": "No video",
    "variations": "No variations",
}

RAW_COLUMNS = [f.name for f in CATALOG_SCHEMA.fields]
DERIVED_COLUMNS = ["price_difference", "popularity", "5_star_count"]
NUMERIC_COLUMNS = [
    "product_id",
    "initial_price",
    "final_price",
    "discount",
    "rating",
    "ratings_count",
    "price_difference",
    "popularity",
    "5_star_count",
]


def nullify_missing_tokens(df: DataFrame) -> DataFrame:
    """Every string cell equal to a missing-value token becomes NULL."""
    return df.select(
        *[
            null_if_missing(F.col(f"`{f.name}`")).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def parse_and_fill(raw: DataFrame) -> DataFrame:
    """Steps before de-duplication: tokens to NULL, price parsed, six columns filled."""
    parsed = nullify_missing_tokens(raw).withColumn("final_price", parse_price(F.col("final_price")))
    return parsed.select(
        *[
            F.coalesce(F.col(f"`{c}`"), F.lit(FILL_VALUES[c])).alias(c) if c in FILL_VALUES else F.col(f"`{c}`")
            for c in parsed.columns
        ]
    )


def add_derived(df: DataFrame) -> DataFrame:
    """price_difference, popularity and 5_star_count from the cleaned columns."""
    return df.select(
        *[F.col(f"`{c}`") for c in df.columns],
        (F.col("initial_price") - F.col("final_price")).alias("price_difference"),
        (F.col("rating") * F.col("ratings_count")).alias("popularity"),
        extract_star_count(F.col("amount_of_stars")).alias("5_star_count"),
    )


# The columns that each derived column is computed from.
_SOURCES = {
    "price_difference": ("initial_price", "final_price"),
    "popularity": ("rating", "ratings_count"),
    "5_star_count": ("amount_of_stars",),
}


def clean_catalog(raw: DataFrame, *cols: str) -> DataFrame:
    """The cleaned catalog: parsed, filled, one copy of identical rows, enriched; only ``cols`` if any are named.

    Identical rows are found by their digest. It is grouped together with the columns that
    the caller reads, which hashing can do, so neither a sort nor the other texts take part.
    """
    filled = parse_and_fill(raw)
    if not cols:
        return add_derived(filled.distinct())
    needed = {source for c in cols for source in _SOURCES.get(c, (c,))}
    rows = filled.select(row_digest(filled, filled.columns).alias("__digest"), *[F.col(f"`{c}`") for c in RAW_COLUMNS if c in needed])
    absent = [F.lit(None).cast(filled.schema[c].dataType).alias(c) for c in RAW_COLUMNS if c not in needed]
    return add_derived(rows.distinct().select("*", *absent).drop("__digest")).select(*[F.col(f"`{c}`") for c in cols])


def raw_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, CATALOG_LISTINGS)


def cleaned_catalog(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    """The cleaned catalog; reports name the columns that they read."""
    return clean_catalog(raw_catalog(spark, base_dir), *cols)


def cleaned_columns(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    """Only ``cols`` of the cleaned catalog, computed once for reports that read them several times."""
    return materialize(cleaned_catalog(spark, base_dir, *cols))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` as Parquet at a new ``path`` (an existing one is an error) and reads it back."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def publish_table(spark: SparkSession, name: str, path: str) -> None:
    """Points the catalog table ``name`` at the Parquet folder ``path``.

    The table is external: re-pointing it replaces what readers of ``name``
    see without deleting the files of the earlier version.
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"table {name} owns its data; refusing to replace it")
        spark.sql(f"ALTER TABLE `{name}` SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"CREATE TABLE `{name}` USING parquet LOCATION '{path}'")


def catalog_clean(
    spark: SparkSession, base_dir: str, out_path: str | None = None, table_name: str = "catalog_clean"
) -> DataFrame:
    """Cleans the raw catalog, writes it and publishes it as table ``table_name``.

    Each run writes a new folder (``out_path`` or a fresh one under the shared
    folder) and re-points the table at it, so a rerun replaces the table's
    rows -- it never appends to them.
    """
    path = out_path or fresh_path(spark, "catalog_clean")
    cleaned = write_table(cleaned_catalog(spark, base_dir), path)
    publish_table(spark, table_name, path)
    return cleaned


def _sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _sql_token_null(col: str) -> str:
    return f"CASE WHEN {col} IN ({_sql_list(MISSING_TOKENS)}) THEN NULL ELSE {col} END"


_STRING_COLUMNS = [f.name for f in CATALOG_SCHEMA.fields if isinstance(f.dataType, T.StringType)]
_SQL_NO_TOKENS = ", ".join(
    f"{_sql_token_null(c)} AS {c}" if c in _STRING_COLUMNS else c for c in RAW_COLUMNS
)
_SQL_FILLED = ", ".join(
    {
        "final_price": (
            "CASE WHEN regexp_matches(regexp_replace(final_price, '[0-9]', '', 'g'), '\\p{Nd}') THEN NULL "
            "ELSE TRY_CAST(regexp_replace(final_price, '[^0-9.]', '', 'g') AS DOUBLE) END AS final_price"
        ),
        "discount": "coalesce(discount, 0.0) AS discount",
        "seller_name": "coalesce(seller_name, 'Unknown') AS seller_name",
        "seller_information": "coalesce(seller_information, 'Unknown') AS seller_information",
        "what_customers_said": "coalesce(what_customers_said, 'No feedback') AS what_customers_said",
        "videos": "coalesce(videos, 'No video') AS videos",
        "variations": "coalesce(variations, 'No variations') AS variations",
    }.get(c, c)
    for c in RAW_COLUMNS
)

# The raw catalog with missing-value tokens read as NULL, stated in SQL.
CATALOG_NO_TOKENS_SQL = f"SELECT {_SQL_NO_TOKENS} FROM catalog_listings"

# The cleaned catalog, stated in SQL.
CATALOG_CLEAN_SQL = f"""
SELECT *, initial_price - final_price AS price_difference, rating * ratings_count AS popularity,
       coalesce(TRY_CAST(regexp_extract(amount_of_stars, '"5_stars":([0-9]+)', 1) AS DOUBLE), 0.0) AS "5_star_count"
FROM (SELECT DISTINCT * FROM (SELECT {_SQL_FILLED} FROM (SELECT {_SQL_NO_TOKENS} FROM catalog_listings)))
"""


# --------------------------------------------------------------------------
# Profiles of the raw catalog


def table_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row and column count of the raw catalog."""
    return profile.table_shape(raw_catalog(spark, base_dir))


TABLE_SHAPE_SQL = "SELECT count(*)::BIGINT AS row_count, 14::INT AS column_count FROM catalog_listings"


def _token_missing(name: str, dtype: T.DataType):
    return is_missing_token(F.col(f"`{name}`")) if isinstance(dtype, T.StringType) else None


def catalog_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per raw column: position, type, non-missing and missing counts (NULL or token)."""
    return profile.column_profile(raw_catalog(spark, base_dir), _token_missing)


CATALOG_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{f.name}' AS column_name, {i + 1}::INT AS position, '{f.dataType.simpleString()}' AS data_type, "
    f"count(*) FILTER (WHERE NOT ({f.name} IS NULL"
    + (f" OR {f.name} IN ({_sql_list(MISSING_TOKENS)})" if isinstance(f.dataType, T.StringType) else "")
    + f"))::BIGINT AS non_missing_count, count(*) FILTER (WHERE {f.name} IS NULL"
    + (f" OR {f.name} IN ({_sql_list(MISSING_TOKENS)})" if isinstance(f.dataType, T.StringType) else "")
    + ")::BIGINT AS missing_count FROM catalog_listings"
    for i, f in enumerate(CATALOG_SCHEMA.fields)
)


def catalog_cleaning_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows before cleaning, identical copies removed, rows after, NULL cells left.

    One shuffle: rows are grouped by their digest, which carries the number of NULLs and
    the multiplicity, and every figure is summed from those groups.
    """
    filled = parse_and_fill(raw_catalog(spark, base_dir))
    nulls_in_row = sum((F.col(f"`{c}`").isNull().cast("bigint") for c in RAW_COLUMNS), F.lit(0).cast("bigint"))
    digests = filled.select(row_digest(filled, RAW_COLUMNS).alias("__digest"), nulls_in_row.alias("__nulls"))
    groups = digests.groupBy("__digest", "__nulls").agg(F.count(F.lit(1)).alias("__copies"))
    totals = groups.agg(
        F.coalesce(F.sum("__copies"), F.lit(0)).cast("bigint").alias("rows_before"),
        F.count(F.lit(1)).alias("rows_after"),
        F.coalesce(F.sum("__nulls"), F.lit(0)).cast("bigint").alias("remaining_nulls"),
    )
    return totals.select(
        "rows_before",
        (F.col("rows_before") - F.col("rows_after")).alias("duplicate_rows"),
        "rows_after",
        "remaining_nulls",
        F.lit(len(RAW_COLUMNS)).cast("int").alias("column_count"),
    )


CATALOG_CLEANING_AUDIT_SQL = f"""
WITH f AS (SELECT {_SQL_FILLED} FROM (SELECT {_SQL_NO_TOKENS} FROM catalog_listings)),
d AS (SELECT DISTINCT * FROM f)
SELECT (SELECT count(*) FROM f)::BIGINT AS rows_before,
       ((SELECT count(*) FROM f) - (SELECT count(*) FROM d))::BIGINT AS duplicate_rows,
       (SELECT count(*) FROM d)::BIGINT AS rows_after,
       (SELECT coalesce(sum({' + '.join(f'({c} IS NULL)::INT' for c in RAW_COLUMNS)}), 0) FROM d)::BIGINT
         AS remaining_nulls,
       14::INT AS column_count
"""


# --------------------------------------------------------------------------
# Distributions of the cleaned catalog


def price_histogram(spark: SparkSession, base_dir: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram of the cleaned final price."""
    return distribution.histogram(spark, cleaned_columns(spark, base_dir, "final_price"), "final_price", bins)


def rating_histogram(spark: SparkSession, base_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of the rating."""
    return distribution.histogram(spark, cleaned_columns(spark, base_dir, "rating"), "rating", bins)


def _histogram_sql(col: str, bins: int) -> str:
    return f"""
WITH v AS (SELECT {col} AS x FROM ({CATALOG_CLEAN_SQL}) WHERE {col} IS NOT NULL),
b AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END::DOUBLE AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END::DOUBLE AS hi, count(*) AS n FROM v),
e AS (SELECT i::INT AS bin, lo + i * (hi - lo) / {bins}.0 AS lower,
             CASE WHEN i + 1 = {bins} THEN hi ELSE lo + (i + 1) * (hi - lo) / {bins}.0 END AS upper
      FROM b, range({bins}) t(i) WHERE n > 0)
SELECT bin, lower, upper,
       (SELECT count(*) FROM v WHERE x >= lower AND (x < upper OR (bin = {bins - 1} AND x <= upper)))::BIGINT AS count
FROM e
"""


PRICE_HISTOGRAM_SQL = _histogram_sql("final_price", 30)
RATING_HISTOGRAM_SQL = _histogram_sql("rating", 20)


def price_density_curve(spark: SparkSession, base_dir: str, points: int = 200) -> DataFrame:
    """Kernel density curve of the cleaned final price."""
    return distribution.density_curve(spark, cleaned_columns(spark, base_dir, "final_price"), "final_price", points)


def rating_density_curve(spark: SparkSession, base_dir: str, points: int = 200) -> DataFrame:
    """Kernel density curve of the rating."""
    return distribution.density_curve(spark, cleaned_columns(spark, base_dir, "rating"), "rating", points)


def _density_sql(col: str, points: int) -> str:
    return f"""
WITH v AS (SELECT {col}::DOUBLE AS x FROM ({CATALOG_CLEAN_SQL}) WHERE {col} IS NOT NULL),
s AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n, stddev_samp(x) AS sd,
             stddev_samp(x) * pow(count(*), -0.2) AS h FROM v),
g AS (SELECT k::INT AS k, lo + k * ((hi - lo) / {points - 1}.0) AS point, n, h
      FROM s, range({points}) t(k) WHERE n >= 2 AND sd > 0)
SELECT g.k, any_value(g.point) AS point,
       sum(exp(-pow((g.point - v.x) / g.h, 2) / 2)) / (any_value(g.n) * any_value(g.h) * sqrt(2 * pi())) AS density
FROM g, v GROUP BY g.k
"""


PRICE_DENSITY_CURVE_SQL = _density_sql("final_price", 200)
RATING_DENSITY_CURVE_SQL = _density_sql("rating", 200)


def box_summary(spark: SparkSession, base_dir: str, whisker: float = 1.5) -> DataFrame:
    """Box-plot numbers of the cleaned final price."""
    return distribution.box_summary(cleaned_columns(spark, base_dir, "final_price"), "final_price", whisker)


_BOX_SQL = f"""
WITH v AS (SELECT final_price AS x FROM ({CATALOG_CLEAN_SQL}) WHERE final_price IS NOT NULL),
q AS (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3 FROM v),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
"""

BOX_SUMMARY_SQL = (
    _BOX_SQL
    + """
SELECT (SELECT count(*) FROM v)::BIGINT AS n, q1, median, q3, iqr, lower_fence, upper_fence,
       least((SELECT min(x) FROM v WHERE x >= lower_fence), q1) AS lower_whisker,
       greatest((SELECT max(x) FROM v WHERE x <= upper_fence), q3) AS upper_whisker,
       (SELECT count(*) FROM v WHERE x < lower_fence OR x > upper_fence)::BIGINT AS outlier_count
FROM f
"""
)


def box_outliers(spark: SparkSession, base_dir: str, whisker: float = 1.5) -> DataFrame:
    """Cleaned listings whose final price lies outside the box-plot fences."""
    rows = distribution.box_outliers(
        cleaned_columns(spark, base_dir, "product_id", "title", "category", "final_price"), "final_price", whisker
    )
    return rows.select("product_id", "title", "category", "final_price")


BOX_OUTLIERS_SQL = f"""
WITH c AS ({CATALOG_CLEAN_SQL}),
q AS (SELECT quantile_cont(final_price, 0.25) AS q1, quantile_cont(final_price, 0.75) AS q3 FROM c),
f AS (SELECT q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q)
SELECT product_id, title, category, final_price FROM c, f
WHERE final_price IS NOT NULL AND (final_price < lf OR final_price > uf)
"""


def scatter_grid(spark: SparkSession, base_dir: str, bins: int = 50) -> DataFrame:
    """Rating against final price and against popularity, as counts per grid cell."""
    clean = cleaned_columns(spark, base_dir, "rating", "final_price", "popularity")
    grids = [
        distribution.scatter_grid(clean, "rating", y, bins).select(F.lit(y).alias("y_measure"), "x_bin", "y_bin", "count")
        for y in ("final_price", "popularity")
    ]
    return grids[0].unionByName(grids[1])


def _scatter_sql(y: str, bins: int) -> str:
    return f"""
WITH p AS (SELECT rating::DOUBLE AS x, {y}::DOUBLE AS y FROM ({CATALOG_CLEAN_SQL})
           WHERE rating IS NOT NULL AND {y} IS NOT NULL),
b AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS xlo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS xhi,
             CASE WHEN min(y) = max(y) THEN min(y) - 0.5 ELSE min(y) END AS ylo,
             CASE WHEN min(y) = max(y) THEN max(y) + 0.5 ELSE max(y) END AS yhi FROM p),
xe AS (SELECT i::INT AS x_bin, xlo + i * (xhi - xlo) / {bins}.0 AS lower,
              CASE WHEN i + 1 = {bins} THEN xhi ELSE xlo + (i + 1) * (xhi - xlo) / {bins}.0 END AS upper
       FROM b, range({bins}) t(i)),
ye AS (SELECT i::INT AS y_bin, ylo + i * (yhi - ylo) / {bins}.0 AS lower,
              CASE WHEN i + 1 = {bins} THEN yhi ELSE ylo + (i + 1) * (yhi - ylo) / {bins}.0 END AS upper
       FROM b, range({bins}) t(i))
SELECT '{y}' AS y_measure, xe.x_bin, ye.y_bin, count(*)::BIGINT AS count
FROM p
JOIN xe ON p.x >= xe.lower AND (p.x < xe.upper OR (xe.x_bin = {bins - 1} AND p.x <= xe.upper))
JOIN ye ON p.y >= ye.lower AND (p.y < ye.upper OR (ye.y_bin = {bins - 1} AND p.y <= ye.upper))
GROUP BY 1, 2, 3
"""


SCATTER_GRID_SQL = (
    f"SELECT * FROM ({_scatter_sql('final_price', 50)}) UNION ALL SELECT * FROM ({_scatter_sql('popularity', 50)})"
)


# --------------------------------------------------------------------------
# Summaries of the cleaned catalog


def summarise_categories(clean: DataFrame) -> DataFrame:
    """Average price, average rating and listing count per non-NULL category."""
    return (
        clean.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(
            F.avg("final_price").alias("avg_price"),
            F.avg("rating").alias("avg_rating"),
            F.count("product_id").alias("product_count"),
        )
    )


def category_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-category averages and listing count of the cleaned catalog."""
    return summarise_categories(cleaned_catalog(spark, base_dir, "category", "final_price", "rating", "product_id"))


_CATEGORY_SUMMARY_SQL_BODY = f"""
SELECT category, avg(final_price) AS avg_price, avg(rating) AS avg_rating, count(product_id)::BIGINT AS product_count
FROM ({CATALOG_CLEAN_SQL}) WHERE category IS NOT NULL GROUP BY category
"""
CATEGORY_SUMMARY_SQL = _CATEGORY_SUMMARY_SQL_BODY


def catalog_category_report(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` categories highest by average price and by average rating."""
    summary = materialize(summarise_categories(cleaned_catalog(spark, base_dir, "category", "final_price", "rating", "product_id")))
    parts = []
    for metric in ("avg_price", "avg_rating"):
        best = top_k(summary, [F.col(metric).desc_nulls_last(), F.col("category").asc()], k, "rank")
        parts.append(
            best.select(
                F.lit(metric).alias("ranking"),
                F.col("rank").cast("int").alias("rank"),
                "category",
                "avg_price",
                "avg_rating",
                "product_count",
            )
        )
    return parts[0].unionByName(parts[1])


CATALOG_CATEGORY_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (SELECT '{m}' AS ranking,
       (row_number() OVER (ORDER BY {m} DESC NULLS LAST, category))::INT AS rank, category, avg_price, avg_rating,
       product_count FROM ({_CATEGORY_SUMMARY_SQL_BODY})) WHERE rank <= 10"""
    for m in ("avg_price", "avg_rating")
)


def category_opportunities(
    spark: SparkSession, base_dir: str, min_rating: float = 4.3
) -> DataFrame:
    """Highly rated categories with fewer listings than the median category."""
    summary = materialize(summarise_categories(cleaned_catalog(spark, base_dir, "category", "final_price", "rating", "product_id")))
    median = quantile_columns(summary, [], "product_count", [0.5], ["__median"])
    return (
        attach(summary, median)
        .where((F.col("avg_rating") >= min_rating) & (F.col("product_count") < F.col("__median")))
        .select("category", "avg_rating", "product_count", "avg_price")
    )


CATEGORY_OPPORTUNITIES_SQL = f"""
WITH s AS ({_CATEGORY_SUMMARY_SQL_BODY})
SELECT category, avg_rating, product_count, avg_price FROM s
WHERE avg_rating >= 4.3 AND product_count < (SELECT quantile_cont(product_count, 0.5) FROM s)
"""


def category_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each category's share of the cleaned listings, with the running share."""
    return frequency.concentration(cleaned_catalog(spark, base_dir, "category"), "category")


CATEGORY_CONCENTRATION_SQL = f"""
WITH c AS (SELECT category, count(*)::BIGINT AS listing_count FROM ({CATALOG_CLEAN_SQL})
           WHERE category IS NOT NULL GROUP BY category)
SELECT category, listing_count, listing_count / sum(listing_count) OVER () AS share,
       sum(listing_count) OVER (ORDER BY listing_count DESC, category ROWS UNBOUNDED PRECEDING)
         / sum(listing_count) OVER () AS cumulative_share
FROM c
"""


def top_k_frequent(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` commonest categories of the cleaned catalog."""
    best = frequency.top_k_frequent(cleaned_catalog(spark, base_dir, "category"), "category", k)
    return best.select(F.col("rank").cast("int").alias("rank"), "category", "count")


TOP_K_FREQUENT_SQL = f"""
SELECT (row_number() OVER (ORDER BY count DESC, category))::INT AS rank, category, count FROM (
  SELECT category, count(*)::BIGINT AS count FROM ({CATALOG_CLEAN_SQL}) WHERE category IS NOT NULL GROUP BY category
) ORDER BY count DESC, category LIMIT 10
"""


def value_counts(spark: SparkSession, base_dir: str, column: str = "seller_name") -> DataFrame:
    """Listings per seller of the cleaned catalog, ranked."""
    ranked = frequency.ranked_value_counts(cleaned_catalog(spark, base_dir, column), column)
    return ranked.select(column, "count", F.col("rank").cast("bigint").alias("rank"))


VALUE_COUNTS_SQL = f"""
SELECT seller_name, count, row_number() OVER (ORDER BY count DESC, seller_name) AS rank FROM (
  SELECT seller_name, count(*)::BIGINT AS count FROM ({CATALOG_CLEAN_SQL}) WHERE seller_name IS NOT NULL
  GROUP BY seller_name
)
"""

_PREVIEW_ORDER = ["product_id", "title", "initial_price", "final_price", "rating", "ratings_count"]
_PREVIEW_COLUMNS = [
    "title",
    "initial_price",
    "final_price",
    "price_difference",
    "rating",
    "ratings_count",
    "popularity",
    "5_star_count",
]


def preview(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` cleaned rows in a stated order, with price and popularity columns."""
    clean = cleaned_catalog(spark, base_dir, *dict.fromkeys([*_PREVIEW_ORDER, *_PREVIEW_COLUMNS]))
    first = top_k(clean, [F.col(c).asc_nulls_last() for c in _PREVIEW_ORDER], n, "position")
    return first.select(F.col("position").cast("int").alias("position"), *[F.col(f"`{c}`") for c in _PREVIEW_COLUMNS])


PREVIEW_SQL = f"""
SELECT (row_number() OVER (ORDER BY {', '.join(c + ' ASC NULLS LAST' for c in _PREVIEW_ORDER)}))::INT AS position,
       {', '.join('"' + c + '"' for c in _PREVIEW_COLUMNS)}
FROM ({CATALOG_CLEAN_SQL})
ORDER BY position LIMIT 5
"""


def describe_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """count, mean, std, min, exact quartiles and max of each numeric cleaned column."""
    return profile.describe_numeric(cleaned_columns(spark, base_dir, *NUMERIC_COLUMNS), NUMERIC_COLUMNS, exact=True)


DESCRIBE_NUMERIC_SQL = f"WITH c AS ({CATALOG_CLEAN_SQL}) " + " UNION ALL ".join(
    f"""SELECT '{col}' AS column_name, count("{col}")::BIGINT AS count,
       (min("{col}")::DOUBLE + avg("{col}"::DOUBLE - (SELECT min("{col}")::DOUBLE FROM c)))::DOUBLE AS mean,
       stddev_samp("{col}"::DOUBLE - (SELECT min("{col}")::DOUBLE FROM c))::DOUBLE AS std, min("{col}")::DOUBLE AS min,
       quantile_cont("{col}"::DOUBLE, 0.25) AS p25, quantile_cont("{col}"::DOUBLE, 0.5) AS p50,
       quantile_cont("{col}"::DOUBLE, 0.75) AS p75, max("{col}")::DOUBLE AS max FROM c"""
    for col in NUMERIC_COLUMNS
)


def describe_numeric_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary of final price and rating with sketch-based quartiles, for very large inputs."""
    cols = ["final_price", "rating"]
    return profile.describe_numeric(cleaned_columns(spark, base_dir, *cols), cols, exact=False)


def catalog_insight_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shares and correlations behind the catalog's stated findings, in one row."""
    clean = cleaned_catalog(spark, base_dir, "final_price", "rating", "popularity", "ratings_count")
    price, rating = F.col("final_price"), F.col("rating")
    return clean.agg(
        distribution.share_in_range(price, None, 3000.0, high_closed=False).alias("share_price_under_3000"),
        distribution.share_in_range(rating, 4.0, 4.7).alias("share_rating_4_to_4_7"),
        distribution.correlation(price, rating).alias("corr_price_rating"),
        distribution.correlation(F.col("popularity"), rating).alias("corr_popularity_rating"),
        distribution.correlation(F.col("popularity"), F.col("ratings_count").cast("double")).alias(
            "corr_popularity_ratings_count"
        ),
    )


def _corr_sql(x: str, y: str) -> str:
    return (
        f"CASE WHEN regr_sxx({y}, {x}) = 0 OR regr_syy({y}, {x}) = 0 THEN NULL "
        f"ELSE regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END"
    )


CATALOG_INSIGHT_METRICS_SQL = f"""
SELECT (count(*) FILTER (WHERE final_price < 3000))::DOUBLE / nullif(count(final_price), 0) AS share_price_under_3000,
       (count(*) FILTER (WHERE rating >= 4.0 AND rating <= 4.7))::DOUBLE / nullif(count(rating), 0)
         AS share_rating_4_to_4_7,
       {_corr_sql('final_price', 'rating')} AS corr_price_rating,
       {_corr_sql('popularity', 'rating')} AS corr_popularity_rating,
       {_corr_sql('popularity', 'ratings_count::DOUBLE')} AS corr_popularity_ratings_count
FROM ({CATALOG_CLEAN_SQL})
"""


def cleaned_null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL cells left in each column of the cleaned catalog, with position and type."""
    return profile.column_profile(cleaned_catalog(spark, base_dir))


def _cleaned_null_counts_sql() -> str:
    cols = [*RAW_COLUMNS, *DERIVED_COLUMNS]
    types = {f.name: f.dataType.simpleString() for f in CATALOG_SCHEMA.fields}
    types.update({"final_price": "double", **{c: "double" for c in DERIVED_COLUMNS}})
    parts = [
        f"""SELECT '{c}' AS column_name, {i + 1}::INT AS position, '{types[c]}' AS data_type,
       count("{c}")::BIGINT AS non_missing_count, (count(*) - count("{c}"))::BIGINT AS missing_count FROM c"""
        for i, c in enumerate(cols)
    ]
    return f"WITH c AS ({CATALOG_CLEAN_SQL}) " + " UNION ALL ".join(parts)


CLEANED_NULL_COUNTS_SQL = _cleaned_null_counts_sql()


def category_price_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact quartiles of final price per category of the cleaned catalog: the per-category box plots.

    Categories are very uneven in size; the quantile operator ranks each one's
    distinct prices in parallel, so the largest category does not end up in one task.
    """
    prices = cleaned_columns(spark, base_dir, "category", "final_price").where(F.col("category").isNotNull())
    quartiles = quantile_columns(prices, ["category"], "final_price", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    counts = prices.groupBy("category").agg(F.count("final_price").alias("n"))
    return counts.join(quartiles, "category", "left").select("category", "n", "q1", "median", "q3")


CATEGORY_PRICE_QUARTILES_SQL = f"""
SELECT category, count(final_price)::BIGINT AS n, quantile_cont(final_price, 0.25) AS q1,
       quantile_cont(final_price, 0.5) AS median, quantile_cont(final_price, 0.75) AS q3
FROM ({CATALOG_CLEAN_SQL}) WHERE category IS NOT NULL GROUP BY category
"""


def seller_rating_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per seller of the cleaned catalog: listings, rated listings, average rating, reviews, average price.

    A missing seller name is already 'Unknown'; names compare exactly.
    """
    clean = cleaned_catalog(spark, base_dir, "seller_name", "rating", "ratings_count", "final_price")
    return clean.groupBy("seller_name").agg(
        F.count(F.lit(1)).alias("listing_count"),
        F.count("rating").alias("rated_listings"),
        F.avg("rating").alias("avg_rating"),
        F.sum("ratings_count").alias("total_ratings"),
        F.avg("final_price").alias("avg_price"),
    )


SELLER_RATING_SUMMARY_SQL = f"""
SELECT seller_name, count(*)::BIGINT AS listing_count, count(rating)::BIGINT AS rated_listings,
       avg(rating) AS avg_rating, sum(ratings_count)::BIGINT AS total_ratings, avg(final_price) AS avg_price
FROM ({CATALOG_CLEAN_SQL}) GROUP BY seller_name
"""


CORRELATION_COLUMNS = ("final_price", "rating", "popularity", "ratings_count")


def correlation_matrix(spark: SparkSession, base_dir: str, cols: tuple[str, ...] = CORRELATION_COLUMNS) -> DataFrame:
    """Pearson correlation of every ordered pair of ``cols`` over the cleaned catalog.

    Each pair uses the rows where both are non-NULL; a constant side gives
    NULL. All pairs come from one aggregate pass.
    """
    clean = cleaned_catalog(spark, base_dir, *cols)
    pairs = [(a, b) for a in cols for b in cols]
    one_pass = clean.agg(
        *[
            distribution.correlation(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"{a}|{b}")
            for a, b in pairs
        ]
    )
    cells = F.array(
        *[
            F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), F.col(f"`{a}|{b}`").alias("correlation"))
            for a, b in pairs
        ]
    )
    return one_pass.select(F.inline(cells))


def _corr_matrix_sql() -> str:
    parts = [
        f"SELECT '{a}' AS x, '{b}' AS y, {_corr_sql(f'{a}::DOUBLE', f'{b}::DOUBLE')} AS correlation FROM c"
        for a in CORRELATION_COLUMNS
        for b in CORRELATION_COLUMNS
    ]
    return f"WITH c AS ({CATALOG_CLEAN_SQL}) " + " UNION ALL ".join(parts)


CORRELATION_MATRIX_SQL = _corr_matrix_sql()


def price_strategy_by_category(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Pricing advice for the ``k`` most populated categories.

    For each, the mid-tier price band (the middle half of its prices, from
    sketch quartiles so the job stays one aggregate), how many listings are
    discounted and how many sit in the band, and how discounted listings rate
    against full-price ones. The advice line follows from those figures:
    categories with few discounts are told to add discount items, those with a
    thin middle band to add mid-tier items, and both when both hold.
    """
    clean = cleaned_columns(spark, base_dir, "category", "final_price", "discount", "rating").where(
        F.col("category").isNotNull()
    )
    biggest = frequency.top_k_frequent(clean, "category", k).select("category", F.col("rank").cast("int").alias("rank"))
    focus = clean.join(F.broadcast(biggest), "category")
    discounted = F.col("discount") > 0
    per_category = focus.groupBy("category", "rank").agg(
        F.count(F.lit(1)).alias("listing_count"),
        F.avg("final_price").alias("avg_price"),
        F.percentile_approx("final_price", [0.25, 0.5, 0.75], 10000).alias("__q"),
        F.avg(F.when(discounted, 1.0).otherwise(0.0)).alias("discounted_share"),
        F.avg(F.when(discounted, F.col("discount"))).alias("avg_discount"),
        F.avg(F.when(discounted, F.col("rating"))).alias("avg_rating_discounted"),
        F.avg(F.when(~discounted, F.col("rating"))).alias("avg_rating_full_price"),
    )
    banded = per_category.select(
        "rank",
        "category",
        "listing_count",
        "avg_price",
        F.col("__q")[0].alias("mid_tier_low"),
        F.col("__q")[1].alias("median_price"),
        F.col("__q")[2].alias("mid_tier_high"),
        "discounted_share",
        "avg_discount",
        "avg_rating_discounted",
        "avg_rating_full_price",
    )
    band = focus.join(F.broadcast(banded.select("category", "mid_tier_low", "mid_tier_high")), "category")
    in_band = band.groupBy("category").agg(
        F.avg(
            F.when(F.col("final_price").between(F.col("mid_tier_low"), F.col("mid_tier_high")), 1.0).otherwise(0.0)
        ).alias("mid_tier_share")
    )
    few_discounts = F.col("discounted_share") < 0.3
    thin_middle = F.col("mid_tier_share") < 0.4
    advice = (
        F.when(few_discounts & thin_middle, "add discounted and mid-tier items")
        .when(few_discounts, "add discounted items")
        .when(thin_middle, "add mid-tier items")
        .otherwise("keep the current mix of discount and mid-tier items")
    )
    return banded.join(in_band, "category").withColumn("advice", advice).select(
        "rank",
        "category",
        "listing_count",
        "avg_price",
        "median_price",
        "mid_tier_low",
        "mid_tier_high",
        "mid_tier_share",
        "discounted_share",
        "avg_discount",
        "avg_rating_discounted",
        "avg_rating_full_price",
        "advice",
    )


def catalog_price_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings whose cleaned final price does not fit the type of a shop price.

    Loading such a listing into the products table would fail or lose the price,
    so they are listed first.
    """
    clean = cleaned_catalog(spark, base_dir, "product_id", "title", "category", "final_price")
    fits = F.col("final_price").try_cast(PRODUCTS_SCHEMA["unit_price"].dataType).isNotNull()
    return clean.where(F.col("final_price").isNotNull() & ~fits)


CATALOG_PRICE_FIT_SQL = f"""
SELECT product_id, title, category, final_price FROM ({CATALOG_CLEAN_SQL})
WHERE final_price IS NOT NULL AND TRY_CAST(final_price AS DECIMAL(10,2)) IS NULL
"""


def rating_vs_stars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cleaned listing's rating beside the mean of its star counts, to find ratings that reviews do not support.

    ``agrees`` tells whether the rating is the exact mean rounded half up to one decimal. Both figures
    and the verdict are NULL where the star counts cannot be read; the mean also where there are none.
    """
    clean = cleaned_catalog(spark, base_dir, "product_id", "title", "rating", "amount_of_stars").withColumn("counts", star_counts(F.col("amount_of_stars")))
    weighted = sum((F.col("counts")[k] * (k + 1) for k in range(1, 5)), F.col("counts")[0])
    total = sum((F.col("counts")[k] for k in range(1, 5)), F.col("counts")[0])
    sums = clean.select("product_id", "title", "rating", total.cast("decimal(20,0)").alias("total"), weighted.cast("decimal(20,0)").alias("weighted"))
    some = F.when(F.col("total") > 0, F.col("total"))
    # Half up in whole numbers: tenths = floor((20 weighted + total) / (2 total)).
    tenths = F.expr("CASE WHEN total > 0 THEN (20 * weighted + total) div (2 * total) END")
    return sums.select(
        "product_id",
        "title",
        "rating",
        F.col("total").cast("long").alias("star_total"),
        (F.col("weighted").cast("double") / some.cast("double")).alias("star_mean"),
        (F.col("rating") == tenths / F.lit(10.0)).alias("agrees"),
    )
