"""A profile of the raw catalog that each new load extends without reading earlier loads again.

Of every load only sketches are kept, one row for each column: exact counts, distinct values
(HyperLogLog), quantiles (KLL) and frequent values. Sketches merge, so the profile of all
loads is that of their union. A load is one micro-batch of a stream over the catalog's files, whose
progress is checkpointed. Its sketches go into one file, which appears as a whole or not at all, under
the load's number; if a load is repeated after a failure, the reader counts it once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions.text import null_if_missing
from mercato.session import fresh_path
from mercato.sources.tables import CATALOG_LISTINGS, CATALOG_SCHEMA, table_files

# 2^14 registers: a standard error below 1 % for distinct values.
DISTINCT_BITS = 14
# Ranks are off by less than 0.5 % of the values.
QUANTILE_SIZE = 800
# Values that the frequency sketch can hold; it misjudges a count by less than 0.15 % of the rows.
TRACKED_VALUES = 4_096
# A value is frequent from this share on; what the sketch misjudges stays between a half and one per cent.
FREQUENT = 0.0075
# Files of the listings table that make one load; a load's fixed cost is that of many small files.
FILES_PER_LOAD = 32


def _column_sketches(field: T.StructField) -> Column:
    """One struct for a column: its counts and sketches. Text equal to a missing-value token is missing."""
    is_text = isinstance(field.dataType, T.StringType)
    value = null_if_missing(F.col(f"`{field.name}`")) if is_text else F.col(f"`{field.name}`")
    # Equal values must meet in one form; -0.0 is 0.0.
    text = value if is_text else F.when(value == 0, F.lit("0")).otherwise(value.cast("string"))
    number = F.lit(None).cast("double") if is_text else value.cast("double")
    frequent = text if is_text else F.lit(None).cast("string")
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.count(value).alias("present"),
        F.count_if(value.isNull()).alias("missing"),
        F.hll_sketch_agg(text, DISTINCT_BITS).alias("distinct"),
        F.kll_sketch_agg_double(number, QUANTILE_SIZE).alias("quantiles"),
        F.call_function("approx_top_k_accumulate", frequent, F.lit(TRACKED_VALUES)).alias("frequent"),
    )


def sketch_load(rows: DataFrame) -> DataFrame:
    """The sketches of one load, a row for each column."""
    return rows.agg(F.array(*[_column_sketches(f) for f in CATALOG_SCHEMA.fields]).alias("columns")).select(F.inline("columns"))


def merged_profile(sketches: DataFrame) -> DataFrame:
    """The profile of all loads whose sketches are given (``load``, ``attempt`` and those of ``sketch_load``).

    Quartiles are values of the column; only numbers have them. ``frequent_values`` has the text values
    that make up about one per cent of a column or more.
    """
    # A load that was repeated has sketches of several attempts, all of the same rows.
    once = sketches.join(sketches.groupBy("load").agg(F.min("attempt").alias("attempt")), ["load", "attempt"])
    is_text = F.col("column_name").isin([f.name for f in CATALOG_SCHEMA.fields if isinstance(f.dataType, T.StringType)])
    merged = once.groupBy("column_name").agg(
        F.sum("present").alias("present"),
        F.sum("missing").alias("missing"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct")).alias("distinct"),
        F.kll_merge_agg_double("quantiles").alias("quantiles"),
        F.call_function("approx_top_k_combine", F.col("frequent"), F.lit(TRACKED_VALUES)).alias("frequent"),
    )
    quantile = lambda q: F.when(~is_text & (F.col("present") > 0), F.kll_sketch_get_quantile_double("quantiles", F.lit(q)))
    top = F.call_function("approx_top_k_estimate", F.col("frequent"), F.lit(int(2 / FREQUENT)))
    often = F.filter(top, lambda v: v["item"].isNotNull() & (v["count"] >= FREQUENT * F.col("present")))
    return merged.select(
        "column_name",
        F.col("present").alias("non_missing_count"),
        F.col("missing").alias("missing_count"),
        F.col("distinct").alias("distinct_count"),
        *[quantile(q).alias(name) for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"))],
        F.when(is_text, F.transform(often, lambda v: v["item"])).alias("frequent_values"),
    )


def extend_profile(spark: SparkSession, source_dir: str, profile_dir: str, file_filter: str = "*.parquet", files_per_load: int = 1) -> DataFrame:
    """Adds the catalog files that are new in ``source_dir`` to the profile kept in ``profile_dir``; returns the profile."""

    def keep(rows: DataFrame, load: int) -> None:
        sketches = sketch_load(rows).select(F.lit(load).cast("long").alias("load"), F.lit(uuid.uuid4().hex).alias("attempt"), "*")
        sketches.coalesce(1).write.mode("append").parquet(f"{profile_dir}/sketches")

    reader = spark.readStream.schema(CATALOG_SCHEMA).option("pathGlobFilter", file_filter).option("maxFilesPerTrigger", files_per_load)
    loads = reader.parquet(source_dir).writeStream.foreachBatch(keep).option("checkpointLocation", f"{profile_dir}/progress")
    loads.trigger(availableNow=True).start().awaitTermination()
    return merged_profile(spark.read.parquet(f"{profile_dir}/sketches"))


def catalog_running_profile(spark: SparkSession, base_dir: str, profile_dir: str | None = None) -> DataFrame:
    """Counts, distinct values, quartiles and frequent values of every raw catalog column, extended load by load.

    Called again with the same ``profile_dir``, it reads only listings files that came since.
    """
    kept = profile_dir or fresh_path(spark, "catalog_profile")
    return extend_profile(spark, table_files(base_dir, CATALOG_LISTINGS), kept, "*", FILES_PER_LOAD)
