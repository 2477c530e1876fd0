"""Cleaning catalog listings that arrive as a stream of files.

Each micro-batch goes through the same parsing and filling as the batch
cleaning. Identical rows are dropped across all batches by Spark's streaming
de-duplication on a SHA-256 digest of the 14 cleaned columns, so the state
holds 32 bytes per distinct row rather than the rows' long texts. The digest is
taken over a JSON rendering of the row in which NULL and text differ and
-0.0 is folded into 0.0, so equal rows -- and only those -- share a digest.
Progress and de-duplication state live in the checkpoint folder, and the file
sink commits each batch's files exactly once, so a restart at any point neither
loses nor repeats a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mercato.functions.digest import row_digest
from mercato.plans.catalog import RAW_COLUMNS, add_derived, parse_and_fill
from mercato.session import fresh_path
from mercato.sources.tables import CATALOG_LISTINGS, CATALOG_SCHEMA, table_files


def cleaned_listing_stream(stream: DataFrame) -> DataFrame:
    """The cleaned, cross-batch de-duplicated, enriched form of a listing stream."""
    filled = parse_and_fill(stream)
    keyed = filled.withColumn("__digest", row_digest(filled, RAW_COLUMNS))
    return add_derived(keyed.dropDuplicates(["__digest"]).drop("__digest"))


def start_catalog_clean_stream(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    file_filter: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts the stream from Parquet files under ``source_dir`` into a Parquet table at ``out_dir``."""
    reader = spark.readStream.schema(CATALOG_SCHEMA).option("pathGlobFilter", file_filter)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    cleaned = cleaned_listing_stream(reader.parquet(source_dir))
    writer = cleaned.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(out_dir)


def catalog_clean_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Runs the cleaning stream over the listings table until caught up; returns the output table.

    Output and progress live under ``out_dir``; calling again with the same
    folder resumes where the stream stopped. Without it a new folder is used.
    """
    root = out_dir or fresh_path(spark, "streams", "catalog_clean")
    query = start_catalog_clean_stream(
        spark, table_files(base_dir, CATALOG_LISTINGS), f"{root}/table", f"{root}/progress", file_filter="*"
    )
    query.awaitTermination()
    return spark.read.parquet(f"{root}/table")
