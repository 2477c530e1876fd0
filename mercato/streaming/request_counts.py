"""Counting order requests per hour of request time as they stream in.

A request belongs to the UTC hour [h, h+1) of its ``requested_at``; it is *late*
if it was received more than two hours after that hour ended
(``received_at > h + 3h``).

The stream turns each request into its hour, whether it was late, and a digest of
its row. Distinct digests are counted, so exact replays, restarts and the split into
batches change nothing. An hour is closed two hours after its end, by the latest
``received_at`` so far: its digests move to the folder of its day and only its counts are
read from then on. A request that comes later still has its own hour counted again,
and no other. What each batch carries on is thus a few hours of digests, however long
the stream runs.

Under the stream's folder, ``open`` holds the digests of open hours after each batch,
``closed`` those of closed hours, ``counts`` the closed hours' counts, and ``clock`` one row a batch.
A batch that is repeated after a failure writes the same rows again, which changes no result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from mercato.functions.digest import row_digest
from mercato.session import fresh_path, materialize
from mercato.sources.tables import ORDER_REQUESTS, ORDER_REQUESTS_SCHEMA, read_if_written, table_files

LATE_AFTER_HOURS = 3
# Files that one closing writes for a day at most, so that a busy day is spread over tasks.
FILES_PER_DAY = 4


_SEEN = T.StructType().add("hour", "long").add("late", "boolean").add("digest", "binary")
_COUNTS = T.StructType().add("hour", "long").add("on_time_count", "long").add("late_count", "long").add("batch", "long")
_CLOCK = T.StructType().add("batch", "long").add("latest", "long")


def _counted(seen: DataFrame) -> DataFrame:
    return seen.distinct().groupBy("hour").agg(F.count_if(~F.col("late")).alias("on_time_count"), F.count_if("late").alias("late_count"))


def _last_batch(spark: SparkSession, root: str, before: int | None = None) -> tuple[int, int]:
    """The last finished batch, of those ``before`` one if given, and the latest ``received_at`` up to it in seconds; -1 and 0 at the start."""
    clock = read_if_written(spark, f"{root}/clock", _CLOCK)
    if before is not None:
        clock = clock.where(F.col("batch") < before)
    last = clock.agg(F.max("batch"), F.max("latest")).first()
    return (-1, 0) if last[0] is None else (last[0], last[1] or 0)


def count_batch(requests: DataFrame, batch: int, root: str) -> None:
    """Adds the ``requests`` of one batch and closes the hours that ended two hours ago or more."""
    spark = requests.sparkSession
    previous, latest = _last_batch(spark, root, before=batch)
    hour = F.floor(F.unix_timestamp("requested_at") / 3600)
    late = F.col("received_at") > F.timestamp_seconds((hour + LATE_AFTER_HOURS) * 3600)
    digest = row_digest(requests, ORDER_REQUESTS_SCHEMA.fieldNames())
    new = materialize(requests.select(hour.alias("hour"), late.alias("late"), digest.alias("digest"), F.unix_timestamp("received_at").alias("received")))
    latest = max(latest, new.agg(F.max("received")).first()[0] or 0)
    seen = new.drop("received").union(read_if_written(spark, f"{root}/open/{previous}", _SEEN)).distinct()
    is_over = F.coalesce((F.col("hour") + LATE_AFTER_HOURS) * 3600 <= latest, F.lit(False))
    over = materialize(seen.where(is_over))
    # One number for each hour that is closed or counted again, not for each request.
    hours = [row.hour for row in over.select("hour").distinct().collect()]
    if hours:
        dated = over.withColumn("day", F.floor(F.col("hour") / 24))
        dated.repartition("day", F.crc32("digest") % FILES_PER_DAY).write.mode("append").partitionBy("day").parquet(f"{root}/closed")
        whole = read_if_written(spark, f"{root}/closed", dated.schema)
        whole = whole.where(F.col("day").isin(sorted({hour // 24 for hour in hours})) & F.col("hour").isin(hours))
        _counted(whole.select(*_SEEN.names)).withColumn("batch", F.lit(batch).cast("bigint")).coalesce(1).write.mode("append").parquet(f"{root}/counts")
    seen.where(~is_over).write.mode("append").parquet(f"{root}/open/{batch}")
    spark.createDataFrame([(batch, latest)], _CLOCK).coalesce(1).write.mode("append").parquet(f"{root}/clock")


def start_hourly_counts(
    spark: SparkSession,
    source_dir: str,
    root: str,
    file_filter: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts the stream of request files under ``source_dir``; its tables and progress go under ``root``."""
    reader = spark.readStream.schema(ORDER_REQUESTS_SCHEMA).option("pathGlobFilter", file_filter)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(source_dir).writeStream.foreachBatch(lambda requests, batch: count_batch(requests, batch, root))
    writer = writer.option("checkpointLocation", f"{root}/progress")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def hourly_counts_result(spark: SparkSession, root: str) -> DataFrame:
    """(window_start, on_time_count, late_count) of every hour that holds a request.

    Reads the requests of open hours only; closed ones are a row each.
    """
    last, _ = _last_batch(spark, root)
    names = ["on_time_count", "late_count"]
    closed = read_if_written(spark, f"{root}/counts", _COUNTS).where(F.col("batch") <= last)
    newest = closed.groupBy("hour").agg(*[F.max_by(name, "batch").alias(name) for name in names])
    hours = newest.union(_counted(read_if_written(spark, f"{root}/open/{last}", _SEEN)))
    return hours.select(F.timestamp_seconds(F.col("hour") * 3600).alias("window_start"), *names)


def hourly_request_counts_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streams the request table until caught up and returns the hourly counts.

    Calling again with the same ``out_dir`` resumes the stream; without it a new
    folder is used.
    """
    root = out_dir or fresh_path(spark, "streams", "hourly_requests")
    start_hourly_counts(spark, table_files(base_dir, ORDER_REQUESTS), root, file_filter="*").awaitTermination()
    return hourly_counts_result(spark, root)


HOURLY_REQUEST_COUNTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM order_requests),
w AS (SELECT date_trunc('hour', requested_at) AS h, received_at FROM r)
SELECT h AS window_start,
       count(*) FILTER (WHERE received_at <= h + INTERVAL 3 HOUR)::BIGINT AS on_time_count,
       count(*) FILTER (WHERE received_at > h + INTERVAL 3 HOUR)::BIGINT AS late_count
FROM w GROUP BY h
"""
