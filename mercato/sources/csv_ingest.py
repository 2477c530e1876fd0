"""Reading the raw catalog from headed CSV files into a columnar table.

Scraped text holds commas, doubled quotes and line breaks inside quoted fields. A
line of such a file may start inside a record, so Spark's own reader gives a
multi-line file to a single task. Here many tasks read one file: it is split into blocks of
whole lines, and the quotes before a block tell whether it starts inside a quoted field. With
that known, each block finds the true ends of its records by itself. Only records
that cross the edge of a block are put together afterwards, at most one an edge.

Text equal to a missing-value token reads as NULL; all other text is kept byte
for byte -- no trimming of spaces, no change of line breaks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.plans.catalog import CATALOG_NO_TOKENS_SQL, nullify_missing_tokens, write_table
from mercato.sources.tables import CATALOG_SCHEMA

# How records are written: '"' quotes a field and, doubled, stands for itself.
_QUOTING = {"quote": '"', "escape": '"', "multiLine": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _cut_records(lines: pa.Array, is_inside: bool) -> tuple[pa.Array, bool, bool]:
    """Joins lines to records; also whether the last one is unfinished, and whether the text then is inside a quoted field.

    A record ends with the first line after which the number of quotes is even.
    """
    quotes = np.cumsum(pc.count_substring(lines, '"').to_numpy()) + is_inside
    ends = np.flatnonzero(quotes % 2 == 0) + 1
    unfinished = not len(ends) or ends[-1] < len(lines)
    edges = np.concatenate([[0], ends, [len(lines)] if unfinished else []]).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(edges), lines), "\n"), unfinished, bool(quotes[-1] % 2)


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """(``record``): the records of the headed CSV file(s) at ``path`` as text, without the headers; read in parallel."""
    lines = spark.read.text(path, lineSep="\n").select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block")
    )
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    before = F.coalesce(F.sum("quotes").over(Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = lines.groupBy("file", "block").agg(F.sum(quotes).alias("quotes")).select("file", "block", (before % 2 == 1).alias("is_inside"))
    # One short entry for each block (128 MB, if the session does not say otherwise) that starts inside a field.
    inside = spark.sparkContext.broadcast({(r.file, r.block) for r in blocks.where("is_inside").select("file", "block").collect()})

    def cut(batches: Iterator[pa.RecordBatch], crossing: bool) -> Iterator[pa.RecordBatch]:
        """The whole records of each block, or the pieces of those that cross its edges."""
        place, rest, is_inside, is_first = None, [], False, False

        def rows(records: pa.Array, piece: int) -> pa.RecordBatch:
            file, block = place
            return pa.record_batch({"record": records, "file": pa.array([file] * len(records), pa.string()), "block": pa.array([block] * len(records), pa.int64()), "piece": pa.array([piece] * len(records), pa.int32())})

        def last_piece() -> Iterator[pa.RecordBatch]:
            if rest and crossing:
                # 1 starts a record; 0 is the middle of one that is longer than the block.
                yield rows(pa.array(["\n".join(rest)]), 0 if is_first and place in inside.value else 1)

        for batch in batches:
            files, starts = batch["file"].to_pylist(), batch["block"].to_numpy()
            changes = [k for k in range(1, len(batch)) if starts[k] != starts[k - 1] or files[k] != files[k - 1]]
            for a, b in zip([0, *changes], [*changes, len(batch)]):
                if (files[a], int(starts[a])) != place:
                    yield from last_piece()
                    place, rest, is_first = (files[a], int(starts[a])), [], True
                    is_inside = place in inside.value
                records, unfinished, is_inside = _cut_records(batch["value"].slice(a, b - a), is_inside)
                if rest:
                    records = pa.concat_arrays([pa.array(["\n".join([*rest, records[0].as_py()])]), records[1:]])
                rest = [records[-1].as_py()] if unfinished else []
                records = records[: len(records) - unfinished]
                if len(records) and is_first:
                    if place in inside.value and crossing:
                        yield rows(records[:1], 0)
                    if place in inside.value or place[1] == 0:  # the end of an earlier block's record, or the header
                        records = records[1:]
                    is_first = False
                if len(records) and not crossing:
                    yield rows(records, 1)
        yield from last_piece()

    schema = "record string, file string, block long, piece int"
    whole = lines.mapInArrow(lambda batches: cut(batches, False), schema)
    pieces = lines.mapInArrow(lambda batches: cut(batches, True), schema)
    # Within a block the end of an earlier record comes before the start of the next.
    in_order = Window.partitionBy("file").orderBy("block", "piece")
    numbered = pieces.withColumn("number", F.sum("piece").over(in_order))
    parts = F.sort_array(F.collect_list(F.struct("block", "piece", "record")))
    joined = numbered.groupBy("file", "number").agg(F.array_join(F.transform(parts, lambda p: p["record"]), "\n").alias("record"))
    return whole.select("record").union(joined.select("record"))


def read_catalog_csv(spark: SparkSession, path: str, schema: T.StructType = CATALOG_SCHEMA) -> DataFrame:
    """The rows of the headed CSV file(s) at ``path``, missing-value tokens as NULL; a malformed row is an error."""
    options = {k: str(v).lower() for k, v in _QUOTING.items()} | {"mode": "FAILFAST"}
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    rows = csv_records(spark, path).select(F.from_csv("record", ddl, options).alias("row")).select("row.*")
    return nullify_missing_tokens(rows)


def write_catalog_csv(df: DataFrame, path: str) -> None:
    """Writes listings as headed CSV in the layout ``read_catalog_csv`` reads."""
    (
        df.write.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", True)
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def ingest_catalog_csv(spark: SparkSession, csv_path: str, table_path: str) -> DataFrame:
    """Reads the catalog CSV once and keeps it as a Parquet table; returns the table."""
    return write_table(read_catalog_csv(spark, csv_path), table_path)


# What an ingested CSV of the listings table holds: the table, tokens as NULL.
CATALOG_CSV_INGEST_SQL = CATALOG_NO_TOKENS_SQL
