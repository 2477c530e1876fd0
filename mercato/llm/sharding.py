"""A uniform random shuffle of rows into shards whose sizes differ by at most one row.

Rows lie in source blocks. How many rows each block sends to each shard follows a
multivariate hypergeometric law if all orders of the corpus are equally likely, so
that matrix is drawn first. Each block then permutes its rows and deals them out by
its counts, the shards receive them, and each shard permutes what it got. The result
is one of all possible orders, each as likely as any other, with exact shard sizes.

Neither blocks nor shards are ever held by one task as a whole: a block's size is
bounded, and a shard is permuted in parts.
"""

from __future__ import annotations

import random
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARDS = 24
# Rows of a source block, and of a part of a shard, on average.
ROWS_TOGETHER = 20_000


def draw_hypergeometric(marked: int, total: int, drawn: int, draw: random.Random) -> int:
    """How many of ``drawn`` rows out of ``total`` are among the ``marked`` ones, for totals of any size.

    The law is summed up outwards from its mean, far enough that what is left out
    cannot be seen in double precision.
    """
    low, high = max(0, drawn - (total - marked)), min(drawn, marked)
    if low == high:
        return low
    mean = drawn * marked / total
    spread = 40 * (mean * (1 - marked / total) * (total - drawn) / max(1, total - 1)) ** 0.5 + 40
    low, high = max(low, int(mean - spread)), min(high, int(mean + spread) + 1)
    k = np.arange(low, high, dtype=float)
    rising = np.log((marked - k) * (drawn - k)) - np.log((k + 1) * (total - marked - drawn + k + 1))
    logs = np.concatenate([[0.0], np.cumsum(rising)])
    chance = np.cumsum(np.exp(logs - logs.max()))
    return low + int(np.searchsorted(chance, draw.random() * chance[-1], side="right"))


def communication_matrix(blocks: list[int], shards: list[int], seed: int) -> list[list[int]]:
    """Rows that each block sends to each shard, drawn uniformly for the given block and shard sizes."""
    draw, room, matrix = random.Random(seed), list(shards), []
    for size in blocks:
        left, space, row = size, sum(room), []
        for k, free in enumerate(room):
            sent = draw_hypergeometric(free, space, left, draw) if left else 0
            row.append(sent)
            room[k] -= sent
            left, space = left - sent, space - free
        matrix.append(row)
    return matrix


def _mixed(key: list[str], purpose: str, seed: int) -> Column:
    return F.xxhash64(F.lit(f"{purpose} {seed}"), *[F.col(c) for c in key])


def shuffle_to_shards(docs: DataFrame, key: list[str], shards: int = SHARDS, seed: int = 1) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot`` (from 0 without gaps within a shard), in random order.

    ``key`` names the columns that tell rows apart; the order follows from their values
    and the seed, so a repeated or recomputed run gives the same shards. Rows equal in
    the key are ordered by all their other columns; they may go to different shards. NULL is a
    value like others. With fewer rows than shards some shards stay empty. Columns
    named ``shard`` or ``slot`` are replaced, all others stay.
    """
    spark = docs.sparkSession
    at_least = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    total = docs.count()
    blocks = max(at_least, total // ROWS_TOGETHER)
    parts = max(1 + at_least // shards, total // shards // ROWS_TOGETHER)
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    placed = docs.select(*kept, F.pmod(_mixed(key, "block", seed), F.lit(blocks)).alias("__block"))

    # One number per block, and one per block and shard: bounded by the number of blocks.
    sizes = dict(placed.groupBy("__block").count().collect())
    shard_sizes = [total // shards + (k < total % shards) for k in range(shards)]
    matrix = communication_matrix([sizes[b] for b in sorted(sizes)], shard_sizes, seed)
    bounds = [(b, list(accumulate(row))) for b, row in zip(sorted(sizes), matrix)]
    bounds = F.broadcast(spark.createDataFrame(bounds, "__of long, __bounds array<long>"))

    ties = [F.xxhash64(*[F.col(c) for c in kept])]
    within = Window.partitionBy("__block").orderBy(_mixed(key, "deal", seed), *ties)

    def dealt(rows: DataFrame, order: Window) -> DataFrame:
        numbered = rows.withColumn("__place", F.row_number().over(order))
        passed = F.size(F.filter("__bounds", lambda bound: bound < F.col("__place")))
        part = F.pmod(_mixed(key, "part", seed), F.lit(parts)).alias("__part")
        return numbered.join(bounds, F.col("__block") == F.col("__of")).select(*rows.columns, passed.alias("shard"), part)

    # The sizes of the shards' parts need the keys only: rows equal in the key also share their part.
    keys = placed.select(*key, "__block")
    counts = dealt(keys, Window.partitionBy("__block").orderBy(_mixed(key, "deal", seed))).groupBy("shard", "__part").count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("__part")) - F.col("count")
    starts = counts.select(F.col("shard").alias("__shard"), F.col("__part").alias("__p"), before.alias("__start"))
    order = Window.partitionBy("shard", "__part").orderBy(_mixed(key, "slot", seed), *ties)
    arrived = dealt(placed, within).withColumn("__place", F.row_number().over(order))
    # As many rows as there are parts.
    return arrived.join(
        F.broadcast(starts), (F.col("shard") == F.col("__shard")) & (F.col("__part") == F.col("__p"))
    ).select(*kept, "shard", (F.col("__start") + F.col("__place") - 1).alias("slot"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's shard and slot, with its size and checksum."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    return shuffle_to_shards(docs, ["doc_id"]).select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
