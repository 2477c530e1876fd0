"""SimHash near-duplicates, found with a pigeonring filter.

A document's fingerprint takes, bit by bit, the majority over the hashes of its
word shingles. Two fingerprints within ``max_bits`` differing bits are linked.

Finding them: the 64 bits form a ring of ``max_bits + 1`` segments. If two
fingerprints differ in at most ``max_bits`` bits, some segment starts a chain in
which the first n segments together differ in at most n * max_bits / segments
bits, for every n. So the first segment is equal and the first two differ in at
most one bit, which makes an equality key: one side states its segment pair, the
other states its pair and all pairs one flipped bit away. The longer chains prune
what the key lets through, and the last of them is the full Hamming check.

Groups of near copies stay cheap: every probe is first compared with its bucket's
smallest fingerprint only. Where that already joins a bucket's members into one
component, no pairs inside the bucket are formed; elsewhere only pairs from
different components are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators.components import connected_components
from mercato.session import materialize

SEED = 42
# Shingle hashes turned into bits at a time, so one very long text needs little memory.
HASHES_AT_ONCE = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text as an unsigned number; 0 for NULL or a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[min(shingle_words, len(words)) - 1 :]
    pieces = (joined[s:e] for s, e in zip(starts.tolist(), last.tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(SEED)), np.uint64, len(last))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[at : at + HASHES_AT_ONCE].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.add.reduce(np.unpackbits(part, axis=1), axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(``doc_id``, ``fingerprint`` long) for every row; the long holds the 64 bits as they are."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((text_fingerprint(t.as_py(), shingle_words) for t in batch["text"]), np.uint64, len(batch))
            yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": pa.array(prints.view(np.int64))})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        of_batches, "doc_id long, fingerprint long"
    )


def _segments(count: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of each segment of the ring."""
    edges = [round(i * 64 / count) for i in range(count + 1)]
    return [(low, high - low) for low, high in zip(edges, edges[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _chain_masks(count: int) -> list[list[int]]:
    """For each start, the bits of the chains of 1, 2, ... segments."""
    bits = [((1 << width) - 1) << low for low, width in _segments(count)]
    return [[_signed(sum(bits[(i + k) % count] for k in range(n))) for n in range(1, count + 1)] for i in range(count)]


def _within_chains(max_bits: int) -> F.Column:
    """Whether fingerprints ``x`` and ``y`` stay within every budget of the chain that starts at ``start``."""
    count = max_bits + 1
    masks = _chain_masks(count)
    differing = F.col("x").bitwiseXOR(F.col("y"))
    held = F.lit(True)
    for n in range(1, count + 1):
        mask = F.element_at(F.array(*[F.lit(masks[i][n - 1]) for i in range(count)]), F.col("start") + 1)
        held = held & (F.bit_count(differing.bitwiseAND(mask)) <= n * max_bits // count)
    return held


def near_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (``a``, ``b``) that join all fingerprints within ``max_bits`` bits into their components.

    ``prints`` has distinct values in the long column ``fingerprint``. Two
    fingerprints are in one component of the returned links exactly if a path of
    such near pairs joins them. Not every near pair has a link of its own.
    """
    if not 0 <= max_bits <= 15:
        raise ValueError("max_bits must lie between 0 and 15")
    count = max_bits + 1
    if count == 1:
        return prints.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    masks = _chain_masks(count)
    value = F.col("fingerprint")
    # The first two segments of each chain: stated as they are, and probed with up to one bit flipped in the second.
    stated = F.array(*[F.struct(F.lit(i).alias("start"), value.bitwiseAND(F.lit(masks[i][1])).alias("pair")) for i in range(count)])
    flips = []
    for i in range(count):
        low, width = _segments(count)[(i + 1) % count]
        for flip in [0, *(_signed(1 << bit) for bit in range(low, low + width))]:
            flips.append((i, masks[i][1], flip))
    probed = F.array(
        *[F.struct(F.lit(i).alias("start"), value.bitwiseAND(F.lit(m)).bitwiseXOR(F.lit(f)).alias("pair")) for i, m, f in flips]
    )
    buckets = prints.select(value.alias("x"), F.inline(stated))
    probes = prints.select(value.alias("y"), F.inline(probed))
    key = ["start", "pair"]
    # Probes that meet a smaller fingerprint. Each near pair meets in both roles, so this loses none.
    met = materialize(
        probes.join(buckets.groupBy(*key).agg(F.min("x").alias("x")), key).where("x < y")
    )
    to_first = met.where(_within_chains(max_bits)).select(F.col("x").alias("a"), F.col("y").alias("b")).distinct()
    first = materialize(to_first)
    found = connected_components(first)

    def labelled(df: DataFrame, node: str) -> DataFrame:
        return (
            df.join(found.withColumnRenamed("node", node), node, "left")
            .withColumn("component", F.coalesce("component", node))
        )

    members = materialize(labelled(buckets.join(met.select(*key).distinct(), key, "left_semi"), "x"))
    main = members.groupBy(*key, "component").count().groupBy(*key).agg(
        F.max_by("component", F.struct("count", "component")).alias("main")
    )
    # Pairs from different components: at least one end lies outside its bucket's main component.
    left = members.join(main, key).select(*key, "x", F.col("component").alias("of_x"), (F.col("component") != F.col("main")).alias("x_aside"))
    right = labelled(met.drop("x"), "y").join(main, key).select(
        *key, "y", F.col("component").alias("of_y"), (F.col("component") != F.col("main")).alias("y_aside")
    )
    apart = (F.col("x") < F.col("y")) & (F.col("of_x") != F.col("of_y")) & _within_chains(max_bits)
    across = left.where("x_aside").join(right, key).where(apart).union(
        left.where("NOT x_aside").join(right.where("y_aside"), key).where(apart)
    )
    return first.union(across.select(F.col("x").alias("a"), F.col("y").alias("b")))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Each document's fingerprint and near-duplicate component.

    Returns (``doc_id``, ``fingerprint`` long, ``component_id``), where
    ``component_id`` is the smallest ``doc_id`` reachable over links of at most
    ``max_bits`` bits. Texts that are NULL, empty or without words have the
    fingerprint 0 and are linked like any other; a text of fewer words than a
    shingle is one shingle. A repeated ``doc_id`` keeps its rows. Rows without an id
    never name a component; a fingerprint that only such rows have is linked with nothing. An empty table
    gives an empty result. Other columns are ignored.
    """
    prints = materialize(fingerprints(docs, shingle_words))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    links = near_links(distinct.select("fingerprint"), max_bits)
    for end in ("a", "b"):  # from here on a fingerprint goes by the smallest id of its documents
        names = distinct.select(F.col("fingerprint").alias(end), F.col("least").alias("name"))
        links = links.join(names, end).drop(end).withColumnRenamed("name", end)
    found = connected_components(links).withColumnRenamed("node", "least")
    named = distinct.join(found, "least", "left").select("fingerprint", F.coalesce("component", "least").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` without near copies: of each component the document with the smallest id stays.

    Rows that repeat a kept ``doc_id`` stay too, as do rows without an id.
    """
    dropped = near_duplicates(docs, shingle_words, max_bits).where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")


def simhash_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprints (16 hexadecimal digits) and near-duplicate components of all documents."""
    found = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), shingle_words=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
