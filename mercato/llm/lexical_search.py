"""Ranked lexical search: each item's best documents by a whole-number BM25.

The queries are a stated table of items, taken in blocks of bounded size; the documents
are all rows of the corpus. Of a document only its bag counts: how often it holds each
term of the items, and its relative length. Documents with equal bags have equal scores,
so they form one class. Classes are found by a hash and verified by comparing the bags,
each class is scored once, and only then do its members take their places by ascending id.
A class needs to name no more members than a ranking has places, so groups of copies
never gather anywhere, however large they are.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.session import materialize

PLACES = 50
# A block of items holds at most so many items, and ends after the item that brings it to so many terms.
BLOCK_ITEMS = 4_096
BLOCK_TERMS = 1_000_000
# Cells of the score table and term matches that a task works on at a time.
CELLS_AT_ONCE = 4_000_000
CLASS_PARTS = 16

# Letters and digits of ASCII, in lower case, and all bytes of other characters are kept; the rest parts terms.
_FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text: runs of ASCII letters and digits and of all characters beyond ASCII."""
    return text.translate(_FOLD).split()


class ItemBlock:
    """Some items: their ids, their vocabulary, and for each term the items that hold it."""

    def __init__(self, items: list[tuple[int | None, set[bytes]]]) -> None:
        self.ids = [item for item, _ in items]
        holders: dict[bytes, list[int]] = {}
        for k, (_, held) in enumerate(items):
            for term in held:
                holders.setdefault(term, []).append(k)
        self.vocabulary = {term: t for t, term in enumerate(holders)}
        self.starts = np.cumsum([0, *map(len, holders.values())])
        self.holders = np.fromiter((k for held in holders.values() for k in held), np.int64, self.starts[-1])


def item_blocks(items: DataFrame) -> Iterator[ItemBlock]:
    """The items in blocks. Rows of one ``item_id`` make up one item; NULL texts hold no terms."""
    rows = items.select(F.col("item_id").cast("long"), F.col("text").cast("binary").alias("text")).orderBy("item_id")
    block, size = [], 0
    for item, parts in groupby(rows.toLocalIterator(), key=lambda row: row.item_id):
        held = {term for row in parts for term in terms(bytes(row.text or b""))}
        block.append((item, held))
        size += len(held)
        if len(block) == BLOCK_ITEMS or size >= BLOCK_TERMS:
            yield ItemBlock(block)
            block, size = [], 0
    if size:
        yield ItemBlock(block)


def _bags(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(``doc_id``, ``n``, ``bag``): a text's number of terms, and its sorted vocabulary terms, each as term * 2^32 + occurrences."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            sizes, bags = [], []
            for text in batch["text"]:
                found = terms(text.as_py() or b"")
                sizes.append(len(found))
                bags.append(sorted((known[term] << 32) + times for term, times in Counter(found).items() if term in known))
            yield pa.record_batch({"doc_id": batch["doc_id"], "n": pa.array(sizes, pa.int64()), "bag": pa.array(bags, pa.list_(pa.int64()))})

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(of_batches, "doc_id long, n long, bag array<long>")


def _classes(bags: DataFrame, documents: int, terms_of_all: int, places: int) -> DataFrame:
    """(``m``, ``bag``, ``members``): each class of documents that score alike, with its first members by id."""
    length = F.expr(f"50 + CAST((50 * CAST(n AS DECIMAL(20, 0)) * {documents}L) div {terms_of_all}L AS LONG)")
    held = bags.where((F.size("bag") > 0) & F.col("doc_id").isNotNull()).select("doc_id", length.alias("m"), "bag")
    alike = ["hash", "m", "bag"]  # the hash brings equal bags together, the bags themselves verify it
    first = held.withColumn("hash", F.xxhash64("m", "bag"))
    # A large class is first thinned out in parts, so that no task sees more of it than the parts' first members.
    for part in (F.pmod(F.xxhash64("doc_id"), F.lit(CLASS_PARTS)), F.lit(0)):
        place = F.row_number().over(Window.partitionBy(*alike, "part").orderBy("doc_id"))
        first = first.withColumn("part", part).withColumn("place", place).where(F.col("place") <= places)
    return first.groupBy(*alike).agg(F.sort_array(F.collect_list("doc_id")).alias("members")).drop("hash")


def _best(rows: pa.Table, places: int) -> pa.Table:
    """The first rows of each item, by falling score and then by first member."""
    item, score, first = (rows[c].to_numpy() for c in ("item", "score", "first"))
    order = np.lexsort((first, -score, item))
    item = item[order]
    return rows.take(order[np.arange(len(order)) - np.searchsorted(item, item) < places])


def _score(classes: DataFrame, block: ItemBlock, weights: np.ndarray, places: int) -> DataFrame:
    """(``item_id``, ``score``, ``members``): the classes of each task that may have a place in an item's ranking."""
    # Both are bounded by the size of a block.
    shared = classes.sparkSession.sparkContext.broadcast((block, weights))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, weights = shared.value
        width = len(block.ids)
        step = max(1, CELLS_AT_ONCE // max(width, len(block.holders)))
        least = np.ones(width, np.int64)  # the score that a class needs to be of use
        best = None
        for batch in batches:
            for at in range(0, len(batch), step):
                part = batch.slice(at, step)
                bag, members = part["bag"], part["members"]
                packed, row = bag.flatten().to_numpy(), np.repeat(np.arange(len(part)), bag.value_lengths().to_numpy())
                term, times, m = packed >> 32, packed & 0xFFFFFFFF, part["m"].to_numpy()[row]
                worth = weights[term] * (1_000_000_000 * times // (1_000 * times + 20 * m))
                # Every term of a class counts for all items that hold it.
                holders = np.diff(block.starts)[term]
                ends = np.cumsum(holders)
                place = np.arange(ends[-1]) + np.repeat(block.starts[term] - ends + holders, holders)
                scores = np.zeros((len(part), width), np.int64)
                np.add.at(scores.reshape(-1), np.repeat(row * width, holders) + block.holders[place], np.repeat(worth, holders))
                found, item = np.nonzero(scores >= least)
                first = members.flatten().to_numpy()[np.cumsum([0, *members.value_lengths().to_numpy()[:-1]])]
                rows = pa.table({"item": item, "score": scores[found, item], "first": first[found], "members": members.take(pa.array(found))})
                best = _best(rows if best is None else pa.concat_tables([best, rows]), places)
                item, score = best["item"].to_numpy(), best["score"].to_numpy()
                full = np.bincount(item, minlength=width) == places
                lowest = np.full(width, np.iinfo(np.int64).max)
                np.minimum.at(lowest, item, score)
                least = np.where(full, lowest, 1)
        if best is not None:
            ids = pa.array(block.ids, pa.int64()).take(pa.array(best["item"].to_numpy()))
            yield from pa.table({"item_id": ids, "score": best["score"], "members": best["members"]}).to_batches(10_000)

    return classes.mapInArrow(of_batches, "item_id long, score long, members array<long>")


def _search_block(docs: DataFrame, block: ItemBlock, places: int) -> DataFrame:
    bags = materialize(_bags(docs, block.vocabulary))
    total = bags.agg(F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    # At most one row for each term of the block.
    holding = bags.select(F.explode("bag").alias("term")).groupBy(F.shiftright("term", 32).alias("term")).count()
    weight = F.floor(1000 * F.log(F.lit(2.0 * total.documents + 2) / (2.0 * F.col("count") + 1)))
    weights = np.zeros(len(block.vocabulary), np.int64)
    for term, value in holding.select("term", weight).collect():
        weights[term] = value
    scored = _score(_classes(bags, total.documents, max(total.terms, 1), places), block, weights, places)
    members = scored.select("item_id", "score", F.explode("members").alias("doc_id"))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return members.withColumn("rank", rank).where(F.col("rank") <= places).select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, places: int = PLACES) -> DataFrame:
    """(``item_id``, ``rank``, ``doc_id``, ``score``): the best documents of every item, those that score above 0.

    A term's weight falls with the number of documents that hold it; its occurrences count
    less and less, the more so in long documents. Equal scores go by ascending ``doc_id``.
    NULL texts have no terms. Repeated rows of documents are documents of their own.
    A document without an id counts in all statistics, but cannot be named in a ranking. Other
    columns are ignored.
    """
    found = [_search_block(docs, block, places) for block in item_blocks(items)]
    nothing = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.union, found) if found else nothing


def benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 50 documents that are most like each benchmark item, among all documents."""
    return search(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
