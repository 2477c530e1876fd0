"""Mixing sources to target weights within a token budget.

Sources form a tree: domain, then language, then source. The budget flows down it:
each node shares its tokens among its children by weight. A child that has too little
text gives what it cannot use back to its siblings, and only what all of them cannot
use goes to the siblings of their parent. A leaf then fills its share from seeded
epochs: whole passes over its documents, and of the last pass, whose order the seed
shuffles, the first documents that fit. What leaves cannot fill that way is pooled among
siblings and lets some of them take one document more.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.session import materialize

LEVELS = ("domain", "lang", "source")
# The shuffled order of a leaf is cut into so many ranges, so that no leaf has to be summed up in one task.
RANGE_BITS = 10
# A table of leaf quotas with more rows than this is joined by a shuffle instead of a broadcast.
BROADCAST_LEAVES = 100_000

# A source this many times as large as the others are on average is a bulk source.
BULK_FACTOR = 4
DOMAIN_WEIGHTS = {"crawl": 1.0, "curated": 2.0}
LANGUAGE_WEIGHTS = {"en": 3.0}


# Characters of scripts that put no spaces between words: South-East Asian and East Asian ones.
_UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u2E80-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"


def word_tokens(text: Column) -> Column:
    """Tokens of a text as counted for the budget: words between white space, and every character of scripts without it."""
    return F.coalesce(F.regexp_count(text, F.lit(rf"[{_UNSPACED}]|[^\s{_UNSPACED}]+")), F.lit(0)).cast("long")


def _weight(column: str, weights: Mapping[str, float]) -> Column:
    """The weight of a node among its siblings: 1 unless it is given."""
    chosen = F.lit(1.0)
    for value, weight in weights.items():
        chosen = F.when(F.col(column) == value, F.lit(float(weight))).otherwise(chosen)
    return chosen


def leaf_quotas(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], budget: Column) -> DataFrame:
    """Adds ``quota``, each leaf's share of ``budget``, to ``leaves`` (the levels and ``capacity``, one row per leaf).

    Level by level, siblings with capacities c and weights w get min(c, r * w), with
    one rate r that uses up the parent's quota. With siblings in the order of c / w,
    r is the largest of (quota - capacities before) / (weights from here on).
    """
    shared = leaves.withColumn("quota", budget.cast("double"))
    for depth, level in enumerate(levels):
        parent, node = list(levels[:depth]), list(levels[: depth + 1])
        nodes = shared.groupBy(*node).agg(F.sum("capacity").cast("double").alias("c"), F.first("quota").alias("quota"))
        nodes = nodes.withColumn("w", _weight(level, weights.get(level, {}))).where("w > 0 AND c > 0")
        siblings = Window.partitionBy(*(parent or [F.lit(0)]))
        ranked = siblings.orderBy(F.col("c") / F.col("w"), *[F.col(c) for c in node])
        before = F.sum("c").over(ranked.rowsBetween(Window.unboundedPreceding, 0)) - F.col("c")
        onward = F.sum("w").over(ranked.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("rate", (F.col("quota") - before) / onward)
        nodes = nodes.withColumn("share", F.least("c", F.col("w") * F.greatest(F.max("rate").over(siblings), F.lit(0.0))))
        nodes = nodes.select(*[F.col(c).alias(f"__{c}") for c in node], "share")
        same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in node]
        shared = shared.join(F.broadcast(nodes) if depth == 0 else nodes, same, "inner").drop("quota", *[f"__{c}" for c in node])
        shared = shared.withColumnRenamed("share", "quota")
    return shared


def _order(epoch: Column, seed: int) -> Column:
    """A document's place in the shuffled order of an epoch."""
    return F.xxhash64(F.col("doc_id"), epoch, F.lit(seed))


def mix_sources(
    docs: DataFrame,
    levels: Sequence[str] = LEVELS,
    weights: Mapping[str, Mapping[str, float]] | None = None,
    budget_share: float = 0.5,
    most_epochs: int = 1,
    seed: int = 1,
) -> DataFrame:
    """The documents of a training mix: ``docs`` with the column ``epoch``, one row per use of a document.

    The budget is ``budget_share`` of all tokens. ``levels`` names the columns of the
    source tree from the root down, ``weights`` the weights of their values (1 if not
    given, 0 leaves a node out). No document is used more than ``most_epochs`` times. A
    leaf falls short of its quota by less than its next document. It takes that one too if
    this brings it closer to its quota and its siblings leave enough unused, shortest documents
    first; so siblings together never exceed their quotas.

    NULL is a value like others in a level. Documents without words cost nothing and
    stay with their neighbours in the order. Rows equal in leaf and ``doc_id`` are taken or
    left together. A leaf without any words gives none. A column named ``epoch`` is replaced. An empty table gives no rows.
    """
    weights = weights or {}
    levels = list(levels)
    counted = materialize(docs.select("doc_id", *levels, word_tokens(F.col("text")).alias("tokens")))
    leaves = materialize(counted.groupBy(*levels).agg(F.sum("tokens").alias("tokens")))
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    quotas = leaf_quotas(
        leaves.withColumn("capacity", F.col("tokens") * most_epochs), levels, weights, F.lit(total * budget_share)
    )
    quotas = quotas.select(
        *[F.col(c).alias(f"__{c}") for c in levels],
        F.floor(F.col("quota") / F.col("tokens") + 1e-9).cast("int").alias("passes"),
        F.col("quota"),
        F.col("tokens").alias("leaf_tokens"),
    ).withColumn("rest", F.greatest(F.col("quota") - F.col("passes") * F.col("leaf_tokens"), F.lit(0.0)))
    quotas = materialize(quotas.drop("quota", "leaf_tokens"))
    few = quotas.count() <= BROADCAST_LEAVES
    leaf = [f"__{c}" for c in levels]

    def with_leaf(df: DataFrame, table: DataFrame) -> DataFrame:
        return df.join(F.broadcast(table) if few else table, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in levels])

    # Where the last pass ends: first the range of the order, from sums per range, then the document in it.
    placed = with_leaf(counted, quotas).withColumn("place", _order(F.col("passes"), seed))
    placed = placed.withColumn("range", F.shiftright("place", 64 - RANGE_BITS))
    ranges = placed.groupBy(*leaf, "range").agg(F.sum("tokens").alias("tokens"), F.first("rest").alias("rest"))
    before = F.sum("tokens").over(Window.partitionBy(*leaf).orderBy("range")) - F.col("tokens")
    last = (
        ranges.withColumn("before", before)
        .where("before <= rest AND before + tokens > rest")
        .select(*[F.col(c).alias(f"{c}_") for c in leaf], F.col("range").alias("last_range"), "before")
    )
    same = [F.col(c).eqNullSafe(F.col(f"{c}_")) for c in leaf] + [F.col("range") == F.col("last_range")]
    in_last = placed.join(F.broadcast(last) if few else last, same)
    used = F.col("before") + F.sum("tokens").over(Window.partitionBy(*leaf).orderBy("place"))
    fits = F.col("used") <= F.col("rest")
    ends = in_last.withColumn("used", used).groupBy(*[F.col(c) for c in leaf]).agg(
        F.min(F.when(~fits, F.struct("place", "used"))).alias("next"),
        F.coalesce(F.max(F.when(fits, F.col("used"))), F.first("before")).alias("filled"),
    )
    ends = ends.select(*[F.col(c).alias(f"{c}_") for c in leaf], "next", "filled")
    cuts = quotas.join(ends, [F.col(c).eqNullSafe(F.col(f"{c}_")) for c in leaf], "left").select(
        *leaf,
        F.col("passes").alias("__passes"),
        F.col("next.place").alias("__end"),
        F.coalesce(F.col("rest") - F.col("filled"), F.lit(0.0)).alias("unused"),
        (F.col("next.used") - F.col("filled")).alias("size"),
    )
    siblings = Window.partitionBy(*(leaf[:-1] or [F.lit(0)]))
    closer = F.coalesce(F.col("size") < 2 * F.col("unused"), F.lit(False))
    wanted = F.sum(F.when(closer, F.col("size"))).over(siblings.orderBy("size", leaf[-1]).rowsBetween(Window.unboundedPreceding, 0))
    one_more = closer & (wanted <= F.sum("unused").over(siblings))
    cuts = materialize(cuts.select(*leaf, "__passes", "__end", one_more.alias("__one_more")))
    passes, end = F.col("__passes"), F.col("__end")
    place = _order(passes, seed)
    in_part = (end.isNull() | (place < end) | (F.col("__one_more") & (place == end))) & (passes < most_epochs)
    uses = passes + in_part.cast("int")
    kept = [c for c in docs.columns if c != "epoch"]
    return (
        with_leaf(docs, cuts)
        .withColumn("__uses", uses)
        .where("__uses > 0")
        .select(*kept, F.explode(F.sequence(F.lit(1), F.col("__uses"))).alias("epoch"))
    )


def with_domain(docs: DataFrame) -> DataFrame:
    """Adds ``domain``: crawl for bulk sources, curated for all others.

    A source is a bulk source if it has more than BULK_FACTOR times the tokens that the
    other sources have on average. NULL is a source like others.
    """
    sizes = materialize(docs.groupBy("source").agg(F.sum(word_tokens(F.col("text"))).alias("tokens")))
    total, sources = sizes.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.count("*")).first()
    is_bulk = F.col("tokens") * (sources - 1) > BULK_FACTOR * (F.lit(total) - F.col("tokens"))
    # A single source has no others to compare with.
    bulk = sizes.where(is_bulk & F.lit(sources > 1)).select(F.col("source").alias("__source"), F.lit(True).alias("__bulk"))
    bulk = F.broadcast(bulk) if sources <= BROADCAST_LEAVES else bulk
    named = docs.join(bulk, F.col("source").eqNullSafe(F.col("__source")), "left")
    return named.withColumn("domain", F.when(F.col("__bulk"), "crawl").otherwise("curated")).drop("__source", "__bulk")


def training_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Half of the corpus by tokens, mixed to target weights, with up to two uses of a document."""
    docs = with_domain(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    weights = {"domain": DOMAIN_WEIGHTS, "lang": LANGUAGE_WEIGHTS}
    return mix_sources(docs, weights=weights, budget_share=0.5, most_epochs=2).select("doc_id", *LEVELS, "epoch")
