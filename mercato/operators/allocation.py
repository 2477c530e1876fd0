"""Serial stock allocation, computed in parallel rounds with the exact serial answer.

Orders are placed one at a time in a given sequence; an order is accepted only
if, for every product it names, the stock left after all earlier *accepted*
orders covers its demand. An order refused for stock consumes nothing, so a
later order may still fit: the rule is inherently sequential.

Two facts make it parallel:

1. A product whose total demand over all candidate orders fits its stock can
   never refuse anyone. Only the other, *contended* products take part; an
   order naming none of them is accepted at once.
2. For an undecided order, the demand of earlier accepted orders is a lower
   bound on what was taken before it, and the demand of earlier orders not
   yet refused is an upper bound. If the upper bound leaves room on every
   product it names, the order is accepted; if the lower bound leaves no room
   on one of them, it is refused. Otherwise it waits for the next round.

The earliest undecided order always has every earlier order decided, so both
bounds meet and it is decided: each round makes progress and the fixed point
is the serial answer. Rounds usually settle thousands of orders at once, and a
settled order is carried for one more round at most: an accepted one until its
demand is added to what was taken before the undecided orders after it. The
running sums per product use ``sums_before``, which spreads a hot product over
many tasks, and each round's state is checkpointed to cut the lineage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.operators.prefix import sums_before, with_chunks
from mercato.session import materialize

UNKNOWN, ACCEPTED, REFUSED = 0, 1, 2


def contended_products(demand: DataFrame, stock: DataFrame) -> DataFrame:
    """(product_id, stock_qty) of products whose total demand exceeds their stock.

    A NULL stock never refuses, so such products are never contended.
    """
    totals = demand.groupBy("product_id").agg(F.sum("qty").alias("__total"))
    return (
        totals.join(stock.where(F.col("stock_qty").isNotNull()), "product_id")
        .where(F.col("__total") > F.col("stock_qty"))
        .select("product_id", "stock_qty")
    )


def allocate(
    demand: DataFrame,
    stock: DataFrame,
    order_key: str = "order_id",
    seq: str = "seq",
) -> DataFrame:
    """(order_key, accepted) for every order in ``demand``, by serial placement in ``seq`` order.

    ``demand`` has one row per (order, product): ``order_key``, ``seq`` (a whole
    number, unique per order), ``product_id`` and ``qty`` > 0. ``stock`` has one
    row per product: ``product_id``, ``stock_qty`` (NULL for unlimited). Products
    may be told apart by a value of any type that can be compared.
    """
    # Read for the totals, the contended lines and the list of orders; computed once.
    demand = materialize(demand.select(order_key, seq, "product_id", "qty"))
    contended = contended_products(demand, stock)
    lines = demand.join(contended, "product_id").withColumns({"__status": F.lit(UNKNOWN), "__taken": F.lit(0).cast("long")})
    state = with_chunks(lines, seq).checkpoint()
    verdicts = []
    while not state.where(F.col("__status") == UNKNOWN).isEmpty():
        state = _settle_round(state, order_key, seq).checkpoint()
        verdicts.append(state.where(F.col("__status") != UNKNOWN).select(order_key, "__status"))
        # Refused orders take nothing, so later rounds need not carry them.
        state = state.where(F.col("__status") != REFUSED)

    decided = reduce(DataFrame.union, verdicts, state.select(order_key, "__status").limit(0))
    decided = decided.groupBy(order_key).agg(F.max("__status").alias("__status"))
    orders = demand.select(order_key).distinct()
    return orders.join(decided, order_key, "left").select(
        order_key, F.coalesce(F.col("__status") == ACCEPTED, F.lit(True)).alias("accepted")
    )


def _settle_round(state: DataFrame, order_key: str, seq: str) -> DataFrame:
    """The undecided lines of ``state`` with what was surely taken before them and, where it is clear, a verdict.

    Accepted lines, which the round before decided, are added to ``__taken`` and left out.
    """
    qty, undecided = F.col("qty"), F.col("__status") == UNKNOWN
    before = {"__accepted": F.when(~undecided, qty).otherwise(0), "__open": F.when(undecided, qty).otherwise(0)}
    lines = sums_before(state, ["product_id"], seq, before).where(undecided)
    lines = lines.withColumn("__taken", F.col("__taken") + F.col("__accepted"))
    fits_surely = (F.col("__taken") + F.col("__open") + qty <= F.col("stock_qty")).cast("int")
    fails_surely = (F.col("__taken") + qty > F.col("stock_qty")).cast("int")
    # All lines of an order share its verdict: one window over the order's lines.
    per_order = Window.partitionBy(order_key)
    verdict = (
        F.when(F.max(fails_surely).over(per_order) == 1, F.lit(REFUSED))
        .when(F.min(fits_surely).over(per_order) == 1, F.lit(ACCEPTED))
        .otherwise(F.lit(UNKNOWN))
    )
    return lines.withColumn("__status", verdict).drop("__accepted", "__open")
