"""Properties of stock allocation and histograms on random inputs made up by the test."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from mercato.operators import distribution
from mercato.operators.allocation import allocate

orders_strategy = st.lists(
    st.dictionaries(st.integers(1, 4), st.integers(1, 6), min_size=1, max_size=3), min_size=1, max_size=25
)
stock_strategy = st.dictionaries(st.integers(1, 4), st.one_of(st.none(), st.integers(-1, 15)), min_size=4, max_size=4)


def serial(orders: list[dict[int, int]], stock: dict[int, int | None]) -> list[bool]:
    left = dict(stock)
    out = []
    for need in orders:
        ok = all(left[p] is None or left[p] - q >= 0 for p, q in need.items())
        if ok:
            for p, q in need.items():
                if left[p] is not None:
                    left[p] -= q
        out.append(ok)
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(orders=orders_strategy, stock=stock_strategy)
def test_allocation_equals_serial_placement(spark, orders, stock):
    rows = [(i, i * 7 + 3, p, q) for i, need in enumerate(orders) for p, q in need.items()]
    demand = spark.createDataFrame(rows, "order_id long, seq long, product_id long, qty long")
    stock_df = spark.createDataFrame(list(stock.items()), "product_id long, stock_qty int")
    got = {r.order_id: r.accepted for r in allocate(demand, stock_df).collect()}
    want = serial(orders, stock)
    assert [got[i] for i in range(len(orders))] == want
    # Accepted orders never take more than the stock there was.
    for p, s in stock.items():
        if s is not None and s >= 0:
            taken = sum(need.get(p, 0) for need, ok in zip(orders, want) if ok)
            assert taken <= s


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.floats(-1e6, 1e6, allow_nan=False), min_size=1, max_size=60), parts=st.integers(1, 5))
def test_histogram_counts_sum_to_values_whatever_the_partitioning(spark, values, parts):
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(parts)
    rows = distribution.histogram(spark, df, "x", 7).collect()
    assert len(rows) == 7
    assert sum(r["count"] for r in rows) == len(values)
    assert all(r.lower <= r.upper for r in rows)
