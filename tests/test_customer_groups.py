"""Persons behind customer accounts, and customer segments."""

from __future__ import annotations

import numpy as np
import pytest

from mercato.operators.components import connected_components
from mercato.plans import customer_groups as groups
from tests.compare import assert_same_rows


def test_identities(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert_same_rows(groups.customer_identities(spark, folder), groups.CUSTOMER_IDENTITIES_SQL, folder)


def test_a_long_chain_of_emails_is_one_person(spark):
    # Accounts made up for the test: each shares one email with the account before it.
    rows = [(k, f" Mail{k + d}@Example.org") for k in range(40, 0, -1) for d in (0, 1)]
    rows += [(100, None), (101, "  "), (102, " "), (102, " "), (None, "mail5@example.org"), (103, "MÄIL1@example.org ")]
    found = {r.customer_id: (r.person_id, r.account_count) for r in groups.same_person(spark.createDataFrame(rows, "customer_id long, email string")).collect()}
    assert found == {k: (1, 41) for k in [*range(1, 41), 103]} | {k: (k, 1) for k in (100, 101, 102)}


def test_components_of_no_links(spark):
    assert connected_components(spark.createDataFrame([(1, 1), (None, 2)], "a long, b long")).count() == 0


def _points(rows):
    raw = np.array([[r.recency_days, np.log(r.order_count), np.log1p(max(float(r.total_spent), 0))] for r in rows])
    return (raw - raw.mean(0)) / np.where(raw.std(0) > 0, raw.std(0), 1)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_segments_are_near_their_centres(spark, request, folder):
    rows = groups.customer_segments(spark, request.getfixturevalue(folder)).collect()
    points, own = _points(rows), np.array([r.segment for r in rows])
    assert sorted(set(own)) == [1, 2, 3, 4, 5]
    centres = np.array([points[own == k].mean(0) for k in range(1, 6)])
    apart = ((points[:, None] - centres) ** 2).sum(2)
    assert (apart.argmin(1) + 1 == own).mean() >= 0.95
    # Plain k-means from many random starts does not do much better.
    draw, best = np.random.default_rng(0), np.inf
    for _ in range(40):
        tried = points[draw.choice(len(points), 5, replace=False)]
        for _ in range(30):
            near = ((points[:, None] - tried) ** 2).sum(2).argmin(1)
            tried = np.array([points[near == k].mean(0) if (near == k).any() else tried[k] for k in range(5)])
        best = min(best, ((points[:, None] - tried) ** 2).sum(2).min(1).sum())
    assert apart[np.arange(len(own)), own - 1].sum() <= 1.2 * best


def test_no_orders_give_no_segments(spark):
    activity = spark.createDataFrame([], "customer_id long, recency_days int, order_count long, total_spent decimal(22,2)")
    assert groups.segment_customers(activity).count() == 0
