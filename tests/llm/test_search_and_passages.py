"""Ranked search, whitening and repeated passages against brute force, on small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from mercato.llm import lexical_search, repeated_passages, whitening

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def ranking(docs: list, items: list, places: int) -> list[tuple]:
    """Every document's score for every item, straight from the formula."""
    bags = [(i, Counter(TERM.findall(lower(text)))) for i, text in docs]
    count, total = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    holding = Counter(term for _, b in bags for term in b)
    wanted: dict = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(TERM.findall(lower(text)))
    rows = []
    for item, held in wanted.items():
        scores = []
        for doc_id, bag in bags:
            m = 50 + 50 * bag.total() * count // max(total, 1)
            score = sum(
                math.floor(1000 * math.log((2.0 * count + 2) / (2.0 * holding[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 20 * m)) for t in held if t in bag
            )
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        rows += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:places], 1)]
    return sorted(rows, key=str)


@pytest.mark.parametrize("cells, block", [(4_000_000, 4_096), (30, 2)])
def test_search_matches_every_score(spark, monkeypatch, cells, block):
    monkeypatch.setattr(lexical_search, "CELLS_AT_ONCE", cells)
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", block)
    draw = random.Random(2)
    words = ["the", "The", "of", "É", "é", "naïve", "x1", "42", "zebra", "𝔘", "kiwi", "plum", "fig", "\x85"]
    texts = [draw.choice([" ", "-", "\n", "_"]).join(draw.choices(words, k=draw.choice([0, 1, 3, 8, 40]))) for _ in range(150)]
    texts += ["zebra kiwi"] * 60 + [None, "", " .,", "the " * 5_000 + "zebra"]
    docs = [*zip(draw.sample(range(1_000), len(texts)), texts), (5_000, "fig fig"), (5_000, "fig fig"), (None, "fig plum")]
    items = [(1, "The zebra, the KIWI"), (2, "é naïve x1"), (2, "plum"), (3, None), (4, "unheard"), (None, "42 of fig \x85"), (5, "zebra"), (5, "zebra")]
    tables = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'clash' AS score"), spark.createDataFrame(items, "item_id long, text string")
    found = lexical_search.search(*tables, places=7)
    assert sorted(map(tuple, found.collect()), key=str) == ranking(docs, items, 7)
    assert lexical_search.search(tables[0].limit(0), tables[1]).count() == 0
    assert lexical_search.search(tables[0], tables[1].limit(0)).count() == 0


def whitened(x: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    values, axes = np.linalg.eigh(np.cov(x, rowvar=False, bias=True))
    return (x - x.mean(0)) @ axes[:, ::-1][:, :count] / np.sqrt(values[::-1][:count]), values[::-1][:count] / values.sum()


def test_whitening_matches_floating_point(spark):
    draw = np.random.default_rng(1)
    vectors = (draw.normal(size=(400, 12)) * np.linspace(3, 0.2, 12)).astype("f4")
    odd = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [1e300] * 12]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(1_000 + k, v) for k, v in enumerate(odd)] + [(7, vectors[7].tolist()), (None, vectors[8].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 AS component")
    found = whitening.whiten(table).toPandas()
    x = np.floor(np.concatenate([vectors, vectors[7:9]]).astype(float) * 1024) + 100_000
    want, explained = whitened(x, 8)
    assert len(found) == 402 * 8 and set(found.n) == {402} and found.identity_error.nunique() == 1 and found.identity_error[0] < 1e-9
    for k in range(8):
        part = found[(found.component == k + 1) & (found.vec_id != 7)].set_index("vec_id").sort_index()
        got, expected = part.whitened[list(range(7)) + list(range(8, 400))].to_numpy(), np.delete(want[:400, k], 7)
        assert np.allclose(got * np.sign(got[0] * expected[0]), expected, atol=1e-9) and np.allclose(part.explained, explained[k])
    exact = {k: sum((402 * int(a) - int(s)) ** 2 for a, s in zip(x[k], x.sum(0))) for k in range(400)}
    assert all(exact[int(k)] == d for k, d in zip(found.vec_id, found.deviation) if k == k)


def test_whitening_of_equal_and_missing_variances(spark):
    # Two directions of equal variance, one smaller, one without any; very large numbers; a second length.
    corners = [[a, b, c / 4, 5.0] for a in (-1.0, 1.0) for b in (-1.0, 1.0) for c in (-1.0, 1.0)]
    table = lambda rows: spark.createDataFrame([*enumerate(rows)], "vec_id long, embedding array<double>")
    found = whitening.whiten(table(corners)).toPandas()
    assert found.component.max() == 3 and found.identity_error.max() < 1e-9
    assert np.allclose(found.groupby("component").explained.first(), np.array([16, 16, 1]) / 33)
    large = whitening.whiten(table([[2.0**40 * c for c in v] for v in corners] + [[1.0], [2.0]])).toPandas()
    assert large.identity_error.max() < 1e-9 and sorted(large.groupby("n").component.max()) == [1, 3]
    assert large[large.n == 8].deviation.isna().all()
    assert whitening.whiten(table(corners[:1] * 3)).count() == 0 and whitening.whiten(table(corners).limit(0)).count() == 0


def test_exact_polynomial_and_roots(spark):
    eigenvalues = [0, 0, 3, 3, 3, 10**12, 10**12 + 1]
    polynomial = [1]
    for e in eigenvalues:  # times (x - e)
        polynomial = [a - e * b for a, b in zip([0, *polynomial], [*polynomial, 0])]
    assert whitening.characteristic_polynomial(spark, np.diag(np.array(eigenvalues, object))) == polynomial
    roots, bits = whitening.largest_roots(polynomial, 7)
    assert [round(r / 2**bits) for r in roots] == eigenvalues[:1:-1]
    draw = np.random.default_rng(3).integers(-9, 9, (6, 6))
    assert np.allclose(whitening.characteristic_polynomial(spark, (draw @ draw.T).astype(object))[::-1], np.poly(draw @ draw.T))


def without_repeats(docs: list, size: int) -> list[tuple]:
    """Looks every window of words up among those of all documents."""
    words = [(doc_id, (text or "").encode().split()) for doc_id, text in docs]
    order = lambda doc_id: math.inf if doc_id is None else doc_id
    first: dict = {}
    for doc_id, w in words:
        for k in range(len(w) - size + 1):
            window = tuple(w[k : k + size])
            first[window] = min(first.get(window, math.inf), order(doc_id))
    rows = []
    for doc_id, w in words:
        gone = {i for k in range(len(w) - size + 1) if first[tuple(w[k : k + size])] < order(doc_id) for i in range(k, k + size)}
        rows.append((doc_id, len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("size, shard, automaton", [(3, 400, 5), (3, 1 << 20, 1 << 16), (13, 2_000, 50), (1, 300, 1)])
def test_repeated_passages_match_every_window(spark, monkeypatch, size, shard, automaton):
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", shard)
    monkeypatch.setattr(repeated_passages, "RANGE_BYTES", 3 * shard)
    monkeypatch.setattr(repeated_passages, "AUTOMATON_WORDS", automaton)
    monkeypatch.setattr(repeated_passages, "PASSAGE_WORDS", automaton)
    monkeypatch.setattr(repeated_passages, "WORDS_AT_ONCE", automaton)
    draw = random.Random(size)
    word = lambda: draw.choice(["a", "b", "É", "\x85", "𝔘x", "the", str(draw.randrange(60))])
    passages = [[word() for _ in range(draw.choice([2, 13, 14, 40]))] for _ in range(12)]
    texts = [draw.choice([" ", "\n ", "\t"]).join(w for _ in range(draw.randrange(6)) for w in draw.choice([*passages, [word(), word()]])) for _ in range(80)]
    texts += [texts[-1]] * 4 + [None, "", " \n", " ".join(word() for _ in range(3_000))]
    docs = [*zip(draw.sample(range(-50, 500), len(texts)), texts), (3, texts[0]), (3, texts[0]), (None, texts[1]), (None, texts[1])]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'clash' AS kept", "1 AS shard")
    found = repeated_passages.remove_repeated_passages(table, size)
    assert sorted(map(tuple, found.collect()), key=str) == without_repeats(docs, size)
    assert repeated_passages.remove_repeated_passages(table.limit(0), size).count() == 0
