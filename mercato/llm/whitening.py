"""Whitening of embeddings along exactly determined principal components.

Vectors are turned into whole numbers, so their sums and the scatter matrix n * sum(x x') -
sum(x) sum(x)' are exact. So is its characteristic polynomial: it is computed modulo many
primes, each by reduction to Hessenberg form, and put together by the Chinese remainder
theorem. A scatter matrix has real eigenvalues only, and for such polynomials the sign changes
of the coefficients tell exactly how many roots lie above a point. Bisection by that count
isolates the largest roots, however close or equal they are. Each component then follows
by inverse iteration: with an eigenvalue this precise, solving the all but singular system
leaves a vector of its null space.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator
from decimal import Decimal
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.session import materialize

COMPONENTS = 8
STEPS_PER_UNIT = 1024
OFFSET = 100_000
# Beyond this a double no longer tells neighbouring whole numbers apart.
LIMIT = 2**53 - OFFSET
# Rows whose products of 20-bit parts can be summed exactly in doubles.
ROWS_AT_ONCE = 8_192
# Bits to which an eigenvalue is determined, counted from its first one.
ROOT_BITS = 110


def whole_numbers(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """(``vec_id``, long matrix) of the sound vectors, in one piece for every length and block of rows."""
    lengths = batch["embedding"].value_lengths().to_numpy(zero_copy_only=False)
    for length in np.unique(lengths[lengths > 0]).astype(int).tolist():
        rows = np.nonzero(lengths == length)[0]
        for at in range(0, len(rows), ROWS_AT_ONCE):
            part = batch.take(pa.array(rows[at : at + ROWS_AT_ONCE]))
            # NULL entries become NaN here.
            x = np.floor(part["embedding"].flatten().to_numpy(zero_copy_only=False).reshape(-1, length).astype(float) * STEPS_PER_UNIT)
            sound = (np.abs(x) < LIMIT).all(axis=1)
            if sound.any():
                yield part["vec_id"].filter(pa.array(sound)), x[sound].astype(np.int64) + OFFSET


def exact_gram(x: np.ndarray) -> np.ndarray:
    """x' x in Python integers, from products of parts of 20 bits that doubles hold exactly."""
    parts = []
    while x.any():
        low = ((x + (1 << 19)) & ((1 << 20) - 1)) - (1 << 19)
        parts.append(low.astype(float))
        x = (x - low) >> 20
    total = np.zeros((parts[0].shape[1],) * 2, object)
    for i, a in enumerate(parts):
        for j, b in enumerate(parts):
            total += (a.T @ b).astype(np.int64).astype(object) << 20 * (i + j)
    return total


def _moments(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each vector length the sums of all products of two entries, where entry 0 is 1."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, x in whole_numbers(batch):
                gram = exact_gram(np.column_stack([np.ones(len(x), np.int64), x]))
                totals[x.shape[1]] = totals.get(x.shape[1], 0) + gram
        for length, total in totals.items():
            i, j = np.triu_indices(length + 1)
            values = pa.array([Decimal(v) for v in total[i, j]], pa.decimal128(38, 0))
            yield pa.record_batch({"length": pa.array([length] * len(i), pa.int32()), "i": i.astype(np.int32), "j": j.astype(np.int32), "value": values})

    summed = vectors.mapInArrow(sums, "length int, i int, j int, value decimal(38,0)").groupBy("length", "i", "j").agg(F.sum("value"))
    found: dict[int, np.ndarray] = {}
    for length, i, j, value in summed.collect():  # bounded by the vectors' length
        matrix = found.setdefault(length, np.zeros((length + 1,) * 2, object))
        matrix[i, j] = matrix[j, i] = int(value)
    return found


def _is_prime(n: int) -> bool:
    """For odd numbers below 3 * 10^9, where these four bases leave no doubt."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    return all(pow(b, odd, n) == 1 or any(pow(b, odd << k, n) == n - 1 for k in range(twos)) for b in (2, 3, 5, 7))


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """The coefficients of det(x I - matrix) modulo a prime below 2^31, lowest first."""
    h, size = (matrix % p).astype(np.int64), len(matrix)
    for j in range(size - 2):
        below = np.nonzero(h[j + 1 :, j])[0]
        if not len(below):
            continue
        # A similar matrix: swap the pivot into place, then clear what lies below it.
        pivot = j + 1 + below[0]
        h[[j + 1, pivot]] = h[[pivot, j + 1]]
        h[:, [j + 1, pivot]] = h[:, [pivot, j + 1]]
        factor = h[j + 2 :, j] * pow(int(h[j + 1, j]), -1, p) % p
        h[j + 2 :] = (h[j + 2 :] - factor[:, None] * h[j + 1] % p) % p
        h[:, j + 1] = (h[:, j + 1] + (h[:, j + 2 :] * factor % p).sum(axis=1)) % p
    # Row k holds the polynomial of the leading k x k block.
    leading = np.zeros((size + 1, size + 1), np.int64)
    leading[0, 0] = 1
    for k in range(size):
        leading[k + 1, 1:] = leading[k, :-1]
        factors, product = np.zeros(k + 1, np.int64), 1
        for i in range(k, -1, -1):
            factors[i] = int(h[i, k]) * product % p
            product = product * int(h[i, i - 1]) % p if i else 0
        leading[k + 1] = (leading[k + 1] - (factors[:, None] * leading[: k + 1] % p).sum(axis=0)) % p
    return leading[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """The exact coefficients of det(x I - matrix), lowest first, for a matrix without negative eigenvalues."""
    size = len(matrix)
    # The coefficients' sizes add up to the product of all (1 + eigenvalue), which is largest if all are equal.
    bits = size * (2 + int(np.trace(matrix)) // size).bit_length() + 2
    primes, n = [], 2**31 - 1
    while len(primes) * 30 < bits:
        primes += [n] * _is_prime(n)
        n -= 2
    shared = spark.sparkContext.broadcast(matrix)

    def residues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p in batch["p"].to_pylist():
                yield pa.record_batch({"p": pa.array([p]), "c": pa.array([polynomial_modulo(shared.value, p).tolist()])})

    images = spark.createDataFrame([(p,) for p in primes], "p long").mapInArrow(residues, "p long, c array<long>").collect()
    modulus = math.prod(primes)
    total = np.zeros(size + 1, object)
    for p, c in images:
        others = modulus // p
        total += np.array(c, object) * (others * pow(others, -1, p))
    return [c - modulus if 2 * c > modulus else c for c in (int(t) % modulus for t in total)]


def largest_roots(polynomial: list[int], count: int) -> tuple[list[int], int]:
    """The largest positive roots, falling and with repeats, in units of 2^-bits, and bits.

    ``polynomial`` has real roots only, none negative. Each root is rounded up.
    """
    zeros = next(k for k, c in enumerate(polynomial) if c)
    p = polynomial[zeros:]
    degree = len(p) - 1
    if not degree:
        return [], 0
    # No positive root is smaller than p[0] / p[1].
    bits = max(0, ROOT_BITS + abs(p[1]).bit_length() - abs(p[0]).bit_length())
    p = [c << bits * (degree - k) for k, c in enumerate(p)]

    def above(point: int) -> int:
        """How many roots lie above a point: the sign changes of the polynomial that is moved there."""
        moved = np.array(p[::-1], object)
        for k in range(degree):
            for i in range(1, degree + 1 - k):
                moved[i] += moved[i - 1] * point
        signs = [c > 0 for c in moved if c]
        return sum(a != b for a, b in zip(signs, signs[1:]))

    positive = lambda point: reduce(lambda value, c: value * point + c, reversed(p), 0) > 0
    roots, known = [], {0: degree, -p[-2] + 1: 0}  # the sum of all roots is above each of them
    for k in range(1, min(count, degree) + 1):
        low = max(point for point, n in known.items() if n >= k)
        high = min(point for point, n in known.items() if n < k)
        while high - low > 1 and known[low] - known[high] > 1:
            middle = (low + high) // 2
            known[middle] = above(middle)
            low, high = (middle, high) if known[middle] >= k else (low, middle)
        # A single root is left between them, or several within the last unit.
        is_above = known[high] % 2 == 0
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (low, middle) if positive(middle) == is_above else (middle, high)
        roots.append(high)
    return roots, bits


def _solved(matrix: np.ndarray, right: np.ndarray, bits: int) -> np.ndarray:
    """Solves a linear system in whole numbers that stand for multiples of 2^-bits."""
    a = np.column_stack([matrix, right])
    size = len(matrix)
    for j in range(size):
        pivot = j + max(range(size - j), key=lambda i: abs(a[j + i, j]))
        a[[j, pivot]] = a[[pivot, j]]
        a[j, j] = a[j, j] or 1  # singular to the last bit: any tiny number will do
        factor = (a[j + 1 :, j] << bits) // a[j, j]
        a[j + 1 :, j:] -= factor[:, None] * a[j, j:] >> bits
    x = np.zeros(size, object)
    for j in range(size - 1, -1, -1):
        x[j] = ((a[j, -1] << bits) - (a[j, j + 1 : size] * x[j + 1 :]).sum()) // a[j, j]
    return x


def components_of(scatter: np.ndarray, roots: list[int], bits: int) -> np.ndarray:
    """Unit eigenvectors of the given eigenvalues, as columns in double precision; equal eigenvalues get orthogonal ones."""
    size, extra = len(scatter), bits + 64
    found = np.zeros((size, 0))
    for k, root in enumerate(roots):
        draw = random.Random(k)
        v = np.array([draw.uniform(-1, 1) for _ in range(size)])
        # One unit above the upper end, so never on the eigenvalue itself.
        near = (scatter << extra) - np.diag([(root + 1) << 64] * size).astype(object)
        for _ in range(3):
            x = _solved(near, np.array([int(math.ldexp(c, 60)) << extra - 60 for c in v], object), extra)
            largest = max(map(abs, x))
            v = np.array([c / largest for c in x], float)
            for _ in range(2):
                v -= found @ (found.T @ v)
                v /= np.linalg.norm(v)
        found = np.column_stack([found, v])
    return found


def _whitened(vectors: DataFrame, moments: np.ndarray, components: int) -> DataFrame:
    spark, length = vectors.sparkSession, len(moments) - 1
    n, sums = moments[0, 0], moments[0, 1:]
    scatter = n * moments[1:, 1:] - np.outer(sums, sums)
    roots, bits = largest_roots(characteristic_polynomial(spark, scatter), components)
    trace = int(np.trace(scatter))
    spread = [root / (n * n << bits) for root in roots]
    axes = components_of(scatter, roots, bits) / np.sqrt(spread)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, x in whole_numbers(batch):
                if x.shape[1] != length:
                    continue
                exact = np.abs(x).max() < 2**62 // n and max(map(abs, sums)) < 2**62
                centred = x * n - sums.astype(np.int64) if exact else x.astype(object) * n - sums
                about = (centred.astype(float) ** 2).sum(axis=1)
                if about.max() < 2**62:
                    deviation = (centred * centred).sum(axis=1).tolist()
                else:
                    deviation = [d if d < 2**63 else None for d in (centred.astype(object) ** 2).sum(axis=1)]
                whitened = centred.astype(float) / n @ axes
                yield pa.record_batch({"vec_id": ids, "deviation": pa.array(deviation, pa.int64()), "whitened": pa.array(whitened.tolist(), pa.list_(pa.float64()))})

    projected = materialize(vectors.mapInArrow(project, "vec_id long, deviation long, whitened array<double>"))
    value = lambda i: F.get("whitened", F.lit(i))
    off = [F.abs(F.covar_pop(value(i), value(j)) - int(i == j)) for i in range(len(roots)) for j in range(i + 1)]
    error = projected.agg(F.array_max(F.array(*off)) if off else F.lit(0.0)).first()[0]
    share = F.array(*[F.lit(root / (trace << bits)) for root in roots]) if roots else F.array().cast("array<double>")
    return projected.select("vec_id", "deviation", F.posexplode("whitened").alias("i", "whitened")).select(
        "vec_id",
        (F.col("i") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(share, F.col("i")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every vector's coordinates along the principal components, each scaled to a variance of 1.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored. An entry c counts
    as floor(1024 c) + 100000. The result has a row for each vector and component, by falling
    variance: ``vec_id``, ``component`` (from 1), ``n`` (vectors fitted), ``deviation`` (sum of the
    squares of n x - S, exact; NULL beyond a long), ``whitened``, ``explained`` (share of the
    variance) and ``identity_error`` (how far the result's covariance is from the identity).

    Left out are vectors that are NULL, empty or hold a NULL or non-finite entry or one of
    2^53 / 1024 and more. Vectors of different lengths are fitted apart. Components without any
    variance do not exist, so a single vector, or equal ones only, give no rows. Repeated rows all count.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    nothing = rows.sparkSession.createDataFrame(
        [], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    return reduce(DataFrame.union, [_whitened(rows, m, components) for _, m in sorted(_moments(rows).items())] or [nothing])


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings along their eight leading components."""
    return whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
