"""Whitening of integer vectors by their principal components, from exact arithmetic.

Embeddings are first quantised to integers.  Then everything up to the components is exact:

1. One pass over the rows sums the scatter matrix in integers.
2. Its characteristic polynomial is computed modulo many primes, each by reduction to
   Hessenberg form in a task of its own, and put together by the Chinese remainder theorem.
3. All roots are real, so the sign changes of the shifted polynomial count the roots above any
   number.  Bisection isolates each root and then narrows it to ``FRACTION`` binary digits.
4. One step of inverse iteration with so exact a root gives the component, as the vector that
   the shifted matrix maps to (almost) nothing.  Equal roots get orthogonal vectors.

Nearly equal variances and large offsets thus cost no accuracy.  Only the matrix, of a size set
by the vectors' length, reaches the driver.  The steps 2 and 3 grow with the fourth power of
that length, which suits some hundred dimensions.

Rows whose vector is null, holds null, or has another length than most vectors are dropped.
Repeated rows count as often as they occur.  Components without variance are left out, so equal
vectors, a single one, or none give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from math import ceil, log2

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsentry.session import ship_package

#: Binary digits after the point to which the scatter matrix's roots are known.
FRACTION = 96
LIMB = 20  # bits; sums of 8192 products of two limbs are exact in double precision
BLOCK = 8192


def quantised(rows: DataFrame, vector: str, steps: int) -> DataFrame:
    """``vector`` as integers, ``steps`` to a unit, rounded down; rows with null or non-finite entries are dropped."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    kept = rows.where(F.col(vector).isNotNull() & finite)
    return kept.withColumn(vector, F.transform(vector, lambda c: F.floor(c.cast("double") * steps)))


# ---------------------------------------------------------------- exact sums

def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def gram(y: np.ndarray) -> np.ndarray:
    """The exact integer matrix ``y' y``."""
    total = np.zeros((y.shape[1], y.shape[1]), object)
    for at in range(0, len(y), BLOCK):
        limbs, rest = [], y[at:at + BLOCK]
        while np.abs(rest).max() >= 1 << LIMB:
            limbs.append(rest & ((1 << LIMB) - 1))
            rest = rest >> LIMB
        limbs = [limb.astype(float) for limb in (*limbs, rest)]
        for i, a in enumerate(limbs):
            for j, b in enumerate(limbs):
                total += (a.T @ b).astype(np.int64).astype(object) << LIMB * (i + j)
    return total


def _summed(rows: DataFrame, vector: str, product, width: int, kind: str) -> np.ndarray:
    """The sum over all rows of a symmetric matrix that ``product`` makes of a batch."""
    upper = np.triu_indices(width)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        total = sum(product(batch.column(0)) for batch in batches if batch.num_rows)
        if not isinstance(total, int):
            values = total[upper]
            values = list(map(Decimal, values)) if kind == "decimal(38,0)" else values
            table = {"cell": np.arange(len(values)), "value": values}
            arrow = {"cell": pa.int64(), "value": pa.decimal128(38, 0) if kind == "decimal(38,0)" else pa.float64()}
            yield pa.RecordBatch.from_arrays([pa.array(table[c], t) for c, t in arrow.items()], names=list(arrow))

    parts = rows.select(vector).mapInArrow(sums, f"cell long, value {kind}")
    found = {r.cell: r.value for r in parts.groupBy("cell").agg(F.sum("value").alias("value")).collect()}
    exact = kind == "decimal(38,0)"
    out = np.zeros((width, width), object if exact else float)
    for cell, (i, j) in enumerate(zip(*upper)):
        out[i, j] = out[j, i] = int(found[cell]) if exact else found[cell]
    return out


# ---------------------------------------------------------------- characteristic polynomial

def primes(number: int) -> list[int]:
    """The largest primes below 2^31."""
    found, candidate = [], (1 << 31) - 1
    while len(found) < number:
        odd, twos = candidate - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        # These bases decide every number below 3.2 * 10^9.
        if all(pow(b, odd, candidate) == 1 or any(pow(b, odd << k, candidate) == candidate - 1 for k in range(twos)) for b in (2, 3, 5, 7)):
            found.append(candidate)
        candidate -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients modulo ``p`` of the characteristic polynomial, constant term first."""
    h, d = (matrix % p).astype(np.int64), len(matrix)
    for k in range(d - 2):
        below = np.flatnonzero(h[k + 1:, k])
        if not len(below):
            continue
        pivot = k + 1 + below[0]
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factors = h[k + 2:, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2:] = (h[k + 2:] - factors[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2:] * factors % p).sum(axis=1)) % p
    # The polynomials of the leading blocks, each from those before it.
    leading = np.zeros((d + 1, d + 1), np.int64)
    leading[0, 0] = 1
    chain = np.zeros(0, np.int64)  # products of the entries below the diagonal, down to this row
    for k in range(d):
        if k:
            chain = np.append(chain, 1) * h[k, k - 1] % p
        weights = np.append(h[:k, k] * chain % p, h[k, k])
        leading[k + 1] = (np.roll(leading[k], 1) - (weights[:, None] * leading[:k + 1] % p).sum(axis=0)) % p
    return leading[d]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, constant term first, of a matrix without negative eigenvalues."""
    d = len(matrix)
    trace = sum(int(matrix[i, i]) for i in range(d))
    # Roots that are not negative have symmetric sums of at most (1 + mean root) ^ d.
    moduli = primes(ceil((d * log2(2 + trace // d) + 2) / 30.9) + 1)

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"p": batch["id"], "coefficients": [polynomial_modulo(matrix, int(p)) for p in batch["id"]]})

    tasks = min(len(moduli), spark.sparkContext.defaultParallelism)
    dealt = spark.createDataFrame(pd.DataFrame({"id": moduli})).repartition(tasks)
    rests = dealt.mapInPandas(reduce, "p long, coefficients array<long>").collect()
    product, total = 1, [0] * (d + 1)
    for row in rests:
        lift = pow(product, -1, row.p)
        total = [t + product * ((c - t) * lift % row.p) for t, c in zip(total, row.coefficients)]
        product *= row.p
    return [t - product if 2 * t > product else t for t in total]


# ---------------------------------------------------------------- roots and components

def roots_above(coefficients: list[int], at: int) -> int:
    """How many roots, all of them real, are larger than ``at``."""
    shifted = coefficients[::-1]
    for stop in range(len(shifted), 1, -1):
        for i in range(1, stop):
            shifted[i] += at * shifted[i - 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(coefficients: list[int], number: int, fraction: int = FRACTION) -> list[tuple[int, int]]:
    """``(root, multiplicity)`` of the largest positive roots, as multiples of ``2^-fraction``, rounded up.

    Roots that agree in all these digits count as equal.
    """
    d = len(coefficients) - 1
    scaled = [c << fraction * (d - i) for i, c in enumerate(coefficients)]
    top = 1 << max(1, (-scaled[d - 1]).bit_length())  # the sum of the roots is larger than each
    found, pending = [], [(0, top, roots_above(scaled, 0), 0)]
    while pending and sum(m for _, m in found) < number:
        low, high, above_low, above_high = pending.pop()
        if above_low == above_high:
            continue
        if above_low - above_high == 1:
            found.append((_narrow(scaled, low, high, above_high), 1))
        elif high - low == 1:
            found.append((high, above_low - above_high))
        else:
            middle = (low + high) // 2
            above = roots_above(scaled, middle)
            pending += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found


def _narrow(scaled: list[int], low: int, high: int, above: int) -> int:
    """The one root in ``(low, high]``; the polynomial's sign tells on which side of a number it lies."""
    while high - low > 1:
        middle, value = (low + high) // 2, 0
        for c in reversed(scaled):
            value = value * middle + c
        if value == 0:
            return middle
        if (value > 0) == (above % 2 == 0):
            high = middle
        else:
            low = middle
    return high


def null_vectors(matrix: np.ndarray, root: int, number: int, fraction: int = FRACTION) -> np.ndarray:
    """Orthonormal columns that ``matrix`` maps to ``root`` times themselves."""
    d = len(matrix)
    start = np.random.default_rng(d).integers(1 << 20, 1 << 21, (d, number)).astype(object)
    rows = np.concatenate([matrix << fraction, start << 2 * fraction], axis=1)
    for i in range(d):
        rows[i, i] -= root
    for k in range(d):
        pivot = k + max(range(d - k), key=lambda i: abs(rows[k + i, k]))
        rows[[k, pivot]] = rows[[pivot, k]]
        rows[k, k] = rows[k, k] or 1
        rows[k + 1:, k + 1:] -= rows[k + 1:, k, None] * rows[k, k + 1:] // rows[k, k]
    solved = np.zeros((d, number), object)
    for k in range(d - 1, -1, -1):
        solved[k] = ((rows[k, d:] << fraction) - rows[k, k + 1:d] @ solved[k + 1:]) // rows[k, k]
    largest = [max(map(abs, solved[:, j])) for j in range(number)]
    return np.linalg.qr(np.array([[x / m for x, m in zip(row, largest)] for row in solved]))[0]


@dataclass
class Whitening:
    """What whitening needs: counts and sums around ``base``, components as columns, and their variances."""

    base: np.ndarray
    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        mean = np.array([s / self.n for s in self.sums])
        return (vectors - self.base - mean) @ (self.components / np.sqrt(self.variances))

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """The squared length of ``n * vector - sum``; null if it is no 64-bit number."""
        y = vectors - self.base
        if len(self.base) * (2 * self.n * (int(np.abs(y).max(initial=0)) + 1)) ** 2 < 1 << 62:
            return ((self.n * y - self.sums.astype(np.int64)) ** 2).sum(axis=1).tolist()
        exact = ((self.n * y.astype(object) - self.sums) ** 2).sum(axis=1)
        return [x if x < 1 << 63 else None for x in exact]


def fit(rows: DataFrame, vector: str, number: int) -> Whitening | None:
    """The ``number`` largest components of the integer vectors, fewer if the rest have no variance."""
    first = rows.select(vector).first()
    if first is None or not first[0]:
        return None
    base, d = np.array(first[0], np.int64), len(first[0])
    ship_package(rows.sparkSession)

    def product(column: pa.Array) -> np.ndarray:
        y = _matrix(column, d) - base
        return gram(np.column_stack([np.ones(len(y), np.int64), y]))

    total = _summed(rows, vector, product, d + 1, "decimal(38,0)")
    n, sums = total[0, 0], total[0, 1:]
    scatter = n * total[1:, 1:] - np.outer(sums, sums)  # n^2 times the covariance
    roots = largest_roots(characteristic_polynomial(rows.sparkSession, scatter), number) if scatter.any() else []
    if not roots:
        return None
    components = np.concatenate([null_vectors(scatter, root, times) for root, times in roots], axis=1)[:, :number]
    exact = [root for root, times in roots for _ in range(times)][:number]
    trace = sum(scatter[i, i] for i in range(d)) << FRACTION
    return Whitening(base, n, sums, components, np.array([r / (n * n << FRACTION) for r in exact]), np.array([r / trace for r in exact]))


def whiten(rows: DataFrame, id_column: str, vector: str, number: int) -> DataFrame:
    """``id, component, n, deviation, whitened, explained, identity_error`` for each row and component.

    ``vector`` holds integers.  ``identity_error`` is the largest difference between the whitened
    rows' covariance and the identity, measured over all rows.
    """
    known = rows.where(F.col(vector).isNotNull() & F.forall(vector, lambda c: c.isNotNull()))
    lengths = known.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    known = known.where(F.size(vector) == (lengths.length if lengths else 0)).select(id_column, vector)
    kind = known.schema[id_column].dataType.simpleString()
    schema = (f"`{id_column}` {kind}, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    model = fit(known, vector, number)
    if model is None:
        return rows.sparkSession.createDataFrame([], schema)
    d, k = len(model.base), len(model.variances)

    def product(column: pa.Array) -> np.ndarray:
        white = model.whiten(_matrix(column, d))
        white = np.column_stack([np.ones(len(white)), white])
        return white.T @ white

    total = _summed(known, vector, product, k + 1, "double") / model.n
    error = float(np.abs(total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) - np.eye(k)).max())

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                vectors, m = _matrix(part.column(1), d), part.num_rows
                row = pa.array(np.repeat(np.arange(m), k))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(row), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), m)), pa.array(np.full(m * k, model.n)),
                     pa.array(model.deviations(vectors), pa.int64()).take(row), pa.array(model.whiten(vectors).ravel()),
                     pa.array(np.tile(model.explained, m)), pa.array(np.full(m * k, error))],
                    names=[id_column, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return known.mapInArrow(each, schema)
