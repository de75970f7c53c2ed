"""Whitening of embeddings by their principal components, from an exact characteristic polynomial.

Entries count in whole steps of 1/256, so the scatter matrix holds whole numbers and so does its characteristic
polynomial. The tasks reduce the matrix to Hessenberg form modulo one prime each; Chinese remaindering joins their
polynomials into the exact one. All of its roots are real, hence the sign changes of its coefficients after a shift by c
count the roots above c, and halving intervals gives each root to any precision. Inverse iteration in long decimals then
finds the null space of the matrix minus a root, which is the component. Only sums whose number depends on the length of
the vectors reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal, localcontext
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

STEPS = 256
COMPONENTS = 4

#: Bits to which the sum of all roots, and so each root, is known.
ROOT_BITS = 192

#: Decimal places of the arithmetic that finds components.
PLACES = 70

#: Sums are added up in two parts so that none outgrows a decimal of 38 places.
PART = 10**18

SCHEMA = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def whole_steps(vector: Column) -> Column:
    """A vector's entries in steps of 1/256, rounded down. Null if the vector or an entry is null or not finite."""
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS)))


def matrix(lists: pa.ListArray) -> np.ndarray:
    """Lists of equal lengths as the rows of a matrix."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def products(x: np.ndarray) -> np.ndarray:
    """The exact sums over all rows of the products of each two columns, as Python integers."""
    total = np.zeros((x.shape[1],) * 2, object)
    for at in range(0, len(x), 4096):
        rest, digits = x[at : at + 4096], []
        while rest.min(initial=0) <= -(2**20) or rest.max(initial=0) >= 2**20:
            digits.append((rest & (2**20 - 1)).astype(float))
            rest = rest >> 20
        digits.append(rest.astype(float))
        # 4096 products of two numbers below 2^20 add up to less than 2^53, so floating point is exact
        for i, one in enumerate(digits):
            for j, other in enumerate(digits):
                total += (one.T @ other).astype(np.int64).astype(object) << 20 * (i + j)
    return total


def scatter_sums(vectors: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of vectors, sums of their entries and of the products of entries, over the column ``x``.

    Where lengths differ, only the most frequent one counts, among equally frequent ones the smallest.
    """

    def run(batches):
        sums = {}
        for batch in batches:
            lists = batch.column("x")
            lengths = lists.value_lengths().to_numpy()
            for length in np.unique(lengths).tolist():
                x = matrix(lists.filter(pa.array(lengths == length)))
                x = np.hstack([np.ones((len(x), 1), np.int64), x])
                sums[length] = sums.get(length, 0) + products(x)
        for length, total in sums.items():
            i, j = np.triu_indices(length + 1)
            high, low = zip(*(divmod(v, PART) for v in total[i, j]))
            parts = [pa.array(map(Decimal, part), pa.decimal128(38)) for part in (high, low)]
            yield pa.RecordBatch.from_arrays([pa.array([length] * len(i), pa.int32()), pa.array(i, pa.int32()), pa.array(j, pa.int32()), *parts], ["length", "i", "j", "high", "low"])

    rows = vectors.select("x").mapInArrow(run, "length int, i int, j int, high decimal(38,0), low decimal(38,0)")
    sums = rows.groupBy("length", "i", "j").agg(F.sum("high").alias("high"), F.sum("low").alias("low"))
    most = sums.where("i = 0 and j = 0").orderBy(F.desc("high"), F.desc("low"), "length").first()
    if most is None:
        return 0, np.zeros(0, object), np.zeros((0, 0), object)
    total = np.zeros((most.length + 1,) * 2, object)
    for row in sums.where(F.col("length") == most.length).collect():
        total[row.i, row.j] = total[row.j, row.i] = int(row.high) * PART + int(row.low)
    return total[0, 0], total[0, 1:], total[1:, 1:]


def primes(count: int) -> list[int]:
    """The largest primes below 2^31, whose products fit into 64 bits."""
    found, top = [], 2**31
    small = [p for p in range(3, isqrt(top) + 1, 2) if all(p % q for q in range(3, isqrt(p) + 1, 2))]
    while len(found) < count:
        odd = np.ones(2**15, bool)  # stands for top - 1, top - 3, ...
        for p in small:
            odd[((top - 1) % p * (p + 1) // 2) % p :: p] = False
        found += (top - 1 - 2 * np.flatnonzero(odd)).tolist()
        top -= 2**16
    return found[:count]


def polynomial_mod(m: np.ndarray, p: int) -> list[int]:
    """Coefficients, from the constant one up, of the characteristic polynomial of ``m`` modulo the prime ``p``."""
    h, d = (m % p).astype(np.int64), len(m)
    for k in range(1, d - 1):
        nonzero = np.flatnonzero(h[k:, k - 1])
        if not len(nonzero):
            continue
        pivot = k + nonzero[0]
        h[[k, pivot]] = h[[pivot, k]]
        h[:, [k, pivot]] = h[:, [pivot, k]]
        factors = h[k + 1 :, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1 :] = (h[k + 1 :] - factors[:, None] * h[k]) % p
        h[:, k] = (h[:, k] + (h[:, k + 1 :] * factors % p).sum(1)) % p
    found = np.zeros((d + 1, d + 1), np.int64)
    found[0, 0] = 1
    for k in range(d):
        below, weights = 1, [int(h[k, k])]
        for i in range(k, 0, -1):
            below = below * int(h[i, i - 1]) % p
            weights.append(int(h[i - 1, k]) * below % p)
        found[k + 1, 1:] = found[k, :-1]
        found[k + 1] = (found[k + 1] - (found[k::-1] * np.array(weights)[:, None] % p).sum(0)) % p
    return found[d].tolist()


def characteristic_polynomial(spark: SparkSession, m: np.ndarray) -> list[int]:
    """Exact coefficients, from the constant one up, for a matrix of whole numbers without negative eigenvalues."""
    d = len(m)
    # the sizes of all coefficients add up to the product of 1 + eigenvalue, at most the power of its mean
    bits = 2 + d * (1 + int(np.trace(m)) // d).bit_length()
    moduli = primes(bits // 30 + 1)

    def run(batches):
        for batch in batches:
            chosen = [moduli[k] for k in batch.column("id").to_pylist()]
            yield pa.RecordBatch.from_pydict({"p": chosen, "rest": [polynomial_mod(m, p) for p in chosen]})

    parts = spark.range(len(moduli)).mapInArrow(run, "p long, rest array<long>").collect()
    modulus, found = 1, [0] * (d + 1)
    for p, rest in parts:
        inverse = pow(modulus, -1, p)
        found = [c + modulus * ((r - c) * inverse % p) for c, r in zip(found, rest)]
        modulus *= p
    return [c - modulus if 2 * c > modulus else c for c in found]


def largest_roots(polynomial: list[int], count: int) -> list[int]:
    """The ``count`` largest roots, with multiplicity and rounded up, of a polynomial with only real roots."""

    def above(c: int) -> int:
        shifted = list(polynomial)
        for i in range(len(shifted)):
            for k in range(len(shifted) - 2, i - 1, -1):
                shifted[k] += c * shifted[k + 1]
        signs = [v > 0 for v in shifted if v]
        return sum(a != b for a, b in zip(signs, signs[1:]))

    def value(c: int) -> int:
        total = 0
        for a in reversed(polynomial):
            total = total * c + a
        return total

    top = 1 + max(0, -polynomial[-2])  # more than the sum of all roots, none of which is negative
    counts, found = {0: above(0), top: 0}, []
    for k in range(min(count, counts[0])):
        low = max(c for c, n in counts.items() if n > k)
        high = min(c for c, n in counts.items() if n <= k)
        while high - low > 1:
            middle = (low + high) // 2
            if (counts[low], counts[high]) == (k + 1, k):  # one root is left, and the sign tells on which side it lies
                sign = value(middle) * (-1) ** k
                counts[middle] = k + (sign < 0)
            else:
                counts[middle] = above(middle)
            low, high = (middle, high) if counts[middle] > k else (low, middle)
        found.append(high)
    return found


def _solved(m: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The solution v of m v = b, by elimination. Where ``m`` is singular, a tiny pivot takes the place of zero."""
    rows = np.column_stack([m, b])
    tiny = max(abs(m).max(), Decimal(1)).scaleb(-PLACES)
    for k in range(len(rows)):
        pivot = k + int(np.argmax(abs(rows[k:, k])))
        rows[[k, pivot]] = rows[[pivot, k]]
        rows[k, k] = rows[k, k] or tiny
        rows[k + 1 :, k:] -= np.outer(rows[k + 1 :, k] / rows[k, k], rows[k, k:])
    for k in reversed(range(len(rows))):
        rows[k, -1] = (rows[k, -1] - rows[k, k + 1 : -1] @ rows[k + 1 :, -1] if k + 1 < len(rows) else rows[k, -1]) / rows[k, k]
    return rows[:, -1]


def components(m: np.ndarray, roots: list[Decimal]) -> np.ndarray:
    """One unit eigenvector per eigenvalue of ``m``, orthogonal to each other also where eigenvalues repeat."""
    start, found = np.random.default_rng(1), []
    with localcontext(prec=PLACES):
        exact = np.array([[Decimal(v) for v in row] for row in m.tolist()])
        for root in roots:
            v = np.array([Decimal(x) for x in start.integers(1, 1000, len(m)).tolist()])
            for _ in range(2):
                v = _solved(exact - np.diag([root] * len(m)), v)
                for other in found:
                    v = v - other * (v @ other)
                v = v / (v @ v).sqrt()
            found.append(v)
    return np.array(found).astype(float)


@dataclass
class Whitening:
    """What turns vectors into independent coordinates of variance one, and how well it does.

    ``sums`` are the sums of all entries over the ``n`` vectors that were learned from, ``components`` the rows that
    project a vector's distance from their mean, and ``explained`` their shares of the whole variance.
    """

    n: int
    sums: list[int]
    components: np.ndarray
    explained: list[float]
    identity_error: float


def learn(vectors: DataFrame, count: int = COMPONENTS) -> Whitening:
    """Learn up to ``count`` components from the column ``x`` of whole numbers, each distinct vector once.

    Components without variance can't be whitened and are left out, so there is none for fewer than two vectors.
    """
    n, sums, squares = scatter_sums(vectors.select("x").where("x is not null").distinct())
    scatter = n * squares - np.outer(sums, sums)
    trace = int(np.trace(scatter)) if n else 0
    if not trace:
        return Whitening(n, sums.tolist(), np.zeros((0, len(sums))), [], 0.0)
    polynomial = characteristic_polynomial(vectors.sparkSession, scatter)
    shift = max(0, ROOT_BITS - trace.bit_length())
    roots = largest_roots([a << shift * (len(sums) - k) for k, a in enumerate(polynomial)], count)
    with localcontext(prec=PLACES):
        roots = [Decimal(root) / 2**shift for root in roots]
    scale = np.sqrt(np.array(roots, float))[:, None]
    whiten = components(scatter, roots) / scale
    error = abs(whiten @ scatter.astype(float) @ whiten.T - np.eye(len(roots))).max()
    return Whitening(n, sums.tolist(), whiten, [float(root / trace) for root in roots], float(error))


def _coordinates(x: np.ndarray, w: Whitening) -> tuple[list[int | None], np.ndarray]:
    """Squared distance of each row of ``x`` from the mean, times n squared, and its whitened coordinates."""
    reach = w.n * float(max(x.max(), -x.min())) + max(map(abs, w.sums))
    kind = np.int64 if len(w.sums) * reach**2 < 2**62 else object
    away = x.astype(kind) * w.n - np.array(w.sums, kind)
    squares = [v if v < 2**63 else None for v in (away * away).sum(1).tolist()]
    return squares, away.astype(float) @ w.components.T


def whitened(embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding", count: int = COMPONENTS) -> DataFrame:
    """Principal coordinates with mean 0, variance 1 and no correlation, learned from the same rows.

    Per row and component, numbered from 1 by falling variance: the key, ``component``, ``n`` (distinct vectors),
    ``deviation`` (squared distance from the mean in steps of 1/256, times n squared; null if too large for a long),
    ``whitened``, ``explained`` (the component's share of the variance) and ``identity_error`` (largest difference
    between the coordinates' covariance and the identity). Left out are rows whose vector is null, has another length
    than most, or holds a null or an entry that is not finite. Without variance there are no components and no rows.
    """
    rows = embeddings.select(F.col(key), whole_steps(F.col(vector)).alias("x")).where("x is not null")
    w = learn(rows, count)
    shares = len(w.explained)

    def run(batches):
        for batch in batches:
            if not len(batch) or not shares:
                continue
            squares, coordinates = _coordinates(matrix(batch.column("x")), w)
            rows, numbers = np.repeat(np.arange(len(batch)), shares), np.tile(np.arange(shares), len(batch))
            yield pa.RecordBatch.from_arrays([
                batch.column(key).take(pa.array(rows)), pa.array(numbers + 1, pa.int32()), pa.array(np.full(len(rows), w.n)),
                pa.array(squares, pa.int64()).take(pa.array(rows)), pa.array(coordinates.ravel()),
                pa.array(np.array(w.explained)[numbers]), pa.array(np.full(len(rows), w.identity_error)),
            ], [key, *(part.split()[0] for part in SCHEMA.split(", "))])

    kind = rows.schema[key].dataType.simpleString()
    return rows.where(F.size("x") == len(w.sums)).mapInArrow(run, f"`{key}` {kind}, {SCHEMA}")
