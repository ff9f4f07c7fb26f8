"""Whitening of embeddings: projection on the strongest components of their covariance, each to variance 1.

Vectors hold whole numbers (see :func:`fixed_point`), so their sums are exact and the same in every
run. Every task adds up its own rows, and the tasks' sums are added over a few stages; only one vector
of sums and one covariance matrix reach Spark's driver. Their size depends on the length of a vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm.eigen import top_eigenpairs

_TOTALS = "size int, n long, total binary"


@dataclass
class Whitening:
    """``n`` vectors with the sums ``sums``; ``components`` holds unit vectors as columns, ``variances`` falls."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total_variance: float

    @property
    def explained(self) -> list[float]:
        """The share of each component in the total variance."""
        return (self.variances / self.total_variance).tolist() if len(self.variances) else []

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return (self.n * vectors - self.sums) / self.n

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.components / np.sqrt(self.variances)


def finite(vector: Column) -> Column:
    """Whether a vector and all its entries are there and finite."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))


def fixed_point(vector: Column, scale: int, offset: int) -> Column:
    """Each entry times ``scale``, rounded down, plus ``offset``."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long") + offset)


def _matrices(column: pa.ListArray) -> Iterator[np.ndarray]:
    """The vectors of a batch as one matrix for each length."""
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    for size in np.unique(lengths).tolist():
        own = column.filter(pa.array(lengths == size))
        yield own.flatten().to_numpy(zero_copy_only=False).reshape(len(own), size)


def _add_up(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> dict[int, tuple[int, np.ndarray]]:
    """For each length of vectors, their number and the sum of what ``measure`` makes of them."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    fields = to_arrow_schema(StructType.fromDDL(_TOTALS))

    def pack(parts: Iterable[tuple[int, int, np.ndarray]]) -> pa.RecordBatch:
        totals: dict = {}
        for size, n, total in parts:
            before = totals.get(size, (0, 0))
            totals[size] = before[0] + n, before[1] + total
        rows = [{"size": size, "n": n, "total": total.tobytes()} for size, (n, total) in totals.items()]
        return pa.RecordBatch.from_pylist(rows, schema=fields)

    def start(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pack((m.shape[1], len(m), measure(m)) for batch in batches for m in _matrices(batch.column(0)))

    kind = measure(np.zeros((1, 1), np.int64)).dtype

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        yield pack((row["size"], row["n"], np.frombuffer(row["total"], kind)) for row in rows)

    sums = vectors.mapInArrow(start, _TOTALS)
    tasks = vectors.rdd.getNumPartitions()
    while tasks > 1:
        tasks = -(-tasks // 16)
        sums = sums.repartition(tasks).mapInArrow(join, _TOTALS)
    return {row["size"]: (row["n"], np.frombuffer(row["total"], kind)) for row in sums.collect()}


def fit_whitening(rows: DataFrame, vector: str, most: int = 32) -> Whitening | None:
    """Learn up to ``most`` components from a column of whole-number vectors without NULLs.

    If vectors differ in length, the commonest length counts, the longer one of equals. None if there
    are no vectors. Components without variance are left out, so few or equal vectors give fewer.
    """
    vectors = rows.select(vector)
    sums = _add_up(vectors, lambda m: m.sum(axis=0))
    if not sums:
        return None
    size = max(sums, key=lambda size: (sums[size][0], size))
    n, total = sums[size]
    known = Whitening(n, total, np.ones(size), np.eye(size), 1.0)

    def products(matrix: np.ndarray) -> np.ndarray:
        if matrix.shape[1] != size:
            return np.zeros(matrix.shape[1] ** 2)
        centred = known.centred(matrix)
        return (centred.T @ centred).ravel()

    covariance = _add_up(vectors.where(F.size(vector) == size), products)[size][1].reshape(size, size) / n
    variances, components = top_eigenpairs(covariance, most)
    return Whitening(n, total, variances, components, float(np.trace(covariance)))


def whiten(vector: Column, model: Whitening) -> Column:
    """A struct of ``whitened``, an array with a value for each component, and ``deviation``.

    ``deviation`` is the squared distance from the mean times the square of the number of vectors,
    exact, or NULL if it exceeds a long. Vectors of another length give NULL for both.
    """

    @F.arrow_udf("whitened array<double>, deviation long")
    def run(column: pa.Array) -> pa.Array:
        fits = pc.equal(pc.list_value_length(column), len(model.sums)).to_numpy(zero_copy_only=False)
        own = column.filter(pa.array(fits))
        matrix = own.flatten().to_numpy(zero_copy_only=False).reshape(len(own), len(model.sums))
        away = model.n * matrix - model.sums
        small = (away.astype(float) ** 2).sum(axis=1) < 2.0**63 * 0.999
        whitened: list = [None] * len(column)
        deviation: list = [None] * len(column)
        for at, values, whole, known in zip(np.flatnonzero(fits).tolist(), model.whitened(matrix), (away * away).sum(axis=1).tolist(), small):
            whitened[at], deviation[at] = values, whole if known else None
        columns = [pa.array(whitened, pa.list_(pa.float64())), pa.array(deviation, pa.int64())]
        return pa.StructArray.from_arrays(columns, ["whitened", "deviation"])

    return run(vector)


def identity_error(rows: DataFrame, vector: str, model: Whitening) -> float:
    """The largest absolute difference between the whitened vectors' covariance and the identity."""
    size, width = len(model.sums), len(model.variances)

    def products(matrix: np.ndarray) -> np.ndarray:
        whitened = model.whitened(matrix) if matrix.shape[1] == size else np.zeros((1, width))
        return (whitened.T @ whitened).ravel()

    # the sums are exact, so the whitened vectors have mean 0
    found = _add_up(rows.select(vector).where(F.size(vector) == size), products)[size][1]
    return float(np.abs(found.reshape(width, width) / model.n - np.eye(width)).max(initial=0.0))
