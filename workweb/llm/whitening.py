"""Whitening of embeddings by their exact covariance.

Vectors are whole numbers, so their covariance can be had without rounding.
Each dimension is shifted to start at 0 and cut into bit planes.  The bits of
one plane over many rows are packed into 64-bit words.  Then the number of bits
that two planes share, weighted by the planes' values, adds up to the sum of
products of two dimensions.  These counts are summed over the cluster, and the
matrix is centred as whole numbers before it is split into its components.

The covariance is that of the distinct vectors: copies weigh nothing extra.
Vectors of different lengths are whitened apart.  Along a component on which
the distinct vectors don't differ nothing can be scaled, so there is none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workweb.llm.vectors import matrix, whole_vectors
from workweb.session import materialize

#: Components are compared as whole multiples of one in so many.
SCALE = 64


def bit_planes(shifted: np.ndarray) -> np.ndarray:
    """Planes of a matrix of unsigned numbers: [bit, dimension, word], the rows' bits packed into words."""
    bits = int(shifted.max(initial=0)).bit_length()
    words = -(-len(shifted) // 64)
    planes = np.zeros((bits, shifted.shape[1], words * 8), np.uint8)
    for bit in range(bits):
        packed = np.packbits(((shifted >> np.uint64(bit)) & np.uint64(1)).astype(np.uint8), axis=0)
        planes[bit, :, : len(packed)] = packed.T
    return planes.view(np.uint64)


def shared_bits(planes: np.ndarray) -> np.ndarray:
    """How many bits planes share, summed by the value of the pair: [power of 2, dimension, dimension]."""
    bits, width, _ = planes.shape
    counts = np.zeros((max(2 * bits - 1, 0), width, width), np.int64)
    for a in range(bits):
        for b in range(a, bits):
            both = np.stack([np.bitwise_count(row & planes[b]).sum(axis=1, dtype=np.int64) for row in planes[a]])
            counts[a + b] += both if a == b else both + both.T
    return counts


@dataclass
class Whitening:
    """The components of the vectors of one length.

    ``low`` is what each dimension was shifted by, ``totals`` the sums of the
    shifted dimensions over the ``n`` distinct vectors.
    """

    n: int
    low: np.ndarray
    totals: np.ndarray
    axes: np.ndarray
    explained: np.ndarray
    error: float = 0.0

    def _centred(self, x: np.ndarray) -> np.ndarray:
        """n * x - S as whole numbers of any size."""
        shifted = x.astype(object) - self.low if self._large(x) else x - self.low.astype(np.int64)
        return self.n * shifted - (self.totals if shifted.dtype == object else self.totals.astype(np.int64))

    def _large(self, x: np.ndarray) -> bool:
        reach = self.n * (int(np.abs(x).max(initial=0)) + max(map(abs, self.low), default=0))
        return reach * reach * x.shape[1] >= 1 << 62

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return (self._centred(x) / self.n).astype(float) @ self.axes

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """The sum of squares of n * x - S; None where no long can hold it."""
        return [int(v) if v < 1 << 63 else None for v in (self._centred(x) ** 2).sum(axis=1)]


def components_of(n: int, low: np.ndarray, totals: np.ndarray, scatter: np.ndarray, most: int) -> Whitening:
    """The ``most`` strongest components, from whole sums and sums of products."""
    spread = n * scatter - np.outer(totals, totals)
    covariance = (spread / (n * n)).astype(float)
    values, vectors = np.linalg.eigh(covariance)
    order = np.argsort(-values, kind="stable")[:most]
    order = order[values[order] > len(values) * np.finfo(float).eps * max(values.max(initial=0), 0)]
    axes = vectors[:, order]
    # One sign for all runs: the largest entry of an axis is positive.
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(axes.shape[1])])
    total = float(sum(spread.diagonal())) / (n * n) if n else 1.0
    return Whitening(n, low, totals, axes / np.sqrt(values[order]), values[order] / (total or 1.0))


def _by_width(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        widths = batch.column("width").to_numpy()
        for width in np.unique(widths):
            yield int(width), matrix(batch.column("vector").filter(pa.array(widths == width)))


def _lows(vectors: DataFrame) -> dict[int, tuple[int, np.ndarray]]:
    """Per width the number of vectors and the least value of each dimension."""

    def least(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, tuple[int, np.ndarray]] = {}
        for width, x in _by_width(batches):
            n, low = found.get(width, (0, x[0]))
            found[width] = n + len(x), np.minimum(low, x.min(axis=0))
        for width, (n, low) in found.items():
            places = np.arange(width, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(width, width, np.int32)), pa.array(places), pa.array(np.full(width, n)), pa.array(low)],
                ["width", "place", "n", "low"],
            )

    rows = (
        vectors.mapInArrow(least, "width int, place int, n long, low long")
        .groupBy("width", "place").agg(F.sum("n").alias("n"), F.min("low").alias("low")).orderBy("width", "place").collect()
    )
    result: dict[int, tuple[int, list[int]]] = {}
    for row in rows:
        result.setdefault(row["width"], (row["n"], []))[1].append(row["low"])
    return {width: (n, np.array(low, object)) for width, (n, low) in result.items()}


def fit(vectors: DataFrame, components: int) -> dict[int, Whitening]:
    """The whitening of each width, from the distinct vectors (``vector``, ``width``).

    The driver gets one number per pair of dimensions and power of 2, however many rows there are.
    """
    lows = _lows(vectors)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for width, x in _by_width(batches):
            # A column of ones beside the dimensions gives their plain sums.
            shifted = np.hstack([(x.astype(np.uint64) - np.array([int(v) % (1 << 64) for v in lows[width][1]], np.uint64)), np.ones((len(x), 1), np.uint64)])
            new = shared_bits(bit_planes(shifted))
            old = found.get(width, new[:0])
            if len(old) > len(new):
                old, new = new, old.copy()
            new[: len(old)] += old
            found[width] = new
        for width, counts in found.items():
            power, a, b = (part.astype(np.int32) for part in np.nonzero(np.triu(counts)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(a), width, np.int32)), pa.array(power), pa.array(a), pa.array(b), pa.array(counts[power, a, b])],
                ["width", "power", "a", "b", "bits"],
            )

    found = (
        vectors.mapInArrow(count, "width int, power int, a int, b int, bits long")
        .groupBy("width", "power", "a", "b").agg(F.sum("bits").alias("bits")).toArrow()
    )
    sums = {width: np.zeros((width + 1, width + 1), object) for width in lows}
    for width, power, a, b, bits in zip(*(found[c].to_numpy() for c in found.column_names)):
        value = int(bits) << int(power)
        sums[width][a, b] += value
        if a != b:
            sums[width][b, a] += value
    return {
        width: components_of(n, low, sums[width][:-1, -1], sums[width][:-1, :-1], components) for width, (n, low) in lows.items()
    }


def identity_errors(vectors: DataFrame, models: dict[int, Whitening]) -> dict[int, float]:
    """Per width the largest absolute entry of the whitened vectors' covariance minus the identity."""
    shared = vectors.sparkSession.sparkContext.broadcast(models)

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for width, x in _by_width(batches):
            white = shared.value[width].whitened(x)
            found[width] = found.get(width, 0) + white.T @ white
        for width, sums in found.items():
            a, b = (part.astype(np.int32).ravel() for part in np.indices(sums.shape))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(a), width, np.int32)), pa.array(a), pa.array(b), pa.array(sums.ravel())], ["width", "a", "b", "products"]
            )

    errors = dict.fromkeys(models, 0.0)
    rows = vectors.mapInArrow(scatter, "width int, a int, b int, products double").groupBy("width", "a", "b").agg(F.sum("products").alias("products"))
    for row in rows.collect():
        error = abs(row["products"] / models[row["width"]].n - (row["a"] == row["b"]))
        errors[row["width"]] = max(errors[row["width"]], error)
    return errors


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """All usable rows of ``vectors`` (vec_id, embedding) along their ``components`` strongest components.

    Columns: vec_id; n, the number of distinct vectors that were learnt from;
    deviation, the squared distance from their mean times n squared (null
    where no long can hold it); whitened and explained, one number per
    component, strongest first; identity_error.  A null vec_id and rows with
    one vec_id stay as they are.
    """
    rows = whole_vectors(vectors, SCALE)
    distinct = materialize(rows.select("vector", "width").distinct(), "distinct-vectors")
    models = fit(distinct, components)
    for width, error in identity_errors(distinct, models).items():
        models[width].error = error
    shared = vectors.sparkSession.sparkContext.broadcast(models)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column("width").to_numpy()
            for width in np.unique(widths):
                some = batch.filter(pa.array(widths == width))
                model, x = shared.value[int(width)], matrix(some.column("vector"))
                repeated = lambda value, kind: pa.array([value] * len(x), kind)
                yield pa.RecordBatch.from_arrays(
                    [
                        some.column("vec_id"), repeated(model.n, pa.int64()), pa.array(model.deviation(x), pa.int64()),
                        pa.array(list(model.whitened(x)), pa.list_(pa.float64())),
                        repeated(model.explained, pa.list_(pa.float64())), repeated(model.error, pa.float64()),
                    ],
                    ["vec_id", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return rows.select("vec_id", "vector", "width").mapInArrow(
        project, "vec_id long, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    )


def whitened_components(vectors: DataFrame, components: int = 16) -> DataFrame:
    """``whiten`` with a row per vector and component, numbered from 1."""
    both = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "of")
    return whiten(vectors, components).select("vec_id", "n", "deviation", "identity_error", both).select(
        "vec_id", (F.col("place") + 1).cast("int").alias("component"), "n", "deviation", "of.whitened", "of.explained", "identity_error"
    )
