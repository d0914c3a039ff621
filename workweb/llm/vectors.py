"""Tables of vectors as whole numbers, and their exact products block by block."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LARGEST = (1 << 63) - 1


def whole_vectors(vectors: DataFrame, scale: int, *others: str | Column) -> DataFrame:
    """vec_id, vector, width and ``others`` of all rows with a usable ``embedding``.

    ``vector`` holds floor(scale * component) as longs.  Left out are vectors
    that are null or empty, or hold a null or non-finite component.
    """
    unusable = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return (
        vectors.where(F.size("embedding") > 0).where(~F.exists("embedding", unusable))
        .select(
            F.col("vec_id").cast("long").alias("vec_id"),
            F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"),
            F.size("embedding").alias("width"), *others,
        )
    )


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1) if len(values) else np.empty((0, 0), np.int64)


def as_floats(x: np.ndarray) -> np.ndarray | None:
    """The whole numbers as floats, if all products of two such rows are exact in floats."""
    reach = float(np.abs(x).max(initial=0))
    return x.astype(float) if reach * reach * x.shape[-1] < 2**52 else None


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The inner product of every row of ``a`` with every row of ``b``, exact.

    What no long can hold counts as the largest or smallest one.
    """
    floats = as_floats(a), as_floats(b)
    if floats[0] is not None and floats[1] is not None:
        return (floats[0] @ floats[1].T).astype(np.int64)
    return np.clip(a.astype(object) @ b.T.astype(object), -_LARGEST, _LARGEST).astype(np.int64)


def sampled(rows: DataFrame, total: int, most: int) -> DataFrame:
    """About ``most`` of the ``total`` rows and never more, spread over the table by a hash of vec_id."""
    share = min(1.0, 1.1 * most / max(total, 1))
    return rows.where(F.pmod(F.xxhash64("vec_id", F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30))).limit(most)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The distance of every row of ``a`` to every row of ``b``, both of floats."""
    squares = (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1)[None, :] - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def best_rows(owner: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of each owner's ``k`` highest scores, ties to smaller ids, sorted by owner and rank."""
    order = np.lexsort((ids, -score, owner))
    sorted_owner = owner[order]
    first = np.searchsorted(sorted_owner, sorted_owner)
    return order[np.arange(len(order)) - first < k]


def kth_scores(owner: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Owners with ``k`` rows in the order of ``best_rows``, and their last score."""
    ends = np.flatnonzero(np.diff(owner, append=-1))
    sizes = np.diff(ends, prepend=-1)
    return owner[ends[sizes == k]], score[ends[sizes == k]]
