"""Weighted PageRank as an iterative DataFrame job.

``score(v) = (1 - d) + d * sum over u -> v of score(u) * w(u, v) / W(u)``,
``W(u)`` being ``u``'s total out-weight.  Scores start at ``1 - d``, are not
normalised, and the mass of vertices without out-edges is not
redistributed.  Each iteration is one join of the normalised edges with the
current scores and one grouped sum per target; the new scores are written
to the checkpoint folder, which cuts the lineage, and only the largest
score change returns to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workweb.session import materialize


def pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    max_iter: int = 20,
    tol: float = 1e-6,
) -> DataFrame:
    """``(id, score)`` for every vertex.

    ``vertices`` has an ``id`` column of any orderable type; ``edges`` has
    ``src``, ``dst`` and ``weight``.  Iterates at most ``max_iter`` times and
    stops once no score moves by more than ``tol``.
    """
    base = 1.0 - damping
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_w"))
    shares = (
        edges.join(out_weight, "src")
        .select("src", "dst", F.try_divide(F.col("weight").cast("double"), F.col("_w")).alias("share"))
        .where(F.col("share").isNotNull() & (F.col("share") != 0))
        .transform(materialize)
    )
    ids = vertices.select("id").distinct().transform(materialize)
    scores = ids.select("id", F.lit(base).alias("score"))
    for _ in range(max_iter):
        flow = (
            shares.join(scores.withColumnRenamed("id", "src"), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("score") * F.col("share")).alias("_in"))
        )
        new = (
            ids.join(flow.withColumnRenamed("dst", "id"), "id", "left")
            .select("id", (F.lit(base) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("score"))
            .transform(materialize)
        )
        delta = (
            new.join(scores.withColumnRenamed("score", "_old"), "id")
            .agg(F.max(F.abs(F.col("score") - F.col("_old"))).alias("d"))
            .first()["d"]
        )
        scores = new
        if delta is None or delta <= tol:
            break
    return scores
