"""Connected components of links between items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workweb.session import materialize


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("item", "root").cast("decimal(38,0)"))).first())


def connected(links: DataFrame) -> DataFrame:
    """item and root (the least item of its component) of all items in ``links`` (a, b).

    Works by turning every neighbourhood into a star around its least member,
    once over the larger neighbours and once over the smaller ones, until
    nothing changes.  Components need a number of steps that grows with the
    logarithm of their size.  Links of an item to itself do no harm.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("item"), F.least("a", "b").alias("root")).distinct(), "links")
    state = _state(edges)
    while True:
        both = edges.union(edges.select("root", "item")).toDF("item", "near")
        least = both.groupBy("item").agg(F.min("near").alias("least"))
        stars = both.join(least, "item").where(F.col("near") > F.col("item")).select(
            F.col("near").alias("item"), F.least("least", "item").alias("root")
        ).distinct()
        least = stars.groupBy("item").agg(F.min("root").alias("least"))
        joined = stars.join(least, "item")
        edges = materialize(
            joined.select(F.col("root").alias("item"), F.col("least").alias("root"))
            .union(joined.select("item", "least")).where(F.col("item") != F.col("root")).distinct(),
            "stars",
        )
        before, state = state, _state(edges)
        if state == before:
            return edges
