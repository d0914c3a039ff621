"""Connected components of links between 64-bit items, and exact linking within buckets."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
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


def link_buckets(
    members: DataFrame, verify: Callable[[DataFrame], DataFrame], may_meet: Callable[[str, str], Column], centres: int = 4
) -> DataFrame:
    """item and root of all items linked within buckets; every link counts that ``verify`` confirms.

    ``members`` has one row per bucket and item, ``central`` (how much an item
    is like the others) and what ``may_meet`` looks at: it tells of two
    members of a bucket, given as structs, whether to compare them there.
    ``verify`` keeps the linked pairs of a table (a, b).

    First each bucket's members are compared with its most central one, so
    that a large group of similar items falls together at a cost in proportion
    to its size.  Then members that are still in different components are
    compared with each other: all of them, so no component is missed.
    """
    columns = [c for c in members.columns if c != "bucket"]
    rows = members.select("bucket", F.struct(*columns).alias("x"))
    # Among equals, a few ways to choose make a group that shares many buckets meet few centres.
    chosen = F.struct("x.central", F.xxhash64("x.item", F.pmod("bucket", F.lit(centres))))
    centre = rows.groupBy("bucket").agg(F.max_by("x", chosen).alias("y"))
    pair = [F.least("x.item", "y.item").alias("a"), F.greatest("x.item", "y.item").alias("b")]
    near = rows.join(centre, "bucket").where((F.col("x.item") != F.col("y.item")) & may_meet("x", "y"))
    first = materialize(verify(near.select(*pair).distinct()), "centre-links")
    roots = connected(first)

    labelled = materialize(
        rows.join(roots.select(F.col("item").alias("of"), "root"), F.col("x.item") == F.col("of"), "left")
        .select("bucket", "x", F.coalesce("root", "x.item").alias("root")),
        "labelled",
    )
    per_root = labelled.groupBy("bucket", "root").agg(F.count("*").alias("n"))
    main = per_root.groupBy("bucket").agg(
        F.max_by("root", F.struct("n", "root")).alias("main"), F.count("*").alias("roots")
    ).where(F.col("roots") > 1).select("bucket", "main")
    rest = labelled.join(main, "bucket")
    # The largest component of a bucket isn't compared with itself.
    left = rest.where(F.col("root") != F.col("main")).select("bucket", F.col("x").alias("y"), F.col("root").alias("y_root"))
    different = (F.col("root") == F.col("main")) | (F.col("y_root") < F.col("root"))
    cross = left.join(rest, "bucket").where(different & may_meet("x", "y"))
    second = materialize(verify(cross.select(*pair).distinct()), "cross-links")
    if second.isEmpty():
        return roots
    return connected(second.union(roots.select("root", "item")))
