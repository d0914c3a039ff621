"""Grouping items by identical neighbour sets without collecting the sets.

An item's set is summarised by its size and two independent 64-bit
XOR-of-hashes, computed by grouped aggregation (partial on every executor),
so a set of a million elements never lands in one task or array.  Groups
are then verified exactly: in a true group every element of the group's
members occurs once per member.  Members of a group that fails the check
are re-signed with fresh seeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workweb.session import materialize


def _signatures(members: DataFrame, item: list[str], elem: list[str], seed: int) -> DataFrame:
    h1 = F.xxhash64(F.lit(seed), *[F.col(c) for c in elem])
    h2 = F.xxhash64(F.lit(seed + 7919), *[F.col(c) for c in elem], F.lit("second"))
    return members.groupBy(*item).agg(
        F.count(F.lit(1)).alias("_size"), F.bit_xor(h1).alias("_h1"), F.bit_xor(h2).alias("_h2")
    )


def identical_set_groups(
    members: DataFrame, item: list[str], elem: list[str], partition: list[str] | None = None, attempts: int = 4
) -> DataFrame:
    """Assign each item a group id shared exactly by items with equal sets.

    ``members`` holds distinct ``(item..., elem...)`` rows.  Returns
    ``(item..., _group, _size)`` where ``_group`` is a long; items in
    ``partition`` columns (for example a label) never share a group across
    different partition values.  ``_size`` is the set size.
    """
    partition = partition or []
    todo = members
    done = None
    for attempt in range(attempts):
        sig = _signatures(todo, item, elem, seed=1000 * attempt + 17)
        sig = sig.withColumn(
            "_group", F.xxhash64(F.lit(attempt), *[F.col(c) for c in partition], "_size", "_h1", "_h2")
        )
        group_size = sig.groupBy("_group").agg(F.count(F.lit(1)).alias("_members"))
        # Exact check: each element of a true group occurs once per member.
        per_elem = (
            todo.join(sig.select(*item, "_group"), item)
            .groupBy("_group", *elem)
            .agg(F.count(F.lit(1)).alias("_hits"))
        )
        bad = (
            per_elem.join(group_size, "_group")
            .where(F.col("_hits") != F.col("_members"))
            .select("_group")
            .distinct()
            .transform(materialize)
        )
        good = sig.join(bad, "_group", "left_anti").select(*item, "_group", "_size")
        done = good if done is None else done.unionByName(good)
        if bad.isEmpty():
            return done
        bad_items = sig.join(bad, "_group", "left_semi").select(*item)
        todo = todo.join(bad_items, item, "left_semi")
    raise RuntimeError("could not separate neighbour sets after several hash seeds")
