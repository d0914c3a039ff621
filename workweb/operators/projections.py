"""Graph projections: title weights, co-worker graph, undirected subgraph.

The co-worker projection is quadratic by nature: an employer with ``n``
staff yields ``n(n-1)`` ordered pairs, and none may be dropped.  The self
join on the employer is therefore salted: an employer's staff is split into
buckets of at most ``chunk`` people on one side and the other side is
replicated once per bucket, so the pairs of one large employer are produced
by many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workweb.session import materialize

DEFAULT_CHUNK = 256


def title_weighted_edges(worked_at: DataFrame) -> DataFrame:
    """Titled WORKED_AT edges weighted by how many edges carry that exact title."""
    titled = worked_at.where(F.col("title").isNotNull()).select("src", "dst", "title")
    weights = titled.groupBy("title").agg(F.count(F.lit(1)).alias("weight"))
    return titled.join(weights, "title").select("src", "dst", "title", F.col("weight").cast("long"))


def crowded_groups(rows: DataFrame, key: str, chunk: int) -> DataFrame:
    """``key`` and ``_buckets`` (how many to split it into) of keys with more than ``chunk`` rows.

    The table is written: it has at most one row per ``chunk`` input rows, and
    its known size lets the planner join it without a shuffle on the key.
    """
    sizes = rows.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / F.lit(chunk)).cast("int").alias("_buckets"))
    return materialize(sizes.where(F.col("_buckets") > 1), "crowded-groups")


def salted_lookup(left: DataFrame, right: DataFrame, key: str, chunk: int) -> DataFrame:
    """Join on ``key`` where both sides may hold many rows for one key.

    Keys with more than ``chunk`` left rows are split into salt buckets on
    the left and the right rows are replicated per bucket.
    """
    crowded = crowded_groups(left, key, chunk)
    buckets = F.coalesce("_buckets", F.lit(1))
    salted = left.join(crowded, key, "left").withColumn("_salt", F.pmod(F.xxhash64(*left.columns), buckets).cast("int"))
    spread = right.join(crowded, key, "left").withColumn("_salt", F.explode(F.sequence(F.lit(0), buckets - 1)))
    return salted.drop("_buckets").join(spread.drop("_buckets"), [key, "_salt"]).drop("_salt")


def salted_self_pairs(
    members: DataFrame, item: str, group: str, chunk: int = DEFAULT_CHUNK, carry: str | None = None
) -> DataFrame:
    """All ordered ``(left, right)`` item pairs sharing a group, one row per
    shared group, self pairs included.

    ``members`` holds distinct ``(item, group)`` rows.  Groups larger than
    ``chunk`` are split into ``ceil(size / chunk)`` salt buckets on the left
    side, with the right side replicated per bucket.  A ``carry`` column of
    ``members`` comes along as ``left_<carry>`` and ``right_<carry>``.
    """
    extra = [F.col(carry).alias("_carry")] if carry else []
    m = members.select(F.col(item).alias("_item"), F.col(group).alias("_group"), *extra)
    sized = m.join(crowded_groups(m, "_group", chunk), "_group", "left").withColumn(
        "_buckets", F.coalesce("_buckets", F.lit(1))
    )
    left = sized.select(
        "_group",
        F.col("_item").alias("left"),
        *([F.col("_carry").alias(f"left_{carry}")] if carry else []),
        F.pmod(F.xxhash64("_item"), F.col("_buckets")).cast("int").alias("_salt"),
    )
    right = sized.select(
        "_group",
        F.col("_item").alias("right"),
        *([F.col("_carry").alias(f"right_{carry}")] if carry else []),
        F.explode(F.sequence(F.lit(0), F.col("_buckets") - 1)).alias("_salt"),
    )
    carried = [f"left_{carry}", f"right_{carry}"] if carry else []
    return left.join(right, ["_group", "_salt"]).select("left", "right", F.col("_group").alias(group), *carried)


def _employment_pairs(worked_at: DataFrame, chunk: int) -> DataFrame:
    """Ordered co-worker pairs ``(left, right, weight)``, each once, with the number of employers shared.

    Users with several employers bring the list of these along, as numbers.  A
    pair is kept at the least employer that both have, and the lists give its
    weight there, so pairs are never shuffled.
    """
    members = worked_at.select(F.col("src").alias("user"), F.col("dst").alias("company")).distinct()
    companies = materialize(members.select("company").distinct().withColumn("_id", F.monotonically_increasing_id()), "companies")
    numbered = members.join(companies, "company").select("user", "_id")
    employers = numbered.groupBy("user").agg(F.sort_array(F.collect_list("_id")).alias("_all"))
    # One employer alone needs no list: it is the only one that can be shared.
    several = employers.where(F.size("_all") > 1)
    listed = materialize(numbered.join(several, "user", "left"), "employer-lists")
    pairs = salted_self_pairs(listed, "user", "_id", chunk, carry="_all").where(F.col("left") != F.col("right"))
    both = F.col("left__all").isNotNull() & F.col("right__all").isNotNull()
    shared = F.when(both, F.array_intersect("left__all", "right__all"))
    return pairs.select("left", "right", "_id", shared.alias("_shared")).where(
        F.col("_shared").isNull() | (F.get("_shared", F.lit(0)) == F.col("_id"))
    ).select("left", "right", F.coalesce(F.size("_shared"), F.lit(1)).cast("long").alias("weight"))


def coworker_projection(worked_at: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Users linked by the number of employers they share, both directions.

    ``weight(u, v)`` counts companies with a WORKED_AT edge from both users;
    no row pairs a user with itself.
    """
    return _employment_pairs(worked_at, chunk).select(F.col("left").alias("src"), F.col("right").alias("dst"), "weight")


def shared_employer_pairs(worked_at: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Unordered user pairs (``user_a < user_b``) with the employers shared."""
    return _employment_pairs(worked_at, chunk).where(F.col("left") < F.col("right")).select(
        F.col("left").alias("user_a"), F.col("right").alias("user_b"), F.col("weight").alias("shared")
    )


def project_subgraph(worked_at: DataFrame) -> DataFrame:
    """Users and companies with WORKED_AT usable both ways (two rows per edge)."""
    e = worked_at.select("src", "dst")
    forward = e.select(F.lit("User").alias("src_label"), "src", F.lit("Company").alias("dst_label"), "dst")
    backward = e.select(
        F.lit("Company").alias("src_label"), F.col("dst").alias("src"),
        F.lit("User").alias("dst_label"), F.col("src").alias("dst"),
    )
    return forward.unionByName(backward)
