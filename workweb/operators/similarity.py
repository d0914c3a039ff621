"""Neighbourhood similarity of nodes (Jaccard, overlap, cosine).

Nodes with identical neighbour sets are found by set signatures (see
``setsig``), never by collecting sets.  Pairs are emitted per group from the
group's least ``top_k + 1`` members only, so a group of a million identical
nodes costs a million times ``top_k`` rows, not a million squared.

For the overlap and cosine variants, users with identical employer sets
share every score, so each such group keeps one ranked list of its
``top_k + 1`` best candidates.  They are looked up by the subsets of its
set, so a large employer's groups are never paired with each other; only
the few large sets meet all others through their common employers.  A
user's peers are that list without the user.  No user-pair table is built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workweb.operators.projections import DEFAULT_CHUNK, salted_lookup
from workweb.operators.setsig import identical_set_groups
from workweb.session import materialize

#: Sets of up to so many elements are compared by way of their subsets, or by both sizes.
SMALL_SET = 12


def _least_members(groups: DataFrame, group_cols: list[str], order_cols: list, k: int) -> DataFrame:
    """The first ``k`` rows of each group in ``order_cols`` order, as an array.

    ``row_number() <= k`` lets Spark cut every group to ``k`` rows on each
    executor before the shuffle, and the final array holds at most ``k``.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    ranked = groups.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)
    return ranked


def node_similarity(
    subgraph: DataFrame, top_k: int | None = 10, cutoff: float = 1.0, label: str | None = None
) -> DataFrame:
    """Pairs of nodes by Jaccard similarity of their neighbour sets.

    ``subgraph`` has ``src_label, src, dst_label, dst``; ``label`` limits the
    compared nodes to one label.  At ``cutoff`` 1.0 only identical sets pair.
    Each node keeps at most ``top_k`` peers, highest score first, ties by
    least ``(label, name)``; ``top_k=None`` keeps all peers and needs cutoff 1.0.
    """
    members = subgraph.select("src_label", "src", "dst_label", "dst").distinct()
    if label is not None:
        members = members.where(F.col("src_label") == F.lit(label))
    if cutoff < 1.0:
        if top_k is None:
            raise ValueError("below cutoff 1.0 top_k must be given")
        return _jaccard_peers(members, cutoff, top_k).drop("shared")
    groups = identical_set_groups(members, ["src_label", "src"], ["dst_label", "dst"], partition=["src_label"])
    if top_k is None:
        a = groups.select("_group", "src_label", "src")
        b = groups.select("_group", F.col("src_label").alias("dst_label"), F.col("src").alias("dst"))
        pairs = a.join(b, "_group").where(F.col("src") != F.col("dst"))
        return pairs.select("src_label", "src", "dst_label", "dst", F.lit(1.0).alias("score"))
    first = _least_members(groups, ["_group"], ["src_label", "src"], top_k + 1)
    heads = first.groupBy("_group").agg(
        F.sort_array(F.collect_list(F.struct("_rn", "src_label", "src"))).alias("_heads")
    )
    peers = groups.join(heads, "_group").select(
        "src_label",
        "src",
        F.slice(F.filter("_heads", lambda h: h["src"] != F.col("src")), 1, top_k).alias("_peers"),
    )
    return peers.select(
        "src_label", "src", F.explode("_peers").alias("_p")
    ).select(
        "src_label", "src",
        F.col("_p.src_label").alias("dst_label"), F.col("_p.src").alias("dst"),
        F.lit(1.0).alias("score"),
    )


def peers_by_subset(group_sets: DataFrame, heads: DataFrame, top_k: int, chunk: int) -> DataFrame:
    """``left``, ``sa``, ``dst``, ``sb`` and ``shared`` of small sets and the users that may be among their best peers.

    What a set has in common with another one is a subset of both.  Of all sets
    of one size that hold this subset, those of the least users score no lower,
    so ``top_k + 1`` users for every subset and size are enough.
    """
    small = group_sets.where(F.col("_size") <= SMALL_SET).groupBy("_group", "_size").agg(F.sort_array(F.collect_list("company")).alias("_set"))
    numbered = small.withColumn("_bits", F.explode(F.sequence(F.lit(1), F.pow(F.lit(2), F.col("_size")).cast("int") - 1)))
    chosen = F.filter("_set", lambda _, i: F.getbit(F.col("_bits"), i) == 1)
    subsets = materialize(numbered.select(chosen.alias("_subset"), "_group", "_size"), "subsets")
    holders = subsets.join(heads.select("_group", "user"), "_group").select("_subset", F.col("_size").alias("sb"), F.col("user").alias("dst"))
    least = _least_members(holders, ["_subset", "sb"], ["dst"], top_k + 1).drop("_rn")
    asking = subsets.select("_subset", F.col("_group").alias("left"), F.col("_size").alias("sa"))
    met = salted_lookup(asking, least, "_subset", chunk)
    return met.groupBy("left", "sa", "dst", "sb").agg(F.max(F.size("_subset")).cast("long").alias("shared"))


def _peers_of_large_sets(group_sets: DataFrame, heads: DataFrame, chunk: int) -> DataFrame:
    """The same for all pairs with a large set, by their common elements."""
    right = group_sets.select("company", F.col("_group").alias("right"), F.col("_size").alias("sb"))
    large = group_sets.where(F.col("_size") > SMALL_SET).select("company", F.col("_group").alias("left"), F.col("_size").alias("sa"))
    pairs = salted_lookup(right, large, "company", chunk).groupBy("left", "sa", "right", "sb").agg(F.count(F.lit(1)).alias("shared"))
    back = pairs.where(F.col("sb") <= SMALL_SET).select(
        F.col("right").alias("left"), F.col("sb").alias("sa"), F.col("left").alias("right"), F.col("sa").alias("sb"), "shared"
    )
    users = heads.select(F.col("_group").alias("right"), F.col("user").alias("dst"))
    return pairs.unionByName(back).join(users, "right").select("left", "sa", "dst", "sb", "shared")


def node_similarity_metric(
    worked_at: DataFrame, cutoff: float = 0.5, top_k: int = 10, chunk: int = DEFAULT_CHUNK
) -> DataFrame:
    """Users' employer-set similarity by the overlap coefficient.

    For sets ``A`` and ``B`` with ``i`` shared: ``overlap = i / min(|A|,|B|)``
    and ``cosine = i / sqrt(|A| |B|)``.  Ordered pairs of distinct users with
    overlap at least ``cutoff``; per source the ``top_k`` best by overlap,
    then cosine (both descending), then the least peer name.
    """
    members = worked_at.select(F.col("src").alias("user"), F.col("dst").alias("company")).distinct()
    groups = identical_set_groups(members, ["user"], ["company"]).transform(materialize)
    group_sets = (
        members.join(groups.select("user", "_group", "_size"), "user")
        .select("_group", "_size", "company")
        .distinct()
        .transform(materialize)
    )
    # Candidate members: the least top_k + 1 users of each group.
    heads = _least_members(groups.select("_group", "user"), ["_group"], ["user"], top_k + 1)
    found = peers_by_subset(group_sets, heads, top_k, chunk).unionByName(_peers_of_large_sets(group_sets, heads, chunk))
    cand = found.select(
        "left", "dst", "shared",
        (F.col("shared") / F.least("sa", "sb")).alias("overlap"),
        (F.col("shared") / F.sqrt(F.col("sa") * F.col("sb"))).alias("cosine"),
    ).where(F.col("overlap") >= F.lit(cutoff))
    ranked = _least_members(
        cand, ["left"], [F.desc("overlap"), F.desc("cosine"), F.asc("dst")], top_k + 1
    ).select("left", "_rn", "dst", "shared", "overlap", "cosine")
    lists = ranked.groupBy("left").agg(
        F.sort_array(F.collect_list(F.struct("_rn", "dst", "shared", "overlap", "cosine"))).alias("_c")
    )
    per_user = groups.select("user", F.col("_group").alias("left")).join(lists, "left")
    picked = per_user.select(
        "user", F.slice(F.filter("_c", lambda c: c["dst"] != F.col("user")), 1, top_k).alias("_c")
    )
    return picked.select("user", F.explode("_c").alias("p")).select(
        F.col("user").alias("src"),
        F.col("p.dst").alias("dst"),
        F.col("p.shared").cast("long").alias("shared"),
        F.col("p.overlap").alias("overlap"),
        F.col("p.cosine").alias("cosine"),
    )


def similar_sets(sets: DataFrame, cutoff: float) -> DataFrame:
    """``left``, ``right`` and ``shared``, the common elements, of different sets with a Jaccard similarity of at least ``cutoff``.

    ``sets`` has distinct rows ``_group, _size, _elem``.  Two sets of given
    sizes need so many common elements that, with each set's rarest elements
    first, they share one of the first few.  An element that very many sets
    share comes last in all of them, and brings only sets together that hold
    little else.  Small sets are many and may hold little else, so they are
    looked for under those few elements by the sizes of both; larger ones under
    the element alone, with the sizes compared where they meet.  Each pair comes
    in both directions.
    """
    counts = sets.groupBy("_elem").agg(F.count(F.lit(1)).alias("_count"))
    rarest = Window.partitionBy("_group").orderBy("_count", "_elem")
    ranked = sets.join(counts, "_elem").withColumn("_rank", F.row_number().over(rarest))
    # The margins keep a whole number from being rounded away.
    least, most = F.ceil(F.col("_size") * cutoff - 1e-9), F.floor(F.col("_size") / cutoff + 1e-9)
    first = materialize(ranked.where(F.col("_rank") <= F.col("_size") - least + 1).select("_group", "_elem", "_size", "_rank"), "rarest-elements")

    def early(size: str, other: str, rank: str) -> Column:
        needed = F.ceil((F.col(size) + F.col(other)) * (cutoff / (1 + cutoff)) - 1e-9)
        return F.col(rank) <= F.col(size) - needed + 1

    small = first.where(F.col("_size") <= SMALL_SET).withColumn("_other", F.explode(F.sequence(least, F.least(most, F.lit(SMALL_SET)))))
    keyed = small.where(early("_size", "_other", "_rank")).select("_group", "_elem", "_size", "_other")
    both_small = keyed.toDF("left", "_elem", "_a", "_b").join(keyed.toDF("right", "_elem", "_b", "_a"), ["_elem", "_a", "_b"]).where("left < right")
    larger = first.where(F.col("_size") > SMALL_SET).toDF("left", "_elem", "_a", "_rank_a")
    others = first.where(F.col("_size") >= SMALL_SET * cutoff).toDF("right", "_elem", "_b", "_rank_b")
    no_larger = (F.col("_b") < F.col("_a")) | ((F.col("_b") == F.col("_a")) & (F.col("left") < F.col("right")))
    within = F.col("_b") >= F.col("_a") * cutoff - 1e-9
    one_larger = larger.join(others, "_elem").where(no_larger & within & early("_a", "_b", "_rank_a") & early("_b", "_a", "_rank_b"))
    likely = materialize(both_small.select("left", "right").unionByName(one_larger.select("left", "right")).distinct(), "likely-sets")
    elements = sets.select("_group", "_elem")
    found = likely.join(elements.toDF("left", "_elem"), "left").join(elements.toDF("right", "_elem"), ["right", "_elem"])
    pairs = found.groupBy("left", "right").agg(F.count(F.lit(1)).alias("shared"))
    return pairs.unionByName(pairs.select(F.col("right").alias("left"), F.col("left").alias("right"), "shared"))


def similar_neighbourhoods(subgraph: DataFrame, cutoff: float, top_k: int) -> DataFrame:
    """``node_similarity`` at any cutoff above 0, with ``shared``, the number of common neighbours."""
    return _jaccard_peers(subgraph.select("src_label", "src", "dst_label", "dst").distinct(), cutoff, top_k)


def _jaccard_peers(members: DataFrame, cutoff: float, top_k: int) -> DataFrame:
    """Pairs of similar groups of identical sets, then each group's ``top_k + 1`` best candidates."""
    groups = identical_set_groups(
        members, ["src_label", "src"], ["dst_label", "dst"], partition=["src_label"]
    ).transform(materialize)
    group_sets = (
        members.join(groups, ["src_label", "src"])
        .select("_group", "_size", F.struct("dst_label", "dst").alias("_elem"))
        .distinct()
    )
    sizes = group_sets.select("_group", "_size").distinct()
    # A group of more than top_k members fills their places with each other, as no other set scores as high.
    crowded = groups.groupBy(F.col("_group").alias("left")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > top_k)
    itself = sizes.select(F.col("_group").alias("left"), F.col("_group").alias("right"), F.col("_size").alias("shared"))
    pairs = similar_sets(group_sets, cutoff).join(crowded, "left", "left_anti").unionByName(itself)
    scored = (
        pairs.join(sizes.select(F.col("_group").alias("left"), F.col("_size").alias("sa")), "left")
        .join(sizes.select(F.col("_group").alias("right"), F.col("_size").alias("sb")), "right")
        .select("left", "right", "shared", (F.col("shared") / (F.col("sa") + F.col("sb") - F.col("shared"))).alias("score"))
        .where(F.col("score") >= F.lit(cutoff))
    )
    heads = _least_members(groups, ["_group"], ["src_label", "src"], top_k + 1).select(
        F.col("_group").alias("right"), F.col("src_label").alias("dst_label"), F.col("src").alias("dst")
    )
    ranked = _least_members(
        scored.join(heads, "right"), ["left"], [F.desc("score"), F.asc("dst_label"), F.asc("dst")], top_k + 1
    )
    lists = ranked.groupBy("left").agg(
        F.sort_array(F.collect_list(F.struct("_rn", "dst_label", "dst", "score", "shared"))).alias("_c")
    )
    per_node = groups.select("src_label", "src", F.col("_group").alias("left")).join(lists, "left")
    picked = per_node.select(
        "src_label", "src",
        F.slice(
            F.filter("_c", lambda c: (c["dst"] != F.col("src")) | (c["dst_label"] != F.col("src_label"))), 1, top_k
        ).alias("_c"),
    )
    return picked.select("src_label", "src", F.explode("_c").alias("p")).select(
        "src_label", "src", F.col("p.dst_label").alias("dst_label"), F.col("p.dst").alias("dst"),
        F.col("p.score").alias("score"), F.col("p.shared").cast("long").alias("shared"),
    )
