"""Reports over the graph and the algorithms' results.

Top-k reports order totally (ties broken by name) so that limits are
deterministic; ``orderBy(...).limit(k)`` becomes a per-partition top-k
followed by a merge of at most ``k`` rows per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workweb.operators.common import union_all


def top_ranked(scores: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest scores ``(rank, label, name, score)``.

    Scores are compared after rounding to six decimals, then by label and
    name, so float noise between partitionings cannot reorder them.
    """
    ordered = scores.withColumn("_r", F.round("score", 6)).orderBy(F.desc("_r"), "label", "name").limit(k)
    w = Window.orderBy(F.desc("_r"), "label", "name")
    return ordered.select(F.row_number().over(w).cast("int").alias("rank"), "label", "name", "score")


def outgoing_edges(typed_edges: dict[str, tuple[DataFrame, str, str, str]]) -> DataFrame:
    """All edges as ``(src_label, src, edge_type, target_label, target_name)``.

    ``typed_edges[type] = (table, src_label, dst_label, target_column)``;
    a table may carry its own ``src_label``/``dst_label`` columns instead
    (pass ``None``).
    """
    parts = []
    for etype, (df, src_label, dst_label, target) in typed_edges.items():
        sl = F.col("src_label") if src_label is None else F.lit(src_label)
        dl = F.col("dst_label") if dst_label is None else F.lit(dst_label)
        parts.append(
            df.select(
                sl.alias("src_label"), F.col("src"), F.lit(etype).alias("edge_type"),
                dl.alias("target_label"), F.col(target).alias("target_name"),
            )
        )
    return union_all(parts)


def top_ranked_neighbourhood(top: DataFrame, edges: DataFrame) -> DataFrame:
    """Each top node with every outgoing edge, or one row of nulls if none.

    The top list is cut before the expansion; it is at most ``k`` rows and
    is joined to the edge table with a left join on the node key.
    """
    e = edges.withColumnRenamed("src_label", "label").withColumnRenamed("src", "name")
    return top.join(e, ["label", "name"], "left").select(
        "rank", "label", "name", "score", "edge_type", "target_label", "target_name"
    )


def community_members(assignment: DataFrame) -> DataFrame:
    """User names with their community, ordered by community, then name."""
    return (
        assignment.where(F.col("community_id").isNotNull())
        .select("community_id", "name").orderBy("community_id", "name")
    )


def community_sizes(assignment: DataFrame) -> DataFrame:
    """Users per non-null community."""
    return (
        assignment.where(F.col("community_id").isNotNull())
        .groupBy("community_id")
        .agg(F.count(F.lit(1)).alias("users"))
    )


def community_top_companies(assignment: DataFrame, worked_at: DataFrame, k: int = 5) -> DataFrame:
    """Each community's ``k`` most frequent employers of its members.

    Edges are counted per (community, company); ``row_number() <= k`` keeps
    at most ``k`` per community on every executor before the shuffle.
    """
    counts = (
        worked_at.select(F.col("src").alias("name"), F.col("dst").alias("company"))
        .join(assignment.where(F.col("community_id").isNotNull()), "name")
        .groupBy("community_id", "company")
        .agg(F.count(F.lit(1)).alias("edges"))
    )
    w = Window.partitionBy("community_id").orderBy(F.desc("edges"), "company")
    top = counts.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)
    return top.groupBy("community_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("_rn", "company"))), lambda s: s["company"]).alias(
            "top_companies"
        )
    )


def community_summary(assignment: DataFrame, worked_at: DataFrame, n: int = 5, k: int = 5) -> DataFrame:
    """The ``n`` largest communities with size and top employers (empty list if none)."""
    sizes = community_sizes(assignment).orderBy(F.desc("users"), "community_id").limit(n)
    tops = community_top_companies(assignment.join(sizes.select("community_id"), "community_id", "left_semi"), worked_at, k)
    return (
        sizes.join(tops, "community_id", "left")
        .select(
            "community_id",
            F.col("users").cast("long"),
            F.coalesce("top_companies", F.array().cast("array<string>")).alias("top_companies"),
        )
        .orderBy(F.desc("users"), "community_id")
    )


def similarity_stats(same_company: DataFrame) -> DataFrame:
    """Edge count, nodes at either end, ``4 * edges / sources`` and true mean peers.

    One aggregation over tagged rows: the directed edges, and the ends of
    each distinct undirected link.
    """
    e = same_company.select(
        F.struct(F.col("src_label").alias("label"), F.col("src").alias("name")).alias("a"),
        F.struct(F.col("dst_label").alias("label"), F.col("dst").alias("name")).alias("b"),
    )
    links = e.select(F.least("a", "b").alias("x"), F.greatest("a", "b").alias("y")).distinct()
    tagged = e.select(F.lit("edge").alias("tag"), F.col("a").alias("n")).unionByName(
        links.select(F.lit("end").alias("tag"), F.explode(F.array("x", "y")).alias("n"))
    )
    agg = tagged.agg(
        F.count_if(F.col("tag") == "edge").alias("pairs"),
        F.count_distinct(F.when(F.col("tag") == "edge", F.col("n"))).alias("sources"),
        F.count_distinct(F.when(F.col("tag") == "end", F.col("n"))).alias("nodes_with_peers"),
        F.count_if(F.col("tag") == "end").alias("ends"),
    )
    return agg.select(
        F.col("pairs").cast("long"),
        F.col("nodes_with_peers").cast("long"),
        F.try_divide(F.lit(4.0) * F.col("pairs"), F.col("sources")).alias("avg_degree"),
        F.try_divide(F.col("ends").cast("double"), F.col("nodes_with_peers")).alias("mean_peers"),
    )


def colleague_pairs_by_company(worked_at: DataFrame, k: int = 10) -> DataFrame:
    """Employers with the most colleague pairs ``n(n-1)/2``, top ``k``."""
    staff = worked_at.groupBy(F.col("dst").alias("company")).agg(F.count(F.lit(1)).alias("staff"))
    return (
        staff.where(F.col("staff") > 1)
        .select("company", F.col("staff").cast("long"), (F.col("staff") * (F.col("staff") - 1)).cast("long").alias("p2"))
        .select("company", "staff", F.expr("p2 div 2").cast("long").alias("pairs"))
        .orderBy(F.desc("pairs"), "company")
        .limit(k)
    )


def sample_employment(worked_at: DataFrame, n: int = 50) -> DataFrame:
    """The first ``n`` WORKED_AT edges by (user, company)."""
    return (
        worked_at.select(F.col("src").alias("user"), F.col("dst").alias("company"), "title")
        .orderBy("user", "company")
        .limit(n)
    )


def community_employment(assignment: DataFrame, worked_at: DataFrame, community_id: str) -> DataFrame:
    """User and employer pairs of the members of one community."""
    members = assignment.where(F.col("community_id") == F.lit(community_id)).select(F.col("name").alias("src"))
    return worked_at.join(members, "src", "left_semi").select(
        F.col("src").alias("user"), F.col("dst").alias("company"), "title"
    )


def recommend_peers(same_company: DataFrame, worked_at: DataFrame, name: str) -> DataFrame:
    """A user's SAME_COMPANY peers in either direction, with score and title.

    One row per peer (the larger score if both directions exist); the title
    is the peer's least non-null WORKED_AT title.
    """
    users = same_company.where((F.col("src_label") == "User") & (F.col("dst_label") == "User"))
    out = users.where(F.col("src") == name).select(F.col("dst").alias("peer"), "score")
    back = users.where(F.col("dst") == name).select(F.col("src").alias("peer"), "score")
    peers = out.unionByName(back).where(F.col("peer") != name).groupBy("peer").agg(F.max("score").alias("score"))
    titles = (
        worked_at.join(peers.select(F.col("peer").alias("src")), "src", "left_semi")
        .groupBy(F.col("src").alias("peer"))
        .agg(F.min("title").alias("title"))
    )
    return peers.join(titles, "peer", "left").select("peer", "score", "title")


def modularity(assignment: DataFrame, worked_at: DataFrame) -> DataFrame:
    """Modularity of any assignment over the co-worker projection, as one row.

    ``assignment`` has ``name`` and ``community_id``; users without a community
    stay alone.  A company of n people gives each of them n - 1 links, so sums
    per company and community replace the pairs.  Returns ``total_weight`` (both
    directions of every link) and ``modularity``, null without any link.
    """
    staff = worked_at.groupBy("dst").agg((F.count("*") - 1).alias("links"))
    members = worked_at.select(F.col("src").alias("name"), "dst").join(assignment.select("name", "community_id"), "name", "left")
    alone = F.when(F.col("community_id").isNull(), F.col("name")).alias("alone")
    shares = (
        members.groupBy("community_id", alone, "dst").agg(F.count("*").alias("n"))
        .join(staff, "dst")
        .groupBy("community_id", "alone")
        .agg(F.sum(F.col("n") * (F.col("n") - 1)).alias("inner"), F.sum(F.col("n") * F.col("links")).alias("total"))
    )
    # The grand total is one row.
    whole = shares.agg(F.coalesce(F.sum("total"), F.lit(0)).alias("total_weight"))
    weight = F.nullif(F.col("total_weight"), F.lit(0)).cast("double")
    parts = F.sum(F.col("inner") / weight - F.pow(F.col("total") / weight, F.lit(2)))
    return whole.join(shares, how="left", on=F.lit(True)).groupBy("total_weight").agg(parts.alias("modularity"))


def least_employer(worked_at: DataFrame) -> DataFrame:
    """A simple assignment to compare with: each user's employer with the least name."""
    return worked_at.groupBy(F.col("src").alias("name")).agg(F.min("dst").alias("community_id"))


def community_modularity(stored_users: DataFrame, worked_at: DataFrame) -> DataFrame:
    """Users, links, communities and modularity of a stored assignment, beside that of :func:`least_employer`."""
    counts = stored_users.agg(F.count("*").alias("users"), F.count_distinct("community_id").alias("communities"))
    simple = modularity(least_employer(worked_at), worked_at).select(F.col("modularity").alias("employer_modularity"))
    # Three tables of one row each.
    return counts.crossJoin(modularity(stored_users, worked_at)).crossJoin(simple).select(
        "users", "total_weight", "communities", "modularity", "employer_modularity"
    )
