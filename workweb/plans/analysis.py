"""Analysis jobs: PageRank of employers, co-worker communities, similarity.

Each job reads node and edge tables, runs one algorithm, stores what it
derives (a community on every user, Community nodes and their edges,
SAME_COMPANY edges) as new Parquet tables, and returns a small report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workweb.operators.common import union_all
from workweb.operators.louvain import louvain_communities
from workweb.operators.pagerank import pagerank
from workweb.operators.projections import title_weighted_edges
from workweb.operators.reports import community_summary, similarity_stats, top_ranked


def employer_pagerank(users: DataFrame, companies: DataFrame, worked_at: DataFrame, max_iter: int = 20) -> DataFrame:
    """``(label, name, score)`` for every User and Company node.

    Edges are titled WORKED_AT edges weighted by title frequency; damping
    0.85, tolerance 1e-6.
    """
    vertices = union_all([
        users.select(F.struct(F.lit("User").alias("label"), F.col("name")).alias("id")),
        companies.select(F.struct(F.lit("Company").alias("label"), F.col("name")).alias("id")),
    ])
    weighted = title_weighted_edges(worked_at)
    edges = weighted.select(
        F.struct(F.lit("User").alias("label"), F.col("src").alias("name")).alias("src"),
        F.struct(F.lit("Company").alias("label"), F.col("dst").alias("name")).alias("dst"),
        "weight",
    )
    scores = pagerank(vertices, edges, damping=0.85, max_iter=max_iter, tol=1e-6)
    return scores.select(F.col("id.label").alias("label"), F.col("id.name").alias("name"), "score")


def employer_pagerank_top(users: DataFrame, companies: DataFrame, worked_at: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-ranked nodes, ranks 1..k."""
    return top_ranked(employer_pagerank(users, companies, worked_at), k)


def attach_communities(spark: SparkSession, users: DataFrame, assignment: DataFrame, path: str) -> DataFrame:
    """Write ``community_id`` onto every User node, keeping other properties.

    Returns one row: properties written and number of distinct communities.
    """
    keep = [c for c in users.columns if c != "community_id"]
    stored = users.select(*keep).join(assignment.select("name", "community_id"), "name", "left")
    stored.write.mode("errorifexists").parquet(path)
    written = spark.read.parquet(path)
    return written.agg(
        F.count("community_id").cast("long").alias("properties_written"),
        F.count_distinct("community_id").cast("long").alias("community_count"),
    )


def community_graph(stored_users: DataFrame, worked_at: DataFrame) -> dict[str, DataFrame]:
    """Community nodes, BELONGS_TO (user to community) and HAS_COMPANY
    (community to the companies its members worked at)."""
    members = stored_users.where(F.col("community_id").isNotNull()).select("name", "community_id")
    nodes = members.select(F.col("community_id").alias("name")).distinct()
    belongs = members.select(F.col("name").alias("src"), F.col("community_id").alias("dst"))
    has_company = (
        worked_at.select(F.col("src").alias("name"), F.col("dst").alias("company"))
        .join(members, "name")
        .select(F.col("community_id").alias("src"), F.col("company").alias("dst"))
        .distinct()
    )
    return {"community_nodes": nodes, "belongs_to_edges": belongs, "has_company_edges": has_company}


def write_community_graph(spark: SparkSession, stored_users: DataFrame, worked_at: DataFrame, base: str) -> DataFrame:
    """Write the community tables; return them as ``(kind, src, dst)`` rows."""
    tables = community_graph(stored_users, worked_at)
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{base}/{name}")
    belongs = spark.read.parquet(f"{base}/belongs_to_edges").select(F.lit("BELONGS_TO").alias("kind"), "src", "dst")
    has = spark.read.parquet(f"{base}/has_company_edges").select(F.lit("HAS_COMPANY").alias("kind"), "src", "dst")
    return belongs.unionByName(has)


def coworker_communities(
    spark: SparkSession, users: DataFrame, worked_at: DataFrame, base: str
) -> tuple[DataFrame, DataFrame]:
    """Louvain over the co-worker projection, stored on users and as
    community tables; returns (stored users, five-largest summary)."""
    memberships = worked_at.select(F.col("src").alias("user"), F.col("dst").alias("company"))
    assignment = louvain_communities(users, memberships)
    attach_communities(spark, users, assignment, f"{base}/user_nodes")
    stored = spark.read.parquet(f"{base}/user_nodes")
    write_community_graph(spark, stored, worked_at, base)
    return stored, community_summary(stored, worked_at)


def store_same_company(spark: SparkSession, pairs: DataFrame, path: str) -> DataFrame:
    """Write SAME_COMPANY edges with their score and read them back."""
    pairs.select("src_label", "src", "dst_label", "dst", "score").write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def employment_similarity_report(spark: SparkSession, pairs: DataFrame, path: str) -> DataFrame:
    """Store SAME_COMPANY edges; report edges, nodes with peers and degrees."""
    return similarity_stats(store_same_company(spark, pairs, path))
