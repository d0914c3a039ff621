"""Load audits: reconcile the graph with the raw exports, check key rules.

Every audit is an anti-join or a grouped count; none collects rows to the
driver, and none fails a load: findings are rows to store or print.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workweb.functions import contact_key, joined_name, person_key
from workweb.operators.common import non_empty, union_all


def missing_connections(connection_lines: DataFrame, connected: DataFrame) -> DataFrame:
    """Distinct (contact, owner, since) lines with no CONNECTED edge of that date.

    A null date or an empty contact never matches an edge, so such lines
    are always reported; so is an older date of a pair whose edge kept a
    later one.
    """
    lines = connection_lines.select("contact", "owner", "since").distinct()
    edges = connected.select(
        F.col("src").alias("contact"), F.col("dst").alias("owner"), F.col("since").alias("edge_since")
    )
    cond = [
        lines["contact"] == edges["contact"],
        lines["owner"] == edges["owner"],
        lines["since"] == edges["edge_since"],
    ]
    return lines.join(edges, cond, "left_anti")


def missing_users(connections: DataFrame, users: DataFrame) -> DataFrame:
    """Raw contact names whose person key has no User node (compared by key)."""
    raw = connections.select(joined_name("first_name", "last_name").alias("raw_name")).distinct()
    keyed = raw.withColumn("_key", person_key("raw_name"))
    return keyed.join(users.select(F.col("name").alias("_key")), "_key", "left_anti").select("raw_name")


def missing_companies(offered: dict[str, DataFrame], companies: DataFrame) -> DataFrame:
    """Company values offered by each staging table that have no Company node.

    Counts are taken per (source, company) before the anti-join, so each
    offered value is looked up once.
    """
    counted = union_all([
        df.groupBy("company").agg(F.count(F.lit(1)).alias("rows")).withColumn("source", F.lit(src))
        for src, df in offered.items()
    ])
    names = companies.select(F.col("name").alias("company"))
    return counted.join(names, "company", "left_anti").select("source", "company", F.col("rows").cast("long"))


def duplicate_names(node_tables: dict[str, DataFrame]) -> DataFrame:
    """Names held by more than one node within one label."""
    labelled = union_all([df.select(F.lit(label).alias("label"), "name") for label, df in node_tables.items()])
    return (
        labelled.groupBy("label", "name")
        .agg(F.count(F.lit(1)).alias("nodes"))
        .where(F.col("nodes") > 1)
    )


def unique_violations(rules: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Key values occurring more than once, per label; null keys are ignored.

    ``rules[label] = (node_table, key_column)``.
    """
    keyed = union_all([
        df.select(F.lit(label).alias("label"), F.col(key).cast("string").alias("key_value"))
        for label, (df, key) in rules.items()
    ])
    return (
        keyed.where(F.col("key_value").isNotNull())
        .groupBy("label", "key_value")
        .agg(F.count(F.lit(1)).alias("nodes"))
        .where(F.col("nodes") > 1)
    )


def node_key_violations(certifications: DataFrame, cert_nodes: DataFrame) -> DataFrame:
    """Staged certifications with an incomplete (name, authority) key, and
    certification nodes whose key occurs more than once."""
    has_name, has_auth = non_empty("name"), non_empty("authority")
    incomplete = certifications.where(~(has_name & has_auth)).select(
        "owner",
        "name",
        "authority",
        F.when(~has_name & ~has_auth, "missing both")
        .when(~has_name, "missing name")
        .otherwise("missing authority")
        .alias("reason"),
    )
    duplicates = (
        cert_nodes.groupBy("name", "authority")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(F.lit(None).cast("string").alias("owner"), "name", "authority", F.lit("duplicate").alias("reason"))
    )
    return incomplete.unionByName(duplicates)


def ambiguous_identities(connections: DataFrame, invitations: DataFrame) -> DataFrame:
    """Person keys seen with several profile links, and links seen with several keys.

    One row per finding: ``kind`` is 'namesakes' for a key and 'spellings' for
    a link, ``alternatives`` the sorted links or keys.  A sighting without a
    link or a key doesn't count.
    """
    sightings = union_all([
        connections.select(F.col("url").alias("link"), contact_key("first_name", "last_name").alias("key")),
        invitations.select(F.col("inviter_profile_url").alias("link"), person_key("from_name").alias("key")),
        invitations.select(F.col("invitee_profile_url").alias("link"), person_key("to_name").alias("key")),
    ]).where(non_empty("link") & non_empty("key")).distinct()
    both_ways = sightings.select(F.inline(F.array(
        F.struct(F.lit("namesakes").alias("kind"), F.col("key").alias("value"), F.col("link").alias("other")),
        F.struct(F.lit("spellings").alias("kind"), F.col("link").alias("value"), F.col("key").alias("other")),
    )))
    found = both_ways.groupBy("kind", "value").agg(F.array_sort(F.collect_list("other")).alias("alternatives"))
    return found.where(F.size("alternatives") > 1)


def company_aliases(companies: DataFrame, worked_at: DataFrame) -> DataFrame:
    """Company nodes whose names differ only in case, spaces and signs.

    One row per such node with its ``staff`` and the ``canonical`` name of its
    group: the one with the most staff, then the least name.
    """
    staff = worked_at.groupBy(F.col("dst").alias("company")).agg(F.count("*").alias("staff"))
    spelled = (
        companies.select(F.col("name").alias("company"), F.lower(F.regexp_replace("name", r"[^\p{L}\p{Nd}]", "")).alias("letters"))
        .where(non_empty("letters"))
        .join(staff, "company", "left")
        .select("company", "letters", F.coalesce("staff", F.lit(0)).alias("staff"))
    )
    groups = spelled.groupBy("letters").agg(
        F.min_by("company", F.struct(-F.col("staff"), F.col("company"))).alias("canonical"), F.count("*").alias("names")
    ).where(F.col("names") > 1)
    return spelled.join(groups, "letters").select("company", "canonical", "staff")
