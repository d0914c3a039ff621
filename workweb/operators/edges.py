"""Edge tables of the professional graph, built from staged tables.

One edge per type, source and target: where several staged rows describe the
same pair, a fixed survivor rule picks one (``pick_one``, a grouped
``min_by`` that reduces on every executor before the shuffle).  Endpoints
are node keys computed during staging, so every edge names nodes of
``user_nodes`` and the target table by construction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workweb.operators.common import asc, desc, non_empty, pick_one, union_all

# Survivor rules of the merged edge tables: key columns and row order.
STUDIED_AT_ORDER = [desc("start_date"), asc("degree"), asc("end_date")]
SPEAKS_ORDER = [asc("proficiency")]
OWNER_WORKED_AT_ORDER = [desc("start_date"), asc("title"), asc("location"), asc("end_date")]
INVITED_ORDER = [desc("sent_at"), asc("direction")]
CONNECTED_ORDER = [desc("since")]
FOLLOWS_ORDER = [desc("since")]


def studied_at_edges(education: DataFrame) -> DataFrame:
    """Owner to school, with degree and period of the latest study there."""
    rows = education.where(non_empty("school")).select(
        F.col("owner").alias("src"), F.col("school").alias("dst"), "degree", "start_date", "end_date"
    )
    return pick_one(rows, ["src", "dst"], STUDIED_AT_ORDER)


def speaks_edges(languages: DataFrame) -> DataFrame:
    """Owner to language, with the least proficiency listed."""
    rows = languages.where(non_empty("name")).select(
        F.col("owner").alias("src"), F.col("name").alias("dst"), "proficiency"
    )
    return pick_one(rows, ["src", "dst"], SPEAKS_ORDER)


def has_cert_edges(certifications: DataFrame) -> DataFrame:
    """Owner to certification, matched on both name and authority."""
    return certifications.where(non_empty("name") & non_empty("authority")).select(
        F.col("owner").alias("src"),
        F.col("name").alias("dst_name"),
        F.col("authority").alias("dst_authority"),
        "start_date",
        "license",
    )


def has_skill_edges(skills: DataFrame) -> DataFrame:
    """Owner to skill; repeats in any case give one edge."""
    return skills.select(F.col("owner").alias("src"), F.col("name").alias("dst")).distinct()


def owner_worked_at_edges(positions: DataFrame) -> DataFrame:
    """Owner to employer, with the latest position held there."""
    rows = positions.where(non_empty("company")).select(
        F.col("owner").alias("src"), F.col("company").alias("dst"), "title", "location", "start_date", "end_date"
    )
    return pick_one(rows, ["src", "dst"], OWNER_WORKED_AT_ORDER)


def worked_at_order() -> list:
    """Owners' dated rows beat contact rows; then the least title, null last."""
    return [asc("_contact"), desc("start_date"), asc("title"), asc("location"), asc("end_date")]


def worked_at_edges(owner_edges: DataFrame, contact_jobs: DataFrame) -> DataFrame:
    """All WORKED_AT edges: owners' positions plus contacts' employers."""
    owner_rows = owner_edges.withColumn("_contact", F.lit(False))
    contact_rows = contact_jobs.select(
        F.col("user").alias("src"), F.col("company").alias("dst"), "title", F.lit(True).alias("_contact")
    )
    rows = union_all([owner_rows, contact_rows])
    picked = pick_one(rows, ["src", "dst"], worked_at_order())
    return picked.select("src", "dst", "title", "location", "start_date", "end_date")


def invited_edges(invitations: DataFrame) -> DataFrame:
    """Sender to recipient; the direction column never flips the edge."""
    rows = invitations.where(non_empty("from_key") & non_empty("to_key")).select(
        F.col("from_key").alias("src"), F.col("to_key").alias("dst"), "sent_at", "direction"
    )
    return pick_one(rows, ["src", "dst"], INVITED_ORDER)


def connected_edges(connections: DataFrame) -> DataFrame:
    """Contact to owner, one direction only, with the latest date."""
    rows = connections.select(F.col("contact").alias("src"), F.col("owner").alias("dst"), "since")
    return pick_one(rows, ["src", "dst"], CONNECTED_ORDER)


def follows_edges(follows: DataFrame) -> DataFrame:
    """Owner to followed company, with the latest follow time."""
    rows = follows.where(non_empty("company")).select(
        F.col("owner").alias("src"), F.col("company").alias("dst"), "since"
    )
    return pick_one(rows, ["src", "dst"], FOLLOWS_ORDER)


def saved_job_edges(saved_jobs: DataFrame) -> DataFrame:
    """Owner to each saved job."""
    return saved_jobs.select(F.col("owner").alias("src"), "job_id", "title", "company", "saved_at")
