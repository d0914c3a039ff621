"""Node tables of the professional graph, built from staged tables.

Each node table holds one row per key; a key that is null or empty gets no
node (such rows are reported by the audits instead).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workweb.functions import person_key
from workweb.operators.common import non_empty, union_all


def user_nodes(bundles: DataFrame, contact_names: DataFrame, parties: DataFrame) -> DataFrame:
    """People: every bundle owner, every contact and every invitation party."""
    owners = bundles.select(person_key("owner").alias("name"))
    return union_all([owners, contact_names.select("name"), parties.select("name")]).where(
        non_empty("name")
    ).distinct()


def company_nodes(positions: DataFrame, contact_jobs: DataFrame, follows: DataFrame, saved_jobs: DataFrame) -> DataFrame:
    """Employers, contacts' employers, followed and saved-job companies."""
    # Distinct names per table: the planner then leaves out the other columns, with their dates, before it compares rows.
    names = union_all([df.select(F.col("company").alias("name")).distinct() for df in (positions, contact_jobs, follows, saved_jobs)])
    return names.where(non_empty("name")).distinct()


def university_nodes(education: DataFrame) -> DataFrame:
    """Schools exactly as written (case and spaces significant)."""
    return education.select(F.col("school").alias("name")).where(non_empty("name")).distinct()


def language_nodes(languages: DataFrame) -> DataFrame:
    """One node per staged language name."""
    return languages.select("name").where(non_empty("name")).distinct()


def certification_nodes(certifications: DataFrame) -> DataFrame:
    """One node per (name, authority) with both parts present."""
    return (
        certifications.select("name", "authority")
        .where(non_empty("name") & non_empty("authority"))
        .distinct()
    )


def skill_nodes(skills: DataFrame) -> DataFrame:
    """One node per title-cased skill name, with its lower-case form."""
    return skills.select("name", "name_lower").distinct()


def job_nodes(saved_jobs: DataFrame) -> DataFrame:
    """One node per saved job of an owner; company stays a text property."""
    return saved_jobs.select("job_id", "owner", "title", "company", "saved_at")
