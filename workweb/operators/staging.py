"""Staging: each export kind becomes a typed, keyed, de-duplicated table.

Person and company keys are computed here once, from the raw values, and
every later node and edge table reuses these columns.  Rows are attached to
their owner through ``bundles``; rows of unknown bundles are ignored by the
owner-keyed tables.  The join to ``bundles`` is left to the planner: the
bundle table is a few hundred times smaller than the export tables, so it
is broadcast while small enough and shuffled otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workweb.functions import (
    company_key,
    contact_key,
    parse_day_date,
    parse_month_date,
    parse_short_timestamp,
    parse_zoned_timestamp,
    person_key,
    title_words,
)
from workweb.operators.common import asc, desc, non_empty, pick_one
from workweb.sources.exports import ExportTables


def owners(bundles: DataFrame) -> DataFrame:
    """``(bundle_id, owner)`` with the owner's person key."""
    return bundles.select("bundle_id", person_key("owner").alias("owner"))


def _owned(tables: ExportTables, kind: str) -> DataFrame:
    return tables[kind].join(owners(tables.bundles), "bundle_id")


def stage_positions(tables: ExportTables) -> DataFrame:
    """The owner's job history, one row per distinct position line."""
    return _owned(tables, "positions").select(
        "owner",
        company_key("company_name").alias("company"),
        "title",
        "location",
        parse_month_date("started_on").alias("start_date"),
        parse_month_date("finished_on").alias("end_date"),
    ).distinct()


def stage_education(tables: ExportTables) -> DataFrame:
    """The owner's studies, school as written, with parsed months."""
    return _owned(tables, "education").select(
        "owner",
        F.col("school_name").alias("school"),
        F.col("degree_name").alias("degree"),
        parse_month_date("start_date").alias("start_date"),
        parse_month_date("end_date").alias("end_date"),
    ).distinct()


def stage_languages(tables: ExportTables) -> DataFrame:
    """Languages, title-cased but not trimmed, with proficiency."""
    return (
        _owned(tables, "languages")
        .where(F.col("name").isNotNull())
        .select("owner", title_words("name").alias("name"), "proficiency")
        .distinct()
    )


def stage_certifications(tables: ExportTables) -> DataFrame:
    """Certifications per owner and trimmed (name, authority).

    Survivor per key: the latest start month (null lowest), then the least
    licence (null last).
    """
    staged = _owned(tables, "certifications").select(
        "owner",
        F.trim("name").alias("name"),
        F.trim("authority").alias("authority"),
        parse_month_date("started_on").alias("start_date"),
        F.col("license_number").alias("license"),
    )
    picked = pick_one(staged, ["owner", "name", "authority"], [desc("start_date"), asc("license")])
    return picked.select("owner", "name", "authority", "start_date", "license")


def job_id(owner, title, company, saved_at) -> F.Column:
    """Content-derived job id: SHA-256 of the four identifying values.

    The time enters as microseconds since the epoch, so the id does not
    depend on the session time zone; JSON field names keep null parts
    distinguishable.
    """
    payload = F.to_json(
        F.struct(
            F.col(owner).alias("o"),
            F.col(title).alias("t"),
            F.col(company).alias("c"),
            F.unix_micros(F.col(saved_at)).alias("s"),
        )
    )
    return F.sha2(payload, 256)


def stage_saved_jobs(tables: ExportTables) -> DataFrame:
    """Saved jobs with trimmed title, company key, save time and job id."""
    staged = _owned(tables, "saved_jobs").select(
        "owner",
        F.trim("job_title").alias("title"),
        company_key("company_name").alias("company"),
        parse_short_timestamp("saved_date").alias("saved_at"),
    ).distinct()
    return staged.withColumn("job_id", job_id("owner", "title", "company", "saved_at"))


def stage_skills(tables: ExportTables) -> DataFrame:
    """Skills title-cased (case variants merge), with a lower-case name."""
    return (
        _owned(tables, "skills")
        .where(F.col("name").isNotNull())
        .select("owner", title_words("name").alias("name"))
        .distinct()
        .withColumn("name_lower", F.lower("name"))
    )


def stage_follows(tables: ExportTables) -> DataFrame:
    """Followed companies per owner, company key and follow time."""
    return _owned(tables, "company_follows").select(
        "owner",
        company_key("organization").alias("company"),
        parse_zoned_timestamp("followed_on").alias("since"),
    ).distinct()


def contact_lines(tables: ExportTables) -> DataFrame:
    """Every connection line with its keys computed once.

    ``contact`` (person key of the joined name, '' for private members),
    ``company`` (company key), ``title`` (trimmed position), ``owner``
    (null for a bundle missing from ``bundles``) and ``since`` (parsed
    date).  The contact-based staged tables below all derive from it, so the
    name rules run once per line.
    """
    return tables["connections"].join(owners(tables.bundles), "bundle_id", "left").select(
        contact_key("first_name", "last_name").alias("contact"),
        company_key("company").alias("company"),
        F.trim("position").alias("title"),
        "owner",
        parse_day_date("connected_on").alias("since"),
    )


def stage_contact_jobs(tables: ExportTables, lines: DataFrame | None = None) -> DataFrame:
    """Each contact's employer and position over all connection lists."""
    lines = contact_lines(tables) if lines is None else lines
    return (
        lines.select(F.col("contact").alias("user"), "company", "title")
        .where(non_empty("user") & non_empty("company"))
        .distinct()
    )


def stage_invitations(tables: ExportTables) -> DataFrame:
    """Invitations with sender and recipient person keys and send time."""
    return tables["invitations"].select(
        person_key("from_name").alias("from_key"),
        person_key("to_name").alias("to_key"),
        parse_short_timestamp("sent_at").alias("sent_at"),
        "direction",
    ).distinct()


def stage_contact_names(tables: ExportTables, lines: DataFrame | None = None) -> DataFrame:
    """Distinct non-empty person keys of all contacts."""
    lines = contact_lines(tables) if lines is None else lines
    return lines.select(F.col("contact").alias("name")).where(non_empty("name")).distinct()


def connection_lines(tables: ExportTables, lines: DataFrame | None = None) -> DataFrame:
    """Every connection line of a known bundle as (contact, owner, since)."""
    lines = contact_lines(tables) if lines is None else lines
    return lines.where(F.col("owner").isNotNull()).select("contact", "owner", "since")


def stage_connections(tables: ExportTables, lines: DataFrame | None = None) -> DataFrame:
    """Contact-to-owner connections with both names and a parsed date."""
    return (
        connection_lines(tables, lines)
        .where(non_empty("contact") & non_empty("owner") & F.col("since").isNotNull())
        .distinct()
    )


def invitation_parties(invitations: DataFrame) -> DataFrame:
    """Every non-empty sender or recipient key of staged invitations, once."""
    # Distinct pairs need no send times, so these aren't read.
    pairs = invitations.select("from_key", "to_key").distinct()
    names = pairs.select(F.explode(F.array("from_key", "to_key")).alias("name"))
    return names.where(non_empty("name")).distinct()
