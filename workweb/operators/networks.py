"""How networks grow and change: connections per month, moves between employers, referrals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workweb.functions import company_key, contact_key, person_key
from workweb.operators.common import non_empty
from workweb.sources.exports import ExportTables


def connection_growth(connected: DataFrame) -> DataFrame:
    """Connections added per owner and month, with the running total.

    ``connected`` has one row per contact (``src``) and owner (``dst``) with
    ``since``.  Months without a new connection have no row.
    """
    monthly = connected.groupBy(F.col("dst").alias("owner"), F.trunc("since", "month").alias("month")).agg(
        F.count("*").alias("added")
    )
    until = Window.partitionBy("owner").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("total", F.sum("added").over(until))


def employer_turnover(tables: ExportTables) -> DataFrame:
    """Contacts whose company differs between two exports of one owner.

    Each export that names a company for the contact is compared with the
    owner's next such export, by ``exported_at`` and then bundle.  Every
    company found only in the earlier one is paired with every company found
    only in the later one.
    """
    bundles = tables.bundles.select("bundle_id", "exported_at", person_key("owner").alias("owner")).where(non_empty("owner"))
    named = tables["connections"].select(
        "bundle_id", contact_key("first_name", "last_name").alias("contact"), company_key("company").alias("company")
    ).where(non_empty("contact") & non_empty("company"))
    # A contact's companies in one export are those of one name in one person's list, so the set is small.
    per_export = named.join(bundles, "bundle_id").groupBy("owner", "contact", "exported_at", "bundle_id").agg(
        F.collect_set("company").alias("companies")
    )
    following = Window.partitionBy("owner", "contact").orderBy("exported_at", "bundle_id")
    return (
        per_export.withColumn("new_bundle_id", F.lead("bundle_id").over(following))
        .withColumn("later", F.lead("companies").over(following))
        .select(
            "owner", "contact", F.col("bundle_id").alias("old_bundle_id"), "new_bundle_id",
            F.explode(F.array_except("companies", "later")).alias("old_company"), "companies", "later",
        )
        .select(
            "owner", "contact", "old_bundle_id", "new_bundle_id", "old_company",
            F.explode(F.array_except("later", "companies")).alias("new_company"),
        )
    )


def saved_job_referrals(saved_jobs: DataFrame, connected: DataFrame, worked_at: DataFrame) -> DataFrame:
    """For each saved job, the owner's contacts with a job at that company.

    The contacts are brought to their companies first, so the jobs meet them
    by owner and company at once, and an employer that many people share
    isn't a key of its own.
    """
    contacts = connected.select(F.col("src").alias("contact"), F.col("dst").alias("owner")).distinct()
    employed = worked_at.select(F.col("src").alias("contact"), F.col("dst").alias("company"), F.col("title").alias("contact_title"))
    jobs = saved_jobs.where(non_empty("owner") & non_empty("company")).select("owner", "title", "company", "saved_at").distinct()
    return (
        jobs.join(contacts.where(F.col("contact") != F.col("owner")).join(employed, "contact"), ["owner", "company"])
        .select("owner", "title", "company", "saved_at", "contact", "contact_title")
    )


def talent_flow(positions: DataFrame) -> DataFrame:
    """Moves between employers, per ordered pair of companies.

    ``positions`` has ``owner``, ``company`` and ``start_date``.  From each date
    on which a person started somewhere to the next, they move from every
    company of the earlier date to every other company of the later one.
    """
    dated = positions.where(non_empty("owner") & non_empty("company") & F.col("start_date").isNotNull())
    # One person starts at few companies on one day, so the sets are small.
    starts = dated.groupBy("owner", "start_date").agg(F.collect_set("company").alias("companies"))
    following = Window.partitionBy("owner").orderBy("start_date")
    steps = (
        starts.withColumn("moved_on", F.lead("start_date").over(following))
        .withColumn("later", F.lead("companies").over(following))
        .select("owner", "moved_on", "later", F.explode("companies").alias("from_company"))
        .select("owner", "moved_on", "from_company", F.explode("later").alias("to_company"))
        .where(F.col("from_company") != F.col("to_company"))
    )
    per_person = steps.groupBy("from_company", "to_company", "owner").agg(
        F.count("*").alias("moves"), F.max("moved_on").alias("last_move")
    )
    return per_person.groupBy("from_company", "to_company").agg(
        F.count("*").alias("people"), F.sum("moves").alias("moves"), F.max("last_move").alias("last_move")
    )
