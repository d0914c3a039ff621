"""Who is who across all exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workweb.functions import contact_key, person_key
from workweb.operators.common import non_empty, union_all
from workweb.operators.components import connected
from workweb.session import materialize
from workweb.sources.exports import ExportTables


def sightings(tables: ExportTables) -> DataFrame:
    """Distinct name, link and email of everybody whom an export names; an empty link or email is null."""
    filled = lambda column: F.when(F.col(column) != "", F.col(column))
    nothing = F.lit(None).cast("string")

    def seen(rows: DataFrame, name: Column, link: Column = nothing, email: Column = nothing) -> DataFrame:
        return rows.select(name.alias("name"), link.alias("link"), email.alias("email"))

    return union_all([
        seen(tables["connections"], contact_key("first_name", "last_name"), filled("url"), filled("email_address")),
        seen(tables["invitations"], person_key("from_name"), filled("inviter_profile_url")),
        seen(tables["invitations"], person_key("to_name"), filled("invitee_profile_url")),
        seen(tables.bundles, person_key("owner")),
    ]).where(non_empty("name")).distinct()


def resolve_identities(seen: DataFrame) -> DataFrame:
    """The person behind each sighting (name, link, email).

    Sightings that share a link or an email are one person, also through
    others in between.  One with neither is the person of that name, if just
    one is seen with a link or email, else a person of its own.  A person is
    called by their least link, else their least email, else the name.
    """
    seen = materialize(seen, "sightings")
    # Links sort before emails, so the least handle of a person is a link if there is one.
    link, email = F.concat(F.lit("0"), "link"), F.concat(F.lit("1"), "email")
    both = seen.where("link IS NOT NULL AND email IS NOT NULL").select(link.alias("a"), email.alias("b"))
    roots = connected(both).select(F.col("item").alias("handle"), "root")
    known = (
        seen.withColumn("handle", F.coalesce(link, email)).where("handle IS NOT NULL").join(roots, "handle", "left")
        .select("name", "link", "email", F.substring(F.coalesce("root", "handle"), 2, 1 << 30).alias("person"))
    )
    single = known.groupBy("name").agg(F.min("person").alias("person"), F.max("person").alias("_other")).where("person = _other").drop("_other")
    bare = seen.where("link IS NULL AND email IS NULL").join(single, "name", "left").select("name", "link", "email", F.coalesce("person", "name").alias("person"))
    return known.unionByName(bare)
