"""People who worked at one company at the same time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workweb.functions import parse_month_date
from workweb.functions import company_key, person_key
from workweb.operators.common import non_empty
from workweb.operators.projections import DEFAULT_CHUNK, salted_lookup
from workweb.session import materialize
from workweb.sources.exports import ExportTables

#: Periods are brought together by stretches of so many months, so that a large employer is many keys.
STRETCH = 12


def latest_positions(tables: ExportTables) -> DataFrame:
    """owner, company, first and last month (as numbers; null if it goes on) of the positions in each owner's latest export that has any."""
    bundles = tables.bundles.select("bundle_id", "exported_at", person_key("owner").alias("owner")).where(non_empty("owner"))
    filled = bundles.join(tables["positions"].select("bundle_id").distinct(), "bundle_id", "left_semi")
    latest = filled.groupBy("owner").agg(F.max_by("bundle_id", F.struct("exported_at", "bundle_id")).alias("bundle_id"))
    month = lambda column: F.year(column) * 12 + F.month(column) - 1
    dated = tables["positions"].join(latest, "bundle_id").select(
        "owner", company_key("company_name").alias("company"), month(parse_month_date("started_on")).alias("first"),
        month(parse_month_date("finished_on")).alias("last"), non_empty("finished_on").alias("ended"),
    )
    readable = F.col("first").isNotNull() & (~F.col("ended") | (F.col("last") >= F.col("first")))
    return dated.where(non_empty("company") & readable).select("owner", "company", "first", F.when(F.col("ended"), F.col("last")).alias("last")).distinct()


def merged_periods(periods: DataFrame) -> DataFrame:
    """Each owner's periods at a company with overlapping and adjoining ones made one."""
    open_end = F.coalesce("last", F.lit(1 << 30))
    before = Window.partitionBy("owner", "company").orderBy("first", open_end).rowsBetween(Window.unboundedPreceding, -1)
    run = Window.partitionBy("owner", "company").orderBy("first", open_end)
    return (
        periods.withColumn("starts", (F.col("first") > F.max(open_end).over(before) + 1).cast("int"))
        .withColumn("run", F.sum(F.coalesce("starts", F.lit(0))).over(run))
        .groupBy("owner", "company", "run").agg(F.min("first").alias("first"), F.max(open_end).alias("last"))
        .select("owner", "company", "first", F.when(F.col("last") < 1 << 30, F.col("last")).alias("last"))
    )


def overlapping_colleagues(periods: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Pairs of owners with a month in common at a company, with the first and the last such month.

    ``periods`` has owner, company, first and last (numbers of months, null
    for a position that goes on).  Two periods overlap exactly if the later
    start lies in the other one.  So each start is one row, in its stretch of
    months, and each period has a row for every stretch it covers: a pair of
    periods meets once, and a company's staff only within a stretch.  Owners with
    several periods at a company bring all of them along.  A pair of owners is
    kept where their first common month begins, and the lists give the last one
    there, so pairs are never shuffled.
    """
    merged = materialize(merged_periods(periods), "periods")
    latest = merged.agg(F.max(F.greatest("first", F.coalesce("last", F.col("first"))))).first()[0] or 0
    end = F.coalesce("last", F.lit(latest))
    lists = merged.groupBy("owner", "company").agg(F.collect_list(F.struct("first", "last")).alias("all")).where(F.size("all") > 1)
    listed = materialize(merged.join(lists, ["owner", "company"], "left"), "period-lists")
    place = lambda stretch: F.struct("company", stretch.alias("stretch")).alias("place")
    starts = listed.select(
        place(F.floor(F.col("first") / STRETCH)), F.col("owner").alias("late"), F.col("first").alias("from"), F.col("last").alias("late_last"),
        F.col("all").alias("late_all"),
    )
    stretches = F.sequence(F.floor(F.col("first") / STRETCH), F.floor(end / STRETCH))
    covers = listed.withColumn("stretch", F.explode(stretches)).select(
        place(F.col("stretch")), F.col("owner").alias("early"), F.col("first").alias("early_first"), F.col("last").alias("early_last"),
        F.col("all").alias("early_all"),
    )
    inside = (F.col("from") >= F.col("early_first")) & (F.col("from") <= F.coalesce("early_last", F.lit(latest)))
    # Of two periods that start together, the one of the lesser name counts as the earlier.
    once = (F.col("from") > F.col("early_first")) | (F.col("early") < F.col("late"))
    met = salted_lookup(starts, covers, "place", chunk).where(inside & once & (F.col("early") != F.col("late")))
    several = F.col("late_all").isNotNull() | F.col("early_all").isNotNull()
    pairs = met.withColumn("common", F.when(several, _common_periods())).where(
        F.col("common").isNull() | (F.array_min(F.col("common.first")) == F.col("from"))
    )
    last = F.when(F.col("common").isNull(), F.least("late_last", "early_last")).when(
        ~F.exists("common", lambda c: c["last"].isNull()), F.array_max(F.col("common.last"))
    )
    return pairs.select(
        F.least("early", "late").alias("person_a"), F.greatest("early", "late").alias("person_b"), F.col("place.company").alias("company"),
        F.col("from").alias("first"), last.alias("last"),
    ).select("person_a", "person_b", "company", _first_day("first").alias("first_month"), F.when(F.col("last").isNotNull(), _first_day("last")).alias("last_month"))


def _common_periods() -> Column:
    """What the periods of both owners of a pair have in common; ``last`` is null where both go on."""
    late = F.coalesce("late_all", F.array(F.struct(F.col("from").alias("first"), F.col("late_last").alias("last"))))
    early = F.coalesce("early_all", F.array(F.struct(F.col("early_first").alias("first"), F.col("early_last").alias("last"))))
    both = lambda x, y: F.struct(F.greatest(x["first"], y["first"]).alias("first"), F.least(x["last"], y["last"]).alias("last"))
    common = F.flatten(F.transform(late, lambda x: F.transform(early, lambda y: both(x, y))))
    return F.filter(common, lambda c: c["last"].isNull() | (c["first"] <= c["last"]))


def _first_day(month: str) -> Column:
    return F.make_date(F.floor(F.col(month) / 12).cast("int"), (F.col(month) % 12 + 1).cast("int"), F.lit(1))
