"""How export columns fill and vary from month to month, from small stored summaries.

A summary holds a column's rows, its nulls and a sketch of its different values
in one month.  Sketches can be united, so the number of different values over
many months needs no second look at the exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workweb.operators.common import union_all
from workweb.sources.exports import ExportTables

#: 2 to this power is the number of registers of a sketch; 12 gives estimates within about 2 %.
PRECISION = 12

_KEYS = ["table_name", "column_name", "month"]


def column_summaries(tables: ExportTables) -> DataFrame:
    """table_name, column_name, month, rows, nulls and sketch, by the month in which a bundle was exported."""
    months = tables.bundles.select("bundle_id", F.trunc(F.col("exported_at").cast("date"), "month").alias("month"))
    found = []
    for kind in tables.kinds:
        rows = tables[kind].join(months, "bundle_id")
        columns = [c for c in tables[kind].columns if c != "bundle_id"]
        measured = rows.groupBy("month").agg(
            F.count("*").alias("rows"), *[F.count(c).alias(f"n_{c}") for c in columns], *[F.hll_sketch_agg(c, PRECISION).alias(f"s_{c}") for c in columns]
        )
        each = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), (F.col("rows") - F.col(f"n_{c}")).alias("nulls"), F.col(f"s_{c}").alias("sketch")) for c in columns
        ])).alias("of")
        found.append(measured.select(F.lit(kind).alias("table_name"), "month", "rows", each).select("table_name", "of.column_name", "month", "rows", "of.nulls", "of.sketch"))
    return union_all(found)


def united_summaries(summaries: DataFrame) -> DataFrame:
    """Summaries of several sets of exports as one per table, column and month."""
    return summaries.groupBy(*_KEYS).agg(F.sum("rows").alias("rows"), F.sum("nulls").alias("nulls"), F.hll_union_agg("sketch").alias("sketch"))


def column_drift(summaries: DataFrame) -> DataFrame:
    """Rows, nulls and different values of each month, and the different values up to it."""
    summaries = united_summaries(summaries)
    earlier = summaries.select("table_name", "column_name", F.col("month").alias("_until"), F.col("sketch").alias("_sketch"))
    # A column has one summary per month, so the pairs are few.
    so_far = (
        summaries.select(*_KEYS).join(earlier, ["table_name", "column_name"]).where(F.col("_until") <= F.col("month"))
        .groupBy(*_KEYS).agg(F.hll_sketch_estimate(F.hll_union_agg("_sketch")).cast("double").alias("distinct_so_far"))
    )
    return summaries.join(so_far, _KEYS).select(*_KEYS, "rows", "nulls", F.hll_sketch_estimate("sketch").cast("double").alias("distinct_values"), "distinct_so_far")
