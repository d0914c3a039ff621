"""Pre-cleaning of contact names into new CSV copies of the exports.

Every row and every other column passes through unchanged; the input is
never overwritten.  The copies are written with a header and quoted fields,
and the counts are read back from what was written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workweb.functions import scrub_contact_name, scrub_invitation_name
from workweb.sources.exports import EXPORT_COLUMNS, ExportTables, read_clean_csv, write_clean_csv

SCRUBBED = {
    "connections": {"first_name": scrub_contact_name, "last_name": scrub_contact_name},
    "invitations": {"to_name": scrub_invitation_name},
}


def scrubbed_copy(df: DataFrame, rules: dict) -> DataFrame:
    """The table with the scrubbed columns replaced."""
    return df.select(*[rules[c](c).alias(c) if c in rules else F.col(c) for c in df.columns])


def changed_rows(df: DataFrame, rules: dict):
    """True where at least one scrubbed column differs (null equals null)."""
    changed = F.lit(False)
    for c, fn in rules.items():
        changed = changed | ~F.col(c).eqNullSafe(fn(c))
    return changed


def preclean(spark: SparkSession, exports: ExportTables, out_dir: str) -> DataFrame:
    """Write scrubbed copies; return ``(table_name, rows_in, rows_out, changed)``.

    Input rows and changes are counted in one pass over the input, output
    rows by reading the written copy back; the two are combined in a single
    aggregation over tagged rows.
    """
    reports = []
    for kind, rules in SCRUBBED.items():
        df = exports[kind].select("bundle_id", *EXPORT_COLUMNS[kind])
        path = f"{out_dir}/{kind}"
        write_clean_csv(scrubbed_copy(df, rules), path)
        written = read_clean_csv(spark, path, kind)
        tagged = df.select(
            F.lit(1).alias("i"), F.lit(0).alias("o"), changed_rows(df, rules).alias("c")
        ).unionByName(written.select(F.lit(0).alias("i"), F.lit(1).alias("o"), F.lit(False).alias("c")))
        reports.append(
            tagged.agg(
                F.lit(kind).alias("table_name"),
                F.sum("i").cast("long").alias("rows_in"),
                F.sum("o").cast("long").alias("rows_out"),
                F.count_if("c").cast("long").alias("changed"),
            )
        )
    return reduce(DataFrame.unionByName, reports)
