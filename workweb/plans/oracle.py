"""Reference SQL of the queries whose result plain SQL can state.

Each statement is a ``.sql`` file in ``workweb/plans/sql`` named for what it
computes; it runs on DuckDB over the export tables registered as views
under their names, and the tests compare it with the Spark job.
"""

from __future__ import annotations

from importlib import resources

# Query name to the reference SQL file that states its result.
ORACLE_FILES = {
    "read_exports": "export_rows_per_bundle_and_kind.sql",
    "parse_day_dates": "day_dates_parsed.sql",
    "parse_month_dates": "month_dates_parsed.sql",
    "parse_iso_dates": "iso_dates_parsed.sql",
    "parse_zoned_timestamps": "zoned_timestamps_parsed.sql",
    "parse_short_timestamps": "short_timestamps_parsed.sql",
    "profile_exports": "column_profile_of_exports.sql",
}

# Reports whose SQL needs a derived view (named in the file) besides the exports.
DERIVED_ORACLE_FILES = {
    "colleague_pairs_by_company": "colleague_pairs_from_employment.sql",
}


def read_sql(file_name: str) -> str:
    return resources.files("workweb.plans").joinpath("sql", file_name).read_text(encoding="utf-8")


def oracle_queries() -> dict[str, str]:
    """Query name to reference SQL over the export tables."""
    return {name: read_sql(f) for name, f in ORACLE_FILES.items()}
