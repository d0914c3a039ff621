"""Column expressions: name cleaning and date parsing."""

from workweb.functions.dates import (
    parse_day_date,
    parse_iso_date,
    parse_month_date,
    parse_short_timestamp,
    parse_zoned_timestamp,
)
from workweb.functions.names import (
    clean_person_name,
    company_key,
    contact_key,
    joined_name,
    normalize_org_name,
    person_key,
    repair_mojibake,
    scrub_contact_name,
    scrub_invitation_name,
    title_words,
)

__all__ = [
    "clean_person_name",
    "company_key",
    "contact_key",
    "joined_name",
    "normalize_org_name",
    "parse_day_date",
    "parse_iso_date",
    "parse_month_date",
    "parse_short_timestamp",
    "parse_zoned_timestamp",
    "person_key",
    "repair_mojibake",
    "scrub_contact_name",
    "scrub_invitation_name",
    "title_words",
]
