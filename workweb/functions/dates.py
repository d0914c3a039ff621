"""Column expressions that parse the date and time formats of the exports.

Each parser first checks the whole text against a strict pattern with a
regular expression, rebuilds a canonical ISO string from the captured parts
and hands it to ``try_cast`` / ``try_to_timestamp``, so impossible dates
such as ``31 Feb 2024`` and any junk give null instead of an error, under
ANSI mode and whatever the session's parser policy.  Timestamps are read as
UTC wall time regardless of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names in calendar order, as they appear in the exports.
MONTHS = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _month_number(name: Column) -> Column:
    """Month number (1-12) of a full or three-letter English month name.

    The name is looked up in one go: a case for every month would cut it out
    of its text anew for each.
    """
    return F.array_position(F.array(*[F.lit(full[:3]) for full in MONTHS]), F.substring(name, 1, 3))


_MONTH_ALT = "|".join(sorted({m for full in MONTHS for m in (full, full[:3])}, key=len, reverse=True))
_ABBR_ALT = "|".join(full[:3] for full in MONTHS)


def _date_from_parts(year: Column, month: Column, day: Column) -> Column:
    text = F.concat_ws("-", year, month.cast("string"), day.cast("string"))
    return text.try_cast("date")


def _utc_timestamp(date: Column, time: Column) -> Column:
    """``2025-6-4`` and ``15:07:09`` to a UTC timestamp; null for a day or time that doesn't exist."""
    return F.concat(date, F.lit("T"), time, F.lit("Z")).try_cast("timestamp")


def _guarded(text: Column, pattern: str, parsed: Column) -> Column:
    return F.when(text.rlike(pattern), parsed)


def parse_month_date(c) -> Column:
    """``Aug 2020`` or ``August 2020`` to the first day of that month.

    The whole text must be a month name, one space and a four-digit year; a
    bare year, an empty string or any other text gives null.
    """
    v = _as_col(c)
    pattern = rf"^({_MONTH_ALT}) ([0-9]{{4}})\z"
    month = _month_number(F.regexp_extract(v, pattern, 1))
    year = F.regexp_extract(v, pattern, 2)
    return _guarded(v, pattern, _date_from_parts(year, month, F.lit(1)))


def parse_day_date(c) -> Column:
    """``04 Jun 2025`` or ``4 Jun 2025`` (after trimming spaces) to a date."""
    v = F.trim(_as_col(c))
    pattern = rf"^([0-9]{{1,2}}) ({_ABBR_ALT}) ([0-9]{{4}})\z"
    day = F.regexp_extract(v, pattern, 1)
    month = _month_number(F.regexp_extract(v, pattern, 2))
    year = F.regexp_extract(v, pattern, 3)
    return _guarded(v, pattern, _date_from_parts(year, month, day))


def parse_short_timestamp(c) -> Column:
    """``6/4/25, 3:07 PM`` to a UTC timestamp.

    Runs of white space, including U+202F and U+00A0, become one space and
    the ends are trimmed first.  The year is 2000 plus the two digits; 12 AM
    is hour 0 and 12 PM hour 12.
    """
    clean = F.trim(F.regexp_replace(_as_col(c), r"(?U)[\s\x{00A0}\x{202F}]+", " "))
    # Held as an array's item, the clean text is made once for all of its parts.
    return F.get(F.transform(F.array(clean), _short_timestamp), F.lit(0))


def _short_timestamp(v: Column) -> Column:
    pattern = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}, (?:0?[1-9]|1[0-2]):[0-5][0-9] [AP]M\z"
    day = F.substring_index(v, ",", 1)
    date = F.concat(
        F.lit("20"), F.substring_index(day, "/", -1), F.lit("-"), F.substring_index(day, "/", 1), F.lit("-"),
        F.substring_index(F.substring_index(day, "/", 2), "/", -1),
    )
    hour12 = F.substring_index(F.substring_index(v, ":", 1), " ", -1).try_cast("int")
    hour = (hour12 % 12) + F.when(F.endswith(v, F.lit("PM")), 12).otherwise(0)
    return _guarded(v, pattern, _utc_timestamp(date, F.concat(hour.cast("string"), F.lit(":"), F.substring(v, -5, 2), F.lit(":00"))))


def parse_zoned_timestamp(c) -> Column:
    """``Wed Jun 04 15:07:09 UTC 2025`` to a timestamp.

    The weekday is ignored, not checked against the date; zones ``UTC`` and
    ``GMT`` both mean offset zero.  Any other text, such as ``unknown``,
    gives null.
    """
    v = _as_col(c)
    # Every part has its place in the text.
    pattern = rf"^[A-Za-z]{{3}} (?:{_ABBR_ALT}) [0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} (?:UTC|GMT) [0-9]{{4}}\z"
    date = F.concat_ws("-", F.substring(v, -4, 4), _month_number(F.substring(v, 5, 3)).cast("string"), F.substring(v, 9, 2))
    return _guarded(v, pattern, _utc_timestamp(date, F.substring(v, 12, 8)))


def parse_iso_date(c) -> Column:
    """``yyyy-MM-dd`` or ``yyyy-MM`` (first of the month) to a date."""
    v = _as_col(c)
    pattern = r"^([0-9]{4})-([0-9]{2})(?:-([0-9]{2}))?\z"
    year = F.regexp_extract(v, pattern, 1)
    month = F.regexp_extract(v, pattern, 2)
    day_text = F.regexp_extract(v, pattern, 3)
    day = F.when(day_text == "", F.lit("1")).otherwise(day_text)
    return _guarded(v, pattern, _date_from_parts(year, month, day))
