"""Column expressions that clean organisation and person names.

All rules are built-in Spark expressions (``regexp_replace``, ``trim``,
``initcap``, ``encode``), so they run inside whole-stage code generation and
never leave the JVM.  Every function takes and returns a ``Column``; nulls
stay null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Web suffixes dropped from the end of an organisation name (lower case only).
ORG_WEB_SUFFIX = r"\.(com|net|org|io)\z"
# Degree tokens dropped after a comma from a person's display name (case-sensitive).
PERSON_DEGREES = ("Sc", "MSc", "BSc", "PhD", "MBA")
# Credentials removed as whole words from contact names (any case).
CONTACT_CREDENTIALS = (
    "MSc", "BSc", "PhD", "MBA", "DBA", "CCIE", "CISSP", "PMP", "CEH", "ENP", "FRSA",
)
# Joining particles replaced by a space in contact names, in this order.
CONTACT_PARTICLES = ("de los", "de la", "del", "y")
# Invitation recipients also lose the particle "de", applied last.
INVITATION_PARTICLES = CONTACT_PARTICLES + ("de",)
# Letters kept by the contact-name scrub besides ASCII letters and whitespace.
KEPT_ACCENTED_LETTERS = "ÁÉÍÓÚÑáéíóúñ"

_ASCII_SPACE_RUN = r"[ \t\n\x0B\f\r]+"
_BRACKETED = r"\([^)]*\)"
# Words of Latin letters with single spaces between them.
_LETTERS = "[A-Za-zÀ-ÖØ-Þà-öø-þ]++"
_PLAIN_WORDS = rf"\A{_LETTERS}(?: {_LETTERS})*+\z"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_words(c) -> Column:
    """Lower-case every letter, then upper-case the first letter and each
    letter after a space (Spark's ``initcap``)."""
    return F.initcap(_as_col(c))


def _unless_plain(c, rules) -> Column:
    """``rules`` of a name; in one of plain words they change only the case, so most names need no more."""
    x = _as_col(c)
    return F.when(x.rlike(_PLAIN_WORDS), F.initcap(x)).otherwise(rules(x))


def normalize_org_name(c) -> Column:
    """One pass of the organisation rule.

    (1) drop a final lower-case web suffix; (2) replace each bracketed aside
    with a space; (3) cut from the first comma; (4) collapse ASCII
    whitespace; (5) trim; (6) capitalise each word.  One pass is not
    idempotent: ``Acme.com, Inc.`` gives ``Acme.com``.
    """
    x = F.regexp_replace(_as_col(c), ORG_WEB_SUFFIX, "")
    x = F.regexp_replace(x, _BRACKETED, " ")
    x = F.regexp_replace(x, r"(?s),.*", "")
    x = F.regexp_replace(x, _ASCII_SPACE_RUN, " ")
    return F.initcap(F.trim(x))


def company_key(c) -> Column:
    """The Company node key: the organisation rule applied twice."""
    return _unless_plain(c, lambda x: normalize_org_name(normalize_org_name(x)))


def clean_person_name(c) -> Column:
    """Person display-name rule.

    (1) drop ``, MBA``-style degree tokens that end a word, with an optional
    dot; (2) replace bracketed asides with a space; (3) delete each dot that
    is followed by a non-space, with the whitespace before it; (4) collapse
    whitespace, trim and capitalise each word.
    """
    degrees = "|".join(PERSON_DEGREES)
    x = F.regexp_replace(_as_col(c), rf",\s*(?:{degrees})(?![\p{{L}}\p{{N}}_])\.?", "")
    x = F.regexp_replace(x, _BRACKETED, " ")
    x = F.regexp_replace(x, r"\s*\.(?=\S)", "")
    x = F.regexp_replace(x, _ASCII_SPACE_RUN, " ")
    return F.initcap(F.trim(x))


def person_key(c) -> Column:
    """The User node key: the person rule, then the organisation rule."""
    return _unless_plain(c, lambda x: normalize_org_name(clean_person_name(x)))


def joined_name(first, last) -> Column:
    """First and last name, each trimmed, joined by one space, nulls skipped.

    Both null gives the empty string, as for private members.
    """
    return F.concat_ws(" ", F.trim(_as_col(first)), F.trim(_as_col(last)))


def contact_key(first, last) -> Column:
    """Person key of a contact line of a connection list."""
    return person_key(joined_name(first, last))


def _strip(x: Column) -> Column:
    return F.regexp_replace(x, r"(?U)^\s+|\s+$", "")


def scrub_name(c, particles=CONTACT_PARTICLES) -> Column:
    """Eight-step scrub of a contact or recipient name.

    (1) cut from the first ``(`` or ``,``; (2) remove credentials as whole
    words in any case, each with an optional dot and comma; (3) remove code
    points from U+10000 up, such as emoji; (4) turn a hyphen between word
    characters into a space and collapse whitespace; (5) replace joining
    particles (each between spaces, all occurrences, in order) by a space;
    (6) keep only ASCII letters, a few Spanish accented letters and
    whitespace; (7) collapse whitespace; (8) capitalise each word.
    """
    creds = "|".join(CONTACT_CREDENTIALS)
    x = _strip(F.regexp_replace(_as_col(c), r"(?s)[(,].*", ""))
    x = _strip(F.regexp_replace(x, rf"(?iU)\b(?:{creds})\b\.?,?", ""))
    x = F.regexp_replace(x, r"[\x{10000}-\x{10FFFF}]", "")
    x = F.regexp_replace(x, r"(?U)(?<=\w)-(?=\w)", " ")
    x = _strip(F.regexp_replace(x, r"(?U)\s+", " "))
    for particle in particles:
        x = F.regexp_replace(x, "(?i) " + particle + " ", " ")
    x = F.regexp_replace(x, rf"(?U)[^A-Za-z{KEPT_ACCENTED_LETTERS}\s]", "")
    x = _strip(F.regexp_replace(x, r"(?U)\s+", " "))
    return F.initcap(x)


def scrub_contact_name(c) -> Column:
    """Scrub rule for connection first and last names."""
    return scrub_name(c, CONTACT_PARTICLES)


def scrub_invitation_name(c) -> Column:
    """Scrub rule for invitation recipients: adds the particle ``de``."""
    return scrub_name(c, INVITATION_PARTICLES)


def repair_mojibake(c) -> Column:
    """Undo UTF-8 text that was decoded as Latin-1 (``Ã©`` back to ``é``).

    When every character is at most U+00FF and the Latin-1 bytes form valid
    UTF-8, the UTF-8 reading is returned; otherwise the value is unchanged.
    Pure ASCII text is returned as is.
    """
    v = _as_col(c)
    latin1_only = v.rlike(r"^[\x{0}-\x{FF}]*\z")
    raw = F.encode(F.when(latin1_only, v), "ISO-8859-1").cast("string")
    return F.when(latin1_only & F.is_valid_utf8(raw), raw).otherwise(v)
