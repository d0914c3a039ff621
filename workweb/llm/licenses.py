"""Licences in documents, found by the digests of known licence texts.

A text is brought to a canonical form first: lower case, without copyright
statements and punctuation, equivalent spellings made one.  Its digest is then
looked up among those of known texts by a hash join.  Both whole documents
and their single lines are looked up, each as an entire text, so a notice
counts only when it stands alone.

Everything is built from DataFrame functions.  A null text counts as empty;
an empty text has no licence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workweb.llm.batches import texts_of
from workweb.llm.license_texts import LICENSE_DIGESTS, LICENSE_TEXTS

#: Words with the spelling that stands for both.
SPELLINGS = {
    "licence": "license", "licenced": "licensed", "licences": "licenses", "sublicence": "sublicense",
    "noncommercial": "non commercial", "merchantibility": "merchantability", "whilst": "while", "favour": "favor",
    "organisation": "organization", "acknowledgement": "acknowledgment", "v": "version", "http": "https",
}
_YEAR = r"(?:(?:19|20)[0-9]{2}|yyyy|year)\b"
# A licence's own sentences may also have a line that begins with the word copyright, or an item (c).
_COPYRIGHT_LINE = rf"(?m)^[^\w\n]*(?:copyright[^\w\n]*(?:\(c\)|©|{_YEAR})|\(c\)[^\w\n]*{_YEAR}|©).*$"
# Without a year, such a statement is a paragraph of one line.  The word comes first, or each character would be looked back from.
_COPYRIGHT_LINE += r"|copyright\b(?<=\n[\x20\t]{0,9}\r?\ncopyright).*(?=\r?\n[\x20\t]*\r?\n)"


def canonical(text: Column) -> Column:
    """``text`` as words with single spaces, in the form in which licence texts are compared."""
    lower = F.lower(text)
    stated = F.contains(lower, F.lit("copyright")) | F.contains(lower, F.lit("(c)")) | F.contains(lower, F.lit("©"))
    plain = F.when(stated, F.regexp_replace(lower, _COPYRIGHT_LINE, " ")).otherwise(lower)
    # Most characters are plain letters, which are told faster by their range than by their category.
    words = F.concat(F.lit(" "), F.regexp_replace(plain, r"[^a-z0-9\p{L}\p{N}]+", "  "), F.lit(" "))
    for spelling, chosen in SPELLINGS.items():
        words = F.replace(words, F.lit(f" {spelling} "), F.lit(f" {chosen} "))
    return F.trim(F.replace(words, F.lit("  "), F.lit(" ")))


def known_digests(docs: DataFrame, known: Sequence[tuple[str, str]] = LICENSE_TEXTS) -> DataFrame:
    """digest and license of each known text, those known by their digest alone included."""
    table = docs.sparkSession.createDataFrame(list(known), "license string, text string")
    long_texts = docs.sparkSession.createDataFrame(LICENSE_DIGESTS, "license string, digest string").select("digest", "license")
    return table.select(F.sha2(canonical(F.col("text")), 256).alias("digest"), "license").union(long_texts).dropDuplicates(["digest"])


def find_licenses(docs: DataFrame, known: Sequence[tuple[str, str]] = LICENSE_TEXTS) -> DataFrame:
    """One row per document: doc_id, licenses (sorted), n_notices and whether the whole text is a licence.

    ``n_notices`` counts the lines that are a known text.  Rows with the same
    doc_id count as one document.
    """
    texts = texts_of(docs)
    units = texts.select(
        "doc_id",
        F.posexplode(F.concat(F.array("text"), F.when(F.contains("text", F.lit("\n")), F.split("text", "\n")).otherwise(F.array().cast("array<string>")))).alias("place", "unit"),
    ).where(F.col("unit") != "")
    # ``known`` is a list in memory, so its digests fit in every task, and no line needs to be shuffled.
    hits = units.select("doc_id", "place", F.sha2(canonical(F.col("unit")), 256).alias("digest")).join(
        F.broadcast(known_digests(docs, known)), "digest"
    )
    found = hits.groupBy("doc_id").agg(
        F.array_sort(F.collect_set("license")).alias("licenses"),
        F.count(F.when(F.col("place") > 0, 1)).alias("lines"),
        F.max(F.col("place") == 0).alias("is_license_text"),
    )
    return texts.select("doc_id").distinct().join(found, "doc_id", "left").select(
        "doc_id",
        F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"),
        F.coalesce("lines", F.lit(0)).alias("n_notices"),
        F.coalesce("is_license_text", F.lit(False)).alias("is_license_text"),
    )
