"""Personal data in texts, and the terms that give it away.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
pattern.  Beyond them, a term can reveal one such value although it is not
one itself: a nickname that only ever occurs with one address, say.  The
corpus tells how much: of all documents that hold the term, the share p that
also hold the value leaves -log2(p) bits of doubt about the value.
That is the value's information content less the pointwise mutual
information of term and value.  Terms that leave less than ``remove_bits``
are cut out, and those that leave less than ``generalise_bits`` are replaced
by their class (a name, a number, a word).

Everything is built from DataFrame functions.

A null text counts as empty.  Rows are taken as they come: a repeated row
gives a repeated result row, and an empty table an empty result.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workweb.session import materialize


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _octets_in_range(value: Column) -> Column:
    octet = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
    return value.rlike(rf"^{octet}(?:\.{octet}){{3}}\z")


def _passes_luhn(value: Column) -> Column:
    """13 to 19 digits whose weighted sum is a multiple of ten."""
    digits = F.transform(
        F.filter(F.split(F.reverse(_digits(value)), ""), lambda c: c != ""),
        lambda c, i: c.cast("int") * (1 + i % 2),
    )
    total = F.aggregate(digits, F.lit(0), lambda s, d: s + F.when(d > 9, d - 9).otherwise(d))
    return F.length(_digits(value)).between(13, 19) & (total % 10 == 0)


def _phone_length(value: Column) -> Column:
    return F.length(_digits(value)).between(9, 15)


@dataclass(frozen=True)
class Kind:
    """A pattern of personal data and the test that a match must pass.

    A pattern may begin only where the last match ended (``\\G``) or where no
    earlier start could have matched, and never gives characters back, so a
    search takes time in proportion to the text.
    """

    name: str
    pattern: str
    valid: Callable[[Column], Column]


KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _octets_in_range),
    # A run of single-spaced digits is taken whole; below 13 digits it can't be a card.
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){12,}+", _passes_luhn),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _phone_length),
)

#: Letters and digits; shorter words say nothing about a person.
TERM = r"[\p{L}\p{N}]{3,}"

_SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"


def _located(text: Column, matches: Column, pattern: Column, kind: str) -> Column:
    """Where each match lies, in code points, from the lengths of what lies between."""
    pairs = F.zip_with(
        F.split(text, pattern, -1), matches, lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value"))
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def step(so_far: Column, pair: Column) -> Column:
        begin = so_far["at"] + pair["gap"]
        end = begin + F.length(pair["value"])
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(so_far["spans"], F.array(span)).cast(_SPANS).alias("spans"))

    located = F.aggregate(F.filter(pairs, lambda p: p["value"].isNotNull()), start, step, lambda done: done["spans"])
    return F.when(F.size(matches) > 0, located).otherwise(F.array().cast(_SPANS))


def _valid_spans(kind: Kind) -> Column:
    """Places of the matches of ``kind`` that pass its test."""
    located = _located(F.col("text"), F.col(kind.name), F.lit(kind.pattern), kind.name)
    return F.filter(located, lambda s: kind.valid(s["value"]))


def _outside(text: Column, spans: Column) -> Column:
    """``text`` without the values of ``spans``; a value comes before those it begins with."""
    values = F.sort_array(F.array_distinct(F.transform(spans, lambda s: s["value"])), asc=False)
    pattern = F.array_join(F.transform(values, lambda v: F.concat(F.lit(r"\Q"), v, F.lit(r"\E"))), "|")
    return F.regexp_replace(text, pattern, F.lit(" "))


def find_values(docs: DataFrame) -> DataFrame:
    """doc_id, text_key, spans (personal data by kind, then start) and, where there are any, the terms outside them."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    matched = texts.select(
        "*", *[F.regexp_extract_all("text", F.lit(k.pattern), F.lit(0)).alias(k.name) for k in KINDS]
    )
    located = matched.select("doc_id", "text", F.concat(*[_valid_spans(k) for k in KINDS]).alias("spans"))
    terms = F.when(F.size("spans") > 0, _terms(_outside(F.col("text"), F.col("spans"))))
    return located.select("doc_id", F.xxhash64("text").alias("text_key"), "spans", terms.alias("terms"))


def _terms(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0)))


def disclosing_terms(
    docs: DataFrame, found: DataFrame, generalise_bits: float = 1.0, remove_bits: float = 0.2, min_texts: int = 3
) -> DataFrame:
    """doc_id, text_key, term, bits: the documents' terms that reveal a value.

    A term counts as evidence for a value once ``min_texts`` different texts
    hold both, wherever they stand, so that copies of one text count once.
    ``bits`` is the doubt that the term leaves, ``remove`` whether it is below
    ``remove_bits``.
    """
    valued = found.where(F.size("spans") > 0)
    values = F.array_distinct(F.transform("spans", lambda s: F.lower(s["value"])))
    mentions = valued.select("text_key", F.explode(values).alias("value")).groupBy("text_key", "value").agg(F.count("*").alias("copies"))
    # Only a value in several texts can have a term with it in several.
    shared = mentions.groupBy("value").agg(F.count("*").alias("texts")).where(F.col("texts") >= min_texts).select("value")
    holding = mentions.join(shared, "value").groupBy("text_key").agg(F.max("copies").alias("copies"), F.collect_list("value").alias("values"))
    joint = (
        valued.select("text_key", "terms").join(holding, "text_key").dropDuplicates(["text_key"])
        .select("copies", "values", F.explode("terms").alias("term")).select("copies", "term", F.explode("values").alias("value"))
        .groupBy("term", "value").agg(F.count("*").alias("texts"), F.sum("copies").alias("together"))
        .where(F.col("texts") >= min_texts)
        .groupBy("term").agg(F.max("together").alias("together"))
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    held = texts.select("doc_id", F.xxhash64("text").alias("text_key"), F.explode(_terms(F.col("text"))).alias("term"))
    doubt = materialize(
        held.groupBy("term").agg(F.count("*").alias("documents"))
        .join(joint, "term")
        .select("term", (F.log2("documents") - F.log2("together")).alias("bits"))
        .where(F.col("bits") < generalise_bits),
        "term-doubts",
    )
    return held.join(doubt, "term").withColumn("remove", F.col("bits") < remove_bits)


def _term_pattern(terms: Column) -> Column:
    """A pattern that finds any of ``terms`` as whole words in either case; terms hold no special characters."""
    return F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join(terms, "|"), F.lit(r")(?![\p{L}\p{N}])"))


def find_personal_data(docs: DataFrame, **thresholds: float) -> DataFrame:
    """One row per document: doc_id, ``values`` and ``terms``, both arrays of (kind, start, end, value).

    ``values`` holds the personal data by kind and start, ``terms`` the
    disclosing terms by start, of kind ``term`` (to be removed) or ``class``
    (to be generalised).
    """
    found = materialize(find_values(docs), "personal-values")
    per_document = materialize(
        disclosing_terms(docs, found, **thresholds)
        .groupBy("doc_id", "text_key")
        .agg(
            F.array_sort(F.collect_set("term")).alias("terms"),
            F.collect_set(F.when(F.col("remove"), F.col("term"))).alias("removed"),
        ),
        "document-terms",
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    matched = (
        texts.withColumn("text_key", F.xxhash64("text"))
        .join(per_document, ["doc_id", "text_key"])
        .dropDuplicates(["doc_id", "text_key"])
        .withColumn("pattern", _term_pattern(F.col("terms")))
        .withColumn("matches", F.regexp_extract_all("text", F.col("pattern"), F.lit(0)))
    )
    spans = F.transform(
        _located(F.col("text"), F.col("matches"), F.col("pattern"), "class"),
        lambda s: s.withField("kind", F.when(F.array_contains("removed", F.lower(s["value"])), "term").otherwise("class")),
    )
    located = matched.select("doc_id", "text_key", spans.cast(_SPANS).alias("terms"))
    return found.drop("terms").join(located, ["doc_id", "text_key"], "left").select(
        "doc_id", F.col("spans").alias("values"), F.coalesce("terms", F.array().cast(_SPANS)).alias("terms")
    )


def sanitise(docs: DataFrame, **thresholds: float) -> DataFrame:
    """doc_id and ``text`` with personal data masked and disclosing terms removed or generalised.

    Where spans overlap, the one that starts first is replaced, and of those
    with one start the longest.
    """
    spans = find_personal_data(docs, **thresholds).select(
        "doc_id", F.array_sort(F.concat("values", "terms"), lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(b["end"] - a["end"])).alias("spans")
    ).dropDuplicates(["doc_id"])
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    label = lambda s: (
        F.when(s["kind"] == "term", F.lit(""))
        .when((s["kind"] == "class") & s["value"].rlike(r"^\p{N}+\z"), F.lit("[number]"))
        .when((s["kind"] == "class") & s["value"].rlike(r"^\p{Lu}"), F.lit("[name]"))
        .when(s["kind"] == "class", F.lit("[word]"))
        .otherwise(F.concat(F.lit("["), s["kind"], F.lit("]")))
    )
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(so_far: Column, s: Column) -> Column:
        between = F.substring(F.col("text"), so_far["at"] + 1, s["start"] - so_far["at"])
        free = s["start"] >= so_far["at"]
        return F.struct(
            F.when(free, s["end"]).otherwise(so_far["at"]).alias("at"),
            F.when(free, F.concat(so_far["out"], between, label(s))).otherwise(so_far["out"]).alias("out"),
        )

    rebuilt = F.aggregate(
        F.col("spans"), begin, step,
        lambda done: F.concat(done["out"], F.substring(F.col("text"), done["at"] + 1, F.length("text"))),
    )
    return texts.join(spans, "doc_id", "left").select(
        "doc_id", F.when(F.size("spans") > 0, rebuilt).otherwise(F.col("text")).alias("text")
    )


def _written(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _is(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts per kind, a digest of the personal data's places and all places, per document."""
    count = lambda name: F.size(F.filter("values", _is(name))).cast("long")
    return find_personal_data(docs).select(
        "doc_id",
        *[count(k.name).alias(f"n_{k.name}") for k in KINDS],
        F.sha2(_written(F.col("values")), 256).alias("base_sha256"),
        _written(F.concat("values", *[F.filter("terms", _is(kind)) for kind in ("class", "term")])).alias("spans"),
    )
