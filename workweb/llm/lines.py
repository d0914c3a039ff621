"""Lines that repeat an earlier line of the corpus, exactly or but for small edits.

A line repeats an earlier one if they differ by at most ``MAX_EDITS``
characters (put in, left out or changed), or by so many whole words: one from
``WORDS_OF_FIRST_EDIT`` words on, and one more each time the shorter line is
twice as long.  Lines below ``MIN_CHARS`` characters repeat only exactly equal
ones, as there one letter changes the meaning.

Each line is cut into one segment more than there may be edits.  Then at least
one segment of the one line appears unchanged in the other, close to its old
place: counted from the start for the first half of the segments, from the end
for the others.  Segments are as long as the lines' class of length asks for,
so lines of nearly equal length look for the same ones, and a line near the end
of a class looks in both.  All segments are indexed, with what stands at the
possible places in other lines, and lines that meet are compared.  Most are
settled by a comparison with the first line that has the segment.  Where many
lines share one, they are cut into twice as many segments and indexed by their
rarest ones only.  Those still shared by many are near copies for the most part,
so a line is compared with some of them, and with more only while none is close.
Pairs are checked by an edit distance that keeps the band of possible alignments
as bits of one number per count of edits.

The first line stays, by doc_id and then place.  Blank lines are no repeats.

Everything is built from DataFrame functions.  A null text counts as empty.
Rows with the same doc_id and text count as one document; a document without a
doc_id keeps all its lines.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workweb.llm.batches import texts_of
from workweb.session import materialize

MAX_EDITS = 1
WORDS_OF_FIRST_EDIT = 10
MIN_CHARS = 20
#: Lines that share a segment are compared at once up to this number; more are first told apart by rarer segments.
CROWD = 64
#: Lines above 327,680 words, of a megabyte or more, may differ in no more words than shorter ones.
_MOST_EDITS = 16

# Scripts written without spaces count by the character: Thai, Chinese and Japanese.
_UNSPACED = r"\u0E00-\u0E7F\u2E80-\u2FFF\u3005-\u3007\u3021-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF"
_LINE = ["doc_id", "place"]


def _lines(docs: DataFrame) -> DataFrame:
    """doc_id, place and line of every line that isn't blank."""
    return (
        texts_of(docs).where(F.col("doc_id").isNotNull())
        .select("doc_id", F.posexplode_outer(F.split("text", "\n")).alias("place", "line"))
        .where(F.col("line").rlike(r"\S"))
    )


def _respaced(line: Column) -> Column:
    """The line with one space between its words; null where that is the line itself."""
    space = F.lit(" ")
    odd = F.contains(line, F.lit("  ")) | F.startswith(line, space) | F.endswith(line, space) | line.rlike(rf"[\t\x0B\f\r{_UNSPACED}]")
    spaced = F.trim(F.regexp_replace(F.regexp_replace(line, f"([{_UNSPACED}])", " $1 "), r"\s+", " "))
    return F.when(odd, spaced)


def _words() -> Column:
    return F.coalesce("spaced", "line")


def _word_count(words: Column) -> Column:
    return F.octet_length(words) - F.octet_length(F.replace(words, F.lit(" "), F.lit(""))) + 1


def _doublings(words: Column, n: Column) -> Column:
    """How often the least length with an edit fits into ``n`` when doubled; -1 for shorter lines."""
    # The half keeps whole powers of 2 clear of rounding.
    return F.floor(F.log2(F.floor(n / _least_length(words)) + 0.5)).cast("int")


def _least_length(words: Column) -> Column:
    return F.when(words, WORDS_OF_FIRST_EDIT).otherwise(MIN_CHARS)


def allowed_edits(words: Column, n: Column, edits: int = MAX_EDITS) -> Column:
    """How much a line of ``n`` words or characters may differ from a longer one."""
    return F.when(n < _least_length(words), 0).when(words, F.least(_doublings(words, n) + 1, F.lit(_MOST_EDITS))).otherwise(edits)


def _class_start(words: Column, n: Column) -> Column:
    """The least length of the class of ``n``: a doubled least length, or one and a half of it."""
    double = F.call_function("shiftleft", _least_length(words), F.greatest(_doublings(words, n), F.lit(0)))
    return F.when(2 * n >= 3 * double, F.floor(double * 3 / 2).cast("int")).otherwise(double)


def _in_classes(lines: DataFrame, edits: int) -> DataFrame:
    """A row per line and class: ``text`` as characters or words, its length ``n``, the class's ``least`` length and ``edits``.

    A line looks for others in its own class, and in the one below if shorter lines in reach are there.
    """
    # An edited character changes three words at most, so characters don't count where as many words may differ.
    enough = (WORDS_OF_FIRST_EDIT << (3 * edits - 1)) + 3 * edits
    ways = []
    for by_words in (True, False):
        words, n = F.lit(by_words), F.col("count" if by_words else "chars")
        for below in (0, 1):
            least = _class_start(words, n - below * allowed_edits(words, n, edits))
            ways.append(F.struct(words.alias("words"), F.lit(below).alias("below"), n.alias("n"), least.alias("least")))
    way = lambda name: F.col("way")[name]
    own = _class_start(way("words"), way("n"))
    return (
        # What explode makes is computed once, while a filter repeats the columns that it asks for.
        lines.withColumn("way", F.explode(F.array(*ways))).where((way("least") <= way("n")) & (way("words") | (F.col("count") < enough)))
        .where((way("below") == 0) | (way("least") < own))
        .select(*_LINE, F.when(way("words"), _words()).otherwise(F.col("line")).alias("text"), "way.words", "way.n", F.explode(F.array(F.struct(
            way("least").alias("least"), allowed_edits(way("words"), way("least"), edits).alias("edits")
        ))).alias("class"))
        .select(*_LINE, "text", "words", "n", "class.*")
    )


def _places() -> Column:
    """By the allowed edits, the segments to look for with how far each may have moved."""
    places = []
    for edits in range(_MOST_EDITS + 1):
        reach = [i if i <= edits // 2 else edits - i for i in range(edits + 1)]
        places.append([f"named_struct('i', {i}, 'shift', {shift})" for i in range(edits + 1) for shift in range(-reach[i], reach[i] + 1)])
    return F.expr(f"array({', '.join(f'array({", ".join(of)})' for of in places)})")


def _part(start: Column, size: Column) -> Column:
    """``size`` words or characters of ``text`` from ``start`` on."""
    upto = F.call_function("substring_index", F.col("text"), F.lit(" "), start + size)
    words = F.call_function("substring_index", upto, F.lit(" "), -size)
    return F.when(F.col("words"), words).otherwise(F.substring(F.col("text"), start + 1, size))


def _keyed(rows: DataFrame) -> DataFrame:
    """Index entries of rows as ``_in_classes`` makes them: the line, ``segment`` and ``own``.

    ``segment`` is a hash of a part that may be a segment of another line, and
    ``own`` whether it is one of this line.
    """
    edits, n = F.col("edits"), F.col("n")
    size = F.floor(F.col("least") / (edits + 1)).cast("int")
    of = lambda name: F.col("p")[name]
    start = F.when(of("i") <= F.floor(edits / 2), of("i") * size).otherwise(n - (edits - of("i") + 1) * size) + of("shift")
    # With a word or character for each segment, all places lie within the line.
    parts = rows.where(F.col("least") > edits).withColumn("p", F.explode_outer(F.get(_places(), edits))).withColumn("size", size).withColumn("start", start.cast("int"))
    segment = F.xxhash64("words", "least", of("i"), _part(F.col("start"), F.col("size")))
    return parts.select(*_LINE, "words", "n", "edits", segment.alias("segment"), (of("shift") == 0).alias("own"))


def _finely_keyed(rows: DataFrame, reach: Column) -> DataFrame:
    """Twice as many segments as ``_keyed`` makes, with all that stands up to ``reach`` places off them."""
    edits, n, i, size = (F.col(c) for c in ("edits", "n", "i", "size"))
    count = F.least(2 * (edits + 1), F.col("least"))
    own = F.when(2 * i < count, i * size).otherwise(n - (count - i) * size)
    parts = (
        rows.where(F.col("least") > edits).withColumn("size", F.floor(F.col("least") / count).cast("int"))
        .withColumn("i", F.explode(F.sequence(F.lit(0), count - 1))).withColumn("start", F.explode(F.sequence(own - reach, own + reach)))
        .where((F.col("start") >= 0) & (F.col("start") + size <= n))
    )
    return parts.select(*_LINE, "words", "least", "n", "edits", F.xxhash64("words", "least", "i", _part(F.col("start"), size)).alias("segment"))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of ``value``, which is computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def within_edits(a: Column, b: Column, edits: Column | int) -> Column:
    """Whether the arrays ``a`` and ``b`` (of characters or words) are at most ``edits`` edits apart.

    After some elements of ``b``, bit d of number e tells whether that part
    can be had by e edits from the part of ``a`` that is d - ``edits``
    elements longer.
    """
    edits = F.lit(edits) if isinstance(edits, int) else edits
    one = F.lit(1).cast("long")
    shifted = lambda number, by: F.call_function("shiftleft", number, by.cast("int"))
    band = shifted(one, 2 * edits + 1) - 1
    start = F.transform(F.sequence(F.lit(0), edits), lambda e: shifted(shifted(one, e + 1) - 1, edits))

    def step(states: Column, at: Column) -> Column:
        element = F.get(b, at)
        same = F.aggregate(
            F.sequence(-edits, edits), F.lit(0).cast("long"),
            lambda bits, d: bits.bitwiseOR(F.when(F.get(a, at + d) == element, shifted(one, d + edits)).otherwise(F.lit(0).cast("long"))),
        )
        return _once(same, lambda same: F.aggregate(
            F.sequence(F.lit(0), edits), F.array().cast("array<bigint>"), lambda new, e: moved(states, same, new, e)
        ))

    def moved(states: Column, same: Column, new: Column, e: Column) -> Column:
        fewer = F.get(states, e - 1)
        edited = fewer.bitwiseOR(F.shiftright(fewer, 1)).bitwiseOR(F.shiftleft(F.get(new, e - 1), 1))
        state = F.get(states, e).bitwiseAND(same).bitwiseOR(F.coalesce(edited, F.lit(0).cast("long")))
        return F.concat(new, F.array(state.bitwiseAND(band)))

    states = F.aggregate(F.sequence(F.lit(0), F.size(b) - 1), start, step)
    reached = F.call_function("shiftright", F.get(states, edits), F.size(a) - F.size(b) + edits)
    return F.when(F.abs(F.size(a) - F.size(b)) <= edits, reached.bitwiseAND(one) == 1).otherwise(False)


def _shared(entries: DataFrame) -> DataFrame:
    """The entries whose segment is one line's own and appears in another, with their number (``lines``)."""
    # Both uses of the entries read the same columns, so they are shuffled once.
    of = ["segment", "words", "edits"]
    entries = entries.repartition(*of)
    ends = [f(c).alias(f"{name}_{c}") for c in (*_LINE, "n") for name, f in (("least", F.min), ("most", F.max))]
    different = " OR ".join(f"least_{c} != most_{c}" for c in (*_LINE, "n"))
    segments = entries.groupBy(*of).agg(F.count("*").alias("lines"), F.max("own").alias("indexed"), *ends)
    # Only few segments are shared, so they are looked up without sorting the entries.
    return entries.join(segments.where(f"indexed AND ({different})").select(*of, "lines").hint("shuffle_hash"), of)


def _pairs(met: DataFrame, settled: DataFrame) -> DataFrame:
    """The pairs of an earlier and a later line (columns ending in _1 and _2) that share a segment, the later one not ``settled``."""
    shared = ["segment", "words", "edits"]
    of_sides = met, met.join(settled, _LINE, "left_anti")
    sides = [of.select(*shared, *[F.col(c).alias(f"{c}_{i}") for c in (*_LINE, "n", "own")]) for i, of in enumerate(of_sides, 1)]
    earlier = F.struct("doc_id_1", "place_1") < F.struct("doc_id_2", "place_2")
    near = F.abs(F.col("n_1") - F.col("n_2")) <= F.col("edits")
    found = sides[0].join(sides[1], shared).where(earlier & (F.col("own_1") | F.col("own_2")) & near)
    return found.select("words", *[f"{c}_{i}" for i in (1, 2) for c in _LINE]).distinct()


def _repeats_among(pairs: DataFrame, lines: DataFrame, edits: int) -> DataFrame:
    """doc_id and place of the later lines of the pairs that are close enough."""
    pairs = materialize(pairs, "line-pairs")
    # Written, its size is known, so the texts aren't shuffled where few are asked for.
    asked = materialize(pairs.select("doc_id_1", "place_1").union(pairs.select("doc_id_2", "place_2")).toDF(*_LINE).distinct(), "asked-lines")
    texts = materialize(lines.join(asked, _LINE, "left_semi").select(*_LINE, "line", _words().alias("spaced")), "met-lines")
    for i in (1, 2):
        pairs = pairs.join(texts.toDF(*[f"{c}_{i}" for c in texts.columns]), [f"{c}_{i}" for c in _LINE])
    a, b = (F.when(F.col("words"), F.split(f"spaced_{i}", " ")).otherwise(F.split(f"line_{i}", "")) for i in (1, 2))
    near = _once(F.struct(a.alias("a"), b.alias("b")), lambda pair: _near(pair["a"], pair["b"], allowed_edits(F.col("words"), F.least(F.size(pair["a"]), F.size(pair["b"])), edits)))
    return pairs.where(near).select("doc_id_2", "place_2").toDF(*_LINE).distinct()


def _from_first_difference(a: Column, b: Column) -> Column:
    """What follows the common start of two arrays, from the end backwards."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: ~x.eqNullSafe(y)), True).cast("int")
    start = F.when(differs > 0, differs).otherwise(F.size(a) + 1)
    return _once(start, lambda at: F.struct(*[F.reverse(F.slice(of, at, F.size(of))).alias(name) for name, of in (("a", a), ("b", b))]))


def _near(a: Column, b: Column, edits: Column) -> Column:
    # Each edit brings at most one element that the other line lacks.
    likely = (F.size(F.array_except(a, b)) <= edits) & (F.size(F.array_except(b, a)) <= edits)
    # A common start or end changes no distance.
    unlike = _once(_from_first_difference(a, b), lambda rest: _from_first_difference(rest["a"], rest["b"]))
    near = _once(unlike, lambda rest: F.when(F.size(rest["b"]) == 0, F.size(rest["a"]) <= edits).otherwise(within_edits(rest["a"], rest["b"], edits)))
    return F.when(likely, near).otherwise(False)


def _rare_segments(classes: DataFrame) -> DataFrame:
    """The rarest segments of each line, one more than there may be edits, with the ``turn`` in which the line is compared there.

    An edit changes one segment, so a close line has one of these unchanged.
    About ``CROWD`` lines of a segment have the first turn, as many the second,
    and twice as many each further one.
    """
    own = materialize(_finely_keyed(classes, F.lit(0)), "fine-segments")
    held = own.groupBy("segment").agg(F.count("*").alias("held"))
    by_line = own.join(held, "segment").groupBy(*_LINE, "words", "least", "n", "edits").agg(F.array_sort(F.collect_list(F.struct("held", "segment"))).alias("segments"))
    rare = by_line.select(*_LINE, "n", F.explode(F.slice("segments", F.lit(1), F.col("edits") + 1)).alias("of")).select(*_LINE, "n", "of.*")
    share = F.shiftrightunsigned(F.xxhash64(*_LINE), 12) / F.lit(2.0**52)
    turn = F.greatest(F.lit(0), F.ceil(F.log2(share * F.col("held") / CROWD)).cast("int"))
    return materialize(rare.select(*_LINE, "n", "segment", turn.alias("turn")), "rare-segments")


def _repeats_in_crowds(crowded: DataFrame, settled: DataFrame, lines: DataFrame, edits: int) -> DataFrame:
    """``settled`` and the further repeats among the lines of crowded segments."""
    asked = materialize(crowded.select(*_LINE).distinct(), "crowded")
    lines = materialize(lines.join(asked, _LINE, "left_semi"), "crowded-lines")
    classes = _in_classes(lines, edits)
    index = _rare_segments(classes)
    open_lines = _finely_keyed(classes.join(settled, _LINE, "left_anti"), F.col("edits"))
    looked_for = materialize(open_lines.join(index.select("segment").distinct(), "segment", "left_semi"), "open-lines")
    last = index.agg(F.max("turn")).first()[0]
    for turn in range(0 if last is None else last + 1):
        earlier = index.where(F.col("turn") == turn).select("segment", *[F.col(c).alias(f"{c}_1") for c in (*_LINE, "n")])
        later = looked_for.join(settled, _LINE, "left_anti").withColumnsRenamed({c: f"{c}_2" for c in (*_LINE, "n")})
        near = (F.abs(F.col("n_1") - F.col("n_2")) <= F.col("edits")) & (F.struct("doc_id_1", "place_1") < F.struct("doc_id_2", "place_2"))
        pairs = earlier.join(later, "segment").where(near).select("words", *[f"{c}_{i}" for i in (1, 2) for c in _LINE]).distinct()
        settled = settled.union(materialize(_repeats_among(pairs, lines, edits), "settled-lines"))
    return settled


def _edited_repeats(lines: DataFrame, edits: int) -> DataFrame:
    """doc_id and place of lines that are within the allowed edits of an earlier line."""
    met = materialize(_shared(_keyed(_in_classes(lines, edits))), "shared-segments")
    # Most repeats resemble the first line with their segment, which spares the pairs among them.
    heads = met.groupBy("segment").agg(F.min(F.struct(*_LINE)).alias("head"))
    to_head = met.join(heads, "segment").where(F.struct(*_LINE) != F.col("head")).select(
        "words", F.col("head.doc_id").alias("doc_id_1"), F.col("head.place").alias("place_1"), F.col("doc_id").alias("doc_id_2"), F.col("place").alias("place_2")
    )
    settled = materialize(_repeats_among(to_head.distinct(), lines, edits), "settled-lines")
    few = F.col("lines") <= CROWD
    settled = settled.union(materialize(_repeats_among(_pairs(met.where(few), settled), lines, edits), "settled-lines"))
    return _repeats_in_crowds(met.where(~few), settled, lines, edits)


def distinct_lines(docs: DataFrame) -> DataFrame:
    """The first of equal lines, written once: doc_id, place, line, ``spaced`` (if its words lie apart otherwise) and its lengths."""
    first = _lines(docs).groupBy("line").agg(F.min(F.struct(*_LINE)).alias("at"))
    spaced = first.select("at.doc_id", "at.place", "line", _respaced(F.col("line")).alias("spaced"))
    return materialize(spaced.select("*", F.length("line").alias("chars"), _word_count(_words()).alias("count")), "distinct-lines")


def kept_lines(docs: DataFrame, edits: int = MAX_EDITS) -> DataFrame:
    """doc_id and kept, the places (from 0) of the lines that repeat no earlier one, blank lines not counted.

    ``edits`` is the allowed number of edited characters; edited words go by
    the length of the line.  Documents of which no line is kept are missing.
    """
    lines = distinct_lines(docs)
    repeats = materialize(_edited_repeats(lines, edits), "edited-repeats")
    return lines.select(*_LINE).join(repeats, _LINE, "left_anti").groupBy("doc_id").agg(F.array_sort(F.collect_set("place")).alias("kept"))


def line_report(docs: DataFrame) -> DataFrame:
    """doc_id, n_lines, n_kept and kept (the places of kept lines) of each document, blank lines not counted."""
    counted = texts_of(docs).select("doc_id", F.size(F.filter(F.split("text", "\n"), lambda s: s.rlike(r"\S"))).cast("long").alias("n_lines"))
    return counted.join(kept_lines(docs), "doc_id", "left").select(
        "doc_id", "n_lines", F.coalesce(F.size("kept"), F.lit(0)).cast("long").alias("n_kept"),
        F.coalesce("kept", F.array().cast("array<int>")).alias("kept"),
    )


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents with repeated lines taken out of their texts.

    A document that had lines and keeps none is a repeat as a whole and is
    left out; one without any text stays as it is.
    """
    kept = kept_lines(docs).withColumnRenamed("kept", "_kept_lines")
    lines = F.split("text", "\n")
    untouched = F.size("_kept_lines") == F.size(F.filter(lines, lambda line: line.rlike(r"\S")))
    left = F.filter(lines, lambda line, place: ~line.rlike(r"\S") | F.array_contains("_kept_lines", place))
    joined = docs.join(kept, "doc_id", "left")
    has_lines = F.coalesce(F.col("text").rlike(r"\S"), F.lit(False)) & F.col("doc_id").isNotNull()
    return joined.where(~has_lines | F.col("_kept_lines").isNotNull()).select(
        *[F.when(has_lines & ~untouched, F.array_join(left, "\n")).otherwise(F.col("text")).alias("text") if c == "text" else F.col(c) for c in docs.columns]
    )
