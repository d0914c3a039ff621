"""The language of texts, by error-correcting output codes over n-grams of characters.

Every language has a codeword of bits.  For each bit one classifier tells the
languages with a 1 there from those with a 0, by how often each n-gram of 1 to 4
characters occurs in them.  A text gets the language whose codeword lies nearest
to all classifiers' answers.  An answer weighs as much as its classifier usually
tells about that language, so a wrong bit or two are made up for by the others.
Where a second codeword lies almost as near, the text is marked as ambiguous.

The classifiers are counted from a bounded sample of each language.  Case and
everything but letters play no part.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workweb.llm.batches import map_texts, texts_of
from workweb.llm.wordhash import pieces

#: N-grams are told apart by hash values of so many bits.
BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
#: Longest n-gram.
LONGEST = 4
#: What a text gets that has no letter, or if no language was learnt.
UNKNOWN = "und"
#: A text is ambiguous if the second language has at least this share of the first one's score.
CLOSE = 0.5


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def ngrams(texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length from 1 on: the hash values of all texts' n-grams, and where each text's begin.

    A word's n-grams may take in the space before and after it.  A text without letters has none.
    """
    joined = [f" {t.lower()} " for t in texts]
    codes = np.frombuffer("".join(joined).encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    # Runs of other characters count as one space.
    begins = np.concatenate([[0], np.cumsum([len(t) for t in joined])])
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    kept[begins[:-1]] = True
    chars = np.where(letter, codes, np.uint32(32))[kept]
    starts = np.concatenate([[0], np.cumsum(kept)])[begins]
    space = chars == 32
    total = np.zeros(len(chars), np.uint32)
    for n in range(1, LONGEST + 1):
        size = max(len(chars) - n + 1, 0)
        total = total[:size] * np.uint32(0x9E3779B1) + chars[n - 1 :]
        # Only the first and the last character may be a space, so none reaches into the next text.
        inner = space[:size].copy() if n == 1 else np.zeros(size, bool)
        for at in range(1, n - 1):
            inner |= space[at : at + size]
        if n == 2:
            inner |= space[:size] & space[1:]
        whole = np.flatnonzero(~inner)
        value = total[whole]
        value = (value ^ (value >> np.uint32(15))) * np.uint32(0x85EBCA6B)
        yield value >> np.uint32(32 - BUCKET_BITS), np.searchsorted(whole, np.minimum(starts, size))


def codewords(languages: int, seed: int = 5) -> np.ndarray:
    """A row of bits (1 or -1) per language, such that no two rows are alike in many places.

    Few languages get every way to part them in two; for more, the best of
    some random codes is taken.
    """
    if languages <= 7:
        ways = np.arange(1, 1 << max(languages - 1, 0))
        return np.where(ways[None, :] >> np.arange(languages)[:, None] & 1, 1, -1)
    random = np.random.default_rng(seed)
    length = 8 * int(languages - 1).bit_length()
    best, least = None, -1
    for _ in range(50):
        code = random.choice([-1, 1], (languages, length))
        alike = code @ code.T - 2 * length * np.eye(languages, dtype=int)
        apart = (length - alike.max()) // 2
        if apart > least and (np.abs(code.sum(axis=0)) < languages).all():
            best, least = code, apart
    return best


@dataclass
class LanguageCodes:
    """Languages with their codewords, each bit's weight per n-gram, and how much it tells about each language."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        """How near each text comes to each language, adding up to 1; all 0 where there is nothing to go by."""
        result = np.zeros((len(texts), len(self.languages)))
        for part in pieces(texts):
            answers, counts = np.zeros((part.stop - part.start, max(len(self.weights), 1))), 0
            for grams, starts in ngrams(texts[part]):
                lengths = np.diff(starts)
                counts, some = counts + lengths, np.flatnonzero(lengths)
                for bit, weights in enumerate(self.weights if len(some) else []):
                    answers[some, bit] += np.add.reduceat(weights[grams], starts[some])
            some = np.flatnonzero(counts)
            if not len(some) or not self.languages:
                continue
            answers = answers[some]
            # N-grams of one place overlap, so they count as one witness.
            answers /= LONGEST
            lost = np.logaddexp(0, -answers[:, None, :] * self.code) if len(self.weights) else np.zeros((len(some), len(self.languages), 1))
            nearness = -(lost * self.trust).sum(axis=2)
            nearness = np.exp(nearness - nearness.max(axis=1, keepdims=True))
            result[part.start + some] = nearness / nearness.sum(axis=1, keepdims=True)
        return result


def codes_from_counts(languages: list[str], counts: np.ndarray) -> LanguageCodes:
    """Classifiers from each language's number of each n-gram: [language, bucket]."""
    code = codewords(len(languages))
    share = (counts + 0.5) / (counts.sum(axis=1, keepdims=True) + 0.5 * BUCKETS)
    # The languages of one side weigh the same, however much text each has.
    sides = [[share[code[:, bit] == side].mean(axis=0) for side in (1, -1)] for bit in range(code.shape[1])]
    weights = np.array([np.log(ones / zeros) for ones, zeros in sides]).reshape(-1, BUCKETS)
    usual = np.maximum((share @ weights.T) * code, 0) if len(weights) else np.ones((len(languages), 1))
    trust = usual / np.maximum(usual.sum(axis=1, keepdims=True), 1e-12)
    return LanguageCodes(languages, code, weights.astype(np.float32), trust)


def fit(docs: DataFrame, per_language: int = 4000) -> LanguageCodes:
    """Learn from about ``per_language`` documents of each non-null ``lang``, chosen by a hash of their id.

    The driver gets one row of counts per language.
    """
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    sizes = known.groupBy("lang").agg(F.count("*").alias("documents"))
    part = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1 << 30))
    sample = known.join(sizes, "lang").where(part * F.col("documents") < F.lit(per_language << 30)).select("lang", "text")

    def row(lang: str, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([counts], pa.list_(pa.int64()))], ["lang", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, langs = batch.column("text").to_pylist(), np.array(batch.column("lang").to_pylist())
            for piece in pieces(texts):
                # Texts of one language lie together.
                order = piece.start + np.argsort(langs[piece], kind="stable")
                names, first = np.unique(langs[order], return_index=True)
                for grams, starts in ngrams([texts[i] for i in order]):
                    ends = starts[[*first[1:], -1]]
                    for lang, begin, end in zip(names, starts[first], ends):
                        found[str(lang)] = found.get(str(lang), 0) + np.bincount(grams[begin:end], minlength=BUCKETS)
        for lang, counts in found.items():
            yield row(lang, counts)

    def total(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        counts = sum(np.array(c.values) for c in rows["counts"])
        return pa.Table.from_batches([row(key[0].as_py(), counts)])

    kind = "lang string, counts array<long>"
    # One row per language and task arrives here.
    rows = sample.mapInArrow(count, kind).groupBy("lang").applyInArrow(total, kind).toArrow().sort_by("lang")
    return codes_from_counts(rows["lang"].to_pylist(), np.array([c.values.to_numpy() for c in rows["counts"]]).reshape(-1, BUCKETS))


def held_out(doc_id: Column) -> Column:
    """Rows that are never learnt from, to measure the model on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def predict_languages(docs: DataFrame, **options: int) -> DataFrame:
    """doc_id, held_out, lang_pred, score (0 to 1), second (the next language, if any) and ambiguous of every document.

    Languages are learnt from ``lang`` of the documents that aren't held out.
    A null text, and one without a letter, is ``und`` with score 0.
    """
    model = fit(docs.where(~held_out(F.col("doc_id"))), **options)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: Sequence[str]) -> dict:
        names = np.array([*shared.value.languages, None], object)
        scores = np.hstack([shared.value.scores(texts), np.zeros((len(texts), 1))])
        order = np.argsort(-scores, axis=1, kind="stable")
        best, score = order[:, 0], scores.max(axis=1)
        second = order[:, 1] if len(names) > 1 else best
        near = np.take_along_axis(scores, second[:, None], axis=1)[:, 0]
        return {
            "lang_pred": np.where(score > 0, names[best], UNKNOWN), "score": score, "second": np.where(score > 0, names[second], None),
            "ambiguous": (score > 0) & (near >= CLOSE * score),
        }

    found = map_texts(texts_of(docs), predict, {"lang_pred": "string", "score": "double", "second": "string", "ambiguous": "boolean"})
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "second", "ambiguous")
