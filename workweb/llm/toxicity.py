"""Toxicity of texts by a factorization machine over hashed terms.

A text's terms are its words and the stems of its longer words, each known
only by a 64-bit hash.  Besides a weight per term, the model has a short
vector per term, and adds the dot product of the vectors of every two terms
that meet in a text.  It so learns pairs that are worse together than either
alone.

The model is fitted on a bounded sample of labelled rows and scores every
row.  A null or empty text has no terms and gets the score of the model's
constant alone.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workweb.llm.batches import map_texts
from workweb.llm.wordhash import PLAIN, pieces, word_hashes
from workweb.session import materialize

#: Longer words also count as a stem of so many leading bytes, for compounds and endings.
STEM_BYTES = 5
#: The model knows at most so many terms, those that tell most about the label, each with a chi-squared value from this on.
MAX_TERMS, MIN_CHI2 = 2048, 12.0
#: A text is toxic from this score on.
THRESHOLD = 0.7


def term_hashes(texts: Sequence[str | None]) -> list[np.ndarray]:
    """Each text's distinct terms as hashes."""
    terms = []
    for part in pieces(texts):
        words, starts = word_hashes(texts[part], PLAIN)
        stems, _ = word_hashes(texts[part], PLAIN, first=STEM_BYTES)
        for begin, end in zip(starts[:-1], starts[1:]):
            terms.append(np.unique(np.concatenate([words[begin:end], stems[begin:end]])))
    return terms


@dataclass
class FactorizationMachine:
    """Terms with their weights and vectors; ``terms`` is sorted, unknown terms count nothing."""

    terms: np.ndarray
    constant: float
    weights: np.ndarray
    vectors: np.ndarray

    def known(self, texts: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``terms`` of all texts' known terms, and the text of each."""
        owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        flat = np.concatenate([*texts, np.empty(0, np.uint64)])
        place = np.minimum(np.searchsorted(self.terms, flat), max(len(self.terms) - 1, 0))
        hit = self.terms[place] == flat if len(self.terms) else np.zeros(len(flat), bool)
        return place[hit], owner[hit]

    def sums(self, place: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Each text's score before squashing, and its sum of vectors."""
        add = lambda values: np.bincount(owner, values, minlength=n)
        width = self.vectors.shape[1]
        vectors = self.vectors[place]
        total = np.stack([add(vectors[:, f]) for f in range(width)], axis=1)
        pairs = 0.5 * ((total**2).sum(axis=1) - add((vectors**2).sum(axis=1)))
        return self.constant + add(self.weights[place]) + pairs, total

    def score(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        place, owner = self.known(texts)
        return _squashed(self.sums(place, owner, len(texts))[0])


def _squashed(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def telling_terms(texts: Sequence[np.ndarray], labels: np.ndarray, most: int, least: float) -> np.ndarray:
    """The terms, at most ``most``, that depend on the label with a chi-squared value of ``least`` or more."""
    flat = np.concatenate([*texts, np.empty(0, np.uint64)])
    terms, place = np.unique(flat, return_inverse=True)
    n, toxic = len(labels), labels.sum()
    held = np.bincount(place, minlength=len(terms)).astype(float)
    both = np.bincount(place, np.repeat(labels, [len(t) for t in texts]), minlength=len(terms))
    spread = held * (n - held) * toxic * (n - toxic)
    value = np.divide(n * (both * n - held * toxic) ** 2, spread, out=np.zeros(len(terms)), where=spread > 0)
    best = np.lexsort((terms, -value))[:most]
    return np.sort(terms[best[value[best] >= least]])


def fit(
    texts: Sequence[np.ndarray], labels: np.ndarray, width: int = 4, epochs: int = 80, rate: float = 0.3,
    penalty: float = 1e-5, max_terms: int = MAX_TERMS, min_chi2: float = MIN_CHI2, batch: int = 256, seed: int = 7,
) -> FactorizationMachine:
    """Fit to ``labels`` (0 or 1) by AdaGrad on the logistic loss, over the terms that tell most about them.

    Both labels weigh the same in total, however rare one of them is.
    """
    random = np.random.default_rng(seed)
    terms = telling_terms(texts, labels, max_terms, min_chi2)
    share = (labels.sum() + 1) / (len(labels) + 2)
    weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    model = FactorizationMachine(
        terms, 0.0, np.zeros(len(terms)), random.normal(0, 0.01, (len(terms), width))
    )
    places = [model.known([t])[0] for t in texts]
    seen_w, seen_v, seen_0 = np.full(len(terms), 1e-6), np.full((len(terms), width), 1e-6), 1e-6
    for _ in range(epochs if len(terms) else 0):
        for chosen in np.array_split(random.permutation(len(texts)), max(1, len(texts) // batch)):
            place = np.concatenate([places[i] for i in chosen])
            owner = np.repeat(np.arange(len(chosen)), [len(places[i]) for i in chosen])
            raw, total = model.sums(place, owner, len(chosen))
            error = (_squashed(raw) - labels[chosen]) * weight[chosen]
            used, at = np.unique(place, return_inverse=True)
            add = lambda values: np.bincount(at, values, minlength=len(used))
            slope_w = add(error[owner]) / len(chosen) + penalty * model.weights[used]
            others = total[owner] - model.vectors[place]
            slope_v = np.stack([add(error[owner] * others[:, f]) for f in range(width)], axis=1) / len(chosen)
            slope_v += penalty * model.vectors[used]
            seen_w[used] += slope_w**2
            seen_v[used] += slope_v**2
            seen_0 += error.mean() ** 2
            model.weights[used] -= rate * slope_w / np.sqrt(seen_w[used])
            model.vectors[used] -= 0.1 * rate * slope_v / np.sqrt(seen_v[used])
            model.constant -= rate * error.mean() / np.sqrt(seen_0)
    return model


def held_out(doc_id: Column) -> Column:
    """Rows that are never learnt from, to measure the model on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_on_sample(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000) -> FactorizationMachine:
    """Fit to at most ``max_rows`` labelled rows, chosen by a hash of their id, none of them held out."""
    sample = (
        labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .select("doc_id", "toxic").dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    rows = materialize(map_texts(
        docs.join(sample, "doc_id", "left_semi"), lambda texts: {"terms": [t.view(np.int64) for t in term_hashes(texts)]},
        {"terms": "array<long>"},
    ).join(sample, "doc_id"), "labelled-terms")
    # Only terms that tell something reach the driver, so its share doesn't grow with the texts.
    telling = np.sort(np.array([r["term"] for r in _telling(rows).collect()], np.int64))

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = batch.column("terms")
            flat, ends = terms.flatten().to_numpy(), np.cumsum(terms.value_lengths().to_numpy())
            hit = np.isin(flat, telling)
            offsets = np.concatenate([[0], np.cumsum(hit)])[np.concatenate([[0], ends])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(offsets.astype(np.int32), flat[hit]), batch.column("toxic")], ["doc_id", "terms", "toxic"]
            )

    found = rows.select("doc_id", "terms", "toxic").mapInArrow(known, rows.select("doc_id", "terms", "toxic").schema).toArrow()
    order = np.argsort(found["doc_id"].to_numpy(), kind="stable")
    lists = found["terms"].combine_chunks()
    terms = np.split(lists.flatten().to_numpy().view(np.uint64), np.cumsum(lists.value_lengths().to_numpy())[:-1])
    return fit([terms[i] for i in order], found["toxic"].to_numpy()[order].astype(float))


def _telling(rows: DataFrame, most: int = MAX_TERMS, least: float = MIN_CHI2) -> DataFrame:
    """The terms that ``telling_terms`` would choose, from a table of ``terms`` and ``toxic``."""
    total = rows.agg(F.count("*").cast("double").alias("n"), F.sum("toxic").cast("double").alias("all_toxic"))
    held = rows.select(F.explode("terms").alias("term"), "toxic").groupBy("term").agg(
        F.count("*").cast("double").alias("held"), F.sum("toxic").cast("double").alias("both")
    )
    n, toxic = F.col("n"), F.col("all_toxic")
    spread = F.col("held") * (n - F.col("held")) * toxic * (n - toxic)
    value = n * (F.col("both") * n - F.col("held") * toxic) ** 2 / F.when(spread > 0, spread)
    # One row of totals meets every term.
    return held.join(F.broadcast(total)).withColumn("value", value).where(F.col("value") >= least).orderBy(F.desc("value"), "term").limit(most)


def score_toxicity(docs: DataFrame, labels: DataFrame, **options: int) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (1 from ``THRESHOLD`` on) of every document."""
    model = fit_on_sample(docs, labels, **options)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    scores = map_texts(
        docs, lambda texts: {"score": shared.value.score(term_hashes(texts))}, {"score": "double"}
    )
    return scores.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents with a score below ``THRESHOLD``; rows without a doc_id stay."""
    toxic = score_toxicity(docs, labels).where("predicted = 1").select("doc_id").distinct()
    return docs.join(toxic, "doc_id", "left_anti").select(*docs.columns)
