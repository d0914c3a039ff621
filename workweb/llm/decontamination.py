"""Documents that hold items of a benchmark, found by greedy string tiling.

A document and an item are compared once they share a seed, a run of a few
words.  Tiling then marks the longest run of words that both hold and that is
not marked yet, again and again, until only runs below the seed's length are
left.  The share of the item's words under tiles is its coverage.  As tiles
may lie in any order, a passage counts whose sentences were moved about.

Words are runs of letters and digits in either case.  A null or empty
text holds nothing, and an item without words is in no document.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workweb.llm.batches import texts_of
from workweb.llm.wordhash import PLAIN, pieces, powers, shingle_hashes, word_hashes

#: Words of the shortest tile, and so of a seed.
SEED_WORDS = 5
#: Characters of benchmark text that go to all executors at once; a larger benchmark is taken in turns.
BLOCK_CHARS = 20_000_000


class _Runs:
    """Hashes of all runs of words, of any length, from one running sum (Karp and Rabin)."""

    def __init__(self, words: np.ndarray) -> None:
        self.free = np.ones(len(words), bool)
        self._up, self._down = powers(len(words) + 1)
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * self._up[: len(words)], dtype=np.uint64)])

    def of(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the runs of ``length`` words without a marked one begin, and their hashes."""
        marked = np.concatenate([[0], np.cumsum(~self.free)])
        starts = np.flatnonzero(marked[length:] == marked[:-length])
        return starts, (self._sums[starts + length] - self._sums[starts]) * self._down[starts]


def tile(text: np.ndarray, item: np.ndarray, shortest: int, least: float = 0.0) -> int:
    """How many words of ``item`` are covered by tiles of at least ``shortest`` words.

    If a free run of some length is in both, so is a shorter one; halving the
    lengths in question thus finds the longest, whose matches are marked in
    order of the text.  Gives 0 where the share ``least`` is out of reach.
    """
    if min(len(text), len(item)) < shortest:
        return 0
    in_text, in_item = _Runs(text), _Runs(item)
    starts, runs = in_item.of(shortest)
    seeded = np.zeros(len(item) + 1, int)
    shared = starts[np.isin(runs, in_text.of(shortest)[1])]
    np.add.at(seeded, shared, 1)
    np.add.at(seeded, shared + shortest, -1)
    if np.count_nonzero(np.cumsum(seeded)) < least * len(item):
        return 0
    longest = min(len(text), len(item))
    while longest >= shortest:
        low, high = shortest - 1, longest
        while low < high:
            middle = (low + high + 1) // 2
            if np.isin(in_item.of(middle)[1], in_text.of(middle)[1]).any():
                low = middle
            else:
                high = middle - 1
        if low < shortest:
            break
        waiting: dict[int, list[int]] = {}
        for to, run in zip(*(x[::-1].tolist() for x in in_item.of(low))):
            waiting.setdefault(run, []).append(to)
        starts, runs = in_text.of(low)
        common = np.isin(runs, np.fromiter(waiting, np.uint64, len(waiting)))
        for at, run in zip(starts[common].tolist(), runs[common].tolist()):
            places = waiting[run]
            while places and not in_item.free[places[-1] : places[-1] + low].all():
                places.pop()
            if places and in_text.free[at : at + low].all():
                to = places.pop()
                in_text.free[at : at + low] = in_item.free[to : to + low] = False
        longest = low - 1
    return int((~in_item.free).sum())


class Benchmark:
    """Items' words, and the items of each seed."""

    def __init__(self, ids: Sequence, texts: Sequence[str]) -> None:
        words, starts = word_hashes(texts, PLAIN)
        self.ids = list(ids)
        self.words = [words[a:b] for a, b in zip(starts[:-1], starts[1:])]
        #: By number of words, sorted seeds and the item of each; an item below SEED_WORDS words is one seed.
        self.seeds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for width in sorted({min(len(w), SEED_WORDS) for w in self.words} - {0}):
            items = [i for i, w in enumerate(self.words) if min(len(w), SEED_WORDS) == width]
            runs = [shingle_hashes(self.words[i], width) for i in items]
            seeds, owner = np.concatenate(runs), np.repeat(items, [len(r) for r in runs])
            order = np.argsort(seeds, kind="stable")
            self.seeds[width] = seeds[order], owner[order]

    def found_in(self, texts: Sequence[str], least: float) -> Iterator[tuple[int, int, float]]:
        """Number of the text, number of the item, and coverage, from ``least`` on."""
        begin = 0
        for part in pieces(texts):
            words, starts = word_hashes(texts[part], PLAIN)
            for width, (seeds, owner) in self.seeds.items():
                if len(words) < width:
                    continue
                runs = shingle_hashes(words, width)
                low = np.searchsorted(seeds, runs)
                hits = np.flatnonzero(seeds[np.minimum(low, len(seeds) - 1)] == runs)
                high = np.searchsorted(seeds, runs[hits], "right")
                near: dict[tuple[int, int], list[int]] = {}
                of = np.searchsorted(starts, hits, "right") - 1
                for at, text, a, b in zip(hits.tolist(), of.tolist(), low[hits].tolist(), high.tolist()):
                    if at + width <= starts[text + 1]:
                        for item in set(owner[a:b].tolist()):
                            near.setdefault((text, item), []).append(at)
                for (text, item), places in near.items():
                    # Each place of a seed adds at most a seed's words, so a phrase that many items share starts no tiling.
                    if len(places) * width < least * len(self.words[item]):
                        continue
                    covered = tile(self._around(words, places, width), self.words[item], width, least) / len(self.words[item])
                    if covered >= least:
                        yield begin + text, item, covered
            begin += len(starts) - 1

    @staticmethod
    def _around(words: np.ndarray, places: list[int], width: int) -> np.ndarray:
        """The words under seeds; a gap between them becomes one word that is in no item."""
        parts, last = [], None
        for at in places:
            if last is not None and at > last:
                parts.append(np.zeros(1, np.uint64))
            parts.append(words[at if last is None else max(at, last) : at + width])
            last = at + width
        return np.concatenate(parts)


def contaminated(docs: DataFrame, benchmark: DataFrame, least: float = 0.6) -> DataFrame:
    """doc_id, item_id and coverage of each item that a document holds to the share ``least`` or more."""
    rows = texts_of(docs)
    kinds = [rows.schema["doc_id"].dataType, benchmark.schema["item_id"].dataType]
    schema = T.StructType([T.StructField("doc_id", kinds[0]), T.StructField("item_id", kinds[1]), T.StructField("coverage", T.DoubleType())])
    items = benchmark.where(F.col("text").isNotNull()).select("item_id", "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_CHARS
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().toArrow()
        shared = docs.sparkSession.sparkContext.broadcast(Benchmark(part["item_id"].to_pylist(), part["text"].to_pylist()))

        def search(batches: Iterator[pa.RecordBatch], shared=shared, item_type=part.schema.field("item_id").type) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = list(shared.value.found_in(batch.column("text").to_pylist(), least))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array([h[0] for h in hits], pa.int64())),
                        pa.array([shared.value.ids[h[1]] for h in hits], item_type),
                        pa.array([h[2] for h in hits], pa.float64()),
                    ],
                    ["doc_id", "item_id", "coverage"],
                )

        one = rows.mapInArrow(search, schema)
        found = one if found is None else found.union(one)
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no item of the benchmark."""
    return docs.join(contaminated(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
