"""Hard negatives: vectors of another label that lie close to an anchor, but not too close.

Vectors are found through a tree of split points.  Each vector belongs to the
split point nearest to it, and each split point knows the least and the
greatest distance from itself to the vectors of every sibling.  Scores are
inner products.  One more component, which makes all vectors equally long,
turns a window of scores into a ring of distances around the anchor.  A
sibling whose range, seen from any split point, misses the ring is skipped.
What is left is compared exactly.

The top of the tree spreads over the cluster: a split point's vectors are cut
into blocks, and anchors go only to blocks that they can't rule out.  Each
block grows the lower levels of the tree for itself.  A bounded sample of
vectors gives the split points, and narrows the anchors' windows beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workweb.llm.vectors import best_rows, distances, kth_scores, matrix, products, sampled, whole_vectors
from workweb.session import materialize

#: Split points of one node, and the most vectors of a leaf.
FANOUT, LEAF = 16, 512
#: Vectors in a block of anchors and in a block of other vectors.
ANCHOR_BLOCK, VECTOR_BLOCK = 4096, 16384
#: Vectors that split points are chosen from.
SAMPLE = 4096
#: Components are compared as whole multiples of one in so many.
SCALE = 256

_FAR = 1 << 62


def lifted(x: np.ndarray, reach: float) -> np.ndarray:
    """The vectors with one more component, which makes them all as long as the root of ``reach``."""
    x = x.astype(float)
    return np.hstack([x, np.sqrt(np.maximum(reach - (x**2).sum(axis=1), 0))[:, None]])


def split_points(x: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` different rows that lie far from each other."""
    chosen = [0]
    away = distances(x, x[:1])[:, 0]
    while len(chosen) < count and away.max() > 1e-6 * (1 + np.abs(x).max()):
        chosen.append(int(away.argmax()))
        away = np.minimum(away, distances(x, x[chosen[-1:]])[:, 0])
    return x[chosen]


@dataclass
class Anchors:
    """Anchors with the windows of scores that they ask for: [anchor, window]; an empty window has low > high."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def rings(self, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest distance of each anchor to any vector in one of its windows."""
        real = self.low <= self.high
        low = np.where(real, self.low, _FAR).min(axis=1, initial=_FAR).astype(float)
        high = np.where(real, self.high, -_FAR).max(axis=1, initial=-_FAR).astype(float)
        length = (self.vectors.astype(float) ** 2).sum(axis=1) + reach
        # The margin covers rounding in the distances.
        margin = 1e-6 * np.sqrt(length) + 1e-3
        return np.sqrt(np.maximum(length - 2 * high, 0)) - margin, np.sqrt(np.maximum(length - 2 * low, 0)) + margin


def ranges_of(away: np.ndarray, nearest: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest distance from each split point to each split point's vectors: [from, of]."""
    low, high = np.full((count, count), np.inf), np.full((count, count), -np.inf)
    for child in range(count):
        if (nearest == child).any():
            low[:, child], high[:, child] = away[nearest == child].min(axis=0), away[nearest == child].max(axis=0)
    return low, high


def reachable(to_points: np.ndarray, inner: np.ndarray, outer: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Whether a split point's vectors may lie in an anchor's ring: [anchor, split point]."""
    result = np.ones((len(to_points), low.shape[1]), bool)
    for point in range(len(low)):
        to_point = to_points[:, point]
        least = np.maximum(to_point - outer, inner - to_point)
        result &= (low[point] <= (to_point + outer)[:, None]) & (high[point] >= least[:, None])
    return result


class Finder:
    """Collects each anchor's ``k`` best vectors per window, with the label (``same``) or with another one."""

    def __init__(self, anchors: Anchors, same: bool, k: int, reach: float) -> None:
        self.anchors, self.same, self.k, self.reach = anchors, same, k, reach
        self.found = [[np.empty(0, np.int64)] * 3 for _ in range(anchors.low.shape[1])]

    def search(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Look through a block of vectors by a tree of its own."""
        self._visit(np.arange(len(self.anchors.ids)), np.arange(len(ids)), ids, labels, vectors, lifted(vectors, self.reach))

    def _visit(self, asked: np.ndarray, rows: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, real: np.ndarray) -> None:
        points = split_points(real[rows], FANOUT) if len(rows) > LEAF else real[:0]
        if len(points) < 2:
            for at in range(0, len(rows), LEAF):
                some = rows[at : at + LEAF]
                self.compare(asked, ids[some], labels[some], vectors[some])
            return
        away = distances(real[rows], points)
        nearest = away.argmin(axis=1)
        low, high = ranges_of(away, nearest, len(points))
        to_points = distances(lifted(self.anchors.vectors[asked], 0), points)
        for child in np.argsort(to_points.min(axis=0)):
            # Windows narrow while other children are searched.
            inner, outer = (ring[asked] for ring in self.anchors.rings(self.reach))
            left = asked[reachable(to_points, inner, outer, low[:, child, None], high[:, child, None])[:, 0]]
            if len(left) and (nearest == child).any():
                self._visit(left, rows[nearest == child], ids, labels, vectors, real)

    def compare(self, asked: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Compare anchors with all the vectors, and raise the windows' lower ends to the ``k``-th score."""
        a = self.anchors
        scores = products(a.vectors[asked], vectors)
        fits = ((a.labels[asked, None] == labels) == self.same) & (a.ids[asked, None] != ids)
        for window, old in enumerate(self.found):
            place, row = np.nonzero(fits & (scores >= a.low[asked, window, None]) & (scores <= a.high[asked, window, None]))
            if not len(place):
                continue
            owner, new_ids, score = (np.concatenate(p) for p in zip(old, (asked[place], ids[row], scores[place, row])))
            best = best_rows(owner, score, new_ids, self.k)
            self.found[window] = [owner[best], new_ids[best], score[best]]
            full, last = kth_scores(owner[best], score[best], self.k)
            a.low[full, window] = np.maximum(a.low[full, window], last)


def _anchors(table: pa.Table | pa.RecordBatch) -> Anchors:
    windows = [table[c].to_pylist() for c in ("low", "high")]
    count = max(map(len, windows[0]), default=0)
    low, high = (np.array([[*w, *[empty] * (count - len(w))] for w in side], np.int64).reshape(-1, count) for side, empty in zip(windows, (1, 0)))
    return Anchors(table["vec_id"].to_numpy(), table["label"].to_numpy(), matrix(table["vector"]), low, high)


class LabelledVectors:
    """A table of labelled vectors, laid out by the split point nearest to each."""

    def __init__(self, vectors: DataFrame) -> None:
        whole = whole_vectors(vectors, SCALE, F.col("label").cast("long").alias("label")).where("vec_id IS NOT NULL AND label IS NOT NULL")
        square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
        facts = whole.agg(F.count("*").alias("n"), F.max(square).alias("reach")).first()
        self.reach = (facts["reach"] or 0.0) * (1 + 1e-9)
        sample = sampled(whole, facts["n"], SAMPLE).toArrow()
        widths = sample["width"].to_numpy()
        known = {int(w): sample.filter(pa.array(widths == w)) for w in np.unique(widths)}
        self._known = {w: (t["vec_id"].to_numpy(), t["label"].to_numpy(), matrix(t["vector"])) for w, t in known.items()}
        self._points = {w: split_points(lifted(x, self.reach), FANOUT) for w, (_, _, x) in self._known.items()}
        self.spark = vectors.sparkSession
        self.rows = self._laid_out(whole)
        self._ranges, self._blocks = self._measured()

    def _laid_out(self, whole: DataFrame) -> DataFrame:
        """The vectors with a number of their own and the place of their nearest split point."""
        shared, reach = self.spark.sparkContext.broadcast(self._points), self.reach

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                widths, near = batch.column("width").to_numpy(), np.zeros(batch.num_rows, np.int32)
                for width, points in shared.value.items():
                    some = np.flatnonzero(widths == width)
                    if len(some):
                        near[some] = distances(lifted(matrix(batch.column("vector").take(pa.array(some))), reach), points).argmin(axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near)], [*batch.schema.names, "near"])

        rows = whole.withColumn("row", F.monotonically_increasing_id())
        return materialize(rows.mapInArrow(place, "vec_id long, vector array<long>, width int, label long, row long, near int"), "laid-out-vectors")

    def _measured(self) -> tuple[dict, DataFrame]:
        """Per width the ranges between split points and each other's vectors, and the blocks of each split point."""
        shared, reach = self.spark.sparkContext.broadcast(self._points), self.reach

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                widths, near = batch.column("width").to_numpy(), batch.column("near").to_numpy()
                for width, points in shared.value.items():
                    some = np.flatnonzero(widths == width)
                    if len(some):
                        away = distances(lifted(matrix(batch.column("vector").take(pa.array(some))), reach), points)
                        low, high = ranges_of(away, near[some], len(points))
                        point, child = np.nonzero(np.isfinite(low))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(point), width, np.int32)), pa.array(point), pa.array(child), pa.array(low[point, child]), pa.array(high[point, child])],
                            ["width", "point", "near", "low", "high"],
                        )

        ranges = {w: (np.full((len(p), len(p)), np.inf), np.full((len(p), len(p)), -np.inf)) for w, p in self._points.items()}
        found = self.rows.mapInArrow(measure, "width int, point long, near long, low double, high double")
        for r in found.groupBy("width", "point", "near").agg(F.min("low").alias("low"), F.max("high").alias("high")).collect():
            ranges[r["width"]][0][r["point"], r["near"]], ranges[r["width"]][1][r["point"], r["near"]] = r["low"], r["high"]
        blocks = self.rows.groupBy("width", "near").agg(F.ceil(F.count("*") / VECTOR_BLOCK).cast("int").alias("blocks"))
        return ranges, materialize(blocks, "vector-blocks")

    def best(self, anchors: DataFrame, same: bool, k: int) -> DataFrame:
        """row, window (from 0), rank (from 1), vec_id and score of the ``k`` best vectors in each of the anchors' windows.

        ``anchors`` are rows of the table with ``low`` and ``high``, the ends
        of their windows.
        """
        reach = self.reach
        shared = self.spark.sparkContext.broadcast((self._known, self._points, self._ranges))

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known, points, ranges = shared.value
            for batch in batches:
                widths = batch.column("width").to_numpy()
                for width in np.unique(widths):
                    some = batch.filter(pa.array(widths == width))
                    asked, near = _anchors(some), [[0]] * some.num_rows
                    if width in points:
                        finder = Finder(asked, same, k, reach)
                        for at in range(0, len(known[width][0]), LEAF):
                            finder.compare(np.arange(some.num_rows), *(part[at : at + LEAF] for part in known[width]))
                        to_points = distances(lifted(asked.vectors, 0), points[width])
                        near = [np.flatnonzero(r) for r in reachable(to_points, *asked.rings(reach), *ranges[width])]
                    kept = [some.column(c) for c in ("vec_id", "vector", "width", "label", "row")]
                    made = [pa.array(list(v), pa.list_(pa.int64())) for v in (asked.low, asked.high, near)]
                    yield pa.RecordBatch.from_arrays([*kept, *made], ["vec_id", "vector", "width", "label", "row", "low", "high", "near"])

        anchors = materialize(anchors.select("vec_id", "vector", "width", "label", "row", "low", "high").mapInArrow(
            route, "vec_id long, vector array<long>, width int, label long, row long, low array<long>, high array<long>, near array<long>"
        ), "anchors")
        parts = 1 + anchors.count() // ANCHOR_BLOCK
        asked = (
            anchors.withColumn("near", F.explode(F.col("near").cast("array<int>"))).join(self._blocks, ["width", "near"])
            .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn("part", F.pmod(F.xxhash64("row"), F.lit(parts)))
            .drop("blocks")
        )
        held = (
            self.rows.join(self._blocks, ["width", "near"]).withColumn("block", F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int"))
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<long>"))).drop("blocks")
        )

        def search(asked: pa.Table, held: pa.Table) -> pa.Table:
            found = []
            if asked.num_rows and held.num_rows:
                finder = Finder(_anchors(asked), same, k, reach)
                finder.search(held["vec_id"].to_numpy(), held["label"].to_numpy(), matrix(held["vector"]))
                found = [(asked["row"].to_numpy()[owner], np.full(len(owner), w), ids, score) for w, (owner, ids, score) in enumerate(finder.found)]
            columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 4
            return pa.table(columns, ["row", "window", "vec_id", "score"])

        keys = ["width", "near", "block", "part"]
        found = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(search, "row long, window long, vec_id long, score long")
        order = Window.partitionBy("row", "window").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _share(score: Column, percent: int, up: bool) -> Column:
    """So many percent of a score, rounded up or down to a whole number."""
    hundredfold = score * F.lit(percent)
    rest = F.pmod(hundredfold, F.lit(100))
    down = F.call_function("div", hundredfold - rest, F.lit(100))
    return F.when(F.lit(up) & (rest > 0), down + 1).otherwise(down)


def hard_negatives(
    vectors: DataFrame, every: int = 100, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90)
) -> DataFrame:
    """The hardest negatives of each anchor and positive.

    ``vectors`` has vec_id, embedding and label; rows that lack one take no
    part.  Anchors are rows whose vec_id is divisible by ``every``; their
    positives are the best other rows of their label.  Negatives are the best
    rows of other labels with a score within ``window``, in percent of the
    positive's.  Ties go to the smaller vec_id.  Only vectors of equal length
    are compared, and none with another of its own vec_id; of an anchor's
    repeated rows each is asked for by itself.

    Columns: anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score.
    """
    table = LabelledVectors(vectors)
    anchors = table.rows.where(F.col("vec_id") % every == 0)
    everything = anchors.withColumn("low", F.array(F.lit(-_FAR))).withColumn("high", F.array(F.lit(_FAR)))
    close = materialize(
        table.best(everything, True, positives).select("row", F.col("rank") - 1, "vec_id", "score").toDF("row", "window", "positive_id", "positive_score"),
        "positives",
    )
    # An anchor has few positives, so the lists are short.
    windows = close.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("window", "positive_score"))).alias("all")).select(
        "row",
        F.transform("all", lambda p: _share(p["positive_score"], window[0], up=True)).alias("low"),
        F.transform("all", lambda p: _share(p["positive_score"], window[1], up=False)).alias("high"),
    )
    found = table.best(anchors.join(windows, "row"), False, negatives)
    return found.join(close, ["row", "window"]).join(anchors.select("row", F.col("vec_id").alias("anchor_id")), "row").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
