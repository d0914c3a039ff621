"""The exact nearest vectors by integer inner product, with pivots to skip the rest.

All vectors' distances to a few pivots are computed once.  Candidates that lie
alike to the pivots form small groups, and each group keeps its least and
greatest distance to every pivot.  By the triangle inequality that gives a
query's least distance to a group, the greatest over all pivots, and so the
highest score that the group can hold.  Groups are evaluated from the highest
such bound down, for many queries at once, and only for queries whose best
scores they can still reach.  A bounded sample gives every query a first
score to beat.

Queries and candidates are cut into blocks, and each pair of blocks is one
group of work, so no task holds more than two blocks.

Vectors that are null or hold a null or non-finite component take no part.
Only vectors of equal length are compared.  Of rows with one vec_id, each is a
query and a candidate of its own, but never for the same vec_id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workweb.llm.vectors import best_rows, distances, kth_scores, matrix, products, sampled, whole_vectors

#: Vectors in a block of queries and in a block of candidates.
QUERY_BLOCK, CANDIDATE_BLOCK = 4096, 16384
#: Vectors that serve as pivots.
PIVOTS = 32
#: Vectors that give each query its first score to beat; the pivots are among them.
SAMPLE = 4096
#: Components are compared as whole multiples of one in so many.
SCALE = 64

_GROUP, _GROUPS_AT_ONCE = 128, 8
_NOTHING = -(1 << 62)


def best_in_block(
    query_ids: np.ndarray, queries: np.ndarray, beaten: np.ndarray, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place of the query, vec_id and score of each query's ``k`` best vectors of one block that reach ``beaten``."""
    real_q, real_x = queries.astype(float), vectors.astype(float)
    table, of_queries = distances(real_x, pivots), distances(real_q, pivots)
    nearest = table.argmin(axis=1)
    order = np.lexsort((table[np.arange(len(table)), nearest], nearest))
    starts = np.arange(0, len(order), _GROUP)
    least, greatest = (f.reduceat(table[order], starts) for f in (np.minimum, np.maximum))
    norms, query_norms = np.maximum.reduceat((real_x**2).sum(axis=1)[order], starts), (real_q**2).sum(axis=1)
    away = np.zeros((len(queries), len(starts)))
    for p in range(len(pivots)):
        to_pivot = of_queries[:, p, None]
        np.maximum(away, np.maximum(least[:, p] - to_pivot, to_pivot - greatest[:, p]), out=away)
    # The margin covers rounding in the distances.
    reach = query_norms[:, None] + norms
    highest = (reach - away**2) / 2 + 1e-6 * reach + 1

    beaten = beaten.copy()
    found = [np.empty(0, np.int64)] * 3
    by_bound = np.argsort(-highest.max(axis=0, initial=0))
    for at in range(0, len(by_bound), _GROUPS_AT_ONCE):
        groups = by_bound[at : at + _GROUPS_AT_ONCE]
        asked = np.flatnonzero(highest[:, groups].max(axis=1) >= beaten)
        if not len(asked):
            continue
        some = np.concatenate([order[starts[g] : starts[g] + _GROUP] for g in groups])
        scores = products(queries[asked], vectors[some])
        place, row = np.nonzero(scores >= beaten[asked, None])
        new = asked[place], ids[some[row]], scores[place, row]
        other = query_ids[new[0]] != new[1]
        owner, new_ids, score = (np.concatenate([old, n[other]]) for old, n in zip(found, new))
        best = best_rows(owner, score, new_ids, k)
        found = [owner[best], new_ids[best], score[best]]
        full, last = kth_scores(found[0], found[2], k)
        beaten[full] = np.maximum(beaten[full], last)
    return tuple(found)


def nearest_vectors(vectors: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` best matches of each query.

    Queries are the rows whose vec_id is divisible by ``every``; ties go to
    the smaller vec_id.
    """
    whole = whole_vectors(vectors, SCALE).where(F.col("vec_id").isNotNull())
    is_query = F.col("vec_id") % every == 0
    counts = whole.agg(F.count("*").alias("all"), F.count(F.when(is_query, 1)).alias("queries")).first()
    query_blocks, blocks = 1 + counts["queries"] // QUERY_BLOCK, 1 + counts["all"] // CANDIDATE_BLOCK
    sample = sampled(whole, counts["all"], SAMPLE).select("vec_id", "vector", "width").toArrow()
    chosen = {}
    for width in set(sample["width"].to_pylist()):
        same = sample.filter(pa.array(sample["width"].to_numpy() == width))
        chosen[width] = same["vec_id"].to_numpy(), matrix(same["vector"])
    shared = vectors.sparkSession.sparkContext.broadcast(chosen)

    def with_first_score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            beaten, widths = np.full(batch.num_rows, _NOTHING), batch.column("width").to_numpy()
            query_ids = batch.column("vec_id").to_numpy()
            for width, (ids, known) in shared.value.items():
                same = np.flatnonzero(widths == width)
                for asked in np.array_split(same, 1 + len(same) // 1024):
                    if len(asked) and len(ids) >= k:
                        scores = products(matrix(batch.column("vector").take(pa.array(asked))), known)
                        scores[query_ids[asked][:, None] == ids] = _NOTHING
                        beaten[asked] = np.partition(scores, -k, axis=1)[:, -k]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(beaten)], [*batch.schema.names, "beaten"])

    def block(seed: int, n: int):
        return F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")

    def spread(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    # Rows with one vec_id are queries of their own, told apart by a number.
    numbered = whole.where(is_query).withColumn("query_row", F.monotonically_increasing_id())
    ready = numbered.mapInArrow(with_first_score, "vec_id long, vector array<long>, width int, query_row long, beaten long")
    queries = ready.withColumn("query_block", block(1, query_blocks)).withColumn("block", spread(blocks))
    candidates = whole.withColumn("block", block(2, blocks)).withColumn("query_block", spread(query_blocks))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        q, x = matrix(asked["vector"]), matrix(held["vector"])
        made = [np.empty(0, np.int64)] * 3
        if len(q) and len(x):
            pivots = shared.value.get(q.shape[1], (None, np.zeros((1, q.shape[1]))))[1][:PIVOTS].astype(float)
            made = best_in_block(asked["vec_id"].to_numpy(), q, asked["beaten"].to_numpy(), held["vec_id"].to_numpy(), x, pivots, k)
        place, ids, scores = made
        return pa.table({
            "query_row": asked["query_row"].to_numpy()[place], "query_id": asked["vec_id"].to_numpy()[place], "vec_id": ids, "score": scores,
        })

    keys = ["query_block", "block", "width"]
    partial = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInArrow(search, "query_row long, query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id", "query_row").orderBy(F.desc("score"), "vec_id")
    return partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
