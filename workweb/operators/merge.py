"""Merging batches into stored node and edge tables, and deleting nodes.

Stored tables are immutable Parquet; a merge or delete is a DataFrame that
the caller writes as a new version.  ``MERGE INTO`` is not available for
Parquet tables, so a merge is a full outer join on the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workweb.operators.common import Order, pick_one


def upsert_nodes(existing: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge a batch of nodes: batch properties win, stored-only ones survive.

    The batch is first reduced to one row per key.  Merging the same batch
    again changes nothing.
    """
    keys = list(keys)
    batch = batch.dropDuplicates(keys)
    b_cols = [c for c in batch.columns if c not in keys]
    e_cols = [c for c in existing.columns if c not in keys]
    e = existing.select(*keys, *[F.col(c).alias(f"_e_{c}") for c in e_cols])
    b = batch.select(*keys, F.lit(True).alias("_in_batch"), *[F.col(c).alias(f"_b_{c}") for c in b_cols])
    joined = e.join(b, keys, "full")
    out = []
    for c in dict.fromkeys(e_cols + b_cols):
        if c in b_cols and c in e_cols:
            out.append(F.when(F.col("_in_batch"), F.col(f"_b_{c}")).otherwise(F.col(f"_e_{c}")).alias(c))
        elif c in b_cols:
            out.append(F.col(f"_b_{c}").alias(c))
        else:
            out.append(F.col(f"_e_{c}").alias(c))
    return joined.select(*keys, *out)


def upsert_edges(
    existing: DataFrame,
    batch: DataFrame,
    src_nodes: DataFrame,
    dst_nodes: DataFrame,
    keys: Sequence[str] = ("src", "dst"),
    order: Sequence[Order] = (),
    src_key: str = "name",
    dst_key: str = "name",
) -> DataFrame:
    """Merge a batch of edges into a stored edge table.

    Batch rows link only endpoints that exist (semi-joins on both node
    tables); the others are returned with outcome ``rejected``.  Per key the
    survivor rule ``order`` picks among the batch rows and then between the
    stored and the batch row.  Outcomes: ``kept`` (stored only),
    ``inserted`` (batch only), ``updated`` (both) and ``rejected``.
    """
    keys = list(keys)
    src, dst = keys[0], keys[1]
    valid = batch.join(src_nodes.select(F.col(src_key).alias(src)), src, "left_semi").join(
        dst_nodes.select(F.col(dst_key).alias(dst)), dst, "left_semi"
    )
    rejected = batch.join(valid.select(*keys).distinct(), keys, "left_anti")
    # A pair has one outcome: without its endpoints, a stored edge of it isn't kept either.
    existing = existing.join(rejected.select(*keys).distinct(), keys, "left_anti")
    rejected = pick_one(rejected, keys, list(order)).withColumn("outcome", F.lit("rejected"))
    batch_one = pick_one(valid, keys, list(order))
    both = existing.withColumn("_side", F.lit(1)).unionByName(batch_one.withColumn("_side", F.lit(2)))
    sides = both.groupBy(*keys).agg(F.sum("_side").alias("_sides"))
    merged = pick_one(both.drop("_side"), keys, list(order)).join(sides, keys)
    merged = merged.withColumn(
        "outcome",
        F.when(F.col("_sides") == 1, "kept").when(F.col("_sides") == 2, "inserted").otherwise("updated"),
    ).drop("_sides")
    return merged.unionByName(rejected)


def delete_node(
    node_tables: dict[str, tuple[DataFrame, str, str]],
    edge_tables: dict[str, tuple[DataFrame, list[str]]],
    value: str,
) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Remove one node and every edge touching it (a cascading delete).

    ``node_tables[name] = (df, key_column, match)`` where ``match`` is
    ``"yes"`` for the table holding the node; ``edge_tables[name] = (df,
    columns referring to that node's label)``.  Returns per table the kept
    rows and the removed rows.
    """
    out = {}
    for name, (df, key, match) in node_tables.items():
        hit = (F.col(key) == F.lit(value)) if match == "yes" else F.lit(False)
        hit = F.coalesce(hit, F.lit(False))
        out[name] = (df.where(~hit), df.where(hit))
    for name, (df, cols) in edge_tables.items():
        hit = F.lit(False)
        for c in cols:
            hit = hit | F.coalesce(F.col(c) == F.lit(value), F.lit(False))
        out[name] = (df.where(~hit), df.where(hit))
    return out

