"""Documents that share most of their word shingles, joined exactly.

Two documents are linked when the Jaccard similarity of their sets of
five-word shingles is 0.8 or more.  In any total order of all shingles, two
such sets share one of their first few members (a prefix of a fifth of the
set).  That holds in every order, so a pair must pass the test in several:
in the first it meets in a join on prefix shingles, the others are tested on
the pairs that are left.  The orders put shingles that many documents share
last, by a table of fixed size that counts hashed shingles over all
documents, and differ among the rest.

Before the sets themselves are compared, a short bit mark per document gives
a lower bound of the number of shingles by which two sets differ.

Words are runs between white space with A-Z in lower case.  A document of
fewer than five words has one shingle, the whole sequence; a null or empty
text has none and is linked with nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workweb.llm.batches import map_texts
from workweb.llm.components import link_buckets
from workweb.llm.wordhash import SPACED, mixed, pieces, shingle_hashes, word_hashes
from workweb.session import materialize

SHINGLE_WORDS = 5
#: Links have a similarity of at least so many hundredths.
SIMILARITY = 80
#: Entries of the tables of hashed counts; 2^20 take 8 MB.
TABLE_BITS = 20
_TABLE_PARTS = 64


def shingle_sets(texts: Sequence[str | None]) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted hashes."""
    for part in pieces(texts):
        words, starts = word_hashes(texts[part], SPACED)
        for begin, end in zip(starts[:-1], starts[1:]):
            yield np.unique(shingle_hashes(words[begin:end], SHINGLE_WORDS))


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def hashed_counts(rows: DataFrame, hashes_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> np.ndarray:
    """How many hashes fall in each slot of a table of fixed size, over all rows.

    Each task counts into its own table; the tables are added up in parts on
    the executors, and only their sum comes to the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << TABLE_BITS, np.int32)
        for batch in batches:
            for hashes in hashes_of(batch):
                np.add.at(table, _slots(hashes), 1)
        if table.any():
            yield pa.RecordBatch.from_pydict(
                {"part": list(range(_TABLE_PARTS)), "counts": [p.tobytes() for p in np.split(table, _TABLE_PARTS)]}
            )

    def add(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c.as_py(), np.int32).astype(np.int64) for c in group["counts"])
        return pa.table({"part": group["part"][:1], "counts": [total.tobytes()]})

    parts = rows.mapInArrow(count, "part long, counts binary").groupBy("part").applyInArrow(add, "part long, counts binary")
    table = np.zeros((_TABLE_PARTS, (1 << TABLE_BITS) // _TABLE_PARTS), np.int64)
    for row in parts.collect():
        table[row["part"]] = np.frombuffer(row["counts"], np.int64)
    return table.ravel()


def _prefix_length(n: int) -> int:
    return n - -(-n * SIMILARITY // 100) + 1


def ranks_of(frequency: np.ndarray) -> np.ndarray:
    """The rank of each slot in all orders: 0 up to about the mean count, then rising with it."""
    mean = frequency.mean()
    rank = np.maximum(frequency - mean, 0) // (2 * np.sqrt(mean) + 1)
    return np.minimum(rank, (1 << 20) - 1).astype(np.uint64) << np.uint64(44)


def ordered(shingles: np.ndarray, ranks: np.ndarray, order: int) -> np.ndarray:
    """``shingles`` in the total order number ``order``: rare ones first, as far as the table tells."""
    return shingles[np.argsort(ranks[_slots(shingles)] | (mixed(shingles ^ np.uint64(order)) >> np.uint64(20)))]


def _marks(shingles: np.ndarray) -> np.ndarray:
    """The parity of the shingles in about as many bits as there are shingles, as 64-bit words."""
    words = 1 << max(0, (len(shingles) - 1).bit_length() - 6)
    bits = np.bincount((mixed(shingles) >> np.uint64(8)).astype(np.int64) % (64 * words), minlength=64 * words) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def _describe(ranks: np.ndarray) -> Callable[[Sequence[str]], dict]:
    """item (a hash of the whole set), n, marks and prefix of each text."""

    def describe(texts: Sequence[str]) -> dict:
        made: dict[str, list] = {"item": [], "n": [], "marks": [], "prefix": []}
        for s in shingle_sets(texts):
            made["item"].append(int(mixed(np.array([mixed(s).sum(dtype=np.uint64) + np.uint64(len(s))])).view(np.int64)[0]))
            made["n"].append(len(s))
            made["marks"].append(_marks(s) if len(s) else np.empty(0, np.int64))
            made["prefix"].append(ordered(s, ranks, 1)[: _prefix_length(len(s))].view(np.int64) if len(s) else np.empty(0, np.int64))
        return made

    return describe


def _folded(longer: Column, shorter: Column) -> Column:
    """Marks of twice the size brought to the size of the shorter ones."""
    half = F.size(shorter)
    return F.when(F.size(longer) == half, longer).otherwise(
        F.zip_with(F.slice(longer, 1, half), F.slice(longer, half + 1, half), lambda x, y: x.bitwiseXOR(y))
    )


def _may_link(a: str, b: str) -> Column:
    """Whether sizes and marks leave a pair the chance of being similar enough."""
    small, large = F.least(f"{a}.n", f"{b}.n"), F.greatest(f"{a}.n", f"{b}.n")
    x, y = F.col(f"{a}.marks"), F.col(f"{b}.marks")
    differing = F.aggregate(
        F.zip_with(_folded(x, F.when(F.size(x) <= F.size(y), x).otherwise(y)),
                   _folded(y, F.when(F.size(x) <= F.size(y), x).otherwise(y)), lambda p, q: F.bit_count(p.bitwiseXOR(q))),
        F.lit(0), lambda s, d: s + d,
    )
    # With similarity t, at most (1-t)/(1+t) of all members of both sets are in one only.
    return (large * SIMILARITY <= small * 100) & (differing * (100 + SIMILARITY) <= (small + large) * (100 - SIMILARITY))


def _may_meet(x: str, y: str) -> Column:
    """Whether two sets can be similar whose first common shingle is at the places given.

    What is common lies from there on, so neither set may have too few members left.
    """
    n, m = F.col(f"{x}.n"), F.col(f"{y}.n")
    least = (n + m) * SIMILARITY
    enough = [(F.col(f"{s}.n") - F.col(f"{s}.place")) * (100 + SIMILARITY) >= least for s in (x, y)]
    return (n * SIMILARITY <= m * 100) & (m * SIMILARITY <= n * 100) & enough[0] & enough[1]


def _same_in_prefix(a: Column, b: Column) -> Column:
    """Whether two sets in the same order share a member of their prefixes."""
    length = lambda s: (F.size(s) - F.ceil(F.size(s) * SIMILARITY / 100) + 1).cast("int")
    return F.arrays_overlap(F.slice(a, 1, length(a)), F.slice(b, 1, length(b)))


def similar_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id, the least doc_id that links lead to, of each document."""
    texts = docs.select("text")
    frequency = hashed_counts(texts, lambda batch: shingle_sets(batch.column("text").to_pylist()))
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(ranks_of(frequency))
    described = materialize(
        map_texts(docs, lambda t: _describe(shared.value)(t), {"item": "long", "n": "long", "marks": "array<long>", "prefix": "array<long>"}),
        "shingle-prefixes",
    )
    # Equal sets are one item from here on.
    items = described.where("n > 0").groupBy("item").agg(
        F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("marks").alias("marks"), F.first("prefix").alias("prefix")
    )
    postings = items.select("item", "n", F.posexplode("prefix").alias("place", "bucket")).repartition("bucket")
    common = postings.groupBy("bucket").agg(F.count("*").alias("items")).where("items > 1").select("bucket")
    members = materialize(postings.join(common, "bucket", "left_semi"), "shared-prefixes")
    # An original shares more of its shingles than its varied copies, so it is the best centre of their group.
    shares = members.groupBy("item").agg((F.count("*") / F.first("n")).alias("central"))
    members = materialize(members.join(shares, "item"), "prefix-members")
    facts = materialize(
        described.where("n > 0").groupBy("item").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("marks").alias("marks"))
        .join(members.select("item").distinct(), "item", "left_semi"),
        "item-facts",
    )

    def verify(pairs: DataFrame) -> DataFrame:
        likely = materialize(
            pairs.join(facts.select(F.col("item").alias("a"), F.struct("n", "marks", "doc_id").alias("x")), "a")
            .join(facts.select(F.col("item").alias("b"), F.struct("n", "marks", "doc_id").alias("y")), "b")
            .where(_may_link("x", "y"))
            .select("a", "b", F.col("x.doc_id").alias("a_doc"), F.col("y.doc_id").alias("b_doc")),
            "likely-pairs",
        )
        needed = likely.select(F.col("a_doc").alias("doc_id")).union(likely.select("b_doc")).distinct()
        flags = context.broadcast(
            hashed_counts(needed.select(F.xxhash64("doc_id").alias("h")), lambda b: [b.column("h").to_numpy().view(np.uint64)]) > 0
        )
        # The table lets a few other documents through, which the join then drops.
        flagged = docs.withColumn("h", F.xxhash64("doc_id")).select("doc_id", "text", "h")
        sets = _sets(flagged, flags, shared).join(needed, "doc_id", "left_semi").dropDuplicates(["doc_id"])
        sets = materialize(sets, "shingle-sets")
        compared = (
            likely.join(sets.select(F.col("doc_id").alias("a_doc"), F.col("shingles").alias("s")), "a_doc")
            .join(sets.select(F.col("doc_id").alias("b_doc"), F.col("shingles").alias("t")), "b_doc")
            .where(_same_in_prefix(F.col("s"), F.col("t")))
        )
        both = F.size(F.array_intersect("s", "t"))
        return compared.where(both * 100 >= (F.size("s") + F.size("t") - both) * SIMILARITY).select("a", "b")

    roots = link_buckets(members, verify, _may_meet)
    first = described.where("n > 0").groupBy("item").agg(F.min("doc_id").alias("first"))
    labelled = first.join(roots, "item", "left").select("item", "first", F.coalesce("root", "item").alias("root"))
    classes = labelled.join(labelled.groupBy("root").agg(F.min("first").alias("component_id")), "root").select("item", "component_id")
    return described.select("doc_id", "item", F.col("n").alias("n_shingles")).join(classes, "item", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def _sets(docs: DataFrame, flags, ranks) -> DataFrame:
    """doc_id and shingles, in the second order, of the documents whose id is flagged."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(flags.value[_slots(batch.column("h").to_numpy().view(np.uint64))]))
            if batch.num_rows:
                sets = [ordered(s, ranks.value, 2).view(np.int64) for s in shingle_sets(batch.column("text").to_pylist())]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(read, f"doc_id {kind}, shingles array<bigint>")


def one_per_group(docs: DataFrame) -> DataFrame:
    """The documents without those that are similar to one of a smaller id, directly or through others."""
    similar = similar_documents(docs)
    dropped = similar.where(F.col("component_id") != F.col("doc_id")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
