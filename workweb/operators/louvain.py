"""Louvain communities of the co-worker projection, on the compact graph.

The co-worker projection links users ``u != v`` with weight ``w(u, v)`` =
number of shared employers.  It never needs to be materialised: grouping
users into super nodes ``X`` with ``a(X, c)`` members at company ``c``, the
projection weight between two super nodes is ``sum_c a(X,c) a(Y,c)``, the
weight inside one is ``sum_c a(X,c) (a(X,c) - 1)``, and a node's degree is
``sum_c a(X,c) (n_c - 1)`` with ``n_c`` the company's staff.  So every
quantity of modularity (Blondel et al.) is a join and a grouped sum over
``(node, company, a)`` rows, whose number never exceeds the number of
WORKED_AT edges, whereas the projection has ``n(n-1)`` rows per employer.

Users with identical employer sets are interchangeable and form one node.
Every node starts in the community of its largest employer, so few
communities meet at a company from the beginning.  Levels of synchronous
local moves and contraction then settle most of the graph.  Simultaneous
moves are kept safe as in Lu et al.: a singleton may join another singleton
only if that one has the smaller id, and a sweep is kept only if modularity
rises, otherwise a hash-chosen part of the movers is tried.

A small component's gain is a tiny share of a large graph's modularity, so
local moves don't decide when the work is done.  Merging does: communities
join their best partners, round by round, until no two linked communities
gain anything by it.  Whether a merge gains is decided in whole numbers, so
it is as exact in a graph of billions of edges as in a small one.  The gain of
joining a merged community is the sum of the gains of joining its parts, so a
community that gains with no other one is finished, and later rounds leave it out.

Moves may leave a community in parts that nothing links, when the member
between them goes elsewhere.  Each such part becomes a community of its own
before merging begins (as in Traag et al.), which only ever raises modularity,
and merging joins linked communities alone.  So every community is connected.

All ties go to the least id, so the result does not depend on row order or
partitioning.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workweb.session import materialize

from workweb.operators.components import connected
from workweb.operators.projections import DEFAULT_CHUNK, salted_lookup
from workweb.operators.setsig import identical_set_groups

log = logging.getLogger(__name__)

#: Local moves hand over to contraction, and levels to merging, once they gain less modularity than this.
HANDOVER = 1e-3


class _Level:
    """One level: super nodes with company multiplicities and degrees."""

    def __init__(self, b: DataFrame, staff: DataFrame, m: int, chunk: int):
        self.b = b  # node, company, a
        self.m = m
        self.chunk = chunk
        self.k = (
            b.join(staff, "company")
            .groupBy("node")
            .agg(F.sum(F.col("a") * (F.col("n") - 1)).alias("deg"))
            .transform(materialize)
        )

    def aggregates(self, comm: DataFrame) -> tuple[DataFrame, DataFrame]:
        cc = (
            self.b.join(comm, "node")
            .groupBy("community", "company")
            .agg(F.sum("a").alias("a_c"))
        )
        tot = (
            self.k.join(comm, "node")
            .groupBy("community")
            .agg(F.sum("deg").alias("tot"), F.count(F.lit(1)).alias("size"))
        )
        return cc, tot

    def modularity(self, comm: DataFrame) -> float:
        """``Q = sum_c in(c)/M - (tot(c)/M)^2``, in one Spark action."""
        cc, tot = self.aggregates(comm)
        inside = cc.select((F.col("a_c") * (F.col("a_c") - 1)).cast("double").alias("x"), F.lit(0.0).alias("y"))
        spread = tot.select(F.lit(0.0).alias("x"), (F.col("tot").cast("double") * F.col("tot")).alias("y"))
        row = inside.unionByName(spread).agg(F.sum("x").alias("x"), F.sum("y").alias("y")).first()
        return float(row["x"] or 0.0) / self.m - float(row["y"] or 0.0) / self.m / self.m

    def best_moves(self, comm: DataFrame) -> DataFrame:
        """For each node that gains by a move, its best other community."""
        cc, tot = self.aggregates(comm)
        m = F.lit(float(self.m))
        own = comm.select("node", F.col("community").alias("own_c"))
        cand = (
            salted_lookup(self.b, cc.withColumnRenamed("community", "cand"), "company", self.chunk)
            .join(own, "node")
            .withColumn(
                "part",
                F.col("a") * (F.col("a_c") - F.when(F.col("cand") == F.col("own_c"), F.col("a")).otherwise(F.lit(0))),
            )
            .groupBy("node", "own_c", "cand")
            .agg(F.sum("part").alias("k"))
        )
        tot_c = tot.select(F.col("community").alias("cand"), F.col("tot").alias("totC"), F.col("size").alias("sizeC"))
        scored = (
            cand.join(self.k, "node")
            .join(tot_c, "cand")
            .withColumn(
                "gain",
                F.col("k") - F.col("deg") / m
                * (F.col("totC") - F.when(F.col("cand") == F.col("own_c"), F.col("deg")).otherwise(F.lit(0))),
            )
        )
        stay = scored.where(F.col("cand") == F.col("own_c")).select("node", F.col("gain").alias("g_own"), F.col("sizeC").alias("sizeD"))
        other = scored.where(F.col("cand") != F.col("own_c"))
        best = other.groupBy("node", "own_c").agg(
            F.min_by(F.struct("cand", "gain", "sizeC"), F.struct(-F.col("gain"), F.col("cand"))).alias("b")
        )
        return best.join(stay, "node").where(F.col("b.gain") > F.col("g_own")).select(
            "node", "own_c", "b.cand", "sizeD", "b.sizeC"
        )

    def merges(self, round_no: int) -> tuple[DataFrame, DataFrame]:
        """Nodes that join another one (``cand``), each with a gain, and all nodes that would gain by a merge.

        Both are empty if no merge of two linked nodes gains.

        A node's best partner is the one with the highest gain.  Where two
        nodes are each other's best partner, the smaller one stays and the
        other joins it.  More nodes whose best partner stays join as well, as
        far as each still gains when all the others have joined.
        """
        other = self.b.select(F.col("node").alias("to"), "company", F.col("a").alias("a_to"))
        weights = (
            salted_lookup(self.b, other, "company", self.chunk)
            .where(F.col("node") != F.col("to"))
            .groupBy("node", "to")
            .agg(F.sum(F.col("a") * F.col("a_to")).alias("w"))
        )
        gain = _whole("w") * _whole(F.lit(self.m)) - _whole("deg") * _whole("deg_to")
        gaining = (
            weights.join(self.k, "node")
            .join(self.k.select(F.col("node").alias("to"), F.col("deg").alias("deg_to")), "to")
            .withColumn("gain", gain)
            .where(F.col("gain") > 0)
        )
        order = F.struct("gain", F.least("node", "to"), F.greatest("node", "to"))
        best = (
            gaining.groupBy("node")
            .agg(F.max_by(F.struct("to", "w", "deg", "deg_to", "gain"), order).alias("x"))
            .select("node", "x.*")
            .transform(materialize)
        )
        back = best.select(F.col("node").alias("to"), F.col("to").alias("partner"))
        stays = best.select("node", "to").join(back, "to").where((F.col("partner") == F.col("node")) & (F.col("node") < F.col("to")))
        joining = best.join(stays.select(F.col("node").alias("to"), F.col("to").alias("partner")), "to").withColumn(
            "first", F.col("node") == F.col("partner")
        )
        # How much degree may join the partner before this node stops gaining, against all that wants to.
        room = F.col("w").cast("double") * F.lit(float(self.m)) / F.col("deg") - F.col("deg_to")
        chance = F.pmod(F.xxhash64("node", F.lit(round_no)), F.lit(1 << 20)) / F.lit(float(1 << 20))
        wanting = joining.groupBy("to").agg(F.sum("deg").alias("all"))
        drawn = joining.join(wanting, "to").where(F.col("first") | (chance < room / F.col("all"))).transform(materialize)
        together = drawn.groupBy("to").agg(F.sum("deg").alias("drawn"))
        still = F.col("gain") > _whole("deg") * _whole(F.col("drawn") - F.col("deg"))
        return drawn.join(together, "to").where(F.col("first") | still).select("node", F.col("to").alias("cand")), best.select("node")


def _whole(c: str | Column) -> Column:
    """A whole number of which two can be multiplied without loss."""
    return (F.col(c) if isinstance(c, str) else c).cast("decimal(19,0)")


def _apply(comm: DataFrame, moves: DataFrame, by: str = "node") -> DataFrame:
    """The assignment after ``moves``, which say where single nodes or whole communities go."""
    return (
        comm.join(moves.select(by, "cand"), by, "left")
        .select("node", F.coalesce("cand", "community").alias("community"))
        .transform(materialize)
    )


def _local_moves(level: _Level, comm: DataFrame, level_no: int) -> tuple[DataFrame, float]:
    """Synchronous sweeps while they gain much; returns the assignment and the level's gain."""
    q = q_start = level.modularity(comm)
    sweep = 0
    while True:
        moves = level.best_moves(comm).transform(materialize)
        guarded = moves.where(~((F.col("sizeD") == 1) & (F.col("sizeC") == 1) & (F.col("cand") > F.col("own_c"))))
        accepted, q_new = None, q
        for k in range(4):
            part = F.pmod(F.xxhash64("node", F.lit(level_no), F.lit(sweep), F.lit(k)), F.lit(1 << k)) == 0
            subset = guarded.where(part)
            if subset.isEmpty():
                continue
            trial = _apply(comm, subset)
            q_trial = level.modularity(trial)
            if q_trial > q:
                accepted, q_new = trial, q_trial
                break
        if accepted is None:
            return comm, q - q_start
        log.info("louvain level %d sweep %d: modularity %.6f", level_no, sweep, q_new)
        comm, gained, q, sweep = accepted, q_new - q, q_new, sweep + 1
        if gained < HANDOVER:
            return comm, q - q_start


def linked_parts(b: DataFrame, comm: DataFrame) -> DataFrame:
    """``node`` and ``part``: communities whose members aren't all linked among themselves come in several parts.

    ``b`` has each node's companies, ``comm`` its community.
    """
    inside = b.select("node", "company").join(comm, "node")
    # A company of all members links them; only the other communities need a search.
    widest = inside.groupBy("community", "company").agg(F.count("*").alias("n")).groupBy("community").agg(F.max("n").alias("n"))
    sizes = comm.groupBy("community").agg(F.count("*").alias("size"))
    unsure = sizes.join(widest, "community").where(F.col("n") < F.col("size")).select("community")
    staff = F.concat_ws(":", F.lit("at"), F.length("community"), "community", "company")
    links = inside.join(unsure, "community").select(F.concat(F.lit("node:"), "node").alias("a"), staff.alias("b"))
    roots = connected(links).select(F.expr("substring(item, 6)").alias("node"), "root", "item").where(F.col("item").startswith("node:"))
    return comm.join(roots.select("node", "root"), "node", "left").select(
        "node", F.coalesce("root", F.concat(F.lit("all:"), "community")).alias("part")
    )


def louvain_communities(users: DataFrame, memberships: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """``(name, community_id)`` for every user; the id is the least member name.

    ``users`` has ``name``; ``memberships`` has distinct ``(user, company)``
    rows (the WORKED_AT edges).  Users without co-workers stay alone.
    """
    members = memberships.select("user", "company").distinct().transform(materialize)
    staff = members.groupBy("company").agg(F.count(F.lit(1)).alias("n")).transform(materialize)
    m = staff.agg(F.sum(F.col("n") * (F.col("n") - 1)).alias("m")).first()["m"] or 0
    names = users.select("name").distinct()
    if m == 0:
        return names.select("name", F.col("name").alias("community_id"))

    groups = identical_set_groups(members, ["user"], ["company"])
    node_names = groups.groupBy("_group").agg(F.min("user").alias("node"))
    user_node = groups.join(node_names, "_group").select("user", "node").transform(materialize)
    b = (
        members.join(user_node, "user")
        .groupBy("node", "company")
        .agg(F.count(F.lit(1)).alias("a"))
        .transform(materialize)
    )

    first_b, first_node = b, user_node

    def contract(comm: DataFrame) -> None:
        nonlocal user_node, b
        user_node = user_node.join(comm, "node").select("user", F.col("community").alias("node")).transform(materialize)
        b = (
            b.join(comm, "node")
            .groupBy(F.col("community").alias("node"), "company")
            .agg(F.sum("a").alias("a"))
            .transform(materialize)
        )

    largest = F.min_by("company", F.struct(-F.col("n"), F.col("company")))
    comm = b.join(staff, "company").groupBy("node").agg(largest.alias("community")).transform(materialize)
    level_no, gained = 0, 1.0
    # The first level moves single people, so a small gain there says nothing about moves of whole communities.
    while level_no < 2 or gained >= HANDOVER:
        comm, gained = _local_moves(_Level(b, staff, m, chunk), comm, level_no)
        contract(comm)
        comm = b.select("node", F.col("node").alias("community")).distinct().transform(materialize)
        level_no += 1
    reached = first_node.join(user_node.withColumnRenamed("node", "community"), "user").select("node", "community").distinct()
    user_node, b = first_node, first_b
    contract(linked_parts(b, reached.transform(materialize)).withColumnRenamed("part", "community").transform(materialize))
    round_no = 0
    comm = b.select("node", F.col("node").alias("community")).distinct()
    while True:
        merges, gaining = _Level(b, staff, m, chunk).merges(round_no)
        merges = merges.transform(materialize)
        if merges.isEmpty():
            break
        comm = _apply(comm, merges.withColumnRenamed("node", "community"), "community")
        b = (
            b.join(gaining, "node")
            .join(merges, "node", "left")
            .groupBy(F.coalesce("cand", "node").alias("node"), "company")
            .agg(F.sum("a").alias("a"))
            .transform(materialize)
        )
        round_no += 1
    user_node = user_node.join(comm, "node").select("user", F.col("community").alias("node")).transform(materialize)
    log.info("louvain: %d levels, %d rounds of merges", level_no, round_no)
    naming = user_node.groupBy("node").agg(F.min("user").alias("community_id"))
    assigned = user_node.join(naming, "node").select(F.col("user").alias("name"), "community_id")
    return (
        names.join(assigned, "name", "left")
        .select("name", F.coalesce("community_id", "name").alias("community_id"))
    )
