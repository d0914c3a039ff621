"""Algorithms against closed forms and brute force on small built graphs."""

from __future__ import annotations

import itertools
import math
import random
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from workweb.operators import louvain
from workweb.operators import projections as P
from workweb.operators import reports as R
from workweb.operators import similarity
from workweb.operators.louvain import linked_parts, louvain_communities
from workweb.operators.pagerank import pagerank
from workweb.operators.similarity import node_similarity, node_similarity_metric
from workweb.plans.analysis import employer_pagerank
from workweb.plans.oracle import DERIVED_ORACLE_FILES, read_sql
from workweb.session import materialize

# A small employment graph: Ana holds two titles at Acme, Eva's title is
# unknown, Gil and Echo have no edges.
GOLDEN = [
    ("Ana", "Acme", "Engineer"),
    ("Ana", "Acme", "Manager"),
    ("Beto", "Acme", "Engineer"),
    ("Caro", "Acme", "Engineer"),
    ("Caro", "Bolt", "Analyst"),
    ("Dani", "Bolt", "Analyst"),
    ("Eva", "Bolt", None),
    ("Fito", "Core", "Founder"),
    ("Fito", "Dyne", "Advisor"),
]
USERS = ["Ana", "Beto", "Caro", "Dani", "Eva", "Fito", "Gil"]
COMPANIES = ["Acme", "Bolt", "Core", "Dyne", "Echo"]


def _edges(spark, rows=GOLDEN):
    return spark.createDataFrame(rows, "src string, dst string, title string")


def _names(spark, names):
    return spark.createDataFrame([(n,) for n in names], "name string")


def test_title_weights(spark):
    got = {(r.src, r.dst, r.title): r.weight for r in P.title_weighted_edges(_edges(spark)).collect()}
    assert got[("Ana", "Acme", "Engineer")] == 3
    assert got[("Caro", "Bolt", "Analyst")] == 2
    assert got[("Fito", "Core", "Founder")] == 1
    assert all(k[0] != "Eva" for k in got)


def test_pagerank_closed_form_with_parallel_edges(spark):
    scores = {(r.label, r.name): r.score for r in employer_pagerank(
        _names(spark, USERS), _names(spark, COMPANIES), _edges(spark)).collect()}
    assert scores[("Company", "Acme")] == pytest.approx(0.4815)
    assert scores[("Company", "Bolt")] == pytest.approx(0.3285)
    assert scores[("Company", "Core")] == pytest.approx(0.21375)
    assert scores[("Company", "Echo")] == pytest.approx(0.15)
    assert scores[("User", "Gil")] == pytest.approx(0.15)


def test_pagerank_of_a_single_large_employer(spark):
    rows = [(f"user{i:03d}", "Solo", "Engineer") for i in range(195)]
    users = _names(spark, [r[0] for r in rows])
    scores = employer_pagerank(users, _names(spark, ["Solo"]), _edges(spark, rows))
    solo = scores.where(F.col("name") == "Solo").first().score
    assert solo == pytest.approx(25.0125)


def test_pagerank_on_a_cycle_matches_power_iteration(spark):
    edges = [("a", "b", 1.0), ("b", "c", 2.0), ("c", "a", 1.0), ("c", "b", 1.0), ("a", "c", 3.0)]
    vertices = spark.createDataFrame([(v,) for v in "abcd"], "id string")
    got = {r.id: r.score for r in pagerank(vertices, spark.createDataFrame(edges, "src string, dst string, weight double"),
                                           max_iter=100, tol=1e-12).collect()}
    out = defaultdict(float)
    for s, _, w in edges:
        out[s] += w
    score = {v: 0.15 for v in "abcd"}
    for _ in range(100):
        new = {v: 0.15 for v in "abcd"}
        for s, d, w in edges:
            new[d] += 0.85 * score[s] * w / out[s]
        score = new
    for v in "abcd":
        assert got[v] == pytest.approx(score[v], abs=1e-9)


def _brute_projection(rows):
    by_company = defaultdict(set)
    for u, c, _ in rows:
        by_company[c].add(u)
    w = defaultdict(int)
    for members in by_company.values():
        for u, v in itertools.permutations(sorted(members), 2):
            w[(u, v)] += 1
    return w


def test_coworker_projection_is_salted_but_exact(spark):
    rows = GOLDEN + [(f"x{i}", "Acme", "Engineer") for i in range(9)] + [("x1", "Bolt", None)]
    got = {(r.src, r.dst): r.weight for r in P.coworker_projection(_edges(spark, rows), chunk=2).collect()}
    assert got == _brute_projection(rows)
    pairs = {(r.user_a, r.user_b): r.shared for r in P.shared_employer_pairs(_edges(spark, rows), chunk=3).collect()}
    assert pairs == {k: v for k, v in _brute_projection(rows).items() if k[0] < k[1]}


def test_coworker_pairs_are_not_shuffled(spark):
    for pairs in (P.coworker_projection(_edges(spark)), P.shared_employer_pairs(_edges(spark))):
        assert "Aggregate" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_golden_projection(spark):
    got = {(r.src, r.dst): r.weight for r in P.coworker_projection(_edges(spark)).collect()}
    assert len(got) == 12 and got[("Ana", "Caro")] == 1 and got[("Caro", "Eva")] == 1


def _modularity(assign, rows):
    w = _brute_projection(rows)
    m = sum(w.values())
    deg = defaultdict(int)
    for (u, _), x in w.items():
        deg[u] += x
    comms = defaultdict(set)
    for u, c in assign.items():
        comms[c].add(u)
    q = 0.0
    for members in comms.values():
        inside = sum(x for (u, v), x in w.items() if u in members and v in members)
        tot = sum(deg[u] for u in members)
        q += inside / m - (tot / m) ** 2
    return q


def _check_louvain_laws(assign, rows, users):
    w = _brute_projection(rows)
    assert set(assign) == set(users)
    linked = {u for u, _ in w}
    for u in users:
        if u not in linked:
            assert assign[u] == u
    for c in set(assign.values()):
        assert c == min(u for u, x in assign.items() if x == c)
        members = {u for u, x in assign.items() if x == c}
        reached, new = set(), {c}
        while new:
            reached |= new
            new = {v for u, v in w if u in new and v in members} - reached
        assert reached == members
    q = _modularity(assign, rows)
    comms = set(assign.values())
    for a, b in itertools.combinations(sorted(comms), 2):
        if any(assign[u] == a and assign[v] == b for u, v in w):
            merged = {u: (a if c == b else c) for u, c in assign.items()}
            assert _modularity(merged, rows) - q <= 1e-4


def test_louvain_golden(spark):
    rows = GOLDEN
    mem = _edges(spark).select(F.col("src").alias("user"), F.col("dst").alias("company"))
    assign = {r.name: r.community_id for r in louvain_communities(_names(spark, USERS), mem).collect()}
    _check_louvain_laws(assign, rows, USERS)
    assert _modularity(assign, rows) == pytest.approx(1 / 9, abs=1e-9) or _modularity(assign, rows) > 0.1


def test_louvain_cliques_and_ring(spark):
    # Disjoint cliques through one employer each, and a ring of cliques
    # joined by single shared employers.
    rows = []
    for k in range(4):
        rows += [(f"c{k}_{i}", f"K{k}", "t") for i in range(5)]
    for k in range(5):
        rows += [(f"r{k}_{i}", f"R{k}", "t") for i in range(6)]
        rows += [(f"r{k}_0", f"B{k}", "t"), (f"r{(k + 1) % 5}_1", f"B{k}", "t")]
    users = sorted({r[0] for r in rows} | {"lonely"})
    mem = _edges(spark, rows).select(F.col("src").alias("user"), F.col("dst").alias("company")).repartition(7)
    assign = {r.name: r.community_id for r in louvain_communities(_names(spark, users), mem).collect()}
    _check_louvain_laws(assign, rows, users)
    for k in range(4):
        assert len({assign[f"c{k}_{i}"] for i in range(5)}) == 1
    assert len({assign[u] for u in users if u.startswith("r")}) > 1


def test_communities_come_apart_where_nothing_links_them(spark):
    # Bea alone tied Ana to Carl, and has moved to another community.
    at = [("Ana", "X"), ("Bea", "X"), ("Bea", "Y"), ("Carl", "Y"), ("Dora", "Y"), ("Dora", "Z"), ("Egon", "Z"), ("Fay", "W"), ("Gus", "W")]
    community = {"Ana": "c1", "Bea": "c2", "Carl": "c1", "Dora": "c1", "Egon": "c1", "Fay": "c3", "Gus": "c3"}
    parts = linked_parts(
        spark.createDataFrame(at, "node string, company string"), spark.createDataFrame(list(community.items()), "node string, community string")
    )
    groups = {}
    for r in parts.collect():
        groups.setdefault(r.part, set()).add(r.node)
    assert sorted(map(sorted, groups.values())) == [["Ana"], ["Bea"], ["Carl", "Dora", "Egon"], ["Fay", "Gus"]]


def test_louvain_small_components_beside_large_employers(spark):
    # Each small group is linked completely, so it is one community however large the rest is.
    giant = spark.range(60_000).select(F.concat(F.lit("g"), "id").alias("user"), F.lit("Giant").alias("company"))
    small = [
        ("pair1", "Duo"), ("pair2", "Duo"), ("pair2", "Side"),
        ("trio1", "X"), ("trio2", "X"), ("trio3", "X"), ("trio1", "Y"), ("trio2", "Y"), ("trio3", "Z"),
        ("ring1", "AB"), ("ring2", "AB"), ("ring2", "BC"), ("ring3", "BC"), ("ring3", "CA"), ("ring1", "CA"),
    ]
    members = giant.union(spark.createDataFrame(small, "user string, company string"))
    found = louvain_communities(members.select(F.col("user").alias("name")), members)
    assert found.where(F.col("name").startswith("g")).select("community_id").distinct().count() == 1
    ids = {r.name: r.community_id for r in found.where(~F.col("name").startswith("g")).collect()}
    assert ids == {u: f"{u[:4]}1" for u, _ in small}


def test_louvain_many_companies_join_one_centre(spark):
    # Many small employers are each tied to one centre by a shared member.
    rows = [(f"hub{i}", "Hub", "t") for i in range(40)]
    for k in range(40):
        rows += [(f"hub{k}", f"S{k}", "t"), (f"s{k}", f"S{k}", "t")]
    users = sorted({r[0] for r in rows})
    mem = _edges(spark, rows).select(F.col("src").alias("user"), F.col("dst").alias("company"))
    assign = {r.name: r.community_id for r in louvain_communities(_names(spark, users), mem).collect()}
    _check_louvain_laws(assign, rows, users)


def _brute_identical(rows, top_k):
    nbrs = defaultdict(set)
    for u, c, _ in rows:
        nbrs[("User", u)].add(("Company", c))
        nbrs[("Company", c)].add(("User", u))
    out = set()
    for x in nbrs:
        peers = sorted(y for y in nbrs if y != x and nbrs[y] == nbrs[x])
        for y in peers[:top_k]:
            out.add((x[0], x[1], y[0], y[1]))
    return out


def test_node_similarity_matches_brute_force(spark):
    rows = GOLDEN + [(f"z{i:02d}", "Zeta", "t") for i in range(8)]
    sub = P.project_subgraph(_edges(spark, rows))
    for top_k in (10, 3):
        got = {(r.src_label, r.src, r.dst_label, r.dst) for r in node_similarity(sub, top_k=top_k).collect()}
        assert got == _brute_identical(rows, top_k)


def test_jaccard_below_one_for_users(spark):
    sub = P.project_subgraph(_edges(spark))
    got = {(r.src, r.dst): r.score for r in node_similarity(sub, top_k=10, cutoff=0.5, label="User").collect()}
    assert len(got) == 12
    assert got[("Ana", "Beto")] == 1.0 and got[("Dani", "Eva")] == 1.0
    assert all(got[(x, "Caro")] == 0.5 and got[("Caro", x)] == 0.5 for x in ("Ana", "Beto", "Dani", "Eva"))


def test_node_similarity_metric_matches_brute_force(spark):
    rows = GOLDEN + [("Hugo", "Acme", "t"), ("Hugo", "Bolt", "t"), ("Hugo", "Core", "t"), ("Ivan", "Core", "t")]
    # More users with one set of employers than the places each of them has.
    rows += [(f"w{i}", company, "t") for i in range(4) for company in ("Core", "Bolt")] + [("Jan", "Core", "t"), ("Kai", "Core", "t")]
    got = {(r.src, r.dst): (r.shared, round(r.overlap, 9), round(r.cosine, 9))
           for r in node_similarity_metric(_edges(spark, rows), top_k=2).collect()}
    sets = defaultdict(set)
    for u, c, _ in rows:
        sets[u].add(c)
    want = {}
    for u in sets:
        cands = []
        for v in sets:
            if u == v:
                continue
            i = len(sets[u] & sets[v])
            ov = i / min(len(sets[u]), len(sets[v]))
            if i and ov >= 0.5:
                cands.append((-ov, -i / math.sqrt(len(sets[u]) * len(sets[v])), v, i))
        for ov, cs, v, i in sorted(cands)[:2]:
            want[(u, v)] = (i, round(-ov, 9), round(-cs, 9))
    assert got == want


def _random_sets(seed, users=60, companies=12):
    """Made-up employments: most people have few employers, some have many."""
    rng = random.Random(seed)
    return [(f"u{u:02}", f"c{c}", None) for u in range(users) for c in rng.sample(range(companies), rng.choice([1, 1, 2, 2, 3, 4, 7]))]


@pytest.mark.parametrize("small", [0, 3, 12])
def test_similar_neighbourhoods_of_small_and_large_sets(spark, monkeypatch, small):
    monkeypatch.setattr(similarity, "SMALL_SET", small)
    plans = []

    def written(df, *name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, *name)

    monkeypatch.setattr(similarity, "materialize", written)
    rows = _random_sets(3)
    found = similarity.similar_neighbourhoods(P.project_subgraph(_edges(spark, rows)), 0.5, top_k=100)
    got = {(r.src, r.dst): r.shared for r in found.collect()}
    sets = defaultdict(set)
    for user, company, _ in rows:
        sets[user].add(company)
        sets[company].add(user)
    pairs = [(a, b) for a, b in itertools.permutations(sets, 2) if a[0] == b[0]]
    assert got == {(a, b): len(sets[a] & sets[b]) for a, b in pairs if 2 * len(sets[a] & sets[b]) >= len(sets[a] | sets[b])}
    # Sets are not held against every size that occurs.
    assert not any("NestedLoop" in plan for plan in plans)


@pytest.mark.parametrize("small", [0, 3, 12])
def test_overlap_peers_of_small_and_large_sets(spark, monkeypatch, small):
    monkeypatch.setattr(similarity, "SMALL_SET", small)
    rows = _random_sets(5)
    got = {(r.src, r.dst): r.shared for r in node_similarity_metric(_edges(spark, rows), top_k=4).collect()}
    sets = defaultdict(set)
    for user, company, _ in rows:
        sets[user].add(company)
    expected = {}
    for a in sets:
        scores = []
        for b in sets:
            shared, sizes = len(sets[a] & sets[b]), (len(sets[a]), len(sets[b]))
            if a != b and 2 * shared >= min(sizes):
                scores.append((-shared / min(sizes), -shared / math.sqrt(sizes[0] * sizes[1]), b, shared))
        expected |= {(a, b): shared for _, _, b, shared in sorted(scores)[:4]}
    assert got == expected


def test_staff_of_a_large_employer_are_not_paired_for_overlap(spark):
    n = 300
    sets = spark.range(n).select(F.col("id").alias("_group"), F.lit(2).alias("_size"), F.explode(F.array(F.lit("Acme"), F.concat(F.lit("own "), "id"))).alias("company"))
    heads = spark.range(n).select(F.col("id").alias("_group"), F.concat(F.lit("user "), "id").alias("user"))
    assert similarity.peers_by_subset(sets, heads, top_k=3, chunk=50).count() <= n * 5


def test_colleague_pairs_match_reference_sql(spark):
    worked = _edges(spark, GOLDEN + [(f"z{i}", "Zeta", None) for i in range(6)])
    got = [tuple(r) for r in R.colleague_pairs_by_company(worked).collect()]
    con = duckdb.connect()
    con.register("worked_at_edges", worked.toPandas())
    want = [tuple(r) for r in con.execute(read_sql(DERIVED_ORACLE_FILES["colleague_pairs_by_company"])).fetchall()]
    assert got == want


def test_similarity_stats(spark):
    rows = GOLDEN
    pairs = node_similarity(P.project_subgraph(_edges(spark, rows)), top_k=10)
    s = R.similarity_stats(pairs).first()
    # Ana-Beto, Dani-Eva and Core-Dyne in both directions.
    assert (s.pairs, s.nodes_with_peers, s.avg_degree, s.mean_peers) == (6, 6, 4.0, 1.0)


def test_communities_that_gain_by_no_merge_are_left_out_of_later_rounds(spark):
    members = spark.createDataFrame([("a", "x", 3), ("b", "x", 3), ("c", "y", 4)], "node string, company string, a long")
    staff = spark.createDataFrame([("x", 6), ("y", 4)], "company string, n long")
    joining, gaining = louvain._Level(members, staff, 42, 256).merges(0)
    assert [tuple(r) for r in joining.collect()] == [("b", "a")]
    assert sorted(r.node for r in gaining.collect()) == ["a", "b"]
