"""Staged tables, node and edge tables, audits and reports against rows worked out by hand.

All names, schools, companies and dates are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from workweb.operators import audits as A
from workweb.operators import edges as E
from workweb.operators import reports as R
from workweb.operators import staging as S
from workweb.operators.graph import Staged, build_table, graph_from_tables, scan_nodes, scan_triplets
from workweb.operators.merge import delete_node
from workweb.plans import analysis as AN
from workweb.plans import queries as Q
from workweb.plans.load import load_exports
from workweb.session import scratch_path
from workweb.sources.exports import BUNDLES_SCHEMA, EXPORT_COLUMNS, ExportTables, export_schema

JAN, FEB = dt.date(2020, 1, 1), dt.date(2020, 2, 1)
NOON, ONE = dt.datetime(2024, 5, 1, 12), dt.datetime(2024, 5, 1, 13)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _table(spark, schema, *rows):
    return spark.createDataFrame(list(rows), schema)


@pytest.fixture(scope="module")
def repeated(spark):
    """Two exports of one owner, repeated lines, and a bundle that isn't listed."""
    lines = {
        "education": [
            (1, "MIDTOWN School ", "Jan 2020", None, None, "BA", None), (2, "MIDTOWN School ", "January 2020", None, "note", "BA", None),
            (1, "Midtown School ", "2020", None, None, "BA", None), (1, None, None, None, None, None, None),
            (1, "", None, None, None, None, None), (9, "Elsewhere", None, None, None, None, None),
        ],
        "languages": [(1, "old ENGLISH", "Fluent"), (2, "Old english", "Fluent"), (2, " english", None), (1, None, "Fluent"), (1, "", None), (9, "Latin", None)],
        "saved_jobs": [
            (1, "5/1/24, 12:00 PM", "u", " Dev ", "acme"), (2, "5/1/24, 12:00 PM", "v", "Dev", "Acme"),
            (2, "soon", "u", "Dev", None), (9, "5/1/24, 12:00 PM", "u", "Dev", "Acme"),
        ],
        "skills": [(1, "sql"), (2, "SQL"), (2, "sql "), (1, None), (9, "R")],
    }
    bundles = _table(spark, BUNDLES_SCHEMA, *[(i, "Ana Paz", f"/land/{i}", "UTF-8", NOON, NOON) for i in (1, 2)])
    return ExportTables(bundles, {k: spark.createDataFrame(lines.get(k, []), export_schema(k)) for k in EXPORT_COLUMNS})


def test_staging_merges_what_two_exports_repeat(repeated):
    me = "Ana Paz"
    assert _rows(S.stage_education(repeated)) == sorted([
        (me, "MIDTOWN School ", "BA", JAN, None), (me, "Midtown School ", "BA", None, None), (me, None, None, None, None), (me, "", None, None, None),
    ], key=str)
    assert _rows(S.stage_languages(repeated)) == sorted([(me, "Old English", "Fluent"), (me, " English", None), (me, "", None)], key=str)
    jobs = S.stage_saved_jobs(repeated)
    assert _rows(jobs.drop("job_id")) == sorted([(me, "Dev", "Acme", NOON), (me, "Dev", None, None)], key=str)
    assert jobs.select("job_id").distinct().count() == 2


def test_nodes_are_one_per_name(repeated):
    st = Staged(repeated)
    assert _rows(build_table(st, "university_nodes")) == [("MIDTOWN School ",), ("Midtown School ",)]
    assert _rows(build_table(st, "language_nodes")) == [(" English",), ("Old English",)]
    assert _rows(build_table(st, "skill_nodes")) == [("Sql ", "sql "), ("Sql", "sql")]
    jobs, saved = build_table(st, "job_nodes"), build_table(st, "saved_job_edges")
    assert jobs.count() == 2 and _rows(jobs.select("owner", "job_id")) == _rows(saved.select("src", "job_id"))
    assert _rows(saved.drop("job_id")) == sorted([("Ana Paz", "Dev", "Acme", NOON), ("Ana Paz", "Dev", None, None)], key=str)
    assert _rows(build_table(st, "has_skill_edges")) == [("Ana Paz", "Sql "), ("Ana Paz", "Sql")]


def test_one_line_survives_per_edge(spark):
    schools = "owner string, school string, degree string, start_date date, end_date date"
    studied = E.studied_at_edges(_table(
        spark, schools, ("a", "X", "A", JAN, None), ("a", "X", "C", FEB, JAN), ("a", "X", "B", FEB, None), ("a", "X", "B", FEB, FEB),
        ("a", "X", None, FEB, None), ("b", "X", "A", None, None), ("b", "X", "Z", JAN, None), ("a", "", "A", FEB, None), ("a", None, "A", FEB, None),
    ))
    assert _rows(studied) == [("a", "X", "B", FEB, FEB), ("b", "X", "Z", JAN, None)]
    speaks = E.speaks_edges(_table(
        spark, "owner string, name string, proficiency string", ("a", "X", None), ("a", "X", "B"), ("a", "X", "A"), ("b", "X", None), ("b", "", "A"),
    ))
    assert _rows(speaks) == [("a", "X", "A"), ("b", "X", None)]
    certs = E.has_cert_edges(_table(
        spark, "owner string, name string, authority string, start_date date, license string",
        ("a", "X", "P", JAN, "1"), ("a", "X", "Q", None, None), ("a", "X", None, JAN, "1"), ("a", "", "P", JAN, "1"),
    ))
    assert _rows(certs) == [("a", "X", "P", JAN, "1"), ("a", "X", "Q", None, None)]
    invited = E.invited_edges(_table(
        spark, "from_key string, to_key string, sent_at timestamp, direction string", ("a", "b", None, "A"), ("a", "b", NOON, "A"),
        ("a", "b", ONE, "OUTGOING"), ("a", "b", ONE, "INCOMING"), ("b", "a", None, "INCOMING"), ("a", "", ONE, "A"), (None, "a", ONE, "A"),
    ))
    assert _rows(invited) == [("a", "b", ONE, "INCOMING"), ("b", "a", None, "INCOMING")]
    follows = E.follows_edges(_table(
        spark, "owner string, company string, since timestamp", ("a", "X", None), ("a", "X", ONE), ("a", "X", NOON), ("b", "X", None), ("a", "", ONE),
    ))
    assert _rows(follows) == [("a", "X", ONE), ("b", "X", None)]


def test_planted_duplicates_are_found(spark):
    names = _table(spark, "name string", ("A",), ("A",), ("a",), ("B ",), ("B",), (None,), (None,))
    clean = _table(spark, "name string", ("A",))
    assert ("User", "A", 2) in _rows(A.duplicate_names({"User": names, "Skill": clean}))
    assert _rows(A.unique_violations({"User": (names, "name"), "Job": (clean, "name")})) == [("User", "A", 2)]


def test_scans_and_deletion(spark):
    users = _table(spark, "name string", ("a",), ("b",))
    companies = _table(spark, "name string", ("X",), ("a",))
    worked = _table(spark, "src string, dst string, title string", ("a", "X", "Dev"), ("b", "X", None), ("a", "gone", None), ("b", "a", None))
    met = _table(spark, "src string, dst string", ("a", "b"), ("b", "a"), ("b", "b"))
    graph = graph_from_tables({"User": users, "Company": companies}, {"WORKED_AT": worked}, {"WORKED_AT": ("User", ("src",), "Company", ("dst",))})
    assert _rows(scan_nodes(graph, "Company")) == [("X",), ("a",)]
    assert _rows(scan_triplets(graph, "WORKED_AT").select("src", "dst", "title")) == sorted([("a", "X", "Dev"), ("b", "X", None), ("b", "a", None)], key=str)
    split = delete_node(
        {"users": (users, "name", "yes"), "companies": (companies, "name", "no")}, {"worked": (worked, ["src"]), "met": (met, ["src", "dst"])}, "a"
    )
    assert {n: removed.count() for n, (_, removed) in split.items()} == {"users": 1, "companies": 0, "worked": 2, "met": 2}
    assert _rows(split["met"][0]) == [("b", "b")] and _rows(split["companies"][0]) == [("X",), ("a",)]


WORKED = [("a", "X", "Dev"), ("b", "X", None), ("b", "Y", "Ops"), ("c", "Y", None), ("c", "Z", None), ("d", "V", None)]


def test_reports_on_one_stored_assignment(spark, tmp_path):
    users = _table(spark, "name string, since int, community_id string", *[(n, 1, "old") for n in "abcde"])
    worked = _table(spark, "src string, dst string, title string", *WORKED)
    assignment = _table(spark, "name string, community_id string", ("a", "a"), ("b", "a"), ("c", "a"), ("d", "d"), ("f", "f"))
    base = str(tmp_path / "stored")
    assert _rows(AN.attach_communities(spark, users, assignment, f"{base}/user_nodes")) == [(4, 2)]
    worked.write.parquet(f"{base}/worked_at_edges")
    stored = spark.read.parquet(f"{base}/user_nodes")
    assert _rows(stored.select("name", "since", "community_id"))[-1] == ("e", 1, None)
    AN.write_community_graph(spark, stored, worked, base)
    # No exports are needed where the result is stored.
    report = lambda query, **options: [tuple(r) for r in query(spark, "/no/exports", communities=base, **options).collect()]
    assert sorted(report(Q.community_graph)) == sorted(
        [("BELONGS_TO", n, "a") for n in "abc"] + [("BELONGS_TO", "d", "d"), ("HAS_COMPANY", "d", "V")] + [("HAS_COMPANY", "a", c) for c in "XYZ"]
    )
    assert sorted(report(Q.community_sizes)) == [("a", 3), ("d", 1)]
    assert report(Q.community_members) == [("a", "a"), ("a", "b"), ("a", "c"), ("d", "d")]
    assert sorted(report(Q.community_top_companies)) == [("a", ["X", "Y", "Z"]), ("d", ["V"])]
    assert report(Q.coworker_communities_job) == [("a", 3, ["X", "Y", "Z"]), ("d", 1, ["V"])]
    assert report(Q.community_employment, community_id="d") == [("d", "V", None)]


def test_the_five_largest_communities_and_employers(spark):
    users = _table(spark, "name string, community_id string", *[(f"{c}{i}", c) for c, n in zip("pqrstu", (1, 2, 2, 3, 1, 1)) for i in range(n)])
    worked = _table(spark, "src string, dst string", *[("s0", c) for c in "FEDCBA"], ("s1", "F"))
    top = [tuple(r) for r in R.community_summary(users, worked).collect()]
    assert top == [("s", 3, ["F", "A", "B", "C", "D"]), ("q", 2, []), ("r", 2, []), ("p", 1, []), ("t", 1, [])]


def test_ranked_nodes_and_their_edges(spark):
    scores = _table(spark, "label string, name string, score double", ("User", "b", 1.0), ("User", "a", 1.0 + 1e-9), ("Company", "z", 1.0), ("User", "c", 2.0), ("User", "d", 0.5))
    top = R.top_ranked(scores, 4)
    assert [r[:3] for r in _rows(top)] == [(1, "User", "c"), (2, "Company", "z"), (3, "User", "a"), (4, "User", "b")]
    met = _table(spark, "src string, dst string", ("c", "a"), ("d", "a"), ("z", "a"))
    same = _table(spark, "src_label string, src string, dst_label string, dst string", ("Company", "z", "Company", "y"), ("User", "z", "User", "b"))
    edges = R.outgoing_edges({"INVITED": (met, "User", "User", "dst"), "SAME_COMPANY": (same, None, None, "dst")})
    found = R.top_ranked_neighbourhood(top, edges).drop("score")
    assert _rows(found) == sorted([
        (1, "User", "c", "INVITED", "User", "a"), (2, "Company", "z", "SAME_COMPANY", "Company", "y"), (3, "User", "a", None, None, None), (4, "User", "b", None, None, None),
    ], key=str)


def test_employment_samples_and_peers(spark):
    worked = _table(spark, "src string, dst string, title string", *WORKED, ("d", "W", "Lead"), ("d", "U", "Boss"))
    assert [tuple(r) for r in R.sample_employment(worked, 2).collect()] == [("a", "X", "Dev"), ("b", "X", None)]
    same = _table(
        spark, "src_label string, src string, dst_label string, dst string, score double",
        ("User", "a", "User", "d", 0.5), ("User", "d", "User", "a", 1.0), ("User", "c", "User", "a", 1.0), ("Company", "a", "Company", "X", 1.0),
    )
    assert _rows(R.recommend_peers(same, worked, "a")) == [("c", 1.0, None), ("d", 1.0, "Boss")]
    assert _rows(R.recommend_peers(same, worked, "nobody")) == []


def test_audits_of_a_load_are_counted(spark, exports):
    store, version, _ = load_exports(spark, exports, scratch_path(spark, "graph"))
    counts = {r.check_name: r.findings for r in store.table(version, "_audits").collect()}
    # One line lacks a name, one a real date, and one is older than the edge; a job and a follow name no company.
    assert counts == {
        "missing_connections": 3, "missing_users": 1, "missing_companies": 2, "duplicate_names": 0, "unique_violations": 0, "node_key_violations": 1,
    }


def test_kept_contact_lines_are_cleaned_once(spark, exports):
    kept, plain = Staged(exports).keep_lines(), Staged(exports)
    for name in ("user_nodes", "company_nodes", "worked_at_edges", "connected_edges"):
        assert sorted(build_table(kept, name).collect(), key=str) == sorted(build_table(plain, name).collect(), key=str)
    plans = [st.contact_names._jdf.queryExecution().executedPlan().toString() for st in (kept, plain)]
    assert ["regexp_replace" in plan for plan in plans] == [False, True]


def test_names_of_nodes_are_listed_without_reading_dates(exports):
    for name in ("company_nodes", "user_nodes"):
        plan = build_table(Staged(exports), name)._jdf.queryExecution().optimizedPlan().toString()
        assert " as date)" not in plan.lower() and " as timestamp)" not in plan.lower()
