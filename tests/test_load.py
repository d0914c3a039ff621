"""Staging and loading on small built exports with odd rows.

All names, companies and dates below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from workweb.operators import staging as S
from workweb.operators.graph import GRAPH_TABLES, Staged, build_table, public_columns
from workweb.operators.merge import upsert_edges, upsert_nodes
from workweb.operators.common import desc
from workweb.plans.load import GRAPH_TABLE_NAMES, load_exports
from workweb.sources.exports import ExportTables, read_export_csv

UTC = dt.timezone.utc


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_staging_keys_and_survivors(exports):
    st = Staged(exports)
    assert _rows(st.contact_names) == [("Ana Ríos",), ("Eva Luna",), ("Gil Paz",)]
    jobs = _rows(st.contact_jobs)
    assert ("Eva Luna", "Acme.com", "Engineer") not in jobs and ("Eva Luna", "Acme", "Engineer") in jobs
    assert ("Gil Paz", "Acme", "Analyst") in jobs
    certs = _rows(S.stage_certifications(exports))
    assert ("Ana Ríos", "SQL", "Acme", dt.date(2021, 1, 1), "A") in certs
    skills = _rows(st.skills)
    assert ("Ana Ríos", "Python", "python") in skills and ("Ana Ríos", "Python ", "python ") in skills
    conns = _rows(st.connections)
    assert ("Gil Paz", "Ana Ríos", None) not in conns
    assert ("Eva Luna", "Ana Ríos", dt.date(2023, 6, 4)) in conns


def test_graph_tables(exports):
    st = Staged(exports)
    users = {r.name for r in build_table(st, "user_nodes").collect()}
    assert users == {"Ana Ríos", "Beto Soto", "Eva Luna", "Gil Paz", "Zoe Diaz"}
    companies = {r.name for r in build_table(st, "company_nodes").collect()}
    assert companies == {"Acme", "Bolt"}
    connected = {(r.src, r.dst): r.since for r in build_table(st, "connected_edges").collect()}
    assert connected[("Eva Luna", "Ana Ríos")] == dt.date(2024, 6, 5)
    worked = {(r.src, r.dst): r.title for r in public_columns("worked_at_edges", build_table(st, "worked_at_edges")).collect()}
    assert worked[("Ana Ríos", "Acme")] == "Manager"
    assert worked[("Eva Luna", "Acme")] == "Engineer"
    certs = _rows(build_table(st, "certification_nodes"))
    assert certs == [("SQL", "Acme"), ("SQL", "Bolt")]


def _stored(store, version):
    return {n: _rows(store.table(version, n)) for n in GRAPH_TABLE_NAMES}


def test_later_loads_write_only_what_changes(spark, exports):
    root = tempfile.mkdtemp(prefix="graph-layers-")
    early = exports.bundles.where("bundle_id = 1")
    store, first, _ = load_exports(spark, ExportTables(early, exports.kinds), root, run_audit=False, known_bundles=exports.bundles)
    before = _stored(store, first)
    store, second, _ = load_exports(spark, exports, root, run_audit=False)
    after = _stored(store, second)
    for r in store.manifest(second).collect():
        keys = GRAPH_TABLES[r.table_name].keys
        public = [c for c in GRAPH_TABLES[r.table_name].columns if not c.startswith("_")]
        old, new = ({tuple(row[k] for k in keys): [row[c] for c in public] for row in store.table(v, r.table_name).collect()} for v in (first, second))
        assert set(old) <= set(new) and r.stored == len(new) == len(after[r.table_name])
        assert (r.inserted, r.updated) == (len(new.keys() - old.keys()), sum(old[k] != new[k] for k in old))
        written = spark.read.parquet(f"{root}/{second.folder}/{r.table_name}").count()
        assert r.inserted + r.updated <= written <= len(new)
    assert before != after
    _, third, _ = load_exports(spark, exports, root, run_audit=False)
    assert _stored(store, third) == after and store.manifest(third).where("inserted + updated > 0").count() == 0


def test_forgotten_people_are_hidden_and_then_gone_from_the_files(spark, exports):
    root = tempfile.mkdtemp(prefix="graph-forget-")
    store, _, _ = load_exports(spark, exports, root, run_audit=False)
    hidden, removed = store.forget({"user_nodes": ["name"], "connected_edges": ["src", "dst"], "speaks_edges": ["src"]}, "Eva Luna")
    assert removed == {"user_nodes": 1, "connected_edges": 1, "speaks_edges": 0}
    assert "Eva Luna" not in {r.name for r in store.table(hidden, "user_nodes").collect()}
    # The marker alone writes no table.
    assert os.listdir(os.path.join(root, hidden.folder)) == ["_manifest"]
    clean = store.rewrite_forgotten()
    assert _stored(store, clean) == _stored(store, hidden)
    unused = store.unused_folders()
    assert len(unused) == 2 and all(folder.endswith(("/user_nodes", "/connected_edges")) for folder in unused)
    # A person who lands again after that is a new row.
    back = spark.createDataFrame([("Eva Luna", True, True)], "name string, _is_new boolean, _is_seen boolean")
    again = store.commit({"user_nodes": (back, ["name"])}, spark.createDataFrame([], "bundle_id bigint"))
    assert "Eva Luna" in {r.name for r in store.table(again, "user_nodes").collect()}


def test_uncommitted_version_is_ignored(spark, exports):
    root = tempfile.mkdtemp(prefix="graph-c-")
    store, v1, _ = load_exports(spark, exports, root, run_audit=False)
    os.makedirs(os.path.join(root, "v000002-partial", "user_nodes"))
    assert store.latest() == v1


def test_upserts(spark):
    existing = spark.createDataFrame([("Acme", "old"), ("Bolt", "old")], "name string, first_load string")
    batch = spark.createDataFrame([("Bolt", "new"), ("Core", "new")], "name string, last_load string")
    merged = upsert_nodes(existing, batch, ["name"])
    assert _rows(merged) == [("Acme", "old", None), ("Bolt", "old", "new"), ("Core", None, "new")]
    assert _rows(upsert_nodes(merged, batch, ["name"])) == _rows(merged)

    users = spark.createDataFrame([("u",)], "name string")
    comps = spark.createDataFrame([("Acme",), ("Bolt",)], "name string")
    def ts(d):
        return dt.datetime(2025, 1, d, tzinfo=UTC)

    old = spark.createDataFrame([("u", "Acme", ts(1)), ("u", "Bolt", ts(5))], "src string, dst string, since timestamp")
    new = spark.createDataFrame(
        [("u", "Bolt", ts(3)), ("u", "Core", ts(2)), ("u", None, ts(4)), ("u", "Acme", None)],
        "src string, dst string, since timestamp",
    )
    got = {(r.src, r.dst): r.outcome for r in upsert_edges(old, new, users, comps, order=[desc("since")]).collect()}
    assert got == {("u", "Acme"): "updated", ("u", "Bolt"): "updated", ("u", "Core"): "rejected", ("u", None): "rejected"}
    # A stored edge whose company has no node and a batch row of the same pair are one refused pair.
    stray = spark.createDataFrame([("u", "Gone", ts(1))], "src string, dst string, since timestamp")
    again = upsert_edges(old.union(stray), stray, users, comps, order=[desc("since")]).where("dst = 'Gone'").collect()
    assert [r.outcome for r in again] == ["rejected"]


def test_csv_reader_handles_quotes_index_and_latin1(spark):
    # A made-up landing folder of two bundles, one written in Latin-1.
    root = tempfile.mkdtemp(prefix="land-")
    utf, latin = os.path.join(root, "b1"), os.path.join(root, "b2")
    os.makedirs(utf)
    os.makedirs(latin)
    with open(os.path.join(utf, "Connections.csv"), "w", encoding="utf-8") as f:
        f.write(',First Name,Last Name,URL,Email Address,Company,Position,Connected On\n')
        f.write('0,José,"Ríos ""JR""",u,,"Acme, Inc.","Line one\nline two",04 Jun 2025\n')
    with open(os.path.join(latin, "Connections.csv"), "w", encoding="latin-1") as f:
        f.write('First Name,Last Name,URL,Email Address,Company,Position,Connected On\n')
        f.write('Núñez,Peña,u,,Bolt,Dev,4 Jun 2025\n')
    bundles = spark.createDataFrame([(1, utf + "/"), (2, latin)], "bundle_id bigint, file_path string")
    a = read_export_csv(spark, bundles, "connections", [utf], "UTF-8").collect()
    b = read_export_csv(spark, bundles, "connections", [latin], "ISO-8859-1").collect()
    assert (a[0].bundle_id, a[0].first_name, a[0].last_name, a[0].company, a[0].position) == (
        1, "José", 'Ríos "JR"', "Acme, Inc.", "Line one\nline two")
    assert (b[0].bundle_id, b[0].first_name, b[0].last_name) == (2, "Núñez", "Peña")


def test_audits_report_planted_faults(exports):
    from workweb.operators import audits as A

    st = Staged(exports)
    connected = build_table(st, "connected_edges")
    missing = _rows(A.missing_connections(st.connection_lines, connected))
    # The impossible date, the nameless private member, and the older date of
    # a pair whose edge kept a later one.
    assert ("Gil Paz", "Ana Ríos", None) in missing
    assert ("", "Ana Ríos", dt.date(2024, 1, 1)) in missing
    assert ("Eva Luna", "Ana Ríos", dt.date(2023, 6, 4)) in missing
    assert _rows(A.missing_users(exports["connections"], build_table(st, "user_nodes"))) == [("",)]
    offered = {"stage_follows": st.follows, "stage_positions": st.positions}
    gaps = _rows(A.missing_companies(offered, build_table(st, "company_nodes")))
    assert ("stage_follows", "", 1) in gaps and ("stage_positions", None, 1) in gaps
    keys = _rows(A.node_key_violations(st.certifications, build_table(st, "certification_nodes")))
    assert keys == [("Ana Ríos", "Scrum", None, "missing authority")]


def test_profile_matches_pandas(spark, exports):
    from workweb.sources.exports import profile_table

    df = exports["connections"]
    got = {r.column_name: (r.data_type, r.rows, r.nulls, r.empties, r.distinct_values)
           for r in profile_table("connections", df).collect()}
    pdf = df.toPandas()
    for c in df.columns:
        col = pdf[c]
        empties = int((col == "").sum()) if c != "bundle_id" else 0
        want = (
            "bigint" if c == "bundle_id" else "string",
            len(pdf), int(col.isna().sum()), empties, int(col.dropna().nunique()),
        )
        assert got[c] == want
