"""Similar histories, shared work periods, identities and column summaries against plain computations; all rows are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from workweb.operators.drift import column_drift, column_summaries
from workweb.operators.identities import resolve_identities
from workweb.operators.overlaps import overlapping_colleagues
from workweb.operators.projections import project_subgraph
from workweb.operators.similarity import node_similarity, similar_neighbourhoods
from workweb.sources.exports import ExportTables


def test_similar_neighbourhoods_equal_brute_force(spark):
    choose = random.Random(5)
    companies = [f"c{i:02}" for i in range(25)]
    # A large employer is in most histories.
    sets = {f"u{i:03}": {c for c in choose.sample(companies, choose.choice([0, 1, 1, 2, 3, 6]))} | ({"big"} if choose.random() < 0.7 else {"c01"}) for i in range(160)}
    edges = [(user, company) for user, mine in sets.items() for company in mine]
    graph = project_subgraph(spark.createDataFrame(edges, "src string, dst string"))
    neighbours = {("User", u): mine for u, mine in sets.items()}
    for user, company in edges:
        neighbours.setdefault(("Company", company), set()).add(user)
    for cutoff in (0.2, 0.5, 2 / 3, 1.0):
        expected = set()
        for (label, x), mine in neighbours.items():
            scored = []
            for (other_label, y), others in neighbours.items():
                shared = len(mine & others)
                if other_label == label and x != y and shared / len(mine | others) >= cutoff:
                    scored.append((-shared / len(mine | others), y, shared))
            expected |= {(label, x, y, shared, -score) for score, y, shared in sorted(scored)[:5]}
        found = similar_neighbourhoods(graph, cutoff, 5).collect()
        assert {(r.src_label, r.src, r.dst, r.shared, r.score) for r in found} == expected and len(found) == len(expected)
    same = {(r.src_label, r.src, r.dst) for r in node_similarity(graph, 5).collect()}
    assert same == {(r.src_label, r.src, r.dst) for r in found}


def test_overlapping_periods_equal_a_month_by_month_comparison(spark):
    choose = random.Random(7)
    rows = []
    for owner in range(40):
        for _ in range(choose.randint(1, 4)):
            first = choose.randint(24000, 24080)
            rows.append((f"p{owner:02}", choose.choice("XXY"), first, choose.choice([None, first, first + choose.randint(0, 40)])))
    end, months = 24300, {}
    for owner, company, first, last in rows:
        months.setdefault((company, owner), set()).update(range(first, (end if last is None else last) + 1))
    expected = set()
    day = lambda month: dt.date(month // 12, month % 12 + 1, 1)
    for (company, a), (other, b) in itertools.combinations(sorted(months), 2):
        common = months[company, a] & months[other, b] if company == other else None
        if common:
            expected.add((a, b, company, day(min(common)), None if max(common) == end else day(max(common))))
    found = overlapping_colleagues(spark.createDataFrame(rows + rows[:9], "owner string, company string, first int, last int"))
    assert len(expected) > 100 and sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))
    # Pairs are many, so none is shuffled.
    assert "Aggregate" not in found._jdf.queryExecution().executedPlan().toString()


def test_identities_join_spellings_and_part_namesakes(spark):
    seen = [
        ("Ana", "l2", "e1"), ("Anna", None, "e1"), ("Anna", "l3", None), ("A", "l1", "e2"), ("B", "l2", "e2"), ("Ana", None, None),
        ("Anna", None, None), ("Eva", None, "e9"), ("Eva", None, None), ("Nobody", None, None),
    ]
    found = {(r.name, r.link, r.email): r.person for r in resolve_identities(spark.createDataFrame(seen, "name string, link string, email string")).collect()}
    persons = ["l1", "l1", "l3", "l1", "l1", "l1", "Anna", "e9", "e9", "Nobody"]
    assert found == dict(zip(seen, persons))


def test_column_summaries_are_close_to_exact_counts(spark, small_dir):
    tables = ExportTables.from_parquet(spark, small_dir)
    tables = ExportTables(tables.bundles, {k: tables.kinds[k] for k in ("connections", "skills")})
    split = [tables.bundles.where(f"exported_at {side} '2025-01-15'") for side in ("<", ">=")]
    whole = column_summaries(tables)
    parts = [column_summaries(ExportTables(bundles, tables.kinds)) for bundles in split]
    found = {(r.table_name, r.column_name, r.month): r for r in column_drift(parts[0].union(parts[1])).collect()}
    assert found == {(r.table_name, r.column_name, r.month): r for r in column_drift(whole).collect()}
    bundles = tables.bundles.toPandas()
    for kind, column in (("connections", "company"), ("connections", "email_address"), ("skills", "name")):
        rows = tables[kind].toPandas().merge(bundles[["bundle_id", "exported_at"]], on="bundle_id")
        rows["month"] = [t.date().replace(day=1) for t in rows.exported_at]
        for month, group in rows.groupby("month"):
            r, so_far = found[kind, column, month], rows[rows.month <= month][column].nunique()
            assert (r.rows, r.nulls) == (len(group), group[column].isna().sum())
            assert abs(r.distinct_values - group[column].nunique()) <= 0.1 * group[column].nunique() and abs(r.distinct_so_far - so_far) <= 0.1 * so_far
