"""Growth, turnover and referrals by hand-counted rows, and faithful CSV copies; all values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from workweb.functions import clean_person_name, repair_mojibake
from workweb.operators import networks as N
from workweb.session import scratch_path
from workweb.sources.exports import read_clean_csv, read_export_csv, write_clean_csv


def test_growth_counts_per_month_with_running_total(spark):
    day = lambda m, d: dt.date(2024, m, d)
    edges = [("A", "O", day(1, 3)), ("B", "O", day(1, 30)), ("C", "O", day(3, 1)), ("A", "P", day(2, 2))]
    rows = N.connection_growth(spark.createDataFrame(edges, "src string, dst string, since date"))
    assert sorted(map(tuple, rows.collect())) == [("O", day(1, 1), 2, 2), ("O", day(3, 1), 1, 3), ("P", day(2, 1), 1, 1)]


def test_turnover_compares_an_export_with_the_next(exports):
    rows = [tuple(r) for r in N.employer_turnover(exports).collect()]
    assert rows == [("Ana Ríos", "Eva Luna", 1, 2, "Acme", "Bolt")]


def test_referrals_are_the_owners_own_contacts(spark):
    jobs = spark.createDataFrame([("O", "Dev", "Acme", None), ("O", "Dev", "Acme", None), ("P", "Dev", "Acme", None), ("O", "Ops", None, None)], "owner string, title string, company string, saved_at timestamp")
    connected = spark.createDataFrame([("A", "O"), ("B", "O"), ("O", "O"), ("C", "Q")], "src string, dst string")
    worked = spark.createDataFrame([("A", "Acme", "Lead"), ("B", "Bolt", "Lead"), ("O", "Acme", None), ("C", "Acme", None)], "src string, dst string, title string")
    assert [tuple(r) for r in N.saved_job_referrals(jobs, connected, worked).collect()] == [("O", "Dev", "Acme", None, "A", "Lead")]


def test_clean_copies_come_back_as_written(spark):
    values = [" padded ", "", None, 'say "hi", ok', "two\nlines", "\t", "plain"]
    df = spark.createDataFrame([(i, v, *[None] * 6) for i, v in enumerate(values)], "bundle_id long, first_name string, last_name string, url string, email_address string, company string, position string, connected_on string")
    path = scratch_path(spark, "clean-copy")
    write_clean_csv(df, path)
    assert {r.bundle_id: r.first_name for r in read_clean_csv(spark, path, "connections").collect()} == dict(enumerate(values))


def test_files_with_different_headers_are_read_by_name(spark, tmp_path):
    bundles = []
    for i, text in enumerate(["First Name,Last Name,Company\nEva,Luna,Acme\n", ",Last Name,First Name\n0,Paz,Gil\n"]):
        (tmp_path / str(i)).mkdir()
        (tmp_path / str(i) / "Connections.csv").write_text(text)
        bundles.append((i, str(tmp_path / str(i))))
    table = spark.createDataFrame(bundles, "bundle_id long, file_path string")
    rows = read_export_csv(spark, table, "connections", [b[1] for b in bundles]).collect()
    assert sorted((r.bundle_id, r.first_name, r.last_name, r.company) for r in rows) == [(0, "Eva", "Luna", "Acme"), (1, "Gil", "Paz", None)]


def test_names_with_accents_after_a_comma_and_odd_line_ends(spark):
    df = spark.createDataFrame([("Eva Luna, Scénariste", "Eva "), ("Eva Luna, MBA", "JosÃ©")], "a string, b string")
    rows = df.select(clean_person_name("a"), repair_mojibake("b")).collect()
    assert [tuple(r) for r in rows] == [("Eva Luna, Scénariste", "Eva "), ("Eva Luna", "José")]
