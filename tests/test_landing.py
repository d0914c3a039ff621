"""Raw CSV files, moves between employers and name audits; all names and texts are made up for the tests."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re

from workweb.operators import audits as A
from workweb.operators import networks as N
from workweb.operators import reports as R
from workweb.session import scratch_path
from workweb.sources.exports import ALL_KINDS, CSV_FILES, ExportTables
from workweb.sources.landing import file_records, land_csv_files, read_landed_csv, set_aside_orphans

FILES = "bundle_id long, file_name string, content binary"


def _bundles(spark, rows):
    return spark.createDataFrame(rows, "bundle_id long, encoding string")


def test_values_arrive_as_written_in_the_bundles_charset(spark):
    long_text = 'a "b",\n' * 50_000
    quoted = '"' + long_text.replace('"', '""') + '"'
    latin = 'From,Message,To\nJosé ,"two\nlines, ""quoted""",\xa0Eva\n\n,,\n,"",5" nail\n'.encode("latin-1")
    utf8 = f'﻿,To,From\r\n0,"x\r\ny",Ñao\r\n1,{quoted},\n1,{quoted},'.encode()
    files = [
        (1, "Invitations.csv", latin), (2, "Invitations.csv", utf8), (2, "Notes.csv", utf8), (9, "Invitations.csv", utf8),
        (1, "Invitations.csv", b""), (1, "Invitations.csv", b"From,To\n"), (1, "Invitations.csv", None),
    ]
    rows = read_landed_csv(spark.createDataFrame(files, FILES), _bundles(spark, [(1, "ISO-8859-1"), (2, "UTF-8")]), "invitations")
    got = [(r.bundle_id, r.from_name, r.to_name, r.message) for r in rows.collect()]
    assert sorted(got, key=str) == sorted([
        (1, "José ", "\xa0Eva", 'two\nlines, "quoted"'), (1, None, None, None), (1, None, '5" nail', None),
        (2, "Ñao", "x\r\ny", None), (2, None, long_text, None), (2, None, long_text, None),
    ], key=str)


def test_a_record_does_not_carry_the_other_records_of_its_file(spark):
    files = spark.createDataFrame([(1, "Skills.csv", b"Name\nSQL\nR\n", "UTF-8")], f"{FILES}, encoding string")
    records = file_records(files)
    assert sorted((r.head[0], r.cells[0]) for r in records.collect()) == [("Name", "R"), ("Name", "SQL")]
    # What the plan hands on with each record stands in the second brackets.
    carried = re.search(r"Generate explode\(.*\), \[(.*?)\], false", records._jdf.queryExecution().executedPlan().toString())[1]
    assert sorted(re.sub(r"#\d+L?", "", carried).split(", ")) == ["bundle_id", "file_name", "head"]


def _as_files(exports: ExportTables):
    """The exports as CSV files: Latin-1 where the bundle says so, and an index column in bundle 2."""
    charset = {r.bundle_id: r.encoding for r in exports.bundles.collect()}
    files = []
    for kind in ALL_KINDS:
        name, headers = CSV_FILES[kind]
        rows = exports[kind].collect()
        for bundle in sorted({r.bundle_id for r in rows}):
            out = io.StringIO()
            writer = csv.writer(out, lineterminator="\n")
            index = [""] if bundle == 2 else []
            writer.writerow(index + list(headers))
            for i, r in enumerate(x for x in rows if x.bundle_id == bundle):
                writer.writerow(([i] if index else []) + [r[c] for c in headers.values()])
            files.append((bundle, name, out.getvalue().encode(charset.get(bundle, "utf-8"))))
    return files


def test_orphan_rows_are_counted_per_kind(spark, exports):
    files = [(77, "Skills.csv", b'Name\nSQL\n\n"two\nlines"\n'), (78, "Skills.csv", b"Name\n\xd1\n"), (1, "Skills.csv", b"Name\nR\n")]
    landed = land_csv_files(spark.createDataFrame(files, FILES), exports.bundles)
    counts = {r.kind: (r["rows"], r.bundles) for r in set_aside_orphans(exports, landed, scratch_path(spark, "aside")).collect()}
    assert counts == {k: (3, 2) if k == "skills" else (0, 0) for k in ALL_KINDS}


def test_moves_go_to_every_other_company_of_the_next_date(spark):
    day = lambda y: dt.date(y, 1, 1)
    rows = [
        ("O", "A", day(2001)), ("O", "A", day(2001)), ("O", "B", day(2002)), ("O", "A", day(2002)), ("O", "A", day(2003)),
        ("O", "B", day(2004)), ("P", "A", day(2010)), ("P", "B", day(2011)), ("P", "", day(2012)), ("P", "C", None), ("", "C", day(2012)),
    ]
    flow = N.talent_flow(spark.createDataFrame(rows, "owner string, company string, start_date date"))
    assert sorted(map(tuple, flow.collect())) == [("A", "B", 2, 3, day(2011)), ("B", "A", 1, 1, day(2003))]


def test_namesakes_and_spellings(spark):
    connections = spark.createDataFrame(
        [("Eva", "Luna", "u1"), ("Eva", "Luna", "u1"), ("Gil", "Paz", "u3"), ("Ana", "Paz", ""), (None, None, "u9")],
        "first_name string, last_name string, url string",
    )
    invitations = spark.createDataFrame(
        [("eva luna", "u2", "Gil P", "u3"), ("Ana Paz", None, None, "u3")],
        "from_name string, inviter_profile_url string, to_name string, invitee_profile_url string",
    )
    found = A.ambiguous_identities(connections, invitations).collect()
    assert sorted(map(tuple, found)) == [("namesakes", "Eva Luna", ["u1", "u2"]), ("spellings", "u3", ["Gil P", "Gil Paz"])]


def test_aliases_share_the_name_with_most_staff(spark):
    names = spark.createDataFrame([(n,) for n in ["Acme Labs", "Acmelabs", "Acme-Labs", "Energía", "Energia", "&", "!", "B2", "B 2"]], "name string")
    worked = spark.createDataFrame([("u", "Acmelabs"), ("v", "Acmelabs"), ("u", "Acme Labs")], "src string, dst string")
    assert sorted(map(tuple, A.company_aliases(names, worked).collect())) == [
        ("Acme Labs", "Acmelabs", 1), ("Acme-Labs", "Acmelabs", 0), ("Acmelabs", "Acmelabs", 2), ("B 2", "B 2", 0), ("B2", "B 2", 0),
    ]


def test_modularity_of_any_assignment(spark):
    # Two pairs of co-workers; v and w also share a second employer.
    worked = spark.createDataFrame([("t", "A"), ("u", "A"), ("v", "B"), ("w", "B"), ("v", "C"), ("w", "C")], "src string, dst string")
    users = spark.createDataFrame([("t", "1"), ("u", "1"), ("v", "2"), ("w", None), ("x", "9")], "name string, community_id string")
    row = R.community_modularity(users, worked).first()
    # Six links: t and u hold 2, v and w 2 each and have no link inside.
    assert (row.users, row.total_weight, row.communities) == (5, 6, 3)
    assert abs(row.modularity - (2 / 6 - 3 * (2 / 6) ** 2)) < 1e-12
    assert abs(row.employer_modularity - (1 - (2 / 6) ** 2 - (4 / 6) ** 2)) < 1e-12
    nobody = R.community_modularity(users, worked.where("dst = 'none'")).first()
    assert tuple(nobody) == (5, 0, 3, None, None)
