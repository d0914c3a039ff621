"""Golden cases for the name-cleaning and date-parsing expressions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from workweb import functions as wf


def _apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


@pytest.mark.parametrize(
    "raw, once, twice",
    [
        ("Acme.com", "Acme", "Acme"),
        ("Acme.com, Inc.", "Acme.com", "Acme"),
        ("ACME.COM", "Acme.com", "Acme"),
        ("Bolt  Cloud (BC)", "Bolt Cloud", "Bolt Cloud"),
        ("(stealth)", "", ""),
        ("telvoranetworks.com", "Telvoranetworks", "Telvoranetworks"),
        ("  Telvora   Networks ", "Telvora Networks", "Telvora Networks"),
        ("ÉCOLE ñandú", "École Ñandú", "École Ñandú"),
        (None, None, None),
    ],
)
def test_org_names(spark, raw, once, twice):
    df = spark.createDataFrame([(raw,)], "v string")
    row = df.select(wf.normalize_org_name("v"), wf.company_key("v")).first()
    assert (row[0], row[1]) == (once, twice)


@pytest.mark.parametrize(
    "raw, clean",
    [
        ("Ana Ríos, PhD", "Ana Ríos"),
        ("Ana (Anita) Ríos", "Ana Ríos"),
        ("J.R. Soto", "Jr. Soto"),
        ("Eva Luna, PMP", "Eva Luna, Pmp"),
        ("Eva Luna, Scrum Master", "Eva Luna, Scrum Master"),
        ("Ana Ríos, MBA.", "Ana Ríos"),
        ("  ana   RÍOS ", "Ana Ríos"),
    ],
)
def test_person_names(spark, raw, clean):
    assert _apply(spark, wf.clean_person_name, [raw]) == [clean]


def test_person_key_applies_org_rule(spark):
    assert _apply(spark, wf.person_key, ["Eva Luna, PMP", "Eva Luna, Scrum Master"]) == [
        "Eva Luna",
        "Eva Luna",
    ]


@pytest.mark.parametrize(
    "raw, contact, invitation",
    [
        ("Ríos, MBA", "Ríos", "Ríos"),
        ("Ríos pmp", "Ríos", "Ríos"),
        ("Ríos \U0001F680", "Ríos", "Ríos"),
        ("josé-maría", "José María", "José María"),
        ("Ana de la Cruz", "Ana Cruz", "Ana Cruz"),
        ("de la Cruz", "De La Cruz", "De La Cruz"),
        ("Juan de Dios", "Juan De Dios", "Juan Dios"),
        ("O'Neil", "Oneil", "Oneil"),
        ("Müller", "Mller", "Mller"),
        ("", "", ""),
        (None, None, None),
    ],
)
def test_scrub(spark, raw, contact, invitation):
    df = spark.createDataFrame([(raw,)], "v string")
    row = df.select(wf.scrub_contact_name("v"), wf.scrub_invitation_name("v")).first()
    assert (row[0], row[1]) == (contact, invitation)


def test_repair_mojibake(spark):
    broken = "José".encode("utf-8").decode("latin-1")
    got = _apply(spark, wf.repair_mojibake, [broken, "José", "plain", "Łódź"])
    assert got == ["José", "José", "plain", "Łódź"]


def test_month_dates(spark):
    got = _apply(spark, wf.parse_month_date, ["Aug 2020", "August 2020", "2020", "", "Agosto 2020", None])
    assert got == [dt.date(2020, 8, 1), dt.date(2020, 8, 1), None, None, None, None]


def test_day_dates(spark):
    got = _apply(
        spark, wf.parse_day_date, ["04 Jun 2025", "4 Jun 2025", " 4 Jun 2025 ", "31 Feb 2024", "N/A", "", "2024-06-01"]
    )
    assert got == [dt.date(2025, 6, 4)] * 3 + [None] * 4


def test_iso_dates(spark):
    got = _apply(spark, wf.parse_iso_date, ["2024-06-01", "2024-06", "2024-02-30", "04 Jun 2025", "2019", "Jun 2019"])
    assert got == [dt.date(2024, 6, 1), dt.date(2024, 6, 1), None, None, None, None]


def _utc(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(F.date_format(fn(F.col("v")), "yyyy-MM-dd HH:mm:ss")).collect()]


def test_short_timestamps(spark):
    got = _utc(
        spark,
        wf.parse_short_timestamp,
        ["6/4/25, 3:07 PM", "6/4/25, 3:07 PM", "12/31/24, 12:05 AM", "1/1/25, 12:30 PM", "", "13/1/25, 1:00 PM"],
    )
    assert got == [
        "2025-06-04 15:07:00",
        "2025-06-04 15:07:00",
        "2024-12-31 00:05:00",
        "2025-01-01 12:30:00",
        None,
        None,
    ]


def test_zoned_timestamps(spark):
    got = _utc(
        spark,
        wf.parse_zoned_timestamp,
        ["Wed Jun 04 15:07:09 UTC 2025", "Mon Jun 04 15:07:09 GMT 2025", "unknown", "Wed Jun 31 15:07:09 UTC 2025"],
    )
    assert got == ["2025-06-04 15:07:09", "2025-06-04 15:07:09", None, None]


def test_keys_of_plain_names_follow_the_same_rules(spark):
    names = ["ana RÍOS", "a", "Þor ðin", "ÿ ß", "Ana  Ríos", " Ana", "Ana\n", "acme.io", "Acme, Inc", "", None, "İna ǆ", "o'neil x"]
    assert _apply(spark, wf.company_key, names) == _apply(spark, lambda c: wf.normalize_org_name(wf.normalize_org_name(c)), names)
    assert _apply(spark, wf.person_key, names) == _apply(spark, lambda c: wf.normalize_org_name(wf.clean_person_name(c)), names)


def test_dates_cut_each_part_out_of_the_text_once(spark):
    for parse, parts in ((wf.parse_day_date, 3), (wf.parse_month_date, 2)):
        plan = spark.range(1).select(parse(F.col("id").cast("string")).alias("day"))._jdf.queryExecution().executedPlan().toString()
        assert plan.count("regexp_extract") == parts


def test_times_are_read_without_a_search_for_each_part(spark):
    for parse in (wf.parse_short_timestamp, wf.parse_zoned_timestamp):
        plan = spark.range(1).select(parse(F.col("id").cast("string")).alias("time"))._jdf.queryExecution().executedPlan().toString()
        assert "regexp_extract" not in plan


def test_times_that_do_not_exist_are_null(spark):
    short = ["2/29/24, 1:00 AM", "2/29/23, 1:00 AM", "6/4/25, 0:10 AM", "6/4/25, 13:10 PM", "6/4/25, 1:60 PM", " 6/4/25,\t\n3:07 PM ", "6/4/2025, 3:07 PM", None]
    assert _utc(spark, wf.parse_short_timestamp, short) == ["2024-02-29 01:00:00", None, None, None, None, "2025-06-04 15:07:00", None, None]
    zoned = ["Wed Jun 04 24:00:00 UTC 2025", "Wed Jun 04 23:60:00 UTC 2025", "Wed Jun 04 23:59:60 UTC 2025", "Wed Jun 04 23:59:59 PST 2025", None]
    assert _utc(spark, wf.parse_zoned_timestamp, zoned) == [None] * 5
