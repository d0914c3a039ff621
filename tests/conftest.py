"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from workweb.sources.exports import BUNDLES_SCHEMA, EXPORT_COLUMNS, ExportTables, export_schema

UTC = dt.timezone.utc


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="workweb-test-ckpt-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("workweb-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", checkpoints)
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


def _kind(spark, kind, rows):
    cols = EXPORT_COLUMNS[kind]
    full = [tuple([r[0]] + [r[1].get(c) for c in cols]) for r in rows]
    return spark.createDataFrame(full, export_schema(kind))


@pytest.fixture(scope="session")
def exports(spark):
    """Three small bundles with odd rows; all names, companies and dates are made up."""
    bundles = spark.createDataFrame(
        [
            (1, "Ana Ríos, PhD", "/land/1/", "UTF-8", dt.datetime(2024, 3, 1, tzinfo=UTC), dt.datetime(2024, 3, 2, tzinfo=UTC)),
            (2, "  ana  ríos ", "/land/2/", "UTF-8", dt.datetime(2025, 3, 1, tzinfo=UTC), dt.datetime(2025, 3, 9, tzinfo=UTC)),
            (3, "Beto Soto", "/land/3/", "ISO-8859-1", dt.datetime(2025, 5, 1, tzinfo=UTC), dt.datetime(2025, 5, 1, tzinfo=UTC)),
        ],
        BUNDLES_SCHEMA,
    )
    def conn(first, last, company, position, on):
        return {"first_name": first, "last_name": last, "company": company, "position": position, "connected_on": on}

    connections = [
        (1, conn("Eva", "Luna, MBA", "Acme.com, Inc.", "Engineer", "04 Jun 2023")),
        (1, conn("Eva", "Luna, MBA", "Acme.com, Inc.", "Engineer", "04 Jun 2023")),
        (1, conn(None, None, "(stealth)", None, "1 Jan 2024")),
        (1, conn("Gil", "Paz", "ACME", "Analyst ", "31 Feb 2024")),
        (2, conn("Eva", "Luna", "Bolt (BC)", "Lead", "4 Jun 2023")),
        (2, conn("Eva", "Luna", "Bolt (BC)", "Lead", "5 Jun 2024")),
        (3, conn("Ana", "Ríos", "Acme", None, "01 Feb 2025")),
    ]
    positions = [
        (1, {"company_name": "Acme.com, Inc.", "title": "Engineer", "started_on": "Jan 2020", "finished_on": "Dec 2021"}),
        (1, {"company_name": "ACME", "title": "Manager", "started_on": "January 2022", "finished_on": None}),
        (2, {"company_name": "ACME", "title": "Manager", "started_on": "January 2022", "finished_on": None}),
        (2, {"company_name": None, "title": "Freelance", "started_on": "2019", "finished_on": None}),
    ]
    skills = [(1, {"name": "python"}), (1, {"name": "PYTHON"}), (2, {"name": "Python "}), (2, {"name": None})]
    certs = [
        (1, {"name": " SQL ", "authority": "Acme", "started_on": "Jan 2020", "license_number": "B"}),
        (2, {"name": "SQL", "authority": "Acme", "started_on": "Jan 2021", "license_number": "A"}),
        (2, {"name": "SQL", "authority": "Bolt", "started_on": None, "license_number": None}),
        (2, {"name": "Scrum", "authority": None, "started_on": None, "license_number": None}),
    ]
    follows = [
        (1, {"organization": "Acme.com", "followed_on": "Wed Jun 04 15:07:09 UTC 2025"}),
        (2, {"organization": "ACME", "followed_on": "Thu Jun 05 15:07:09 GMT 2025"}),
        (2, {"organization": "(stealth)", "followed_on": "unknown"}),
    ]
    invitations = [
        (1, {"from_name": "Ana Ríos", "to_name": "Gil Paz", "sent_at": "6/4/25, 3:07 PM", "direction": "OUTGOING"}),
        (3, {"from_name": "Zoe Diaz (she/her)", "to_name": "Beto Soto", "sent_at": "6/4/25, 3:07 PM", "direction": "INCOMING"}),
        (3, {"from_name": "Beto Soto", "to_name": "", "sent_at": "", "direction": "OUTGOING"}),
    ]
    saved = [
        (1, {"saved_date": "6/4/25, 3:07 PM", "job_url": "u1", "job_title": " Analyst ", "company_name": "Acme  "}),
        (2, {"saved_date": "6/4/25, 3:07 PM", "job_url": "u1", "job_title": "Analyst", "company_name": "Acme"}),
    ]
    kinds = {
        "connections": _kind(spark, "connections", connections),
        "positions": _kind(spark, "positions", positions),
        "skills": _kind(spark, "skills", skills),
        "certifications": _kind(spark, "certifications", certs),
        "company_follows": _kind(spark, "company_follows", follows),
        "invitations": _kind(spark, "invitations", invitations),
        "saved_jobs": _kind(spark, "saved_jobs", saved),
        "education": _kind(spark, "education", [(3, {"school_name": "UNIVERSIDAD X", "start_date": "2001"})]),
        "languages": _kind(spark, "languages", [(1, {"name": " english", "proficiency": None}), (2, {"name": "English"})]),
        "profiles": _kind(spark, "profiles", [(1, {"first_name": "Ana"})]),
    }
    return ExportTables(bundles, kinds)
