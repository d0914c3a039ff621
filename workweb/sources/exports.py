"""Export bundles: declared schemas, landing, inventory and profiling.

An export bundle is one person's download of ten CSV kinds.  Landed exports
are kept one table per kind, all columns strings exactly as read, plus the
``bundle_id`` that names the bundle.  ``bundles`` describes each bundle: its
owner as typed, its landing folder, the charset its files were written in,
and when it was exported and landed.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of each export kind, in file order (all strings besides bundle_id).
EXPORT_COLUMNS: dict[str, tuple[str, ...]] = {
    "connections": (
        "first_name", "last_name", "url", "email_address", "company", "position", "connected_on",
    ),
    "invitations": (
        "from_name", "to_name", "sent_at", "message", "direction",
        "inviter_profile_url", "invitee_profile_url",
    ),
    "positions": ("company_name", "title", "description", "location", "started_on", "finished_on"),
    "education": ("school_name", "start_date", "end_date", "notes", "degree_name", "activities"),
    "languages": ("name", "proficiency"),
    "certifications": ("name", "url", "authority", "started_on", "finished_on", "license_number"),
    "saved_jobs": ("saved_date", "job_url", "job_title", "company_name"),
    "skills": ("name",),
    "company_follows": ("organization", "followed_on"),
    "profiles": (
        "first_name", "last_name", "maiden_name", "address", "birth_date", "headline", "summary",
        "industry", "zip_code", "geo_location", "twitter_handles", "websites", "instant_messengers",
    ),
}

# Header of each kind's CSV file inside an export, mapped to our column names.
CSV_FILES: dict[str, tuple[str, dict[str, str]]] = {
    "connections": ("Connections.csv", {
        "First Name": "first_name", "Last Name": "last_name", "URL": "url",
        "Email Address": "email_address", "Company": "company", "Position": "position",
        "Connected On": "connected_on",
    }),
    "invitations": ("Invitations.csv", {
        "From": "from_name", "To": "to_name", "Sent At": "sent_at", "Message": "message",
        "Direction": "direction", "inviterProfileUrl": "inviter_profile_url",
        "inviteeProfileUrl": "invitee_profile_url",
    }),
    "positions": ("Positions.csv", {
        "Company Name": "company_name", "Title": "title", "Description": "description",
        "Location": "location", "Started On": "started_on", "Finished On": "finished_on",
    }),
    "education": ("Education.csv", {
        "School Name": "school_name", "Start Date": "start_date", "End Date": "end_date",
        "Notes": "notes", "Degree Name": "degree_name", "Activities": "activities",
    }),
    "languages": ("Languages.csv", {"Name": "name", "Proficiency": "proficiency"}),
    "certifications": ("Certifications.csv", {
        "Name": "name", "Url": "url", "Authority": "authority", "Started On": "started_on",
        "Finished On": "finished_on", "License Number": "license_number",
    }),
    "saved_jobs": ("Saved Jobs.csv", {
        "Saved Date": "saved_date", "Job Url": "job_url", "Job Title": "job_title",
        "Company Name": "company_name",
    }),
    "skills": ("Skills.csv", {"Name": "name"}),
    "company_follows": ("Company Follows.csv", {
        "Organization": "organization", "Followed On": "followed_on",
    }),
    "profiles": ("Profile.csv", {
        "First Name": "first_name", "Last Name": "last_name", "Maiden Name": "maiden_name",
        "Address": "address", "Birth Date": "birth_date", "Headline": "headline",
        "Summary": "summary", "Industry": "industry", "Zip Code": "zip_code",
        "Geo Location": "geo_location", "Twitter Handles": "twitter_handles",
        "Websites": "websites", "Instant Messengers": "instant_messengers",
    }),
}

# The nine kinds loaded into the graph (profiles are only profiled).
LOADED_KINDS = (
    "connections", "invitations", "positions", "education", "languages",
    "certifications", "saved_jobs", "skills", "company_follows",
)
ALL_KINDS = LOADED_KINDS + ("profiles",)

BUNDLES_SCHEMA = T.StructType([
    T.StructField("bundle_id", T.LongType()),
    T.StructField("owner", T.StringType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("encoding", T.StringType()),
    T.StructField("exported_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
])


def export_schema(kind: str) -> T.StructType:
    """Declared schema of one export kind: ``bundle_id`` long, the rest strings."""
    return T.StructType(
        [T.StructField("bundle_id", T.LongType())]
        + [T.StructField(c, T.StringType()) for c in EXPORT_COLUMNS[kind]]
    )


#: Tables read as fewer partitions are small enough to be dealt out anew.
SPREAD_PARTITIONS = 64


def spread(df: DataFrame) -> DataFrame:
    """Spread a table read as fewer partitions than the cluster has cores.

    Name cleaning is per-row regular-expression work that runs in the scan
    stage; a small table stored as one row group would otherwise be cleaned
    by a single task.  A table of ``SPREAD_PARTITIONS`` partitions or more is
    left as it is on any cluster, so a large table is never shuffled for this.
    """
    cores = min(df.sparkSession.sparkContext.defaultParallelism, SPREAD_PARTITIONS)
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


@dataclass(frozen=True)
class ExportTables:
    """The bundles table and one DataFrame per export kind."""

    bundles: DataFrame
    kinds: dict[str, DataFrame] = field(default_factory=dict)

    def __getitem__(self, kind: str) -> DataFrame:
        return self.kinds[kind]

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str, kinds=ALL_KINDS) -> "ExportTables":
        """Read ``{folder}/{kind}.parquet`` with declared schemas.

        Unknown extra columns in the files are ignored; missing ones read as
        null.  Nothing is inferred.
        """
        bundles = spark.read.schema(BUNDLES_SCHEMA).parquet(f"{folder}/bundles.parquet")
        tables = {
            k: spread(spark.read.schema(export_schema(k)).parquet(f"{folder}/{k}.parquet")) for k in kinds
        }
        return cls(bundles, tables)

    def restrict(self, bundles: DataFrame) -> "ExportTables":
        """The same exports limited to the given bundles (a semi-join per kind)."""
        ids = bundles.select("bundle_id")
        return ExportTables(
            bundles,
            {k: df.join(ids, "bundle_id", "left_semi") for k, df in self.kinds.items()},
        )


#: Columns that a landed CSV file may have.
MAX_CSV_COLUMNS = 40


def read_export_csv(
    spark: SparkSession, bundles: DataFrame, kind: str, folders: list[str], encoding: str = "UTF-8"
) -> DataFrame:
    """Read one CSV kind from landing folders written in one charset.

    Headers are matched by name, so column order and unknown or unnamed extra
    columns (such as a leading index) do not matter.  Multi-line quoted
    fields and doubled quotes are read as such.  Each row gets the
    ``bundle_id`` of the bundle whose ``file_path`` holds the file.
    """
    file_name, headers = CSV_FILES[kind]
    paths = [f"{f.rstrip('/')}/{file_name}" for f in folders]
    cells = [f"c{i}" for i in range(MAX_CSV_COLUMNS)]
    lines = (
        spark.read.options(header=False, multiLine=True, escape='"', encoding=encoding)
        .schema(", ".join(f"{c} string" for c in cells)).csv(paths)
        .select(F.array(*cells).alias("cells"), F.col("_metadata.file_path").alias("_file"))
    )
    # Files may differ in their headers, so each file's own first line names its cells.
    first = lines.withColumn("at", F.monotonically_increasing_id()).groupBy("_file").agg(F.min_by("cells", "at").alias("head"))
    raw = lines.join(first, "_file").where(F.col("cells") != F.col("head"))
    cols = [F.get("cells", F.array_position("head", F.lit(h)).cast("int") - 1).alias(name) for h, name in headers.items()]
    folder_of_file = F.regexp_replace(F.url_decode(F.col("_file")), r"/[^/]*\z", "")
    landed = raw.select(folder_of_file.alias("_folder"), *cols)
    folder_key = F.regexp_replace(F.col("file_path"), r"/+\z", "")
    bundle_folders = bundles.select("bundle_id", folder_key.alias("_bfolder"))
    joined = landed.join(
        bundle_folders,
        F.regexp_replace(F.regexp_replace(landed["_folder"], r"^file:", ""), r"/+\z", "")
        == F.regexp_replace(bundle_folders["_bfolder"], r"^file:", ""),
        "left",
    )
    return joined.select("bundle_id", *EXPORT_COLUMNS[kind])


#: How clean copies write a null.
NULL_TEXT = "\\N"


def write_clean_csv(df: DataFrame, path: str) -> None:
    """Write a table as headed CSV to a new folder; never overwrites input.

    Values come back from :func:`read_clean_csv` as they were, spaces, empty
    texts and nulls (written as ``NULL_TEXT``) included.
    """
    (
        df.write.mode("errorifexists").options(header=True, escape='"', quoteAll=True, nullValue=NULL_TEXT)
        .options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
    )


def read_clean_csv(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read a folder that :func:`write_clean_csv` wrote."""
    return (
        spark.read.options(header=True, multiLine=True, escape='"', nullValue=NULL_TEXT, emptyValue="")
        .schema(export_schema(kind)).csv(path)
    )


def export_inventory(tables: ExportTables, kinds=ALL_KINDS) -> DataFrame:
    """Rows per bundle and kind, with the bundle's owner and encoding.

    Counts are taken per ``bundle_id`` first (a partial aggregation on each
    executor), so only one small row per bundle and kind is shuffled and
    joined to ``bundles``.  Rows of unknown bundles are left out here and
    set aside by :func:`land_exports`.
    """
    counts = reduce(
        DataFrame.unionByName,
        [
            tables[k].groupBy("bundle_id").agg(F.count(F.lit(1)).alias("rows")).withColumn("kind", F.lit(k))
            for k in kinds
        ],
    )
    return counts.join(tables.bundles.select("bundle_id", "owner", "encoding"), "bundle_id").select(
        "bundle_id", "kind", "owner", "encoding", "rows"
    )


def orphan_rows(tables: ExportTables, kinds=ALL_KINDS) -> DataFrame:
    """Rows of every kind whose bundle is unknown, as ``(kind, bundle_id, row)``.

    ``row`` is the line as JSON; these rows are set aside, never loaded.
    """
    ids = tables.bundles.select("bundle_id")
    return reduce(
        DataFrame.unionByName,
        [
            tables[k].join(ids, "bundle_id", "left_anti").select(
                F.lit(k).alias("kind"), "bundle_id", F.to_json(F.struct(*tables[k].columns)).alias("row")
            )
            for k in kinds
        ],
    )


def land_exports(tables: ExportTables, quarantine_path: str, kinds=ALL_KINDS) -> DataFrame:
    """Inventory rows per bundle and kind; write rows of unknown bundles aside.

    The set-aside rows go to ``quarantine_path`` as a Parquet table, so no
    row is dropped silently.
    """
    orphan_rows(tables, kinds).write.mode("errorifexists").parquet(quarantine_path)
    return export_inventory(tables, kinds)


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """Per column: declared type, rows, nulls, empty strings, exact distinct values.

    The table is unpivoted into ``(column, value)`` pairs once; nulls and
    empties are counted in the same pass, and distinct values are counted by
    a two-level aggregation that first removes repeats on every executor.
    """
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    cells = F.explode(
        F.array(*[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(c).cast("string").alias("value"),
                (F.col(c) == F.lit("")).alias("empty") if types[c] == "string" else F.lit(False).alias("empty"),
            )
            for c in df.columns
        ])
    ).alias("cell")
    long = df.select(cells).select("cell.*")
    per_value = long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.coalesce("empty", F.lit(False))).alias("empty")
    )
    stats = per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(F.col("empty"), F.col("n")).otherwise(0)).alias("empties"),
        F.count("value").alias("distinct_values"),
    )
    type_rows = df.sparkSession.createDataFrame(
        [(c, types[c], i) for i, c in enumerate(df.columns)], "column_name string, data_type string, pos int"
    )
    return (
        type_rows.join(stats, "column_name", "left")
        .select(
            F.lit(name).alias("table_name"),
            "column_name",
            "data_type",
            F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
            F.coalesce("nulls", F.lit(0)).cast("long").alias("nulls"),
            F.coalesce("empties", F.lit(0)).cast("long").alias("empties"),
            F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
        )
    )


def profile_exports(tables: ExportTables, kinds=ALL_KINDS) -> DataFrame:
    """Profile of ``bundles`` and every export kind, one row per column."""
    parts = [profile_table("bundles", tables.bundles)] + [profile_table(k, tables[k]) for k in kinds]
    return reduce(DataFrame.unionByName, parts)
