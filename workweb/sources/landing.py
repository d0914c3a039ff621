"""Raw CSV files of landed exports, held as one row per file.

A table of landed files has ``bundle_id``, ``file_name`` and ``content`` (the
file's bytes).  Fields are parted by commas; inside double quotes, quotes are
doubled, and commas and line breaks belong to the value.  The first record
names the columns, so files of one kind may order them differently or start
with an unnamed index.  An empty field is null; all other text stays as written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workweb.session import scratch_path
from workweb.sources.exports import ALL_KINDS, CSV_FILES, EXPORT_COLUMNS, ExportTables, orphan_rows, spread

# A field, quoted or plain.  The quantifiers never give back, so long texts need no deep stack.
FIELD = r'(?:"(?:[^"]++|"")*+(?:"|\z))?+[^,\r\n]*+'
# A record doesn't start at a line break, so blank lines are none.
RECORD = rf"(?=[^\r\n]){FIELD}(?:,{FIELD})*+"


def decoded(content: Column, encoding: Column) -> Column:
    """The text of a file in its charset, without a byte order mark.

    Without a charset, bytes that aren't valid UTF-8 are read as Latin-1.
    Broken characters of a UTF-8 file become U+FFFD.
    """
    utf8 = content.cast("string")
    text = (
        F.when(encoding.isNull(), F.when(F.is_valid_utf8(utf8), utf8).otherwise(F.decode(content, "ISO-8859-1")))
        .when(F.upper(encoding) == "UTF-8", F.make_valid_utf8(utf8))
        .otherwise(F.call_function("decode", content, encoding))
    )
    return F.regexp_replace(text, r"\A\x{FEFF}", "")


def _cells(record: Column) -> Column:
    """The values of one record."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({FIELD})"), F.lit(1))

    def value(field: Column) -> Column:
        inner = F.replace(F.regexp_replace(field, r'\A"|"\z', ""), F.lit('""'), F.lit('"'))
        return F.nullif(F.when(field.startswith('"'), inner).otherwise(field), F.lit(""))

    return F.transform(fields, value)


def file_records(files: DataFrame) -> DataFrame:
    """Every record of every file: ``(bundle_id, file_name, head, cells)``.

    ``files`` has an ``encoding`` besides the columns of landed files; ``head``
    holds the file's column names in the order of ``cells``.
    """
    text = decoded(F.col("content"), F.col("encoding"))
    records = files.select("bundle_id", "file_name", F.regexp_extract_all(text, F.lit(RECORD), F.lit(0)).alias("records"))
    # The header is read before the records are dealt out, or each of them would come with the whole file.
    parts = records.select(
        "bundle_id", "file_name", _cells(F.get("records", F.lit(0))).alias("head"),
        F.slice("records", 2, F.greatest(F.size("records"), F.lit(1))).alias("body"),
    )
    return parts.select("bundle_id", "file_name", "head", F.explode("body").alias("record")).select(
        "bundle_id", "file_name", "head", _cells(F.col("record")).alias("cells")
    )


def named_columns(records: DataFrame, kind: str) -> DataFrame:
    """Records of one export kind under the kind's column names."""
    headers = CSV_FILES[kind][1]
    columns = [F.get("cells", (F.array_position("head", h) - 1).cast("int")).alias(name) for h, name in headers.items()]
    return records.select("bundle_id", *columns).select("bundle_id", *EXPORT_COLUMNS[kind])


def read_landed_csv(files: DataFrame, bundles: DataFrame, kind: str) -> DataFrame:
    """All records of one kind's files, in the charset of their bundle.

    Files of unknown bundles are left out.
    """
    wanted = spread(files.where(F.col("file_name") == CSV_FILES[kind][0]))
    return named_columns(file_records(wanted.join(bundles.select("bundle_id", "encoding"), "bundle_id")), kind)


def land_csv_files(files: DataFrame, bundles: DataFrame) -> ExportTables:
    """All landed files as export tables, with the bundles that have a file.

    The files are parsed once, into a table parted by file name in the work
    folder.  Records of unknown bundles are in the export tables, for the load
    to set aside; files of other names are ignored.
    """
    spark = files.sparkSession
    path = scratch_path(spark, "landed_records")
    known_names = files.where(F.col("file_name").isin([name for name, _ in CSV_FILES.values()]))
    encoded = spread(known_names).join(bundles.select("bundle_id", "encoding"), "bundle_id", "left")
    file_records(encoded).write.mode("errorifexists").partitionBy("file_name").parquet(path)
    schema = "bundle_id long, head array<string>, cells array<string>, file_name string"
    records = spark.read.schema(schema).parquet(path)
    kinds = {k: named_columns(records.where(F.col("file_name") == CSV_FILES[k][0]), k) for k in ALL_KINDS}
    return ExportTables(bundles.join(known_names.select("bundle_id"), "bundle_id", "left_semi"), kinds)


def set_aside_orphans(exports: ExportTables, landed: ExportTables, path: str) -> DataFrame:
    """Write the rows of unknown bundles aside and count them per kind.

    Rows come from the export tables and the landed files.  Every kind has a
    count of rows and of different bundles, 0 if nothing is missing.
    """
    spark = exports.bundles.sparkSession
    found = [orphan_rows(ExportTables(exports.bundles, tables.kinds)) for tables in (exports, landed)]
    reduce(DataFrame.unionByName, found).write.mode("errorifexists").parquet(path)
    per_bundle = spark.read.parquet(path).groupBy("kind", "bundle_id").agg(F.count("*").alias("n"))
    counts = per_bundle.groupBy("kind").agg(F.sum("n").alias("rows"), F.count("bundle_id").alias("bundles"))
    kinds = spark.createDataFrame([(k,) for k in ALL_KINDS], "kind string")
    return kinds.join(counts, "kind", "left").select(
        "kind", F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce("bundles", F.lit(0)).alias("bundles")
    )
