"""Loading exports into the stored graph, once, incrementally or again.

``load_exports`` is the whole load: stage the bundles not loaded yet, build
the seven node and nine edge tables, merge them with each table's survivor
rule into the stored rows of the same keys, write what that changes as a new
version, quarantine rejected rows and run the audits.  Because every survivor rule is a total
order and node tables are sets, merging batch by batch gives exactly the
tables of one load of all bundles, and loading the same bundles again
changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workweb.operators import audits as A
from workweb.operators.graph import (
    EDGE_TABLES,
    GRAPH_TABLES,
    NODE_TABLES,
    Staged,
    build_table,
    candidates,
)
from workweb.sources.exports import ExportTables, orphan_rows
from workweb.sources.graph_store import QUARANTINE, GraphStore, Version, changed_rows

GRAPH_TABLE_NAMES = NODE_TABLES + EDGE_TABLES
AUDITS = "_audits"
OFFERS = "_offers"


def _offer_counts(st: Staged) -> DataFrame:
    rows = []
    for name in GRAPH_TABLE_NAMES:
        df, rejected = candidates(st, name)
        rows.append(
            df.agg(
                F.count(F.lit(1)).alias("offered"),
                F.count_if(rejected).alias("rejected"),
            ).select(F.lit(name).alias("table_name"), "offered", "rejected")
        )
    return reduce(DataFrame.unionByName, rows)


def _quarantine(st: Staged) -> DataFrame:
    parts = []
    for name in GRAPH_TABLE_NAMES:
        df, rejected = candidates(st, name)
        parts.append(
            df.where(rejected).select(
                F.lit(name).alias("table_name"),
                F.lit("empty key or missing endpoint").alias("reason"),
                F.to_json(F.struct(*df.columns)).alias("row"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def run_audits(st: Staged, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The six load audits over stored tables and the staged exports."""
    users = tables["user_nodes"]
    companies = tables["company_nodes"]
    return {
        "missing_connections": A.missing_connections(st.connection_lines, tables["connected_edges"]),
        "missing_users": A.missing_users(st.tables["connections"], users),
        "missing_companies": A.missing_companies(
            {
                "stage_positions": st.positions,
                "stage_contact_jobs": st.contact_jobs,
                "stage_follows": st.follows,
                "stage_saved_jobs": st.saved_jobs,
            },
            companies,
        ),
        "duplicate_names": A.duplicate_names(
            {
                "User": users,
                "Company": companies,
                "University": tables["university_nodes"],
                "Skill": tables["skill_nodes"],
            }
        ),
        "unique_violations": A.unique_violations(
            {
                "User": (users, "name"),
                "Company": (companies, "name"),
                "University": (tables["university_nodes"], "name"),
                "Language": (tables["language_nodes"], "name"),
                "Skill": (tables["skill_nodes"], "name"),
                "Job": (tables["job_nodes"], "job_id"),
            }
        ),
        "node_key_violations": A.node_key_violations(st.certifications, tables["certification_nodes"]),
    }


def audit_counts(audits: dict[str, DataFrame]) -> DataFrame:
    """One row per audit with its number of findings, zero included."""
    return reduce(
        DataFrame.unionByName,
        [df.agg(F.count(F.lit(1)).alias("findings")).select(F.lit(n).alias("check_name"), "findings")
         for n, df in audits.items()],
    )


def load_exports(
    spark: SparkSession, exports: ExportTables, store_root: str, run_audit: bool = True, known_bundles: DataFrame | None = None
) -> tuple[GraphStore, Version, DataFrame]:
    """Load every bundle not loaded yet and commit a new graph version.

    Rows of bundles that are in neither ``exports`` nor ``known_bundles`` are
    set aside.  Returns the store, the committed version and a per-table
    report ``(table_name, kind, stored, offered, rejected)`` over all loads so
    far.
    """
    store = GraphStore(spark, store_root)
    prev = store.latest()
    done = store.loaded_bundles(prev)
    # Rows of bundles not loaded yet; rows of unknown bundles are set aside.
    pending = exports.restrict(exports.bundles.join(done, "bundle_id", "left_anti"))
    st = Staged(pending, persist=True)
    built = {name: build_table(st, name) for name in GRAPH_TABLE_NAMES}
    if prev is not None:
        existing = store.tables(prev, GRAPH_TABLE_NAMES)
        built = {name: changed_rows(existing[name], df, GRAPH_TABLES[name].keys, GRAPH_TABLES[name].order) for name, df in built.items()}
    offers = _offer_counts(st)
    if prev is not None:
        offers = offers.unionByName(store.table(prev, OFFERS)).groupBy("table_name").agg(
            F.sum("offered").alias("offered"), F.sum("rejected").alias("rejected")
        )
    known = exports if known_bundles is None else ExportTables(
        exports.bundles.select("bundle_id").unionByName(known_bundles.select("bundle_id")), exports.kinds
    )
    unknown = orphan_rows(known, tuple(exports.kinds)).select(
        F.col("kind").alias("table_name"), F.lit("unknown bundle").alias("reason"), "row"
    )
    extra = {QUARANTINE: _quarantine(st).unionByName(unknown), OFFERS: offers}
    version = store.commit({name: (df, GRAPH_TABLES[name].keys) for name, df in built.items()}, pending.bundles, extra)
    if run_audit:
        stored = store.tables(version, GRAPH_TABLE_NAMES)
        full = st if prev is None else Staged(exports, persist=True)
        audits = run_audits(full, stored)
        audit_counts(audits).coalesce(1).write.mode("errorifexists").parquet(
            f"{store.root}/{version.folder}/{AUDITS}"
        )
        full.release()
    st.release()
    report = (
        store.manifest(version)
        .join(store.table(version, OFFERS), "table_name", "left")
        .select(
            "table_name",
            F.when(F.col("table_name").endswith("_nodes"), "node").otherwise("edge").alias("kind"),
            F.col("stored").cast("long"),
            F.coalesce("offered", F.lit(0)).cast("long").alias("offered"),
            F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"),
        )
    )
    return store, version, report
