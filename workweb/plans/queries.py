"""Named jobs over a folder of export tables, each ``(spark, tables_dir)``.

Every function reads the Parquet export tables of ``tables_dir`` (one file
per kind: ``bundles``, ``connections``, ``invitations``, ``positions``,
``education``, ``languages``, ``certifications``, ``saved_jobs``,
``skills``, ``company_follows``, ``profiles``) and returns a DataFrame.
Jobs that store tables write them below the session's work folder (the
cluster's ``spark.checkpoint.dir``), each run in a folder of its own.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workweb import functions as wf
from workweb.operators import audits as A
from workweb.operators import drift as D
from workweb.operators import identities as ID
from workweb.operators import networks as N
from workweb.operators import overlaps as O
from workweb.operators import projections as P
from workweb.operators import reports as R
from workweb.operators import staging as S
from workweb.operators.common import desc
from workweb.operators.graph import (
    EDGE_TABLES,
    GRAPH_TABLES,
    NODE_TABLES,
    Staged,
    build_table,
    graph_from_tables as assemble_graph,
    public_columns,
    scan_triplets,
)
from workweb.operators.louvain import louvain_communities as run_louvain
from workweb.operators.merge import upsert_edges as merge_edges
from workweb.operators.merge import upsert_nodes as merge_nodes
from workweb.operators.similarity import node_similarity as identical_neighbourhoods
from workweb.operators.similarity import node_similarity_metric as overlap_peers
from workweb.operators.similarity import similar_neighbourhoods
from workweb.plans import analysis as AN
from workweb.plans.load import GRAPH_TABLE_NAMES, load_exports
from workweb.session import materialize, scratch_path, work_dir
from workweb.sources.exports import ExportTables, land_exports, profile_exports as profile_tables
from workweb.sources.landing import land_csv_files, read_landed_csv, set_aside_orphans

#: Bundles up to here form the first of two loads.
CUTOVER = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _exports(spark: SparkSession, tables_dir: str) -> ExportTables:
    return ExportTables.from_parquet(spark, tables_dir)


def _staged(spark: SparkSession, tables_dir: str) -> Staged:
    return Staged(_exports(spark, tables_dir))


def _distinct_values(frames: list[DataFrame]) -> DataFrame:
    values = reduce(DataFrame.unionByName, [df.select(F.col(df.columns[0]).alias("value")) for df in frames])
    return values.where(F.col("value").isNotNull()).distinct()


# ------------------------------------------------------------ cleaning


def parse_month_dates(spark, tables_dir):
    """Month-precision dates ('Aug 2020', 'August 2020') to the first day."""
    t = _exports(spark, tables_dir)
    v = _distinct_values([
        t["positions"].select("started_on"), t["positions"].select("finished_on"),
        t["certifications"].select("started_on"), t["certifications"].select("finished_on"),
        t["education"].select("start_date"), t["education"].select("end_date"),
    ])
    return v.select("value", wf.parse_month_date("value").alias("parsed"))


def parse_day_dates(spark, tables_dir):
    """Connection dates 'dd MMM yyyy' (one-digit days too) to dates."""
    t = _exports(spark, tables_dir)
    v = _distinct_values([t["connections"].select("connected_on")])
    return v.select("value", wf.parse_day_date("value").alias("parsed"))


def parse_short_timestamps(spark, tables_dir):
    """'M/d/yy, h:mm AM' save and send times to UTC timestamps."""
    t = _exports(spark, tables_dir)
    v = _distinct_values([t["saved_jobs"].select("saved_date"), t["invitations"].select("sent_at")])
    return v.select("value", wf.parse_short_timestamp("value").alias("parsed"))


def parse_zoned_timestamps(spark, tables_dir):
    """Company-follow times 'Wed Jun 04 15:07:09 UTC 2025' to timestamps."""
    t = _exports(spark, tables_dir)
    v = _distinct_values([t["company_follows"].select("followed_on")])
    return v.select("value", wf.parse_zoned_timestamp("value").alias("parsed"))


def parse_iso_dates(spark, tables_dir):
    """ISO 'yyyy-MM-dd' and 'yyyy-MM' values found in export date fields."""
    t = _exports(spark, tables_dir)
    v = _distinct_values([
        t["connections"].select("connected_on"),
        t["education"].select("start_date"), t["education"].select("end_date"),
    ])
    return v.select("value", wf.parse_iso_date("value").alias("parsed"))


def normalize_org_names(spark, tables_dir):
    """Organisation names once and twice through the canonical rule."""
    t = _exports(spark, tables_dir)
    v = _distinct_values([
        t["connections"].select("company"), t["positions"].select("company_name"),
        t["company_follows"].select("organization"), t["saved_jobs"].select("company_name"),
    ])
    return v.select("value", wf.normalize_org_name("value").alias("once"), wf.company_key("value").alias("twice"))


def normalize_person_names(spark, tables_dir):
    """Display names, their cleaned form and the person key."""
    t = _exports(spark, tables_dir)
    v = _distinct_values([
        t.bundles.select("owner"),
        t["invitations"].select("from_name"), t["invitations"].select("to_name"),
        t["connections"].select(wf.joined_name("first_name", "last_name").alias("v")),
    ])
    return v.select(
        "value", wf.clean_person_name("value").alias("clean"), wf.person_key("value").alias("person_key")
    )


def scrub_connection_names(spark, tables_dir):
    """Contact first and last names through the eight-step scrub."""
    t = _exports(spark, tables_dir)
    v = _distinct_values([t["connections"].select("first_name"), t["connections"].select("last_name")])
    return v.select("value", wf.scrub_contact_name("value").alias("scrubbed"))


def scrub_invitation_names(spark, tables_dir):
    """Invitation recipients through the scrub with the extra particle 'de'."""
    t = _exports(spark, tables_dir)
    v = _distinct_values([t["invitations"].select("to_name")])
    return v.select("value", wf.scrub_invitation_name("value").alias("scrubbed"))


def repair_mojibake_names(spark, tables_dir):
    """Contact names of Latin-1 bundles with double decoding undone."""
    t = _exports(spark, tables_dir)
    latin1 = t.bundles.where(F.col("encoding") == "ISO-8859-1").select("bundle_id")
    rows = t["connections"].join(latin1, "bundle_id", "left_semi")
    v = _distinct_values([rows.select("first_name"), rows.select("last_name")])
    return v.select("value", wf.repair_mojibake("value").alias("repaired"))


# ------------------------------------------------------------- staging


def stage_positions(spark, tables_dir):
    """Owners' job histories with company keys and parsed months."""
    return S.stage_positions(_exports(spark, tables_dir))


def stage_education(spark, tables_dir):
    """Owners' studies with schools as written and parsed months."""
    return S.stage_education(_exports(spark, tables_dir))


def stage_languages(spark, tables_dir):
    """Owners' languages, title-cased, with proficiency."""
    return S.stage_languages(_exports(spark, tables_dir))


def stage_certifications(spark, tables_dir):
    """Owners' certifications, latest line per (name, authority)."""
    return S.stage_certifications(_exports(spark, tables_dir))


def stage_saved_jobs(spark, tables_dir):
    """Saved jobs with a content-derived job id."""
    return S.stage_saved_jobs(_exports(spark, tables_dir)).select(
        "owner", "title", "company", "saved_at", "job_id"
    )


def stage_skills(spark, tables_dir):
    """Owners' skills, title-cased, with a lower-case lookup name."""
    return S.stage_skills(_exports(spark, tables_dir))


def stage_follows(spark, tables_dir):
    """Followed companies per owner with follow time."""
    return S.stage_follows(_exports(spark, tables_dir))


def stage_contact_jobs(spark, tables_dir):
    """Contacts' current employers and positions."""
    return S.stage_contact_jobs(_exports(spark, tables_dir))


def stage_invitations(spark, tables_dir):
    """Invitations with sender and recipient keys and send time."""
    return S.stage_invitations(_exports(spark, tables_dir))


def stage_contact_names(spark, tables_dir):
    """Distinct non-empty contact person keys."""
    return S.stage_contact_names(_exports(spark, tables_dir))


def stage_connections(spark, tables_dir):
    """Contact-to-owner connections with a parsed date."""
    return S.stage_connections(_exports(spark, tables_dir))


def invitation_parties(spark, tables_dir):
    """Every person who sent or received an invitation."""
    return S.invitation_parties(S.stage_invitations(_exports(spark, tables_dir)))


# --------------------------------------------------------- graph tables


def _table(spark, tables_dir, name):
    return public_columns(name, build_table(_staged(spark, tables_dir), name))


def user_nodes(spark, tables_dir):
    """User nodes: owners, contacts and invitation parties."""
    return _table(spark, tables_dir, "user_nodes")


def company_nodes(spark, tables_dir):
    """Company nodes from every staged company value."""
    return _table(spark, tables_dir, "company_nodes")


def university_nodes(spark, tables_dir):
    """University nodes, schools as written."""
    return _table(spark, tables_dir, "university_nodes")


def language_nodes(spark, tables_dir):
    """Language nodes."""
    return _table(spark, tables_dir, "language_nodes")


def certification_nodes(spark, tables_dir):
    """Certification nodes keyed by name and authority."""
    return _table(spark, tables_dir, "certification_nodes")


def skill_nodes(spark, tables_dir):
    """Skill nodes with lower-case names."""
    return _table(spark, tables_dir, "skill_nodes")


def job_nodes(spark, tables_dir):
    """Job nodes, one per saved job of an owner."""
    return _table(spark, tables_dir, "job_nodes")


def studied_at_edges(spark, tables_dir):
    return _table(spark, tables_dir, "studied_at_edges")


def speaks_edges(spark, tables_dir):
    return _table(spark, tables_dir, "speaks_edges")


def has_cert_edges(spark, tables_dir):
    return _table(spark, tables_dir, "has_cert_edges")


def has_skill_edges(spark, tables_dir):
    return _table(spark, tables_dir, "has_skill_edges")


def owner_worked_at_edges(spark, tables_dir):
    return _table(spark, tables_dir, "owner_worked_at_edges")


def worked_at_edges(spark, tables_dir):
    return _table(spark, tables_dir, "worked_at_edges")


def invited_edges(spark, tables_dir):
    return _table(spark, tables_dir, "invited_edges")


def connected_edges(spark, tables_dir):
    return _table(spark, tables_dir, "connected_edges")


def follows_edges(spark, tables_dir):
    return _table(spark, tables_dir, "follows_edges")


def saved_job_edges(spark, tables_dir):
    return _table(spark, tables_dir, "saved_job_edges")


def _in_memory_graph(st: Staged, names=GRAPH_TABLE_NAMES) -> dict[str, DataFrame]:
    return {n: public_columns(n, build_table(st, n)) for n in names}


# ----------------------------------------------------------------- audits


def missing_connections(spark, tables_dir):
    """Connection lines with no CONNECTED edge of the same date."""
    st = _staged(spark, tables_dir)
    return A.missing_connections(st.connection_lines, build_table(st, "connected_edges"))


def missing_users(spark, tables_dir):
    """Raw contact names whose person key has no User node."""
    st = _staged(spark, tables_dir)
    return A.missing_users(st.tables["connections"], build_table(st, "user_nodes"))


def missing_companies(spark, tables_dir):
    """Offered company values without a Company node, per staging table."""
    st = _staged(spark, tables_dir).keep_lines()
    offered = {
        "stage_positions": st.positions,
        "stage_contact_jobs": st.contact_jobs,
        "stage_follows": st.follows,
        "stage_saved_jobs": st.saved_jobs,
    }
    return A.missing_companies(offered, build_table(st, "company_nodes"))


def duplicate_names(spark, tables_dir):
    """Names held by more than one node of a label."""
    st = _staged(spark, tables_dir).keep_lines()
    g = _in_memory_graph(st, ("user_nodes", "company_nodes", "university_nodes", "skill_nodes"))
    return A.duplicate_names({
        "User": g["user_nodes"], "Company": g["company_nodes"],
        "University": g["university_nodes"], "Skill": g["skill_nodes"],
    })


def unique_violations(spark, tables_dir):
    """Violations of the key uniqueness rules."""
    st = _staged(spark, tables_dir).keep_lines()
    names = ("user_nodes", "company_nodes", "university_nodes", "language_nodes", "skill_nodes", "job_nodes")
    g = _in_memory_graph(st, names)
    return A.unique_violations({
        "User": (g["user_nodes"], "name"), "Company": (g["company_nodes"], "name"),
        "University": (g["university_nodes"], "name"), "Language": (g["language_nodes"], "name"),
        "Skill": (g["skill_nodes"], "name"), "Job": (g["job_nodes"], "job_id"),
    })


def node_key_violations(spark, tables_dir):
    """Incomplete certification keys and duplicate certification nodes."""
    st = _staged(spark, tables_dir)
    return A.node_key_violations(st.certifications, build_table(st, "certification_nodes"))


def ambiguous_identities(spark, tables_dir):
    """Names shared by several profile links, and links under several names."""
    t = _exports(spark, tables_dir)
    return A.ambiguous_identities(t["connections"], t["invitations"])


def resolve_identities(spark, tables_dir):
    """The person behind every name, profile link and email of the exports."""
    return ID.resolve_identities(ID.sightings(_exports(spark, tables_dir)))


def company_aliases(spark, tables_dir):
    """Company nodes that are one employer spelled differently."""
    st, worked = _worked_at(spark, tables_dir, more_tables=True)
    return A.company_aliases(build_table(st, "company_nodes"), worked)


# ---------------------------------------------------------- projections


def _worked_at(spark, tables_dir, more_tables: bool = False) -> tuple[Staged, DataFrame]:
    """Staged exports and the WORKED_AT edges, written once as a table.

    Analyses read the edges several times (signatures, joins, reports);
    writing them once keeps the name cleaning from running again per use.
    With ``more_tables`` the contact lines are kept too, for the other tables.
    """
    st = _staged(spark, tables_dir)
    if more_tables:
        st.keep_lines()
    edges = public_columns("worked_at_edges", build_table(st, "worked_at_edges"))
    return st, materialize(edges, "worked_at_edges")


def title_weighted_edges(spark, tables_dir):
    """Titled WORKED_AT edges weighted by title frequency."""
    return P.title_weighted_edges(_worked_at(spark, tables_dir)[1])


def coworker_projection(spark, tables_dir):
    """User pairs weighted by shared employers, both directions."""
    return P.coworker_projection(_worked_at(spark, tables_dir)[1])


def shared_employer_pairs(spark, tables_dir):
    """Unordered user pairs sharing at least one employer."""
    return P.shared_employer_pairs(_worked_at(spark, tables_dir)[1])


def project_subgraph(spark, tables_dir):
    """Users and companies with WORKED_AT usable both ways."""
    return P.project_subgraph(_worked_at(spark, tables_dir)[1])


# ----------------------------------------------------------- algorithms


def employer_pagerank(spark, tables_dir):
    """Weighted PageRank of every User and Company node."""
    st, worked = _worked_at(spark, tables_dir, more_tables=True)
    return AN.employer_pagerank(build_table(st, "user_nodes"), build_table(st, "company_nodes"), worked)


def employer_pagerank_job(spark, tables_dir):
    """The ten highest-ranked nodes by weighted PageRank."""
    st, worked = _worked_at(spark, tables_dir, more_tables=True)
    return AN.employer_pagerank_top(build_table(st, "user_nodes"), build_table(st, "company_nodes"), worked)


def louvain_communities(spark, tables_dir):
    """A modularity partition of all users; ids are least member names."""
    st, worked = _worked_at(spark, tables_dir, more_tables=True)
    memberships = worked.select(F.col("src").alias("user"), F.col("dst").alias("company"))
    return run_louvain(build_table(st, "user_nodes"), memberships)


def _stored_communities(spark, tables_dir, communities: str | None) -> tuple[DataFrame, DataFrame, str]:
    """WORKED_AT edges, users with their community, and the folder that holds both.

    ``communities`` names the folder of an earlier analysis; without one, the
    communities are computed and stored in a new folder.
    """
    if communities is None:
        communities = scratch_path(spark, "communities")
        st = _staged(spark, tables_dir).keep_lines()
        public_columns("worked_at_edges", build_table(st, "worked_at_edges")).write.parquet(f"{communities}/worked_at_edges")
        AN.coworker_communities(
            spark, build_table(st, "user_nodes"), spark.read.parquet(f"{communities}/worked_at_edges"), communities
        )
    tables = [spark.read.parquet(f"{communities}/{name}") for name in ("worked_at_edges", "user_nodes")]
    return *tables, communities


def attach_communities(spark, tables_dir):
    """Store communities on User nodes; report properties and communities."""
    st, worked = _worked_at(spark, tables_dir, more_tables=True)
    users = build_table(st, "user_nodes")
    memberships = worked.select(F.col("src").alias("user"), F.col("dst").alias("company"))
    assignment = run_louvain(users, memberships)
    return AN.attach_communities(spark, users, assignment, scratch_path(spark, "user_nodes"))


def community_graph(spark, tables_dir, communities: str | None = None):
    """BELONGS_TO and HAS_COMPANY rows of the stored communities."""
    _, _, base = _stored_communities(spark, tables_dir, communities)
    belongs = spark.read.parquet(f"{base}/belongs_to_edges").select(F.lit("BELONGS_TO").alias("kind"), "src", "dst")
    has = spark.read.parquet(f"{base}/has_company_edges").select(F.lit("HAS_COMPANY").alias("kind"), "src", "dst")
    return belongs.unionByName(has)


def community_sizes(spark, tables_dir, communities: str | None = None):
    """Users per stored community."""
    _, stored, _ = _stored_communities(spark, tables_dir, communities)
    return R.community_sizes(stored)


def community_top_companies(spark, tables_dir, communities: str | None = None):
    """Each community's five most frequent employers."""
    worked, stored, _ = _stored_communities(spark, tables_dir, communities)
    return R.community_top_companies(stored, worked)


def coworker_communities_job(spark, tables_dir, communities: str | None = None):
    """Louvain communities stored on users; the five largest summarised."""
    worked, stored, _ = _stored_communities(spark, tables_dir, communities)
    return R.community_summary(stored, worked)


def community_employment(spark, tables_dir, community_id: str | None = None, communities: str | None = None):
    """User and employer pairs of one community (by default that of the
    least user working at 'Telvora Networks')."""
    worked, stored, _ = _stored_communities(spark, tables_dir, communities)
    if community_id is None:
        anchor = worked.where(F.col("dst") == "Telvora Networks").agg(F.min("src").alias("u")).first()["u"]
        row = stored.where(F.col("name") == anchor).select("community_id").first() if anchor else None
        community_id = row["community_id"] if row else None
    if community_id is None:
        return worked.limit(0).select(F.col("src").alias("user"), F.col("dst").alias("company"), "title")
    return R.community_employment(stored, worked, community_id)


def node_similarity(spark, tables_dir):
    """Nodes with identical employment neighbourhoods, ten peers at most."""
    return identical_neighbourhoods(P.project_subgraph(_worked_at(spark, tables_dir)[1]), top_k=10)


def node_similarity_metric(spark, tables_dir):
    """Users' employer-set overlap of at least 0.5, ten best peers each."""
    return overlap_peers(_worked_at(spark, tables_dir)[1], cutoff=0.5, top_k=10)


def similar_histories(spark, tables_dir, cutoff: float = 0.5):
    """Users with similar employers and companies with similar staff, ten peers at most."""
    found = similar_neighbourhoods(P.project_subgraph(_worked_at(spark, tables_dir)[1]), cutoff, top_k=10)
    return found.select(F.col("src_label").alias("label"), "src", "dst", "shared", "score")


def employment_similarity_job(spark, tables_dir):
    """Store SAME_COMPANY edges; report edges, nodes and degrees."""
    pairs = node_similarity(spark, tables_dir)
    return AN.employment_similarity_report(spark, pairs, scratch_path(spark, "same_company_edges"))


def recommend_peers(spark, tables_dir, name: str | None = None, same_company: str | None = None):
    """A user's peers with the same employment history (by default the
    least user having any SAME_COMPANY edge).

    ``same_company`` names a stored table of those edges; without one, they
    are computed and stored anew.
    """
    if same_company is None:
        _, worked = _worked_at(spark, tables_dir)
        same_company = scratch_path(spark, "same_company_edges")
        AN.store_same_company(spark, identical_neighbourhoods(P.project_subgraph(worked), top_k=10), same_company)
    else:
        worked = worked_at_edges(spark, tables_dir)
    same = spark.read.parquet(same_company)
    if name is None:
        users = same.where((F.col("src_label") == "User") & (F.col("dst_label") == "User"))
        name = users.agg(F.min("src").alias("n")).first()["n"]
    if name is None:
        return spark.createDataFrame([], "peer string, score double, title string")
    return R.recommend_peers(same, worked, name)


# --------------------------------------------------------------- networks


def connection_growth(spark, tables_dir):
    """Connections each owner added per month, with the running total."""
    return N.connection_growth(connected_edges(spark, tables_dir))


def employer_turnover(spark, tables_dir):
    """Contacts whose employer changed between two exports of one owner."""
    return N.employer_turnover(_exports(spark, tables_dir))


def saved_job_referrals(spark, tables_dir):
    """The owner's own contacts at the company of each saved job."""
    staged, worked = _worked_at(spark, tables_dir, more_tables=True)
    return N.saved_job_referrals(staged.saved_jobs, build_table(staged, "connected_edges"), worked)


def talent_flow(spark, tables_dir):
    """How many people moved from each employer to each other one."""
    return N.talent_flow(stage_positions(spark, tables_dir))


def overlapping_colleagues(spark, tables_dir):
    """Owners who worked at one company at the same time, with the months they shared."""
    return O.overlapping_colleagues(O.latest_positions(_exports(spark, tables_dir)))


def community_members(spark, tables_dir, communities: str | None = None):
    """Users with the community stored on them, community by community."""
    _, stored, _ = _stored_communities(spark, tables_dir, communities)
    return R.community_members(stored)


def community_modularity(spark, tables_dir, communities: str | None = None):
    """Modularity of the stored communities, beside a simple assignment."""
    worked, stored, _ = _stored_communities(spark, tables_dir, communities)
    return R.community_modularity(stored, worked)


# ---------------------------------------------------------------- reports


def colleague_pairs_by_company(spark, tables_dir):
    """The ten employers with the most colleague pairs."""
    return R.colleague_pairs_by_company(worked_at_edges(spark, tables_dir))


def sample_employment(spark, tables_dir):
    """The first fifty WORKED_AT edges by (user, company)."""
    return R.sample_employment(worked_at_edges(spark, tables_dir))


def top_ranked_neighbourhood(spark, tables_dir):
    """The ten highest-PageRank nodes with every outgoing edge."""
    st, worked = _worked_at(spark, tables_dir, more_tables=True)
    g = _in_memory_graph(st) | {"worked_at_edges": worked}
    top = AN.employer_pagerank_top(g["user_nodes"], g["company_nodes"], g["worked_at_edges"]).transform(materialize)
    same = identical_neighbourhoods(P.project_subgraph(g["worked_at_edges"]), top_k=10)
    typed = {
        "STUDIED_AT": (g["studied_at_edges"], "User", "University", "dst"),
        "SPEAKS": (g["speaks_edges"], "User", "Language", "dst"),
        "HAS_CERT": (g["has_cert_edges"], "User", "Certification", "dst_name"),
        "HAS_SKILL": (g["has_skill_edges"], "User", "Skill", "dst"),
        "WORKED_AT": (g["worked_at_edges"], "User", "Company", "dst"),
        "INVITED": (g["invited_edges"], "User", "User", "dst"),
        "CONNECTED": (g["connected_edges"], "User", "User", "dst"),
        "FOLLOWS": (g["follows_edges"], "User", "Company", "dst"),
        "SAVED_JOB": (g["saved_job_edges"], "User", "Job", "job_id"),
        "SAME_COMPANY": (same, None, None, "dst"),
    }
    edges = R.outgoing_edges(typed).join(
        top.select(F.col("label").alias("src_label"), F.col("name").alias("src")), ["src_label", "src"], "left_semi"
    )
    return R.top_ranked_neighbourhood(top, edges)


# ------------------------------------------------------------------ loads


def read_exports(spark, tables_dir):
    """Rows per bundle and export kind, with owner and encoding; rows of
    unknown bundles are written aside to a quarantine table."""
    return land_exports(_exports(spark, tables_dir), scratch_path(spark, "unknown_bundle_rows"))


def _landing_files(spark, tables_dir) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/landing_files.parquet").select("bundle_id", "file_name", "content")


def read_encoded_csv(spark, tables_dir, kind: str = "invitations"):
    """Records of one kind's raw CSV files, each in its bundle's charset."""
    return read_landed_csv(_landing_files(spark, tables_dir), _exports(spark, tables_dir).bundles, kind)


def orphan_export_rows(spark, tables_dir):
    """Landed rows of unknown bundles per kind; the rows are written aside."""
    exports = _exports(spark, tables_dir)
    landed = land_csv_files(_landing_files(spark, tables_dir), exports.bundles)
    return set_aside_orphans(exports, landed, scratch_path(spark, "orphan_rows"))


def profile_exports(spark, tables_dir):
    """Type, rows, nulls, empties and distinct values of every column."""
    return profile_tables(_exports(spark, tables_dir))


def column_drift(spark, tables_dir, summaries: str | None = None):
    """How each export column fills and varies from month to month.

    ``summaries`` names a folder of earlier summaries; ``tables_dir`` then needs
    only the exports that came since.  The new ones are written to the work folder.
    """
    written = materialize(D.column_summaries(_exports(spark, tables_dir)), "column-summaries")
    return D.column_drift(written if summaries is None else written.unionByName(spark.read.parquet(summaries)))


def upsert_nodes(spark, tables_dir):
    """Merge Company nodes of later exports into those of earlier ones."""
    exports = _exports(spark, tables_dir)
    cut = F.lit(CUTOVER)
    early = Staged(exports.restrict(exports.bundles.where(F.col("exported_at") < cut)))
    late = Staged(exports.restrict(exports.bundles.where(F.col("exported_at") >= cut)))
    existing = build_table(early, "company_nodes").withColumn("first_load", F.lit("old"))
    batch = build_table(late, "company_nodes").withColumn("last_load", F.lit("new"))
    return merge_nodes(existing, batch, ["name"]).select("name", "first_load", "last_load")


def upsert_edges(spark, tables_dir):
    """Merge FOLLOWS rows of later exports into earlier FOLLOWS edges."""
    exports = _exports(spark, tables_dir)
    everything = Staged(exports)
    cut = F.lit(CUTOVER)
    early = Staged(exports.restrict(exports.bundles.where(F.col("exported_at") < cut)))
    late = Staged(exports.restrict(exports.bundles.where(F.col("exported_at") >= cut)))
    existing = build_table(early, "follows_edges")
    batch = late.follows.select(F.col("owner").alias("src"), F.col("company").alias("dst"), "since")
    merged = merge_edges(
        existing, batch, build_table(everything, "user_nodes"), build_table(everything, "company_nodes"),
        keys=("src", "dst"), order=[desc("since")],
    )
    return merged.select(F.col("src").alias("user"), F.col("dst").alias("company"), "since", "outcome")


def graph_from_tables(spark, tables_dir):
    """WORKED_AT triplets of a graph assembled from node and edge tables."""
    st = _staged(spark, tables_dir).keep_lines()
    g = _in_memory_graph(st, ("user_nodes", "company_nodes", "worked_at_edges"))
    graph = assemble_graph(
        {"User": g["user_nodes"], "Company": g["company_nodes"]},
        {"WORKED_AT": g["worked_at_edges"]},
        {"WORKED_AT": ("User", ("src",), "Company", ("dst",))},
    )
    return scan_triplets(graph, "WORKED_AT")


def preclean_contact_names(spark, tables_dir):
    """Scrub contact and recipient names into headed CSV copies."""
    from workweb.plans.preclean import preclean

    return preclean(spark, _exports(spark, tables_dir), scratch_path(spark, "preclean"))

