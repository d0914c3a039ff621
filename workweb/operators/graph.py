"""The professional graph: table catalogue, building from exports, scans.

A graph is a set of named node and edge tables.  Node tables are keyed by
their label's key columns; edge tables name their endpoints by those keys
(``src`` is a User name for every loaded edge type).  ``GRAPH_TABLES``
records for each table its label or edge type, key columns and the
survivor rule used when rows of two loads meet, so that merging a new batch
into stored tables gives the same result as loading everything at once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workweb.operators import edges as E
from workweb.operators import nodes as N
from workweb.operators import staging as S
from workweb.operators.common import Order, asc, desc, non_empty, pick_one, union_all
from workweb.session import materialize
from workweb.sources.exports import ExportTables


@dataclass(frozen=True)
class TableSpec:
    """How one graph table is keyed, merged and linked."""

    name: str
    kind: str  # "node" or "edge"
    label: str  # node label or edge type
    keys: tuple[str, ...]
    order: tuple[Order, ...] = ()
    src_label: str | None = None
    dst_label: str | None = None
    dst_cols: tuple[str, ...] = ("dst",)
    columns: tuple[str, ...] = field(default=())


GRAPH_TABLES: dict[str, TableSpec] = {
    s.name: s
    for s in [
        TableSpec("user_nodes", "node", "User", ("name",), columns=("name",)),
        TableSpec("company_nodes", "node", "Company", ("name",), columns=("name",)),
        TableSpec("university_nodes", "node", "University", ("name",), columns=("name",)),
        TableSpec("language_nodes", "node", "Language", ("name",), columns=("name",)),
        TableSpec("certification_nodes", "node", "Certification", ("name", "authority"),
                  columns=("name", "authority")),
        TableSpec("skill_nodes", "node", "Skill", ("name",), columns=("name", "name_lower")),
        TableSpec("job_nodes", "node", "Job", ("job_id",),
                  columns=("job_id", "owner", "title", "company", "saved_at")),
        TableSpec("studied_at_edges", "edge", "STUDIED_AT", ("src", "dst"), tuple(E.STUDIED_AT_ORDER),
                  "User", "University", columns=("src", "dst", "degree", "start_date", "end_date")),
        TableSpec("speaks_edges", "edge", "SPEAKS", ("src", "dst"), tuple(E.SPEAKS_ORDER),
                  "User", "Language", columns=("src", "dst", "proficiency")),
        TableSpec("has_cert_edges", "edge", "HAS_CERT", ("src", "dst_name", "dst_authority"),
                  (desc("start_date"), asc("license")), "User", "Certification",
                  ("dst_name", "dst_authority"),
                  columns=("src", "dst_name", "dst_authority", "start_date", "license")),
        TableSpec("has_skill_edges", "edge", "HAS_SKILL", ("src", "dst"), (), "User", "Skill",
                  columns=("src", "dst")),
        TableSpec("worked_at_edges", "edge", "WORKED_AT", ("src", "dst"), tuple(E.worked_at_order()),
                  "User", "Company",
                  columns=("src", "dst", "title", "location", "start_date", "end_date", "_contact")),
        TableSpec("invited_edges", "edge", "INVITED", ("src", "dst"), tuple(E.INVITED_ORDER),
                  "User", "User", columns=("src", "dst", "sent_at", "direction")),
        TableSpec("connected_edges", "edge", "CONNECTED", ("src", "dst"), tuple(E.CONNECTED_ORDER),
                  "User", "User", columns=("src", "dst", "since")),
        TableSpec("follows_edges", "edge", "FOLLOWS", ("src", "dst"), tuple(E.FOLLOWS_ORDER),
                  "User", "Company", columns=("src", "dst", "since")),
        TableSpec("saved_job_edges", "edge", "SAVED_JOB", ("src", "job_id"), (), "User", "Job",
                  ("job_id",), columns=("src", "job_id", "title", "company", "saved_at")),
    ]
}

NODE_TABLES = tuple(n for n, s in GRAPH_TABLES.items() if s.kind == "node")
EDGE_TABLES = tuple(n for n, s in GRAPH_TABLES.items() if s.kind == "edge")
LABEL_TABLE = {s.label: n for n, s in GRAPH_TABLES.items() if s.kind == "node"}


@dataclass
class Staged:
    """Staged tables of one set of exports, built lazily once each."""

    tables: ExportTables
    persist: bool = False
    _cache: dict = field(default_factory=dict)

    def _get(self, name, fn):
        if name not in self._cache:
            df = fn(self.tables)
            if self.persist:
                df = df.persist(StorageLevel.MEMORY_AND_DISK)
            self._cache[name] = df
        return self._cache[name]

    def keep_lines(self) -> "Staged":
        """Write the contact lines as a table, so that several tables are built without cleaning the names again."""
        self._cache["lines"] = materialize(S.contact_lines(self.tables), "contact-lines")
        return self

    def release(self) -> None:
        """Drop cached staged tables (only those this object persisted)."""
        if self.persist:
            for df in self._cache.values():
                df.unpersist()
        self._cache.clear()

    @property
    def positions(self):
        return self._get("positions", S.stage_positions)

    @property
    def education(self):
        return self._get("education", S.stage_education)

    @property
    def languages(self):
        return self._get("languages", S.stage_languages)

    @property
    def certifications(self):
        return self._get("certifications", S.stage_certifications)

    @property
    def saved_jobs(self):
        return self._get("saved_jobs", S.stage_saved_jobs)

    @property
    def skills(self):
        return self._get("skills", S.stage_skills)

    @property
    def follows(self):
        return self._get("follows", S.stage_follows)

    @property
    def lines(self):
        return self._get("lines", S.contact_lines)

    @property
    def contact_jobs(self):
        return self._get("contact_jobs", lambda t: S.stage_contact_jobs(t, self.lines))

    @property
    def invitations(self):
        return self._get("invitations", S.stage_invitations)

    @property
    def contact_names(self):
        return self._get("contact_names", lambda t: S.stage_contact_names(t, self.lines))

    @property
    def connections(self):
        return self._get("connections", lambda t: S.stage_connections(t, self.lines))

    @property
    def connection_lines(self):
        return self._get("connection_lines", lambda t: S.connection_lines(t, self.lines))

    @property
    def parties(self):
        return self._get("parties", lambda t: S.invitation_parties(self.invitations))


def build_table(st: Staged, name: str) -> DataFrame:
    """Build one graph table from staged exports."""
    if name == "user_nodes":
        return N.user_nodes(st.tables.bundles, st.contact_names, st.parties)
    if name == "company_nodes":
        return N.company_nodes(st.positions, st.contact_jobs, st.follows, st.saved_jobs)
    if name == "university_nodes":
        return N.university_nodes(st.education)
    if name == "language_nodes":
        return N.language_nodes(st.languages)
    if name == "certification_nodes":
        return N.certification_nodes(st.certifications)
    if name == "skill_nodes":
        return N.skill_nodes(st.skills)
    if name == "job_nodes":
        return N.job_nodes(st.saved_jobs)
    if name == "studied_at_edges":
        return E.studied_at_edges(st.education)
    if name == "speaks_edges":
        return E.speaks_edges(st.languages)
    if name == "has_cert_edges":
        return E.has_cert_edges(st.certifications)
    if name == "has_skill_edges":
        return E.has_skill_edges(st.skills)
    if name == "owner_worked_at_edges":
        return E.owner_worked_at_edges(st.positions)
    if name == "worked_at_edges":
        return _stored_worked_at(st)
    if name == "invited_edges":
        return E.invited_edges(st.invitations)
    if name == "connected_edges":
        return E.connected_edges(st.connections)
    if name == "follows_edges":
        return E.follows_edges(st.follows)
    if name == "saved_job_edges":
        return E.saved_job_edges(st.saved_jobs)
    raise KeyError(name)


def _stored_worked_at(st: Staged) -> DataFrame:
    """WORKED_AT with its origin flag, so later loads can merge exactly."""
    owner_rows = E.owner_worked_at_edges(st.positions).withColumn("_contact", F.lit(False))
    contact_rows = st.contact_jobs.select(
        F.col("user").alias("src"), F.col("company").alias("dst"), "title", F.lit(True).alias("_contact")
    )
    picked = pick_one(union_all([owner_rows, contact_rows]), ["src", "dst"], E.worked_at_order())
    return picked.select(*GRAPH_TABLES["worked_at_edges"].columns)


def public_columns(name: str, df: DataFrame) -> DataFrame:
    """A stored table without its internal bookkeeping columns."""
    return df.select(*[c for c in df.columns if not c.startswith("_")])


def candidates(st: Staged, name: str) -> tuple[DataFrame, F.Column]:
    """Rows offered to a table and the predicate that marks rejected ones."""
    if name == "user_nodes":
        rows = union_all([
            st.tables.bundles.select(S.person_key("owner").alias("name")),
            st.connection_lines.select(F.col("contact").alias("name")),
            st.invitations.select(F.explode(F.array("from_key", "to_key")).alias("name")),
        ])
        return rows, ~non_empty("name")
    if name == "company_nodes":
        rows = union_all([df.select("company") for df in (st.positions, st.contact_jobs, st.follows, st.saved_jobs)])
        return rows, ~non_empty("company")
    if name in ("university_nodes", "studied_at_edges"):
        return st.education, ~non_empty("school")
    if name in ("language_nodes", "speaks_edges"):
        return st.languages, ~non_empty("name")
    if name in ("certification_nodes", "has_cert_edges"):
        return st.certifications, ~(non_empty("name") & non_empty("authority"))
    if name in ("skill_nodes", "has_skill_edges"):
        return st.skills, F.lit(False)
    if name in ("job_nodes", "saved_job_edges"):
        return st.saved_jobs, F.lit(False)
    if name == "worked_at_edges":
        rows = union_all([
            st.positions.select(F.col("owner").alias("user"), "company", "title"),
            st.contact_jobs.select("user", "company", "title"),
        ])
        return rows, ~non_empty("company")
    if name == "invited_edges":
        return st.invitations, ~(non_empty("from_key") & non_empty("to_key"))
    if name == "connected_edges":
        return st.connection_lines, ~(non_empty("contact") & non_empty("owner") & F.col("since").isNotNull())
    if name == "follows_edges":
        return st.follows, ~non_empty("company")
    raise KeyError(name)


# ---------------------------------------------------------------- scans


@dataclass(frozen=True)
class PropertyGraph:
    """Node tables by label and edge tables by type.

    Every edge table carries ``src_label`` / ``dst_label`` semantics through
    ``edge_ends``: the label of each end and the key columns naming it.
    """

    nodes: dict[str, DataFrame]
    edges: dict[str, DataFrame]
    edge_ends: dict[str, tuple[str, tuple[str, ...], str, tuple[str, ...]]]

    def node_keys(self, label: str) -> tuple[str, ...]:
        table = LABEL_TABLE.get(label)
        if table:
            return GRAPH_TABLES[table].keys
        return ("id",) if "id" in self.nodes[label].columns else ("name",)


def graph_from_tables(
    nodes: dict[str, DataFrame],
    edges: dict[str, DataFrame],
    edge_ends: dict[str, tuple[str, tuple[str, ...], str, tuple[str, ...]]] | None = None,
) -> PropertyGraph:
    """Assemble a graph from caller-supplied tables with open labels and types.

    ``edge_ends[type] = (src_label, src_cols, dst_label, dst_cols)`` names
    the endpoint key columns of each edge table; by default an edge table
    has ``src``/``dst`` columns and ``src_label``/``dst_label`` literals are
    taken from columns of those names when present.
    """
    ends = dict(edge_ends or {})
    for etype in edges:
        ends.setdefault(etype, ("", ("src",), "", ("dst",)))
    return PropertyGraph(dict(nodes), dict(edges), ends)


def scan_nodes(g: PropertyGraph, label: str) -> DataFrame:
    """All nodes of one label."""
    return g.nodes[label]


def scan_triplets(g: PropertyGraph, edge_type: str) -> DataFrame:
    """Edges of one type with their source and target node properties.

    Node columns are prefixed ``src_`` / ``dst_``; edge properties keep
    their names.  Edges whose endpoints have no node are not returned.
    """
    src_label, src_cols, dst_label, dst_cols = g.edge_ends[edge_type]
    e = g.edges[edge_type]
    out = e
    for side, label, cols in (("src", src_label, src_cols), ("dst", dst_label, dst_cols)):
        if label not in g.nodes:
            continue
        node = g.nodes[label]
        keys = g.node_keys(label)
        renamed = node.select(*[F.col(c).alias(f"__{side}_{c}") for c in node.columns])
        cond = [out[ec] == renamed[f"__{side}_{k}"] for ec, k in zip(cols, keys)]
        out = out.join(renamed, cond, "inner")
        for c in node.columns:
            out = out.withColumnRenamed(f"__{side}_{c}", f"{side}_{c}" if f"{side}_{c}" not in out.columns else f"{side}_node_{c}")
    return out
