"""Ready-made jobs over a folder of input tables.

Each job takes a session and the folder holding the migration's input
tables (``src_contractors``, ``src_operators``, ``src_mines``,
``src_addresses``, ``workbook_cells``, ``field_mapping``, ``tgt_account``,
``tgt_contact``, ``create_responses``, one Parquet file or folder each) and
returns the job's result as a DataFrame.  Jobs that write (snapshots,
staging versions, exports, loads) do so in a fresh workspace under the
cluster's shared checkpoint folder.

The defaults follow the common case: object ``Account`` keyed by
``AccountNumber``, with duplicates judged by ``Name``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import duplicates as dup
from ..operators import corrections, loading, mapping, profiling, quality, reports, responses, rollback, staging, trial_loads
from ..operators.profile_history import add_profiles, profile_through
from ..sources import snapshots, workbooks
from ..sources.targets import TableTarget, snapshot_target
from ..workspace import Workspace

OBJECT = "Account"
KEY = "AccountNumber"
DUP_BY = "Name"
CONTRACTORS = "src_contractors"
OPERATORS = "src_operators"
SOURCES = ("src_contractors", "src_mines", "src_operators", "src_addresses")


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def _mapping(spark, tables):
    return mapping.read_mapping(spark, f"{tables.rstrip('/')}/field_mapping.parquet")


# -- mapping ----------------------------------------------------------------
def mapping_select(spark: SparkSession, tables: str) -> DataFrame:
    """Mapping rows that fill Account from the contractor register."""
    return mapping.active_rules(_mapping(spark, tables), OBJECT, CONTRACTORS)


def map_project(spark: SparkSession, tables: str) -> DataFrame:
    """Contractor rows reshaped into Account fields with lineage."""
    return mapping.apply_mapping(read_table(spark, tables, CONTRACTORS), _mapping(spark, tables), OBJECT, CONTRACTORS)


def _mapped_by(spark, tables, action: str) -> DataFrame:
    rules = _mapping(spark, tables).filter(F.col("transform_action") == action)
    return mapping.apply_mapping(read_table(spark, tables, CONTRACTORS), rules, OBJECT, CONTRACTORS)


def map_copy(spark: SparkSession, tables: str) -> DataFrame:
    """Contractor rows filled by the mapping's copy actions alone, types kept."""
    return _mapped_by(spark, tables, "copy")


def map_default(spark: SparkSession, tables: str) -> DataFrame:
    """Contractor rows filled by the mapping's default actions alone: one text per field."""
    return _mapped_by(spark, tables, "default")


def map_rule(spark: SparkSession, tables: str) -> DataFrame:
    """Contractor rows filled by the mapping's rule expressions alone."""
    return _mapped_by(spark, tables, "rule")


def stage_init(spark: SparkSession, tables: str) -> DataFrame:
    """Mapped contractor rows with an empty load state (no id, outcome or errors)."""
    return staging.with_load_state(map_project(spark, tables))


def mapping_load(spark: SparkSession, tables: str) -> DataFrame:
    """Check the mapping sheet and store it as the control table."""
    ws = Workspace.create(spark)
    m = _mapping(spark, tables)
    mapping.validate_mapping(m)
    ws.replace("mapping", m, step="mapping_load")
    return ws.table("mapping")


def mapping_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Per target field the sources that fill it and how; NULLs if none does."""
    return mapping.coverage(_mapping(spark, tables))


def mapping_rule_check(spark: SparkSession, tables: str) -> DataFrame:
    """Whether every rule of the mapping evaluates against its source's columns."""
    srcs = {name: read_table(spark, tables, name) for name in SOURCES}
    return mapping.check_rules(spark, _mapping(spark, tables), srcs)


# -- staging ----------------------------------------------------------------
def _workspace_with_inputs(spark, tables) -> Workspace:
    ws = Workspace.create(spark)
    m = _mapping(spark, tables)
    mapping.validate_mapping(m, copies=True)
    ws.replace("mapping", m, step="mapping_load")
    return ws


def stage_source(ws, spark, tables, source, obj=OBJECT, key=KEY, dup_by=DUP_BY, tgt=True) -> DataFrame:
    target = read_table(spark, tables, f"tgt_{obj.lower()}") if tgt else None
    return staging.stage(
        ws, obj, key, source, src=read_table(spark, tables, source), tgt=target, dup_by=dup_by
    )


def match_target_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Mapped contractor rows with the id of the target record holding their key."""
    rows = staging.with_load_state(map_project(spark, tables))
    return staging.match_ids(rows, read_table(spark, tables, "tgt_account"), KEY).select(KEY, "id")


def stage_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Stage the contractor register for Account as a new staging version."""
    ws = _workspace_with_inputs(spark, tables)
    return stage_source(ws, spark, tables, CONTRACTORS)


def stage_operators(spark: SparkSession, tables: str) -> DataFrame:
    """Stage the operator history for Account as a new staging version."""
    ws = _workspace_with_inputs(spark, tables)
    return stage_source(ws, spark, tables, OPERATORS)


def _stage_all(spark, tables) -> tuple[Workspace, DataFrame]:
    ws = _workspace_with_inputs(spark, tables)
    stage_source(ws, spark, tables, CONTRACTORS)
    return ws, stage_source(ws, spark, tables, OPERATORS)


def stage_all_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Stage contractors, then operators, into one Account staging."""
    return _stage_all(spark, tables)[1]


def stage_mines(spark: SparkSession, tables: str) -> DataFrame:
    """Stage the mine register into Mine__c against a target without such records."""
    ws = _workspace_with_inputs(spark, tables)
    return staging.stage(ws, "Mine__c", "MineNumber__c", "src_mines", src=read_table(spark, tables, "src_mines"), dup_by=None)


def stage_addresses(spark: SparkSession, tables: str) -> DataFrame:
    """Stage the addresses of record into Address against a target without such records."""
    ws = _workspace_with_inputs(spark, tables)
    return staging.stage(
        ws, "Address", "ParentRef", "src_addresses", src=read_table(spark, tables, "src_addresses"), dup_by=None
    )


def stage_append_by_name(spark: SparkSession, tables: str) -> DataFrame:
    """Contractor rows, then operator rows, matched by column name."""
    m = _mapping(spark, tables)
    first = staging.with_load_state(
        mapping.apply_mapping(read_table(spark, tables, CONTRACTORS), m, OBJECT, CONTRACTORS)
    )
    second = mapping.apply_mapping(read_table(spark, tables, OPERATORS), m, OBJECT, OPERATORS)
    return staging.append_by_name(first, staging.with_load_state(second))


# -- duplicates -------------------------------------------------------------
def duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Account names held by two or more staged rows of either source."""
    return dup.duplicate_groups(stage_all_sources(spark, tables), DUP_BY)


def duplicate_members(spark: SparkSession, tables: str) -> DataFrame:
    """Staged rows whose name belongs to a duplicate group."""
    return dup.duplicate_rows(stage_all_sources(spark, tables), DUP_BY).select(KEY, DUP_BY, "source_table", "id")


def duplicate_rank(spark: SparkSession, tables: str) -> DataFrame:
    """Duplicate members numbered within their name group in survivor order."""
    members = duplicate_members(spark, tables)
    return dup.rank_duplicates(members, DUP_BY, KEY).select(KEY, DUP_BY, "source_table", "id", "dup_number")


def duplicate_survivors(spark: SparkSession, tables: str) -> DataFrame:
    """Per duplicate name group: its size and the row that stays eligible."""
    return dup.duplicate_survivors(stage_all_sources(spark, tables), DUP_BY, KEY)


def _names(spark, tables):
    c = read_table(spark, tables, CONTRACTORS).select(F.col("contractor_name").alias("name"), F.lit(CONTRACTORS).alias("source"))
    o = read_table(spark, tables, OPERATORS).select(F.col("operator_name").alias("name"), F.lit(OPERATORS).alias("source"))
    return c.unionByName(o)


def normalized_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Contractor and operator names equal up to Unicode form, case and blanks."""
    return dup.normalized_duplicate_groups(_names(spark, tables))


def similar_name_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs of normalized contractor names with similar trigram sets."""
    from ..functions import normalize_name

    spellings = read_table(spark, tables, CONTRACTORS).select("contractor_name").distinct()
    names = spellings.select(normalize_name(F.col("contractor_name")).alias("name"))
    return dup.similar_name_pairs(names, 0.8)


def similar_operator_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs of normalized operator names with similar trigram sets."""
    from ..functions import normalize_name

    spellings = read_table(spark, tables, OPERATORS).select("operator_name").distinct()
    return dup.similar_name_pairs(spellings.select(normalize_name(F.col("operator_name")).alias("name")), 0.8)


def company_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Contractor and operator names grouped into likely companies through chains of similar names."""
    return dup.company_clusters(_names(spark, tables), 0.8)


def repeated_source_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Exact repeated rows per source table."""
    out = None
    for name in SOURCES:
        r = dup.repeated_rows(read_table(spark, tables, name), name)
        out = r if out is None else out.unionByName(r)
    return out


# -- loading ----------------------------------------------------------------
def load_eligible(spark: SparkSession, tables: str) -> DataFrame:
    """Staged contractor rows that still need loading."""
    return loading.eligible(stage_refresh(spark, tables), CONTRACTORS)


def load_key_check(spark: SparkSession, tables: str) -> DataFrame:
    """Eligible business keys that are NULL or repeated; a load needs none."""
    return loading.key_problems(load_eligible(spark, tables), KEY)


def load_batch(spark: SparkSession, tables: str) -> DataFrame:
    """The next load run's ten rows in key order, saved before sending."""
    ws = _workspace_with_inputs(spark, tables)
    stg = stage_source(ws, spark, tables, CONTRACTORS)
    ws.write_version("load_batch", loading.next_batch(loading.eligible(stg, CONTRACTORS), KEY, 10), step="load_batch")
    return ws.table("load_batch")


def load_payload(spark: SparkSession, tables: str) -> DataFrame:
    """The records to send: mapped fields of every eligible row, also saved as JSON with explicit nulls."""
    rows = load_eligible(spark, tables)
    Workspace.create(spark).write_version("payload", loading.payload_json(rows), step="load_payload")
    return loading.payload(rows)


def _table_target(ws, spark, tables) -> TableTarget:
    target = TableTarget(ws)
    target.seed(OBJECT, read_table(spark, tables, "tgt_account"))
    return target


def target_create(spark: SparkSession, tables: str) -> DataFrame:
    """Create every eligible record in a table target and return the outcomes."""
    ws = _workspace_with_inputs(spark, tables)
    stg = stage_source(ws, spark, tables, CONTRACTORS)
    target = _table_target(ws, spark, tables)
    outcomes = target.create(OBJECT, loading.payload(loading.eligible(stg, CONTRACTORS)), KEY, f"{ws.root}|create")
    ws.write_version("create_outcomes", outcomes, step="target_create")
    return ws.table("create_outcomes").withColumnRenamed("key_value", KEY)


def account_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Create missing Account records from the contractor register and correct those that disagree."""
    ws = _workspace_with_inputs(spark, tables)
    stg = stage_source(ws, spark, tables, CONTRACTORS)
    plan = corrections.upsert(ws, _table_target(ws, spark, tables), OBJECT, KEY, stg)
    return plan.select(KEY, "action", "changed_fields")


def load_rollback(spark: SparkSession, tables: str) -> DataFrame:
    """Undo all earlier Account loads, but for records that people have since used or edited."""
    ws = _workspace_with_inputs(spark, tables)
    stg = stage_source(ws, spark, tables, CONTRACTORS)
    responses, contacts = (read_table(spark, tables, t) for t in ("create_responses", "tgt_contact"))
    return rollback.roll_back(ws, _table_target(ws, spark, tables), OBJECT, KEY, responses, contacts, stg)


def merge_target_accounts(spark: SparkSession, tables: str) -> DataFrame:
    """Merge live Account records that share a business key, and move their contacts."""
    accounts, contacts = (read_table(spark, tables, t) for t in ("tgt_account", "tgt_contact"))
    return corrections.merge_records(Workspace.create(spark), accounts, contacts, KEY)


def load_writeback(spark: SparkSession, tables: str) -> DataFrame:
    """Apply the final outcomes of earlier create runs to a fresh staging."""
    ws = _workspace_with_inputs(spark, tables)
    stg = stage_source(ws, spark, tables, CONTRACTORS)
    final = responses.final_outcomes(read_table(spark, tables, "create_responses")).filter(
        (F.col("object") == OBJECT) & (F.col("source_table") == CONTRACTORS)
    )
    ws.write_version(staging.staging_name(OBJECT), loading.apply_outcomes(stg, final, KEY, CONTRACTORS), step="load_writeback")
    return ws.table(staging.staging_name(OBJECT))


def load_resume(spark: SparkSession, tables: str) -> DataFrame:
    """One load run of ten rows into a table target; returns the new staging."""
    ws = _workspace_with_inputs(spark, tables)
    stage_source(ws, spark, tables, CONTRACTORS)
    return loading.load(ws, _table_target(ws, spark, tables), OBJECT, KEY, CONTRACTORS, 10).staging


def load_test_rounds(spark: SparkSession, tables: str) -> DataFrame:
    """Try out every eligible record in a target with room for a fifth of them, round by round."""
    ws = _workspace_with_inputs(spark, tables)
    eligible = loading.eligible(stage_source(ws, spark, tables, CONTRACTORS), CONTRACTORS).count()
    target = _table_target(ws, spark, tables)
    capacity = target.read(OBJECT).count() + -(-eligible // 5)
    return trial_loads.load_in_rounds(ws, target, OBJECT, KEY, CONTRACTORS, capacity)


def restage_after_load(spark: SparkSession, tables: str) -> DataFrame:
    """Load ten rows, re-snapshot the target, then stage contractors again."""
    ws = _workspace_with_inputs(spark, tables)
    stage_source(ws, spark, tables, CONTRACTORS)
    target = _table_target(ws, spark, tables)
    loading.load(ws, target, OBJECT, KEY, CONTRACTORS, 10)
    snapshot_target(ws, target.read, [OBJECT], export=False)
    return staging.stage(ws, OBJECT, KEY, CONTRACTORS, src=read_table(spark, tables, CONTRACTORS))


def load_status_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Staged rows per source and load state after outcomes are applied."""
    return reports.load_status_summary(load_writeback(spark, tables))


# -- reports ----------------------------------------------------------------
def preload_report(spark: SparkSession, tables: str) -> DataFrame:
    """The registered pre-load report of Account."""
    ws = _workspace_with_inputs(spark, tables)
    stage_source(ws, spark, tables, CONTRACTORS)
    ws.replace("tgt_account", read_table(spark, tables, "tgt_account"), step="target_snapshot")
    reports.register_standard_reports(ws, OBJECT)
    return ws.report("preload_account")


def _postload(spark, tables) -> tuple[Workspace, DataFrame]:
    ws = _workspace_with_inputs(spark, tables)
    stage_source(ws, spark, tables, CONTRACTORS)
    ws.replace("tgt_account", read_table(spark, tables, "tgt_account"), step="target_snapshot")
    reports.register_standard_reports(ws, OBJECT)
    return ws, ws.report("postload_account")


def postload_report(spark: SparkSession, tables: str) -> DataFrame:
    """The registered post-load reconciliation of Account."""
    return _postload(spark, tables)[1]


def column_compare(spark: SparkSession, tables: str) -> DataFrame:
    """Staged contractor rows compared field by field with the target records they hold."""
    ws = _workspace_with_inputs(spark, tables)
    stg = stage_source(ws, spark, tables, CONTRACTORS)
    return reports.compare_columns(stg, read_table(spark, tables, "tgt_account"))


def reconcile_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per mapped field: rows checked against the target and rows disagreeing."""
    return reports.reconcile_summary(postload_report(spark, tables))


def reconcile_differences(spark: SparkSession, tables: str) -> DataFrame:
    """Every field where a matched staged row disagrees with its target record."""
    return reports.reconcile_differences(postload_report(spark, tables), KEY)


def target_only_records(spark: SparkSession, tables: str) -> DataFrame:
    """Live target records no staged row points to."""
    return reports.target_only_records(stage_all_sources(spark, tables), read_table(spark, tables, "tgt_account"))


def report_export(spark: SparkSession, tables: str) -> DataFrame:
    """Export the post-load report and report the rows written."""
    ws, report = _postload(spark, tables)
    rows = ws.export("postload_account", report)
    return spark.createDataFrame([("postload_account", rows)], "report_name string, row_count bigint")


def report_workbooks(spark: SparkSession, tables: str) -> DataFrame:
    """Export both reports as workbooks of 5,000 rows and return the pre-load report as it stands in them."""
    ws, postload = _postload(spark, tables)
    preload = ws.report("preload_account")
    for name, report in (("postload_account", postload), ("preload_account", preload)):
        reports.export_workbooks(ws, name, report, rows=5000)
    return reports.exported_workbooks(ws, "preload_account", preload.schema)


def reports_by_prefix(spark: SparkSession, tables: str) -> DataFrame:
    """Export the registered reports whose names start with 'POST', any case."""
    ws, _ = _postload(spark, tables)
    return reports.run_reports(ws, "POST")


# -- profiling --------------------------------------------------------------
def profile_table(spark: SparkSession, tables: str) -> DataFrame:
    """Profile of the contractor register."""
    return profiling.profile(read_table(spark, tables, CONTRACTORS))


def profile_approx_unique(spark: SparkSession, tables: str) -> DataFrame:
    """Profile of the contractor register with estimated distinct values."""
    return profiling.profile(read_table(spark, tables, CONTRACTORS), approx_unique=True, rsd=0.05)


def profile_all_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Profiles of the four source tables."""
    return profiling.profile_tables({name: read_table(spark, tables, name) for name in SOURCES})


def profile_history(spark: SparkSession, tables: str) -> DataFrame:
    """How the mine register's columns looked at the end of each year, from one kept profile per year."""
    ws = Workspace.create(spark)
    add_profiles(ws, "mine_profiles", read_table(spark, tables, "src_mines"), F.year("status_date"))
    return profile_through(ws.table("mine_profiles")).withColumnRenamed("through", "through_year")


# -- source and target quality ---------------------------------------------
def target_key_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Business keys held by more than one target Account record."""
    return quality.target_key_conflicts(read_table(spark, tables, "tgt_account"), KEY)


def contact_account_orphans(spark: SparkSession, tables: str) -> DataFrame:
    """Target contacts whose account is empty, unknown or deleted."""
    return quality.contact_account_orphans(read_table(spark, tables, "tgt_contact"), read_table(spark, tables, "tgt_account"))


def current_operator(spark: SparkSession, tables: str) -> DataFrame:
    """Each mine's current operator from the operator history."""
    return quality.current_operators(read_table(spark, tables, OPERATORS))


def operator_spell_overlaps(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs of operator spells at one mine whose periods overlap."""
    return quality.spell_overlaps(read_table(spark, tables, OPERATORS))


def mine_operator_check(spark: SparkSession, tables: str) -> DataFrame:
    """Mines whose operator is missing, unknown or not current."""
    return quality.mine_operator_issues(read_table(spark, tables, "src_mines"), read_table(spark, tables, OPERATORS))


def latest_address(spark: SparkSession, tables: str) -> DataFrame:
    """The newest address of record per mine and address type."""
    return quality.latest_addresses(read_table(spark, tables, "src_addresses"))


def address_mine_orphans(spark: SparkSession, tables: str) -> DataFrame:
    """Mine ids found only among addresses or only among mines."""
    return quality.address_mine_orphans(read_table(spark, tables, "src_addresses"), read_table(spark, tables, "src_mines"))


# -- response log -------------------------------------------------------------
def response_final_outcome(spark: SparkSession, tables: str) -> DataFrame:
    """One final create outcome per business key."""
    return responses.final_outcomes(read_table(spark, tables, "create_responses"))


def load_run_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per earlier load run: responses, successes, failures and times."""
    return responses.run_summary(read_table(spark, tables, "create_responses"))


def failure_reasons(spark: SparkSession, tables: str) -> DataFrame:
    """Failed creates by error class."""
    return responses.failure_reasons(read_table(spark, tables, "create_responses"))


def late_responses(spark: SparkSession, tables: str) -> DataFrame:
    """Responses that took more than an hour to arrive."""
    return responses.late_responses(read_table(spark, tables, "create_responses"))


def double_loads(spark: SparkSession, tables: str) -> DataFrame:
    """Business keys for which more than one record was created."""
    return responses.double_loads(read_table(spark, tables, "create_responses"))


def response_latency_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Median, 90th and 99th percentile of response latency."""
    return responses.latency_quantiles(read_table(spark, tables, "create_responses"))


# -- snapshots and workbooks -------------------------------------------------
def source_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Snapshot every src* file of the folder into a table named by its stem."""
    return snapshots.snapshot_sources(Workspace.create(spark), tables, "src*")


def target_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Snapshot and export the target objects Account, Address and Contact."""
    objects = {"Account": read_table(spark, tables, "tgt_account"), "Contact": read_table(spark, tables, "tgt_contact")}
    return snapshot_target(Workspace.create(spark), objects.get, ["Account", "Address", "Contact"])


def row_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Audit counts of the source and target snapshots and the mapping load."""
    ws = Workspace.create(spark)
    snapshots.snapshot_sources(ws, tables, "src*")
    objects = {"Account": read_table(spark, tables, "tgt_account"), "Contact": read_table(spark, tables, "tgt_contact")}
    snapshot_target(ws, objects.get, ["Account", "Address", "Contact"], export=False)
    m = _mapping(spark, tables)
    mapping.validate_mapping(m)
    ws.replace("mapping", m, step="mapping_load")
    return ws.audit_frame().select("table_name", "row_count")


def workbook_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Data rows of every workbook's first sheet as header-to-text maps."""
    return workbooks.scan_cells(read_table(spark, tables, "workbook_cells"))


def infer_types(spark: SparkSession, tables: str) -> DataFrame:
    """Inferred type of every header field of every workbook source."""
    cells = read_table(spark, tables, "workbook_cells")
    return workbooks.infer_types(workbooks.scan_cells(cells), workbooks.header_fields(cells))


def workbook_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """One typed table per workbook source, with files, rows and columns."""
    return workbooks.ingest_workbooks(Workspace.create(spark), read_table(spark, tables, "workbook_cells"))


# -- the whole migration -------------------------------------------------------
def migration_cycle(spark: SparkSession, tables: str) -> DataFrame:
    """The whole Account migration from contractors into a table target."""
    from .migration import migrate

    ws = Workspace.create(spark)
    target = TableTarget(ws)
    target.seed(OBJECT, read_table(spark, tables, "tgt_account"))
    return migrate(
        ws,
        target,
        source_path=tables,
        mapping_path=f"{tables.rstrip('/')}/field_mapping.parquet",
        obj=OBJECT,
        key=KEY,
        source=CONTRACTORS,
        source_glob="src_contractors*",
    )


def linked_migration(spark: SparkSession, tables: str) -> DataFrame:
    """Operators, their mines and the mines' addresses created in a table target, linked by record Id."""
    from .linked import MINE_REGISTER, migrate_linked

    ws = Workspace.create(spark)
    sources = {step.source: read_table(spark, tables, step.source) for step in MINE_REGISTER}
    return migrate_linked(ws, _table_target(ws, spark, tables), sources, _mapping(spark, tables))
