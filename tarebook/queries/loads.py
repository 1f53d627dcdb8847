"""Jobs that create the history store and load the backlog into it."""

from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from tarebook.columns import EVENT_KEY, FeedColumn
from tarebook.feed.accounting import validate_for_write
from tarebook.feed.verdicts import judge
from tarebook.functions.waste import REPORT_INPUTS
from tarebook.history import versions
from tarebook.history.sql_store import SqlHistory, describe_columns
from tarebook.history.store import HistoryStore, reconcile_store
from tarebook.operators.concurrency import run_concurrently
from tarebook.plans.backfill import backfill, replay_quarantine
from tarebook.plans.renaming import TenantRenamer
from tarebook.plans.retirement import retire_deleted_tenant_rows, retirement_totals
from tarebook.queries.outputs import open_workspace, output_folder
from tarebook.registry.tenants import Registry
from tarebook.sources.settings import read_documents
from tarebook.sources.tables import Tables
from tarebook.storage.database import Database, embedded_database
from tarebook.storage.snapshots import SnapshotTable

LARGEST_TENANT = "norvelma-ketju"
JDBC_URL_SETTING = "spark.tarebook.jdbcUrl"

VEHICLE_AND_DISTANCE = (
    FeedColumn("TAPAuto", "Ajoneuvo", "string", max_length=255),
    FeedColumn("TAPMatka", "Matka", "float", decimals=1),
)


def _open_database(tables: Tables, url: str | None) -> AbstractContextManager[Database]:
    url = url or tables.spark.conf.get(JDBC_URL_SETTING, None)
    return (
        nullcontext(Database(tables.spark, url))
        if url
        else embedded_database(tables.spark)
    )


def create_history_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the history into a typed store that enforces string length limits, and reconcile it per tenant."""
    tables = Tables(spark, data_dir)
    store = open_workspace(tables, output).history
    store.create()
    return reconcile_store(store, tables.tenants)


def fetch_tenant_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tenant: str = LARGEST_TENANT,
) -> DataFrame:
    """Read one tenant's rows from the history store, creating the store first if it doesn't exist."""
    tables = Tables(spark, data_dir)
    store = open_workspace(tables, output).history
    store.create(enforce_columns=False)
    return store.read_tenant(tenant).select("id", *tables.columns.stored_names)


def upsert_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each tenant's latest accepted drop, and return the history with each row's merge action."""
    tables = Tables(spark, data_dir)
    latest_drops = validate_for_write(tables.backlog, tables.registry).newest_accepted()
    store = open_workspace(tables, output).history
    merge_no = store.merge(latest_drops.newest_storable_rows(), latest_drops.accepted)
    return store.read_with_actions(merge_no).select(
        "tenant", "id", *tables.columns.stored_names, "action"
    )


def backfill_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the full backlog, keeping the latest version of each event, and return the history."""
    tables = Tables(spark, data_dir)
    workspace = open_workspace(tables, output)
    backfill(tables.backlog, tables.registry, workspace)
    return workspace.history.read().select(
        "tenant", "id", *tables.columns.stored_names, "drop_id"
    )


def replay_rejected_drops(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill, apply the saved settings, and load the quarantined drops that now pass validation."""
    tables = Tables(spark, data_dir)
    workspace = open_workspace(tables, output)
    backfill(tables.backlog, tables.registry, workspace)
    return replay_quarantine(
        tables.registry, read_documents(tables.settings), workspace
    )


def evolve_history_schema(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    added: tuple[FeedColumn, ...] = VEHICLE_AND_DISTANCE,
) -> DataFrame:
    """Create the history store, extend its schema with ``added``, merge the backlog, and return the evolved table."""
    tables = Tables(spark, data_dir)
    original_store = open_workspace(tables, output).history
    columns = tables.columns.widened(added)
    validated, _ = run_concurrently(
        spark,
        lambda: validate_for_write(tables.backlog, Registry(tables.tenants, columns)),
        lambda: original_store.create(enforce_columns=False),
    )
    evolved_store = HistoryStore(spark, original_store.table.path, columns)
    evolved_store.widen()
    evolved_store.merge(validated.newest_storable_rows(), validated.accepted)
    return evolved_store.read().select("tenant", *columns.stored_names)


def merge_through_staging(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Merge each tenant's latest accepted drop into an SQL database, and return the resulting counts from it.

    Connects to ``url``, falling back to ``spark.tarebook.jdbcUrl``. If neither is set, a local session
    uses an embedded database.
    """
    tables = Tables(spark, data_dir)
    with _open_database(tables, url) as database:
        store = SqlHistory(database, tables.columns)
        latest_drops, _ = run_concurrently(
            spark,
            lambda: validate_for_write(
                tables.backlog, tables.registry
            ).newest_accepted(),
            lambda: store.start_with(tables.history),
        )
        return store.merge_and_count(
            latest_drops.storable_rows(), latest_drops.accepted
        )


def migrate_history_to_sql(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    url: str | None = None,
    tenant: str = LARGEST_TENANT,
) -> DataFrame:
    """Migrate the history to an SQL table that enforces the schema, and describe its columns and one tenant's rows.

    Rows that violate the schema are written to ``refused_by_database`` in the output directory. The database
    is chosen as in :func:`merge_through_staging`, which can then merge into this table.
    """
    tables = Tables(spark, data_dir)
    with _open_database(tables, url) as database:
        store = SqlHistory(database, tables.columns)
        rejected = store.migrate(tables.history)
        SnapshotTable(
            spark, f"{output_folder(spark, output)}/refused_by_database"
        ).overwrite(rejected)
        return describe_columns(store, tenant)


def rename_tenant_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply tenant renames to the stored rows, settings and figures, and return the history."""
    tables = Tables(spark, data_dir)
    renamer = TenantRenamer(open_workspace(tables, output))
    renamer.apply(tables.read("tenant_renames"), tables.tenants)
    return renamer.history().select(
        "tenant", "id", *tables.columns.stored_names, "former_tenant"
    )


def retire_deleted_tenants(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Move rows of tenants no longer in the registry to a separate table, and return totals for both tables."""
    tables = Tables(spark, data_dir)
    workspace = open_workspace(tables, output)
    retire_deleted_tenant_rows(tables.tenants, workspace)
    return retirement_totals(tables.tenants, workspace)


def preview_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every stored value that a backfill would populate, set to null or update."""
    tables = Tables(spark, data_dir)
    incoming = judge(tables.backlog, tables.registry).newest_storable_rows()
    return versions.find_changed_values(tables.history, incoming, tables.columns)


def event_versions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every version of each weighing with its validity period (SCD Type 2), and return its report columns."""
    tables = Tables(spark, data_dir)
    incoming = validate_for_write(tables.backlog, tables.registry).storable_rows()
    periods = versions.build_validity_periods(tables.history, incoming, tables.columns)
    written = SnapshotTable(
        spark, f"{output_folder(spark, output)}/event_versions"
    ).overwrite(periods)
    return written.select(
        *EVENT_KEY,
        "version_no",
        "drop_id",
        "valid_from",
        "valid_to",
        "is_current",
        *REPORT_INPUTS,
    )
