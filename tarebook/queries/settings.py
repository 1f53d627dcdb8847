"""Jobs that inspect tenant settings and the configuration derived from them."""

from pyspark.sql import DataFrame, SparkSession

from tarebook.registry.layouts import column_layouts
from tarebook.registry.ownership import ownership_clusters
from tarebook.registry.routing import route_tables
from tarebook.sources.settings import changed_settings, read_documents
from tarebook.sources.tables import Tables


def read_tenant_documents(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse saved settings files into typed columns. Corrupt or invalid files are flagged, or raise if ``strict``."""
    return read_documents(Tables(spark, data_dir).settings, strict).selectExpr(
        "doc_path",
        "status",
        "tenant",
        "enabled",
        "konserni",
        "source_container",
        "destination_container",
        "file_format",
        "file_encoding",
        "extra_columns.source_name AS extra_sources",
        "extra_columns.output_name AS extra_names",
        "exclude_columns",
    )


def preview_settings_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every tenant setting that the saved documents would change or add, without applying them."""
    tables = Tables(spark, data_dir)
    return changed_settings(tables.tenants, read_documents(tables.settings))


def tenant_column_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tenant's ordered columns after applying its extra and excluded columns to the base schema."""
    return column_layouts(Tables(spark, data_dir).registry)


def route_history_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each tenant's database table name, and flag name collisions between tenants."""
    tables = Tables(spark, data_dir)
    return route_tables(tables.tenants, tables.history)


def shared_ownership_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of tenants that share group numbers, with their combined events and tonnes."""
    tables = Tables(spark, data_dir)
    return ownership_clusters(tables.tenants, tables.history)
