"""Helpers that resolve a job's output directory and workspace."""

from pyspark.sql import SparkSession

from tarebook.plans.workspace import Workspace
from tarebook.sources.tables import Tables
from tarebook.storage.scratch import scratch_path


def output_folder(spark: SparkSession, output: str | None) -> str:
    return scratch_path(spark, "output") if output is None else str(output)


def open_workspace(tables: Tables, output: str | None) -> Workspace:
    """Open a workspace that uses the input history table as its initial history."""
    return Workspace(
        tables.spark,
        output_folder(tables.spark, output),
        tables.columns,
        tables.history,
    )
