"""A folder of input tables, each a Parquet file or dataset named ``<table>.parquet``."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tarebook.columns import ColumnList
from tarebook.feed.drops import Drops
from tarebook.registry.tenants import Registry
from tarebook.session import configure
from tarebook.sources.file_stores import TableStore


class Tables:
    """The input tables under one folder, loaded lazily on first access."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    @cached_property
    def columns(self) -> ColumnList:
        return ColumnList.from_table(self.read("base_columns"))

    @cached_property
    def tenants(self) -> DataFrame:
        return self.read("tenants")

    @cached_property
    def registry(self) -> Registry:
        return Registry(self.tenants, self.columns)

    @cached_property
    def history(self) -> DataFrame:
        """Weighings loaded by previous runs, with one typed row per tenant and event id."""
        return self.read("weighing_history")

    @cached_property
    def backlog(self) -> Drops:
        """Drops that have been parsed into fields but not yet loaded."""
        return Drops(self.read("drop_files"), self.read("drop_rows"))

    @cached_property
    def inbox(self) -> TableStore:
        """Raw files received from the weighing system."""
        return TableStore(self.read("inbox_files"))

    @cached_property
    def settings(self) -> TableStore:
        """Saved tenant settings, one JSON document per file."""
        documents = self.read("tenant_documents").select(
            col("doc_path").alias("file_id"),
            col("doc_path").alias("file_path"),
            col("saved_at").alias("modified_at"),
            col("doc_text").cast("binary").alias("file_bytes"),
        )
        return TableStore(documents)
