"""Extract files stored in a table to a directory tree."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, regexp_replace, sha2

from tarebook.functions import naming
from tarebook.sinks.files import copy_files, require_written
from tarebook.sources.file_stores import FolderStore, TableStore


class UnpackedStore(FolderStore):
    """A file store that extracts a table's files under ``root``, then lists and reads them from there.

    A table may contain paths that a file system can't represent, such as duplicates. Each file is
    therefore named by a hash of its id and written to a sanitized version of its original folder. It
    keeps its id, path and modification time from the table.
    """

    def __init__(self, packed: TableStore, root: str) -> None:
        super().__init__(packed.table.sparkSession, root)
        self._originals = packed.files().withColumn("path", self._location())
        require_written(copy_files(packed, self._originals, self.root))

    def files(self) -> DataFrame:
        listed_df = (
            super()
            .files()
            .select(naming.file_name("file_path").alias("name"), "size_bytes")
        )
        metadata_df = self._originals.withColumn("name", naming.file_name("path")).drop(
            "path", "size_bytes"
        )
        return metadata_df.join(listed_df, "name").drop("name")

    def files_in(self, folders: DataFrame) -> DataFrame:
        return self.files()

    def _location(self) -> Column:
        sanitized_folder = regexp_replace(
            naming.parent_folder("file_path"), r"([\w-]{0,100})[^/]*", "$1"
        )
        return concat(sanitized_folder, sha2(col("file_id").cast("string"), 256))
