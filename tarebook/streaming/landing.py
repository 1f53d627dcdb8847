"""Landing zones for streaming file sources, and helpers to start queries over them."""

import uuid
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tarebook.feed.drops import Drops
from tarebook.storage.filesystem import qualify_path
from tarebook.storage.scratch import HIGH_COMPRESSION_CODEC, scratch_scope

DROP_SCHEMA = (
    "drop_id bigint, tenant string, file_name string, modified_at timestamp_ntz, "
    "header_names array<string>, arrival string"
)
FILE_SCHEMA = (
    "file_id bigint, file_path string, modified_at timestamp_ntz, file_bytes binary"
)

FILES_PER_BATCH = 10_000


class LandingZone:
    """A folder that receives Parquet files with a declared schema."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str | StructType
    ) -> None:
        self.spark = spark
        self.path = qualify_path(spark, path)
        self.schema = schema

    def put(self, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path)

    def stream(self, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        reader = self.spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return reader.parquet(self.path)


class DropLandingZone:
    """A landing zone for complete drops. Records are written first, one folder per arrival, followed by headers.

    Only the headers are streamed. Each micro-batch then reads only the records of the arrivals it references.
    """

    def __init__(
        self, spark: SparkSession, path: str, record_schema: str | StructType
    ) -> None:
        self.headers = LandingZone(spark, f"{path}/drops", DROP_SCHEMA)
        self._records = qualify_path(spark, f"{path}/records")
        self._record_schema = record_schema

    def put(self, drops: Drops) -> None:
        arrival_id = uuid.uuid4().hex
        drops.rows.write.parquet(
            f"{self._records}/{arrival_id}", compression=HIGH_COMPRESSION_CODEC
        )
        self.headers.put(drops.files.withColumn("arrival", lit(arrival_id)))

    def drops_of(self, batch_df: DataFrame) -> Drops:
        """Load the drops for a micro-batch of headers. The collect is bounded by the batch's file count."""
        folders = [
            f"{self._records}/{arrival_id}"
            for (arrival_id,) in batch_df.select("arrival").distinct().collect()
        ]
        return Drops(
            batch_df.drop("arrival"),
            batch_df.sparkSession.read.schema(self._record_schema).parquet(*folders),
        )


def start(
    stream_df: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, int], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` for each micro-batch not yet committed to ``checkpoint``.

    The query stops after processing all available data, unless ``every`` sets a trigger interval like ``"5 minutes"``.
    """

    def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.option(
        "checkpointLocation", checkpoint
    ).foreachBatch(process_in_scratch_scope)
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()


def split_into_arrivals(
    df: DataFrame, keys: Sequence[str], num_splits: int
) -> Iterator[DataFrame]:
    """Hash-partition a stored table to replay it as a stream. Rows with the same key land in the same split."""
    split_id = pmod(xxhash64(*keys), lit(num_splits))
    return (df.filter(split_id == index) for index in range(num_splits))
