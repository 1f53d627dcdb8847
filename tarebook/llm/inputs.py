"""Read corpus tables and resolve tokenizer file paths."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tarebook.session import configure

# Text rows are large and vary in size, so use smaller batches than Spark's defaults to limit task memory.
TEXT_DEFAULTS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def configure_for_text(spark: SparkSession) -> SparkSession:
    """Apply the text-processing defaults to the session without overriding explicit settings."""
    for key, value in TEXT_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return configure(spark)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure_for_text(spark).read.parquet(
        f"{str(data_dir).rstrip('/')}/{name}.parquet"
    )


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of ``filename`` in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.

    The file is read only on the driver, and its contents are shipped to executors with the tasks.
    """
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
