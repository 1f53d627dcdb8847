"""Run the daily job on demand for lists of tenant names, stopping at each list's first failure."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    concat,
    count_if,
    explode,
    lit,
    row_number,
    split,
    transform,
    when,
)

from tarebook.functions import naming
from tarebook.operators.concurrency import run_concurrently
from tarebook.plans.inbox_run import (
    DISABLED,
    FAILED,
    NO_DATA,
    SUCCESS,
    InboxRun,
    file_status,
    with_publish_results,
)
from tarebook.storage.scratch import materialize

# Response messages displayed on the operators' page.
RESPONSES = {
    DISABLED: "Customer is not enabled.",
    NO_DATA: "No data in source container.",
    SUCCESS: "success",
    FAILED: "Ajo epäonnistui",
}
NO_SUCH_TENANT = "invalid_name"


def run_for_names(run: InboxRun, tenant_names: list[str]) -> DataFrame:
    """Run the job for one list of tenant names, and return the numbered responses."""
    spark = run.registry.tenants.sparkSession
    request = spark.createDataFrame(
        [(1, ",".join(tenant_names))], "request_id bigint, name_list string"
    )
    return run_requests(run, request).drop("request_id")


def run_requests(run: InboxRun, requests: DataFrame) -> DataFrame:
    """Process any number of requests, each with a ``request_id`` and a comma-separated ``name_list``.

    A request processes its tenants in settings file name order and stops at the first whose file is
    rejected or can't be delivered. Each requested file is validated once, however many requests
    include its tenant, and published once if any request reaches it. Nothing is retried.
    """
    tenants = run.registry.tenants
    requested = requests.select(
        "request_id", explode(_parse_tenant_names()).alias("tenant")
    ).join(tenants, "tenant")
    batch = run.take_newest(
        tenants.join(requested.select("tenant").distinct(), "tenant")
    )
    attempted = materialize(
        _up_to_first_failure(requested.join(run.screen(batch), "tenant", "left"))
    )
    published, _ = run_concurrently(
        requests.sparkSession,
        lambda: run.publish(
            batch.only(
                attempted.filter(col("status") == SUCCESS).select("drop_id").distinct()
            )
        ),
        lambda: run.record_rejections(
            batch.only(attempted.select("drop_id").distinct())
        ),
    )
    return (
        requests.join(
            _up_to_first_failure(with_publish_results(attempted, published)),
            "request_id",
            "left",
        )
        .select("request_id", "run", "tenant", col("status").alias("response"))
        .replace(RESPONSES, subset="response")
        .fillna({"run": 0, "response": NO_SUCH_TENANT})
    )


def _up_to_first_failure(requested: DataFrame) -> DataFrame:
    """Keep each request's tenants up to and including the first failure, numbered in ``run``.

    A request is a single line of text, so its window partition is small.
    """
    window = Window.partitionBy("request_id").orderBy(concat("tenant", lit(".json")))
    prior_failures = count_if(col("status") == FAILED).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        requested.withColumn(
            "status", when(col("enabled"), file_status()).otherwise(DISABLED)
        )
        .withColumns(
            {"run": row_number().over(window), "failures_before": prior_failures}
        )
        .filter("failures_before = 0")
        .select(
            "request_id",
            "run",
            "tenant",
            "enabled",
            "status",
            "drop_id",
            "verdict",
            "error",
        )
    )


def _parse_tenant_names() -> Column:
    return array_distinct(
        array_remove(transform(split("name_list", ","), naming.typed_name), "")
    )
