"""Write each tenant's waste metrics to its destination as a nested JSON report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, struct, to_json, when

from tarebook.functions import naming
from tarebook.operators.joins import join_null_safe
from tarebook.operators.picks import first_per_key
from tarebook.reports.figures import tenant_figures
from tarebook.sinks.files import write_lines
from tarebook.storage.scratch import materialize

UNIT = "tonnes"

# Maps the JSON keys for one hazard class to their metric columns.
SECTIONS = {
    "totalWasteGenerated": {"recovery": "recovery", "disposal": "disposal"},
    "recovery": {
        "preparationForReuse": "preparation_for_reuse",
        "recycling": "recycling",
        "otherRecoveryOperations": "other_recovery",
    },
    "disposal": {
        "incineration": "incineration",
        "landfilling": "landfilling",
        "otherDisposalOperations": "other_disposal",
    },
    "nonRecycled": {"weight": "non_recycled", "percentage": "non_recycled_pct"},
}


def _build_nested_struct(layout: dict) -> Column:
    return struct(
        *(
            (_build_nested_struct(node) if isinstance(node, dict) else col(node)).alias(
                key
            )
            for key, node in layout.items()
        )
    )


def report_documents(history: DataFrame, recipients: DataFrame) -> DataFrame:
    """Build each recipient's JSON report from its full history. Recipients without history get zeros.

    ``report_path`` is the configured path, ``common_path`` its normalized form, and ``path`` the tenant-specific path.
    """
    file_name = lit(naming.REPORT_NAME)
    is_hazardous = col("hazardous")
    sections = _build_nested_struct(SECTIONS)
    paths = recipients.select(
        "tenant",
        concat(naming.folder("destination_container"), file_name).alias("report_path"),
        concat("container", file_name).alias("common_path"),
        concat("destination", file_name).alias("path"),
    )
    hazard_metrics = (
        tenant_figures(history, paths)
        .groupBy(*paths.columns, "reporting_period")
        .agg(
            F.max(when(~is_hazardous, sections)).alias("nonHazardous"),
            F.max(when(is_hazardous, sections)).alias("hazardous"),
        )
    )
    document = struct(
        col("reporting_period").alias("reportingPeriod"),
        lit(UNIT).alias("unit"),
        struct("nonHazardous", "hazardous").alias("wasteByHazardousness"),
    )
    return hazard_metrics.select(
        "tenant",
        "report_path",
        to_json(document, {"ignoreNullFields": "false"}).alias("report_json"),
        "reporting_period",
        col("nonHazardous.nonRecycled.percentage").alias("non_hazardous_pct"),
        col("hazardous.nonRecycled.percentage").alias("hazardous_pct"),
        "common_path",
        "path",
    )


def publish_reports(history: DataFrame, recipients: DataFrame, root: str) -> DataFrame:
    """Overwrite the recipients' reports, always in UTF-8, and return each report with any write ``error``.

    ``report_path`` is always overwritten. If tenants share it, it receives the report of the recipient
    whose settings file name sorts last, and each tenant's report is also written to its own subfolder.
    """
    reports = materialize(report_documents(history, recipients))
    shared_path_reports = reports.filter("path != common_path")
    last_per_path = first_per_key(
        shared_path_reports, ["common_path"], [concat("tenant", lit(".json")).desc()]
    )
    files = reports.selectExpr("path", "report_json AS line").union(
        last_per_path.select("common_path", "report_json")
    )
    lines = files.selectExpr(
        "path", "'utf-8' AS charset", "1 AS line_no", "1 AS last_line_no", "line"
    )
    results = write_lines(lines, root).select("path", "error")
    joined = join_null_safe(
        reports.join(results, "path"),
        results.toDF("common_path", "common_error"),
        ["common_path"],
    )
    return joined.withColumn("error", coalesce("error", "common_error")).drop(
        "common_path", "common_error"
    )
