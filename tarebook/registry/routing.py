"""Map tenants to database table names and detect name collisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit

from tarebook.functions import naming
from tarebook.operators.joins import join_null_safe


def route_tables(tenants: DataFrame, history: DataFrame) -> DataFrame:
    """Return the table name of each registered or stored tenant, flagging collisions with other tenants."""
    tenant_rows = history.select("tenant", lit(1).alias("stored")).union(
        tenants.select("tenant", lit(0))
    )
    tenant_tables = (
        tenant_rows.groupBy("tenant")
        .agg(F.sum("stored").alias("stored_rows"))
        .withColumn("table_name", naming.table_name("tenant"))
    )
    table_stats = tenant_tables.groupBy("table_name").agg(
        count("*").alias("sharing_tenants"), F.sum("stored_rows").alias("table_rows")
    )
    return join_null_safe(tenant_tables, table_stats, ["table_name"]).select(
        "tenant",
        "table_name",
        concat("table_name", lit(naming.STAGING_SUFFIX)).alias("staging_name"),
        "stored_rows",
        "sharing_tenants",
        "table_rows",
        (col("sharing_tenants") > 1).alias("collides"),
    )
