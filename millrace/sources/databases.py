"""JDBC source reads for snapshots and reconciliation. Requires the database's JDBC driver on the classpath."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def range_options(
    low: int | None, high: int | None, connections: int
) -> dict[str, str]:
    """Build JDBC options that partition a read by `id` range. Returns no options for an empty table."""
    if low is None or high is None:
        return {}
    return {
        "partitionColumn": "id",
        "lowerBound": str(low),
        "upperBound": str(high),
        "numPartitions": str(connections),
    }


def read_source_table(
    spark: SparkSession,
    url: str,
    table: str,
    ddl: str,
    connections: int = 16,
    **options: str,
) -> DataFrame:
    """Read a table in parallel, partitioned by its integer `id`, and conform it to the `ddl` schema.

    `options` are passed to Spark's JDBC source, for example `user` and `password`.
    """

    def read_jdbc(**overrides: str) -> DataFrame:
        return (
            spark.read.format("jdbc")
            .options(**{"url": url, "fetchsize": "10000", **options, **overrides})
            .load()
        )

    min_id, max_id = read_jdbc(
        query=f"SELECT MIN(id) AS low_id, MAX(id) AS high_id FROM {table}"
    ).first()
    return read_jdbc(dbtable=table, **range_options(min_id, max_id, connections)).to(
        StructType.fromDDL(ddl)
    )
