"""Reading extracts from and writing results to a relational database over JDBC.

Reads push the extract's own query (with its filters) down to the source as
a subquery and fetch in batches; a numeric ``partition_column`` splits the
read into parallel range queries.  Writes replace a table's rows while keeping
its definition (truncate instead of drop) and insert in batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_query(
    spark: SparkSession,
    url: str,
    query: str,
    properties: dict[str, str] | None = None,
    fetch_size: int = 10_000,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Rows of ``query`` on the source database."""
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", f"({query}) extract_query")
        .option("fetchsize", fetch_size)
    )
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def replace_rows(
    df: DataFrame,
    url: str,
    table: str,
    column_types: str | None = None,
    properties: dict[str, str] | None = None,
    batch_size: int = 1_000,
) -> None:
    """Replace every row of ``table`` with ``df``, creating the table on a first run."""
    writer = (
        df.write.format("jdbc")
        .mode("overwrite")
        .option("url", url)
        .option("dbtable", table)
        .option("truncate", "true")
        .option("batchsize", batch_size)
    )
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
