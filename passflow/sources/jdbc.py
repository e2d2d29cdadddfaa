"""Relational databases through Spark's JDBC source.

The fare system and the master-data systems export through JDBC. Large
tables are read in parallel ranges of a numeric column; writes append in
batches, one transaction per partition, or replace the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Scan a table; with ``partition_column`` and bounds the scan is split
    into ``num_partitions`` parallel range queries."""
    props = dict(properties or {})
    if partition_column is not None:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions or 8,
                               properties=props)
    return spark.read.jdbc(url, table, properties=props)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               mode: str = "append", batch_size: int = 1000) -> None:
    """Insert ``df`` into a table in batches; ``mode="overwrite"`` replaces
    the table's rows (truncating when the database allows it)."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    if mode == "overwrite":
        props.setdefault("truncate", "true")
    df.write.jdbc(url, table, mode=mode, properties=props)
