"""Partitioned Parquet tables in the lake: writes that replace exactly the
partitions they produce, and reads that prune partitions.

Reruns are idempotent: a daily job replaces all its own date holds, also by
nothing, and leaves every other date alone, and a whole-table job replaces the
table. Nothing is appended blindly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from passflow import schemas


def write_partitioned(df: DataFrame, path: str, keys: Sequence[str] = (),
                      fmt: str = "parquet") -> None:
    """Write ``df`` under ``path``, partitioned by ``keys``, replacing only
    the partitions present in ``df``; without keys the table is replaced.

    The rows are not repartitioned by the keys first: a daily job writes one
    date, and hashing on it would send the whole day to one writer task.
    """
    writer = df.write.format(fmt).mode("overwrite")
    if keys:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*keys)
    writer.save(path)


def replace_date(df: DataFrame, path: str, key: str, date, keys: Sequence[str] = ()) -> DataFrame:
    """Replace all that ``path`` holds for one date, also when ``df`` is empty.

    The date's folder is written as a whole, partitioned by ``keys`` below it.
    Returns a scan of what the table now holds for that date.
    """
    rows = df.drop(key)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    (writer.partitionBy(*keys) if keys else writer).parquet(f"{path}/{key}={date}")
    stored = StructType([*[f for f in rows.schema.fields if f.name not in keys],
                         *[rows.schema[k] for k in keys], StructField(key, DateType())])
    return read_partition(df.sparkSession, path, schema=stored, **{key: date})


def write_complete(df: DataFrame, path: str) -> None:
    """Write a table and then, beside it, how many rows it has.

    The count is written last, so a table without it, or with other rows, was
    left by a write that stopped.
    """
    df.write.mode("overwrite").parquet(path)
    spark = df.sparkSession
    spark.range(1).select(F.lit(spark.read.schema(df.schema).parquet(path).count()).alias("rows")).write.mode("overwrite").parquet(path + "-rows")


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether ``write_complete`` finished the table at ``path``."""
    try:
        noted = spark.read.schema("rows long").parquet(path + "-rows").first()
        return noted is not None and spark.read.parquet(path).count() == noted["rows"]
    except AnalysisException:
        return False


def replace_partitioned(df: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Replace a whole table partitioned by ``keys``: partitions that left the
    input leave the table too. Returns a scan of it, also of an empty one."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*keys).parquet(path)
    stored = StructType([*[f for f in df.schema.fields if f.name not in keys], *[df.schema[k] for k in keys]])
    return df.sparkSession.read.schema(stored).parquet(path).select(*df.columns)


def replace_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace a whole table (master data snapshots)."""
    write_partitioned(df, path, (), fmt)


def read_partition(spark: SparkSession, path: str, schema: StructType | None = None,
                   **partition_values) -> DataFrame:
    """Scan a partitioned table, keeping only the given partition values
    (e.g. ``trading_date="2026-03-04", granularity=15``); the filters prune
    directories before any file is opened."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    for key, value in partition_values.items():
        if value is None:
            continue
        if isinstance(value, (list, tuple, set)):
            df = df.where(F.col(key).isin([F.lit(str(v)).cast(df.schema[key].dataType) for v in value]))
        else:
            df = df.where(F.col(key) == F.lit(str(value)).cast(df.schema[key].dataType))
    return df


def save_routes(routes: DataFrame, path: str) -> None:
    """Store the corrected route table; a rerun replaces it."""
    write_complete(routes.select(*[f.name for f in schemas.ROUTES.fields]), path)


def load_routes(spark: SparkSession, path: str) -> DataFrame:
    """Reload the stored route table with its declared types."""
    return spark.read.schema(schemas.ROUTES).parquet(path)
