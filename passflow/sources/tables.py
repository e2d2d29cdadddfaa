"""Scans of the raw input tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from passflow import schemas


def read_table(spark: SparkSession, path: str, schema: StructType | None = None,
               fmt: str = "parquet", **options: str) -> DataFrame:
    """Scan a file table with a declared schema.

    Parquet is the default; CSV is read with a header and the declared
    schema, never with schema inference.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", options.pop("header", "true"))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(path)


def raw_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table (``gate_taps``, ``station_master`` ...) of a folder."""
    return read_table(spark, raw_path(tables_dir, name), schemas.RAW[name])


class RawTables:
    """The raw tables of one input folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.RAW:
            return read_raw(self.spark, self.tables_dir, name)
        raise AttributeError(name)
