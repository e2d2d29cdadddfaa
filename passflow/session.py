"""Session settings and the shared folders a job writes to."""

from __future__ import annotations

import hashlib
import os
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every passflow job relies on. AQE re-plans joins and splits skewed
# shuffle partitions at run time; the session time zone only affects display,
# since all date and slot arithmetic is done on epoch seconds in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "passflow",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in conf.items():
        if not key.startswith("spark.ui") and not key.startswith("spark.master"):
            try:
                spark.conf.set(key, value)
            except Exception:
                pass
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the setting is unset (a bare local session, as in tests) a folder
    under the session's warehouse directory is used and recorded, so that
    ``DataFrame.checkpoint`` works.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", root)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def lake_root(spark: SparkSession, tables_dir: str | None = None) -> str:
    """Folder for the tables the batch jobs write.

    ``passflow.lake.dir`` wins when set; otherwise a folder under the
    checkpoint root. When the input folder is given, the lake is kept apart
    per input so that jobs over different inputs never mix their tables.
    """
    root = spark.conf.get("passflow.lake.dir", None)
    if not root:
        root = checkpoint_root(spark) + "/passflow-lake"
    root = root.rstrip("/")
    if tables_dir is None:
        return root
    path = os.path.abspath(tables_dir) if "://" not in tables_dir else tables_dir
    tag = hashlib.sha1(path.encode()).hexdigest()[:10]
    base = os.path.basename(path.rstrip("/")) or "input"
    return f"{root}/{base}-{tag}"


def cut_lineage(df):
    """Materialise a DataFrame in the checkpoint folder and cut its lineage.

    Used after expensive Python stages (the route search) so that a lost
    executor or a second consumer never reruns them.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df):
    """Write a DataFrame as a compressed table in the checkpoint folder and read it back.

    Cuts lineage like ``cut_lineage``. Suits large intermediate tables: they take
    less room, and each later use reads only the columns it needs.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/table-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_table(df):
    """A table as from ``stored`` that is emptied at the end of the block.

    What is built from it and used later must have its lineage cut within the block.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/table-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        df.limit(0).write.mode("overwrite").parquet(path)
