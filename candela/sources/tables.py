"""Reading landed tables and writing job outputs.

Outputs are Parquet tables under one output root. The root comes from the
session: ``spark.candela.output.dir`` if set, else a ``candela`` folder inside the
cluster's shared ``spark.checkpoint.dir``. Only a local-mode session without
either setting gets a fresh private folder (as in tests and notebooks); on a
cluster a missing setting is an error, because executors and the driver must
see the same storage.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.sources import schemas

OUTPUT_DIR_CONF = "spark.candela.output.dir"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landed table; tables with a declared schema are read with it."""
    reader = spark.read
    schema = schemas.DECLARED.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set to a private one only in local mode."""
    current = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None  # a remote session: the server's setting applies
    if not current and sc is not None:
        current = sc.getCheckpointDir()
    if current:
        return current
    master = sc.master if sc is not None else spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    current = tempfile.mkdtemp(prefix="candela-checkpoints-")
    if sc is not None:
        sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    spark.conf.set("spark.checkpoint.dir", current)
    return current


def output_root(spark: SparkSession) -> str:
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_dir(spark).rstrip('/')}/candela"


def dataset_root(spark: SparkSession, data_dir: str) -> str:
    """Output folder for the tables derived from one landed dataset."""
    name = os.path.basename(data_dir.rstrip("/")) or "data"
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:8]
    return f"{output_root(spark)}/{name}-{digest}"


def output_path(spark: SparkSession, data_dir: str, table: str) -> str:
    return f"{dataset_root(spark, data_dir)}/{table}"


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    mode: str = "overwrite",
    dynamic: bool = False,
) -> DataFrame:
    """Write ``df`` as Parquet and return the written table, which cuts the lineage.

    ``dynamic`` replaces only the partitions present in ``df`` and leaves the
    other partitions of the table untouched.
    """
    save_table(df, path, partition_by, mode, dynamic)
    spark = df.sparkSession
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        # Nothing was written (no rows): the table is empty with the written schema.
        return spark.createDataFrame([], df.schema)


def save_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    mode: str = "overwrite",
    dynamic: bool = False,
) -> None:
    """Write ``df`` as Parquet without reading it back (see ``write_table``).

    Rows are first brought together by the partition columns. Adaptive execution sizes the tasks, so a small
    partition gets one file and a large one as many as its size needs.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def replace_partition(df: DataFrame, path: str, column: str, value: str) -> None:
    """Replace one partition of the table at ``path`` by ``df``, also when ``df`` has no rows."""
    df.drop(column).write.mode("overwrite").parquet(f"{path}/{column}={value}")


def write_output(
    spark: SparkSession,
    data_dir: str,
    table: str,
    df: DataFrame,
    partition_by: list[str] | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """Write a job output table for a dataset and return it with ``columns`` selected."""
    written = write_table(df, output_path(spark, data_dir, table), partition_by)
    return written.select(*(columns or df.columns))


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the shared checkpoint folder and return the materialized copy.

    Used where one intermediate feeds several branches of a plan, so the
    work behind it (for example a Python kernel) runs once.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
