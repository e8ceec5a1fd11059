"""Lake folders, dated snapshot sinks and whole-table overwrites.

Every job writes below a *work root*: the shared folder the cluster names in
``spark.checkpoint.dir``.  Writing intermediate tables there (rather than on
executor-local disks) cuts lineage and survives lost executors.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def work_root(spark: SparkSession) -> str:
    """The shared output folder of this session, taken from its checkpoint setting."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no shared work folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make the session's shared work folder its checkpoint folder, and return it."""
    root = work_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{root}/checkpoints")
    return root


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet table at ``path`` with the given schema, without rows if none was written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schema)
        raise


def stream_table(spark: SparkSession, schema: str, folder: str, files: str) -> DataFrame:
    """Stream the Parquet tables ``files`` in ``folder``, each one file or a folder of part files."""
    # Braces make the path a pattern, which may match a file as well as a folder.
    return spark.readStream.schema(schema).parquet(f"{folder.rstrip('/')}/{{{files}}}")


def run_folder(spark: SparkSession, data_dir: str, job: str) -> str:
    """A new folder for the outputs of one run of a job over one lake folder.

    Results of earlier runs, and of other sessions, stay readable.
    """
    tag = os.path.basename(data_dir.rstrip("/")) or "lake"
    return f"{work_root(spark)}/marquee/{tag}/{job}-{uuid.uuid4().hex}"


def overwrite_parquet(df: DataFrame, path: str) -> DataFrame:
    """Replace the whole table at ``path`` and return it read back.

    An empty DataFrame still writes its full schema, so readers of an empty
    day see the columns rather than a missing folder.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def overwrite_by_date(df: DataFrame, path: str, date_column: str = "snapshot_date") -> DataFrame:
    """Replace the whole table at ``path``, one folder per date, and return it read back.

    A table without rows is read back with all its columns.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "static").option("compression", "zstd")
     .partitionBy(date_column).parquet(path))
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def date_partition_path(path: str, date_column: str, day: dt.date) -> str:
    return f"{path.rstrip('/')}/{date_column}={day.isoformat()}"


def write_dated_snapshot(
    df: DataFrame, path: str, day: dt.date, date_column: str = "snapshot_date",
    fmt: str = "parquet",
) -> None:
    """Land ``df`` as the snapshot of ``day``, replacing only that day.

    The day's folder is overwritten directly (not through dynamic partition
    overwrite), so an empty day still replaces an earlier landing of that day
    with an empty file carrying the schema, and other days stay untouched.
    """
    target = date_partition_path(path, date_column, day)
    body = df.drop(date_column) if date_column in df.columns else df
    body.write.mode("overwrite").format(fmt).save(target)


def read_dated_snapshots(
    spark: SparkSession, path: str, schema: T.StructType, date_column: str = "snapshot_date",
    fmt: str = "parquet",
) -> DataFrame:
    """Every landed day of a dated snapshot table: its date, then the columns of ``schema``.

    A filter on the date reads that day's folder only.
    """
    dated = T.StructType([*schema.fields, T.StructField(date_column, T.DateType())])
    return spark.read.format(fmt).schema(dated).load(path).select(date_column, *schema.fieldNames())


def greatest_value(df: DataFrame, column: str):
    """The greatest value of one column (a one-row aggregate), or None."""
    return df.agg(F.max(column).alias("m")).first()["m"]
