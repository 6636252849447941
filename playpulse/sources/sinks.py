"""Sinks: temporary views, CSV exports and a stored table replaced as a whole."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT_SCHEMA = T.StructType(
    [T.StructField("version", T.StringType(), False), T.StructField("committed_at", T.TimestampType(), False)]
)


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and stored results.

    Taken from `spark.checkpoint.dir`, else the SparkContext's checkpoint
    folder, else `spark.sql.streaming.checkpointLocation`. A session on one
    machine that names none gets a temporary folder; a cluster must name one.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        try:
            folder = spark.sparkContext.getCheckpointDir()
        except Exception:
            folder = None
    if not folder:
        folder = spark.conf.get("spark.sql.streaming.checkpointLocation", None)
    if not folder and spark.sparkContext.master.startswith("local["):
        folder = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(folder)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for checkpoints and stored results")
    return folder.rstrip("/")


def publish_view(df: DataFrame, name: str, cache: bool = False) -> DataFrame:
    """Register a result for SQL access; optionally cache it (filled lazily on first use)."""
    if cache:
        df = df.cache()
    df.createOrReplaceTempView(name)
    return df


def export_csv(df: DataFrame, path: str, order_by: str = "metric_date") -> None:
    """Write all columns as CSV with a header, NULL written as NA, rows in `order_by` order.

    The rows are range-partitioned by the ordering column, so part files are
    written in parallel and read back in order. `path` must not exist yet.
    """
    df.orderBy(order_by).write.csv(path, header=True, nullValue="NA")


def replace_csv(df: DataFrame, path: str, order_by: str = "metric_date") -> None:
    """Write all columns as the one CSV file at `path`, taking the place of an earlier export.

    Header, NA for NULL, rows in `order_by` order. Meant for reports of one row per date, which one task can write.
    The file is written beside `path` and then renamed over it, so readers find the earlier export or this one, and a run
    that stops part way changes nothing. A folder at `path` is an error and stays as it is.
    """
    spark = df.sparkSession
    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    scratch = hadoop.Path(f"{path}.{uuid.uuid4().hex}")
    files = scratch.getFileSystem(conf)
    try:
        df.repartition(1).sortWithinPartitions(order_by).write.csv(scratch.toString(), header=True, nullValue="NA")
        (written,) = files.globStatus(hadoop.Path(scratch, "part-*"))
        rename = getattr(hadoop, "Options$Rename")
        options = spark.sparkContext._gateway.new_array(rename, 1)
        options[0] = rename.OVERWRITE
        target = files.makeQualified(hadoop.Path(path))
        hadoop.FileContext.getFileContext(target.toUri(), conf).rename(written.getPath(), target, options)
    finally:
        files.delete(scratch, True)


def replace_table(df: DataFrame, root: str) -> str:
    """Store `df` as the new content of the table at `root`, replacing the old one as a whole.

    The rows go to a fresh version folder; only when that write has finished
    is the version recorded in the table's commit log. Readers see the latest
    committed version, so a run stopped part way leaves the previous content
    in place, and a rerun simply commits another identical version.
    """
    spark = df.sparkSession
    now = dt.datetime.now(dt.timezone.utc)
    version = f"v{int(now.timestamp() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(f"{root.rstrip('/')}/versions/{version}")
    spark.createDataFrame([(version, now)], _COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{root.rstrip('/')}/commits"
    )
    return version


def read_table(spark: SparkSession, root: str) -> DataFrame:
    """The latest committed version of a table written with `replace_table`."""
    commits = spark.read.schema(_COMMIT_SCHEMA).parquet(f"{root.rstrip('/')}/commits")
    latest = commits.agg(F.max("version").alias("v")).first()["v"]
    if latest is None:
        raise FileNotFoundError(f"no committed version of the table at {root}")
    return spark.read.parquet(f"{root.rstrip('/')}/versions/{latest}")
