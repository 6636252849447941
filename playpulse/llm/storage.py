"""Intermediate tables in the cluster's shared folder, and columns by role."""

from __future__ import annotations

import functools
import uuid
import weakref
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.sources.sinks import shared_folder


def work_folder(spark: SparkSession, label: str) -> str:
    """A new folder in the shared folder, removed when this application's JVM ends."""
    folder = f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(path)
    files.deleteOnExit(path)
    if _stage_folders is not None:
        _stage_folders.append(path)
    return folder


#: Folders made inside the running stage of a pipeline, and those of the stage before.
_stage_folders: list | None = None
_finished_folders: list = []


def stage_scratch(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap a stage of a pipeline whose stages each read the written result of the one before.

    When a stage begins, nothing needs the intermediate tables of the previous
    one any more. They are removed then, so that a run needs room for those of one stage only.
    """

    @functools.wraps(stage)
    def run(spark: SparkSession, *args) -> DataFrame:
        global _stage_folders
        while _finished_folders:
            path = _finished_folders.pop()
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        _stage_folders = []
        try:
            return stage(spark, *args)
        finally:
            _finished_folders.extend(_stage_folders)
            _stage_folders = None

    return run


#: Settings while a table is written. Spark removes the shuffle files of a query as soon as it has ended, and hands
#: texts to Python workers in small batches, of which each task holds several copies.
_WRITING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20),
}
#: Folders of the tables written here, for as long as their DataFrames are in use.
_table_folders: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def stored(df: DataFrame, label: str, done: Iterable[DataFrame] = ()) -> DataFrame:
    """Write `df` once to the shared folder and read it back.

    This cuts the lineage, so a lost executor costs only its running tasks,
    and it lets adaptive execution split a hot key in the joins that follow. The shuffles behind
    `df` are of no use then, nor are the tables `done`, earlier results of this function that nothing else reads. Both are removed.
    """
    spark = df.sparkSession
    folder = f"{work_folder(spark, label)}/rows"
    before = {name: spark.conf.get(name, None) for name in _WRITING}
    for name, value in _WRITING.items():
        spark.conf.set(name, value)
    try:
        df.write.parquet(folder)
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    for table in done:
        path = spark._jvm.org.apache.hadoop.fs.Path(_table_folders.pop(table))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    table = spark.read.schema(df.schema).parquet(folder)
    _table_folders[table] = folder
    return table


def whole_text(column: str | Column) -> Column:
    """The text, a missing one as the empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))
