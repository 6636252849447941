"""An exactly-once store of what each micro-batch adds.

Every micro-batch writes its rows to a folder of its own and then commits the
folder under its batch id. Readers take committed folders only, one for each
batch, so a batch that stopped part way or ran twice neither loses nor repeats rows. From
time to time the committed folders are rewritten as one, which keeps reads
bounded. Replaced folders stay where they are for readers that still use them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("first_batch", T.LongType(), False),
        T.StructField("last_batch", T.LongType(), False),
        T.StructField("folder", T.StringType(), False),
    ]
)


class BatchStore:
    """Rows added by micro-batches; `total` sums their last column over equal other columns."""

    def __init__(self, root: str, schema: T.StructType, total: bool = False, compact_after: int = 16):
        self.root = root.rstrip("/")
        self.schema = schema
        self.total = total
        self.compact_after = compact_after

    def _folders(self, spark: SparkSession) -> list:
        """The commits that together cover every batch once, the widest first."""
        try:
            commits = spark.read.schema(_COMMIT_SCHEMA).parquet(f"{self.root}/commits").collect()
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        chosen, covered = [], -1
        for commit in sorted(commits, key=lambda c: (c["first_batch"], -c["last_batch"], c["folder"])):
            if commit["first_batch"] > covered:
                chosen.append(commit)
                covered = commit["last_batch"]
        return chosen

    def _commit(self, rows: DataFrame, first: int, last: int) -> None:
        spark = rows.sparkSession
        folder = uuid.uuid4().hex
        rows.select(*self.schema.names).write.parquet(f"{self.root}/rows/{folder}")
        commit = spark.createDataFrame([(first, last, folder)], _COMMIT_SCHEMA)
        commit.coalesce(1).write.mode("append").parquet(f"{self.root}/commits")

    def is_committed(self, spark: SparkSession, batch_id: int) -> bool:
        return any(c["first_batch"] <= batch_id <= c["last_batch"] for c in self._folders(spark))

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Store one micro-batch's rows; a batch that is committed already is skipped."""
        spark = rows.sparkSession
        if self.is_committed(spark, batch_id):
            return
        self._commit(rows, batch_id, batch_id)
        if len(self._folders(spark)) > self.compact_after:
            self._commit(self.read(spark), 0, batch_id)

    def last_batch(self, spark: SparkSession) -> int:
        """The newest committed batch, or -1."""
        return max((c["last_batch"] for c in self._folders(spark)), default=-1)

    def added_since(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """What the batches after `batch_id` added, each as it was written."""
        if self.last_batch(spark) <= batch_id:
            return spark.createDataFrame([], self.schema)
        commits = spark.read.schema(_COMMIT_SCHEMA).parquet(f"{self.root}/commits")
        own = commits.where((F.col("first_batch") == F.col("last_batch")) & (F.col("last_batch") > batch_id)).collect()
        return spark.read.schema(self.schema).parquet(*[f"{self.root}/rows/{c['folder']}" for c in own])

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows of the committed batches."""
        folders = [f"{self.root}/rows/{c['folder']}" for c in self._folders(spark)]
        if not folders:
            return spark.createDataFrame([], self.schema)
        rows = spark.read.schema(self.schema).parquet(*folders)
        if not self.total:
            return rows
        *keys, amount = self.schema.names
        return rows.groupBy(*keys).agg(F.sum(amount).alias(amount))
