"""A stored result table with one current row per key, kept up to date month by month.

An update writes the rows of the months that changed to a folder of its own, and then
commits a list of which folder holds each month now. Readers take the last committed list, so they see
the table before an update or after it, and an update that stops part way changes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playpulse.functions.dates import month_start

_LIST = "version bigint, month date, folder string, seen string"


class MonthlyTable:
    """Rows of `schema` by the month of `date_column`. One writer at a time."""

    def __init__(self, root: str, schema: T.StructType, date_column: str = "metric_date"):
        self.root, self.schema, self.date_column = root.rstrip("/"), schema, date_column

    def _current(self, spark: SparkSession) -> list[Row]:
        """The last list: one entry per month, and one without a month that is always there."""
        try:
            lists = spark.read.schema(_LIST).parquet(f"{self.root}/lists")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        last = lists.agg(F.max("version")).first()[0]
        return [] if last is None else lists.where(F.col("version") == last).collect()

    def seen(self, spark: SparkSession) -> str | None:
        """What the last update had seen of its inputs, in the updater's own words."""
        return next((entry["seen"] for entry in self._current(spark)), None)

    def replace(self, rows: DataFrame, months: Iterable[dt.date], seen: str) -> None:
        """Make `rows` the whole content of `months`; other months stay as they are."""
        spark, months = rows.sparkSession, set(months)
        current = self._current(spark)
        folder = f"{self.root}/rows/{uuid.uuid4().hex}"
        by_month = rows.select(*self.schema.names, month_start(self.date_column).alias("_month"))
        by_month.repartition("_month", F.pmod(F.xxhash64(*self.schema.names[:1]), F.lit(16))).write.partitionBy("_month").parquet(folder)
        written = spark.read.schema(T.StructType([*self.schema, T.StructField("_month", T.DateType())])).parquet(folder)
        held = {entry["month"]: entry["folder"] for entry in current if entry["month"] not in months}
        held |= {r["_month"]: f"{folder}/_month={r['_month']}" for r in written.select("_month").distinct().collect()}
        version = max((entry["version"] for entry in current), default=0) + 1
        entries = [(version, month, place, seen) for month, place in {**held, None: None}.items()]
        spark.createDataFrame(entries, _LIST).coalesce(1).write.mode("append").parquet(f"{self.root}/lists")

    def read(self, spark: SparkSession) -> DataFrame:
        folders = [entry["folder"] for entry in self._current(spark) if entry["folder"]]
        return spark.read.schema(self.schema).parquet(*folders) if folders else spark.createDataFrame([], self.schema)
