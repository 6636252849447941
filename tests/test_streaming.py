"""Streaming jobs fed file by file: late and repeated rows, restarts, final state."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from helpers import assert_same_rows, data_dir

from pyspark.sql import types as T
from playpulse.streaming import feeds_sql
from playpulse.streaming import jobs as stream_jobs
from playpulse.streaming.sinks import BatchStore


def _stage_feeds(source: str, parts: int) -> tuple[str, list[tuple]]:
    """Copy the static tables and cut both feeds into `parts` arrival windows.

    Sessions arrive by `received_at` and checkouts by their landing date, and
    both feeds are cut at the same dates, as files would land in production.
    """
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for t in ("accounts", "credit_prices", "first_purchases"):
        shutil.copy(os.path.join(source, f"{t}.parquet"), os.path.join(folder, f"{t}.parquet"))
    sessions = pq.read_table(os.path.join(source, "sessions.parquet")).to_pandas()
    checkouts = pq.read_table(os.path.join(source, "checkouts.parquet"))
    arrival = sessions["received_at"].dt.tz_convert("UTC").dt.tz_localize(None).dt.normalize()
    cuts = [arrival.quantile(q) for q in [i / parts for i in range(1, parts)]]
    landing = checkouts.column("event_date").to_pandas().astype("datetime64[ns]")
    pieces = []
    lo = None
    for i, hi in enumerate(cuts + [None]):
        def window(x):
            keep = x == x if lo is None else x >= lo
            return keep if hi is None else keep & (x < hi)

        s_mask = window(arrival).to_numpy()
        c_mask = window(landing).to_numpy()
        src_sessions = pq.read_table(os.path.join(source, "sessions.parquet"))
        pieces.append(("sessions", i, src_sessions.filter(s_mask)))
        pieces.append(("checkouts", i, checkouts.filter(c_mask)))
        lo = hi
    for t in ("sessions", "checkouts"):
        os.makedirs(os.path.join(folder, f"{t}.parquet"))
    return folder, pieces


def _land(folder: str, piece: tuple) -> None:
    table_name, i, rows = piece
    pq.write_table(rows, os.path.join(folder, f"{table_name}.parquet", f"part-{i:03d}.parquet"))


def test_repeated_delivery_of_a_file_is_not_double_counted(spark):
    folder, pieces = _stage_feeds(data_dir("sf0.001"), parts=2)
    for piece in pieces:
        _land(folder, piece)
    stream_jobs.streaming_daily_actives(spark, folder)
    # The same session rows delivered again in a new file.
    table = pq.read_table(os.path.join(folder, "sessions.parquet", "part-000.parquet"))
    pq.write_table(table, os.path.join(folder, "sessions.parquet", "part-900.parquet"))
    result = stream_jobs.streaming_daily_actives(spark, folder)
    assert_same_rows(result, folder, feeds_sql.STREAMING_DAILY_ACTIVES_SQL)


def test_batch_store_ignores_uncommitted_rows_skips_replays_and_compacts(spark):
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("n", T.LongType())])
    store = BatchStore(tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store", schema, total=True, compact_after=3)
    rows = lambda *r: spark.createDataFrame(list(r), schema)
    found = lambda: sorted(tuple(r) for r in store.read(spark).collect())
    assert found() == []
    store.add(rows((1, 10), (2, 20)), 0)
    rows((1, 999)).write.parquet(f"{store.root}/rows/stopped")  # wrote its rows and stopped before committing
    assert found() == [(1, 10), (2, 20)]
    store.add(rows((1, 1)), 1)
    store.add(rows((1, 555)), 1)  # a replay
    assert found() == [(1, 11), (2, 20)]
    for batch in range(2, 9):
        store.add(rows((3, 1)), batch)
        assert len(store._folders(spark)) <= 3
    assert found() == [(1, 11), (2, 20), (3, 7)]
    store.add(rows((3, 100)), 4)  # a replay of a compacted batch
    assert found() == [(1, 11), (2, 20), (3, 7)]
