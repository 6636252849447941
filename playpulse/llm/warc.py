"""WARC archives: a deterministic sharded writer and a streaming reader.

Records are dealt out by ranges of their ids and sorted, so the same pages give
the same files, byte for byte, however often a task runs. Each task
writes under a temporary name, starts a new file once the compressed size
reaches a bound, and renames a file when it is complete. The manifest lists the
complete files and is written last; readers take only files it names.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.llm.membership import marked, slot
from playpulse.llm.storage import stored, work_folder

FILE_BYTES = 64 << 20
#: A payload shorter than this is always written in full.
SHORTEST_REVISIT = 100
#: Bytes of pages for which an archive gets another shard, once every partition of a shuffle has one.
SHARD_BYTES = 256 << 20
#: Ids sampled for each shard to find the range bounds.
SAMPLE = 64

_MANIFEST = "file string, records bigint, bytes bigint, sha256 string"
_RECORD = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


def _record(page_id: int, url: str | None, payload: bytes, size: int, digest: str, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    body = http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or f'urn:page:{page_id}', safe=':/?#[]@!$&()*+,;=%~')}",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha256:{digest}",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(body).hexdigest()}",
        f"Content-Length: {len(body)}",
    ]
    if refers_to is not None:
        head[2:2] = [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <urn:page:{refers_to}>",
        ]
    plain = "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"
    return gzip.compress(plain, compresslevel=6, mtime=0)


def _with_first_page(pages: DataFrame) -> DataFrame:
    """Each page with its payload digest and the page that it revisits, if any."""
    first = stored(
        pages.where(F.length("payload") >= SHORTEST_REVISIT)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select(F.col("digest").alias("_digest"), "first_id"),
        "payload-groups",
    )
    again = F.when(F.col("first_id") != F.col("page_id"), F.col("first_id"))
    links = pages.select("page_id", "digest").join(first, F.col("digest") == F.col("_digest"))
    links = links.select(F.col("page_id").alias("_page"), again.alias("refers_to")).where("refers_to IS NOT NULL")
    links = stored(links, "revisits")
    split = marked(pages, slot("page_id"), links, slot("_page"))  # most pages revisit nothing and skip the join
    alone = split.where("NOT marked").withColumn("refers_to", F.lit(None).cast("bigint"))
    again = split.where("marked").join(links, F.col("page_id") == F.col("_page"), "left").drop("_page")
    return alone.unionByName(again).drop("marked")


def write_archives(
    pages: DataFrame,
    folder: str,
    shards: int,
    date: str = "2000-01-01T00:00:00Z",
    file_bytes: int = FILE_BYTES,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write one record for each page to new WARC files in `folder`; return the manifest.

    Of equal payloads of 100 or more bytes the page with the smallest id holds
    the content and the others refer to it. A missing page counts as empty; a
    missing URL is written as the page's own URN. Ids must be whole numbers; a
    repeated id gives a record for each of its rows. `folder` is any place that Spark and pyarrow both reach.
    """
    rows = pages.select(
        F.col(id_column).cast("bigint").alias("page_id"),
        F.col(url_column).alias("url"),
        F.encode(F.coalesce(F.col(html_column), F.lit("")), "UTF-8").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    picked = rows.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(shards * SAMPLE).collect()
    sample = sorted(r["page_id"] for r in picked if r["page_id"] is not None)
    bounds = sorted({sample[i * len(sample) // shards] for i in range(1, shards)}) if sample else []
    shard = F.size(F.filter(F.array(*[F.lit(b).cast("bigint") for b in bounds]), lambda b: b <= F.col("page_id")))
    dealt = (
        _with_first_page(rows)
        .withColumn("shard", F.greatest(shard, F.lit(0)) if bounds else F.lit(0))
        .withColumn("size", F.length("payload").cast("bigint"))
        .withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")))
        .repartitionById(shards, F.col("shard").cast("int"))
        .sortWithinPartitions("shard", "page_id", "url", "digest")
        .select("shard", "page_id", "url", "payload", "size", "digest", "refers_to")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        files, root = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        attempt = uuid.uuid4().hex
        files.create_dir(f"{root}/incomplete", recursive=True)
        state: dict = {"shard": None, "out": None}
        finished = []

        def finish() -> None:
            if state["out"] is not None:
                state["out"].close()
                files.move(state["temporary"], f"{root}/{state['name']}")
                finished.append((state["name"], state["records"], state["bytes"], state["sum"].hexdigest()))
                state["out"] = None

        for batch in batches:
            for row in (r for i in range(0, len(batch), 64) for r in batch.slice(i, 64).to_pylist()):
                if row["shard"] != state["shard"]:
                    finish()
                    state |= {"shard": row["shard"], "number": 0}
                if state["out"] is None:
                    name = f"pages-{row['shard']:05d}-{state['number']:05d}.warc.gz"
                    temporary = f"{root}/incomplete/{attempt}-{name}"
                    state |= {"name": name, "temporary": temporary, "out": files.open_output_stream(temporary, compression=None)}
                    state |= {"records": 0, "bytes": 0, "sum": hashlib.sha256(), "number": state["number"] + 1}
                record = _record(row["page_id"], row["url"], row["payload"] or b"", row["size"], row["digest"], row["refers_to"], date)
                state["out"].write(record)
                state["sum"].update(record)
                state["records"] += 1
                state["bytes"] += len(record)
                if state["bytes"] >= file_bytes:
                    finish()
        finish()
        yield pa.RecordBatch.from_pylist(
            [dict(zip(("file", "records", "bytes", "sha256"), f)) for f in finished],
            schema=pa.schema([("file", pa.string()), ("records", pa.int64()), ("bytes", pa.int64()), ("sha256", pa.string())]),
        )

    dealt.mapInArrow(write, _MANIFEST).write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema(_MANIFEST).parquet(f"{folder}/manifest")


def _records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC headers, HTTP headers and payload of each record, one record in memory at a time."""
    fields = lambda lines: dict(line.rstrip("\r\n").split(": ", 1) for line in lines)
    while first := stream.readline():
        if not first.strip():
            continue
        lines = []
        while (line := stream.readline()).strip():
            lines.append(line.decode())
        head = fields(lines)
        http, _, payload = stream.read(int(head["Content-Length"])).partition(b"\r\n\r\n")
        yield head, fields(http.decode().split("\r\n")[1:]), payload


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the files in the manifest, with digests checked on the content."""
    manifest = spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        files, root = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        number = lambda urn: int(urn.strip("<>").rpartition(":")[2])
        names = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
        schema = pa.schema(list(zip(names, (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()))))
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows = []
                with files.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                    for head, http, payload in _records(stream):
                        digest = head["WARC-Payload-Digest"].partition(":")[2]
                        kind = head["WARC-Type"]
                        if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
                            raise ValueError(f"{name}: the payload of {head['WARC-Record-ID']} does not match its digest")
                        refers = head.get("WARC-Refers-To")
                        rows.append((number(head["WARC-Record-ID"]), int(http["Content-Length"]), digest, kind, refers and number(refers)))
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema=schema)

    return manifest.select("file").repartition(max(1, spark.sparkContext.defaultParallelism), "file").mapInArrow(read, _RECORD)


def archive_round_trip(pages: DataFrame, shards: int | None = None) -> DataFrame:
    """Write `pages` to archives in the shared folder and read every record back."""
    spark = pages.sparkSession
    folder = work_folder(spark, "archives")
    if shards is None:
        size = pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0
        shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // SHARD_BYTES))
    write_archives(pages, folder, shards)
    return read_archives(spark, folder)
