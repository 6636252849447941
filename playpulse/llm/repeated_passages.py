"""Removal of passages that the corpus holds already, exact to the byte.

A byte goes if some string of LENGTH bytes that covers it also starts earlier:
in a document with a smaller id, or further up in the same one.

Every such string has an anchor, the smallest hash among its GRAM-byte pieces, and
equal strings have equal anchors at equal places. Neighbouring strings
mostly share their anchor, so a text falls into short runs of strings. The work narrows in three
scans: which anchors occur again, which runs are equal as a whole, and what the text
of the other runs of such anchors is. Single strings are compared only where the bytes that
PART neighbouring strings have in common occur again, around the ends of repeated passages. What a
scan must recognise is sent to it as a bitmap of fixed size; a collision there costs
time but changes nothing, since matches are decided by 128 bits of hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playpulse.llm.batches import text_slices
from playpulse.llm.storage import stored

LENGTH, GRAM, PART = 100, 32, 8
#: Bits of the bitmaps of anchors, as a power of two: 16 MB.
BITMAP = 27
#: Bytes of text hashed at once; the hashes take about a hundred times as much memory.
SLICE = 1 << 20


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _hashes(data: np.ndarray) -> tuple[dict[int, np.ndarray], np.ndarray]:
    """Hashes of all pieces of 1, 2, 4 ... 64 bytes, and of all strings of LENGTH bytes."""
    count = len(data) - LENGTH + 1
    hashed, width = {1: _mix(data.astype(np.uint64) + np.uint64(1))}, 1
    while width < 64:
        shorter = hashed[width]
        hashed[2 * width] = _mix(shorter[:-width] * np.uint64(0x9E3779B97F4A7C15) + shorter[width:])
        width *= 2
    return hashed, _mix(hashed[64][:count] * np.uint64(31) + hashed[32][64 : 64 + count]) + hashed[4][96 : 96 + count]


def _runs(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of strings with one anchor: (anchor, its place, text, start, count), and the hashes of all strings.

    `data` holds texts in a row that end at `ends`; starts are places in `data`.
    """
    count = len(data) - LENGTH + 1
    none = np.zeros(0, "i8")
    if count <= 0:
        return none.astype(np.uint64), none, none, none, none, none.astype(np.uint64)
    hashed, strings = _hashes(data)
    least = _mix(hashed[GRAM] ^ np.uint64(0x5851F42D4C957F2D))
    at = np.arange(len(least), dtype="i4")
    steps, covered = [], 1
    while covered < LENGTH - GRAM + 1:
        steps.append(min(covered, LENGTH - GRAM + 1 - covered))
        covered += steps[-1]
    for step in steps:
        later = least[step:] < least[:-step]
        least, at = np.where(later, least[step:], least[:-step]), np.where(later, at[step:], at[:-step])
    text = np.searchsorted(ends, np.arange(count), side="right")
    whole = np.arange(count) + LENGTH <= ends[np.minimum(text, len(ends) - 1)]
    new = np.r_[True, (at[1:] != at[:-1]) | (whole[1:] != whole[:-1]) | (text[1:] != text[:-1])]
    start = np.flatnonzero(new)
    size = np.diff(np.r_[start, count])
    keep = whole[start]
    start, size = start[keep], size[keep]
    return least[start], at[start].astype("i8"), text[start], start, size, strings


def _mark(ids: np.ndarray, start: np.ndarray) -> np.ndarray:
    """A hash of a run's place."""
    return _mix(_mix(ids.astype(np.uint64)) + start.astype(np.uint64))


def _scan(docs: DataFrame, schema: str, rows: Callable[..., pa.RecordBatch]) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, size=SLICE):
            texts = [t.encode() for t in part.column("text").to_pylist()]
            ends = np.cumsum([len(t) for t in texts])
            ids = part.column("doc_id").to_numpy(zero_copy_only=False)
            data = np.frombuffer(b"".join(texts), np.uint8)
            yield rows(data, ids, ends, *_runs(data, ends))

    return docs.mapInArrow(scan, schema)


def _bitmap(anchors: DataFrame) -> np.ndarray:
    """Bits of the anchors' leading BITMAP bits; at most 2^BITMAP bits reach the driver."""
    slot = F.shiftrightunsigned("anchor", 64 - BITMAP) + 1
    rows = (
        anchors.select(F.bitmap_bucket_number(slot).alias("bucket"), F.bitmap_bit_position(slot).alias("position"))
        .groupBy("bucket")
        .agg(F.bitmap_construct_agg("position").alias("bits"))
        .toLocalIterator()
    )
    bits = np.zeros((1 << BITMAP) // 8, np.uint8)
    for row in rows:
        first = (row["bucket"] - 1) * 4096
        bits[first : first + 4096] = np.frombuffer(row["bits"], np.uint8)
    return bits


def _has(bits: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    slot = (anchors >> np.uint64(64 - BITMAP)).astype("i8")
    return (bits[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)


def _marks(places: DataFrame) -> DataFrame:
    """The hashes of places (doc_id, start), as column `anchor`."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            ids, start = (part.column(name).to_numpy(zero_copy_only=False) for name in ("doc_id", "start"))
            yield pa.RecordBatch.from_arrays([pa.array(_mark(ids, start).view("i8"))], names=["anchor"])

    return places.mapInArrow(mark, "anchor bigint")


def _each_string(part: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """For every string of the runs in `part`: its run, its number there, its hash, and that of its core.

    Counted from the anchor, strings are taken in parts of PART neighbours. The core is what the strings of a part have
    in common, so equal strings have equal cores.
    """
    size, anchor = part.column("size").to_numpy(), part.column("at").to_numpy()
    hashed, strings = _hashes(np.frombuffer(b"".join(part.column("text").to_pylist()), np.uint8))
    run = np.repeat(np.arange(len(size)), size)
    number = np.arange(len(run)) - np.repeat(np.cumsum(size) - size, size)
    place = np.repeat(np.cumsum(size + LENGTH - 1) - (size + LENGTH - 1), size) + number
    core = place + (anchor[run] - number) % PART
    return run, number, strings[place], _mix(hashed[64][core] * np.uint64(31) + hashed[32][core + LENGTH - PART + 1 - 32])


def _equal_strings(runs: DataFrame) -> DataFrame:
    """(doc_id, start, stop) of strings in `runs` (anchor, at, doc_id, start, size, text) that an earlier run holds too."""

    def cores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            run, _, _, core = _each_string(part)
            new = np.r_[True, (core[1:] != core[:-1]) | (run[1:] != run[:-1])][: len(core)]
            yield pa.RecordBatch.from_arrays([pa.array(core[new].view("i8"))], names=["anchor"])

    again = runs.mapInArrow(cores, "anchor bigint").groupBy("anchor").count().where("count > 1")
    known = runs.sparkSession.sparkContext.broadcast(_bitmap(again))

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            run, number, string, core = _each_string(part)
            keep = _has(known.value, core)
            run, number, string = run[keep], number[keep], string[keep]
            anchor, ids, start = (part.column(name).to_numpy()[run] for name in ("anchor", "doc_id", "start"))
            columns = [pa.array(c) for c in (anchor, string.view("i8"), ids, start + number)]
            yield pa.RecordBatch.from_arrays(columns, names=["anchor", "string", "doc_id", "start"])

    strings = runs.mapInArrow(single, "anchor bigint, string bigint, doc_id bigint, start bigint")
    strings = stored(strings, "strings", done=[runs])
    firsts = strings.groupBy("anchor", "string").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "start")).alias("first"))
    firsts = stored(firsts.where("n > 1").drop("n"), "first-strings")
    later = strings.join(firsts, ["anchor", "string"]).where(_LATER)
    return later.select("doc_id", "start", (F.col("start") + LENGTH).alias("stop"))


#: Whether a row isn't the first of its kind.
_LATER = "doc_id != first.doc_id OR start != first.start"


def repeated_places(docs: DataFrame) -> DataFrame:
    """(doc_id, start, stop): bytes of `docs` (doc_id, text) covered by strings that start earlier too."""
    context = docs.sparkSession.sparkContext

    def anchors(data, ids, ends, anchor, at, text, start, size, strings):
        value, count = np.unique(anchor, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(value.view("i8")), pa.array(count)], names=["anchor", "n"])

    seen = _scan(docs, "anchor bigint, n bigint", anchors).groupBy("anchor").agg(F.sum("n").alias("n"))
    again = context.broadcast(_bitmap(seen.where("n > 1")))

    def runs(data, ids, ends, anchor, at, text, start, size, strings):
        keep = _has(again.value, anchor)
        anchor, text, start, size = anchor[keep], text[keep], start[keep], size[keep]
        block = _mix(strings[start] * np.uint64(31) + strings[start + size - 1]) + size.astype(np.uint64)
        columns = [anchor.view("i8"), block.view("i8"), ids[text], start - np.r_[0, ends][text], size]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor", "block", "doc_id", "start", "size"])

    found = stored(_scan(docs, "anchor bigint, block bigint, doc_id bigint, start bigint, size bigint", runs), "runs")
    first = F.min(F.struct("doc_id", "start")).alias("first")
    blocks = stored(found.groupBy("anchor", "block").agg(F.count(F.lit(1)).alias("n"), first), "run-groups")
    # Only runs that differ from others of their anchor may still hold equal strings, and one of each kind will do.
    mixed = blocks.groupBy("anchor").count().where("count > 1").select("anchor")
    edges = context.broadcast(_bitmap(_marks(blocks.join(mixed, "anchor", "left_semi").select("first.*"))))
    equal = stored(blocks.where("n > 1").drop("n"), "equal-runs", done=[blocks])
    whole = found.join(equal, ["anchor", "block"]).where(_LATER)
    whole = whole.select("doc_id", "start", (F.col("start") + F.col("size") + LENGTH - 1).alias("stop"))
    whole = stored(whole, "later-runs", done=[found, equal])

    def texts(data, ids, ends, anchor, at, text, start, size, strings):
        keep = _has(edges.value, _mark(ids[text], start - np.r_[0, ends][text]))
        anchor, at, text, start, size = anchor[keep], at[keep], text[keep], start[keep], size[keep]
        held = [data[a:b].tobytes() for a, b in zip(start, start + size + LENGTH - 1)]
        columns = [anchor.view("i8"), at - start, ids[text], start - np.r_[0, ends][text], size, pa.array(held, pa.binary())]
        names = ["anchor", "at", "doc_id", "start", "size", "text"]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    schema = "anchor bigint, at bigint, doc_id bigint, start bigint, size bigint, text binary"
    return whole.unionByName(_equal_strings(stored(_scan(docs, schema, texts), "run-texts")))


def without_repeats(docs: DataFrame, text: bool = False, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256, and the kept bytes if asked.

    Texts are taken as UTF-8 bytes, a missing one as empty, and matches never
    cross documents. Overlapping matches count, and all are judged on the input, not on what
    is left of it. Ids are unique whole numbers.
    """
    rows = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    places = stored(repeated_places(rows), "repeated-places")
    spans = places.groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))
    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string" + ", kept binary" * text

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            out = []
            for i in range(len(part)):
                data = (part.column("text")[i].as_py()).encode()
                change = np.zeros(len(data) + 1, "i8")
                if part.column("starts")[i].is_valid:
                    np.add.at(change, part.column("starts")[i].values.to_numpy(), 1)
                    np.add.at(change, part.column("stops")[i].values.to_numpy(), -1)
                gone = np.cumsum(change)[:-1] > 0
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                spans = int((np.diff(np.r_[0, gone.astype("i1")]) == 1).sum())
                out.append((len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()] + [pa.binary()] * text
            columns = [pa.array([row[k] for row in out], kind) for k, kind in enumerate(kinds)]
            names = ["n_bytes", "n_removed", "n_spans", "kept_sha256"] + ["kept"] * text
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], names=["doc_id", *names])

    return rows.join(spans, "doc_id", "left").mapInArrow(cut, schema)
