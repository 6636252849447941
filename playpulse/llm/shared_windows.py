"""Removal of word windows that occur more than once, counted by super-k-mers.

A window is a fixed number of words in a row. Its minimiser is the smallest hash among its short word
groups, so equal windows have equal minimisers. Neighbouring windows mostly share theirs, and travel together as
one packed string to the minimiser's bucket, where they are counted.

Most minimisers of a corpus occur once, and no window under them can repeat. Under others all runs of windows
are equal, as in exact copies, and all of them repeat. A first scan tells these apart from the mixed ones, and only
the runs of mixed minimisers are packed. Equal strings are then merged before the shuffle, so a passage with thousands of
copies arrives once, and the windows of what remains are counted exactly by their own 128-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playpulse.llm.batches import text_slices
from playpulse.llm.membership import marked, slot
from playpulse.llm.storage import stored
from playpulse.llm.word_arrays import BITMAP, Words, bitmap, has, mix, places, split_words

WINDOW = 35
#: Words of the groups whose hashes are compared.
GROUP = 10
#: Windows looked at together, however long a text is.
AT_ONCE = 1 << 19
KEYS = ("windows of words", "words of windows")


def _combined(hashed: np.ndarray, width: int) -> np.ndarray:
    """A hash of every `width` neighbours, put together from those of half as many."""
    if width == 1:
        return mix(hashed + np.uint64(1))
    half = _combined(hashed, width // 2)
    pairs = mix(half[: len(half) - width // 2] * np.uint64(0x9E3779B97F4A7C15) + half[width // 2 :])
    if width % 2 == 0:
        return pairs
    return mix(pairs[:-1] * np.uint64(31) + hashed[width - 1 :])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The place of the first smallest value among every `width` neighbours."""
    at, covered = np.arange(len(values)), 1
    while covered < width:
        step = min(covered, width - covered)
        left, right = at[:-step], at[step:]
        at = np.where(values[right] < values[left], right, left)
        covered += step
    return at


def _runs(words: Words, window: int, group: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows with one minimiser: (minimiser, hash of the run, first word, number of windows)."""
    if len(words.code) < window:
        return
    hashed, text = words.hashes(KEYS[0])[words.code], words.text
    for begin in range(0, len(hashed) - window + 1, AT_ONCE):
        part = slice(begin, begin + AT_ONCE + window - 1)
        groups, windows, owner = _combined(hashed[part], group), _combined(hashed[part], window), text[part]
        at = _least(groups, window - group + 1)
        whole = owner[: len(at)] == owner[window - 1 :]
        new = np.r_[True, (at[1:] != at[:-1]) | (owner[1 : len(at)] != owner[: len(at) - 1]) | (whole[1:] != whole[:-1])]
        start = np.flatnonzero(new)
        size = np.diff(np.r_[start, len(at)])
        start, size = start[whole[start]], size[whole[start]]
        # All windows of a run hold its minimiser, so the first and the last one cover it.
        content = mix(windows[start] * np.uint64(31) + windows[start + size - 1]) + size.astype(np.uint64)
        yield groups[at[start]], content, start + begin, size


def _shared_minimisers(docs: DataFrame, window: int, group: int) -> DataFrame:
    """(minimiser, mixed): minimisers of several runs, and whether these differ."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            for least, content, _, _ in _runs(split_words(part.column("text")), window, group):
                yield pa.RecordBatch.from_arrays([pa.array(c.view("i8")) for c in (least, content)], names=["minimiser", "content"])

    runs = docs.mapInArrow(scan, "minimiser bigint, content bigint").groupBy("minimiser")
    counted = runs.agg(F.count(F.lit(1)).alias("n"), F.min("content").alias("low"), F.max("content").alias("high"))
    return counted.where("n > 1").select("minimiser", (F.col("low") != F.col("high")).alias("mixed"))


def _super_windows(docs: DataFrame, shared: DataFrame, window: int, group: int) -> DataFrame:
    """(minimiser, packed, windows, doc_id, start): runs of shared minimisers, packed as strings if these are mixed."""
    place = F.shiftrightunsigned("minimiser", 64 - BITMAP)
    bits = [bitmap(rows.select(place)) for rows in (shared, shared.where("mixed"))]
    known = docs.sparkSession.sparkContext.broadcast(bits)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words = split_words(part.column("text"))
            ids = part.column("doc_id").to_numpy(zero_copy_only=False)
            first = np.searchsorted(words.text, np.arange(len(part)))
            for least, _, start, size in _runs(words, window, group):
                keep = has(known.value[0], places(least))
                least, start, size = least[keep], start[keep], size[keep]
                mixed, owner = has(known.value[1], places(least)), words.text[start]
                width = size[mixed] + window - 1
                strings = _texts(words, _ranges(start[mixed], width), width).cast(pa.string())
                packed = strings.take(pa.array(np.cumsum(mixed) - 1, mask=~mixed))
                columns = [pa.array(least.view("i8")), packed, *map(pa.array, (size, ids[owner], start - first[owner]))]
                yield pa.RecordBatch.from_arrays(columns, names=["minimiser", "packed", "windows", "doc_id", "start"])

    return docs.mapInArrow(pack, "minimiser bigint, packed string, windows bigint, doc_id bigint, start bigint")


def _texts(words: Words, chosen: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The chosen words as texts of so many words each, joined by spaces."""
    lists = pa.LargeListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)]), words.known.take(pa.array(words.code[chosen])))
    return pc.binary_join(lists, pa.scalar(b" ", pa.large_binary())).cast(pa.large_string())


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The whole numbers from each start on, in a row."""
    return np.repeat(start - (np.cumsum(size) - size), size) + np.arange(int(size.sum()))


def _windows(packs: DataFrame, window: int) -> DataFrame:
    """(high, low, doc_id, start): every window of the packed strings by its hash."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "packed"):
            words = split_words(part.column("packed"))
            size = part.column("windows").to_numpy()
            first = np.searchsorted(words.text, np.arange(len(part)))
            at, inner = _ranges(first, size), _ranges(np.zeros_like(size), size)
            high, low = (_combined(words.hashes(key)[words.code], window)[at].view("i8") for key in KEYS)
            owner = np.repeat(np.arange(len(part)), size)
            ids, start = (part.column(name).to_numpy()[owner] for name in ("doc_id", "start"))
            columns = [pa.array(column) for column in (high, low, ids, start + inner)]
            yield pa.RecordBatch.from_arrays(columns, names=["high", "low", "doc_id", "start"])

    return packs.mapInArrow(unpack, "high bigint, low bigint, doc_id bigint, start bigint")


def shared_places(docs: DataFrame, window: int = WINDOW, group: int = GROUP) -> DataFrame:
    """(doc_id, starts, stops): words of `docs` (doc_id, text) covered by windows that occur more than once."""
    shared = stored(_shared_minimisers(docs, window, group), "minimisers")
    found = stored(_super_windows(docs, shared, window, group), "super-windows")
    covered = F.col("start") + F.col("windows") + window - 1
    copies = found.join(shared.where("NOT mixed"), "minimiser", "left_semi").select("doc_id", "start", covered.alias("stop"))
    packs = stored(
        found.where("packed IS NOT NULL")
        .groupBy("minimiser", "packed", "windows")
        .agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("doc_id"), F.min("start").alias("start")),
        "packed-windows",
    )
    # All windows of a string that occurs again do so too.
    key = {"one": F.xxhash64("packed"), "two": F.xxhash64(F.reverse("packed"))}
    again = packs.where("n > 1").select("minimiser", *[column.alias(name) for name, column in key.items()])
    whole = found.where("packed IS NOT NULL").withColumns(key).join(again, ["minimiser", *key], "left_semi")
    whole = whole.select("doc_id", "start", covered.alias("stop"))
    # Any other string occurs once, so its document and start are known; single windows of it may still occur elsewhere.
    counted = _windows(packs, window).groupBy("high", "low").agg(F.count(F.lit(1)).alias("n"))
    repeated = stored(counted.where("n > 1").select("high", "low"), "repeated-windows")
    single = _windows(packs.where("n = 1"), window)
    single = marked(single, slot("high"), repeated, slot("high")).where("marked").join(repeated, ["high", "low"], "left_semi")
    single = single.select("doc_id", "start", (F.col("start") + window).alias("stop"))
    places = copies.unionByName(whole).unionByName(single)
    return stored(_merged(places), "shared-places", done=[shared, found, packs, repeated])


def _merged(places: DataFrame) -> DataFrame:
    """(doc_id, starts, stops): overlapping places of a document as one."""
    before = Window.partitionBy("doc_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    until_here = Window.partitionBy("doc_id").orderBy("start").rowsBetween(Window.unboundedPreceding, 0)
    apart = F.col("start") > F.coalesce(F.max("stop").over(before), F.lit(-1))
    spans = places.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(until_here))
    merged = spans.groupBy("doc_id", "span").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    return merged.groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))


def without_shared_windows(docs: DataFrame, window: int = WINDOW, text: bool = False) -> DataFrame:
    """Per document: doc_id, n_words, n_removed, kept_sha256, and the kept words if `text` asks for them.

    `docs` has the columns doc_id (unique whole numbers) and text. Words lie between ASCII white space; a missing text
    has none. A word goes if any window of `window` words over it occurs elsewhere, in another document or in
    its own; all copies go, and windows are judged on the input. Kept words are joined by one space. Texts
    shorter than a window stay whole, other columns are left out, and an empty table gives no rows.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    spans = shared_places(rows, window, min(GROUP, window))
    schema = "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string" + ", kept string" * text

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words = split_words(part.column("text"))
            bounds = np.searchsorted(words.text, np.arange(len(part) + 1))
            stay = np.ones(len(words.code), bool)
            for i, (starts, stops) in enumerate(zip(part.column("starts"), part.column("stops"))):
                if starts.is_valid:
                    for start, stop in zip(starts.values.to_numpy(), stops.values.to_numpy()):
                        stay[bounds[i] + start : bounds[i] + stop] = False
            kept = np.flatnonzero(stay)
            sizes = np.diff(np.searchsorted(kept, bounds))
            out = _texts(words, kept, sizes).to_pylist()
            digests = [hashlib.sha256(t.encode()).hexdigest() for t in out]
            columns = [np.diff(bounds), np.diff(bounds) - sizes, digests] + [out] * text
            names = ["n_words", "n_removed", "kept_sha256"] + ["kept"] * text
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, columns)], names=["doc_id", *names])

    none = F.lit(None).cast("array<bigint>")
    split = marked(rows, slot("doc_id"), spans, slot("doc_id"))
    untouched = split.where("NOT marked").select("doc_id", "text", none.alias("starts"), none.alias("stops"))
    touched = split.where("marked").select("doc_id", "text").join(spans, "doc_id", "left")
    return untouched.unionByName(touched).mapInArrow(cut, schema)
