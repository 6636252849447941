"""Near-duplicate texts by dart-throwing weighted MinHash.

A text is the multiset of its five-word shingles. Darts fall on every unit of a
shingle's weight in order of their rank, at places that depend only on the
shingle, and each hits one coordinate of the signature. A text keeps the
earliest dart of each coordinate, so two texts agree on a coordinate with the
probability of their weighted Jaccard similarity. The number of darts that must be
looked at does not grow with the length of the text.

Texts that agree on a band of coordinates share a bucket. No bucket is
expanded into all of its pairs: its members are compared with a few pivots
first, and then only the members outside the bucket's largest component are
compared with the rest of it. Any link that is still missing has such a
member at one end, so none is lost. Similarities are computed on the whole shingle sets.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playpulse.llm.batches import text_slices
from playpulse.llm.blocks import BLOCK, block_pairs, meeting
from playpulse.llm.components import components
from playpulse.llm.membership import possible_members
from playpulse.llm.storage import stored

WORDS, SIMILARITY = 5, 0.8
#: At a similarity of 0.8, 24 bands of 5 coordinates miss one pair in 13,000.
BANDS, ROWS = 24, 5
#: The bands use half of the coordinates; all of them serve to estimate a similarity.
COORDINATES = 2 * BANDS * ROWS
#: Darts expected for each text; enough to hit every coordinate of about 19 texts in 20 at once.
DARTS = int(COORDINATES * (np.log(COORDINATES) + 3))
#: Bits kept of each coordinate, and coordinates that may differ in them before two
#: texts of one bucket are compared in full. At a similarity of 0.8, 45 differ on average and more than 68 in one pair of 10,000.
BITS, DIFFERING = 4, 68
#: Members up to which a bucket's remaining pairs are listed; larger ones are compared in blocks.
SMALL = 32
#: Members of a bucket that the others are compared with in one round.
PIVOTS = 8
#: Pivots of all its buckets together that a text is compared with in later rounds; in the first one it is 1.
NEXT_PIVOTS = 3


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_units(texts: pa.Array, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the weighted shingles of all texts in a row, sorted within each text, and their number by text.

    Words are split at white space and compared in lower case. The n-th occurrence of a
    shingle is a unit of its own. A text of fewer words has one shingle.
    """
    split = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts)))
    coded = split.flatten().dictionary_encode()
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    tokens = hashes[coded.indices.to_numpy()]
    sizes = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype("i8")
    empty = pc.equal(pc.utf8_length(pc.utf8_trim_whitespace(texts)), 0).to_numpy(zero_copy_only=False)
    starts = np.cumsum(sizes) - sizes
    units = np.where(empty, 0, np.maximum(sizes - words + 1, 1))
    text = np.repeat(np.arange(len(sizes)), units)
    first = starts[text] + np.arange(len(text)) - np.repeat(np.cumsum(units) - units, units)
    last = (starts + sizes)[text]
    shingles = np.zeros(len(text), np.uint64)
    for i in range(words):
        inside = first + i < last
        word = tokens[np.minimum(first + i, len(tokens) - 1)] if len(tokens) else shingles
        shingles = _mix(shingles * np.uint64(31) + np.where(inside, word, np.uint64(i + 1)))
    order = np.lexsort((shingles, text))
    shingles = shingles[order]
    new = np.r_[True, (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])][: len(text)]
    at = np.arange(len(text))
    occurrence = at - np.maximum.accumulate(np.where(new, at, 0))
    return _mix(shingles + occurrence.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), units


def signatures(units: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The earliest dart on each coordinate, for every text (a row of zeros without shingles)."""
    found = np.zeros((len(sizes), COORDINATES), np.uint32)
    pending, reach = np.flatnonzero(sizes), float(DARTS)
    starts = np.cumsum(sizes) - sizes
    while len(pending):
        own = sizes[pending]
        row = np.repeat(np.arange(len(pending)), own)
        unit = units[np.repeat(starts[pending], own) + np.arange(len(row)) - np.repeat(np.cumsum(own) - own, own)]
        limit = (reach / own)[row]
        rank = np.zeros(len(row))
        best = np.full(len(pending) * COORDINATES, np.uint64(2**64 - 1))
        throw = 0
        while len(row):
            throw += 1
            dart = _mix(unit + np.uint64(throw * 0xD1342543DE82EF95 % 2**64))
            rank = rank - np.log(((dart >> np.uint64(11)).astype("f8") + 0.5) * 2.0**-53)
            near = rank < limit
            row, unit, limit, rank, dart = (x[near] for x in (row, unit, limit, rank, dart))
            mark = _mix(dart)
            place = row * COORDINATES + (mark >> np.uint64(32)).astype("i8") % COORDINATES
            value = rank.astype("f4").view(np.uint32).astype(np.uint64) << np.uint64(32) | mark & np.uint64(0xFFFFFFFF)
            np.minimum.at(best, place, value)
        best = best.reshape(len(pending), COORDINATES)
        full = (best != np.uint64(2**64 - 1)).all(axis=1)
        found[pending[full]] = best[full].astype(np.uint32)
        pending, reach = pending[~full], reach * 2
    return found


def _sketches(docs: DataFrame) -> DataFrame:
    """(id, content, bands, marks, units) of each text.

    `content` is a hash of the whole shingle multiset, `bands` has one hash for each band, `marks` some bits of
    each coordinate by bit, and `units` the sorted shingles.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            units, sizes = shingle_units(part.column("text"))
            found = signatures(units, sizes)
            padded = np.pad(found, ((0, 0), (0, -COORDINATES % 64)))
            planes = np.stack([np.packbits(padded >> bit & 1, axis=1) for bit in range(BITS)], axis=1)
            marks = found[:, : BANDS * ROWS].astype(np.uint64).reshape(-1, BANDS, ROWS)
            bands = np.zeros(marks.shape[:2], np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for i in range(ROWS):
                bands = _mix(bands * np.uint64(31) + marks[:, :, i])
            ends = np.cumsum(sizes)
            small = (units >> np.uint64(32)).astype(np.uint32)
            text = np.repeat(np.arange(len(sizes)), sizes)
            small = small[np.lexsort((small, text))]
            contents = [
                xxhash.xxh3_128_hexdigest(np.sort(units[a:b]).tobytes()) if b > a else None
                for a, b in zip(ends - sizes, ends)
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"),
                    pa.array(contents, pa.string()),
                    pa.FixedSizeListArray.from_arrays(pa.array(bands.view("i8").ravel()), BANDS).cast(pa.list_(pa.int64())),
                    pa.array(list(planes.reshape(len(sizes), -1).view("i8")), pa.list_(pa.int64())),
                    pa.array([small[a:b].tobytes() for a, b in zip(ends - sizes, ends)], pa.binary()),
                ],
                names=["id", "content", "bands", "marks", "units"],
            )

    return docs.mapInArrow(sketch, "id bigint, content string, bands array<bigint>, marks array<bigint>, units binary")


def similar_pairs(pairs: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """Those of `pairs` (a, b) whose weighted Jaccard similarity is high enough."""
    side = lambda name: possible_members(sketches.select("id", "units"), "id", pairs.select(name)).toDF(name, f"units_{name}")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = zip(batch.column("units_a"), batch.column("units_b"))
            load = lambda value: np.frombuffer(value.as_buffer(), np.uint32)
            kept = [_alike(load(a), load(b), similarity) for a, b in sets]
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(compare, "b bigint, a bigint").select("a", "b")


def _pivot_pairs(placed: DataFrame, turn: int) -> DataFrame:
    """(id, pivot): the texts of other components that each text is compared with in round `turn`.

    A text's buckets mostly hold the same large group, so a few pivots of them all will do. They are
    chosen before anything is expanded into pairs. `placed` has the columns bucket, id and component.
    """
    member = F.struct("id", "component")
    seeds = range(turn * PIVOTS, turn * PIVOTS + (PIVOTS if turn else 1))
    pivots = placed.groupBy("bucket").agg(
        F.array(*[F.min_by(member, F.xxhash64("id", F.lit(seed))) for seed in seeds]).alias("pivots")
    )
    others = F.filter(F.array_distinct("pivots"), lambda p: p["component"] != F.col("component"))
    ranked = F.transform(others, lambda p: F.struct(F.xxhash64(p["id"]).alias("mark"), p["id"].alias("pivot")))
    offered = placed.join(pivots, "bucket").select("id", ranked.alias("offered")).where(F.size("offered") > 0)
    best = F.sort_array(F.array_distinct(F.flatten(F.collect_list("offered"))))
    chosen = offered.groupBy("id").agg(F.slice(best, 1, NEXT_PIVOTS if turn else 1).alias("best"))
    return chosen.select("id", F.explode("best.pivot").alias("pivot"))


def _linked(buckets: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """(id, component) of all texts that are linked within `buckets` (bucket, id).

    Each round compares the members of every bucket with a few pivots from
    other components, which joins most of a large group at a cost in proportion to its
    size. Once that leaves no more pairs than a block or so for each member, or stops helping, the members outside
    the largest component are compared with all others.
    """
    work = tried = None
    placed = buckets.withColumn("component", F.col("id"))
    groups = placed.select("id", "component").where("false")
    for turn in itertools.count():
        pairs = _pivot_pairs(placed, turn)
        tried, groups = _compare(pairs.toDF("x", "y"), groups, tried, sketches, similarity)
        placed = stored(
            buckets.join(groups, "id", "left").select("bucket", "id", F.coalesce("component", "id").alias("component")), "placed"
        )
        largest = (
            placed.groupBy("bucket", "component")
            .count()
            .groupBy("bucket")
            .agg(
                F.max_by("component", F.struct("count", "component")).alias("largest"),
                F.sum("count").alias("size"),
                F.max("count").alias("most"),
            )
            .where("most < size")
        )
        largest = stored(largest, "open-buckets")
        left = largest.agg(F.sum("size").alias("members"), F.sum(F.col("size") * (F.col("size") - F.col("most"))).alias("pairs")).first()
        if not left["pairs"]:
            return groups
        placed = stored(placed.join(largest.select("bucket", "largest", "size"), "bucket"), "open-members")
        buckets = placed.select("bucket", "id")
        if left["pairs"] <= BLOCK * left["members"] or (work is not None and left["pairs"] > work / 2):
            break
        work = left["pairs"]
    small, large = placed.where(F.col("size") <= SMALL), placed.where(F.col("size") > SMALL)
    outside = small.where("component != largest").select("bucket", F.col("id").alias("y"), F.col("component").alias("other"))
    rest = small.join(outside, "bucket").where("component != other AND (component = largest OR id < y)")
    _, groups = _compare(rest.select(F.col("id").alias("x"), "y"), groups, tried, sketches, similarity)
    return _joined(groups, _links_in_blocks(large, sketches, similarity))


def _links_in_blocks(members: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) between components within crowded buckets (bucket, id, component, largest, size).

    Each block returns a link only where it joins two groups that its earlier links have not joined, so
    a large group of near copies gives one link for each component, not one for each pair.
    """

    def compare(table: pa.Table) -> pa.Table:
        column = lambda name: table.column(name).to_numpy()
        ids, component, outside = column("id"), column("component"), column("component") != column("largest")
        one, other = meeting(table.column("left")[0].as_py(), table.column("right")[0].as_py(), column("side"))
        marks = np.array(table.column("marks").to_pylist(), "i8").view(np.uint64).reshape(len(ids), BITS, -1)
        differing = np.zeros((len(one), len(other)), "i8")
        for word in range(marks.shape[2]):
            either = np.zeros(differing.shape, np.uint64)
            for bit in range(BITS):
                either |= marks[one, bit, word][:, None] ^ marks[other, bit, word][None, :]
            differing += np.bitwise_count(either)
        near = (outside[one][:, None] | outside[other][None, :]) & (differing <= DIFFERING)
        units = [np.frombuffer(u, np.uint32) for u in table.column("units").to_pylist()]
        links, group = [], component.copy()
        for i in np.flatnonzero(near.any(axis=1)):
            x, left = one[i], other[near[i]]
            while len(left := left[group[left] != group[x]]):
                y, left = left[0], left[1:]
                if _alike(units[x], units[y], similarity):
                    links.append((ids[x], ids[y]))
                    group[group == group[y]] = group[x]
        return pa.table({"a": pa.array([min(p) for p in links], pa.int64()), "b": pa.array([max(p) for p in links], pa.int64())})

    content = possible_members(sketches.select("id", "marks", "units"), "id", members.select("id"))
    dealt = block_pairs(members.join(content, "id"), "bucket").groupBy("bucket", "left", "right")
    return dealt.applyInArrow(compare, "a bigint, b bigint")


def _alike(a: np.ndarray, b: np.ndarray, similarity: float) -> bool:
    """Whether two sorted sets of shingles are similar enough."""
    if min(len(a), len(b)) < similarity * max(len(a), len(b)):
        return False
    both = np.sort(np.concatenate([a, b]), kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    return shared >= similarity * (len(both) - shared)


def _compare(
    pairs: DataFrame, groups: DataFrame, tried: DataFrame | None, sketches: DataFrame, similarity: float
) -> tuple[DataFrame, DataFrame]:
    """Compare those of `pairs` (x, y) not tried before: all tried pairs, and the groups that result."""
    new = pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
    new = stored(new if tried is None else new.join(tried, ["a", "b"], "left_anti"), "pairs")
    return new if tried is None else tried.unionByName(new), _joined(groups, similar_pairs(new, sketches, similarity))


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """`groups` (id, component) after joining those with `links` (a, b) between them.

    Only links between groups are followed, so earlier ones are never looked at again.
    """
    for end in ("a", "b"):
        known = groups.select(F.col("id").alias(end), F.col("component").alias("known"))
        links = links.join(known, end, "left").withColumn(end, F.coalesce("known", end)).drop("known")
    links = stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a != b").distinct(), "near-links")
    if links.isEmpty():
        return groups
    joined = components(links).toDF("component", "root")
    moved = groups.join(joined, "component", "left").select("id", F.coalesce("root", "component").alias("component"))
    new = joined.join(groups.select(F.col("id").alias("component")), "component", "left_anti").toDF("id", "component")
    return stored(moved.unionByName(new), "near-groups")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: doc_id, component_id (the smallest id of its group), kept.

    Texts are linked from the given similarity of their five-word shingles, and
    groups are connected by links. Texts with equal shingles are one text in
    the search. A missing or blank text has no shingles and stands alone. Ids are unique whole numbers.
    """
    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    sketches = stored(_sketches(rows), "text-sketches")
    copies = stored(
        sketches.where("content IS NOT NULL").groupBy("content").agg(F.min("id").alias("first")), "equal-shingles"
    )
    members = stored(
        sketches.select("id", "content").join(copies, "content", "left").select("id", F.coalesce("first", "id").alias("first")),
        "text-copies",
    )
    buckets = stored(
        sketches.join(copies, sketches["id"] == copies["first"], "left_semi")
        .select("id", F.explode("bands").alias("bucket")),
        "band-rows",
    )
    shared = buckets.groupBy("bucket").agg(F.min("id").alias("x"), F.max("id").alias("y")).where("x != y").select("bucket")
    crowded = stored(buckets.join(shared, "bucket"), "shared-buckets")
    groups = _linked(crowded, sketches, similarity)
    found = members.join(groups.withColumnRenamed("id", "first"), "first", "left")
    component = F.coalesce("component", "first")
    return found.select(F.col("id").alias("doc_id"), component.alias("component_id"), (F.col("id") == component).alias("kept"))
