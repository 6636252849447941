"""Near-duplicate vectors by sorted projection passes.

In each pass every vector gets the signs of random projections as a string of
bits. Vectors with a small angle between them agree on most bits, so they tend to
stand close together in lexicographic order, and each vector is compared with a
bounded window of its neighbours. The verified pairs of all passes together
connect the groups. Large or crowded tables need more passes, so rounds of new passes follow until
several in a row join no groups. Within each group all links are then counted in blocks,
so a group that is larger than the window has none missing.

Equal vectors are one vector in the search and count with their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playpulse.llm.blocks import block_pairs, meeting
from playpulse.llm.components import components
from playpulse.llm.storage import stored

COSINE = 0.95
#: Passes in a round, bits of each, and neighbours compared.
PASSES, BITS, WINDOW = 8, 63, 48
#: The search ends after so many rounds in a row that join no groups.
QUIET_ROUNDS = 2


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors in double precision, from the bytes of equally long double vectors."""
    return np.frombuffer(b"".join(column.to_pylist()), "f8").reshape(len(column), -1)


def _unit_vectors(vectors: DataFrame) -> DataFrame:
    """(id, unit): the scaled vector as bytes, NULL if it has no direction."""

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = []
            for value in batch.column("vector"):
                plain = np.array([np.nan if x is None else x for x in value.as_py()] if value.is_valid else [], "f8")
                largest = np.abs(plain).max(initial=0.0)
                usable = np.isfinite(largest) and largest > 0
                if usable:
                    plain = plain / largest  # so that no square over- or underflows
                    plain = plain / np.linalg.norm(plain)
                units.append((plain + 0.0).tobytes() if usable else None)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(units, pa.binary())], names=["id", "unit"])

    return vectors.mapInArrow(scale, "id bigint, unit binary")


def _pass_keys(units: DataFrame, number: int) -> DataFrame:
    """Each vector once for each pass of a round, with the bits of the pass as a number: (pass, bits, id, unit)."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        weights = 1 << np.arange(BITS - 1, -1, -1, dtype="i8")
        for batch in batches:
            lengths = np.array([len(u) // 8 for u in batch.column("unit").to_pylist()])
            for width in np.unique(lengths):
                part = batch.filter(pa.array(lengths == width))
                if width not in planes:
                    planes[width] = np.random.default_rng([int(width), number]).standard_normal((int(width), PASSES * BITS))
                signs = (_matrix(part.column("unit")) @ planes[width] > 0).reshape(len(part), PASSES, BITS)
                keys = signs @ weights
                for turn in range(PASSES):
                    columns = [pa.array(np.full(len(part), turn, "i4")), pa.array(keys[:, turn])]
                    yield pa.RecordBatch.from_arrays([*columns, *part.columns], names=["turn", "bits", *part.schema.names])

    return units.mapInArrow(project, "turn int, bits bigint, id bigint, unit binary")


def _close(ids: np.ndarray, units: list[bytes], cosine: float) -> Iterator[tuple[int, int]]:
    """Pairs of rows at most WINDOW apart whose vectors are similar enough."""
    widths = np.array([len(u) for u in units])
    for width in np.unique(widths):
        at = np.flatnonzero(widths == width)
        matrix = np.frombuffer(b"".join(units[i] for i in at), "f8").reshape(len(at), -1)
        for step in range(1, min(WINDOW, len(at) - 1) + 1):
            for i in np.flatnonzero(np.einsum("ij,ij->i", matrix[:-step], matrix[step:]) >= cosine):
                yield int(ids[at[i]]), int(ids[at[i + step]])


def _window_links(keys: DataFrame, cosine: float) -> DataFrame:
    """Links (a, b) between neighbours in the order of the bits, across partition borders too."""
    keys = keys.repartitionByRange("turn", "bits", "id").sortWithinPartitions("turn", "bits", "id")

    def slide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["a", "b", "border", "unit"]
        rows = lambda a, b, border, unit: pa.RecordBatch.from_arrays(
            [pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(border, pa.int64()), pa.array(unit, pa.binary())], names=names
        )
        part, first = TaskContext.get().partitionId(), True
        ids, units = np.zeros(0, "i8"), []
        for batch in (b.slice(i, 4096) for b in batches for i in range(0, len(b), 4096)):
            ids = np.r_[ids[-WINDOW:], batch.column("id").to_numpy()]
            units = units[-WINDOW:] + batch.column("unit").to_pylist()
            found = set(_close(ids, units, cosine))
            yield rows([a for a, _ in found], [b for _, b in found], [None] * len(found), [None] * len(found))
            if first:
                head = ids[:WINDOW].tolist()
                yield rows(head, [None] * len(head), [part - 1] * len(head), units[:WINDOW])
                first = False
        tail = ids[-WINDOW:].tolist()
        yield rows(tail, [None] * len(tail), [part] * len(tail), units[-WINDOW:])

    found = stored(keys.mapInArrow(slide, "a bigint, b bigint, border bigint, unit binary"), "window-links")

    def join_border(table: pa.Table) -> pa.Table:
        ids = table.column("a").to_numpy()
        units = table.column("unit").to_pylist()
        widths = np.array([len(u) for u in units])
        pairs = []
        for width in np.unique(widths):
            at = np.flatnonzero(widths == width)
            matrix = np.frombuffer(b"".join(units[i] for i in at), "f8").reshape(len(at), -1)
            pairs += [(int(ids[at[i]]), int(ids[at[j]])) for i, j in np.argwhere(matrix @ matrix.T >= cosine) if i < j]
        return pa.table({"a": pa.array([p[0] for p in pairs], pa.int64()), "b": pa.array([p[1] for p in pairs], pa.int64())})

    borders = found.where("border IS NOT NULL").select("border", "a", "unit").groupBy("border")
    return found.where("border IS NULL").select("a", "b").unionByName(borders.applyInArrow(join_border, "a bigint, b bigint"))


def _groups(units: DataFrame, cosine: float) -> DataFrame:
    """(id, component) of all linked vectors of `units` (id, unit)."""
    groups = units.select("id", F.col("id").alias("component")).where("false")
    number = quiet = 0
    while quiet < QUIET_ROUNDS:
        links = _window_links(_pass_keys(units, number), cosine).distinct()
        for end in ("a", "b"):  # from vectors to the groups they are in already
            known = groups.select(F.col("id").alias(end), F.col("component").alias("_known"))
            links = links.join(known, end, "left").withColumn(end, F.coalesce("_known", end)).drop("_known")
        joins = stored(links.select("a", "b").where("a != b").distinct(), "vector-links")
        number += 1
        if joins.isEmpty():
            quiet += 1
        else:
            quiet = 0
            groups = components(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(joins))
    return groups


def _count_links(members: DataFrame, cosine: float) -> DataFrame:
    """(id, linked): how many vectors of its component each one is linked to, copies counted."""

    def count(table: pa.Table) -> pa.Table:
        left, right = table.column("left")[0].as_py(), table.column("right")[0].as_py()
        ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
        one, other = meeting(left, right, table.column("side").to_numpy())
        matrix = _matrix(table.column("unit"))
        near = matrix[one] @ matrix[other].T >= cosine
        if left == right:
            np.fill_diagonal(near, False)
            return pa.table({"id": ids, "linked": near @ copies})
        linked = np.r_[near @ copies[other], near.T @ copies[one]]
        return pa.table({"id": np.r_[ids[one], ids[other]], "linked": linked})

    dealt = block_pairs(members, "component").groupBy("component", "left", "right")
    return dealt.applyInArrow(count, "id bigint, linked bigint").groupBy("id").agg(F.sum("linked").alias("linked"))


def similar_vectors(
    vectors: DataFrame, cosine: float = COSINE, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id (the smallest id of its group), kept.

    Cosines are computed in double precision. A vector that is missing, zero,
    or has a missing or non-finite component links with nothing, nor do vectors of
    different lengths. Ids are unique whole numbers.
    """
    rows = vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).alias("vector"))
    units = stored(_unit_vectors(rows), "unit-vectors")
    distinct = stored(
        units.where("unit IS NOT NULL").groupBy("unit").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")),
        "distinct-vectors",
    )
    groups = _groups(distinct.select("id", "unit"), cosine)
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    members = stored(groups.join(sizes, "component").join(distinct, "id"), "grouped-vectors")
    counted = stored(_count_links(members, cosine).join(groups, "id"), "link-counts")
    copies = distinct.join(counted, "id", "left").select(
        F.col("unit").alias("_unit"),
        F.coalesce("component", "id").alias("component_id"),
        (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    found = units.join(stored(copies, "vector-groups"), F.col("unit") == F.col("_unit"), "left")
    component = F.coalesce("component_id", "id")
    return found.select(
        F.col("id").alias("vec_id"),
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"),
        (F.col("id") == component).alias("kept"),
    )
