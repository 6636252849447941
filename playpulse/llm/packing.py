"""Best-fit packing of tokenised documents into sequences of a fixed length.

Only the lengths matter to the packing, and there are at most as many
different lengths as a sequence has tokens. So the plan is made on the
histogram of lengths, whose size does not grow with the corpus, and Spark
then deals the pieces out to the places of the plan.

The plan comes from bin completion. A best-fit plan is the first incumbent. The search
then fills a sequence around the largest remaining piece, the least waste first, and uses each
filling as often as the counts allow. It leaves out fillings that another one dominates,
and drops every branch whose waste cannot improve on the best plan so far.
"""

from __future__ import annotations

import bisect
import itertools
import zlib
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playpulse.llm.batches import text_slices
from playpulse.llm.storage import stored
from playpulse.llm.words import WordEncoder

#: Steps of the search for a plan with fewer sequences, unless one reaches the lower bound before.
STEPS = 20_000
#: Sequences last filled by the search whose other fillings stay at hand. Each takes megabytes; those of earlier ones are found again.
OPEN = 16
#: Parts into which each length is dealt for numbering, so that a very common length is numbered in parallel.
PARTS = 512

Filling = tuple[tuple[int, int], ...]


def token_pieces(
    docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 1, ids: bool = False,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Tokenise each document and cut what is longer than a sequence.

    Returns (doc_id, piece, start, length, ids_crc32), with the token ids too if asked.
    Every document ends with `end_id`, so an empty or missing text gives one token.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    fields = [
        T.StructField("doc_id", rows.schema["doc_id"].dataType),
        T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids_crc32", T.LongType()),
    ] + [T.StructField("ids", T.ArrayType(T.IntegerType()))] * ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.shared(tokenizer)
        for part in text_slices(batches):
            tokens, ends = encoder.encode(part.column("text"))
            row, starts, sums, texts = [], [], [], []
            for i, (a, b) in enumerate(zip(np.r_[0, ends[:-1]], ends)):
                document = np.append(tokens[a:b], np.uint32(end_id))
                for start in range(0, len(document), capacity):
                    piece = document[start : start + capacity]
                    row.append(i)
                    starts.append((start // capacity, start, len(piece)))
                    sums.append(zlib.crc32(piece.tobytes()))
                    if ids:
                        texts.append(piece.astype("i4"))
            number, start, length = np.array(starts, "i8").reshape(-1, 3).T
            columns = [part.column("doc_id").take(pa.array(row, pa.int64())), pa.array(number.astype("i4"))]
            columns += [pa.array(start), pa.array(length), pa.array(sums, pa.int64())]
            columns += [pa.array(texts, pa.list_(pa.int32()))] * ids
            yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in fields])

    return rows.mapInArrow(cut, T.StructType(fields))


def _fillings(room: int, counts: Mapping[int, int]) -> Iterator[Filling]:
    """Fillings of `room`, the least waste first and of equal sums the one with larger pieces.

    `sums[i]` has bit s set if the i largest lengths can add up to s. The table grows until
    they fill the room; the rest of it is built only if another filling is asked for.
    """
    lengths = sorted((length for length in counts if length <= room), reverse=True)
    sums, everything = [1], (2 << room) - 1

    def add(length: int) -> None:
        reached, n, step = sums[-1], min(counts[length], room // length), 1
        while n:  # 1, 2, 4, ... pieces at once
            step = min(step, n)
            reached |= reached << step * length
            n, step = n - step, 2 * step
        sums.append(reached & everything)

    def ways(upto: int, total: int) -> Iterator[Filling]:
        if not total:
            yield ()
            return
        first = bisect.bisect_left(range(upto), 1, key=lambda i: sums[i + 1] >> total & 1)
        for i in range(first, upto):
            length = lengths[i]
            for k in range(1, min(counts[length], total // length) + 1):
                if sums[i] >> total - k * length & 1:
                    for more in ways(i, total - k * length):
                        yield (*more, (length, k))

    for length in lengths:
        add(length)
        if sums[-1] >> room & 1:
            break
    best = sums[-1].bit_length() - 1
    first = next(ways(len(sums) - 1, best))
    yield first
    for length in lengths[len(sums) - 1 :]:
        add(length)
    for total in range(best, -1, -1):
        if not sums[-1] >> total & 1:
            continue
        yield from (filling for filling in ways(len(lengths), total) if filling != first)


def _dominated(filling: Filling, room: int, counts: Mapping[int, int]) -> bool:
    """Whether another piece fits too, or a larger one in place of one of these."""
    used = dict(filling)
    waste = room - sum(length * k for length, k in filling)
    return waste > 0 and any(
        0 < new - old <= waste for new, n in counts.items() if n > used.get(new, 0) for old in (0, *used)
    )


def _best_fit(counts: Mapping[int, int], capacity: int) -> list[tuple[Filling, int]]:
    """The plan that puts each piece, the largest first, where it leaves the least room."""
    groups: list[tuple[int, int, Filling]] = []  # room, sequences, filling; sorted
    for length in sorted(counts, reverse=True):
        n = counts[length]
        while n:
            at = bisect.bisect_left(groups, (length,))
            room, times, filling = groups.pop(at) if at < len(groups) else (capacity, n, ())
            k = min(room // length, n)
            used = min(times, n // k)
            if filling and used < times:
                bisect.insort(groups, (room, times - used, filling))
            bisect.insort(groups, (room - k * length, used, (*filling, (length, k))))
            n -= k * used
    return [(filling, times) for _, times, filling in groups]


def fewest_sequences(counts: Mapping[int, int], capacity: int) -> int:
    """A lower bound: by total length, and by pieces too large to share a sequence, for each size of the small ones."""
    number = np.zeros(capacity + 1, "O")
    for length, n in counts.items():
        number[length] = n
    upto, tokens = np.cumsum(number), np.cumsum(number * np.arange(capacity + 1))
    half, bound = capacity // 2, -(-int(tokens[-1]) // capacity)
    for small in range(1, half + 1):
        free = (upto[capacity - small] - upto[half]) * capacity - (tokens[capacity - small] - tokens[half])
        rest = max(0, tokens[half] - tokens[small - 1] - free)
        bound = max(bound, int(upto[-1] - upto[half] - (-rest // capacity)))
    return bound


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[tuple[Filling, int]]:
    """Fillings ((length, how often), ...) and in how many sequences each is used.

    Never needs more sequences than best-fit packing. The search ends at a plan that meets the
    lower bound, once all branches are tried, or after STEPS steps with the best plan found.
    """
    left = {length: n for length, n in counts.items() if n}
    if any(not 0 < length <= capacity for length in left):
        raise ValueError("every piece must have between 1 and `capacity` tokens")
    best = _best_fit(left, capacity)
    size = sum(times for _, times in best)
    total, fewest = sum(length * n for length, n in left.items()), fewest_sequences(left, capacity)

    def change(filling: Filling, times: int) -> None:
        for length, k in filling:
            left[length] = left.get(length, 0) + k * times
            if not left[length]:
                del left[length]

    def branches(allowed: int) -> Iterator[tuple[Filling, int]]:
        """Fillings around the largest piece that waste no more than allowed; none (0 times) in place of a dominated one."""
        top = max(left)
        others = {length: n - (length == top) for length, n in left.items() if n > (length == top)}
        now = dict(left)
        for filling in _fillings(capacity - top, others):
            if capacity - top - sum(length * k for length, k in filling) > allowed:
                return
            if _dominated(filling, capacity - top, others):
                yield filling, 0
                continue
            pieces = dict(filling)
            pieces[top] = pieces.get(top, 0) + 1
            filling = tuple(sorted(pieces.items(), reverse=True))
            most = min(now[length] // k for length, k in filling)
            yield filling, most
            if most > 1:
                yield filling, 1

    path: list[tuple[Filling, int]] = []
    levels = [((size - 1) * capacity - total, 0)] if left else []  # waste allowed, and branches tried
    at_hand: dict[int, Iterator[tuple[Filling, int]]] = {}
    used = waste = steps = 0
    while levels and size > fewest and steps < STEPS:
        steps += 1
        depth, (allowed, tried) = len(levels), levels[-1]
        if depth not in at_hand:
            at_hand[depth] = itertools.islice(branches(allowed), tried, None)
            at_hand.pop(depth - OPEN, None)
        step = next(at_hand[depth], None)
        levels[-1] = allowed, tried + 1
        if step is not None:
            filling, times = step
            if not times:
                continue
            change(filling, -times)
            path.append(step)
            used += times
            waste += times * (capacity - sum(length * k for length, k in filling))
            if left and waste <= (size - 1) * capacity - total:
                levels.append(((size - 1) * capacity - total - waste, 0))
                continue
            if not left and used < size:
                best, size = list(path), used
        else:
            levels.pop()
            del at_hand[depth]
        if path:
            filling, times = path.pop()
            change(filling, times)
            used -= times
            waste -= times * (capacity - sum(length * k for length, k in filling))
    return best


def _places(plan: list[tuple[Filling, int]]) -> np.ndarray:
    """Rows (length, first number, sequence, per sequence, offset), sorted by the first two.

    The pieces of one length are numbered from 0; each row covers the numbers
    from its first one up to the next row's.
    """
    rows, used, sequence = [], {}, 0
    for filling, times in plan:
        offset = 0
        for length, k in filling:
            rows.append((length, used.get(length, 0), sequence, k, offset))
            used[length] = used.get(length, 0) + k * times
            offset += length * k
        sequence += times
    return np.array(sorted(rows), "i8").reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """`pieces` (doc_id, piece, length, ...) with sequence_id and the gapless offset in it.

    `pieces` is read several times, so pass a stored table. No rows give no rows.
    """
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(PARTS))
    dealt = pieces.withColumn("_part", part)
    sizes = stored(dealt.groupBy("length", "_part").count(), "piece-lengths")
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places = _places(plan_sequences(counts, capacity))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    order = Window.partitionBy("length", "_part").orderBy("doc_id", "piece")
    numbered = (
        dealt.withColumn("_number", F.row_number().over(order))
        .join(firsts, ["length", "_part"])
        .select(*pieces.columns, (F.col("_first") + F.col("_number") - 1).alias("number"))
    )
    span = int(places[:, 1].max(initial=0)) + 1
    keys = places[:, 0] * span + places[:, 1]

    # Only the two numbers go to Python, so that token ids stay where they are.
    @F.arrow_udf("sequence_id bigint, offset bigint")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        length, number = lengths.to_numpy(zero_copy_only=False), numbers.to_numpy(zero_copy_only=False)
        row = places[np.searchsorted(keys, length * span + np.minimum(number, span - 1), side="right") - 1]
        nth = number - row[:, 1]
        found = [pa.array(row[:, 2] + nth // row[:, 3]), pa.array(row[:, 4] + nth % row[:, 3] * length)]
        return pa.StructArray.from_arrays(found, names=["sequence_id", "offset"])

    placed = numbered.withColumn("_place", place("length", "number"))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1, ids: bool = False) -> DataFrame:
    """Tokenise, cut and pack whole documents; see `token_pieces` and `pack`."""
    return pack(stored(token_pieces(docs, tokenizer, capacity, end_id, ids), "token-pieces"), capacity)
