"""Words of many texts as arrays, and fixed-size bitmaps that tasks can hold to recognise hashes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a bitmap as a power of two: 8 MB.
BITMAP = 26
#: Bits that one row of a bitmap holds while Spark puts it together.
ROW_BITS = 32_768
BLANKS = b" \t\n\x0b\x0c\r"


@dataclass
class Words:
    """The words of a column of texts in a row: where they lie, whose they are, and which are equal."""

    text: np.ndarray  # number of each word's text
    piece: np.ndarray  # number of each word's piece; pieces end at marks and with the text
    code: np.ndarray  # place of each word in `known`
    known: pa.Array  # every different word once

    def hashes(self, key: str) -> np.ndarray:
        """A 64-bit hash of each known word."""
        return hash_strings(self.known.cast(pa.large_string()), key)


def hash_strings(strings: pa.Array, key: str) -> np.ndarray:
    """64-bit hashes that are the same in every process; `key` has 16 characters."""
    values = strings.to_numpy(zero_copy_only=False).astype(object)
    return pd.util.hash_array(values, hash_key=key, categorize=False)


def split_words(texts: pa.LargeStringArray, blanks: bytes = BLANKS, marks: bytes = b"", lower: bool = False) -> Words:
    """Words between `blanks` and `marks`. `texts` holds no missing ones; `lower` changes A to Z only."""
    offsets = np.frombuffer(texts.buffers()[1], "i8", len(texts) + 1, 8 * texts.offset)
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8)[offsets[0] : offsets[-1]] if body is not None else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    if lower:
        letters = np.arange(256, dtype=np.uint8)
        letters[65:91] += 32
        data = letters[data]
    parts = np.zeros(256, bool)
    parts[list(blanks + marks)] = True
    inside = np.r_[False, ~parts[data], False]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    stops = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    if not len(starts):
        none = np.zeros(0, "i8")
        return Words(none, none, none, pa.array([], pa.large_binary()))
    text = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets)))
    parts[:] = False
    parts[list(marks)] = True
    piece = text + np.cumsum(parts[data])[starts] if marks else text
    # Words and the gaps between them take turns in one array.
    bounds = pa.py_buffer(np.column_stack([starts, stops]).ravel())
    both = pa.Array.from_buffers(pa.large_binary(), 2 * len(starts) - 1, [None, bounds, pa.py_buffer(np.ascontiguousarray(data))])
    coded = both.take(pa.array(np.arange(0, len(both), 2))).dictionary_encode()
    return Words(text, piece, coded.indices.to_numpy().astype("i8"), coded.dictionary)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values, so that sums and products of them behave like hashes."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def places(hashes: np.ndarray) -> np.ndarray:
    """The bit of each hash in a bitmap."""
    return (hashes >> np.uint64(64 - BITMAP)).astype("i8")


def bitmap(bits: DataFrame) -> np.ndarray:
    """A bitmap with the bits named by the only column of `bits`; its fixed size is all that reaches the driver."""
    place = F.col(bits.columns[0]) + 1
    rows = (
        bits.select(F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("position"))
        .groupBy("bucket")
        .agg(F.bitmap_construct_agg("position").alias("bits"))
        .toLocalIterator()
    )
    found = np.zeros((1 << BITMAP) // 8, np.uint8)
    for row in rows:
        first = (row["bucket"] - 1) * (ROW_BITS // 8)
        found[first : first + ROW_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return found


def has(bits: np.ndarray, place: np.ndarray) -> np.ndarray:
    return (bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def joined(words: pa.Array, *codes: np.ndarray) -> pa.Array:
    """Phrases of the words with these codes, joined by spaces."""
    parts = [words.take(pa.array(code)) for code in codes]
    return (pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.large_binary())) if len(parts) > 1 else parts[0]).cast(pa.large_string())
