"""Byte-level BPE of whole texts with reuse of content-defined chunks.

A rolling hash over the last bytes decides where a text is cut, so passages
that documents share give the same chunks wherever they stand, and each such
chunk is encoded once and then reused. A cut may split a word, so the tokens around every join are
encoded again, from the nearest place before it where a word surely starts
to the nearest such place behind it. There both encodings agree token by token.

A word surely starts at a space that follows a printable ASCII character: the
vocabulary's split pattern never joins a visible character and a later space.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playpulse.llm.batches import text_slices

#: How a text is split before merging, in the byte-level vocabulary of 50,257 ids.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: Bytes under the rolling hash, and bytes between two cuts on average.
WINDOW, CHUNK_BYTES = 16, 1024
#: Bytes of chunks remembered by a Python worker, at most; beyond it the memory starts afresh.
REMEMBERED_BYTES = 32 << 20


def _cuts(data: np.ndarray) -> np.ndarray:
    """Places where the hash of the WINDOW bytes before them is divisible by CHUNK_BYTES."""
    if len(data) <= WINDOW:
        return np.zeros(0, "i8")
    mixed = (data.astype(np.uint32) + 1) * np.uint32(0x9E3779B1)
    width = 1
    while width < WINDOW:  # hashes of 2, 4, 8 and 16 bytes
        mixed = mixed[:-width] * np.uint32(0x85EBCA6B) + (mixed[width:] ^ (mixed[width:] >> np.uint32(15)))
        width *= 2
    return np.flatnonzero((mixed >> np.uint32(8)) % CHUNK_BYTES == 0) + WINDOW


class ChunkEncoder:
    """Encodes and decodes whole texts; one is kept for each Python worker."""

    _shared: dict[str, ChunkEncoder] = {}

    def __init__(self, ranks_file: str):
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._vocabulary = tiktoken.Encoding(
            "byte-bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
        )
        self._sizes = np.array([len(t) for t, _ in sorted(ranks.items(), key=lambda x: x[1])] + [len(END_OF_TEXT)], "i8")
        self._known: dict[bytes, np.ndarray] = {}
        self._bytes = 0

    @classmethod
    def shared(cls, ranks_file: str) -> ChunkEncoder:
        if ranks_file not in cls._shared:
            cls._shared[ranks_file] = cls(ranks_file)
        return cls._shared[ranks_file]

    def _plain(self, data: bytes) -> np.ndarray:
        return np.array(self._vocabulary.encode(data.decode(), allowed_special="all"), "<u4")

    def _chunk(self, data: bytes) -> np.ndarray:
        known = self._known.get(data)
        if known is None:
            known = self._plain(data)
            if self._bytes > REMEMBERED_BYTES:
                self._known.clear()
                self._bytes = 0
            self._known[data] = known
            self._bytes += len(data)
        return known

    def encode(self, text: str) -> np.ndarray:
        """The ids of `text`; its end-of-text strings count as the special token."""
        data = text.encode()
        array = np.frombuffer(data, np.uint8)
        cuts = _cuts(array)
        cuts = cuts[cuts < len(data)]
        cuts = cuts[array[cuts] & 0xC0 != 0x80]  # only between characters
        if not len(cuts):
            return self._chunk(data)
        visible = (array[:-1] > 0x20) & (array[:-1] < 0x7F)
        starts = np.r_[0, np.flatnonzero(visible & (array[1:] == 0x20)) + 1, len(data)]
        before = starts[np.searchsorted(starts, cuts, side="right") - 1]
        behind = starts[np.searchsorted(starts, cuts, side="left")]
        out, done = [], 0
        edges = [0, *cuts.tolist(), len(data)]
        for i, (a, b) in enumerate(zip(edges, edges[1:])):
            stop = int(before[i]) if i < len(cuts) else b
            if stop > done:
                ids = self._chunk(data[a:b])
                ends = np.cumsum(self._sizes[ids])
                first = int(np.searchsorted(ends, done - a, side="right"))
                last = int(np.searchsorted(ends, stop - a, side="right"))
                agreed = (first == 0 or ends[first - 1] == done - a) and last > 0 and ends[last - 1] == stop - a
                out.append(ids[first:last] if agreed and done >= a else self._plain(data[done:stop]))
                done = stop
            if i < len(cuts) and behind[i] > done:
                out.append(self._plain(data[done : int(behind[i])]))
                done = int(behind[i])
        return np.concatenate(out)

    def decode(self, ids: np.ndarray) -> str:
        return self._vocabulary.decode_bytes(ids.tolist()).decode("utf-8", "replace")


def encode_documents(
    docs: DataFrame, ranks_file: str, ids: bool = False, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned 32-bit
    numbers) and decoded_sha256 (of the decoded text), with the ids too if
    asked. A missing text counts as empty and has no tokens.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    schema = T.StructType(
        [
            T.StructField("doc_id", rows.schema["doc_id"].dataType),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("ids_sha256", T.StringType()),
            T.StructField("decoded_sha256", T.StringType()),
        ]
        + [T.StructField("ids", T.ArrayType(T.IntegerType()))] * ids
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder.shared(ranks_file)
        for part in text_slices(batches):
            sizes, coded, decoded, all_ids = [], [], [], []
            for text in part.column("text").to_pylist():
                found = encoder.encode(text)
                sizes.append(len(found))
                coded.append(hashlib.sha256(found.astype("<u4").tobytes()).hexdigest())
                decoded.append(hashlib.sha256(encoder.decode(found).encode()).hexdigest())
                if ids:
                    all_ids.append(found.astype("i4"))
            columns = [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(coded, pa.string())]
            columns += [pa.array(decoded, pa.string())] + [pa.array(all_ids, pa.list_(pa.int32()))] * ids
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return rows.mapInArrow(encode, schema)


def default_ranks(folder: str) -> str:
    return os.path.join(folder, "byte_bpe_50k.tiktoken")
