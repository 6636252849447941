"""Arrow batches cut into slices of bounded text size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20


def text_slices(batches: Iterable[pa.RecordBatch], text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of `batches` in slices of about `size` bytes of text; a longer text stands alone.

    Missing texts become empty, so every slice holds plain strings.
    """
    for batch in batches:
        at = batch.schema.get_field_index(text)
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(at)), 0).to_numpy(zero_copy_only=False).astype("i8"))
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            part = batch.slice(start, stop - start)
            yield part.set_column(at, text, part.column(at).fill_null("").cast(pa.large_string()))
            start = stop
        pa.default_memory_pool().release_unused()  # other stages of the job share this worker
