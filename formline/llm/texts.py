"""Reading text columns inside Arrow functions, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[list[bytes]]:
    """The texts of ``column`` as UTF-8 bytes (null: empty), in lists of about ``max_bytes``.

    A text is never cut, so a list holds at least one text however long it is.
    """
    texts = column.cast(pa.large_binary())
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy())
    start = 0
    while start < len(texts):
        base = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, base + max_bytes, "right")))
        yield [text or b"" for text in texts.slice(start, stop - start).to_pylist()]
        start = stop


def offsets(lengths) -> np.ndarray:
    """Start of each run and the end of the last, for runs of the given lengths."""
    out = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=out[1:])
    return out
