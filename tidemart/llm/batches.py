"""Going through Arrow batches with few texts in memory at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

ROWS = 500


def small_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ROWS, without copying them."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            yield batch.slice(start, ROWS)


def as_bytes(texts: pa.Array) -> Iterator[bytes]:
    """One text after the other, as UTF-8; null ones are empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.binary()))
