"""Going through the Arrow batches of a task by groups."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str], least_rows: int = 1) -> Iterator[pa.Table]:
    """The same rows in tables that no group is split over, each of least_rows or more but for the last one.

    Rows of a group must follow each other, and keys are never null.
    """
    held, current = [], None
    for batch in filter(len, batches):
        last = {key: batch.column(key)[-1] for key in keys}
        if last != current:
            same = [pc.equal(batch.column(key), value) for key, value in last.items()]
            begin = len(batch) - pc.sum(reduce(pc.and_, same)).as_py()
            if sum(map(len, held)) + begin >= least_rows:
                yield pa.Table.from_batches([*held, batch.slice(0, begin)])
                held, batch = [], batch.slice(begin)
            current = last
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)
