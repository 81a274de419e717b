"""Leaving out most texts that a join won't need, before they are moved."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Size of the filter for texts that are looked at again.  It is the same for every input; a full one lets all pass.
_FILTER_BITS = 1 << 26


def may_hold(keys: DataFrame, column: str) -> Callable[[Column], Column]:
    """A test that is true for every value of a long column, and false for most others.

    One bit per value, in a fixed number of bitmaps that go to every task.
    """
    def bit(value: Column) -> Column:
        return F.pmod(value, F.lit(_FILTER_BITS)) + 1

    maps = keys.select(bit(F.col(column)).alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("number")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect()
    filled = keys.sparkSession.sparkContext.broadcast({row["number"]: np.frombuffer(row["bits"], np.uint8) for row in maps})

    @F.arrow_udf("boolean")
    def is_set(numbers: pa.Array, positions: pa.Array) -> pa.Array:
        numbers, positions, found = numbers.to_numpy(), positions.to_numpy(), np.zeros(len(numbers), bool)
        for i, (number, position) in enumerate(zip(numbers.tolist(), positions.tolist(), strict=True)):
            bits = filled.value.get(number)
            found[i] = bits is not None and bits[position >> 3] >> (position & 7) & 1
        return pa.array(found)

    return lambda value: is_set(F.bitmap_bucket_number(bit(value)), F.bitmap_bit_position(bit(value)))
