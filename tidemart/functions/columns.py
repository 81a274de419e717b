"""Column expressions shared by the staging models and marts.

All arithmetic that ends in a rounded or compared figure is done on decimals, so a
result does not depend on the order in which Spark adds partial sums; figures are cast
to double only when they leave a model.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNT_DECIMAL = "decimal(20,0)"
# Numerators are divided at this precision: with a divisor of at most 24 digits the
# quotient keeps at least 14 decimal places, so rounding it to 2-4 places is exact.
RATIO_NUMERATOR = "decimal(30,10)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag(predicate: Column) -> Column:
    """A boolean that is never NULL: an unknown predicate counts as false."""
    return F.coalesce(predicate, F.lit(False))


def equals_exactly(c: str | Column, value: str) -> Column:
    """Case- and space-sensitive equality, false (not NULL) for a NULL value."""
    return flag(col(c) == F.lit(value))


def concat_strict(*parts: str | Column, sep: str = " ") -> Column:
    """Joins the parts with a separator; NULL as soon as one part is NULL."""
    pieces: list[Column] = []
    for i, part in enumerate(parts):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(col(part))
    return F.concat(*pieces)


def as_count_decimal(c: str | Column) -> Column:
    return col(c).cast(COUNT_DECIMAL)


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Fractional division of decimals or integers; NULL when the divisor is zero or NULL.

    The numerator is widened to a fixed decimal first.  Left to the default rules, a
    product of two wide decimals would leave only six places in the quotient, and
    rounding that again to four places could round twice.
    """
    return F.try_divide(col(numerator).cast(RATIO_NUMERATOR), col(denominator))


def round_half_up(x: str | Column, places: int) -> Column:
    """Rounds a decimal half away from zero and hands it out as a double."""
    return F.round(col(x), places).cast("double")


def percent(numerator: str | Column, denominator: str | Column, places: int = 2) -> Column:
    """numerator / denominator x 100, rounded half up; NULL for a zero divisor."""
    return round_half_up(ratio(col(numerator) * F.lit(100), col(denominator)), places)


def count_percent(part: str | Column, whole: str | Column, places: int = 2) -> Column:
    """Percent of two counts, computed exactly on decimals."""
    return percent(as_count_decimal(part), as_count_decimal(whole), places)


def threshold_tier(value: str | Column, cuts: Sequence[tuple[float, str]], default: str,
                   strict: bool = False) -> Column:
    """Label of the first cut the value reaches (>=, or > when strict); NULL falls to default."""
    v = col(value)
    expr = None
    for cut, label in cuts:
        cond = (v > F.lit(cut)) if strict else (v >= F.lit(cut))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def below_tier(value: str | Column, cuts: Sequence[tuple[float, str]], default: str) -> Column:
    """Label of the first cut the value stays below (<); NULL falls to default."""
    v = col(value)
    expr = None
    for cut, label in cuts:
        cond = v < F.lit(cut)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def range_bucket(value: str | Column, ranges: Sequence[tuple[int, int, str]], default: str) -> Column:
    """Label of the inclusive range holding the value; anything else, NULL included, is default."""
    v = col(value)
    expr = None
    for lo, hi, label in ranges:
        cond = v.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def category_map(value: str | Column, mapping: Iterable[tuple[Sequence[str] | str, object]],
                 default: object) -> Column:
    """Maps a value, or any value of a list, to a label or score; unmatched and NULL give default."""
    v = col(value)
    expr = None
    for keys, out in mapping:
        keys = [keys] if isinstance(keys, str) else list(keys)
        cond = v.isin(*keys)
        expr = F.when(cond, F.lit(out)) if expr is None else expr.when(cond, F.lit(out))
    return expr.otherwise(F.lit(default))


def days_between(start: str | Column, end: str | Column) -> Column:
    """Signed whole days from start to end."""
    return F.datediff(col(end), col(start)).cast("bigint")


def month_boundaries(start: str | Column, end: str | Column) -> Column:
    """Month boundaries crossed from start to end: 31 Jan to 1 Feb is one."""
    s, e = col(start), col(end)
    return ((F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))).cast("bigint")


def tariff_cost(kwh: str | Column, is_peak: str | Column, peak_rate: str | Column,
                off_peak_rate: str | Column) -> Column:
    """kWh at the peak rate when the peak flag is true, else (NULL flag too) at the off-peak rate."""
    return col(kwh) * F.when(flag(col(is_peak)), col(peak_rate)).otherwise(col(off_peak_rate))


def as_of_date(as_of: date | str | None) -> Column:
    """The reporting date of a run; today when not given."""
    if as_of is None:
        return F.current_date()
    return F.lit(as_of if isinstance(as_of, str) else as_of.isoformat()).cast("date")


def run_instant(run_ts: datetime | None) -> Column:
    """The audit instant stamped on every output row; now when not given.

    A naive datetime is read as UTC, so the stamp does not depend on the session zone.
    """
    if run_ts is None:
        return F.current_timestamp()
    if run_ts.tzinfo is None:
        run_ts = run_ts.replace(tzinfo=timezone.utc)
    micros = int(run_ts.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def hashed_id(name: str | Column, prefix: str = "learner_", digits: int = 8) -> Column:
    """prefix plus the first hex digits of the SHA-256 of the UTF-8 text."""
    return F.concat(F.lit(prefix), F.substring(F.sha2(col(name), 256), 1, digits))


def display_label(name: str | Column) -> Column:
    """Underscores become spaces; each space-separated word is capitalised, the rest lower case."""
    return F.initcap(F.regexp_replace(col(name), "_", " "))


def leading_number(text: str | Column) -> Column:
    """The number at the start of a text (optional sign, digits, optional fraction), else 0."""
    found = F.regexp_extract(col(text), r"^([+-]?\d+(\.\d+)?)", 1)
    return F.coalesce(F.nullif(found, F.lit("")).cast("double"), F.lit(0.0))


def utc_day(ts: str | Column) -> Column:
    """Calendar day of an instant in UTC, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)).cast("int"))
