"""Per-client rate limiting replayed over the request log.

Each client (the first forwarded address, else the remote address) has one counter in
fixed windows: the first request opens a window, a request more than 60 s after the
window start opens the next one, and otherwise a request is allowed while the counter
is below its path's limit.  Denied requests do not count.

When windows start depends on times alone.  A request opens a window only if it is later
than all before it, so each request can stand for the latest time that its client has
reached.  These times are cut into periods of some hours.  One pass finds, for every
window start that a period may receive, the start that it hands on; the few rows of that
pass are chained per client; a last pass places the requests of each period in their
windows.  A busy client is thus spread over as many tasks as its log has periods, while the
periods of quiet clients go through numpy many at a time.

Within a window the first 20 requests are allowed.  After them the strict limit denies,
and the next 80 requests with the default limit are allowed.

A log that arrives in batches is judged the same way.  Each client's open window comes in as a
request of its own, which brings the number of requests counted before.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidemart.functions.arrow import whole_groups
from tidemart.session import ship_package

# Paths that share the strict limit (case-sensitive substrings), the strict and the default limit.
STRICT_PATHS = ["/lesson/", "/api/ai/", "/api/stream-logs/"]
STRICT_LIMIT = 20
DEFAULT_LIMIT = 100
WINDOW_SECONDS = 60
UNKNOWN_CLIENT = "unknown"
# With expiry: requests later than this after the newest one are left out.
MOST_LATE_SECONDS = 240
# One task holds at most the requests of one client in one period.
PERIOD_HOURS = 6
# Request ids whose latest time is found in one task.
ID_RANGE = 1_000_000

DECISION_SCHEMA = "request_id bigint, client_key string, rate_limit bigint, allowed boolean"
_SPAN = WINDOW_SECONDS * 1_000_000
_PERIOD = PERIOD_HOURS * 3_600_000_000
# On one axis for many groups, each has so much room that no window reaches the next one.
_ROOM = _PERIOD + 2 * _SPAN
# Stands before all requests of a batch.
_OPEN_WINDOW_ID = -(1 << 63)


def client_key(forwarded_for: Column, remote_addr: Column) -> Column:
    first = F.regexp_replace(F.split(forwarded_for, ",").getItem(0), r"^\s+|\s+$", "")
    use_forwarded = forwarded_for.isNotNull() & (forwarded_for != "")
    return F.coalesce(F.when(use_forwarded, first), remote_addr, F.lit(UNKNOWN_CLIENT))


def rate_limit(path: Column) -> Column:
    strict = None
    for p in STRICT_PATHS:
        cond = F.coalesce(path.contains(p), F.lit(False))
        strict = cond if strict is None else strict | cond
    return F.when(strict, F.lit(STRICT_LIMIT)).otherwise(F.lit(DEFAULT_LIMIT)).cast("bigint")


def judged_requests(requests: DataFrame) -> DataFrame:
    """The columns the limiter needs: id, client, limit and the instant in microseconds."""
    return requests.select(
        "request_id", client_key(F.col("forwarded_for"), F.col("remote_addr")).alias("client_key"),
        rate_limit(F.col("path")).alias("rate_limit"), F.unix_micros(F.col("ts")).alias("ts_us"))


def _with_latest(judged: DataFrame) -> DataFrame:
    """Adds the latest time that the client has reached at each request, and its period."""
    part = F.floor(F.col("request_id") / ID_RANGE)
    parts = judged.groupBy("client_key", part.alias("part")).agg(F.max("ts_us").alias("highest"))
    earlier = Window.partitionBy("client_key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select("client_key", "part", F.max("highest").over(earlier).alias("carried"))
    so_far = Window.partitionBy("client_key", "part").orderBy("request_id")
    return (judged.withColumn("part", part).join(carried, ["client_key", "part"])
            .withColumn("latest", F.greatest("carried", F.max("ts_us").over(so_far)))
            .withColumn("period", F.floor(F.col("latest") / _PERIOD)).drop("part", "carried", "ts_us"))


class Periods:
    """Sorted times of many clients and periods on one axis, where the times of a group stay together."""

    def __init__(self, rows: pa.Table) -> None:
        self.clients = rows["client_key"].combine_chunks()
        self.periods, self.latest = rows["period"].to_numpy(), rows["latest"].to_numpy()
        client = self.clients.dictionary_encode().indices.to_numpy()
        new = np.append(True, (client[1:] != client[:-1]) | (self.periods[1:] != self.periods[:-1]))
        self.begins = np.flatnonzero(new)
        self.ends = np.append(self.begins[1:], len(new))
        self.group = np.cumsum(new) - 1
        self.offset = self.latest - self.periods * _PERIOD
        self.axis = self.group * _ROOM + self.offset

    def after(self, group: np.ndarray, offset: np.ndarray) -> np.ndarray:
        """The first place of a group that is more than a window later than an offset into its period, or its end."""
        return np.searchsorted(self.axis, group * _ROOM + np.maximum(offset + _SPAN, -1), side="right")


def period_exits(rows: pa.Table) -> pa.Table:
    """What periods hand on: a start received up to a window before ``below`` leaves its period as ``last_start``.

    Only times up to a minute into the period, and the first one after, can follow on a start from before.
    """
    times = Periods(rows)
    early = times.offset <= _SPAN
    first = np.append(True, early[:-1]) | early
    first[times.begins] = True
    first = np.flatnonzero(first)
    group, end = times.group[first], times.ends[times.group[first]]
    last, following = first, times.after(group, times.offset[first])
    while (inside := following < end).any():
        last = np.where(inside, following, last)
        following = np.where(inside, times.after(group, times.offset[last]), following)
    keep = np.append(last[1:] != last[:-1], True)
    first, last = first[keep], last[keep]
    return pa.table({"client_key": times.clients.take(pa.array(first)), "period": times.periods[first],
                     "below": times.latest[first], "last_start": times.latest[last]})


def received_starts(rows: pa.Table) -> pa.Table:
    """Chains the periods of whole clients: the window start that each period receives, none for a client's first."""
    below, last_start, clients, periods = (rows[name].to_pylist() for name in ("below", "last_start", "client_key", "period"))
    begins = [i for i in range(len(periods)) if not i or periods[i] != periods[i - 1] or clients[i] != clients[i - 1]]
    received, start = [], None
    for begin, end in zip(begins, [*begins[1:], len(periods)], strict=True):
        if not begin or clients[begin] != clients[begin - 1]:
            start = None
        received.append(start)
        at = begin if start is None else bisect_right(below, start + _SPAN, begin, end)
        start = last_start[at] if at < end else start
    first = rows.select(["client_key", "period"]).take(pa.array(begins))
    return first.append_column("received", pa.array(received, pa.int64()))


def place_in_windows(rows: pa.Table) -> pa.Table:
    """Adds the window start of every request of whole periods."""
    times = Periods(rows)
    received = pc.fill_null(rows["received"], -(1 << 62)).to_numpy()
    groups = np.arange(len(times.begins))
    at = times.after(groups, received[times.begins] - times.periods[times.begins] * _PERIOD)
    opens = np.zeros(len(times.axis), bool)
    while (inside := at < times.ends[groups]).any():
        groups, at = groups[inside], at[inside]
        opens[at] = True
        at = times.after(groups, times.offset[at])
    opened = np.maximum.accumulate(np.where(opens, np.arange(len(opens)), -1))
    start = np.where(opened >= times.begins[times.group], times.latest[opened], received)
    return rows.drop_columns(["period", "latest", "received"]).append_column("window_start", pa.array(start))


def _by_groups(rows: DataFrame, keys: list[str], order: list[str], function: Callable[[pa.Table], pa.Table],
               schema: str) -> DataFrame:
    """Applies a function to tables of whole groups, sorted by the keys and then by the order."""
    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, keys):
            yield from function(table).to_batches(max_chunksize=10_000)

    return rows.repartition(*keys).sortWithinPartitions(*keys, *order).mapInArrow(apply, schema)


def _in_windows(judged: DataFrame) -> DataFrame:
    """Adds the start of the window that each request falls into."""
    timed = _with_latest(judged)
    by_period = ["client_key", "period"]
    exits = _by_groups(timed.select(*by_period, "latest").distinct(), by_period, ["latest"], period_exits,
                       "client_key string, period bigint, below bigint, last_start bigint")
    received = _by_groups(exits, ["client_key"], ["period", "below"], received_starts,
                          "client_key string, period bigint, received bigint")
    others = [field for field in judged.schema.fields if field.name not in ("client_key", "ts_us")]
    columns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in others)
    return _by_groups(timed.join(received, by_period).select("client_key", *(f.name for f in others), "period", "latest", "received"),
                      by_period, ["latest"], place_in_windows, f"client_key string, {columns}, window_start bigint")


def throttle_requests(requests: DataFrame) -> DataFrame:
    """Allowed or denied for every request, in request order per client."""
    ship_package(requests.sparkSession)
    decided = _decide(_in_windows(judged_requests(requests)), F.lit(0))
    return decided.select("request_id", "client_key", "rate_limit", "allowed")


def _decide(placed: DataFrame, counted: Column) -> DataFrame:
    """Adds allowed, where so many requests of a window were counted before."""
    in_window = Window.partitionBy("client_key", "window_start").orderBy("request_id")
    late_default = (F.col("place") > STRICT_LIMIT - counted) & (F.col("rate_limit") == DEFAULT_LIMIT)
    so_far = F.count_if(late_default).over(in_window)
    return placed.withColumn("place", F.row_number().over(in_window)).withColumn("allowed", (
        (F.col("place") <= STRICT_LIMIT - counted)
        | (late_default & (so_far <= DEFAULT_LIMIT - F.greatest(F.lit(STRICT_LIMIT), counted))))).drop("place")


def judge_batch(timely: DataFrame, windows: DataFrame) -> DataFrame:
    """Decisions for a batch of requests (client_key, request_id, rate_limit, ts_us) from each client's open window.

    windows holds client_key, window_start and window_count.  The result has request_id and allowed, and with them
    each request's window: client_key, window_start and counted, how many requests of it were allowed before the
    batch.  Open windows have a row of their own, without a request_id.
    """
    ship_package(timely.sparkSession)
    requests = timely.select("client_key", "request_id", "rate_limit", "ts_us", F.lit(None).cast("bigint").alias("counted"))
    opened = windows.select("client_key", F.lit(_OPEN_WINDOW_ID).alias("request_id"), F.lit(0).cast("bigint").alias("rate_limit"),
                            F.col("window_start").alias("ts_us"), F.col("window_count").alias("counted"))
    placed = _in_windows(requests.union(opened)).withColumn("counted", F.coalesce(
        F.max("counted").over(Window.partitionBy("client_key", "window_start")), F.lit(0)))
    is_request = F.col("request_id") != _OPEN_WINDOW_ID
    decided = _decide(placed.filter(is_request), F.col("counted")).select(
        "client_key", "request_id", "window_start", "counted", "allowed")
    return decided.union(placed.filter(~is_request).select(
        "client_key", F.lit(None).cast("bigint"), "window_start", "counted", F.lit(None).cast("boolean")))


def open_windows(judged: DataFrame) -> DataFrame:
    """Each client's last window after judge_batch: client_key, window_start and window_count."""
    count = F.first("counted") + F.count_if("allowed")
    return (judged.groupBy("client_key", "window_start").agg(count.alias("window_count"))
            .groupBy("client_key").agg(F.max(F.struct("window_start", "window_count")).alias("last"))
            .select("client_key", "last.*"))


def judge_client(ts_us: np.ndarray, limits: np.ndarray, start: int | None, count: int) -> tuple[np.ndarray, int | None, int]:
    """Decisions for one client's requests in request order, from a window start and counter; window by window."""
    latest = np.maximum.accumulate(ts_us)
    allowed = np.zeros(len(latest), dtype=bool)
    at = 0
    while at < len(latest):
        if start is None or latest[at] - start > _SPAN:
            start, count = int(latest[at]), 0
        end = int(np.searchsorted(latest, start + _SPAN, side="right"))
        free = max(0, STRICT_LIMIT - count)
        allowed[at:at + free] = True
        late = np.flatnonzero(limits[at + free:end] == DEFAULT_LIMIT)[:DEFAULT_LIMIT - max(STRICT_LIMIT, count)]
        allowed[at + free + late] = True
        allowed[end:] = False
        count += int(allowed[at:end].sum())
        at = end
    return allowed, start, count


def with_clock(judged: DataFrame, start_us: int | None) -> DataFrame:
    """Adds the latest time of any client's requests so far, from that of earlier batches on, and lateness."""
    parts = judged.groupBy(F.floor(F.col("request_id") / ID_RANGE).alias("part")).agg(F.max("ts_us").alias("highest"))
    # One row per million requests.
    earlier = F.max("highest").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    carried = parts.select("part", F.greatest(earlier, F.lit(start_us).cast("bigint")).alias("carried"))
    so_far = F.max("ts_us").over(Window.partitionBy("part").orderBy("request_id"))
    return (judged.withColumn("part", F.floor(F.col("request_id") / ID_RANGE)).join(carried, "part")
            .withColumn("clock", F.greatest("carried", so_far)).drop("part", "carried")
            .withColumn("is_late", F.col("ts_us") < F.col("clock") - MOST_LATE_SECONDS * 1_000_000))


def throttle_stream(requests: DataFrame) -> DataFrame:
    """Streaming decisions, with each client's window kept in the state store.

    Late requests are judged when they arrive; no watermark drops them, and client state
    has no timeout, since any later request may still fall into a client's window.  A
    client's requests of one micro-batch are sorted in one task: limit the files of a
    trigger when a long log is read for the first time.
    """
    ship_package(requests.sparkSession)

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches), ignore_index=True).sort_values("request_id")
        start, count = state.get if state.exists else (None, 0)
        allowed, start, count = judge_client(rows["ts_us"].to_numpy(), rows["rate_limit"].to_numpy(), start, count)
        state.update((start, count))
        yield rows[["request_id", "client_key", "rate_limit"]].assign(allowed=allowed)

    return judged_requests(requests).groupBy("client_key").applyInPandasWithState(
        step, DECISION_SCHEMA, "window_start_us bigint, window_count bigint", "append",
        GroupStateTimeout.NoTimeout)
