"""Streaming versions of the request-log and fact jobs.

Sources are folders of Parquet files read with the table's declared schema; new files
are picked up as they land.  Two kinds of sinks are used:

* append sinks (rate-limit decisions, per-reading cost): a Parquet file sink whose
  commit log, together with the query checkpoint, writes every row exactly once across
  stops and restarts;
* upsert sinks (learner progress, daily revenue): Spark's state store keeps the running
  totals, each micro-batch emits the changed keys with their full, final values, and
  those rows are written to a folder named for the batch.  Replaying a batch rewrites
  the same folder with the same rows, so a restart never counts twice.  Reading the
  table keeps, per key, the row of the latest batch.  ``compact_upserted`` stores these
  rows as one copy now and then, and readers skip the batches that it covers.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemart.operators import activity, energy, payments, throttle
from tidemart.session import cut_lineage
from tidemart.sources.files import list_folder
from tidemart.sources.schemas import ALL_SCHEMAS

BATCH_COLUMN = "_batch"
#: Folder of an upsert table's compacted copies, each named for the last batch it covers.
COPIES = "_copies"


def read_stream(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw table read as a stream from a folder of Parquet files, with its declared schema."""
    reader = spark.readStream.schema(ALL_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def append_to_table(df: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Appends every row of a stream once to a Parquet folder."""
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", output).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def upsert_to_table(totals: DataFrame, finalize: Callable[[DataFrame], DataFrame], output: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Keeps a keyed result table current from a streaming aggregation (update mode)."""

    def write_batch(changed: DataFrame, batch_id: int) -> None:
        finalize(changed).write.mode("overwrite").parquet(f"{output}/{BATCH_COLUMN}={batch_id}")

    writer = (totals.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _newest_copy(spark: SparkSession, output: str) -> tuple[int, str | None]:
    """The last batch that the newest complete copy of an upsert table covers, and the copy's folder."""
    found = [(int(name.split("-")[0]), f"{output}/{COPIES}/{name}") for name in list_folder(spark, f"{output}/{COPIES}")]
    complete = [copy for copy in found if "_SUCCESS" in list_folder(spark, copy[1])]
    return max(complete, default=(-1, None))


def read_upserted(spark: SparkSession, output: str, keys: Sequence[str], through: int | None = None) -> DataFrame:
    """The current rows of an upsert table: per key, the rows written by the latest batch (up to ``through``).

    A key may own several rows (a dimension joined after the aggregation can fan out);
    all rows of its latest batch are kept.
    """
    covered, copy = _newest_copy(spark, output)
    rows = spark.read.parquet(output).filter(F.col(BATCH_COLUMN) > covered)
    if through is not None:
        rows = rows.filter(F.col(BATCH_COLUMN) <= through)
    if copy:
        rows = rows.unionByName(spark.read.parquet(copy).withColumn(BATCH_COLUMN, F.lit(covered)))
    values = [c for c in rows.columns if c not in (*keys, BATCH_COLUMN)]
    newest = F.max(BATCH_COLUMN).over(Window.partitionBy(*keys))
    return rows.withColumn("_newest", newest).filter(F.col(BATCH_COLUMN) == F.col("_newest")).select(*keys, *values)


def compact_upserted(spark: SparkSession, output: str, keys: Sequence[str]) -> None:
    """Stores the current rows of an upsert table as one copy, so that readers no longer scan every batch.

    Covers all batches before the first one that is still being written; later ones, and those that arrive
    meanwhile, are read beside the copy.  A repeated batch writes the rows that the copy has already.  The copy
    counts once its job is complete, so one that breaks off changes nothing.  Without new batches nothing is
    written.  Covered batches stay where they are; delete them once no reader from before the copy is left.
    """
    batches = {int(name.split("=")[1]): "_SUCCESS" in list_folder(spark, f"{output}/{name}")
               for name in list_folder(spark, output) if name.startswith(f"{BATCH_COLUMN}=")}
    covered, _ = _newest_copy(spark, output)
    unfinished = min((batch for batch, complete in batches.items() if not complete and batch > covered), default=None)
    through = max((batch for batch in batches if unfinished is None or batch < unfinished), default=-1)
    if through > covered:
        read_upserted(spark, output, keys, through).write.parquet(f"{output}/{COPIES}/{through}-{uuid.uuid4().hex}")


# ---- the jobs ----------------------------------------------------------------------------

def throttle_decisions(requests: DataFrame) -> DataFrame:
    """Rate-limit decisions of a request stream (see ``operators.throttle``)."""
    return throttle.throttle_stream(requests)


def throttle_with_expiry(requests: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Rate-limit decisions of a request stream that forgets idle clients.

    The clock is the newest time in the log so far.  A request more than four minutes behind it is late: it gets no
    decision and does not count.  So a window that opened five minutes before the clock can't matter any more, and
    is dropped.  Each batch stores its decisions below ``output/decisions``, and the open windows with the clock
    below the checkpoint, in one of two folders that take turns.  A batch that is repeated starts from those of the
    batch before and writes the same again.  Batches must arrive in the order of the request ids.
    """
    schema = "client_key string, window_start bigint, window_count bigint, clock bigint"

    def windows_after(batch_id: int) -> str:
        return f"{checkpoint}/client-windows/{batch_id % 2}"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = (spark.read.schema(schema).parquet(windows_after(batch_id - 1)) if batch_id
                  else spark.createDataFrame([], schema))
        start = before.agg(F.max("clock")).first()[0]
        timed = cut_lineage(throttle.with_clock(throttle.judged_requests(batch), start))
        judged = cut_lineage(throttle.judge_batch(timed.filter("NOT is_late"), before.filter("client_key IS NOT NULL")))
        (timed.join(judged.filter("request_id IS NOT NULL").select("request_id", "allowed"), "request_id", "left")
         .select("request_id", "client_key", "rate_limit", "is_late", "allowed")
         .write.mode("overwrite").parquet(f"{output}/decisions/{BATCH_COLUMN}={batch_id}"))
        clock = timed.agg(F.max("clock")).first()[0]
        clock = start if clock is None else clock
        oldest = (clock or 0) - (throttle.WINDOW_SECONDS + throttle.MOST_LATE_SECONDS) * 1_000_000
        windows = throttle.open_windows(judged).filter(F.col("window_start") >= oldest)
        # The clock has a row of its own, for there may be no open window.
        (windows.withColumn("clock", F.lit(None).cast("bigint"))
         .union(spark.createDataFrame([(None, None, None, clock)], schema))
         .write.mode("overwrite").parquet(windows_after(batch_id)))

    return (requests.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def progress_totals(requests: DataFrame) -> DataFrame:
    """Running per-lesson totals of a request stream; finalize with ``activity.progress_columns``."""
    return activity.progress_totals(requests)


def daily_revenue_totals(raw_transactions: DataFrame, run_ts: datetime | None = None) -> DataFrame:
    """Running per-merchant, per-day totals of a raw payment stream."""
    return payments.daily_revenue_totals(payments.stg_transactions(raw_transactions, run_ts, exact=True))


def daily_revenue_finalizer(merchants: DataFrame, run_ts: datetime | None = None) -> Callable[[DataFrame], DataFrame]:
    """Turns changed daily totals into mart rows, joining the staged merchants."""
    return lambda changed: payments.daily_revenue_rows(changed, merchants, run_ts)


def hourly_consumption(raw_readings: DataFrame, households: DataFrame, plans: DataFrame,
                       run_ts: datetime | None = None) -> DataFrame:
    """Per-reading tariff cost of a raw reading stream, joined to static households and plans."""
    readings = energy.stg_meter_readings(raw_readings, run_ts, exact=True)
    return energy.fact_hourly_consumption(readings, households, plans, run_ts)
