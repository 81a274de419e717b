"""Learner activity rebuilt from the web request log.

Every figure is an aggregate keyed by learner (and lesson or model), so event order
does not matter and Spark can combine partial results map-side.  Lists of names are
exploded and de-duplicated by key before they are collected, so a collected list is
never longer than the number of distinct names it holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemart.functions.columns import display_label, hashed_id

LESSONS = ["commerce", "payments", "retail", "energy"]
STEP_NAMES = ["sandbox_initialized", "lesson_completed"]
# Score added per counted action, and the ceiling a score cannot pass without a passed validation.
ACTION_POINTS = {"initialize": 20, "run_models": 20, "run_query": 10}
MAX_PROGRESS = 100
# What learners do in a lesson, in order; only a passed validation counts.
FUNNEL = ["view_page", "initialize", "run_seeds", "run_models", "run_query", "validate"]


def _counted_events(requests: DataFrame) -> DataFrame:
    action = F.col("action")
    passed_validation = (action == "validate") & F.coalesce(F.col("passed"), F.lit(False))
    return requests.filter(
        F.col("user_id").isNotNull() & F.col("lesson_id").isNotNull()
        & (action.isin(*ACTION_POINTS) | passed_validation)
    ).withColumn("_passed", passed_validation)


def _distinct_names(events: DataFrame, keys: Sequence[str], list_col: str = "models",
                    out: str = "names") -> DataFrame:
    """Per key, the ascending sorted distinct non-NULL names found in the list column."""
    names = (events.select(*keys, F.explode(list_col).alias("_name"))
             .filter(F.col("_name").isNotNull()).distinct())
    return names.groupBy(*keys).agg(F.sort_array(F.collect_list("_name")).alias(out))


def progress_totals(requests: DataFrame) -> DataFrame:
    """Mergeable totals per learner and lesson: action counts, passed flag, last time, model set.

    Run events are exploded into one row per listed model, and an event is counted on
    its first row only, so counts and the distinct model set come from one aggregation
    that Spark can combine map-side and that a streaming query can keep in its state.
    """
    keys = ["user_id", "lesson_id"]
    action = F.col("action")
    events = _counted_events(requests).select(
        *keys, "action", "_passed", "ts",
        F.posexplode_outer(F.when(action == "run_models", F.col("models"))).alias("_pos", "_model"))
    first = F.coalesce(F.col("_pos"), F.lit(0)) == 0
    return events.groupBy(*keys).agg(
        F.count_if(first & (action == "initialize")).alias("n_init"),
        F.count_if(first & (action == "run_models")).alias("n_runs"),
        F.count_if(first & (action == "run_query")).alias("n_queries"),
        F.max("_passed").alias("any_passed"),
        F.max("ts").alias("last_updated"),
        F.collect_set("_model").alias("models_executed"),
    )


def progress_columns(totals: DataFrame) -> DataFrame:
    """Score, queries, executed models and completed steps from the per-lesson totals."""
    points = (F.col("n_init") * ACTION_POINTS["initialize"] + F.col("n_runs") * ACTION_POINTS["run_models"]
              + F.col("n_queries") * ACTION_POINTS["run_query"])
    progress = F.when(F.col("any_passed"), F.lit(MAX_PROGRESS)).otherwise(F.least(F.lit(MAX_PROGRESS), points))
    executed = F.sort_array(F.coalesce(F.col("models_executed"), F.array().cast("array<string>")))
    steps = F.array_sort(F.array_compact(F.array(
        F.when(F.col("n_init") > 0, F.lit("sandbox_initialized")),
        F.when(F.col("any_passed"), F.lit("lesson_completed")),
    )))
    return totals.select(
        "user_id", "lesson_id",
        progress.cast("bigint").alias("lesson_progress"),
        F.col("n_queries").cast("bigint").alias("queries_run"),
        executed.alias("models_executed"),
        F.size(executed).cast("bigint").alias("models_count"),
        steps.alias("completed_steps"),
        F.size(steps).cast("bigint").alias("steps_count"),
        "last_updated",
    )


def progress_rollup(requests: DataFrame) -> DataFrame:
    """Score, queries, executed models and completed steps per learner and lesson."""
    return progress_columns(progress_totals(requests))


def progress_summary(requests: DataFrame, progress: DataFrame, lessons: Sequence[str] = LESSONS) -> DataFrame:
    """Per learner: lessons in total, completed (100) and in progress (above 0, below 100).

    Missing progress counts as 0 and lessons outside the list are ignored, so the counts
    come from one aggregation of the learner's known lessons; no learner x lesson grid
    is built.
    """
    learners = requests.filter(F.col("user_id").isNotNull()).select("user_id").distinct()
    p = F.col("lesson_progress")
    known = progress.filter(F.col("lesson_id").isin(*lessons)).groupBy("user_id").agg(
        F.count_if(p == MAX_PROGRESS).alias("completed"),
        F.count_if((p > 0) & (p < MAX_PROGRESS)).alias("in_progress"),
    )
    return learners.join(known, "user_id", "left").select(
        "user_id",
        F.lit(len(lessons)).cast("bigint").alias("total_lessons"),
        F.coalesce(F.col("completed"), F.lit(0)).cast("bigint").alias("completed_lessons"),
        F.coalesce(F.col("in_progress"), F.lit(0)).cast("bigint").alias("in_progress_lessons"),
    )


def merge_executed_models(requests: DataFrame) -> DataFrame:
    """Per learner, the distinct union of every model name they ran, across all lessons."""
    runs = requests.filter((F.col("action") == "run_models") & F.col("user_id").isNotNull())
    users = runs.select("user_id").distinct()
    names = _distinct_names(runs, ["user_id"], out="models")
    models = F.coalesce(F.col("models"), F.array().cast("array<string>"))
    return users.join(names, "user_id", "left").select(
        "user_id", models.alias("models"), F.size(models).cast("bigint").alias("model_count"))


def model_saves(requests: DataFrame) -> DataFrame:
    """Saved model edits: save requests naming a learner, a lesson and a model."""
    return requests.filter(
        (F.col("action") == "save_model") & F.col("user_id").isNotNull() & F.col("lesson_id").isNotNull()
        & F.col("model_name").isNotNull())


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key: the values of the row that is last by the order columns.

    Later order values win, and a later column breaks ties of an earlier one.  This is an
    aggregation, not a sort: each task keeps one best row per key.
    """
    best = F.max_by(F.struct(*[F.col(v) for v in values]), F.struct(*[F.col(o) for o in order]))
    return df.groupBy(*keys).agg(best.alias("_best")).select(*keys, *[F.col(f"_best.{v}").alias(v) for v in values])


def latest_model_sql(requests: DataFrame) -> DataFrame:
    """The current SQL of every model of every learner project (latest save; ties to the larger id)."""
    keys = ["user_id", "lesson_id", "model_name"]
    latest = latest_per_key(model_saves(requests), keys, ["ts", "request_id"], ["body"])
    return latest.select(*keys, F.col("body").alias("sql_text"))


def edits_table(requests: DataFrame) -> DataFrame:
    """Saved edits in the shape of the stored edits table."""
    return model_saves(requests).select(
        "user_id", "lesson_id", "model_name", F.col("body").alias("model_sql"),
        F.col("ts").alias("last_updated"), "request_id")


def upsert_latest(current: DataFrame, changes: DataFrame,
                  keys: Sequence[str] = ("user_id", "lesson_id", "model_name"),
                  order: Sequence[str] = ("last_updated", "request_id")) -> DataFrame:
    """Merges changes into the current rows so each key keeps only its last row.

    The result does not depend on which side a row comes from or on arrival order.
    """
    both = current.unionByName(changes)
    values = [c for c in current.columns if c not in keys]
    return latest_per_key(both, list(keys), list(order), values).select(*current.columns)


# Time buckets of the as-of lookup: each window partition holds one key's events of one hour.
BUCKET_MICROS = 3_600_000_000


def resolve_overrides(requests: DataFrame) -> DataFrame:
    """For each model of each run, the learner's latest saved edit at or before the run.

    An as-of lookup written as windows, without pairing runs with edits.  Runs and
    edits of the same learner, lesson and model are ordered by time (edits before runs
    at the same instant, then by request id).  A window partition holds one key's
    events of one hour only, so a key with a huge share of all events is still split
    over many tasks.  Within the hour each run takes the last edit seen so far; before
    the hour's first edit it takes the last edit of the key's earlier hours, carried
    forward over one summary row per key and hour.  No edit means the lesson default
    applies.
    """
    keys = ["user_id", "lesson_id", "model_name"]
    runs = (requests.filter((F.col("action") == "run_models") & F.col("user_id").isNotNull()
                            & F.col("lesson_id").isNotNull())
            .select("request_id", "ts", "user_id", "lesson_id", F.explode("models").alias("model_name"))
            .filter(F.col("model_name").isNotNull())
            .dropDuplicates(["request_id", "model_name"]))
    edit_type = "struct<sql:string,id:bigint>"
    edits = model_saves(requests).select(
        "request_id", "ts", "user_id", "lesson_id", "model_name",
        F.struct(F.col("body").alias("sql"), F.col("request_id").alias("id")).alias("edit"))
    timeline = (runs.withColumn("edit", F.lit(None).cast(edit_type)).withColumn("_kind", F.lit(1))
                .unionByName(edits.withColumn("_kind", F.lit(0)))
                .withColumn("_bucket", F.floor(F.unix_micros("ts") / F.lit(BUCKET_MICROS))))
    in_bucket = (Window.partitionBy(*keys, "_bucket").orderBy("ts", "_kind", "request_id")
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    seen = timeline.withColumn("_in_bucket", F.last("edit", ignorenulls=True).over(in_bucket))
    bucket_last = timeline.groupBy(*keys, "_bucket").agg(
        F.max_by("edit", F.when(F.col("_kind") == 0, F.struct("ts", "request_id"))).alias("_bucket_edit"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = bucket_last.select(*keys, "_bucket", F.last("_bucket_edit", ignorenulls=True).over(earlier)
                                 .alias("_carried"))
    resolved = (seen.filter(F.col("_kind") == 1).join(carried, [*keys, "_bucket"])
                .withColumn("_in_force", F.coalesce("_in_bucket", "_carried")))
    return resolved.select(
        "request_id", "user_id", "lesson_id", "model_name",
        F.col("_in_force.sql").alias("resolved_sql"),
        F.col("_in_force").isNull().alias("uses_default"),
        F.col("_in_force.id").alias("edit_request_id"),
    )


def last_n_turns(conversations: DataFrame, n: int = 10) -> DataFrame:
    """The last n messages of each conversation, oldest first; missing role 'user', missing text ''."""
    newest_first = Window.partitionBy("conv_id").orderBy(F.desc_nulls_last("turn"))
    whole = Window.partitionBy("conv_id")
    ranked = (conversations.withColumn("_rn", F.row_number().over(newest_first))
              .filter(F.col("_rn") <= n)
              .withColumn("_kept", F.count(F.lit(1)).over(whole)))
    return ranked.select(
        "conv_id", "turn",
        (F.col("_kept") - F.col("_rn") + 1).cast("bigint").alias("position"),
        F.coalesce(F.col("role"), F.lit("user")).alias("role"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
    )


def learner_schema_names(requests: DataFrame, prefix: str = "learner_", digits: int = 8) -> DataFrame:
    """Namespace name per learner name, with a flag where two names share a namespace."""
    names = requests.filter(F.col("user_name").isNotNull()).select("user_name").distinct()
    named = names.withColumn("schema_name", hashed_id("user_name", prefix, digits))
    shared = named.groupBy("schema_name").agg(F.count(F.lit(1)).alias("_names"))
    return named.join(shared, "schema_name").select(
        "user_name", "schema_name", (F.col("_names") > 1).alias("collides"))


def step_labels(requests: DataFrame, extra_steps: Sequence[str] = STEP_NAMES) -> DataFrame:
    """Display label for every action name in the log and every progress step name."""
    actions = requests.filter(F.col("action").isNotNull()).select(F.col("action").alias("name"))
    steps = requests.sparkSession.createDataFrame([(s,) for s in extra_steps], "name string")
    names = actions.unionByName(steps).distinct()
    return names.select("name", display_label("name").alias("label"))


def lesson_funnel(requests: DataFrame) -> DataFrame:
    """Per lesson and step: how many learners got there in order, and their median hours since the step before.

    A step is reached by the first such request after the one that reached the step before.  Each step's requests are
    joined to what learners had reached and reduced to the first one, so a busy learner's requests need not be sorted
    in one task.  A median keeps the distinct waits of its lesson and step, with their counts, in one task.
    """
    keys = ["user_id", "lesson_id"]
    events = requests.filter(F.col("user_id").isNotNull() & F.col("lesson_id").isNotNull())
    place = F.struct("ts", "request_id")

    def is_step(action: str) -> Column:
        found = (F.col("action") == action) & F.col("ts").isNotNull()
        return found & F.col("passed") if action == "validate" else found

    reached, times = events.groupBy(*keys).agg(F.min(F.when(is_step(FUNNEL[0]), place)).alias("at_1")), ["at_1"]
    for step, action in enumerate(FUNNEL[1:], 2):
        those = events.filter(is_step(action)).select(*(F.col(key).alias(f"own_{key}") for key in keys), place.alias("at"))
        same = [F.col(key) == F.col(f"own_{key}") for key in keys]
        reached = (reached.join(those, [*same, F.col("at") > F.col(times[-1])], "left")
                   .groupBy(*keys, *times).agg(F.min("at").alias(f"at_{step}")))
        times.append(f"at_{step}")

    def micros(name: str) -> Column:
        return F.unix_micros(F.col(f"{name}.ts").cast("timestamp"))

    steps = [F.struct(F.lit(step).cast("bigint").alias("step"), F.lit(action).alias("action"),
                      F.col(f"at_{step}").isNotNull().alias("there"),
                      (micros(f"at_{step}") - micros(f"at_{step - 1}") if step > 1 else F.lit(None).cast("bigint")).alias("wait"))
             for step, action in enumerate(FUNNEL, 1)]
    return (reached.select("lesson_id", F.inline(F.array(*steps)))
            .groupBy("lesson_id", "step", "action")
            .agg(F.count_if("there").alias("learners"), (F.median("wait") / 3.6e9).alias("median_hours")))
