"""Publishing the domains into a namespace: raw tables, staging views and stored marts.

Raw inputs are registered as external tables over their files with the declared
schemas (no copy is made).  Staging models are published as persistent SQL views over
those tables, so they store no rows and always show the current raw data.  Marts are
computed with the DataFrame jobs and stored as tables; each write goes to a new folder
and only then replaces the table, so a failed write leaves the old table readable.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from datetime import date, datetime, timezone
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.plans import marts
from tidemart.session import scratch_dir
from tidemart.sources.schemas import ALL_SCHEMAS
from tidemart.sources.tables import current_namespace, ensure_namespace, table_path

_VIEWS = Path(__file__).parent / "views"

# Per domain: raw inputs, staging views and stored marts, in the order they are written.
DOMAINS: dict[str, dict[str, list[str]]] = {
    "commerce": {"raw": ["raw_customers", "raw_orders"],
                 "views": ["stg_customers", "stg_orders"],
                 "tables": ["customer_orders"]},
    "payments": {"raw": ["raw_transactions", "raw_merchants", "raw_fraud_flags"],
                 "views": ["stg_transactions", "stg_merchants"],
                 "tables": ["fact_daily_revenue", "dim_merchant_segments", "fact_fraud_analysis"]},
    "retail": {"raw": ["raw_sales", "raw_products", "raw_stores"],
               "views": ["stg_sales", "stg_products", "stg_stores"],
               "tables": ["fact_daily_sales", "dim_product"]},
    "energy": {"raw": ["raw_meter_readings", "raw_households", "raw_rate_plans"],
               "views": ["stg_meter_readings", "stg_households", "stg_rate_plans"],
               "tables": ["fact_hourly_consumption", "dim_household_usage"]},
}
# A domain counts as complete once it has written this many relations.
MIN_RELATIONS = {"commerce": 3, "payments": 5, "retail": 5, "energy": 5}

REPORT_SCHEMA = "relation string, kind string, row_count bigint"


def staging_view_sql(name: str, as_of: date = marts.REPORT_DATE, run_ts: datetime = marts.RUN_TS) -> str:
    """The SELECT of a staging view, with the reporting date and audit stamp filled in."""
    stamp = run_ts if run_ts.tzinfo else run_ts.replace(tzinfo=timezone.utc)
    stamp_text = stamp.astimezone(timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f") + "Z"
    return (_VIEWS / f"{name}.sql").read_text().format(as_of=as_of.isoformat(), run_ts=stamp_text)


def register_raw_table(spark: SparkSession, db: str, data_dir: str, name: str) -> str:
    """An external table over a raw table's files, with its declared column types."""
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ALL_SCHEMAS[name].fields)
    return _replace_table(spark, db, name, f"({ddl}) USING parquet LOCATION '{table_path(data_dir, name)}'")


def _replace_table(spark: SparkSession, db: str, name: str, definition: str) -> str:
    """Creates a table under another name first, so that an older one stays if that fails."""
    full, new = f"`{db}`.`{name}`", f"`{db}`.`{name}_{uuid.uuid4().hex}`"
    spark.sql(f"CREATE TABLE {new} {definition}")
    spark.sql(f"DROP TABLE IF EXISTS {full}")
    spark.sql(f"ALTER TABLE {new} RENAME TO {full}")
    return full


def publish_staging_view(spark: SparkSession, db: str, name: str, as_of: date = marts.REPORT_DATE,
                         run_ts: datetime = marts.RUN_TS) -> str:
    """A persistent view of a staging model over the raw tables of the namespace."""
    with current_namespace(spark, db):
        spark.sql(f"CREATE OR REPLACE VIEW `{db}`.`{name}` AS {staging_view_sql(name, as_of, run_ts)}")
    return f"`{db}`.`{name}`"


def store_table(df: DataFrame, db: str, name: str, storage_root: str) -> str:
    """Writes rows to a new folder, then points the table of that name at it."""
    location = f"{storage_root.rstrip('/')}/{db}/{name}/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(location)
    return _replace_table(df.sparkSession, db, name, f"USING parquet LOCATION '{location}'")


def default_storage(spark: SparkSession) -> str:
    """Where stored tables go when no folder is given: below the shared checkpoint folder."""
    return scratch_dir(spark, "warehouse")


def _mart(name: str) -> Callable[..., DataFrame]:
    return getattr(marts, name)


def _mart_rows(spark: SparkSession, data_dir: str, name: str, as_of: date, run_ts: datetime) -> DataFrame:
    fn = _mart(name)
    kwargs = {"run_ts": run_ts}
    if "as_of" in fn.__code__.co_varnames[:fn.__code__.co_argcount]:
        kwargs["as_of"] = as_of
    return fn(spark, data_dir, **kwargs)


def refresh_domain(spark: SparkSession, data_dir: str, domain: str, db: str, storage_root: str | None = None,
                   as_of: date = marts.REPORT_DATE, run_ts: datetime = marts.RUN_TS,
                   written: list[tuple[str, str, int]] | None = None) -> list[tuple[str, str, int]]:
    """Registers the domain's raw tables, publishes its views and stores its marts, in order.

    Each relation is reported once written, with the rows it holds; the first error
    stops the domain.  Pass a list as ``written`` to see what was written before an error.
    """
    spec = DOMAINS[domain]
    storage_root = storage_root or default_storage(spark)
    written = [] if written is None else written
    ensure_namespace(spark, db, f"{storage_root.rstrip('/')}/{db}.db")
    for raw in spec["raw"]:
        register_raw_table(spark, db, data_dir, raw)
    for view in spec["views"]:
        full = publish_staging_view(spark, db, view, as_of, run_ts)
        written.append((view, "view", spark.table(full).count()))
    for table in spec["tables"]:
        full = store_table(_mart_rows(spark, data_dir, table, as_of, run_ts), db, table, storage_root)
        written.append((table, "table", spark.table(full).count()))
    return written


def refresh_report(spark: SparkSession, written: list[tuple[str, str, int]]) -> DataFrame:
    return spark.createDataFrame(written, REPORT_SCHEMA)


def refresh_all_domains(spark: SparkSession, data_dir: str, db: str = "tidemart_all", storage_root: str | None = None,
                        as_of: date = marts.REPORT_DATE, run_ts: datetime = marts.RUN_TS,
                        errors: dict[str, Exception] | None = None) -> DataFrame:
    """Refreshes every domain into one namespace; a failing domain does not stop the others.

    Its error is logged, and put into ``errors`` by domain if that is given.
    """
    storage_root = storage_root or default_storage(spark)
    rows = []
    for domain in DOMAINS:
        written: list[tuple[str, str, int]] = []
        try:
            refresh_domain(spark, data_dir, domain, db, storage_root, as_of, run_ts, written)
        except Exception as error:  # the domain stops; what it wrote is still reported
            logging.getLogger(__name__).exception("refresh of %s failed", domain)
            if errors is not None:
                errors[domain] = error
        complete = len(written) >= MIN_RELATIONS[domain]
        rows += [(domain, rel, kind, n, complete) for rel, kind, n in written]
    return spark.createDataFrame(
        rows, "domain string, relation string, kind string, row_count bigint, domain_complete boolean")


def table_census(spark: SparkSession, db: str, expected_min: int = 5) -> DataFrame:
    """Rows per stored table of a namespace; temporary views are not tables of the namespace."""
    names = [t.name for t in spark.catalog.listTables(db) if not t.isTemporary and t.tableType != "VIEW"]
    schema = "table_name string, row_count bigint"
    if not names:
        counts = spark.createDataFrame([], schema)
    else:
        counts = reduce(DataFrame.unionByName, [
            spark.table(f"`{db}`.`{n}`").agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(n).alias("table_name"), "row_count") for n in names])
    total = len(names)
    return counts.select("table_name", "row_count", F.lit(total).cast("bigint").alias("tables_in_namespace"),
                         F.lit(total >= expected_min).alias("meets_minimum"))


def publish_staging_views(spark: SparkSession, db: str, as_of: date = marts.REPORT_DATE,
                          run_ts: datetime = marts.RUN_TS) -> DataFrame:
    """Publishes all ten staging views over the namespace's stored raw tables; rows per view."""
    names = [v for spec in DOMAINS.values() for v in spec["views"]]
    for name in names:
        publish_staging_view(spark, db, name, as_of, run_ts)
    return reduce(DataFrame.unionByName, [
        spark.table(f"`{db}`.`{n}`").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(n).alias("view_name"), "row_count") for n in names])


def domain_job(domain: str) -> Callable[[SparkSession, str], DataFrame]:
    """A job (session, folder) that refreshes one domain into its own namespace and reports it."""
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return refresh_report(spark, refresh_domain(spark, data_dir, domain, f"tidemart_{domain}"))
    run.__name__ = f"refresh_{domain}"
    return run


refresh_commerce = domain_job("commerce")
refresh_payments = domain_job("payments")
refresh_retail = domain_job("retail")
refresh_energy = domain_job("energy")


def export_mart_json(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Builds customer_orders, writes it as JSON lines and returns the written lines."""
    from tidemart.sources.files import export_json_lines, read_json_lines

    folder = folder or scratch_dir(spark, "export-customer-orders")
    export_json_lines(marts.customer_orders(spark, data_dir), folder)
    return read_json_lines(spark, folder, "customer_id")


# A user's query used when none is given: order totals per status.
DEFAULT_USER_SQL = ("SELECT status, count(*) AS orders, sum(amount) AS amount "
                    "FROM raw_orders GROUP BY status")


def run_sql(spark: SparkSession, data_dir: str, sql_text: str = DEFAULT_USER_SQL,
            db: str = "tidemart_sandbox") -> DataFrame:
    """Runs a user's SQL against the namespace holding the raw tables of a folder."""
    from tidemart.sources.tables import run_sql as run_in_namespace

    ensure_namespace(spark, db, f"{default_storage(spark)}/{db}.db")
    for name in (n for spec in DOMAINS.values() for n in spec["raw"]):
        register_raw_table(spark, db, data_dir, name)
    return run_in_namespace(spark, db, sql_text)
