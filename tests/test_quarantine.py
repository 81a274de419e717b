"""Clean and quarantined rows of the raw tables, and where the rows behind the marts end up."""

from tidemart.operators import quality
from tidemart.plans import checks, marts
from tidemart.sources.schemas import RAW_SCHEMAS
from tidemart.sources.tables import read_table


def test_clean_tables_pass_every_check(spark, odd, tmp_path):
    first = {row.table_name: row for row in checks.quarantine_sources(spark, odd, str(tmp_path / "first")).collect()}
    assert set(first) == set(RAW_SCHEMAS) and any(row.rows_quarantined for row in first.values())
    clean = str(tmp_path / "first" / "clean")
    assert all(row.passed for row in checks.quality_report(spark, clean).collect())
    for row in checks.quarantine_sources(spark, clean, str(tmp_path / "second")).collect():
        assert (row.repeats_removed, row.rows_quarantined) == (0, 0) and row.rows_clean == first[row.table_name].rows_clean
    assert marts.customer_orders(spark, clean).count() == first["raw_customers"].rows_clean


def test_rows_name_the_checks_they_fail(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (2, "b"), (None, "c"), (None, None), (3, None), (3, None)],
                                 "id bigint, email string")
    judged = quality.row_verdicts(quality.distinct_rows(rows), ["id", "email"], ["id"]).collect()
    assert {(row.id, row.email, row.copies): row.failed_checks for row in judged} == {
        (1, "a", 1): ["unique id"], (1, "b", 1): ["unique id", "unique email"], (2, "b", 1): ["unique email"],
        (None, "c", 1): ["not_null id"], (None, None, 1): ["not_null id"], (3, None, 2): []}


def test_reconciled_rows_add_up_to_raw_tables_and_marts(spark, odd):
    found = {}
    for row in checks.reconcile_marts(spark, odd).collect():
        found.setdefault(row.mart, {})[row.outcome] = row
    for mart, table, total in (("customer_orders", "raw_orders", "total_orders"),
                               ("fact_daily_revenue", "raw_transactions", "total_transactions"),
                               ("fact_daily_sales", "raw_sales", "total_transactions"),
                               ("fact_hourly_consumption", "raw_meter_readings", None)):
        assert sum(row.source_rows for row in found[mart].values()) == read_table(spark, odd, table).count()
        rows = getattr(marts, mart)(spark, odd)
        counted = rows.agg({total: "sum"}).first()[0] if total else rows.count()
        assert found[mart]["kept"].joined_rows == (counted or 0)
