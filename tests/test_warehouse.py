"""Refreshing the domains into a namespace, the staging views, JSON export and user SQL."""

import json

from tidemart.plans import marts, warehouse


def same_rows(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_refresh_all_domains(spark, sf01):
    report = warehouse.refresh_all_domains(spark, sf01, "test_refresh_all")
    rows = {r.relation: r for r in report.collect()}
    assert len(rows) == 18 and all(r.domain_complete for r in rows.values())
    for name, r in rows.items():
        stored = spark.table(f"test_refresh_all.{name}")
        assert r.row_count == stored.count()
        assert r.kind == ("view" if name.startswith("stg_") else "table")
        assert same_rows(stored, getattr(marts, name)(spark, sf01)), name
    again = warehouse.refresh_all_domains(spark, sf01, "test_refresh_all")
    assert same_rows(again, report)


def test_refresh_stops_at_failing_domain(spark, sf01, tmp_path):
    # A folder without the raw sales table: retail fails at its first view, the others complete.
    from pathlib import Path
    partial = tmp_path / "partial"
    partial.mkdir()
    for f in Path(sf01).glob("raw_*.parquet"):
        if f.stem not in ("raw_sales",):
            (partial / f.name).symlink_to(f)
    errors, namespace = {}, spark.catalog.currentDatabase()
    report = warehouse.refresh_all_domains(spark, str(partial), "test_refresh_partial", errors=errors)
    assert list(errors) == ["retail"] and "raw_sales" in str(errors["retail"])
    assert spark.catalog.currentDatabase() == namespace
    by_domain = {}
    for r in report.collect():
        by_domain.setdefault(r.domain, []).append(r)
    assert "retail" not in by_domain or not by_domain["retail"][0].domain_complete
    assert all(r.domain_complete for d in ("commerce", "payments", "energy") for r in by_domain[d])


def test_views_follow_replaced_raw_table(spark, sf01, odd):
    db = "test_views_follow"
    warehouse.refresh_domain(spark, sf01, "commerce", db)
    before = spark.table(f"{db}.stg_orders").count()
    warehouse.register_raw_table(spark, db, odd, "raw_orders")
    after = spark.table(f"{db}.stg_orders")
    assert same_rows(after, marts.stg_orders(spark, odd))
    assert before != after.count()


def test_export_json_lines(spark, sf01):
    import datetime as dt
    from collections import Counter
    from decimal import Decimal

    lines = warehouse.export_mart_json(spark, sf01)
    mart = marts.customer_orders(spark, sf01)
    columns = mart.columns

    def norm(v):
        if isinstance(v, (Decimal, float, int)) and not isinstance(v, bool):
            return round(float(v), 6)
        if isinstance(v, dt.datetime):
            return "timestamp"
        if isinstance(v, dt.date):
            return v.isoformat()
        return v

    def norm_text(k, v):
        if isinstance(v, str) and k in stamp_columns:
            dt.datetime.fromisoformat(v)
            return "timestamp"
        return norm(v)

    stamp_columns = {f.name for f in mart.schema.fields if f.dataType.typeName().startswith("timestamp")}
    expected = Counter(tuple(norm(v) for v in row) for row in mart.collect())
    got = Counter()
    for r in lines.collect():
        parsed = json.loads(r.line)
        assert set(parsed) == set(columns) and parsed["customer_id"] == r.customer_id
        got[tuple(norm_text(k, parsed[k]) for k in columns)] += 1
    assert got == expected


def test_run_sql(spark, sf01):
    got = warehouse.run_sql(spark, sf01, "SELECT count(*) AS n FROM raw_orders").first().n
    assert got == spark.read.parquet(f"{sf01}/raw_orders.parquet").count()
