"""Reading and compacting an upsert table while batches arrive, repeat and break off (rows made up for the tests)."""

import pytest

from tidemart.streaming import jobs

KEYS = ["k"]


def test_compaction_changes_no_result(spark, tmp_path):
    table, written = str(tmp_path / "table"), {}

    def deliver(batch, rows):
        written[batch] = rows
        spark.createDataFrame(rows, "k int, v int").write.mode("overwrite").parquet(f"{table}/_batch={batch}")

    def rows():
        newest = {k: batch for batch in sorted(written) for k, _ in written[batch]}
        wanted = sorted((k, v) for batch, own in written.items() for k, v in own if newest[k] == batch)
        assert sorted(map(tuple, jobs.read_upserted(spark, table, KEYS).collect())) == wanted

    def copies():
        return sorted(p.name.split("-")[0] for p in (tmp_path / "table" / "_copies").glob("*"))

    deliver(0, [(1, 10), (2, 20)])
    deliver(1, [(2, 21), (2, 22), (3, 30)])
    rows()
    jobs.compact_upserted(spark, table, KEYS)
    rows()
    jobs.compact_upserted(spark, table, KEYS)
    assert copies() == ["1"]
    deliver(1, written[1])
    deliver(2, [(1, 11), (4, 40)])
    rows()
    deliver(3, [(5, 50)])
    deliver(4, [(1, 12)])
    (tmp_path / "table" / "_batch=3" / "_SUCCESS").unlink()  # as if this batch were still being written
    jobs.compact_upserted(spark, table, KEYS)
    assert copies() == ["1", "2"]
    rows()
    deliver(3, [(5, 50), (6, 60)])
    (tmp_path / "table" / "_copies" / "9-broken").mkdir()  # as if a compaction had broken off
    rows()
    jobs.compact_upserted(spark, table, KEYS)
    assert copies() == ["1", "2", "4", "9"]
    rows()


def test_failed_compaction_leaves_the_table(spark, tmp_path):
    table = str(tmp_path / "table")
    spark.createDataFrame([(1, 10)], "k int, v int").write.parquet(f"{table}/_batch=0")
    (next((tmp_path / "table" / "_batch=0").glob("part-*"))).write_bytes(b"broken")
    with pytest.raises(Exception, match="."):
        jobs.compact_upserted(spark, table, KEYS)
    assert not any("_SUCCESS" in str(p) for p in (tmp_path / "table").glob("_copies/**/*"))
