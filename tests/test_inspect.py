"""Result inspection: the preview holds the smallest ids, and every previewed row exists."""

import pytest

import frames
from tidemart.plans import checks


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_preview_rows(spark, request, which):
    d = request.getfixturevalue(which)
    got = checks.preview_rows(spark, d).collect()
    ids = [r[0] for r in frames.duck(d, "SELECT sale_id FROM raw_sales ORDER BY sale_id NULLS LAST LIMIT 10").records]
    assert sorted((r.sale_id is None, r.sale_id or 0) for r in got) == sorted((i is None, i or 0) for i in ids)
    table = frames.spark_rows(spark.read.parquet(f"{d}/raw_sales.parquet"))
    assert all(k in table for k in frames.rows([tuple(r) for r in got]))
