"""Every job that has a plain-SQL statement equals it when the statement runs in DuckDB."""

import pytest

import frames
from tidemart.operators import sql as sqlspec
from tidemart.plans import activity, checks, lineage, marts, warehouse

JOB_MODULES = [marts, checks, activity, lineage, warehouse]

# Rows whose result is open (ties at a cut) are left out of the comparison: for each
# query, a DuckDB statement listing the keys whose rows are fixed, and the key column.
FIXED_KEYS = {
    "last_n_turns": ("SELECT conv_id FROM conversations GROUP BY conv_id "
                     "HAVING count(*) = count(DISTINCT coalesce(turn, -9223372036854775808))", 0),
}


def job(name):
    for module in JOB_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sqlspec.available())
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_model_equals_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    df = job(name)(spark, data_dir)
    expected = frames.duck(data_dir, sqlspec.load(name))
    if name in FIXED_KEYS:
        sql, pos = FIXED_KEYS[name]
        fixed = {r[0] for r in frames.duck(data_dir, sql).records}
        col = df.columns[pos]
        df = df.filter(df[col].isin(list(fixed)))
        expected = frames.Result(expected.columns, [r for r in expected.records if r[pos] in fixed])
    extra, missing = frames.diff(df, expected)
    assert not extra and not missing, (list(extra)[:3], list(missing)[:3])
