"""Lineage jobs on small projects written here, and build order against a plain-Python search."""

import json

import pytest

import frames
from tidemart.plans import lineage as lineage_jobs


def refs(text):
    """Names of referenced models, read by cutting the text at its braces and quotes."""
    calls = [block.split("}}")[0] for block in (text or "").split("{{")[1:]]
    return [call.replace('"', "'").split("'")[1] for call in calls if call.strip().startswith("ref")]


# Made-up model texts: a diamond, a two-model cycle below a staging model, a self-reference,
# a reference to a model that was never saved and a call inside a comment.
MODELS = [
    (1, "retail", "stg_a", "/*\n  Learning goal\n  - bullet\n   Cleans a  \n*/\n{{ config(materialized='table') }}\n"
                           "select id, x as y from {{ source('raw', 'a') }}"),
    (1, "retail", "fct_b", "select a.id, count(*) as n, coalesce(f(x, y), 0) as z from {{ ref('stg_a') }} a"),
    (1, "retail", "dim_c", "select * from {{ ref(\"stg_a\") }} join {{ ref('fct_b') }} using (id)"),
    (1, "retail", "report", "-- {{ ref('dim_c') }}\nselect 1 as one from {{ ref('fct_b') }}"),
    (1, "retail", "loop_a", "select * from {{ ref('loop_b') }} join {{ ref('stg_a') }}"),
    (1, "retail", "loop_b", "select * from {{ref('loop_a')}}"),
    (1, "retail", "after_loop", "select * from {{ ref('loop_b') }} join {{ ref('ghost') }}"),
    (1, "retail", "selfish", "select * from {{ ref('selfish') }}"),
    (2, "retail", "stg_a", "select * from {{ source(\"raw\", \"a\") }} /* no description here */"),
    (2, "energy", "alone", None),
]


def models_frame(spark):
    return spark.createDataFrame(MODELS, "user_id bigint, lesson_id string, model_name string, sql_text string")


def expected_levels(models):
    """Longest chain of saved parents per model by depth-first search; None on or below a cycle."""
    saved = {(u, l, m) for u, l, m, _ in models}
    parents = {(u, l, m): {(u, l, p) for p in refs(t) if (u, l, p) in saved} for u, l, m, t in models}

    def reaches(start, goal, seen):
        for p in parents[start]:
            if p == goal or (p not in seen and (seen.add(p) or reaches(p, goal, seen))):
                return True
        return False

    on_cycle = {k: reaches(k, k, set()) for k in parents}
    memo = {}

    def level(k, path):
        if k in memo:
            return memo[k]
        if on_cycle[k] or k in path:
            return None
        levels = [level(p, path | {k}) for p in parents[k]]
        memo[k] = None if any(x is None for x in levels) else (1 + max(levels) if levels else 0)
        return memo[k]

    return {(*k, level(k, frozenset()), on_cycle[k]) for k in parents}


def test_build_order_on_saved_projects(spark, sf01, odd):
    sql = ("SELECT user_id, lesson_id, model_name, arg_max_null(body, (ts, request_id)) FROM app_requests "
           "WHERE action = 'save_model' AND user_id IS NOT NULL AND lesson_id IS NOT NULL "
           "AND model_name IS NOT NULL GROUP BY 1, 2, 3")
    for data_dir in (sf01, odd):
        models = frames.duck(data_dir, sql).records
        got = {tuple(r) for r in lineage_jobs.model_build_order(spark, data_dir).collect()}
        assert got == expected_levels(models)


CONFIGS = {
    "{{ config(materialized='table') }} select 1": "table",
    '{{config( materialized = "incremental" )}}': "incremental",
    "{{ config(tags=['x'], materialized='table') }}": "table",
    "{{ config(tags=['x']) }} {{ config(materialized='table') }}": "view",
    "{{ ref('a') }} {{ config(materialized='table') }}": "table",
    "{{ config(enabled=true) }} select 1 {{ config(materialized='table') }}": "view",
    "{{ config(not_materialized='table') }}": "view",
    "select 'materialized' from {{ ref('materialized=') }}": "view",
}


COLUMNS = {
    "select a.id, count(*) as n, coalesce(f(x, y), 0) as z from t": [("id", "a.id"), ("n", "count(*)"), ("z", "coalesce(f(x, y), 0)")],
    "SELECT DISTINCT coalesce(x, sum(y)) AS z, * FROM t": [("z", "coalesce(x, sum(y))"), (None, "*")],
    "select 'a, (b' as s, cast(x as int), (select max(v), 1 from u where w in (1, 2)) as best from t":
        [("s", "'a, (b'"), (None, "cast(x as int)"), ("best", "(select max(v), 1 from u where w in (1, 2))")],
    "select /* a, b */ größe, x -- c, d\n as \"two words\" from t": [("größe", "größe"), ("two words", "x")],
    "select from_date, 1 as one": [("from_date", "from_date"), ("one", "1")],
    "no list here": [], None: [],
}


def test_published_graphs_hold_nodes_edges_and_summary(spark, sf01, tmp_path):
    folder = str(tmp_path / "graphs")
    graphs = {(row.user_id, row.lesson_id): row for row in lineage_jobs.publish_lineage_graph(spark, sf01, folder).collect()}
    nodes, edges = {}, {}
    for row in lineage_jobs.lineage_nodes(spark, sf01).collect():
        nodes.setdefault((row.user_id, row.lesson_id), []).append(
            (row.node_id, row.name, row.layer or "source", row.materialization, row.description))
    for row in lineage_jobs.lineage_edges(spark, sf01).collect():
        edges.setdefault((row.user_id, row.lesson_id), []).append((row.from_node, row.to_node))
    columns = {(row.user_id, row.lesson_id, f"model.{row.model_name}", row.position): (row.column_name, row.expression)
               for row in lineage_jobs.model_columns(spark, sf01).collect()}
    summary = {row[:2]: row[2:] for row in map(tuple, lineage_jobs.lineage_summary(spark, sf01).collect())}
    assert set(graphs) == set(summary) and len(graphs) > 5
    for project, row in graphs.items():
        assert [tuple(node)[:5] for node in row.nodes] == sorted(nodes[project])
        assert [tuple(edge) for edge in row.edges] == sorted(edges.get(project, []))
        assert tuple(row.summary) == summary[project]
        for node in row.nodes:
            for i, column in enumerate(node.columns):
                assert columns.pop((*project, node.id, i + 1)) == tuple(column)
    assert not columns
    lines = [json.loads(line) for path in (tmp_path / "graphs").glob("part-*") for line in path.read_text().splitlines()]
    assert {(line["user_id"], line["lesson_id"]) for line in lines} == set(graphs) and len(lines) == len(graphs)
    assert all(node["materialization"] is None for line in lines for node in line["nodes"] if node["type"] == "source")
