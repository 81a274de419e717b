"""The rate limiter against a plain-Python replay of the whole log."""

import random
from datetime import datetime, timedelta, timezone

import pytest

import frames
from tidemart.operators import throttle
from tidemart.sources.tables import read_table
from tidemart.streaming import jobs

STRICT = ("/lesson/", "/api/ai/", "/api/stream-logs/")


def replay(rows):
    """Decisions for (request_id, client, path, microseconds) in the order of the ids."""
    windows, out = {}, {}
    for rid, key, path, ts in sorted(rows):
        limit = 20 if path is not None and any(p in path for p in STRICT) else 100
        start, count = windows.get(key, (None, 0))
        if start is None or ts - start > 60_000_000:
            start, count, ok = ts, 1, True
        elif count < limit:
            count, ok = count + 1, True
        else:
            ok = False
        windows[key] = (start, count)
        out[rid] = (key, limit, ok)
    return out


def decide(spark, rows):
    start = datetime(1970, 1, 1, tzinfo=timezone.utc)
    frame = spark.createDataFrame([(rid, start + timedelta(microseconds=ts), None, key, path) for rid, key, path, ts in rows],
                                  "request_id bigint, ts timestamp, forwarded_for string, remote_addr string, path string")
    return {r.request_id: (r.client_key, r.rate_limit, r.allowed) for r in throttle.throttle_requests(frame).collect()}


@pytest.mark.parametrize("which", ["sf01", "odd"])
@pytest.mark.parametrize("table", ["app_requests", "gateway_requests"])
def test_throttle_matches_replay(spark, request, which, table):
    data_dir = request.getfixturevalue(which)
    rows = frames.duck(data_dir, f"SELECT request_id, forwarded_for, remote_addr, path, epoch_us(ts) FROM {table}").records
    wanted = replay([(rid, fwd.split(",")[0].strip() if fwd else "unknown" if remote is None else remote, path, ts)
                     for rid, fwd, remote, path, ts in rows])
    got = throttle.throttle_requests(read_table(spark, data_dir, table))
    assert {r.request_id: (r.client_key, r.rate_limit, r.allowed) for r in got.collect()} == wanted


def test_busy_clients_without_gaps(spark, monkeypatch):
    """Made-up logs over days: clients that never pause, with late requests, bursts and both kinds of paths."""
    monkeypatch.setattr(throttle, "ID_RANGE", 700)
    rng, rows = random.Random(1), []
    for client, pause in (("steady", 25), ("busy", 3), ("rare", 4000), ("bursts", 50)):
        now = rng.randrange(10**9) * 1000
        for _ in range(5000):
            now += rng.randrange(pause * 2_000_000) if client != "bursts" or rng.random() < 0.01 else 100_000
            rows.append((now, client))
    ids = {row: i for i, row in enumerate(sorted(rows))}
    log = [(3 * i, client, rng.choice(["/lesson/x", "/home", None]), now - (rng.random() < 0.03) * rng.randrange(600_000_000))
           for (now, client), i in ids.items()]
    wanted = replay(log)
    assert 1000 < sum(not ok for _, _, ok in wanted.values()) and decide(spark, log) == wanted


def test_limits_share_a_counter_and_windows_last_a_minute(spark):
    """Made-up requests of one client: 25 strict, 90 others and a strict one, then one at 60 s and one just after."""
    log = [(i, "a", "/lesson/x", i) for i in range(25)] + [(100 + i, "a", "/home", 1000 + i) for i in range(90)]
    log += [(300, "a", "/api/ai/", 2000), (301, "a", "/home", 60_000_000), (302, "a", "/lesson/x", 60_000_001)]
    got = {rid: ok for rid, (_, _, ok) in decide(spark, log).items()}
    assert [rid for rid, ok in got.items() if not ok and rid < 100] and sum(got[i] for i in range(25)) == 20
    assert sum(got[100 + i] for i in range(90)) == 80 and not got[300] and not got[301] and got[302]


def test_client_names(spark):
    rows = [(1, " 1.2.3.4 , 5.6.7.8", "x"), (2, "", "y"), (3, None, None), (4, None, "z")]
    frame = spark.createDataFrame(rows, "request_id bigint, forwarded_for string, remote_addr string").selectExpr(
        "*", "timestamp'2024-01-01' AS ts", "'/' AS path")
    assert {r.request_id: r.client_key for r in throttle.throttle_requests(frame).collect()} == {
        1: "1.2.3.4", 2: "y", 3: "unknown", 4: "z"}


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_stream_with_expiry_matches_replay(spark, request, tmp_path, which):
    table = read_table(spark, request.getfixturevalue(which), "gateway_requests")
    rows = sorted((r.request_id, r.client_key, r.rate_limit, r.ts_us) for r in throttle.judged_requests(table).collect())
    clock, late, timely = 0, set(), []
    for rid, client, limit, ts in rows:
        clock = max(clock, ts)
        if ts < clock - 240_000_000:
            late.add(rid)
        else:
            timely.append((rid, client, "/lesson/" if limit == 20 else "/", ts))
    decided = replay(timely)
    output, ids = str(tmp_path / "out"), [row[0] for row in rows]
    for low, high in ((0, 0.3), (0.3, 0.31), (0.31, 2)):
        low, high = (ids[min(int(x * len(ids)), len(ids) - 1)] if x < 2 else 1 << 62 for x in (low, high))
        table.filter(f"request_id >= {low} AND request_id < {high}").write.mode("append").parquet(str(tmp_path / "in"))
        jobs.throttle_with_expiry(jobs.read_stream(spark, str(tmp_path / "in"), "gateway_requests"), output,
                                  str(tmp_path / "checkpoint")).awaitTermination()
    found = spark.read.parquet(f"{output}/decisions").collect()
    assert len(found) == len(rows) and late
    for row in found:
        assert row.is_late == (row.request_id in late)
        assert row.allowed == (None if row.is_late else decided[row.request_id][2])
    kept = sorted((tmp_path / "checkpoint" / "client-windows").iterdir())
    assert [folder.name for folder in kept] == ["0", "1"]
    assert spark.read.parquet(str(kept[0])).count() < len({row[1] for row in rows})
