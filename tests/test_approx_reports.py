"""Approximate profiles against exact answers computed by brute force from the same tables."""

from __future__ import annotations

import bisect
import os

import pytest

from lakeload.plans import ledger_reports as L
from lakeload.plans import staging_reports as S

from .conftest import data_root, duck


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_lag_quantiles_are_within_one_percent_of_rank(spark, scale):
    tables = os.path.join(data_root(), scale)
    con = duck(tables)
    exact = {}
    sql = S._LAGS_SQL + "SELECT source_table, lag / 3600000000.0 AS h FROM g"
    for table, hours in con.execute(sql).fetchall():
        exact.setdefault(table, []).append(hours)
    got = {r.source_table: r for r in S.approx_lag_quantiles(spark, tables).collect()}
    assert set(got) == set(exact)
    for table, lags in exact.items():
        lags.sort()
        n = len(lags)
        row = got[table]
        assert row.n_files == n
        assert row.min_lag == pytest.approx(lags[0])
        for q, value in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            lo = bisect.bisect_left(lags, value - 1e-9)
            hi = bisect.bisect_right(lags, value + 1e-9)
            target = q * n
            slack = max(0.01 * n, 1)
            assert lo - slack <= target <= hi + slack, (table, q, value)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_distinct_accounts_within_five_percent(spark, scale):
    tables = os.path.join(data_root(), scale)
    con = duck(tables)
    sql = S._LINES_SQL + """
      , k AS (SELECT source_table, fields[list_position(ncols, 'acct_no')] AS acct_no, mtime FROM l
              WHERE list_position(ncols, 'acct_no') > 0)
    SELECT source_table,
           CASE WHEN mtime < TIMESTAMPTZ '2024-02-01 00:00:00+00' THEN 1 WHEN mtime < TIMESTAMPTZ '2024-03-01 00:00:00+00' THEN 2
                ELSE 3 END AS w,
           count(*) AS n, count(DISTINCT acct_no) AS d
    FROM k WHERE acct_no IS NOT NULL AND mtime >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
                                     AND mtime < TIMESTAMPTZ '2024-04-01 00:00:00+00'
    GROUP BY ALL
    """
    exact = {(t, w): (n, d) for t, w, n, d in con.execute(sql).fetchall()}
    got = {}
    for r in S.approx_distinct_keys_per_load(spark, tables).collect():
        w = {2: 1, 3: 2, 4: 3}[r.window_end.month]
        got[(r.source_table, w)] = (r.n_rows, r.approx_accounts)
    assert set(got) == set(exact)
    for key, (n, d) in exact.items():
        assert got[key][0] == n
        assert abs(got[key][1] - d) <= max(0.05 * d, 1), key


def test_volume_anomaly_flags_the_outlier_load(spark):
    from datetime import datetime, timedelta, timezone

    start = datetime(2024, 1, 1, tzinfo=timezone.utc)
    batches, tasks = [], []
    # Made-up history: eleven daily loads of one target, the last about fifty times larger.
    for i in range(11):
        ws, we = start + timedelta(days=i), start + timedelta(days=i + 1)
        batches.append((i + 1, 2, "b", None, "x", "SUCCESS", ws, we, we))
        rows = 50_000 if i == 10 else 1000 + 10 * i
        tasks.append((i + 1, 2, 100 + i, "src", "root/fact_x", "t", "SUCCESS", "APPEND", "s", "d", None, "s", "d",
                      rows, rows, None, we))
    batch_log = spark.createDataFrame(
        batches,
        "batch_id bigint, seq bigint, batch_name string, batch_desc string, run_by string, status string, "
        "window_start timestamp, window_end timestamp, recorded_at timestamp",
    )
    task_log = spark.createDataFrame(
        tasks,
        "batch_id bigint, seq bigint, task_id bigint, source string, target string, task_name string, status string, "
        "load_type string, source_system string, source_database string, key_column string, target_system string, "
        "target_database string, source_count bigint, target_count bigint, error string, recorded_at timestamp",
    )
    flagged = {r.task_id for r in L.score_load_volumes(batch_log, task_log).collect() if r.is_anomaly}
    assert flagged == {110}


def test_volume_anomaly_scores_every_successful_task(spark):
    tables = os.path.join(data_root(), "sf0.01")
    con = duck(tables)
    n = con.execute(
        "SELECT count(*) FROM (SELECT * FROM (SELECT DISTINCT * FROM task_log) "
        "QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY seq DESC) = 1) WHERE status = 'SUCCESS'"
    ).fetchall()[0][0]
    assert L.load_volume_anomaly(spark, tables).count() == n
