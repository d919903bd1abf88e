"""Approximate jobs against exact answers and their allowed error."""

from __future__ import annotations

import datetime as dt
import math

from tests.oracle import duck
from tidepool.plans import daily, summaries


def test_distinct_ids_per_day_within_five_percent(spark, medium):
    got = {r["day"]: r["approx_ids"] for r in daily.approx_distinct_ids_per_day(spark, medium).collect()}
    con = duck(medium)
    want = dict(con.sql(daily.EXACT_DISTINCT_IDS_PER_DAY_SQL).fetchall())
    assert set(got) == set(want)
    assert all(abs(got[d] - want[d]) <= 0.05 * want[d] for d in want)


def test_distinct_labels_within_five_percent(spark, odd):
    got = {r["table_name"]: r["approx_labels"] for r in daily.approx_distinct_labels(spark, odd).collect()}
    want = dict(duck(odd).sql(daily.EXACT_DISTINCT_LABELS_SQL).fetchall())
    assert set(got) == set(want)
    assert all(abs(got[t] - want[t]) <= 0.05 * want[t] for t in want)


DELAYS_SQL = """
SELECT table_name, (epoch_us(landed_at) - epoch_us(try_strptime(regexp_extract(path, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d'))) / 3600e6 AS d
FROM landing_files
WHERE try_strptime(regexp_extract(path, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d') IS NOT NULL
"""


def test_delay_quantiles_within_rank_band(spark, medium):
    delays: dict[str, list[float]] = {}
    for table, d in duck(medium).sql(DELAYS_SQL).fetchall():
        delays.setdefault(table, []).append(d)
    got = {r["table_name"]: r for r in daily.approx_delay_quantiles(spark, medium).collect()}
    assert set(got) == set(delays)
    for table, values in delays.items():
        values.sort()
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert values[lo - 1] - 1e-9 <= got[table][col] <= values[hi - 1] + 1e-9, (table, col)


def test_ids_of_any_period_within_five_percent(spark, medium):
    close = lambda got, want: abs(got - want) <= 0.05 * want
    got = {(r[0], r[1]): r[2:] for r in summaries.distinct_ids_by_period(spark, medium).collect()}
    want = {(r[0], r[1]): r[2:] for r in duck(medium).sql(summaries.EXACT_IDS_BY_PERIOD_SQL).fetchall()}
    assert set(got) == set(want)
    assert all(close(g, w) for key in want for g, w in zip(got[key], want[key]))
    # late rows, and rows that come again, join the summaries of their days
    table, late = "bronze.demo", dt.date(2026, 2, 3)
    rows = spark.createDataFrame([(table, late, -i) for i in range(1, 5001)] * 2, "table_name string, day date, id long")
    summaries.add_to_summaries(rows)
    summaries.add_to_summaries(rows)
    exact = f"""SELECT count(DISTINCT id) FROM landing_rows r JOIN landing_files f USING (file_id)
                WHERE f.table_name = '{table}' AND {daily.VALID_DAY_SQL} BETWEEN DATE '2026-02-01' AND DATE '2026-02-20'"""
    before = duck(medium).sql(exact).fetchall()[0][0]
    found = {r.table_name: r.approx_ids for r in summaries.distinct_ids(spark, dt.date(2026, 2, 1), dt.date(2026, 2, 20)).collect()}
    assert close(found[table], before + 5000)
    other = {r.table_name: r.approx_ids for r in summaries.distinct_ids(spark, dt.date(2026, 2, 4), dt.date(2026, 2, 20)).collect()}
    assert other[table] < found[table] - 4000
