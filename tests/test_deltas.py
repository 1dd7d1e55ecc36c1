"""Counter deltas across capture days against the plain-Python version."""

import datetime as dt

from brute import series_deltas
from fleetdoc.operators.deltas import WAIT_COUNTERS, wait_stats_deltas

COLS = ("instance_id long, captured_at timestamp_ntz, sqlserver_start_time timestamp_ntz, "
        "wait_type string, waiting_tasks_count long, wait_time_ms long, max_wait_time_ms long, "
        "signal_wait_time_ms long, exported_at timestamp_ntz")


def _made_up_rows():
    # Made-up wait counters: one long series captured every 5 hours over six
    # days with a day left out, a restart just after midnight, repeated
    # copies, and a short second series.
    start = dt.datetime(2026, 11, 1, 1)
    boot, reboot = dt.datetime(2026, 10, 30), dt.datetime(2026, 11, 4, 0, 10)
    rows, total = [], 0
    for i in range(30):
        at = start + dt.timedelta(hours=5 * i)
        if at.date() == dt.date(2026, 11, 3):
            continue
        restarted = at >= reboot
        total = (total + 100 + i) if not (restarted and at - dt.timedelta(hours=5) < reboot) \
            else 7
        row = (1, at, reboot if restarted else boot, "WRITELOG", i, total, 9, i, at)
        rows.append(row)
        if i % 7 == 0:
            rows.append(row)
    for i in range(3):
        at = start + dt.timedelta(days=i, hours=23)
        rows.append((2, at, boot, "CXPACKET", i, 50 * (i + 1), 9, 0, at))
    return rows


def test_deltas_across_days_match_python(spark):
    rows = _made_up_rows()
    df = spark.createDataFrame(rows, COLS)
    names = ["instance_id", "captured_at", "sqlserver_start_time", "wait_type",
             "waiting_tasks_count", "wait_time_ms", "max_wait_time_ms", "signal_wait_time_ms",
             "exported_at"]
    dicts = [dict(zip(names, r)) for r in rows]
    want = sorted((x["instance_id"], x["wait_type"], x["interval_start"], x["interval_end"],
                   *[x["deltas"][c] for c in WAIT_COUNTERS], x["reset"])
                  for x in series_deltas(dicts, ["instance_id", "wait_type"],
                                         list(WAIT_COUNTERS), "sqlserver_start_time"))
    got = sorted(tuple(r) for r in wait_stats_deltas(df).collect())
    assert got == want
    assert any(r[-1] for r in got)
    assert {r[3].date() for r in got} >= {dt.date(2026, 11, 4), dt.date(2026, 11, 2)}
