"""Signals of single responses and the walk-forward choice, against plain Python versions."""

import datetime as dt
import json
from collections import defaultdict

import pytest

from candela.operators import ledger_reports as rep

START = dt.datetime(2026, 3, 2, 4, 0, tzinfo=dt.timezone.utc)


def at(minutes):
    return START + dt.timedelta(minutes=minutes)


def payload(closes, first=0, order=None):
    candles = [[int(at(5 * (first + i)).timestamp()), 1, 1, 1, c, 1] for i, c in enumerate(closes)]
    return json.dumps({"candles": [candles[i] for i in order] if order else candles})


def plain_choice(trades, weeks, levels, stops):
    rows = []
    for i, week in enumerate(weeks[1:], 1):
        total = lambda setting, of: round(sum(p or 0 for *s, w, p in trades if tuple(s) == setting and w in of), 2)
        best = min(((-total((o, s), weeks[:i]), o, s) for o in levels for s in stops))
        setting = best[1:]
        count = sum(tuple(s) == setting and w == week for *s, w, _ in trades)
        rows.append((week, *setting, -best[0] + 0.0, total(setting, [week]), count, total((40.0, 20.0), [week])))
    return rows


def test_later_weeks_change_no_choice(spark):
    weeks = [dt.date(2026, 3, 2) + dt.timedelta(days=7 * i) for i in range(4)]
    levels, stops = (40.0, 45.0), (15.0, 20.0)
    trades = [
        (45.0, 20.0, weeks[0], 10.0), (45.0, 15.0, weeks[0], 10.0), (40.0, 20.0, weeks[0], -3.0),
        (45.0, 15.0, weeks[1], -20.5), (45.0, 15.0, weeks[1], None), (40.0, 15.0, weeks[2], 99.0), (40.0, 20.0, weeks[3], 5.0),
    ]
    chosen = defaultdict(set)
    for known in range(1, 5):
        given = [t for t in trades if t[2] <= weeks[known - 1]]
        frame = spark.createDataFrame(given, "oversold double, stoploss_pct double, week_start date, pnl double")
        every = spark.createDataFrame([(w,) for w in weeks[:known]], "week_start date")
        rows = sorted(map(tuple, rep.walk_forward(frame, every, levels, stops, 40.0, 20.0).collect()))
        assert rows == plain_choice(given, weeks[:known], levels, stops)
        for week, *choice in rows:
            chosen[week].add(tuple(choice[:3]))
    assert [len(chosen[w]) for w in weeks] == [0, 1, 1, 1]
