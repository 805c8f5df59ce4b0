"""The trading ledger on a hand-worked account-day, in batch and as a stream.

All symbols, accounts and prices here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pandas as pd

from candela.operators import entries as ent
from candela.operators import ledger as led
from candela.sources import schemas

DAY = dt.date(2026, 3, 10)


def at(hms: str, day: dt.date = DAY) -> dt.datetime:
    """UTC instant of a market time (UTC+5:30)."""
    return dt.datetime.combine(day, dt.time.fromisoformat(hms)) - dt.timedelta(hours=5, minutes=30)


# (decision time, underlying, contract, spot) of each signal; every premium is 60.
SIGNALS = [
    ("10:00:00", "AAA", "AAA100CE", 100.0),
    ("10:00:00", "BBB", "BBB200CE", 200.0),
    ("10:05:00", "AAA", "AAA100CE", 100.0),
    ("10:15:00", "AAA", "AAA110CE", 110.0),
    ("10:25:00", "AAA", "AAA120CE", 120.0),
    ("10:30:00", "AAA", "AAA130CE", 130.0),
    ("10:40:00", "AAA", "AAA140CE", 140.0),
    ("10:50:00", "AAA", "AAA150CE", 150.0),
]
# Quotes that move positions (time, contract, price).
MOVES = [
    ("10:10:00", "AAA100CE", 20.0),
    ("10:20:00", "BBB200CE", 84.0),
    ("10:30:00", "AAA120CE", 84.0),
    ("10:35:00", "AAA130CE", 48.0),
    ("10:45:00", "AAA140CE", 84.0),
]
NEXT_DAY = dt.date(2026, 3, 11)
EXPECTED = [
    ("AAA", "AAA100CE", "10:00:00", "10:10:00", "STOPLOSS", -3000.0),
    ("BBB", "BBB200CE", "10:00:00", "10:20:00", "TARGET", 1800.0),
    ("AAA", "AAA120CE", "10:25:00", "10:30:00", "TARGET", 1800.0),
    ("AAA", "AAA130CE", "10:30:00", "10:35:00", "STOPLOSS", -900.0),
    ("AAA", "AAA140CE", "10:40:00", "10:45:00", "TARGET", 1800.0),
]


def _expected_rows():
    rows = [("ACC1", DAY, u, s, at(e), at(x), r, p) for u, s, e, x, r, p in EXPECTED]
    rows.append(("ACC1", NEXT_DAY, "AAA", "AAA160CE", at("10:00:00", NEXT_DAY), None, None, None))
    return sorted(rows, key=lambda r: (r[1], r[4], r[2]))


def _trade_rows(trades):
    got = trades.select("account_id", "trade_date", "underlying", "trading_symbol", "entry_ts", "exit_ts", "reason", "pnl")
    return sorted((tuple(r) for r in got.collect()), key=lambda r: (r[1], r[4], r[2]))


def test_batch_ledger_golden_day(spark):
    signal_rows = [
        ("ACC1", DAY, u, at(t) - dt.timedelta(minutes=5), at(t), "BUY_CE", sym, 60.0, 75, 20.0, 40.0, 100000.0, 3.0, 4)
        for t, u, sym, _ in SIGNALS
    ]
    signal_rows.append(("ACC1", NEXT_DAY, "AAA", at("09:55:00", NEXT_DAY), at("10:00:00", NEXT_DAY), "BUY_CE",
                        "AAA160CE", 60.0, 75, 20.0, 40.0, 100000.0, 3.0, 4))
    rows = spark.createDataFrame(
        signal_rows,
        "account_id string, trade_date date, underlying string, ts timestamp, decision_ts timestamp, signal string, "
        "trading_symbol string, premium double, quantity long, stoploss_pct double, target_pct double, "
        "capital double, max_daily_loss_pct double, max_trades_per_day int",
    )
    quotes = spark.createDataFrame(
        [(sym, DAY, at(t), at(t) + dt.timedelta(seconds=1), p) for t, sym, p in MOVES],
        "trading_symbol string, trade_date date, ts timestamp, recv_ts timestamp, ltp double",
    )
    universe = spark.createDataFrame([("AAA", 0), ("BBB", 1)], "underlying string, rank int")
    exits = ent.planned_exits(rows, quotes)
    decisions = led.replay_decisions(ent.decision_rows(rows, exits, universe))
    trades = led.trades_of(decisions)
    assert _trade_rows(trades) == _expected_rows()
    events = {(r["underlying"], r["decision_ts"]): r["event"] for r in led.decisions_with_times(decisions).collect()}
    assert events[("AAA", at("10:05:00"))] == led.SKIP_OPEN
    assert events[("AAA", at("10:15:00"))] == led.SKIP_LOSS_LIMIT
    assert events[("AAA", at("10:50:00"))] == led.SKIP_CAP


def _write(df: pd.DataFrame, path: str, schema) -> None:
    import pyarrow as pa
    import pyarrow.parquet as pq

    os.makedirs(os.path.dirname(path), exist_ok=True)
    fields = []
    for f in schema.fields:
        t = {"StringType": pa.string(), "LongType": pa.int64(), "DoubleType": pa.float64(), "IntegerType": pa.int32(),
             "BooleanType": pa.bool_(), "TimestampType": pa.timestamp("us", tz="UTC")}.get(type(f.dataType).__name__)
        if t is None:
            t = pa.list_(pa.string())
        fields.append(pa.field(f.name, t))
    pq.write_table(pa.Table.from_pandas(df, schema=pa.schema(fields), preserve_index=False), path)


def _static_tables(folder: str) -> None:
    """A made-up universe, account and instrument master for the stream test."""
    _write(pd.DataFrame({"underlying": ["AAA", "BBB"], "vendor_symbol": [None, None], "strike_step": [10, 10],
                         "rank": [0, 1]}), f"{folder}/universe.parquet", schemas.UNIVERSE)
    acct = {c.name: [None] for c in schemas.ACCOUNTS.fields}
    acct.update(account_id=["ACC1"], underlyings=[["aaa ", "BBB"]], dry_run=[True],
                opened_at=[pd.Timestamp("2025-01-01", tz="UTC")])
    _write(pd.DataFrame(acct), f"{folder}/accounts.parquet", schemas.ACCOUNTS)
    inst = []
    for i, strike in enumerate(range(100, 170, 10)):
        inst.append((i + 1, f"AAA{strike}CE", "AAA", "FNO", "CE", float(strike), "2026-03-12", 75, "NSE"))
    inst.append((100, "AAA160CE", "AAA", "FNO", "CE", 160.0, "2026-03-12", 75, "NSE"))
    inst.append((101, "BBB200CE", "BBB", "FNO", "CE", 200.0, "2026-03-12", 75, "NSE"))
    _write(pd.DataFrame(inst, columns=[f.name for f in schemas.INSTRUMENTS.fields]), f"{folder}/instruments.parquet",
           schemas.INSTRUMENTS)


def _signal_frame(items) -> pd.DataFrame:
    rows = []
    for decision, u, spot in items:
        rows.append({"underlying": u, "ts": pd.Timestamp(decision - dt.timedelta(minutes=5), tz="UTC"), "close": spot,
                     "rsi": None, "macd_line": None, "signal_line": None, "macd_hist": None, "ma_fast": None,
                     "ma_slow": None, "signal": "BUY_CE", "guarded_signal": "BUY_CE", "revision": 1})
    return pd.DataFrame(rows)


def _quote_frame(items) -> pd.DataFrame:
    return pd.DataFrame(
        [{"trading_symbol": s, "ts": pd.Timestamp(t, tz="UTC"), "payload": json.dumps({f"NSE_{s}": p}),
          "recv_ts": pd.Timestamp(t + dt.timedelta(seconds=1), tz="UTC")} for t, s, p in items]
    )


def _golden_trades(spark):
    rows = [(a, d, u, s, 75, e, 60.0, x, None if x is None else (84.0 if p and p > 0 else 20.0), r, p)
            for a, d, u, s, e, x, r, p in _expected_rows()]
    return spark.createDataFrame(
        rows,
        "account_id string, trade_date date, underlying string, trading_symbol string, qty long, entry_ts timestamp, "
        "entry_price double, exit_ts timestamp, exit_price double, reason string, pnl double",
    )


def _risk(spark):
    return spark.createDataFrame([("ACC1", 100000.0, 3.0)], "account_id string, capital double, max_daily_loss_pct double")


def test_running_pnl_and_loss_limit_flags_on_the_golden_day(spark):
    from candela.operators import ledger_reports as rep

    flags = sorted(rep.loss_limit_flags(_golden_trades(spark), _risk(spark)).collect(), key=lambda r: r["exit_ts"])
    assert [r["running_pnl"] for r in flags] == [-3000.0, -1200.0, 600.0, -300.0, 1500.0]
    assert [r["blocked"] for r in flags] == [True, False, False, False, False]
    assert [r["halted"] for r in flags] == [True] * 5


def test_daily_risk_report_and_account_performance_on_the_golden_day(spark):
    from candela.operators import ledger_reports as rep

    trades = _golden_trades(spark)
    days = {r["trade_date"]: r for r in rep.daily_risk_report(trades, _risk(spark)).collect()}
    first = days[DAY]
    assert (first["trades"], first["closed_trades"], first["open_trades"]) == (5, 5, 0)
    assert first["realized_pnl"] == 1500.0 and first["min_running_pnl"] == -3000.0
    assert first["loss_limit"] == 3000.0 and first["limit_hit"] is True
    second = days[NEXT_DAY]
    assert (second["trades"], second["open_trades"], second["realized_pnl"]) == (1, 1, 0.0)
    assert second["min_running_pnl"] is None and second["limit_hit"] is None
    perf = rep.account_performance(trades).first()
    assert (perf["trades"], perf["closed"], perf["wins"]) == (6, 5, 3)
    assert perf["win_rate"] == 0.6 and perf["total_pnl"] == 1500.0
    assert perf["max_drawdown"] == 3000.0
    counts = {(r["trade_date"], r["underlying"]): (r["entries"], r["closed"]) for r in rep.daily_trade_counts(trades).collect()}
    assert counts == {(DAY, "AAA"): (4, 4), (DAY, "BBB"): (1, 1), (NEXT_DAY, "AAA"): (1, 0)}
