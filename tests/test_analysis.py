"""One bar history from several sources, signals by fewer conditions, and where a trade's profit comes from."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from candela.operators import asof, bars, ledger_reports, signals
from candela.params import SHORT_INDICATORS
from candela.plans import analysis, market

from tests.helpers import START, bars_frame

DAY = dt.date(2026, 3, 2)
minute = lambda n: START + dt.timedelta(minutes=n)


def test_each_bar_comes_whole_from_the_best_source(spark):
    schema = "underlying string, ts timestamp, open double, high double, low double, close double, volume long"
    bar = lambda n, close, *more, volume=1: ("A", minute(n), close, close, close, close, volume, *more)
    candles = [bar(0, 1.0, minute(5)), bar(5, 1.0, minute(9)), bar(15, 1.0, minute(16)), bar(12, 1.0, minute(60)), bar(-5, 1.0, minute(60))]
    candles = spark.createDataFrame(candles, f"{schema}, fetched_at timestamp")
    ticks = spark.createDataFrame([bar(0, 2.0), bar(5, 2.0)], schema)
    vendor = spark.createDataFrame([bar(0, 3.0), bar(5, 3.0), bar(10, 3.0, volume=None), bar(375, 3.0), bar(6 * 1440 - 1440, 3.0)], schema)
    rows = bars.unified_bars(candles, ticks, vendor).orderBy("ts").select("ts", "close", "volume", "source", "sources").collect()
    assert [tuple(r) for r in rows] == [
        (minute(0), 1.0, 1, "BROKER", 3),
        (minute(5), 2.0, 1, "TICKS", 3),  # the candle was fetched before its bar had ended
        (minute(10), 3.0, None, "VENDOR", 1),
        (minute(15), 1.0, 1, "FORMING", 1),
    ]


def test_first_quote_after_a_moment(spark):
    draw = random.Random(5)
    at = lambda: minute(0) + dt.timedelta(seconds=draw.randrange(0, 1200, 10))
    quotes = [(s, DAY, t, t + dt.timedelta(seconds=draw.randrange(3)), float(draw.randrange(5))) for s in "XY" for t in (at() for _ in range(60))]
    probes = [(i, draw.choice("XYZ"), DAY, at()) for i in range(80)]
    frame = spark.createDataFrame(quotes, "trading_symbol string, trade_date date, ts timestamp, recv_ts timestamp, ltp double")
    asked = spark.createDataFrame(probes, "id int, trading_symbol string, trade_date date, at timestamp")
    found = {r.id: (r.quote_ts, r.quote_ltp) for r in asof.first_after(asked, frame, ["id"], "at").collect()}
    for i, symbol, _, moment in probes:
        later = min((q[2:] for q in quotes if q[0] == symbol and q[2] > moment), default=(None, None, None))
        assert found[i] == (later[0], later[2])


def test_all_conditions_together_give_the_trade_signals(spark):
    draw = random.Random(2)
    closes = {key: [100 + draw.gauss(0, 2) for _ in range(400)] for key in "AB"}
    frame = signals.signal_frame(bars_frame(spark, closes), SHORT_INDICATORS).cache()
    found = signals.rule_signals(frame, SHORT_INDICATORS).collect()
    by_rule = {rule: {(r.underlying, r.ts, r.signal) for r in found if rule in r.rules} for rule in signals.CONDITION_SETS}
    expected = {(r.underlying, r.ts, r.signal) for r in signals.trade_signals(frame).collect()}
    assert expected and by_rule["RMA"] == expected
    for rule, rows in by_rule.items():
        assert rows == set.intersection(*[by_rule[c] for c in rule])
    rows = [r for r in frame.collect() if r.bar_number >= SHORT_INDICATORS.warmup_bars]
    above = {(r.underlying, r.ts, "BUY_CE") for r in rows if r.macd_line > r.signal_line}
    assert above == {r for r in by_rule["M"] if r[2] == "BUY_CE"}


def test_ablation_has_a_row_for_every_rule(spark, odd):
    rows = {r.rule: r for r in analysis.confluence_ablation(spark, odd).collect()}
    assert sorted(rows) == sorted(signals.CONDITION_SETS)
    assert rows["RMA"].signals == market.trade_signals(spark, odd).count()
    for r in rows.values():
        assert r.signals >= r.entries >= r.closed == r.stoploss + r.target + r.square_off >= r.wins
        assert (r.mean_return_pct is None) == (r.closed == 0)


def test_profit_of_a_put_splits_into_move_and_time_value(spark):
    trade = "account_id string, trade_date date, underlying string, trading_symbol string, qty long, entry_ts timestamp, exit_ts timestamp, reason string, pnl double"
    trades = [("one", DAY, "A", "P", 10, minute(10), minute(30), "TARGET", 50.0), ("two", DAY, "A", "P", 10, minute(10), None, None, None)]
    contracts = [("A", minute(10), "PE", 100, DAY + dt.timedelta(days=3))]
    ticks = [(1, 99.0, minute(9)), (2, 98.0, minute(10)), (3, 98.5, minute(10)), (4, 90.0, minute(30)), (5, 10.0, minute(31))]
    quotes = [(5.0, minute(10)), (6.0, minute(11)), (10.0, minute(30))]
    broken = ledger_reports.profit_breakdown(
        spark.createDataFrame(trades, trade),
        spark.createDataFrame(contracts, "underlying string, decision_ts timestamp, option_type string, atm_strike long, expiry_date date"),
        spark.createDataFrame([("A", DAY, *t) for t in ticks], "underlying string, trade_date date, seq long, price double, ts timestamp"),
        spark.createDataFrame([("P", DAY, *q) for q in quotes], "trading_symbol string, trade_date date, ltp double, ts timestamp").withColumn("recv_ts", F.col("ts")),
    )
    (row,) = broken.collect()
    assert (row.account_id, row.days_to_expiry, row.entry_spot, row.exit_spot) == ("one", 3, 98.5, 90.0)
    assert (row.intrinsic_pnl, row.time_value_pnl) == (pytest.approx(85.0), pytest.approx(-35.0))
    assert (row.entry_fill, row.exit_fill, row.slippage_pnl) == (6.0, None, None)  # no quote follows the exit
