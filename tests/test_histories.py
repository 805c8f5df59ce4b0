"""Charts over a bounded history, moves after signals, and the bar table after late ticks."""

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from candela.operators import signals as sig
from candela.params import SHORT_INDICATORS
from candela.plans import feeds, market
from candela.sources import candles as cdl
from candela.sources.tables import output_path

from tests.helpers import START, bars_frame


def test_each_date_is_charted_from_its_own_history(spark):
    frame = None
    for day in range(5):  # dates 0, 1, 2, 3 and 7 have bars
        start = START + dt.timedelta(days=day if day < 4 else 7)
        closes = {key: [100 + 5 * math.sin(1.7 * i + day + len(key)) for i in range(8)] for key in ("A", "BB")}
        bars = bars_frame(spark, closes, start)
        frame = bars if frame is None else frame.union(bars)
    frame = frame.cache()
    columns = ["underlying", "ts", "bar_number", "rsi", "macd_line", "ma_slow", "signal", "guarded_signal"]
    shown = {tuple(r[:2]): r for r in sig.history_signal_frame(frame, 3, SHORT_INDICATORS).select(*columns).collect()}
    assert len(shown) == frame.count()
    for first, last in ((0, 0), (0, 2), (2, 7)):
        begin, day = START + dt.timedelta(days=first), START + dt.timedelta(days=last)
        history = frame.where((F.col("ts") >= begin) & (F.col("ts") < day + dt.timedelta(hours=12)))
        alone = sig.signal_frame(history, SHORT_INDICATORS).where(F.col("ts") >= day).select(*columns).collect()
        assert len(alone) == 16
        assert all(shown[tuple(r[:2])] == r for r in alone)


def test_moves_after_signals(spark):
    bars = bars_frame(spark, {"A": [100, 100, 100, 110, 90], "B": [50]})
    signal = F.when((F.col("underlying") == "A") & (F.col("ts") < START + dt.timedelta(minutes=10)), "BUY_CE").otherwise("NONE")
    rows = sig.forward_returns(bars.withColumn("guarded_signal", signal), (15, 60)).collect()
    found = {(r.signal, r.horizon_minutes): tuple(r)[2:] for r in rows}
    assert found["BUY_CE", 15] == (2, 2, pytest.approx(0.0), 0.5)  # up 10% and down 10%
    assert found["NONE", 15] == (4, 0, None, None)
    assert found["BUY_CE", 60] == (2, 0, None, None)


def test_late_ticks_leave_a_whole_bar_table(spark, tiny, odd):
    for data in (tiny, odd):
        path = output_path(spark, data, "bars")
        expected = {tuple(r) for r in market.session_bars(spark, data).collect()}
        repaired = feeds.late_tick_repairs(spark, data)  # creates the table, or finds one from another job
        assert {tuple(r) for r in spark.read.parquet(path).drop("trade_date").collect()} == expected
        # Spoil the table where ticks came late, as a stream would leave it, and repair it.
        spoiled = spark.read.parquet(path).join(repaired.select("underlying", "ts"), ["underlying", "ts"], "left_anti")
        spoiled.write.partitionBy("trade_date").parquet(f"{path}-spoiled")
        spark.read.parquet(f"{path}-spoiled").write.mode("overwrite").partitionBy("trade_date").parquet(path)
        assert feeds.late_tick_repairs(spark, data).count() == repaired.count() > 0
        assert {tuple(r) for r in spark.read.parquet(path).drop("trade_date").collect()} == expected


def _files(path: str) -> dict[str, set[str]]:
    return {day: set(os.listdir(f"{path}/{day}")) for day in os.listdir(path) if day.startswith("trade_date=")}


def test_new_candles_rewrite_their_own_dates_only(spark, odd):
    path = f"{tempfile.mkdtemp(prefix='candela-history-')}/candles"
    every = feeds.decoded_candles(spark, odd)
    feeds.upsert_candles(every, path)
    before = _files(path)
    assert len(before) > 2
    feeds.upsert_candles(every, path)
    assert _files(path) == before  # a replay has no news
    day = F.col("ts").between(dt.datetime(2026, 3, 10), dt.datetime(2026, 3, 10, 18))
    later = every.where(day).withColumn("close", F.col("close") + 1).withColumn("fetched_at", F.expr("fetched_at + INTERVAL 9 DAYS"))
    stale = every.where(~day).withColumn("close", F.lit(0.0)).withColumn("fetched_at", F.expr("fetched_at - INTERVAL 9 DAYS"))
    table = feeds.upsert_candles(later.union(stale), path)
    after = _files(path)
    assert [d for d in before if after[d] != before[d]] == ["trade_date=2026-03-10"] and len(after) == len(before)
    expected = cdl.merge_candle_history(every.union(later)).select(*cdl.HISTORY_COLUMNS)
    assert {tuple(r) for r in table.select(*cdl.HISTORY_COLUMNS).collect()} == {tuple(r) for r in expected.collect()}


def test_lookback_scan_equals_the_bars_of_its_window(spark, odd):
    bars = market.session_bars(spark, odd).drop("tick_count").cache()
    for as_of, found in (("2026-03-10 11:00:00", True), ("2026-03-19 15:29:59", True), ("2020-01-01 00:00:00", False)):
        end = dt.datetime.fromisoformat(as_of) - dt.timedelta(hours=5, minutes=30)
        window = {tuple(r) for r in bars.where(F.col("ts").between(end - dt.timedelta(minutes=360), end)).collect()}
        assert {tuple(r) for r in feeds.scan_lookback(spark, odd, as_of).collect()} == window
        assert bool(window) == found
