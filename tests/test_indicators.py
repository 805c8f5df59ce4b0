"""Indicator formulas against hand-computed values and properties."""

from __future__ import annotations

import math

import numpy as np
import pytest

from candela.operators import indicators as ind
from candela.operators import signals as sig
from candela.params import DEFAULT_INDICATORS, SHORT_INDICATORS
from tests.helpers import bars_frame, by_key_and_time

CLOSES = [10, 11, 13, 12, 12, 15]

# Exact-fraction values of the short profile rounded to 6 places (null is None).
EXPECTED_SHORT = {
    "ema_3": [10, 10.5, 11.75, 11.875, 11.9375, 13.46875],
    "rsi": [None, None, None, 64, 64, 89.504373],
    "macd_line": [0, 0.266667, 0.782222, 0.410074, 0.226291, 0.92919],
    "signal_line": [0, 0.133333, 0.457778, 0.433926, 0.330109, 0.62965],
    "ma_fast": [None, 10.5, 12, 12.5, 12, 13.5],
    "ma_slow": [None, None, 11.333333, 12, 12.333333, 13],
}


def _close_enough(actual, expected):
    if expected is None:
        return actual is None
    return actual is not None and abs(actual - expected) < 5e-6


def test_short_profile_golden_values(spark):
    frame = ind.indicator_frame(bars_frame(spark, {"A": CLOSES}), SHORT_INDICATORS, spans=(3,))
    rows = by_key_and_time(frame, *EXPECTED_SHORT)
    for col, expected in EXPECTED_SHORT.items():
        got = [r[col] for r in rows]
        assert all(_close_enough(a, e) for a, e in zip(got, expected)), (col, got)


def test_adjusted_mean_of_gains_waits_for_period(spark):
    frame = ind.with_recurrences(ind.with_bar_number(bars_frame(spark, {"A": CLOSES})), SHORT_INDICATORS)
    rows = by_key_and_time(frame, "avg_gain", "avg_loss")
    assert [r["avg_gain"] is None for r in rows] == [True, True, True, False, False, False]
    # gains 1, 2, 0 with a = 1/3: (4/9 * 1 + 2/3 * 2 + 0) / (4/9 + 2/3 + 1)
    assert rows[3]["avg_gain"] == pytest.approx((4 / 9 + 4 / 3) / (4 / 9 + 2 / 3 + 1))


def test_flat_series_has_rsi_zero(spark):
    frame = ind.indicator_frame(bars_frame(spark, {"A": [100.0] * 20}), DEFAULT_INDICATORS)
    rsis = [r["rsi"] for r in by_key_and_time(frame, "rsi")]
    assert rsis[:14] == [None] * 14
    assert all(v == 0.0 for v in rsis[14:])


# Last-bar signals of the default profile.
LAST_BAR_CASES = {
    "flat": ([100] * 31, "NONE"),
    "up": ([100] * 30 + [110], "BUY_CE"),
    "down_from_flat": ([100] * 30 + [90], "NONE"),
    "fall_through_overbought": (list(range(91, 101)) + [100] * 20 + [90], "BUY_PE"),
    "too_short": ([100] * 29 + [110], "NONE"),
}


def test_latest_signal_cases(spark):
    bars = bars_frame(spark, {k: v for k, (v, _) in LAST_BAR_CASES.items()})
    frame = sig.signal_frame(bars, DEFAULT_INDICATORS)
    latest = {r["underlying"]: r for r in sig.latest_signal(frame, DEFAULT_INDICATORS).collect()}
    for key, (_, expected) in LAST_BAR_CASES.items():
        assert latest[key]["signal"] == expected, key
    assert latest["too_short"]["bar_count"] == 30
    last_up = [r for r in by_key_and_time(frame, "rsi", "macd_line", "signal_line", "ma_fast", "ma_slow", "signal")
               if r["underlying"] == "too_short"][-1]
    assert last_up["signal"] == "BUY_CE"  # the unguarded chart rule fires
    up = [r for r in by_key_and_time(frame, "rsi", "macd_line", "signal_line", "ma_fast", "ma_slow")
          if r["underlying"] == "up"][-1]
    assert up["rsi"] == pytest.approx(100.0)
    assert up["macd_line"] == pytest.approx(0.797721, abs=1e-6)
    assert up["signal_line"] == pytest.approx(0.159544, abs=1e-6)
    assert up["ma_fast"] == pytest.approx(101.111111, abs=1e-6)
    assert up["ma_slow"] == pytest.approx(100.47619, abs=1e-6)


def test_row_order_and_partitioning_do_not_change_results(spark):
    rng = np.random.default_rng(7)
    series = {f"S{i}": list(np.round(1000 + np.cumsum(rng.normal(0, 3, 300)), 2)) for i in range(4)}
    a = sig.signal_frame(bars_frame(spark, series, shuffle=False), DEFAULT_INDICATORS)
    b = sig.signal_frame(bars_frame(spark, series, shuffle=True).repartition(7), DEFAULT_INDICATORS)
    cols = ("rsi", "macd_line", "signal_line", "ma_fast", "ma_slow", "signal")
    assert by_key_and_time(a, *cols) == by_key_and_time(b, *cols)


def test_rsi_stays_in_range(spark):
    rng = np.random.default_rng(3)
    series = {"R": list(np.round(500 + np.cumsum(rng.normal(0, 5, 500)), 2))}
    frame = ind.indicator_frame(bars_frame(spark, series), DEFAULT_INDICATORS)
    values = [r["rsi"] for r in by_key_and_time(frame, "rsi") if r["rsi"] is not None]
    assert values and all(0.0 <= v <= 100.0 for v in values)


def test_later_bars_do_not_change_earlier_output(spark):
    rng = np.random.default_rng(11)
    closes = list(np.round(200 + np.cumsum(rng.normal(0, 1, 120)), 2))
    cols = ("rsi", "macd_line", "signal_line", "ma_fast", "ma_slow", "signal")
    short = by_key_and_time(sig.signal_frame(bars_frame(spark, {"A": closes[:80]}), DEFAULT_INDICATORS), *cols)
    full = by_key_and_time(sig.signal_frame(bars_frame(spark, {"A": closes}), DEFAULT_INDICATORS), *cols)
    assert full[:80] == short


def test_chunked_recurrences_match_the_exact_recursion(spark):
    rng = np.random.default_rng(5)
    closes = list(np.round(22000 + np.cumsum(rng.normal(0, 20, 3000)), 2))
    bars = ind.with_bar_number(bars_frame(spark, {"L": closes}))
    exact = by_key_and_time(ind.with_recurrences(bars, DEFAULT_INDICATORS, spans=(26,)), "ema_26", "rsi")
    overlap = ind.restart_overlap(DEFAULT_INDICATORS, (26,), 1e-12)
    pieces = by_key_and_time(
        ind.with_recurrences(bars, DEFAULT_INDICATORS, spans=(26,), chunk_bars=1000, overlap=overlap), "ema_26", "rsi"
    )
    for e, p in zip(exact, pieces):
        assert math.isclose(e["ema_26"], p["ema_26"], rel_tol=1e-12)
        assert (e["rsi"] is None) == (p["rsi"] is None)
        if e["rsi"] is not None:
            assert abs(e["rsi"] - p["rsi"]) < 1e-9


def test_lookback_restart_uses_only_the_window(spark):
    closes = [100.0 + (i % 7) for i in range(100)]
    bars = bars_frame(spark, {"W": closes})
    frame = sig.lookback_signal_frame(bars, SHORT_INDICATORS)
    rows = by_key_and_time(frame, "window_bars", "macd_line", "ma_fast")
    assert max(r["window_bars"] for r in rows) == 72
    # bar 80 restarts from its window of 72 bars: compare with a frame of those bars alone
    window = closes[80 - 71: 81]
    alone = by_key_and_time(ind.indicator_frame(bars_frame(spark, {"W": window}), SHORT_INDICATORS), "macd_line", "ma_fast")
    assert rows[80]["macd_line"] == pytest.approx(alone[-1]["macd_line"], rel=1e-12, abs=1e-12)
    assert rows[80]["ma_fast"] == pytest.approx(alone[-1]["ma_fast"])
