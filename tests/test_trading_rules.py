"""Strike, sizing, exit and clock rules against hand-worked cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from candela.functions import market_time as mt
from candela.functions.formatting import format_amount, format_signed_pct, signal_label
from candela.functions.trading import atm_strike, change_pct, exit_reason, position_size, trade_pnl


def test_atm_strike_rounds_halves_to_even(spark):
    cases = [(50, 22025.0, 22000), (50, 22026.0, 22050), (50, 22075.0, 22100), (100, 47050.0, 47000), (100, 47150.0, 47200)]
    df = spark.createDataFrame([(s, p) for s, p, _ in cases], "step long, spot double")
    got = [r[0] for r in df.select(atm_strike("spot", "step")).collect()]
    assert got == [e for _, _, e in cases]


@pytest.mark.parametrize(
    "lots, premium, quantity",
    [(1, 50.0, 75), (1, 66.66, 75), (1, 66.67, 0), (1, 0.0, 75), (3, 30.0, 150), (3, 10.0, 225)],
)
def test_position_size(spark, lots, premium, quantity):
    df = spark.createDataFrame([(100000.0, 1.0, 20.0, lots, 75, premium)],
                               "capital double, risk double, stop double, lots int, lot long, premium double")
    got = df.select(position_size("capital", "risk", "stop", "lots", "lot", "premium")).first()[0]
    assert got == quantity


def test_position_size_is_whole_lots_and_null_without_premium(spark):
    rows = [(100000.0, 1.0, 20.0, 2, 40, p) for p in [0.5, 1.0, 3.3, 12.5, 99.0, None]]
    df = spark.createDataFrame(rows, "capital double, risk double, stop double, lots int, lot long, premium double")
    got = [r[0] for r in df.select(position_size("capital", "risk", "stop", "lots", "lot", "premium")).collect()]
    assert got[-1] is None
    assert all(q % 40 == 0 and 0 <= q <= 80 for q in got[:-1])


# Entry 60, quantity 75; times are market time.
EXIT_CASES = [
    ("11:00:00", 48.5, None, None),
    ("11:00:00", 48.0, "STOPLOSS", -900.0),
    ("11:00:00", 84.0, "TARGET", 1800.0),
    ("15:15:00", 61.0, "SQUARE_OFF", 75.0),
    ("15:15:00", 45.0, "STOPLOSS", -1125.0),
]


def _instant(hms: str) -> dt.datetime:
    local = dt.datetime.fromisoformat(f"2026-03-10 {hms}")
    return local - dt.timedelta(hours=5, minutes=30)


def test_exit_reasons_and_pnl(spark):
    df = spark.createDataFrame([(_instant(t), ltp) for t, ltp, _, _ in EXIT_CASES], "ts timestamp, ltp double")
    chg = change_pct("ltp", F.lit(60.0))
    reason = exit_reason(chg, F.lit(20.0), F.lit(40.0), mt.at_or_after_square_off("ts"))
    rows = df.select(reason.alias("r"), trade_pnl(F.lit(60.0), "ltp", F.lit(75)).alias("p")).collect()
    for (_, _, e_reason, e_pnl), row in zip(EXIT_CASES, rows):
        assert row["r"] == e_reason
        if e_reason is not None:
            assert row["p"] == pytest.approx(e_pnl)


def test_entry_window_bounds(spark):
    times = ["09:20:00", "15:10:00", "09:19:59", "15:10:00.5"]
    df = spark.createDataFrame([(_instant(t),) for t in times], "ts timestamp")
    got = [r[0] for r in df.select(mt.in_entry_window("ts")).collect()]
    assert got == [True, True, False, False]


def test_market_clock_ignores_the_session_time_zone(spark):
    df = spark.createDataFrame([(_instant("09:15:00"),)], "ts timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = df.select(mt.market_time_text("ts"), mt.market_date("ts"), mt.in_session("ts")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row[0] == "09:15:00" and str(row[1]) == "2026-03-10" and row[2] is True


def test_weekend_and_closing_time_are_off_session(spark):
    saturday = dt.datetime(2026, 3, 14, 5, 0)
    closing = _instant("15:30:00")
    df = spark.createDataFrame([(saturday,), (closing,)], "ts timestamp")
    assert [r[0] for r in df.select(mt.in_session("ts")).collect()] == [False, False]


def test_report_formatting(spark):
    df = spark.createDataFrame([(22025.5, -1234.0, 0.1234, "BUY_CE"), (5.0, 0.5, None, "NONE")],
                               "p double, c double, pct double, s string")
    rows = df.select(format_amount(F.col("p")), format_amount(F.col("c")), format_signed_pct(F.col("pct")),
                     signal_label(F.col("s"))).collect()
    assert tuple(rows[0]) == ("22,025.50", "-1,234.00", "+0.12%", "BUY CE (Bullish)")
    assert tuple(rows[1]) == ("5.00", "0.50", None, "No Signal")
