"""Scalar trading rules as Column expressions: strikes, sizing, exits and P&L.

The arithmetic keeps the operation order of the rules as stated (for example
``(ltp - entry) / entry * 100``) so floating-point results match them exactly.
Division goes through ``try_divide`` because ANSI mode raises on zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BUY_CE = "BUY_CE"
BUY_PE = "BUY_PE"
NONE = "NONE"

STOPLOSS = "STOPLOSS"
TARGET = "TARGET"
SQUARE_OFF = "SQUARE_OFF"

# Largest quantity a risk budget can express before the cast to a long.
_MAX_QTY = 9.0e18


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def atm_strike(spot, step) -> Column:
    """Nearest multiple of the strike step; exact halves round to even."""
    return (F.bround(F.try_divide(_col(spot), _col(step)), 0) * _col(step)).cast("long")


def option_type(signal) -> Column:
    """CE for a call signal, PE for a put signal, null otherwise."""
    s = _col(signal)
    return F.when(s == F.lit(BUY_CE), F.lit("CE")).when(s == F.lit(BUY_PE), F.lit("PE"))


def position_size(capital, risk_pct, stop_pct, lots, lot_size, premium) -> Column:
    """Risk-capped quantity in whole lots.

    budget = capital * risk / 100 and unit = premium * stop / 100. A unit loss
    of zero or less takes the planned ``lots * lot_size``; otherwise the budget
    buys ``floor(budget / unit)`` units, rounded down to whole lots, capped at
    the planned size and never negative.
    """
    capital, risk_pct, stop_pct = _col(capital), _col(risk_pct), _col(stop_pct)
    lots, lot_size, premium = _col(lots), _col(lot_size).cast("long"), _col(premium)
    budget = capital * risk_pct / F.lit(100)
    unit = premium * stop_pct / F.lit(100)
    planned = lots.cast("long") * lot_size
    by_risk = F.floor(F.least(F.try_divide(budget, unit), F.lit(_MAX_QTY)))
    whole_lots = by_risk - F.when(lot_size != 0, F.pmod(by_risk, lot_size)).otherwise(F.lit(0))
    sized = F.greatest(F.least(planned, whole_lots), F.lit(0))
    return F.when(unit.isNull() | lot_size.isNull(), F.lit(None).cast("long")).when(
        unit <= 0, planned
    ).otherwise(sized.cast("long"))


def change_pct(price, entry_price) -> Column:
    """(price - entry) / entry * 100; null when entry is 0 or null."""
    return F.try_divide(_col(price) - _col(entry_price), _col(entry_price)) * F.lit(100)


def exit_reason(chg_pct, stop_pct, target_pct, square_off_due) -> Column:
    """STOPLOSS, else TARGET, else SQUARE_OFF once the square-off time is reached, else null."""
    chg = _col(chg_pct)
    return (
        F.when(chg <= -_col(stop_pct), F.lit(STOPLOSS))
        .when(chg >= _col(target_pct), F.lit(TARGET))
        .when(_col(square_off_due), F.lit(SQUARE_OFF))
    )


def trade_pnl(entry_price, exit_price, qty) -> Column:
    """Long-only profit: (exit - entry) * qty, for calls and puts alike."""
    return (_col(exit_price) - _col(entry_price)) * _col(qty)


def return_pct(entry_price, exit_price) -> Column:
    return change_pct(exit_price, entry_price)
