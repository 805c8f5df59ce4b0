"""Display formatting of headline numbers and signal labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from candela.functions.trading import BUY_CE, BUY_PE, NONE

# Labels shown for each signal value.
SIGNAL_LABELS = {
    BUY_CE: "BUY CE (Bullish)",
    BUY_PE: "BUY PE (Bearish)",
    NONE: "No Signal",
}


def format_amount(x: Column) -> Column:
    """Rounded half-even to 2 places with thousands separators, e.g. 22,025.50 or -1,234.00."""
    return F.format_number(F.bround(x, 2), 2)


def format_signed_pct(x: Column) -> Column:
    """Two places with a sign and a percent mark, e.g. +0.12%; null stays null."""
    return F.when(x.isNotNull(), F.format_string("%+.2f%%", F.bround(x, 2)))


def signal_label(signal: Column) -> Column:
    expr = None
    for value, label in SIGNAL_LABELS.items():
        expr = (F.when(signal == value, F.lit(label)) if expr is None else expr.when(signal == value, F.lit(label)))
    return expr
