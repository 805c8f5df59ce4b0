"""Exponential recurrences over a series of closes, shared by batch frames and streams."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import numpy as np

from candela.params import RSI_ZERO_LOSS, IndicatorParams


def running_ema(values: Sequence[float], span: int) -> np.ndarray:
    """Each value moves the level by ``2 / (span + 1)`` of the way to it; the first value is the first level."""
    pull = 2.0 / (span + 1.0)
    return np.array(list(accumulate(values, lambda level, value: (1.0 - pull) * level + pull * value)))


def decayed_mean(values: Sequence[float], period: int) -> np.ndarray:
    """Mean of all values so far, each weighing ``1 - 1 / period`` of the one after it."""
    decay = 1.0 - 1.0 / period
    add = lambda total, value: value + decay * total
    return np.array(list(accumulate(values, add))) / np.array(list(accumulate([1.0] * len(values), add)))


def oscillators(closes: Sequence[float], bars_before: int, params: IndicatorParams) -> dict[str, np.ndarray]:
    """Average gain and loss, RSI, MACD line and signal line of consecutive bars; NaN where not yet defined.

    ``bars_before`` bars of the series precede the first close; they count towards the RSI's minimum history.
    """
    series = np.asarray(closes, dtype=float)
    moves = np.diff(series)
    # Adding zero turns a negative zero into a plain one.
    ups, downs = (decayed_mean(np.maximum(m, 0.0) + 0.0, params.rsi_period) for m in (moves, -moves))
    known = bars_before + np.arange(1, len(series)) >= params.rsi_period
    out = {name: np.full(len(series), np.nan) for name in ("avg_gain", "avg_loss", "rsi")}
    out["avg_gain"][1:] = np.where(known, ups, np.nan)
    out["avg_loss"][1:] = np.where(known, downs, np.nan)
    strength = out["avg_gain"] / np.where(out["avg_loss"] == 0.0, RSI_ZERO_LOSS, out["avg_loss"])
    out["rsi"] = 100.0 - 100.0 / (1.0 + strength)
    out["macd_line"] = running_ema(closes, params.macd_fast) - running_ema(closes, params.macd_slow)
    out["signal_line"] = running_ema(out["macd_line"].tolist(), params.macd_signal)
    return out
