"""Technical indicators over per-symbol bar series: RSI, MACD, EMAs and SMAs.

Series order is explicit: rows are ordered by ``ts`` within a key (normally
``underlying``), across days and gaps; frames count bars, not time.

Plan:

* Bar numbers, previous closes and simple moving averages are Spark window
  functions over ``partitionBy(key).orderBy(ts)``. They stream through a
  sorted partition and spill, so no series is held in memory. A symbol's bar
  count is bounded by the calendar (at most one bar per interval), however
  many prints it carries.
* Exponential means are recurrences, which no built-in frame expresses. They
  run in one Arrow-batched pandas kernel per *chunk* of at most
  ``chunk_bars`` bars of one key. Each chunk after the first is prefixed
  with ``overlap`` bars of the previous chunk; the recurrences restart there
  and the warm-up rows are discarded. The error of a restart decays as
  ``(1 - a) ** overlap``; the default overlap makes it smaller than the
  rounding error of a double, and the first chunk of every series is exact.
* Moving-average crossings compare exact decimal sums
  (``sum_fast * slow`` against ``sum_slow * fast``) so a true tie is a tie.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.functions.recurrences import oscillators, running_ema
from candela.params import DEFAULT_INDICATORS, RSI_ZERO_LOSS, IndicatorParams
from candela.session import ship_package

# Exact type for summing prices in moving-average frames (up to 999 bars).
PRICE_DECIMAL = T.DecimalType(24, 8)
SUM_DECIMAL = T.DecimalType(34, 8)
_COUNT_DECIMAL = T.DecimalType(3, 0)

DEFAULT_CHUNK_BARS = 50_000

KERNEL_COLUMNS = ["avg_gain", "avg_loss", "rsi", "prev_rsi", "macd_line", "signal_line"]


def series_window(key: str = "underlying", order: str = "ts"):
    return Window.partitionBy(key).orderBy(order)


def ema_alpha(span: int) -> float:
    return 2.0 / (span + 1.0)


def restart_overlap(params: IndicatorParams, spans: tuple = (), tolerance: float = 1e-17) -> int:
    """Bars of history a restarted recurrence needs to be within ``tolerance`` of the exact one.

    The slowest decay among the RSI mean and the EMAs sets the length; it is
    doubled because the MACD signal line is a recurrence over a recurrence.
    """
    alphas = [1.0 / params.rsi_period, ema_alpha(params.macd_slow), ema_alpha(params.macd_fast), ema_alpha(params.macd_signal)]
    alphas += [ema_alpha(s) for s in spans]
    slowest = min(alphas)
    return 2 * math.ceil(math.log(tolerance) / math.log(1.0 - slowest)) + 2


def with_bar_number(df: DataFrame, key: str = "underlying", order: str = "ts") -> DataFrame:
    return df.withColumn("bar_number", F.row_number().over(series_window(key, order)).cast("long"))


def with_price_delta(df: DataFrame, key: str = "underlying", order: str = "ts") -> DataFrame:
    """delta = close - previous close; null on the first bar of the key."""
    prev = F.lag("close").over(series_window(key, order))
    return df.withColumn("delta", F.col("close") - prev)


def gain_loss_columns(delta: Column) -> tuple[Column, Column]:
    """max(delta, 0) and max(-delta, 0), both null where delta is null."""
    gain = F.when(delta.isNotNull(), F.greatest(delta, F.lit(0.0)))
    loss = F.when(delta.isNotNull(), F.greatest(-delta, F.lit(0.0)))
    return gain, loss


def with_sma_pair(
    df: DataFrame, fast: int, slow: int, key: str = "underlying", order: str = "ts"
) -> DataFrame:
    """ma_fast and ma_slow: means of the last ``fast`` and ``slow`` closes, null until full.

    Also keeps the exact decimal frame sums of this and the previous bar
    (``_sum_fast``, ``_sum_slow``, ``_prev_sum_fast``, ``_prev_sum_slow``) for
    crossing tests.
    """
    w = series_window(key, order)
    dec = F.col("close").cast(PRICE_DECIMAL)
    n = F.row_number().over(w)
    out = (
        df.withColumn("_n", n)
        .withColumn("_sum_fast", F.when(F.col("_n") >= fast, F.sum(dec).over(w.rowsBetween(1 - fast, 0))))
        .withColumn("_sum_slow", F.when(F.col("_n") >= slow, F.sum(dec).over(w.rowsBetween(1 - slow, 0))))
        .withColumn("ma_fast", F.col("_sum_fast").cast("double") / F.lit(float(fast)))
        .withColumn("ma_slow", F.col("_sum_slow").cast("double") / F.lit(float(slow)))
        .withColumn("_prev_sum_fast", F.lag("_sum_fast").over(w))
        .withColumn("_prev_sum_slow", F.lag("_sum_slow").over(w))
        .drop("_n")
    )
    return out


def ma_cross_columns(fast: int, slow: int) -> tuple[Column, Column]:
    """(cross_up, cross_down) from the exact frame sums; a missing input gives false."""
    f_n = F.lit(fast).cast(_COUNT_DECIMAL)
    s_n = F.lit(slow).cast(_COUNT_DECIMAL)
    cur_f = F.col("_sum_fast") * s_n
    cur_s = F.col("_sum_slow") * f_n
    prev_f = F.col("_prev_sum_fast") * s_n
    prev_s = F.col("_prev_sum_slow") * f_n
    up = F.coalesce((prev_f <= prev_s) & (cur_f > cur_s), F.lit(False))
    down = F.coalesce((prev_f >= prev_s) & (cur_f < cur_s), F.lit(False))
    return up, down


def _nan_to_null(c: str) -> Column:
    return F.when(F.isnan(F.col(c)), F.lit(None).cast("double")).otherwise(F.col(c)).alias(c)


def _recurrence_kernel(params: IndicatorParams, spans: tuple):
    """Per-chunk pandas function adding the exponential recurrences to the chunk's own rows.

    Rows arrive unsorted; they are ordered by ``bar_number``. ``_overlap`` rows only warm the recurrences up.
    """

    def kernel(chunk: pd.DataFrame) -> pd.DataFrame:
        chunk = chunk.sort_values("bar_number", kind="stable", ignore_index=True)
        closes = chunk["close"].astype(float).tolist()
        added = oscillators(closes, int(chunk["bar_number"].iloc[0]) - 1, params)
        added["prev_rsi"] = np.concatenate([[np.nan], added["rsi"][:-1]])
        for span in spans:
            added[f"ema_{span}"] = running_ema(closes, span)
        own = ~chunk["_overlap"].to_numpy(dtype=bool)
        return chunk.drop(columns=["_chunk", "_overlap"]).assign(**added)[own]

    return kernel


def with_recurrences(
    df: DataFrame,
    params: IndicatorParams = DEFAULT_INDICATORS,
    key: str = "underlying",
    spans: tuple = (),
    chunk_bars: int = DEFAULT_CHUNK_BARS,
    overlap: int | None = None,
    spread: bool = False,
) -> DataFrame:
    """Add avg_gain, avg_loss, rsi, prev_rsi, macd_line, signal_line and ema_<span> columns.

    ``df`` needs ``key``, ``bar_number`` (1-based, per key) and ``close``;
    all its other columns pass through unchanged. Chunks of one key stay in
    the partition of the key's bar windows (no extra shuffle) unless
    ``spread`` hashes them over tasks by (key, chunk).
    """
    if overlap is None:
        overlap = restart_overlap(params, spans)
    if not 0 <= overlap < chunk_bars:
        raise ValueError("overlap must be smaller than chunk_bars")
    pos = F.col("bar_number") - 1
    own = F.floor(pos / F.lit(chunk_bars)).cast("long")
    in_tail = F.pmod(pos, F.lit(chunk_bars)) >= F.lit(chunk_bars - overlap)
    chunks = F.when(in_tail & F.lit(overlap > 0), F.array(own, own + 1)).otherwise(F.array(own))
    staged = (
        df.withColumn("_own", own)
        .withColumn("_chunk", F.explode(chunks))
        .withColumn("_overlap", F.col("_chunk") != F.col("_own"))
        .drop("_own")
    )
    if spread:
        staged = staged.repartition(key, "_chunk")
    new_cols = KERNEL_COLUMNS + [f"ema_{s}" for s in spans]
    out_schema = T.StructType(
        [f for f in df.schema.fields] + [T.StructField(c, T.DoubleType()) for c in new_cols]
    )
    ship_package(df.sparkSession)
    computed = staged.groupBy(key, "_chunk").applyInPandas(
        _recurrence_kernel(params, tuple(spans)), schema=out_schema
    )
    return computed.select(*df.columns, *[_nan_to_null(c) for c in new_cols])


def indicator_frame(
    bars: DataFrame,
    params: IndicatorParams = DEFAULT_INDICATORS,
    key: str = "underlying",
    spans: tuple = (),
    chunk_bars: int = DEFAULT_CHUNK_BARS,
) -> DataFrame:
    """Bars plus bar_number, rsi, macd_line, signal_line, macd_hist, ma_fast, ma_slow.

    Also carries the helper columns the signal rules read (``prev_rsi`` and
    the exact moving-average sums). Indicators use each key's full history.
    """
    framed = with_sma_pair(with_bar_number(bars, key), params.ma_fast, params.ma_slow, key)
    out = with_recurrences(framed, params, key, spans=spans, chunk_bars=chunk_bars)
    return out.withColumn("macd_hist", F.col("macd_line") - F.col("signal_line"))


def rsi_threshold_columns(params: IndicatorParams) -> tuple[Column, Column]:
    """(up, down): prev rsi < oversold <= rsi, and prev rsi > overbought >= rsi; null gives false."""
    rsi, prev = F.col("rsi"), F.col("prev_rsi")
    up = F.coalesce((prev < F.lit(params.rsi_oversold)) & (F.lit(params.rsi_oversold) <= rsi), F.lit(False))
    down = F.coalesce((prev > F.lit(params.rsi_overbought)) & (F.lit(params.rsi_overbought) >= rsi), F.lit(False))
    return up, down


def lookback_indicators(
    bars: DataFrame,
    params: IndicatorParams = DEFAULT_INDICATORS,
    lookback_minutes: int = 360,
    bar_minutes: int = 5,
    key: str = "underlying",
) -> DataFrame:
    """Indicators of each bar computed only from the bars of its lookback window.

    The window of bar b holds the key's bars with
    ``ts_b - (lookback - bar) minutes <= ts <= ts_b``: the bars a fetch of the
    last ``lookback`` minutes returns once b has closed. The closes of the
    window are gathered by a range frame (bounded by the bar grid) and folded
    JVM-side with ``aggregate``; nothing leaves the JVM.

    Adds the columns of ``indicators_of_closes``.
    """
    span_s = (lookback_minutes - bar_minutes) * 60
    w = Window.partitionBy(key).orderBy(F.unix_seconds("ts")).rangeBetween(-span_s, 0)
    return indicators_of_closes(bars.withColumn("_closes", F.collect_list("close").over(w)), params)


def indicators_of_closes(df: DataFrame, params: IndicatorParams = DEFAULT_INDICATORS) -> DataFrame:
    """Indicators at the last element of ``_closes``, an array that is a row's whole history; drops the array.

    Adds window_bars, rsi, prev_rsi, macd_line, signal_line, ma_fast, ma_slow
    and the exact sums used by the crossing tests.
    """
    p = params.rsi_period
    a_rsi = 1.0 / p
    a_fast, a_slow, a_sig = ema_alpha(params.macd_fast), ema_alpha(params.macd_slow), ema_alpha(params.macd_signal)

    def step(acc, x):
        n = acc["n"]
        first = n == 0
        delta = x - acc["prev"]
        gain = F.when(first, F.lit(0.0)).otherwise(F.greatest(delta, F.lit(0.0)))
        loss = F.when(first, F.lit(0.0)).otherwise(F.greatest(-delta, F.lit(0.0)))
        obs = F.when(first, F.lit(0.0)).otherwise(F.lit(1.0))
        ng = acc["ng"] * F.lit(1.0 - a_rsi) + gain
        dg = acc["dg"] * F.lit(1.0 - a_rsi) + obs
        nl = acc["nl"] * F.lit(1.0 - a_rsi) + loss
        dl = acc["dl"] * F.lit(1.0 - a_rsi) + obs
        ef = F.when(first, x).otherwise(acc["ef"] * F.lit(1.0 - a_fast) + x * F.lit(a_fast))
        es = F.when(first, x).otherwise(acc["es"] * F.lit(1.0 - a_slow) + x * F.lit(a_slow))
        macd = ef - es
        sig = F.when(first, macd).otherwise(acc["sig"] * F.lit(1.0 - a_sig) + macd * F.lit(a_sig))
        avg_loss = nl / dl
        safe_loss = F.when(avg_loss == 0, F.lit(RSI_ZERO_LOSS)).otherwise(avg_loss)
        rsi = F.when(n >= p, F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + (ng / dg) / safe_loss))
        return F.struct(
            (n + 1).alias("n"),
            x.alias("prev"),
            ng.alias("ng"),
            dg.alias("dg"),
            nl.alias("nl"),
            dl.alias("dl"),
            ef.alias("ef"),
            es.alias("es"),
            sig.alias("sig"),
            macd.alias("macd"),
            rsi.alias("rsi"),
            acc["rsi"].alias("prev_rsi"),
        )

    null_d = F.lit(None).cast("double")
    zero = F.struct(
        F.lit(0).alias("n"),
        null_d.alias("prev"),
        F.lit(0.0).alias("ng"),
        F.lit(0.0).alias("dg"),
        F.lit(0.0).alias("nl"),
        F.lit(0.0).alias("dl"),
        null_d.alias("ef"),
        null_d.alias("es"),
        null_d.alias("sig"),
        null_d.alias("macd"),
        null_d.alias("rsi"),
        null_d.alias("prev_rsi"),
    )

    def frame_sum(arr: Column, count: int, skip_last: int) -> Column:
        size = F.size(arr)
        part = F.slice(arr, -(count + skip_last), count)
        total = F.aggregate(
            part, F.lit(0).cast(SUM_DECIMAL), lambda s, v: (s + v.cast(PRICE_DECIMAL)).cast(SUM_DECIMAL)
        )
        return F.when(size >= count + skip_last, total)

    closes = F.col("_closes")
    out = (
        df.withColumn("_acc", F.aggregate(closes, zero, step))
        .withColumn("window_bars", F.size(closes).cast("long"))
        .withColumn("rsi", F.col("_acc.rsi"))
        .withColumn("prev_rsi", F.col("_acc.prev_rsi"))
        .withColumn("macd_line", F.col("_acc.macd"))
        .withColumn("signal_line", F.col("_acc.sig"))
        .withColumn("_sum_fast", frame_sum(closes, params.ma_fast, 0))
        .withColumn("_sum_slow", frame_sum(closes, params.ma_slow, 0))
        .withColumn("_prev_sum_fast", frame_sum(closes, params.ma_fast, 1))
        .withColumn("_prev_sum_slow", frame_sum(closes, params.ma_slow, 1))
        .withColumn("ma_fast", F.col("_sum_fast").cast("double") / F.lit(float(params.ma_fast)))
        .withColumn("ma_slow", F.col("_sum_slow").cast("double") / F.lit(float(params.ma_slow)))
        .drop("_closes", "_acc")
    )
    return out

