"""Bar and signal jobs over a landed dataset folder.

Every job takes ``(spark, data_dir)``, reads the landed tables it needs with
their declared schemas and returns a DataFrame. Jobs whose product is a table
also write it under the session's output root (see ``candela.sources.tables``)
and return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.functions.market_time import market_date
from candela.functions.trading import option_type as option_type_of
from candela.operators import bars as bar_ops
from candela.operators import indicators as ind
from candela.operators import signals as sig
from candela.operators.reports import with_bar_change
from candela.params import DEFAULT_INDICATORS, DEFAULT_SESSION
from candela.sources import ticks as tick_src
from candela.sources.tables import materialize, read_table, write_output

INDICATOR_COLUMNS = ["rsi", "macd_line", "signal_line", "macd_hist", "ma_fast", "ma_slow"]
FRAME_COLUMNS = bar_ops.BAR_COLUMNS + INDICATOR_COLUMNS
CHART_COLUMNS = FRAME_COLUMNS + ["signal", "signal_bull", "signal_bear"]


def clean_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return tick_src.clean_ticks(read_table(spark, data_dir, "ticks"), DEFAULT_SESSION)


def session_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-minute session bars of every underlying, built from clean ticks."""
    return bar_ops.bars_from_ticks(clean_ticks(spark, data_dir), DEFAULT_SESSION)


def chart_frame(spark: SparkSession, data_dir: str, spans: tuple = ()) -> DataFrame:
    """Indicators and signals of every session bar, over each underlying's full history."""
    return sig.signal_frame(session_bars(spark, data_dir), DEFAULT_INDICATORS, spans=spans)


def ingest_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate landed ticks into a clean table by market date; bad prints go to quarantine.

    Both tables are fully rewritten, so a re-run leaves the same tables.
    """
    raw = read_table(spark, data_dir, "ticks")
    write_output(spark, data_dir, "tick_quarantine", tick_src.quarantined_ticks(raw), ["trade_date"])
    clean = tick_src.clean_ticks(raw, DEFAULT_SESSION)
    return write_output(spark, data_dir, "clean_ticks", clean, ["trade_date"], tick_src.CLEAN_TICK_COLUMNS)


def bars_from_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-minute OHLCV bars with tick counts, written partitioned by market date."""
    bars = bar_ops.with_trade_date(session_bars(spark, data_dir))
    return write_output(spark, data_dir, "bars", bars, ["trade_date"], bar_ops.TICK_BAR_COLUMNS)


def indicator_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """RSI, MACD and moving averages on every bar of every underlying."""
    frame = ind.indicator_frame(session_bars(spark, data_dir), DEFAULT_INDICATORS)
    return frame.select(*FRAME_COLUMNS)


def chart_signal_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chart page's data for all underlyings, written partitioned by market date."""
    frame = chart_frame(spark, data_dir).withColumn("trade_date", market_date("ts"))
    return write_output(spark, data_dir, "chart_frame", frame.select(*CHART_COLUMNS, "trade_date"), ["trade_date"], CHART_COLUMNS)


def price_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = session_bars(spark, data_dir)
    return ind.with_price_delta(bars).select("underlying", "ts", "close", "delta")


def gain_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = ind.with_price_delta(session_bars(spark, data_dir))
    gain, loss = ind.gain_loss_columns(F.col("delta"))
    return bars.select("underlying", "ts", gain.alias("gain"), loss.alias("loss"))


def ewm_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjusted exponential means of gains and losses (a = 1/14, at least 14 observations)."""
    frame = ind.with_recurrences(ind.with_bar_number(session_bars(spark, data_dir)), DEFAULT_INDICATORS)
    return frame.select("underlying", "ts", "avg_gain", "avg_loss")


def ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursive EMAs of close with spans 9, 12 and 26, seeded with the first close."""
    frame = ind.with_recurrences(
        ind.with_bar_number(session_bars(spark, data_dir)), DEFAULT_INDICATORS, spans=(9, 12, 26)
    )
    return frame.select("underlying", "ts", "ema_9", "ema_12", "ema_26")


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    frame = ind.with_recurrences(ind.with_bar_number(session_bars(spark, data_dir)), DEFAULT_INDICATORS)
    return frame.select("underlying", "ts", "rsi")


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    frame = ind.with_recurrences(ind.with_bar_number(session_bars(spark, data_dir)), DEFAULT_INDICATORS)
    return frame.select("underlying", "ts", "macd_line", "signal_line")


def macd_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    frame = ind.with_recurrences(ind.with_bar_number(session_bars(spark, data_dir)), DEFAULT_INDICATORS)
    hist = F.col("macd_line") - F.col("signal_line")
    return frame.select(
        "underlying",
        "ts",
        hist.alias("macd_hist"),
        F.when(hist >= 0, F.lit("UP")).otherwise(F.lit("DOWN")).alias("direction"),
    )


def sma_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    p = DEFAULT_INDICATORS
    frame = ind.with_sma_pair(session_bars(spark, data_dir), p.ma_fast, p.ma_slow)
    return frame.select("underlying", "ts", "ma_fast", "ma_slow")


def ma_crossover(spark: SparkSession, data_dir: str) -> DataFrame:
    p = DEFAULT_INDICATORS
    frame = ind.with_sma_pair(session_bars(spark, data_dir), p.ma_fast, p.ma_slow)
    up, down = ind.ma_cross_columns(p.ma_fast, p.ma_slow)
    return frame.select("underlying", "ts", up.alias("cross_up"), down.alias("cross_down"))


def threshold_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    frame = ind.with_recurrences(ind.with_bar_number(session_bars(spark, data_dir)), DEFAULT_INDICATORS)
    up, down = ind.rsi_threshold_columns(DEFAULT_INDICATORS)
    return frame.select("underlying", "ts", up.alias("up_40"), down.alias("down_60"))


def signal_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    frame = chart_frame(spark, data_dir)
    return frame.where(F.col("signal") != "NONE").select("underlying", "ts", "signal_bull", "signal_bear")


def option_type(spark: SparkSession, data_dir: str) -> DataFrame:
    frame = chart_frame(spark, data_dir)
    return frame.where(F.col("signal") != "NONE").select(
        "underlying", "ts", "signal", option_type_of("signal").alias("option_type")
    )


def warmup_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    frame = chart_frame(spark, data_dir)
    return frame.select(
        "underlying",
        "ts",
        "bar_number",
        F.col("signal").alias("raw_signal"),
        "guarded_signal",
    )


def trade_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guarded call / put signals stamped at bar end, written as the signals table."""
    signals = sig.trade_signals(chart_frame(spark, data_dir), DEFAULT_SESSION)
    cols = signals.columns
    signals = signals.withColumn("trade_date", market_date("ts"))
    return write_output(spark, data_dir, "trade_signals", signals, ["trade_date"], cols)


def trade_signal_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trade signals without writing them, materialized for jobs that fan them out."""
    return materialize(sig.trade_signals(chart_frame(spark, data_dir), DEFAULT_SESSION))


def filter_trading_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return sig.in_trading_window(trade_signal_rows(spark, data_dir), DEFAULT_SESSION)


def latest_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    return sig.latest_signal(chart_frame(spark, data_dir), DEFAULT_INDICATORS)


def recent_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chart table: the 50 latest bars of each underlying with full-history indicators."""
    frame = ind.indicator_frame(session_bars(spark, data_dir), DEFAULT_INDICATORS)
    out = sig.recent(frame, 50)
    return out.select(
        "underlying",
        F.col("recency").cast("int").alias("recency"),
        "ts",
        "open",
        "high",
        "low",
        "close",
        "volume",
        "rsi",
        "macd_line",
        "signal_line",
        "ma_fast",
        "ma_slow",
    )


def lookback_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bar's signal with indicators restarted from only the last 360 minutes of bars."""
    frame = sig.lookback_signal_frame(session_bars(spark, data_dir), DEFAULT_INDICATORS, DEFAULT_SESSION)
    return frame.select(
        "underlying", "ts", "window_bars", "rsi", "macd_line", "signal_line", "ma_fast", "ma_slow", "signal"
    )


def signal_source_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars where the full-history guarded signal and the 360-minute loop signal differ."""
    bars = materialize(session_bars(spark, data_dir))
    chart = sig.signal_frame(bars, DEFAULT_INDICATORS).select("underlying", "ts", F.col("guarded_signal").alias("chart_signal"))
    loop = sig.lookback_signal_frame(bars, DEFAULT_INDICATORS, DEFAULT_SESSION).select(
        "underlying", "ts", F.col("signal").alias("loop_signal")
    )
    return chart.join(loop, ["underlying", "ts"]).where(F.col("chart_signal") != F.col("loop_signal"))


def signal_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sig.daily_signal_counts(chart_frame(spark, data_dir), DEFAULT_SESSION)


def signal_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean move and share of rises 15, 30 and 60 minutes after each kind of signal."""
    return sig.forward_returns(chart_frame(spark, data_dir))


def bar_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_bar_change(session_bars(spark, data_dir)).select("underlying", "ts", "close", "change", "change_pct")
