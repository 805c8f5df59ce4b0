"""Feed jobs: candles, vendor bars, instruments, quotes and data-quality reports.

Every job takes ``(spark, data_dir)`` and returns a DataFrame; jobs that own a
table write it under the session's output root.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.functions.formatting import format_amount, format_signed_pct, signal_label
from candela.functions.market_time import (
    in_session,
    market_date,
    market_time_text,
    seconds_between,
)
from candela.operators import bars as bar_ops
from candela.operators import reports as rep
from candela.operators import signals as sig
from candela.operators.indicators import series_window
from candela.params import DEFAULT_INDICATORS, DEFAULT_SESSION
from candela.plans.market import CHART_COLUMNS, clean_ticks, session_bars
from candela.sources import candles as cdl
from candela.sources import instruments as ins
from candela.sources import quotes as quo
from candela.sources import ticks as tick_src
from candela.sources import vendor as ven
from candela.sources.tables import materialize, output_path, read_table, save_table, write_output, write_table

# ---- broker candles ---------------------------------------------------------


def decoded_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    return cdl.decode_candles(read_table(spark, data_dir, "candle_payloads"))


def decode_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed candles, one per candle per response; malformed responses are written to quarantine."""
    payloads = read_table(spark, data_dir, "candle_payloads")
    write_output(spark, data_dir, "candle_quarantine", cdl.quarantined_payloads(payloads))
    return cdl.decode_candles(payloads).select(*cdl.CANDLE_COLUMNS)


def candle_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged bar history without writing it."""
    return cdl.merge_candle_history(decoded_candles(spark, data_dir)).select(*cdl.HISTORY_COLUMNS)


def upsert_candles(candles: DataFrame, path: str) -> DataFrame:
    """Merge ``candles`` into the bar history at ``path``, partitioned by market date, and return the table.

    The latest fetch wins, whether it is stored or new. Only dates with a new or newer candle are written again.
    """
    spark = candles.sparkSession
    fresh = bar_ops.with_trade_date(cdl.merge_candle_history(candles))
    try:
        stored = spark.read.parquet(path).select(*fresh.columns)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return write_table(fresh, path, ["trade_date"])
    fresh = materialize(fresh)
    stored = stored.where(_on_dates_of(fresh))
    merged = materialize(bar_ops.with_trade_date(cdl.merge_candle_history(fresh.unionByName(stored))))
    save_table(merged.where(_on_dates_of(merged.subtract(stored))), path, ["trade_date"], dynamic=True)
    return spark.read.parquet(path)


def _on_dates_of(rows: DataFrame) -> Column:
    """Whether a row is of one of the market dates in ``rows``, as a filter that prunes partitions."""
    dates = [r["trade_date"] for r in rows.select("trade_date").distinct().collect()]
    known = F.col("trade_date").isin([d for d in dates if d is not None])
    return known | F.col("trade_date").isNull() if None in dates else known


def merge_candle_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert decoded candles into the bar history table keyed by (underlying, ts); a replay changes nothing."""
    path = output_path(spark, data_dir, "candle_history")
    return upsert_candles(decoded_candles(spark, data_dir), path).select(*cdl.HISTORY_COLUMNS)


def market_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market date, time of day and fetch lag of every decoded candle."""
    c = decoded_candles(spark, data_dir)
    lag_s = seconds_between("ts", "fetched_at")
    return c.select(
        "payload_id",
        "candle_index",
        "ts",
        market_date("ts", DEFAULT_SESSION.market_tz).alias("market_date"),
        market_time_text("ts", DEFAULT_SESSION.market_tz).alias("market_time_of_day"),
        F.floor(lag_s / F.lit(60.0)).cast("long").alias("fetch_lag_minutes"),
    )


def candle_tick_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broker candles against bars built from ticks: missing sides and closes more than 0.1% apart."""
    out = rep.reconcile_closes(session_bars(spark, data_dir), candle_history(spark, data_dir), "tick_close", "candle_close")
    return out.select("underlying", "ts", "candle_close", "tick_close", "diff_pct")


def poll_signal_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The signal the trading loop computed from each response, against that of the completed bar.

    Copies of a response count as one poll, under the smallest of their ids.
    """
    payloads = read_table(spark, data_dir, "candle_payloads")
    polls = payloads.groupBy("underlying", "fetched_at", "payload").agg(
        F.min("payload_id").alias("payload_id"), F.max("payload_id").alias("latest_id")
    )
    candles = cdl.decode_candles(polls, "latest_id")
    return sig.poll_signals(candles)


# ---- vendor bars --------------------------------------------------------------


def vendor_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return ven.normalize_vendor_bars(read_table(spark, data_dir, "vendor_bars"), read_table(spark, data_dir, "universe"))


def normalize_vendor_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendor_bars(spark, data_dir)


def filter_exchange_session(spark: SparkSession, data_dir: str) -> DataFrame:
    return bar_ops.session_ticks(vendor_bars(spark, data_dir), DEFAULT_SESSION)


def vendor_chart_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators, signals and markers over each vendor-covered underlying's vendor bars."""
    frame = sig.signal_frame(vendor_bars(spark, data_dir), DEFAULT_INDICATORS)
    return frame.select(
        "underlying", "ts", "close", "rsi", "macd_line", "signal_line", "macd_hist", "ma_fast", "ma_slow",
        "signal", "signal_bull", "signal_bear",
    )


def chart_history_frame(spark: SparkSession, data_dir: str, days: int = 5) -> DataFrame:
    """Every vendor bar as the chart page showed it while it was the latest: indicators over ``days`` dates only."""
    frame = sig.history_signal_frame(vendor_bars(spark, data_dir), days, DEFAULT_INDICATORS, DEFAULT_SESSION)
    return frame.select(
        "underlying", "trade_date", *bar_ops.BAR_COLUMNS[1:], F.col("bar_number").alias("history_bars"), "rsi", "macd_line",
        "signal_line", "macd_hist", "ma_fast", "ma_slow", "signal", "signal_bull", "signal_bear",
        F.col("guarded_signal").alias("headline_signal"),
    )


def vendor_broker_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    out = rep.reconcile_closes(vendor_bars(spark, data_dir), candle_history(spark, data_dir), "vendor_close", "broker_close")
    return out.select("underlying", "ts", "vendor_close", "broker_close", "diff_pct")


# ---- instruments and quotes -------------------------------------------------


def load_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The de-duplicated instrument dimension, written as a table."""
    dim = ins.load_instruments(read_table(spark, data_dir, "instruments"))
    return write_output(spark, data_dir, "instruments", dim, None, ins.INSTRUMENT_COLUMNS)


def decode_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed quotes written as the quotes table; unusable responses written to quarantine."""
    raw = read_table(spark, data_dir, "quote_payloads")
    classified = materialize(quo.classify_quotes(raw))
    bad = classified.where(F.col("reason").isNotNull()).select("trading_symbol", "ts", "recv_ts", "payload", "reason")
    write_output(spark, data_dir, "quote_quarantine", bad)
    decoded = quo.with_trade_date(classified.where(F.col("reason").isNull()).select(*quo.QUOTE_COLUMNS), DEFAULT_SESSION)
    return write_output(spark, data_dir, "quotes", decoded, ["trade_date"], quo.QUOTE_COLUMNS)


def approx_contracts_quoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote counts and distinct quoted contracts per underlying and market date.

    Quotes are first folded to one row per (underlying, date, contract) with
    their count, a hash aggregate whose output is bounded by contracts x
    days however many quotes there are; the per-day contract count is then
    exact. (A HyperLogLog sketch cannot keep a 2% bound on days with only a
    few dozen contracts, where one register collision is already 3%.)
    """
    q = quo.with_trade_date(quo.decode_quotes(read_table(spark, data_dir, "quote_payloads")), DEFAULT_SESSION)
    dim = ins.load_instruments(read_table(spark, data_dir, "instruments"))
    owner = dim.groupBy("trading_symbol").agg(F.min_by("underlying_symbol", "exchange_token").alias("underlying"))
    per_contract = (
        q.join(owner, "trading_symbol", "left")
        .groupBy("underlying", "trade_date", "trading_symbol")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return per_contract.groupBy("underlying", "trade_date").agg(
        F.sum("_n").cast("long").alias("quotes"),
        F.count("trading_symbol").alias("contracts"),
    )


# ---- ticks ------------------------------------------------------------------


def filter_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed tick row of a configured underlying, repeats and bad prices included."""
    ticks = read_table(spark, data_dir, "ticks")
    names = read_table(spark, data_dir, "universe").select("underlying")
    return ticks.join(names, "underlying", "left_semi").select(*tick_src.TICK_COLUMNS)


def tick_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    ticks = read_table(spark, data_dir, "ticks")
    return rep.tick_quality(
        ticks,
        in_session("ts", DEFAULT_SESSION),
        market_date("ts", DEFAULT_SESSION.market_tz),
        ~tick_src.on_time(F.col("recv_ts"), F.col("ts"), DEFAULT_SESSION.lateness_minutes),
    )


def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival-delay percentiles per underlying (rank error at most 1/10,000 of the rows)."""
    ticks = read_table(spark, data_dir, "ticks")
    first = ticks.groupBy("seq").agg(
        F.min_by(F.struct("underlying", "ts", "recv_ts"), "recv_ts").alias("_t")
    ).select("_t.*")
    delay = first.withColumn("delay", seconds_between("ts", "recv_ts"))
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99, 0.999], 10000)
    return delay.groupBy("underlying").agg(
        F.count(F.lit(1)).alias("rows"), q.alias("_q"), F.max("delay").alias("max_delay")
    ).select(
        "underlying",
        "rows",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
        F.col("_q")[3].alias("p999"),
        "max_delay",
    )


def session_bar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = bar_ops.with_trade_date(session_bars(spark, data_dir), "ts", DEFAULT_SESSION)
    return rep.session_coverage(bars, DEFAULT_SESSION.bars_per_session, DEFAULT_SESSION.bar_minutes)


def scan_lookback(spark: SparkSession, data_dir: str, as_of: str = "2026-03-10 11:00:00") -> DataFrame:
    """Bars of every underlying in the lookback window ending at ``as_of`` (market time).

    The window's prints are read in two steps. The first finds their range of ``seq``; the second reads that range
    only, which holds every copy of each print, also those that carry another time. Since ``seq`` grows with time,
    the range is little more than the window.
    """
    end = F.convert_timezone(F.lit(DEFAULT_SESSION.market_tz), F.lit("UTC"), F.lit(as_of).cast("timestamp_ntz"))
    end_ts = F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), end))
    start_ts = F.timestamp_add("MINUTE", F.lit(-DEFAULT_SESSION.lookback_minutes), end_ts)
    last_bar_ends = F.timestamp_add("MINUTE", F.lit(DEFAULT_SESSION.bar_minutes), end_ts)
    ticks = read_table(spark, data_dir, "ticks")
    first, last = ticks.where((F.col("ts") >= start_ts) & (F.col("ts") < last_bar_ends)).agg(F.min("seq"), F.max("seq")).first()
    bars = bar_ops.bars_from_ticks(tick_src.clean_ticks(ticks.where(F.col("seq").between(first, last))))
    return bars.where((F.col("ts") >= start_ts) & (F.col("ts") <= end_ts)).select(*bar_ops.BAR_COLUMNS)


def late_tick_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars that late ticks change, upserted into the bar table.

    Streamed bars are built from on-time ticks, repaired bars from all clean
    ticks. The repaired version of every changed bar replaces the streamed
    one in the ``bars`` table, where only the affected dates are rewritten;
    a table that does not exist yet gets all bars.
    """
    ticks = bar_ops.session_ticks(clean_ticks(spark, data_dir), DEFAULT_SESSION)
    late = ~tick_src.on_time(F.col("recv_ts"), F.col("ts"), DEFAULT_SESSION.lateness_minutes)
    both = ticks.groupBy("underlying", bar_ops.bar_start("ts", DEFAULT_SESSION).alias("bar_ts")).agg(
        F.struct(*bar_ops.ohlcv(~late)).alias("streamed"),
        F.struct(*bar_ops.ohlcv()).alias("repaired"),
        F.count_if(late).alias("late_ticks"),
    )
    both = materialize(both.withColumnRenamed("bar_ts", "ts"))
    changed = both.where(F.col("streamed") != F.col("repaired"))
    _upsert_bars(changed, both, output_path(spark, data_dir, "bars"))
    return changed.select(
        "underlying",
        "ts",
        F.col("streamed.close").alias("streamed_close"),
        F.col("repaired.close").alias("repaired_close"),
        "late_ticks",
    )


def _upsert_bars(changed: DataFrame, every: DataFrame, path: str) -> None:
    """Put the repaired bars of ``changed`` into the table at ``path``, or those of ``every`` if there is none."""
    fresh, first = (bar_ops.with_trade_date(bars.select("underlying", "ts", "repaired.*")) for bars in (changed, every))
    try:
        existing = every.sparkSession.read.parquet(path).select(*fresh.columns)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        save_table(first, path, ["trade_date"])
        return
    touched = existing.join(fresh.select("trade_date").distinct(), "trade_date", "left_semi")
    kept = touched.join(fresh, ["underlying", "ts"], "left_anti").select(*fresh.columns)
    save_table(materialize(kept.unionByName(fresh)), path, ["trade_date"], dynamic=True)


# ---- headline ---------------------------------------------------------------


def snapshot_of(frame: DataFrame) -> DataFrame:
    """Last bar per underlying with change from the previous bar and the guarded signal."""
    prev = F.lag("close").over(series_window())
    with_change = frame.withColumn("_prev", prev).select(
        "underlying",
        "ts",
        F.col("close").alias("last_price"),
        (F.col("close") - F.col("_prev")).alias("change"),
        (F.try_divide(F.col("close") - F.col("_prev"), F.col("_prev")) * F.lit(100)).alias("change_pct"),
        "signal",
    )
    last = sig.latest_per_key(with_change)
    return last.select(
        "underlying",
        "ts",
        "last_price",
        "change",
        "change_pct",
        F.when(F.col("bar_count") >= DEFAULT_INDICATORS.warmup_bars, F.col("signal")).otherwise(F.lit("NONE")).alias(
            "signal"
        ),
    )


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    frame = sig.signal_frame(session_bars(spark, data_dir), DEFAULT_INDICATORS).select(*CHART_COLUMNS)
    return snapshot_of(frame)


def format_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display strings of the headline: prices, changes, signed percent and signal labels."""
    snap = latest_snapshot(spark, data_dir)
    return snap.select(
        "underlying",
        format_amount(F.col("last_price")).alias("price_text"),
        format_amount(F.col("change")).alias("change_text"),
        format_signed_pct(F.col("change_pct")).alias("change_pct_text"),
        signal_label(F.col("signal")).alias("signal_label"),
    )
