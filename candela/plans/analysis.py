"""Studies of the trading rules and their data: one bar history from all sources, what each signal condition adds,
and where the profit of a trade comes from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.functions.market_time import in_entry_window, market_date
from candela.functions.trading import SQUARE_OFF, STOPLOSS, TARGET, return_pct
from candela.operators import bars as bar_ops
from candela.operators import contracts as con
from candela.operators import indicators as ind
from candela.operators import ledger as led
from candela.operators import ledger_reports as rep
from candela.operators import signals as sig
from candela.operators.asof import first_exit_trigger, latest_at_or_before
from candela.params import DEFAULT_INDICATORS, DEFAULT_RISK, DEFAULT_SESSION
from candela.plans import feeds, trading
from candela.plans.market import clean_ticks, session_bars
from candela.sources.tables import materialize, write_output


def unified_bar_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars of broker candles, ticks and the chart vendor as one history, with its signals, written by market date."""
    bars = bar_ops.unified_bars(
        feeds.candle_history(spark, data_dir), session_bars(spark, data_dir), feeds.vendor_bars(spark, data_dir)
    )
    frame = bar_ops.with_trade_date(sig.signal_frame(bars, DEFAULT_INDICATORS))
    columns = [
        *bar_ops.BAR_COLUMNS, "source", "sources", "rsi", "macd_line", "signal_line", "ma_fast", "ma_slow", "signal", "guarded_signal",
    ]
    return write_output(spark, data_dir, "unified_bars", frame.select(*columns, "trade_date"), ["trade_date"], columns)


def confluence_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Option trades per set of demanded signal conditions, without accounts, sizes or limits.

    A signal that several sets give is matched, priced and followed to its exit once.
    """
    frame = ind.indicator_frame(session_bars(spark, data_dir), DEFAULT_INDICATORS)
    signals = materialize(sig.rule_signals(frame))
    key = ["underlying", "ts", "signal"]
    timely = signals.where(in_entry_window("decision_ts", DEFAULT_SESSION)).drop("rules")
    matched = con.select_atm_contract(timely, trading.symbol_steps(spark, data_dir), trading.instruments(spark, data_dir))
    matched = matched.where(F.col("trading_symbol").isNotNull())
    matched = materialize(matched.withColumn("trade_date", market_date("decision_ts", DEFAULT_SESSION.market_tz)))
    quotes = materialize(trading.quotes_for(spark, data_dir, matched))
    premium = latest_at_or_before(matched, quotes, key, "decision_ts").where("quote_ltp > 0")
    entries = matched.join(premium, key).select(
        *key, "trading_symbol", "trade_date", F.col("decision_ts").alias("entry_ts"), F.col("quote_ltp").alias("entry_price"),
        F.lit(DEFAULT_RISK.stoploss_pct).alias("stoploss_pct"), F.lit(DEFAULT_RISK.target_pct).alias("target_pct"),
    )
    entries = materialize(entries)
    exits = first_exit_trigger(entries, quotes.where("ltp > 0"), key)
    trades = entries.select(*key, "entry_price").join(exits, key)
    rules = spark.createDataFrame([(rule,) for rule in sig.CONDITION_SETS], "rule string")
    followed = signals.select(*key, F.explode("rules").alias("rule")).join(trades, key, "left")
    count = lambda test, name: F.count_if(test).alias(name)
    return rules.join(followed, "rule", "left").groupBy("rule").agg(
        F.count("signal").alias("signals"),
        F.count("entry_price").alias("entries"),
        F.count("reason").alias("closed"),
        count(F.col("reason") == STOPLOSS, "stoploss"),
        count(F.col("reason") == TARGET, "target"),
        count(F.col("reason") == SQUARE_OFF, "square_off"),
        count(F.col("exit_price") > F.col("entry_price"), "wins"),
        F.avg(return_pct("entry_price", "exit_price")).alias("mean_return_pct"),
    )


def trade_profit_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every closed trade's profit from the underlying's move, from time value, and what real fills would change."""
    priced, quotes = trading.priced_signals_and_quotes(spark, data_dir)
    usable = quotes.where("ltp > 0")
    rows = trading.subscribed_signal_rows(spark, data_dir, priced)
    trades = materialize(led.trades_of(trading.decisions_of(spark, data_dir, rows, usable)))
    return rep.profit_breakdown(trades, priced, clean_ticks(spark, data_dir), usable)
