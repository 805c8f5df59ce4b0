"""Reports over ledger trades: running P&L, loss-limit flags, daily risk and account results.

Every function takes a trades frame (the ledger's output columns) and, where
limits matter, the accounts' resolved risk settings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.operators.asof import first_after, latest_at_or_before


def _exit_order(*keys: str):
    return Window.partitionBy(*keys).orderBy("exit_ts", "underlying").rowsBetween(Window.unboundedPreceding, 0)


def _loss_limit(risk: DataFrame, name: str) -> DataFrame:
    return risk.select("account_id", (F.col("capital") * F.col("max_daily_loss_pct") / F.lit(100)).alias(name))


def running_pnl(trades: DataFrame) -> DataFrame:
    """Realized P&L of each account-day after every exit, exits ordered by exit_ts then underlying."""
    closed = trades.where(F.col("exit_ts").isNotNull())
    return closed.select(
        "account_id", "trade_date", "exit_ts", "underlying", "pnl",
        F.sum("pnl").over(_exit_order("account_id", "trade_date")).alias("running_pnl"),
    )


def loss_limit_flags(trades: DataFrame, risk: DataFrame) -> DataFrame:
    """After each exit: blocked (running P&L at or below minus the limit) and halted (blocked so far that day)."""
    flagged = running_pnl(trades).join(_loss_limit(risk, "_limit"), "account_id", "left").withColumn(
        "blocked", F.col("running_pnl") <= -F.col("_limit")
    )
    return flagged.select(
        "account_id", "trade_date", "exit_ts", "underlying", "running_pnl", "blocked",
        F.max("blocked").over(_exit_order("account_id", "trade_date")).alias("halted"),
    )


def daily_trade_counts(trades: DataFrame) -> DataFrame:
    return trades.groupBy("account_id", "trade_date", "underlying").agg(
        F.count(F.lit(1)).alias("entries"), F.count("exit_ts").alias("closed")
    )


def _realized(col: str = "pnl"):
    return F.coalesce(F.sum(F.when(F.col("exit_ts").isNotNull(), F.col(col))), F.lit(0.0))


def daily_realized_pnl(trades: DataFrame) -> DataFrame:
    return trades.groupBy("account_id", "trade_date").agg(_realized().alias("realized_pnl"))


def daily_risk_report(trades: DataFrame, risk: DataFrame) -> DataFrame:
    """Entries, open positions, realized P&L, the lowest running P&L and the limit breach per account-day."""
    low = running_pnl(trades).groupBy("account_id", "trade_date").agg(F.min("running_pnl").alias("min_running_pnl"))
    day = trades.groupBy("account_id", "trade_date").agg(
        F.count(F.lit(1)).alias("trades"),
        F.count("exit_ts").alias("closed_trades"),
        F.sum(F.when(F.col("exit_ts").isNull(), 1).otherwise(0)).cast("long").alias("open_trades"),
        _realized().alias("realized_pnl"),
    )
    out = day.join(low, ["account_id", "trade_date"], "left").join(_loss_limit(risk, "loss_limit"), "account_id", "left")
    return out.select(
        "account_id", "trade_date", "trades", "closed_trades", "open_trades", "realized_pnl", "min_running_pnl",
        "loss_limit", (F.col("min_running_pnl") <= -F.col("loss_limit")).alias("limit_hit"),
    )


def account_performance(trades: DataFrame) -> DataFrame:
    """Per account: trades, closed, wins, win rate, total P&L and the worst fall from a running peak (from 0)."""
    closed = trades.where(F.col("exit_ts").isNotNull())
    w = _exit_order("account_id")
    curve = closed.withColumn("_cum", F.sum("pnl").over(w)).withColumn(
        "_peak", F.greatest(F.max("_cum").over(w), F.lit(0.0))
    )
    drawdown = curve.groupBy("account_id").agg(F.max(F.col("_peak") - F.col("_cum")).alias("_dd"))
    done = F.col("exit_ts").isNotNull()
    totals = trades.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("trades"),
        F.count("exit_ts").alias("closed"),
        F.sum(F.when(done & (F.col("pnl") > 0), 1).otherwise(0)).cast("long").alias("wins"),
        F.sum(F.when(done, F.col("pnl"))).alias("_total"),
    )
    return totals.join(drawdown, "account_id", "left").select(
        "account_id", "trades", "closed", "wins",
        F.try_divide(F.col("wins").cast("double"), F.col("closed").cast("double")).alias("win_rate"),
        F.coalesce("_total", F.lit(0.0)).alias("total_pnl"),
        F.greatest(F.coalesce("_dd", F.lit(0.0)), F.lit(0.0)).alias("max_drawdown"),
    )


def walk_forward(
    trades: DataFrame,
    weeks: DataFrame,
    oversold_levels: tuple[float, ...],
    stoploss_pcts: tuple[float, ...],
    default_oversold: float,
    default_stoploss: float,
) -> DataFrame:
    """Choose the best setting on past weeks for each of ``weeks`` (week_start) but the first.

    ``trades`` has one row per trade: oversold, stoploss_pct, week_start and pnl, null while open. The largest profit
    over all earlier weeks wins, then the smaller oversold level, then the smaller stop-loss.
    """
    grid = [(low, stop) for low in oversold_levels for stop in stoploss_pcts]
    settings = F.array(*(F.struct(F.lit(low).alias("oversold"), F.lit(stop).alias("stoploss_pct")) for low, stop in grid))
    key = ["week_start", "oversold", "stoploss_pct"]
    weekly = trades.groupBy(*key).agg(F.sum("pnl").alias("pnl"), F.count("*").alias("trades"))
    every = weeks.select("week_start", F.inline(settings)).join(weekly, key, "left").fillna(0, ["pnl", "trades"])
    before = Window.partitionBy("oversold", "stoploss_pct").orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    cents = lambda value: F.round(value, 2) + F.lit(0.0)  # no negative zero
    past = every.withColumn("train_pnl", cents(F.sum("pnl").over(before))).withColumn("test_pnl", cents("pnl"))
    is_default = (F.col("oversold") == default_oversold) & (F.col("stoploss_pct") == default_stoploss)
    best = F.min_by(
        F.struct("oversold", "stoploss_pct", "train_pnl", "test_pnl", F.col("trades").alias("test_trades")),
        F.struct(-F.col("train_pnl"), "oversold", "stoploss_pct"),
    )
    chosen = past.where("train_pnl IS NOT NULL").groupBy("week_start").agg(
        best.alias("best"), F.max(F.when(is_default, F.col("test_pnl"))).alias("default_pnl")
    )
    return chosen.select("week_start", "best.*", "default_pnl")


def profit_breakdown(trades: DataFrame, contracts: DataFrame, ticks: DataFrame, quotes: DataFrame) -> DataFrame:
    """Closed trades with their profit split into the underlying's move and lost time value, and the cost of real fills.

    ``contracts`` has the chosen contract per underlying and decision_ts, ``ticks`` the clean prints and ``quotes`` the
    usable quotes, both with trade_date. The underlying's price is its latest print of the day at that moment. A market
    order would have been filled at the contract's first quote after it; ``slippage_pnl`` is what that changes, null
    if the day has no such quote.
    """
    closed = trades.where(F.col("exit_ts").isNotNull())
    chosen = contracts.select("underlying", F.col("decision_ts").alias("entry_ts"), "option_type", "atm_strike", "expiry_date")
    out = closed.join(chosen, ["underlying", "entry_ts"], "left")
    prints = ticks.select("underlying", "trade_date", "ts", F.col("seq").alias("recv_ts"), F.col("price").alias("ltp"))
    # Accounts that took the same signal share their moments.
    for side in ("entry", "exit"):
        for name, symbol, rows, find in (
            ("spot", "underlying", prints, latest_at_or_before),
            ("fill", "trading_symbol", quotes, first_after),
        ):
            key = [symbol, "trade_date", f"{side}_ts"]
            found = find(closed.select(*key).distinct(), rows, key, key[-1], symbol=symbol)
            out = out.join(found.select(*key, F.col("quote_ltp").alias(f"{side}_{name}")), key, "left")

    def intrinsic(spot: str) -> Column:
        above = F.col(spot) - F.col("atm_strike")
        return F.when(F.col(spot).isNotNull(), F.greatest(F.when(F.col("option_type") == "CE", above).otherwise(-above), F.lit(0.0)))

    moved = (intrinsic("exit_spot") - intrinsic("entry_spot")) * F.col("qty")
    return out.withColumn("intrinsic_pnl", moved).select(
        "account_id", "trade_date", "underlying", "trading_symbol", "entry_ts", "exit_ts", "reason",
        F.datediff("expiry_date", "trade_date").cast("long").alias("days_to_expiry"),
        "entry_spot", "exit_spot", "pnl", "intrinsic_pnl",
        (F.col("pnl") - F.col("intrinsic_pnl")).alias("time_value_pnl"),
        "entry_fill", "exit_fill",
        ((F.col("exit_fill") - F.col("entry_fill")) * F.col("qty") - F.col("pnl")).alias("slippage_pnl"),
    )
