"""Entry candidates per account, their planned exits and the decision rows of the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.market_time import in_entry_window, market_date
from candela.functions.trading import position_size
from candela.operators.asof import first_exit_trigger
from candela.params import DEFAULT_SESSION, SessionParams

CANDIDATE_COLUMNS = [
    "account_id",
    "trade_date",
    "underlying",
    "ts",
    "decision_ts",
    "signal",
    "trading_symbol",
    "lot_size",
    "premium",
    "quantity",
]


def subscribed_signals(
    priced: DataFrame,
    subscriptions: DataFrame,
    risk: DataFrame,
    session: SessionParams = DEFAULT_SESSION,
) -> DataFrame:
    """Every priced signal on a subscribed underlying inside the entry window, per account.

    ``priced`` is one row per trade signal with contract columns and premium
    (null when missing). Quantity is the account's risk-capped size, null
    without a contract or premium.
    """
    window = priced.where(in_entry_window("decision_ts", session))
    rows = window.join(subscriptions, "underlying", "inner").join(risk, "account_id", "inner")
    qty = position_size(
        "capital", "risk_per_trade_pct", "stoploss_pct", "lots_per_trade", "lot_size", "premium"
    )
    return rows.withColumn("trade_date", market_date("decision_ts", session.market_tz)).withColumn(
        "quantity", F.when(F.col("trading_symbol").isNotNull() & F.col("premium").isNotNull(), qty)
    )


def entry_candidates(rows: DataFrame) -> DataFrame:
    """Subscribed in-window signals with a contract and a premium; zero quantities are kept."""
    return rows.where(F.col("trading_symbol").isNotNull() & F.col("premium").isNotNull()).select(
        *CANDIDATE_COLUMNS
    )


def cap_daily_trades(candidates: DataFrame, risk: DataFrame) -> DataFrame:
    """Candidates with quantity > 0 ranked by decision time per account, day and underlying, kept up to the cap."""
    w = Window.partitionBy("account_id", "trade_date", "underlying").orderBy("decision_ts")
    return (
        candidates.where(F.col("quantity") > 0)
        .join(risk.select("account_id", "max_trades_per_day"), "account_id", "inner")
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= F.col("max_trades_per_day"))
        .select("account_id", "trade_date", "underlying", "decision_ts", "trading_symbol", "rank")
    )


def planned_exits(rows: DataFrame, quotes: DataFrame, session: SessionParams = DEFAULT_SESSION) -> DataFrame:
    """For each distinct (contract, day, entry time, premium, stop, target), the exit an entry would take.

    Accounts with the same risk settings share one search. ``quotes`` are the
    usable quotes (ltp > 0) with ``trade_date``.
    """
    keys = ["trading_symbol", "trade_date", "decision_ts", "premium", "stoploss_pct", "target_pct"]
    specs = rows.where(F.col("trading_symbol").isNotNull() & F.col("premium").isNotNull()).select(*keys).distinct()
    return first_exit_trigger(
        specs.withColumn("entry_ts", F.col("decision_ts")).withColumn("entry_price", F.col("premium")),
        quotes,
        keys,
        session=session,
    )


def decision_rows(rows: DataFrame, exits: DataFrame, universe: DataFrame) -> DataFrame:
    """Rows in the ledger's input layout: times in epoch microseconds, limits resolved."""
    keys = ["trading_symbol", "trade_date", "decision_ts", "premium", "stoploss_pct", "target_pct"]
    joined = rows.join(exits, keys, "left").join(universe.select("underlying", "rank"), "underlying", "left")
    return joined.select(
        "account_id",
        "trade_date",
        "underlying",
        F.unix_micros("ts").alias("signal_us"),
        F.unix_micros("decision_ts").alias("decision_us"),
        "rank",
        "signal",
        "trading_symbol",
        "premium",
        "quantity",
        F.unix_micros("exit_ts").alias("exit_us"),
        "exit_price",
        F.col("reason").alias("exit_reason"),
        "max_trades_per_day",
        (F.col("capital") * F.col("max_daily_loss_pct") / F.lit(100)).alias("loss_limit"),
    )
