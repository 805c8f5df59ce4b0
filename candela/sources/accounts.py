"""Universe and account settings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.params import DEFAULT_RISK, DEFAULT_STRIKE_STEP, RiskParams

def account_risk(accounts: DataFrame, defaults: RiskParams = DEFAULT_RISK) -> DataFrame:
    """Per account, every risk setting with nulls replaced by the defaults."""
    return accounts.select(
        "account_id",
        F.coalesce("capital", F.lit(defaults.capital)).alias("capital"),
        F.coalesce("risk_per_trade_pct", F.lit(defaults.risk_per_trade_pct)).alias("risk_per_trade_pct"),
        F.coalesce("stoploss_pct", F.lit(defaults.stoploss_pct)).alias("stoploss_pct"),
        F.coalesce("target_pct", F.lit(defaults.target_pct)).alias("target_pct"),
        F.coalesce("max_trades_per_day", F.lit(defaults.max_trades_per_day)).cast("int").alias("max_trades_per_day"),
        F.coalesce("max_daily_loss_pct", F.lit(defaults.max_daily_loss_pct)).alias("max_daily_loss_pct"),
        F.coalesce("lots_per_trade", F.lit(defaults.lots_per_trade)).cast("int").alias("lots_per_trade"),
        "dry_run",
    )


def subscriptions(accounts: DataFrame) -> DataFrame:
    """(account_id, underlying) pairs: list entries trimmed and upper-cased, each once."""
    return (
        accounts.select("account_id", F.explode("underlyings").alias("_u"))
        .select("account_id", F.upper(F.trim(F.col("_u"))).alias("underlying"))
        .where(F.col("underlying").isNotNull())
        .dropDuplicates(["account_id", "underlying"])
    )


def symbol_metadata(universe: DataFrame) -> DataFrame:
    """underlying, vendor_symbol, strike_step (default when null) and rank."""
    return universe.select(
        "underlying",
        "vendor_symbol",
        F.coalesce(F.col("strike_step"), F.lit(DEFAULT_STRIKE_STEP)).cast("long").alias("strike_step"),
        "rank",
    )
