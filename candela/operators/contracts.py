"""Signals to option contracts: symbol metadata, ATM selection, expiry and premium.

Dimension joins (universe, instruments) are plain equi-joins: adaptive query
execution turns them into broadcast joins when their measured size is under
the broadcast threshold and keeps a shuffle join otherwise, so nothing is
broadcast on an unchecked size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.functions.market_time import market_date
from candela.functions.trading import atm_strike, option_type
from candela.operators.asof import latest_at_or_before
from candela.params import DEFAULT_SESSION, DEFAULT_STRIKE_STEP, SessionParams
from candela.sources.instruments import option_contracts

CONTRACT_COLUMNS = [
    "underlying",
    "ts",
    "decision_ts",
    "signal",
    "spot",
    "option_type",
    "atm_strike",
    "trading_symbol",
    "lot_size",
    "expiry_date",
]


def attach_symbol_metadata(underlyings: DataFrame, universe: DataFrame) -> DataFrame:
    """Per distinct underlying: in_universe, vendor_symbol and strike_step (default 50)."""
    names = underlyings.select("underlying").distinct()
    u = universe.select(
        "underlying", "vendor_symbol", F.col("strike_step").alias("_step"), F.lit(True).alias("_known")
    )
    return names.join(u, "underlying", "left").select(
        "underlying",
        F.coalesce(F.col("_known"), F.lit(False)).alias("in_universe"),
        "vendor_symbol",
        F.coalesce(F.col("_step"), F.lit(DEFAULT_STRIKE_STEP)).cast("long").alias("strike_step"),
    )


def nearest_expiry(instruments: DataFrame, as_of) -> DataFrame:
    """Per (underlying_symbol, instrument_type, strike_price), the earliest expiry on or after ``as_of``.

    Ties go to the smallest trading_symbol.
    """
    live = option_contracts(instruments).where(F.col("expiry_date") >= F.lit(as_of).cast("date"))
    pick = F.min_by(
        F.struct("trading_symbol", "expiry_date", "lot_size"), F.struct("expiry_date", "trading_symbol")
    ).alias("_c")
    return live.groupBy("underlying_symbol", "instrument_type", "strike_price").agg(pick).select(
        "underlying_symbol",
        "instrument_type",
        "strike_price",
        F.col("_c.trading_symbol").alias("trading_symbol"),
        F.col("_c.expiry_date").alias("expiry_date"),
        F.col("_c.lot_size").alias("lot_size"),
    )


def select_atm_contract(
    signals: DataFrame,
    steps: DataFrame,
    instruments: DataFrame,
    session: SessionParams = DEFAULT_SESSION,
) -> DataFrame:
    """Match each signal to the nearest-expiry at-the-money option of its underlying.

    Candidates have the signal's option type, the exact ATM strike and an
    expiry on or after the market date of the decision; no neighbouring
    strike is tried. The earliest expiry wins, ties to the smallest symbol.
    One row per signal; contract columns are null without a candidate.
    """
    sig = (
        signals.join(steps.select("underlying", "strike_step"), "underlying", "left")
        .withColumn("_step", F.coalesce(F.col("strike_step"), F.lit(DEFAULT_STRIKE_STEP)))
        .withColumn("option_type", option_type("signal"))
        .withColumn("atm_strike", atm_strike("spot", "_step"))
        .withColumn("_day", market_date("decision_ts", session.market_tz))
        .drop("strike_step", "_step")
    )
    opts = option_contracts(instruments).select(
        F.col("underlying_symbol").alias("underlying"),
        F.col("instrument_type").alias("option_type"),
        F.col("strike_price").alias("_strike"),
        "trading_symbol",
        "lot_size",
        "expiry_date",
    )
    keys = ["underlying", "ts", "option_type"]
    cand = (
        sig.select("underlying", "ts", "option_type", F.col("atm_strike").cast("double").alias("_strike"), "_day")
        .join(opts, ["underlying", "option_type", "_strike"], "inner")
        .where(F.col("expiry_date") >= F.col("_day"))
        .groupBy(*keys)
        .agg(
            F.min_by(
                F.struct("trading_symbol", "lot_size", "expiry_date"), F.struct("expiry_date", "trading_symbol")
            ).alias("_c")
        )
    )
    return sig.join(cand, keys, "left").select(
        "underlying",
        "ts",
        "decision_ts",
        "signal",
        "spot",
        "option_type",
        "atm_strike",
        F.col("_c.trading_symbol").alias("trading_symbol"),
        F.col("_c.lot_size").alias("lot_size"),
        F.col("_c.expiry_date").alias("expiry_date"),
    )


def asof_premium(
    matched: DataFrame, quotes: DataFrame, session: SessionParams = DEFAULT_SESSION
) -> DataFrame:
    """Each matched signal's premium: its contract's latest quote at or before the decision, same market date.

    One row per matched signal: underlying, ts, trading_symbol, premium and
    premium_ts (null without an earlier quote that day). Quotes after the
    decision are never used.
    """
    probes = matched.where(F.col("trading_symbol").isNotNull()).withColumn(
        "trade_date", market_date("decision_ts", session.market_tz)
    )
    q = quotes.withColumn("trade_date", market_date("ts", session.market_tz))
    found = latest_at_or_before(probes, q, ["underlying", "ts"], "decision_ts")
    return probes.select("underlying", "ts", "trading_symbol").join(found, ["underlying", "ts"], "left").select(
        "underlying",
        "ts",
        "trading_symbol",
        F.col("quote_ltp").alias("premium"),
        F.col("quote_ts").alias("premium_ts"),
    )
