"""Tick feed: validation, de-duplication of re-sent prints and quarantine.

A print is identified by its exchange ``seq``. Re-sent copies repeat the seq
with a later arrival time; the copy with the earliest ``recv_ts`` (then the
smallest price) is the print. A print whose price is null, NaN, zero or
negative is bad: every bad row goes to quarantine with its reason and the
seq is left out of the clean table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.functions.market_time import market_date
from candela.params import DEFAULT_SESSION, SessionParams

TICK_COLUMNS = ["seq", "underlying", "ts", "price", "size", "recv_ts"]
CLEAN_TICK_COLUMNS = TICK_COLUMNS + ["trade_date"]


def price_defect(price: Column) -> Column:
    """Reason a price is unusable, or null when it is a positive number."""
    return (
        F.when(price.isNull(), F.lit("null_price"))
        .when(F.isnan(price), F.lit("nan_price"))
        .when(price <= 0, F.lit("nonpositive_price"))
    )


def copy_order() -> Column:
    """What the best copy of a seq has least of: arrival time, then price, a missing one last."""
    return F.struct(F.col("recv_ts"), F.col("price").isNull().alias("price_missing"), F.col("price"))


def first_copy_per_seq(ticks: DataFrame) -> DataFrame:
    """One row per seq: its copy with the earliest recv_ts, then the smallest price.

    A null price sorts after any number, NaN after every other number. This is
    one hash shuffle on ``seq``, which spreads evenly however skewed the
    symbols are.
    """
    row = F.struct(*[F.col(c) for c in TICK_COLUMNS])
    return ticks.groupBy("seq").agg(F.min_by(row, copy_order()).alias("t")).select(
        *[F.col(f"t.{c}").alias(c) for c in TICK_COLUMNS]
    )


def clean_ticks(ticks: DataFrame, session: SessionParams = DEFAULT_SESSION) -> DataFrame:
    """Good prints, one per seq, with their market date. Late and off-session prints are kept."""
    prints = first_copy_per_seq(ticks)
    return prints.where(price_defect(F.col("price")).isNull()).withColumn(
        "trade_date", market_date("ts", session.market_tz)
    )


def quarantined_ticks(ticks: DataFrame, session: SessionParams = DEFAULT_SESSION) -> DataFrame:
    """Every landed row with an unusable price, with the reason."""
    return (
        ticks.withColumn("reason", price_defect(F.col("price")))
        .where(F.col("reason").isNotNull())
        .withColumn("trade_date", market_date("ts", session.market_tz))
    )


def on_time(recv_ts: Column, ts: Column, lateness_minutes: int) -> Column:
    """Received at most ``lateness_minutes`` after the event time."""
    return F.unix_micros(recv_ts) - F.unix_micros(ts) <= F.lit(lateness_minutes * 60_000_000)
