"""OHLCV bars built from clean ticks.

Bars are keyed by ``(underlying, bar start)``. The aggregation is one hash
shuffle on that key with map-side partial aggregation, so a symbol that
carries a large share of the prints is spread over its many bars instead of
landing in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.functions.market_time import add_minutes, bar_start, in_session, market_date
from candela.params import DEFAULT_SESSION, SessionParams

BAR_COLUMNS = ["underlying", "ts", "open", "high", "low", "close", "volume"]
TICK_BAR_COLUMNS = BAR_COLUMNS + ["tick_count"]


def session_ticks(clean: DataFrame, session: SessionParams = DEFAULT_SESSION) -> DataFrame:
    """Ticks inside the exchange session: weekdays, open <= time < close."""
    return clean.where(in_session("ts", session))


def ohlcv(counted: Column | None = None) -> list[Column]:
    """The aggregates of a bar over its ticks, or over those for which ``counted`` holds.

    open and close are the prices of the first and last tick by (ts, seq);
    volume sums sizes with null counting 0.
    """
    of = lambda value: value if counted is None else F.when(counted, value)
    order = of(F.struct(F.col("ts"), F.col("seq")))
    return [
        F.min_by("price", order).alias("open"),
        F.max(of(F.col("price"))).alias("high"),
        F.min(of(F.col("price"))).alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum(of(F.coalesce(F.col("size"), F.lit(0)))).cast("long").alias("volume"),
        F.count(of(F.lit(1))).alias("tick_count"),
    ]


def resample_ohlcv(ticks: DataFrame, session: SessionParams = DEFAULT_SESSION) -> DataFrame:
    """Aggregate ticks into bars of ``session.bar_minutes`` aligned to the session open."""
    bars = ticks.withColumn("bar_ts", bar_start("ts", session)).groupBy("underlying", "bar_ts").agg(*ohlcv())
    return bars.withColumnRenamed("bar_ts", "ts").select(*TICK_BAR_COLUMNS)


def bars_from_ticks(clean: DataFrame, session: SessionParams = DEFAULT_SESSION) -> DataFrame:
    """Session bars from clean ticks."""
    return resample_ohlcv(session_ticks(clean, session), session)


def with_trade_date(df: DataFrame, ts: str = "ts", session: SessionParams = DEFAULT_SESSION) -> DataFrame:
    return df.withColumn("trade_date", market_date(ts, session.market_tz))


def unified_bars(candles: DataFrame, tick_bars: DataFrame, vendor: DataFrame, session: SessionParams = DEFAULT_SESSION) -> DataFrame:
    """One bar per (underlying, ts) that any source has, taken whole from the best one, within the exchange session.

    A broker candle comes first if it was fetched after its bar had ended (``BROKER``), then bars built from ticks
    (``TICKS``), then the chart vendor's (``VENDOR``), last a candle that was still forming (``FORMING``). ``sources``
    counts the sources that have the bar.
    """
    complete = F.coalesce(F.col("fetched_at") >= add_minutes("ts", session.bar_minutes), F.lit(False))
    ranked = [
        (candles, F.when(complete, 0).otherwise(3)),
        (tick_bars, F.lit(1)),
        (vendor, F.lit(2)),
    ]
    rows = reduce(DataFrame.unionByName, [bars.select(*BAR_COLUMNS, rank.alias("rank")) for bars, rank in ranked])
    rows = rows.where(in_session("ts", session) & (bar_start("ts", session) == F.col("ts")))
    best = F.min_by(F.struct(*BAR_COLUMNS[2:], "rank"), "rank").alias("best")
    chosen = rows.groupBy("underlying", "ts").agg(best, F.count("*").alias("sources")).select("underlying", "ts", "best.*", "sources")
    names = F.array(*[F.lit(name) for name in ("BROKER", "TICKS", "VENDOR", "FORMING")])
    return chosen.withColumn("source", names[F.col("rank")]).drop("rank")
