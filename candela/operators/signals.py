"""Confluence signals over indicator frames.

A bar is ``BUY_CE`` when RSI rises through the oversold level, MACD is above
its signal line and the fast average has just crossed above the slow one, all
on that bar; ``BUY_PE`` is the mirror image; otherwise ``NONE``. Chart
markers are unguarded; the trading loop only acts once a series has enough
bars (the warm-up guard) and only after the bar has closed.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.market_time import add_minutes, in_entry_window, market_date
from candela.functions.trading import BUY_CE, BUY_PE, NONE
from candela.operators.indicators import (
    indicator_frame,
    indicators_of_closes,
    lookback_indicators,
    ma_cross_columns,
    rsi_threshold_columns,
)
from candela.params import DEFAULT_INDICATORS, DEFAULT_SESSION, IndicatorParams, SessionParams


def signal_conditions(params: IndicatorParams = DEFAULT_INDICATORS) -> dict[str, tuple[Column, Column]]:
    """The conditions of a call signal, each with its mirror image for puts: RSI (R), MACD (M) and moving averages (A).

    They read a frame with rsi, prev_rsi, macd_line, signal_line and the MA sums; a missing value gives false.
    """
    cross_up, cross_down = ma_cross_columns(params.ma_fast, params.ma_slow)
    holds = lambda test: F.coalesce(test, F.lit(False))
    macd, sig = F.col("macd_line"), F.col("signal_line")
    fast, slow = F.col("ma_fast"), F.col("ma_slow")
    return {
        "R": rsi_threshold_columns(params),
        "M": (holds(macd > sig), holds(macd < sig)),
        "A": (holds(fast > slow) & cross_up, holds(fast < slow) & cross_down),
    }


def confluence_signal(params: IndicatorParams = DEFAULT_INDICATORS):
    """The signal Column of an indicator frame: all three conditions at once."""
    bull, bear = (reduce(and_, side) for side in zip(*signal_conditions(params).values()))
    return F.when(bull, F.lit(BUY_CE)).when(bear, F.lit(BUY_PE)).otherwise(F.lit(NONE))


#: Every choice of one, two or three conditions.
CONDITION_SETS = ["".join(names) for size in (1, 2, 3) for names in combinations("RMA", size)]


def rule_signals(
    frame: DataFrame, params: IndicatorParams = DEFAULT_INDICATORS, session: SessionParams = DEFAULT_SESSION
) -> DataFrame:
    """Signals after the warm-up if only some conditions were demanded; columns of ``trade_signals`` and ``rules``.

    ``rules`` lists the condition sets that give the signal. A bar can have a call by one rule and a put by another.
    """
    conditions = signal_conditions(params)
    sides = []
    for side, name in enumerate((BUY_CE, BUY_PE)):
        met = [F.when(reduce(and_, [conditions[c][side] for c in rule]), F.lit(rule)) for rule in CONDITION_SETS]
        sides.append(F.struct(F.lit(name).alias("signal"), F.array_compact(F.array(*met)).alias("rules")))
    rows = frame.where(F.col("bar_number") >= params.warmup_bars).select(
        "underlying", "ts", add_minutes("ts", session.bar_minutes).alias("decision_ts"), F.col("close").alias("spot"), F.inline(F.array(*sides))
    )
    return rows.where(F.size("rules") > 0)


def with_markers(df: DataFrame) -> DataFrame:
    """signal_bull / signal_bear: the close on call / put signal bars, else null."""
    return df.withColumn(
        "signal_bull", F.when(F.col("signal") == BUY_CE, F.col("close"))
    ).withColumn("signal_bear", F.when(F.col("signal") == BUY_PE, F.col("close")))


def signal_frame(
    bars: DataFrame,
    params: IndicatorParams = DEFAULT_INDICATORS,
    key: str = "underlying",
    spans: tuple = (),
) -> DataFrame:
    """Indicator frame with the unguarded signal, the markers and the guarded signal."""
    frame = indicator_frame(bars, params, key, spans=spans)
    frame = with_markers(frame.withColumn("signal", confluence_signal(params)))
    return frame.withColumn("guarded_signal", guarded_signal(params, F.col("signal")))


def guarded_signal(params: IndicatorParams = DEFAULT_INDICATORS, signal=None):
    """The signal Column of an indicator frame, ``NONE`` before a series has enough bars."""
    raw = confluence_signal(params) if signal is None else signal
    return F.when(F.col("bar_number") >= params.warmup_bars, raw).otherwise(F.lit(NONE))


def trade_signals(
    frame: DataFrame, session: SessionParams = DEFAULT_SESSION, also: tuple[str, ...] = ()
) -> DataFrame:
    """Actionable signals: guarded BUY_CE / BUY_PE bars, decided when the bar closes.

    ``decision_ts`` is the bar end, so no decision sees a bar before it is
    complete; ``spot`` is the bar's close. ``also`` names further columns to keep.
    """
    return frame.where(F.col("guarded_signal") != NONE).select(
        "underlying",
        "ts",
        add_minutes("ts", session.bar_minutes).alias("decision_ts"),
        F.col("guarded_signal").alias("signal"),
        F.col("close").alias("spot"),
        *also,
    )


def in_trading_window(signals: DataFrame, session: SessionParams = DEFAULT_SESSION) -> DataFrame:
    """Signals whose decision time is inside the entry window."""
    return signals.where(in_entry_window("decision_ts", session))


def latest_per_key(frame: DataFrame, key: str = "underlying") -> DataFrame:
    """The last bar of each key (one aggregate, no window), with the key's bar count."""
    cols = [c for c in frame.columns if c != key]
    last = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("ts")).alias("_last")
    return frame.groupBy(key).agg(last, F.count(F.lit(1)).alias("bar_count")).select(
        key, *[F.col(f"_last.{c}").alias(c) for c in cols], "bar_count"
    )


def latest_signal(frame: DataFrame, params: IndicatorParams = DEFAULT_INDICATORS) -> DataFrame:
    """Each key's last bar with its guarded signal: NONE with fewer than warm-up bars."""
    last = latest_per_key(frame.select("underlying", "ts", "close", "signal"))
    return last.select(
        "underlying",
        "ts",
        "close",
        "bar_count",
        F.when(F.col("bar_count") >= params.warmup_bars, F.col("signal")).otherwise(F.lit(NONE)).alias("signal"),
    )


def lookback_signal_frame(
    bars: DataFrame,
    params: IndicatorParams = DEFAULT_INDICATORS,
    session: SessionParams = DEFAULT_SESSION,
) -> DataFrame:
    """The signal each bar gets when indicators restart from the lookback window alone."""
    frame = lookback_indicators(bars, params, session.lookback_minutes, session.bar_minutes)
    raw = confluence_signal(params)
    return frame.withColumn(
        "signal", F.when(F.col("window_bars") >= params.warmup_bars, raw).otherwise(F.lit(NONE))
    )


def poll_signals(candles: DataFrame, params: IndicatorParams = DEFAULT_INDICATORS, session: SessionParams = DEFAULT_SESSION) -> DataFrame:
    """The signal that each broker response gave, and what it would have been had its last bar been complete.

    ``candles`` has one row per candle of a response: payload_id, latest_id (of the same response delivered again),
    underlying, fetched_at, candle_index, ts and close. A response is a history of its own, in the order it lists its
    candles. The settled close of a bar is the one that the latest response with that bar gives.
    """
    version = F.struct("fetched_at", "latest_id", "candle_index")
    settled = F.max_by("close", version).over(Window.partitionBy("underlying", "ts"))
    known = candles.withColumn("settled", F.when(F.col("ts").isNull(), F.col("close")).otherwise(settled))
    listed = F.array_sort(F.collect_list(F.struct("candle_index", "ts", "close", "settled")))
    polls = known.groupBy("payload_id", "underlying", "fetched_at").agg(listed.alias("listed"))
    last, closes = F.element_at("listed", -1), F.col("listed.close")
    repaired = F.concat(F.slice(closes, 1, F.size(closes) - 1), F.array(last["settled"]))
    both = polls.select(
        "payload_id", "underlying", "fetched_at", last.alias("last"),
        F.posexplode(F.array(closes, repaired)).alias("is_settled", "_closes"),
    )
    framed = indicators_of_closes(both, params)
    signal = F.when(F.col("window_bars") >= params.warmup_bars, confluence_signal(params)).otherwise(F.lit(NONE))
    given, then = (F.max(F.when(F.col("is_settled") == i, F.struct("rsi", signal.alias("signal")))) for i in (0, 1))
    rows = framed.groupBy("payload_id", "underlying", "fetched_at", "last").agg(
        F.max("window_bars").alias("candles"), given.alias("given"), then.alias("then")
    )
    return rows.select(
        "payload_id", "underlying", "fetched_at", "candles", F.col("last.ts").alias("bar_ts"),
        (F.col("fetched_at") < add_minutes("last.ts", session.bar_minutes)).alias("forming"),
        "last.close", F.col("last.settled").alias("settled_close"), "given.rsi", F.col("then.rsi").alias("settled_rsi"),
        "given.signal", F.col("then.signal").alias("settled_signal"),
    )


def history_signal_frame(
    bars: DataFrame,
    days: int,
    params: IndicatorParams = DEFAULT_INDICATORS,
    session: SessionParams = DEFAULT_SESSION,
) -> DataFrame:
    """Signal frame in which each bar knows only the latest ``days`` dates with bars, its own included.

    A date's history is a series of its own, so a bar is in at most ``days`` series and reported from one.
    """
    dated = bars.withColumn("trade_date", market_date("ts", session.market_tz))
    nth = F.dense_rank().over(Window.partitionBy("underlying").orderBy("trade_date"))
    dated = dated.withColumn("nth_date", nth)
    shown = dated.withColumn("shown", F.explode(F.sequence("nth_date", F.col("nth_date") + days - 1)))
    series = shown.withColumn("series", F.concat_ws("|", "underlying", "shown"))
    return signal_frame(series, params, key="series").where("shown = nth_date").drop("series", "shown", "nth_date")


def forward_returns(frame: DataFrame, horizons: tuple[int, ...] = (15, 30, 60)) -> DataFrame:
    """How closes move in the minutes after each kind of guarded signal; ``NONE`` is the baseline.

    A bar counts towards a horizon if the same underlying has a bar exactly that many minutes later.
    """
    series = Window.partitionBy("underlying").orderBy(F.unix_seconds("ts"))

    def after(minutes):
        later = F.max("close").over(series.rangeBetween(minutes * 60, minutes * 60))
        return F.struct(F.lit(minutes).cast("long").alias("horizon_minutes"), ((later - F.col("close")) / F.col("close") * 100).alias("move"))

    moves = frame.select("guarded_signal", F.array(*map(after, horizons)).alias("moves"))
    return (
        moves.select(F.col("guarded_signal").alias("signal"), F.inline("moves"))
        .groupBy("signal", "horizon_minutes")
        .agg(
            F.count("*").alias("bars"),
            F.count("move").alias("measured"),
            F.avg("move").alias("mean_return_pct"),
            F.avg((F.col("move") > 0).cast("int")).alias("up_share"),
        )
    )


def daily_signal_counts(frame: DataFrame, session: SessionParams = DEFAULT_SESSION) -> DataFrame:
    """Raw and guarded call / put signals per underlying and market date."""
    def n(col, value):
        return F.sum(F.when(F.col(col) == value, 1).otherwise(0)).cast("long")

    return (
        frame.withColumn("trade_date", market_date("ts", session.market_tz))
        .groupBy("underlying", "trade_date")
        .agg(
            F.count(F.lit(1)).alias("bars"),
            n("signal", BUY_CE).alias("raw_ce"),
            n("signal", BUY_PE).alias("raw_pe"),
            n("guarded_signal", BUY_CE).alias("guarded_ce"),
            n("guarded_signal", BUY_PE).alias("guarded_pe"),
        )
    )


def recent(frame: DataFrame, n: int, key: str = "underlying") -> DataFrame:
    """The latest ``n`` bars of each key with ``recency`` 1 for the last; plans as a group limit."""
    w = Window.partitionBy(key).orderBy(F.col("ts").desc())
    return frame.withColumn("recency", F.row_number().over(w)).where(F.col("recency") <= n)
