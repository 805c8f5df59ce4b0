"""Time-directed lookups of quotes: the latest quote at or before a time, and the
first quote after a time that meets a threshold.

Both are exact and bounded without a per-contract sort in one task. Quotes
are cut into fixed time buckets (one minute by default) per
``(trading_symbol, trade_date)``:

* inside the probe's own bucket, the probe is matched with that bucket's
  quotes only;
* across buckets, the probe is matched with one summary row per earlier (or
  later) bucket of the same day, which is at most 1,440 rows per probe
  however many quotes a contract carries.

Every step is an equi-join plus a hash aggregate, so a contract holding a
large share of all quotes is spread over its buckets and its probes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.functions.market_time import at_or_after_square_off
from candela.functions.trading import change_pct, exit_reason
from candela.params import DEFAULT_SESSION, SessionParams

BUCKET_MICROS = 60_000_000


def _bucket(ts: Column, width: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(width)).cast("long")


def latest_at_or_before(
    probes: DataFrame,
    quotes: DataFrame,
    probe_keys: list[str],
    at: str,
    symbol: str = "trading_symbol",
    day: str = "trade_date",
    bucket_micros: int = BUCKET_MICROS,
) -> DataFrame:
    """For each probe, the latest quote of its symbol and day with ``ts <= probe[at]``.

    Among quotes at one ts the latest recv_ts, then the largest ltp wins.
    ``probe_keys`` must identify a probe row. Returns the probe keys with
    ``quote_ts`` and ``quote_ltp`` (null when there is none).
    """
    return _nearest(probes, quotes, probe_keys, at, symbol, day, bucket_micros, later=False)


def first_after(
    probes: DataFrame,
    quotes: DataFrame,
    probe_keys: list[str],
    at: str,
    symbol: str = "trading_symbol",
    day: str = "trade_date",
    bucket_micros: int = BUCKET_MICROS,
) -> DataFrame:
    """For each probe, the first quote of its symbol and day with ``ts > probe[at]``.

    Among quotes at one ts the earliest recv_ts, then the smallest ltp wins;
    keys and columns are those of ``latest_at_or_before``.
    """
    return _nearest(probes, quotes, probe_keys, at, symbol, day, bucket_micros, later=True)


def _nearest(
    probes: DataFrame, quotes: DataFrame, probe_keys: list[str], at: str, symbol: str, day: str, bucket_micros: int, later: bool
) -> DataFrame:
    nearest = F.min_by if later else F.max_by
    order = F.struct("ts", "recv_ts", "ltp")
    q = quotes.select(symbol, day, "ts", "recv_ts", "ltp").withColumn("_b", _bucket(F.col("ts"), bucket_micros))
    keys = [f"_k{i}" for i in range(len(probe_keys))]
    p = probes.select(
        *[F.col(c).alias(k) for c, k in zip(probe_keys, keys)], symbol, day, F.col(at).alias("_at")
    ).withColumn("_pb", _bucket(F.col("_at"), bucket_micros))
    q = q.join(p.select(symbol, day).distinct(), [symbol, day], "left_semi")

    own = (
        p.withColumnRenamed("_pb", "_b")
        .join(q, [symbol, day, "_b"], "inner")
        .where(F.col("ts") > F.col("_at") if later else F.col("ts") <= F.col("_at"))
        .groupBy(*keys)
        .agg(nearest(F.struct("ts", "ltp"), order).alias("_own"))
    )
    summary = q.groupBy(symbol, day, "_b").agg(nearest(F.struct("ts", "ltp"), order).alias("_edge"))
    beyond = (
        p.join(summary, [symbol, day], "inner")
        .where(F.col("_b") > F.col("_pb") if later else F.col("_b") < F.col("_pb"))
        .groupBy(*keys)
        .agg(nearest("_edge", "_b").alias("_other"))
    )
    best = F.coalesce(F.col("_own"), F.col("_other"))
    return (
        p.select(*keys)
        .join(own, keys, "left")
        .join(beyond, keys, "left")
        .select(
            *[F.col(k).alias(c) for c, k in zip(probe_keys, keys)],
            best["ts"].alias("quote_ts"),
            best["ltp"].alias("quote_ltp"),
        )
    )


def first_exit_trigger(
    entries: DataFrame,
    quotes: DataFrame,
    entry_keys: list[str],
    entry_ts: str = "entry_ts",
    entry_price: str = "entry_price",
    stop_pct: str = "stoploss_pct",
    target_pct: str = "target_pct",
    symbol: str = "trading_symbol",
    day: str = "trade_date",
    session: SessionParams = DEFAULT_SESSION,
    bucket_micros: int = BUCKET_MICROS,
) -> DataFrame:
    """For each entry, the first later quote of the same symbol and day that triggers an exit.

    With chg = (ltp - entry) / entry * 100 the reason is STOPLOSS if
    chg <= -stop, else TARGET if chg >= target, else SQUARE_OFF at or after
    the square-off time. Quotes are taken by (ts, recv_ts); the caller
    passes only the quotes that may be used (for example ltp > 0).

    A bucket can hold the trigger only if its lowest or highest price, or a
    quote at square-off time, does: chg is monotone in ltp. So the trigger
    lies in the entry's own bucket or in the first later bucket that can hold
    one, and only those two buckets are matched quote by quote.

    Returns the entry keys with exit_ts, exit_price and reason (null when
    nothing triggers that day).
    """
    keys = [f"_k{i}" for i in range(len(entry_keys))]
    e = entries.select(
        *[F.col(c).alias(k) for c, k in zip(entry_keys, keys)],
        symbol,
        day,
        F.col(entry_ts).alias("_et"),
        F.col(entry_price).alias("_ep"),
        F.col(stop_pct).alias("_stop"),
        F.col(target_pct).alias("_target"),
    ).withColumn("_eb", _bucket(F.col("_et"), bucket_micros))
    q = (
        quotes.select(symbol, day, "ts", "recv_ts", "ltp")
        .withColumn("_b", _bucket(F.col("ts"), bucket_micros))
        .withColumn("_sq", at_or_after_square_off("ts", session))
    )
    # The entries choose their contract-days in the joins below. Choosing them here would have a task sort, sum up and join
    # the same quotes, and hold all three in memory at once.
    summary = q.groupBy(symbol, day, "_b").agg(
        F.min("ltp").alias("_lo"), F.max("ltp").alias("_hi"), F.max("_sq").alias("_any_sq")
    )

    def fires(price: Column, square_off: Column) -> Column:
        chg = change_pct(price, F.col("_ep"))
        return exit_reason(chg, F.col("_stop"), F.col("_target"), square_off).isNotNull()

    no_sq = F.lit(False)
    possible = fires(F.col("_lo"), F.col("_any_sq")) | fires(F.col("_hi"), no_sq)
    reach = (
        e.join(summary, [symbol, day], "inner")
        .where((F.col("_b") >= F.col("_eb")) & possible)
        .groupBy(*keys)
        .agg(
            F.max(F.col("_b") == F.col("_eb")).alias("_own_possible"),
            F.min(F.when(F.col("_b") > F.col("_eb"), F.col("_b"))).alias("_next"),
        )
    )
    targets = reach.select(
        *keys,
        F.explode(
            F.filter(
                F.array(F.when(F.col("_own_possible"), F.lit(-1)), F.col("_next")),
                lambda b: b.isNotNull(),
            )
        ).alias("_tb"),
    )
    # -1 marks the entry's own bucket, resolved against the entry below.
    probe = e.join(targets, keys, "inner").withColumn(
        "_b", F.when(F.col("_tb") == -1, F.col("_eb")).otherwise(F.col("_tb"))
    )
    chg = change_pct(F.col("ltp"), F.col("_ep"))
    reason = exit_reason(chg, F.col("_stop"), F.col("_target"), F.col("_sq"))
    hits = (
        probe.join(q, [symbol, day, "_b"], "inner")
        .where(F.col("ts") > F.col("_et"))
        .withColumn("_reason", reason)
        .where(F.col("_reason").isNotNull())
        .groupBy(*keys)
        .agg(
            F.min_by(F.struct("ts", "ltp", "_reason"), F.struct("ts", "recv_ts", "ltp")).alias("_hit")
        )
    )
    return (
        e.select(*keys)
        .join(hits, keys, "left")
        .select(
            *[F.col(k).alias(c) for c, k in zip(entry_keys, keys)],
            F.col("_hit.ts").alias("exit_ts"),
            F.col("_hit.ltp").alias("exit_price"),
            F.col("_hit._reason").alias("reason"),
        )
    )
