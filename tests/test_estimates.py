"""Approximate reports against brute-force answers computed from the same rows."""

from __future__ import annotations

import numpy as np

from candela.plans import feeds
from tests.compare import duckdb_result

DELAYS = """
WITH first_copy AS (
    SELECT underlying, ts, recv_ts FROM (
        SELECT *, row_number() OVER (PARTITION BY seq ORDER BY recv_ts) AS rn FROM ticks
    ) WHERE rn = 1
)
SELECT underlying, (epoch_us(recv_ts) - epoch_us(ts)) / 1e6 AS delay FROM first_copy
"""


def test_delay_quantiles_are_within_their_rank_bound(spark, odd):
    got = {r["underlying"]: r for r in feeds.arrival_delay_quantiles(spark, odd).collect()}
    delays = duckdb_result(DELAYS, odd)
    for underlying, group in delays.groupby("underlying"):
        values = np.sort(group["delay"].to_numpy())
        n = len(values)
        row = got[underlying]
        assert row["rows"] == n
        assert row["max_delay"] == values[-1]
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99"), (0.999, "p999")]:
            v = row[col]
            below = np.searchsorted(values, v, side="left")
            through = np.searchsorted(values, v, side="right")
            slack = 0.001 * n + 1
            assert below <= q * n + slack and through >= q * n - slack, (underlying, col, v)


CONTRACTS = """
WITH q AS (
    SELECT trading_symbol, CAST(ts AT TIME ZONE 'Asia/Kolkata' AS DATE) AS trade_date
    FROM (SELECT trading_symbol, ts, payload FROM quote_payloads GROUP BY trading_symbol, ts, payload)
    WHERE TRY(json_keys(payload)[1]) IS NOT NULL
)
SELECT trading_symbol, trade_date FROM q
"""


def test_distinct_contract_estimates_within_two_percent(spark, odd):
    got = {(r["underlying"], r["trade_date"]): r for r in feeds.approx_contracts_quoted(spark, odd).collect()}
    decoded = feeds.decode_quotes(spark, odd).toPandas()
    dim = feeds.load_instruments(spark, odd).toPandas().sort_values("exchange_token")
    owner = dim.drop_duplicates("trading_symbol")[["trading_symbol", "underlying_symbol"]]
    merged = decoded.merge(owner, on="trading_symbol", how="left")
    merged["trade_date"] = (merged["ts"] + np.timedelta64(330, "m")).dt.date
    for (underlying, day), group in merged.groupby(["underlying_symbol", "trade_date"], dropna=False):
        key = (None if underlying != underlying else underlying, day)
        row = got[key]
        assert row["quotes"] == len(group)
        exact = group["trading_symbol"].nunique()
        assert abs(row["contracts"] - exact) <= 0.02 * exact, (key, row["contracts"], exact)


def test_daily_signal_summary_counts_the_guard_frame(spark, sf001):
    from candela.plans import market

    guard = market.warmup_guard(spark, sf001).toPandas()
    guard["trade_date"] = (guard["ts"] + np.timedelta64(330, "m")).dt.date
    got = {(r["underlying"], r["trade_date"]): r for r in market.signal_daily_summary(spark, sf001).collect()}
    assert len(got) == guard.groupby(["underlying", "trade_date"]).ngroups
    for (underlying, day), g in guard.groupby(["underlying", "trade_date"]):
        row = got[(underlying, day)]
        assert row["bars"] == len(g)
        assert row["raw_ce"] == (g.raw_signal == "BUY_CE").sum() and row["raw_pe"] == (g.raw_signal == "BUY_PE").sum()
        assert row["guarded_ce"] == (g.guarded_signal == "BUY_CE").sum()
        assert row["guarded_pe"] == (g.guarded_signal == "BUY_PE").sum()


def test_recent_bars_are_the_latest_fifty_with_full_history_indicators(spark, sf001):
    from candela.plans import market

    frame = market.indicator_frame(spark, sf001).toPandas()
    recent = market.recent_bars(spark, sf001).toPandas()
    for underlying, g in frame.groupby("underlying"):
        last = g.sort_values("ts", ascending=False).head(50).reset_index(drop=True)
        mine = recent[recent.underlying == underlying].sort_values("recency").reset_index(drop=True)
        assert list(mine["recency"]) == list(range(1, len(last) + 1))
        assert list(mine["ts"]) == list(last["ts"])
        assert np.allclose(mine["rsi"].astype(float), last["rsi"].astype(float), equal_nan=True)
        assert np.allclose(mine["ma_slow"].astype(float), last["ma_slow"].astype(float), equal_nan=True)
