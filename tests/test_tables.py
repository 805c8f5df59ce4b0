"""Written tables: partitioning, idempotent re-runs and single-date replacement."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from candela.plans import feeds, market, trading
from candela.sources.tables import output_path


def _partitions(path: str) -> list[str]:
    return sorted(p for p in os.listdir(path) if p.startswith("trade_date="))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_bars_are_written_by_market_date(spark, tiny):
    bars = market.bars_from_ticks(spark, tiny)
    parts = _partitions(output_path(spark, tiny, "bars"))
    assert parts and all(p.startswith("trade_date=2026-03-") for p in parts)
    assert bars.count() == market.session_bars(spark, tiny).count()


def test_ingest_rerun_overwrites_and_quarantines(spark, odd):
    first = _rows(market.ingest_ticks(spark, odd))
    second = _rows(market.ingest_ticks(spark, odd))
    assert first == second and len(first) == len({r[0] for r in first})
    quarantine = spark.read.parquet(output_path(spark, odd, "tick_quarantine"))
    assert quarantine.count() > 0 and quarantine.where(F.col("reason").isNull()).count() == 0


def test_candle_history_upsert_is_idempotent(spark, odd):
    once = _rows(feeds.merge_candle_history(spark, odd))
    twice = _rows(feeds.merge_candle_history(spark, odd))
    assert once == twice
    assert len(once) == len({(r[0], r[1]) for r in once})


def test_order_intents_pair_with_trades(spark, sf001):
    trades = trading.position_ledger(spark, sf001)
    n_trades, closed = trades.count(), trades.where(F.col("exit_ts").isNotNull()).count()
    intents = trading.order_intents(spark, sf001)
    assert intents.where("transaction_type = 'BUY'").count() == n_trades
    assert intents.where("transaction_type = 'SELL'").count() == closed
    assert {tuple(r) for r in intents.select("validity", "exchange", "segment", "product", "order_type").distinct().collect()} == {
        ("DAY", "NSE", "FNO", "MIS", "MARKET")
    }
