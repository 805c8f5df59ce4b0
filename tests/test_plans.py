"""Physical plan checks: no cartesian products or row-at-a-time Python, filters reach scans."""

from __future__ import annotations

import datetime as dt

import pytest

from candela.plans import feeds, market, trading
from candela.sources import schemas


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [market.chart_signal_frame, market.lookback_signals, trading.select_atm_contract, trading.first_exit,
     feeds.tick_quality_report, feeds.candle_tick_reconciliation, trading.daily_risk_report],
)
def test_no_cartesian_product_or_row_python(spark, tiny, job):
    plan = _plan(job(spark, tiny))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_indicator_windows_are_partitioned_by_underlying(spark, tiny):
    plan = _plan(market.indicator_frame(spark, tiny))
    assert "SinglePartition" not in plan
    assert "FlatMapGroupsInPandas" in plan


def test_recent_bars_plans_a_group_limit(spark, tiny):
    assert "WindowGroupLimit" in _plan(market.recent_bars(spark, tiny))


def test_small_dimension_joins_become_broadcast_at_runtime(spark, tiny):
    df = trading.select_atm_contract(spark, tiny)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in final
    assert "BroadcastHashJoin" in final


@pytest.mark.parametrize("job", [trading.first_exit, trading.trade_pnl_report])
def test_exit_search_sums_up_quotes_before_any_join(spark, tmp_path, job):
    at = dt.datetime(2026, 3, 2, 5, 0)  # one made-up quote
    for name, rows in {"quote_payloads": [("A-CE", at, '{"NSE_A-CE": 10.0}', at)], "instruments": []}.items():
        spark.createDataFrame(rows, schemas.DECLARED[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    assert "LeftSemi" not in _plan(job(spark, str(tmp_path)))
