"""Source decoders on small made-up rows, including malformed ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from candela.operators.bars import bars_from_ticks
from candela.sources import candles, instruments, quotes, ticks, vendor
from candela.sources import schemas

T0 = dt.datetime(2026, 3, 10, 4, 0)  # 09:30 market time


def test_ticks_keep_earliest_copy_and_quarantine_bad_prints(spark):
    # Made-up prints: seq 1 re-sent later with the same values, seq 2 bad, seq 3 with two copies at one arrival.
    rows = [
        (1, "AAA", T0, 100.0, 5, T0 + dt.timedelta(seconds=1)),
        (1, "AAA", T0, 100.0, 5, T0 + dt.timedelta(minutes=3)),
        (2, "AAA", T0, float("nan"), 1, T0),
        (3, "AAA", T0, 101.0, None, T0),
        (3, "AAA", T0, 99.0, None, T0),
        (4, "BBB", T0, None, 1, T0),
        (5, "BBB", T0, -1.0, 1, T0),
        (6, "BBB", T0, 0.0, 1, T0),
    ]
    raw = spark.createDataFrame(rows, schemas.TICKS)
    clean = {r["seq"]: r for r in ticks.clean_ticks(raw).collect()}
    assert sorted(clean) == [1, 3]
    assert clean[1]["recv_ts"] == T0 + dt.timedelta(seconds=1)
    assert clean[3]["price"] == 99.0 and clean[3]["size"] is None
    assert str(clean[1]["trade_date"]) == "2026-03-10"
    reasons = sorted(r["reason"] for r in ticks.quarantined_ticks(raw).collect())
    assert reasons == ["nan_price", "nonpositive_price", "nonpositive_price", "null_price"]


def test_bars_take_first_and_last_price_by_time_then_seq(spark):
    rows = [
        (10, "AAA", T0 + dt.timedelta(seconds=30), 101.0, 2, T0),
        (11, "AAA", T0 + dt.timedelta(seconds=30), 102.0, None, T0),
        (9, "AAA", T0 + dt.timedelta(seconds=10), 100.0, 3, T0),
        (12, "AAA", T0 + dt.timedelta(minutes=4, seconds=59), 98.0, 1, T0),
        (13, "AAA", T0 + dt.timedelta(minutes=5), 97.0, 1, T0),
    ]
    bars = bars_from_ticks(ticks.clean_ticks(spark.createDataFrame(rows, schemas.TICKS)))
    got = sorted(bars.collect(), key=lambda r: r["ts"])
    assert [(r["ts"], r["open"], r["high"], r["low"], r["close"], r["volume"], r["tick_count"]) for r in got] == [
        (T0, 100.0, 102.0, 98.0, 98.0, 6, 4),
        (T0 + dt.timedelta(minutes=5), 97.0, 97.0, 97.0, 97.0, 1, 1),
    ]


def test_quotes_first_value_whatever_its_key(spark):
    # Made-up responses of a quote feed, including unusable ones.
    payloads = ['{"NSE_X": 101.5}', '{"ltp": 0}', "{}", "<html>502</html>", '{"NSE_X": null}', '{"NSE_X": "12"}',
                '{"a": 7, "b": 8}', "[1, 2]"]
    rows = [("X", T0 + dt.timedelta(seconds=i), p, T0 + dt.timedelta(seconds=i)) for i, p in enumerate(payloads)]
    rows.append(("X", T0, payloads[0], T0 + dt.timedelta(minutes=1)))  # re-sent copy, later arrival
    raw = spark.createDataFrame(rows, schemas.QUOTE_PAYLOADS)
    good = sorted((r["ts"], r["ltp"], r["recv_ts"]) for r in quotes.decode_quotes(raw).collect())
    assert good == [(T0, 101.5, T0), (T0 + dt.timedelta(seconds=1), 0.0, T0 + dt.timedelta(seconds=1)),
                    (T0 + dt.timedelta(seconds=6), 7.0, T0 + dt.timedelta(seconds=6))]
    reasons = sorted(r["reason"] for r in quotes.quarantined_quotes(raw).collect())
    assert reasons == ["empty_object", "non_numeric_price", "not_json_object", "not_json_object", "null_price"]


def test_candles_decode_and_quarantine(spark):
    # Made-up broker responses: a good one, a short candle, a null close, an error body and truncated JSON.
    p_ok = '{"candles": [[1773115200, 10, 11, 9, 10.5, 100], [1773115500, 10.5, 12, 10, 11, 50]]}'
    p_short = '{"candles": [[1773115200, 10, 11, 9, 10.4]]}'
    p_null = '{"candles": [[1773115200, 10, 11, 9, null, 1], [1773115500, 1, 2, 1, 2, 3]]}'
    p_err = '{"status": "FAILURE", "error": {"code": "RATE_LIMITED"}}'
    p_cut = '{"candles": [[1773115200, 10, 11'
    p_empty = '{"candles": []}'
    rows = [(i + 1, "AAA", T0 + dt.timedelta(minutes=i), p) for i, p in enumerate([p_ok, p_short, p_null, p_err, p_cut, p_empty])]
    raw = spark.createDataFrame(rows, schemas.CANDLE_PAYLOADS)
    decoded = sorted((r["payload_id"], r["candle_index"], r["close"], r["volume"]) for r in candles.decode_candles(raw).collect())
    assert decoded == [(1, 0, 10.5, 100), (1, 1, 11.0, 50), (2, 0, 10.4, None), (3, 1, 2.0, 3)]
    first = candles.decode_candles(raw).where("payload_id = 1 and candle_index = 0").first()
    assert first["ts"] == dt.datetime(2026, 3, 10, 4, 0)
    assert sorted(r["reason"] for r in candles.quarantined_payloads(raw).collect()) == ["no_candles", "not_json"]


def test_candle_history_keeps_latest_fetch_in_any_order(spark):
    base = [(1, "AAA", T0, 0, T0, 1.0, 1.0, 1.0, 10.0, 5), (2, "AAA", T0 + dt.timedelta(minutes=9), 3, T0, 1.0, 1.0, 1.0, 11.0, 6),
            (3, "AAA", T0 + dt.timedelta(minutes=9), 1, T0, 1.0, 1.0, 1.0, 12.0, 7)]
    cols = "payload_id long, underlying string, fetched_at timestamp, candle_index int, ts timestamp, " \
           "open double, high double, low double, close double, volume long"
    df = spark.createDataFrame(base, cols)
    once = candles.merge_candle_history(df).collect()
    twice = candles.merge_candle_history(df.unionByName(df).repartition(3)).collect()
    assert [r["close"] for r in once] == [12.0] and [r["close"] for r in twice] == [12.0]


def test_vendor_bars_case_insensitive_and_merged(spark):
    rows = [("^AAA", T0, 1.0, 2.0, 0.5, 1.5, 10, 0.0), ("^AAA", T0, 1.1, 2.1, 0.4, 1.4, None, 0.0),
            ("^AAA", T0 + dt.timedelta(minutes=5), 1.0, 1.0, 1.0, float("nan"), 1, 0.0),
            ("^ZZZ", T0, 1.0, 1.0, 1.0, 1.0, 1, 0.0)]
    raw = spark.createDataFrame(rows, "TICKER string, DateTime timestamp, open double, HIGH double, Low double, "
                                      "close double, VOLUME long, Dividends double")
    universe = spark.createDataFrame([("AAA", "^AAA", None, 0)], schemas.UNIVERSE)
    got = vendor.normalize_vendor_bars(raw, universe).collect()
    assert [(r["underlying"], r["open"], r["high"], r["low"], r["close"], r["volume"]) for r in got] == [
        ("AAA", 1.1, 2.1, 0.5, 1.5, 10)
    ]
    with pytest.raises(vendor.EmptyInputError):
        vendor.normalize_vendor_bars(raw.limit(0), universe)


def test_instruments_dedupe_and_strict_dates(spark):
    rows = [(1, "A26MAR12100CE", "A", "FNO", "CE", 100.0, "2026-03-12", 75, "NSE"),
            (1, "A26MAR12100CE", "A", "FNO", "CE", 100.0, "2026-03-12", 75, "NSE"),
            (2, "A26MAR12110CE", "A", "FNO", "CE", 110.0, "12/03/2026", None, "NSE"),
            (3, "A26FEB30110CE", "A", "FNO", "CE", 110.0, "2026-02-30", 75, "NSE"),
            (4, "A", "A", "CASH", "IDX", None, None, 1, "NSE")]
    dim = {r["exchange_token"]: r for r in instruments.load_instruments(spark.createDataFrame(rows, schemas.INSTRUMENTS)).collect()}
    assert sorted(dim) == [1, 2, 3, 4]
    assert str(dim[1]["expiry_date"]) == "2026-03-12"
    assert dim[2]["expiry_date"] is None and dim[3]["expiry_date"] is None and dim[2]["lot_size"] is None


def test_subscriptions_trim_and_upper_case(spark):
    from candela.sources.accounts import subscriptions

    acct = {f.name: None for f in schemas.ACCOUNTS.fields}
    acct.update(account_id="ACC1", underlyings=[" aaa", "AAA", "bbb ", None], dry_run=True, opened_at=T0)
    df = spark.createDataFrame([tuple(acct[f.name] for f in schemas.ACCOUNTS.fields)], schemas.ACCOUNTS)
    assert sorted(r["underlying"] for r in subscriptions(df).collect()) == ["AAA", "BBB"]
    assert subscriptions(df).where(F.col("account_id") == "ACC1").count() == 2
