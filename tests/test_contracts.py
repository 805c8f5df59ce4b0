"""Contract choice, premiums and the daily trade cap on hand-made rows."""

import datetime as dt

from candela.operators import contracts, entries

DAY = dt.date(2026, 3, 3)


def at(hour: int, minute: int) -> dt.datetime:
    """A UTC time on the test day; market time is 5:30 ahead."""
    return dt.datetime(2026, 3, 3, hour, minute)


def _signals(spark, *rows):
    full = [(u, ts, ts + dt.timedelta(minutes=5), signal, float(spot)) for u, ts, signal, spot in rows]
    return spark.createDataFrame(full, "underlying string, ts timestamp, decision_ts timestamp, signal string, spot double")


def _options(spark, *rows):
    full = [("AAA", "FNO", kind, float(strike), symbol, 25, expiry) for symbol, kind, strike, expiry in rows]
    schema = "underlying_symbol string, segment string, instrument_type string, strike_price double, trading_symbol string, lot_size long, expiry_date date"
    return spark.createDataFrame(full, schema)


def test_nearest_live_expiry_of_the_exact_strike(spark):
    day = dt.timedelta(days=1)
    options = _options(
        spark,
        ("EXPIRED", "CE", 100, DAY - day),
        ("LATER", "CE", 100, DAY + 7 * day),
        ("TODAY-B", "CE", 100, DAY),
        ("TODAY-A", "CE", 100, DAY),
        ("PUT", "PE", 200, DAY + day),
    )
    signals = _signals(
        spark,
        ("AAA", at(4, 0), "BUY_CE", 124),  # rounds to 100
        ("AAA", at(4, 5), "BUY_CE", 125),  # half way, to the even multiple: 100
        ("AAA", at(4, 10), "BUY_PE", 175),  # half way, to the even multiple: 200
        ("AAA", at(4, 15), "BUY_PE", 101),  # no put at 100, and no neighbour is tried
        ("BBB", at(4, 0), "BUY_CE", 100),  # no options at all
    )
    steps = spark.createDataFrame([("AAA", 50)], "underlying string, strike_step long")
    rows = contracts.select_atm_contract(signals, steps, options).collect()
    found = {(r.underlying, r.ts.minute): (r.option_type, r.atm_strike, r.trading_symbol) for r in rows}
    assert len(rows) == 5 and found == {
        ("AAA", 0): ("CE", 100, "TODAY-A"),
        ("AAA", 5): ("CE", 100, "TODAY-A"),
        ("AAA", 10): ("PE", 200, "PUT"),
        ("AAA", 15): ("PE", 100, None),
        ("BBB", 0): ("CE", 100, None),
    }


def test_premium_is_the_latest_quote_at_or_before_the_decision(spark):
    signals = _signals(spark, ("AAA", at(5, 0), "BUY_CE", 100), ("AAA", at(4, 0), "BUY_CE", 100))
    matched = signals.selectExpr("*", "'X' AS trading_symbol")
    quotes = [
        ("X", at(4, 30), 7.0, at(4, 30)),
        ("X", at(5, 5), 9.0, at(5, 5)),  # at the decision itself
        ("X", at(5, 5), 8.0, at(5, 4)),  # the same time, received earlier
        ("X", at(5, 6), 99.0, at(5, 6)),  # after it
        ("Y", at(5, 5), 98.0, at(5, 5)),
        ("X", at(4, 0) - dt.timedelta(days=1), 97.0, at(4, 0)),  # another market date
    ]
    quotes = spark.createDataFrame(quotes, "trading_symbol string, ts timestamp, ltp double, recv_ts timestamp")
    found = {r.ts: (r.premium, r.premium_ts) for r in contracts.asof_premium(matched, quotes).collect()}
    assert found == {at(5, 0): (9.0, at(5, 5)), at(4, 0): (None, None)}


def test_trade_cap_counts_entries_with_a_quantity(spark):
    rows = [("one", DAY, "AAA", at(4, minute), "X", quantity) for minute, quantity in ((0, 0), (5, 25), (10, 25), (15, 25))]
    rows += [("one", DAY, "BBB", at(4, 20), "Y", 25), ("two", DAY, "AAA", at(4, 0), "X", 25)]
    candidates = spark.createDataFrame(
        rows, "account_id string, trade_date date, underlying string, decision_ts timestamp, trading_symbol string, quantity long"
    )
    risk = spark.createDataFrame([("one", 2), ("two", 0)], "account_id string, max_trades_per_day int")
    kept = entries.cap_daily_trades(candidates, risk).collect()
    assert sorted((r.underlying, r.decision_ts.minute, r["rank"]) for r in kept) == [("AAA", 5, 1), ("AAA", 10, 2), ("BBB", 20, 1)]
