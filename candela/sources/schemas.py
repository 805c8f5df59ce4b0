"""Declared schemas of the landed tables; sources never infer types."""

from __future__ import annotations

from pyspark.sql import types as T

TICKS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("underlying", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("size", T.LongType()),
        T.StructField("recv_ts", T.TimestampType()),
    ]
)

CANDLE_PAYLOADS = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("underlying", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

INSTRUMENTS = T.StructType(
    [
        T.StructField("exchange_token", T.LongType()),
        T.StructField("trading_symbol", T.StringType()),
        T.StructField("underlying_symbol", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("instrument_type", T.StringType()),
        T.StructField("strike_price", T.DoubleType()),
        T.StructField("expiry_date", T.StringType()),
        T.StructField("lot_size", T.LongType()),
        T.StructField("exchange", T.StringType()),
    ]
)

QUOTE_PAYLOADS = T.StructType(
    [
        T.StructField("trading_symbol", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("payload", T.StringType()),
        T.StructField("recv_ts", T.TimestampType()),
    ]
)

UNIVERSE = T.StructType(
    [
        T.StructField("underlying", T.StringType()),
        T.StructField("vendor_symbol", T.StringType()),
        T.StructField("strike_step", T.LongType()),
        T.StructField("rank", T.IntegerType()),
    ]
)

ACCOUNTS = T.StructType(
    [
        T.StructField("account_id", T.StringType()),
        T.StructField("underlyings", T.ArrayType(T.StringType())),
        T.StructField("capital", T.DoubleType()),
        T.StructField("risk_per_trade_pct", T.DoubleType()),
        T.StructField("stoploss_pct", T.DoubleType()),
        T.StructField("target_pct", T.DoubleType()),
        T.StructField("max_trades_per_day", T.IntegerType()),
        T.StructField("max_daily_loss_pct", T.DoubleType()),
        T.StructField("lots_per_trade", T.IntegerType()),
        T.StructField("dry_run", T.BooleanType()),
        T.StructField("opened_at", T.TimestampType()),
    ]
)

# Vendor bars arrive with vendor-chosen column names and letter case, so they
# are read with the file's own schema and normalized by name.
DECLARED = {
    "ticks": TICKS,
    "candle_payloads": CANDLE_PAYLOADS,
    "instruments": INSTRUMENTS,
    "quote_payloads": QUOTE_PAYLOADS,
    "universe": UNIVERSE,
    "accounts": ACCOUNTS,
}

BARS = T.StructType(
    [
        T.StructField("underlying", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)
