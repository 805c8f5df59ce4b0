"""Broker candle responses: decoding, quarantine and the merged bar history.

A response is JSON ``{"candles": [[epoch_seconds, open, high, low, close,
volume], ...]}``. Each candle becomes one row keyed by the response and its
position. Responses that are not JSON or carry no ``candles`` array go to
quarantine; an empty array is a valid response with no candles.

Windows of successive fetches overlap and the last candle of a fetch may still
be forming, so the bar history keeps, per (underlying, bar start), the candle
of the latest fetch. That choice is a max over (fetched_at, payload_id,
candle_index): applying responses in any order or batches, or twice, gives the
same history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.functions.market_time import epoch_seconds_to_ts

CANDLE_COLUMNS = [
    "payload_id",
    "underlying",
    "fetched_at",
    "candle_index",
    "ts",
    "open",
    "high",
    "low",
    "close",
    "volume",
]
HISTORY_COLUMNS = ["underlying", "ts", "open", "high", "low", "close", "volume", "fetched_at", "payload_id"]


def _parsed(payloads: DataFrame) -> DataFrame:
    v = F.try_parse_json("payload")
    return (
        payloads.withColumn("_v", v)
        .withColumn("_root", F.schema_of_variant("_v"))
        .withColumn("_kind", F.schema_of_variant(F.expr("try_variant_get(_v, '$.candles', 'variant')")))
        .withColumn("_candles", F.expr("try_variant_get(_v, '$.candles', 'array<array<double>>')"))
    )


def candle_defect() -> Column:
    root, kind = F.col("_root"), F.col("_kind")
    return (
        F.when(root.isNull(), F.lit("not_json"))
        .when(~root.startswith("OBJECT"), F.lit("not_an_object"))
        .when(kind.isNull() | (kind == "VOID"), F.lit("no_candles"))
        .when(~kind.startswith("ARRAY"), F.lit("candles_not_array"))
        .when(F.col("_candles").isNull(), F.lit("candles_not_numeric"))
    )


def classify_payloads(payloads: DataFrame) -> DataFrame:
    return _parsed(payloads).withColumn("reason", candle_defect())


def decode_candles(payloads: DataFrame, *kept: str) -> DataFrame:
    """One row per candle per response, re-delivered responses included; null or NaN closes dropped.

    Columns of ``payloads`` named in ``kept`` come along.
    """
    ok = classify_payloads(payloads).where(F.col("reason").isNull())
    exploded = ok.select(
        "payload_id", "underlying", "fetched_at", *kept, F.posexplode("_candles").alias("candle_index", "_c")
    )

    def element(i: int) -> Column:
        return F.try_element_at(F.col("_c"), F.lit(i + 1))

    out = exploded.select(
        "payload_id",
        "underlying",
        "fetched_at",
        F.col("candle_index").cast("int").alias("candle_index"),
        epoch_seconds_to_ts(element(0)).alias("ts"),
        element(1).alias("open"),
        element(2).alias("high"),
        element(3).alias("low"),
        element(4).alias("close"),
        element(5).cast("long").alias("volume"),
        *kept,
    )
    return out.where(F.col("close").isNotNull() & ~F.isnan("close"))


def quarantined_payloads(payloads: DataFrame) -> DataFrame:
    return classify_payloads(payloads).where(F.col("reason").isNotNull()).select(
        "payload_id", "underlying", "fetched_at", "payload", "reason"
    )


def merge_candle_history(candles: DataFrame) -> DataFrame:
    """One bar per (underlying, ts): the candle of the latest fetch (then larger payload_id, candle_index)."""
    version = F.struct("fetched_at", "payload_id", "candle_index")
    row = F.struct("open", "high", "low", "close", "volume", "fetched_at", "payload_id", "candle_index")
    return candles.groupBy("underlying", "ts").agg(F.max_by(row, version).alias("_w")).select(
        "underlying",
        "ts",
        *[F.col(f"_w.{c}").alias(c) for c in ("open", "high", "low", "close", "volume", "fetched_at", "payload_id")],
        F.col("_w.candle_index").alias("candle_index"),
    )
