"""Last-traded-price responses flattened into typed option quotes.

The price is the first value of the JSON object, whatever its key. A row is
one quote per (trading_symbol, ts, payload); re-sent copies keep the earliest
arrival. Responses that are not JSON objects, are empty, or whose first value
is null or not a number go to quarantine with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.functions.market_time import market_date
from candela.params import DEFAULT_SESSION, QUOTE_KEY_PREFIX, SessionParams

QUOTE_COLUMNS = ["trading_symbol", "ts", "recv_ts", "ltp"]

# The first value token of a JSON object: a JSON number, a literal, or the
# opening character of a string, object or array.
_FIRST_VALUE = (
    r'^\s*\{\s*"(?:[^"\\]|\\.)*"\s*:\s*'
    r'(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|null|true|false|"|\{|\[)'
)
_NUMBER = r"^-?[0-9]"


def first_key(payload: Column) -> Column:
    """First key of a JSON object in text order; null for anything else or an empty object."""
    return F.try_element_at(F.json_object_keys(payload), F.lit(1))


def with_parsed_payload(df: DataFrame) -> DataFrame:
    """Adds ``_keys`` (keys of a JSON object, null if the text is not one), ``_token`` and ``ltp``.

    ``json_object_keys`` validates the whole text; on a valid object the
    first value starts right after the first key, where ``_token`` reads it.
    Both are evaluated once per row (bound through a one-element
    ``transform``) and the classification reads the bound values.
    """
    bound = F.transform(
        F.array(F.col("payload")),
        lambda p: F.struct(
            F.json_object_keys(p).alias("keys"),
            F.regexp_extract(p, _FIRST_VALUE, 1).alias("token"),
        ),
    )[0]
    parsed = df.withColumn("_parsed", bound)
    return (
        parsed.withColumn("_keys", F.col("_parsed.keys"))
        .withColumn("_token", F.col("_parsed.token"))
        .withColumn("_key", F.try_element_at(F.col("_keys"), F.lit(1)))
        .withColumn("ltp", F.when(F.col("_token").rlike(_NUMBER), F.col("_token").cast("double")))
        .drop("_parsed")
    )


def quote_defect() -> Column:
    """Why a parsed response carries no usable price, or null."""
    token = F.col("_token")
    return (
        F.when(F.col("_keys").isNull(), F.lit("not_json_object"))
        .when(F.size("_keys") == 0, F.lit("empty_object"))
        .when(token == "null", F.lit("null_price"))
        .when(~token.rlike(_NUMBER), F.lit("non_numeric_price"))
    )


def distinct_responses(raw: DataFrame) -> DataFrame:
    """One row per (trading_symbol, ts, payload), keeping its earliest arrival."""
    return raw.groupBy("trading_symbol", "ts", "payload").agg(F.min("recv_ts").alias("recv_ts"))


def classify_quotes(raw: DataFrame) -> DataFrame:
    """Distinct responses with ``ltp`` and a ``reason`` that is null for usable quotes."""
    parsed = with_parsed_payload(distinct_responses(raw))
    return parsed.withColumn("reason", quote_defect()).withColumn(
        "ltp", F.when(F.col("reason").isNull(), F.col("ltp"))
    )


def decode_quotes(raw: DataFrame) -> DataFrame:
    """Usable quotes: trading_symbol, ts, recv_ts, ltp (0 included). Off-session quotes are kept."""
    return classify_quotes(raw).where(F.col("reason").isNull()).select(*QUOTE_COLUMNS)


def quarantined_quotes(raw: DataFrame) -> DataFrame:
    """Responses without a usable price, with the reason."""
    return classify_quotes(raw).where(F.col("reason").isNotNull()).select(
        "trading_symbol", "ts", "recv_ts", "payload", "reason"
    )


def with_trade_date(quotes: DataFrame, session: SessionParams = DEFAULT_SESSION) -> DataFrame:
    return quotes.withColumn("trade_date", market_date("ts", session.market_tz))


def quote_key(trading_symbol: Column) -> Column:
    """The key a response for this contract is expected to use: the exchange-prefixed symbol."""
    return F.concat(F.lit(QUOTE_KEY_PREFIX), trading_symbol)
