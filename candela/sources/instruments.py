"""Instrument master: a typed, de-duplicated contract dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INSTRUMENT_COLUMNS = [
    "exchange_token",
    "trading_symbol",
    "underlying_symbol",
    "segment",
    "instrument_type",
    "strike_price",
    "expiry_date",
    "lot_size",
    "exchange",
]

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_iso_date(text) -> F.Column:
    """A 'YYYY-MM-DD' text as a date; null, other forms or impossible dates give null."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(_ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def load_instruments(raw: DataFrame) -> DataFrame:
    """One row per exchange_token (repeated rows of a token are copies) with a typed expiry."""
    return raw.dropDuplicates(["exchange_token"]).select(
        "exchange_token",
        "trading_symbol",
        "underlying_symbol",
        "segment",
        "instrument_type",
        "strike_price",
        parse_iso_date("expiry_date").alias("expiry_date"),
        F.col("lot_size").cast("long").alias("lot_size"),
        "exchange",
    )


def option_contracts(instruments: DataFrame) -> DataFrame:
    """Tradable options: FNO calls and puts with a strike and an expiry."""
    return instruments.where(
        (F.col("segment") == "FNO")
        & F.col("instrument_type").isin("CE", "PE")
        & F.col("strike_price").isNotNull()
        & F.col("expiry_date").isNotNull()
    )


def lot_sizes(instruments: DataFrame) -> DataFrame:
    """lot_size per trading_symbol from the row with the smallest exchange_token that has one."""
    rows = instruments.where(F.col("lot_size").isNotNull())
    return rows.groupBy("trading_symbol").agg(F.min_by("lot_size", "exchange_token").alias("lot_size"))
