"""The chart vendor's bars, read with case-insensitive column names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.operators.bars import BAR_COLUMNS


class EmptyInputError(ValueError):
    """Raised when a feed that must carry rows has none."""


def _by_lower_name(df: DataFrame) -> dict[str, str]:
    names: dict[str, str] = {}
    for c in df.columns:
        names.setdefault(c.lower(), c)
    return names


def time_column(df: DataFrame) -> str:
    """The vendor's time column: ``datetime``, else ``date``, else the first column."""
    names = _by_lower_name(df)
    return names.get("datetime") or names.get("date") or df.columns[0]


def normalize_vendor_bars(vendor: DataFrame, universe: DataFrame) -> DataFrame:
    """Typed bars keyed by underlying for tickers that are a universe vendor symbol.

    Rows with a null or NaN close are dropped; rows with one ticker and time
    are one bar whose fields take their maximum. Empty input is an error.
    """
    if vendor.isEmpty():
        raise EmptyInputError("the vendor bar feed has no rows")
    names = _by_lower_name(vendor)

    def col(name: str):
        src = names.get(name)
        return F.col(src) if src else F.lit(None)

    typed = vendor.select(
        col("ticker").cast("string").alias("ticker"),
        F.col(time_column(vendor)).cast("timestamp").alias("ts"),
        col("open").cast("double").alias("open"),
        col("high").cast("double").alias("high"),
        col("low").cast("double").alias("low"),
        col("close").cast("double").alias("close"),
        col("volume").cast("long").alias("volume"),
    ).where(F.col("close").isNotNull() & ~F.isnan("close"))
    symbols = universe.where(F.col("vendor_symbol").isNotNull()).select(
        "underlying", F.col("vendor_symbol").alias("ticker")
    )
    return (
        typed.join(symbols, "ticker", "inner")
        .groupBy("underlying", "ts")
        .agg(*[F.max(c).alias(c) for c in ("open", "high", "low", "close", "volume")])
        .select(*BAR_COLUMNS)
    )
