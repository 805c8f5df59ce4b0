"""Bar-level and feed-level reports: changes, snapshots, coverage and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.operators.indicators import series_window


def with_bar_change(bars: DataFrame, key: str = "underlying") -> DataFrame:
    """change = close - previous close and change_pct = change / previous close * 100.

    Both are null on a key's first bar; change_pct also when the previous close is 0.
    """
    prev = F.lag("close").over(series_window(key))
    return bars.withColumn("_prev_close", prev).withColumn(
        "change", F.col("close") - F.col("_prev_close")
    ).withColumn(
        "change_pct", F.try_divide(F.col("change"), F.col("_prev_close")) * F.lit(100)
    ).drop("_prev_close")


def reconcile_closes(left: DataFrame, right: DataFrame, left_name: str, right_name: str, tolerance: float = 0.001) -> DataFrame:
    """Full outer match of two bar sets on (underlying, ts), keeping pairs that disagree.

    A pair disagrees when a side is missing or the closes differ by more than
    ``tolerance`` of the right-hand close. diff_pct = (left - right) / right * 100.
    """
    l = left.select("underlying", "ts", F.col("close").alias(left_name))
    r = right.select("underlying", "ts", F.col("close").alias(right_name))
    lc, rc = F.col(left_name), F.col(right_name)
    both = l.join(r, ["underlying", "ts"], "full_outer")
    differs = lc.isNull() | rc.isNull() | (F.abs(lc - rc) > F.lit(tolerance) * F.abs(rc))
    return both.where(differs).select(
        "underlying", "ts", left_name, right_name, (F.try_divide(lc - rc, rc) * F.lit(100)).alias("diff_pct")
    )


def session_coverage(bars: DataFrame, bars_per_session: int, bar_minutes: int) -> DataFrame:
    """Per underlying and market date: bar count, missing bars, first and last bar and the longest gap."""
    w = Window.partitionBy("underlying", "trade_date").orderBy("ts")
    gaps = bars.withColumn(
        "_gap_s", F.unix_seconds("ts") - F.unix_seconds(F.lag("ts").over(w))
    )
    return gaps.groupBy("underlying", "trade_date").agg(
        F.count(F.lit(1)).alias("bars"),
        F.min("ts").alias("first_bar_ts"),
        F.max("ts").alias("last_bar_ts"),
        F.max("_gap_s").alias("_max_gap_s"),
    ).select(
        "underlying",
        "trade_date",
        "bars",
        (F.lit(bars_per_session) - F.col("bars")).cast("long").alias("missing"),
        "first_bar_ts",
        "last_bar_ts",
        F.coalesce(
            (F.floor(F.col("_max_gap_s") / 60) - F.lit(bar_minutes)).cast("long"), F.lit(0).cast("long")
        ).alias("longest_gap_minutes"),
    )


def tick_quality(ticks: DataFrame, in_session_col, trade_date_col, late_col) -> DataFrame:
    """Defect counts per underlying and market date over all landed rows.

    Rows are first folded per (underlying, trade_date, seq), which spreads a
    hot symbol over its prints, then summed per group; flags count distinct
    seqs that have at least one such row.
    """
    price = F.col("price")
    per_seq = (
        ticks.withColumn("trade_date", trade_date_col)
        .withColumn("_off", ~in_session_col)
        .withColumn("_late", late_col)
        .withColumn("_delay", (F.unix_micros("recv_ts") - F.unix_micros("ts")) / F.lit(1_000_000.0))
        .groupBy("underlying", "trade_date", "seq")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.max(price.isNull()).alias("_null"),
            F.max(price.isNotNull() & F.isnan(price)).alias("_nan"),
            F.max(price.isNotNull() & ~F.isnan(price) & (price <= 0)).alias("_nonpos"),
            F.max("_off").alias("_off"),
            F.max("_late").alias("_late"),
            F.max("_delay").alias("_delay"),
        )
    )

    def n(flag: str):
        return F.sum(F.when(F.col(flag), 1).otherwise(0)).cast("long")

    return per_seq.groupBy("underlying", "trade_date").agg(
        F.sum("_rows").cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_seq"),
        n("_null").alias("null_price"),
        n("_nan").alias("nan_price"),
        n("_nonpos").alias("nonpositive_price"),
        n("_off").alias("off_session"),
        n("_late").alias("late"),
        F.max("_delay").alias("max_delay_seconds"),
    ).select(
        "underlying",
        "trade_date",
        "row_count",
        "distinct_seq",
        (F.col("row_count") - F.col("distinct_seq")).alias("repeated_rows"),
        "null_price",
        "nan_price",
        "nonpositive_price",
        "off_session",
        "late",
        "max_delay_seconds",
    )
