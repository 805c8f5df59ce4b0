"""Small frames built by tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

BAR_SCHEMA = T.StructType(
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

START = dt.datetime(2026, 3, 2, 3, 45)  # 09:15 market time


def bars_frame(spark, series: dict[str, list[float]], start: dt.datetime = START, shuffle: bool = True):
    """Bars of 5-minute steps per key; rows are handed to Spark in a scrambled order."""
    rows = []
    for key, closes in series.items():
        for i, c in enumerate(closes):
            ts = start + dt.timedelta(minutes=5 * i)
            rows.append((key, ts, float(c), float(c), float(c), float(c), 1))
    if shuffle:
        rows = rows[::2] + rows[1::2]
    return spark.createDataFrame(rows, BAR_SCHEMA)


def by_key_and_time(df, *cols):
    return sorted(df.select("underlying", "ts", *cols).collect(), key=lambda r: (r["underlying"], r["ts"]))
