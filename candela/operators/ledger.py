"""The trading ledger: decisions and trades per account and market date.

Each accepted entry changes which later signals are accepted (one position per
underlying, a daily entry cap per underlying and a daily loss limit across
underlyings), so an account-day is replayed in time order. Everything that
does not depend on that order is computed beforehand in Spark: the contract,
the premium, the quantity and the exit each entry *would* have (its first
later quote that hits the stop, the target or the square-off time). The
replay then only walks decision rows.

The replay is a ``mapInPandas`` over rows hash-partitioned by
``(account_id, trade_date)`` and sorted within partitions, so it streams: the
state held is one ``DayBook`` (the open positions of one account-day), not the
rows of a group. ``DayBook`` is shared with the streaming ledger.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.session import ship_package

ENTER = "ENTER"
EXIT = "EXIT"
SKIP_OPEN = "SKIP_OPEN"
SKIP_CAP = "SKIP_CAP"
SKIP_LOSS_LIMIT = "SKIP_LOSS_LIMIT"
SKIP_NO_CONTRACT = "SKIP_NO_CONTRACT"
SKIP_NO_PREMIUM = "SKIP_NO_PREMIUM"
SKIP_ZERO_QTY = "SKIP_ZERO_QTY"

# Columns the replay reads; times are epoch microseconds.
DECISION_INPUT = [
    "account_id",
    "trade_date",
    "underlying",
    "signal_us",
    "decision_us",
    "rank",
    "signal",
    "trading_symbol",
    "premium",
    "quantity",
    "exit_us",
    "exit_price",
    "exit_reason",
    "max_trades_per_day",
    "loss_limit",
]

DECISION_SCHEMA = T.StructType(
    [
        T.StructField("account_id", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("underlying", T.StringType()),
        T.StructField("signal_us", T.LongType()),
        T.StructField("decision_us", T.LongType()),
        T.StructField("signal", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("trading_symbol", T.StringType()),
        T.StructField("premium", T.DoubleType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("qty", T.LongType()),
        T.StructField("entry_price", T.DoubleType()),
        T.StructField("exit_us", T.LongType()),
        T.StructField("exit_price", T.DoubleType()),
        T.StructField("reason", T.StringType()),
        T.StructField("pnl", T.DoubleType()),
    ]
)


def _missing(v) -> bool:
    return v is None or (isinstance(v, float) and v != v) or v is pd.NaT


class DayBook:
    """Open positions, entry counts and realized P&L of one account-day."""

    def __init__(self, max_trades_per_day: int, loss_limit: float):
        self.cap = int(max_trades_per_day)
        self.loss_limit = float(loss_limit)
        self.open: dict[str, int | None] = {}
        self.pending: list[tuple[int, str, float]] = []
        self.entries: dict[str, int] = defaultdict(int)
        self.realized = 0.0

    def settle(self, now_us: int) -> None:
        """Close every position whose exit is at or before ``now_us``; exits come first at a tie."""
        while self.pending and self.pending[0][0] <= now_us:
            _, underlying, pnl = heapq.heappop(self.pending)
            self.realized += pnl
            self.open.pop(underlying, None)

    def gate(self, underlying: str, trading_symbol, premium, quantity) -> str:
        """The first gate that holds for a signal at the current time, or ENTER."""
        if underlying in self.open:
            return SKIP_OPEN
        if self.entries[underlying] >= self.cap:
            return SKIP_CAP
        if self.realized <= -self.loss_limit:
            return SKIP_LOSS_LIMIT
        if _missing(trading_symbol):
            return SKIP_NO_CONTRACT
        if _missing(premium):
            return SKIP_NO_PREMIUM
        if _missing(quantity) or int(quantity) == 0:
            return SKIP_ZERO_QTY
        return ENTER

    def enter(self, underlying: str, premium: float, quantity: int, exit_us, exit_price) -> float | None:
        """Open a position; returns its P&L if it exits that day, else None."""
        self.entries[underlying] += 1
        if _missing(exit_us):
            self.open[underlying] = None
            return None
        pnl = (float(exit_price) - float(premium)) * int(quantity)
        self.open[underlying] = int(exit_us)
        heapq.heappush(self.pending, (int(exit_us), underlying, pnl))
        return pnl


def replay_rows(rows: Iterator[tuple], book_for) -> Iterator[tuple]:
    """Decide each row in order; ``book_for(row)`` returns the DayBook of its account-day."""
    for r in rows:
        book = book_for(r)
        book.settle(int(r.decision_us))
        event = book.gate(r.underlying, r.trading_symbol, r.premium, r.quantity)
        qty = entry_price = exit_us = exit_price = reason = pnl = None
        if event == ENTER:
            qty, entry_price = int(r.quantity), float(r.premium)
            pnl = book.enter(r.underlying, entry_price, qty, r.exit_us, r.exit_price)
            if pnl is not None:
                exit_us, exit_price, reason = int(r.exit_us), float(r.exit_price), r.exit_reason
        yield (
            r.account_id,
            r.trade_date,
            r.underlying,
            int(r.signal_us),
            int(r.decision_us),
            r.signal,
            event,
            None if _missing(r.trading_symbol) else r.trading_symbol,
            None if _missing(r.premium) else float(r.premium),
            None if _missing(r.quantity) else int(r.quantity),
            qty,
            entry_price,
            exit_us,
            exit_price,
            reason,
            pnl,
        )


def _replay_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    state = {"key": None, "book": None}

    def book_for(r):
        key = (r.account_id, r.trade_date)
        if key != state["key"]:
            state["key"] = key
            state["book"] = DayBook(r.max_trades_per_day, r.loss_limit)
        return state["book"]

    names = [f.name for f in DECISION_SCHEMA.fields]
    for pdf in batches:
        out = list(replay_rows(pdf[DECISION_INPUT].itertuples(index=False), book_for))
        frame = pd.DataFrame(out, columns=names)
        for c in ("signal_us", "decision_us", "quantity", "qty", "exit_us"):
            frame[c] = frame[c].astype("Int64")
        yield frame


def replay_decisions(decision_rows: DataFrame) -> DataFrame:
    """Decide every row of ``DECISION_INPUT`` columns; one output row per input row.

    Rows of one account-day meet in one partition, ordered by decision time,
    universe rank (unranked last) and underlying.
    """
    ordered = (
        decision_rows.select(*DECISION_INPUT)
        .repartition("account_id", "trade_date")
        .sortWithinPartitions(
            "account_id", "trade_date", "decision_us", F.col("rank").asc_nulls_last(), "underlying"
        )
    )
    ship_package(decision_rows.sparkSession)
    return ordered.mapInPandas(_replay_partition, schema=DECISION_SCHEMA)


TRADE_COLUMNS = [
    "account_id",
    "trade_date",
    "underlying",
    "trading_symbol",
    "qty",
    "entry_ts",
    "entry_price",
    "exit_ts",
    "exit_price",
    "reason",
    "pnl",
]


def decisions_with_times(decisions: DataFrame) -> DataFrame:
    """Decisions with signal_ts, decision_ts and exit_ts as timestamps."""
    return (
        decisions.withColumn("signal_ts", F.timestamp_micros("signal_us"))
        .withColumn("decision_ts", F.timestamp_micros("decision_us"))
        .withColumn("exit_ts", F.timestamp_micros("exit_us"))
        .drop("signal_us", "decision_us", "exit_us")
    )


def trades_of(decisions: DataFrame) -> DataFrame:
    """One row per entered trade; exit columns null if still open at day end."""
    d = decisions_with_times(decisions)
    return d.where(F.col("event") == ENTER).select(
        "account_id",
        "trade_date",
        "underlying",
        "trading_symbol",
        "qty",
        F.col("decision_ts").alias("entry_ts"),
        "entry_price",
        "exit_ts",
        "exit_price",
        "reason",
        "pnl",
    )
