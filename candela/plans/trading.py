"""Signal-to-trade jobs: contracts, premiums, entries, exits, the ledger and its reports.

Every job takes ``(spark, data_dir)``. The ledger's decisions are
checkpointed into the session's shared checkpoint folder before reports read
them, so each report replays the ledger once and later stages read a
materialized table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.functions.market_time import at_or_after_square_off, in_entry_window, market_date
from candela.functions.trading import atm_strike as atm_strike_of
from candela.functions.trading import change_pct, exit_reason, position_size, return_pct, trade_pnl
from candela.operators import contracts as con
from candela.operators import entries as ent
from candela.operators import ledger as led
from candela.operators import ledger_reports as rep
from candela.operators.asof import first_exit_trigger
from candela.params import DEFAULT_ORDER, DEFAULT_RISK, DEFAULT_SESSION
from candela.plans.market import session_bars, trade_signal_rows
from candela.sources import accounts as acc
from candela.sources import instruments as ins
from candela.sources import quotes as quo
from candela.sources.tables import checkpoint_dir, materialize, output_path, read_table, write_output, write_table


def instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    return ins.load_instruments(read_table(spark, data_dir, "instruments"))


def quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return quo.decode_quotes(read_table(spark, data_dir, "quote_payloads"))


def usable_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes with a positive price and their market date: the prices exits can use."""
    return quo.with_trade_date(quotes(spark, data_dir).where(F.col("ltp") > 0), DEFAULT_SESSION)


def quotes_for(
    spark: SparkSession,
    data_dir: str,
    wanted: DataFrame,
    lateness_minutes: int | None = None,
    payloads: DataFrame | None = None,
) -> DataFrame:
    """Decoded quotes of the (trading_symbol, trade_date) pairs in ``wanted`` only.

    The landed responses are semi-joined to the wanted contract-days before
    any JSON is parsed, so only quotes that can matter are decoded. With
    ``lateness_minutes``, responses received later than that after their
    quote time are ignored, as the streaming ledger ignores them. ``payloads``
    replaces the landed responses.
    """
    landed = read_table(spark, data_dir, "quote_payloads") if payloads is None else payloads
    raw = landed.withColumn("trade_date", market_date("ts", DEFAULT_SESSION.market_tz))
    if lateness_minutes is not None:
        raw = raw.where(
            F.unix_micros("recv_ts") - F.unix_micros("ts") <= F.lit(lateness_minutes * 60_000_000)
        )
    pairs = wanted.select("trading_symbol", "trade_date").where(F.col("trading_symbol").isNotNull()).distinct()
    relevant = raw.join(pairs, ["trading_symbol", "trade_date"], "left_semi").drop("trade_date")
    return quo.with_trade_date(quo.decode_quotes(relevant), DEFAULT_SESSION)


def symbol_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return acc.symbol_metadata(read_table(spark, data_dir, "universe"))


def matched_signals(spark: SparkSession, data_dir: str, signals: DataFrame | None = None) -> DataFrame:
    if signals is None:
        signals = trade_signal_rows(spark, data_dir)
    return con.select_atm_contract(signals, symbol_steps(spark, data_dir), instruments(spark, data_dir))


def priced_signals_and_quotes(
    spark: SparkSession,
    data_dir: str,
    signals: DataFrame | None = None,
    lateness_minutes: int | None = None,
    payloads: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Trade signals with contract and premium, and the decoded quotes of their contract-days.

    Entries and their exits only ever concern these contract-days, so the
    quotes are decoded once and serve both the premiums and the exit search.
    """
    matched = materialize(matched_signals(spark, data_dir, signals))
    wanted = matched.withColumn("trade_date", market_date("decision_ts", DEFAULT_SESSION.market_tz))
    q = materialize(quotes_for(spark, data_dir, wanted, lateness_minutes, payloads))
    premium = con.asof_premium(matched, q.drop("trade_date")).select("underlying", "ts", "premium")
    return materialize(matched.join(premium, ["underlying", "ts"], "left")), q


def priced_signals(spark: SparkSession, data_dir: str, signals: DataFrame | None = None) -> DataFrame:
    """Every trade signal with its contract (or nulls) and premium (or null)."""
    return priced_signals_and_quotes(spark, data_dir, signals)[0]


def account_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return acc.account_risk(read_table(spark, data_dir, "accounts"), DEFAULT_RISK)


def subscribed_signal_rows(
    spark: SparkSession, data_dir: str, priced: DataFrame | None = None, risk: DataFrame | None = None
) -> DataFrame:
    accounts = read_table(spark, data_dir, "accounts")
    if priced is None:
        priced = priced_signals(spark, data_dir)
    if risk is None:
        risk = acc.account_risk(accounts, DEFAULT_RISK)
    return ent.subscribed_signals(priced, acc.subscriptions(accounts), risk, DEFAULT_SESSION)


def decisions_of(spark: SparkSession, data_dir: str, rows: DataFrame, exit_quotes: DataFrame | None = None) -> DataFrame:
    """Replay the ledger over subscribed signal rows; the decisions are checkpointed."""
    if exit_quotes is None:
        exit_quotes = quotes_for(spark, data_dir, rows).where(F.col("ltp") > 0)
    exits = ent.planned_exits(rows, exit_quotes, DEFAULT_SESSION)
    universe = read_table(spark, data_dir, "universe")
    decisions = led.replay_decisions(ent.decision_rows(rows, exits, universe))
    checkpoint_dir(spark)
    return decisions.checkpoint(eager=True)


def ledger_decisions(
    spark: SparkSession,
    data_dir: str,
    signals: DataFrame | None = None,
    lateness_minutes: int | None = None,
    payloads: DataFrame | None = None,
) -> DataFrame:
    """Every ledger decision (ENTER or the first SKIP gate), checkpointed.

    ``signals`` defaults to the trade signals of the full-history chart
    frame; ``lateness_minutes`` and ``payloads`` choose the quote responses (see ``quotes_for``).
    """
    priced, q = priced_signals_and_quotes(spark, data_dir, signals, lateness_minutes, payloads)
    rows = subscribed_signal_rows(spark, data_dir, priced)
    return decisions_of(spark, data_dir, rows, q.where(F.col("ltp") > 0))


def ledger_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return led.trades_of(ledger_decisions(spark, data_dir))


# ---- contracts -------------------------------------------------------------


def attach_symbol_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor ticker and strike step of every underlying seen in the tick feed."""
    ticks = read_table(spark, data_dir, "ticks").select("underlying")
    return con.attach_symbol_metadata(ticks, read_table(spark, data_dir, "universe"))


def select_atm_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    return matched_signals(spark, data_dir).select(*con.CONTRACT_COLUMNS)


def unmatched_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade signals with no at-the-money contract; the loop skips them."""
    return matched_signals(spark, data_dir).where(F.col("trading_symbol").isNull()).select(
        "underlying", "ts", "signal", "spot", "option_type", "atm_strike"
    )


def asof_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    matched = materialize(matched_signals(spark, data_dir))
    wanted = matched.withColumn("trade_date", market_date("decision_ts", DEFAULT_SESSION.market_tz))
    q = quotes_for(spark, data_dir, wanted).drop("trade_date")
    return con.asof_premium(matched, q, DEFAULT_SESSION)


def nearest_expiry(spark: SparkSession, data_dir: str, as_of: str = "2026-03-13") -> DataFrame:
    """Nearest non-expired contract of every option series as of a date."""
    return con.nearest_expiry(instruments(spark, data_dir), as_of)


def atm_strike(spark: SparkSession, data_dir: str) -> DataFrame:
    """At-the-money strike of every bar's close."""
    ticks = read_table(spark, data_dir, "ticks").select("underlying")
    steps = con.attach_symbol_metadata(ticks, read_table(spark, data_dir, "universe")).select("underlying", "strike_step")
    bars = session_bars(spark, data_dir).select("underlying", "ts", "close")
    return bars.join(steps, "underlying", "left").select(
        "underlying", "ts", "close", "strike_step", atm_strike_of("close", "strike_step").alias("atm_strike")
    )


def position_size_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default-budget quantity for every usable quote of a contract with a known lot size."""
    lots = ins.lot_sizes(instruments(spark, data_dir))
    r = DEFAULT_RISK
    q = quotes(spark, data_dir).join(lots, "trading_symbol", "left")
    qty = position_size(
        F.lit(r.capital), F.lit(r.risk_per_trade_pct), F.lit(r.stoploss_pct), F.lit(r.lots_per_trade), "lot_size", "ltp"
    )
    return q.select("trading_symbol", "ts", "recv_ts", "ltp", "lot_size", qty.alias("quantity"))


def quote_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contract of the master: quote rows, and how many are keyed by the exchange-prefixed symbol."""
    symbols = instruments(spark, data_dir).select("trading_symbol").distinct()
    raw = read_table(spark, data_dir, "quote_payloads")
    counted = raw.select(
        "trading_symbol",
        (quo.first_key(F.col("payload")) == quo.quote_key(F.col("trading_symbol"))).alias("_keyed"),
    ).groupBy("trading_symbol").agg(
        F.count(F.lit(1)).alias("quote_rows"),
        F.sum(F.when(F.col("_keyed"), 1).otherwise(0)).cast("long").alias("keyed_rows"),
    )
    return symbols.join(counted, "trading_symbol", "left").select(
        "trading_symbol",
        quo.quote_key(F.col("trading_symbol")).alias("quote_key"),
        F.coalesce("quote_rows", F.lit(0)).cast("long").alias("quote_rows"),
        F.coalesce("keyed_rows", F.lit(0)).cast("long").alias("keyed_rows"),
    )


# ---- entries ---------------------------------------------------------------


def entry_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sized entry candidates per account, written partitioned by trade_date."""
    cands = ent.entry_candidates(subscribed_signal_rows(spark, data_dir))
    return write_output(spark, data_dir, "entry_candidates", cands, ["trade_date"], ent.CANDIDATE_COLUMNS)


def cap_daily_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    cands = ent.entry_candidates(subscribed_signal_rows(spark, data_dir))
    return ent.cap_daily_trades(cands, account_risk(spark, data_dir))


# ---- exits on stand-in entries ---------------------------------------------


def stand_in_entries(spark: SparkSession, data_dir: str, usable: DataFrame | None = None) -> DataFrame:
    """Per contract and market date, its first usable quote inside the entry window, as an entry."""
    if usable is None:
        usable = usable_quotes(spark, data_dir)
    q = usable.where(in_entry_window("ts", DEFAULT_SESSION))
    first = q.groupBy("trading_symbol", "trade_date").agg(
        F.min_by(F.struct("ts", "ltp"), F.struct("ts", "recv_ts", "ltp")).alias("_e")
    )
    lots = ins.lot_sizes(instruments(spark, data_dir))
    return first.join(lots, "trading_symbol", "left").select(
        "trading_symbol",
        "trade_date",
        F.col("_e.ts").alias("entry_ts"),
        F.col("_e.ltp").alias("entry_price"),
        F.col("lot_size").alias("qty"),
        F.lit(DEFAULT_RISK.stoploss_pct).alias("stoploss_pct"),
        F.lit(DEFAULT_RISK.target_pct).alias("target_pct"),
    )


def first_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each stand-in entry, the first later quote that stops, targets or squares it off."""
    usable = materialize(usable_quotes(spark, data_dir))
    entries = materialize(stand_in_entries(spark, data_dir, usable))
    keys = ["trading_symbol", "trade_date"]
    exits = first_exit_trigger(entries, usable, keys, session=DEFAULT_SESSION)
    return entries.join(exits, keys, "left").select(
        "trading_symbol", "trade_date", "entry_ts", "entry_price", "exit_ts", "exit_price", "reason"
    )


def exit_reason_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable quote after a stand-in entry, classified as stop, target, square-off or hold."""
    q = materialize(usable_quotes(spark, data_dir))
    entries = stand_in_entries(spark, data_dir, q).select("trading_symbol", "trade_date", "entry_ts", "entry_price")
    joined = q.join(entries, ["trading_symbol", "trade_date"], "inner").where(F.col("ts") > F.col("entry_ts"))
    chg = change_pct("ltp", "entry_price")
    r = DEFAULT_RISK
    return joined.select(
        "trading_symbol",
        "ts",
        "recv_ts",
        "ltp",
        chg.alias("chg_pct"),
        exit_reason(chg, F.lit(r.stoploss_pct), F.lit(r.target_pct), at_or_after_square_off("ts", DEFAULT_SESSION)).alias(
            "reason"
        ),
    )


def trade_pnl_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit and percent return of every stand-in entry that exits."""
    usable = materialize(usable_quotes(spark, data_dir))
    entries = materialize(stand_in_entries(spark, data_dir, usable))
    keys = ["trading_symbol", "trade_date"]
    exits = first_exit_trigger(entries, usable, keys, session=DEFAULT_SESSION)
    closed = entries.join(exits, keys, "inner").where(F.col("exit_ts").isNotNull())
    return closed.select(
        "trading_symbol",
        "trade_date",
        "qty",
        trade_pnl("entry_price", "exit_price", "qty").alias("pnl"),
        return_pct("entry_price", "exit_price").alias("return_pct"),
    )


# ---- the ledger and its reports ---------------------------------------------


def position_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-overlapping trades per account-day, written partitioned by trade_date."""
    trades = ledger_trades(spark, data_dir)
    return write_output(spark, data_dir, "trades", trades, ["trade_date"], led.TRADE_COLUMNS)


def order_intents_of(trades: DataFrame) -> DataFrame:
    """One BUY per trade at entry and one SELL per closed trade at exit."""
    o = DEFAULT_ORDER
    fixed = [
        F.lit(o.validity).alias("validity"),
        F.lit(o.exchange).alias("exchange"),
        F.lit(o.segment).alias("segment"),
        F.lit(o.product).alias("product"),
        F.lit(o.order_type).alias("order_type"),
    ]
    buys = trades.select(
        "account_id", "trade_date", F.col("entry_ts").alias("ts"), "trading_symbol", F.col("qty").alias("quantity"),
        F.lit("BUY").alias("transaction_type"), *fixed, F.lit(None).cast("string").alias("reason"),
    )
    sells = trades.where(F.col("exit_ts").isNotNull()).select(
        "account_id", "trade_date", F.col("exit_ts").alias("ts"), "trading_symbol", F.col("qty").alias("quantity"),
        F.lit("SELL").alias("transaction_type"), *fixed, "reason",
    )
    return buys.unionByName(sells)


ORDER_COLUMNS = [
    "account_id", "ts", "trading_symbol", "quantity", "transaction_type",
    "validity", "exchange", "segment", "product", "order_type", "reason",
]


def order_intents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order intents of the ledger, written (never sent) into the intents table by trade_date.

    The run covers every date of the dataset and replaces the table, so a
    re-run neither duplicates intents nor keeps those of trades that are gone.
    """
    intents = order_intents_of(ledger_trades(spark, data_dir))
    path = output_path(spark, data_dir, "order_intents")
    return write_table(intents, path, ["trade_date"]).select(*ORDER_COLUMNS)


def decision_log_of(decisions: DataFrame) -> DataFrame:
    d = led.decisions_with_times(decisions)
    decided = d.select(
        "account_id", "trade_date", F.col("decision_ts").alias("ts"), "underlying", "event", "trading_symbol",
        F.lit(None).cast("double").alias("pnl"),
    )
    exits = d.where((F.col("event") == led.ENTER) & F.col("exit_ts").isNotNull()).select(
        "account_id", "trade_date", F.col("exit_ts").alias("ts"), "underlying", F.lit(led.EXIT).alias("event"),
        "trading_symbol", "pnl",
    )
    return decided.unionByName(exits)


LOG_COLUMNS = ["account_id", "trade_date", "ts", "underlying", "event", "trading_symbol", "pnl"]


def decision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ledger decision and exit, written partitioned by trade_date."""
    log = decision_log_of(ledger_decisions(spark, data_dir))
    return write_output(spark, data_dir, "decision_log", log, ["trade_date"], LOG_COLUMNS)


def entry_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    log = decision_log_of(ledger_decisions(spark, data_dir))
    return log.groupBy("account_id", "trade_date", "event").agg(F.count(F.lit(1)).alias("events"))


def running_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.running_pnl(ledger_trades(spark, data_dir))


def loss_limit_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each exit: whether the loss limit blocks entries, and whether it has been hit that day."""
    return rep.loss_limit_flags(ledger_trades(spark, data_dir), account_risk(spark, data_dir))


def daily_trade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.daily_trade_counts(ledger_trades(spark, data_dir))


def daily_realized_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.daily_realized_pnl(ledger_trades(spark, data_dir))


def daily_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account-day: entries, open positions, realized P&L, lowest running P&L and limit breach."""
    return rep.daily_risk_report(ledger_trades(spark, data_dir), account_risk(spark, data_dir))


def account_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account over the whole period: trades, wins, P&L and the worst drawdown of realized P&L."""
    return rep.account_performance(ledger_trades(spark, data_dir))


def open_positions_eod(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions still open at day end, marked to their contract's last usable quote after entry."""
    open_trades = ledger_trades(spark, data_dir).where(F.col("exit_ts").isNull())
    q = usable_quotes(spark, data_dir)
    probes = open_trades.select("account_id", "underlying", "trade_date", "trading_symbol", "entry_ts")
    last = (
        probes.join(q, ["trading_symbol", "trade_date"], "inner")
        .where(F.col("ts") > F.col("entry_ts"))
        .groupBy("account_id", "underlying", "trade_date")
        .agg(F.max_by("ltp", F.struct("ts", "recv_ts", "ltp")).alias("last_ltp"))
    )
    return open_trades.join(last, ["account_id", "underlying", "trade_date"], "left").select(
        "account_id", "trade_date", "underlying", "trading_symbol", "qty", "entry_price", "last_ltp",
        ((F.col("last_ltp") - F.col("entry_price")) * F.col("qty")).alias("mark_pnl"),
    )


def skip_while_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry candidates that arrive while the account holds a position on that underlying."""
    decisions = ledger_decisions(spark, data_dir)
    trades = led.trades_of(decisions).select(
        "account_id", "underlying", "trade_date", F.col("entry_ts").alias("blocking_entry_ts"), "exit_ts"
    )
    cands = led.decisions_with_times(decisions).where(
        F.col("trading_symbol").isNotNull() & F.col("premium").isNotNull()
    ).select("account_id", "underlying", "trade_date", "decision_ts")
    inside = (F.col("decision_ts") > F.col("blocking_entry_ts")) & (
        F.col("exit_ts").isNull() | (F.col("decision_ts") < F.col("exit_ts"))
    )
    return cands.join(trades, ["account_id", "underlying", "trade_date"], "inner").where(inside).select(
        "account_id", "underlying", "decision_ts", "blocking_entry_ts"
    )
