"""Parameters of the indicator, signal, session and risk rules.

Every operator takes its parameters explicitly; these frozen dataclasses hold
the defaults so that a job reads like its configuration.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class IndicatorParams:
    """Periods and levels of the RSI, MACD and moving-average rules."""

    rsi_period: int = 14
    rsi_overbought: float = 60.0
    rsi_oversold: float = 40.0
    macd_fast: int = 12
    macd_slow: int = 26
    macd_signal: int = 9
    ma_fast: int = 9
    ma_slow: int = 21

    @property
    def warmup_bars(self) -> int:
        """Bars a signal needs before it counts: max(slow MA, slow MACD) + 5."""
        return max(self.ma_slow, self.macd_slow) + 5


DEFAULT_INDICATORS = IndicatorParams()

# A small profile that produces many signals on short series; used by
# hand-sized cases and by parameter sweeps.
SHORT_INDICATORS = IndicatorParams(
    rsi_period=3, macd_fast=2, macd_slow=4, macd_signal=3, ma_fast=2, ma_slow=3
)


@dataclass(frozen=True)
class SessionParams:
    """Market clock. Times of day are 'HH:MM:SS' in the market time zone."""

    market_tz: str = "Asia/Kolkata"
    session_open: str = "09:15:00"
    session_close: str = "15:30:00"  # exclusive
    entry_start: str = "09:20:00"  # inclusive
    entry_end: str = "15:10:00"  # inclusive
    square_off: str = "15:15:00"
    bar_minutes: int = 5
    lookback_minutes: int = 360
    # Ticks and quotes received more than this after their event time are late.
    lateness_minutes: int = 10

    @property
    def bars_per_session(self) -> int:
        open_s = _seconds(self.session_open)
        close_s = _seconds(self.session_close)
        return (close_s - open_s) // (self.bar_minutes * 60)


DEFAULT_SESSION = SessionParams()


@dataclass(frozen=True)
class RiskParams:
    """Account risk settings; a null account column takes these values."""

    capital: float = 100000.0
    risk_per_trade_pct: float = 1.0
    stoploss_pct: float = 20.0
    target_pct: float = 40.0
    max_trades_per_day: int = 4
    max_daily_loss_pct: float = 3.0
    lots_per_trade: int = 1


DEFAULT_RISK = RiskParams()

# Strike spacing of an underlying whose universe row gives none.
DEFAULT_STRIKE_STEP = 50

# RSI replaces an average loss of exactly zero with this value.
RSI_ZERO_LOSS = 1e-9


@dataclass(frozen=True)
class OrderDefaults:
    """Fixed attributes of every order intent."""

    validity: str = "DAY"
    exchange: str = "NSE"
    segment: str = "FNO"
    product: str = "MIS"
    order_type: str = "MARKET"


DEFAULT_ORDER = OrderDefaults()

# Quote responses are keyed by the symbol with this exchange prefix.
QUOTE_KEY_PREFIX = "NSE_"


@dataclass(frozen=True)
class SweepGrid:
    """Grid of settings replayed by the parameter sweep."""

    indicators: tuple = field(default_factory=lambda: (DEFAULT_INDICATORS, SHORT_INDICATORS))
    stoploss_pcts: tuple = (20.0, 10.0)
    target_pcts: tuple = (40.0, 20.0)


def _seconds(hms: str) -> int:
    h, m, s = (int(x) for x in hms.split(":"))
    return h * 3600 + m * 60 + s
