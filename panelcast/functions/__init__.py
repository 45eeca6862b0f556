"""Column and join helpers shared across the operators."""

from panelcast.functions.columns import (
    by_ticker,
    date_lit,
    diff,
    ffill,
    flag,
    leading_date,
    nan_to_null,
    pct_change,
    roll,
    safe_div,
    trailing,
    utc_timestamp,
    zscore,
)
from panelcast.functions.joins import broadcast_daily, latest_per_key

__all__ = [
    "broadcast_daily",
    "by_ticker",
    "date_lit",
    "diff",
    "ffill",
    "flag",
    "latest_per_key",
    "leading_date",
    "nan_to_null",
    "pct_change",
    "roll",
    "safe_div",
    "trailing",
    "utc_timestamp",
    "zscore",
]
