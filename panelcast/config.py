"""Default parameters, grouped in frozen dataclasses.

Window lengths count rows of a ticker's history (trading days), never
calendar days.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class MarketConfig:
    benchmark: str = "IDXW"
    momentum_windows: tuple[int, ...] = (20, 63, 126)
    ma_windows: tuple[int, ...] = (20, 63, 200)
    volatility_windows: tuple[int, ...] = (20, 63)
    liquidity_windows: tuple[int, ...] = (20, 63)
    slope_lag: int = 5
    drawdown_window: int = 252
    annualisation: int = 252


@dataclass(frozen=True)
class MediaConfig:
    windows: tuple[int, ...] = (5, 20)
    coverage_window: int = 20
    spike_z: float = 2.0


@dataclass(frozen=True)
class LabelConfig:
    horizons: tuple[int, ...] = (63, 84)
    profit_take: float = 0.05
    stop_loss: float = 0.03
    time_barrier: int = 63


@dataclass(frozen=True)
class FoldConfig:
    """Fold lengths in years.  ``purge`` leaves out training and validation rows whose label looks into a later split."""

    train_years: int = 6
    validation_years: int = 1
    test_years: int = 1
    step_years: int = 1
    purge: bool = False


@dataclass(frozen=True)
class ModelConfig:
    """Boosted-tree settings.  ``subsampling_rate`` and ``feature_subset`` are the shares of rows and features that each tree sees;
    ``min_child_weight``, ``min_gain``, ``reg_alpha`` and ``reg_lambda`` restrain splits and leaf values."""

    max_iter: int = 200
    max_depth: int = 6
    step_size: float = 0.1
    subsampling_rate: float = 0.8
    feature_subset: float = 0.8
    min_child_weight: float = 1.0
    min_gain: float = 0.0
    reg_alpha: float = 0.0
    reg_lambda: float = 1.0
    seed: int = 42
    calibration: str = "isotonic"
    calibration_folds: int = 3


@dataclass(frozen=True)
class DecisionConfig:
    long_above: float = 0.55
    no_trade_above: float = 0.50
    max_size: float = 0.15
    vol_cap: float = 0.50
    default_volatility: float = 0.20
    rebalance_days: int = 7


@dataclass(frozen=True)
class BacktestConfig:
    """Portfolio rules of a replay; ``fee`` and ``slippage`` are shares of the traded value."""

    capital: float = 100_000.0
    max_positions: int = 10
    price_age_days: int = 7
    fee: float = 0.001
    slippage: float = 0.0005


@dataclass(frozen=True)
class Settings:
    market: MarketConfig = field(default_factory=MarketConfig)
    media: MediaConfig = field(default_factory=MediaConfig)
    labels: LabelConfig = field(default_factory=LabelConfig)
    folds: FoldConfig = field(default_factory=FoldConfig)
    model: ModelConfig = field(default_factory=ModelConfig)
    decisions: DecisionConfig = field(default_factory=DecisionConfig)
    backtest: BacktestConfig = field(default_factory=BacktestConfig)


DEFAULTS = Settings()
