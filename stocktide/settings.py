"""Planning rules and model settings, with their default values."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from itertools import accumulate
from operator import mul
from typing import Literal

from stocktide.errors import InputError

# Lookback periods for the lag and rolling features, in days.
LAGS = (1, 7, 14, 28)
ROLLING_MEAN_WINDOWS = (7, 30)
ROLLING_STD_WINDOW = 30
WARMUP_DAYS = max(*LAGS, *ROLLING_MEAN_WINDOWS, ROLLING_STD_WINDOW)

# Placeholder for days with no recorded class.
NO_CLASS = "0"

# Provenance tags of an augmented ledger.
ACTUAL = "Actual"
SYNTHETIC = "Synthetic (ML Augmented)"


@dataclass(frozen=True)
class ServicePolicy:
    """Target service level (fraction of days covered) and corresponding z-score for each service class."""

    levels: Mapping[str, float] = field(
        default_factory=lambda: {"A": 0.99, "B": 0.95, "C": 0.90}
    )
    factors: Mapping[str, float] = field(
        default_factory=lambda: {"A": 2.33, "B": 1.645, "C": 1.28}
    )
    default_level: float = 0.95
    default_factor: float = 1.645


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for Tweedie boosted trees. There is no row or feature subsampling, so no seed is needed."""

    n_trees: int
    max_depth: int
    max_leaves: int
    power: float = 1.1
    learning_rate: float = 0.05
    min_leaf_rows: int = 20
    max_bins: int = 255

    def __post_init__(self):
        if not 1 < self.power < 2:
            raise InputError("The Tweedie power must lie between 1 and 2.")
        if (
            not 1 <= self.max_depth <= 10
            or self.max_leaves < 2
            or self.min_leaf_rows < 1
        ):
            raise InputError(
                "A tree needs a depth of 1 to 10, at least two leaves and at least one row in each."
            )


VALIDATION_TREES = TreeSettings(n_trees=200, max_depth=5, max_leaves=15)
FINAL_TREES = TreeSettings(n_trees=300, max_depth=5, max_leaves=15)
BACKTEST_TREES = TreeSettings(n_trees=500, max_depth=6, max_leaves=31)
TREE_PRESETS = {
    "validation": VALIDATION_TREES,
    "final": FINAL_TREES,
    "backtest": BACKTEST_TREES,
}


@dataclass(frozen=True)
class BacktestSettings:
    """Settings for a backtest that trains on days before `split_date` and tests on the rest.

    Without `carry_class`, idle days have no class, so the class feature leaks which days have
    demand and the error metrics are optimistic. With it, the class is forward-filled over idle days.
    """

    split_date: date = date(2024, 5, 1)
    min_train_days: int = 30
    carry_class: bool = False
    trees: TreeSettings = BACKTEST_TREES
    service: ServicePolicy = field(default_factory=ServicePolicy)


@dataclass(frozen=True)
class ForecastFilter:
    """Rules that zero the forecast on `closed_days` (Monday is 0) or when the prediction is below `threshold`."""

    threshold: float = 0.6
    closed_days: tuple[int, ...] = (5, 6)


@dataclass(frozen=True)
class ForecastSettings:
    """Settings for a recursive forecast from the ledger's end through `end`, reported from `start` onward.

    Without `pad_tail`, a material's first step directly follows its last requisition, regardless of
    its age. With it, the idle days in between are zero-padded. See `BacktestSettings` for `carry_class`.
    """

    start: date = date(2025, 6, 1)
    end: date = date(2025, 12, 31)
    min_days: int = 60
    holdout_days: int = 91
    min_fit_days: int = 11
    default_sigma: float = 1.0
    carry_class: bool = False
    pad_tail: bool = False
    gate: ForecastFilter = ForecastFilter()
    validation_trees: TreeSettings = VALIDATION_TREES
    final_trees: TreeSettings = FINAL_TREES
    service: ServicePolicy = field(default_factory=ServicePolicy)

    def __post_init__(self):
        if self.min_days < 2 * WARMUP_DAYS:
            raise InputError(
                f"A forecast needs at least {2 * WARMUP_DAYS} days: the warm-up and as many again."
            )
        if self.end < self.start:
            raise InputError("The forecast window ends before it starts.")

    @property
    def min_validated_days(self) -> int:
        """The minimum series length, in days, required for holdout validation."""
        return WARMUP_DAYS + self.min_fit_days + self.holdout_days


@dataclass(frozen=True)
class DiffusionSettings:
    """Hyperparameters for the noise schedule and the denoising network.

    Training stops early once the loss (half the mean squared error) improves by less than
    `tolerance` in each of `patience` consecutive epochs.
    """

    window: int = 15
    steps: int = 30
    first_beta: float = 0.0001
    last_beta: float = 0.02
    replicas: int = 10
    hidden: tuple[int, ...] = (128, 128)
    max_epochs: int = 500
    batch_size: int = 200
    learning_rate: float = 0.001
    weight_penalty: float = 0.0001
    tolerance: float = 0.0001
    patience: int = 10

    @property
    def betas(self) -> list[float]:
        """The noise variance added at each step, on a linear schedule."""
        slope = (self.last_beta - self.first_beta) / max(self.steps - 1, 1)
        return [self.first_beta + slope * step for step in range(self.steps)]

    @property
    def signal_shares(self) -> list[float]:
        """The fraction of signal variance remaining after each step (alpha-bar, the cumulative product of 1 - beta)."""
        return list(accumulate((1 - beta for beta in self.betas), mul))

    @property
    def layer_sizes(self) -> tuple[int, ...]:
        return (self.window + 1, *self.hidden, self.window)


@dataclass(frozen=True)
class AugmentSettings:
    """Settings for backfilling synthetic rows from `start` to the first actual row.

    `multiplier` scales the synthetic row rate relative to the actual rate.
    `by` lists the detail columns to group by; each group is augmented using only its own rows.
    `weighting` samples item records by row count per item ("id") or per record ("record").
    `curve` generates the daily volume with a diffusion model or by replaying the actual history.
    """

    start: date = date(2020, 1, 1)
    multiplier: float = 4.0
    seed: int = 42
    by: tuple[str, ...] = ()
    weighting: Literal["id", "record"] = "id"
    curve: Literal["diffusion", "replay"] = "diffusion"
    jitter: float = 0.3
    quantity_range: tuple[float, float] = (0.5, 1.8)
    diffusion: DiffusionSettings = DiffusionSettings()

    def __post_init__(self):
        if self.multiplier < 0:
            raise InputError("The multiplier must not be negative.")
        if self.weighting not in ("id", "record") or self.curve not in (
            "diffusion",
            "replay",
        ):
            raise InputError(
                "The weighting is 'id' or 'record', and the curve is 'diffusion' or 'replay'."
            )
