"""User-configurable settings and their production defaults."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass, fields, is_dataclass, replace
from datetime import date
from typing import Any

from wattline.errors import InvalidInputError

# Model input columns in the feature table.
CYCLIC_INPUTS = ("hora_sin", "hora_cos", "dow_sin", "dow_cos")
CALENDAR_INPUTS = (*CYCLIC_INPUTS, "is_weekend", "mes")
HOURLY_LAG_INPUTS = ("pml_lag1", "pml_lag2", "pml_lag3")
DAILY_LAG_INPUTS = ("pml_lag24", "pml_lag48", "pml_lag72", "pml_lag168")
ROLLING_INPUTS = (
    "pml_roll24_mean",
    "pml_roll24_std",
    "pml_roll168_mean",
    "pml_roll168_std",
)
FROZEN_INPUTS = (
    "roll24_frozen_mean",
    "roll24_frozen_std",
    "roll168_frozen_mean",
    "roll168_frozen_std",
)


@dataclass(frozen=True)
class ExtractionSettings:
    """Price service request limits, publication delays and incremental load overlap."""

    service_url: str = "https://prices.example/GRID"
    chunk_days: int = 7
    nodes_per_call: int = 20
    realtime_delay_days: int = 7
    day_ahead_lead_days: int = 1
    default_start: date = date(2024, 1, 1)
    default_end: date = date(2025, 6, 30)
    day_ahead_overlap_days: int = 2
    realtime_overlap_days: int = 10
    daily_route_days: int = 10
    realtime_route_days: int = 21


@dataclass(frozen=True)
class StorageSettings:
    """Partitioning, compaction and locking settings for stored tables.

    Compaction rewrites whole partitions of the history table. `period` is a day, a week or a month.
    Weekly partitions suit the service's seven-day chunks. For a very large grid, use daily
    partitions and enough `node_buckets` to keep each near 1 GB. Compaction runs automatically after
    `max_change_batches` merges.

    `stage_buckets` is the bucket count of the clean and feature tables. It defaults to the shuffle
    partition count of the session that first writes them. If a writer is killed, its lease blocks
    other writers for `lease_seconds`.
    """

    period: str = "week"
    node_buckets: int = 1
    max_change_batches: int = 32
    stage_buckets: int | None = None
    lease_seconds: float = 60

    def __post_init__(self) -> None:
        sizes = (
            self.node_buckets,
            self.max_change_batches,
            self.stage_buckets,
            self.lease_seconds,
        )
        if self.period not in ("day", "week", "month"):
            raise InvalidInputError(
                f"the period must be a day, a week or a month: {self}"
            )
        if any(size <= 0 for size in sizes if size is not None):
            raise InvalidInputError(f"sizes must be positive: {self}")


@dataclass(frozen=True)
class RepairSettings:
    """Imputation settings. Donor lookup spans `tries` periods before and after a placeholder."""

    period_hours: int = 168
    tries: int = 3
    max_unresolved_percent: float = 1.0


@dataclass(frozen=True)
class FeatureSettings:
    """Feature settings. Lags and windows are in rows per series; `test_start` is inclusive."""

    lags: tuple[int, ...] = (1, 2, 3, 24, 48, 72, 168)
    windows: tuple[int, ...] = (24, 168)
    test_start: date = date(2025, 4, 1)
    trailing_days: int = 90
    warm_up_days: int = 28


@dataclass(frozen=True)
class BoostingSettings:
    """Squared-error gradient boosting settings. Splits use `bins` quantile bins per feature."""

    trees: int = 500
    max_depth: int = 4
    rate: float = 0.01
    row_share: float = 0.6
    column_share: float = 1.0
    min_leaf: int = 1
    bins: int = 255
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            min(self.trees, self.max_depth, self.min_leaf) < 1
            or not 2 <= self.bins <= 255
        ):
            raise InvalidInputError(
                f"sizes must be positive and bins from 2 to 255: {self}"
            )


@dataclass(frozen=True)
class Horizon:
    """A forecast horizon, with the features available at prediction time and its naive baseline."""

    name: str
    inputs: tuple[str, ...]
    naive: str
    boosting: BoostingSettings


@dataclass(frozen=True)
class SearchGrid:
    """Candidate values for each boosting hyperparameter."""

    max_depth: tuple[int, ...] = (3, 4, 5, 6, 8)
    rate: tuple[float, ...] = (0.01, 0.03, 0.05, 0.1)
    trees: tuple[int, ...] = (200, 300, 500, 800)
    row_share: tuple[float, ...] = (0.6, 0.8, 1.0)
    column_share: tuple[float, ...] = (0.6, 0.8, 1.0)
    min_leaf: tuple[int, ...] = (1, 5, 10)


@dataclass(frozen=True)
class TuningSettings:
    """Settings for random search over `grid`, scored with time series cross-validation."""

    grid: SearchGrid = SearchGrid()
    candidates: int = 20
    folds: int = 5
    seed: int = 42


@dataclass(frozen=True)
class ArimaxSettings:
    """Settings for calendar regression with ARMA errors. `max_order` bounds the order search."""

    inputs: tuple[str, ...] = (*CYCLIC_INPUTS, "is_weekend")
    day_ahead_lags: tuple[str, ...] = ("pml_lag24", "pml_lag168")
    order: tuple[int, int] = (3, 2)
    max_order: tuple[int, int] = (4, 2)
    min_rows: int = 168


@dataclass(frozen=True)
class SequenceSettings:
    """Candidate window lengths and the chronological fit/validation split of the training period.

    Windows are built in blocks of `block_hours`. The block size does not affect results.
    """

    hours: tuple[int, ...] = (24, 48)
    days: tuple[int, ...] = (7, 14)
    fit_share: float = 0.85
    min_hour_samples: int = 168
    min_day_samples: int = 7
    block_hours: int = 20_000


@dataclass(frozen=True)
class ScaleSettings:
    """Rolling robust scale settings: a lookback of `window` rows with at least `min_values` values.

    Each series is processed in blocks of `block_rows`. The block size does not affect results.
    """

    window: int = 720
    min_values: int = 240
    block_rows: int = 20_000


@dataclass(frozen=True)
class Season:
    """A seasonal period and the spans of its seasonal, trend and low-pass smoothers."""

    period: int
    seasonal_span: int
    trend_span: int
    low_pass_span: int

    def __post_init__(self) -> None:
        if not all(
            span % 2
            for span in (self.seasonal_span, self.trend_span, self.low_pass_span)
        ):
            raise InvalidInputError(f"spans must be odd: {self}")


@dataclass(frozen=True)
class DecompositionSettings:
    """Settings for robust MSTL (daily and weekly seasons) and the trailing trend used for scoring.

    An hourly grid longer than `block_weeks` (50 years by default) is smoothed in blocks of that
    length, with `margin_weeks` of overlap on each side. Outliers are then determined per block.
    """

    daily: Season = Season(period=24, seasonal_span=11, trend_span=43, low_pass_span=25)
    weekly: Season = Season(
        period=168, seasonal_span=15, trend_span=281, low_pass_span=169
    )
    passes: int = 2
    inner_iterations: int = 2
    robust_iterations: int = 15
    min_trend_values: int = 48
    block_weeks: int = 2610
    margin_weeks: int = 52

    @property
    def min_hours(self) -> int:
        """The minimum history required for decomposition: three times the longest period."""
        return 3 * self.weekly.period


@dataclass(frozen=True)
class ForestSettings:
    """Isolation forest settings. Each tree is trained on at most `sample_size` rows.

    Each task builds `trees_per_batch` trees at a time. The batch size does not affect the trees.
    """

    trees: int = 300
    trees_per_batch: int = 100
    sample_size: int = 4096
    seed: int = 42


@dataclass(frozen=True)
class AnomalySettings:
    """Settings for the four anomaly detectors, their shared alert rate and the evaluation label."""

    alert_rate: float = 0.01
    label_quantile: float = 0.98
    same_hour_lags: tuple[int, ...] = (24, 48, 72, 168)
    seasonal_lag: int = 168
    scale: ScaleSettings = ScaleSettings()
    decomposition: DecompositionSettings = DecompositionSettings()
    forest: ForestSettings = ForestSettings()


@dataclass(frozen=True)
class Settings:
    """Top-level configuration containing all settings sections."""

    extraction: ExtractionSettings = ExtractionSettings()
    storage: StorageSettings = StorageSettings()
    repair: RepairSettings = RepairSettings()
    features: FeatureSettings = FeatureSettings()
    next_hour: Horizon = Horizon(
        name="h1",
        inputs=(
            *HOURLY_LAG_INPUTS,
            *DAILY_LAG_INPUTS,
            *ROLLING_INPUTS,
            *CALENDAR_INPUTS,
        ),
        naive="pml_lag24",
        boosting=BoostingSettings(),
    )
    next_day: Horizon = Horizon(
        name="day_ahead",
        inputs=(*DAILY_LAG_INPUTS, *FROZEN_INPUTS, *CALENDAR_INPUTS),
        naive="pml_lag168",
        boosting=BoostingSettings(trees=800, max_depth=3, column_share=0.6, min_leaf=5),
    )
    tuning: TuningSettings = TuningSettings()
    arimax: ArimaxSettings = ArimaxSettings()
    sequence: SequenceSettings = SequenceSettings()
    anomaly: AnomalySettings = AnomalySettings()

    @property
    def horizons(self) -> tuple[Horizon, Horizon]:
        return self.next_hour, self.next_day


DEFAULTS = Settings()


def load_settings(path: str) -> Settings:
    """Load a TOML file whose tables mirror `Settings`, using defaults for omitted keys."""
    with open(path, "rb") as file:
        return _apply_overrides(DEFAULTS, tomllib.load(file))


def _apply_overrides(section: Any, overrides: dict[str, Any]) -> Any:
    unknown_keys = overrides.keys() - {field.name for field in fields(section)}
    if unknown_keys:
        raise InvalidInputError(
            f"{type(section).__name__} has no setting {sorted(unknown_keys)}"
        )
    changes = {}
    for name, value in overrides.items():
        if is_dataclass(getattr(section, name)):
            value = _apply_overrides(getattr(section, name), value)
        changes[name] = tuple(value) if isinstance(value, list) else value
    return replace(section, **changes)
