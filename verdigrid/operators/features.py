"""Feature engineering for a monthly panel with one row per cell and month.

Each feature group is a mapping from column name to SQL expression. All windows use the same
partitioning and ordering, so the whole table needs only one shuffle and one sort. The size of a
window partition is bounded by the number of months.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from verdigrid.errors import ConfigError
from verdigrid.operators.grid import get_cell_keys

SERIES_COLUMNS = ("ndvi", "msi", "temperature_2m", "precipitation")
NORMALIZED_COLUMNS = ("temperature_2m", "precipitation")

# Keys, coordinates, the indices being forecast, and their target columns.
_NON_FEATURE_COLUMNS = {
    *("area_id", "cell_id", "obs_date", "lon", "lat"),
    *("ndvi", "msi", "ndvi_next", "msi_next"),
}

# Added to denominators to avoid division by zero.
_EPSILON = "1e-8D"


@dataclass(frozen=True)
class FeatureSettings:
    """Lag and rolling window sizes (in rows), weather z-score normalization and forecast target."""

    lags: Sequence[int] = (1, 2, 3, 6, 12)
    windows: Sequence[int] = (3, 6, 12)
    normalize: bool = True
    target: str = "ndvi"

    def __post_init__(self) -> None:
        if not all(
            isinstance(size, int) and size > 0 for size in (*self.lags, *self.windows)
        ):
            raise ConfigError(
                "Lags and rolling windows must be positive whole numbers."
            )
        if f"{self.target}_next" not in _NON_FEATURE_COLUMNS:
            raise ConfigError(
                f"The target must be 'ndvi' or 'msi', not {self.target!r}."
            )


SHORT_HISTORY_SETTINGS = FeatureSettings(lags=(1, 2, 3), windows=(3, 6))
"""Settings for panels with too little history for 12-month lags."""


def engineer_features(
    panel_df: DataFrame, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Add feature columns and the next row's target, skipping features of missing columns."""
    columns = panel_df.columns
    series_cols = [name for name in SERIES_COLUMNS if name in columns]
    window_spec = f"PARTITION BY {', '.join(get_cell_keys(panel_df))} ORDER BY obs_date"
    normalized_cols = [
        name for name in NORMALIZED_COLUMNS if settings.normalize and name in columns
    ]
    feature_exprs = {
        **_build_lag_exprs(series_cols, settings.lags, window_spec),
        **_build_rolling_mean_exprs(series_cols, settings.windows, window_spec),
        **_build_calendar_exprs(),
        **_build_interaction_exprs(columns),
        **_build_z_score_exprs(normalized_cols, window_spec),
    }
    if settings.target in columns:
        feature_exprs[f"{settings.target}_next"] = (
            f"lead({settings.target}) OVER ({window_spec})"
        )
    return panel_df.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in feature_exprs.items())
    )


def get_feature_columns(features_df: DataFrame) -> list[str]:
    """Return the model input columns of a feature table, in schema order."""
    return [name for name in features_df.columns if name not in _NON_FEATURE_COLUMNS]


def _build_lag_exprs(
    series_cols: Sequence[str], lags: Sequence[int], window_spec: str
) -> dict[str, str]:
    """Build lag expressions. Lags are row-based, so a missing month makes them look further back."""
    return {
        f"{c}_lag_{k}": f"lag({c}, {k}) OVER ({window_spec})"
        for c in series_cols
        for k in lags
    }


def _build_rolling_mean_exprs(
    series_cols: Sequence[str], windows: Sequence[int], window_spec: str
) -> dict[str, str]:
    return {
        f"{c}_rolling_{size}": f"avg({c}) OVER ({window_spec} ROWS {size - 1} PRECEDING)"
        for c in series_cols
        for size in windows
    }


def _build_calendar_exprs() -> dict[str, str]:
    angle = "2 * pi() * month(obs_date) / 12"
    return {
        "month": "month(obs_date)",
        "year": "year(obs_date)",
        "quarter": "quarter(obs_date)",
        "season": "int(month(obs_date) % 12 / 3)",
        "month_sin": f"sin({angle})",
        "month_cos": f"cos({angle})",
    }


def _build_interaction_exprs(columns: Collection[str]) -> dict[str, str]:
    formulas = {
        "ndvi_temp_interaction": ("ndvi", "temperature_2m", "{} * {}"),
        "msi_precip_interaction": ("msi", "precipitation", "{} * {}"),
        "ndvi_msi_ratio": ("ndvi", "msi", f"try_divide({{}}, {{}} + {_EPSILON})"),
    }
    return {
        name: formula.format(left_col, right_col)
        for name, (left_col, right_col, formula) in formulas.items()
        if left_col in columns and right_col in columns
    }


def _build_z_score_exprs(
    series_cols: Sequence[str], window_spec: str
) -> dict[str, str]:
    """Build z-score expressions over each cell's full history.

    A constant series is special-cased to score exactly 0: its mean can have a rounding error,
    which the near-zero denominator would amplify.
    """
    full_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    z_score_exprs = {}
    for c in series_cols:
        stddev = f"stddev_samp({c}) {full_window}"
        mean = f"if({stddev} = 0, {c}, avg({c}) {full_window})"
        z_score_exprs[f"{c}_normalized"] = f"({c} - {mean}) / ({stddev} + {_EPSILON})"
    return z_score_exprs
