"""Monthly time series statistics per cell. One row per month keeps window partitions bounded."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from verdigrid.functions.accuracy import mae, rmse
from verdigrid.functions.dates import month_number, season
from verdigrid.operators.grid import get_cell_keys
from verdigrid.workspace import create_small_dataframe

_MIN_REGRESSION_SAMPLES = 4
_MAX_SQUARED_CORRELATION = 0.9999
_MIN_DEVIATION = 1e-9


def with_month_number(panel: DataFrame) -> tuple[DataFrame, WindowSpec]:
    """Return the panel with a ``month_no`` column, and a per-cell window ordered by it."""
    cell_window = Window.partitionBy(*get_cell_keys(panel)).orderBy("month_no")
    return panel.withColumn("month_no", month_number("obs_date")), cell_window


def lag_by_months(column: str, months: int, cell_window: WindowSpec) -> Column:
    """Return the value exactly ``months`` calendar months earlier, or null if it is missing."""
    return F.max(column).over(cell_window.rangeBetween(-months, -months))


def aggregate_consecutive_runs(
    df: DataFrame, step_number: Column, *aggregates: Column
) -> DataFrame:
    """Aggregate each cell's runs of consecutive ``step_number`` values (gaps and islands)."""
    keys = get_cell_keys(df)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("obs_date"))
    runs = df.withColumn("run", step_number - row_number)
    return runs.groupBy(*keys, "run").agg(*aggregates).drop("run")


def audit_gaps(panel: DataFrame) -> DataFrame:
    """Count each cell's missing months and the targets and 12-month lags that they misalign."""
    numbered, cell_window = with_month_number(panel)
    month = F.col("month_no")
    with_gaps = numbered.withColumns(
        {
            "gap": F.coalesce(
                F.lead(month).over(cell_window) - month - 1, F.lit(0)
            ).cast("long"),
            "lag_12_span": month - F.lag(month, 12).over(cell_window),
        }
    )
    return with_gaps.groupBy(*get_cell_keys(panel)).agg(
        F.count("*").alias("row_count"),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
        F.sum("gap").alias("missing_months"),
        F.max("gap").alias("longest_gap"),
        F.expr("count_if(gap > 0) AS shifted_targets"),
        F.expr("count_if(lag_12_span > 12) AS shifted_lag_12"),
    )


def interpolate_gaps(panel: DataFrame, column: str = "ndvi") -> DataFrame:
    """Linearly interpolate missing months between each cell's first and last non-null value."""
    observed, cell_window = with_month_number(panel.dropna(subset=[column]))
    segments = observed.withColumns(
        {
            "months": F.coalesce(
                F.lead("month_no").over(cell_window) - F.col("month_no"), F.lit(1)
            ),
            "rise": F.lead(column).over(cell_window) - F.col(column),
        }
    )
    return segments.selectExpr(
        "*", "explode(sequence(0, months - 1)) AS step"
    ).selectExpr(
        *get_cell_keys(panel),
        "add_months(obs_date, step) AS obs_date",
        f"if(step = 0, {column}, {column} + rise * step / months) AS {column}",
        "step > 0 AS filled",
    )


def compute_seasonal_anomalies(panel: DataFrame) -> DataFrame:
    """Compare each NDVI value with the same cell and calendar month in other years."""
    keys = get_cell_keys(panel)
    month_window = Window.partitionBy(*keys, F.month("obs_date"))
    with_stats = panel.filter("ndvi IS NOT NULL").withColumns(
        {
            "peer_years": F.count("*").over(month_window) - 1,
            "total": F.sum("ndvi").over(month_window),
            "lowest": F.min("ndvi").over(month_window),
            "highest": F.max("ndvi").over(month_window),
        }
    )
    baseline = "try_divide(total - ndvi, peer_years)"
    return with_stats.selectExpr(
        *keys,
        "obs_date",
        "ndvi",
        "peer_years",
        f"{baseline} AS normal",
        f"ndvi - {baseline} AS anomaly",
        "try_divide(ndvi - lowest, highest - lowest) AS condition_index",
    )


def compute_yearly_trends(panel: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the non-null count and least-squares slope per year for each cell and column."""
    years = month_number("obs_date") / 12
    aggregates = []
    for name in columns:
        aggregates.append(F.count(name).alias(f"{name}_months"))
        aggregates.append(F.regr_slope(name, years).alias(f"{name}_slope"))
    return panel.groupBy(*get_cell_keys(panel)).agg(*aggregates)


def fit_weather_regression(panel: DataFrame) -> DataFrame:
    """Regress each cell's NDVI on the previous month's precipitation and temperature.

    The least-squares normal equations are solved from aggregated moments. Coefficients are null
    for cells with too few samples or with constant or nearly collinear predictors.
    """
    keys = get_cell_keys(panel)
    numbered, cell_window = with_month_number(panel)
    lagged = numbered.select(
        *keys,
        "ndvi",
        lag_by_months("precipitation", 1, cell_window).alias("rain"),
        lag_by_months("temperature_2m", 1, cell_window).alias("heat"),
    )
    samples = lagged.selectExpr(
        *keys,
        *(
            f"if(ndvi + rain + heat IS NULL, NULL, {c}) AS {c}"
            for c in ("ndvi", "rain", "heat")
        ),
    )
    moments = samples.groupBy(*keys).agg(
        F.count("ndvi").alias("cases"),
        *(F.avg(name).alias(f"mean_{name}") for name in ("ndvi", "rain", "heat")),
        *(F.var_pop(name).alias(f"var_{name}") for name in ("rain", "heat")),
        F.covar_pop("rain", "heat").alias("rain_heat"),
        F.covar_pop("rain", "ndvi").alias("rain_ndvi"),
        F.covar_pop("heat", "ndvi").alias("heat_ndvi"),
    )
    determinant = f"""CASE WHEN cases >= {_MIN_REGRESSION_SAMPLES}
        AND try_divide(rain_heat * rain_heat, var_rain * var_heat) <= {_MAX_SQUARED_CORRELATION}
        THEN var_rain * var_heat - rain_heat * rain_heat END"""
    coefficients = moments.selectExpr(
        "*",
        f"(rain_ndvi * var_heat - heat_ndvi * rain_heat) / {determinant} AS rain_effect",
        f"(heat_ndvi * var_rain - rain_ndvi * rain_heat) / {determinant} AS heat_effect",
    )
    return coefficients.selectExpr(
        *keys,
        "cases",
        "mean_ndvi - rain_effect * mean_rain - heat_effect * mean_heat AS intercept",
        "rain_effect",
        "heat_effect",
    )


def compute_anomaly_correlations(
    panel: DataFrame, variables: Sequence[str], lags: Sequence[int]
) -> DataFrame:
    """Correlate NDVI anomalies with each variable's anomalies at each lag, given in months."""
    keys = get_cell_keys(panel)
    # Repartition by cell so the calendar-month means and the lags share a single shuffle.
    numbered, cell_window = with_month_number(panel.repartition(*keys))
    month_window = Window.partitionBy(*keys, F.month("obs_date"))
    anomalies = numbered.withColumns(
        {
            name: F.col(name) - F.avg(name).over(month_window)
            for name in ("ndvi", *variables)
        }
    )
    combinations = list(product(variables, lags))
    lagged_values = F.array(
        *(lag_by_months(name, lag, cell_window) for name, lag in combinations)
    )
    stddevs = "stddev_samp(cause)", "stddev_samp(ndvi)"
    correlations = (
        anomalies.select("ndvi", lagged_values.alias("causes"))
        .selectExpr("ndvi", "posexplode(causes) AS (slot, cause)")
        .dropna()
        .groupBy("slot")
        .agg(
            F.expr("count(*) AS pairs"),
            F.expr(
                f"""CASE WHEN least({", ".join(stddevs)}) >= {_MIN_DEVIATION}
                THEN covar_samp(cause, ndvi) / ({" * ".join(stddevs)}) END AS correlation"""
            ),
        )
    )
    combinations_df = create_small_dataframe(
        panel.sparkSession,
        [(index, *combination) for index, combination in enumerate(combinations)],
        "slot int, driver string, lag_months int",
    )
    return (
        combinations_df.join(correlations, "slot", "left")
        .fillna(0, ["pairs"])
        .drop("slot")
    )


def compute_naive_forecast_errors(panel: DataFrame) -> DataFrame:
    """Compute RMSE and MAE by season for the persistence and seasonal naive NDVI forecasts."""
    observed, cell_window = with_month_number(panel.filter("ndvi IS NOT NULL"))
    errors = observed.select(
        season("obs_date").alias("season"),
        (F.col("ndvi") - lag_by_months("ndvi", 1, cell_window)).alias("persistence"),
        (F.col("ndvi") - lag_by_months("ndvi", 12, cell_window)).alias("last_year"),
    )
    error = F.col("error")
    return (
        errors.dropna()
        .unpivot("season", ["persistence", "last_year"], "method", "error")
        .groupBy("method", "season")
        .agg(
            F.count("*").alias("cases"),
            rmse(error).alias("rmse"),
            mae(error).alias("mae"),
        )
    )
