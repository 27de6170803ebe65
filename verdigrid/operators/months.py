"""List the months in a table and fill in missing ones."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdigrid.functions.dates import Period


def collect_distinct_dates(df: DataFrame) -> list[date]:
    """Collect a monthly table's distinct dates in ascending order. One per month is safe to collect."""
    return sorted(row.obs_date for row in df.select("obs_date").distinct().collect())


def fill_missing_months(
    summary_df: DataFrame, keys: Sequence[str], month_col: str, period: Period
) -> DataFrame:
    """Return one row per key and month in the period, with null values for missing months.

    ``summary_df`` must have at most one row per key and date, which bounds each key's collected map.
    """
    value_cols = [name for name in summary_df.columns if name not in (*keys, month_col)]
    entry = F.when(
        period.holds(F.col(month_col)), F.struct(month_col, F.struct(*value_cols))
    )
    month_maps_df = summary_df.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(entry)).alias("known")
    )
    return (
        month_maps_df.withColumn(month_col, F.explode(period.month_starts()))
        .select(*keys, month_col, F.try_element_at("known", month_col).alias("entry"))
        .select(*keys, month_col, "entry.*")
    )
