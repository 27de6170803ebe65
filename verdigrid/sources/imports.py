"""Normalize imported weather files, whose axis and variable names vary between files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdigrid.functions.dates import month_start
from verdigrid.functions.variables import (
    GRIDDED_NAMES,
    TIME_AXES,
    VARIABLES,
    to_panel_units,
    monthly_aggregates,
)
from verdigrid.sources.parsing import with_columns_evaluated_once

# Coordinate names in order of preference. A pair is used only if both names are present.
COORDINATE_NAMES = (("latitude", "longitude"), ("lat", "lon"))

_MISSING_POSITION = 2**31 - 1


def normalize_imports(imports_df: DataFrame) -> DataFrame:
    """Convert rows with a timestamp and a known variable to the panel's column names and units.

    Other rows are dropped. ``has_rain`` is true if the row has a precipitation entry, even one
    without a value.
    """
    aliases_by_column = {
        name: (name,) for pair in COORDINATE_NAMES for name in pair
    } | GRIDDED_NAMES
    names_df = with_columns_evaluated_once(
        imports_df, axis_names="time_axes.axis_name", names="readings.var_name"
    )
    positions_df = with_columns_evaluated_once(
        names_df,
        **{
            f"{axis}_at": _first_position_sql("axis_names", [axis])
            for axis in TIME_AXES
        },
        **{
            f"{column}_at": _first_position_sql("names", aliases)
            for column, aliases in aliases_by_column.items()
        },
    )

    def is_present_sql(name: str) -> str:
        return f"{name}_at < {_MISSING_POSITION}"

    def reading_sql(name: str) -> str:
        return f"nanvl(get(readings, {name}_at).var_value, NULL)"

    def extract_coordinate(pair_index: int) -> Column:
        when_clauses = (
            f"WHEN {' AND '.join(map(is_present_sql, pair))} THEN {reading_sql(pair[pair_index])}"
            for pair in COORDINATE_NAMES
        )
        return F.expr(f"CASE {' '.join(when_clauses)} END")

    time_axis_clauses = " ".join(
        f"WHEN {is_present_sql(axis)} THEN {axis}_at" for axis in TIME_AXES
    )
    return (
        positions_df.filter(" OR ".join(map(is_present_sql, VARIABLES)))
        .select(
            "import_id",
            "file_id",
            F.expr(
                f"get(time_axes, CASE {time_axis_clauses} END).axis_ts AS valid_time"
            ),
            extract_coordinate(0).alias("lat"),
            extract_coordinate(1).alias("lon"),
            *(to_panel_units(name, F.expr(reading_sql(name))) for name in VARIABLES),
            F.expr(f"{is_present_sql('precipitation')} AS has_rain"),
        )
        .filter("valid_time IS NOT NULL")
    )


def aggregate_imports_by_month(readings_df: DataFrame) -> DataFrame:
    """Aggregate readings by file, month and location. Overlapping files are not deduplicated."""
    return readings_df.groupBy(
        "file_id", month_start("valid_time").alias("obs_date"), "lat", "lon"
    ).agg(
        F.count("*").alias("readings"),
        *monthly_aggregates(VARIABLES, F.col("has_rain")),
    )


def _first_position_sql(array_column: str, names: Sequence[str]) -> str:
    """Return SQL for the 0-based index of the first element in ``names``, or ``_MISSING_POSITION``."""
    positions = (
        f"pmod(array_position({array_column}, '{name}') - 1, {_MISSING_POSITION + 1})"
        for name in names
    )
    return f"int(least({', '.join(positions)}, {_MISSING_POSITION}))"
