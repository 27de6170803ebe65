"""Jobs that import and export stage tables as CSV, for legacy runs and external tools."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from verdigrid.errors import ConfigError
from verdigrid.functions.variables import VARIABLES
from verdigrid.operators.imagery import INDEX_COLUMNS
from verdigrid.operators.merge import PANEL_MEASURES, build_merged_panel
from verdigrid.operators.skew import materialize_for_join
from verdigrid.plans.features import ensure_features
from verdigrid.plans.stages import FEATURES, MERGED, SATELLITE, WEATHER, StageStore
from verdigrid.sources import stage_csv
from verdigrid.sources.stage_csv import CsvExport
from verdigrid.sources.tables import read_table
from verdigrid.workspace import materialize, resolve_output_dir

__all__ = ["stage_csv_load", "stage_csv_export", "csv_stage_workflow"]

CSV_STAGES = (SATELLITE, WEATHER, MERGED, FEATURES)


class CsvStageStore(StageStore):
    """A stage store that writes its tables as CSV files."""

    def table(self, name: str, partition_by: Sequence[str] = ()) -> CsvExport:
        return CsvExport(self.spark, f"{self.location}/{name}_csv")


def stage_csv_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    plain_files: bool = False,
) -> DataFrame:
    """Load legacy CSV files into one typed table and quarantine invalid lines.

    If ``plain_files`` is set, read the ``.csv`` files under ``data_dir`` instead of the
    ``stage_lines`` table.
    """
    stages = StageStore(spark, out_dir)
    return stages.publish(
        "csv_rows",
        _quarantine_invalid_rows(
            _read_stage_lines(spark, data_dir, plain_files), stages
        ),
    )


def stage_csv_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the source satellite indices as CSV and read them back."""
    readings = read_table(spark, data_dir, "index_readings")
    return CsvStageStore(spark, out_dir).publish("index_readings", readings)


def csv_stage_workflow(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    force: bool = False,
    plain_files: bool = False,
) -> DataFrame:
    """Build features from a legacy run's CSV files, writing all four stages as CSV.

    The features are built in a second run that reads only the first run's output directory.
    """
    stage_dir = resolve_output_dir(spark, out_dir)
    run_csv_stages(
        spark, stage_dir, [SATELLITE, WEATHER, MERGED], force, data_dir, plain_files
    )
    return run_csv_stages(spark, stage_dir, [FEATURES], force).table(FEATURES).read()


def run_csv_stages(
    spark: SparkSession,
    stage_dir: str,
    stage_names: Sequence[str] = CSV_STAGES,
    force: bool = False,
    data_dir: str | None = None,
    plain_files: bool = False,
) -> CsvStageStore:
    """Ensure the requested stages exist as CSV in ``stage_dir``, reusing existing stages.

    The legacy files in ``data_dir`` are needed only to build the satellite or weather stage. Each
    of these imports the files whose header contains one of its measures. ``force`` rebuilds the
    requested stages.
    """
    stages = CsvStageStore(spark, stage_dir, stage_names if force else ())

    @cache
    def load_legacy_data() -> tuple[DataFrame, DataFrame]:
        if data_dir is None:
            raise ConfigError(
                f"{stage_dir} lacks a stage, and no folder of older files is given."
            )
        lines = _read_stage_lines(spark, data_dir, plain_files)
        return lines, _quarantine_invalid_rows(lines, StageStore(spark, stage_dir))

    def import_stage(name: str, measures: Sequence[str]) -> DataFrame:
        def build() -> DataFrame:
            lines, rows = load_legacy_data()
            identifying_columns = [
                column for column in measures if column in PANEL_MEASURES
            ]
            files = stage_csv.find_files_with_columns(lines, identifying_columns)
            rows = rows.join(materialize_for_join(files), "file_id", "left_semi")
            return rows.select("cell_id", "obs_date", "lon", "lat", *measures)

        return stages.ensure(name, build)

    def ensure_merged() -> DataFrame:
        return stages.ensure(
            MERGED,
            lambda: build_merged_panel(builders[SATELLITE](), builders[WEATHER]()),
        )

    builders = {
        SATELLITE: lambda: import_stage(SATELLITE, INDEX_COLUMNS),
        WEATHER: lambda: import_stage(WEATHER, VARIABLES),
        MERGED: ensure_merged,
        FEATURES: lambda: ensure_features(stages, ensure_merged),
    }
    for name in stage_names:
        if name not in builders:
            raise ConfigError(f"Unknown stage {name!r}; use {CSV_STAGES}.")
        builders[name]()
    return stages


def _read_stage_lines(
    spark: SparkSession, data_dir: str, plain_files: bool
) -> DataFrame:
    if plain_files:
        return stage_csv.read_stage_files(spark, data_dir)
    return read_table(spark, data_dir, "stage_lines")


def _quarantine_invalid_rows(raw_lines: DataFrame, stages: StageStore) -> DataFrame:
    """Parse the lines, quarantine invalid ones with a reason, and return the valid typed rows."""
    parsed_lines = materialize(stage_csv.parse_stage_lines(raw_lines))
    invalid_lines = parsed_lines.filter("problem IS NOT NULL")
    stages.publish(
        "quarantine/lines",
        invalid_lines.selectExpr(
            "file_id", "line_no", "problem AS reason", "line_text"
        ),
    )
    return parsed_lines.filter("problem IS NULL").drop("problem", "line_text")
