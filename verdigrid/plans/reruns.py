"""Pipeline runs that start from the per-cell source tables and share one stage directory."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdigrid.errors import ConfigError
from verdigrid.operators.merge import build_merged_panel
from verdigrid.plans.features import ensure_features
from verdigrid.plans.panel import read_indices_and_weather
from verdigrid.plans.stages import FEATURES, MERGED, REUSED, StageStore
from verdigrid.workspace import resolve_output_dir

__all__ = ["forced_rerun"]

_STAGES = (MERGED, FEATURES)


@dataclass(frozen=True)
class Run:
    """A run's requested stages, whether to force a rebuild, and its exclusive input cutoff date."""

    stages: Sequence[str] = _STAGES
    force: bool = False
    before: date | None = None

    def __post_init__(self) -> None:
        if not set(self.stages) <= set(_STAGES):
            raise ConfigError(f"Unknown stage among {self.stages}; use {_STAGES}.")


CATCH_UP_RUNS = (
    Run([FEATURES], before=date(2020, 1, 1)),
    Run(),
    Run([FEATURES], force=True),
    Run(force=True),
)
"""A run with a cutoff, then reruns forcing ever more stages. Only the last loads later months."""


def ensure_stages(
    stages: StageStore,
    data_dir: str,
    stage_names: Sequence[str],
    before: date | None = None,
) -> None:
    """Ensure the requested stages are stored, also building a missing upstream stage if needed."""
    is_before_cutoff = F.col("obs_date") < before if before else F.lit(True)

    def build_panel() -> DataFrame:
        return build_merged_panel(
            *(
                df.filter(is_before_cutoff)
                for df in read_indices_and_weather(stages.spark, data_dir)
            )
        )

    if MERGED in stage_names:
        stages.ensure(MERGED, build_panel)
    if FEATURES in stage_names:
        ensure_features(stages, lambda: stages.ensure(MERGED, build_panel))


def forced_rerun(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    runs: Sequence[Run] = CATCH_UP_RUNS,
) -> DataFrame:
    """Execute the runs in order and return each stage's action, row count and last date per run."""
    location = resolve_output_dir(spark, out_dir)
    summaries = []
    for run_no, run in enumerate(runs, start=1):
        stages = StageStore(spark, location, force=run.stages if run.force else ())
        ensure_stages(stages, data_dir, run.stages, run.before)
        summaries += [
            table.read().select(
                F.lit(run_no).alias("run_no"),
                F.lit(name).alias("stage"),
                F.lit(stages.actions.get(name, REUSED)).alias("action"),
                F.count("*").alias("row_count"),
                F.max("obs_date").alias("last_date"),
            )
            for name in _STAGES
            if (table := stages.table(name)).exists()
        ]
    return reduce(DataFrame.union, summaries)
