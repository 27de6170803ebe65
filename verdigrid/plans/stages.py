"""Stage tables that are built once and then reused."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from verdigrid.sources.store import StoredTable
from verdigrid.workspace import resolve_output_dir

log = logging.getLogger(__name__)

SATELLITE = "satellite"
WEATHER = "weather"
MERGED = "merged"
FEATURES = "features"
BUILT, REUSED = "built", "reused"

REGION_COLUMN = "region"
"""Partition column for stages that are updated in place. It is not part of the logical schema."""


class StageStore:
    """Manages the stage tables in an output directory for a single run.

    ``force`` lists the stages to rebuild even if they exist; ``True`` rebuilds all. ``actions``
    records whether each stage the run needed was built or reused.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str | None = None,
        force: bool | Collection[str] = False,
    ):
        self.spark = spark
        self.location = resolve_output_dir(spark, out_dir)
        self.actions: dict[str, str] = {}
        self._force = force

    def is_forced(self, name: str) -> bool:
        return self._force if isinstance(self._force, bool) else name in self._force

    def table(self, name: str, partition_by: Sequence[str] = ()) -> StoredTable:
        return StoredTable(self.spark, f"{self.location}/{name}", partition_by)

    def ensure(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the stored stage, building it first if it is missing, incomplete or forced.

        ``build`` is called only in those cases, so a reused stage does not need its inputs.
        """
        table = self.table(name)
        if name not in self.actions:
            if table.exists() and not self.is_forced(name):
                log.info("Stage %s: reusing the stored table.", name)
                self.actions[name] = REUSED
            else:
                table.replace(build())
                self.actions[name] = BUILT
        return table.read().drop(REGION_COLUMN)

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` to the named table, overwriting any existing data, and read it back."""
        return self.table(name, partition_by).replace(df).read()
