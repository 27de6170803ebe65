"""Versioned output tables with atomic commits, so an interrupted job cannot corrupt them.

Spark writes every change to a new ``version=<n>`` subdirectory. Once the write succeeds, it is
committed by adding a manifest that lists the table's current directories: the new ones and any
unchanged older partitions. Readers use the latest manifest, so they never see a partial write, and
stored files are never overwritten or deleted. A table supports only one writer at a time.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from verdigrid.operators.skew import materialize_for_join
from verdigrid.sources.folders import Folder

log = logging.getLogger(__name__)

MANIFEST_FILE = "_manifest.json"

MAX_APPENDS = 32
"""Maximum number of appends a partition can accumulate before it is eligible for compaction."""


@dataclass(frozen=True)
class Manifest:
    """A snapshot of a table's schema, partitions and metadata as of one commit."""

    version: int
    schema: dict[str, Any]
    partition_by: list[str]
    partitions: dict[str, list[int]]
    """Maps each partition directory (``""`` if unpartitioned) to the versions holding its rows."""
    notes: dict[str, Any]

    @property
    def written_partitions(self) -> list[str]:
        """The partitions written by this commit."""
        return [
            name
            for name, versions in self.partitions.items()
            if self.version in versions
        ]

    def folders(
        self,
        partitions: Collection[str] | None = None,
        versions: Collection[int] | None = None,
    ) -> list[str]:
        """Return the table's data directories, optionally filtered by partition and version."""
        return [
            f"version={version}/{partition}".rstrip("/")
            for partition, partition_versions in self.partitions.items()
            if partitions is None or partition in partitions
            for version in partition_versions
            if versions is None or version in versions
        ]


class StoredTable:
    """A versioned table in its own directory. Changes rewrite only the affected partitions."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, location)
        self.partition_by = list(partition_by)
        self.file_format = file_format
        self.options = dict(options or {})
        self._newest: Manifest | None = None

    def manifest(self) -> Manifest | None:
        """Return the latest committed manifest, or ``None`` if there is none."""
        if not self._knows_newest():
            self._newest = None
            for version in self.folder.versions():
                if self.folder.holds(
                    manifest_path := f"version={version}/{MANIFEST_FILE}"
                ):
                    self._newest = Manifest(**self.folder.read_json(manifest_path))
                    break
        return self._newest

    def exists(self) -> bool:
        return self.manifest() is not None

    def notes(self) -> dict[str, Any]:
        """Return the metadata recorded with the latest commit."""
        manifest = self.manifest()
        return manifest.notes if manifest else {}

    def read(
        self,
        partitions: Collection[str] | None = None,
        versions: Collection[int] | None = None,
        skip_damaged: bool = False,
    ) -> DataFrame:
        """Read the current snapshot; later writes do not affect the returned DataFrame.

        ``partitions`` and ``versions`` restrict which directories are read. With ``skip_damaged``,
        missing and corrupt files are ignored instead of raising an error.
        """
        manifest = self.manifest()
        if manifest is None:
            raise FileNotFoundError(f"No complete table in {self.folder.location}.")
        paths = manifest.folders(partitions, versions)
        schema = StructType.fromJson(manifest.schema)
        reader = (
            self.spark.read.format(self.file_format)
            .schema(schema)
            .options(**self.options)
        )
        if manifest.partition_by:
            reader = reader.option("basePath", self.folder.location)
        if skip_damaged:
            paths = [path for path in paths if self.folder.holds(path)]
            reader = reader.options(ignoreCorruptFiles=True, ignoreMissingFiles=True)
        df = reader.load([self.folder.path(path) for path in paths])
        return df.selectExpr(*(f"`{name}`" for name in schema.names))

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read the stored partitions that occur in ``df``, without listing any others."""
        partition_values_df = df.select(
            *(F.col(name).cast("string") for name in self.partition_by)
        )
        affected_partitions = set(map(tuple, partition_values_df.distinct().collect()))
        return self.read(
            {
                name
                for name in self._stored_partitions()
                if _parse_partition_values(name) in affected_partitions
            }
        )

    def obsolete_folders(self) -> list[str]:
        """List superseded and orphaned directories, safe to delete once no reader uses them."""
        manifest = self.manifest()
        if manifest is None:
            return []
        active_paths = set(manifest.folders())
        active_versions = {
            version
            for partition_versions in manifest.partitions.values()
            for version in partition_versions
        }
        obsolete_paths = []
        for version in self.folder.versions():
            if version in active_versions:
                obsolete_paths += (
                    set(self._folders_of(version, manifest.partition_by)) - active_paths
                )
            elif version < manifest.version:
                obsolete_paths.append(f"version={version}")
        return sorted(map(self.folder.path, obsolete_paths))

    def replace(self, df: DataFrame, **notes: Any) -> StoredTable:
        """Overwrite the whole table with ``df``."""
        version, written_partitions = self._write(df)
        return self._commit(
            df, version, dict.fromkeys(written_partitions, [version]), notes
        )

    def replace_partitions(self, df: DataFrame, **notes: Any) -> StoredTable:
        """Overwrite the partitions that occur in ``df``, leaving the others unchanged."""
        partitions = self._stored_partitions()
        version, written_partitions = self._write(df)
        return self._commit(
            df,
            version,
            partitions | dict.fromkeys(written_partitions, [version]),
            notes,
        )

    def append(self, df: DataFrame, **notes: Any) -> StoredTable:
        """Append ``df`` as new files."""
        partitions = self._stored_partitions()
        version, written_partitions = self._write(df)
        updated_partitions = {
            name: [*partitions.get(name, []), version] for name in written_partitions
        }
        return self._commit(df, version, partitions | updated_partitions, notes)

    def compact(self) -> None:
        """Rewrite partitions fragmented by many appends, preserving rows and commit metadata."""
        fragmented_partitions = [
            name
            for name, versions in self._stored_partitions().items()
            if len(versions) > MAX_APPENDS
        ]
        if fragmented_partitions:
            self.replace_partitions(self.read(fragmented_partitions), **self.notes())

    def upsert(self, df: DataFrame, keys: Sequence[str], **notes: Any) -> StoredTable:
        """Insert ``df``, replacing all existing rows that match on ``keys``."""
        incoming_keys_df = materialize_for_join(df.select(*keys).distinct())

        def replace_matching_rows(existing_df: DataFrame) -> DataFrame:
            return df.unionByName(
                existing_df.join(incoming_keys_df, list(keys), "left_anti")
            )

        return self.merge(df, replace_matching_rows, **notes)

    def merge(
        self, df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame], **notes: Any
    ) -> StoredTable:
        """Overwrite the partitions that occur in ``df`` with ``merge_fn`` of their existing rows.

        ``df`` is evaluated more than once, so checkpoint it if it is expensive. A table that was
        written with different partition columns is rewritten in full.
        """
        manifest = self.manifest()
        if manifest is None:
            return self.replace(merge_fn(df.limit(0)), **notes)
        if not self.partition_by or manifest.partition_by != self.partition_by:
            return self.replace(merge_fn(self.read()), **notes)
        return self.replace_partitions(merge_fn(self.read_around(df)), **notes)

    def _knows_newest(self) -> bool:
        """Check whether the cached manifest is still the latest, to avoid a directory listing."""
        return (
            self._newest is not None
            and self.folder.holds(f"version={self._newest.version}/{MANIFEST_FILE}")
            and not self.folder.holds(f"version={self._newest.version + 1}")
        )

    def _stored_partitions(self) -> dict[str, list[int]]:
        manifest = self.manifest()
        if manifest and manifest.partition_by != self.partition_by:
            raise ValueError(
                f"{self.folder.location} is partitioned by {manifest.partition_by}."
            )
        return manifest.partitions if manifest else {}

    def _write(self, df: DataFrame) -> tuple[int, list[str]]:
        """Write the next version, log its size, and return its number and partitions."""
        version = (
            self._newest.version + 1
            if self._knows_newest()
            else self.folder.next_version()
        )
        target_path = self.folder.path(f"version={version}")
        if self.partition_by:
            # Rebalance to avoid small files and to split partitions too large for one task.
            df = df.hint("rebalance", *self.partition_by)
        observation = Observation()
        writer = df.observe(observation, *_summary_aggregates(df)).write.format(
            self.file_format
        )
        writer = writer.options(
            **_get_parquet_encoding_options(df), **self.options
        ).partitionBy(*self.partition_by)
        writer.save(target_path)
        metrics = ", ".join(
            f"{name} {value}" for name, value in observation.get.items()
        )
        log.info("Wrote %s: columns %d, %s.", target_path, len(df.columns), metrics)
        written_paths = self._folders_of(version, self.partition_by)
        return version, [path.partition("/")[2] for path in written_paths]

    def _folders_of(self, version: int, partition_by: Sequence[str]) -> list[str]:
        segments = [f"version={version}", *(f"{column}=*" for column in partition_by)]
        return self.folder.matching("/".join(segments))

    def _commit(
        self, df: DataFrame, version: int, partitions: dict[str, list[int]], notes: dict
    ) -> StoredTable:
        manifest = Manifest(
            version, df.schema.jsonValue(), self.partition_by, partitions, notes
        )
        self.folder.write_json(f"version={version}/{MANIFEST_FILE}", asdict(manifest))
        self._newest = manifest
        return self


def _parse_partition_values(partition_path: str) -> tuple[str | None, ...]:
    """Parse the column values from a Hive-style partition path."""
    values = (
        unquote(segment.partition("=")[2]) for segment in partition_path.split("/")
    )
    return tuple(
        None if value == "__HIVE_DEFAULT_PARTITION__" else value for value in values
    )


def _summary_aggregates(df: DataFrame) -> list[Column]:
    agg_names = ("min", "max") if "obs_date" in df.columns else ()
    date_bounds = [
        F.expr(f"string({agg_name}(obs_date)) AS {agg_name}_date")
        for agg_name in agg_names
    ]
    return [F.count("*").alias("rows"), *date_bounds]


def _get_parquet_encoding_options(df: DataFrame) -> dict[str, bool]:
    """Disable dictionary encoding for measurements: they rarely repeat and it doubles write cost."""
    return {
        f"parquet.enable.dictionary#{name}": False
        for name, dtype in df.dtypes
        if dtype == "double" and name not in ("lon", "lat")
    }
